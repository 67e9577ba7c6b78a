"""Test each pipeline stage's output on a synthetic corpus with injected data quality issues."""

from __future__ import annotations

import random
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from siterank.llm.queries import load_word_tokenizer
from tests.llm.corpus import SYLLABLES, apply_random_edits, generate_text
from tests.support import make_arrow_table

INPUT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score int, n_words int"


def make_input_rows():
    rng = random.Random(1)
    languages = [*SYLLABLES] * 20
    texts = [(generate_text(rng, 150, language), language) for language in languages]
    passage = " ".join(texts[3][0].split()[20:90])
    texts += [
        (None, "xa"),
        ("12 34 !", None),
        texts[0],
        (apply_random_edits(rng, texts[1][0], 1), "xb"),
    ]
    texts += [(f"{generate_text(rng, 60)}\n{passage}\nkari mo", "xa"), (passage, None)]
    sources = ["b", "b", None, "a"]
    return [
        (n, text, lang, sources[n % 4], len(text or ""), 7, 7)
        for n, (text, lang) in enumerate(texts)
    ]


@pytest.fixture
def stage_results(spark, tmp_path, monkeypatch):
    """Return a function that runs the pipeline on the given rows and reads each stage's output."""
    monkeypatch.setattr(
        corpus_pipeline, "scratch_folder", lambda _, name: str(tmp_path / name)
    )

    def run_pipeline(rows):
        pq.write_table(
            make_arrow_table(INPUT_SCHEMA, rows), tmp_path / "documents.parquet"
        )
        corpus_pipeline.run(spark, str(tmp_path))
        stage_outputs = (
            pq.read_table(tmp_path / name) for name, _ in corpus_pipeline.STAGES
        )
        return [
            [tuple(row.values()) for row in table.to_pylist()]
            for table in stage_outputs
        ]

    return run_pipeline


def test_each_stage_produces_expected_output(stage_results):
    rows = make_input_rows()
    language_filtered, doc_deduped, substring_deduped, mixed, encoded = stage_results(
        rows
    )
    assert sorted(language_filtered) == rows[:60] + rows[62:]
    assert sorted(doc_deduped) == rows[:60] + rows[64:]
    head, _, tail = rows[64][1].split("\n")
    assert sorted(substring_deduped) == [
        *rows[:60],
        (64, f"{head}\n{tail}", "xa", "b", len(head) + 8, 7, 7),
    ]

    words_per_source = Counter()
    for _, text, _, source, *_ in mixed:
        words_per_source[source] += len(text.split())
    assert set(mixed) < set(substring_deduped)
    assert dict(words_per_source) == pytest.approx(
        {"a": 1_510, "b": 3_021, None: 4_531}, abs=76
    )

    def tokenize(text):
        return load_word_tokenizer().encode(pa.array([text]))[0].tolist()

    expected = sorted((doc_id, tokenize(text)) for doc_id, text, *_ in mixed)
    assert sorted((row[0], row[-2]) for row in encoded) == expected


def test_outputs_are_empty_when_all_rows_are_filtered_out(stage_results):
    assert stage_results([(None,) * 7]) == [[]] * 5
