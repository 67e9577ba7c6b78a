"""Test queries on the shared tables against reference SQL, `tokenizers` or held-out labels."""

from __future__ import annotations

import hashlib
import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest
import tokenizers

from siterank.llm import queries, queries_sql
from siterank.llm.bpe import get_tokenizer_path
from tests.support import assert_same_rows, collect_as_dict, get_data_folder, run_sql


@pytest.fixture(scope="module")
def folder():
    return get_data_folder("sf0.001")


@pytest.fixture(scope="module")
def table(folder):
    return pq.read_table(f"{folder}/documents.parquet")


def assign_fold(doc_id, n_folds):
    return zlib.crc32(str(doc_id).encode()) % n_folds


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.best_inner_products, queries_sql.BEST_INNER_PRODUCTS_SQL),
        (queries.license_mentions, queries_sql.COMMON_LICENSE_NAMES_SQL),
        (queries.repeat_removals, queries_sql.REPEAT_REMOVALS_SQL),
        (queries.shingle_components, queries_sql.SHINGLE_COMPONENTS_SQL),
    ],
    ids=["search", "licences", "repeats", "components"],
)
def test_queries_match_reference_sql(spark, folder, query, statement):
    expected = run_sql(statement, folder)
    assert_same_rows(
        query(spark, folder).toArrow().select(expected.column_names), expected
    )


def test_held_out_language_accuracy(spark, folder, table):
    predictions = collect_as_dict(
        queries.predict_languages(spark, folder), "doc_id", "held_out", "lang_pred"
    )
    held_out_docs = [
        doc for doc in table.to_pylist() if assign_fold(doc["doc_id"], 4) == 2
    ]
    assert sum(is_held_out for is_held_out, _ in predictions.values()) == len(
        held_out_docs
    )
    assert (
        np.mean(
            [predictions[doc["doc_id"]] == (True, doc["lang"]) for doc in held_out_docs]
        )
        >= 0.95
    )


def test_token_checksums_match_reference_tokenizer(spark, folder, table):
    reference_tokenizer = tokenizers.Tokenizer.from_file(
        get_tokenizer_path("word_bpe_49k.json")
    )
    expected = []
    for doc in table.to_pylist():
        ids = reference_tokenizer.encode(
            doc["text"] or "", add_special_tokens=False
        ).ids
        contents = (
            np.array(ids, "<u4").tobytes(),
            reference_tokenizer.decode(ids, False).encode(),
        )
        digests = [hashlib.sha256(content).hexdigest() for content in contents]
        expected.append((doc["doc_id"], len(ids), *digests))
    assert sorted(queries.compute_token_checksums(spark, folder).collect()) == sorted(
        expected
    )


def test_likelihood_baseline_matches_sql_and_model_score_is_in_range(
    spark, folder, table, tmp_path
):
    held_out_mask = [
        assign_fold(doc_id, 5) == 1 for doc_id in table["doc_id"].to_pylist()
    ]
    pq.write_table(
        table.append_column("held_out", [held_out_mask]), tmp_path / "documents.parquet"
    )
    expected = run_sql(queries_sql.UNIGRAM_BASELINE_SQL, str(tmp_path))
    actual = queries.compute_text_likelihoods(spark, folder).toArrow()
    assert_same_rows(actual.select(expected.column_names), expected)
    held_out_pdf = actual.filter(actual["held_out"]).to_pandas()
    assert len(held_out_pdf) == sum(held_out_mask)
    assert -3 < held_out_pdf["score"].sum() / (held_out_pdf["n_subwords"] + 1).sum() < 0
