"""Compare the BPE automaton with sequential merges, and the tokenizer with `tokenizers`."""

from __future__ import annotations

import random
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from siterank.llm import bpe
from siterank.llm.arrays import unpack_binary
from siterank.llm.bpe_automaton import WORD_END, TokenAutomaton
from siterank.llm.queries import load_word_tokenizer
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_as_dict, make_df

ATOMS = {0: (0,), 1: (1,), 2: (WORD_END,), 3: (WORD_END + 1,)}
FRAGMENTS = st.sampled_from(
    ["'s", "'LL", " ", "</w>", "<|endoftext|>", "<|ENDOFTEXT|>", "Σ", "́"]
)


def generate_random_merges(rng):
    non_final_tokens, merges = [0, 1], {}
    while len(merges) < 14:
        pair = rng.choice(non_final_tokens), rng.choice(
            [*non_final_tokens, *range(4 + len(merges))]
        )
        if pair not in merges:
            merges[pair] = 4 + len(merges)
            non_final_tokens += [merges[pair]] * (pair[1] in non_final_tokens)
    return [(*pair, merged) for pair, merged in merges.items()]


def apply_reference_merges(word, merges):
    tokens = [*word[:-1], word[-1] + 2]
    for left, right, merged in merges:
        for i in range(len(tokens)):
            if tokens[i : i + 2] == [left, right]:
                tokens[i : i + 2] = [merged]
    return tokens


@pytest.mark.parametrize("seed", range(25))
def test_automaton_matches_reference_merges(seed):
    merges = generate_random_merges(random.Random(seed))
    automaton = TokenAutomaton(ATOMS, merges)
    words = [
        bytes(word)
        for length in range(1, 10)
        for word in product((0, 1), repeat=length)
    ]
    ids, offsets = automaton.encode(*unpack_binary(pa.array(words)))
    for word, actual in zip(words, np.split(ids, offsets[1:])):
        expected = apply_reference_merges(word, merges)
        partially_merged = apply_reference_merges(word, merges[:5])
        assert actual.tolist() == expected and automaton.accepts(actual)
        assert automaton.accepts(np.array(partially_merged)) == (
            partially_merged == expected
        )


def test_rejects_invalid_merges_and_unsupported_tokenizers():
    with pytest.raises(ValueError, match="earlier"):
        TokenAutomaton(ATOMS, [(0, 5, 4), (0, 1, 5)])
    with pytest.raises(ValueError, match="end-of-word"):
        bpe.load_tokenizer(bpe.get_tokenizer_path("byte_bpe_50k.json"))


@pytest.fixture(scope="module")
def library():
    return tokenizers.Tokenizer.from_file(bpe.get_tokenizer_path("word_bpe_49k.json"))


def assert_matches_library(library, texts):
    expected = [
        encoding.ids
        for encoding in library.encode_batch(texts, add_special_tokens=False)
    ]
    ids, offsets = load_word_tokenizer().encode(pa.array(texts, pa.string()))
    assert [
        ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])
    ] == expected
    decoded = library.decode_batch(expected, skip_special_tokens=False)
    assert load_word_tokenizer().decode(ids, offsets).to_pylist() == decoded


@settings(deadline=None)
@given(st.lists(st.lists(FRAGMENTS | st.text(max_size=6)).map("".join)))
def test_matches_library_on_arbitrary_text(library, texts):
    assert_matches_library(library, texts)


def test_matches_library_on_all_latin_1_pairs(library):
    latin_chars = [chr(code) for code in range(256)]
    assert_matches_library(
        library, [" ".join(a + b for b in latin_chars) for a in latin_chars]
    )


@pytest.mark.parametrize("packed", [False, True])
def test_spark_encode_and_decode_handle_edge_cases(spark, library, packed):
    texts = [
        *EDGE_CASE_TEXTS,
        "ab" * 3_000,
        generate_text(random.Random(1), 40_000, "xc"),
        "one",
    ]
    docs = with_conflicting_columns(
        documents(spark, texts), ["token_ids", "n_tokens", "decoded"]
    )
    round_trip_df = bpe.decode(
        bpe.encode(docs, load_word_tokenizer(), packed), load_word_tokenizer()
    )
    assert round_trip_df.columns == docs.columns
    for row in round_trip_df.collect():
        ids = library.encode(texts[row["doc_id"]] or "", add_special_tokens=False).ids
        assert row["token_ids"] == (np.array(ids, "<u4").tobytes() if packed else ids)
        assert (row["n_tokens"], row["decoded"]) == (
            len(ids),
            library.decode(ids, False),
        )


def test_readable_decoding_and_empty_input(spark, library):
    ids = [-1, *library.encode("Añón's  漢<|endoftext|>").ids, 10**6]
    encoded_df = make_df(spark, "id int, token_ids array<int>", [(0, ids), (1, None)])
    decoded = collect_as_dict(
        bpe.decode(encoded_df, load_word_tokenizer(), readable=True), "id", "decoded"
    )
    assert decoded == {0: "añón 's 漢 <|endoftext|> ", 1: ""}
    assert bpe.encode(documents(spark, []), load_word_tokenizer()).collect() == []
