"""Encode and decode BPE token ids using an automaton built from a tokenizer's merges.

The tokenizer is loaded from a ``tokenizers`` library file and produces the same ids as that
library. The file must describe a byte-level BPE with an end-of-word suffix that lowercases its
input and drops whitespace. The library itself is used only to normalise and pre-tokenize words
outside Latin-1, where the result depends on its Unicode tables.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Regex, normalizers, pre_tokenizers

from siterank.llm.arrays import (
    flatten,
    to_list_array,
    lengths_to_offsets,
    pack_binary,
    concat_ranges,
    unpack_binary,
)
from siterank.llm.bpe_automaton import WORD_END, TokenAutomaton
from siterank.llm.tasks import with_computed_columns
from siterank.llm.words import not_space, split_words

# Words are deduplicated within each chunk before encoding, so larger chunks save more work.
_CHUNK_BYTES = 4 << 20
_NON_VISIBLE_LATIN_1_PATTERN = r"[^\x21-\x7E\xA1-\xFF]"
_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]

RaggedArray = tuple[np.ndarray, np.ndarray]


def get_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory``, which defaults to $TOKENIZER_DIR."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


@cache
def load_tokenizer(path: str) -> Tokenizer:
    """Load and compile a tokenizer file. Only the driver needs access to the file."""
    return Tokenizer(json.loads(Path(path).read_text(encoding="utf-8")))


def encode(docs: DataFrame, tokenizer: Tokenizer, packed: bool = False) -> DataFrame:
    """Tokenize ``text`` without truncation, adding ``token_ids`` and ``n_tokens`` columns.

    The ids are an array or, if ``packed``, a binary value of little-endian unsigned 32-bit
    integers. Null text is treated as empty. Special tokens in the text are recognised, but none
    are added. All rows are preserved, and existing columns with either name are replaced.
    """

    def encode_batch(texts: pa.Array) -> tuple:
        ids, offsets = tokenizer.encode(texts)
        return (
            pack_binary(ids.astype("<u4"), offsets)
            if packed
            else to_list_array(ids, offsets)
        ), np.diff(offsets)

    schema = f"token_ids {'binary' if packed else 'array<int>'}, n_tokens long"
    return with_computed_columns(docs, ["text"], encode_batch, schema, _CHUNK_BYTES)


def decode(df: DataFrame, tokenizer: Tokenizer, readable: bool = False) -> DataFrame:
    """Decode array or packed ``token_ids`` from :func:`encode`, adding or replacing ``decoded``.

    Raw vocabulary tokens are joined with spaces. If ``readable``, the result is instead the
    normalised words, each followed by a space. Nulls count as empty, and unknown ids are skipped.
    """

    def decode_batch(array: pa.Array) -> list:
        return [tokenizer.decode(*token_ids(array), readable)]

    return with_computed_columns(df, ["token_ids"], decode_batch, "decoded string")


def token_ids(array: pa.Array) -> RaggedArray:
    """Convert array or packed ids from :func:`encode` to a flat array with offsets."""
    return (
        flatten(array)
        if pa.types.is_nested(array.type)
        else unpack_binary(array, "<u4")
    )


class Tokenizer:
    """A batch encoder and decoder configured by ``spec``, a parsed tokenizer file."""

    def __init__(self, spec: dict):
        self._pattern = _get_split_pattern(spec)
        self._normalizer = normalizers.Sequence(
            [normalizers.NFC(), normalizers.Lowercase()]
        )
        self._splitter = pre_tokenizers.Split(
            Regex(self._pattern), "removed", invert=True
        )
        special_tokens = {
            token["content"]: token["id"] for token in spec["added_tokens"]
        }
        if any(
            len(self._pieces(token)) < 2 or token.split() != [token]
            for token in special_tokens
        ):
            raise ValueError(
                "A special token must hold no white space and be no ordinary word"
            )
        self._specials = [
            re.escape(token) for token in sorted(special_tokens, key=len, reverse=True)
        ]

        vocab = spec["model"]["vocab"]
        suffix = spec["model"]["end_of_word_suffix"]
        char_to_byte = {
            character: byte for byte, character in enumerate(_bytes_to_unicode())
        }
        base_tokens = {
            vocab[character]: (byte,) for character, byte in char_to_byte.items()
        }
        base_tokens |= {
            vocab[c + suffix]: (byte + WORD_END,) for c, byte in char_to_byte.items()
        }
        for token, token_id in special_tokens.items():
            *body, last = token.encode()
            base_tokens[token_id] = (*body, last + WORD_END)
        pairs = [
            m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]
        ]
        merges = [(vocab[u], vocab[v], vocab[u + v]) for u, v in pairs]
        self.automaton = TokenAutomaton(base_tokens, merges)

        id_to_token = {
            token_id: token for token, token_id in (vocab | special_tokens).items()
        }
        id_to_bytes = {
            token_id: token.encode() + b" "
            for token, token_id in special_tokens.items()
        }
        for token, token_id in vocab.items():
            body = bytes(
                char_to_byte[character] for character in token.removesuffix(suffix)
            )
            id_to_bytes.setdefault(token_id, body + b" " * token.endswith(suffix))
        self.size = max(id_to_token) + 1
        self._names = pa.array(
            [id_to_token.get(token_id, "") for token_id in range(self.size)]
        )
        self._texts = pa.array(
            [id_to_bytes.get(token_id, b"") for token_id in range(self.size)]
        )

    def encode(self, texts: pa.Array) -> RaggedArray:
        """Return the token ids of all texts as a flat array with offsets."""

        def encode_chunks(chunks: pa.Array) -> RaggedArray:
            return _encode_by_word(self._pre_split(chunks), encode_words)

        def encode_words(words: pa.Array) -> RaggedArray:
            return self.automaton.encode(*unpack_binary(words))

        return _encode_by_word(texts, encode_chunks)

    def decode(
        self, ids: np.ndarray, offsets: np.ndarray, readable: bool = False
    ) -> pa.Array:
        """Decode each sequence of token ids to a string; see :func:`decode`."""
        valid_indices = np.flatnonzero((ids >= 0) & (ids < self.size))
        ids = ids[valid_indices].astype(np.int32)
        offsets = np.searchsorted(valid_indices, offsets)
        if not readable:
            return pc.binary_join(to_list_array(self._names.take(ids), offsets), " ")
        joined = pc.binary_join(to_list_array(self._texts.take(ids), offsets), b"")
        return pa.array(
            [text.decode(errors="replace") for text in joined.to_pylist()], pa.string()
        )

    def _pre_split(self, chunks: pa.Array) -> pa.Array:
        """Normalise chunks that contain no ASCII whitespace and insert spaces between words."""
        use_fallback = pc.match_substring_regex(
            chunks, "|".join([_NON_VISIBLE_LATIN_1_PATTERN, *self._specials])
        )
        spaced = pc.replace_substring_regex(
            pc.utf8_lower(chunks), self._pattern, r"\0 "
        )
        replacements = [
            self._spaced(chunk) for chunk in chunks.filter(use_fallback).to_pylist()
        ]
        return pc.replace_with_mask(
            spaced, use_fallback, pa.array(replacements, pa.string())
        )

    def _spaced(self, chunk: str) -> str:
        parts = (
            re.split(f"({'|'.join(self._specials)})", chunk)
            if self._specials
            else [chunk]
        )
        parts[::2] = [" ".join(self._pieces(part)) for part in parts[::2]]
        return " ".join(parts)

    def _pieces(self, text: str) -> list[str]:
        normalized = self._normalizer.normalize_str(text)
        return [piece for piece, _ in self._splitter.pre_tokenize_str(normalized)]


def _encode_by_word(
    texts: pa.Array, encode_distinct: Callable[[pa.Array], RaggedArray]
) -> RaggedArray:
    """Encode each distinct word once, then reassemble the token ids for each text."""
    words = split_words(texts)
    word_bytes = pack_binary(
        words.data[not_space(words.data)], lengths_to_offsets(words.ends - words.starts)
    )
    dict_array = word_bytes.view(pa.string()).dictionary_encode()
    ids, offsets = encode_distinct(dict_array.dictionary)
    indices = dict_array.indices.to_numpy().astype(np.intp)
    lengths = np.diff(offsets).take(indices)
    return (
        ids.take(concat_ranges(offsets.take(indices), lengths)),
        lengths_to_offsets(lengths)[words.offsets],
    )


def _get_split_pattern(spec: dict) -> str:
    """Return the pre-tokenizer regex, or raise ``ValueError`` if the tokenizer is unsupported."""
    model = spec["model"]
    unsupported_options = ("dropout", "continuing_subword_prefix", "ignore_merges")
    unsupported_flags = ("single_word", "normalized")
    match spec:
        case {
            "normalizer": {"normalizers": steps},
            "pre_tokenizer": {
                "pretokenizers": [
                    {
                        "pattern": {"Regex": pattern},
                        "behavior": "Removed",
                        "invert": True,
                    },
                    {
                        "type": "ByteLevel",
                        "add_prefix_space": False,
                        "use_regex": False,
                    },
                ]
            },
            "model": {"type": "BPE", "end_of_word_suffix": str()},
        } if (
            steps == _NORMALIZERS
            and not any(map(model.get, unsupported_options))
            and not any(
                token[flag]
                for token in spec["added_tokens"]
                for flag in unsupported_flags
            )
        ):
            return pattern
    raise ValueError(
        "Only lower-casing, byte-level BPE with an end-of-word mark is supported"
    )


def _bytes_to_unicode() -> list[str]:
    """Map each byte to a vocabulary character: itself if visible, else the next free code point."""
    unused_chars = map(chr, range(256, 512))
    return [
        c if c.isprintable() and c != " " else next(unused_chars)
        for c in map(chr, range(256))
    ]
