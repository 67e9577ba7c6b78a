"""Encode conversations as token ids and loss masks for fine-tuning, and decode them again.

Each turn has five segments: an opening marker, the role, a separator, the text and a closing
marker. Roles and texts are tokenized separately and the markers are inserted as reserved ids, so
content cannot inject a marker or merge with an adjacent segment. The loss mask is computed from
prefix sums of the segment lengths. Control strings in the content are also escaped, so the rendered
text is safe for downstream tools to re-tokenize.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siterank.llm.arrays import (
    flatten,
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
)
from siterank.llm.tasks import with_computed_columns
from siterank.operators.joins import skew_aware_join, checkpoint_with_size
from siterank.operators.ordering import number_rows
from siterank.runtime.session import get_shuffle_partitions

# Pre-tokenization regex used by the public byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Longer runs are split, as the encoder's time or stack usage grows steeply with run length.
_MAX_RUN_LENGTH = 4_096
_LONG_RUN_PATTERN = re.compile(
    rf"(?<!\S)\S{{{_MAX_RUN_LENGTH},}}|(?<!\s)\s{{{_MAX_RUN_LENGTH},}}"
)
_TURN_BATCH_SIZE = 1 << 14
_ENCODED_SCHEMA = "input_ids array<int>, loss_mask array<boolean>, text string"
_DECODED_SCHEMA = "turns array<struct<role: string, text: string>>, loss_text string"


@dataclass(frozen=True)
class ChatTemplate:
    """Defines how turns are delimited and which of them contribute to the loss.

    Attributes:
        markers: The opening marker, role separator and closing marker of a turn. They are assigned
            the three ids following the last vocabulary id.
        other_controls: Additional control strings that must be escaped in content.
        trained_roles: The roles whose text is included in the loss mask.
        train_on_close: Whether the loss mask also includes the closing marker of those turns.
    """

    markers: tuple[str, str, str] = ("<turn>", "<says>", "</turn>")
    other_controls: tuple[str, ...] = ("<|endoftext|>", "###")
    trained_roles: tuple[str, ...] = ("assistant",)
    train_on_close: bool = False

    def __post_init__(self):
        controls = (*self.markers, *self.other_controls)
        if any(len(control) < 2 or "\\" in control for control in controls):
            raise ValueError(
                "A control string needs two characters and may hold no backslash"
            )

    def escape(self, content: str) -> str:
        """Double each backslash and insert one after the first character of each control string."""
        return self._hazard.sub(r"\g<0>\\", content)

    @staticmethod
    def unescape(content: str) -> str:
        """Reverse :meth:`escape`."""
        return re.sub(r"(?s)\\(.)", r"\1", content)

    @cached_property
    def _hazard(self) -> re.Pattern:
        controls = (*self.markers, *self.other_controls)
        patterns = [
            f"{re.escape(control[0])}(?={re.escape(control[1:])})"
            for control in controls
        ]
        return re.compile("|".join([r"\\", *patterns]))


class ChatCodec:
    """Encodes and decodes chats using a template and a byte-level ``tiktoken`` rank file."""

    def __init__(
        self,
        path: str,
        template: ChatTemplate = ChatTemplate(),
        pattern: str = SPLIT_PATTERN,
    ):
        lines = map(bytes.split, Path(path).read_bytes().splitlines())
        tokens = {int(rank): base64.b64decode(token) for token, rank in lines}
        self.template = template
        self._pattern = pattern
        self.first_marker = max(tokens) + 1
        vocab = [
            *map(tokens.get, range(self.first_marker)),
            *map(str.encode, template.markers),
        ]
        self._labels = pa.array(vocab, pa.binary())

    def assemble(self, conversations: pa.Array) -> tuple[pa.Array, pa.Array, pa.Array]:
        """Return the token ids, loss mask and rendered text for each list of turns."""
        roles, texts = (
            field.to_pylist() for field in pc.list_flatten(conversations).flatten()
        )
        open_id, separator_id, close_id = (
            self.first_marker + np.arange(3, dtype=np.int32)[:, None]
        )
        role_ids = {role: self._encode(role) for role in set(roles)}
        segments = [
            segment
            for role, text in zip(roles, texts)
            for segment in (
                open_id,
                role_ids[role],
                separator_id,
                self._encode(text),
                close_id,
            )
        ]
        ids = np.concatenate(segments)
        starts = lengths_to_offsets([len(s) for s in segments])

        trained = 5 * np.flatnonzero(
            [role in self.template.trained_roles for role in roles]
        )
        mask_deltas = np.zeros(len(ids) + 1, np.int8)
        mask_deltas[starts[trained + 3]] += 1
        mask_deltas[starts[trained + 4 + self.template.train_on_close]] -= 1
        mask = np.cumsum(mask_deltas[:-1]) > 0

        offsets = starts[
            5 * lengths_to_offsets(pc.list_value_length(conversations).to_numpy())
        ]
        return (
            to_list_array(ids, offsets),
            to_list_array(mask, offsets),
            self._spell(ids, offsets[:-1], offsets[1:]),
        )

    def read(
        self, input_ids: pa.Array, loss_mask: pa.Array
    ) -> tuple[pa.Array, pa.Array]:
        """Decode each row into its turns and the content its loss mask selects, both unescaped."""
        (ids, offsets), (mask, _) = flatten(input_ids), flatten(loss_mask)
        starts, seps, ends = (
            np.flatnonzero(ids == self.first_marker + i) for i in range(3)
        )
        fields = [
            self._content(ids, starts + 1, seps),
            self._content(ids, seps + 1, ends),
        ]
        turns = pa.StructArray.from_arrays(fields, ["role", "text"])

        loss_positions = np.flatnonzero(mask & (ids < self.first_marker))
        loss_offsets = np.searchsorted(loss_positions, offsets)
        loss_text = self._content(
            ids[loss_positions], loss_offsets[:-1], loss_offsets[1:]
        )
        return to_list_array(turns, np.searchsorted(starts, offsets)), loss_text

    @cached_property
    def _encoding(self) -> tiktoken.Encoding:
        tokens = self._labels[: self.first_marker].to_numpy(zero_copy_only=False)
        ranks = {token: rank for rank, token in enumerate(tokens) if token}
        return tiktoken.Encoding(
            "chat", pat_str=self._pattern, mergeable_ranks=ranks, special_tokens={}
        )

    def _encode(self, content: str) -> np.ndarray:
        ids = []
        for chunk in _split_long_runs(self.template.escape(content)):
            ids += self._encoding.encode_ordinary(chunk)
        return np.array(ids, np.int32)

    def _spell(self, ids: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        tokens = self._labels.take(ids[concat_ranges(starts, ends - starts)])
        return pc.binary_join(
            to_list_array(tokens, lengths_to_offsets(ends - starts)), b""
        ).cast(pa.string())

    def _content(
        self, ids: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> pa.Array:
        escaped = self._spell(ids, starts, ends).to_pylist()
        return pa.array(
            [self.template.unescape(content) for content in escaped], pa.string()
        )


def format_chats(
    turns: DataFrame, codec: ChatCodec, turns_per_row: int = 1_024
) -> DataFrame:
    """Group rows of ``conv_id``, ``turn``, ``role`` and ``text`` into encoded conversations.

    Turns are ordered by ``turn``, nulls last, with ties broken by role and text. Duplicate rows are
    kept as separate turns. A null role or text is treated as empty, rows with a null ``conv_id``
    form one conversation, and other columns are ignored. A conversation with more than
    ``turns_per_row`` turns is split into multiple rows, which are distributed across tasks.

    Returns:
        ``conv_id``, zero-based ``part``, ``n_turns``, ``input_ids``, ``loss_mask`` and ``text``.
    """
    content_cols = [
        F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text")
    ]
    turns = turns.select(
        "conv_id", F.isnull("turn").alias("unnumbered"), "turn", *content_cols
    )
    sort_cols = turns.columns[1:]
    sorted_turns = F.sort_array(F.collect_list(F.struct(*sort_cols)))
    conversations = (
        _assign_turn_parts(turns, sort_cols, turns_per_row)
        .repartition(get_shuffle_partitions(turns.sparkSession), "conv_id", "part")
        .groupBy("conv_id", "part")
        .agg(
            F.count("*").alias("n_turns"),
            F.transform(
                sorted_turns, lambda turn: turn.dropFields(*sort_cols[:2])
            ).alias("turns"),
        )
    )
    encoded = with_computed_columns(
        conversations, ["turns"], codec.assemble, _ENCODED_SCHEMA, _TURN_BATCH_SIZE
    )
    return encoded.drop("turns")


def decode_chats(formatted: DataFrame, codec: ChatCodec) -> DataFrame:
    """Decode the output of :func:`format_chats`, adding ``turns`` and ``loss_text`` columns."""
    return with_computed_columns(
        formatted, ["input_ids", "loss_mask"], codec.read, _DECODED_SCHEMA
    )


def _assign_turn_parts(
    turns: DataFrame, sort_cols: list[str], turns_per_row: int
) -> DataFrame:
    """Add a ``part`` column. Only turns in oversized conversations need row numbers."""
    turn_counts = turns.groupBy("conv_id").count()
    oversized = checkpoint_with_size(
        turn_counts.filter(F.col("count") > turns_per_row).select("conv_id")
    )
    default_part = F.lit(0).cast("long")
    if not oversized.count:
        return turns.withColumn("part", default_part)

    def join_on_conv_id(left: DataFrame, right, how: str) -> DataFrame:
        salted = left.withColumn("dealer", F.xxhash64(*left.columns))
        result = skew_aware_join(
            salted, right, ["conv_id"], row_id="dealer", how=how, null_safe=True
        )
        return result.drop("dealer")

    numbered = number_rows(
        join_on_conv_id(turns, oversized, "left_semi"),
        ["conv_id", *sort_cols],
        "number",
    )
    first_row_numbers = numbered.groupBy("conv_id").agg(F.min("number").alias("first"))
    part = F.expr(f"(number - first) div {turns_per_row}").alias("part")
    split_turns = join_on_conv_id(numbered, first_row_numbers, "left").select(
        *turns.columns, part
    )
    return (
        join_on_conv_id(turns, oversized, "left_anti")
        .withColumn("part", default_part)
        .union(split_turns)
    )


def _split_long_runs(content: str) -> Iterator[str]:
    start = 0
    for run in (
        _LONG_RUN_PATTERN.finditer(content) if len(content) > _MAX_RUN_LENGTH else ()
    ):
        for end in range(run.start() + _MAX_RUN_LENGTH, run.end(), _MAX_RUN_LENGTH):
            yield content[start:end]
            start = end
    yield content[start:]
