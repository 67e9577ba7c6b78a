"""Aggregate hashed keys across a corpus and return the results to the documents containing them.

A corpus has about as many windows or shingles as words, so one row for each would be several times
the size of the text. Instead, documents are hash-partitioned into blocks of a few megabytes. Each
block pre-aggregates its keys and sends them in packed requests to the buckets that own them. Each
bucket merges its requests and responds to every block with the results for that block's keys. Even
a hot key costs only one entry per block.

With millions of buckets, a block would have one key per bucket, and a hot key's bucket would get
requests from millions of blocks. At that scale, requests are routed through relays. Given n blocks,
a relay merges the requests from sqrt(n) blocks to sqrt(n) buckets and routes the responses back.
This adds two shuffles and gives the same results, but limits fan-in and fan-out to sqrt(n).

All passes over the blocks in one plan reuse the same shuffle, and all routing is by hash, so a
retried task produces the same output.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from siterank.llm.tally import (
    BUNDLE_SCHEMA,
    MESSAGE_SCHEMA,
    BucketedEntries,
    KeyAggregator,
)
from siterank.llm.tasks import ROW_BYTES
from siterank.runtime.session import get_shuffle_partitions

BLOCK_BYTES = 8 << 20
# Up to this many blocks, a direct message still holds about 20 keys, so relays are not worthwhile.
DIRECT_BLOCKS = 1 << 16

BlockProcessor = Callable[[pa.Table, pa.Table], Sequence]
EntryBuilder = Callable[[pa.Table, pa.Table | None], BucketedEntries]


class DocumentBlocks:
    """Documents hash-partitioned by ``doc_id`` and ``text`` into blocks of roughly equal size.

    With ``by_id``, only ``doc_id`` is hashed, so rows with the same id are in the same block.
    """

    def __init__(self, docs: DataFrame, by_id: bool = False):
        # Rename passthrough columns by position to avoid name collisions.
        self._names = {
            name if name in ("doc_id", "text") else f"other_{index}": name
            for index, name in enumerate(docs.columns)
        }
        df = docs.toDF(*self._names)
        self._carried = df.drop("text").schema.toNullable()
        num_bytes = (
            df.agg(F.sum(F.zeroifnull(F.octet_length("text")) + ROW_BYTES)).first()[0]
            or 1
        )
        self.tasks = get_shuffle_partitions(df.sparkSession)
        self.count = self.tasks * math.ceil(num_bytes / BLOCK_BYTES / self.tasks)
        partition_hash = F.xxhash64("doc_id") if by_id else F.xxhash64("doc_id", "text")
        block_id = F.pmod(partition_hash, F.lit(self.count)).cast("int")
        self._grouped = self._grouped_by(df.withColumn("block", block_id), "block")

    def name_of(self, column: str) -> str:
        """Return the internal name used for an input column inside the blocks."""
        return next(
            internal for internal, original in self._names.items() if original == column
        )

    def map(
        self, func: BlockProcessor, schema: str | StructType, responses: DataFrame
    ) -> DataFrame:
        """Apply ``func`` to each block and its responses, returning rows with ``schema``."""
        struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        arrow_schema = to_arrow_schema(struct)

        def run(block, block_responses):
            return pa.table(list(func(block, block_responses)), schema=arrow_schema)

        return self._grouped.cogroup(self._grouped_by(responses, "block")).applyInArrow(
            run, struct
        )

    def annotate(
        self, func: BlockProcessor, schema: str, responses: DataFrame
    ) -> DataFrame:
        """Like :meth:`map`, but keep the input columns. ``func`` must return one row per input row.

        New columns replace those with the same name. ``text`` is dropped unless in ``schema``.
        """
        new_schema = StructType.fromDDL(schema)
        passthrough = [
            f
            for f in self._carried
            if self._names[f.name].lower() not in new_schema.names
        ]
        passthrough_names = [field.name for field in passthrough]
        result = self.map(
            lambda block, response: [
                *block.select(passthrough_names).columns,
                *func(block, response),
            ],
            StructType([*passthrough, *new_schema]),
            responses,
        )
        output_names = {
            name: self._names[name] for name in self._names if name in result.columns
        }
        output_names.update({name: name for name in new_schema.names})
        return result.select(*output_names).toDF(*output_names.values())

    def ask(
        self,
        aggregator: KeyAggregator,
        func: EntryBuilder,
        responses: DataFrame | None = None,
    ) -> DataFrame:
        """Resolve the key requests that ``func`` builds from each block and its prior responses."""
        use_relays = self.count > DIRECT_BLOCKS
        fanout, schema = (
            (math.isqrt(self.count) + 1, BUNDLE_SCHEMA)
            if use_relays
            else (1, MESSAGE_SCHEMA)
        )

        def build_requests(block, block_responses):
            return func(block, block_responses).packed(
                block["block"][0].as_py(), fanout
            )

        if responses is None:
            requests = self._grouped.applyInArrow(
                lambda block: build_requests(block, None), schema
            )
        else:
            requests = self.map(
                lambda block, prior: build_requests(block, prior).columns,
                schema,
                responses,
            )
        if use_relays:
            return self._through_relays(aggregator, requests, fanout)
        return self._from_buckets(aggregator, requests)

    def _from_buckets(
        self, aggregator: KeyAggregator, requests: DataFrame
    ) -> DataFrame:
        buckets = self._grouped_by(requests, "bucket")
        return buckets.applyInArrow(
            lambda bucket: aggregator.answer(bucket), MESSAGE_SCHEMA
        )

    def _through_relays(
        self, aggregator: KeyAggregator, bundles: DataFrame, fanout: int
    ) -> DataFrame:
        relay_id = F.expr(f"int(block - block % {fanout} + bucket div {fanout})")
        relays = self._grouped_by(bundles.withColumn("relay", relay_id), "relay")
        merged = relays.applyInArrow(
            lambda group: aggregator.merge(group).packed(group["relay"][0].as_py()),
            MESSAGE_SCHEMA,
        )
        responses = self._grouped_by(self._from_buckets(aggregator, merged), "block")
        return relays.cogroup(responses).applyInArrow(
            lambda group, response: aggregator.hand_back(group, response, fanout),
            BUNDLE_SCHEMA,
        )

    def _grouped_by(self, df: DataFrame, id_column: str):
        return df.repartitionById(self.tasks, id_column).groupBy(id_column)
