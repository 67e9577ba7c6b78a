"""Apply revised town records, which the standard ranking ignores, and recompute the ranking."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siterank.jobs.ranking import publish_ranking
from siterank.operators.dedupe import get_first_per_key, get_last_per_key
from siterank.plans import ranking, scenarios
from siterank.runtime.concurrency import run_concurrently
from siterank.runtime.files import join_path
from siterank.runtime.workspace import checkpoint_with_aggregates
from siterank.settings import TOP_N, RankingModel
from siterank.sources.inputs import Inputs
from siterank.sources.keyed_table import KeyedTable
from siterank.sources.schemas import (
    LINE_NO,
    RANKING_INPUTS,
    TOWN_CODE,
    TOWN_DROUGHT,
    TOWN_INDICATORS,
)


def apply_revisions(
    inputs: Inputs,
    output: str,
    top_n: int = TOP_N,
    model: RankingModel = RankingModel(),
) -> DataFrame:
    """Upsert revisions into the stored town tables and publish the resulting ranking.

    The tables are persisted in ``stored/`` under ``output``. Returns each section's change in
    score and rank relative to the standard ranking, which uses the first record for each town.
    """
    sections, indicators, drought, regions = inputs.read_all(*RANKING_INPUTS)

    def build_baseline() -> DataFrame:
        scored = ranking.score_sections(sections, indicators, drought, regions, model)
        return ranking.rank_all(scored.select(ranking.SECTION, ranking.SCORE))

    def get_stored_table(name: str) -> KeyedTable:
        return KeyedTable(inputs.spark, join_path(output, "stored", name), TOWN_CODE)

    def publish_revised() -> DataFrame:
        town_tables = run_concurrently(
            inputs.spark,
            lambda: upsert_lines(get_stored_table(TOWN_INDICATORS.name), indicators),
            lambda: upsert_lines(get_stored_table(TOWN_DROUGHT.name), drought),
        )
        scored = ranking.score_sections(sections, *town_tables, regions, model)
        return publish_ranking(scored, output, top_n).ranking

    return scenarios.compare_rankings(
        *run_concurrently(inputs.spark, build_baseline, publish_revised), top_n
    )


def upsert_lines(table: KeyedTable, df: DataFrame) -> DataFrame:
    """Upsert the latest record per key, by line number, and return the table's contents.

    A new table is initialised with the first record per key. Records that are not newer than the
    stored row are ignored, so the upsert is idempotent: reapplying the same input writes nothing.
    """
    if not table.exists():
        table.replace(get_first_per_key(df, table.keys))
    stored = table.read().alias("stored")
    latest = get_last_per_key(df, table.keys).alias("latest")
    keys_match = [
        F.col(f"stored.{key}").eqNullSafe(F.col(f"latest.{key}")) for key in table.keys
    ]
    is_up_to_date = F.col(f"stored.{LINE_NO}") >= F.col(f"latest.{LINE_NO}")
    revisions, metrics = checkpoint_with_aggregates(
        latest.join(stored, [*keys_match, is_up_to_date], "left_anti"),
        revisions=F.count("*"),
    )
    if metrics["revisions"]:
        table.upsert(revisions)
    return table.read()
