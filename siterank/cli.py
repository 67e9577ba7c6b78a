"""Score and rank places from water quality, drought and census data."""

from __future__ import annotations

import argparse
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import datetime

from siterank.jobs import (
    drought,
    gap_fill,
    geocoding,
    quality,
    ranking,
    rebuild,
    revisions,
)
from siterank.plans.ranking import RANK, SCORE, SECTION
from siterank.queries.catalog import discover_queries
from siterank.runtime.session import build_session
from siterank.settings import (
    INDICATOR_WEIGHTS,
    TOP_N,
    DroughtModel,
    RankingModel,
    Zone,
    ZoneMap,
)
from siterank.sources import schemas
from siterank.sources.delimited import write_csv
from siterank.sources.inputs import Inputs
from siterank.sources.legal_limits import spanish_limits
from siterank.streaming import lab, levels

_LAB_STREAMS = {
    "limit-alerts": lab.LimitAlerts,
    "monthly-failures": lab.MonthlyFailures,
    "sample-compliance": lab.SampleCompliance,
    "water-quality": lab.WaterQuality,
}
_LEVEL_STREAMS = {
    "latest-levels": levels.LatestLevels,
    "storage-risk": levels.StorageRisk,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command. Invalid arguments and missing inputs exit with a message, not a traceback."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("siterank").setLevel(logging.INFO)
    try:
        args.run(
            Inputs(build_session(), args.input, dict(args.table), args.multiline), args
        )
    except (FileNotFoundError, ValueError) as exc:
        parser.exit(1, f"{parser.prog}: {exc}\n")


def _rank(inputs: Inputs, args: Namespace) -> None:
    """Rank all census sections and publish the full ranking and the top N."""
    ranked_df = ranking.rank_sites(
        inputs, args.output, args.top, _build_ranking_model(args)
    ).ranking
    ranked_df.select(RANK, SECTION, "municipio", "ccaa", SCORE).show(10, truncate=False)


def _top(inputs: Inputs, args: Namespace) -> None:
    """Write only the top N sections to a single CSV file."""
    ranking.top_sections(inputs, args.output, args.top, _build_ranking_model(args))


def _audit(inputs: Inputs, args: Namespace) -> None:
    """Audit the published ranking in the input directory."""
    summary_df = ranking.audit_ranking(
        inputs.spark, args.input, args.output, _build_ranking_model(args)
    )
    summary_df.show(vertical=True)


def _revise_ranking(inputs: Inputs, args: Namespace) -> None:
    """Apply later rows in the town tables as revisions and publish the updated ranking."""
    rank_changes_df = revisions.apply_revisions(
        inputs, args.output, args.top, _build_ranking_model(args)
    )
    rank_changes_df.groupBy("top_change").count().show()


def _score_quality(inputs: Inputs, args: Namespace) -> None:
    """Score each town's tap water quality from the lab export."""
    quality.score_quality(inputs, args.output)


def _write_limits(inputs: Inputs, args: Namespace) -> None:
    """Write Spain's drinking-water limits as a parameter_limits table."""
    write_csv(
        spanish_limits(inputs.spark), schemas.PARAMETER_LIMITS.csv_in(args.output)
    )


def _validate_export(inputs: Inputs, args: Namespace) -> None:
    """Quarantine invalid rows from the lab export."""
    quality.screen_export(inputs, args.output).groupBy("outcome").sum("lines").show()


def _validate_archive(inputs: Inputs, args: Namespace) -> None:
    """Quarantine malformed rows from the sample archive."""
    quality.screen_archive(inputs, args.output)


def _merge_history(inputs: Inputs, args: Namespace) -> None:
    """Upsert the lab export's samples into the sample history table."""
    quality.merge_sample_history(inputs, args.output)


def _score_drought(inputs: Inputs, args: Namespace) -> None:
    """Compute town drought scores from station and reservoir data."""
    drought.score_drought(inputs, args.output, _build_drought_model(args))


def _geocode_drought(inputs: Inputs, args: Namespace) -> None:
    """Geocode stations and reservoirs by name, then compute town drought scores."""
    cache_paths = args.station_cache, args.cache
    drought.geocode_and_score(
        inputs, args.output, *cache_paths, _build_drought_model(args)
    )


def _geocode(inputs: Inputs, args: Namespace) -> None:
    """Geocode the names in a file and add them to the lookup cache."""
    if args.names == schemas.RESERVOIR_LEVELS.name:
        names_table = schemas.RESERVOIR_LEVELS
    else:
        names_table = schemas.Table("names", {args.column: "string"})
        inputs = inputs.with_paths(names=args.names)
    geocoding.geocode(inputs, names_table, args.column, args.cache, args.reservoirs)


def _retry_lookups(inputs: Inputs, args: Namespace) -> None:
    """Retry the cache's failed lookups against the current gazetteer."""
    geocoding.retry_failed(inputs, args.cache, args.reservoirs)


def _fill_gaps(inputs: Inputs, args: Namespace) -> None:
    """Impute water quality for towns with no lab results."""
    gap_fill.fill_quality(inputs, args.output)


def _validate_gap_fill(inputs: Inputs, args: Namespace) -> None:
    """Cross-validate the imputation model on held-out towns."""
    gap_fill.validate_model(inputs, args.output).orderBy("fold").show()


def _rebuild(inputs: Inputs, args: Namespace) -> None:
    """Rebuild the ranking's town tables from the raw exports."""
    rebuild.rebuild_town_tables(
        inputs, args.output, args.cache, drought_model=_build_drought_model(args)
    )


def _rank_from_raw(inputs: Inputs, args: Namespace) -> None:
    """Run the full pipeline from the raw exports to the published ranking."""
    models = {
        "model": _build_ranking_model(args),
        "drought_model": _build_drought_model(args),
    }
    run_pipeline = (
        rebuild.rank_from_raw_filled if args.fill_gaps else rebuild.rank_from_raw
    )
    run_pipeline(inputs, args.output, args.cache, args.top, **models)


def _verify(inputs: Inputs, args: Namespace) -> None:
    """Check whether the raw exports reproduce the published town tables."""
    model = _build_drought_model(args)
    rebuild.verify_rebuilt_towns(inputs, args.output, args.cache, drought_model=model)


def _stream(inputs: Inputs, args: Namespace) -> None:
    """Run a streaming job that processes new files in an export directory."""
    source_table = (
        schemas.LAB_READINGS if args.job in _LAB_STREAMS else schemas.RESERVOIR_LEVELS
    )
    if args.job in _LAB_STREAMS:
        job = _LAB_STREAMS[args.job](
            *inputs.read_all(schemas.PARAMETER_LIMITS), args.output
        )
    elif args.job in _LEVEL_STREAMS:
        job = _LEVEL_STREAMS[args.job](inputs.spark, args.output)
    elif args.cache:
        job = levels.ReservoirGeocoder(
            *inputs.read_all(schemas.GAZETTEER), args.output, args.cache
        )
    else:
        raise ValueError(f"The {args.job} stream needs --cache")
    job.start(
        inputs.stream(source_table, args.files_per_batch), args.every
    ).awaitTermination()


def _run_query(inputs: Inputs, args: Namespace) -> None:
    """Run a predefined query on the input directory and print the result or save it as Parquet."""
    result_df = discover_queries()[args.name](inputs.spark, args.input)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(truncate=False)


def _build_ranking_model(args: Namespace) -> RankingModel:
    return RankingModel(
        INDICATOR_WEIGHTS | {name: float(weight) for name, weight in args.weight}
    )


def _build_drought_model(args: Namespace) -> DroughtModel:
    zones = ZoneMap(tuple(args.zone or ZoneMap.boxes), args.default_zone)
    return DroughtModel(
        timescale_prefix=args.timescale_prefix,
        escalate=args.escalate,
        levels_since=args.since,
        radii_km=tuple(args.radii),
        zones=zones,
    )


def _parse_key_value(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, not {text}")
    return name, value


def _parse_table_path(text: str) -> tuple[str, str]:
    name, path = _parse_key_value(text)
    if name not in [table.name for table in schemas.ALL_INPUTS]:
        raise argparse.ArgumentTypeError(f"there is no table {name}")
    return name, path


def _parse_zone(text: str) -> Zone:
    name, bbox = _parse_key_value(text)
    south, north, west, east = map(float, bbox.split(","))
    return Zone(name, lat=(south, north), lon=(west, east))


def _add_input_option(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--input", default=".", help="folder of <table>.csv or <table>.parquet"
    )


def _add_table_options(parser: ArgumentParser) -> None:
    _add_input_option(parser)
    parser.add_argument(
        "--table",
        type=_parse_table_path,
        action="append",
        default=[],
        metavar="NAME=PATH",
        help="take one table from another path",
    )
    parser.add_argument(
        "--multiline", action="store_true", help="CSV fields may span lines"
    )


def _add_output_option(parser: ArgumentParser) -> None:
    parser.add_argument("--output", required=True, help="folder for the results")


def _add_top_option(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--top", type=int, default=TOP_N, help="how many sections the top holds"
    )


def _add_weight_option(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--weight",
        type=_parse_key_value,
        action="append",
        default=[],
        metavar="INDICATOR=WEIGHT",
        help="change one weight; all six must still sum to 1",
    )


def _add_drought_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--radii",
        type=float,
        nargs="+",
        default=DroughtModel.radii_km,
        metavar="KM",
        help="increasing radii within which reservoirs are sought",
    )
    parser.add_argument(
        "--zone",
        type=_parse_zone,
        action="append",
        metavar="NAME=SOUTH,NORTH,WEST,EAST",
        help="a box that shares no reservoirs with the rest; replaces the Spanish boxes",
    )
    parser.add_argument(
        "--default-zone", default=ZoneMap.default, help="zone outside all boxes"
    )
    parser.add_argument(
        "--timescale-prefix",
        default=DroughtModel.timescale_prefix,
        help="what stands before the months in the stations' headers, if anything does",
    )
    parser.add_argument(
        "--escalate", action="store_true", help="multiply severe intensities"
    )
    parser.add_argument(
        "--since",
        type=datetime.fromisoformat,
        default=DroughtModel.levels_since,
        help="first day of the reservoir series that counts",
    )


def _add_cache_option(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--cache", required=True, help="folder or file of the lookup cache"
    )


def _add_station_cache_option(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--station-cache", required=True, help="a second cache, for the stations"
    )


def _add_fill_gaps_flag(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--fill-gaps",
        action="store_true",
        help="predict the quality of towns without analyses",
    )


def _add_reservoirs_flag(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--reservoirs",
        action="store_true",
        help="try each regional word for a reservoir",
    )


def _add_name_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--names",
        required=True,
        help="a UTF-8 CSV or Parquet file, or the word reservoir_levels",
    )
    parser.add_argument(
        "--column", required=True, help="the column that holds the names"
    )


def _add_stream_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "job", choices=[*_LAB_STREAMS, *_LEVEL_STREAMS, "geocode-reservoirs"]
    )
    parser.add_argument(
        "--every", help="keep running at this interval, such as '10 minutes'"
    )
    parser.add_argument(
        "--files-per-batch", type=int, help="the most files in one batch"
    )
    parser.add_argument(
        "--cache", help="folder of the lookup cache, for geocode-reservoirs"
    )


def _add_query_options(parser: ArgumentParser) -> None:
    queries = discover_queries()
    parser.formatter_class = argparse.RawDescriptionHelpFormatter
    parser.epilog = "\n".join(
        f"{name}\n    {query.__doc__}" for name, query in queries.items()
    )
    parser.add_argument(
        "name", choices=list(queries), metavar="NAME", help="one of those below"
    )
    parser.add_argument("--output", help="a new folder for the result")


_IO_OPTIONS = (_add_table_options, _add_output_option)
_RANKING_OPTIONS = (_add_top_option, _add_weight_option)
_RAW_EXPORT_OPTIONS = (*_IO_OPTIONS, _add_cache_option, _add_drought_options)
# Maps each command to its handler, followed by the functions that register its options.
_COMMANDS: dict[str, tuple[Callable, ...]] = {
    "rank": (_rank, *_IO_OPTIONS, *_RANKING_OPTIONS),
    "top": (_top, *_IO_OPTIONS, *_RANKING_OPTIONS),
    "audit": (_audit, _add_input_option, _add_output_option, _add_weight_option),
    "revise": (_revise_ranking, *_IO_OPTIONS, *_RANKING_OPTIONS),
    "quality": (_score_quality, *_IO_OPTIONS),
    "limits": (_write_limits, _add_output_option),
    "screen-export": (_validate_export, *_IO_OPTIONS),
    "screen-archive": (_validate_archive, *_IO_OPTIONS),
    "merge-history": (_merge_history, *_IO_OPTIONS),
    "drought": (_score_drought, *_IO_OPTIONS, _add_drought_options),
    "geocode-drought": (
        _geocode_drought,
        *_RAW_EXPORT_OPTIONS,
        _add_station_cache_option,
    ),
    "geocode": (
        _geocode,
        _add_table_options,
        _add_name_options,
        _add_cache_option,
        _add_reservoirs_flag,
    ),
    "retry-lookups": (
        _retry_lookups,
        _add_table_options,
        _add_cache_option,
        _add_reservoirs_flag,
    ),
    "fill-gaps": (_fill_gaps, *_IO_OPTIONS),
    "validate-gap-fill": (_validate_gap_fill, *_IO_OPTIONS),
    "rebuild": (_rebuild, *_RAW_EXPORT_OPTIONS),
    "verify": (_verify, *_RAW_EXPORT_OPTIONS),
    "rank-from-raw": (
        _rank_from_raw,
        *_RAW_EXPORT_OPTIONS,
        *_RANKING_OPTIONS,
        _add_fill_gaps_flag,
    ),
    "stream": (_stream, _add_stream_options, *_IO_OPTIONS),
    "query": (_run_query, _add_input_option, _add_query_options),
}


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="siterank", description=__doc__)
    parser.set_defaults(input=".", table=[], multiline=False)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (handler, *option_adders) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for add_options in option_adders:
            add_options(subparser)
    return parser
