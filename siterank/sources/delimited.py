"""CSV readers and writers for raw Latin-1 exports and the UTF-8 tables passed between jobs.

A path may be a file, a folder or a glob pattern. Files are split across tasks at line boundaries
unless ``multiline`` is set, which allows line breaks inside quoted fields but requires each file
to be read by a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from siterank.operators.joins import skew_aware_join
from siterank.operators.ordering import running_total
from siterank.runtime.workspace import checkpoint
from siterank.sources.schemas import LINE_NO, Table, to_ddl

# A Unicode noncharacter that should never occur in text, used to disable CSV parser options.
_SENTINEL_CHAR = "\uffff"
_TABLE_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": _SENTINEL_CHAR,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_EXPORT_CSV_OPTIONS = {**_TABLE_CSV_OPTIONS, "encoding": "ISO-8859-1", "sep": ";"}
_STRICT_READ_OPTIONS = {
    "mode": "FAILFAST",
    # With column pruning, the parser would not detect rows with too many or too few fields.
    "columnPruning": False,
    # Only an unquoted empty field is null; a quoted one is an empty string.
    "nullValue": _SENTINEL_CHAR,
}
# Some tools write 7 as 7.0 when a column has nulls, so integers are first read as decimals.
_WHOLE = ("int", "bigint")
_DECIMAL = "decimal(30,9)"


def reader_options(table: Table, multiline: bool) -> dict:
    """Return the table's CSV options for batch and streaming readers."""
    format_options = _EXPORT_CSV_OPTIONS if table.raw_export else _TABLE_CSV_OPTIONS
    return {**format_options, **_STRICT_READ_OPTIONS, "multiLine": multiline}


def schema_with_line_no(table: Table) -> dict[str, str]:
    """Return the schema of a raw export with ``line_no`` appended as the last column."""
    return {name: table.columns[name] for name in [*table.fields, LINE_NO]}


def read_csv(
    spark: SparkSession, path: str, table: Table, multiline: bool = False
) -> DataFrame:
    """Read a table's CSV files with its declared types, failing on a schema mismatch.

    If the table declares ``line_no`` but the files lack it, rows are numbered from 1, ordered by
    file name and then by position within the file.
    """
    file_schema = resolve_file_schema(spark, path, table, multiline)
    reader = spark.read.options(**reader_options(table, multiline))
    if table.raw_export:
        df = reader.schema(to_ddl(file_schema)).csv(str(path))
    else:
        read_schema = {
            name: _DECIMAL if dtype in _WHOLE else dtype
            for name, dtype in file_schema.items()
        }
        df = reader.schema(to_ddl(read_schema)).csv(str(path), enforceSchema=False)
        int_casts = {
            name: _cast_integer_strict(name, dtype)
            for name, dtype in file_schema.items()
            if dtype in _WHOLE
        }
        df = df.withColumns(int_casts)
    if LINE_NO in table.columns and LINE_NO not in file_schema:
        df = _add_line_numbers(df)
    return (
        df if table.open_ended else df.select(*[f"`{name}`" for name in table.columns])
    )


def _cast_integer_strict(name: str, dtype: str) -> Column:
    value = F.col(name)
    error = F.raise_error(
        F.concat(F.lit(f"{name} must be a whole number, not "), value)
    )
    return F.when(value % 1 != 0, error).otherwise(value.cast(dtype))


def resolve_file_schema(
    spark: SparkSession, path: str, table: Table, multiline: bool
) -> dict[str, str]:
    """Validate one file's header against the table and return the column names and types."""
    header = (
        spark.read.options(**reader_options(table, multiline)).csv(str(path)).columns
    )
    return (_schema_by_position if table.raw_export else _schema_by_name)(
        header, table, path
    )


def _schema_by_position(header: list[str], table: Table, path: str) -> dict[str, str]:
    expected_count = len(table.fields)
    if len(header) == expected_count:
        return {name: table.columns[name] for name in table.fields}
    if header[expected_count:] == [LINE_NO]:
        return schema_with_line_no(table)
    raise ValueError(
        f"{path} has {len(header)} columns, but {table.name} needs {expected_count}, "
        f"which only {LINE_NO} may follow"
    )


def _schema_by_name(header: list[str], table: Table, path: str) -> dict[str, str]:
    declared_names = {name.lower(): name for name in table.columns}
    file_cols = [declared_names.get(name.lower(), name.lower()) for name in header]
    missing_cols = [name for name in table.fields if name not in file_cols]
    if missing_cols:
        raise ValueError(f"{path} lacks these columns of {table.name}: {missing_cols}")
    return {name: table.columns.get(name, "string") for name in file_cols}


def _add_line_numbers(df: DataFrame) -> DataFrame:
    """Add ``line_no`` to a fresh file scan using the row count of each input split."""
    # Checkpoint the scan because Spark may split the files differently if it rereads them.
    scanned_df = checkpoint(
        df.withColumns(
            {
                "_file": F.col("_metadata.file_path"),
                "_split": F.col("_metadata.file_block_start"),
                "_id": F.monotonically_increasing_id(),
            }
        )
    )
    splits_df = scanned_df.groupBy("_file", "_split").agg(
        F.count("*").alias("_lines"), F.max("_id").alias("_last_id")
    )
    # Zero-pad numbers in file paths for a natural sort, so part 2 comes before part 10.
    padded_path = F.regexp_replace("_file", r"\d+", "0" * 20 + "$0")
    sort_key = F.regexp_replace(padded_path, r"0*(\d{20,})", "$1")
    splits_df, _ = running_total(
        splits_df, [sort_key, "_file", "_split"], "_lines", "_last_line"
    )
    offset = F.col("_last_line") - F.col("_last_id")
    offsets_df = splits_df.select("_file", "_split", offset.alias("_shift"))
    return (
        skew_aware_join(scanned_df, offsets_df, ["_file", "_split"], row_id="_id")
        .withColumn(LINE_NO, F.col("_id") + F.col("_shift"))
        .drop("_file", "_split", "_id", "_shift")
    )


def write_csv(
    df: DataFrame, path: str, mode: str = "overwrite", **options: object
) -> None:
    """Write a folder of UTF-8 CSV files with headers. Part file names preserve any sort order."""
    df.write.options(**_TABLE_CSV_OPTIONS, **options).mode(mode).csv(str(path))


def write_export(df: DataFrame, path: str, table: Table, **options: object) -> None:
    """Write a table in the raw export format, with ``line_no`` appended as the last column."""
    export_df = df.select(*schema_with_line_no(table))
    export_df.write.options(**_EXPORT_CSV_OPTIONS, **options).csv(str(path))
