"""Tests for file readers and writers, the lookup cache and the keyed table."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from hypothesis import given, settings
from hypothesis import strategies as st

from siterank.runtime.session import configured
from siterank.sources import schemas
from siterank.sources.delimited import read_csv, write_csv, write_export
from siterank.sources.inputs import Inputs
from siterank.sources.keyed_table import KeyedTable
from siterank.sources.legal_limits import spanish_limits
from siterank.sources.lookup_cache import LookupCache
from siterank.sources.schemas import (
    RESERVOIR_LEVELS,
    RESERVOIR_POINTS,
    TOWN_DROUGHT,
    Table,
)
from tests.awkward import write_table
from tests.support import collect_as_dict, make_df

EDGE_CASE_CHARS = " \0\t\r\n,;\"'\\#\xa0ñNA0"
few_examples = settings(max_examples=6, deadline=None, database=None, derandomize=True)


def export(path, lines, header="ÁMBITO;x;x;;4;5"):
    path.write_bytes("\r\n".join([header, *lines, ""]).encode("latin-1"))
    return str(path)


class TestRawExports:
    def test_resolves_columns_by_position_and_parses_quoted_fields(
        self, spark, tmp_path
    ):
        path = export(tmp_path / "levels.csv", ['Miño; Añón ;"a;""b""";1,5;;0'])
        rows = read_csv(spark, path, RESERVOIR_LEVELS).collect()
        assert rows == [(1, "Miño", " Añón ", 'a;"b"', "1,5", None, "0")]

    def test_lines_are_numbered_across_files_and_splits(self, spark, tmp_path):
        for index, name in enumerate(["part-2.csv", "part-10.csv", "week.csv"]):
            export(
                tmp_path / name,
                [f"a;{index * 500 + line};c;d;e;f" for line in range(1, 501)],
            )
        with configured(spark, {"spark.sql.files.maxPartitionBytes": 2000}):
            df = read_csv(spark, str(tmp_path), RESERVOIR_LEVELS)
        assert collect_as_dict(df, "line_no", "embalse_nombre") == {
            n: str(n) for n in range(1, 1501)
        }

    @pytest.mark.parametrize("header", ["a;b;c;d;e", "a;b;c;d;e;f;g"])
    def test_rejects_wrong_column_count(self, spark, tmp_path, header):
        with pytest.raises(ValueError, match="needs 6"):
            read_csv(
                spark,
                export(tmp_path / "levels.csv", [header], header),
                RESERVOIR_LEVELS,
            )

    def test_rejects_one_malformed_file_despite_column_pruning(self, spark, tmp_path):
        export(tmp_path / "a.csv", ["a;b;c;d;e;f;1"] * 50, "a;b;c;d;e;f;line_no")
        export(tmp_path / "b.csv", ["a;b;c"], "a;b;c")
        with pytest.raises(Exception, match="MALFORMED_RECORD"):
            read_csv(spark, str(tmp_path), RESERVOIR_LEVELS).select(
                "ambito_nombre"
            ).collect()

    @few_examples
    @given(
        st.lists(
            st.tuples(*[st.none() | st.text(EDGE_CASE_CHARS)] * 6),
            min_size=30,
            max_size=40,
        )
    )
    def test_latin1_text_round_trips(self, spark, tmp_path_factory, fields):
        rows = [(index * 7, *values) for index, values in enumerate(fields)]
        path = str(tmp_path_factory.mktemp("export") / "levels.csv")
        write_export(make_df(spark, RESERVOIR_LEVELS.ddl, rows), path, RESERVOIR_LEVELS)
        assert (
            sorted(read_csv(spark, path, RESERVOIR_LEVELS, multiline=True).collect())
            == rows
        )


class TestTables:
    def test_resolves_columns_by_name_ignoring_order_and_case(self, spark, tmp_path):
        path = tmp_path / "town_drought.csv"
        path.write_text(
            "municipio,puntuacion_sequia,CMUN,CPRO\nAñón,0.5,3,8\nOtro,,3,8\n"
        )
        df = Inputs(spark, str(tmp_path)).read(TOWN_DROUGHT)
        assert sorted(df.collect()) == [(1, 8, 3, 0.5), (2, 8, 3, None)]

    def test_float_formatted_codes_must_be_whole_numbers(self, spark, tmp_path):
        path = tmp_path / "town_drought.csv"
        path.write_text(f"line_no,cpro,cmun,puntuacion_sequia\n{2**62 + 1},8.0,,1\n")
        assert read_csv(spark, path, TOWN_DROUGHT).collect() == [
            (2**62 + 1, 8, None, 1.0)
        ]
        path.write_text("line_no,cpro,cmun,puntuacion_sequia\n1,8.5,,1\n")
        with pytest.raises(Exception, match="cpro must be a whole number"):
            read_csv(spark, path, TOWN_DROUGHT).collect()

    def test_error_names_missing_column(self, spark, tmp_path):
        (tmp_path / "town_drought.csv").write_text("cpro,cmun\n1,2\n")
        with pytest.raises(ValueError, match="puntuacion_sequia"):
            Inputs(spark, str(tmp_path)).read(TOWN_DROUGHT)

    def test_enforces_declared_schema_on_parquet(self, spark, tmp_path):
        narrow_table = Table(
            TOWN_DROUGHT.name, {"CMUN": "int", "cpro": "int", "line_no": "int"}
        )
        write_table(tmp_path, narrow_table, [(3, 8, 1)])
        with pytest.raises(ValueError, match="puntuacion_sequia"):
            Inputs(spark, str(tmp_path)).read(TOWN_DROUGHT)
        wide_table = Table(
            narrow_table.name,
            {**narrow_table.columns, "puntuacion_sequia": "float", "x": "string"},
        )
        write_table(tmp_path, wide_table, [(3, 8, 1, 0.5, "")])
        assert Inputs(spark, str(tmp_path)).read(TOWN_DROUGHT).dtypes == [
            *TOWN_DROUGHT.columns.items()
        ]

    def test_preserves_rain_station_spi_columns(self, spark, tmp_path):
        path = tmp_path / "rain_stations.csv"
        path.write_text("station_id,Estaciones,lat,lon,spi_48\n1,A,2,3,-1\n")
        row = Inputs(spark, str(tmp_path)).read(schemas.RAIN_STATIONS).first()
        assert row.asDict() == dict(
            station_id=1, estaciones="A", lat=2.0, lon=3.0, spi_48="-1"
        )

    def test_error_lists_all_missing_inputs(self, spark, tmp_path):
        (tmp_path / "town_drought.csv").touch()
        with pytest.raises(FileNotFoundError) as exc_info:
            Inputs(spark, str(tmp_path)).read_all(*schemas.RANKING_INPUTS)
        reported_tables = {
            table.name
            for table in schemas.RANKING_INPUTS
            if table.name in str(exc_info.value)
        }
        assert reported_tables == {
            "census_sections",
            "town_indicators",
            "region_indicators",
        }

    @few_examples
    @given(
        st.lists(st.none() | st.text(EDGE_CASE_CHARS + "€🌧"), min_size=60, max_size=80)
    )
    def test_unicode_text_round_trips(self, spark, tmp_path_factory, names):
        rows = [(name, index / 7, None) for index, name in enumerate(names)]
        path = str(tmp_path_factory.mktemp("table") / "points.csv")
        write_csv(make_df(spark, RESERVOIR_POINTS.ddl, rows), path)
        assert set(
            read_csv(spark, path, RESERVOIR_POINTS, multiline=True).collect()
        ) == set(rows)


def test_spanish_limits_have_57_rules_including_three_ranges(spark):
    lower_bounds = collect_as_dict(spanish_limits(spark), "parametro", "minimo")
    assert len(lower_bounds) == 57
    assert sorted(bound for bound in lower_bounds.values() if bound) == [
        -0.5,
        6.5,
        150.0,
    ]


class TestLookupCache:
    def test_missing_directory_reads_as_empty(self, spark, tmp_path):
        df = LookupCache(spark, str(tmp_path / "none")).read()
        assert df.dtypes == list(RESERVOIR_POINTS.columns.items()) and df.isEmpty()

    def test_coordinates_replace_failed_lookup(self, spark, tmp_path):
        (tmp_path / "older.csv").write_text("nombre,lat,lon\nBao,,\nLago,,\n")
        cache = LookupCache(spark, str(tmp_path))
        cache.update(make_df(spark, RESERVOIR_POINTS.ddl, [("Bao", 42.2, -7.2)]))
        assert collect_as_dict(cache.read(), "nombre", "lat") == {
            "Bao": 42.2,
            "Lago": None,
        }

    def test_reads_single_file_cache(self, spark, tmp_path):
        (tmp_path / "cache.csv").write_text("nombre,lat,lon\nBao,1,2\n")
        assert LookupCache(spark, str(tmp_path / "cache.csv")).read().collect() == [
            ("Bao", 1, 2)
        ]


class TestKeyedTable:
    @pytest.fixture
    def table(self, spark, tmp_path):
        return KeyedTable(spark, str(tmp_path), ["key"], fold_every=3)

    @staticmethod
    def upsert(table, values, version=None):
        table.upsert(
            make_df(table.spark, "key int, value string", values.items()), version
        )

    def test_returns_latest_row_per_key_including_nulls(self, table):
        self.upsert(table, {1: "a", 2: "b", None: "c"})
        snapshot_df = table.read()
        self.upsert(table, {2: None, 3: "d", None: "e"})
        assert collect_as_dict(table.read(), "key", "value") == {
            1: "a",
            2: None,
            3: "d",
            None: "e",
        }
        assert collect_as_dict(snapshot_df, "key", "value") == {
            1: "a",
            2: "b",
            None: "c",
        }

    def test_reads_selected_keys_or_earlier_version(self, spark, table):
        self.upsert(table, {1: "a", 2: "b", None: "c"})
        self.upsert(table, {2: "d"})
        keys_df = make_df(spark, "key int", [(2,), (2,), (None,), (9,)])
        assert collect_as_dict(table.read(matching=keys_df), "key", "value") == {
            2: "d",
            None: "c",
        }
        assert collect_as_dict(table.before(1).read(), "key", "value")[2] == "b"
        assert not table.before(0).exists()

    def test_replaying_version_is_idempotent(self, table):
        self.upsert(table, {1: "a"}, version=0)
        self.upsert(table, {1: "a"}, version=0)
        assert table.read().collect() == [(1, "a")]

    def test_failed_write_leaves_table_unchanged(self, spark, table):
        self.upsert(table, {1: "a"})
        failing_df = spark.range(9).selectExpr(
            "1 AS key", "string(raise_error('stopped')) AS value"
        )
        with pytest.raises(Exception, match="stopped"):
            table.upsert(failing_df)
        assert table.read().collect() == [(1, "a")]

    def test_repeated_upserts_are_compacted(self, table):
        for step in range(5):
            self.upsert(table, {0: str(step), step + 1: "x"})
        assert collect_as_dict(table.read(), "key", "value") == {
            0: "4"
        } | dict.fromkeys(range(1, 6), "x")
        assert len({path.rsplit("/", 1)[0] for path in table.read().inputFiles()}) == 2

    def test_partitions_are_read_and_compacted_independently(self, spark, tmp_path):
        table = KeyedTable(
            spark, str(tmp_path), ["key"], F.col("key") % 3, fold_every=2
        )
        self.upsert(table, {})
        assert table.read().collect() == []
        for values in ({0: "a", 1: "b", 4: "c"}, {1: "d"}, {1: "e"}):
            self.upsert(table, values)
        assert collect_as_dict(table.read(), "key", "value") == {0: "a", 1: "e", 4: "c"}
        assert [partition.name for partition in tmp_path.glob("*folded*/_part*")] == [
            "_part=1"
        ]
        matched_df = table.read(matching=make_df(spark, "key int", [(4,)]))
        assert matched_df.collect() == [(4, "c")] and len(matched_df.inputFiles()) == 1
        assert table.read(matching=make_df(spark, "key int", [(2,)])).collect() == []
