"""Test column expressions for parsing, name handling, geometry and penalties."""

from __future__ import annotations

import math
from datetime import date, datetime
from itertools import pairwise, product

import pytest
from pyspark.sql import functions as F

from siterank.functions import geo, numeric, parsing, penalties, text
from siterank.settings import Zone, ZoneMap
from tests.support import make_df


def evaluate(spark, function, ddl, rows):
    """Evaluate a column function for each row, passing the columns as arguments."""
    df = make_df(
        spark, ddl, [row if isinstance(row, tuple) else (row,) for row in rows]
    )
    return [row[0] for row in df.select(function(*map(F.col, df.columns))).collect()]


def assert_cases(spark, function, ddl, cases):
    assert dict(zip(cases, evaluate(spark, function, ddl, cases))) == cases


def test_decimal_comma(spark):
    valid = {
        "7,5": 7.5,
        "7.5": 7.5,
        " -1 ": -1.0,
        "+,5": 0.5,
        "1,2E-3": 0.0012,
        "2e2": 200.0,
    }
    invalid = [
        "<0,5",
        "1.234,5",
        "5d",
        "5f",
        "NaN",
        "Infinity",
        "0x1p3",
        "-",
        ",",
        "",
        "7\n",
    ]
    cases = valid | dict.fromkeys([*invalid, None])
    assert_cases(spark, parsing.parse_decimal_comma, "v string", cases)


def test_decimal_point_rejects_commas(spark):
    cases = {" -1.20 ": -1.2, "-1,75": None, "s/d": None}
    assert_cases(spark, parsing.parse_decimal_point, "v string", cases)


def test_dayfirst_date(spark):
    date_strings = ["01/02/2023", "1/2/2023 9:15", "1/02/2023 23:40:10"]
    valid = dict.fromkeys(date_strings, date(2023, 2, 1))
    out_of_range = [
        "29/02/2023",
        "31/4/2023",
        "0/1/2023",
        "1/13/2023",
        "1/1/0000",
        "1/2/2023 24:00",
    ]
    malformed = [
        "2023-05-04",
        "1/2/23",
        " 1/2/2023",
        "1/2/2023  9:15",
        "sin fecha",
        "",
        None,
    ]
    cases = (
        valid
        | dict.fromkeys(out_of_range + malformed)
        | {"29/2/2024": date(2024, 2, 29)}
    )
    assert_cases(spark, parsing.parse_dayfirst_date, "v string", cases)


def test_timestamp_preserves_time_in_session_dst_gap(spark):
    cases = {
        "28/03/2021 02:30:00": datetime(2021, 3, 28, 2, 30),
        "1/1/2015 0:00:00": datetime(2015, 1, 1),
    } | dict.fromkeys(
        ["01/01/2020", "1/1/2020 9:15", "31/02/2020 0:00:00", "1/1/2020 0:00:60"]
    )
    assert_cases(spark, parsing.parse_timestamp, "v string", cases)


def test_number_map(spark):
    cases = {
        "{'PH': 8.1, 'Plomo': 5}": {"PH": 8.1, "Plomo": 5.0},
        "{\"p,p'-X\": '-1e-05', '': .5}": {"p,p'-X": -1e-05, "": 0.5},
        "{'a': None, 'b': nan, 'c': '7,5', 'd': \"x', 'e': 1\"}": dict.fromkeys("abcd"),
        "{'a': 1, 'b': 2, 'a': None, 'b': 3}": {"a": None, "b": 3.0},
        "{}": {},
        None: {},
    }
    # Synthetic inputs that are intentionally malformed.
    malformed = [
        "{'a': 1",
        "{'a': 1,}",
        "{a: 1}",
        "{'a': True}",
        "{'a': 1} x",
        "sin datos",
        "",
    ]
    assert_cases(
        spark, parsing.parse_number_map, "v string", cases | dict.fromkeys(malformed)
    )


def test_number_map_handles_large_input_with_duplicate_keys(spark):
    entries = {f"parameter {number}": float(number) for number in range(50_000)}
    truncated = repr(entries)[:-1]
    texts = [f"{truncated}, {repr(entries)[1:]}", truncated]
    assert evaluate(spark, parsing.parse_number_map, "v string", texts) == [
        entries,
        None,
    ]


def test_name_normalization(spark):
    assert_cases(
        spark, text.town_name, "v string", {"\t añón alto\xa0": "AÑÓN ALTO", " ": ""}
    )
    assert_cases(
        spark,
        text.region_name,
        "v string",
        {"03 Norte 2": "Norte", "12": "", None: None},
    )


def test_has_token_matches_only_single_whole_words(spark):
    cases = {
        ("BURGOS\xa0AERÓDROMO", "Burgos"): True,
        ("Alto\tÁVILA", "ávila"): True,
        ("AVILA", "Ávila"): False,
        ("BURGOS, NORTE", "Burgos"): False,
        ("San Roque", "San Roque"): False,
        (" padded ", ""): False,
        (None, "x"): False,
        ("x", None): False,
    }
    assert_cases(spark, text.has_token, "label string, name string", cases)


def test_clip_preserves_nulls(spark):
    cases = {-1.0: 0.0, 50.0: 50.0, 101.0: 100.0, None: None}
    assert_cases(
        spark, lambda value: numeric.clip(value, 0.0, 100.0), "v double", cases
    )


def test_haversine(spark):
    km_per_degree = math.pi * 6371 / 180
    cases = {
        (40.0, -3.7, 40.0, -3.7): 0.0,
        (40.0, -3.7, 41.0, -3.7): pytest.approx(km_per_degree),
        (0.0, 179.5, 0.0, -179.5): pytest.approx(km_per_degree),
        (12.0, 30.0, -12.0, -150.0): pytest.approx(180 * km_per_degree),
        (None, 0.0, 1.0, 1.0): None,
        (0.0, 0.0, 1.0, math.nan): None,
    }
    assert_cases(
        spark, geo.haversine_km, "a double, b double, c double, d double", cases
    )


def test_default_zones(spark):
    cases = {
        (28.1, -15.4): "islas_canarias",
        (38.5, 1.0): "islas_baleares",
        (35.9, -5.3): "ceuta_melilla",
        (40.4, -3.7): "peninsula",
        (28.1, None): "peninsula",
        (math.nan, 2.0): "peninsula",
    }
    assert_cases(
        spark,
        lambda *coords: geo.assign_zone(*coords, ZoneMap()),
        "lat double, lon double",
        cases,
    )


def test_overlapping_zones_resolve_to_first_match(spark):
    zones = ZoneMap(
        (Zone("inner", (1, 2), (1, 2)), Zone("outer", (0, 3), (0, 3))), "sea"
    )
    cases = {(1.5, 2.0): "inner", (0.5, 2.0): "outer", (5.0, 2.0): "sea"}
    assert_cases(
        spark,
        lambda *coords: geo.assign_zone(*coords, zones),
        "lat double, lon double",
        cases,
    )


def test_consecutive_cells_in_hilbert_order_are_adjacent(spark):
    grid_size = 64
    cells = list(product(range(grid_size), repeat=2))
    centres = [
        ((y + 0.5) * 180 / grid_size - 90, (x + 0.5) * 360 / grid_size - 180)
        for y, x in cells
    ]
    indices = evaluate(spark, geo.hilbert_index, "lat double, lon double", centres)
    ordered_cells = [cell for _, cell in sorted(zip(indices, cells))]
    assert {math.dist(a, b) for a, b in pairwise(ordered_cells)} == {1.0}


def test_limit_checks_are_inclusive_and_return_null_without_value_or_limits(spark):
    cases = {
        (10.0, None, 10.0): (True, 0.0),
        (15.0, None, 10.0): (False, 5.0),
        (-1.0, None, 0.0): (True, 0.0),
        (1.0, None, 0.0): (False, 1.0),
        (6.5, 6.5, 9.5): (True, 0.0),
        (9.5, 6.5, 9.5): (True, 0.0),
        (6.0, 6.5, 9.5): (False, -0.5),
        (None, 6.5, 9.5): (None, None),
        (3.0, None, None): (None, None),
    }

    def check_limits(*cols):
        return F.struct(penalties.within_limits(*cols), penalties.excess(*cols))

    assert_cases(spark, check_limits, "value double, low double, high double", cases)
