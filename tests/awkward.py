"""A small synthetic dataset covering the edge cases that the schemas allow.

Coordinates lie on the poles, on both sides of the antimeridian and on zone boundaries. Tables are
skewed so that one key or location holds a third of the rows. Numbers include nulls, NaNs and ties,
and strings contain delimiters, quotes, line breaks and unusual whitespace.
"""

from __future__ import annotations

import math
import random
from collections.abc import Iterable, Mapping
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq

from siterank.sources import schemas
from siterank.sources.schemas import Table
from tests.support import make_arrow_table

LIMITS = [
    ("PH", 6.5, 9.5),
    ("Dureza Total (CaCO3)", 150.0, 500.0),
    ("Plomo", None, 10.0),
    ("Nitrato", None, 50.0),
    ("p,p'-Bacilo", None, 0.0),
]
STATIONS = Table(
    schemas.RAIN_STATIONS.name,
    {
        **schemas.RAIN_STATIONS.columns,
        **dict.fromkeys(
            ["spi_4", "spi_6", "spi_12", "spi_24", "spi_36", "spi_nota"], "string"
        ),
    },
)
TABLES = (
    schemas.TOWNS,
    *schemas.RANKING_INPUTS,
    *schemas.QUALITY_INPUTS,
    schemas.SAMPLE_ARCHIVE,
    STATIONS,
    schemas.RESERVOIR_POINTS,
    schemas.RESERVOIR_LEVELS,
    schemas.GAZETTEER,
    schemas.SECTION_POPULATION,
    schemas.TOWN_CLIMATE,
)

_NAMES = [
    "Añón",
    "San Roque",
    'El "Alto"; sur',
    "Dos\nLíneas",
    " Ávila\xa0",
    "#1",
    "NA",
    "a\\",
]
_NAMES += [f"Villa{i}" for i in range(22)]
_CLUSTER_CENTRES = [
    (40, -3),
    (38.6, 0.9),
    (28, -15.5),
    (35.9, -5.3),
    (0, 180),
    (-17, -179.9),
    (89.7, 20),
]
_EDGE_CASE_COORDINATES = [
    (90.0, 0.0),
    (-90.0, 45.0),
    (0.0, 180.0),
    (38.5, 1.0),
    (-0.0, 0.0),
    (-48.0, 70.0),
]
_HOT_SPOT = (40.25, -3.5)
_READING_STRINGS = ["6,5", "9,5", "10", "0", "-1", ",5", " 7,1 ", "1,2E-3"]
_READING_STRINGS += ["<0,5", "1.234,5", "5d", "NaN", ""]
_DATE_STRINGS = [
    "1/2/2023",
    "01/02/2023 9:15",
    "29/02/2024",
    "29/02/2023",
    "5/6/2022 24:00",
    "2023-05-04",
]
_TIMESTAMP_STRINGS = [
    "31/12/2014 23:59:59",
    "1/1/2015 0:00:00",
    "28/03/2021 02:30:00",
    "01/01/2020",
    "",
]
_MAP_STRINGS = [
    "{}",
    "{'PH': 7, 'PH': 11.5, \"p,p'-Bacilo\": '0'}",
    "{'Plomo': None, 'Nitrato': nan, 'PH': 'nota: None, nan', 'Otro': 1e-05}",
    "{'Plomo': '7,5', 'Dureza Total (CaCO3)': -.5}",
    "{'Plomo': 5, 'Nit",
    "sin datos",
    "",
]


def write_table(base_dir: Path, table: Table, rows: Iterable[tuple | Mapping]) -> None:
    """Write rows to the table's Parquet path under ``base_dir``."""
    pq.write_table(make_arrow_table(table.ddl, rows), table.parquet_in(base_dir))


def write_dataset(base_dir: Path, seed: int = 1) -> str:
    """Generate and write all tables, and return their directory."""
    generator = _RowGenerator(seed)
    for table in TABLES:
        rows = list(getattr(generator, table.name)())
        generator.shuffle(rows)
        write_table(base_dir, table, rows)
    return str(base_dir)


class _RowGenerator(random.Random):
    """A random row generator with one method named after each table."""

    def maybe(self, value):
        return None if self.random() < 0.05 else value

    def figure(self, max_value=1.0):
        edge_cases = [None, math.nan, 0.0, max_value / 2]
        return (
            self.choice(edge_cases)
            if self.random() < 0.12
            else self.uniform(0, max_value)
        )

    def skewed(self, options):
        return options[0] if self.random() < 1 / 3 else self.choice(options)

    def spot(self):
        lat, lon = self.choice(_CLUSTER_CENTRES)
        jittered = (
            min(90.0, self.gauss(lat, 0.5)),
            (self.gauss(lon, 0.5) + 180) % 360 - 180,
        )
        incomplete = self.choice([(None, None), (40.0, None), (math.nan, -3.0)])
        candidates = [
            _HOT_SPOT,
            jittered,
            self.choice(_EDGE_CASE_COORDINATES),
            incomplete,
        ]
        return self.choices(candidates, weights=[33, 55, 7, 5])[0]

    def code(self, skew=False):
        town = self.skewed(range(125)) if skew else self.randrange(125)
        return self.maybe(town % 7), self.maybe(town // 7)

    def comma_number(self, max_value):
        is_edge_case = self.random() < 0.25
        return (
            self.choice(_READING_STRINGS)
            if is_edge_case
            else f"{self.uniform(0, max_value):.2f}".replace(".", ",")
        )

    def towns(self):
        for town in range(120):
            name = self.maybe(self.skewed(_NAMES))
            yield town * 3 - 20, town % 7, town // 7, town % 5, name, "P", *self.spot()

    def census_sections(self):
        for section in range(900):
            lat, lon = self.spot()
            admin_codes = self.maybe(self.skewed(range(6))), *self.code(skew=True)
            name = self.maybe(self.skewed([*_NAMES, ""]))
            indicators = self.figure(), self.figure(9e4), self.figure()
            yield f"{section:07d}", *admin_codes, name, lon, lat, *indicators

    def town_indicators(self):
        yield 0, 0, 0, 0.4, 35.0
        for line_no in range(1, 400):
            yield line_no * 2, *self.code(skew=True), self.figure(), self.figure(100.0)

    def town_drought(self):
        for line_no in range(200):
            value = self.figure(6.0)
            yield line_no * 2, *self.code(skew=True), value and value**3 - 2

    def region_indicators(self):
        for region in range(5):
            water_stress = None if region == 4 else self.random()
            yield region, f"Región {region}", self.random(), self.random(), self.random(), water_stress

    def parameter_limits(self):
        return LIMITS

    def lab_readings(self):
        duplicate_row = (
            "07 Norte",
            "Sur",
            "Añón",
            *"abc",
            "1/2/2023",
            *"def",
            "PH",
            "7,2",
            "",
        )
        for line_no in range(2400):
            parameter, _, limit = self.choice(
                [*LIMITS, ("pH", None, 9.0), (None, None, 1.0)]
            )
            town = self.choice([str.upper, str.lower, "\t{} ".format])(
                self.skewed(_NAMES[:24])
            )
            sample_date = (
                f"{self.randint(1, 3)}/{self.randint(1, 2)}/{self.randint(2022, 2023)}"
            )
            fields = (
                self.choice(["07 Norte", "Norte", "12", "", "3 Islas\xa0"]),
                self.choice(["Sur", "Este", ""]),
                self.choices([town, "", " "], weights=[30, 1, 1])[0],
                *"abc",
                self.choice(_DATE_STRINGS) if self.random() < 0.2 else sample_date,
                "d",
                self.choice(['Centro "X"; sede', "L" * 3000, " Lab\r\n2 ", ""]),
                "f",
                parameter,
                self.comma_number(limit * 1.5),
                "µg/L",
            )
            yield line_no * 3, *self.skewed(
                [duplicate_row, *[tuple(map(self.maybe, fields))] * 99]
            )

    def sample_archive(self):
        for line_no in range(150):
            sample_key = self.skewed(_NAMES).upper(), date(2023, self.randint(2, 3), 1)
            yield line_no, *map(
                self.maybe, [*sample_key, "Norte", "Sur", self.choice(_MAP_STRINGS)]
            )

    def rain_stations(self):
        for station_id in range(90):
            label = self.maybe(
                f"{self.choice(_NAMES).upper()}{self.choice(['', chr(160), ' '])}X"
            )
            edge_cases = ["-1", " -1.5 ", "-2e0", "-1,75", "NaN", "s/d", ""]
            spi_values = [
                self.skewed([f"{self.gauss(-1, 1):.2f}", *edge_cases]) for _ in range(6)
            ]
            yield station_id, label, *self.spot(), *map(self.maybe, spi_values)

    def reservoir_points(self):
        for name in [*_NAMES[::2], *[f"Balsa{i}" for i in range(20)]]:
            yield name, *self.spot()

    def reservoir_levels(self):
        for line_no in range(900):
            valid_timestamp = (
                f"{self.randint(1, 3)}/06/{self.choice([2015, 2016, 2019])} 0:00:00"
            )
            timestamp = (
                self.choice(_TIMESTAMP_STRINGS)
                if self.random() < 0.2
                else valid_timestamp
            )
            names = self.skewed(["Ebro", "Tajo", ""]), self.skewed([*_NAMES, ""])
            volumes = self.comma_number(200), self.comma_number(150)
            yield line_no, *map(self.maybe, [*names, timestamp, *volumes, "0"])

    def gazetteer(self):
        for name in _NAMES:
            variants = [
                name,
                f"{name.upper()} X",
                f"presa {name}",
                f"encoro {name}",
                f"Presa {name}",
            ]
            for query in self.sample(variants, 3):
                for rank in self.sample(range(1, 9), self.randint(1, 3)):
                    coords = self.skewed(
                        [_HOT_SPOT, (self.gauss(40, 0.5), self.gauss(-3, 0.5))]
                    )
                    yield from [(f"{query}, España", rank, *coords)] * self.randint(
                        1, 2
                    )

    def section_population(self):
        codes = [row[0] for row in self.census_sections()][::2]
        age_bands = [
            (0, 15),
            (16, 64),
            (65, None),
            (60, 69),
            (100, None),
            (40, 30),
            (25, 25),
        ]
        for line_no in range(3000):
            code = self.skewed([*codes, "", f"{codes[1]} "])
            sex = self.choice(["Hombres", "Mujeres", "No consta"])
            count = self.skewed([self.randrange(300), 0, -1])
            yield line_no, *map(self.maybe, [code, sex, *self.choice(age_bands), count])

    def town_climate(self):
        for line_no in range(1500):
            town_month = self.skewed(range(-5, 110)), date(2023, self.randint(1, 6), 1)
            temperature = self.choices(
                [self.uniform(-5, 35), math.nan, -999.0, 99.9], [12, 1, 1, 1]
            )
            humidity = self.choices(
                [self.uniform(20, 100), math.nan, -999.0, 104.0], [12, 1, 1, 1]
            )
            yield line_no, *map(
                self.maybe,
                [*town_month, self.choice([0, 12, 30, 31]), *temperature, *humidity],
            )
