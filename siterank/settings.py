"""Model weights, thresholds and lookup terms, with defaults for Spain."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field
from datetime import datetime

TOP_N = 50

# Weight of each indicator in the final score. Terms are summed in this order.
INDICATOR_WEIGHTS = {
    "generacion_norm": 0.10,
    "sequia_norm": 0.1325,
    "no_potabilidad_norm": 0.2125,
    "poblacion_ideal_norm": 0.16,
    "renta_hogar_norm": 0.17,
    "ccaa_norm": 0.225,
}
INDICATORS = tuple(INDICATOR_WEIGHTS)


def _require_unit_sum(weights: Iterable[float], label: str) -> None:
    total = sum(weights)
    if not abs(total - 1.0) <= 1e-9:
        raise ValueError(f"The {label} weights must sum to 1, but they sum to {total}")


@dataclass(frozen=True)
class RankingModel:
    """Weights for the final score, keyed by indicator column, and for its regional composite."""

    weights: Mapping[str, float] = field(default_factory=INDICATOR_WEIGHTS.copy)
    bottled_weight: float = 0.55
    non_potable_weight: float = 0.225
    stress_weight: float = 0.225

    def __post_init__(self) -> None:
        unknown_cols = [name for name in self.weights if name not in INDICATORS]
        if unknown_cols:
            raise ValueError(
                f"Weights name columns that the ranking lacks: {unknown_cols}"
            )
        _require_unit_sum(self.weights.values(), "indicator")
        _require_unit_sum(
            [self.bottled_weight, self.non_potable_weight, self.stress_weight],
            "regional",
        )

    def weights_without(self, indicator: str) -> dict[str, float]:
        """Return the weights excluding ``indicator``, preserving their values and order."""
        return {
            name: weight for name, weight in self.weights.items() if name != indicator
        }


@dataclass(frozen=True)
class QualityModel:
    """Parameters for scoring a town's tap water from lab samples, from 0 (best) to 100 (worst).

    Values within a band incur no penalty. The ``*_points`` fields set each penalty's weight.
    """

    ph_parameter: str = "PH"
    hardness_parameter: str = "Dureza Total (CaCO3)"
    ph_band: tuple[float, float] = (6.5, 9.5)
    hardness_band: tuple[float, float] = (150.0, 500.0)
    hard_water_scale: float = 100.0
    soft_water_scale: float = 300.0
    hardness_points: float = 65.0
    ph_points: float = 20.0
    failure_points: float = 15.0
    unreadable_fails: bool = True


@dataclass(frozen=True)
class Zone:
    """A named bounding box with inclusive (min, max) latitude and longitude ranges."""

    name: str
    lat: tuple[float, float]
    lon: tuple[float, float]


@dataclass(frozen=True)
class ZoneMap:
    """Zones that share no reservoirs. Points are assigned to the first matching bounding box."""

    # The Spanish archipelagos and the two cities on the African coast.
    boxes: tuple[Zone, ...] = (
        Zone("islas_canarias", lat=(27.0, 29.5), lon=(-18.5, -13.0)),
        Zone("islas_baleares", lat=(38.5, 40.5), lon=(1.0, 5.0)),
        Zone("ceuta_melilla", lat=(35.0, 36.0), lon=(-5.5, -2.5)),
    )
    default: str = "peninsula"


@dataclass(frozen=True)
class DroughtModel:
    """Parameters for scoring drought at a location from rainfall indices and reservoir levels."""

    # Station timescale columns are named by the number of months, with or without this prefix.
    timescale_prefix: str = "spi_"
    # Standardised Precipitation Index values at or below this threshold count as drought.
    drought_index: float = -1.0
    # Weights keyed by timescale in months; unlisted timescales default to 1.
    timescale_weights: Mapping[int, int] = field(
        default_factory=lambda: {6: 2, 12: 5, 24: 10}
    )
    deficit_weight: float = 1.0
    intensity_weight: float = 12.0
    duration_weight: float = 3.0
    # If enabled, intensities at or above a severity band's threshold get that band's multiplier.
    escalate: bool = False
    severity_bands: tuple[tuple[float, int], ...] = ((1.5, 2), (2.0, 3))
    scaling_quantile: float = 0.95
    stations: int = 2
    own_station_share: float = 0.65
    levels_since: datetime = datetime(2015, 1, 1)
    radii_km: tuple[float, ...] = (50.0, 75.0, 100.0, 160.0)
    zones: ZoneMap = ZoneMap()

    def __post_init__(self) -> None:
        radii = list(self.radii_km)
        if not radii or radii[0] <= 0 or radii != sorted(set(radii)):
            raise ValueError(
                f"Radii must be positive and increasing, but they are {radii}"
            )


@dataclass(frozen=True)
class LookupStyle:
    """Gazetteer query format. ``words`` lists prefixes to try in order; if empty, none is used."""

    words: tuple[str, ...] = ()
    suffix: str = ", España"


PLACE_LOOKUP = LookupStyle()
# The words for a reservoir or dam in the languages of Spain, in the order they are tried.
RESERVOIR_LOOKUP = LookupStyle(
    ("embalse", "encoro", "presa", "embassament", "urtegia", "pantano")
)


@dataclass(frozen=True)
class GapFillModel:
    """Geographic feature and random forest parameters for imputing missing water quality."""

    # Latitude and longitude of Madrid.
    anchor: tuple[float, float] = (40.4168, -3.7038)
    clusters: int = 20
    trees: int = 20
    max_depth: int = 7
    min_leaf_towns: int = 5
    # Random sampling is per partition, so the partition count affects results like the seed does.
    training_partitions: int = 8
    seed: int = 7


@dataclass(frozen=True)
class Audience:
    """The target demographic: an inclusive age range and a weight for each sex."""

    ages: tuple[int, int] = (25, 65)
    # Unlisted sexes default to a weight of 1.
    sex_weights: Mapping[str, float] = field(default_factory=dict)


@dataclass(frozen=True)
class Machine:
    """Rated specifications of an atmospheric water generator with a condensing coil."""

    rated_litres: float = 30.0
    rated_celsius: float = 30.0
    rated_humidity_pct: float = 80.0
    coil_celsius: float = 4.0
