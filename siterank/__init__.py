"""Score and rank places from water quality, drought and census data with Spark."""

__version__ = "0.1.0"
