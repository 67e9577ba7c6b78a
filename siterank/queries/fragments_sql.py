"""SQL fragments shared by the DuckDB reference queries.

Float literals use exponent notation because DuckDB parses ``0.65`` as DECIMAL, not DOUBLE.
"""

from __future__ import annotations

WHITESPACE_PATTERN = r"[\s\pZ\x0b\x1c-\x1f\x85]"


def strip_whitespace(expr: str) -> str:
    """Trim leading and trailing whitespace, including Unicode whitespace."""
    return f"regexp_replace({expr}, '^{WHITESPACE_PATTERN}+|{WHITESPACE_PATTERN}+$', '', 'g')"


def number(expr: str) -> str:
    """Parse a decimal-point numeric string as a double, or null if it is invalid."""
    pattern = r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *"
    return f"CASE WHEN regexp_full_match({expr}, '{pattern}') THEN try_cast({expr} AS DOUBLE) END"


def comma_number(expr: str) -> str:
    """Parse a decimal-comma numeric string as a double, or null if it is invalid."""
    return number(f"replace({expr}, ',', '.')")


def known(expr: str) -> str:
    """Replace NaN with null."""
    # Avoid isnan: DuckDB may evaluate it from Parquet statistics, which exclude NaN.
    return f"if(isfinite({expr}) OR isinf({expr}), {expr}, NULL)"


def has_coordinates(alias: str) -> str:
    """Check that neither ``lat`` nor ``lon`` is null or NaN."""
    return f"{known(f'{alias}.lat + {alias}.lon')} IS NOT NULL"


def scaled(expr: str) -> str:
    """Min-max scale the expression to [0, 1] over all rows."""
    min_expr = f"min({expr}) OVER ()"
    max_expr = f"max({expr}) OVER ()"
    return f"CASE WHEN {max_expr} > {min_expr} THEN ({expr} - {min_expr}) / ({max_expr} - {min_expr}) ELSE 0e0 END"


def average_rank(expr: str, partition_by: str = "true") -> str:
    """Rank the expression in ascending order, assigning ties their average rank."""
    tie_count = f"count(*) OVER (PARTITION BY {partition_by}, {expr})"
    return f"(rank() OVER (PARTITION BY {partition_by} ORDER BY {expr}) + ({tie_count} - 1) / 2e0)"


def km(left: str, right: str) -> str:
    """Compute the haversine distance in km between two table aliases with ``lat`` and ``lon``."""
    return f"""(2 * 6371e0 * asin(sqrt(least(1e0,
        pow(sin(radians({right}.lat - {left}.lat) / 2), 2)
        + cos(radians({left}.lat)) * cos(radians({right}.lat))
            * pow(sin(radians({right}.lon - {left}.lon) / 2), 2)))))"""


def scale_and_impute(query: str, expr: str) -> str:
    """Min-max scale the expression and impute nulls with the regional, then overall, median."""
    return f"""
    WITH scaled_rows AS (SELECT *, {scaled(expr)} AS scaled FROM ({query})),
    regional_rows AS (
        SELECT *, coalesce(scaled, CASE WHEN codauto IS NOT NULL
                                   THEN median(scaled) OVER (PARTITION BY codauto) END) AS regional
        FROM scaled_rows
    )
    SELECT *, coalesce(regional, median(regional) OVER ()) AS filled FROM regional_rows
    """


def deduplicate_towns(table: str, direction: str = "ASC") -> str:
    """Deduplicate by town code, keeping the first row by ``line_no`` (the last with ``DESC``)."""
    return f"""
    SELECT * FROM {table}
    QUALIFY row_number() OVER (PARTITION BY cpro, cmun ORDER BY line_no {direction}) = 1
    """
