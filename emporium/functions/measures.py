"""Exact decimal measures with a single rounding step.

Reports round every sum, mean and ratio once, to two places, half away from
zero.  Spark's ``avg`` of a decimal keeps only four more digits and so can
round twice, and a double cannot hold most cents exactly.  These helpers
work on exact integers instead: a ratio is scaled to whole hundredths and
divided with integral division, which is exact for any size that fits in
38 digits.

Each helper returns Spark SQL expression text over its argument
expressions; :func:`col` wraps one as a Column.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

REPORT_DECIMAL = "decimal(38,2)"


def col(sql: str, name: str | None = None) -> Column:
    """An expression as a Column, optionally named."""
    return F.expr(f"{sql} AS `{name}`" if name else sql)


def money(expr: str) -> str:
    """A report amount: rounded half away from zero to cents, as decimal(38,2)."""
    return f"CAST(round({expr}, 2) AS {REPORT_DECIMAL})"


def round2(expr: str) -> str:
    """Round a double half away from zero to two places, as decimal(38,2).

    The double goes through its shortest decimal form first, as a database
    does when it turns a float into a numeric, so 9.1 stays 9.10.
    """
    return f"CAST(round(CAST({expr} AS decimal(38,18)), 2) AS {REPORT_DECIMAL})"


def ratio(numerator: str, denominator: str, *, factor: int = 1, scale: int = 0) -> str:
    """factor * numerator / denominator, rounded once to two places, as decimal(38,2).

    Both sides hold exact values with at most ``scale`` fraction digits
    (0 for counts, 2 for money).  They are scaled to whole numbers and the
    result is taken in whole hundredths by integral division,
    ``(2|top| + |bottom|) div (2|bottom|)``, so the one rounding is exact and
    half away from zero.  A zero or NULL denominator gives NULL.
    """
    # Scaling happens in decimal(38,0), never in bigint, so large counts cannot overflow.
    unit = f"CAST({10**scale} AS decimal(38,0))"
    top = f"(CAST(({numerator}) * {unit} AS decimal(38,0)) * {factor * 100})"
    bottom = f"nullif(CAST(({denominator}) * {unit} AS decimal(38,0)), 0)"
    magnitude = f"((abs({top}) * 2 + abs({bottom})) div (abs({bottom}) * 2))"
    signed = f"CASE WHEN ({top} < 0) <> ({bottom} < 0) THEN -{magnitude} ELSE {magnitude} END"
    return f"CAST(CAST({signed} AS decimal(38,0)) / 100 AS {REPORT_DECIMAL})"


def exact_mean(total: str, count: str, *, total_scale: int = 0) -> str:
    """Mean ``total / count`` rounded once to two places; NULL when count is 0."""
    return ratio(total, count, scale=total_scale)


def percent(part: str, whole: str, *, scale: int = 0) -> str:
    """100 * part / whole rounded once to two places; NULL when whole is 0 or NULL.

    ``part`` and ``whole`` have at most ``scale`` fraction digits (0 for
    counts, 2 for amounts).
    """
    return ratio(part, whole, factor=100, scale=scale)


def mean_to_scale(total: str, count: str, scale: int) -> str:
    """Mean of integer values rounded half up to ``scale`` places, as decimal(38, scale).

    The quotient is taken with 27 fraction digits before the one rounding,
    so the result is exact for any realistic count.
    """
    quotient = f"try_divide(CAST({total} AS decimal(31,20)), CAST({count} AS decimal(20,0)))"
    return f"CAST(round({quotient}, {scale}) AS decimal(38,{scale}))"
