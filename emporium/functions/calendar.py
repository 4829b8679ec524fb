"""Calendar attributes of a date and whole-day durations, as SQL expressions."""

from __future__ import annotations


def whole_days_between(start: str, end: str) -> str:
    """Whole 24-hour periods from ``start`` to ``end``, truncated toward zero.

    On zone-less timestamps the difference is a day-time interval, so daylight
    saving and the session time zone play no part; 26 hours from 23:00 is one
    day and a delivery 36 hours before purchase is minus one.  NULL when
    either side is NULL.
    """
    return f"CAST(extract(DAY FROM ({end} - {start})) AS int)"


def calendar_attributes(day: str) -> list[str]:
    """The twelve attributes of a calendar day, in dimension column order.

    day_of_week runs from 0 (Sunday) to 6 (Saturday); iso_year and
    iso_week_of_year follow ISO 8601; calendar_week_of_year counts 7-day
    blocks from 1 January; month_name is the English name padded to 9.
    """
    dow = f"(dayofweek({day}) - 1)"
    iso_year = f"CAST(extract(YEAROFWEEK FROM {day}) AS int)"
    iso_week = f"weekofyear({day})"
    return [
        f"year({day}) AS year",
        f"quarter({day}) AS quarter",
        f"month({day}) AS month",
        f"dayofmonth({day}) AS day_of_month",
        f"{dow} AS day_of_week",
        f"{iso_year} AS iso_year",
        f"{iso_week} AS iso_week_of_year",
        f"format_string('%04d-%02d', {iso_year}, {iso_week}) AS iso_year_week",
        f"CAST((dayofyear({day}) - 1) div 7 + 1 AS int) AS calendar_week_of_year",
        f"date_format({day}, 'yyyy-MM') AS year_month",
        f"rpad(date_format({day}, 'MMMM'), 9, ' ') AS month_name",
        f"{dow} IN (0, 6) AS is_weekend",
    ]
