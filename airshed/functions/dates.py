"""Date parsing for the raw ISO text columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_DAY_PATTERN = r"^\d{4}-\d{2}-\d{2}$"


def iso_date(text: Column | str) -> Column:
    """Date of a text that is exactly ``YYYY-MM-DD`` naming a real day, else null.

    Strict: surrounding spaces, other separators, month 13 or 30 February all
    give null, never an error.
    """
    c = F.col(text) if isinstance(text, str) else text
    # The pattern lets a final line break pass, which the length does not.
    return F.when((F.length(c) == 10) & c.rlike(ISO_DAY_PATTERN), c.try_cast("date"))


def month_start(d: Column | str) -> Column:
    """First day of the date's calendar month."""
    c = F.col(d) if isinstance(d, str) else d
    return F.trunc(c, "month")


def utc_day_start_micros(d: Column | str, days_after: int = 0) -> Column:
    """Microseconds since the epoch of 00:00 UTC, ``days_after`` days after ``d``.

    Independent of the session time zone.
    """
    c = F.col(d) if isinstance(d, str) else d
    return (F.unix_date(c).cast("long") + days_after) * F.lit(86_400_000_000)


def hours_after(ts: Column | str, start_micros: Column) -> Column:
    """Whole hours from ``start_micros`` to ``ts``, rounded down (may be negative)."""
    c = F.col(ts) if isinstance(ts, str) else ts
    diff = F.unix_micros(c) - start_micros
    return F.floor(diff / F.lit(3_600_000_000)).cast("long")
