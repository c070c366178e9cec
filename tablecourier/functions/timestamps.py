"""Timestamp text in UTC, whatever the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY = 86_400_000_000


def utc_text(ts: Column, separator: str = "T", digits: int = 6) -> Column:
    """Render an instant as UTC date and time with a number of fraction digits.

    The text comes from the microseconds since 1970, so clock changes of the session's
    zone cannot shift it.
    """
    micros = F.unix_micros(ts)
    rest = F.pmod(micros, F.lit(DAY))
    day = F.date_add(F.lit("1970-01-01").cast("date"), F.call_function("div", micros - rest, F.lit(DAY)).cast("int"))
    part = lambda unit, size: F.call_function("div", F.call_function("mod", rest, F.lit(unit * size)), F.lit(unit))
    clock = F.format_string("%02d:%02d:%02d", part(3_600_000_000, 24), part(60_000_000, 60), part(1_000_000, 60))
    fraction = F.substring(F.format_string(".%06d", part(1, 1_000_000)), 1, digits + 1) if digits else F.lit("")
    return F.concat(day.cast("string"), F.lit(separator), clock, fraction)
