"""Column expressions for time, the same in every session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR_MICROS = 3_600_000_000
DAY_MICROS = 24 * HOUR_MICROS


def utc_hour(at: Column) -> Column:
    """The start of a timestamp's UTC hour."""
    micros = F.unix_micros(at)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(HOUR_MICROS)))


def utc_day(at: Column) -> Column:
    """A timestamp's UTC date."""
    micros = F.unix_micros(at)
    days = (micros - F.pmod(micros, F.lit(DAY_MICROS))) / F.lit(DAY_MICROS)
    return F.date_from_unix_date(days.cast("int"))
