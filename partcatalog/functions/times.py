"""UTC calendar units of timestamps, whatever the session's time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def _unit_start(at: Column | str, unit: int) -> Column:
    micros = F.unix_micros(at)
    return micros - F.pmod(micros, F.lit(unit))


def utc_hour(at: Column | str) -> Column:
    """The start of the UTC hour that contains a timestamp."""
    return F.timestamp_micros(_unit_start(at, MICROS_PER_HOUR))


def utc_day(at: Column | str) -> Column:
    """The UTC date of a timestamp."""
    return F.date_from_unix_date((_unit_start(at, MICROS_PER_DAY) / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_month(at: Column | str) -> Column:
    """The first day of the UTC month that contains a timestamp."""
    return F.trunc(utc_day(at), "month")


def utc_instant(text: str) -> Column:
    """The timestamp that ``text`` ('2026-10-01 00:00:00') names in UTC."""
    return F.to_timestamp(F.lit(f"{text}Z"))
