"""Time helpers that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of a timestamp, whatever spark.sql.session.timeZone is."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / _MICROS_PER_DAY).cast("int"))


def utc_month(ts: Column) -> Column:
    """The UTC month of a timestamp as 'YYYY-MM'."""
    return F.date_format(utc_date(ts), "yyyy-MM")


def seconds_between(later: Column, earlier: Column) -> Column:
    """Exact difference of two timestamps in seconds, as a double."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / 1_000_000.0
