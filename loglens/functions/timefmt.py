"""UTC time parsing and formatting that does not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse_utc(text: Column, pattern: str) -> Column:
    """Parses wall-clock text written in UTC into a timestamp; unparseable text gives null."""
    return F.try_to_timestamp(F.concat(text, F.lit(" +0000")), F.lit(pattern + " Z"))


def utc_epoch_seconds(text: Column, pattern: str) -> Column:
    """Seconds since 1970-01-01 UTC of wall-clock text written in UTC, or null."""
    return F.unix_seconds(parse_utc(text, pattern))


def utc_day(ts: Column) -> Column:
    """``yyyyMMdd`` of a timestamp, read in UTC."""
    days = F.floor(F.unix_seconds(ts) / 86400).cast("int")
    return F.date_format(F.date_from_unix_date(days), "yyyyMMdd")


def utc_hour_minute(ts: Column) -> Column:
    """``HHmm`` of a timestamp, read in UTC."""
    secs = F.pmod(F.unix_seconds(ts), F.lit(86400))
    hhmm = F.format_string("%02d%02d", (secs / 3600).cast("int"), ((secs % 3600) / 60).cast("int"))
    return F.when(ts.isNotNull(), hhmm)
