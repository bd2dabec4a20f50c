"""Calendar expressions that do not depend on the session time zone.

Every function here works from epoch seconds, so the same instant gives the same
answer whatever ``spark.sql.session.timeZone`` is set to.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_seconds(ts: Column | str, as_bigint: bool = False) -> Column:
    """Whole seconds since the Unix epoch of a timestamp.

    The default is a 32-bit integer, the width feature tables store; instants past
    January 2038 do not fit and give null. ``as_bigint`` keeps 64 bits.
    """
    seconds = F.unix_seconds(_col(ts))
    return seconds if as_bigint else seconds.try_cast("int")


def utc_date(ts: Column | str) -> Column:
    """Calendar date of an instant in UTC."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(ts)) / SECONDS_PER_DAY).cast("int"))


def utc_month_key(ts: Column | str) -> Column:
    """Zero-padded ``YYYY-MM`` of an instant in UTC, null for null."""
    d = utc_date(ts)
    return F.when(d.isNotNull(), F.format_string("%04d-%02d", F.year(d), F.month(d)))


def local_date(ts: Column | str, zone: str) -> Column:
    """Calendar date of an instant read as wall-clock time in ``zone``."""
    # from_utc_timestamp shifts the instant by the zone's offset at that instant
    # (summer time included), so its epoch seconds count local wall-clock seconds.
    shifted = F.from_utc_timestamp(_col(ts), zone)
    return F.date_from_unix_date(F.floor(F.unix_seconds(shifted) / SECONDS_PER_DAY).cast("int"))


def weekend_flag(ts: Column | str, zone: str = "America/New_York") -> Column:
    """1 when the instant falls on a Saturday or Sunday in ``zone``, else 0; null for null."""
    dow = F.dayofweek(local_date(ts, zone))  # 1 = Sunday ... 7 = Saturday
    return F.when(dow.isNull(), F.lit(None)).otherwise(dow.isin(1, 7).cast("int"))


def duration_seconds(end: Column | str, start: Column | str) -> Column:
    """Whole seconds from ``start`` to ``end``; negative when ``end`` is earlier."""
    return F.unix_seconds(_col(end)) - F.unix_seconds(_col(start))
