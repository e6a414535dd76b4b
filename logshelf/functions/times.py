"""Date and hour partitions from file modification times, in a chosen time zone.

``dt`` and ``hour`` are zero-padded strings (``yyyy-MM-dd`` and ``HH``) of a file's
modification instant as wall-clock time in the partition zone. The instant is first
turned into a zone-free UTC wall time and then converted with ``convert_timezone``,
so the answer does not depend on the session time zone and is right across
daylight-saving changes. Formatting a session-zone timestamp instead would not be.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F


# Zones already checked in a session: a zone's validity does not change.
_CHECKED: dict = {}


class InvalidTimeZone(ValueError):
    """Raised for an empty or unknown partition time zone."""


def utc_wall_time(instant: Column) -> Column:
    """UTC wall-clock time (``TIMESTAMP_NTZ``) of an instant, whatever the session zone.

    Microseconds since the epoch are added to the zone-free epoch; casting the
    instant to ``TIMESTAMP_NTZ`` instead would use the session zone.
    """
    return F.timestamp_add("MICROSECOND", F.unix_micros(instant), F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'"))


def local_wall_time(instant: Column, zone: str | Column) -> Column:
    """Wall-clock time (``TIMESTAMP_NTZ``) of an instant in ``zone`` (a name or a column)."""
    target = zone if isinstance(zone, Column) else F.lit(zone)
    return F.convert_timezone(F.lit("UTC"), target, utc_wall_time(instant))


def partition_dt(instant: Column, zone: str) -> Column:
    """``yyyy-MM-dd`` of the instant in ``zone``."""
    return F.substring(local_wall_time(instant, zone).cast("string"), 1, 10)


def partition_hour(instant: Column, zone: str) -> Column:
    """Zero-padded ``HH`` of the instant in ``zone``."""
    return F.substring(local_wall_time(instant, zone).cast("string"), 12, 2)


def session_zone(spark: SparkSession) -> str:
    return spark.conf.get("spark.sql.session.timeZone")


def check_time_zone(spark: SparkSession, zone: str | None) -> str:
    """Return the zone to use, validated by Spark's own zone parser.

    ``None`` means the session zone. Empty or unknown names raise ``InvalidTimeZone``;
    offsets such as ``+8:00`` are accepted.
    """
    if zone is None:
        return session_zone(spark)
    if not isinstance(zone, str) or zone.strip() == "":
        raise InvalidTimeZone(f"invalid partition time zone: {zone!r}")
    key = (id(spark), zone)
    if key not in _CHECKED:
        probe = F.lit(_dt.datetime(2000, 1, 1)).cast("timestamp_ntz")
        try:
            spark.range(1).select(F.convert_timezone(F.lit("UTC"), F.lit(zone), probe)).collect()
            _CHECKED[key] = True
        except Exception:  # Spark reports INVALID_TIMEZONE in several error classes
            _CHECKED[key] = False
    if not _CHECKED[key]:
        raise InvalidTimeZone(f"invalid partition time zone: {zone!r}")
    return zone
