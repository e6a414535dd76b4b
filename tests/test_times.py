import datetime as dt

import pytest
from pyspark.sql import functions as F

from logshelf.functions.times import InvalidTimeZone, check_time_zone, partition_dt, partition_hour


def _at(spark, instant, zone):
    df = spark.createDataFrame([(instant,)], "t timestamp")
    r = df.select(partition_dt(F.col("t"), zone).alias("d"), partition_hour(F.col("t"), zone).alias("h")).first()
    return r.d, r.h


def test_zones_and_offsets(spark):
    t = dt.datetime(2026, 6, 30, 20, 45, tzinfo=dt.timezone.utc)
    assert _at(spark, t, "UTC") == ("2026-06-30", "20")
    assert _at(spark, t, "Asia/Kolkata") == ("2026-07-01", "02")
    assert _at(spark, t, "-5:30") == ("2026-06-30", "15")


def test_independent_of_session_zone_across_dst(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Europe/Berlin")
    try:
        # Berlin skips the hour from 01:00 UTC on, which still exists in Sao Paulo.
        t = dt.datetime(2026, 3, 29, 1, 15, tzinfo=dt.timezone.utc)
        assert _at(spark, t, "America/Sao_Paulo") == ("2026-03-28", "22")
        assert _at(spark, t, "Europe/Berlin") == ("2026-03-29", "03")
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


@pytest.mark.parametrize("zone", ["", "  ", "Mars/Olympus_Mons"])
def test_invalid_zones_rejected(spark, zone):
    with pytest.raises(InvalidTimeZone):
        check_time_zone(spark, zone)


def test_null_zone_is_session_zone(spark):
    assert check_time_zone(spark, None) == spark.conf.get("spark.sql.session.timeZone")
