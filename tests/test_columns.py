"""Column helpers: zone-less literals keep their wall-clock value on any driver time zone."""

import datetime as dt
import os
import time

from gridpulse.functions.columns import as_timestamp, floor_hour
from gridpulse.session import sizing_conf


def test_literal_ignores_driver_time_zone(spark):
    before = os.environ.get("TZ")
    os.environ["TZ"] = "America/New_York"
    time.tzset()
    try:
        row = spark.range(1).select(
            as_timestamp(dt.datetime(2026, 3, 5, 12, 30, 0, 250000)).alias("a"),
            as_timestamp("2026-03-05T12:00:00").alias("b"),
            as_timestamp(dt.date(2026, 3, 5)).alias("c"),
            as_timestamp(dt.datetime(2026, 3, 5, 12, 0, tzinfo=dt.timezone(dt.timedelta(hours=1)))).alias("d"),
        ).first()
    finally:
        if before is None:
            os.environ.pop("TZ", None)
        else:
            os.environ["TZ"] = before
        time.tzset()
    assert row.a == dt.datetime(2026, 3, 5, 12, 30, 0, 250000)
    assert row.b == dt.datetime(2026, 3, 5, 12, 0)
    assert row.c == dt.datetime(2026, 3, 5, 0, 0)
    assert row.d == dt.datetime(2026, 3, 5, 11, 0)
    assert as_timestamp(None) is None
    assert spark.range(1).select(as_timestamp(dt.datetime(2026, 1, 1)).cast("string")).first()[0] == "2026-01-01 00:00:00"


def test_sizing_conf_scales_partitions_with_input():
    small = sizing_conf(10 << 20)
    assert small["spark.sql.shuffle.partitions"] == "1"
    big = sizing_conf(10 << 40)
    assert big["spark.sql.shuffle.partitions"] == str((10 << 40) // (256 << 20))
    assert sizing_conf(100 << 40)["spark.sql.shuffle.partitions"] == str((100 << 40) // (256 << 20))
    assert big["spark.sql.files.maxPartitionBytes"] == str(256 << 20)


def test_floor_hour_is_zone_less_and_keeps_the_hour_that_summer_time_skips(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Europe/Rome")
    try:
        rows = spark.sql("SELECT timestamp_ntz '2026-03-29 02:40:10.5' AS t UNION ALL SELECT timestamp_ntz '2026-03-29 03:10:00'")
        found = rows.select(floor_hour("t").alias("hour"))
        assert found.dtypes == [("hour", "timestamp_ntz")]
        assert {r.hour for r in found.collect()} == {dt.datetime(2026, 3, 29, 2), dt.datetime(2026, 3, 29, 3)}
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
