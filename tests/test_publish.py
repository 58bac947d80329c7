"""Replacing whole dates: checks before publishing, reasons for failing dates, vanished cell-hours."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from gridpulse.operators.clean import RAW_SCHEMA_DDL
from gridpulse.operators.quality import date_verdicts
from gridpulse.operators.rollup import cell_hours
from gridpulse.plans import etl, publish
from gridpulse.sources.store import replace_partitions, write_partitioned
from tests.oracle import assert_matches, connect

FEATURE_DDL = "id bigint, properties struct<cellId:int>"


def activity(spark, hours: dict):
    """Made-up raw rows: ``{(day, cell): hours}``, ten units of internet activity an hour."""
    rows = [
        (dt.datetime(2026, 3, day, hour), cell, 39, 0.0, 0.0, 0.0, 0.0, 10.0, f"feed-2026-03-{day:02}.csv")
        for (day, cell), of_day in hours.items() for hour in of_day
    ]
    return spark.createDataFrame(rows, RAW_SCHEMA_DDL)


def known_cells(spark, *cells):
    return spark.createDataFrame([(i, (c,)) for i, c in enumerate(cells)], FEATURE_DDL)


def test_volume_may_differ_by_exactly_a_fifth(spark):
    # Five cells expect 120 rows a date: 96 pass and 95 fail.
    full = {(1, c): range(24) for c in range(1, 5)} | {(1, 5): []}
    short = {(2, c): range(24) for c in range(1, 4)} | {(2, 4): range(23), (2, 5): []}
    more = {(3, c): range(24) for c in range(1, 6)}
    found = date_verdicts(cell_hours(activity(spark, full | short | more)), known_cells(spark, 1, 2, 3, 4))
    got = {row.date.day: (row.cell_hours, row.expected_cell_hours, row.unmatched_cells, row.reason) for row in found.collect()}
    assert got == {1: (96, 120, 0, None), 2: (95, 120, 0, "VOLUME"), 3: (120, 120, 1, None)}


@pytest.mark.parametrize("fault,reason", [("repeat", "REPEATED_KEY"), ("null", "NULL_KEY"), ("negative", "NEGATIVE_MEASURE")])
def test_faulty_date_fails_with_its_reason(spark, fault, reason):
    h = cell_hours(activity(spark, {(1, 1): range(24), (2, 1): range(24)}))
    first = h.where((F.col("date") == dt.date(2026, 3, 2)) & (F.col("hour") == 0))
    if fault == "repeat":
        h = h.unionByName(first)
    else:
        rest = h.join(first, ["grid_id", "timestamp"], "left_anti").select(h.columns)
        changed = {"null": ("grid_id", F.lit(None).cast("int")), "negative": ("sms_in", F.lit(-1.0))}[fault]
        h = rest.unionByName(first.withColumn(*changed))
    got = {row.date.day: row.reason for row in date_verdicts(h, known_cells(spark, 1)).collect()}
    assert got == {1: None, 2: reason}


def test_failing_date_keeps_its_published_rows(spark, scratch):
    cells = known_cells(spark, 1)
    paths = f"{scratch}/published", f"{scratch}/log"
    publish.run_publish(spark, cell_hours(activity(spark, {(1, 1): range(24), (2, 1): range(24)})), cells, *paths)
    # The next run has a new first date and lost most of the second one.
    publish.run_publish(spark, cell_hours(activity(spark, {(1, 1): range(22), (2, 1): range(5)})), cells, *paths)
    stored = spark.read.parquet(paths[0]).groupBy("date").count().collect()
    assert {row.date.day: row["count"] for row in stored} == {1: 22, 2: 24}
    assert [(row.date.day, row.reason) for row in spark.read.parquet(paths[1]).collect()] == [(2, "VOLUME")]


def test_second_run_publishes_the_same(spark, sf001, scratch):
    first = sorted(map(tuple, publish.publish_dates(spark, sf001, scratch).collect()))
    stored = spark.read.parquet(f"{scratch}/published").count()
    assert sorted(map(tuple, publish.publish_dates(spark, sf001, scratch).collect())) == first
    assert spark.read.parquet(f"{scratch}/published").count() == stored == sum(row[1] for row in first if row[4])


def test_replaced_partition_loses_rows_that_are_gone(spark, scratch):
    path = f"{scratch}/table"
    write_partitioned(cell_hours(activity(spark, {(1, 1): range(3), (2, 1): range(3), (3, 1): range(3)})), path)
    days = [dt.date(2026, 3, 1), dt.date(2026, 3, 2)]
    replace_partitions(spark, cell_hours(activity(spark, {(1, 2): [5], (3, 9): [1]})), path, "date", days)
    left = sorted((row.date.day, row.grid_id, row.hour) for row in spark.read.parquet(path).collect())
    assert left == [(1, 2, 5), (3, 1, 0), (3, 1, 1), (3, 1, 2)]


def test_reprocessed_date_matches_reference_sql_and_warehouse(spark, sf001, scratch):
    stored = publish.reprocess_date(spark, sf001, work=scratch)
    assert_matches(stored, connect(sf001), publish.REPROCESS_DATE_SQL, key=["grid_id", "timestamp"], rel=1e-8)
    before = sorted(map(tuple, stored.collect()))
    assert sorted(map(tuple, publish.reprocess_date(spark, sf001, work=scratch).collect())) == before
    wh = f"{scratch}/warehouse"
    cells = spark.read.parquet(f"{wh}/dim_grid").select("grid_id")
    fact = spark.read.parquet(f"{wh}/fact_network_activity").select(*etl.FACT_COLUMNS)
    want = etl.fact_activity(etl.read_cell_table(spark, f"{scratch}/cell_hours")).join(cells, "grid_id", "left_semi").select(*etl.FACT_COLUMNS)
    assert fact.count() == want.count() and fact.exceptAll(want).count() == 0


def test_vanished_cell_hours_leave_table_and_fact(spark, scratch):
    table, wh = f"{scratch}/cells", f"{scratch}/wh"
    day = dt.date(2026, 3, 1)
    dim = spark.createDataFrame([(1, 0.0, 0.0, None)], "grid_id int, centroid_lon double, centroid_lat double, geometry string")
    write_partitioned(cell_hours(activity(spark, {(1, 1): range(4), (2, 1): range(4)})), table)
    publish.run_reprocess_date(spark, activity(spark, {(1, 1): range(4), (2, 1): range(4)}), dim, day, table, wh)
    publish.run_reprocess_date(spark, activity(spark, {(1, 1): [2], (2, 1): []}), dim, day, table, wh)
    assert sorted((r.date.day, r.hour) for r in spark.read.parquet(table).collect()) == [(1, 2), (2, 0), (2, 1), (2, 2), (2, 3)]
    keys = sorted(r.time_key for r in spark.read.parquet(f"{wh}/fact_network_activity").collect())
    assert keys == ["2026030102", "2026030200", "2026030201", "2026030202", "2026030203"]
