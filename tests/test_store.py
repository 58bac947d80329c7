"""Keyed merges: partitioned upserts rewrite only the partitions a batch touches."""

import csv
import os

import pytest

from gridpulse.sources.store import export_csv, merge_table


def _files(folder):
    return sorted(f for f in os.listdir(folder) if f.endswith(".parquet"))


def test_partitioned_upsert_touches_only_its_partitions(spark, scratch):
    table = f"{scratch}/t"
    first = spark.createDataFrame(
        [(1, "2026-03-02", 10.0), (2, "2026-03-02", 20.0), (1, "2026-03-03", 30.0), (2, "2026-03-03", 40.0)],
        "k int, d string, v double",
    )
    merge_table(spark, first, table, ["k", "d"], mode="upsert", partition_by="d")
    untouched = _files(f"{table}/d=2026-03-02")
    batch = spark.createDataFrame([(2, "2026-03-03", 41.0), (3, "2026-03-03", 50.0)], "k int, d string, v double")
    merge_table(spark, batch, table, ["k", "d"], mode="upsert", partition_by="d")
    assert _files(f"{table}/d=2026-03-02") == untouched
    rows = {(r.k, str(r.d)): r.v for r in spark.read.parquet(table).collect()}
    assert rows == {
        (1, "2026-03-02"): 10.0,
        (2, "2026-03-02"): 20.0,
        (1, "2026-03-03"): 30.0,
        (2, "2026-03-03"): 41.0,
        (3, "2026-03-03"): 50.0,
    }


def test_partitioned_upsert_refuses_an_unpartitioned_table(spark, scratch):
    table = f"{scratch}/flat"
    df = spark.createDataFrame([(1, "2026-03-02", 1.0)], "k int, d2 string, v double")
    merge_table(spark, df, table, ["k"], mode="upsert")
    with pytest.raises(ValueError, match="not partitioned"):
        merge_table(spark, df.withColumnRenamed("d2", "d"), table, ["k"], mode="upsert", partition_by="d")


def test_partitioned_upsert_keeps_stored_rows_of_a_null_partition(spark, scratch):
    table = f"{scratch}/n"
    first = spark.createDataFrame([(1, None, 1.0), (2, None, 2.0), (3, "2026-03-02", 3.0)], "k int, d string, v double")
    merge_table(spark, first, table, ["k", "d"], mode="upsert", partition_by="d")
    batch = spark.createDataFrame([(2, None, 20.0)], "k int, d string, v double")
    merge_table(spark, batch, table, ["k", "d"], mode="upsert", partition_by="d")
    stored = spark.read.parquet(table).collect()
    rows = {(r.k, None if r.d is None else str(r.d)): r.v for r in stored}
    assert len(stored) == 3
    assert rows == {(1, None): 1.0, (2, None): 20.0, (3, "2026-03-02"): 3.0}


def test_export_csv_joins_all_parts_into_one_file(spark, scratch):
    rows = spark.range(0, 5000, 1, 7).selectExpr("id", "concat('a,', id) AS name").orderBy("id")
    path = export_csv(rows, f"{scratch}/out")
    assert [f for f in os.listdir(f"{scratch}/out") if f.endswith(".csv")] == ["part-00000.csv"]
    with open(path.removeprefix("file:"), newline="") as file:
        found = list(csv.reader(file))
    assert found == [["id", "name"], *([str(i), f"a,{i}"] for i in range(5000))]
