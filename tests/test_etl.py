"""Daily ETL, landing gate, incremental ingest and warehouse load, on real files in a fresh folder."""

import pytest
from pyspark.sql import functions as F

from gridpulse.plans import etl
from tests.conftest import data_root
from tests.oracle import assert_matches, connect

CASES = [
    (etl.etl_run_summary, etl.ETL_RUN_SUMMARY_SQL, None),
    (etl.daily_etl, etl.DAILY_ETL_SQL, ["grid_id", "timestamp"]),
    (etl.warehouse_load, etl.WAREHOUSE_LOAD_SQL, ["grid_id", "time_key"]),
    (etl.star_view, etl.STAR_VIEW_SQL, ["grid_id", "time_key"]),
    (etl.daily_run_table, etl.DAILY_RUN_TABLE_SQL, ["run_id", "date"]),
]


@pytest.mark.parametrize("fn,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, fn, sql, key, folder, scratch):
    root = f"{data_root()}/{folder}"
    assert_matches(fn(spark, root, scratch), connect(root), sql, key=key, json_cols=("geometry",), rel=1e-8)


def test_etl_writes_nothing_when_grain_check_fails(spark, sf0001, scratch):
    raw = spark.read.parquet(f"{sf0001}/activity_raw.parquet")
    geometry = spark.read.parquet(f"{sf0001}/grid_features.parquet")
    from gridpulse.operators import quality

    original = quality.grain_check

    def failing(df, keys, samples=5):
        return original(df, keys, samples).withColumn("status", F.lit("FAIL"))

    quality.grain_check = failing
    try:
        with pytest.raises(etl.CheckFailed):
            etl.run_daily_etl(spark, raw, geometry, f"{scratch}/out")
    finally:
        quality.grain_check = original
    from gridpulse.sources.store import path_exists

    assert not path_exists(spark, f"{scratch}/out")


def test_a_recorded_run_cannot_be_changed(spark, sf0001, scratch):
    raw = spark.read.parquet(f"{sf0001}/activity_raw.parquet")
    geometry = spark.read.parquet(f"{sf0001}/grid_features.parquet")
    etl.append_run(spark, raw, geometry, f"{scratch}/runs", 1)
    recorded = spark.read.parquet(f"{scratch}/runs").agg({"input_rows": "sum"}).first()[0]
    assert recorded == raw.count()
    with pytest.raises(Exception, match="(?i)exist"):
        etl.append_run(spark, raw.limit(1), geometry, f"{scratch}/runs", 1)


def test_etl_main_exit_codes(spark, sf0001, scratch):
    assert etl.main([sf0001, f"{scratch}/cli"]) == 0
    assert etl.main([f"{scratch}/no-such-folder", f"{scratch}/cli2"]) == 1


LANDING_EXPECTED = {
    "2026-03-09.csv": ("VALID", None),
    "2026-03-10.csv": ("VALID", None),
    "2026-03-11.csv": ("INVALID", "negative:smsin"),
    "2026-03-12.csv": ("INVALID", "zero_rows"),
    "2026-03-13.csv": ("INVALID", "unreadable"),
    "2026-03-14.csv": ("INVALID", "missing_columns"),
    "2026-03-15.csv": ("INVALID", "bad_datetime"),
}


def test_landing_gate_verdicts_and_routing(spark, sf001, scratch):
    verdicts = {r.file_name: r for r in etl.landing_gate(spark, sf001, scratch).collect()}
    assert not any(n.endswith(".part") for n in verdicts)
    for suffix, (status, failure) in LANDING_EXPECTED.items():
        [row] = [r for n, r in verdicts.items() if n.endswith(suffix)]
        assert (row.status, row.failure) == (status, failure), suffix
        assert row.newly_routed
    [again] = [r for n, r in verdicts.items() if n.endswith("2026-03-06.csv")]
    assert again.status == "VALID" and not again.newly_routed
    [missing] = [r for n, r in verdicts.items() if n.endswith("2026-03-14.csv")]
    assert missing.bad_count == 1
    routed = spark.read.parquet(f"{scratch}/zones/raw").select("source_file").distinct().count()
    assert routed == 2
    # A second run routes nothing new: every name is now logged with its status.
    second = etl.landing_gate(spark, sf001, scratch)
    assert second.where("newly_routed").count() == 0


def test_infer_schema_flags_text_and_order(spark, sf001):
    rows = etl.infer_csv_schema(spark, sf001).collect()
    by = {(r.file_name[-14:], r.column_name): r for r in rows}
    assert by[("2026-03-10.csv", "quality")].declared_type is None
    assert by[("2026-03-10.csv", "quality")].inferred_type == "string"
    assert by[("2026-03-09.csv", "datetime")].inferred_type == "timestamp"
    assert by[("2026-03-09.csv", "CellID")].matches
    # "n/a" is a missing-value token, so the remaining internet values are numbers.
    assert by[("2026-03-11.csv", "internet")].inferred_type == "double"


def test_ingest_is_idempotent_and_rewrites_touched_dates(spark, sf001, scratch):
    out = etl.ingest_new_files(spark, sf001, scratch)
    keys = out.select("grid_id", "timestamp")
    assert keys.distinct().count() == out.count()
    dates = {r.date.isoformat() for r in out.select("date").distinct().collect()}
    assert {"2026-03-09", "2026-03-10"} <= dates
    before = sorted(map(tuple, out.collect()))
    etl.run_ingest(spark, sf001, scratch)
    after = sorted(map(tuple, etl.read_cell_table(spark, f"{scratch}/cell_hours").collect()))
    assert before == after


def test_nightly_tables_hold_the_files_accepted_tonight(spark, sf001, scratch):
    steps = etl.nightly_refresh(spark, sf001, scratch).collect()
    assert {row["status"] for row in steps} == {"SUCCESS"}
    dates = {str(row["date"]) for row in etl.read_cell_table(spark, f"{scratch}/etl/analytics").select("date").distinct().collect()}
    assert {"2026-03-08", "2026-03-09", "2026-03-10"} <= dates
