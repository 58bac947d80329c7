"""Batch jobs that write tables: daily ETL, landing gate, incremental ingest, warehouse load.

Every job validates before it writes: the cell-hour table is built once
into the shared checkpoint folder, checks run as actions on it, and only then do the writers run,
so a failed check leaves no output behind.  Outputs go below a folder given by
the caller (or a fresh folder under the session's shared checkpoint folder).
"""

from __future__ import annotations

import datetime as dt
import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridpulse.functions.columns import MEASURES, as_timestamp, time_key
from gridpulse.operators import clean, geo, quality
from gridpulse.operators.rollup import CELL_HOUR_COLUMNS, KPI_COLUMNS, cell_hours
from gridpulse.plans.common import checkpointed, with_views
from gridpulse.session import new_work_dir
from gridpulse.sources import landing
from gridpulse.sources.files import file_date
from gridpulse.sources.store import merge_table, table_exists, write_partitioned
from gridpulse.sources.tables import read_table


#: Columns of the run table, in order.
RUN_COLUMNS = (
    "run_id", "date", "input_rows", "kept_rows", "null_cell_rows", "null_time_rows", "negative_rows", "cells", "cell_hours", "coverage_pct",
)


class CheckFailed(RuntimeError):
    """A validation stage failed; nothing was written."""


def _etl_summary(raw: DataFrame, h: DataFrame, status: str) -> DataFrame:
    kept = ~clean.rejected_condition()
    raw_part = raw.agg(
        F.countDistinct("source_file").alias("files"),
        F.count(F.lit(1)).alias("raw_rows"),
        F.count_if(~kept).alias("rejected_rows"),
        F.sum(F.when(kept, clean.null_measure_count()).otherwise(0)).cast("bigint").alias("null_measures"),
    )
    h_part = h.agg(F.count(F.lit(1)).alias("cell_hours"), F.countDistinct("grid_id").alias("grids"))
    return raw_part.crossJoin(h_part).select(
        F.lit(status).alias("status"),
        "files",
        "raw_rows",
        "rejected_rows",
        (F.col("raw_rows") - F.col("rejected_rows")).alias("kept_rows"),
        "null_measures",
        "cell_hours",
        "grids",
    )


def _observed_summary(raw: DataFrame, seen: dict, h: DataFrame) -> DataFrame:
    """The run summary from the counts taken during the run; only file names are read again."""
    files = raw.agg(F.countDistinct("source_file").alias("files"))
    h_part = h.agg(F.count(F.lit(1)).alias("cell_hours"), F.countDistinct("grid_id").alias("grids"))
    return files.crossJoin(h_part).select(
        F.lit("SUCCESS").alias("status"),
        "files",
        F.lit(seen["raw_rows"]).cast("bigint").alias("raw_rows"),
        F.lit(seen["rejected_rows"]).cast("bigint").alias("rejected_rows"),
        F.lit(seen["raw_rows"] - seen["rejected_rows"]).cast("bigint").alias("kept_rows"),
        F.lit(seen["null_measures"]).cast("bigint").alias("null_measures"),
        "cell_hours",
        "grids",
    )


def run_daily_etl(spark: SparkSession, raw: DataFrame, geometry: DataFrame, out: str, strict: bool = False) -> dict:
    """Clean, roll up, check, enrich and write; returns output paths and reports.

    Writes ``rejected``, ``enriched`` (partitioned by date, replacing only the
    dates present) and ``analytics`` (no geometry) below ``out``.
    """
    if strict:
        clean.require_columns(raw)
    _, rejected = clean.quarantine(raw)
    # Raw, rejected and missing-field counts in one aggregate pass (no shuffle:
    # one partial row per task); the checks and the run summary use them.
    counts = raw.agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.count_if(clean.rejected_condition()).alias("rejected_rows"),
        F.sum(F.when(~clean.rejected_condition(), clean.null_measure_count()).otherwise(0)).alias("null_measures"),
    )
    seen = {k: int(v or 0) for k, v in counts.collect()[0].asDict().items()}
    # The cell-hour table is written once to the shared checkpoint folder; the
    # checks and the writers read that copy.
    h = checkpointed(spark, cell_hours(raw))
    grain = quality.grain_check(h, ["grid_id", "timestamp"]).collect()[0]
    if grain["status"] != "PASS":
        raise CheckFailed(f"(grid_id, timestamp) repeats in {grain['duplicated_keys']} keys")
    inv = quality.rollup_invariants(seen["raw_rows"] - seen["rejected_rows"], h).collect()[0]
    if strict and not (inv["shrinks"] and inv["within_bound"] and inv["no_country_code"]):
        raise CheckFailed(f"rollup invariants failed: {inv.asDict()}")
    coverage = geo.enrichment_coverage(h, geo.polygon_geometry(geometry)).collect()[0].asDict()
    enriched = geo.enrich_geometry(h, geometry).select(*CELL_HOUR_COLUMNS, "geometry")
    rejected.write.mode("overwrite").parquet(f"{out}/rejected")
    write_partitioned(enriched, f"{out}/enriched", "date", incremental=True)
    write_partitioned(h.select(*CELL_HOUR_COLUMNS), f"{out}/analytics", "date", incremental=True)
    return {"out": out, "raw_counts": seen, "invariants": inv.asDict(), "coverage": coverage, "status": "SUCCESS"}


def append_run(spark: SparkSession, raw: DataFrame, geometry: DataFrame, table: str, run_id: int) -> None:
    """Add one ETL run to the run table: its row counts and geometry coverage by date.

    A run is a folder of its own, written once: a later run, or the same one
    again, cannot change an earlier row.
    """
    rows = quality.run_rows(raw, geo.polygon_geometry(geometry), run_id)
    rows.drop("run_id").coalesce(1).write.mode("errorifexists").parquet(f"{table}/run_id={run_id}")


def daily_run_table(spark: SparkSession, root: str, work: str | None = None, date="2026-03-05") -> DataFrame:
    """Run the ETL on the files dated up to ``date``, then on all others, and return the run table.

    ``work`` keeps each run's outputs and the run table ``etl_runs``.
    """
    work = work or new_work_dir(spark, "runs")
    raw, geometry = read_table(spark, root, "activity_raw"), read_table(spark, root, "grid_features")
    early = F.coalesce(file_date() <= F.lit(date).cast("date"), F.lit(False))
    for run_id, delivered in enumerate((raw.where(early), raw.where(~early)), start=1):
        run_daily_etl(spark, delivered, geometry, f"{work}/run-{run_id}")
        append_run(spark, delivered, geometry, f"{work}/etl_runs", run_id)
    return spark.read.parquet(f"{work}/etl_runs").select(*RUN_COLUMNS)


def read_cell_table(spark: SparkSession, path: str, extra: tuple[str, ...] = ()) -> DataFrame:
    """A date-partitioned cell-hour table, columns in table order."""
    return spark.read.parquet(path).select(*CELL_HOUR_COLUMNS, *extra)


def daily_etl(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Run the daily ETL over all raw activity and return the enriched cell-hour table."""
    out = out or new_work_dir(spark, "etl")
    run_daily_etl(spark, read_table(spark, root, "activity_raw"), read_table(spark, root, "grid_features"), out)
    return read_cell_table(spark, f"{out}/enriched", ("geometry",))


def etl_run_summary(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Run the daily ETL and return its one-row run summary."""
    out = out or new_work_dir(spark, "etl")
    raw = read_table(spark, root, "activity_raw")
    try:
        report = run_daily_etl(spark, raw, read_table(spark, root, "grid_features"), out)
        return _observed_summary(raw, report["raw_counts"], read_cell_table(spark, f"{out}/analytics"))
    except Exception:  # whatever stopped the run, its summary says so
        return _etl_summary(raw, cell_hours(raw), "FAILED")


def main(argv: list[str] | None = None) -> int:
    """``python -m gridpulse.plans.etl <table folder> <output folder>``; exit code 1 on failure."""
    from gridpulse.session import build_session

    args = argv if argv is not None else sys.argv[1:]
    if len(args) != 2:
        print("usage: python -m gridpulse.plans.etl <table folder> <output folder>", file=sys.stderr)
        return 2
    spark = build_session()
    try:
        report = run_daily_etl(spark, read_table(spark, args[0], "activity_raw"), read_table(spark, args[0], "grid_features"), args[1])
    except Exception as exc:  # the job reports any failure through its exit code
        print(f"daily ETL failed: {exc}", file=sys.stderr)
        return 1
    print(report)
    return 0


# ----------------------------------------------------------------------------- landing gate

def run_landing_gate(spark: SparkSession, files: DataFrame, lines: DataFrame, log_path: str, zones: str,
                     run_ts: dt.datetime | None = None) -> DataFrame:
    """Judge every daily file, route newly judged whole files, append the log; returns verdicts."""
    log = spark.read.parquet(log_path)
    verdicts = landing.judge_files(files, lines, log).checkpoint(eager=True)
    fresh = verdicts.where("newly_routed")
    valid = fresh.where(F.col("status") == "VALID").select("file_name")
    invalid = fresh.where(F.col("status") == "INVALID")
    rows = landing.parse_raw_rows(lines, valid)
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("source_file").parquet(f"{zones}/raw")
    _reject(lines, invalid, f"{zones}/rejected")
    landing.log_rows(verdicts, run_ts or dt.datetime.now()).write.mode("append").parquet(log_path)
    return verdicts


def _reject(lines: DataFrame, names: DataFrame, zone: str) -> None:
    """Write whole files to the rejected zone, one partition a file; an empty file leaves a row as well."""
    files = landing.whole_files(lines, names)
    files.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("file_name").parquet(zone)


def _work_log(spark: SparkSession, root: str, work: str) -> str:
    path = f"{work}/ingestion_log"
    if not table_exists(spark, path):
        read_table(spark, root, "ingestion_log").write.mode("overwrite").parquet(path)
    return path


def landing_gate(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Judge and route the landing folder's daily files; the log is a copy kept in ``work``."""
    work = work or new_work_dir(spark, "landing")
    log_path = _work_log(spark, root, work)
    return run_landing_gate(
        spark, read_table(spark, root, "landing_files"), read_table(spark, root, "landing_lines"), log_path, f"{work}/zones"
    )


def landing_totals(spark: SparkSession, root: str) -> DataFrame:
    """How many daily files the gate detects, accepts and rejects, and how many the ETL still has to load."""
    lines, log = read_table(spark, root, "landing_lines"), read_table(spark, root, "ingestion_log")
    return landing.audit_totals(landing.judge_files(read_table(spark, root, "landing_files"), lines, log))


def landing_volume_gate(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Judge the landing folder's files by volume, time and cell; ``work`` keeps rejected files and the log."""
    work = work or new_work_dir(spark, "volume-gate")
    lines = read_table(spark, root, "landing_lines")
    largest = read_table(spark, root, "grid_features").agg(F.max("properties.cellId")).first()[0] or 0
    last_cell = -(-largest // geo.LATTICE_WIDTH) * geo.LATTICE_WIDTH  # the end of the largest cell's lattice row
    verdicts = checkpointed(spark, landing.judge_volumes(
        read_table(spark, root, "landing_files"), lines, read_table(spark, root, "ingestion_log"), last_cell
    ))
    _reject(lines, verdicts.where(~F.col("accepted")), f"{work}/rejected")
    logged = verdicts.withColumn("status", F.when(F.col("accepted"), "VALID").otherwise("INVALID"))
    landing.log_rows(logged, dt.datetime.now()).write.mode("append").parquet(f"{work}/volume_log")
    return verdicts


def redelivery_diff(spark: SparkSession, root: str) -> DataFrame:
    """Record by record, how files delivered again differ from their accepted version."""
    lines = read_table(spark, root, "landing_lines")
    verdicts = landing.judge_files(read_table(spark, root, "landing_files"), lines, read_table(spark, root, "ingestion_log"))
    again = checkpointed(spark, verdicts.where((F.col("status") == "VALID") & ~F.col("newly_routed")).select("file_name"))
    # One row per file in the landing folder; as literals the names reach the scan of the raw table.
    names = [r["file_name"] for r in again.collect()]
    accepted = read_table(spark, root, "activity_raw").where(F.col("source_file").isin(names))
    return landing.redelivery_diff(landing.parse_raw_rows(lines, again), accepted)


def infer_csv_schema(spark: SparkSession, root: str) -> DataFrame:
    """Inferred against declared column types of every landing CSV file."""
    return landing.infer_csv_schema(read_table(spark, root, "landing_files"), read_table(spark, root, "landing_lines"))


# ----------------------------------------------------------------------------- incremental ingest

def run_ingest(spark: SparkSession, root: str, state: str) -> dict:
    """Merge newly accepted landing files into the cell-hour table at ``state``.

    A file counts as done only after the table is written; every step before
    that is an overwrite keyed by file or date, so a rerun after a stop at
    any point gives the same table.  A run with no new file is a no-op.
    """
    table, zone, done_path = f"{state}/cell_hours", f"{state}/raw_zone", f"{state}/ingested_files"
    raw = read_table(spark, root, "activity_raw")
    if not table_exists(spark, table):
        write_partitioned(cell_hours(raw), table, "date", incremental=False)
    verdicts = landing.judge_files(
        read_table(spark, root, "landing_files"), read_table(spark, root, "landing_lines"),
        read_table(spark, root, "ingestion_log"),
    )
    new = verdicts.where((F.col("status") == "VALID") & F.col("newly_routed")).select("file_name")
    if table_exists(spark, done_path):
        new = new.join(spark.read.parquet(done_path), "file_name", "left_anti")
    new = new.checkpoint(eager=True)
    if new.limit(1).count() == 0:
        return {"new_files": 0}
    lines = read_table(spark, root, "landing_lines")
    parsed = landing.parse_raw_rows(lines, new)
    parsed.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("source_file").parquet(zone)
    landed = spark.read.parquet(zone).join(new.withColumnRenamed("file_name", "source_file"), "source_file", "left_semi")
    # The dates the new files touch are few (the days they cover); as literals,
    # with a datetime range the Parquet scan can prune by, they select the raw
    # rows of those dates without reading the rest of the history.
    touched = sorted(r[0] for r in cell_hours(landed.select(*clean.RAW_COLUMNS)).select("date").distinct().collect())
    if not touched:  # every row of the new files was quarantined
        new.withColumn("ingested_at", F.localtimestamp()).write.mode("append").parquet(done_path)
        return {"new_files": "without usable rows"}
    every = raw.unionByName(spark.read.parquet(zone).select(*clean.RAW_COLUMNS))
    lo = dt.datetime.combine(touched[0], dt.time())
    hi = dt.datetime.combine(touched[-1], dt.time()) + dt.timedelta(days=1)
    hour_date = F.to_date("datetime")
    rows = every.where(
        (F.col("datetime") >= as_timestamp(lo)) & (F.col("datetime") < as_timestamp(hi)) & hour_date.isin(touched)
    )
    merged = cell_hours(rows)
    write_partitioned(merged, table, "date", incremental=True)
    new.withColumn("ingested_at", F.localtimestamp()).write.mode("append").parquet(done_path)
    return {"new_files": "some"}


def ingest_new_files(spark: SparkSession, root: str, state: str | None = None) -> DataFrame:
    """Ingest accepted new landing files (twice: the rerun adds nothing) and return the table."""
    state = state or new_work_dir(spark, "ingest")
    run_ingest(spark, root, state)
    run_ingest(spark, root, state)
    return read_cell_table(spark, f"{state}/cell_hours")


# ----------------------------------------------------------------------------- warehouse

FACT_COLUMNS = ("grid_id", "time_key", *MEASURES, *KPI_COLUMNS)


def dim_time(h: DataFrame) -> DataFrame:
    """One row per observed hour: yyyyMMddHH key and calendar parts."""
    ts = h.select("timestamp").distinct()
    return ts.select(
        time_key("timestamp").alias("time_key"),
        "timestamp",
        F.to_date("timestamp").alias("date"),
        F.hour("timestamp").alias("hour"),
        F.dayofmonth("timestamp").alias("day"),
        F.month("timestamp").alias("month"),
        F.year("timestamp").alias("year"),
    )


def fact_activity(h: DataFrame) -> DataFrame:
    """Fact rows with the date that partitions the stored fact, so a load of new days rewrites only those."""
    return h.select("grid_id", time_key("timestamp").alias("time_key"), *MEASURES, *KPI_COLUMNS, F.col("date").alias("fact_date"))


def load_dimensions(spark: SparkSession, h: DataFrame, dim: DataFrame, wh: str) -> DataFrame:
    """Load dim_grid (only when empty) and dim_time (new keys only); returns the cells that facts may name."""
    merge_table(spark, dim, f"{wh}/dim_grid", ["grid_id"], mode="once")
    merge_table(spark, dim_time(h), f"{wh}/dim_time", ["time_key"], mode="ignore")
    return spark.read.parquet(f"{wh}/dim_grid").select("grid_id")


def run_warehouse_load(spark: SparkSession, h: DataFrame, dim: DataFrame, wh: str) -> dict:
    """Load the dimensions, then the fact (upsert by key); facts without a cell are counted and left out."""
    grids = load_dimensions(spark, h, dim, wh)
    facts = fact_activity(h)
    loadable = facts.join(grids, "grid_id", "left_semi")
    left_out = facts.join(grids, "grid_id", "left_anti").count()
    merge_table(spark, loadable, f"{wh}/fact_network_activity", ["grid_id", "time_key"], mode="upsert", partition_by="fact_date")
    # Earlier loads may have stored other keys; this load answers for its own.
    keys = ["grid_id", "time_key"]
    stored = spark.read.parquet(f"{wh}/fact_network_activity").join(loadable.select(*keys), keys, "left_semi")
    recon = quality.reconcile_table(loadable.select(*FACT_COLUMNS), stored.select(*FACT_COLUMNS), keys).collect()[0]
    if not recon["counts_match"]:
        raise CheckFailed(f"the stored fact differs from the loaded rows: {recon.asDict()}")
    return {"left_out": left_out, "reconcile": recon.asDict()}


def warehouse_load(spark: SparkSession, root: str, wh: str | None = None) -> DataFrame:
    """Load the star schema twice from the cell-hour table (the second load changes nothing)."""
    from gridpulse.plans.common import dimension, materialized_cell_hours

    wh = wh or new_work_dir(spark, "warehouse")
    h, dim = materialized_cell_hours(spark, root), dimension(spark, root)
    run_warehouse_load(spark, h, dim, wh)
    run_warehouse_load(spark, h, dim, wh)
    return spark.read.parquet(f"{wh}/fact_network_activity").select(*FACT_COLUMNS)


def star_view_of(spark: SparkSession, wh: str) -> DataFrame:
    """The fact joined to its hour and cell dimensions."""
    fact = spark.read.parquet(f"{wh}/fact_network_activity")
    t = spark.read.parquet(f"{wh}/dim_time")
    g = spark.read.parquet(f"{wh}/dim_grid").select("grid_id", "centroid_lon", "centroid_lat")
    joined = fact.join(t, "time_key").join(g, "grid_id")
    return joined.select(
        "grid_id", "time_key", "timestamp", "date", "hour", "day", "month", "year", "centroid_lon", "centroid_lat",
        "total_sms", "total_calls", "total_activity", "internet_share",
    )


def star_view(spark: SparkSession, root: str, wh: str | None = None) -> DataFrame:
    """Load the warehouse and return the wide reporting view."""
    wh = wh or new_work_dir(spark, "warehouse")
    warehouse_load(spark, root, wh)
    return star_view_of(spark, wh)


# ----------------------------------------------------------------------------- nightly chain

def nightly_refresh(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Gate, ETL, warehouse load, anomaly scoring, feature refresh and risk scoring, in order.

    The ETL reads the accepted history and every file that the gate has
    routed to the raw zone, so tonight's deliveries are in tonight's tables.
    A failing step stops the chain; later steps are reported as SKIPPED.
    """
    from gridpulse.plans.anomaly import run_anomaly_scoring
    from gridpulse.plans.common import dimension
    from gridpulse.plans.features import run_feature_refresh
    from gridpulse.plans.risk import run_risk_batch_scoring

    work = work or new_work_dir(spark, "nightly")
    raw = read_table(spark, root, "activity_raw")
    results: list[tuple[str, str, str]] = []

    def every_raw() -> DataFrame:
        landed = spark.read.schema(clean.RAW_SCHEMA_DDL).parquet(f"{work}/landing/zones/raw")
        return raw.select(*clean.RAW_COLUMNS).unionByName(landed.select(*clean.RAW_COLUMNS))

    def h_table() -> DataFrame:
        return read_cell_table(spark, f"{work}/etl/analytics")

    steps = [
        ("landing_gate", lambda: landing.audit_totals(landing_gate(spark, root, f"{work}/landing")).first().asDict()),
        ("daily_etl", lambda: run_daily_etl(spark, every_raw(), read_table(spark, root, "grid_features"), f"{work}/etl")["status"]),
        ("warehouse_load", lambda: run_warehouse_load(spark, h_table(), dimension(spark, root), f"{work}/warehouse")["left_out"]),
        ("anomaly_scoring", lambda: run_anomaly_scoring(spark, h_table(), f"{work}/scores").count()),
        ("feature_refresh", lambda: run_feature_refresh(spark, h_table(), f"{work}/features").count()),
        ("risk_batch_scoring", lambda: run_risk_batch_scoring(spark, h_table(), read_table(spark, root, "model_registry"), f"{work}/risk")["levels"]),
    ]
    failed = False
    for name, step in steps:
        if failed:
            results.append((name, "SKIPPED", ""))
            continue
        try:
            results.append((name, "SUCCESS", str(step())))
        except Exception as exc:  # a failed step stops the chain and is reported
            failed = True
            results.append((name, "FAILED", f"{type(exc).__name__}: {exc}"))
    return spark.createDataFrame(
        [(i + 1, n, s, d) for i, (n, s, d) in enumerate(results)], "step int, name string, status string, detail string"
    )


ETL_RUN_SUMMARY_SQL = with_views(
    """SELECT 'SUCCESS' AS status, (SELECT count(DISTINCT source_file) FROM activity_raw) AS files,
       (SELECT count(*) FROM activity_raw) AS raw_rows,
       (SELECT count(*) FROM activity_raw WHERE CellID IS NULL OR datetime IS NULL OR coalesce(smsin < 0, false)
          OR coalesce(smsout < 0, false) OR coalesce(callin < 0, false) OR coalesce(callout < 0, false)
          OR coalesce(internet < 0, false)) AS rejected_rows,
       (SELECT count(*) FROM activity_raw WHERE NOT (CellID IS NULL OR datetime IS NULL OR coalesce(smsin < 0, false)
          OR coalesce(smsout < 0, false) OR coalesce(callin < 0, false) OR coalesce(callout < 0, false)
          OR coalesce(internet < 0, false))) AS kept_rows,
       (SELECT CAST(sum((smsin IS NULL OR isnan(smsin))::INT + (smsout IS NULL OR isnan(smsout))::INT
                   + (callin IS NULL OR isnan(callin))::INT + (callout IS NULL OR isnan(callout))::INT
                   + (internet IS NULL OR isnan(internet))::INT) AS BIGINT)
          FROM activity_raw WHERE NOT (CellID IS NULL OR datetime IS NULL OR coalesce(smsin < 0, false)
          OR coalesce(smsout < 0, false) OR coalesce(callin < 0, false) OR coalesce(callout < 0, false)
          OR coalesce(internet < 0, false))) AS null_measures,
       (SELECT count(*) FROM h) AS cell_hours, (SELECT count(DISTINCT grid_id) FROM h) AS grids"""
)

DAILY_ETL_SQL = with_views(
    """, g AS (
  SELECT properties.cellId AS grid_id, arg_min(geometry, id) AS geometry FROM grid_features
  WHERE properties.cellId IS NOT NULL GROUP BY 1
)
SELECT h.*, CASE WHEN g.geometry.type = 'Polygon' THEN CAST(to_json(g.geometry) AS VARCHAR) END AS geometry
FROM h LEFT JOIN g USING (grid_id)"""
)

WAREHOUSE_LOAD_SQL = with_views(
    """SELECT grid_id, strftime(timestamp, '%Y%m%d%H') AS time_key, sms_in, sms_out, call_in, call_out, internet_activity,
       total_sms, total_calls, total_activity, internet_share FROM h WHERE grid_id IN (SELECT grid_id FROM dim)"""
)

STAR_VIEW_SQL = with_views(
    """SELECT h.grid_id, strftime(h.timestamp, '%Y%m%d%H') AS time_key, h.timestamp, h.date, h.hour,
       CAST(day(h.timestamp) AS INTEGER) AS day, CAST(month(h.timestamp) AS INTEGER) AS month,
       CAST(year(h.timestamp) AS INTEGER) AS year, d.centroid_lon, d.centroid_lat,
       h.total_sms, h.total_calls, h.total_activity, h.internet_share
FROM h JOIN dim d USING (grid_id)"""
)

_NEGATIVE = "(coalesce(smsin < 0, false) OR coalesce(smsout < 0, false) OR coalesce(callin < 0, false) OR coalesce(callout < 0, false) OR coalesce(internet < 0, false))"

DAILY_RUN_TABLE_SQL = with_views(
    rf""", g AS (
  SELECT properties.cellId AS cell, arg_min(geometry, id) AS geometry FROM grid_features WHERE properties.cellId IS NOT NULL GROUP BY 1
), r AS (
  SELECT CASE WHEN coalesce(try_cast(regexp_extract(source_file, '(\d{{4}}-\d{{2}}-\d{{2}})\.csv$', 1) AS DATE) <= DATE '2026-03-05', false)
              THEN 1 ELSE 2 END AS run_id, CAST(datetime AS DATE) AS date,
         CASE WHEN CellID IS NULL THEN 'C' WHEN datetime IS NULL THEN 'T' WHEN {_NEGATIVE} THEN 'N' ELSE 'K' END AS kind,
         CellID, date_trunc('hour', datetime) AS hr
  FROM activity_raw
)
SELECT run_id, date, count(*) AS input_rows, count(*) FILTER (WHERE kind = 'K') AS kept_rows,
       count(*) FILTER (WHERE kind = 'C') AS null_cell_rows, count(*) FILTER (WHERE kind = 'T') AS null_time_rows,
       count(*) FILTER (WHERE kind = 'N') AS negative_rows, count(DISTINCT CellID) FILTER (WHERE kind = 'K') AS cells,
       count(DISTINCT (CellID, hr)) FILTER (WHERE kind = 'K') AS cell_hours,
       coalesce(100.0 * count(DISTINCT CellID) FILTER (WHERE kind = 'K' AND CellID IN (SELECT cell FROM g WHERE geometry.type = 'Polygon'))
         / nullif(count(DISTINCT CellID) FILTER (WHERE kind = 'K'), 0), 0.0) AS coverage_pct
FROM r GROUP BY 1, 2"""
)


if __name__ == "__main__":
    sys.exit(main())
