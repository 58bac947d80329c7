"""Data-quality checks and profiles of raw activity and of the cell-hour table."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridpulse.functions.columns import MEASURES, RAW_MEASURES, floor_hour, normalized_text
from gridpulse.operators.clean import RAW_COLUMNS, quarantine_reason


def quality_profile(raw: DataFrame) -> DataFrame:
    """Null, NaN, infinite and negative counts per raw column, plus exact repeats.

    One pass over the raw rows: a group-by over all columns (partially
    aggregated, so repeated copies collapse map-side) gives each distinct row
    with its multiplicity, and the per-column counts are weighted sums over
    those distinct rows.
    """
    dtypes = dict(raw.dtypes)
    cols = [c for c in RAW_COLUMNS if c in dtypes]
    grouped = raw.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))

    def weighted(cond, name: str):
        return F.coalesce(F.sum(F.when(cond, F.col("_copies")).otherwise(0)), F.lit(0)).cast("bigint").alias(name)

    exprs = []
    for c in cols:
        exprs.append(weighted(F.col(c).isNull(), f"{c}__null"))
        if dtypes[c] == "double":
            exprs += [
                weighted(F.isnan(c), f"{c}__nan"),
                weighted(F.col(c).isin(float("inf"), float("-inf")), f"{c}__inf"),
                weighted((F.col(c) < 0) & ~F.isnan(c), f"{c}__neg"),
            ]
    wide = grouped.agg(*exprs, (F.sum("_copies") - F.count(F.lit(1))).alias("duplicate_rows"))

    def pick(c: str, kind: str):
        name = f"{c}__{kind}"
        return F.col(name) if name in wide.columns else F.lit(None).cast("bigint")

    rows = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(c).alias("column_name"),
                    pick(c, "null").alias("null_count"),
                    pick(c, "nan").alias("nan_count"),
                    pick(c, "inf").alias("infinite_count"),
                    pick(c, "neg").alias("negative_count"),
                )
                for c in cols
            ]
        )
    )
    total_nulls = reduce(lambda a, b: a + b, [F.col(f"{c}__null") for c in cols])
    return wide.select(rows.alias("r"), "duplicate_rows", total_nulls.alias("total_nulls")).select(
        "r.column_name", "r.null_count", "r.nan_count", "r.infinite_count", "r.negative_count",
        "duplicate_rows", "total_nulls",
    )


def _distinct_with_null(c: str):
    return F.countDistinct(c) + F.max(F.when(F.col(c).isNull(), 1).otherwise(0))


def dataset_profile(raw: DataFrame) -> DataFrame:
    """Rows, distinct files, cells, codes and timestamps (NULL counts as one value), ranges."""
    return raw.agg(
        F.count(F.lit(1)).alias("row_count"),
        _distinct_with_null("source_file").cast("bigint").alias("distinct_files"),
        _distinct_with_null("CellID").cast("bigint").alias("distinct_cells"),
        _distinct_with_null("countrycode").cast("bigint").alias("distinct_country_codes"),
        _distinct_with_null("datetime").cast("bigint").alias("distinct_hours"),
        F.min("CellID").alias("min_cell_id"),
        F.max("CellID").alias("max_cell_id"),
        F.min("datetime").alias("min_datetime"),
        F.max("datetime").alias("max_datetime"),
        F.count_if(F.col("source_file").isNull() | (F.trim(F.col("source_file")) == "")).alias("rows_without_lineage"),
    )


def approx_dataset_profile(raw: DataFrame, rsd: float = 0.01) -> DataFrame:
    """As :func:`dataset_profile` with HyperLogLog++ distinct counts of non-null values."""
    return raw.agg(
        F.count(F.lit(1)).alias("row_count"),
        *[
            F.approx_count_distinct(c, rsd).cast("bigint").alias(name)
            for c, name in [
                ("source_file", "distinct_files"),
                ("CellID", "distinct_cells"),
                ("countrycode", "distinct_country_codes"),
                ("datetime", "distinct_hours"),
            ]
        ],
        F.min("CellID").alias("min_cell_id"),
        F.max("CellID").alias("max_cell_id"),
        F.min("datetime").alias("min_datetime"),
        F.max("datetime").alias("max_datetime"),
        F.count_if(F.col("source_file").isNull() | (F.trim(F.col("source_file")) == "")).alias("rows_without_lineage"),
    )


def cadence_check(raw: DataFrame) -> DataFrame:
    """Histogram of steps between consecutive distinct timestamps, with the mode marked.

    Steps inside a day are found day by day in parallel.  The step from a day's
    last timestamp to the first one of the next day with data needs one row
    per day only.
    """
    stamps = raw.where(F.col("datetime").isNotNull()).select("datetime").distinct().withColumn("_day", F.to_date("datetime"))

    def step(start: Column, end: Column) -> Column:
        return F.timestamp_diff("SECOND", start, end).alias("step_seconds")

    inside = stamps.select(step(F.col("datetime"), F.lead("datetime").over(Window.partitionBy("_day").orderBy("datetime"))))
    days = stamps.groupBy("_day").agg(F.min("datetime").alias("_first"), F.max("datetime").alias("_last"))
    between = days.select(step(F.col("_last"), F.lead("_first").over(Window.orderBy("_day"))))
    steps = inside.unionAll(between).where(F.col("step_seconds").isNotNull())
    hist = steps.groupBy("step_seconds").agg(F.count(F.lit(1)).alias("occurrences"))
    mode_w = Window.orderBy(F.col("occurrences").desc(), F.col("step_seconds").asc())
    all_w = Window.partitionBy(F.lit(0))
    return hist.select(
        F.col("step_seconds").cast("bigint").alias("step_seconds"),
        "occurrences",
        (F.row_number().over(mode_w) == 1).alias("is_mode"),
        F.bool_and(F.col("step_seconds") == 3600).over(all_w).alias("all_hourly"),
    )


def fan_in_histogram(raw: DataFrame) -> DataFrame:
    """How many raw rows feed each (cell, timestamp): a histogram of those counts."""
    per_key = (
        raw.where(F.col("CellID").isNotNull() & F.col("datetime").isNotNull())
        .groupBy("CellID", "datetime")
        .agg(F.count(F.lit(1)).alias("rows_per_cell_hour"))
    )
    return per_key.groupBy("rows_per_cell_hour").agg(F.count(F.lit(1)).alias("cell_hours"))


def load_health_status(h: DataFrame, log: DataFrame) -> DataFrame:
    """Latest hour, fact rows, valid and invalid loads and an overall status, in one row."""
    facts = h.agg(F.max("timestamp").alias("latest_hour"), F.count(F.lit(1)).alias("fact_rows"))
    status = normalized_text(F.col("status"))
    loads = log.agg(
        F.count_if(status == "VALID").alias("valid_loads"),
        F.count_if(status == "INVALID").alias("invalid_loads"),
        F.countDistinct(F.when(status == "INVALID", F.col("filename"))).alias("rejected_files"),
    )
    out = facts.crossJoin(loads)
    return out.select(
        "latest_hour",
        "fact_rows",
        "valid_loads",
        "invalid_loads",
        "rejected_files",
        F.when(F.col("fact_rows") == 0, "UNHEALTHY")
        .when(F.col("invalid_loads") > 0, "DEGRADED")
        .otherwise("HEALTHY")
        .alias("status"),
    )


def grain_check(df: DataFrame, keys: list[str], samples: int = 5) -> DataFrame:
    """Rows, duplicated keys, up to ``samples`` example keys and PASS or FAIL, in one row."""
    per_key = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    counts = per_key.agg(
        F.sum("_n").alias("rows"),
        F.count_if(F.col("_n") > 1).alias("duplicated_keys"),
    )
    # The smallest duplicated keys by a top-k (each task keeps ``samples`` rows),
    # so the sample list never gathers all duplicated keys in one place.
    first = per_key.where(F.col("_n") > 1).select(F.struct(*keys).alias("_k")).orderBy("_k").limit(samples)
    listed = first.agg(F.array_sort(F.collect_list("_k")).alias("samples"))
    out = counts.crossJoin(listed)
    return out.withColumn("status", F.when(F.col("duplicated_keys") == 0, "PASS").otherwise("FAIL"))


def date_verdicts(h: DataFrame, features: DataFrame, tolerance_pct: int = 20) -> DataFrame:
    """One row per date of the cell-hour table: its volume and the first reason against publishing it.

    ``reason`` is NULL for a good date, else ``NULL_KEY`` (no cell or hour),
    ``REPEATED_KEY``, ``NEGATIVE_MEASURE`` or ``VOLUME``: the rows differ by more than
    ``tolerance_pct`` percent from 24 hours of every cell of the whole table.
    Cells without a feature are counted as a warning and block nothing.
    """
    lowest = F.least(*[F.col(m) for m in MEASURES])
    per_cell = h.groupBy("date", "grid_id").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.count_distinct("timestamp").alias("_hours"),
        F.count_if(F.col("timestamp").isNull() | F.col("grid_id").isNull()).alias("_null_keys"),
        F.count_if(lowest < 0).alias("_negative"),
    )
    placed = features.select(F.col("properties.cellId").alias("grid_id"), F.lit(True).alias("_placed")).distinct()
    per_date = per_cell.join(placed, "grid_id", "left").groupBy("date").agg(
        F.sum("_rows").alias("cell_hours"),
        F.sum(F.col("_rows") - F.col("_hours") - F.col("_null_keys")).alias("_repeated"),
        F.sum("_null_keys").alias("_null_keys"),
        F.sum("_negative").alias("_negative"),
        F.count_if(F.col("grid_id").isNotNull() & F.col("_placed").isNull()).alias("unmatched_cells"),
    )
    cells = h.agg(F.count_distinct("grid_id").alias("_cells"))
    expected = F.col("expected_cell_hours")
    off = F.abs(F.col("cell_hours") - expected) * 100
    reason = (
        F.when(F.col("_null_keys") > 0, "NULL_KEY")
        .when(F.col("_repeated") > 0, "REPEATED_KEY")
        .when(F.col("_negative") > 0, "NEGATIVE_MEASURE")
        .when(off > expected * tolerance_pct, "VOLUME")
    )
    return per_date.crossJoin(cells).withColumn("expected_cell_hours", F.col("_cells") * 24).select(
        "date", "cell_hours", "expected_cell_hours", "unmatched_cells", reason.alias("reason")
    )


def rollup_invariants(input_rows: int, h: DataFrame) -> DataFrame:
    """Rollup checks: fewer rows than its ``input_rows`` kept raw rows, at most dates x 24 x cells, no country code."""
    out = h.agg(
        F.count(F.lit(1)).alias("output_rows"),
        F.countDistinct("date").alias("dates"),
        F.countDistinct("grid_id").alias("cells"),
    )
    both = out.select(F.lit(input_rows).cast("bigint").alias("input_rows"), "*")
    return both.select(
        "*",
        (F.col("output_rows") < F.col("input_rows")).alias("shrinks"),
        (F.col("output_rows") <= F.col("dates") * 24 * F.col("cells")).alias("within_bound"),
        F.lit("country_code" not in h.columns).alias("no_country_code"),
    )


def run_rows(raw: DataFrame, polygons: DataFrame, run_id: int) -> DataFrame:
    """One row per date of ``raw``: what a run read, kept and quarantined, and how far the geometry covers it.

    ``polygons`` holds one row per cell with its ``geometry`` or NULL.  Rows
    without a time form a row with a NULL date.  Rows are counted per cell-hour
    first, so a busy cell reaches the later steps as one row per hour.
    """
    reason = quarantine_reason()
    per_hour = raw.groupBy(
        F.to_date("datetime").alias("date"),
        reason.alias("_reason"),
        F.when(reason.isNull(), F.col("CellID")).alias("grid_id"),
        F.when(reason.isNull(), floor_hour("datetime")).alias("_hour"),
    ).agg(F.count(F.lit(1)).alias("_n"))

    def rows_with(name: str | None) -> Column:
        same = F.col("_reason").isNull() if name is None else F.col("_reason") == name
        return F.coalesce(F.sum(F.when(same, F.col("_n"))), F.lit(0))

    counts = {"kept_rows": None, "null_cell_rows": "NULL_CELL", "null_time_rows": "NULL_TIME", "negative_rows": "NEGATIVE_MEASURE"}
    per_cell = per_hour.groupBy("date", "grid_id").agg(
        F.sum("_n").alias("input_rows"),
        *[rows_with(name).alias(column) for column, name in counts.items()],
        F.count("_hour").alias("cell_hours"),
    )
    covered = polygons.where(F.col("geometry").isNotNull()).select("grid_id", F.lit(True).alias("_covered"))
    per_date = per_cell.join(covered, "grid_id", "left").groupBy("date").agg(
        *[F.sum(c).alias(c) for c in ("input_rows", *counts, "cell_hours")],
        F.count("grid_id").alias("cells"),
        F.count("_covered").alias("_with_geometry"),
    )
    coverage = F.coalesce(F.try_divide(F.col("_with_geometry") * 100.0, F.col("cells")), F.lit(0.0))
    return per_date.select(
        F.lit(run_id).cast("int").alias("run_id"), "date", "input_rows", *counts, "cells", "cell_hours", coverage.alias("coverage_pct")
    )


def reconcile_table(expected: DataFrame, stored: DataFrame, keys: list[str]) -> DataFrame:
    """Row and distinct-key counts of the expected and the stored table, and whether they agree."""

    def counts(df: DataFrame, tag: str) -> DataFrame:
        return df.agg(
            F.count(F.lit(1)).alias(f"{tag}_rows"),
            F.count_distinct(*[F.col(k) for k in keys]).alias(f"{tag}_keys"),
        )

    both = counts(expected, "expected").crossJoin(counts(stored, "stored"))
    return both.withColumns(
        {
            "schema_matches": F.lit(expected.schema.simpleString() == stored.schema.simpleString()),
            "counts_match": (F.col("expected_rows") == F.col("stored_rows"))
            & (F.col("expected_keys") == F.col("stored_keys")),
        }
    )
