"""Cleaning of raw activity records: renaming, quarantine and NULL filling.

A raw record is one (hour, cell, country code) row of a daily file.  Rows with
no cell, no time or a negative measure are quarantined; NaN measures are read
as missing; missing measures of kept rows count as zero activity.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridpulse.functions.columns import MEASURES, RAW_MEASURES, nan_to_null

#: Columns of the raw activity schema, in file order, plus the file lineage.
RAW_COLUMNS = ("datetime", "CellID", "countrycode", *RAW_MEASURES, "source_file")

RAW_SCHEMA_DDL = (
    "datetime timestamp_ntz, CellID int, countrycode int, smsin double, smsout double, "
    "callin double, callout double, internet double, source_file string"
)


def negative_measure(raw: DataFrame | None = None) -> Column:
    """True when any raw measure is below zero (NULL and NaN are not)."""
    checks = [F.coalesce(F.col(c) < 0, F.lit(False)) & ~F.coalesce(F.isnan(F.col(c)), F.lit(False)) for c in RAW_MEASURES]
    return reduce(lambda a, b: a | b, checks)


def rejected_condition() -> Column:
    """Quarantine predicate over the raw columns."""
    return F.col("CellID").isNull() | F.col("datetime").isNull() | negative_measure()


def quarantine_reason() -> Column:
    return (
        F.when(F.col("CellID").isNull(), "NULL_CELL")
        .when(F.col("datetime").isNull(), "NULL_TIME")
        .when(negative_measure(), "NEGATIVE_MEASURE")
    )


def quarantine(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split raw rows into (kept, rejected); rejected rows carry a ``reason``.

    Together they hold every input row exactly once.
    """
    # The kept side is a plain conjunction so the NULL checks reach the Parquet scan.
    kept = raw.where(F.col("CellID").isNotNull() & F.col("datetime").isNotNull() & ~negative_measure())
    rejected = raw.where(rejected_condition()).withColumn("reason", quarantine_reason())
    return kept, rejected


def quarantined_rows(raw: DataFrame) -> DataFrame:
    """The raw rows the cleaning step rejects, unchanged, with a reason."""
    return raw.where(rejected_condition()).select(*RAW_COLUMNS, quarantine_reason().alias("reason"))


def require_columns(df: DataFrame, columns=RAW_COLUMNS[:-1]) -> None:
    """Strict mode: raise when a raw column is missing."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"raw input lacks columns: {', '.join(missing)}")


def canonicalize(kept: DataFrame) -> DataFrame:
    """Rename raw columns to the curated names; NaN measures become NULL."""
    return kept.select(
        F.col("datetime").alias("timestamp"),
        F.col("CellID").alias("grid_id"),
        F.col("countrycode").alias("country_code"),
        *[nan_to_null(r).alias(m) for r, m in zip(RAW_MEASURES, MEASURES)],
        "source_file",
    )


def fill_measures(curated: DataFrame) -> DataFrame:
    """Missing measures count as zero activity (apply after quarantine)."""
    return curated.withColumns({m: F.coalesce(F.col(m), F.lit(0.0)) for m in MEASURES})


def null_measure_count() -> Column:
    """Number of missing (NULL or NaN) raw measure fields in a row."""
    return reduce(
        lambda a, b: a + b,
        [F.when(F.col(c).isNull() | F.isnan(F.col(c)), 1).otherwise(0) for c in RAW_MEASURES],
    )


def clean(raw: DataFrame) -> DataFrame:
    """Kept raw rows, renamed and filled: input of the cell-hour rollup."""
    kept, _ = quarantine(raw)
    return fill_measures(canonicalize(kept))
