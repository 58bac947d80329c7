"""Access to the project's Parquet tables below one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

#: Tables the library reads, by name.
TABLES = (
    "activity_raw",
    "grid_features",
    "landing_files",
    "landing_lines",
    "ingestion_log",
    "risk_requests",
    "model_registry",
)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``<root>/<name>.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")
