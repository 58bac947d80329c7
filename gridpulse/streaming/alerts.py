"""Live threshold alerts over the closed cell-hours of the streaming rollup.

A second Structured Streaming query reads the rollup's append-only ``closed``
folder and writes alert rows to a Parquet file sink.  The file sink and the
checkpoint together make the output exactly-once: after a restart, batches
already committed are not written again and pending ones are not lost.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridpulse.operators.ranking import with_alert_columns
from gridpulse.streaming.rollup import CLOSED_SCHEMA

ALERT_COLUMNS = ("grid_id", "timestamp", "alert_type", "severity", "total_activity", "internet_activity", "internet_share")


def alert_rows(cell_hours: DataFrame) -> DataFrame:
    """Every cell-hour with total activity of at least 300, typed by the alert ladder."""
    return with_alert_columns(cell_hours).select(*ALERT_COLUMNS)


def run_live_alerts(spark: SparkSession, state: str, out: str) -> None:
    """Raise alerts for every closed cell-hour available now, resuming from ``out``'s checkpoint."""
    closed = spark.readStream.schema(CLOSED_SCHEMA).parquet(f"{state}/closed")
    query = (
        alert_rows(closed)
        .writeStream.format("parquet")
        .option("path", f"{out}/alerts")
        .option("checkpointLocation", f"{out}/checkpoint")
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def stored_alerts(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.parquet(f"{out}/alerts").select(*ALERT_COLUMNS)
