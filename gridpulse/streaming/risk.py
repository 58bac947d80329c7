"""Live next-hour risk scores of the streaming rollup's closed cell-hours.

A score needs the cell's last 12 rows, most of which were streamed earlier.
They are carried from batch to batch as a table with the latest rows of every
cell, so a batch reads what it closes plus that table, never the history.  The
features come from the same function as the batch table's.

State folders below ``out``: ``checkpoint`` (stream offsets), ``recent`` (the
carried rows after each batch) and ``scores`` (one partition per batch).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridpulse.operators.features import ROLLING6_FEATURES, rolling_features_6
from gridpulse.operators.risk import active_model, score_with_model
from gridpulse.sources.store import remove_own_folder, table_exists
from gridpulse.streaming.rollup import CLOSED_SCHEMA

#: Rows of a cell that the features of its newest row reach back to, itself included.
ROWS_NEEDED = 12
#: What the features read of each carried row.
CARRIED = ("grid_id", "timestamp", "total_activity", "internet_share")
SCORE_SCHEMA = "grid_id int, timestamp timestamp_ntz, risk_score double, risk_level string, model_version string, batch_id bigint"


class LiveRisk:
    """The per-batch logic of live scoring, bound to one output folder."""

    def __init__(self, spark: SparkSession, registry: DataFrame, out: str):
        self.spark, self.registry, self.out = spark, registry, out.rstrip("/")
        self._own: list[str] = []

    def _recent(self, batch_id: int) -> str:
        return f"{self.out}/recent/after-{batch_id}"

    def process(self, closed: DataFrame, batch_id: int) -> None:
        """Score the cell-hours of one batch; a batch that was scored before is left as it is."""
        if table_exists(self.spark, f"{self.out}/scores/batch_id={batch_id}"):
            return
        rows = closed.select(*CARRIED, F.lit(True).alias("_new"))
        if batch_id > 0:
            carried = self.spark.read.parquet(self._recent(batch_id - 1))
            rows = rows.unionByName(carried.select(*CARRIED, F.lit(False).alias("_new")))
        # At most eleven older rows are carried, so a row numbered 12 has all the rows its features need.
        ready = rolling_features_6(rows, "_new").where(F.col("_new") & (F.col("row_number") >= ROWS_NEEDED))
        fresh = ready.dropna(subset=list(ROLLING6_FEATURES))
        newest_first = Window.partitionBy("grid_id").orderBy(F.col("timestamp").desc())
        kept = rows.withColumn("_age", F.row_number().over(newest_first)).where(F.col("_age") < ROWS_NEEDED)
        # The carried rows come first: once the scores are there, the batch counts as done.
        kept.select(*CARRIED).write.mode("overwrite").parquet(self._recent(batch_id))
        scores = score_with_model(fresh, active_model(self.registry))
        scores.write.mode("overwrite").parquet(f"{self.out}/scores/batch_id={batch_id}")
        # A restart repeats at most the last batch, which needs the state before it and no older one.
        self._own.append(self._recent(batch_id))
        while len(self._own) > 2:
            remove_own_folder(self.spark, self._own.pop(0))


def run_live_risk(spark: SparkSession, state: str, registry: DataFrame, out: str) -> None:
    """Score every closed cell-hour available now with the active model, resuming from ``out``'s checkpoint."""
    closed = spark.readStream.schema(CLOSED_SCHEMA).parquet(f"{state}/closed")
    query = (
        closed.writeStream.foreachBatch(LiveRisk(spark, registry, out).process)
        .option("checkpointLocation", f"{out}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def stored_scores(spark: SparkSession, out: str) -> DataFrame:
    """All scores emitted so far."""
    return spark.read.schema(SCORE_SCHEMA).parquet(f"{out}/scores").drop("batch_id")
