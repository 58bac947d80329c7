"""Streaming cell-hour rollup of daily files, with a lateness limit and restartable progress.

Deliveries arrive as small text files that name source files of the raw table.
A micro-batch takes the deliveries that wait, in arrival order, and reads the
named rows from the raw table in parallel.  So a backlog of many small files
costs a few batches, while each delivery is still judged and counted by itself.
The stream keeps its offsets in a checkpoint; each batch writes only folders
keyed by its batch id, and a replayed batch whose closed hours are stored is
skipped.

Lateness: a row is too late when its hour is earlier than the largest raw
timestamp of all earlier deliveries minus the limit.  Too-late rows are dropped
and counted.  After each batch, every cell-hour earlier than the new limit can
no longer change; those rows are emitted once to ``closed``.  When the input
ends, :func:`close_stream` emits the remaining hours.  Files may still arrive
afterwards; rows of hours up to the last emitted one are then too late.

State folders below ``state``: ``checkpoint`` (stream offsets), ``partials``
(accepted sums per batch), ``progress`` (per delivery: largest timestamp, late
and accepted rows) and ``closed`` (emitted cell-hours, append-only by batch).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridpulse.functions.columns import MEASURES, RAW_MEASURES, as_timestamp, floor_hour, nan_to_null
from gridpulse.operators.clean import rejected_condition
from gridpulse.operators.rollup import CELL_HOUR_COLUMNS, activity_kpis
from gridpulse.sources.store import path_exists, table_exists

LATENESS_HOURS = 3
#: Waiting deliveries that one micro-batch takes at most.
DELIVERIES_AT_ONCE = 1000
#: Closings are stored under this number plus the id of the last batch before them.
FIRST_CLOSING = 2**62

PROGRESS_SCHEMA = "max_datetime timestamp_ntz, late_rows bigint, accepted_rows bigint, delivery int, batch_id bigint"
CLOSED_SCHEMA = (
    "grid_id int, timestamp timestamp_ntz, date date, hour int, sms_in double, sms_out double, call_in double, "
    "call_out double, internet_activity double, total_sms double, total_calls double, total_activity double, "
    "internet_share double, batch_id bigint"
)


def _write_batch(df: DataFrame, path: str, batch_id: int, by_date: bool = False) -> None:
    """Replace what ``batch_id`` wrote below ``path`` (dynamic overwrite of its partitions).

    ``by_date`` also partitions by the date of ``timestamp``, so readers that
    need only some hours read only those dates' files.
    """
    out = df.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
    keys = ["batch_id"]
    if by_date:
        out = out.withColumn("date", F.to_date("timestamp"))
        keys.append("date")
    out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*keys).parquet(path)


def _finish(sums: DataFrame) -> DataFrame:
    out = activity_kpis(sums).withColumns({"date": F.to_date("timestamp"), "hour": F.hour("timestamp")})
    return out.select(*CELL_HOUR_COLUMNS)


def _summed(partials: DataFrame) -> DataFrame:
    return partials.groupBy("grid_id", "timestamp").agg(*[F.sum(m).alias(m) for m in MEASURES])


def _by_delivery(batch: DataFrame) -> DataFrame:
    """One row for each delivery, cell and hour: the newest raw timestamp, the usable rows and their sums.

    It says all about lateness and sums, so the raw rows of a batch are read once.
    """
    usable = ~rejected_condition()
    filled = {m: F.when(usable, F.coalesce(nan_to_null(r), F.lit(0.0))) for r, m in zip(RAW_MEASURES, MEASURES)}
    return batch.groupBy("delivery", F.col("CellID").alias("grid_id"), floor_hour("datetime").alias("timestamp")).agg(
        F.max("datetime").alias("max_datetime"), F.count_if(usable).alias("rows"), *[F.sum(v).alias(m) for m, v in filled.items()]
    )


class StreamRollup:
    """The per-batch logic of the streaming rollup, bound to one state folder."""

    def __init__(self, spark: SparkSession, state: str, lateness_hours: int = LATENESS_HOURS):
        self.spark = spark
        self.state = state.rstrip("/")
        self.lateness = dt.timedelta(hours=lateness_hours)

    @property
    def partials(self) -> str:
        return f"{self.state}/partials"

    @property
    def progress(self) -> str:
        return f"{self.state}/progress"

    @property
    def closed(self) -> str:
        return f"{self.state}/closed"

    def _stored(self, path: str, schema: str) -> DataFrame:
        """What earlier batches wrote below ``path``; empty before the first one."""
        if not path_exists(self.spark, path):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(path)

    def _limit(self, batches: int, closings: int) -> dt.datetime | None:
        """Hours before this moment are final after the first ``batches`` batches.

        Of the closings, those count that followed one of the first ``closings`` batches.
        """
        seen = self._stored(self.progress, PROGRESS_SCHEMA).where(F.col("batch_id") < batches)
        closed = self._stored(self.closed, CLOSED_SCHEMA).where(
            (F.col("batch_id") >= FIRST_CLOSING) & (F.col("batch_id") < FIRST_CLOSING + closings)
        )
        newest, last = seen.agg(F.max("max_datetime")).first()[0], closed.agg(F.max("timestamp")).first()[0]
        limits = [newest and newest - self.lateness, last and last + dt.timedelta(hours=1)]
        return max((limit for limit in limits if limit is not None), default=None)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Add the raw rows of one batch and emit the hours that it makes final.

        A column ``delivery`` numbers the deliveries of a batch in arrival order; without it the batch is one delivery.
        """
        if path_exists(self.spark, f"{self.closed}/batch_id={batch_id}"):
            return  # a replay: stored hours may already have been read by others
        limit = self._limit(batch_id, batch_id)
        if "delivery" not in batch.columns:
            batch = batch.withColumn("delivery", F.lit(0))
        cells = _by_delivery(batch).cache()
        hours = cells.groupBy("delivery", "timestamp").agg(F.max("max_datetime").alias("max_datetime"), F.sum("rows").alias("rows")).cache()
        before = F.max("max_datetime").over(Window.orderBy("delivery").rowsBetween(Window.unboundedPreceding, -1))
        known = F.lit(None).cast("timestamp_ntz") if limit is None else as_timestamp(limit)
        limits = hours.groupBy("delivery").agg(F.max("max_datetime").alias("max_datetime")).select(
            "delivery", F.greatest(before - F.lit(self.lateness), known).alias("limit")
        )
        late = F.coalesce(F.col("timestamp") < F.col("limit"), F.lit(False))
        stats = hours.join(limits, "delivery").groupBy("delivery").agg(
            F.max("max_datetime").alias("max_datetime"),
            F.sum(F.when(late, F.col("rows")).otherwise(0)).alias("late_rows"),
            F.sum(F.when(late, 0).otherwise(F.col("rows"))).alias("accepted_rows"),
        )
        on_time = cells.where("rows > 0").join(F.broadcast(limits), "delivery").where(F.col("limit").isNull() | (F.col("timestamp") >= F.col("limit")))
        _write_batch(_summed(on_time), self.partials, batch_id, by_date=True)
        _write_batch(stats, self.progress, batch_id)
        hours.unpersist()
        cells.unpersist()
        self._emit_closed(batch_id, limit)

    def _emit_closed(self, batch_id: int, old_limit: dt.datetime | None) -> None:
        """Emit cell-hours that became final: earlier than the new limit, not earlier than the old one."""
        new_limit = self._limit(batch_id + 1, batch_id)
        if new_limit is None or new_limit == old_limit:
            return
        # As literals the limits prune the partials to the dates of the closing
        # window, so a batch reads only the hours it closes.
        window = self.spark.read.parquet(self.partials).where(
            (F.col("batch_id") <= batch_id)
            & (F.col("timestamp") < as_timestamp(new_limit))
            & (F.col("date") <= F.lit(new_limit.date()))
        )
        if old_limit is not None:
            window = window.where(
                (F.col("timestamp") >= as_timestamp(old_limit)) & (F.col("date") >= F.lit(old_limit.date()))
            )
        _write_batch(_finish(_summed(window)), self.closed, batch_id)

    def close(self) -> None:
        """End of input: emit every cell-hour not yet emitted.  Closing again without new input changes nothing."""
        last = self._stored(self.progress, PROGRESS_SCHEMA).agg(F.max("batch_id")).first()[0]
        if last is None or path_exists(self.spark, f"{self.closed}/batch_id={FIRST_CLOSING + last}"):
            return
        if not table_exists(self.spark, self.partials):
            return
        rest = self.spark.read.parquet(self.partials)
        limit = self._limit(last + 1, last)
        if limit is not None:
            rest = rest.where((F.col("timestamp") >= as_timestamp(limit)) & (F.col("date") >= F.lit(limit.date())))
        _write_batch(_finish(_summed(rest)), self.closed, FIRST_CLOSING + last)


def start_rollup_stream(
    spark: SparkSession, raw: DataFrame, deliveries: str, state: str, lateness_hours: int = LATENESS_HOURS
):
    """Start the rollup over the source files of ``raw`` that text files in ``deliveries`` name, line by line.

    The names reach the scan of ``raw`` as literals, so Parquet skips the files
    and row groups of everything delivered before; a table partitioned by
    ``source_file`` is read for these files only.
    """
    logic = StreamRollup(spark, state, lateness_hours)

    def add(names: DataFrame, batch_id: int) -> None:
        named = names.distinct().collect()
        order = {arrival: number for number, arrival in enumerate(sorted({(row["arrived"], row["path"]) for row in named}))}
        listed = [(row["value"], order[row["arrived"], row["path"]]) for row in named]
        numbers = spark.createDataFrame(listed, "source_file string, delivery int")
        rows = raw.where(F.col("source_file").isin([name for name, _ in listed]))
        logic.process(rows.join(F.broadcast(numbers), "source_file"), batch_id)

    stream = spark.readStream.option("maxFilesPerTrigger", DELIVERIES_AT_ONCE).text(deliveries)
    named = stream.select("value", F.col("_metadata.file_modification_time").alias("arrived"), F.col("_metadata.file_path").alias("path"))
    return (
        named.writeStream.foreachBatch(add)
        .option("checkpointLocation", f"{state}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )


def run_rollup(
    spark: SparkSession, raw: DataFrame, deliveries: str, state: str, lateness_hours: int = LATENESS_HOURS
) -> None:
    """Process every delivery available now, then wait for the stream to finish."""
    start_rollup_stream(spark, raw, deliveries, state, lateness_hours).awaitTermination()


def close_stream(spark: SparkSession, state: str, lateness_hours: int = LATENESS_HOURS) -> None:
    StreamRollup(spark, state, lateness_hours).close()


def final_cell_hours(spark: SparkSession, state: str) -> DataFrame:
    """All emitted cell-hours (after :func:`close_stream`, the whole result)."""
    return spark.read.schema(CLOSED_SCHEMA).parquet(f"{state}/closed").select(*CELL_HOUR_COLUMNS)


def late_rows(spark: SparkSession, state: str) -> DataFrame:
    """Rows dropped as too late and rows accepted, for each delivery of each batch."""
    return spark.read.schema(PROGRESS_SCHEMA).parquet(f"{state}/progress").select("batch_id", "delivery", "late_rows", "accepted_rows")
