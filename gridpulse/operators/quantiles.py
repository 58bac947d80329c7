"""Exact interpolated percentiles computed by a distributed sort.

Spark's ``percentile`` aggregate keeps every distinct value of a group in one
buffer, which is fine for small groups (a cell's hours) but not for a whole
column or all cells of a date.  Here equal values are counted first, so a very
common value is one row.  The counted values are sorted across all tasks and
stored once; a small table of per-task totals tells which tasks hold the wanted
ranks, and only those tasks' values are numbered.

The result follows the linear interpolation of ``percentile`` (and of DuckDB's
``quantile_cont``): position ``p * (n - 1)`` between the two nearest ranks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridpulse.session import shared_dir


def exact_percentiles(df: DataFrame, value: str, probs: Sequence[float], by: Sequence[str] = ()) -> DataFrame:
    """One row per group and probability: ``(*by, p, n, value)``.

    ``n`` is the number of non-null values of the group.  Groups with no
    non-null value, and rows with a NULL in ``by``, give no rows.  ``by`` should name few groups (dates,
    columns); a group may hold any number of values.
    """
    if not probs or any(p < 0 or p > 1 for p in probs):
        raise ValueError("probabilities must lie in [0, 1]")
    by = list(by)
    shared_dir(df.sparkSession)
    counted = (
        df.select(*by, F.col(value).cast("double").alias("_v"))
        .where(F.col("_v").isNotNull())
        .groupBy(*by, "_v")
        .agg(F.count(F.lit(1)).alias("_c"))
    )
    # The task number is stored beside each value, so both readers below agree on it.
    stored = counted.repartitionByRange(*by, "_v").withColumn("_part", F.spark_partition_id()).checkpoint()

    group = Window.partitionBy(*by)
    before = group.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    pieces = (
        stored.groupBy(*by, "_part")
        .agg(F.sum("_c").alias("_held"))
        .withColumns({"_offset": F.coalesce(F.sum("_held").over(before), F.lit(0)), "_n": F.sum("_held").over(group)})
    )
    position = F.col("p") * (F.col("_n") - 1)
    ranks = (
        pieces.withColumn("p", F.explode(F.array(*[F.lit(float(p)) for p in probs])))
        .withColumn("_rank", F.explode(F.array_distinct(F.array(F.floor(position), F.ceil(position)))))
        .where((F.col("_rank") >= F.col("_offset")) & (F.col("_rank") < F.col("_offset") + F.col("_held")))
        .select(*by, "_part", "_offset", "_n", "p", "_rank")
    )
    piece = [*by, "_part"]
    inside = Window.partitionBy(*piece).orderBy("_v")
    numbered = stored.join(ranks, piece, "left_semi").withColumn("_last", F.sum("_c").over(inside))
    hits = numbered.join(ranks, piece).where(
        (F.col("_rank") < F.col("_offset") + F.col("_last"))
        & (F.col("_rank") >= F.col("_offset") + F.col("_last") - F.col("_c"))
    )
    # One or two ranks per group and probability remain: the values around the position.
    share = position - F.floor(position)
    return (
        hits.groupBy(*by, "p", "_n")
        .agg(F.min("_v").alias("_low"), F.max("_v").alias("_high"))
        .select(
            *by,
            "p",
            F.col("_n").alias("n"),
            F.when(F.col("_low") == F.col("_high"), F.col("_low"))
            .otherwise(F.col("_low") + share * (F.col("_high") - F.col("_low")))
            .alias("value"),
        )
    )
