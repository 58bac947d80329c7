"""Connected components of link tables that are too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridpulse.session import shared_dir

#: Rows of a stored table that one task reads at least.
ROWS_A_TASK = 1 << 16


def stored(rows: DataFrame, at_least: int = ROWS_A_TASK) -> DataFrame:
    """Checkpoint ``rows`` and read them back in no more tasks than they need.

    A shuffle writes files for every task that feeds it, and one task needs no
    shuffle at all, so the many steps over a small table leave little on disk.
    """
    rows = rows.checkpoint()
    return _packed(rows, rows.count(), at_least)


def _packed(rows: DataFrame, count: int, at_least: int = ROWS_A_TASK) -> DataFrame:
    return rows.coalesce(max(1, -(-count // at_least)))


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest node reachable from each node: ``(node, component)``.

    ``links`` has two columns of one orderable type; direction, repeats, NULLs
    and self links do not matter, and nodes without a link to another node get
    no row.  Large-star and small-star steps alternate until every node hangs
    on its component's smallest node, which takes a number of rounds that is
    logarithmic in the longest path.  Each round is checkpointed in the
    cluster's shared folder, so a lost executor costs one round at most.
    """
    shared_dir(links.sparkSession)
    a, b = (F.col(name) for name in links.columns)
    links = links.where(a != b).select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
    links = stored(links.distinct())
    before = None
    while True:
        turned = F.struct(F.col("v").alias("u"), F.col("u").alias("v"))
        both = links.select(F.inline(F.array(F.struct("u", "v"), turned)))
        # Large star: a node's larger neighbours move to its smallest neighbour (or to the node itself).
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        # Small star: a node and its smaller neighbours move to the smallest of them.
        large = large.distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        links = small.unionAll(least.select("u", F.col("m").alias("v"))).distinct().checkpoint()
        now = links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == before:
            return links.select(F.col("u").alias("node"), F.col("v").alias("component")).unionAll(
                links.select("v", "v").distinct()
            )
        before, links = now, _packed(links, now[0])
