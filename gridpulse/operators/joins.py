"""Join helpers: broadcast a small side only behind a checked size bound."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Largest lookup table (rows) joined by broadcast; larger ones are shuffled.
BROADCAST_ROW_LIMIT = 100_000


def bounded_broadcast(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Broadcast ``df`` only after checking it has at most ``limit`` rows.

    A side over the limit is returned unchanged, so Spark plans a shuffle join
    (with adaptive skew splitting) instead.
    """
    return F.broadcast(df) if df.limit(limit + 1).count() <= limit else df
