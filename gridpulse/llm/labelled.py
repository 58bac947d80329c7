"""Bounded samples of labelled documents for the learned operators."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_sample(docs: DataFrame, labels: DataFrame, target: str, rows: int, doc_id: str = "doc_id") -> DataFrame:
    """``doc_id``, ``text`` and ``target`` of at most ``rows`` labelled documents.

    The choice follows a hash of the id, so it does not depend on the order of
    the rows.  Labels without an id or a value are passed over, and an id that
    is labelled twice counts once, with the larger value.
    """
    chosen = (
        labels.where(F.col(doc_id).isNotNull() & F.col(target).isNotNull())
        .groupBy(doc_id)
        .agg(F.max(target).cast("int").alias(target))
        .orderBy(F.xxhash64(doc_id), doc_id)
        .limit(rows)
    )
    return docs.select(doc_id, "text").join(F.broadcast(chosen), doc_id)
