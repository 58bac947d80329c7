"""Near-duplicate vectors through an index of nearest reference points.

A vector is described by its nearest pivots, in order.  Every vector stands in
the inverted list of each of them, per label.  Two vectors that share enough
pivots are candidates, and their exact cosine decides.  Lists are compared in
blocks by matrix products that return one row per vector, never a row per pair.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridpulse.operators.components import connected_components
from gridpulse.session import shared_dir

#: Vectors from which the pivots are chosen; every vector is indexed.
PIVOT_SAMPLE = 4096
#: Rows of one list that a task compares with as many others.
TILE_ROWS = 2048


def choose_pivots(vectors: DataFrame, count: int) -> np.ndarray:
    """At most ``count`` unit vectors out of a bounded sample, none of them close to another.

    ``vectors`` has the columns ``node`` and ``vector``.  Copies would otherwise
    give several pivots in one place, whose order says nothing.
    """
    sample = vectors.orderBy(F.xxhash64("node"), "node").limit(PIVOT_SAMPLE).select("vector").toArrow()
    points = np.array(sample.column("vector").to_pylist(), float)
    chosen: list[np.ndarray] = []
    for point in points / np.linalg.norm(points, axis=1, keepdims=True) if len(points) else points:
        if not chosen or np.max(np.array(chosen) @ point) < 0.6:
            chosen.append(point)
        if len(chosen) == count:
            break
    return np.array(chosen)


def _compare(low: dict, high: dict | None, pivot: int, cosine: float, shared: int) -> tuple[np.ndarray, ...]:
    """Link counts and local components of the rows of one tile, or of two."""
    both = [low] if high is None else [low, high]
    nodes = np.concatenate([side["node"] for side in both])
    links, root = np.zeros(len(nodes), np.int64), np.arange(len(nodes))
    other = low if high is None else high
    near = (low["unit"] @ other["unit"].T >= cosine) & (low["member"] @ other["member"].T >= shared)
    # A pair that shares several lists counts in the first of them.
    near &= low["member"][:, :pivot] @ other["member"][:, :pivot].T == 0
    if high is None:
        np.fill_diagonal(near, False)
    a, b = np.nonzero(near)
    shift = 0 if high is None else len(low["node"])
    np.add.at(links, a, other["copies"][b])
    if high is not None:
        np.add.at(links, b + shift, low["copies"][a])
    b = b + shift
    while True:
        before = root.copy()
        np.minimum.at(root, a, root[b])
        np.minimum.at(root, b, root[a])
        root = root[root]
        if np.array_equal(root, before):
            return nodes, links, nodes[root]


def near_duplicates(
    vectors: DataFrame,
    vec_id: str = "vec_id",
    embedding: str = "embedding",
    label: str = "label",
    cosine: float = 0.93,
    nearest: int = 8,
    shared: int = 2,
) -> DataFrame:
    """Link vectors of equal label whose cosine is at least ``cosine``.

    Returns one row per row of ``vectors``: the id, ``n_links`` (other rows
    linked directly), ``component_id`` (smallest id reachable over links) and
    ``kept`` (the row carries that id).  Rows link with nothing when the label
    is NULL or the vector is NULL, zero, or holds a NULL or non-finite
    component.  Equal vectors are one node with a count, so copies cost nothing.
    Vectors of different length link with nothing.  A row without an id has no
    component and is not kept.

    Candidates share at least ``shared`` of their ``nearest`` pivots.  The
    number of pivots grows with the square root of the rows, and the lists
    with it, up to 1,024 pivots.
    """
    spark = vectors.sparkSession
    shared_dir(spark)
    rows = vectors.select(F.col(vec_id).cast("long").alias("id"), F.col(label).alias("label"), F.col(embedding).cast("array<double>").alias("vector"))
    usable = F.col("label").isNotNull() & F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < math.inf))
    usable &= F.exists("vector", lambda x: x != 0)
    rows = rows.withColumn("node", F.when(usable, F.xxhash64(F.col("label").cast("string"), "vector"))).checkpoint()
    nodes = (
        rows.where("node is not null")
        .groupBy("node")
        .agg(F.count("*").alias("copies"), F.min("id").alias("id"), F.first("label").alias("label"), F.first("vector").alias("vector"))
        .withColumn("size", F.size("vector"))
        .checkpoint()
    )
    common = nodes.groupBy("size").count().orderBy(F.desc("count"), "size").collect()
    found = None
    for size, count in common:
        part = _linked(nodes.where(F.col("size") == size), count, cosine, nearest, shared)
        found = part if found is None else found.unionAll(part)
    if found is None:
        found = spark.createDataFrame([], "node long, links long, root long")
    found = found.checkpoint()
    parts = connected_components(found.select("node", "root"))
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    named = (
        nodes.select("node", "id", "copies")
        .join(links, "node", "left")
        .join(parts, "node", "left")
        .withColumn("component", F.coalesce("component", "node"))
    )
    smallest = named.groupBy("component").agg(F.min("id").alias("component_id"))
    named = named.join(smallest, "component").select(
        "node", "component_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")
    )
    component = F.when(F.col("id").isNotNull(), F.coalesce("component_id", "id"))
    return rows.join(named, "node", "left").select(
        F.col("id").alias(vec_id),
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"),
        F.coalesce(component == F.col("id"), F.lit(False)).alias("kept"),
    )


def _linked(nodes: DataFrame, count: int, cosine: float, nearest: int, shared: int) -> DataFrame:
    """``(node, links, root)`` for each tile in which a node has a link; all vectors have one length."""
    pivots = nodes.sparkSession.sparkContext.broadcast(choose_pivots(nodes, min(1024, max(32, math.isqrt(count)))))

    def describe(batches):
        for batch in batches:
            points = np.array(batch.column("vector").to_pylist(), float)
            order = np.argsort(-(points @ pivots.value.T), axis=1, kind="stable")[:, :nearest]
            yield pa.record_batch([*batch.columns, pa.array(list(order.astype(np.int32)), pa.list_(pa.int32()))], [*batch.schema.names, "pivots"])

    listed = (
        nodes.select("node", "copies", "label", "vector")
        .mapInArrow(describe, f"node long, copies long, label {dict(nodes.dtypes)['label']}, vector array<double>, pivots array<int>")
        .checkpoint()
    )
    lists = listed.select("node", "label", F.explode("pivots").alias("pivot"))
    tiles = lists.groupBy("label", "pivot").agg(F.ceil(F.count("*") / TILE_ROWS).cast("int").alias("tiles")).checkpoint()
    # Each tile of a list meets every tile of that list once.
    tiled = (
        listed.withColumn("pivot", F.explode("pivots"))
        .join(F.broadcast(tiles) if tiles.count() <= 100_000 else tiles, ["label", "pivot"])
        .withColumn("tile", F.pmod(F.xxhash64("node"), F.col("tiles")).cast("int"))
        .withColumn("with", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
        .withColumn("low", F.least("tile", "with"))
        .withColumn("high", F.greatest("tile", "with"))
    )

    def compare(table: pa.Table) -> pa.Table:
        pivot, low, high = (table.column(name)[0].as_py() for name in ("pivot", "low", "high"))
        points = np.array(table.column("vector").to_pylist(), float)
        member = np.zeros((len(points), len(pivots.value)), np.float32)
        near = np.array(table.column("pivots").to_pylist())
        member[np.arange(len(points))[:, None], near] = 1
        every = {
            "node": table.column("node").to_numpy(),
            "copies": table.column("copies").to_numpy(),
            "unit": points / np.linalg.norm(points, axis=1, keepdims=True),
            "member": member,
        }
        tile = table.column("tile").to_numpy()
        first = {k: v[tile == low] for k, v in every.items()}
        second = None if low == high else {k: v[tile == high] for k, v in every.items()}
        node, links, root = _compare(first, second, pivot, cosine, min(shared, near.shape[1]))
        linked = links > 0
        return pa.table({"node": node[linked], "links": links[linked], "root": root[linked]})

    return tiled.groupBy("label", "pivot", "low", "high").applyInArrow(compare, "node long, links long, root long")
