"""Hard negatives: rows of another label that score close to an anchor's best rows of its own label.

Largest inner products become nearest neighbours once every vector gets one
more component that brings all norms to the same value.  Blocks of such vectors
are arranged in cover trees: a node covers its rows within a radius that
shrinks from level to level, so the distance to its centre bounds the inner
products of all its rows from above and below.  A search opens the most
promising node first, passes over nodes that lie wholly outside the wanted
window of scores, and checks the rows of leaves exactly.
"""

from __future__ import annotations

import heapq
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridpulse.session import shared_dir

#: Rows of a leaf, and nodes that a node is split into at most.
LEAF_ROWS, FANOUT = 1024, 8
#: Anchors that meet a block of rows in one task.
ANCHORS_PER_TASK = 4096
#: Integer sums of products are exact below this; larger ones are rounded.
_EXACT = 2.0**53


class CoverTree:
    """A cover tree over the rows of ``points`` for searches by inner product."""

    def __init__(self, points: np.ndarray, ids: np.ndarray, labels: np.ndarray):
        norms = np.einsum("ij,ij->i", points, points)
        self.points, self.ids, self.labels, self.top = points, ids, labels, norms.max(initial=0.0)
        self.lifted = np.column_stack([points, np.sqrt(np.maximum(self.top - norms, 0.0))])
        #: Per node: centre, covering radius, child nodes, and the rows if it is a leaf.
        self.centres, self.radii, self.children, self.rows = [], [], [], []
        if len(points):
            self._add(np.arange(len(points)), 0)

    def _add(self, rows: np.ndarray, centre: int) -> int:
        """Add the node that covers ``rows`` around row ``centre``, with everything below it."""
        away = np.linalg.norm(self.lifted[rows] - self.lifted[centre], axis=1)
        node, radius = len(self.centres), away.max()
        self.centres.append(self.lifted[centre])
        # A little slack for rounding, so that no bound is too tight.
        self.radii.append(radius * (1 + 1e-9) + 1e-6)
        self.children.append(np.zeros(0, np.int64))
        self.rows.append(rows)
        if len(rows) <= LEAF_ROWS or radius == 0:
            return node
        # Further centres lie more than half the radius from each other; rows join the nearest one.
        chosen, nearest = [centre], np.zeros(len(rows), np.int64)
        while len(chosen) < FANOUT and away.max() > radius / 2:
            chosen.append(rows[np.argmax(away)])
            distance = np.linalg.norm(self.lifted[rows] - self.lifted[chosen[-1]], axis=1)
            closer = distance < away
            nearest[closer], away[closer] = len(chosen) - 1, distance[closer]
        if len(chosen) > 1:
            self.rows[node] = None
            self.children[node] = np.array([self._add(rows[nearest == i], c) for i, c in enumerate(chosen)])
        return node

    def _bounds(self, nodes: np.ndarray, query: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Smallest and largest inner product with ``query`` that rows below ``nodes`` can have."""
        centres = np.array([self.centres[n] for n in nodes])
        radii = np.array([self.radii[n] for n in nodes])
        square = query @ query + self.top
        distance = np.sqrt(np.maximum(square - 2 * (centres[:, :-1] @ query), 0.0))
        slack = 1e-9 * square + 1e-6
        return (square - (distance + radii) ** 2) / 2 - slack, (square - np.maximum(distance - radii, 0) ** 2) / 2 + slack

    def search(self, query: np.ndarray, wanted, windows: list[tuple[float, float]], k: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each window of scores, the ``k`` rows with the highest scores in it, ties by id.

        ``wanted`` tells for an array of row numbers which of them count.  One
        descent serves all windows.
        """
        low, high = (np.array(side, float) for side in zip(*windows))
        best = [(np.zeros(0, np.int64), np.zeros(0)) for _ in windows]
        heap = [(-math.inf, -math.inf, 0)] if self.centres else []
        while heap:
            most, least, node = heapq.heappop(heap)
            # ``low`` rises to a window's last place once it is full; a tie may still bring a smaller id.
            if not ((-most >= low) & (least <= high)).any():
                continue
            rows = self.rows[node]
            if rows is None:
                below = self.children[node]
                for bounds in zip(*self._bounds(below, query), below.tolist()):
                    heapq.heappush(heap, (-bounds[1], bounds[0], bounds[2]))
                continue
            found = self.points[rows] @ query
            near = np.flatnonzero((found >= low.min()) & (found <= high.max()))
            near = near[wanted(rows[near])]
            near = near[np.lexsort((self.ids[rows[near]], -found[near]))]
            scores = found[near]
            for i in range(len(windows)):
                # Scores fall, so a window is a slice; no more than its first ``k`` can matter.
                first = np.searchsorted(-scores, -high[i])
                taken = near[first : min(first + k, np.searchsorted(-scores, -low[i], side="right"))]
                if len(taken):
                    ids, points = np.append(best[i][0], self.ids[rows[taken]]), np.append(best[i][1], found[taken])
                    order = np.lexsort((ids, -points))[:k]
                    best[i] = ids[order], points[order]
                    if len(order) == k:
                        low[i] = points[order[-1]]
        return best


def _matrix(table: pa.Table) -> np.ndarray:
    column = table.column("vector").combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _search_blocks(rows: DataFrame, queries: DataFrame, blocks: int, parts: int, search, schema: str) -> DataFrame:
    """Let every block of ``rows`` meet every part of ``queries`` of the same vector length in a task."""
    placed = rows.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int"))
    placed = placed.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    asked = queries.withColumn("part", F.pmod(F.xxhash64("id", F.lit(1)), F.lit(parts)).cast("int"))
    asked = asked.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    # Both sides stem from one table; fresh aliases keep their columns apart.
    asked = asked.select(*[F.col(name).alias(name) for name in asked.columns])
    empty = pa.schema([(name, {"long": pa.int64()}[kind]) for name, kind in (c.split() for c in schema.split(", "))]).empty_table()

    def run(block: pa.Table, anchors: pa.Table) -> pa.Table:
        if not len(block) or not len(anchors):
            return empty
        tree = CoverTree(_matrix(block), block.column("id").to_numpy(), block.column("label").to_numpy())
        found = list(search(tree, anchors))
        return pa.table([np.concatenate(c) for c in zip(*found)], schema=empty.schema) if found else empty

    key = ["size", "block", "part"]
    return placed.groupBy(*key).cogroup(asked.groupBy(*key)).applyInArrow(run, schema)


def hard_negatives(
    vectors: DataFrame,
    anchors: Column,
    positives: int = 5,
    negatives: int = 10,
    low_percent: int = 30,
    high_percent: int = 90,
    scale: int = 256,
    vec_id: str = "vec_id",
    embedding: str = "embedding",
    label: str = "label",
) -> DataFrame:
    """For each anchor and each of its best rows of the same label, the best rows of other labels in a window.

    Components become ``floor(scale * x)``, and a score is the inner product of
    these integers.  Higher scores come first, ties by smaller id.  A negative
    scores from ``low_percent`` to ``high_percent`` of the positive's score.
    ``anchors`` is a condition on ``vectors``.  Returns ``anchor_id``,
    ``positive_id``, ``rank``, ``negative_id`` and both scores.

    Rows take no part when the id, label or vector is NULL or the vector is
    empty or holds a NULL or non-finite component.  Repeated rows count once;
    of different rows with one id, the smallest (label, vector) counts.
    Vectors of different length never meet.
    """
    spark = vectors.sparkSession
    shared_dir(spark)
    vector = F.col(embedding).cast("array<double>")
    usable = F.col(vec_id).isNotNull() & F.col(label).isNotNull() & (F.size(vector) > 0)
    usable &= F.forall(vector, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < math.inf), F.lit(False)))
    rows = (
        vectors.where(usable)
        .groupBy(F.col(vec_id).cast("long").alias("id"))
        .agg(F.min(F.struct(F.col(label).alias("label"), vector.alias("vector"), F.coalesce(anchors, F.lit(False)).alias("anchor"))).alias("r"))
        .select(
            "id",
            F.xxhash64(F.col("r.label").cast("string")).alias("label"),
            F.transform("r.vector", lambda x: F.floor(x * scale).cast("double")).alias("vector"),
            F.size("r.vector").alias("size"),
            "r.anchor",
        )
        .checkpoint()
    )
    count, asked = rows.agg(F.count("*"), F.count_if("anchor")).first()
    # Blocks grow with the table up to what a task holds easily, so that not too many searches start.
    blocks = max(1, math.ceil(count / min(131_072, max(4096, count // 64))))
    parts = max(1, math.ceil(asked / ANCHORS_PER_TASK))
    rows, queries = rows.drop("anchor"), rows.where("anchor").drop("anchor")

    def whole(scores: np.ndarray) -> np.ndarray:
        return np.clip(scores, -_EXACT, _EXACT).astype(np.int64)

    def best_of_label(tree: CoverTree, table: pa.Table):
        for point, own, mine in zip(_matrix(table), table.column("id").to_pylist(), table.column("label").to_pylist()):
            [(ids, scores)] = tree.search(
                point, lambda r: (tree.labels[r] == mine) & (tree.ids[r] != own), [(-math.inf, math.inf)], positives
            )
            yield np.full(len(ids), own), ids, whole(scores)

    near = _search_blocks(rows, queries, blocks, parts, best_of_label, "anchor_id long, positive_id long, positive_score long")
    order = Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id")
    chosen = near.withColumn("_place", F.row_number().over(order)).where(F.col("_place") <= positives).drop("_place")
    windows = chosen.groupBy(F.col("anchor_id").alias("id")).agg(
        F.sort_array(F.collect_list(F.struct("positive_id", "positive_score"))).alias("best")
    )

    def best_of_others(tree: CoverTree, table: pa.Table):
        best = table.column("best").to_pylist()
        for point, own, mine, pairs in zip(_matrix(table), table.column("id").to_pylist(), table.column("label").to_pylist(), best):
            windows = [(-(-low_percent * p["positive_score"] // 100), high_percent * p["positive_score"] // 100) for p in pairs]
            for pair, (ids, scores) in zip(pairs, tree.search(point, lambda r: tree.labels[r] != mine, windows, negatives)):
                same = np.full(len(ids), own), np.full(len(ids), pair["positive_id"]), np.full(len(ids), pair["positive_score"])
                yield *same, ids, whole(scores)

    found = _search_blocks(
        rows, queries.join(windows, "id"), blocks, parts, best_of_others,
        "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long",
    )
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    ranked = found.withColumn("rank", F.row_number().over(order).cast("int")).where(F.col("rank") <= negatives)
    return ranked.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
