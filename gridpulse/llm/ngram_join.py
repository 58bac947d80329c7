"""Groups of documents whose word-window sets reach a Jaccard similarity.

The join is exact.  Two sets of sizes ``m`` and ``n`` that reach the threshold
share at least ``t / (1 + t) * (m + n)`` windows, so they share one among the
first ``n - ceil(t * n) + 1`` windows of each, under any common order of all
windows.  Documents meet at those windows, once for all windows that the same
documents share.  There they lie in tiles of similar set sizes.  A parity bitmap
of each set bounds the overlap from above, and only pairs that pass it are
compared by their sorted window arrays.

Groups of copies never expand into all their pairs.  Equal sets are one node.
At every shared window the documents are first compared with one hub, the
document with the fewest windows of its own: in a group of edited copies that
is the text nearest to the original, which links to copies that do not link to
each other.  After a few such rounds, only documents that remain in different
components are compared, tile by tile inside the tasks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridpulse.operators.components import connected_components, stored
from gridpulse.llm.shingles import mix, shingle_sets, text_blocks
from gridpulse.session import shared_dir

#: Most windows that the order demotes as frequent (8 MB).  It affects speed only: any order gives the same links.
FREQUENT_WINDOWS = 1 << 20
#: Documents that hold a window before it counts as frequent.
FREQUENT_DOCUMENTS = 20
#: Rounds in which the documents at a window are compared with one hub only.  It affects speed only.
HUB_ROUNDS = 2
#: Documents of a tile, on average.  It affects speed and memory only.
TILE_DOCUMENTS = 64
#: Most rows, of one id each, that are sent to every task so that texts and bitmaps need no shuffle (16 MB).
BROADCAST_ROWS = 1 << 21
#: Stored bitmaps or window arrays that one task reads at least.
SETS_A_TASK = 1 << 12
#: Numbers that a task compares at once.
PAIRS_AT_ONCE = 1 << 20


def _counted(docs: DataFrame, words: int) -> DataFrame:
    """Of ``docs(id, text)`` per row: id, text hash, set size and set hash.  Other rows ``(w, held)`` count windows.

    Each task counts all windows of its texts and reports those that repeat
    within a block, so nothing is written for a window that occurs once.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, texts in text_blocks(batch.column(1)):
                sets = shingle_sets(texts, words)
                windows, documents = np.unique(np.concatenate(sets), return_counts=True)
                often = documents > 1
                none, repeated = pa.nulls(len(texts), pa.int64()), pa.nulls(int(often.sum()), pa.int64())
                of_text = [
                    batch.column(0).slice(start, len(texts)),
                    batch.column(2).slice(start, len(texts)),
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([_set_hash(s) if len(s) else None for s in sets], pa.int64()),
                ]
                names = ["id", "text_hash", "n", "node", "w", "held"]
                yield pa.record_batch([*of_text, none, none], names)
                yield pa.record_batch([*[repeated] * 4, pa.array(windows[often].view(np.int64)), pa.array(documents[often])], names)

    return docs.select("id", "text", F.xxhash64("text").alias("text_hash")).mapInArrow(
        count, "id long, text_hash long, n long, node long, w long, held long"
    )


def _frequent_windows(counted: DataFrame) -> np.ndarray:
    """Sorted hashes of the windows that many documents hold.

    A window that repeats in one block may belong to a few copies stored side by
    side.  One that repeats in several has many more holders in the blocks between.
    """
    found = (
        counted.where("held is not null")
        .groupBy("w")
        .agg(F.sum("held").alias("held"), F.count("*").alias("blocks"))
        .where((F.col("held") >= FREQUENT_DOCUMENTS) | (F.col("blocks") > 1))
        .orderBy(F.desc("held"), "w")
        .limit(FREQUENT_WINDOWS)
        .select("w")
        .toArrow()
    )
    return np.sort(found.column("w").to_numpy().view(np.uint64))


def _prefix(windows: np.ndarray, frequent: np.ndarray, percent: int) -> tuple[np.ndarray, int]:
    """The windows at which a set meets others (rare ones first, then by hash), and how many rare ones it has."""
    size = len(windows)
    size -= -(-percent * size // 100) - 1
    rare = len(windows)
    if len(frequent):
        place = np.minimum(np.searchsorted(frequent, windows), len(frequent) - 1)
        common = frequent[place] == windows
        windows = windows[np.argsort(common, kind="stable")]
        rare -= int(common.sum())
    return windows[:size], rare


def _bitmap(windows: np.ndarray) -> np.ndarray:
    """A bitmap of one to two bits per window, each the parity of its windows; its width is a power of two.

    Windows that two sets share cancel out, so however full the bitmaps are, no more
    bits differ than there are windows that only one of the sets holds.
    """
    width = 64 << max(0, (len(windows) - 1).bit_length() - 6)
    held = np.bincount((mix(windows) % np.uint64(width)).astype(np.int64), minlength=width)
    return np.packbits((held & 1).astype(np.uint8), bitorder="little").view(np.int64)


def _set_hash(windows: np.ndarray) -> int:
    return int(mix(np.array([mix(windows).sum() + np.uint64(len(windows))], np.uint64)).view(np.int64)[0])


def _signatures(docs: DataFrame, words: int, percent: int, frequent: np.ndarray) -> DataFrame:
    """Of ``docs(id, text)`` with a window: set size, set hash, meeting windows, number of rare windows and bitmap."""
    shared = docs.sparkSession.sparkContext.broadcast(frequent)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, texts in text_blocks(batch.column(1)):
                sets = shingle_sets(texts, words)
                prefixes = [_prefix(s, shared.value, percent) for s in sets]
                yield pa.record_batch(
                    [
                        batch.column(0).slice(start, len(texts)),
                        pa.array([len(s) for s in sets], pa.int64()),
                        pa.array([_set_hash(s) if len(s) else None for s in sets], pa.int64()),
                        pa.array([windows.view(np.int64) for windows, _ in prefixes], pa.list_(pa.int64())),
                        pa.array([rare for _, rare in prefixes], pa.int64()),
                        pa.array([_bitmap(s) if len(s) else None for s in sets], pa.list_(pa.int64())),
                    ],
                    ["id", "n", "node", "windows", "rare", "bits"],
                )

    signed = docs.select("id", "text").mapInArrow(sign, "id long, n long, node long, windows array<long>, rare long, bits array<long>")
    return signed.where("node is not null")


def _window_sets(docs: DataFrame, words: int) -> DataFrame:
    """``(node, n, windows)`` of ``docs(text)`` with the whole sorted window array."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, texts in text_blocks(batch.column(0)):
                sets = [s for s in shingle_sets(texts, words) if len(s)]
                yield pa.record_batch(
                    [
                        pa.array([_set_hash(s) for s in sets], pa.int64()),
                        pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64())),
                    ],
                    ["node", "windows"],
                )

    return docs.select("text").mapInArrow(build, "node long, windows array<long>")


def _reaches(overlap: Column, m: Column, n: Column, percent: int) -> Column:
    """Whether this overlap of sets of sizes ``m`` and ``n`` reaches the threshold, in whole numbers."""
    return overlap * (100 + percent) >= (m + n) * percent


def _may_link(n: Column, p: Column, m: Column, q: Column, percent: int) -> Column:
    """Size band and position bound of two sets that meet at their windows ``p`` and ``q``."""
    return (F.least(m, n) * 100 >= F.greatest(m, n) * percent) & _reaches(F.least(n - p, m - q), m, n, percent)


def _few(ids: DataFrame) -> DataFrame:
    """The distinct rows of ``ids``, stored and sent to every task when they are few; beyond that the join shuffles."""
    ids = stored(ids.distinct())
    return F.broadcast(ids) if ids.count() <= BROADCAST_ROWS else ids


def _verified(pairs: DataFrame, nodes: DataFrame, docs: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs ``(a, b)`` of set hashes that reach the threshold."""
    pairs = stored(pairs)
    wanted = _few(pairs.select(F.col("a").alias("node")).unionAll(pairs.select("b")))
    nodes = stored(nodes.join(wanted, "node", "left_semi").select("node", "id", "n", "bits"), SETS_A_TASK)
    side = lambda name: nodes.select(F.col("node").alias(name), F.col("n").alias(f"n_{name}"), F.col("bits").alias(f"bits_{name}"))
    narrow, wide = F.when(F.size("bits_a") < F.size("bits_b"), F.col("bits_a")).otherwise(F.col("bits_b")), F.when(
        F.size("bits_a") < F.size("bits_b"), F.col("bits_b")
    ).otherwise(F.col("bits_a"))
    half = F.size("narrow")
    folded = F.when(
        F.size("wide") > half,
        F.zip_with(F.slice("wide", 1, half), F.slice("wide", half + 1, half), lambda x, y: x.bitwiseXOR(y)),
    ).otherwise(F.col("wide"))
    differing = F.aggregate(
        F.zip_with("narrow", folded, lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda total, x: total + x
    )
    # Every differing bit stands for at least one window that only one of the two sets holds.
    likely = stored(
        pairs.join(side("a"), "a")
        .join(side("b"), "b")
        .select("a", "b", "n_a", "n_b", narrow.alias("narrow"), wide.alias("wide"))
        .where(_reaches((F.col("n_a") + F.col("n_b") - differing) / 2, F.col("n_a"), F.col("n_b"), percent))
        .select("a", "b", "n_a", "n_b")
    )
    wanted = _few(likely.select(F.col("a").alias("node")).unionAll(likely.select("b")))
    ids = _few(nodes.join(wanted, "node", "left_semi").select("id"))
    sets = _window_sets(docs.join(ids, "id", "left_semi"), words).join(wanted, "node", "left_semi")
    sets = stored(sets.groupBy("node").agg(F.first("windows").alias("windows")), SETS_A_TASK)
    side = lambda name: sets.select(F.col("node").alias(name), F.col("windows").alias(f"windows_{name}"))
    return (
        likely.join(side("a"), "a")
        .join(side("b"), "b")
        .where(_reaches(F.size(F.array_intersect("windows_a", "windows_b")), F.col("n_a"), F.col("n_b"), percent))
        .select("a", "b")
    )


def _telling_windows(met: DataFrame) -> DataFrame:
    """Of the shared windows ``met(node, p, w)``, one ``w`` for each set of holders: the first in the common order.

    Windows held by the same documents bring the same documents together.  The
    first of them also has the tightest position bound, so the others add nothing.
    """
    held = met.groupBy("w").agg(
        F.count("*").alias("held"),
        F.min("node").alias("low"),
        F.bit_xor(F.xxhash64("node")).alias("holders"),
        F.min("p").alias("first"),
    )
    return held.groupBy("held", "low", "holders").agg(F.min_by("w", "first").alias("w")).select("w")


def _halved(bits: Column) -> Column:
    """A bitmap folded to half its width, but not below one number."""
    half = (F.size(bits) / 2).cast("int")
    folded = F.zip_with(F.slice(bits, 1, half), F.slice(bits, half + 1, half), lambda x, y: x.bitwiseXOR(y))
    return F.when(half > 0, folded).otherwise(bits)


def _tiles(rest: DataFrame, nodes: DataFrame, percent: int) -> DataFrame:
    """The documents at each window in tiles ``(w, several, band, tile, docs)``.

    Where a window has more documents than a tile, a tile holds sets of similar
    sizes: sets that can link lie in one size band or in neighbouring ones.
    Large bands are dealt over several tiles, so no tile grows with the data.
    Tiles carry bitmaps of half the width.
    """
    # A hair wider than the threshold allows, so that rounding never puts two sets two bands apart.
    width = math.log(100 / min(percent, 99)) * (1 + 1e-9)
    held = rest.groupBy("w").agg((F.count("*") > TILE_DOCUMENTS).alias("several"))
    rest = rest.join(held, "w").withColumn("band", F.when(F.col("several"), F.floor(F.log(F.col("n")) / width)).otherwise(0))
    counts = rest.groupBy("w", "band").agg(F.ceil(F.count("*") / TILE_DOCUMENTS).alias("tiles"))
    return (
        rest.join(counts, ["w", "band"])
        .join(nodes.select("node", _halved(F.col("bits")).alias("bits")), "node")
        .withColumn("tile", F.pmod(F.xxhash64("node"), "tiles"))
        .groupBy("w", "several", "band", "tile")
        .agg(F.collect_list(F.struct("node", "n", "p", "component", "bits")).alias("docs"))
    )


class _Side:
    """The documents of one column of tiles as flat arrays."""

    def __init__(self, column: pa.ListArray) -> None:
        self.sizes = column.value_lengths().to_numpy()
        self.starts = np.cumsum(self.sizes) - self.sizes
        *numbers, bits = column.flatten().flatten()
        self.node, self.n, self.p, self.component = (x.to_numpy() for x in numbers)
        self.widths = bits.value_lengths().to_numpy()
        self.offsets = np.cumsum(self.widths) - self.widths
        self.bits = bits.flatten().to_numpy().view(np.uint64)

    def folded(self, docs: np.ndarray, width: int, narrow: int) -> np.ndarray:
        """Bitmaps of ``docs``, all ``width`` numbers wide, folded to ``narrow`` numbers."""
        bits = self.bits[self.offsets[docs][:, None] + np.arange(width)]
        return np.bitwise_xor.reduce(bits.reshape(len(docs), -1, narrow), axis=1)


def _differing_bits(a: _Side, i: np.ndarray, b: _Side, j: np.ndarray) -> np.ndarray:
    """Bits that differ between the bitmaps of the documents ``i`` of ``a`` and ``j`` of ``b``."""
    out = np.zeros(len(i), np.int64)
    widths = np.stack([a.widths[i], b.widths[j]], axis=1)
    for wide_a, wide_b in np.unique(widths, axis=0).tolist():
        narrow = min(wide_a, wide_b)
        of_width = np.flatnonzero((widths[:, 0] == wide_a) & (widths[:, 1] == wide_b))
        step = max(1, PAIRS_AT_ONCE // max(wide_a, wide_b))
        for low in range(0, len(of_width), step):
            at = of_width[low : low + step]
            x, y = a.folded(i[at], wide_a, narrow), b.folded(j[at], wide_b, narrow)
            out[at] = np.bitwise_count(x ^ y).sum(axis=1, dtype=np.int64)
    return out


def _tile_pairs(tiles: DataFrame, percent: int) -> DataFrame:
    """The pairs ``(a, b)`` of different components whose sizes, positions and narrow bitmaps allow a link.

    Every tile meets itself and the tiles of its window in its own and in the
    next size band.  Documents are compared inside the task, so rows grow with the tiles
    and with the pairs that pass, not with all pairs of a window.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            same, a, b = batch.column(0).to_numpy(zero_copy_only=False), _Side(batch.column(1)), _Side(batch.column(2))
            counts = a.sizes.astype(np.int64) * b.sizes
            blocks = (np.cumsum(counts) - counts) // PAIRS_AT_ONCE
            for block in np.unique(blocks):
                rows = np.flatnonzero(blocks == block)
                row = np.repeat(rows, counts[rows])
                k = np.arange(len(row)) - np.repeat(np.cumsum(counts[rows]) - counts[rows], counts[rows])
                i, j = a.starts[row] + k // b.sizes[row], b.starts[row] + k % b.sizes[row]
                n, m = a.n[i], b.n[j]
                most = np.minimum(n - a.p[i], m - b.p[j])
                fit = (a.component[i] != b.component[j]) & (~same[row] | (a.node[i] < b.node[j]))
                fit &= (np.minimum(n, m) * 100 >= np.maximum(n, m) * percent) & (most * (100 + percent) >= (n + m) * percent)
                i, j, both = i[fit], j[fit], (n + m)[fit]
                # Every differing bit stands for at least one window that only one of the two sets holds.
                fit = (both - _differing_bits(a, i, b, j)) * (100 + percent) >= 2 * both * percent
                i, j = i[fit], j[fit]
                x, y = a.node[i], b.node[j]
                yield pa.record_batch([np.minimum(x, y), np.maximum(x, y)], ["a", "b"])

    several = tiles.where("several")
    other = several.select(
        "w", F.explode(F.array("band", F.col("band") - 1)).alias("band"), F.col("band").alias("band_b"), F.col("tile").alias("tile_b"), F.col("docs").alias("docs_b")
    )
    across = several.join(other, ["w", "band"]).where("band != band_b or tile < tile_b")
    met = tiles.select(F.lit(True).alias("same"), "docs", F.col("docs").alias("docs_b"))
    met = met.unionAll(across.select(F.lit(False), "docs", "docs_b"))
    return met.mapInArrow(compare, "a long, b long").distinct()


def similar_documents(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", words: int = 5, percent: int = 80
) -> DataFrame:
    """Group documents linked by ``percent`` / 100 Jaccard similarity of their word windows.

    ASCII letters are lower-cased; words are runs without ASCII white space.
    Returns one row per row of ``docs``: the id, ``n_shingles`` (distinct
    windows of ``words`` words; a shorter text counts as one window) and
    ``component_id``, the smallest id reachable over links, itself included.
    NULL texts and texts without words link with nothing.  Rows that repeat an
    id are kept; a row without an id links with nothing and has no component.
    Other columns of ``docs`` are ignored.
    """
    return _grouped(docs, doc_id, text, words, percent).drop("text_hash")


def _grouped(docs: DataFrame, doc_id: str, text: str, words: int, percent: int) -> DataFrame:
    """The rows of :func:`similar_documents` with ``text_hash``, the 64-bit hash of each row's text."""
    shared_dir(docs.sparkSession)
    docs = docs.select(F.col(doc_id).cast("long").alias("id"), F.col(text).alias("text"))
    counted = _counted(docs, words).checkpoint()
    rows = counted.where("held is null").select("id", "text_hash", "n", "node")
    nodes = (
        _signatures(docs.where("id is not null"), words, percent, _frequent_windows(counted))
        .groupBy("node")
        .agg(F.min("id").alias("id"), *(F.first(c).alias(c) for c in ("n", "windows", "rare", "bits")))
        .checkpoint()
    )
    # Counting over a frame shuffles every window once; an aggregate and a join would do so twice.
    held = F.count("*").over(Window.partitionBy("w"))
    met = stored(nodes.select("node", F.posexplode("windows").alias("p", "w")).withColumn("held", held).where("held > 1").drop("held"))
    rest = met.join(_telling_windows(met), "w", "left_semi").join(nodes.select("node", "n", "rare"), "node")
    rest = stored(rest.withColumn("component", F.col("node")))
    links = None
    for _ in range(HUB_ROUNDS):
        hubs = rest.groupBy("w").agg(F.min(F.struct("rare", "node", "n", "p", "component")).alias("hub"))
        others = rest.join(hubs, "w").where(F.col("node") != F.col("hub.node"))
        others = stored(others)
        pairs = (
            others.where(F.col("component") != F.col("hub.component"))
            .where(_may_link(F.col("n"), F.col("p"), F.col("hub.n"), F.col("hub.p"), percent))
            .select(F.least("hub.node", "node").alias("a"), F.greatest("hub.node", "node").alias("b"))
            .distinct()
        )
        found = _verified(pairs, nodes, docs, words, percent)
        links = stored(found if links is None else links.unionAll(found))
        parts = connected_components(links)
        # The hubs are done.  Documents of different components that share a window remain.
        rest = others.drop("hub", "component").join(parts, "node", "left")
        rest = rest.withColumn("component", F.coalesce("component", "node"))
        apart = rest.groupBy("w").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
        rest = stored(rest.join(apart.select("w"), "w", "left_semi"))
    pairs = _tile_pairs(_tiles(rest, nodes, percent).checkpoint(), percent)
    found = _verified(pairs, nodes, docs, words, percent)
    links = found if links is None else links.unionAll(found)
    parts = connected_components(links)
    named = nodes.select("node", "id").join(parts, "node", "left").withColumn("component", F.coalesce("component", "node"))
    smallest = named.groupBy("component").agg(F.min("id").alias("component_id"))
    named = named.join(smallest, "component").select("node", "component_id")
    return (
        rows.join(named, "node", "left")
        .select(
            F.col("id").alias(doc_id),
            "text_hash",
            F.col("n").alias("n_shingles"),
            F.when(F.col("id").isNotNull(), F.coalesce("component_id", "id")).alias("component_id"),
        )
    )


def keep_one_per_group(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """The rows of ``docs`` without near duplicates: the smallest ``doc_id`` of each group stays.

    Rows that repeat both id and text stay once.  Rows that repeat an id with
    another text are judged by their own text.  Rows without an id all stay.
    """
    keys = ["doc_id", "text_hash"]
    found = _grouped(docs, "doc_id", "text", words, percent).where("doc_id is not null")
    rows = found.groupBy(*keys).agg(F.count("*").alias("rows"), F.min(F.col("component_id") == F.col("doc_id")).alias("first"))
    # Texts are shuffled only if very many rows are to go.
    rows = _few(rows.where("rows > 1 or not first").select(*keys, "first"))
    hashed = docs.withColumn("text_hash", F.xxhash64("text"))
    repeated = hashed.join(rows.where("first"), keys, "left_semi").dropDuplicates(["doc_id", "text"])
    return hashed.join(rows, keys, "left_anti").unionByName(repeated).drop("text_hash")
