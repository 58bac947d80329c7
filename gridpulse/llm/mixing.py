"""Sampling a collection to target shares of sources, languages and topics.

Token weights of all (source, language, topic) cells are raked: scaled to each
set of target shares in turn until they meet all of them, within what each
cell holds.  The ratio of raked to held tokens is the probability with which a
document of the cell is kept.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from gridpulse.llm.shingles import text_blocks, word_hashes
from gridpulse.session import new_work_dir
from gridpulse.sources.store import remove_own_folder

#: Documents among which the topic centres start, at most.
TOPIC_SAMPLE = 4_096
TOPICS = 8
#: Cells that are raked in the memory of one process; more are raked as a table.  It affects speed only.
CELLS_IN_MEMORY = 200_000
#: Share of all tokens that the sample should hold.
BUDGET = 0.5
#: Target shares are the held shares to this power: 1 keeps them, 0 makes all equal.
TEMPERATURE = 0.5

_BINS = 512
#: Word profiles that a task unpacks at once.
_PROFILES_AT_ONCE = 1_024
_AXES = ("source", "lang", "topic")


def _word_profile(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Square roots of hashed word frequencies in single precision, one row per text."""
    sizes = np.diff(bounds)
    row = np.repeat(np.arange(len(sizes)), sizes)
    counts = np.bincount(row * _BINS + (hashes % np.uint64(_BINS)).astype(np.int64), minlength=len(sizes) * _BINS)
    return np.sqrt(counts.reshape(-1, _BINS) / np.maximum(sizes, 1)[:, None]).astype(np.float32)


def _profile_rows(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.float32).reshape(-1, _BINS).astype(float)


def _small(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches whose unpacked profiles take a few megabytes."""
    for batch in batches:
        for start in range(0, batch.num_rows, _PROFILES_AT_ONCE):
            yield batch.slice(start, _PROFILES_AT_ONCE)


def _moved(centres: np.ndarray, profiles: DataFrame) -> np.ndarray:
    """The mean of all profiles nearest to each centre; a centre without any stays."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(centres), _BINS + 1))
        for batch in _small(batches):
            points = _profile_rows(batch.column(0))
            nearest = _nearest(points, centres)
            chosen = (nearest == np.arange(len(centres))[:, None]).astype(float)
            total[:, :_BINS] += chosen @ points
            total[:, _BINS] += chosen.sum(axis=1)
        yield pa.record_batch([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["place", "total"])

    table = profiles.mapInArrow(add, "place long, total double").groupBy("place").agg(F.sum("total").alias("total")).toArrow()
    total = np.zeros((len(centres), _BINS + 1))
    total.ravel()[table.column("place").to_numpy()] = table.column("total").to_numpy()
    return np.where(total[:, _BINS:] > 0, total[:, :_BINS] / np.maximum(total[:, _BINS:], 1), centres)


def _nearest(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.argmin((centres**2).sum(axis=1) - 2 * points @ centres.T, axis=1)


def store_profiles(docs: DataFrame, folder: str) -> DataFrame:
    """Store each text's word profile and number of words beside its source and language.

    Topics and cells are found from this table, so texts are read once for both.
    """
    keys = [_value(axis).alias(f"{axis}_share") for axis in ("source", "lang")]

    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, texts in text_blocks(batch.column(1)):
                hashes, bounds = word_hashes(texts)
                rows = pa.array([row.tobytes() for row in _word_profile(hashes, bounds)], pa.binary())
                kept = [batch.column(i).slice(start, len(texts)) for i in (0, 2, 3)]
                names = ["doc_id", "source_share", "lang_share", "n_tokens", "words"]
                yield pa.record_batch([*kept, pa.array(np.diff(bounds), pa.int64()), rows], names)

    rows = docs.select(F.col("doc_id").cast("long"), "text", *keys)
    schema = "doc_id long, source_share string, lang_share string, n_tokens long, words binary"
    rows.mapInArrow(profile, schema).write.parquet(folder)
    return docs.sparkSession.read.parquet(folder)


def topic_centres(profiles: DataFrame, topics: int = TOPICS, rounds: int = 20) -> np.ndarray:
    """Centres of ``topics`` groups of documents by their words.

    They start at documents of a bounded sample chosen by id and then move to
    the mean of all documents nearest to them.
    """
    chosen = profiles.select("doc_id").where("doc_id is not null").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(TOPIC_SAMPLE)
    points = _profile_rows(profiles.join(F.broadcast(chosen), "doc_id").toArrow().sort_by("doc_id").column("words"))
    if not len(points):
        return np.zeros((1, _BINS))
    centres = points[:1]
    while len(centres) < topics:
        # The next centre is the point farthest from all present ones.
        distance = np.min([((points - centre) ** 2).sum(axis=1) for centre in centres], axis=0)
        if distance.max() <= 0:
            break
        centres = np.vstack([centres, points[distance.argmax()]])
    for _ in range(rounds):
        before, centres = centres, _moved(centres, profiles.select("words"))
        if np.abs(centres - before).max() <= 1e-9:
            break
    return centres


def held_tokens(profiles: DataFrame, centres: np.ndarray) -> DataFrame:
    """The words that every cell of source, language and topic holds."""

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _small(batches):
            topic = pa.array(_nearest(_profile_rows(batch.column(3)), centres)).cast(pa.string())
            yield pa.record_batch([*batch.columns[:3], topic], ["source_share", "lang_share", "n_tokens", "topic_share"])

    rows = profiles.select("source_share", "lang_share", "n_tokens", "words")
    rows = rows.mapInArrow(place, "source_share string, lang_share string, n_tokens long, topic_share string")
    return rows.groupBy(*(f"{axis}_share" for axis in _AXES)).agg(F.sum("n_tokens").cast("double").alias("held"))


def with_topics(docs: DataFrame, centres: np.ndarray) -> DataFrame:
    """Add ``topic``, the nearest centre of each whole text, and ``n_tokens``, its words."""
    shared = docs.sparkSession.sparkContext.broadcast(centres)
    kept = docs.drop("topic", "n_tokens")
    place = kept.columns.index("text")

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, texts in text_blocks(batch.column(place)):
                hashes, bounds = word_hashes(texts)
                topic = _nearest(_word_profile(hashes, bounds).astype(float), shared.value)
                columns = [column.slice(start, len(texts)) for column in batch.columns]
                columns += [pa.array(topic, pa.int32()), pa.array(np.diff(bounds), pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, schema.names)

    schema = StructType(kept.schema.fields + [StructField("topic", IntegerType()), StructField("n_tokens", LongType())])
    return kept.mapInArrow(assign, schema)


def rake(held: np.ndarray, axes: list[np.ndarray], targets: list[np.ndarray], budget: float, rounds: int = 200) -> np.ndarray:
    """Weights of at most ``held`` whose sums along each axis come as near to the targets as the cells allow.

    ``axes`` gives each cell's category on each axis and ``targets`` the share
    of ``budget`` that each category should get.
    """
    weight = held * min(1.0, budget / max(held.sum(), 1e-12))
    for _ in range(rounds):
        before = weight
        for axis, target in zip(axes, targets):
            total = np.bincount(axis, weights=weight, minlength=len(target))
            weight = np.minimum(weight * (target * budget / np.maximum(total, 1e-12))[axis], held)
        if np.abs(weight - before).max(initial=0) <= 1e-9 * budget:
            break
    return weight


def _value(column: str) -> Column:
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def _with_goals(cells: DataFrame, budget: float, temperature: float, targets: dict[str, dict[str, float]]) -> DataFrame:
    """Add to every cell the tokens that its source, its language and its topic should get in all."""
    spark, whole = cells.sparkSession, cells.agg(F.sum("held")).first()[0] or 0.0
    for axis in _AXES:
        totals = cells.groupBy(f"{axis}_share").agg(F.sum("held").alias("total"))
        if targets.get(axis):
            named = spark.createDataFrame([(name, float(share)) for name, share in targets[axis].items()], f"{axis}_share string, share double")
            totals = totals.join(named, f"{axis}_share", "left").fillna(0.0, ["share"])
        else:
            share = F.pow(F.col("total") / max(whole, 1.0), F.lit(temperature))
            totals = totals.withColumn("share", F.when(F.col("total") > 0, share).otherwise(0.0))
        everything = max(totals.agg(F.sum("share")).first()[0] or 0.0, 1e-12)
        goal = (F.col("share") / everything * budget * whole).alias(f"{axis}_goal")
        cells = cells.join(totals.select(f"{axis}_share", goal), f"{axis}_share")
    return cells


def _rake_in_memory(cells: DataFrame, budget: float) -> DataFrame:
    table = cells.toArrow().sort_by([(f"{axis}_share", "ascending") for axis in _AXES])
    held, axes, shares = table.column("held").to_numpy(), [], []
    tokens = budget * held.sum()
    for axis in _AXES:
        _, first, place = np.unique(table.column(f"{axis}_share").to_numpy().astype(str), return_index=True, return_inverse=True)
        axes.append(place)
        shares.append(table.column(f"{axis}_goal").to_numpy()[first] / max(tokens, 1e-12))
    weight = pa.array(rake(held, axes, shares, tokens), pa.float64())
    return cells.sparkSession.createDataFrame(table.select([*(f"{axis}_share" for axis in _AXES), "held"]).append_column("weight", weight))


def _rake_as_table(cells: DataFrame, budget: float, rounds: int = 200) -> DataFrame:
    """The steps of :func:`rake` on a table of any size; each replaces the files of the step before."""
    spark, folder = cells.sparkSession, new_work_dir(cells.sparkSession, "rake")
    tokens = budget * (cells.agg(F.sum("held")).first()[0] or 0.0)
    cells = cells.withColumns({"weight": F.col("held") * min(1.0, budget), "before": F.lit(0.0)})
    step = 0
    for _ in range(rounds):
        cells = cells.withColumn("before", F.col("weight"))
        for axis in _AXES:
            totals = cells.groupBy(f"{axis}_share").agg(F.sum("weight").alias("total"))
            scaled = F.col("weight") * F.col(f"{axis}_goal") / F.greatest("total", F.lit(1e-12))
            cells = cells.join(totals, f"{axis}_share").withColumn("weight", F.least(scaled, "held")).drop("total")
            cells.write.parquet(f"{folder}/{step}")
            cells = spark.read.parquet(f"{folder}/{step}")
            if step:
                remove_own_folder(spark, f"{folder}/{step - 1}")
            step += 1
        if (cells.agg(F.max(F.abs(F.col("weight") - F.col("before")))).first()[0] or 0.0) <= 1e-9 * tokens:
            break
    return cells.select(*(f"{axis}_share" for axis in _AXES), "held", "weight")


def mix_documents(
    docs: DataFrame,
    budget: float = BUDGET,
    temperature: float = TEMPERATURE,
    targets: dict[str, dict[str, float]] | None = None,
    seed: int = 17,
) -> DataFrame:
    """Sample whole documents so that sources, languages and topics get their target shares of tokens.

    Returns the kept rows of ``docs`` with ``topic``, ``n_tokens`` and
    ``probability``.  ``targets`` may name shares for the values of ``source``,
    ``lang`` or ``topic``; they are normalised over the values present.
    Columns without named shares follow ``temperature``.  NULL counts as a
    value of its own.  The decision depends on the row's id, source and length
    only, so repeated rows are kept or dropped together.  Documents without
    words carry no tokens and get the probability of the budget.
    """
    folder = new_work_dir(docs.sparkSession, "profiles")
    profiles = store_profiles(docs, folder)
    centres = topic_centres(profiles)
    cells = held_tokens(profiles, centres).checkpoint()
    remove_own_folder(docs.sparkSession, folder)
    marked, keys = with_topics(docs, centres), [f"{axis}_share" for axis in _AXES]
    few = cells.count() <= CELLS_IN_MEMORY
    goals = _with_goals(cells, budget, temperature, targets or {})
    raked = _rake_in_memory(goals, budget) if few else _rake_as_table(goals, budget)
    raked = raked.select(*keys, F.when(F.col("held") > 0, F.col("weight") / F.col("held")).otherwise(budget).alias("probability"))
    draw = F.pmod(F.xxhash64("doc_id", "source", "n_tokens", F.lit(seed)), F.lit(1 << 40)) / (1 << 40)
    return (
        marked.drop("probability")
        .withColumns({f"{axis}_share": _value(axis) for axis in _AXES})
        .join(F.broadcast(raked) if few else raked, keys, "left")
        # Rounding may move a text that lies between two topics into a cell of its own.
        .withColumn("probability", F.coalesce("probability", F.lit(budget)))
        .where(draw < F.col("probability"))
        .drop(*keys)
    )


def mixture(docs: DataFrame) -> DataFrame:
    """The sampled documents with what decided on them, without their texts."""
    return mix_documents(docs.select("doc_id", "text", "source", "lang")).drop("text")
