"""Toxicity scores from boosted trees over dense text features.

The lexicon is learned: word beginnings that toxic training documents hold far
more often than others, which also finds insults whose endings vary.  Trees
then weigh how dense and how close to the reader these words stand, next to
capitals, punctuation and disguised spellings, and an isotonic fit on training
rows set aside turns their output into probabilities.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from gridpulse.llm.labelled import labelled_sample
from gridpulse.session import shared_dir

#: Labelled rows that the model is fitted on, at most.
TRAINING_ROWS = 20_000
#: Entries of the learned lexicon, at most.
LEXICON_SIZE = 2_000
#: Lengths of the word beginnings that the lexicon may hold.
STEMS = (4, 5, 6)

#: Words that address the reader, in English, German, French and Spanish.
SECOND_PERSON = frozenset(
    "you your yours yourself du dich dir dein deine ihr euch tu te toi ton ta tes vous votre vos tú ti usted ustedes vosotros".split()
)
#: Digits and signs that stand for letters in disguised spellings.
SIGNS = "013457@$!"
DISGUISES = str.maketrans(SIGNS, "oleastasi")

_WORD = re.compile(r"[^\W\d_]+")
_DISGUISED = re.compile(r"(?<![^\s])[^\W\d_]+[013457@$!][^\W_]*[^\W\d_](?![^\s.,;:!?])")
_SHOUTED = re.compile(r"[!?]{2,}")

FEATURES = ("hits", "weight", "heaviest", "distinct_hits", "addressed", "capitals", "exclaimed", "disguised", "disguised_hits", "log_words")
_FEATURES = "toxicity_features"


def _stems(word: str) -> set[str]:
    return {word[:size] for size in STEMS}


def learn_lexicon(sample: DataFrame, target: str = "toxic") -> dict[str, float]:
    """Log-odds of the word beginnings that mark documents with ``target`` = 1.

    A stem enters when at least 3 and one in 500 of the marked documents hold
    it and its smoothed log-odds exceed 2.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        marked, other = Counter(), Counter()
        for batch in batches:
            for text, mark in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                words = set(_WORD.findall((text or "").lower()))
                (marked if mark else other).update({stem for word in words if len(word) > 3 for stem in _stems(word)})
        stems = list(marked | other)
        yield pa.record_batch(
            [pa.array(stems, pa.string()), *(pa.array([c[s] for s in stems], pa.int64()) for c in (marked, other))],
            ["stem", "marked", "other"],
        )

    size = {row[target]: row["count"] for row in sample.groupBy(target).count().collect()}
    ones, zeros = size.get(1, 0), size.get(0, 0)
    odds = F.log((F.col("marked") + 0.5) / (ones + 1)) - F.log((F.col("other") + 0.5) / (zeros + 1))
    found = (
        sample.select("text", target)
        .mapInArrow(count, "stem string, marked long, other long")
        .groupBy("stem")
        .agg(F.sum("marked").alias("marked"), F.sum("other").alias("other"))
        .where(F.col("marked") >= max(3, ones / 500))
        .select("stem", odds.alias("odds"), "marked")
        .where("odds > 2")
        .orderBy(F.desc(F.col("odds") * F.sqrt("marked")), "stem")
        .limit(LEXICON_SIZE)
        .collect()
    )
    return {row.stem: row.odds for row in found}


class _Odds(dict):
    """The heaviest lexicon entry that a word begins with, looked up once per distinct word."""

    def __init__(self, lexicon: dict[str, float]):
        super().__init__()
        self.lexicon = lexicon

    def __missing__(self, word: str) -> float:
        odds = max(self.lexicon.get(word[:size], 0.0) for size in STEMS) if len(word) > 3 else 0.0
        self[word] = odds
        return odds


def _describe(text: str, odds: _Odds) -> tuple[float, ...]:
    """The values of :data:`FEATURES` for one whole text."""
    words = _WORD.findall(text.lower())
    size = max(1, len(words))
    found = list(map(odds.__getitem__, words))
    at = [i for i, value in enumerate(found) if value] if any(found) else []
    letters = np.frombuffer(text.encode(), np.uint8) - np.uint8(65)
    disguised = _DISGUISED.findall(text) if any(map(text.__contains__, SIGNS)) else []
    plain = [word.lower().translate(DISGUISES) for word in disguised]
    return (
        len(at) / size * 100,
        sum(found) / size * 100,
        max(found, default=0.0),
        float(len({words[i] for i in at})),
        sum(not SECOND_PERSON.isdisjoint(words[max(0, i - 5) : i + 6]) for i in at) / size * 100,
        np.count_nonzero(letters < 26) / max(1, len(text)),
        len(_SHOUTED.findall(text)) / size * 100 if "!" in text or "?" in text else 0.0,
        len(disguised) / size * 100,
        float(sum(odds[word] > 0 for word in plain)),
        float(np.log1p(len(words))),
    )


def toxicity_features(docs: DataFrame, lexicon: dict[str, float], name: str, text: str = "text") -> DataFrame:
    """Add the column ``name``: the values of :data:`FEATURES` as a vector (NULL: those of an empty text)."""
    shared = docs.sparkSession.sparkContext.broadcast(lexicon)
    place = docs.columns.index(text)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            odds = _Odds(shared.value)
            found = [_describe(value.as_py() or "", odds) for value in batch.column(place)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, pa.list_(pa.float64()))], schema.names)

    schema = StructType(docs.schema.fields + [StructField(name, ArrayType(DoubleType()))])
    return docs.mapInArrow(describe, schema).withColumn(name, array_to_vector(name))


class ToxicityModel:
    """A learned lexicon, boosted trees over its features and an isotonic calibration."""

    def __init__(self, docs: DataFrame, labels: DataFrame, training_rows: int = TRAINING_ROWS):
        """Fit on ``labels`` (``doc_id``, ``toxic``); without both classes among them every score is their common value."""
        shared_dir(docs.sparkSession)
        sample = labelled_sample(docs, labels, "toxic", training_rows).checkpoint()
        self.lexicon = learn_lexicon(sample)
        rows = toxicity_features(sample, self.lexicon, "features").withColumn("label", F.col("toxic").cast("double"))
        aside = F.pmod(F.xxhash64("doc_id", F.lit("calibration")), F.lit(4)) == 0
        rows = rows.select("doc_id", "label", "features", aside.alias("aside")).checkpoint()
        self.rate = rows.agg(F.avg("label")).first()[0] or 0.0
        self._trees = self._curve = None
        if rows.where("not aside").select("label").distinct().count() == 2:
            self._trees = GBTClassifier(maxIter=15, maxDepth=3, stepSize=0.3, seed=7).fit(rows.where("not aside"))
            graded = self._raw(rows.where("aside"))
            if graded.count():
                self._curve = IsotonicRegression(featuresCol="raw").fit(graded)

    def _raw(self, rows: DataFrame) -> DataFrame:
        scored = self._trees.transform(rows)
        return scored.withColumn("raw", vector_to_array("probability")[1]).drop("rawPrediction", "probability", "prediction")

    def score(self, docs: DataFrame) -> DataFrame:
        """Every row of ``docs`` as the struct ``document``, with its ``score`` (0 to 1, higher: likelier toxic)."""
        rows = toxicity_features(docs, self.lexicon, _FEATURES)
        rows = rows.select(F.struct(*docs.columns).alias("document"), F.col(_FEATURES).alias("features"))
        if self._trees is None:
            return rows.select("document", F.lit(float(self.rate)).alias("score"))
        rows = self._raw(rows)
        if self._curve is None:
            return rows.select("document", F.col("raw").alias("score"))
        # The curve is flat between steps; a small part of the raw output keeps the order within one.
        rows = self._curve.transform(rows)
        return rows.select("document", (0.99 * F.col("prediction") + 0.01 * F.col("raw")).alias("score"))


def drop_toxic(docs: DataFrame, labels: DataFrame, threshold: float = 0.5) -> DataFrame:
    """The rows of ``docs`` that score below ``threshold`` under a model fitted on ``labels``."""
    return ToxicityModel(docs, labels).score(docs).where(F.col("score") < threshold).select("document.*")
