"""Quality scores by votes of the nearest labelled texts.

Texts become latent-semantic vectors: frequencies of short character-class
patterns and of repetition levels, weighted and projected on the leading
singular directions of a labelled sample.  The sample's vectors are broadcast;
each task multiplies its own block with all of them and lets the most similar
ones vote with their cosine as weight.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridpulse.llm.labelled import labelled_sample
from gridpulse.llm.shingles import repeated_words, text_blocks, word_hashes

#: Labelled vectors that vote, at most (2 MB at 64 dimensions).
VOTERS = 4_096
DIMENSIONS = 64
#: Nearest labelled vectors that vote on a text.
NEIGHBOURS = 15

# Character classes of the patterns, by byte: other punctuation, lower case, capitals, digits,
# white space, line feeds, sentence marks, shouting marks, table bars, symbols and non-ASCII letters.
_CLASSES = np.zeros(256, np.int64)
for _number, _members in enumerate(
    (range(97, 123), range(65, 91), b"0123456789", b" \t\r\v\f", b"\n", b".,;:", b"!?", b"|", b"#*$%&<>", range(128, 256)), start=1
):
    _CLASSES[list(_members)] = _number
_PATTERNS = 11**3
#: Repetition levels: tenths of the words that repeat, and tenths of the words that are distinct.
_LEVELS = 22


def term_frequencies(texts: list[bytes]) -> np.ndarray:
    """One row of term weights per text; an empty text has zeros only."""
    out = np.zeros((len(texts), _PATTERNS + _LEVELS), np.float32)
    hashes, bounds = word_hashes(texts)
    for row, (data, low, high) in enumerate(zip(texts, bounds[:-1].tolist(), bounds[1:].tolist())):
        kinds = _CLASSES[np.frombuffer(data, np.uint8)]
        if len(kinds) > 2:
            patterns = np.bincount(kinds[:-2] * 121 + kinds[1:-1] * 11 + kinds[2:], minlength=_PATTERNS)
            out[row, :_PATTERNS] = np.sqrt(patterns / (len(kinds) - 2))
        if high > low:
            words = high - low
            out[row, _PATTERNS + 10 * repeated_words(hashes[low:high], 3) // words] = 0.5
            # Long texts reuse words by nature, so distinct words count within stretches of 200.
            parts = [len(np.unique(hashes[at : min(at + 200, high)])) for at in range(low, high, 200)]
            out[row, _PATTERNS + 11 + 10 * sum(parts) // words] = 0.5
    return out


class QualityVotes:
    """Labelled latent-semantic vectors that vote on the quality of any text."""

    def __init__(self, docs: DataFrame, labels: DataFrame, voters: int = VOTERS):
        """Fit on at most ``voters`` rows of ``labels`` (``doc_id``, ``quality``: 1 good, 0 low)."""

        def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for start, texts in text_blocks(batch.column(2), lower=False):
                    terms = pa.array(list(term_frequencies(texts)), pa.list_(pa.float32()))
                    yield pa.record_batch([*(batch.column(i).slice(start, len(texts)) for i in (0, 1)), terms], ["doc_id", "quality", "terms"])

        sample = labelled_sample(docs, labels, "quality", voters).select(F.col("doc_id").cast("long"), "quality", "text")
        table = sample.mapInArrow(weigh, "doc_id long, quality int, terms array<float>").toArrow().sort_by("doc_id")
        self.marks = table.column("quality").to_numpy().astype(np.float32)
        terms = np.array(table.column("terms").to_pylist(), np.float32).reshape(-1, _PATTERNS + _LEVELS)
        self.mean = terms.mean(axis=0) if len(terms) else np.zeros(_PATTERNS + _LEVELS, np.float32)
        centred = terms - self.mean
        # The leading eigenvectors of the term products are the right singular vectors of the sample.
        _, vectors = np.linalg.eigh(centred.T @ centred)
        self.directions = np.ascontiguousarray(vectors[:, ::-1][:, :DIMENSIONS]).astype(np.float32)
        self.vectors = self._project(terms)

    def _project(self, terms: np.ndarray) -> np.ndarray:
        latent = (terms - self.mean) @ self.directions
        return latent / np.maximum(np.linalg.norm(latent, axis=1, keepdims=True), 1e-12)

    def vote(self, terms: np.ndarray) -> np.ndarray:
        """Scores from 0 to 1; 0.5 where nothing labelled is similar."""
        if not len(self.marks):
            return np.full(len(terms), 0.5)
        cosine = self._project(terms) @ self.vectors.T
        near = min(NEIGHBOURS, len(self.marks))
        nearest = np.argpartition(-cosine, near - 1, axis=1)[:, :near]
        weight = np.maximum(np.take_along_axis(cosine, nearest, axis=1), 0).astype(float) ** 4
        total = weight.sum(axis=1)
        return np.where(total > 0, (weight * self.marks[nearest]).sum(axis=1) / np.where(total > 0, total, 1), 0.5)

    def score(self, docs: DataFrame) -> DataFrame:
        """``doc_id`` and ``score`` of every document; an empty or NULL text scores 0."""
        shared = docs.sparkSession.sparkContext.broadcast(self)

        def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for start, texts in text_blocks(batch.column(1), lower=False):
                    scores = np.concatenate([shared.value.vote(term_frequencies(texts[at : at + 256])) for at in range(0, len(texts), 256)])
                    scores[[not text.strip() for text in texts]] = 0
                    yield pa.record_batch([batch.column(0).slice(start, len(texts)), pa.array(np.clip(scores, 0, 1))], ["doc_id", "score"])

        rows = docs.select("doc_id", "text")
        return rows.mapInArrow(score, f"doc_id {dict(rows.dtypes)['doc_id']}, score double")
