"""Ranked lexical search that reads impact-sorted lists and keeps score intervals.

Every block of documents has one list per query term, sorted by what the term
adds to a document's score.  The lists of a query are read from the top, in
steps.  A document's score lies between the sum read so far and that sum plus
the next unread impact of each list where it has not turned up.  Reading goes
on until no other document can reach the best ones and their intervals have
closed, so members, ties and scores are exact.  Blocks are searched one after
another with the best scores so far as the mark to beat, and only the best
documents of each task leave it.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridpulse.llm.shingles import text_blocks, word_hashes

#: Query terms (with repeats) that are sent to the tasks at once; more queries take further passes.
TERMS_AT_ONCE = 2_000_000
#: Entries of each list read in the first step; every further step reads twice as many.
FIRST_READ = 16

#: Terms are runs of digits, letters and all characters beyond ASCII; everything else becomes a space.
_TERM_BYTES = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))
_NO_ID = np.iinfo(np.int64).max


def _terms(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all terms of lower-cased texts, and where each text's terms begin."""
    return word_hashes([text.translate(_TERM_BYTES) for text in texts])


class Queries:
    """The distinct terms of some queries, and which of them each query holds how often."""

    def __init__(self, texts: list[bytes]):
        hashes, bounds = _terms(texts)
        self.terms, place = np.unique(hashes, return_inverse=True)
        self.wanted = [np.unique(place[a:b], return_counts=True) for a, b in zip(bounds[:-1], bounds[1:])]

    def postings(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Terms per text, and for each query term in a text: term, text and how often."""
        hashes, bounds = _terms(texts)
        at = np.minimum(np.searchsorted(self.terms, hashes), len(self.terms) - 1)
        hit = np.flatnonzero(self.terms[at] == hashes)
        text = np.searchsorted(bounds, hit, side="right") - 1
        key, often = np.unique(at[hit] * len(texts) + text, return_counts=True)
        return np.diff(bounds), key // len(texts), key % len(texts), often


def search_lists(lists: list[tuple[np.ndarray, np.ndarray]], size: int, k: int, mark: int) -> tuple[np.ndarray, np.ndarray]:
    """Documents (below ``size``) that can be among the best ``k``, with exact scores.

    ``lists`` holds documents and impacts by falling impact.  Scores below
    ``mark`` or not above 0 are of no interest; documents that tie with the
    last place are all returned.
    """
    low, seen = np.zeros(size, np.int64), np.zeros((size, len(lists)), bool)
    start, step = 0, FIRST_READ
    while True:
        for i, (docs, impacts) in enumerate(lists):
            read = docs[start : start + step]
            low[read] += impacts[start : start + step]
            seen[read, i] = True
        start, step = start + step, 2 * step
        ahead = np.array([impacts[start] if start < len(impacts) else 0 for _, impacts in lists], np.int64)
        # What a document may still gain: the next impact of every list that has not shown it.
        gain = ahead.sum() - seen @ ahead
        least = max(mark, 1, np.partition(low, size - k)[size - k] if size > k else 0)
        open_docs = low + gain >= least
        if not (gain[open_docs] > 0).any():
            best = np.flatnonzero(open_docs)
            return best, low[best]


def _best(docs: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    order = np.lexsort((docs, -scores))[:k]
    return docs[order], scores[order]


def _query_groups(queries: DataFrame) -> Iterator[tuple[list, list[bytes]]]:
    """Query ids and texts in groups of bounded size."""
    ids, texts, size = [], [], 0
    for row in queries.toLocalIterator():
        text = row["text"].encode().lower()
        if texts and size + len(text) > 2 * TERMS_AT_ONCE:
            yield ids, texts
            ids, texts, size = [], [], 0
        ids.append(row["id"])
        texts.append(text)
        size += len(text)
    if texts:
        yield ids, texts


def search(documents: DataFrame, queries: DataFrame, k: int = 10, doc_id: str = "doc_id", query_id: str = "item_id") -> DataFrame:
    """The ``k`` highest-scoring documents of each query: query id, ``rank``, document id and ``score``.

    Both tables have a ``text``; further columns are ignored.  A term weighs
    more the fewer documents hold it, and counts less with each repeat and in
    documents longer than the average.  Equal scores rank by document id, rows
    without an id last.  NULL and empty texts have no terms: such documents are
    found by no query, such queries find nothing.  Every row is a document of
    its own, repeated rows too; equal rows of ``queries`` are one query.
    """
    asked = queries.select(F.col(query_id).alias("id"), "text").where(F.col("text").isNotNull()).distinct()
    texts = documents.select(F.col(doc_id).cast("long").alias("id"), "text")
    found = None
    for ids, group in _query_groups(asked):
        part = _search_group(texts, ids, Queries(group), k, asked.schema["id"].dataType.simpleString())
        found = part if found is None else found.unionAll(part)
    if found is None:
        found = documents.sparkSession.createDataFrame([], f"place long, query {asked.schema['id'].dataType.simpleString()}, id long, score long")
    order = Window.partitionBy("place", "query").orderBy(F.desc("score"), F.asc_nulls_last("id"))
    ranked = found.withColumn("rank", F.row_number().over(order).cast("int")).where(F.col("rank") <= k)
    return ranked.select(F.col("query").alias(query_id), "rank", F.col("id").alias(doc_id), "score")


def _search_group(texts: DataFrame, ids: list, queries: Queries, k: int, id_type: str) -> DataFrame:
    spark = texts.sparkSession
    shared = spark.sparkContext.broadcast(queries)

    def count(batches):
        """Per task: how many texts hold each query term, then all texts with terms and all their terms."""
        holders, filled, words = np.zeros(len(shared.value.terms), np.int64), 0, 0
        for batch in batches:
            for _, block in text_blocks(batch.column("text")):
                sizes, term, _, _ = shared.value.postings(block)
                holders += np.bincount(term, minlength=len(holders))
                filled, words = filled + np.count_nonzero(sizes), words + sizes.sum()
        places = np.flatnonzero(holders)
        yield pa.record_batch([pa.array([*places, -1, -2], pa.int64()), pa.array([*holders[places], filled, words], pa.int64())], ["term", "n"])

    if not len(queries.terms):
        return spark.createDataFrame([], f"place long, query {id_type}, id long, score long")
    # One row per query term of this group, whose number is bounded.
    counted = dict(map(tuple, texts.select("text").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n")).collect()))
    filled, words = counted.get(-1, 0), counted.get(-2, 0)
    weights = np.array(
        [math.floor(1000 * math.log((2 * filled + 2) / (2 * counted.get(t, 0) + 1))) for t in range(len(queries.terms))], np.int64
    )

    def rank(batches):
        own = shared.value
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in own.wanted]
        for batch in batches:
            names = batch.column("id").fill_null(_NO_ID).to_numpy(zero_copy_only=False)
            for first, block in text_blocks(batch.column("text")):
                sizes, term, text, often = own.postings(block)
                length = 25 + 75 * sizes * filled // max(words, 1)
                share = 1_000_000_000 * often // (1000 * often + 8 * length[text])
                order = np.lexsort((text, -share, term))
                text, impact = text[order], (share * weights[term])[order]
                bounds = np.searchsorted(term[order], np.arange(len(own.terms) + 1))
                for query, (terms, repeats) in enumerate(own.wanted):
                    spans = [(bounds[t], bounds[t + 1], r) for t, r in zip(terms, repeats) if bounds[t] < bounds[t + 1]]
                    if not spans:
                        continue
                    docs, scores = best[query]
                    mark = scores[-1] if len(scores) == k else 0
                    lists = [(text[a:b], impact[a:b] * r) for a, b, r in spans]
                    here, points = search_lists(lists, len(block), k, mark)
                    if len(here):
                        best[query] = _best(np.append(docs, names[first + here]), np.append(scores, points), k)
        for query, (docs, scores) in enumerate(best):
            if len(docs):
                yield pa.record_batch(
                    [pa.array(np.full(len(docs), query)), pa.array(docs, mask=docs == _NO_ID), pa.array(scores)], ["place", "id", "score"]
                )

    found = texts.mapInArrow(rank, "place long, id long, score long")
    named = spark.createDataFrame(list(enumerate(ids)), f"place long, query {id_type}")
    return found.join(F.broadcast(named), "place").select("place", "query", "id", "score")
