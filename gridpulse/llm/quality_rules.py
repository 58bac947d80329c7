"""Quality rules learned as an ordered list of threshold conjunctions.

Sequential covering finds the rules: grow a conjunction of thresholds over the
text statistics that singles out low-quality documents, prune it on rows set
aside, keep it if it is precise there, remove what it covers, and go on.  The
list becomes one Spark conditional expression, which a person can read.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridpulse.llm.labelled import labelled_sample
from gridpulse.llm.shingles import repeated_words, text_blocks, word_hashes

SYMBOLS = b"#*$%&|<>"
#: Labelled rows that the rules are learned from, at most.
TRAINING_ROWS = 20_000
#: Share of truly low-quality rows among those a rule covers, on the rows set aside.
LEAST_PRECISION = 0.95

_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_upper", "n_distinct_words")

#: Rates that the rules compare with thresholds, over the counted statistics.
RATES = {
    "symbols_per_word": "n_symbols / greatest(n_words, 1)",
    "upper_share": "n_upper / greatest(word_chars, 1)",
    "repeated_share": "n_repeat_words / greatest(n_words, 1)",
    "dup_line_share": "n_dup_lines / greatest(n_lines, 1)",
    "distinct_share": "n_distinct_words / greatest(n_words, 1)",
    "word_length": "word_chars / greatest(n_words, 1)",
}


def text_statistics(docs: DataFrame, text: str = "text") -> DataFrame:
    """Replace ``text`` by counts over the whole text (NULL: an empty text).

    ``n_words``; ``word_chars``, code points in words; ``n_symbols``;
    ``n_dup_lines``, lines with a word that equal an earlier line;
    ``n_repeat_words``, words in three-word windows found twice or more;
    ``n_lines`` with a word; ``n_upper``, letters A to Z; ``n_distinct_words``.
    """
    kept = docs.drop(*_COUNTS)
    place = kept.columns.index(text)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rest = [batch.column(i) for i in range(batch.num_columns) if i != place]
            for start, texts in text_blocks(batch.column(place), lower=False):
                hashes, bounds = word_hashes(texts)
                found = []
                for data, low, high in zip(texts, bounds[:-1].tolist(), bounds[1:].tolist()):
                    lines = [line for line in data.split(b"\n") if line.strip()]
                    letters = np.frombuffer(data, np.uint8) - np.uint8(65)
                    found.append(
                        (
                            high - low,
                            len(data.decode()) - sum(map(data.count, (b" ", b"\t", b"\n", b"\v", b"\f", b"\r"))),
                            sum(map(data.count, SYMBOLS)),
                            len(lines) - len(set(lines)),
                            repeated_words(hashes[low:high], 3),
                            len(lines),
                            int(np.count_nonzero(letters < 26)),
                            len(np.unique(hashes[low:high])),
                        )
                    )
                columns = [column.slice(start, len(texts)) for column in rest]
                columns += [pa.array(column, pa.int64()) for column in zip(*found)]
                yield pa.RecordBatch.from_arrays(columns, schema.names)

    schema = kept.drop(text).select("*", *(F.lit(0).cast("long").alias(name) for name in _COUNTS)).schema
    return kept.mapInArrow(count, schema)


@dataclass(frozen=True)
class Condition:
    name: str
    above: bool
    value: float

    def covers(self, columns: dict[str, np.ndarray]) -> np.ndarray:
        return columns[self.name] >= self.value if self.above else columns[self.name] < self.value

    def column(self) -> Column:
        return F.col(self.name) >= self.value if self.above else F.col(self.name) < self.value


def _covers(rule: tuple[Condition, ...], columns: dict[str, np.ndarray]) -> np.ndarray:
    size = len(next(iter(columns.values())))
    return np.logical_and.reduce([np.ones(size, bool), *(c.covers(columns) for c in rule)])


def _grow(columns: dict[str, np.ndarray], low: np.ndarray, most: int = 4) -> tuple[Condition, ...]:
    """Add the threshold with the highest information gain until the rule covers low-quality rows only."""
    rule: tuple[Condition, ...] = ()
    inside = np.ones(len(low), bool)
    while len(rule) < most and not low[inside].all():
        base = np.log2(low[inside].mean())
        best = (0.0, None)
        for name, values in columns.items():
            order = np.argsort(values[inside], kind="stable")
            v, hits = values[inside][order], low[inside][order]
            cut = np.flatnonzero(v[1:] > v[:-1]) + 1
            below = np.cumsum(hits)[cut - 1]
            for above, hit, size in ((False, below, cut), (True, hits.sum() - below, len(v) - cut)):
                gain = hit * (np.log2(np.maximum(hit, 1e-9) / size) - base)
                if len(gain) and gain.max() > best[0]:
                    at = int(np.argmax(gain))
                    best = (gain[at], Condition(name, above, float((v[cut[at]] + v[cut[at] - 1]) / 2)))
        if best[1] is None:
            break
        rule += (best[1],)
        inside &= best[1].covers(columns)
    return rule


def _worth(rule: tuple[Condition, ...], columns: dict[str, np.ndarray], low: np.ndarray) -> float:
    inside = _covers(rule, columns)
    hit = int((inside & low).sum())
    return (2 * hit - int(inside.sum())) / max(1, int(inside.sum()))


def learn_rules(columns: dict[str, np.ndarray], low: np.ndarray, precision: float = LEAST_PRECISION) -> list[tuple[Condition, ...]]:
    """Ordered rules that cover rows where ``low`` is true; every third row is set aside for pruning."""
    aside = np.arange(len(low)) % 3 == 2
    grown, pruned = ({k: v[part] for k, v in columns.items()} for part in (~aside, aside))
    grown_low, pruned_low = low[~aside], low[aside]
    rules: list[tuple[Condition, ...]] = []
    while grown_low.any():
        rule = _grow(grown, grown_low)
        while len(rule) > 1 and _worth(rule[:-1], pruned, pruned_low) >= _worth(rule, pruned, pruned_low):
            rule = rule[:-1]
        inside, tested = _covers(rule, grown), _covers(rule, pruned)
        if not rule or tested.sum() < 3 or pruned_low[tested].mean() < precision:
            break
        rules.append(rule)
        grown, grown_low = {k: v[~inside] for k, v in grown.items()}, grown_low[~inside]
        pruned, pruned_low = {k: v[~tested] for k, v in pruned.items()}, pruned_low[~tested]
    return rules


def keeps(rules: list[tuple[Condition, ...]]) -> Column:
    """The rules as one conditional expression over :data:`RATES`: false for a row that a rule covers."""
    verdict = F
    for rule in rules:
        test = rule[0].column()
        for condition in rule[1:]:
            test &= condition.column()
        verdict = verdict.when(test, F.lit(False))
    return verdict.otherwise(F.lit(True)) if rules else F.lit(True)


def judge_documents(docs: DataFrame, labels: DataFrame, training_rows: int = TRAINING_ROWS) -> DataFrame:
    """Statistics and verdict of every document.

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 low).  Returns
    ``doc_id``, the counts of :func:`text_statistics`, ``base_failed`` (fewer
    than 50 words, or over half of the words in repeated windows) and ``kept``
    (false when ``base_failed`` or a learned rule covers the document).  NULL
    and empty texts have no words and fail.  Without usable labels no rule is
    learned, and the base rule alone decides.
    """
    sample = text_statistics(labelled_sample(docs, labels, "quality", training_rows))
    table = sample.where("n_words > 0").select("doc_id", "quality", *(F.expr(rate).alias(name) for name, rate in RATES.items())).toArrow()
    table = table.sort_by([("doc_id", "ascending")])
    columns = {name: table.column(name).to_numpy() for name in RATES}
    rules = learn_rules(columns, table.column("quality").to_numpy() == 0)
    words = F.col("n_words")
    failed = (words < 50) | (100 * F.col("n_repeat_words") > 50 * words)
    judged = text_statistics(docs.select("doc_id", "text")).withColumn("base_failed", failed)
    judged = judged.withColumns({name: F.expr(rate) for name, rate in RATES.items()})
    return judged.withColumn("kept", ~F.col("base_failed") & keeps(rules)).drop(*RATES)
