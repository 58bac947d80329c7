"""Personal data and secrets in whole texts, found with DataFrame functions only.

Emails, IP addresses, card and phone numbers follow fixed patterns and checks.
Other codes (long runs of letters and digits) are candidates on which weak
labelers vote: the code's form, a gazetteer of words before it, and the signs
around it.  Expectation-maximisation over the counted vote patterns estimates
how far each labeler can be trusted, and its posteriors train a small logistic
classifier, which becomes one Spark expression.
"""

from __future__ import annotations


import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Patterns by kind, in the order that breaks ties between spans with one start.  Possessive quantifiers
#: and the conditions before a match keep the time linear; they do not change what is found.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){13,18}+(?![ -]?[0-9])",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
#: Codes that are put to the vote.
CANDIDATE = r"(?<![A-Za-z0-9])(?=[A-Za-z]*+[0-9])[A-Za-z0-9]{12,}+"

#: Words that announce a secret or a number of a person.
GAZETTEER = ("token", "key", "secret", "password", "passwd", "pwd", "credential", "card", "account", "iban", "passport", "ssn")

#: Characters before a candidate that the context labelers see.
CONTEXT = 24

_SPANS = "array<struct<start:int,end:int,value:string,before:string>>"


def _located(text: Column, pattern: str) -> Column:
    """Every match with its start, its end (exclusive, in code points) and the text just before it."""
    parts = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("value"))

    def step(state: Column, part: Column) -> Column:
        gap, value = part["gap"], part["value"]
        start = state["at"] + F.length(gap)
        span = F.struct(
            start.alias("start"),
            (start + F.length(value)).alias("end"),
            value.alias("value"),
            F.substring(gap, -CONTEXT, CONTEXT).alias("before"),
        )
        found = F.when(value.isNull(), state["spans"]).otherwise(F.concat(state["spans"], F.array(span)))
        return F.struct((start + F.coalesce(F.length(value), F.lit(0))).alias("at"), found.cast(_SPANS).alias("spans"))

    start = F.struct(F.lit(0).alias("at"), F.array().cast(_SPANS).alias("spans"))
    return F.aggregate(parts, start, step, lambda state: state["spans"])


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(value: Column) -> Column:
    """Whether the digits pass the Luhn checksum."""
    digits = F.split(F.reverse(_digits(value)), "")
    doubled = F.transform(
        F.filter(digits, lambda d: d != ""),
        lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise(d.cast("int") * 2 - F.when(d >= "5", 9).otherwise(0)),
    )
    return F.aggregate(doubled, F.lit(0), lambda total, d: total + d) % 10 == 0


_CHECKS = {
    "email": lambda value: F.lit(True),
    "ip": lambda value: F.forall(
        F.split(value, r"\."), lambda part: (F.length(F.ltrim(part, F.lit("0"))) <= 3) & (F.substring(part, -3, 3).cast("int") <= 255)
    ),
    "card": _luhn,
    "phone": lambda value: F.length(_digits(value)).between(10, 15),
}


def _checked(text: Column, rank: int, kind: str) -> Column:
    """The spans of one kind that pass its check."""
    named = F.lit(rank).alias("rank"), F.lit(kind).alias("kind")
    return F.transform(
        F.filter(_located(text, PATTERNS[kind]), lambda span: _CHECKS[kind](span["value"])),
        lambda span: F.struct(span["start"].alias("start"), named[0], span["end"].alias("end"), named[1]),
    )


def _count(kind: str) -> Column:
    return F.size(F.filter("base_spans", lambda span: span["kind"] == kind)).cast("long").alias(f"n_{kind}")


def _base(text: Column) -> Column:
    """All pattern spans, by start and then by kind."""
    kinds = [_checked(text, rank, kind) for rank, kind in enumerate(PATTERNS)]
    # A text without a digit or an at sign holds none of them.
    none = F.array().cast("array<struct<start:int,rank:int,end:int,kind:string>>")
    return F.when(text.rlike("[0-9@]"), F.array_sort(F.concat(*kinds))).otherwise(none)


def _labelers(span: Column) -> dict[str, Column]:
    """Votes on one candidate: 1 secret or personal, -1 harmless, 0 no opinion."""
    value, before = span["value"], F.lower(span["before"])
    letters = F.length(F.regexp_replace(value, "[0-9]", ""))
    share = letters / F.length(value)
    return {
        "mixed": F.when(share.between(0.1, 0.8), 1).when(share > 0.9, -1).otherwise(0),
        "long": F.when(F.length(value) >= 32, 1).when(F.length(value) < 14, -1).otherwise(0),
        "announced": F.when(before.rlike(f"\\b({'|'.join(GAZETTEER)})s?\\b[^\\n]{{0,8}}$"), 1).otherwise(-1),
        "assigned": F.when(before.rlike("[=:][ \"']*$"), 1).otherwise(0),
        "quoted": F.when(before.rlike("[\"']$"), 1).otherwise(0),
    }


LABELERS = ("mixed", "long", "announced", "assigned", "quoted")


def reliabilities(votes: np.ndarray, counts: np.ndarray, rounds: int = 50) -> tuple[np.ndarray, np.ndarray]:
    """Expectation-maximisation over distinct vote patterns.

    Returns each pattern's probability of being personal data, and each
    labeler's vote distribution (labeler, class, vote -1 to 1).  It starts from
    the majority of the votes.
    """
    chance = 1 / (1 + np.exp(-votes.sum(axis=1).astype(float)))
    for _ in range(rounds):
        weight = np.stack([(1 - chance) * counts, chance * counts])
        prior = (weight.sum(axis=1) + 1) / (weight.sum() + 2)
        table = np.stack([(weight @ (votes == vote) + 0.5) for vote in (-1, 0, 1)], axis=2)
        table /= table.sum(axis=2, keepdims=True)
        log = np.log(prior)[:, None] + sum(np.log(table[:, k, votes[:, k] + 1]) for k in range(votes.shape[1]))
        chance = 1 / (1 + np.exp(np.clip(log[0] - log[1], -60, 60)))
    return chance, table.transpose(1, 0, 2)


def _classifier(votes: np.ndarray, counts: np.ndarray, chance: np.ndarray) -> np.ndarray:
    """Logistic weights (bias first) for the posteriors, by Newton steps with a small ridge."""
    inputs = np.column_stack([np.ones(len(votes)), votes]).astype(float)
    share, weights = counts / max(1, counts.sum()), np.zeros(inputs.shape[1])
    for _ in range(30):
        guess = 1 / (1 + np.exp(-inputs @ weights))
        slope = inputs.T @ (share * (guess - chance)) + 1e-3 * weights
        bend = (inputs * (share * guess * (1 - guess))[:, None]).T @ inputs + 1e-3 * np.eye(len(weights))
        weights -= np.linalg.solve(bend, slope)
    return weights


def _candidates(text: Column) -> Column:
    return F.when(text.rlike("[0-9]"), _located(text, CANDIDATE)).otherwise(F.array().cast(_SPANS))


def fit_classifier(docs: DataFrame, text: str = "text") -> list[float]:
    """Weights of the span classifier: the bias, then one weight per labeler.

    Every candidate of every text counts; what reaches the driver is one row
    per distinct vote pattern, 3 ** 5 at most.
    """
    spans = docs.select(F.explode(_candidates(F.col(text))).alias("span"))
    found = spans.select(*(vote.alias(name) for name, vote in _labelers(F.col("span")).items())).groupBy(*LABELERS).count().collect()
    if not found:
        return [0.0] * (1 + len(LABELERS))
    votes = np.array([[row[name] for name in LABELERS] for row in sorted(found)])
    counts = np.array([row["count"] for row in sorted(found)], float)
    chance, _ = reliabilities(votes, counts)
    return _classifier(votes, counts, chance).tolist()


def find_personal_data(docs: DataFrame, text: str = "text", weights: list[float] | None = None) -> DataFrame:
    """Add ``base_spans`` and ``spans``: arrays of ``(start, rank, end, kind)`` in code points, end exclusive.

    ``base_spans`` holds the emails, IP addresses, card and phone numbers;
    ``spans`` also the codes that the classifier takes for secrets (kind
    ``secret``), where they do not overlap one of those.  Both are ordered by start and kind.
    NULL and empty texts have none.  Columns of these names are replaced.
    """
    bias, *each = fit_classifier(docs, text) if weights is None else weights
    whole = F.coalesce(F.col(text), F.lit(""))

    def secret(span: Column) -> Column:
        votes = _labelers(span)
        return sum((F.lit(weight) * votes[name] for name, weight in zip(LABELERS, each)), F.lit(bias)) > 0

    def apart(span: Column) -> Column:
        return ~F.exists("base_spans", lambda base: (base["start"] < span["end"]) & (span["start"] < base["end"]))

    added = F.transform(
        F.filter(_candidates(whole), lambda span: secret(span) & apart(span)),
        lambda span: F.struct(
            span["start"].alias("start"), F.lit(len(PATTERNS)).alias("rank"), span["end"].alias("end"), F.lit("secret").alias("kind")
        ),
    )
    return docs.withColumn("base_spans", _base(whole)).withColumn("spans", F.array_sort(F.concat("base_spans", added)))


def mask_personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """Replace every span by its kind, as in ``<email>``; overlapping spans become one mark of the first kind.

    All columns stay, and NULL texts stay NULL.
    """
    found = find_personal_data(docs.select("*", F.col(text).alias("whole_text")), text)

    def step(state: Column, span: Column) -> Column:
        part = F.concat(F.substr(F.col("whole_text"), state["at"] + 1, span["start"] - state["at"]), F.lit("<"), span["kind"], F.lit(">"))
        inside = span["start"] < state["at"]
        return F.struct(
            F.greatest(state["at"], span["end"]).alias("at"),
            F.when(inside, state["parts"]).otherwise(F.concat(state["parts"], F.array(part))).cast("array<string>").alias("parts"),
        )

    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))
    masked = F.aggregate(
        "spans", start, step, lambda state: F.concat(F.array_join(state["parts"], ""), F.substr(F.col("whole_text"), state["at"] + 1))
    )
    return found.withColumn(text, F.when(F.size("spans") > 0, masked).otherwise(F.col("whole_text"))).select(docs.columns)


def span_text(spans: str) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def span_digest(docs: DataFrame) -> DataFrame:
    """Counts by kind, a fingerprint of the pattern spans and all spans as text, per document."""
    found = find_personal_data(docs.select("doc_id", "text"))
    return found.select("doc_id", *map(_count, PATTERNS), F.sha2(span_text("base_spans"), 256).alias("base_sha256"), span_text("spans").alias("spans"))
