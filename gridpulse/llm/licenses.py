"""License notices in whole texts, found with DataFrame functions only.

Fixed phrases give exact places.  Rewritten or longer notices are found by an
exact set-similarity join between blocks of every text and notice templates: a
block matches when it contains at least a given share of a template's distinct
words within a run about as long as the template.  Notices are wrapped at any
width, so a run begins in a line and goes on in the next ones.  Words are ordered from
rare to frequent over the whole collection, so a matching block must hold one
of the first few words of the template; length and position bounds remove most
other pairs before the sets are compared.
"""

from __future__ import annotations

import math
import re
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Phrases whose words must stand consecutively, with their labels.
PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}

#: Opening lines of common license notices, with their labels.
TEMPLATES = (
    ("mit", "Released under the MIT License"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    ("apache-2", "Licensed under the Apache License, Version 2.0"),
    ("gpl-3", "This work is licensed under the GNU General Public License, version 3"),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that"),
    ("mpl-2", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("cc-by", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0"),
)
#: Share of a template's distinct words that a block must contain.
CONTAINMENT = 0.9

# Words are runs of ASCII letters and digits and of non-ASCII characters.
_GAP = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"
_LETTER = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"


def _count_words(text: Column) -> Column:
    return F.regexp_count(text, F.lit(f"{_LETTER}++"))


def _all_words(text: Column) -> Column:
    """Lower-case words in order."""
    return F.array_remove(F.split(F.lower(text), f"{_GAP}++"), "")


def _words(text: Column) -> Column:
    """Distinct lower-case words."""
    return F.array_distinct(_all_words(text))


def _split_at(text: Column, phrase: str) -> Column:
    words = f"{_GAP}++".join(phrase.split())
    # Only texts that hold every word somewhere are searched for the phrase.
    held = reduce(lambda a, b: a & b, [F.lower(text).contains(w) for w in sorted(phrase.split(), key=len, reverse=True)])
    return F.when(held, F.split(text, f"(?i)(?<!{_LETTER}){words}(?!{_LETTER})", -1)).otherwise(F.array(text))


def _template_words(template: str) -> list[str]:
    return sorted({word for word in re.split(f"{_GAP}+", template.lower()) if word})


def word_order(docs: DataFrame, vocabulary: list[str], text: str = "text") -> dict[str, int]:
    """In how many texts each word of ``vocabulary`` occurs; one row per word reaches the driver."""
    held = F.array_intersect(_words(F.col(text)), F.array(*map(F.lit, vocabulary)))
    return dict(docs.select(F.explode(held).alias("word")).groupBy("word").count().collect())


def matching_lines(
    docs: DataFrame, text: str = "text", templates: tuple[tuple[str, str], ...] = TEMPLATES, containment: float = CONTAINMENT
) -> DataFrame:
    """``(text_hash, line, label, share)`` of every line where a block begins that contains a template to the given share.

    A block is a run of words about as long as the template.  ``text_hash`` is
    the 64-bit hash of the whole text, and lines count from 0.
    """
    vocabulary = sorted({word for _, template in templates for word in _template_words(template)})
    held = word_order(docs, vocabulary, text)
    rows = []
    for label, template in templates:
        words = sorted(_template_words(template), key=lambda word: (held.get(word, 0), word))
        least = math.ceil(containment * len(words) - 1e-9)
        length = len(re.findall(f"{_LETTER}+", template))
        # A block that misses all of these words misses too many.
        rows += [(word, at, words, least, length, label) for at, word in enumerate(words[: len(words) - least + 1])]
    starts = docs.sparkSession.createDataFrame(rows, "word string, at int, template array<string>, least int, length int, label string")
    names = sorted({row[0] for row in rows})
    first = F.array(*map(F.lit, names))
    # Each line is followed by the words after it, which the next lines hold again.
    after = max(row[4] for row in rows)
    block = rf"(?md)^(?=([^\n]*+(?:{_GAP}++{_LETTER}++){{0,{after}}}+))"
    held_somewhere = reduce(lambda a, b: a | b, [F.lower(text).contains(name) for name in names])
    lines = (
        docs.where(held_somewhere & F.lower(text).rlike(f"(?<!{_LETTER})(?:{'|'.join(names)})(?!{_LETTER})"))
        .select(F.xxhash64(text).alias("text_hash"), F.posexplode(F.regexp_extract_all(text, F.lit(block), F.lit(1))).alias("line", "part"))
        .where(F.lower("part").rlike(f"(?<!{_LETTER})(?:{'|'.join(names)})(?!{_LETTER})"))
        .select("text_hash", "line", _all_words(F.col("part")).alias("block"), _count_words(F.substring_index("part", "\n", 1)).alias("own"))
        .withColumn("word", F.explode(F.array_intersect("block", first)))
    )
    # The best run starts with a word of the template, in the line itself.
    run = (F.col("length") * 1.25 + 1).cast("int")
    begins = F.filter(F.sequence(F.lit(1), F.greatest("own", F.lit(1))), lambda i: F.array_contains("template", F.get("block", i - 1)))
    overlaps = F.transform(begins, lambda i: F.size(F.array_intersect(F.slice("block", i, run), "template")))
    return (
        lines.join(F.broadcast(starts), "word")
        .where(F.size(F.array_intersect("block", "template")) >= F.col("least"))
        .withColumn("overlap", F.array_max(overlaps))
        .where("overlap >= least")
        .select("text_hash", "line", "label", (F.col("overlap") / F.size("template")).alias("share"))
        .distinct()
    )


def scan_licenses(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """License phrases and notices of every document.

    Returns the id, ``n_words``, ``n_base`` (places of the fixed phrases),
    ``first_word`` and ``last_word`` (the first and last such place, in words
    from 0; NULL without one), ``base_labels``, ``labels`` (also those of
    matching blocks) and ``score``: 1 with a fixed phrase, else the largest
    share of a template that a block contains, else 0.  NULL and empty texts
    have no words and no labels.  Other columns are ignored.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    rows = docs.select(F.col(doc_id), F.xxhash64(text).alias("text_hash"), _count_words(whole).cast("long").alias("n_words"), whole.alias("text"))
    places, firsts, lasts, labels = [], [], [], []
    for phrase, label in PHRASES.items():
        parts = _split_at(F.col("text"), phrase)
        name = f"parts_{len(places)}"
        rows = rows.withColumn(name, parts)
        found = F.size(name) > 1
        places.append(F.size(name) - 1)
        firsts.append(F.when(found, _count_words(F.element_at(name, 1))))
        lasts.append(F.when(found, F.col("n_words") - _count_words(F.element_at(name, -1)) - len(phrase.split())))
        labels.append(F.when(found, F.lit(label)))
    counted = rows.select(
        doc_id,
        "text_hash",
        "n_words",
        sum(places[1:], places[0]).cast("long").alias("n_base"),
        F.least(*firsts).cast("long").alias("first_word"),
        F.greatest(*lasts).cast("long").alias("last_word"),
        F.array_sort(F.array_compact(F.array(*labels))).alias("base"),
    )
    similar = matching_lines(docs.where(F.col(text).isNotNull()), text)
    similar = similar.groupBy("text_hash").agg(F.collect_set("label").alias("similar"), F.max("share").alias("share"))
    none = F.array().cast("array<string>")
    return counted.join(similar, "text_hash", "left").select(
        doc_id,
        "n_words",
        "n_base",
        "first_word",
        "last_word",
        F.array_join("base", ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union("base", F.coalesce("similar", none))), ",").alias("labels"),
        F.when(F.col("n_base") > 0, 1.0).otherwise(F.coalesce("share", F.lit(0.0))).alias("score"),
    )
