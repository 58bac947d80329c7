"""Operators on documents, compared with plain Python over small rows that the tests make up."""

import hashlib
import random
import re
import textwrap
import tracemalloc
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from gridpulse.llm import licenses, mixing, ngram_join, pieces, pii, quality_rules
from gridpulse.operators.components import stored
from gridpulse.llm.quality_votes import QualityVotes
from gridpulse.llm.shingles import word_hashes
from gridpulse.llm.toxicity import drop_toxic

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def _docs(spark, texts, first=0):
    rows = [(first + i, text, "en", f"s{i % 3}", len(text or "")) for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def texts():
    pick = random.Random(5)
    words = [f"w{i}é" for i in range(300)]
    base = [" ".join(pick.choices(words, k=pick.randint(40, 90))) for _ in range(25)]
    near = [re.sub(r"^\S+ \S+", "new start", text) for text in base for _ in range(2)]
    return [*base, *near, *base[:5], None, "", "  \n", "one", "ONE", "x y z", "word " * 30_000]


def _components(texts, words, percent):
    sets = []
    for text in texts:
        found = (text or "").encode().lower().split()
        sets.append({tuple(found[i : i + words]) for i in range(max(1, len(found) - words + 1))} if found else set())
    label = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        both = len(sets[a] & sets[b])
        if both and 100 * both >= percent * len(sets[a] | sets[b]):
            low, high = sorted((label[a], label[b]))
            label = [low if x == high else x for x in label]
    return {(i, len(s), label[i]) for i, s in enumerate(sets)}


@pytest.mark.parametrize("words, percent", [(4, 85), (5, 80)])
def test_similar_documents_equal_brute_force(spark, texts, words, percent):
    found = ngram_join.similar_documents(_docs(spark, texts), words=words, percent=percent)
    assert {tuple(row) for row in found.collect()} == _components(texts, words, percent)


@pytest.mark.parametrize("percent", [30, 80])
def test_tiles_find_all_links_of_a_large_group_just_below_the_threshold(spark, monkeypatch, percent):
    monkeypatch.setattr(ngram_join, "HUB_ROUNDS", 0)
    monkeypatch.setattr(ngram_join, "TILE_DOCUMENTS", 8)
    pick = random.Random(5)
    passage = [f"p{i}" for i in range(60)]
    sizes = [pick.choice([8, 10, 13, 40]) for _ in range(150)]
    # Of every eight texts two are the same but for their length; all others share the passage only.
    texts = [" ".join(passage + [f"d{i - (i % 8 == 1)}x{k}" for k in range(size)]) for i, size in enumerate(sizes)]
    found = ngram_join.similar_documents(_docs(spark, texts), words=3, percent=percent)
    assert {tuple(row) for row in found.collect()} == _components(texts, 3, percent)


def test_two_bits_a_window_tell_unlike_sets_apart():
    pick = np.random.default_rng(5)
    windows = pick.integers(0, 1 << 63, 3000, np.uint64)
    for size in (65, 500, 1000):
        bits = [ngram_join._bitmap(windows[first : first + size]).view(np.uint64) for first in (0, size // 10, size)]
        assert max(64 * len(b) for b in bits) <= 2 * size
        near, far = (int(np.bitwise_count(bits[0] ^ b).sum()) for b in bits[1:])
        assert near <= 2 * (size // 10)
        # Sets of this size that are 85 % alike differ in 15 / 185 of their windows at most.
        assert far > 2 * size * 15 / 185


def test_windows_that_repeat_in_several_blocks_are_frequent(spark):
    rows = [(1, 2), (1, 2), (2, 2), (3, 20), (4, None)]
    counted = spark.createDataFrame(rows, "w long, held long")
    assert ngram_join._frequent_windows(counted).tolist() == [1, 3]


def test_one_document_of_each_group_stays(spark, texts):
    docs = _docs(spark, texts).unionByName(_docs(spark, texts[:2]))
    kept = [row.doc_id for row in ngram_join.keep_one_per_group(docs).collect()]
    assert sorted(kept) == sorted({component for _, _, component in _components(texts, 5, 80)})


def test_a_repeated_id_does_not_take_a_unique_text_along(spark, texts):
    docs = _docs(spark, texts[:3]).unionByName(_docs(spark, [texts[0], "a text of its own"], first=2).withColumn("doc_id", F.lit(2).cast("long")))
    kept = [(row.doc_id, row.text) for row in ngram_join.keep_one_per_group(docs).collect()]
    assert sorted(kept) == sorted([*enumerate(texts[:3]), (2, "a text of its own")])


def test_near_duplicates_leave_without_a_shuffle_of_all_texts(spark, texts, capsys):
    ngram_join.keep_one_per_group(_docs(spark, texts)).explain()
    plan = capsys.readouterr().out
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_steps_after_a_small_stored_table_run_in_one_task(spark):
    rows = stored(spark.range(0, 1000, numPartitions=50))
    assert rows.rdd.getNumPartitions() == 1 and rows.count() == 1000
    assert stored(spark.range(0, 1000, numPartitions=50), at_least=100).rdd.getNumPartitions() == 10


def test_pieces_equal_the_library_and_decode_again(spark, texts):
    parts = ["a", " ", "  ", "▁", "\n", "\t", "é", "😀", "the", "\x00", "<s>", "<0x41>"]
    pick = random.Random(1)
    odd = ["".join(pick.choices(parts, k=pick.randint(0, 12))) for _ in range(400)]
    model = pieces.load_model(pieces.default_model())
    found = {row.doc_id: row for row in pieces.token_digests(_docs(spark, texts + odd)).collect()}
    for i, text in enumerate(texts + odd):
        ids = model.encode(text or "")
        digest = [hashlib.sha256(x.encode()).hexdigest() for x in (",".join(map(str, ids)), model.decode(ids))]
        assert [found[i].n_tokens, found[i].ids_sha256, found[i].decoded_sha256] == [len(ids), *digest]


def test_encoding_makes_no_large_lists_of_words():
    rng, model = random.Random(4), pieces.load_model(pieces.default_model())
    known = ["".join(rng.choices("abcdefgh", k=5)) for _ in range(2000)]
    texts = [" ".join(rng.choices(known, k=500)) for _ in range(1300)]
    tracemalloc.start()
    try:
        parts = [(len(ids), len(bounds) - 1) for ids, bounds in pieces.encode_texts(model, texts)]
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert sum(rows for _, rows in parts) == len(texts) and len(parts) > 10
    assert peak < 30e6  # a list with all words of these texts takes more


def test_personal_data_spans(spark):
    # Made-up addresses, numbers and keys.
    text = 'é ann@mail.example.com, 10.0.0.7 and 10.0.0.700; 4539 1488 0343 6467 or +1 (555) 123-4567. token = "5c4a26e9bd0c2c2e356de5663481732ff8d0ec46"'
    docs = _docs(spark, [text, None, "", "no data here", "1" * 5000])
    found = {row.doc_id: row for row in pii.span_digest(docs).collect()}
    assert (found[0].n_email, found[0].n_ip, found[0].n_card, found[0].n_phone) == (1, 1, 1, 1)
    assert found[0].spans.startswith("email:2:22,ip:24:32,")
    assert found[0].spans.split(",")[-1].startswith("secret:")
    assert all(found[i].spans == "" for i in (1, 2, 3, 4))
    masked = {row.doc_id: row.text for row in pii.mask_personal_data(docs).collect()}
    assert masked[0] == 'é <email>, <ip> and 10.0.0.700; <card> or <phone>. token = "<secret>"'
    assert masked[1] is None and masked[3] == "no data here"


def test_license_places_and_similar_lines(spark):
    texts = ["x under the MIT-License y\nUNDER THE MIT LICENSE", "This work is licensed under the GNU General Public License (version 3)", None, "under mit"]
    found = {row.doc_id: row for row in licenses.scan_licenses(_docs(spark, texts)).collect()}
    assert (found[0].n_words, found[0].n_base, found[0].first_word, found[0].last_word, found[0].labels) == (10, 2, 1, 6, "mit")
    assert (found[1].base_labels, found[1].labels, found[1].first_word) == ("", "gpl-3", None)
    assert found[2].n_words == 0 and found[3].labels == ""


@pytest.mark.parametrize("width", [30, 72, 500])
def test_wrapped_license_notices(spark, width):
    notices = [f"{template}, as the copyright holders state below." for _, template in licenses.TEMPLATES]
    texts = ["import os\n\n# " + "\n# ".join(textwrap.wrap(f"Copyright holders. {notice}", width)) + "\n\nx = 1\n" for notice in notices]
    found = {row.doc_id: row.labels.split(",") for row in licenses.scan_licenses(_docs(spark, texts)).collect()}
    assert all(label in found[i] for i, (label, _) in enumerate(licenses.TEMPLATES))


def test_learned_models_on_tables_with_labels(spark, sf001):
    docs, labels = (spark.read.parquet(f"{sf001}/{name}.parquet") for name in ("documents", "labels"))
    judged = quality_rules.judge_documents(docs, labels).join(labels, "doc_id").where("quality = 1 and not base_failed")
    assert judged.agg(F.avg(F.col("kept").cast("int"))).first()[0] > 0.98
    held_out = F.col("doc_id") % 4 == 1
    scored = QualityVotes(docs, labels.where(~held_out)).score(docs).join(labels.where(held_out), "doc_id")
    right = (F.col("score") >= 0.7).cast("int") == F.col("quality")
    assert scored.agg(F.avg(right.cast("int"))).first()[0] > 0.9


def test_mixture_keeps_whole_rows_within_the_budget(spark, texts):
    docs = _docs(spark, texts[:70] * 4).withColumn("topic", F.lit("taken"))
    kept = mixing.mix_documents(docs)
    assert kept.columns == ["doc_id", "text", "lang", "source", "n_chars", "topic", "n_tokens", "probability"]
    assert 0 < kept.count() < docs.count()


def test_topic_centres_are_means_of_all_documents(spark, monkeypatch, scratch):
    monkeypatch.setattr(mixing, "TOPIC_SAMPLE", 40)
    texts = [f"{'sun rain wind' if i % 2 else 'goal match team'} n{i}" for i in range(400)]
    centres = mixing.topic_centres(mixing.store_profiles(_docs(spark, texts), f"{scratch}/profiles"), topics=2)
    profiles = mixing._word_profile(*word_hashes([text.encode() for text in texts]))
    means = [profiles[side::2].mean(axis=0) for side in (0, 1)]
    assert min(max(abs(centres[k] - means[k ^ swap]).max() for k in (0, 1)) for swap in (0, 1)) < 1e-6


@pytest.mark.parametrize("in_memory", [mixing.CELLS_IN_MEMORY, 0])
def test_every_source_gets_its_own_share(spark, monkeypatch, in_memory):
    monkeypatch.setattr(mixing, "CELLS_IN_MEMORY", in_memory)
    rows = [(i, "same words in every text", "en", f"s{i % 300:03}", 24) for i in range(3000)]
    docs = spark.createDataFrame(rows, SCHEMA)
    assert {round(row.probability, 6) for row in mixing.mix_documents(docs).collect()} == {0.5}
    named = mixing.mix_documents(docs, budget=1 / 300, targets={"source": {"s299": 1.0}})
    assert {(row.source, round(row.probability, 6)) for row in named.collect()} == {("s299", 1.0)}


def test_empty_tables_give_empty_results(spark):
    docs = spark.createDataFrame([], SCHEMA)
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    results = [
        ngram_join.similar_documents(docs),
        pieces.token_digests(docs),
        pii.span_digest(docs),
        licenses.scan_licenses(docs),
        mixing.mix_documents(docs),
        quality_rules.judge_documents(docs, labels),
        QualityVotes(docs, labels).score(docs),
        drop_toxic(docs, labels),
    ]
    assert [result.count() for result in results] == [0] * len(results)


def test_license_words_scattered_over_a_sentence_are_no_notice(spark):
    # Made-up sentences that hold every word of a short notice, far apart.
    texts = [
        "She released her first song under the northern sky, then moved to MIT and lost her driver license there.",
        "prose " * 300 + "now released under the MIT open source license " + "prose " * 300,
    ]
    found = {row.doc_id: row.labels for row in licenses.scan_licenses(_docs(spark, texts)).collect()}
    assert found == {0: "", 1: "mit"}


def test_a_word_has_one_hash_wherever_it_stands():
    hashes, _ = word_hashes([b"word " * 5000, b"", b"other word"])
    assert len(set(hashes.tolist())) == 2 and (hashes[:5000] == hashes[-1]).all()
