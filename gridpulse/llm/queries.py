"""Jobs that run the operators over whole tables of documents, pages and vectors.

Each takes the session and the folder that holds the Parquet tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridpulse.llm import column_order, impact_lists, licenses, mixing, ngram_join, pieces, pii, pivot_index, quality_rules
from gridpulse.llm.quality_votes import QualityVotes
from gridpulse.llm.toxicity import ToxicityModel
from gridpulse.sources.tables import read_table


def _fold(folds: int) -> Column:
    """A document's fold, from the CRC-32 of its id as text."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Text statistics of every document and whether learned quality rules keep it."""
    judged = quality_rules.judge_documents(read_table(spark, root, "documents"), read_table(spark, root, "labels"))
    first = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    return judged.select(*first, *(name for name in judged.columns if name not in first))


def token_digests(spark: SparkSession, root: str) -> DataFrame:
    """SentencePiece token counts with fingerprints of the ids and of the decoded texts."""
    return pieces.token_digests(read_table(spark, root, "documents"))


def source_mixture(spark: SparkSession, root: str) -> DataFrame:
    """The documents sampled so that sources, languages and topics reach flatter shares of the tokens."""
    return mixing.mixture(read_table(spark, root, "documents"))


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents whose sets of four-word windows reach a Jaccard similarity of 0.85."""
    return ngram_join.similar_documents(read_table(spark, root, "documents"), words=4, percent=85)


def personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Places of personal data and secrets in every document."""
    return pii.span_digest(read_table(spark, root, "documents"))


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document by its nearest labelled neighbours; a quarter of the labels is held out."""
    docs, held_out = read_table(spark, root, "documents"), _fold(4) == 2
    scored = QualityVotes(docs, read_table(spark, root, "labels").where(~held_out)).score(docs)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def license_labels(spark: SparkSession, root: str) -> DataFrame:
    """License phrases and notices in every document."""
    return licenses.scan_licenses(read_table(spark, root, "documents"))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Calibrated toxicity of every document; a fifth of the labels is held out."""
    docs, held_out = read_table(spark, root, "documents"), _fold(5) == 0
    model = ToxicityModel(docs, read_table(spark, root, "labels").where(~held_out))
    scored = model.score(docs.select("doc_id", "text")).select("document.doc_id", "score")
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def near_duplicate_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Links and groups of embeddings of one label with a cosine of at least 0.93."""
    return pivot_index.near_duplicates(read_table(spark, root, "embeddings"))


def ranked_search(spark: SparkSession, root: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return impact_lists.search(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Every document without passages of 200 bytes or more that occur again anywhere."""
    return column_order.repeated_passages(read_table(spark, root, "documents")).drop("spans")
