"""From raw documents to training tokens.

Each stage works on what the stage before kept.  Between stages the documents
are written as Parquet in the cluster's shared folder and read again, so a
lost executor never sends the job back to the start.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridpulse.llm.mixing import mix_documents
from gridpulse.llm.ngram_join import keep_one_per_group
from gridpulse.llm.pieces import encode_documents
from gridpulse.llm.pii import mask_personal_data
from gridpulse.llm.toxicity import drop_toxic
from gridpulse.session import new_work_dir
from gridpulse.sources.tables import read_table


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that a toxicity model fitted on the labels does not reject."""
    return drop_toxic(docs, read_table(spark, sf_dir, "labels"))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that shares 80 % of its five-word windows."""
    return keep_one_per_group(docs)


def without_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with personal data and secrets replaced by their kind."""
    return mask_personal_data(docs).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents sampled to flatter shares of sources, languages and topics."""
    return mix_documents(docs).select(docs.columns)


def tokenized(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, and whether they decode to its exact text."""
    coded = encode_documents(docs, decode=True)
    return coded.select(
        "doc_id", "source", "lang", F.size("tokens").alias("n_tokens"), "tokens", F.col("decoded").eqNullSafe(F.coalesce("text", F.lit(""))).alias("lossless")
    )


STAGES = [
    ("toxicity", without_toxic),
    ("near duplicates", without_near_duplicates),
    ("personal data", without_personal_data),
    ("mixture", mixed),
    ("tokens", tokenized),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` and return the last one's rows."""
    docs = read_table(spark, sf_dir, "documents")
    folder = new_work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
