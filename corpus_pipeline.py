"""From raw documents to packed training sequences, in five stages.

Each stage takes ``(spark, docs, sf_dir)`` and returns a DataFrame. ``run``
writes each result to shared storage and gives it to the next stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketheat.llm import language, mixing, packing, secret_scan, simhash
from marketheat.llm.queries import tokenizer_file
from marketheat.session import materialize


def identified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose language can be told; a missing ``lang`` is filled in."""
    found, name = language.identify_languages(docs, language.learn_profiles(docs))
    known = found.where(F.col(name)["lang"] != language.UNKNOWN)
    return known.withColumn("lang", F.coalesce("lang", F.col(name)["lang"])).select(*docs.columns)


def deduplicated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each near-duplicate class."""
    return simhash.drop_near_duplicates(docs)


def without_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, their secrets replaced by the kind of secret."""
    return secret_scan.redact_secrets(docs).withColumn("n_chars", F.length("text").cast("long"))


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The sources mixed to their target weights; documents are repeated or left out."""
    return mixing.mix(docs).withColumn("n_chars", F.length("text").cast("long"))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sequences of tokens: a row for each piece of a document, with its token numbers and place."""
    pieces = packing.token_pieces(docs.select("doc_id", "text"), tokenizer_file("byte_bpe_50k.tiktoken"), with_ids=True)
    return packing.pack(pieces)


STAGES = [
    ("language ID", identified),
    ("SimHash near-dedup", deduplicated),
    ("secret scans", without_secrets),
    ("mixing sources", mixed),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
