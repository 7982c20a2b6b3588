"""Jobs over the corpus tables: each takes ``(spark, folder_of_tables)`` and returns its whole result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketheat.llm import exact_search, language, mixing, near_search, packing, quality, secret_scan, sharding, simhash, token_counts, whitening
from marketheat.llm.common import bucket_of
from marketheat.llm.vectors import usable

NEIGHBOURS = 20
QUERY_EVERY = 20  # vectors whose id is divisible by this are the queries
SCALE = 64  # the exact search compares floor(SCALE * component)
TOKEN_LIMIT = 4096
GOOD = 0.7
SHARDS = 24
COMPONENTS = 16
OFFSET = 1_000_000  # added to whole numbers that are whitened, so that none is negative
ROW_BYTES = 8  # what a stored document takes beside its text


def table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def exact_top_k(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 highest integer inner products of every 20th vector with all others."""
    vectors = table(spark, sf_dir, "embeddings").where(F.col("vec_id").isNotNull() & usable(F.col("embedding")))
    whole = F.transform("embedding", lambda x: F.floor(F.lit(SCALE) * x.cast("double")).cast("double"))
    vectors = vectors.select("vec_id", whole.alias("vector"))
    return exact_search.top_k(vectors.where(F.col("vec_id") % QUERY_EVERY == 0), vectors, NEIGHBOURS)


def nearest_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 nearest vectors found by hashing for every 20th vector."""
    there = F.col("vec_id").isNotNull() & usable(F.col("embedding")) & F.exists("embedding", lambda x: x != 0)
    vectors = table(spark, sf_dir, "embeddings").where(there).select("vec_id", F.col("embedding").alias("vector"))
    return near_search.nearest(vectors.where(F.col("vec_id") % QUERY_EVERY == 0), vectors, NEIGHBOURS)


def whitened_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every vector along the 16 leading components: a row for each vector and component.

    A vector's ``deviation`` from the mean is null if it exceeds a long.
    """
    vectors = table(spark, sf_dir, "embeddings").where(usable(F.col("embedding")))
    whole = F.transform("embedding", lambda c: F.floor(F.lit(SCALE) * c.cast("double")) + OFFSET)
    vectors = vectors.select("vec_id", whole.alias("vector"))
    learned = whitening.learn_whitening(vectors, "vector", COMPONENTS)
    n = F.lit(learned.n).cast("long")
    apart = F.zip_with("vector", F.lit(learned.sums).cast("array<long>"), lambda x, total: n * x - total)
    deviation = F.aggregate(apart, F.lit(0).cast("long"), lambda total, d: F.try_add(total, F.try_multiply(d, d)))
    explained = F.lit(learned.explained.tolist()).cast("array<double>")
    rows = vectors.select("vec_id", deviation.alias("deviation"), F.posexplode(learned.apply(F.col("vector"))).alias("at", "whitened"))
    return rows.select(
        "vec_id", (F.col("at") + 1).alias("component"), n.alias("n"), "deviation", "whitened", F.get(explained, F.col("at")).alias("explained"), F.lit(learned.identity_error).alias("identity_error")
    )


def languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of every document, learned from four fifths of them."""
    docs = table(spark, sf_dir, "documents").select("doc_id", "text", "lang")
    held_out = bucket_of(F.col("doc_id"), 5) == 0
    profiles = language.learn_profiles(docs.where(~held_out))
    found, name = language.identify_languages(docs.select("doc_id", "text"), profiles)
    return found.select("doc_id", held_out.alias("held_out"), F.col(name)["lang"].alias("lang_pred"), F.col(name)["score"].alias("score"))


def token_numbers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The token count of every document, and which exceed the limit."""
    docs = table(spark, sf_dir, "documents").select("doc_id", "text")
    counted, n = token_counts.count_tokens(docs, tokenizer_file("piece_bpe_32k.model"))
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return counted.select("doc_id", n_bytes.alias("n_bytes"), F.col(n).alias("n_tokens"), (F.col(n) > TOKEN_LIMIT).alias("over_limit"))


def secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where every document holds secrets, and a digest of the findings of the three base rules."""
    found, name = secret_scan.find_secrets(table(spark, sf_dir, "documents").select("doc_id", "text"))
    base = [r.kind for r in secret_scan.RULES[:3]]

    def of(*kinds: str):
        return F.filter(name, lambda s: s["kind"].isin(*kinds))

    counts = [F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in base]
    digest = F.sha2(secret_scan.span_list(of(*base)), 256)
    return found.select("doc_id", *counts, digest.alias("base_sha256"), secret_scan.span_list(F.col(name)).alias("spans"))


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The quality of every document, learned from three quarters of the labels."""
    docs = table(spark, sf_dir, "documents").select("doc_id", "text")
    held_out = bucket_of(F.col("doc_id"), 4) == 2
    labels = table(spark, sf_dir, "labels").where(~held_out).select("doc_id", "quality")
    network = quality.learn_quality(docs, labels)
    scored, score = quality.score_quality(docs, network)
    return scored.select("doc_id", held_out.alias("held_out"), F.col(score).alias("score"), (F.col(score) >= GOOD).cast("int").alias("predicted"))


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents as pieces of sequences of at most 1024 tokens."""
    docs = table(spark, sf_dir, "documents").select("doc_id", "text")
    return packing.pack(packing.token_pieces(docs, tokenizer_file("byte_bpe_50k.tiktoken")))


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The fingerprint and near-duplicate class of every document."""
    return simhash.near_duplicates(table(spark, sf_dir, "documents"))


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of every document a mix of the sources by weight takes."""
    return mixing.mix_plan(table(spark, sf_dir, "documents"))


def sharded_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The shard of every document by its id, its place there, and its shard once there is one more."""
    text = F.coalesce("text", F.lit(""))
    docs = table(spark, sf_dir, "documents").select("doc_id", (F.octet_length(text) + ROW_BYTES).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    placed = sharding.shard_records(docs, "doc_id", [1] * SHARDS)
    grown = sharding.shard_of(F.col("doc_id"), [1] * (SHARDS + 1))
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", grown.alias("grown_shard"))
