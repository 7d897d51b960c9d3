"""The operators of this package applied to whole tables, ``job(spark, base_dir)``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm import (embedding_dedup, languages, licenses, middle_filling, mixing, packing, passages, ranked_search,
                           secrets, sharding, simhash_dedup)
from fleetlens.session import work_dir

WORD_TOKENIZER = "word_bpe_49k.json"


def read(spark: SparkSession, base_dir: str, table: str) -> DataFrame:
    work_dir(spark)  # a local session gets its checkpoint folder here
    return spark.read.parquet(f"{base_dir}/{table}.parquet")


def word_tokenizer(folder: str | None = None) -> str:
    """The tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], WORD_TOKENIZER)


def quality_weights(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sampling weight of the documents judged good (2) or poor (0.5); the others count 1."""
    return read(spark, base_dir, "labels").where("quality IS NOT NULL").select(
        "doc_id", F.when(F.col("quality") == 1, 2.0).otherwise(0.5).alias("weight"))


def packed_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens."""
    return packing.pack_documents(read(spark, base_dir, "documents"), word_tokenizer())


def source_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much of each document a mix of all sources takes, good documents first."""
    return mixing.mix_sources(read(spark, base_dir, "documents"), quality=quality_weights(spark, base_dir))


def simhash_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of near-duplicate documents by SimHash."""
    return simhash_dedup.simhash_groups(read(spark, base_dir, "documents"))


def secret_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Secrets in every document."""
    return secrets.scan_secrets(read(spark, base_dir, "documents"))


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Language of every document; a quarter of the documents is held out of the training."""
    docs = read(spark, base_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    model = languages.train_languages(docs.where(~held_out))
    return languages.identify_languages(docs, model).withColumn("held_out", held_out)


def near_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of near-duplicate vectors of one label."""
    return embedding_dedup.near_vectors(read(spark, base_dir, "embeddings"))


def license_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Licence statements in every document."""
    docs = read(spark, base_dir, "documents")
    return licenses.find_licenses(docs, licenses.train_licenses(docs))


def repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """What is left of every document without the passages of earlier ones."""
    return passages.remove_repeated_passages(read(spark, base_dir, "documents")).drop("kept")


def benchmark_search(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 50 documents that match each benchmark item best by its words."""
    return ranked_search.rank_documents(read(spark, base_dir, "documents"), read(spark, base_dir, "benchmark"))


def middle_filling_digests(spark: SparkSession, base_dir: str) -> DataFrame:
    """How every document is rearranged for filling in the middle, with digests of the result and of the text rebuilt."""
    made = middle_filling.fill_in_middle(read(spark, base_dir, "documents"))
    restored = middle_filling.restored_text(F.col("output"), F.col("form"))
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                       F.sha2(restored, 256).alias("restored_sha256"))


def document_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents in 16 shards of near equal size; no shard number depends on a document's id alone."""
    placed = sharding.shard_documents(read(spark, base_dir, "documents"), shards=16)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))
