"""From raw documents to packed training sequences, in five stages.

Every stage takes ``(spark, docs, base_dir)`` and returns the documents it keeps,
with the columns of ``documents``; the last one returns token pieces in their
sequences. ``run`` writes each stage's result and hands the stored rows on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm import languages, mixing, packing, queries, secrets, simhash_dedup
from fleetlens.session import fresh_dir


def keep_known_languages(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents without a recognisable language (no text or no letters).

    Where no document has a usable language label, all texts with a letter stay.
    """
    model = languages.train_languages(docs.where(F.col("lang") != languages.UNKNOWN))
    if not model.languages:
        return docs.where(languages.has_letter(F.col("text")))
    found = languages.language_column(F.col("text"), model)
    return (docs.select(F.struct("*").alias("doc"), found.alias("found"))
            .where(F.col("found.lang_pred") != languages.UNKNOWN).select("doc.*"))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep the first document of every group of near-duplicates."""
    return simhash_dedup.drop_near_duplicates(docs, words_per_shingle=3, radius=2)


def redact_secrets(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Replace secrets in the texts by their kind."""
    return (docs.withColumn("text", secrets.redacted(F.col("text")))
            .withColumn("n_chars", F.length("text").cast("long")).select(docs.columns))


def _row_key() -> Column:
    return F.struct(F.col("doc_id").alias("id"), F.xxhash64("text").alias("text"))


def mix_sources(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Repeat, keep or leave out documents so that the sources reach their target weights."""
    keyed = docs.select(F.struct("*").alias("doc"), _row_key().alias("mix_key"), "doc_id", "text", "source")
    quality = keyed.select("mix_key", "doc_id").join(queries.quality_weights(spark, base_dir), "doc_id")
    copies = (mixing.mix_sources(keyed, "mix_key", quality=quality.select("mix_key", "weight"))
              .groupBy("mix_key").agg(F.max("copies").alias("mix_copies")).where("mix_copies > 0"))
    return (keyed.join(copies, "mix_key").withColumn("mix_copy", F.explode(F.expr("sequence(1, mix_copies)")))
            .select("doc.*"))


def pack(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Pack the documents into sequences of 2048 tokens."""
    return packing.pack_documents(docs, queries.word_tokenizer())


STAGES = [
    ("language ID", keep_known_languages),
    ("SimHash near-dedup", keep_one_of_each_group),
    ("secret scan", redact_secrets),
    ("source mix", mix_sources),
    ("best-fit packing", pack),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """All stages over the ``documents`` table; results are stored below the session's shared work folder."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    folder = fresh_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES, 1):
        path = f"{folder}/{number}"
        stage(spark, docs, base_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
