"""Deal documents to shards that are equal in bytes, words and rows at once.

Vector bin packing: texts are placed largest first, each where the dot product of
its three loads with the free capacity of the shard is highest. Equal texts stay
together unless they would take more than half a shard.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BUNDLES = 65_536  # texts are placed in so many bundles at most, so the packing doesn't grow with the table
LOADS = ["size", "tokens", "rows"]
WEIGHTS = np.array([4.0, 1, 1])  # of the measures in the product: bytes come nearest to equal
WORD = r"[^\x20\x09-\x0D]+"


def place(loads: np.ndarray, shards: int, weights: np.ndarray = WEIGHTS) -> np.ndarray:
    """The shard of each row of ``loads`` (one column per measure), placed in order of falling load."""
    total = loads.sum(axis=0)
    shares = loads * shards / np.where(total > 0, total, 1)
    free = np.ones((shards, loads.shape[1]))
    placed = np.zeros(len(loads), np.int32)
    for at in np.argsort(-shares.max(axis=1, initial=0), kind="stable"):
        placed[at] = best = int((free @ (weights * shares[at])).argmax())
        free[best] -= shares[at]
    return placed


def _sums() -> list:
    return [F.sum("size").alias("size"), F.sum("tokens").alias("tokens"), F.count(F.lit(1)).alias("rows")]


def _frequent_texts(rows: DataFrame, shards: int) -> DataFrame:
    """``text_key, first_unit, parts`` of the texts whose copies take over half a shard: at most 6 per shard.

    Their copies are dealt to parts of about a sixteenth of a shard.
    """
    whole = rows.agg(*_sums()).first()
    half = [(whole[c] or 0) / shards / 2 for c in LOADS]
    halves = F.greatest(*[F.col(c) / F.lit(max(h, 1.0)) for c, h in zip(LOADS, half)])
    found = (rows.groupBy("text_key").agg(*_sums()).where((halves > 1) & (F.col("rows") > 1))
             .select("text_key", F.least(F.ceil(halves * 8), "rows").cast("int").alias("parts")).collect())
    units, first = [], BUNDLES
    for row in sorted(found):
        units.append((row.text_key, first, row.parts))
        first += row.parts
    return rows.sparkSession.createDataFrame(units, "text_key long, first_unit int, parts int")


def shard_documents(docs: DataFrame, shards: int = 16, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: ``<id_col>, size, tokens, text_crc32, shard, slot``.

    ``size`` is the number of UTF-8 bytes and 1, ``slot`` the place within the
    shard, gapless from 0. A NULL text counts as empty; repeated rows and NULL
    ids keep a place each; an empty table gives no rows. Other columns are ignored.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    # The stored rows keep their partition and order, so the row numbers below are the same in every later job.
    stored = docs.select(F.col(id_col).alias("id"), (F.octet_length(text) + 1).cast("long").alias("size"),
                         F.regexp_count(text, F.lit(WORD)).cast("long").alias("tokens"),
                         F.crc32(text).alias("text_crc32"), F.xxhash64(text).alias("text_key")).checkpoint()
    rows = stored.withColumn("row", F.monotonically_increasing_id())
    unit = F.coalesce(F.col("first_unit") + F.pmod("row", "parts"), F.pmod("text_key", F.lit(BUNDLES))).cast("int")
    rows = (rows.join(F.broadcast(_frequent_texts(stored, shards)), "text_key", "left")
            .select("id", "size", "tokens", "text_crc32", "row", unit.alias("unit")))

    units = rows.groupBy("unit").agg(*_sums()).toPandas().sort_values("unit")  # BUNDLES and the parts above
    placed = list(zip(units["unit"].tolist(), place(units[LOADS].to_numpy(float), shards).tolist()))
    shard_of = docs.sparkSession.createDataFrame(placed, "unit int, shard int")
    rows = rows.join(F.broadcast(shard_of), "unit").withColumn("chunk", F.shiftright("row", 33))

    # Places are counted within a stored partition; what the partitions before it hold is added.
    before = Window.partitionBy("shard").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    first = (rows.groupBy("shard", "chunk").agg(F.count(F.lit(1)).alias("n"))
             .select("shard", "chunk", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first")))
    place_in_chunk = F.row_number().over(Window.partitionBy("shard", "chunk").orderBy("row"))
    return (rows.withColumn("place", place_in_chunk).join(first, ["shard", "chunk"])
            .select(F.col("id").alias(id_col), "size", "tokens", "text_crc32", "shard",
                    (F.col("first") + F.col("place") - 1).alias("slot")))
