"""Near-duplicate texts by SimHash, searched with the generalised pigeonhole principle.

A text's fingerprint has 64 bits; a bit is set if more than half of the text's
word shingles have it set in their XXH64. Texts link when their fingerprints
differ in at most ``radius`` bits, and linked texts form one group.

The search cuts the 64 bits into parts and gives each part a threshold of its
own. If the thresholds add up to ``radius - parts + 1``, two fingerprints within
the radius must agree up to the threshold on at least one part, so probing every
part finds every link. Correlated bits are put into one part, and dynamic
programming picks the thresholds (-1: the part isn't probed) with the fewest
estimated candidates. All estimates come from the bits of all fingerprints.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.llm.bits import count_bits, link_near, pack_bits
from fleetlens.llm.components import connected_components

BITS = 64
PROBE = 200  # a probe, one shuffled row, takes about as long as comparing this many candidates
GROUP_ROWS = 2048  # fingerprints of one part value compared in one task; larger groups are tiled


def text_fingerprint(text: str | None, words_per_shingle: int) -> int:
    """Signed 64-bit fingerprint of a whole text; 0 if it has no word.

    Letters A-Z count as a-z, words are runs without ASCII white space, and
    repeated shingles vote each time. A shorter text is one shingle.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths + 1) - 1
    size = min(words_per_shingle, len(words))
    starts = (ends - lengths)[:len(words) - size + 1].tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], 42) for a, b in zip(starts, ends[size - 1:].tolist())], np.uint64)
    return int(pack_bits(2 * count_bits(hashes) > len(hashes)).view(np.int64)[0])


def fingerprint_column(text: Column, words_per_shingle: int) -> Column:
    @F.pandas_udf("long")
    def fingerprint(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([text_fingerprint(t, words_per_shingle) for t in texts], dtype="int64")

    return fingerprint.asNondeterministic()(text)


def _bit_statistics(prints: DataFrame) -> tuple[int, np.ndarray]:
    """Number of fingerprints, and how many have both bit i and bit j set (64 x 64)."""

    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total, rows = np.zeros((BITS, BITS)), 0
        for batch in batches:
            bits = np.unpackbits(batch["fp"].to_numpy(np.int64).astype("<i8").view(np.uint8).reshape(-1, 8), axis=1,
                                 bitorder="little").astype(np.float32)
            total, rows = total + bits.T @ bits, rows + len(batch)
        yield pd.DataFrame({"i": range(BITS), "n": [rows] * BITS, "both": [list(map(float, r)) for r in total]})

    sums = [F.sum(F.col("both")[j]).alias(f"b{j}") for j in range(BITS)]
    rows = (prints.select("fp").mapInPandas(partial, "i int, n long, both array<double>")
            .groupBy("i").agg(F.sum("n").alias("n"), *sums).orderBy("i").collect())
    if not rows:
        return 0, np.zeros((BITS, BITS))
    return rows[0]["n"], np.array([[r[f"b{j}"] for j in range(BITS)] for r in rows])


def group_bits(n: int, both: np.ndarray, parts: int) -> list[list[int]]:
    """Cut the bits into ``parts`` groups of near equal width, correlated bits together."""
    p = np.diag(both) / max(n, 1)
    spread = np.sqrt(np.maximum(p * (1 - p), 1e-12))
    like = np.abs(both / max(n, 1) - np.outer(p, p)) / np.outer(spread, spread)
    like[spread < 1e-5] = like[:, spread < 1e-5] = 1  # bits that never vary carry nothing: keep them together
    free, groups = set(range(BITS)), []
    for k in range(parts):
        width = len(free) // (parts - k)
        group = [max(free, key=lambda i: (sum(like[i, j] for j in free), -i))]
        free.discard(group[0])
        while len(group) < width:
            best = max(free, key=lambda i: (like[i, group].sum(), -i))
            group.append(best)
            free.discard(best)
        groups.append(sorted(group))
    return groups


def _within(p: np.ndarray, most: int) -> np.ndarray:
    """Chance that two fingerprints differ in at most 0, 1, ... ``most`` of the bits set with chance ``p``."""
    chance = np.zeros(most + 1)
    chance[0] = 1
    for d in 2 * p * (1 - p):
        chance[1:] = chance[1:] * (1 - d) + chance[:-1] * d
        chance[0] *= 1 - d
    return np.cumsum(chance)


def plan_search(n: int, both: np.ndarray, radius: int) -> list[tuple[list[int], int]]:
    """The parts to probe, each with its threshold, at the least estimated work.

    Work is the expected number of candidate pairs plus ``PROBE`` for each probe.
    For each number of parts, dynamic programming over the parts splits the
    threshold sum ``radius - parts + 1``.
    """
    n = max(n, 1)
    p = np.diag(both) / n
    best: tuple[float, list[tuple[list[int], int]]] = (float("inf"), [])
    for parts in range(1, radius + 4):
        groups = group_bits(n, both, parts)
        state: dict[int, tuple[float, list[tuple[list[int], int]]]] = {0: (0.0, [])}
        for group in groups:
            near = _within(p[group], radius)
            step: dict[int, tuple[float, list[tuple[list[int], int]]]] = {}
            for used, (work, chosen) in state.items():
                for t in range(-1, radius + 1):
                    probes = sum(comb(len(group), k) for k in range(t + 1))
                    cost = work + (PROBE * n * probes + n * n / 2 * near[t] if t >= 0 else 0)
                    if cost < step.get(used + t, (float("inf"),))[0]:
                        step[used + t] = (cost, chosen + [(group, t)] * (t >= 0))
            state = step
        found = state.get(radius - parts + 1)
        if found and found[0] < best[0]:
            best = found
    return best[1]


def _mask(bits) -> int:
    value = sum(1 << b for b in bits)
    return value - (1 << 64) if value >= 1 << 63 else value


def near_links(prints: DataFrame, radius: int) -> DataFrame:
    """Links ``a, b`` that connect the distinct fingerprints ``fp`` exactly as all links would.

    Fingerprints that share a probed part value are compared in groups of at
    most about ``2 * GROUP_ROWS``: a more frequent value is split into chunks and
    every pair of chunks is compared. Each comparison returns a spanning forest.
    """
    plan = plan_search(*_bit_statistics(prints), radius)
    probes = [F.struct(F.lit(k).alias("part"), (F.col("fp").bitwiseAND(F.lit(_mask(group)))
                                                .bitwiseXOR(F.lit(_mask(flip)))).alias("value"))
              for k, (group, t) in enumerate(plan) for size in range(t + 1) for flip in combinations(group, size)]
    keyed = prints.select("fp", F.explode(F.array(*probes)).alias("key"))
    chunks = (keyed.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
              .select("key", F.ceil(F.col("n") / GROUP_ROWS).cast("int").alias("chunks")))
    own = F.pmod(F.xxhash64("fp"), F.col("chunks")).cast("int")
    other = F.explode(F.expr("CASE WHEN chunks = 1 THEN array(0) "
                             "ELSE filter(sequence(0, chunks - 1), x -> x <> own) END"))
    tiles = (keyed.join(chunks, "key").withColumn("own", own).withColumn("other", other)
             .groupBy(F.struct("key", F.least("own", "other"), F.greatest("own", "other")).alias("tile"))
             .agg(F.collect_list("fp").alias("prints")).where(F.size("prints") > 1).select("prints"))

    def link(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for values in batch["prints"]:
                prints = np.unique(np.asarray(values, np.int64).view(np.uint64))
                left, right = link_near(prints, radius)
                if len(left):
                    yield pd.DataFrame({"a": prints[left].view(np.int64), "b": prints[right].view(np.int64)})

    return tiles.mapInPandas(link, "a long, b long")


def simhash_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words_per_shingle: int = 3,
                   radius: int = 2) -> DataFrame:
    """Group near-duplicate texts: ``<id_col>, fingerprint, component_id``, one row per input row.

    ``fingerprint`` is 16 lowercase hex digits; ``component_id`` is the smallest
    id of the group, the row itself included. NULL and empty texts have
    fingerprint zero and link like any other; rows with a NULL id get their
    group's smallest id (NULL if no row of the group has one). Repeated rows
    stay. An empty table gives an empty result; other columns are ignored.
    """
    rows = (docs.select(F.col(id_col).alias("id"), fingerprint_column(F.col(text_col), words_per_shingle).alias("fp"))
            .checkpoint())
    prints = rows.groupBy("fp").agg(F.min("id").alias("first")).checkpoint()
    groups = connected_components(near_links(prints, radius), "a", "b").withColumnRenamed("node", "fp")
    roots = prints.join(groups, "fp", "left").select("fp", "first", F.coalesce("component", "fp").alias("root"))
    first = roots.groupBy("root").agg(F.min("first").alias("component_id"))
    named = roots.select("fp", "root").join(first, "root").select("fp", "component_id").checkpoint()
    return rows.join(named, "fp").select(F.col("id").alias(id_col), F.lower(F.lpad(F.hex("fp"), 16, "0"))
                                         .alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words_per_shingle: int = 3,
                         radius: int = 2) -> DataFrame:
    """The rows of ``docs``, all columns, with one document of each near-duplicate group.

    The smallest id stays (a NULL id only where no other row has one), and of
    rows equal in id and text one.
    """
    key = F.struct(F.col(id_col).isNull().alias("none"), F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text"))
    # The row travels as one struct, so that no column of it can clash with those made here.
    keyed = docs.select(F.struct("*").alias("row"), key.alias("near_key"), F.col(text_col).alias("text"))
    kept = (simhash_groups(keyed, "near_key", "text", words_per_shingle, radius)
            .where("near_key = component_id").select("near_key").distinct())
    return (keyed.join(kept, "near_key", "left_semi")
            .withColumn("near_copy", F.row_number().over(Window.partitionBy("near_key").orderBy("near_key")))
            .where("near_copy = 1").select("row.*"))
