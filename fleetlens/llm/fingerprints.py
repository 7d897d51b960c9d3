"""SimHash fingerprints of texts and a search for all fingerprints within a radius.

Every pair of neighbouring words is a term; its hash votes on each bit with the
term's weight, which grows with the logarithm of its frequency. The share of
equal bits estimates the angle between the weighted term vectors of two texts.

The search deals the bits to more blocks than half the radius has bits, so two
fingerprints within the radius differ by at most one bit in some block. Each block
has a table of its own with the fingerprints asked for; what the others find there
is compared in full.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.bits import count_bits, pack_bits

WORDS = 4  # 64-bit words of a fingerprint
BITS = 64 * WORDS
RADIUS = 31  # texts that share four fifths of their 5-word runs differ by up to about 30 bits, others by far more
QUERY_PRINTS = 8192  # fingerprints searched for at once
PAIRS = 1 << 18  # pairs of fingerprints compared at once

_SPREAD = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93], np.uint64)


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(29))


def text_print(text: str | None) -> list[int]:
    """Four signed 64-bit words for a whole text; all zero if it has no word. Case is ignored."""
    words = (text or "").lower().split()
    if not words:
        return [0] * WORDS
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(w.encode("utf-8", "surrogatepass")) for w in words], np.uint64)
    terms = _mixed(hashes[:-1] * np.uint64(3) + hashes[1:]) if len(hashes) > 1 else hashes
    terms, found = np.unique(terms, return_counts=True)
    weights = 1 + np.log2(found).astype(np.int64)
    votes = np.zeros(BITS, np.int64)
    for least in range(1, int(weights.max()) + 1):  # a term of weight w votes in w rounds
        votes += count_bits(_mixed(terms[weights >= least][:, None] * _SPREAD))
    return pack_bits(2 * votes > weights.sum()).view(np.int64).tolist()


def print_column(text: Column) -> Column:
    """Fingerprint of a text column as an array of four longs; equal texts have equal ones, NULL counts as empty."""

    @F.pandas_udf("array<long>")
    def fingerprint(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([text_print(t) for t in texts])

    return fingerprint.asNondeterministic()(text)


def as_hex(fingerprint: Column) -> Column:
    return F.lower(F.concat(*[F.lpad(F.hex(fingerprint[i]), 16, "0") for i in range(WORDS)]))


def distance(a: Column, b: Column) -> Column:
    """Number of bits in which two fingerprints differ."""
    return sum((F.bit_count(a[i].bitwiseXOR(b[i])) for i in range(1, WORDS)), F.bit_count(a[0].bitwiseXOR(b[0])))


def likeness(a: Column, b: Column) -> Column:
    """Estimated cosine of two texts' weighted term vectors, 0 to 1."""
    return F.greatest(F.lit(0.0), F.cos(distance(a, b) * math.pi / BITS))


class BlockTables:
    """The fingerprints asked for, found by blocks of their bits.

    Each block has a table of its own, sorted by the value of its bits, with every
    fingerprint under its value and all values with one other bit.
    """

    def __init__(self, prints: np.ndarray, radius: int) -> None:
        self.prints, self.radius, self.blocks = prints, radius, max(WORDS, radius // 2 + 1)
        self.tables = []
        for k, values in enumerate(self._values(prints)):
            flips = np.append(0, 1 << np.arange(len(range(k, BITS, self.blocks)), dtype=np.uint64)).astype(np.uint64)
            variants = (values[:, None] ^ flips).ravel()
            order = np.argsort(variants, kind="stable")
            self.tables.append((variants[order], order // len(flips)))

    def _values(self, prints: np.ndarray) -> Iterator[np.ndarray]:
        """The bits of each block as a number; neighbouring bits go to different blocks."""
        bits = np.unpackbits(np.ascontiguousarray(prints, "<u8").view(np.uint8).reshape(len(prints), -1), axis=1)
        for k in range(self.blocks):
            packed = np.packbits(bits[:, k::self.blocks], axis=1, bitorder="little")
            yield np.pad(packed, ((0, 0), (0, 8 - packed.shape[1]))).view("<u8").ravel()

    def count_near(self, prints: np.ndarray, copies: np.ndarray) -> np.ndarray:
        """How many of ``prints``, each counted ``copies`` times, lie within the radius of each one asked for."""
        near = np.zeros(len(self.prints), np.int64)
        if not len(prints):
            return near
        found = []
        for values, (table, owners) in zip(self._values(prints), self.tables):
            low, high = np.searchsorted(table, values, "left"), np.searchsorted(table, values, "right")
            sums = np.cumsum(high - low)
            cuts = np.searchsorted(sums, np.arange(PAIRS, sums[-1], PAIRS))  # so many pairs are compared at once
            for rows in np.split(np.arange(len(prints)), np.unique(cuts)):
                sizes = (high - low)[rows]
                row = np.repeat(rows, sizes)
                at = np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + np.repeat(low[rows], sizes)
                owner = owners[at]
                close = np.bitwise_count(prints[row] ^ self.prints[owner]).sum(axis=1) <= self.radius
                found.append(row[close] * len(self.prints) + owner[close])
        pairs = np.unique(np.concatenate(found))  # once, in however many blocks they are close
        np.add.at(near, pairs % len(self.prints), copies[pairs // len(self.prints)])
        return near


def near_counts(queries: DataFrame, prints: DataFrame, print_col: str = "print", radius: int = RADIUS) -> DataFrame:
    """``<print_col>, n_near`` for each different fingerprint of ``queries``.

    ``n_near`` counts the rows of ``prints`` at most ``radius`` bits away, equal
    ones included; NULL fingerprints match nothing. Every task gets the same group
    of at most about ``QUERY_PRINTS`` fingerprints and compares its rows with them,
    so no row of ``prints`` is shuffled and frequent fingerprints gather nowhere.
    ``prints`` is read once per group and should be stored.
    """
    asked = queries.select(F.col(print_col).alias("fp")).where("fp IS NOT NULL").distinct().checkpoint()
    rows = prints.select(F.col(print_col).alias("fp")).where("fp IS NOT NULL")
    groups = -(-asked.count() // QUERY_PRINTS)
    found = asked.sparkSession.createDataFrame([], "fp array<long>, near long")
    for group in range(groups):
        chosen = asked.where(F.pmod(F.xxhash64("fp"), F.lit(groups)) == group).toPandas()["fp"]
        wanted = _as_words(chosen)

        def count(batches: Iterator[pd.DataFrame], wanted: np.ndarray = wanted) -> Iterator[pd.DataFrame]:
            tables = BlockTables(wanted, radius)
            near = np.zeros(len(wanted), np.int64)
            for batch in batches:
                near += tables.count_near(*np.unique(_as_words(batch["fp"]), axis=0, return_counts=True))
            some = near > 0
            yield pd.DataFrame({"fp": pd.Series(wanted[some].view(np.int64).tolist(), dtype=object), "near": near[some]})

        found = found.unionByName(rows.mapInPandas(count, "fp array<long>, near long"))
    return found.groupBy("fp").agg(F.sum("near").alias("n_near")).withColumnRenamed("fp", print_col)


def _as_words(prints: pd.Series) -> np.ndarray:
    return np.array(prints.tolist(), np.int64).reshape(-1, WORDS).view(np.uint64)
