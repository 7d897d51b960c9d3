"""Remove passages that an earlier document already has.

A byte goes if a string of ``LENGTH`` bytes that covers it also starts in a
document with a smaller id. Every such string has an anchor: the part of ``PART``
bytes with the smallest hash in it. Neighbouring strings with one anchor form a
segment, about 18 of them. Where documents have a whole segment in common, one row
per segment decides it. Only segments that share their anchor but differ, mostly
those at the edges of a repeated passage, are compared string by string.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

LENGTH = 50
PART = 16
# A segment has at most as many strings as a string has parts, so its strings fit the bits of a long.
SEGMENT = LENGTH - PART + 1
ALL_STRINGS = (1 << SEGMENT) - 1
# Texts of about this many bytes are judged among themselves before the shuffle.
BATCH_BYTES = 32 << 20

# What is known of a segment from the documents that were read together with it.
ALONE, FIRST, DIFFERS, COPY = range(4)

# One random number per byte value, so that hashes don't follow the alphabet's order.
_BYTES = np.random.default_rng(50).integers(0, 1 << 64, 256, np.uint64, endpoint=False)


class Segments(NamedTuple):
    """The segments of one text: their anchor's hash and place, their own hash, first string and number of strings."""

    anchor: np.ndarray
    spot: np.ndarray
    segment: np.ndarray
    start: np.ndarray
    size: np.ndarray
    context: np.ndarray  # hashes of all strings of 2 * PART bytes, by their start


def _join(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    value = left * np.uint64(0x9E3779B97F4A7C15) + right
    return (value ^ (value >> np.uint64(31))) * np.uint64(0xD6E8FEB86659FD93)


def segments(data: bytes) -> Segments:
    """Cut the strings of LENGTH bytes in a text into segments."""
    codes = np.frombuffer(data, np.uint8)
    if len(codes) < LENGTH:
        return Segments(*[np.zeros(0, np.int64)] * 6)
    level = {1: _BYTES[codes]}
    for size in (1, 2, 4, 8, 16):
        level[2 * size] = _join(level[size][:-size], level[size][size:])
    parts, n = level[PART], len(codes) - LENGTH + 1
    # The smallest hash, the leftmost on ties, over all parts of a string.
    least = (parts & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(parts), dtype=np.uint64)
    for step in (1, 2, 4, 8, 16, 3):
        least = np.minimum(least[:-step], least[step:])
    spots = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
    start = np.flatnonzero(np.diff(spots, prepend=-1))
    size, last = np.diff(start, append=n), np.append(start[1:], n) - 1

    def string(at: np.ndarray) -> np.ndarray:
        return _join(_join(level[32][at], level[16][at + 32]), level[2][at + 48])

    # The first and the last string cover the segment.
    whole = _join(_join(string(start), string(last)), size.astype(np.uint64))
    return Segments(parts[spots[start]].view(np.int64), spots[start], whole.view(np.int64), start, size,
                    level[2 * PART].view(np.int64))


def _first_look(batch: pd.DataFrame) -> pd.DataFrame:
    """Judge the segments of some documents among themselves.

    One row per anchor stays open (ALONE or FIRST) and meets the other batches under
    ``place``, its anchor. The rest is decided, and its ``place`` spreads it.
    """
    found = [(s.anchor, s.segment) for s in map(segments, batch["data"])]  # the other arrays are far larger
    rows = pd.DataFrame({"anchor": np.concatenate([a for a, _ in found]),
                         "segment": np.concatenate([s for _, s in found]),
                         "id": np.repeat(batch["id"].to_numpy(), [len(a) for a, _ in found])})
    rows = rows.sort_values(["anchor", "segment", "id"], ignore_index=True)
    anchor, segment, ids = (rows[c].to_numpy() for c in ("anchor", "segment", "id"))
    same_anchor = np.append(False, anchor[1:] == anchor[:-1])[:len(rows)]
    same_segment = same_anchor & np.append(False, segment[1:] == segment[:-1])[:len(rows)]
    repeated = same_segment & np.append(False, ids[1:] == ids[:-1])[:len(rows)]
    group = np.cumsum(~same_anchor) - 1
    varied = np.bincount(group, same_anchor & ~same_segment) > 0
    state = np.select([same_segment, same_anchor, varied[group]], [COPY, DIFFERS, FIRST], ALONE)
    # In one document twice: a copy only if an earlier document has it too.
    keep = ~repeated
    place = np.where(state >= DIFFERS, segment + np.arange(len(rows)), anchor)
    return pd.DataFrame({"id": ids, "segment": segment, "place": place, "state": state.astype(np.int8)})[keep]


def _packed(rows: pd.DataFrame, targets: int) -> pd.DataFrame:
    """The rows as arrays, one row for all that goes to the same target: their place decides."""
    target = (rows["place"].to_numpy().view(np.uint64) % np.uint64(targets)).astype(np.int32)
    order = np.lexsort((rows["id"], target)) if rows["id"].dtype != object else np.argsort(target, kind="stable")
    found, starts = np.unique(target[order], return_index=True)
    parts = {c: np.split(rows[c].to_numpy()[order], starts[1:])[:len(found)] for c in rows.columns}
    return pd.DataFrame({"target": found} | {c: pd.Series(part, dtype=object) for c, part in parts.items()})


def _second_look(rows: pd.DataFrame) -> pd.DataFrame:
    """Judge segments that met under their places; the rows are sorted by place, segment and id.

    ``copy`` tells whether an earlier document has the segment. Other segments stay
    only if their anchor also stands in different ones.
    """
    decided, rows = rows[rows["state"] > FIRST], rows[rows["state"] <= FIRST]
    place, segment, ids = (rows[c].to_numpy() for c in ("place", "segment", "id"))
    same_place = np.append(False, place[1:] == place[:-1])[:len(rows)]
    same_segment = same_place & np.append(False, segment[1:] == segment[:-1])[:len(rows)]
    group = np.cumsum(~same_place) - 1
    varied = np.bincount(group, (same_place & ~same_segment) | (rows["state"] == FIRST)) > 0
    earliest = ids[np.flatnonzero(~same_segment)][np.cumsum(~same_segment) - 1] if len(rows) else ids
    copy = ids != earliest
    found = pd.DataFrame({"id": ids, "segment": segment, "copy": copy})[copy | varied[group]]
    return pd.concat([found, pd.DataFrame({"id": decided["id"], "segment": decided["segment"], "copy": decided["state"] == COPY})])


def _by_place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """``_second_look`` at sorted rows that come in batches; the last place of a batch may go on in the next one."""
    held: list[pd.DataFrame] = []
    for batch in batches:
        last = batch["place"].to_numpy() == batch["place"].iloc[-1] if len(batch) else np.zeros(0, bool)
        if len(batch) and not (held and last.all() and held[-1]["place"].iloc[-1] == batch["place"].iloc[-1]):
            yield _second_look(pd.concat([*held, batch[~last]]))
            held = []
        held.append(batch[last])
    if held:
        yield _second_look(pd.concat(held))


def _pieces(i: object, text: bytes, wanted: np.ndarray) -> Iterator[tuple[object, int, int, int, bytes]]:
    """The wanted segments in two pieces, each under the hash of 2 * PART bytes that all its strings have."""
    found = segments(text)
    _, at = np.unique(found.segment, return_index=True)
    at = at[np.isin(found.segment[at], wanted)]
    start, spot, end = found.start[at], found.spot[at], found.start[at] + found.size[at]
    middle = np.clip(spot - PART - 1, start, end)
    for low, high, key in ((start, middle, np.maximum(spot - PART, 0)), (middle, end, spot)):
        some = low < high
        for segment, shift, context, first, last in zip(found.segment[at][some].tolist(), (low - start)[some].tolist(),
                                                        found.context[key[some]].tolist(), low[some].tolist(),
                                                        high[some].tolist()):
            yield i, segment, shift, context, text[first:last + LENGTH - 1]


def _covered(text: bytes, shared: np.ndarray | None, strings: np.ndarray | None) -> np.ndarray:
    """Whether each byte is in a repeated string, from the shared segments and the bits of their repeated strings."""
    edges = np.zeros(len(text) + 1, np.int64)
    if shared is not None:
        known, at = np.unique(shared, return_inverse=True)
        bits = np.zeros(len(known), np.int64)
        np.bitwise_or.at(bits, at, strings)
        found = segments(text)
        here = np.isin(found.segment, known)
        bits = bits[np.searchsorted(known, found.segment[here])]
        steps = np.arange(SEGMENT)
        gone = ((bits[:, None] >> steps) & 1 == 1) & (steps < found.size[here][:, None])
        starts = (found.start[here][:, None] + steps)[gone]
        edges[starts] += 1
        edges[starts + LENGTH] -= 1
    return np.cumsum(edges[:-1]) > 0


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``<id_col>, n_bytes, n_removed, n_spans, kept_sha256, kept`` for every row.

    Texts are judged as UTF-8 bytes of the input, so overlapping repeats count in
    full; ``kept`` has the remaining bytes. A NULL text is empty. Repeats within a
    document, or in rows with the same id, stay. A row with a NULL id keeps all
    and removes nothing elsewhere. Other columns are ignored.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.encode(F.coalesce(text_col, F.lit("")), "UTF-8").alias("data"))
    id_type = dict(texts.dtypes)["id"]

    def first_look(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for _, part in batch.groupby(batch["data"].map(len).cumsum() // BATCH_BYTES):
                yield _packed(_first_look(part), 8 * partitions)  # so that partitions get even shares

    # A fixed number of partitions: packed rows and pieces become many, which their size doesn't tell.
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Arrays take two thirds of what as many rows would on their way; after it they are rows again, which Spark sorts.
    judged = (texts.where("id IS NOT NULL")
              .mapInPandas(first_look, f"target int, id array<{id_type}>, segment array<long>, place array<long>, state array<byte>")
              .repartition(partitions, "target").select(F.inline(F.arrays_zip("id", "segment", "place", "state")))
              .sortWithinPartitions("place", "segment", "id")
              .mapInPandas(_by_place, f"id {id_type}, segment long, copy boolean").checkpoint())

    @F.pandas_udf("binary")
    def shrunk(data: pd.Series) -> pd.Series:
        return data.map(lambda text: zstandard.compress(text, 1))

    stored = texts.select("id", shrunk("data").alias("data"))

    def pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [row for i, data, wanted in zip(batch["id"], batch["data"], batch["wanted"])
                    if wanted is not None for row in _pieces(i, zstandard.decompress(data), wanted)]
            yield pd.DataFrame(rows, columns=["id", "segment", "shift", "context", "piece"])

    wanted = judged.where("NOT copy").groupBy("id").agg(F.collect_set("segment").alias("wanted"))
    # Both joins keep every text, so that Spark shuffles the texts once for the two.
    compared = (stored.join(wanted, "id", "left")
               .mapInPandas(pieces, f"id {id_type}, segment long, shift int, context long, piece binary")
               .repartition(partitions, "context")
               .select("id", "segment", "shift", "context", "piece",
                       F.explode(F.sequence(F.lit(1), F.octet_length("piece") - (LENGTH - 1))).alias("at"))
               .select("id", "segment", "context", (F.col("shift") + F.col("at") - 1).alias("number"),
                       F.xxhash64(F.substring("piece", F.col("at"), F.lit(LENGTH))).alias("string")))
    earliest = F.min("id").over(Window.partitionBy("context", "string").orderBy("id"))
    repeated = (compared.withColumn("earliest", earliest).where("earliest < id").groupBy("id", "segment")
                .agg(F.bit_or(F.expr("shiftleft(1L, number)")).alias("strings")))
    flags = (judged.where("copy").select("id", "segment", F.lit(ALL_STRINGS).alias("strings")).union(repeated)
             .groupBy("id").agg(F.collect_list(F.struct("segment", "strings")).alias("found"))
             .select("id", F.col("found.segment").alias("shared"), "found.strings"))

    def remove(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for data, shared, strings in zip(batch["data"], batch["shared"], batch["strings"]):
                text = zstandard.decompress(data)
                gone = _covered(text, shared, strings)
                kept = np.frombuffer(text, np.uint8)[~gone].tobytes()
                spans = int(np.count_nonzero(np.diff(gone.astype(np.int8), prepend=0) == 1))
                rows.append((len(text), int(gone.sum()), spans, hashlib.sha256(kept).hexdigest(), kept))
            result = pd.DataFrame(rows, columns=["n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])
            result.insert(0, "id", batch["id"].to_numpy())
            yield result

    return (stored.join(flags, "id", "left").mapInPandas(
        remove, f"id {id_type}, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary")
        .withColumnRenamed("id", id_col))
