"""Pack tokenized documents into sequences of a fixed length.

Documents become token pieces no longer than a sequence. The pieces are dealt to
groups of bounded size, and each group is packed by best fit, longest first. Then
a local search empties sequences: documents move from a less filled sequence to
a fuller one, one for none, one for one or two for one. Every step raises the sum
of squared fills, so the search ends. What the groups leave in sequences that aren't
nearly full is dealt and packed again.
"""

from __future__ import annotations

import re
import zlib
from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

GROUP_PIECES = 4096  # pieces packed together in one task
NEARLY_FULL = 0.95  # fuller sequences of a group are finished
CACHED_WORDS = 400_000  # words whose tokens one Python worker remembers


# A word without an apostrophe whose letters and closing punctuation become tokens separately.
_PLAIN = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([!-&(-/:-@\[-`{-~]*)")


class Encoder(dict):
    """Token ids of whole texts, as bytes of little-endian unsigned 32-bit numbers.

    Made for tokenizers that ignore case, drop white space and never join letters
    with punctuation: each distinct word is encoded once per Python worker and
    remembered here. A tokenizer that does otherwise gets the whole texts.
    """

    def __init__(self, path: str) -> None:
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.stems: dict[str, bytes] = {}
        probe = "Élan,  vital\nBonjour! it's <a> x9. ABC"
        self.by_word = self._by_word(probe) == self._whole(probe)

    def _whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def _stem(self, stem: str) -> bytes:
        if stem not in self.stems:
            if len(self.stems) >= CACHED_WORDS:
                self.stems.clear()
            parts = [stem] if stem.isascii() else [x for x, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(stem)]
            self.stems[stem] = np.array([t.id for x in parts for t in self.tokenizer.model.tokenize(x)], "<u4").tobytes()
        return self.stems[stem]

    def __missing__(self, word: str) -> bytes:
        plain = _PLAIN.fullmatch(word)
        ids = self._stem(plain[1].lower()) + (self[plain[2]] if plain[2] else b"") if plain else self._whole(word)
        if len(self) >= CACHED_WORDS:
            self.clear()
        self[word] = ids
        return ids

    def _by_word(self, text: str) -> bytes:
        return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))

    def encode(self, text: str) -> bytes:
        return self._by_word(text) if self.by_word else self._whole(text)


def token_pieces(docs: DataFrame, tokenizer_path: str, id_col: str, text_col: str, length: int,
                 end_id: int) -> DataFrame:
    """``id, piece, start, length, ids_crc32``: whole texts as ids and ``end_id``, cut every ``length`` ids."""

    @F.pandas_udf("array<struct<piece int, start long, length long, ids_crc32 long>>")
    def cut(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoder, end = Encoder(tokenizer_path), np.array([end_id], "<u4").tobytes()
        for texts in batches:
            rows = []
            for text in texts:
                ids = encoder.encode(text or "") + end
                cuts = range(0, len(ids), 4 * length)
                rows.append([{"piece": k, "start": at // 4, "length": len(part := ids[at:at + 4 * length]) // 4,
                              "ids_crc32": zlib.crc32(part)} for k, at in enumerate(cuts)])
            yield pd.Series(rows)

    return (docs.select(F.col(id_col).alias("id"), cut.asNondeterministic()(text_col).alias("pieces"))
            .select("id", F.explode("pieces").alias("p")).select("id", "p.*"))


def best_fit(lengths: list[int], capacity: int) -> list[list[int]]:
    """Positions of ``lengths`` in bins: longest first, each into the fullest bin that has room."""
    bins: list[list[int]] = []
    room: list[tuple[int, int]] = []  # free space and bin, ascending
    for at in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        k = bisect_left(room, (lengths[at], -1))
        free, b = room.pop(k) if k < len(room) else (capacity, len(bins))
        if b == len(bins):
            bins.append([])
        bins[b].append(at)
        if free > lengths[at]:
            insort(room, (free - lengths[at], b))
    return bins


def _best_pair(sizes: list[int], most: int) -> tuple[int, int, int]:
    """The largest sum up to ``most`` of two of the ascending ``sizes``, and their places; 0 without one."""
    best, a, b = (0, 0, 0), 0, len(sizes) - 1
    while a < b:
        total = sizes[a] + sizes[b]
        if total > most:
            b -= 1
            continue
        if total > best[0]:
            best = (total, a, b)
        a += 1
    return best


def _exchange(low: list[int], high: list[int], lengths: list[int], free: int) -> tuple[int, list[int], list[int]]:
    """The exchange that moves most tokens, at most ``free``, from ``low`` to ``high``: gain, given, returned."""
    best: tuple[int, list[int], list[int]] = (0, [], [])
    low = sorted(low, key=lengths.__getitem__)
    sizes = [lengths[i] for i in low]
    backs = {lengths[i]: [i] for i in high}  # one document of each length
    for returned, back in ({0: []} | backs).items():
        k = bisect_right(sizes, free + returned) - 1
        if k >= 0 and sizes[k] - returned > best[0]:
            best = (sizes[k] - returned, [low[k]], back)
            if best[0] == free:
                return best
    for returned, back in backs.items():
        total, a, b = _best_pair(sizes, free + returned)
        if total - returned > best[0]:
            best = (total - returned, [low[a], low[b]], back)
            if best[0] == free:
                return best
    return best


def empty_bins(bins: list[list[int]], lengths: list[int], capacity: int) -> list[list[int]]:
    """Move and swap documents between underfull bins until no step raises the squared fill.

    The search also ends once the documents couldn't fit into fewer bins.
    """
    fill = [sum(lengths[i] for i in b) for b in bins]
    fewest = -(-sum(fill) // capacity)
    changed = True
    while changed and sum(f > 0 for f in fill) > fewest:
        changed = False
        open_bins = sorted((b for b in range(len(bins)) if 0 < fill[b] < capacity), key=lambda b: (fill[b], b))
        for k, low in enumerate(open_bins):
            for high in reversed(open_bins[k + 1:]):
                while 0 < fill[low] <= fill[high] < capacity:
                    gain, given, back = _exchange(bins[low], bins[high], lengths, capacity - fill[high])
                    if not gain:
                        break
                    bins[low] = [i for i in bins[low] if i not in given] + back
                    bins[high] = [i for i in bins[high] if i not in back] + given
                    fill[low], fill[high], changed = fill[low] - gain, fill[high] + gain, True
    return [b for b in bins if b]


def pack_documents(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text",
                   length: int = 2048, end_id: int = 0) -> DataFrame:
    """One row per piece: ``<id_col>, piece, start, length, ids_crc32, sequence_id, offset``.

    A NULL text is empty and still has its end token; only documents longer than
    a sequence are cut. ``start`` counts the document's ids before the piece,
    ``offset`` the ids before it in its sequence. Repeated rows are packed as
    documents of their own. An empty table gives no rows; other columns are
    ignored.
    """
    rest = token_pieces(docs, tokenizer_path, id_col, text_col, length, end_id).checkpoint()
    left, finished = rest.count(), []
    while True:
        groups = max(1, -(-left // GROUP_PIECES))
        packed = _pack_groups(rest, groups, length, len(finished)).checkpoint()
        underfull = packed.groupBy("sequence_id").agg(F.sum("length").alias("fill")).where(F.col("fill") < NEARLY_FULL * length)
        again = packed.join(underfull, "sequence_id", "left_semi").select(rest.columns).checkpoint()
        before, left = left, again.count()
        # Where nearly all pieces are left over, they are too long to share sequences, in whatever groups.
        if groups == 1 or not left or left > 0.9 * before:
            finished.append(packed)
            return reduce(DataFrame.unionByName, finished).withColumnRenamed("id", id_col)
        finished.append(packed.join(underfull, "sequence_id", "left_anti").select(packed.columns))
        rest = again


def _pack_groups(pieces: DataFrame, groups: int, length: int, turn: int) -> DataFrame:
    """The pieces with ``sequence_id`` and ``offset``, dealt to ``groups`` and packed within each."""

    def pack(key: tuple[int], rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["length", "id", "piece", "ids_crc32"], ignore_index=True)
        lengths = rows["length"].tolist()
        bins = empty_bins(best_fit(lengths, length), lengths, length)
        sequence, offset = np.zeros(len(rows), np.int64), np.zeros(len(rows), np.int64)
        for k, members in enumerate(bins):
            sequence[members] = ((turn << 36) + key[0]) * GROUP_PIECES * 16 + k
            offset[members] = np.cumsum([0] + [lengths[i] for i in members[:-1]])
        return rows.drop(columns="group").assign(sequence_id=sequence, offset=offset)

    group = F.pmod(F.xxhash64("id", "piece", "ids_crc32", F.monotonically_increasing_id()), F.lit(groups))
    id_type = dict(pieces.dtypes)["id"]
    return (pieces.withColumn("group", group).groupBy("group")
            .applyInPandas(pack, f"id {id_type}, piece int, start long, length long, ids_crc32 long, "
                                 "sequence_id long, offset long"))
