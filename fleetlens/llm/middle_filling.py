"""Rearrange texts so that a model learns to fill in the middle.

A text is cut in three at word boundaries: prefix, middle, suffix. Sentinels are
put before each part and the parts exchanged in one buffer by rotations, each made
of three reversals. The inverse rotations give the text back exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SENTINELS = ("<P>", "<S>", "<M>")  # before the prefix, the suffix and the middle
_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])


def unit_ends(text: bytes) -> np.ndarray:
    """Where the units of a text end: words with the white space before them, and white space at the end."""
    space = _SPACE[np.frombuffer(text, np.uint8)]
    ends = np.flatnonzero(~space[:-1] & space[1:]) + 1
    return np.append(ends, len(text)) if text else ends


def rotate(buffer: bytearray, start: int, middle: int, end: int) -> None:
    """Exchange ``buffer[start:middle]`` and ``buffer[middle:end]`` in place."""
    for low, high in ((start, middle), (middle, end), (start, end)):
        buffer[low:high] = buffer[low:high][::-1]


def rearrange(text: bytes, cuts: tuple[int, int], form: str, sentinels: tuple[bytes, ...]) -> bytes:
    """The text in the order prefix, suffix, middle (``psm``) or suffix, prefix, middle (``spm``)."""
    before_prefix, before_suffix, before_middle = sentinels
    buffer = bytearray(text)
    for at, sentinel in ((cuts[1], before_suffix), (cuts[0], before_middle), (0, before_prefix)):
        buffer[at:at] = sentinel
    middle = cuts[0] + len(before_prefix)
    suffix = cuts[1] + len(before_prefix) + len(before_middle)
    rotate(buffer, middle if form == "psm" else 0, suffix, len(buffer))
    return bytes(buffer)


def restore(output: bytes, form: str, sentinels: tuple[bytes, ...]) -> bytes:
    """The text that ``rearrange`` got."""
    if form == "plain":
        return output
    before_prefix, before_suffix, before_middle = sentinels
    buffer = bytearray(output)
    start = buffer.find(before_suffix)
    turn = buffer.find(before_middle if form == "psm" else before_prefix)
    rotate(buffer, start, turn, len(buffer))
    suffix = start + len(buffer) - turn
    middle = buffer.find(before_middle)
    for at, sentinel in ((suffix, before_suffix), (middle, before_middle), (0, before_prefix)):
        del buffer[at:at + len(sentinel)]
    return bytes(buffer)


def _characters(text: bytes) -> int:
    return int(np.count_nonzero(np.frombuffer(text, np.uint8) & 0xC0 != 0x80))


def fill_in_middle(docs: DataFrame, rate: int = 50, suffix_first: int = 80, seed: int = 42,
                   sentinels: tuple[str, str, str] = SENTINELS, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """One row per input row: ``<id_col>, n, form, prefix_chars, middle_chars, output``.

    ``n`` counts the units of the text. ``rate`` percent of the texts are
    rearranged, ``suffix_first`` percent of these as ``spm``, the others as
    ``psm``; the rest stays ``plain``, as do empty and NULL texts and those that
    hold a sentinel. Cuts and forms depend on seed and id alone, so equal ids get
    equal draws; a NULL id counts as an empty one. Other columns are ignored.
    """
    marks = tuple(s.encode() for s in sentinels)

    @F.pandas_udf("n long, form string, prefix_chars long, middle_chars long, output binary")
    def transform(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for texts, draws in batches:
            rows = []
            for text, (first, second, form_draw, order_draw) in zip(texts, draws):
                ends = unit_ends(text)
                if not text or form_draw % 100 >= rate or any(mark in text for mark in marks):
                    rows.append((len(ends), "plain", None, None, text))
                    continue
                low, high = sorted((first % (len(ends) + 1), second % (len(ends) + 1)))
                cuts = tuple(int(ends[k - 1]) if k else 0 for k in (low, high))
                form = "spm" if order_draw % 100 < suffix_first else "psm"
                rows.append((len(ends), form, _characters(text[:cuts[0]]), _characters(text[cuts[0]:cuts[1]]),
                             rearrange(text, cuts, form, marks)))
            out = pd.DataFrame(rows, columns=["n", "form", "prefix_chars", "middle_chars", "output"])
            yield out.astype({"prefix_chars": "Int64", "middle_chars": "Int64"})

    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit(""))), 256)
    draws = F.array(*[F.conv(F.substring(digest, at, 8), 16, 10).cast("long") for at in (1, 9, 17, 25)])
    text = F.coalesce(F.col(text_col), F.lit("")).cast("binary")
    return (docs.select(F.col(id_col).alias("id"), transform.asNondeterministic()(text, draws).alias("made"))
            .select(F.col("id").alias(id_col), "made.n", "made.form", "made.prefix_chars", "made.middle_chars",
                    F.col("made.output").cast("string").alias("output")))


def restored_text(output: Column, form: Column, sentinels: tuple[str, str, str] = SENTINELS) -> Column:
    """The text from which ``fill_in_middle`` made ``output``."""
    marks = tuple(s.encode() for s in sentinels)

    @F.pandas_udf("binary")
    def undo(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for outputs, forms in batches:
            yield pd.Series([restore(o, f, marks) for o, f in zip(outputs, forms)], dtype=object)

    return undo(output.cast("binary"), form).cast("string")
