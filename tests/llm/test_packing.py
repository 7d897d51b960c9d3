from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from fleetlens.llm import packing

PATH = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")
needs_tokenizer = pytest.mark.skipif(not os.path.exists(PATH), reason="TOKENIZER_DIR has no tokenizer file")

ODD = [None, "", " \n ", "it's we'll don't", "a<|endoftext|>b", "x\x1cy\x85z​", "İstanbul ſ Kelvin", "é é",
       "日本語 🙂🙂", "A,b;C! 12 3", "longer " * 5000, "q" * 3000]


@needs_tokenizer
def test_pieces_rebuild_every_document(documents):
    rng = random.Random(2)
    texts = ODD + ["".join(rng.choice("abcdE ,.'é\n1") for _ in range(rng.choice([5, 500, 9000]))) for _ in range(60)]
    got = packing.pack_documents(documents([(i, t, None, None) for i, t in enumerate(texts)]), PATH).collect()
    tokenizer = Tokenizer.from_file(PATH)
    places: dict[int, list] = {}
    for i, text in enumerate(texts):
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [0], "<u4")
        pieces = sorted((r for r in got if r["doc_id"] == i), key=lambda r: r["piece"])
        assert [r["start"] for r in pieces] == list(range(0, len(ids), 2048))
        for k, r in enumerate(pieces):
            part = ids[r["start"]:r["start"] + 2048]
            assert (r["piece"], r["length"], r["ids_crc32"]) == (k, len(part), zlib.crc32(part.tobytes()))
            places.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for parts in places.values():
        ends = [0] + [a + b for a, b in sorted(parts)]
        assert [a for a, _ in sorted(parts)] == ends[:-1] and ends[-1] <= 2048
    assert len(places) <= 1 - (-sum(r["length"] for r in got) // 2048)


@needs_tokenizer
def test_empty_table(documents):
    assert packing.pack_documents(documents([]), PATH).count() == 0


@needs_tokenizer
def test_groups_share_their_underfull_sequences(documents, monkeypatch):
    """Packed in groups of about 20, all but the last sequences are nearly full."""
    monkeypatch.setattr(packing, "GROUP_PIECES", 20)
    rng = random.Random(6)
    rows = [(i, "a " * rng.randint(50, 700), None, None) for i in range(600)]
    got = packing.pack_documents(documents(rows), PATH).collect()
    assert sorted(r["doc_id"] for r in got) == list(range(600))
    fills: dict[int, int] = {}
    for r in got:
        fills[r["sequence_id"]] = fills.get(r["sequence_id"], 0) + r["length"]
    assert max(fills.values()) <= 2048 and sum(f < packing.NEARLY_FULL * 2048 for f in fills.values()) <= 2


def test_two_for_one_considers_every_pair():
    """Among 61 documents only two middle ones fill the other sequence when they take the place of its long one."""
    low = [100 * k for k in range(1, 62)]
    low[29], low[30] = 3003, 3104
    lengths = [*low, 6000]
    gain, given, back = packing._exchange(list(range(61)), [61], lengths, 107)
    assert (gain, sorted(given), back) == (107, [29, 30], [61])


def test_swaps_empty_a_bin_that_best_fit_leaves():
    lengths = [6, 5, 5, 4, 4, 4, 2]  # best fit needs four bins of ten: 6+4, 5+5, 4+4+2; force a worse start
    start = [[0, 6], [1, 3], [2, 4], [5]]
    packed = packing.empty_bins([list(b) for b in start], lengths, 10)
    assert len(packed) == 3 and sorted(i for b in packed for i in b) == list(range(7))


def test_search_never_overfills_or_loses_documents():
    rng = random.Random(4)
    for _ in range(40):
        lengths = [rng.choice([rng.randint(1, 100), rng.randint(30, 60)]) for _ in range(rng.randint(1, 120))]
        first = [[i] for i in range(len(lengths))] if rng.random() < 0.3 else packing.best_fit(lengths, 100)
        packed = packing.empty_bins([list(b) for b in first], lengths, 100)
        assert sorted(i for b in packed for i in b) == list(range(len(lengths)))
        assert all(sum(lengths[i] for i in b) <= 100 for b in packed) and len(packed) <= len(first)
