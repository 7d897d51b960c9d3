"""Texts rearranged for filling in the middle keep their contract and are restored exactly."""

import hashlib
import re

from hypothesis import given
from hypothesis import strategies as st

from fleetlens.llm import middle_filling as fim

UNIT = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")
MARKS = tuple(s.encode() for s in fim.SENTINELS)


def expected(key, text):
    """The result by joining strings, without a buffer."""
    text = text or ""
    digest = hashlib.sha256(f"42:{'' if key is None else key}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digest[k:k + 8], 16) for k in (0, 8, 16, 24))
    units = UNIT.findall(text)
    n = len(units)
    if not text or any(s in text for s in fim.SENTINELS) or h3 % 100 >= 50:
        return key, n, "plain", None, None, text
    low, high = sorted((h1 % (n + 1), h2 % (n + 1)))
    prefix, middle, suffix = ("".join(units[a:b]) for a, b in ((0, low), (low, high), (high, n)))
    form = "spm" if h4 % 100 < 80 else "psm"
    joined = f"<S>{suffix}<P>{prefix}<M>{middle}" if form == "spm" else f"<P>{prefix}<S>{suffix}<M>{middle}"
    return key, n, form, len(prefix), len(middle), joined


def test_whole_table(spark):
    # Made-up texts: NULL, empty, white space alone, sentinels and parts of them, wide characters, a long one.
    texts = [None, "", " \t\n", "one", "a <P> b", "<S", "P><M", "über  straße\n日本 語 ", "x y z", "<<S>>", "word " * 50_000]
    rows = [(k if k % 17 else None, texts[k % len(texts)]) for k in range(400)] + [(1, "one two three")] * 3
    docs = spark.createDataFrame([(*r, "x", 2) for r in rows], "doc_id long, text string, form string, n int")
    made = fim.fill_in_middle(docs)
    made = made.withColumn("restored", fim.restored_text(made.output, made.form)).collect()
    assert sorted(map(repr, (tuple(r)[:-1] for r in made))) == sorted(repr(expected(*r)) for r in rows)
    assert sorted(r.restored for r in made) == sorted(text or "" for _, text in rows)
    assert {r.form for r in made} == {"plain", "psm", "spm"}
    assert fim.fill_in_middle(docs.limit(0)).count() == 0


@given(st.text("<>PSM é\n", max_size=30).filter(lambda t: not any(s in t for s in fim.SENTINELS)), st.data())
def test_round_trip(text, data):
    raw = text.encode()
    cuts = sorted(data.draw(st.tuples(*[st.sampled_from([0, *fim.unit_ends(raw).tolist()])] * 2)))
    for form in ("psm", "spm"):
        output = fim.rearrange(raw, tuple(cuts), form, MARKS)
        assert len(output) == len(raw) + 9 and fim.restore(output, form, MARKS) == raw
