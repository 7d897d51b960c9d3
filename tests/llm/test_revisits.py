from __future__ import annotations

import datetime as dt
import random

import pytest

from fleetlens.llm import revisits

SCHEMA = ("record_id long, url string, captured_at timestamp, status int, headers map<string,string>, content string, "
          "block int, url_key string")


def table(spark, rows):
    start = dt.datetime(2026, 1, 1)
    return spark.createDataFrame([(i, url, None if at is None else start + dt.timedelta(seconds=at), status, headers,
                                   content, 7, "x") for i, url, at, status, headers, content in rows], SCHEMA)


def test_headers_validators_and_url_spellings(spark):
    rows = [
        (1, "http://www.Site.org:80/a/?b=2&a=1#top", 0, 200, {"ETag": '"x"', "Content-Type": "t", "Date": "1"}, "body"),
        (2, "HTTPS://site.org/a?a=1&b=2&utm_source=z", 5, 304, {"etag": 'W/"x"', "date": "2", "Content-Type": "no"}, None),
        (3, "http://site.org/a?a=1&b=2", 6, 304, {"ETAG": '"y"'}, None),
        (4, "http://site.org/a?a=1&b=2", 7, 304, None, None),
        (5, "http://site.org/other", 8, 304, {}, None), (6, None, 9, 304, {}, None),
        (7, "http://site.org/a?a=1&b=2", None, 304, {}, None),
    ]
    got = {r["record_id"]: (r["outcome"], r["response_id"], r["headers"], r["content"])
           for r in revisits.resolve_revisits(table(spark, rows)).collect()}
    none = ("missing", None, None, None)
    assert got == {
        2: ("resolved", 1, {"etag": 'W/"x"', "content-type": "t", "date": "2"}, "body"),
        3: ("changed", None, None, None),
        4: ("resolved", 1, {"etag": '"x"', "content-type": "t", "date": "1"}, "body"), 5: none, 6: none, 7: none}


@pytest.mark.parametrize("block_rows", [2000, 7])
def test_latest_earlier_response_matches_a_plain_search(spark, monkeypatch, block_rows):
    monkeypatch.setattr(revisits, "BLOCK_ROWS", block_rows)
    rng = random.Random(3)
    rows = [(i, f"http://h/{rng.choice('aaaaaaabc')}", rng.randrange(60), rng.choice([200, 304, 304, 500]),
             {"etag": rng.choice("xy")}, f"c{i}") for i in range(200)]
    got = {r["record_id"]: (r["outcome"], r["content"]) for r in revisits.resolve_revisits(table(spark, rows)).collect()}
    for i, url, at, status, headers, _ in rows:
        if status == 304:
            past = [r for r in rows if r[3] == 200 and r[1] == url and (r[2], r[0]) < (at, i)]
            last = max(past, key=lambda r: (r[2], r[0]), default=None)
            same = last and last[4] == headers
            assert got[i] == (("resolved", last[5]) if same else ("changed" if last else "missing", None))
    assert len(got) == sum(r[3] == 304 for r in rows)


def test_empty_table(spark):
    assert revisits.resolve_revisits(table(spark, [])).count() == 0
