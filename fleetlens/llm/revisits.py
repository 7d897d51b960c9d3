"""Resolve not-modified captures of a web archive to the response they confirm.

A revisit (status 304) has no content of its own. It belongs to the latest
earlier full response for the same canonical URL, provided that its validators
agree, and brings newer values of some headers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK_ROWS = 2000  # captures put in order by one task, so that a URL with very many is spread out

# Headers that describe the stored content or one connection; a revisit never changes them.
KEPT_HEADERS = ("connection", "content-encoding", "content-length", "content-md5", "content-range", "content-type",
                "keep-alive", "proxy-authenticate", "proxy-connection", "te", "trailer", "transfer-encoding", "upgrade")


def canonical_url(url: Column) -> Column:
    """Scheme and host in lower case, without ``www.``, default port, fragment, last slash and session ids; sorted query."""
    parts = lambda group: F.regexp_extract(F.trim(url), r"^([A-Za-z][A-Za-z0-9+.-]*)://([^/?#]*)([^?#]*)(?:\?([^#]*))?",
                                           group)
    host = F.regexp_replace(F.regexp_replace(F.lower(parts(2)), r"^(?:[^@]*@)?(?:www\d?\.)?", ""), r":(?:80|443)?$", "")
    query = F.array_join(F.array_sort(F.filter(F.split(parts(4), "&"), lambda p: (p != "") & ~p.rlike(
        r"(?i)^(?:jsessionid|phpsessid|sid|utm_[a-z]+)="))), "&")
    plain = F.concat(host, F.regexp_replace(parts(3), "/+$", ""), F.when(query != "", F.concat(F.lit("?"), query))
                     .otherwise(""))
    return F.when(parts(2) != "", plain).otherwise(F.trim(url))


def _lower_names(headers: Column) -> Column:
    """Headers with names in lower case; of names that differ only in case the last value counts."""
    entries = F.transform(F.map_entries(headers), lambda e: F.struct(F.lower(e["key"]).alias("key"), e["value"]))
    names = F.array_distinct(F.transform(entries, lambda e: e["key"]))
    return F.map_from_entries(F.transform(names, lambda n: F.struct(n, F.element_at(
        F.filter(entries, lambda e: e["key"] == n), -1)["value"])))


def validators_agree(old: Column, new: Column) -> Column:
    """Entity tags decide if both sides have one (weakly compared), else the modification dates; neither: no objection."""
    tag = lambda h: F.regexp_replace(h["etag"], "^W/", "")
    dates = F.coalesce(old["last-modified"] == new["last-modified"], F.lit(True))
    return F.coalesce(tag(old) == tag(new), dates)


def merge_headers(old: Column, new: Column) -> Column:
    """The stored headers with the revisit's newer values, except for those in KEPT_HEADERS."""
    newer = F.map_filter(new, lambda k, v: ~k.isin(*KEPT_HEADERS))
    return F.map_concat(F.map_filter(old, lambda k, v: ~F.array_contains(F.map_keys(newer), k)), newer)


def resolve_revisits(captures: DataFrame) -> DataFrame:
    """One row per capture with status 304: ``record_id, url_key, response_id, outcome, headers, content``.

    ``captures`` has ``record_id, url, captured_at, status, headers (map of
    strings), content``. A full response has status 200; of captures at the same
    time the one with the smaller ``record_id`` is earlier. ``outcome`` is
    ``resolved``, ``changed`` (the validators contradict the latest response) or
    ``missing`` (no earlier response); only resolved rows have a response, merged
    headers and content. Captures without URL or time resolve to nothing, NULL
    headers count as none, repeated rows stay. Other columns are ignored.
    """
    facts = captures.select("record_id", canonical_url(F.col("url")).alias("url_key"), "captured_at", "status",
                            _lower_names(F.coalesce("headers", F.create_map().cast("map<string,string>"))).alias("headers"))
    timed = facts.where("url_key IS NOT NULL AND captured_at IS NOT NULL AND status IN (200, 304)")
    order = ["url_key", "captured_at", "record_id"]
    parts = max(1, -(-timed.count() // BLOCK_ROWS))
    # Blocks of the overall order: the latest response is looked up inside a block, and from earlier blocks per URL.
    blocks = timed.repartitionByRange(parts, *order).withColumn("block", F.struct("url_key", F.spark_partition_id()
                                                                                  .alias("part"))).checkpoint()
    response = F.when(F.col("status") == 200, F.struct("captured_at", "record_id", "headers"))
    inside = F.last(response, ignorenulls=True).over(
        Window.partitionBy("block").orderBy("captured_at", "record_id").rowsBetween(Window.unboundedPreceding, -1))
    ends = blocks.where("status = 200").groupBy("block").agg(
        F.max_by(F.struct("record_id", "headers"), F.struct("captured_at", "record_id")).alias("latest"))
    every = blocks.select("block").distinct().join(ends, "block", "left")
    before = F.last("latest", ignorenulls=True).over(
        Window.partitionBy("block.url_key").orderBy("block.part").rowsBetween(Window.unboundedPreceding, -1))
    found = (blocks.withColumn("inside", inside).where("status = 304")
             .join(every.select("block", before.alias("before")), "block")
             .select("record_id", "url_key", F.col("headers").alias("new"),
                     F.coalesce("inside.record_id", "before.record_id").alias("response_id"),
                     F.coalesce("inside.headers", "before.headers").alias("old")))
    agree = validators_agree(F.col("old"), F.col("new"))
    outcome = F.when(F.col("old").isNull(), "missing").when(agree, "resolved").otherwise("changed")
    judged = found.withColumn("outcome", outcome)
    resolved = F.col("outcome") == "resolved"
    judged = judged.select("record_id", "url_key", F.when(resolved, F.col("response_id")).alias("response_id"), "outcome",
                           F.when(resolved, merge_headers(F.col("old"), F.col("new"))).alias("headers"))
    lost = facts.where("status = 304 AND (url_key IS NULL OR captured_at IS NULL)").select(
        "record_id", "url_key", F.lit(None).cast(dict(captures.dtypes)["record_id"]).alias("response_id"),
        F.lit("missing").alias("outcome"), F.lit(None).cast("map<string,string>").alias("headers"))
    contents = captures.where("status = 200").groupBy(F.col("record_id").alias("response_id")).agg(
        F.max("content").alias("content"))
    return judged.unionByName(lost).join(contents, "response_id", "left").select(
        "record_id", "url_key", "response_id", "outcome", "headers", "content")
