"""Join strategies that Spark has no single operator for."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def attach(df: DataFrame, single_row: DataFrame, required: bool = True) -> DataFrame:
    """Attach the columns of a one-row frame (an aggregate) to every row of ``df``.

    Each column becomes a scalar subquery, evaluated once (Spark merges
    subqueries over the same aggregate), so no join is planned. When the
    one-row frame turns out empty the columns are NULL; with ``required`` the
    rows of ``df`` are then dropped, as an inner join would.
    """
    out = df
    for name in single_row.columns:
        out = out.withColumn(name, single_row.select(name).scalar())
    if required and single_row.columns:
        out = out.where(F.col(single_row.columns[0]).isNotNull())
    return out


def range_join(points: DataFrame, value: str, ranges: DataFrame, lo: str, hi: str,
               bucket_width: int = 1024) -> DataFrame:
    """Inner join of each point to every range holding it: ``lo <= value <= hi``.

    A NULL ``hi`` is open-ended. Each range is repeated for every bucket of
    ``bucket_width`` values it overlaps, and points join the ranges of their own
    bucket. The last bucket holds the largest bound of any range and everything
    above it, so open ends stop there. This is a plain equi-join: Spark
    broadcasts the ranges if they measure small enough and splits hot buckets.
    """
    bucket = lambda c: F.floor(F.col(c) / F.lit(bucket_width))
    last = ranges.agg(F.max(F.greatest(bucket(lo), bucket(hi))).alias("__last"))
    r = (attach(ranges, last).withColumn("__b", F.explode(F.sequence(bucket(lo), F.coalesce(bucket(hi), "__last"))))
         .drop("__last").alias("__r"))
    p = attach(points, last, required=False).withColumn("__b", F.least(bucket(value), "__last")).alias("__p")
    point = F.col(f"__p.{value}")
    in_range = (point >= F.col(f"__r.{lo}")) & (F.col(f"__r.{hi}").isNull() | (point <= F.col(f"__r.{hi}")))
    joined = p.join(r, (F.col("__p.__b") == F.col("__r.__b")) & in_range)
    return joined.select(*[F.col(f"__p.{c}") for c in points.columns], *[F.col(f"__r.{c}") for c in ranges.columns])
