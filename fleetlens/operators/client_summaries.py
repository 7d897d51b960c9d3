"""Distinct clients over any range of days, from small daily summaries.

A summary is a sketch of the clients of one day, operating system and version. It
has a bounded size, and summaries of several days merge into one that counts a
client once, however many of the days it has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PRECISION = 14  # 2**14 registers: a standard error of 0.8 percent


def summarise_days(client_days: DataFrame) -> DataFrame:
    """``submission_date, os, os_version, clients``: a sketch of the clients of each day."""
    return (client_days.groupBy("submission_date", "os", "os_version")
            .agg(F.hll_sketch_agg("client_id", F.lit(PRECISION)).alias("clients")))


def clients_in_range(summaries: DataFrame, start, end) -> DataFrame:
    """Estimated distinct clients per operating system and version on the days from ``start`` to ``end``.

    A sketch that was filled value by value estimates by the order in which they
    came. One merged with another does so by its registers alone, so each is merged
    with itself: the same days then always give the same number.
    """
    merged = (summaries.where(F.col("submission_date").between(F.lit(start).cast("date"), F.lit(end).cast("date")))
              .groupBy("os", "os_version").agg(F.hll_union_agg("clients").alias("clients")))
    return merged.select("os", "os_version", F.hll_sketch_estimate(F.hll_union("clients", "clients")).alias("clients"))
