"""Short lists that cover everything: always the pick that covers most of what is still open."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def greedy_cover(pairs: DataFrame, by: str, pick: str, item: str) -> DataFrame:
    """Per ``by``, picks chosen one by one until each item has one: ``<by>, rank, <pick>, newly_covered, covered_share``.

    ``pairs`` tells which items a pick covers, each pair once. A pick goes before
    another if it covers more open items, or as many and comes first by name. One
    that goes before all picks it shares an open item with will be chosen with just
    these items, whatever else is chosen meanwhile. So each round chooses all such
    picks at once, closes their items and checkpoints the rest; sorting the picks
    gives the order of choosing one by one.
    """
    open_pairs = pairs.select(F.struct(by, pick).alias("pick"), F.struct(by, item).alias("item")).checkpoint()
    rounds = [open_pairs.limit(0).select("pick", F.lit(0).cast("long").alias("newly_covered"))]
    while not open_pairs.isEmpty():
        gains = open_pairs.groupBy("pick").agg(F.count(F.lit(1)).alias("gain"))
        ranked = open_pairs.join(gains, "pick").select("item", F.struct((-F.col("gain")).alias("less"), "pick").alias("rank"))
        first = ranked.groupBy("item").agg(F.min("rank").alias("first"))
        # A pick is chosen if it is first for all items it covers.
        chosen = (first.groupBy("first").agg(F.count(F.lit(1)).alias("newly_covered")).where("newly_covered = -first.less")
                  .select("first.pick", "newly_covered").checkpoint())
        closed = open_pairs.join(chosen, "pick", "left_semi").select("item").distinct()
        open_pairs = open_pairs.join(closed, "item", "left_anti").checkpoint()
        rounds.append(chosen)
    group = Window.partitionBy(by)
    order = group.orderBy(F.desc("newly_covered"), pick)
    return (reduce(DataFrame.unionByName, rounds).select(f"pick.{by}", f"pick.{pick}", "newly_covered")
            .select(by, F.row_number().over(order).alias("rank"), pick, "newly_covered",
                    (F.sum("newly_covered").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
                     / F.sum("newly_covered").over(group)).alias("covered_share")))
