"""Mix sources to target weights with weighted sampling without replacement.

Every source gets a word budget by its weight. Whole passes over a source come
first; the rest of its budget is a weighted sample: each document draws an
exponential key whose rate is its quality weight, and documents are taken in key
order until their sizes reach the budget (Efraimidis and Spirakis).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SOURCE_WEIGHTS = (5.0, 2.0, 1.0)
SLICE_ROWS = 1000  # documents summed up in order by one task; a source has as many slices as it needs


def source_targets(sources: DataFrame, share: float, most_epochs: float) -> DataFrame:
    """Add ``target`` to one row per source with its ``words`` and ``weight``.

    ``share`` times all words go to the sources by weight; what a source gets
    beyond ``most_epochs`` times its words is shared again until none is above.
    Sources fill up in order of ``words / weight``. Each prefix of full sources
    leaves the others one common level, target per weight; the level rises until
    the right prefix is full and falls after it, so the highest one holds. The
    windows have one row per source.
    """
    order = Window.orderBy("ratio", "position")
    everything = Window.partitionBy()
    level = ((F.sum("words").over(everything) * share - (F.sum("most").over(order.rowsBetween(Window.unboundedPreceding, 0))
                                                         - F.col("most")))
             / (F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))))
    return (sources.withColumn("most", F.col("words") * most_epochs).withColumn("ratio", F.col("most") / F.col("weight"))
            .withColumn("level", level)
            .withColumn("level", F.max("level").over(everything))
            .withColumn("target", F.least("most", F.col("level") * F.col("weight")))
            .drop("most", "ratio", "level"))


def mix_sources(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                quality: DataFrame | None = None, weights: tuple[float, ...] = SOURCE_WEIGHTS, share: float = 1.5,
                most_epochs: float = 2.0, seed: int = 17) -> DataFrame:
    """How often the mix takes each document: ``<id_col>, size, source_size, target, taken, copies``.

    Sources in code-point order, NULL last, have the ``weights`` in turn. Sizes
    are words (runs without ASCII white space; a NULL text has none).
    ``quality`` may give ``<id_col>, weight`` (positive; else 1). ``taken`` is
    ``copies * size``. Keys depend on the id and ``seed`` only, so reruns agree;
    repeated rows are documents of their own. An empty table gives no rows;
    other columns are ignored.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"),
                       F.coalesce(F.regexp_count(text_col, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")
                       .alias("size")).checkpoint()
    totals = rows.groupBy("source").agg(F.sum("size").alias("words"), F.count("*").alias("documents"))
    position = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    sources = source_targets(totals.withColumn("position", position)
                             .withColumn("weight", cycle[(F.col("position") - 1) % len(weights)]), share, most_epochs)
    sources = sources.withColumn("epochs", F.when(F.col("words") > 0, F.floor(F.col("target") / F.col("words")))
                                 .otherwise(0)).withColumn("rest", F.col("target") - F.col("epochs") * F.col("words"))
    sources = sources.checkpoint()

    weight = F.lit(1.0)
    if quality is not None:
        best = quality.groupBy(F.col(id_col).alias("id")).agg(F.max("weight").alias("weight"))
        rows = rows.join(best, "id", "left")
        weight = F.when(F.col("weight") > 0, F.col("weight")).otherwise(1.0)
    uniform = (F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(1 << 52)) + 1) / F.lit(float(1 << 52))
    keyed = rows.select("id", "source", "size", (-F.log(uniform) / weight).alias("key"))
    # Slices cut a source by key, so that running sums need no task to hold a whole source.
    facts = sources.select(F.col("source").alias("of"), "words", "documents", "target", "epochs", "rest", "position")
    placed = keyed.join(facts, F.col("source").eqNullSafe(F.col("of"))).withColumn(
        "slice", F.struct("position", F.floor((1 - F.exp(-F.col("key"))) * F.ceil(F.col("documents") / SLICE_ROWS))
                          .alias("at")))
    sums = placed.groupBy("slice").agg(F.sum("size").alias("total"))
    before = F.sum("total").over(Window.partitionBy("slice.position").orderBy("slice.at")) - F.col("total")
    running = F.sum("size").over(Window.partitionBy("slice").orderBy("key", "id", "size")
                                 .rowsBetween(Window.unboundedPreceding, 0))
    chosen = F.col("before") + F.col("running") - F.col("size") / 2 <= F.col("rest")
    return (placed.withColumn("running", running).join(sums.withColumn("before", before).drop("total"), "slice")
            .withColumn("copies", (F.col("epochs") + F.when((F.col("rest") > 0) & chosen, 1).otherwise(0)).cast("int"))
            .select(F.col("id").alias(id_col), "size", F.col("words").alias("source_size"), "target",
                    (F.col("copies") * F.col("size")).alias("taken"), "copies"))
