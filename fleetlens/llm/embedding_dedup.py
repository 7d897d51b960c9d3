"""Near-duplicate vectors by cosine, compared tile by tile along principal axes.

Vectors are scaled to length one and turned so that their leading coordinates
carry most of the variance. Vectors of one label whose leading coordinates lie
too far apart cannot link, so a grid over those coordinates chooses which tiles
meet. Inside a pair of tiles the products of the leading coordinates are summed
first; a pair is dropped as soon as that sum plus the product of the two
remaining norms stays below the threshold.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.components import connected_components

TILE_ROWS = 1024  # different vectors of a tile; a fuller grid cell has several tiles
GRID_AXES = 2  # leading coordinates that place a vector in the grid
STEPS = (8, 16, 32)  # coordinates summed up before each test against the threshold
SLACK = 1e-9  # far above the rounding error of a double-precision product of unit vectors


def _unit_rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Vectors as bytes of doubles; NULL for those that are NULL, empty, zero or not finite."""
    for batch in batches:
        found = []
        for vector in batch["vector"]:
            values = np.array([np.nan if v is None else v for v in vector] if vector is not None else [], np.float64)
            norm = float(np.sqrt(values @ values)) if len(values) and np.isfinite(values).all() else 0.0
            found.append(values.tobytes() if norm > 0 and np.isfinite(norm) else None)
        yield batch.drop(columns="vector").assign(data=found)


def principal_axes(vectors: DataFrame) -> dict[int, np.ndarray]:
    """For each vector length, its axes as columns, those with the most variance first.

    Every partition adds up its second moments, one small matrix per length.
    """

    def moments(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for size, rows in batch.groupby(batch["data"].str.len() // 8):
                unit = _units(rows["data"])
                sums[size] = sums.get(size, 0) + unit.T @ unit
        for size, total in sums.items():
            yield pd.DataFrame({"size": size, "row": range(size), "sums": [r.tolist() for r in total]})

    rows = (vectors.select("data").mapInPandas(moments, "size int, row int, sums array<double>")
            .select("size", "row", F.posexplode("sums").alias("column", "value"))
            .groupBy("size", "row", "column").agg(F.sum("value").alias("value"))
            .groupBy("size", "row").agg(F.sort_array(F.collect_list(F.struct("column", "value"))).alias("line"))
            .orderBy("size", "row").collect())
    tables: dict[int, list[list[float]]] = {}
    for r in rows:
        tables.setdefault(r["size"], []).append([x["value"] for x in r["line"]])
    return {size: np.linalg.eigh(np.array(table))[1][:, ::-1] for size, table in tables.items()}


def _units(data: pd.Series) -> np.ndarray:
    rows = np.frombuffer(b"".join(data), np.float64).reshape(len(data), -1)
    return rows / np.sqrt(np.einsum("ij,ij->i", rows, rows))[:, None]


def linked_pairs(left: np.ndarray, right: np.ndarray, left_turned: np.ndarray, right_turned: np.ndarray,
                 threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the pairs with cosine of at least ``threshold``, by growing partial products."""
    rest = lambda turned, k: np.sqrt(np.maximum(0, np.einsum("ij,ij->i", turned[:, k:], turned[:, k:])))
    done = min(STEPS[0], left_turned.shape[1])
    part = left_turned[:, :done] @ right_turned[:, :done].T
    a, b = np.nonzero(part + np.outer(rest(left_turned, done), rest(right_turned, done)) >= threshold - SLACK)
    part = part[a, b]
    for step in (*STEPS[1:], left_turned.shape[1]):
        if step > done and len(a):
            part = part + np.einsum("ij,ij->i", left_turned[a, done:step], right_turned[b, done:step])
            open_pairs = part + rest(left_turned, step)[a] * rest(right_turned, step)[b] >= threshold - SLACK
            a, b, part, done = a[open_pairs], b[open_pairs], part[open_pairs], step
    exact = np.einsum("ij,ij->i", left[a], right[b]) >= threshold
    return a[exact], b[exact]


def _forest(a: np.ndarray, b: np.ndarray, size: int) -> np.ndarray:
    """The smallest position linked to each of ``size`` positions: a star for every component."""
    root = np.arange(size)
    while True:
        low = np.minimum(root[a], root[b])
        new = root.copy()
        np.minimum.at(new, root[a], low)
        np.minimum.at(new, root[b], low)
        new = new[new]
        if np.array_equal(new, root):
            return root
        root = new


def near_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
                 threshold: float = 0.98) -> DataFrame:
    """One row per vector: ``<id_col>, n_links, component_id, kept``.

    Vectors link if their labels are equal and not NULL and their cosine, in
    double precision, is at least ``threshold``. ``n_links`` counts the other
    vectors linked directly, ``component_id`` is the smallest id reachable and
    ``kept`` marks it. Vectors that are NULL, empty, zero or hold NULL or
    non-finite values link with nothing, nor do vectors of different length.
    Repeated rows are vectors of their own. An empty table gives no rows; other
    columns are ignored.
    """
    rows = vectors.select(F.col(id_col).alias("id"), F.col(label_col).alias("label"),
                          F.col(vector_col).cast("array<double>").alias("vector"))
    id_type, label_type = (dict(rows.dtypes)[c] for c in ("id", "label"))
    spots = (rows.mapInPandas(_unit_rows, f"id {id_type}, label {label_type}, data binary")
             .select("id", F.expr("CASE WHEN label IS NOT NULL AND data IS NOT NULL THEN struct(label, data) END")
                     .alias("spot")).checkpoint())
    # Equal vectors are compared once, with their number.
    different = spots.where("spot IS NOT NULL").groupBy("spot").agg(F.min("id").alias("first"), F.count("*").alias("n"))
    different = (different.select(F.monotonically_increasing_id().alias("node"), "first", "n", "spot.label", "spot.data",
                                  "spot").checkpoint())
    axes = principal_axes(different)
    reach = float(np.sqrt(max(0.0, 2 - 2 * threshold))) + SLACK  # no linked vectors are farther apart

    def turn(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for size, group in batch.groupby(batch["data"].str.len() // 8):
                place = np.floor((_units(group["data"]) @ axes[size])[:, :GRID_AXES] / max(reach, 1e-3)).astype(int)
                place = np.pad(place, ((0, 0), (0, GRID_AXES - place.shape[1])))
                yield group.assign(size=size, place=place.tolist())

    # A cell is a label, a vector length and a place; its tiles are dealt by a hash.
    placed = different.select("node", "n", "label", "data").mapInPandas(
        turn, f"node long, n long, label {label_type}, data binary, size int, place array<int>")
    placed = placed.withColumn("cell", F.struct("label", "size", "place")).drop("label", "size", "place").checkpoint()
    cells = placed.groupBy("cell").agg(F.ceil(F.count("*") / TILE_ROWS).cast("int").alias("tiles")).checkpoint()
    steps = [F.array(*[F.lit(v) for v in step]) for step in np.ndindex(*[3] * GRID_AXES)]
    beside = cells.select("cell", "tiles", F.explode(F.array(*steps)).alias("step")).select(
        "cell", "tiles", F.struct("cell.label", "cell.size", F.zip_with("cell.place", "step", lambda x, d: x + d - 1)
                                  .alias("place")).alias("other"))
    meeting = (beside.join(cells.select(F.col("cell").alias("other"), F.col("tiles").alias("others")), "other")
               .where("cell <= other"))
    pairs = (meeting.select("cell", "other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)).alias("i"), "others")
             .select("cell", "other", "i", F.explode(F.sequence(F.lit(0), F.col("others") - 1)).alias("j"))
             .select(F.struct("cell", "i").alias("low"), F.struct(F.col("other").alias("cell"), F.col("j").alias("i"))
                     .alias("high")).where("low <= high"))
    pairs = pairs.withColumn("pair", F.struct("low", "high"))
    sides = (pairs.select("pair", F.lit(0).alias("side"), F.col("low").alias("tile"))
             .unionByName(pairs.where("low <> high").select("pair", F.lit(1), F.col("high")).toDF("pair", "side", "tile")))
    tile = F.struct("cell", F.pmod(F.xxhash64("node"), F.col("tiles")).cast("int").alias("i"))
    tiled = placed.join(cells, "cell").select("node", "n", "data", tile.alias("tile"))
    meetings = tiled.join(sides, "tile").select("pair", F.expr("pair.low = pair.high").alias("own"), "side", "node", "n",
                                                "data")

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        first, second = group[group["side"] == 0], group[group["side"] == 1]
        own = bool(group["own"].iloc[0])
        second = first if own else second
        if first.empty or second.empty:
            return pd.DataFrame({"a": [], "b": [], "links": []}, dtype="int64")
        left, right = _units(first["data"]), _units(second["data"])
        turned = axes[left.shape[1]]
        a, b = linked_pairs(left, right, left @ turned, right @ turned, threshold)
        if own:
            a, b = a[a < b], b[a < b]
            b_at, size = b, len(first)
            nodes, copies = first["node"].to_numpy(), first["n"].to_numpy()
        else:
            b_at, size = b + len(first), len(first) + len(second)
            nodes = np.concatenate((first["node"], second["node"]))
            copies = np.concatenate((first["n"], second["n"]))
        links = np.bincount(a, copies[b_at], size) + np.bincount(b_at, copies[a], size)
        root, some = _forest(a, b_at, size), links > 0
        return pd.DataFrame({"a": nodes[some], "b": nodes[root][some], "links": links[some].astype(np.int64)})

    found = meetings.groupBy("pair").applyInPandas(compare, "a long, b long, links long").checkpoint()
    links = found.groupBy("a").agg(F.sum("links").alias("links")).withColumnRenamed("a", "node")
    groups = connected_components(found, "a", "b")
    facts = (different.select("node", "first", "n", "spot").join(links, "node", "left").join(groups, "node", "left")
             .withColumn("root", F.coalesce("component", "node")))
    least = facts.groupBy("root").agg(F.min("first").alias("component_id"))
    facts = facts.join(least, "root").select("spot", (F.coalesce("links", F.lit(0)) + F.col("n") - 1).alias("n_links"),
                                             "component_id")
    component = F.coalesce("component_id", "id")
    return (spots.join(facts, "spot", "left")
            .select(F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    component.alias("component_id"), F.col("id").eqNullSafe(component).alias("kept")))
