"""Near-duplicate embeddings: an exact metric range join between pivot cells.

Vectors of unit length with cosine >= c lie within r = sqrt(2 - 2c) of each
other, so the join is a range search in Euclidean distance.  Each vector's home
is the cell of its nearest pivot.  It also visits each earlier cell that could
hold a partner: a partner u in cell j is nearer to p_j than to v's own pivot p_i,
and within cell j's radius of p_j.  By the triangle inequality v then lies within
r of the border between the two cells, and within radius + r of p_j; vectors that
fail either bound stay away.  A cell compares its own vectors with each other and
with its visitors, so every pair is compared once at most.  Cells are independent,
and a large one is compared in blocks.

The more pivots there are, the more cells a vector visits.  Where vectors lie so
evenly that the bounds hardly prune, few large cells do less work than many small
ones, so the number of pivots is chosen by the visits that a sample makes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.llm.work import join_classes, staged
from mercato.operators.clusters import connected_components
from mercato.sources.tables import read_table

_SLACK = 1e-9  # covers rounding in distances, never in the cosine itself
_LAST = (1 << 63) - 1  # stands for a missing vec_id, so that it comes after all others
_STRIP = 1 << 22  # cosines held at a time


def _units(vectors) -> np.ndarray:
    """The vectors (all of one length) at unit length, in double precision."""
    x = np.array([*vectors], np.float64) if not isinstance(vectors, np.ndarray) else vectors.astype(np.float64)
    x /= np.abs(x).max(axis=1, keepdims=True)  # keeps squares of extreme components finite
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def near_vectors(vectors: DataFrame, cosine: float = 0.95, cell_rows: int = 2000, max_pivots: int = 4096,
                 max_cells: float = 4.0, block_rows: int = 16_384) -> DataFrame:
    """One row per row of ``vectors`` (vec_id, embedding): n_links, component_id, kept.

    Vectors that are NULL, zero, or hold NULL or non-finite components link with
    nothing.  Equal vectors are compared once and counted as often as they occur.
    Vectors of different lengths never link.  Rows that share a vec_id are
    different rows, and those without one are never the smallest.  Component ids are smallest vec_ids, and ``kept`` marks the
    rows that have them.

    Cells get about ``cell_rows`` vectors, or more if a vector would else be in
    over ``max_cells`` cells on average; ``max_pivots`` bounds the table of pivots
    that every task holds.
    """
    values = F.col("embedding")
    usable = (
        values.isNotNull() & F.forall(values, lambda x: x.isNotNull() & (F.abs(x) < F.lit(math.inf)) & ~F.isnan(x))
        & F.exists(values, lambda x: x != 0)
    )
    # Two numbers that only equal vectors share stand for a vector in joins.
    keys = [F.when(usable, F.xxhash64(F.lit(k), "embedding")).alias(f"k{k}") for k in (1, 2)]
    rows = vectors.select("vec_id", "embedding", *keys)
    classes = staged(
        rows.where(F.col("k1").isNotNull()).groupBy("k1", "k2")
        .agg(F.coalesce(F.min("vec_id"), F.lit(_LAST)).alias("id"), F.count(F.lit(1)).alias("copies"), F.any_value("embedding").alias("embedding")), "vectors")
    found = None
    for size, count in classes.groupBy(F.size("embedding")).count().collect():
        own = _compared(_cells(classes.where(F.size("embedding") == size), count, math.sqrt(2 - 2 * cosine), cell_rows, max_pivots, max_cells),
                        cosine, block_rows)
        found = own if found is None else found.union(own)
    rows = rows.select("vec_id", "k1", "k2")
    result = classes.select("k1", "k2", "id", "copies", F.lit(0).alias("n_links"), F.col("id").alias("component_id"))
    if found is not None:
        found = staged(found, "vector-links")
        counts = found.where(F.col("b").isNull()).groupBy(F.col("a").alias("node")).agg(F.sum("n").alias("n"))
        parts = connected_components(found.where(F.col("b").isNotNull()).select("a", "b"))
        linked = counts.join(parts, "node").select("node.k1", "node.k2", "n", F.col("component.id").alias("component"))
        result = classes.select("k1", "k2", "id", "copies").join(linked, ["k1", "k2"], "left").select(
            "k1", "k2", "id", "copies", F.coalesce("n", F.lit(0)).alias("n_links"), F.coalesce("component", "id").alias("component_id"))
    result = staged(result, "vector-classes")
    return (
        join_classes(rows.where(F.col("k1").isNotNull()), result, ["k1", "k2"], "copies")
        .select("vec_id", (F.col("n_links") + F.col("copies") - 1).cast("long").alias("n_links"),
                F.nullif("component_id", F.lit(_LAST)).alias("component_id"))
        .union(rows.where(F.col("k1").isNull()).select("vec_id", F.lit(0).cast("long"), F.col("vec_id")))
        .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
    )


def _visits(near: np.ndarray, home: np.ndarray, gaps: np.ndarray, radii: np.ndarray, reach: float) -> np.ndarray:
    """Which cells each vector is in, from its cosines with all pivots."""
    own = near[np.arange(len(home)), home][:, None]
    far = np.sqrt(np.maximum(2 - 2 * near, 0))
    # (d(v,p_j)^2 - d(v,p_i)^2) / 2 d(p_i,p_j) is v's distance from the border.
    close = (own - near <= (reach + _SLACK) * gaps[home] + _SLACK) & (far <= radii + reach + _SLACK)
    close &= np.arange(near.shape[1]) < home[:, None]
    close[np.arange(len(home)), home] = True
    return close


def _pivots(sample: np.ndarray, count: int, reach: float, cell_rows: int, max_pivots: int, max_cells: float) -> np.ndarray:
    """As many pivots as the wanted cell size needs, halved until a vector of the sample is in few cells on average."""
    pivots = sample[: min(max_pivots, count // cell_rows + 1)]
    others = sample[-2000:]
    while len(pivots) > 1:
        gaps = np.sqrt(np.maximum(2 - 2 * pivots @ pivots.T, 0))
        near = others @ pivots.T
        if _visits(near, near.argmax(axis=1), gaps, np.full(len(pivots), 2.0), reach).sum() <= max_cells * len(others):
            break
        pivots = pivots[: len(pivots) // 2]
    return pivots


def _cells(classes: DataFrame, count: int, reach: float, cell_rows: int, max_pivots: int, max_cells: float) -> DataFrame:
    """(cell, home, id, k1, k2, copies, embedding): the vectors of each cell; all have one length."""
    sample = _units([r[0] for r in classes.select("embedding").orderBy("k1", "k2").limit(max_pivots + 2000).collect()])
    pivots = _pivots(sample, count, reach, cell_rows, max_pivots, max_cells)
    gaps = np.sqrt(np.maximum(2 - 2 * pivots @ pivots.T, 0))
    width = pivots.shape[1]

    def homes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            near = _units(batch["embedding"]) @ pivots.T
            home = near.argmax(axis=1)
            yield pd.DataFrame({"cell": home, "far": np.sqrt(np.maximum(2 - 2 * near[np.arange(len(home)), home], 0))})

    radii = np.zeros(len(pivots))
    for cell, far in classes.select("embedding").mapInPandas(homes, "cell long, far double").groupBy("cell").agg(F.max("far")).collect():
        radii[cell] = far

    @F.pandas_udf("array<int>")
    def cells(vectors: pd.Series) -> pd.Series:
        out = []
        for k in range(0, len(vectors), 1024):
            near = _units(vectors.iloc[k : k + 1024]) @ pivots.T
            home = near.argmax(axis=1)
            out += [[own, *np.flatnonzero(row[:own])] for own, row in zip(home, _visits(near, home, gaps, radii, reach))]
        return pd.Series(out, index=vectors.index)

    # The home cell comes first in the array.
    placed = classes.select("id", "k1", "k2", "copies", "embedding", F.posexplode(cells("embedding")).alias("at", "cell"))
    return placed.select((F.col("cell") + F.lit(width * max_pivots)).alias("cell"), (F.col("at") == 0).alias("home"), "id", "k1", "k2", "copies", "embedding")


def _compared(members: DataFrame, cosine: float, block_rows: int) -> DataFrame:
    """Links between the members of each cell, as rows (a, b, n) of classes.

    Rows with b NULL carry in n the rows linked with a; the others are links
    between a and b, as many as keep linked classes connected.
    """
    sizes = members.groupBy("cell").agg(*(F.ceil(F.count_if(c) / F.lit(block_rows)).alias(n) for c, n in ((F.col("home"), "homes"), (~F.col("home"), "visits"))))
    block = F.pmod(F.xxhash64("k1", "k2"), F.when(F.col("home"), F.col("homes")).otherwise(F.col("visits")))
    # A block i of the cell's own vectors meets its own blocks from i on, and all blocks of visitors (numbered from -1 down).
    meets = F.when(F.col("home"), F.concat(
        F.transform(F.sequence(F.lit(0), F.col("homes") - 1), lambda k: F.struct(F.least(k, "own").alias("i"), F.greatest(k, "own").alias("j"))),
        F.when(F.col("visits") > 0, F.transform(F.sequence(F.lit(1), F.col("visits")), lambda k: F.struct(F.col("own").alias("i"), (-k).alias("j"))))
        .otherwise(F.array().cast("array<struct<i:bigint,j:bigint>>")),
    )).otherwise(F.transform(F.sequence(F.lit(0), F.col("homes") - 1), lambda k: F.struct(k.alias("i"), (-1 - F.col("own")).alias("j"))))
    dealt = members.join(F.broadcast(sizes), "cell").withColumn("own", block).withColumn("meets", F.explode(meets)).select(
        "cell", "meets.i", "meets.j", (F.col("home") & (F.col("own") == F.col("meets.i"))).alias("left"), "id", "k1", "k2", "copies", "embedding")

    def compare(rows: pa.Table) -> pa.Table:
        rows = rows.combine_chunks()
        alone = rows["i"][0] == rows["j"][0]
        left = rows["left"].to_numpy()
        order = np.argsort(~left, kind="stable")
        x = _units(rows["embedding"].combine_chunks().flatten().to_numpy().reshape(len(rows), -1))[order]
        first = int(left.sum())
        copies = rows["copies"].to_numpy()[order]
        counts = np.zeros(len(x), np.int64)
        groups, links = np.arange(len(x)), []
        begin = 0 if alone else first
        step = max(1, _STRIP // max(1, len(x) - begin))
        for k in range(0, first, step):
            linked = x[k : min(k + step, first)] @ x[begin:].T >= cosine
            if alone:
                linked &= np.arange(len(x)) > np.arange(k, k + len(linked))[:, None]
            for at in np.flatnonzero(linked.any(axis=1)):
                near = np.flatnonzero(linked[at]) + begin
                at += k
                counts[at] += copies[near].sum()
                counts[near] += copies[at]
                for other in near[groups[near] != groups[at]]:
                    if groups[other] != groups[at]:
                        links.append((at, other))
                        groups[groups == groups[other]] = groups[at]
        names = pa.StructArray.from_arrays([rows[c].combine_chunks().take(pa.array(order)) for c in ("id", "k1", "k2")], ["id", "k1", "k2"])
        some = np.flatnonzero(counts)
        one, other = np.array(links, np.int64).reshape(-1, 2).T
        return pa.table({
            "a": names.take(pa.array(np.concatenate([some, one]))),
            "b": pa.concat_arrays([pa.nulls(len(some), names.type), names.take(pa.array(other))]),
            "n": np.concatenate([counts[some], np.zeros(len(links), np.int64)])})

    node = "struct<id:bigint,k1:bigint,k2:bigint>"
    return dealt.groupBy("cell", "i", "j").applyInArrow(compare, f"a {node}, b {node}, n long")


def near_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all stored embeddings at cosine 0.95."""
    return near_vectors(read_table(spark, tables_dir, "embeddings"))
