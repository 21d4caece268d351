"""Compare the members of groups with each other, in blocks of bounded size.

A group may hold any share of the rows, so it is cut into blocks and each pair
of blocks is one task group.  Tasks return, per member, how many rows it links
with, and only as many links as keep linked members connected — never the
pairs themselves.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.operators.clusters import connected_components


def spanning_links(linked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row pairs of a symmetric boolean matrix that keep its components connected."""
    left, right = [], []
    waiting = linked.any(axis=1)
    while waiting.any():
        front = [int(waiting.argmax())]
        waiting[front[0]] = False
        while front:
            at = front.pop()
            new = np.flatnonzero(linked[at] & waiting)
            waiting[new] = False
            left += [at] * len(new)
            right += new.tolist()
            front += new.tolist()
    return np.array(left, int), np.array(right, int)


def compare_groups(
    members: DataFrame,
    links: Callable[[list[bytes]], np.ndarray],
    block: int = 16 << 20,
    block_rows: int = 2000,
) -> DataFrame:
    """Link the members of each group; returns rows (a, b, n).

    ``members`` has grp (long), id (long), copies (long: rows that the member
    stands for), home (boolean: count its links here) and item (binary, what
    ``links`` compares).  ``links`` gets a list of items and returns a boolean
    matrix, true where two of them link.  Result rows with b NULL carry in n
    the rows linked with a; the others are links between a and b.  A block
    holds about ``block`` bytes of items and ``block_rows`` rows at most, or one
    larger item.  A repeated id in a group counts once.
    """
    weight = F.length("item") + F.lit(block // block_rows)
    sizes = members.groupBy("grp").agg(F.sum(weight).alias("bytes")).select(
        "grp", F.ceil(F.col("bytes") / F.lit(block)).alias("blocks"), "bytes")
    total = sizes.agg(F.sum("bytes")).first()[0] or 0
    # Small groups share a cell, so that a task call handles many of them.
    cells = int(total // block) + 1
    dealt = (
        members.join(sizes.drop("bytes"), "grp")
        .withColumn("own", F.pmod(F.xxhash64("id"), F.col("blocks")))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumn("cell", F.when(F.col("blocks") == 1, F.pmod(F.xxhash64("grp"), F.lit(cells))).otherwise(-1 - F.col("grp")))
        .select("cell", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"),
                "grp", "id", "copies", "home", "own", "item")
    )

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame(_compare(rows, links), columns=["a", "b", "n"]).astype("Int64")

    return dealt.groupBy("cell", "i", "j").applyInPandas(compare, "a long, b long, n long")


def _compare(rows: pd.DataFrame, links: Callable) -> list[tuple]:
    out: list[tuple] = []
    rows = rows.drop_duplicates(["grp", "id"])
    i, j = int(rows["i"].iat[0]), int(rows["j"].iat[0])
    order = np.argsort(rows["grp"].to_numpy(), kind="stable")
    ids, copies, home, own, grp = (rows[c].to_numpy()[order] for c in ("id", "copies", "home", "own", "grp"))
    items = rows["item"].to_numpy()[order]
    for begin, end in _runs(grp):
        if end - begin < 2:
            continue
        at = slice(begin, end)
        linked = links(list(items[at]))
        np.fill_diagonal(linked, False)
        if i != j:  # links within a block belong to the block's own call
            linked &= own[at][:, None] != own[at][None, :]
        linked &= home[at][:, None] | home[at][None, :]
        counts = linked @ copies[at].astype(np.float64)
        counts = np.where(home[at], counts, 0)
        some = np.flatnonzero(counts)
        out += zip(ids[at][some].tolist(), [None] * len(some), counts[some].astype(int).tolist())
        left, right = spanning_links(linked)
        out += zip(ids[at][left].tolist(), ids[at][right].tolist(), [0] * len(left))
    return out


def _runs(keys: np.ndarray) -> Iterator[tuple[int, int]]:
    edges = np.flatnonzero(np.diff(keys)) + 1
    return zip([0, *edges.tolist()], [*edges.tolist(), len(keys)])


def link_summary(found: DataFrame) -> DataFrame:
    """(id, n_links, component) from the rows of ``compare_groups``; ids that link with nothing are left out."""
    counts = found.where(F.col("b").isNull()).groupBy(F.col("a").alias("id")).agg(F.sum("n").alias("n_links"))
    parts = connected_components(found.where(F.col("b").isNotNull()).select("a", "b"))
    return counts.join(parts.withColumnRenamed("node", "id"), "id")
