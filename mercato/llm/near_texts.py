"""Near-duplicate texts: a MinHash LSH forest proposes, exact Jaccard similarity decides.

Each text is its set of five-word runs.  In every tree of the forest a text has
a string of MinHash values.  One sort of all strings lays the trees out as
prefix tries: texts below a trie node are neighbours, and each text is linked
to the first one below the deepest node it shares.  So one sort serves prefixes
of every length.  The matched prefix starts at the longest length by which two
texts at the threshold are expected to meet.  It is shortened further while the
last step still brought together more of the exact links than the wanted recall
lets go.  Texts that meet, directly or through others, are compared exactly, in
blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.llm.links import compare_groups, link_summary
from mercato.llm.text import mix, shingles, slices, word_hashes
from mercato.llm.work import small_batches, staged
from mercato.operators.clusters import connected_components
from mercato.sources.tables import read_table

TREES, DEPTH = 24, 8
WORDS = 5


def shared_prefix(similarity: float, recall: float) -> int:
    """The longest prefix by which a pair of this similarity meets in some tree with at least this probability."""
    length = DEPTH - 1  # one value more tells what the last step brought
    while length > 1 and 1 - (1 - similarity**length) ** TREES < recall:
        length -= 1
    return length


def forest_keys(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Per text: two numbers that equal texts share (0 without words), and per tree its number and a byte of each MinHash value."""
    hashes, bounds = word_hashes(texts)
    sets, begins = shingles(hashes, bounds, WORDS)
    some = np.diff(bounds) > 0
    same = np.zeros((len(texts), 2), np.uint64)
    keys = np.zeros((len(texts), TREES, DEPTH + 1), np.uint8)
    if some.any():
        place = mix(np.arange(len(hashes), dtype=np.uint64) - np.repeat(bounds[:-1], np.diff(bounds)).astype(np.uint64))
        for k in range(2):
            same[some, k] = np.add.reduceat(mix(hashes + place + np.uint64(k)), bounds[:-1][some])
        short = (sets >> np.uint64(32)).astype(np.uint32)
        turns = np.random.default_rng(7).integers(1, 1 << 31, (TREES, DEPTH, 2), dtype=np.uint32) * np.uint32(2) + np.uint32(1)
        for tree in range(TREES):
            keys[some, tree, 0] = tree + 1
            for level, (times, plus) in enumerate(turns[tree], 1):
                least = np.minimum.reduceat(short * times + plus, begins[:-1][some])
                keys[some, tree, level] = mix(least.astype(np.uint64)) >> np.uint64(56)
    return same, keys


def trie_links(batches: Iterator[pa.RecordBatch], shortest: int) -> Iterator[pa.RecordBatch]:
    """Link each of the sorted rows (node, id) to the first row below the deepest trie node that it shares with an earlier one.

    Rows (a, b, shared, node): ``shared`` is that node's depth, ``shortest`` at
    least.  The first and the last row also come with their ``node`` and no
    ``b``, so that neighbouring partitions can be linked.
    """
    names = ["a", "b", "shared", "node"]

    def edge(row: int, node: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array([row], pa.int64()), pa.array([None], pa.int64()), pa.array([None], pa.int32()), pa.array([node.tobytes()], pa.binary())], names)

    before, heads, last = np.zeros((1, DEPTH + 1), np.uint8), np.zeros(DEPTH + 1, np.int64), None
    for batch in batches:
        if not batch.num_rows:
            continue
        ids = batch["id"].to_numpy()
        keys = np.frombuffer(b"".join(batch["node"].to_pylist()), np.uint8).reshape(-1, DEPTH + 1)
        if last is None:
            yield edge(ids[0], keys[0])
        shared = np.cumprod(keys == np.concatenate([before, keys[:-1]]), axis=1).sum(axis=1) - 1
        first = np.zeros(len(ids), np.int64)
        for depth in range(shortest, DEPTH + 1):
            begin = np.maximum.accumulate(np.where(shared < depth, np.arange(len(ids)), -1))
            own = np.where(begin >= 0, ids[begin], heads[depth])
            first = np.where(shared == depth, own, first)
            heads[depth] = own[-1]
        met = (shared >= shortest) & (first != ids)
        n = int(met.sum())
        yield pa.RecordBatch.from_arrays(
            [pa.array(ids[met]), pa.array(first[met]), pa.array(shared[met].astype(np.int32)), pa.nulls(n, pa.binary())], names)
        before, last = keys[-1:], ids[-1]
    if last is not None:
        yield edge(last, before[0])


def prefix_tries(nodes: DataFrame, shortest: int) -> DataFrame:
    """(a, b, shared): links that join all texts below each trie node of depth ``shortest`` or more.

    ``nodes`` has a row (node, id) per text and tree.  A node with very many texts
    is spread over partitions, as rows are also sorted by id.
    """
    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return trie_links(batches, shortest)

    schema = "a long, b long, shared int, node binary"
    tries = staged(nodes.sort("node", "id").mapInArrow(link, schema), "prefix-tries")
    # Two rows for each partition of the sort.
    edges = tries.where("node is not null").select("node", F.col("a").alias("id")).repartition(1).sortWithinPartitions("node", "id")
    return tries.union(edges.mapInArrow(link, schema)).where("b is not null").select("a", "b", "shared")


def parted_share(links: DataFrame, groups: DataFrame) -> float:
    """The share of the links (a, b) whose ends are not in one group of ``groups`` (node, component)."""
    ends = links
    for end in ("a", "b"):
        ends = ends.join(groups.select(F.col("node").alias(end), F.col("component").alias(f"{end}_group")), end, "left")
    apart = ~F.coalesce(F.col("a_group") == F.col("b_group"), F.lit(False))
    return ends.agg(F.avg(apart.cast("int"))).first()[0] or 0.0


def jaccard_links(items: list[bytes], threshold: float) -> np.ndarray:
    """Which of the sets (sorted distinct 64-bit numbers) have at least this Jaccard similarity."""
    sizes = np.array([len(x) // 8 for x in items])
    found, at = np.unique(np.frombuffer(b"".join(items), np.uint64), return_inverse=True)
    times = np.bincount(at, minlength=len(found))
    column = np.cumsum(times > 1) - 1  # a run of words that one text has alone is in no intersection
    row = np.repeat(np.arange(len(items)), sizes)[times[at] > 1]
    at = column[at[times[at] > 1]]
    order = np.argsort(at, kind="stable")
    row, at = row[order], at[order]
    common = np.zeros((len(items), len(items)), np.float32)
    width = max(64, (1 << 23) // len(items))
    for begin in range(0, int(at[-1]) + 1 if len(at) else 0, width):
        part = slice(*np.searchsorted(at, [begin, begin + width]))
        has = np.zeros((len(items), int(at[part][-1]) - begin + 1 if part.stop > part.start else 1), np.float32)
        has[row[part], at[part] - begin] = 1
        common += has @ has.T
    return common * (1 + threshold) >= threshold * (sizes[:, None] + sizes[None, :]) - 1e-3


def near_texts(documents: DataFrame, threshold: float = 0.8, recall: float = 0.995) -> DataFrame:
    """One row per row of ``documents`` (doc_id, text): n_links, component_id, kept.

    n_links counts the other rows whose similarity is at least ``threshold``,
    component_id is the smallest doc_id reachable over such links, and ``kept``
    marks the rows that have it.  Words ignore case and punctuation.  Texts of
    one to four words link with texts of the same words only; texts without
    words, and rows without a doc_id, link with nothing and are kept.
    """
    length = shared_prefix(threshold, recall)
    shortest = shared_prefix(threshold, 1 - (1 - recall) / 20)  # nearly nothing is left to find below

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch["text"].to_pylist()
            for begin, end in slices(texts):
                same, keys = forest_keys(texts[begin:end])
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"][begin:end], pa.array(same[:, 0].view(np.int64)), pa.array(same[:, 1].view(np.int64)),
                     pa.array([k.tobytes() for k in keys], pa.binary())], ["doc_id", "k1", "k2", "nodes"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch["text"].to_pylist()
            for begin, end in slices(texts):
                sets, begins = shingles(*word_hashes(texts[begin:end]), WORDS)
                items = [np.unique(sets[a:b]).tobytes() for a, b in zip(begins[:-1], begins[1:])]
                yield pa.RecordBatch.from_arrays(
                    [*(batch[c][begin:end] for c in ("grp", "id", "copies")), pa.array(items, pa.binary())], ["grp", "id", "copies", "item"])

    rows = small_batches(documents).select("doc_id", "text")
    signed = staged(rows.mapInArrow(sign, "doc_id long, k1 long, k2 long, nodes binary"), "signatures")
    # Equal texts are one class: compared once, counted as often as they occur.
    classes = staged(
        signed.where(F.col("doc_id").isNotNull() & ((F.col("k1") != 0) | (F.col("k2") != 0)))
        .groupBy("k1", "k2").agg(F.min("doc_id").alias("id"), F.count(F.lit(1)).alias("copies"), F.any_value("nodes").alias("nodes")), "classes")
    trees = classes.select("id", "nodes", F.explode(F.sequence(F.lit(0), F.lit(TREES - 1))).alias("tree"))
    tries = prefix_tries(trees.select(F.expr(f"substring(nodes, tree * {DEPTH + 1} + 1, {DEPTH + 1})").alias("node"), "id"), shortest)

    def shortened(groups: DataFrame, shared: int) -> DataFrame:
        """The groups of texts that meet at depth ``shared``, from those one deeper."""
        more = tries.where(F.col("shared") == shared).select("a", "b")
        return connected_components(groups.select(F.col("node").alias("a"), F.col("component").alias("b")).union(more)).checkpoint()

    def compared(groups: DataFrame) -> DataFrame:
        members = groups.join(classes.select("id", "copies"), groups["node"] == F.col("id")).select(F.col("component").alias("grp"), "id", "copies")
        items = rows.join(members, rows["doc_id"] == members["id"]).select("grp", "id", "copies", "text")
        items = staged(items.mapInArrow(cut, "grp long, id long, copies long, item binary"), "word-runs").withColumn("home", F.lit(True))
        return compare_groups(items, lambda own: jaccard_links(own, threshold)).checkpoint()

    longer = connected_components(tries.where(F.col("shared") > length).select("a", "b")).checkpoint()
    groups = shortened(longer, length)
    found = compared(groups)
    while length > shortest and parted_share(found.where("b is not null").select("a", "b"), longer) > 1 - recall:
        length, longer = length - 1, groups
        groups = shortened(longer, length)
        found = compared(groups)
    result = classes.select("k1", "k2", "id", "copies").join(link_summary(found), "id", "left").select(
        "k1", "k2", (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "id").alias("component_id"))
    return (
        signed.select("doc_id", "k1", "k2").join(result, ["k1", "k2"], "left")
        .select("doc_id", F.when(F.col("doc_id").isNull(), 0).otherwise(F.coalesce("n_links", F.lit(0))).alias("n_links"),
                F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id"))
        .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
    )


def near_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents: five-word runs, similarity 0.8 or more."""
    return near_texts(read_table(spark, tables_dir, "documents"))
