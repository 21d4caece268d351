import random

import numpy as np

from mercato.llm import links
from mercato.llm.near_texts import DEPTH, jaccard_links, near_texts, parted_share, prefix_tries, shared_prefix
from mercato.llm.text import FOLD
from mercato.operators.clusters import connected_components


def runs(text):
    words = (text or "").encode().translate(FOLD).replace(b"\0", b" ").split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def brute_force(rows, threshold=0.8):
    sets = {i: runs(t) for i, t in rows}
    near = {i: {j for j in sets if j != i and sets[i] and len(sets[i] & sets[j]) >= threshold * len(sets[i] | sets[j]) - 1e-9} for i in sets}
    out = {}
    for i in sets:
        seen, todo = {i}, [i]
        while todo:
            new = near[todo.pop()] - seen
            seen |= new
            todo += new
        out[i] = (len(near[i]), min(seen), min(seen) == i)
    return out


def made_up_texts():
    """Invented word salad: originals, exact copies, edited copies, and texts that share a passage."""
    rng = random.Random(3)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(4))
    passage = " ".join(word() for _ in range(60))
    texts = [" ".join(word() for _ in range(rng.randint(1, 200))) for _ in range(60)]
    for t in texts[:20]:
        texts += [t.upper() + "!", *(" ".join(w if rng.random() > 0.01 else word() for w in t.split()) for _ in range(3))]
    texts += [f"{passage} {' '.join(word() for _ in range(60))}" for _ in range(15)]
    long = " ".join(word() for _ in range(400)).split()
    for i in range(60):  # a large group in which every text differs
        long[i * 3] = word()
        texts.append(" ".join(long))
    return texts + [None, "", "?!", "one", "One.", "two words", "x" * 5000]


def test_equals_brute_force(spark):
    rows = list(enumerate(made_up_texts()))
    df = spark.createDataFrame([(i, t, "x", 1) for i, t in rows] + [(None, rows[0][1], "x", 1)], "doc_id long, text string, node string, grp int")
    found = near_texts(df.repartition(4)).collect()
    assert {r.doc_id: (r.n_links, r.component_id, r.kept) for r in found if r.doc_id is not None} == brute_force(rows)
    assert [tuple(r) for r in found if r.doc_id is None] == [(None, 0, None, True)]
    assert near_texts(df.limit(0)).count() == 0


def test_blocks_give_the_same_links(spark):
    sets = [np.unique(np.random.default_rng(i % 9).integers(0, 1 << 40, 50 + i, dtype=np.uint64)).tobytes() for i in range(90)]
    df = spark.createDataFrame([(i % 2, i, 1 + i % 3, True, x) for i, x in enumerate(sets)], "grp long, id long, copies long, home boolean, item binary")
    def result(**sizes):
        found = links.compare_groups(df, lambda own: jaccard_links(own, 0.8), **sizes)
        return sorted(map(tuple, links.link_summary(found).collect()))
    assert result(block=4000, block_rows=10) == result() != []


def test_prefix_is_the_longest_with_the_recall():
    assert 1 - (1 - 0.8 ** shared_prefix(0.8, 0.995)) ** 24 >= 0.995 > 1 - (1 - 0.8 ** (shared_prefix(0.8, 0.995) + 1)) ** 24


def test_tries_join_all_that_share_a_prefix(spark):
    rng = random.Random(5)
    keys = {i: bytes([1 + i % 2, *(rng.choice((7, 7, 7, 200)) for _ in range(DEPTH))]) for i in range(400)}
    nodes = spark.createDataFrame([(bytearray(k), i) for i, k in keys.items()], "node binary, id long")
    # Partitions are kept apart, so that nodes lie across their borders.
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        links = prefix_tries(nodes, 2).collect()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    for length in (2, 5, DEPTH):
        found = connected_components(spark.createDataFrame([r for r in links if r.shared >= length], "a long, b long, shared int"))
        first = {}
        for i, k in keys.items():
            first.setdefault(k[: length + 1], i)
        got = {r.node: r.component for r in found.collect()}
        assert {i: got.get(i, i) for i in keys} == {i: first[k[: length + 1]] for i, k in keys.items()}


def test_share_of_links_that_a_longer_prefix_parts(spark):
    links = spark.createDataFrame([(1, 2), (2, 3), (4, 5), (6, 7)], "a long, b long")
    groups = spark.createDataFrame([(1, 1), (2, 1), (3, 3), (4, 4), (5, 4)], "node long, component long")
    assert parted_share(links, groups) == 0.5
    assert parted_share(links.limit(0), groups) == 0
