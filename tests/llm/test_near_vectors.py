import numpy as np
import pytest

from mercato.llm.near_vectors import near_vectors


def brute_force(rows, cosine):
    ok = {}
    for vec_id, v in rows:
        if v is not None and None not in v and np.isfinite(np.array(v, float)).all() and any(v):
            x = np.array(v, np.float64)
            ok[vec_id] = x / np.linalg.norm(x)
    links = {i: {j for j in ok if j != i and i in ok and len(ok[i]) == len(ok[j]) and ok[i] @ ok[j] >= cosine} for i, _ in rows}
    out = {}
    for i, _ in rows:
        seen, todo = {i}, [i]
        while todo:
            new = links[todo.pop()] - seen
            seen |= new
            todo += new
        out[i] = (len(links[i]), min(seen), min(seen) == i)
    return out


@pytest.mark.parametrize("pivots", [1, 40])
def test_equals_brute_force(spark, pivots):
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(12, 8))
    rows = [(i, (centres[i % 12] + rng.normal(size=8) * 0.35).astype(np.float32).tolist()) for i in range(300)]
    rows += [(1000 + i, rows[7][1]) for i in range(40)]  # one vector repeated
    rows += [(2000, None), (2001, [0.0] * 8), (2002, [float("nan")] + [1.0] * 7), (2003, [None] + [1.0] * 7), (2004, []),
             (2005, [float("inf")] * 8), (2006, [1.0, 2.0]), (2007, [2.0, 4.0])]
    df = spark.createDataFrame([(i, v, i) for i, v in rows], "vec_id long, embedding array<float>, id long").repartition(5)
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in near_vectors(df, cell_rows=300 // pivots).collect()}
    assert got == brute_force(rows, 0.95)


def test_empty_table(spark):
    assert near_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0


def test_rows_with_the_same_id_stay_apart(spark):
    rows = [(1, [1.0, 0.0]), (1, [0.0, 1.0]), (1, [0.0, 1.0]), (2, [0.0, 2.0]), (None, [3.0, 0.1]), (None, None)]
    got = near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    assert sorted((str(r.vec_id), r.n_links, r.component_id, r.kept) for r in got) == [
        ("1", 1, 1, True), ("1", 2, 1, True), ("1", 2, 1, True), ("2", 2, 1, False), ("None", 0, None, True), ("None", 1, 1, False)]


@pytest.mark.parametrize("blocks", [(64, 4.0), (1000, 99.0), (50, 99.0)])
def test_evenly_spread_vectors_in_blocks(spark, blocks):
    rng = np.random.default_rng(8)
    points = rng.normal(size=(260, 32))
    points = np.concatenate([points, points[:130] + rng.normal(size=(130, 32)) * 0.2, np.repeat(points[:1], 60, 0) + rng.normal(size=(60, 32)) * 0.1])
    rows = list(enumerate(points.tolist()))
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in near_vectors(df, cell_rows=40, block_rows=blocks[0], max_cells=blocks[1]).collect()}
    assert got == brute_force(rows, 0.95)
