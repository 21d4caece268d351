"""Load jobs equal their SQL statements and keep their laws."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from mercato.operators import load
from mercato.plans import loading as L
from tests.oracle import assert_same

CASES = [
    (L.table_replace, L.TABLE_REPLACE_SQL),
    (L.table_append, L.TABLE_APPEND_SQL),
    (L.table_upsert, L.TABLE_UPSERT_SQL),
    (L.product_batch_upsert, L.PRODUCT_BATCH_UPSERT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_job_matches_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    assert_same(job(spark, folder), sql, folder)


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_upsert_idempotent_and_partition_free(spark):
    stored = spark.createDataFrame(
        [(10, "Teclado", 1.0), (11, "Mouse", 2.0), (11, "Mouse", 2.0), (12, None, 3.0)],
        "producto_id long, nombre string, precio double")
    batch = spark.createDataFrame([(11, "Mouse", 5.0), (14, "Cable", None)],
                                  "producto_id long, nombre string, precio double")
    once = load.upsert(stored, batch, "producto_id")
    twice = load.upsert(once, batch, "producto_id")
    assert _rows(once) == _rows(twice)
    assert len(_rows(once)) == 4
    spread = load.upsert(stored.repartition(7), batch.repartition(3), "producto_id")
    assert _rows(spread) == _rows(once)


def test_replace_keeps_rows_on_empty_batch(spark):
    stored = spark.createDataFrame([(1, "a")], "producto_id long, nombre string")
    empty = stored.where(F.lit(False))
    assert _rows(load.replace(stored, empty)) == [(1, "a")]


def test_batches_match_sequential_application(spark):
    stored = spark.createDataFrame([(1, "a"), (1, "a"), (2, "b"), (3, "c")],
                                   "producto_id long, nombre string")
    batches = spark.createDataFrame(
        [(1, 1, "a1"), (1, 4, "d1"),          # valid
         (2, 2, "b2"), (2, 2, "b2x"),         # repeated id: rejected whole
         (3, None, "n"), (3, 3, "c3"),        # NULL id: rejected whole
         (4, 1, "a4")],                       # valid, later than batch 1
        "lote long, producto_id long, nombre string")
    got = _rows(load.apply_batches(stored, batches, "lote", "producto_id"))
    # Sequential reference: apply valid batches one at a time.
    table = [(1, "a"), (1, "a"), (2, "b"), (3, "c")]
    for lote in (1, 2, 3, 4):
        rows = [(p, n) for l, p, n in batches.collect() if l == lote]
        ids = [p for p, _ in rows]
        if None in ids or len(set(ids)) != len(ids):
            continue
        table = [r for r in table if r[0] not in ids] + rows
    assert got == sorted(table, key=repr)


def test_create_tables_is_idempotent(spark, sf0001):
    first = sorted(map(tuple, L.create_tables(spark, sf0001, prefix="tipado_").collect()))
    again = sorted(map(tuple, L.create_tables(spark, sf0001, prefix="tipado_").collect()))
    assert first == again and [r[0] for r in first] == ["clientes", "productos", "ventas"]
    cols = dict((r[0], r[1]) for r in first)
    assert cols["ventas"] == ("venta_id bigint, cliente_id bigint, producto_id bigint, "
                              "fecha timestamp_ntz, cantidad int, monto_total decimal(12,2)")
    assert cols["productos"].endswith("precio decimal(10,2), categoria string")
