"""Laws checked on generated rows: upsert idempotence, quarantine completeness,
independence from partitioning (rows are generated for the tests)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from mercato.operators import load, metrics, quality
from pyspark.sql import functions as F

SETTINGS = settings(max_examples=12, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture, HealthCheck.too_slow])

ids = st.one_of(st.none(), st.integers(min_value=1, max_value=6))
money = st.one_of(st.none(), st.decimals(min_value=-1000, max_value=1000, places=2))
dates = st.one_of(st.none(), st.dates(min_value=dt.date(2022, 1, 1), max_value=dt.date(2022, 3, 31)))
sale = st.tuples(ids, ids, ids, dates, st.one_of(st.none(), st.integers(-3, 9)), money)
V_SCHEMA = ("venta_id long, cliente_id long, producto_id long, fecha timestamp_ntz, cantidad int, "
            "monto_total decimal(12,2)")


def _sales(spark, rows, parts=1):
    rows = [(a, b, c, dt.datetime.combine(d, dt.time()) if d else None, e, f) for a, b, c, d, e, f in rows]
    return spark.createDataFrame(rows, V_SCHEMA).repartition(parts)


def _bag(df):
    return sorted(map(repr, (tuple(r) for r in df.collect())))


@SETTINGS
@given(st.lists(st.tuples(ids, st.sampled_from(["a", "b", None])), max_size=12),
       st.lists(st.tuples(st.integers(1, 6), st.sampled_from(["x", None])), max_size=6, unique_by=lambda r: r[0]))
def test_upsert_is_idempotent(spark, stored, batch):
    s = spark.createDataFrame(stored, "producto_id long, nombre string")
    b = spark.createDataFrame(batch, "producto_id long, nombre string")
    once = load.upsert(s, b, "producto_id")
    assert _bag(load.upsert(once, b, "producto_id")) == _bag(once)


@SETTINGS
@given(st.lists(sale, max_size=25), st.lists(ids, max_size=5), st.integers(1, 5))
def test_quarantine_keeps_every_row(spark, rows, known, parts):
    ventas = _sales(spark, rows, parts)
    dims = spark.createDataFrame([(k,) for k in known if k is not None], "cliente_id long")
    prods = spark.createDataFrame([(k,) for k in known if k is not None], "producto_id long")
    tagged = quality.tag_invalid_sales(ventas, dims, prods)
    assert _bag(tagged.drop("motivos")) == _bag(ventas)
    valid = tagged.where(F.size("motivos") == 0).count()
    rejected = tagged.where(F.size("motivos") > 0).count()
    assert valid + rejected == len(rows)


@SETTINGS
@given(st.lists(sale, min_size=1, max_size=25), st.integers(2, 6))
def test_pair_sums_ignore_partitioning(spark, rows, parts):
    one = metrics.pair_sums(_sales(spark, rows, 1))
    many = metrics.pair_sums(_sales(spark, rows, parts))
    assert _bag(one) == _bag(many)
    total = sum((r[5] for r in rows if r[1] is not None and r[2] is not None and r[3] is not None
                 and r[5] is not None), Decimal("0"))
    got = one.agg(F.sum("monto")).first()[0] or Decimal("0")
    assert got == total


emails = st.sampled_from(["a@x", " A@x", "b@x", "B@X ", "c@x", "", None, "\u00e9@x", "e\u0301@x"])


@SETTINGS
@given(st.lists(st.tuples(st.integers(1, 12), emails), max_size=20), st.integers(1, 5))
def test_email_clusters_match_union_find_in_any_order(spark, rows, parts):
    from mercato.operators.clusters import duplicate_clusters
    from tests.test_quality_oracle import brute_clusters

    df = spark.createDataFrame(rows, "cliente_id long, email string")
    got = {tuple(r) for r in duplicate_clusters(df.repartition(parts)).collect()}
    assert got == brute_clusters(rows)
    assert got == {tuple(r) for r in duplicate_clusters(df.orderBy(F.rand(7))).collect()}
