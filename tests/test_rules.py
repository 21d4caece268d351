"""Report rules on a small hand-made store (names and amounts are made up for the tests)."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal as D

import pytest

from mercato.plans import analytics as A
from mercato.plans import loading as L
from mercato.plans import quality as Q

CLIENTES = [(1, "Ana Gómez", "ana@example.com", "Calle 1"), (2, "Luis Vera", "luis@example.com", None),
            (3, "Ana Gómez", None, "Calle 3"), (4, "Zoe Ruiz", None, None)]
PRODUCTOS = [(10, "Teclado", D("150000.00"), "Periféricos"), (11, "Mouse", D("50000.00"), "Periféricos"),
             (12, "Monitor", D("900000.00"), "Pantallas"), (13, "Cable", D("10000.25"), None)]


def _ts(s):
    return dt.datetime.fromisoformat(s) if s else None


VENTAS = [(100, 1, 10, "2023-01-01", 2, D("300000.00")), (101, 2, 12, "2023-06-15", 1, D("900000.00")),
          (102, 3, 10, "2023-12-31", 4, D("600000.00")), (103, 3, 11, "2023-12-31", 1, D("45000.00")),
          (104, 2, 13, "2024-01-01", 2, D("20000.50")), (105, 99, 11, "2022-12-31", 1, D("50000.00")),
          (106, 1, None, "2023-03-10", 1, D("7000.00"))]

C_SCHEMA = "cliente_id long, nombre string, email string, direccion string"
P_SCHEMA = "producto_id long, nombre string, precio decimal(10,2), categoria string"
V_SCHEMA = ("venta_id long, cliente_id long, producto_id long, fecha timestamp_ntz, cantidad int, "
            "monto_total decimal(12,2)")
L_SCHEMA = ("lote long, producto_id long, nombre string, precio decimal(10,2), categoria string, "
            "recibido timestamp_ntz")


def store(spark, folder, clientes=CLIENTES, productos=PRODUCTOS, ventas=VENTAS, lotes=()):
    ventas = [(a, b, c, _ts(d) if isinstance(d, str) else d, e, f) for a, b, c, d, e, f in ventas]
    for name, rows, schema in (("clientes", clientes, C_SCHEMA), ("productos", productos, P_SCHEMA),
                               ("ventas", ventas, V_SCHEMA), ("productos_lote", lotes, L_SCHEMA)):
        spark.createDataFrame(list(rows), schema).coalesce(1).write.mode("overwrite").parquet(
            os.path.join(folder, f"{name}.parquet"))
    return folder


def one(df):
    rows = df.collect()
    assert len(rows) == 1
    return rows[0]


def test_headline_numbers(spark, scratch_dir):
    f = store(spark, scratch_dir)
    assert tuple(one(A.date_range(spark, f))) == (dt.date(2022, 12, 31), dt.date(2024, 1, 1))
    m = one(A.sales_metrics(spark, f))
    assert (m.registros, m.total) == (5, D("1865000.50"))
    # Monitor ties Teclado at 900000.00 and sorts first; Ana Gómez merges two customers.
    assert (m.producto_top, m.monto_producto) == ("Monitor", D("900000.00"))
    assert (m.cliente_top, m.monto_cliente) == ("Ana Gómez", D("945000.00"))
    assert one(A.summary_text(spark, f)).body.splitlines()[9] == "* TOTAL FACTURADO: Gs. 1,865,000"


def test_year_detail_and_categories(spark, scratch_dir):
    f = store(spark, scratch_dir)
    detail = A.sales_detail(spark, f).collect()
    assert len(detail) == 4
    assert sum(r.monto_total for r in detail) == D("1845000.00")
    assert sum(r.total_calculado for r in detail) == D("1850000.00")
    cats = {r.categoria: tuple(r)[1:] for r in A.category_summary(spark, f).collect()}
    assert cats == {"Periféricos": (D("995000.00"), 4, D("248750.00")),
                    "Pantallas": (D("900000.00"), 1, D("900000.00")),
                    None: (D("20000.50"), 1, D("20000.50"))}


def test_null_names_count_but_cannot_be_top(spark, scratch_dir):
    prods = [(p, None if p in (10, 12) else n, pr, c) for p, n, pr, c in PRODUCTOS]
    m = one(A.sales_metrics(spark, store(spark, scratch_dir, productos=prods)))
    assert m.total == D("1865000.50") and (m.producto_top, m.monto_producto) == ("Mouse", D("45000.00"))


def test_null_amount_sums_to_zero_in_report_but_null_in_categories(spark, scratch_dir):
    ventas = [v if v[0] != 101 else v[:5] + (None,) for v in VENTAS]
    f = store(spark, scratch_dir, ventas=ventas)
    by_product = {r.producto: r.monto for r in A.revenue_by_product(spark, f).collect()}
    assert by_product["Monitor"] == D("0.00")
    ranked = A.sort_categories_by_revenue(spark, f).collect()
    assert (ranked[0].pos, ranked[0].categoria, ranked[0].total_ventas, ranked[0].total_transacciones,
            ranked[0].promedio_venta) == (1, "Pantallas", None, 1, None)


def test_null_date_leaves_report_not_categories(spark, scratch_dir):
    ventas = [v if v[0] != 100 else v[:3] + (None,) + v[4:] for v in VENTAS]
    f = store(spark, scratch_dir, ventas=ventas)
    m = one(A.sales_metrics(spark, f))
    assert (m.registros, m.total) == (4, D("1565000.50"))
    assert len(A.category_summary(spark, f).collect()) == 3


def test_time_of_day_on_last_day_stays_in_year(spark, scratch_dir):
    ventas = [v if v[0] != 102 else v[:3] + ("2023-12-31 10:00:00",) + v[4:] for v in VENTAS]
    assert len(A.sales_detail(spark, store(spark, scratch_dir, ventas=ventas)).collect()) == 4


def test_average_is_rounded_once(spark, scratch_dir):
    ventas = [(i, 1, 10, "2023-01-01", 1, D("0.01")) for i in range(10000)] + \
             [(20000 + i, 1, 10, "2023-01-01", 1, D("0.00")) for i in range(10001)]
    assert one(A.rounded_average(spark, store(spark, scratch_dir, ventas=ventas))).promedio == D("0.00")


def test_money_rounds_half_to_even(spark, scratch_dir):
    ventas = [(1, 1, 10, "2023-01-01", 1, D("2.50")), (2, 1, 11, "2023-01-01", 1, D("3.50"))]
    f = store(spark, scratch_dir, ventas=ventas,
              productos=[(10, "A", D("1"), "x"), (11, "B", D("1"), "y")])
    texts = {r.categoria: r.texto for r in A.format_currency(spark, f).collect()}
    assert texts == {"x": "Gs. 2", "y": "Gs. 4"}


def test_repeated_product_multiplies_and_is_reported(spark, scratch_dir):
    f = store(spark, scratch_dir, productos=PRODUCTOS + [PRODUCTOS[1]])
    m = one(A.sales_metrics(spark, f))
    assert (m.registros, m.total) == (6, D("1910000.50"))
    keys = {(r.tabla, r.id): r.filas for r in Q.check_primary_key(spark, f).collect()}
    assert keys == {("productos", 11): 2}


def test_no_sales_no_report(spark, scratch_dir):
    f = store(spark, scratch_dir, ventas=[])
    assert tuple(one(A.date_range(spark, f))) == (None, None)
    assert A.sales_metrics(spark, f).collect() == []
    assert one(A.total_revenue(spark, f)).total == D("0.00")
    assert A.empty_period_guard(spark, f).collect() == []


def test_constraint_checks(spark, scratch_dir):
    f = store(spark, scratch_dir)
    assert Q.check_unique(spark, f).collect() == []
    broken = [tuple(r) for r in Q.check_foreign_keys(spark, f).collect()]
    assert broken == [(105, "cliente_id", 99)]


def test_loads(spark, scratch_dir):
    lote = [(1, 11, "Mouse", D("55000.00"), "Periféricos", dt.datetime(2024, 1, 1)),
            (1, 14, "Hub", D("80000.00"), None, dt.datetime(2024, 1, 1))]
    f = store(spark, scratch_dir, lotes=lote)
    assert L.table_replace(spark, f, table="t_replace").count() == 2
    assert L.table_append(spark, f, table="t_append").count() == 6
    up = {r.producto_id: r.precio for r in L.table_upsert(spark, f, table="t_upsert").collect()}
    assert len(up) == 5 and up[11] == D("55000.00")


def test_serial_ids_continue_after_largest(spark, scratch_dir):
    ventas = VENTAS + [(None, 1, 10, "2023-02-01", 1, D("1.00")), (None, 1, 10, "2023-01-05", 1, D("1.00"))]
    got = {r.fecha.date(): r.venta_id for r in Q.assign_serial_ids(spark, store(spark, scratch_dir, ventas=ventas))
           .collect() if r.venta_id > 106}
    assert got == {dt.date(2023, 1, 5): 107, dt.date(2023, 2, 1): 108}


@pytest.mark.parametrize("parts", [1, 3, 7])
def test_metrics_do_not_depend_on_partitioning(spark, scratch_dir, parts):
    base = store(spark, os.path.join(scratch_dir, "base"))
    spread = os.path.join(scratch_dir, "spread")
    for name in ("clientes", "productos", "ventas"):
        df = spark.read.parquet(os.path.join(base, f"{name}.parquet"))
        df.repartition(parts).write.parquet(os.path.join(spread, f"{name}.parquet"))
    assert A.sales_metrics(spark, spread).collect() == A.sales_metrics(spark, base).collect()
    m = one(A.sales_metrics(spark, spread))
    assert (m.total, m.producto_top, m.cliente_top) == (D("1865000.50"), "Monitor", "Ana Gómez")


def test_summary_without_names_prints_placeholder(spark, scratch_dir):
    prods = [(p, None, pr, c) for p, n, pr, c in PRODUCTOS]
    body = one(A.summary_text(spark, store(spark, scratch_dir, productos=prods))).body
    assert "* PRODUCTO DESTACADO: N/D (N/D)\n" in body
    assert "* CLIENTE DESTACADO: Ana Gómez (Gs. 945,000)\n" in body


def test_bad_batches_are_rejected_whole(spark, scratch_dir):
    when = dt.datetime(2024, 1, 1)
    lotes = [(1, 11, "Mouse", D("1.00"), None, when), (1, 11, "Mouse 2", D("2.00"), None, when),
             (2, None, "Sin id", D("3.00"), None, when),
             (3, 12, "Monitor", D("4.00"), "Pantallas", when)]
    f = store(spark, scratch_dir, lotes=lotes)
    # The first batch repeats product 11: the upsert leaves the table as it was.
    same = sorted(map(tuple, L.table_upsert(spark, f, table="t_rechazo").collect()), key=repr)
    assert same == sorted(PRODUCTOS, key=repr)
    assert [tuple(r) for r in spark.table("t_rechazo_rechazos").collect()] == [("clave_repetida", 1)]
    # Ordered batches: 1 and 2 are rejected, 3 applies.
    got = {r.producto_id: r.precio for r in L.product_batch_upsert(spark, f, table="t_lotes").collect()}
    assert got == {10: D("150000.00"), 11: D("50000.00"), 12: D("4.00"), 13: D("10000.25")}
    rejected = {r.lote: r.motivos for r in spark.table("t_lotes_rechazados").collect()}
    assert rejected == {1: ["clave_repetida"], 2: ["clave_nula"]}


def test_sales_in_report_order(spark, scratch_dir):
    sales = [(5, 1, 10, "2023-05-01", 1, D("1.00")), (4, 1, 10, "2023-05-01T10:30", None, None), (None, 1, 10, "2023-05-01", 1, D("2.00")),
             (9, 1, 10, None, 1, D("3.00")), (8, 2, 11, "2023-05-02", 1, D("4.00")), (1, 2, 11, "2022-01-01", 1, D("5.00")), (5, 1, 10, "2023-05-01", 1, D("1.00"))]
    got = A.sort_sales_by_date(spark, store(spark, scratch_dir, ventas=sales)).orderBy("pos").collect()
    # Newest day first, whatever the time of day; a missing id comes first in its day; sales without a date are left out.
    assert [(r.pos, r.venta_id, r.fecha.isoformat()) for r in got] == [
        (1, 8, "2023-05-02"), (2, None, "2023-05-01"), (3, 4, "2023-05-01"), (4, 5, "2023-05-01"), (5, 5, "2023-05-01"), (6, 1, "2022-01-01")]
    assert (got[2].cliente, got[2].producto, got[2].cantidad, got[2].monto_total) == ("Ana Gómez", "Teclado", None, None)


def test_single_sums_need_no_grouping_by_name(spark, scratch_dir):
    f = store(spark, scratch_dir)
    assert one(A.total_revenue(spark, f)).total == D("1865000.50") and one(A.sales_count(spark, f)).registros == 5
    assert tuple(one(A.top_product(spark, f))) == ("Monitor", D("900000.00")) and one(A.top_customer(spark, f)).monto_cliente == D("945000.00")
    for job in (A.total_revenue, A.sales_count, A.top_product, A.top_customer):
        assert "Expand" not in job(spark, f)._jdf.queryExecution().toString()
    store(spark, scratch_dir, ventas=[])
    assert (one(A.total_revenue(spark, f)).total, one(A.sales_count(spark, f)).registros, *one(A.top_product(spark, f))) == (0, 0, None, None)
