"""What is counted twice, sales per product version, active customers and report positions."""

from __future__ import annotations

import datetime as dt

import duckdb
import pytest
from pyspark.sql import functions as F

from mercato.plans import analytics, insight
from tests.oracle import assert_same


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_same_as_sql(spark, tables, request):
    folder = request.getfixturevalue(tables)
    double = insight.double_counted_sales(spark, folder)
    assert_same(double, insight.DOUBLE_COUNTED_SALES_SQL, folder)
    assert_same(insight.sales_by_product_version(spark, folder), insight.SALES_BY_PRODUCT_VERSION_SQL, folder)
    rows = double.collect()
    assert sum(r.filas for r in rows) == analytics.sales_count(spark, folder).first()[0]
    assert sum(r.monto for r in rows) == analytics.total_revenue(spark, folder).first()[0]


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_active_customers(spark, tables, request):
    folder = request.getfixturevalue(tables)
    exact = duckdb.sql(f"""
        WITH v AS (SELECT CAST(fecha AS DATE) AS d, cliente_id FROM '{folder}/ventas.parquet' WHERE fecha IS NOT NULL)
        SELECT x.d, count(*), count(DISTINCT v.cliente_id) FROM (SELECT DISTINCT d FROM v) x
        JOIN v ON v.d BETWEEN x.d - 364 AND x.d GROUP BY x.d""").fetchall()
    got = {r.fecha: r for r in insight.active_customers_by_day(spark, folder).collect()}
    assert len(got) == len(exact)
    for day, rows, customers in exact:
        assert got[day].filas == rows and abs(got[day].clientes - customers) <= 0.05 * customers


@pytest.mark.parametrize("length", [1, 31, 32, 33, 64, 100])
def test_any_period_from_daily_summaries(spark, length):
    start = dt.datetime(1969, 11, 20)
    sales = spark.createDataFrame([(start + dt.timedelta(days=k), k % 40 if k % 9 else None) for k in range(0, 300, 2)], "fecha timestamp_ntz, cliente_id long")
    daily = insight.daily_customers(sales)
    periods = daily.select("fecha", F.date_sub("fecha", length - 1).alias("desde"))
    for r in insight.customers_in_periods(daily, periods).collect():
        last = (r.fecha - start.date()).days
        own = [k for k in range(0, 300, 2) if last - length < k <= last]
        assert (r.filas, round(r.clientes)) == (len(own), len({k % 40 for k in own if k % 9}))


def test_report_positions(spark, odd):
    rows = analytics.sort_sales_by_date(spark, odd).orderBy("pos").collect()
    assert [r.pos for r in rows] == list(range(1, len(rows) + 1))
    dates = [r.fecha for r in rows]
    assert len(set(dates)) < len(dates) and dates == sorted(dates, reverse=True)
    # Positions add nothing and lose nothing, repeated rows included.
    report = analytics.sales_report_detailed(spark, odd).collect()
    assert sorted(map(repr, (tuple(r)[1:] for r in rows))) == sorted(map(repr, map(tuple, report)))
