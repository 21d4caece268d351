"""Report analytics over the stored customer, product and sales tables.

The report looks at *joined* sales: sales inner-joined to customers and
products, in the period detected from all sales (so only NULL dates fall
outside it).  Each function here is one job; the SQL constants beside them
state the same results in plain SQL over the three tables and serve as test
oracles.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.functions import formats
from mercato.operators import joins, metrics, period
from mercato.operators.ordering import with_positions
from mercato.sources.tables import read_table, sales_tables

DATE = "CAST(v.fecha AS DATE)"
JOINED = (
    "ventas v JOIN clientes c ON v.cliente_id = c.cliente_id "
    "JOIN productos p ON v.producto_id = p.producto_id"
)
PERIOD = "(SELECT min(CAST(fecha AS DATE)) AS lo, max(CAST(fecha AS DATE)) AS hi FROM ventas)"


def exact_mean_sql(x: str) -> str:
    """SQL for the exact mean of decimal(·,2) values rounded once, halves away from zero."""
    s = f"CAST(sum({x}) * 100 AS HUGEINT)"
    n = f"count({x})"
    return (
        f"CASE WHEN {n} = 0 THEN NULL ELSE CAST(CAST(sign({s}) * ((abs({s}) * 2 + {n}) // (2 * {n})) "
        f"AS DECIMAL(38,0)) * 0.01 AS DECIMAL(12,2)) END"
    )


def money_text_sql(x: str) -> str:
    """SQL for 'Gs. ' + a whole amount, halves to even, with ',' thousands."""
    return f"'Gs. ' || format('{{:,}}', CAST(round_even({x}, 0) AS BIGINT))"


# ---------------------------------------------------------------- joins

STAR_JOIN_SQL = f"""
SELECT v.venta_id, v.cliente_id, v.producto_id, {DATE} AS fecha, v.cantidad, v.monto_total,
       c.nombre AS cliente, p.nombre AS producto, p.categoria, p.precio
FROM {JOINED}
"""


def star_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales joined to their customer and product; NULL or missing references drop."""
    ventas, clientes, productos = sales_tables(spark, tables_dir)
    return joins.star_join(ventas, clientes, productos)


SALES_PRODUCT_JOIN_SQL = f"""
SELECT v.venta_id, v.cliente_id, v.producto_id, {DATE} AS fecha, v.cantidad, v.monto_total,
       p.nombre AS producto, p.categoria, p.precio
FROM ventas v JOIN productos p ON v.producto_id = p.producto_id
"""


def sales_product_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales joined to their product only; unknown or NULL customers stay."""
    return joins.sales_product_join(read_table(spark, tables_dir, "ventas"),
                                    read_table(spark, tables_dir, "productos"))


SALES_DETAIL_SQL = f"""
SELECT v.venta_id, c.nombre AS cliente, p.nombre AS producto, p.categoria, {DATE} AS fecha,
       v.cantidad, p.precio AS precio_unitario, v.monto_total,
       CAST(v.cantidad * p.precio AS DECIMAL(21,2)) AS total_calculado
FROM {JOINED}
WHERE {DATE} BETWEEN DATE '2023-01-01' AND DATE '2023-12-31'
"""


def sales_detail(spark: SparkSession, tables_dir: str, year: int = 2023) -> DataFrame:
    """Every joined sale of one year with list price, stored amount and quantity × price."""
    ventas, clientes, productos = sales_tables(spark, tables_dir)
    in_year = period.date_range_filter(ventas, dt.date(year, 1, 1), dt.date(year, 12, 31))
    j = joins.star_join(in_year, clientes, productos)
    return j.select(
        "venta_id", "cliente", "producto", "categoria", "fecha", "cantidad",
        F.col("precio").alias("precio_unitario"), "monto_total",
        joins.line_total().alias("total_calculado"),
    )


LINE_TOTAL_SQL = """
SELECT v.venta_id, v.producto_id, v.cantidad, p.precio, v.monto_total,
       CAST(v.cantidad * p.precio AS DECIMAL(21,2)) AS total_calculado
FROM ventas v JOIN productos p ON v.producto_id = p.producto_id
"""


def line_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quantity × list price beside the stored amount for every sale with a known product."""
    j = joins.sales_product_join(read_table(spark, tables_dir, "ventas"),
                                 read_table(spark, tables_dir, "productos"))
    return j.select("venta_id", "producto_id", "cantidad", "precio", "monto_total",
                    joins.line_total().alias("total_calculado"))


AMOUNT_VS_LIST_PRICE_SQL = """
SELECT v.venta_id, v.producto_id, v.cantidad, p.precio, v.monto_total,
       CAST(v.cantidad * p.precio AS DECIMAL(21,2)) AS total_calculado,
       CAST(v.monto_total - CAST(v.cantidad * p.precio AS DECIMAL(21,2)) AS DECIMAL(22,2)) AS diferencia
FROM ventas v JOIN productos p ON v.producto_id = p.producto_id
WHERE v.cantidad IS NOT NULL AND p.precio IS NOT NULL AND v.monto_total IS NOT NULL
  AND v.monto_total <> CAST(v.cantidad * p.precio AS DECIMAL(21,2))
"""


def amount_vs_list_price(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales whose stored amount differs from quantity × list price, with the difference."""
    j = line_total(spark, tables_dir)
    return j.where(
        F.col("cantidad").isNotNull() & F.col("precio").isNotNull()
        & F.col("monto_total").isNotNull()
        & (F.col("monto_total") != F.col("total_calculado"))
    ).select(
        "venta_id", "producto_id", "cantidad", "precio", "monto_total", "total_calculado",
        (F.col("monto_total") - F.col("total_calculado")).cast("decimal(22,2)").alias("diferencia"),
    )


# ---------------------------------------------------------------- periods

DATE_RANGE_SQL = "SELECT min(CAST(fecha AS DATE)) AS fecha_min, max(CAST(fecha AS DATE)) AS fecha_max FROM ventas"


def date_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First and last sale date over all sales, before any join."""
    return period.date_range(read_table(spark, tables_dir, "ventas"))


DATE_RANGE_FILTER_SQL = """
SELECT * FROM ventas WHERE CAST(fecha AS DATE) BETWEEN DATE '2023-01-01' AND DATE '2023-12-31'
"""


def date_range_filter(spark: SparkSession, tables_dir: str,
                      start: dt.date = dt.date(2023, 1, 1),
                      end: dt.date = dt.date(2023, 12, 31)) -> DataFrame:
    """Sales whose date lies in [start, end], both ends included."""
    return period.date_range_filter(read_table(spark, tables_dir, "ventas"), start, end)


AUTO_PERIOD_FILTER_SQL = f"""
SELECT v.venta_id, {DATE} AS fecha, c.nombre AS cliente, p.nombre AS producto, v.cantidad,
       v.monto_total, b.lo AS fecha_min, b.hi AS fecha_max
FROM {JOINED} CROSS JOIN {PERIOD} b
WHERE {DATE} BETWEEN b.lo AND b.hi
"""


def _report_rows(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, object, object]:
    """Joined sales in the detected period, plus the period bounds as columns.

    Every date lies between the overall first and last date, so the period
    test reduces to "date is not NULL"; it is applied before the joins.
    """
    ventas, clientes, productos = sales_tables(spark, tables_dir)
    lo, hi = period.detected_bounds(ventas)
    dated = ventas.where(F.col("fecha").isNotNull())
    return joins.star_join(dated, clientes, productos), lo, hi


def auto_period_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Joined sales in the detected period, each labelled with the period."""
    j, lo, hi = _report_rows(spark, tables_dir)
    return j.select("venta_id", "fecha", "cliente", "producto", "cantidad", "monto_total",
                    lo.alias("fecha_min"), hi.alias("fecha_max"))


EMPTY_PERIOD_GUARD_SQL = f"""
SELECT DATE '2023-01-01' AS desde, DATE '2023-12-31' AS hasta, count(*) AS registros
FROM {JOINED}
WHERE {DATE} BETWEEN DATE '2023-01-01' AND DATE '2023-12-31'
HAVING count(*) > 0
"""


def empty_period_guard(spark: SparkSession, tables_dir: str,
                       desde: dt.date = dt.date(2023, 1, 1),
                       hasta: dt.date = dt.date(2023, 12, 31)) -> DataFrame:
    """One row (desde, hasta, registros) when a report is due for the period, else none."""
    ventas, clientes, productos = sales_tables(spark, tables_dir)
    pairs = metrics.pair_sums(ventas, where=period.in_range(period.sale_date(), desde, hasta))
    n = metrics.joined_pair_sums(pairs, clientes, productos).agg(
        F.coalesce(F.sum("filas"), F.lit(0)).cast("bigint").alias("registros"))
    return n.where(F.col("registros") > 0).select(
        F.lit(desde).alias("desde"), F.lit(hasta).alias("hasta"), "registros")


SALES_REPORT_COMPACT_SQL = f"""
SELECT {DATE} AS fecha, c.nombre AS cliente, p.nombre AS producto, v.monto_total
FROM {JOINED} CROSS JOIN {PERIOD} b
WHERE {DATE} BETWEEN b.lo AND b.hi
ORDER BY fecha DESC
"""

# Sort keys of the reports: newest first, the other columns only spread a busy
# day over several range partitions (rows of one date may come in any order).
COMPACT_ORDER = ("fecha", "cliente", "producto", "monto_total")
DETAILED_ORDER = ("fecha", "venta_id", "cliente", "producto", "cantidad", "monto_total")


def report_order(cols: tuple[str, ...]) -> list:
    return [F.col(cols[0]).desc()] + [F.col(c).asc_nulls_first() for c in cols[1:]]


def sales_report_compact_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    j, _, _ = _report_rows(spark, tables_dir)
    return j.select("fecha", "cliente", "producto", "monto_total")


def sales_report_compact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compact report rows (fecha, cliente, producto, monto_total), newest first."""
    return sales_report_compact_rows(spark, tables_dir).orderBy(*report_order(COMPACT_ORDER))


SALES_REPORT_DETAILED_SQL = f"""
SELECT v.venta_id, {DATE} AS fecha, c.nombre AS cliente, p.nombre AS producto, v.cantidad, v.monto_total
FROM {JOINED} CROSS JOIN {PERIOD} b
WHERE {DATE} BETWEEN b.lo AND b.hi
ORDER BY fecha DESC
"""


def sales_report_detailed_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    j, _, _ = _report_rows(spark, tables_dir)
    return j.select("venta_id", "fecha", "cliente", "producto", "cantidad", "monto_total")


def sales_report_detailed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Detailed report rows (id, date, customer, product, quantity, amount), newest first."""
    return sales_report_detailed_rows(spark, tables_dir).orderBy(*report_order(DETAILED_ORDER))


def sort_sales_by_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Detailed report rows with their position 1..n, newest first."""
    rows = sales_report_detailed_rows(spark, tables_dir)
    ranked = with_positions(rows, report_order(DETAILED_ORDER))
    return ranked.select("pos", "venta_id", "fecha", "cliente", "producto", "cantidad", "monto_total")


# ---------------------------------------------------------------- metrics

_JOINED_IN_PERIOD = f"{JOINED} CROSS JOIN {PERIOD} b WHERE {DATE} BETWEEN b.lo AND b.hi"

TOTAL_REVENUE_SQL = f"""
SELECT CAST(coalesce(sum(v.monto_total), 0) AS DECIMAL(22,2)) AS total FROM {_JOINED_IN_PERIOD}
"""

SALES_COUNT_SQL = f"SELECT count(*) AS registros FROM {_JOINED_IN_PERIOD}"

REVENUE_BY_PRODUCT_SQL = f"""
SELECT p.nombre AS producto, CAST(coalesce(sum(v.monto_total), 0) AS DECIMAL(22,2)) AS monto
FROM {_JOINED_IN_PERIOD} AND p.nombre IS NOT NULL GROUP BY p.nombre
"""

REVENUE_BY_CUSTOMER_SQL = f"""
SELECT c.nombre AS cliente, CAST(coalesce(sum(v.monto_total), 0) AS DECIMAL(22,2)) AS monto
FROM {_JOINED_IN_PERIOD} AND c.nombre IS NOT NULL GROUP BY c.nombre
"""

TOP_PRODUCT_SQL = f"""
WITH r AS ({REVENUE_BY_PRODUCT_SQL}), t AS (SELECT * FROM r ORDER BY monto DESC, producto LIMIT 1)
SELECT t.producto AS producto_top, t.monto AS monto_producto FROM (SELECT 1) one LEFT JOIN t ON true
"""

TOP_CUSTOMER_SQL = f"""
WITH r AS ({REVENUE_BY_CUSTOMER_SQL}), t AS (SELECT * FROM r ORDER BY monto DESC, cliente LIMIT 1)
SELECT t.cliente AS cliente_top, t.monto AS monto_cliente FROM (SELECT 1) one LEFT JOIN t ON true
"""


def _joined_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    ventas, clientes, productos = sales_tables(spark, tables_dir)
    return metrics.joined_pair_sums(metrics.pair_sums(ventas), clientes, productos)


def total_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sum of stored amounts over the report's joined sales (0.00 when none)."""
    return _joined_pairs(spark, tables_dir).agg(F.coalesce(F.sum("monto"), F.lit(0)).cast("decimal(22,2)").alias("total"))


def sales_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of joined sales in the detected period."""
    return _joined_pairs(spark, tables_dir).agg(F.coalesce(F.sum("filas"), F.lit(0)).cast("bigint").alias("registros"))


def revenue_by_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored amount per product name over the report's joined sales."""
    return metrics.revenue_by_name(_joined_pairs(spark, tables_dir), "producto", "producto")


def revenue_by_customer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored amount per customer name over the report's joined sales."""
    return metrics.revenue_by_name(_joined_pairs(spark, tables_dir), "cliente", "cliente")


def top_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Best product name by stored amount, ties to the smallest name."""
    return metrics.top_name(revenue_by_product(spark, tables_dir), "producto", "producto_top", "monto_producto")


def top_customer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Best customer name by stored amount, ties to the smallest name."""
    return metrics.top_name(revenue_by_customer(spark, tables_dir), "cliente", "cliente_top", "monto_cliente")


def _metrics_sql(extra_where: str = "", bounds: str = PERIOD) -> str:
    return f"""
WITH b AS {bounds},
j AS (SELECT c.nombre AS cliente, p.nombre AS producto, v.monto_total
      FROM {JOINED} CROSS JOIN b WHERE {DATE} BETWEEN b.lo AND b.hi {extra_where}),
rp AS (SELECT producto, coalesce(sum(monto_total), 0) AS m FROM j WHERE producto IS NOT NULL GROUP BY producto),
rc AS (SELECT cliente, coalesce(sum(monto_total), 0) AS m FROM j WHERE cliente IS NOT NULL GROUP BY cliente),
tp AS (SELECT * FROM rp ORDER BY m DESC, producto LIMIT 1),
tc AS (SELECT * FROM rc ORDER BY m DESC, cliente LIMIT 1),
t AS (SELECT count(*) AS registros, coalesce(sum(monto_total), 0) AS total FROM j)
SELECT b.lo AS fecha_min, b.hi AS fecha_max, t.registros, CAST(t.total AS DECIMAL(22,2)) AS total,
       tp.producto AS producto_top, CAST(tp.m AS DECIMAL(22,2)) AS monto_producto,
       tc.cliente AS cliente_top, CAST(tc.m AS DECIMAL(22,2)) AS monto_cliente
FROM b CROSS JOIN t LEFT JOIN tp ON true LEFT JOIN tc ON true
WHERE t.registros > 0
"""


SALES_METRICS_SQL = _metrics_sql()

PERIOD_SALES_METRICS_SQL = _metrics_sql(
    bounds="(SELECT DATE '2024-01-01' AS lo, DATE '2024-12-31' AS hi)")


METRICS_DDL = ("fecha_min date, fecha_max date, registros bigint, total decimal(22,2), "
               "producto_top string, monto_producto decimal(22,2), cliente_top string, "
               "monto_cliente decimal(22,2)")


def sales_metrics_frame(ventas: DataFrame, clientes: DataFrame, productos: DataFrame) -> DataFrame:
    """The report's headline row over given tables; no row when nothing joins."""
    lo, hi = period.detected_bounds(ventas)
    m = metrics.report_metrics(ventas, clientes, productos)
    return m.where(F.col("registros") > 0).select(
        lo.alias("fecha_min"), hi.alias("fecha_max"), *metrics.METRIC_COLUMNS)


def sales_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Period, number of sales, total billed, top product and top customer in one row."""
    return sales_metrics_frame(*sales_tables(spark, tables_dir))


def period_sales_metrics(spark: SparkSession, tables_dir: str,
                         desde: dt.date = dt.date(2024, 1, 1),
                         hasta: dt.date = dt.date(2024, 12, 31)) -> DataFrame:
    """The headline row for a caller-chosen period instead of the detected one."""
    ventas, clientes, productos = sales_tables(spark, tables_dir)
    m = metrics.report_metrics(ventas, clientes, productos,
                               where=period.in_range(period.sale_date(), desde, hasta))
    return m.where(F.col("registros") > 0).select(
        F.lit(desde).alias("fecha_min"), F.lit(hasta).alias("fecha_max"), *metrics.METRIC_COLUMNS)


SALES_METRICS_BY_MONTH_SQL = f"""
WITH b AS (SELECT date_trunc('month', CAST(fecha AS DATE))::DATE AS mes,
                  min(CAST(fecha AS DATE)) AS lo, max(CAST(fecha AS DATE)) AS hi
           FROM ventas WHERE fecha IS NOT NULL GROUP BY 1),
j AS (SELECT date_trunc('month', {DATE})::DATE AS mes, c.nombre AS cliente, p.nombre AS producto, v.monto_total
      FROM {JOINED} WHERE v.fecha IS NOT NULL),
rp AS (SELECT mes, producto, coalesce(sum(monto_total), 0) AS m FROM j WHERE producto IS NOT NULL GROUP BY 1, 2),
rc AS (SELECT mes, cliente, coalesce(sum(monto_total), 0) AS m FROM j WHERE cliente IS NOT NULL GROUP BY 1, 2),
tp AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY mes ORDER BY m DESC, producto) AS k FROM rp) WHERE k = 1),
tc AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY mes ORDER BY m DESC, cliente) AS k FROM rc) WHERE k = 1),
t AS (SELECT mes, count(*) AS registros, coalesce(sum(monto_total), 0) AS total FROM j GROUP BY mes)
SELECT t.mes, b.lo AS fecha_min, b.hi AS fecha_max, t.registros, CAST(t.total AS DECIMAL(22,2)) AS total,
       tp.producto AS producto_top, CAST(tp.m AS DECIMAL(22,2)) AS monto_producto,
       tc.cliente AS cliente_top, CAST(tc.m AS DECIMAL(22,2)) AS monto_cliente
FROM t JOIN b USING (mes) LEFT JOIN tp USING (mes) LEFT JOIN tc USING (mes)
"""


def monthly_metrics_frame(ventas: DataFrame, clientes: DataFrame, productos: DataFrame) -> DataFrame:
    """Headline numbers per calendar month of sale date; months with joined rows only."""
    key = metrics.month_key()
    m = metrics.report_metrics(ventas, clientes, productos, by=key)
    bounds = (
        ventas.where(F.col("fecha").isNotNull())
        .select(key["mes"].alias("mes"), period.sale_date().alias("d"))
        .groupBy("mes").agg(F.min("d").alias("fecha_min"), F.max("d").alias("fecha_max"))
    )
    return m.join(bounds, "mes").select("mes", "fecha_min", "fecha_max", *metrics.METRIC_COLUMNS)


def sales_metrics_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The headline numbers for every calendar month, in one job."""
    return monthly_metrics_frame(*sales_tables(spark, tables_dir))


# ---------------------------------------------------------------- categories

CATEGORY_SUMMARY_SQL = f"""
SELECT p.categoria, CAST(sum(v.monto_total) AS DECIMAL(22,2)) AS total_ventas,
       count(*) AS total_transacciones, {exact_mean_sql('v.monto_total')} AS promedio_venta
FROM ventas v JOIN productos p ON v.producto_id = p.producto_id
GROUP BY p.categoria
"""


def category_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per category: total amount, number of sales and exact average, over all sales with a product."""
    return metrics.category_summary(read_table(spark, tables_dir, "ventas"),
                                    read_table(spark, tables_dir, "productos"))


CATEGORY_SUMMARY_BY_MONTH_SQL = f"""
SELECT date_trunc('month', {DATE})::DATE AS mes, p.categoria,
       CAST(sum(v.monto_total) AS DECIMAL(22,2)) AS total_ventas,
       count(*) AS total_transacciones, {exact_mean_sql('v.monto_total')} AS promedio_venta
FROM ventas v JOIN productos p ON v.producto_id = p.producto_id
GROUP BY 1, 2
"""


def category_summary_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The category summary per calendar month of sale date (NULL dates form a NULL month)."""
    return metrics.category_summary(read_table(spark, tables_dir, "ventas"),
                                    read_table(spark, tables_dir, "productos"),
                                    by=metrics.month_key()).select(
        "mes", "categoria", "total_ventas", "total_transacciones", "promedio_venta")


SORT_CATEGORIES_BY_REVENUE_SQL = f"""
SELECT row_number() OVER (ORDER BY total_ventas DESC NULLS FIRST, categoria ASC NULLS FIRST) AS pos, *
FROM ({CATEGORY_SUMMARY_SQL})
"""


def sort_categories_by_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Category summary ordered by total, largest first (NULL totals first), with positions."""
    summary = category_summary(spark, tables_dir)
    ranked = with_positions(summary, [F.col("total_ventas").desc_nulls_first(),
                                      F.col("categoria").asc_nulls_first()])
    return ranked.select("pos", "categoria", "total_ventas", "total_transacciones", "promedio_venta")


ROUNDED_AVERAGE_SQL = f"SELECT {exact_mean_sql('monto_total')} AS promedio FROM ventas"


def rounded_average(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Average stored sale amount over all sales, rounded once to two places."""
    return read_table(spark, tables_dir, "ventas").agg(
        metrics.rounded_mean("monto_total").alias("promedio"))


# ---------------------------------------------------------------- text

FORMAT_DATES_SQL = """
SELECT DISTINCT CAST(fecha AS DATE) AS fecha,
       strftime(CAST(fecha AS DATE), '%Y%m%d') AS compacta,
       strftime(CAST(fecha AS DATE), '%d/%m/%Y') AS larga,
       strftime(CAST(fecha AS DATE), '%d-%m-%Y') AS guiones
FROM ventas WHERE fecha IS NOT NULL
"""


def format_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct sale date in the three report styles."""
    d = read_table(spark, tables_dir, "ventas").where(F.col("fecha").isNotNull()).select(
        period.sale_date().alias("fecha")).distinct()
    return d.select("fecha", formats.compact_date("fecha").alias("compacta"),
                    formats.long_date("fecha").alias("larga"),
                    formats.dashed_date("fecha").alias("guiones"))


FORMAT_CURRENCY_SQL = f"""
SELECT categoria, CASE WHEN total_ventas IS NULL THEN NULL ELSE {money_text_sql('total_ventas')} END AS texto
FROM ({CATEGORY_SUMMARY_SQL})
"""


def format_currency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Category totals rendered as money text ('Gs. 1,865,000')."""
    return category_summary(spark, tables_dir).select(
        "categoria", formats.format_currency("total_ventas").alias("texto"))


REPORT_NAMES_SQL = """
WITH m AS (SELECT date_trunc('month', CAST(fecha AS DATE))::DATE AS mes,
                  min(CAST(fecha AS DATE)) AS lo, max(CAST(fecha AS DATE)) AS hi
           FROM ventas WHERE fecha IS NOT NULL GROUP BY 1)
SELECT mes, 'reporte_ventas_' || strftime(lo, '%Y%m%d') || '_' || strftime(hi, '%Y%m%d') || '.xlsx' AS archivo,
       'REPORTE VENTAS ' || strftime(lo, '%d-%m-%Y') || ' al ' || strftime(hi, '%d-%m-%Y') AS asunto
FROM m
"""


def report_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per month with sales: the report file name and email subject of its period."""
    ventas = read_table(spark, tables_dir, "ventas").where(F.col("fecha").isNotNull())
    m = period.date_range(ventas.withColumn("mes", metrics.month_key()["mes"]), by=("mes",))
    return m.select("mes", formats.report_file_name("fecha_min", "fecha_max").alias("archivo"),
                    formats.report_subject("fecha_min", "fecha_max").alias("asunto"))


SUMMARY_GENERATED = dt.datetime(2024, 3, 5, 14, 7)

_NL = "chr(10)"
SUMMARY_TEXT_SQL = f"""
WITH m AS ({SALES_METRICS_SQL})
SELECT {_NL} || 'REPORTE DE VENTAS - RESUMEN' || {_NL} || repeat('=', 26) || {_NL} || {_NL}
    || 'FECHA GENERACIÓN: 05/03/2024 14:07' || {_NL}
    || 'PERÍODO ANALIZADO: ' || strftime(fecha_min, '%d/%m/%Y') || ' al ' || strftime(fecha_max, '%d/%m/%Y') || {_NL}
    || {_NL} || 'MÉTRICAS PRINCIPALES' || {_NL} || repeat('-', 20) || {_NL}
    || '* TOTAL FACTURADO: ' || {money_text_sql('total')} || {_NL}
    || '* PRODUCTO DESTACADO: ' || coalesce(producto_top, 'N/D') || ' ('
    || coalesce({money_text_sql('monto_producto')}, 'N/D') || ')' || {_NL}
    || '* CLIENTE DESTACADO: ' || coalesce(cliente_top, 'N/D') || ' ('
    || coalesce({money_text_sql('monto_cliente')}, 'N/D') || ')' || {_NL}
    || {_NL} || 'TOTAL VENTAS ANALIZADAS: ' || CAST(registros AS VARCHAR) || {_NL}
    || {_NL} || 'Se adjunta el reporte detallado en formato Excel.' || {_NL} AS body
FROM m
"""


def summary_text(spark: SparkSession, tables_dir: str,
                 generado: dt.datetime = SUMMARY_GENERATED) -> DataFrame:
    """The metrics as the email body, one string per report."""
    m = sales_metrics(spark, tables_dir)
    return m.select(formats.email_body(formats.generated_at(generado)).alias("body"))


# ---------------------------------------------------------------- lost sales

ORPHAN_REASONS = ("cliente_nulo", "cliente_inexistente", "producto_nulo",
                  "producto_inexistente", "fecha_nula", "incluida")

ORPHAN_SALES_IMPACT_SQL = """
WITH r AS (
  SELECT CASE WHEN v.cliente_id IS NULL THEN 'cliente_nulo'
              WHEN NOT EXISTS (SELECT 1 FROM clientes c WHERE c.cliente_id = v.cliente_id) THEN 'cliente_inexistente'
              WHEN v.producto_id IS NULL THEN 'producto_nulo'
              WHEN NOT EXISTS (SELECT 1 FROM productos p WHERE p.producto_id = v.producto_id) THEN 'producto_inexistente'
              WHEN v.fecha IS NULL THEN 'fecha_nula'
              ELSE 'incluida' END AS motivo, v.monto_total
  FROM ventas v),
m(motivo) AS (VALUES ('cliente_nulo'), ('cliente_inexistente'), ('producto_nulo'),
                     ('producto_inexistente'), ('fecha_nula'), ('incluida'))
SELECT m.motivo, count(r.motivo) AS filas, CAST(coalesce(sum(r.monto_total), 0) AS DECIMAL(22,2)) AS monto
FROM m LEFT JOIN r ON m.motivo = r.motivo GROUP BY m.motivo
"""


def orphan_sales_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Why sales never reach the report, with their count and money, by first reason."""
    ventas, clientes, productos = sales_tables(spark, tables_dir)
    # Distinct keys of each dimension: a repeated dimension row must not
    # multiply the sale, so the existence test joins against distinct ids.
    # By hash, a task holds these ids, not the sales of a busy customer.
    cust = clientes.select(F.col("cliente_id").alias("c_id"), F.lit(True).alias("c_ok")).distinct().hint("shuffle_hash")
    prod = productos.select(F.col("producto_id").alias("p_id"), F.lit(True).alias("p_ok")).distinct()
    tagged = (
        ventas.select("cliente_id", "producto_id", "fecha", "monto_total")
        .join(cust, F.col("cliente_id") == F.col("c_id"), "left")
        .join(prod, F.col("producto_id") == F.col("p_id"), "left")
        .select(
            F.when(F.col("cliente_id").isNull(), "cliente_nulo")
            .when(F.col("c_ok").isNull(), "cliente_inexistente")
            .when(F.col("producto_id").isNull(), "producto_nulo")
            .when(F.col("p_ok").isNull(), "producto_inexistente")
            .when(F.col("fecha").isNull(), "fecha_nula")
            .otherwise("incluida").alias("motivo"),
            "monto_total",
        )
        .groupBy("motivo")
        .agg(F.count(F.lit(1)).alias("filas"), F.sum("monto_total").alias("monto"))
    )
    reasons = spark.createDataFrame([(r,) for r in ORPHAN_REASONS], "motivo string")
    return reasons.join(tagged, "motivo", "left").select(
        "motivo",
        F.coalesce(F.col("filas"), F.lit(0).cast("bigint")).alias("filas"),
        F.coalesce(F.col("monto"), F.lit(0)).cast("decimal(22,2)").alias("monto"),
    )


# ---------------------------------------------------------------- sketches

def approx_distinct_customers_by_month(spark: SparkSession, tables_dir: str,
                                       rsd: float = 0.01) -> DataFrame:
    """Per month: exact row count and a HyperLogLog++ estimate of distinct customers.

    The sketch merges map-side, so each month costs a few kilobytes of state
    whatever its size; ``rsd`` 0.01 keeps the estimate well inside 5%.
    """
    v = read_table(spark, tables_dir, "ventas").where(F.col("fecha").isNotNull())
    return v.groupBy(metrics.month_key()["mes"].alias("mes")).agg(
        F.count(F.lit(1)).alias("filas"),
        F.approx_count_distinct("cliente_id", rsd).cast("double").alias("clientes"),
    )


def approx_ticket_quantiles(spark: SparkSession, tables_dir: str,
                            accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile sale amount per product category.

    ``percentile_approx`` keeps a mergeable quantile summary per group (error
    about 1/accuracy of the rank), so a large category never gathers its
    values into one task.
    """
    j = joins.sales_product_join(read_table(spark, tables_dir, "ventas"),
                                 read_table(spark, tables_dir, "productos"))
    return j.groupBy("categoria").agg(
        F.count("monto_total").alias("filas"),
        F.percentile_approx("monto_total", 0.5, accuracy).cast("decimal(12,2)").alias("p50"),
        F.percentile_approx("monto_total", 0.9, accuracy).cast("decimal(12,2)").alias("p90"),
    )


# ---------------------------------------------------------------- pricing

DISCOUNT_BY_CATEGORY_SQL = """
WITH j AS (
  SELECT p.categoria, v.monto_total, CAST(v.cantidad * p.precio AS DECIMAL(21,2)) AS lista
  FROM ventas v JOIN productos p ON v.producto_id = p.producto_id
  WHERE v.cantidad IS NOT NULL AND p.precio IS NOT NULL AND v.monto_total IS NOT NULL)
SELECT categoria, count(*) AS filas,
       count(*) FILTER (WHERE monto_total < lista) AS con_descuento,
       count(*) FILTER (WHERE monto_total > lista) AS sobre_lista,
       CAST(coalesce(sum(lista - monto_total) FILTER (WHERE monto_total < lista), 0) AS DECIMAL(22,2)) AS descuento
FROM j GROUP BY categoria
"""


def discount_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per category: sales comparable with the list price, how many were sold below
    or above it, and the total discount given (list total minus stored amount)."""
    j = joins.sales_product_join(read_table(spark, tables_dir, "ventas"),
                                 read_table(spark, tables_dir, "productos"))
    j = j.where(F.col("cantidad").isNotNull() & F.col("precio").isNotNull()
                & F.col("monto_total").isNotNull())
    lista, monto = joins.line_total(), F.col("monto_total")
    below = monto < lista
    return j.groupBy("categoria").agg(
        F.count(F.lit(1)).alias("filas"),
        F.count_if(below).alias("con_descuento"),
        F.count_if(monto > lista).alias("sobre_lista"),
        F.coalesce(F.sum(F.when(below, lista - monto)), F.lit(0)).cast("decimal(22,2)").alias("descuento"),
    )
