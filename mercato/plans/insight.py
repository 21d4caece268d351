"""Jobs that explain the report's numbers: what is counted twice, what price changes did, who is active."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.operators import load
from mercato.operators.period import sale_date
from mercato.plans.loading import PRODUCT_HISTORY_SQL, PRODUCT_COLUMNS
from mercato.schema import VENTAS
from mercato.sinks.tables import publish
from mercato.sources.tables import read_table, sales_tables

DOUBLE_COUNTED_SALES_SQL = """
WITH v AS (SELECT *, row_number() OVER (PARTITION BY venta_id, cliente_id, producto_id, fecha, cantidad, monto_total) AS copia
           FROM ventas WHERE fecha IS NOT NULL),
c AS (SELECT cliente_id, row_number() OVER (PARTITION BY cliente_id) AS c FROM clientes),
p AS (SELECT producto_id, row_number() OVER (PARTITION BY producto_id) AS p FROM productos),
j AS (SELECT CASE WHEN p > 1 THEN 'producto_repetido' WHEN c > 1 THEN 'cliente_repetido'
                  WHEN copia > 1 THEN 'venta_repetida' ELSE 'una_vez' END AS motivo, monto_total
      FROM v JOIN c USING (cliente_id) JOIN p USING (producto_id))
SELECT m.motivo, count(j.motivo) AS filas, CAST(coalesce(sum(monto_total), 0) AS DECIMAL(22,2)) AS monto
FROM (VALUES ('una_vez'), ('venta_repetida'), ('cliente_repetido'), ('producto_repetido')) m(motivo) LEFT JOIN j USING (motivo)
GROUP BY m.motivo
"""


def double_counted_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many of the report's rows, and how much money, are there because a sale, customer or product is stored repeatedly.

    Sales are reduced to one row per customer and product before the joins; a key
    that is stored k times multiplies their sums by k, as it does the rows.
    """
    ventas, clientes, productos = sales_tables(spark, tables_dir)
    usable = F.col("fecha").isNotNull() & F.col("cliente_id").isNotNull() & F.col("producto_id").isNotNull()
    distinct = ventas.where(usable).groupBy(*VENTAS.columns).agg(F.count(F.lit(1)).alias("n"))
    amount = F.coalesce("monto_total", F.lit(0).cast("decimal(12,2)"))
    pairs = distinct.groupBy("cliente_id", "producto_id").agg(
        F.count(F.lit(1)).alias("filas_1"), F.sum(amount).alias("monto_1"),
        F.sum("n").alias("filas_n"), F.sum(amount * F.col("n").cast("decimal(10,0)")).alias("monto_n"))
    copies = [t.groupBy(key).agg(F.count(F.lit(1)).cast("decimal(10,0)").alias(n)) for t, key, n in ((clientes, "cliente_id", "c"), (productos, "producto_id", "p"))]
    joined = pairs.join(copies[0], "cliente_id").join(copies[1], "producto_id")

    def sums(kind: str, money: str) -> list:
        one, every, c, p = F.col(f"{kind}_1"), F.col(f"{kind}_n"), F.col("c"), F.col("p")
        return [F.coalesce(F.sum(x.cast("decimal(30,2)")), F.lit(0)).cast(money)
                for x in (one, every - one, every * (c - 1), every * (c * (p - 1)).cast("decimal(10,0)"))]

    reasons = ("una_vez", "venta_repetida", "cliente_repetido", "producto_repetido")
    rows = [F.struct(F.lit(r).alias("motivo"), n.alias("filas"), m.alias("monto"))
            for r, n, m in zip(reasons, sums("filas", "bigint"), sums("monto", "decimal(22,2)"))]
    return joined.agg(F.array(*rows).alias("rows")).select(F.inline("rows"))


SALES_BY_PRODUCT_VERSION_SQL = f"""
WITH h AS (SELECT row_number() OVER () AS k, * FROM ({PRODUCT_HISTORY_SQL})),
own AS (SELECT * FROM h WHERE producto_id IN (SELECT producto_id FROM h WHERE lote IS NOT NULL))
SELECT h.producto_id, h.lote, h.desde, h.hasta, h.precio, count(v.fecha) AS ventas,
       CAST(coalesce(sum(v.cantidad), 0) AS BIGINT) AS unidades, CAST(coalesce(sum(v.monto_total), 0) AS DECIMAL(22,2)) AS monto,
       CAST(coalesce(sum(v.cantidad * h.precio), 0) AS DECIMAL(31,2)) AS monto_lista
FROM own h LEFT JOIN ventas v ON v.producto_id = h.producto_id AND v.fecha IS NOT NULL
     AND (h.desde IS NULL OR v.fecha >= h.desde) AND (h.hasta IS NULL OR v.fecha < h.hasta)
GROUP BY h.k, h.producto_id, h.lote, h.desde, h.hasta, h.precio
"""


def sales_by_product_version(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales, units and money under each version of the products that were ever changed, also at the list price of the time.

    Sales are summed up per product and time first, so a product's versions meet
    times, not sales.
    """
    lotes = read_table(spark, tables_dir, "productos_lote")
    history = load.batch_history(read_table(spark, tables_dir, "productos").select(*PRODUCT_COLUMNS), lotes, "lote", "producto_id", "recibido")
    # Stored with a number for each row, since repeated products have equal versions.
    history = history.select("producto_id", "lote", "desde", "hasta", "precio", F.monotonically_increasing_id().alias("k")).checkpoint()
    changed = history.where(F.col("lote").isNotNull()).select("producto_id").distinct()
    versions = history.join(changed, "producto_id", "left_semi")
    sold = read_table(spark, tables_dir, "ventas").where(F.col("fecha").isNotNull() & F.col("producto_id").isNotNull()).groupBy("producto_id", "fecha").agg(
        F.count(F.lit(1)).alias("n"), F.sum("cantidad").alias("u"), F.sum("monto_total").alias("m"))
    v, s = versions.alias("v"), sold.alias("s")
    at = F.col("s.fecha")
    held = (F.col("desde").isNull() | (at >= F.col("desde"))) & (F.col("hasta").isNull() | (at < F.col("hasta")))
    sums = v.join(s, (F.col("v.producto_id") == F.col("s.producto_id")) & held, "left").groupBy(
        "k", "v.producto_id", "lote", "desde", "hasta", "precio").agg(F.sum("n").alias("n"), F.sum("u").alias("u"), F.sum("m").alias("m"))
    zero = F.lit(0)
    return sums.select(
        "producto_id", "lote", "desde", "hasta", "precio", F.coalesce("n", zero).cast("bigint").alias("ventas"),
        F.coalesce("u", zero).cast("bigint").alias("unidades"), F.coalesce("m", zero).cast("decimal(22,2)").alias("monto"),
        F.coalesce(F.col("u").cast("decimal(20,0)") * F.col("precio"), zero).cast("decimal(31,2)").alias("monto_lista"))


BLOCK = 32  # days whose sketches are merged once for all periods
SKETCH_BITS = 13  # 8 kB a day at most; a standard error of 1.1 %


def daily_customers(ventas: DataFrame) -> DataFrame:
    """(fecha, filas, clientes) per day with sales: rows, and a mergeable sketch of the distinct customers."""
    return ventas.where(F.col("fecha").isNotNull()).groupBy(sale_date().alias("fecha")).agg(
        F.count(F.lit(1)).alias("filas"), F.hll_sketch_agg("cliente_id", SKETCH_BITS).alias("clientes"))


def customers_in_periods(daily: DataFrame, periods: DataFrame) -> DataFrame:
    """``periods`` (fecha, desde) with filas and clientes of the days from desde to fecha, from daily summaries alone.

    A period is made of whole blocks of days and the single days at its ends, so
    a year takes about 70 merges, however many sales it has.
    """
    day = F.unix_date("fecha").cast("bigint")
    days = daily.select(F.lit(1).alias("size"), day.alias("at"), "filas", "clientes")
    blocks = days.groupBy(F.floor(F.col("at") / BLOCK).alias("at")).agg(F.sum("filas").alias("filas"), F.hll_union_agg("clientes").alias("clientes"))
    parts = days.union(blocks.select(F.lit(BLOCK), "at", "filas", "clientes"))

    def numbers(size: int, first: F.Column, last: F.Column) -> F.Column:
        made = F.transform(F.sequence(first, last), lambda k: F.struct(F.lit(size).alias("size"), k.alias("at")))
        return F.when(first <= last, made).otherwise(F.array().cast("array<struct<size:int,at:bigint>>"))

    first, last = F.unix_date("desde").cast("bigint"), day
    low, high = F.ceil(first / BLOCK), F.floor((last + 1) / BLOCK)  # whole blocks: low to high - 1
    pieces = F.when(low < high, F.concat(numbers(1, first, low * BLOCK - 1), numbers(BLOCK, low, high - 1), numbers(1, high * BLOCK, last))).otherwise(
        numbers(1, first, last))
    return periods.select("fecha", "desde", F.inline(pieces)).join(parts, ["size", "at"]).groupBy("fecha", "desde").agg(
        F.sum("filas").alias("filas"), F.hll_sketch_estimate(F.hll_union_agg("clientes")).cast("double").alias("clientes"))


def active_customers_by_day(spark: SparkSession, tables_dir: str, days: int = 365, table: str = "clientes_por_dia") -> DataFrame:
    """Rows and distinct customers (approximately) in the year up to each day with sales.

    The daily summaries are published as ``table``; :func:`customers_in_periods`
    answers any other period from them.
    """
    daily = publish(daily_customers(read_table(spark, tables_dir, "ventas")), table)
    periods = daily.select("fecha", F.date_sub("fecha", days - 1).alias("desde"))
    return customers_in_periods(daily, periods).select("fecha", "filas", "clientes")
