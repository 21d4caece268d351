"""A daily sales summary, corrected as files arrive, from which the report of any period follows.

For each day the summary has one row in all, one per product name and one per
customer name.  The stored sales are summed up once.  Each arriving batch of files
(:mod:`mercato.streaming.incremental_load`) touches some days: those of its own
rows, those of the versions it replaces, and those of copies that now count in
their place.  Only these days are summed up again, from the rows of the files that
are current now, and get a new version; readers take each day's latest.  So late,
replaced and repeated files and restarts leave the same summary as a computation
from scratch.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from mercato.operators import joins
from mercato.operators.period import in_range
from mercato.schema import VENTAS
from mercato.streaming import incremental_load
from mercato.streaming.state import has_committed, read_committed, write_attempt

STORED = "resumen_inicial"
DAYS = "resumen_archivos"
COLUMNS = ("fecha", "tipo", "nombre", "registros", "monto")


def summarise(ventas: DataFrame, clientes: DataFrame, productos: DataFrame) -> DataFrame:
    """(fecha, tipo, nombre, registros, monto) of joined sales: per day in all, per product name and per customer name."""
    # Hardly a customer buys a product twice a day, so summing up before the joins would only move all sales once more.
    joined = joins.star_join(ventas.where(F.col("fecha").isNotNull()), clientes, productos)
    sums = joined.groupingSets([["fecha"], ["fecha", "producto"], ["fecha", "cliente"]], "fecha", "producto", "cliente").agg(
        F.count(F.lit(1)).alias("registros"), F.sum("monto_total").alias("monto"), F.grouping("producto").alias("gp"), F.grouping("cliente").alias("gc"))
    tipo = F.when(F.col("gp") + F.col("gc") == 2, "total").when(F.col("gp") == 0, "producto").otherwise("cliente")
    name = F.when(tipo == "total", "").otherwise(F.coalesce("producto", "cliente"))
    return sums.select("fecha", tipo.alias("tipo"), name.alias("nombre"), "registros", _money("monto")).where(F.col("nombre").isNotNull())


def _money(monto: str) -> F.Column:
    return F.coalesce(F.col(monto), F.lit(0)).cast("decimal(22,2)").alias("monto")


def touched_days(spark: SparkSession, state_dir: str, arrived: DataFrame) -> DataFrame:
    """The days (fecha) whose sales the files ``arrived`` (archivo_id) may change."""
    register = read_committed(spark, state_dir, incremental_load.REGISTER).select("archivo_id", "ruta", "firma")
    paths = register.join(arrived, "archivo_id", "left_semi").select("ruta").distinct()
    contents = register.join(paths, "ruta", "left_semi").select("firma").distinct()
    files = register.join(contents, "firma", "left_semi").select("archivo_id")
    rows = read_committed(spark, state_dir, incremental_load.ROWS)
    return rows.join(files, "archivo_id", "left_semi").select(F.to_date("fecha").alias("fecha")).where(F.col("fecha").isNotNull()).distinct()


def process_batch(batch: DataFrame, batch_id: int, state_dir: str, clientes: DataFrame, productos: DataFrame) -> None:
    """Load one micro-batch of files and correct the days it touches (idempotent per batch id)."""
    spark = batch.sparkSession
    incremental_load.process_batch(batch, batch_id, state_dir)
    days = touched_days(spark, state_dir, batch.select("archivo_id")).checkpoint()
    sales = incremental_load.current_rows(spark, state_dir).join(F.broadcast(days), "fecha", "left_semi").select(*VENTAS.columns)
    # A day that lost all its rows still gets a version: an empty one.
    empty = days.select("fecha", F.lit("total").alias("tipo"), F.lit("").alias("nombre"), F.lit(0).cast("bigint").alias("registros"),
                        F.lit(0).cast("decimal(22,2)").alias("monto"))
    rows = summarise(sales, clientes, productos).union(empty)
    write_attempt(rows.withColumn("version", F.lit(batch_id)), state_dir, DAYS, batch_id)


def start(files_stream: DataFrame, state_dir: str, checkpoint: str, ventas: DataFrame, clientes: DataFrame, productos: DataFrame,
          available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Start or go on with the summary of ``ventas`` and the files of ``files_stream``."""
    if not has_committed(ventas.sparkSession, state_dir, STORED):
        write_attempt(summarise(ventas, clientes, productos), state_dir, STORED, 0)
    writer = (
        files_stream.writeStream
        .foreachBatch(lambda df, batch_id: process_batch(df, batch_id, state_dir, clientes, productos))
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time or "1 minute")
    return writer.start()


def daily_summary(spark: SparkSession, state_dir: str) -> DataFrame:
    """The summary over the stored sales and every file seen so far; days without joined rows are left out."""
    rows = read_committed(spark, state_dir, STORED)
    if has_committed(spark, state_dir, DAYS):
        versions = read_committed(spark, state_dir, DAYS)
        # One row per calendar day.
        latest = F.broadcast(versions.groupBy("fecha").agg(F.max("version").alias("version")))
        rows = rows.union(versions.join(latest, ["fecha", "version"], "left_semi").select(*COLUMNS))
    return rows.groupBy("fecha", "tipo", "nombre").agg(F.sum("registros").alias("registros"), F.sum("monto").alias("monto")).where(
        F.col("registros") > 0).select("fecha", "tipo", "nombre", "registros", _money("monto"))


def period_metrics(summary: DataFrame, desde: dt.date, hasta: dt.date) -> DataFrame:
    """The report's headline row for a period, from the summary alone; no row if no sale joins."""
    own = summary.where(in_range(F.col("fecha"), desde, hasta)).groupBy("tipo", "nombre").agg(
        F.sum("registros").alias("registros"), F.sum("monto").alias("monto"))

    def top(tipo: str) -> F.Column:
        return F.min(F.when(F.col("tipo") == tipo, F.struct((-F.col("monto")).alias("neg"), F.col("nombre").alias("name"))))

    total = F.col("tipo") == "total"
    found = own.agg(F.sum(F.when(total, F.col("registros"))).alias("registros"), F.sum(F.when(total, F.col("monto"))).alias("total"),
                    top("producto").alias("p"), top("cliente").alias("c")).where(F.col("registros") > 0)
    return found.select(
        F.lit(desde).alias("fecha_min"), F.lit(hasta).alias("fecha_max"), "registros", F.col("total").cast("decimal(22,2)").alias("total"),
        F.col("p.name").alias("producto_top"), (-F.col("p.neg")).cast("decimal(22,2)").alias("monto_producto"),
        F.col("c.name").alias("cliente_top"), (-F.col("c.neg")).cast("decimal(22,2)").alias("monto_cliente"))
