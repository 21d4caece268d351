"""Large tables keep every core at work and store or move no more than they need."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F
from mercato.operators.quality import tag_invalid_sales
from mercato.plans import analytics, files as FJ
from mercato.schema import VENTAS
from mercato.session import checkpoint_dir
from mercato.sources import cells, xlsx
from mercato.sources.files import current_files, spread_files
from mercato.sources.tables import sales_tables
from mercato.streaming.daily_summary import summarise


def _with_settings(spark, settings, run):
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        return run()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)


def test_files_of_one_row_group_reach_every_core(spark, scratch_dir):
    path = os.path.join(scratch_dir, "archivos")
    spark.range(400).select("id", F.sha2(F.col("id").cast("string"), 512).alias("contenido")).coalesce(1).write.parquet(path)

    def run():
        table = spark.read.parquet(path)
        assert table.rdd.getNumPartitions() >= spark.sparkContext.defaultParallelism
        return [n for n in spread_files(table).rdd.mapPartitions(lambda rows: [sum(1 for _ in rows)]).collect() if n]

    sizes = _with_settings(spark, {"spark.sql.files.maxPartitionBytes": "2k", "spark.sql.files.openCostInBytes": "1"}, run)
    assert sum(sizes) == 400 and len(sizes) >= spark.sparkContext.defaultParallelism and max(sizes) < 200


def test_contents_of_current_files_stay_spread(spark):
    files = spark.range(40).select(F.col("id").alias("archivo_id"), F.lit("x").alias("contenido")).repartition(8)
    triaged = spark.range(40).select(F.col("id").alias("archivo_id"), F.lit("csv").alias("clase"), (F.col("id") < 30).alias("vigente")).checkpoint()

    def run():
        found = current_files(files, triaged, "csv")
        return found.count(), found._jdf.queryExecution().executedPlan().toString()

    n, plan = _with_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}, run)
    assert n == 30 and "SortMergeJoin" not in plan


def test_incoming_sales_are_decoded_once(spark, sf0001):
    seen = spark.sparkContext.accumulator(0)

    @F.udf("long")
    def decoded(venta_id):
        seen.add(1)
        return venta_id if venta_id % 2 == 0 else None

    rows = spark.range(50).select(
        F.lit("a/b.csv").alias("ruta"), F.col("id").cast("int").alias("fila"), decoded(F.col("id") + 10**9).alias("venta_id"),
        F.lit(1).cast("long").alias("cliente_id"), F.lit(1).cast("long").alias("producto_id"), F.lit("2024-05-01").cast("date").alias("fecha"),
        F.lit(1).alias("cantidad"), F.lit(5).cast("decimal(12,2)").alias("monto_total"))
    merged = FJ.sales_upsert_from_files(spark, sf0001, table="ventas_una_lectura", incoming=rows)
    assert merged.where(F.col("venta_id") >= 10**9).count() == 50
    assert seen.value == 50


def _stored(spark) -> int:
    root = checkpoint_dir(spark).removeprefix("file:")
    return sum(os.path.getsize(os.path.join(d, f)) for d, _, names in os.walk(root) for f in names)


def _sorts_for_customers(spark, frame) -> bool:
    """Whether a join sorts sales by customer, so that a busy customer's sales meet in one task's memory."""
    plan = _with_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}, lambda: frame()._jdf.queryExecution().executedPlan().toString())
    assert "hashpartitioning(cliente_id" in plan or "hashpartitioning(coalesce(cliente_id" in plan
    return "Sort [cliente_id" in plan or "Sort [coalesce(cliente_id" in plan


@pytest.mark.parametrize("job", [analytics.auto_period_filter, analytics.orphan_sales_impact, analytics.sales_report_detailed])
def test_sales_of_a_busy_customer_are_not_sorted_to_join(spark, sf0001, job):
    assert not _sorts_for_customers(spark, lambda: job(spark, sf0001))


def test_checked_sales_are_spread_by_their_own_id(spark, sf0001):
    def tagged():
        return tag_invalid_sales(*sales_tables(spark, sf0001))

    assert not _sorts_for_customers(spark, tagged)
    plan = _with_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}, lambda: tagged()._jdf.queryExecution().executedPlan().toString())
    # The plan is printed from its last step to its first.
    assert plan.index("hashpartitioning(coalesce(venta_id") < plan.index("hashpartitioning(coalesce(cliente_id")


def test_sales_of_a_busy_customer_are_not_sorted_for_positions(spark, sf0001, monkeypatch):
    monkeypatch.setattr(analytics, "with_positions", lambda rows, order: rows.withColumn("pos", F.lit(1)))
    assert not _sorts_for_customers(spark, lambda: analytics.sort_sales_by_date(spark, sf0001))


def test_each_cell_of_a_sheet_row_is_looked_up_once(spark):
    rows = spark.createDataFrame([], xlsx.ROWS_SCHEMA)
    plan = cells.typed_rows(rows, VENTAS.schema)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("filter(celdas") == len(VENTAS.columns)


def test_sales_are_summed_up_by_day_in_one_step(spark, sf0001):
    plan = summarise(*sales_tables(spark, sf0001))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Aggregate [") == 1
