"""Streaming jobs end equal to their one-shot versions, across a stop and restart."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from mercato.plans import analytics as A
from mercato.plans import files as P
from mercato.operators import metrics, period
from mercato.schema import VENTAS
from mercato.sources.tables import read_table, sales_tables
from mercato.streaming import daily_summary, incremental_load, live_metrics


def _two_waves(spark, df, order, start, root):
    source, state, ckpt = (os.path.join(root, n) for n in ("in", "state", "ckpt"))
    cut = df.select(F.percentile_approx(order, 0.5)).first()[0]
    for wave in (df.where(F.col(order) <= cut), df.where(F.col(order) > cut)):
        wave.repartition(3).write.mode("append").parquet(source)
        stream = spark.readStream.schema(df.schema).option("maxFilesPerTrigger", 1).parquet(source)
        start(stream, state, ckpt).awaitTermination()
    return state


def test_incremental_load_equals_one_shot(spark, sf001, scratch_dir):
    archivos = read_table(spark, sf001, "archivos")
    state = _two_waves(spark, archivos, "modificado", incremental_load.start, scratch_dir)
    got = incremental_load.current_rows(spark, state)
    want = P.file_sales(spark, sf001)
    assert got.count() == want.count() > 0
    assert got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()


def test_replayed_batch_counts_once(spark, sf0001, scratch_dir):
    ventas = read_table(spark, sf0001, "ventas")
    state = os.path.join(scratch_dir, "state")
    # Processing the same micro-batch id twice (a replay after a crash) must not double count.
    live_metrics.process_batch(ventas, 0, state)
    live_metrics.process_batch(ventas, 0, state)
    clientes, productos = read_table(spark, sf0001, "clientes"), read_table(spark, sf0001, "productos")
    assert live_metrics.current_metrics(spark, state, clientes, productos).collect() == \
        A.sales_metrics(spark, sf0001).collect()


def test_live_metrics_equal_batch_metrics(spark, sf001, scratch_dir):
    ventas = read_table(spark, sf001, "ventas").withColumn("_o", F.monotonically_increasing_id())
    state = _two_waves(spark, ventas, "_o",
                       lambda s, st, ck: live_metrics.start(s.drop("_o"), st, ck), scratch_dir)
    clientes, productos = read_table(spark, sf001, "clientes"), read_table(spark, sf001, "productos")
    got = live_metrics.current_metrics(spark, state, clientes, productos).collect()
    assert got == A.sales_metrics(spark, sf001).collect()


FROM_SCRATCH = """
WITH j AS (SELECT date(v.fecha) AS fecha, c.nombre AS cliente, p.nombre AS producto, v.monto_total
           FROM todas v JOIN clientes c USING (cliente_id) JOIN productos p USING (producto_id) WHERE v.fecha IS NOT NULL),
r AS (SELECT fecha, 'total' AS tipo, '' AS nombre, monto_total FROM j
      UNION ALL SELECT fecha, 'producto', producto, monto_total FROM j WHERE producto IS NOT NULL
      UNION ALL SELECT fecha, 'cliente', cliente, monto_total FROM j WHERE cliente IS NOT NULL)
SELECT fecha, tipo, nombre, count(*) AS registros, CAST(coalesce(sum(monto_total), 0) AS DECIMAL(22,2)) AS monto
FROM r GROUP BY fecha, tipo, nombre
"""


def test_daily_summary_equals_a_computation_from_scratch(spark, sf001, scratch_dir):
    ventas, clientes, productos = sales_tables(spark, sf001)
    state = _two_waves(spark, read_table(spark, sf001, "archivos"), "modificado",
                       lambda s, st, ck: daily_summary.start(s, st, ck, ventas, clientes, productos), scratch_dir)
    summary = daily_summary.daily_summary(spark, state).checkpoint()
    files = P.file_sales(spark, sf001).select(*VENTAS.columns).withColumn("fecha", F.col("fecha").cast("timestamp_ntz"))
    everything = ventas.select(*VENTAS.columns).union(files)
    views = {"todas": everything, "clientes": clientes, "productos": productos}
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    expected = spark.sql(FROM_SCRATCH).checkpoint()
    for name in views:
        spark.catalog.dropTempView(name)
    assert summary.exceptAll(expected).isEmpty() and expected.exceptAll(summary).isEmpty() and summary.count() > 100
    for start, end in ((dt.date(2024, 1, 1), dt.date(2024, 12, 31)), (dt.date(2023, 5, 3), dt.date(2023, 5, 9)), (dt.date(1999, 1, 1), dt.date(1999, 1, 2))):
        direct = metrics.report_metrics(everything, clientes, productos, where=period.in_range(period.sale_date(), start, end)).where("registros > 0")
        assert [tuple(r)[2:] for r in daily_summary.period_metrics(summary, start, end).collect()] == [tuple(r) for r in direct.collect()]


def test_replaced_file_corrects_its_old_days(spark, scratch_dir):
    # Hand-made CSV files: a path is replaced, and a copy of its old content stays current elsewhere.
    head = "venta_id,cliente_id,producto_id,fecha,cantidad,monto_total\n"
    old, new = (head + f"{k},1,1,2024-01-0{k},1,{k}0.00\n" for k in (1, 2))
    files = [(1, "entrada/a/2024/01/x.csv", 1, old), (2, "entrada/a/2024/01/x.csv", 2, new), (3, "entrada/b/2024/01/y.csv", 3, old),
             (4, "entrada/b/2024/01/y.csv", 4, new)]
    schema = "archivo_id long, ruta string, modificado timestamp_ntz, tamano long, contenido binary"
    clientes = spark.createDataFrame([(1, "Ana")], "cliente_id long, nombre string")
    productos = spark.createDataFrame([(1, None, "x", 1)], "producto_id long, nombre string, categoria string, precio int")
    state = os.path.join(scratch_dir, "state")
    ventas = spark.createDataFrame([], VENTAS.schema)
    daily_summary.write_attempt(daily_summary.summarise(ventas, clientes, productos), state, daily_summary.STORED, 0)
    seen = []
    for k, path, hour, text in files:
        rows = [(k, path, dt.datetime(2024, 2, 1, hour), len(text), bytearray(text.encode()))]
        for _ in range(2):  # as after a crash
            daily_summary.process_batch(spark.createDataFrame(rows, schema), k - 1, state, clientes, productos)
        seen.append(sorted((r.fecha.day, r.nombre, int(r.monto)) for r in daily_summary.daily_summary(spark, state).collect()))
    first, second = [(1, "", 10), (1, "Ana", 10)], [(2, "", 20), (2, "Ana", 20)]
    assert seen == [first, second, first + second, second]
