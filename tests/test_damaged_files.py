"""Damaged uploads give none of their rows, are named, and never stop other files.

All files are made up, and damaged on purpose, for these tests.
"""

from __future__ import annotations

import csv
import datetime as dt
import glob
import io
import zipfile

from pyspark.sql import functions as F
from mercato.operators import clusters, quality
from mercato.plans import files as P
from tests.workbooks import workbook

HEAD = "venta_id,cliente_id,producto_id,fecha,cantidad,monto_total\n"


def cut_sheet(content: bytes, part: str) -> bytes:
    out = io.BytesIO()
    with zipfile.ZipFile(io.BytesIO(content)) as old, zipfile.ZipFile(out, "w") as new:
        for name in old.namelist():
            data = old.read(name)
            new.writestr(name, data[: len(data) // 2] if name.endswith(part) else data)
    return out.getvalue()


def sheets(first: int) -> bytes:
    names = ("venta_id", "cliente_id", "producto_id", "fecha", "cantidad", "monto_total")
    rows = [[("n", first + k), ("n", 1), ("n", 1), ("d", 45000), ("n", 1), ("n", 10)] for k in range(10)]
    return workbook({
        "clientes": [[("s", c) for c in ("cliente_id", "nombre", "email", "direccion")], [("n", 1), ("s", "Ana"), None, None]],
        "productos": [[("s", c) for c in ("producto_id", "nombre", "precio", "categoria")], [("n", 1), ("s", "Pan"), ("n", 5), None]],
        "ventas": [[("s", c) for c in names], *rows]})


def stored(spark, folder, files):
    when = dt.datetime(2024, 1, 1)
    rows = [(i, f"entrada/sucursal_00001/2024/01/{name}", when, len(data), bytearray(data)) for i, (name, data) in enumerate(files)]
    spark.createDataFrame(rows, "archivo_id long, ruta string, modificado timestamp_ntz, tamano long, contenido binary").write.parquet(f"{folder}/archivos.parquet")
    return folder


def test_half_a_sheet_gives_no_rows(spark, scratch_dir):
    folder = stored(spark, scratch_dir, [("a.xlsx", cut_sheet(sheets(1), "sheet3.xml")), ("b.xlsx", sheets(100))])
    assert {r.archivo_id for r in P.xlsx_sheet_scan(spark, folder).collect()} == {1}
    audit = {(r.archivo_id, r.tabla): (r.filas, r.estado, r.completa) for r in P.load_audit(spark, folder).collect()}
    assert audit[0, "ventas"] == (0, "error", False) and audit[0, "clientes"] == (1, "cargada", False)
    assert audit[1, "ventas"] == (10, "cargada", True)

    books = P.current_workbooks(spark, folder)
    names = {t: f"{t}_prueba_dano" for t in ("clientes", "productos", "ventas")}
    loaded, tables = P.load_workbooks(spark, books, {}, names)
    assert tables["ventas"].count() == 10 and not any(r.completa for r in loaded.collect())
    found = spark.table("auditoria_hojas").where("error is not null").collect()
    assert [(r.archivo_id, r.hoja, r.presente) for r in found] == [(0, "ventas", True)]


def test_damaged_csv_files(spark, scratch_dir):
    open_quote = HEAD + "1,1,1,2024-01-01,1,5\n" + '2,1,1,"2024-01-01,1,5\n' + "3,1,1,2024-01-01,1,5\n" * 10_000
    extra = HEAD + "4,1,1,2024-01-01,1,1,250.50\n5,1,1,2024-01-01,1,5\n6,1,1,2024-01-01,1,5,\n"
    folder = stored(spark, scratch_dir, [("a.csv", open_quote.encode()), ("b.csv", extra.encode())])
    rows = [(r.archivo_id, r.linea, r.venta_id, r.valido) for r in P.csv_scan(spark, folder).collect()]
    assert sorted(rows) == [(0, 1, None, False), (1, 2, 4, False), (1, 3, 5, True), (1, 4, 6, True)]


def test_long_chains_of_customers_are_one_group(spark):
    rows = [(i, f"{k}@a.example") for i in range(500) for k in (i, i + 1)]
    found = clusters.duplicate_clusters(spark.createDataFrame(rows, "cliente_id long, email string"))
    assert {(r.grupo, r.tamano) for r in found.collect()} == {(0, 500)}


def test_busy_customers_can_be_split(spark):
    # So few rows would be merged into one map task between the joins, which leaves nothing to split.
    settings = {"spark.sql.adaptive.coalescePartitions.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
                "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.1", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k"}
    before = {k: spark.conf.get(k) for k in settings}
    sales = spark.range(40_000).repartition(8).select(
        F.col("id").alias("venta_id"), F.when(F.col("id") % 2 == 0, 1).otherwise(F.col("id") % 1000).alias("cliente_id"), (F.col("id") % 9).alias("producto_id"),
        F.lit("2024-05-01").cast("timestamp_ntz").alias("fecha"), F.lit(1).alias("cantidad"), F.lit(5).cast("decimal(12,2)").alias("monto_total"))
    dims = {"clientes": spark.range(900).select(F.col("id").alias("cliente_id")), "productos": spark.range(9).select(F.col("id").alias("producto_id"))}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        for df, n in ((quality.broken_references(sales, dims), 2000), (quality.tag_invalid_sales(sales, **dims).where("size(motivos) > 0"), 2000)):
            assert len(df.collect()) == n
            assert "skew=true" in df._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
