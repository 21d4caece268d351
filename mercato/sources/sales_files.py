"""Sale rows carried by incoming files: the ventas sheet of workbooks and CSV lines.

Both kinds are decoded on executors and typed by Spark expressions into one
shape: archivo_id, fila (sheet row or CSV line), the six sales columns and
``ok`` (every non-blank cell converted).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.schema import VENTAS
from mercato.sources import cells as C
from mercato.sources import csv_files, xlsx


def sale_rows(workbooks: DataFrame, csvs: DataFrame) -> DataFrame:
    """(archivo_id, fila, venta_id … monto_total, ok) from workbook and CSV files."""
    sheets = C.typed_rows(xlsx.sheet_rows(workbooks, ["ventas"]), VENTAS.schema).select(
        "archivo_id", "fila", *VENTAS.columns, (F.size("malos") == 0).alias("ok"))
    lines = csv_files.typed_sales(csv_files.tokenize(csvs)).select(
        "archivo_id", F.col("linea").alias("fila"), *VENTAS.columns, F.col("valido").alias("ok"))
    return sheets.unionByName(lines)
