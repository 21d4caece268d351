"""Writing the three tables to a SQL database, one table each, replacing contents.

Columns get the declared types but no constraints, so repeats, NULLs and
orphans load.  Rows go in batches from every partition in parallel;
``truncate`` keeps the database table (and its grants) while replacing rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.schema import CONTRACTS

# Declared column types as the database should create them.
DATABASE_TYPES = {
    "clientes": "cliente_id BIGINT, nombre VARCHAR(400), email VARCHAR(400), direccion VARCHAR(4000)",
    "productos": "producto_id BIGINT, nombre VARCHAR(400), precio DECIMAL(10,2), categoria VARCHAR(200)",
    "ventas": "venta_id BIGINT, cliente_id BIGINT, producto_id BIGINT, fecha DATE, cantidad INTEGER, "
              "monto_total DECIMAL(12,2)",
}


def write_tables(tables: dict[str, DataFrame], url: str, batch_size: int = 10000,
                 properties: dict[str, str] | None = None) -> None:
    for name, df in tables.items():
        out = df.select(*CONTRACTS[name].columns)
        if name == "ventas":
            out = out.withColumn("fecha", F.to_date("fecha"))
        writer = (
            out.write.format("jdbc").mode("overwrite").option("url", url).option("dbtable", name)
            .option("batchsize", batch_size).option("truncate", True)
            .option("createTableColumnTypes", DATABASE_TYPES[name])
        )
        for key, value in (properties or {}).items():
            writer = writer.option(key, value)
        writer.save()


def read_back_counts(spark: SparkSession, url: str, names: list[str],
                     properties: dict[str, str] | None = None) -> DataFrame:
    """(tabla, filas) counted by the database for each written table."""
    parts = []
    for name in names:
        reader = spark.read.format("jdbc").option("url", url).option(
            "query", f"SELECT COUNT(*) AS filas FROM {name}")
        for key, value in (properties or {}).items():
            reader = reader.option(key, value)
        parts.append(reader.load().select(F.lit(name).alias("tabla"), F.col("filas").cast("bigint")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
