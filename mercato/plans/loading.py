"""Loading jobs for stored tables: replace, append, upsert and change batches.

The incoming batch for the single-batch jobs is the queued product batch with
the smallest batch number.  Results are published as catalog tables (new
location, then switch) and returned read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.operators import clusters, load, matching
from mercato.schema import CLIENTES, CONTRACTS, PRODUCTOS
from mercato.sinks.tables import publish
from mercato.sources.tables import read_table

PRODUCT_COLUMNS = PRODUCTOS.columns


def first_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of the queued product batch with the smallest number, as product rows."""
    lotes = read_table(spark, tables_dir, "productos_lote")
    first = lotes.select(F.min("lote")).scalar()
    return lotes.where(F.col("lote") == first).select(*PRODUCT_COLUMNS)


FIRST_BATCH_SQL = ("SELECT producto_id, nombre, precio, categoria FROM productos_lote "
                   "WHERE lote = (SELECT min(lote) FROM productos_lote)")

TABLE_REPLACE_SQL = f"""
SELECT * FROM ({FIRST_BATCH_SQL})
UNION ALL SELECT * FROM productos WHERE NOT EXISTS (SELECT 1 FROM ({FIRST_BATCH_SQL}))
"""


def table_replace(spark: SparkSession, tables_dir: str, table: str = "productos_reemplazo") -> DataFrame:
    """Replace the product table with the first queued batch (kept when the batch is empty)."""
    stored = read_table(spark, tables_dir, "productos").select(*PRODUCT_COLUMNS)
    return publish(load.replace(stored, first_batch(spark, tables_dir)), table)


TABLE_APPEND_SQL = f"SELECT * FROM productos UNION ALL {FIRST_BATCH_SQL}"


def table_append(spark: SparkSession, tables_dir: str, table: str = "productos_anexo") -> DataFrame:
    """Append the first queued batch to the product table, keeping every row."""
    stored = read_table(spark, tables_dir, "productos").select(*PRODUCT_COLUMNS)
    return publish(load.append(stored, first_batch(spark, tables_dir)), table)


TABLE_UPSERT_SQL = f"""
WITH b AS ({FIRST_BATCH_SQL}),
bad AS (SELECT count(*) FILTER (WHERE producto_id IS NULL) > 0
               OR count(producto_id) <> count(DISTINCT producto_id) AS rejected FROM b)
SELECT p.* FROM productos p, bad
WHERE bad.rejected OR NOT EXISTS (SELECT 1 FROM b WHERE b.producto_id = p.producto_id)
UNION ALL SELECT b.* FROM b, bad WHERE NOT bad.rejected
"""


def upsert_batch(stored: DataFrame, batch: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """(result, problems): the upserted rows, or the stored rows when the batch is rejected."""
    problems = load.key_problems(batch, key).cache()
    if problems.isEmpty():
        return load.upsert(stored, batch, key), problems
    return stored, problems


def table_upsert(spark: SparkSession, tables_dir: str, table: str = "productos_upsert") -> DataFrame:
    """Insert or update products by key from the first queued batch; bad batches are rejected."""
    stored = read_table(spark, tables_dir, "productos").select(*PRODUCT_COLUMNS)
    result, problems = upsert_batch(stored, first_batch(spark, tables_dir), "producto_id")
    publish(problems, f"{table}_rechazos")
    return publish(result, table)


PRODUCT_BATCH_UPSERT_SQL = """
WITH bad AS (SELECT lote FROM productos_lote GROUP BY lote
             HAVING count(*) FILTER (WHERE producto_id IS NULL) > 0
                 OR count(producto_id) <> count(DISTINCT producto_id)),
ok AS (SELECT * FROM productos_lote WHERE lote NOT IN (SELECT lote FROM bad)),
last AS (SELECT producto_id, max(lote) AS lote FROM ok GROUP BY producto_id)
SELECT p.* FROM productos p WHERE NOT EXISTS (SELECT 1 FROM last l WHERE l.producto_id = p.producto_id)
UNION ALL
SELECT ok.producto_id, ok.nombre, ok.precio, ok.categoria FROM ok JOIN last USING (producto_id, lote)
"""


def product_batch_upsert(spark: SparkSession, tables_dir: str, table: str = "productos_lotes") -> DataFrame:
    """Apply every queued product batch in order; invalid batches are rejected whole.

    Rejected batches and their reasons are published as ``<table>_rechazados``.
    """
    stored = read_table(spark, tables_dir, "productos").select(*PRODUCT_COLUMNS)
    lotes = read_table(spark, tables_dir, "productos_lote")
    publish(load.batch_problems(lotes, "lote", "producto_id"), f"{table}_rechazados")
    return publish(load.apply_batches(stored, lotes, "lote", "producto_id"), table)


PRODUCT_HISTORY_SQL = """
WITH bad AS (SELECT lote FROM productos_lote GROUP BY lote
             HAVING count(*) FILTER (WHERE producto_id IS NULL) > 0
                 OR count(producto_id) <> count(DISTINCT producto_id)),
ok AS (SELECT * FROM productos_lote WHERE lote NOT IN (SELECT lote FROM bad)),
held AS (SELECT producto_id, nombre, precio, categoria, CAST(NULL AS BIGINT) AS lote, CAST(NULL AS TIMESTAMP) AS desde
         FROM productos
         UNION ALL SELECT producto_id, nombre, precio, categoria, lote, recibido FROM ok)
SELECT h.*, n.lote AS lote_fin, n.recibido AS hasta
FROM held h LEFT JOIN ok n ON n.producto_id = h.producto_id AND n.lote = (
    SELECT min(o.lote) FROM ok o WHERE o.producto_id = h.producto_id AND (h.lote IS NULL OR o.lote > h.lote))
"""


def product_history(spark: SparkSession, tables_dir: str, table: str = "productos_historial") -> DataFrame:
    """Apply every queued product batch in order and keep each version with the time it held.

    The rows without an end are the product table after all batches.  Rejected
    batches and their reasons are published as ``<table>_rechazados``.
    """
    stored = read_table(spark, tables_dir, "productos").select(*PRODUCT_COLUMNS)
    lotes = read_table(spark, tables_dir, "productos_lote")
    publish(load.batch_problems(lotes, "lote", "producto_id"), f"{table}_rechazados")
    return publish(load.batch_history(stored, lotes, "lote", "producto_id", "recibido"), table)


def merge_customer_registrations(spark: SparkSession, tables_dir: str, table: str = "clientes_fusion") -> DataFrame:
    """Add newly registered customers to the customer table, each person once.

    Somebody known by name and address keeps the stored id.  Publishes the new
    customer table as ``table`` and returns the id mapping, ``<table>_destinos``.
    """
    customers = read_table(spark, tables_dir, "clientes").select(*CLIENTES.columns)
    mapping, new = clusters.merge_registrations(customers, read_table(spark, tables_dir, "clientes_altas"))
    mapping = publish(mapping, f"{table}_destinos")
    publish(customers.unionByName(new), table)
    return mapping


def match_registrations_despite_typos(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored customer that each newly registered one probably is, although name and address hold typing errors.

    For a clerk to confirm: nothing is merged.  Exact repetitions are found by
    ``merge_customer_registrations`` already.
    """
    return matching.match_people(read_table(spark, tables_dir, "clientes_altas"), read_table(spark, tables_dir, "clientes"))


def create_tables(spark: SparkSession, tables_dir: str, prefix: str = "") -> DataFrame:
    """Create the three typed tables when absent, from the stored rows; idempotent.

    Each table gets the declared column types (rows cast to them); a table
    that already exists is left as it is.  Output: (tabla, columnas, filas)
    with the table's column types as created and its rows.
    """
    out = []
    for name, contract in CONTRACTS.items():
        table = f"{prefix}{name}"
        if not spark.catalog.tableExists(table):
            stored = read_table(spark, tables_dir, name)
            typed = stored.select(*[F.col(f.name).cast(f.dataType).alias(f.name)
                                    for f in contract.schema.fields])
            publish(typed, table)
        t = spark.table(table)
        ddl = ", ".join(f"{c} {d}" for c, d in t.dtypes)
        out.append(t.select(F.lit(name).alias("tabla"), F.lit(ddl).alias("columnas"))
                   .groupBy("tabla", "columnas").agg(F.count(F.lit(1)).alias("filas")))
    result = out[0]
    for part in out[1:]:
        result = result.unionByName(part)
    return result
