"""Data-quality jobs over the stored tables: one job per declared rule, a
combined count table, a quarantine split, serial ids and duplicate customers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.operators import clusters, quality, serial
from mercato.schema import CONTRACTS, VENTAS
from mercato.session import fresh_location, output_root
from mercato.sinks.tables import switch
from mercato.sources.tables import read_table


def _tables(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    return {name: read_table(spark, tables_dir, name) for name in CONTRACTS}


CHECK_NOT_NULL_SQL = """
SELECT 'clientes' AS tabla, 'nombre' AS columna, count(*) FILTER (WHERE nombre IS NULL) AS nulos FROM clientes
UNION ALL SELECT 'productos', 'nombre', count(*) FILTER (WHERE nombre IS NULL) FROM productos
UNION ALL SELECT 'productos', 'precio', count(*) FILTER (WHERE precio IS NULL) FROM productos
UNION ALL SELECT 'ventas', 'fecha', count(*) FILTER (WHERE fecha IS NULL) FROM ventas
UNION ALL SELECT 'ventas', 'cantidad', count(*) FILTER (WHERE cantidad IS NULL) FROM ventas
UNION ALL SELECT 'ventas', 'monto_total', count(*) FILTER (WHERE monto_total IS NULL) FROM ventas
"""


def check_not_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NULL counts in the six declared-required columns."""
    return quality.null_counts(_tables(spark, tables_dir))


CHECK_PRIMARY_KEY_SQL = """
SELECT 'clientes' AS tabla, cliente_id AS id, count(*) AS filas FROM clientes GROUP BY cliente_id
  HAVING count(*) > 1 OR cliente_id IS NULL
UNION ALL SELECT 'productos', producto_id, count(*) FROM productos GROUP BY producto_id
  HAVING count(*) > 1 OR producto_id IS NULL
UNION ALL SELECT 'ventas', venta_id, count(*) FROM ventas GROUP BY venta_id
  HAVING count(*) > 1 OR venta_id IS NULL
"""


def check_primary_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Primary keys that are NULL or on more than one row."""
    return quality.primary_key_violations(_tables(spark, tables_dir))


CHECK_UNIQUE_SQL = """
SELECT email, count(*) AS filas FROM clientes WHERE email IS NOT NULL GROUP BY email HAVING count(*) > 1
"""


def check_unique(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer e-mails held by two or more rows (NULLs may repeat)."""
    return quality.unique_violations(read_table(spark, tables_dir, "clientes"), "email")


CHECK_FOREIGN_KEYS_SQL = """
SELECT venta_id, 'cliente_id' AS columna, cliente_id AS valor FROM ventas v
WHERE cliente_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM clientes c WHERE c.cliente_id = v.cliente_id)
UNION ALL
SELECT venta_id, 'producto_id', producto_id FROM ventas v
WHERE producto_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM productos p WHERE p.producto_id = v.producto_id)
"""


def check_foreign_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales whose customer or product id has no row; NULL references pass."""
    t = _tables(spark, tables_dir)
    return quality.broken_references(t["ventas"], t)


CONFORM_TYPES_SQL = """
SELECT 'clientes' AS tabla, cliente_id AS id, 'nombre' AS columna, CAST(length(nombre) AS INT) AS largo
  FROM clientes WHERE length(nombre) > 100
UNION ALL SELECT 'clientes', cliente_id, 'email', CAST(length(email) AS INT) FROM clientes WHERE length(email) > 100
UNION ALL SELECT 'productos', producto_id, 'nombre', CAST(length(nombre) AS INT) FROM productos WHERE length(nombre) > 100
UNION ALL SELECT 'productos', producto_id, 'categoria', CAST(length(categoria) AS INT) FROM productos
  WHERE length(categoria) > 50
"""


def conform_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text values over their declared maximum length, in code points."""
    return quality.length_violations(_tables(spark, tables_dir))


def _repeated_rows_sql(table: str, col: str) -> str:
    return (f"(SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM {table} "
            f"WHERE {col} IS NOT NULL GROUP BY {col} HAVING count(*) > 1))")


DATA_QUALITY_SUMMARY_SQL = f"""
SELECT * FROM (VALUES
  ('clientes', 'clave_repetida', {_repeated_rows_sql('clientes', 'cliente_id')}),
  ('clientes', 'nombre_nulo', (SELECT count(*) FROM clientes WHERE nombre IS NULL)),
  ('clientes', 'nombre_largo', (SELECT count(*) FROM clientes WHERE length(nombre) > 100)),
  ('clientes', 'email_largo', (SELECT count(*) FROM clientes WHERE length(email) > 100)),
  ('clientes', 'email_repetido', {_repeated_rows_sql('clientes', 'email')}),
  ('productos', 'clave_repetida', {_repeated_rows_sql('productos', 'producto_id')}),
  ('productos', 'nombre_nulo', (SELECT count(*) FROM productos WHERE nombre IS NULL)),
  ('productos', 'nombre_largo', (SELECT count(*) FROM productos WHERE length(nombre) > 100)),
  ('productos', 'precio_nulo', (SELECT count(*) FROM productos WHERE precio IS NULL)),
  ('productos', 'categoria_larga', (SELECT count(*) FROM productos WHERE length(categoria) > 50)),
  ('ventas', 'clave_nula', (SELECT count(*) FROM ventas WHERE venta_id IS NULL)),
  ('ventas', 'clave_repetida', {_repeated_rows_sql('ventas', 'venta_id')}),
  ('ventas', 'fecha_nula', (SELECT count(*) FROM ventas WHERE fecha IS NULL)),
  ('ventas', 'cantidad_nula', (SELECT count(*) FROM ventas WHERE cantidad IS NULL)),
  ('ventas', 'monto_nulo', (SELECT count(*) FROM ventas WHERE monto_total IS NULL)),
  ('ventas', 'cliente_inexistente', (SELECT count(*) FROM ventas v WHERE cliente_id IS NOT NULL
      AND NOT EXISTS (SELECT 1 FROM clientes c WHERE c.cliente_id = v.cliente_id))),
  ('ventas', 'producto_inexistente', (SELECT count(*) FROM ventas v WHERE producto_id IS NOT NULL
      AND NOT EXISTS (SELECT 1 FROM productos p WHERE p.producto_id = v.producto_id)))
) AS t(tabla, regla, filas)
"""


def data_quality_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows breaking each declared rule of the three tables, every rule listed."""
    return quality.quality_counts(_tables(spark, tables_dir))


QUARANTINE_INVALID_SALES_SQL = """
WITH rep AS (SELECT venta_id FROM ventas WHERE venta_id IS NOT NULL GROUP BY venta_id HAVING count(*) > 1)
SELECT v.*, list_filter([
    CASE WHEN v.venta_id IS NULL THEN 'id_nulo' END,
    CASE WHEN v.venta_id IN (SELECT venta_id FROM rep) THEN 'id_repetido' END,
    CASE WHEN v.fecha IS NULL THEN 'fecha_nula' END,
    CASE WHEN v.cantidad IS NULL THEN 'cantidad_nula' END,
    CASE WHEN v.monto_total IS NULL THEN 'monto_nulo' END,
    CASE WHEN v.cliente_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM clientes c WHERE c.cliente_id = v.cliente_id)
         THEN 'cliente_inexistente' END,
    CASE WHEN v.producto_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM productos p WHERE p.producto_id = v.producto_id)
         THEN 'producto_inexistente' END
  ], lambda x: x IS NOT NULL) AS motivos
FROM ventas v
"""


def quarantine_invalid_sales(spark: SparkSession, tables_dir: str,
                             out_dir: str | None = None, table: str = "ventas") -> DataFrame:
    """Split sales into valid and rejected rows; rejected rows carry every reason.

    Valid rows (valido=true) and rejected rows with their reasons
    (valido=false) are written to a new folder under ``out_dir`` and published
    as tables ``<table>_validas`` and ``<table>_rechazadas``; the result is both read back, so valid plus rejected equals the input as a multiset.
    """
    t = _tables(spark, tables_dir)
    tagged = quality.tag_invalid_sales(t["ventas"], t["clientes"], t["productos"])
    base = fresh_location(out_dir or f"{output_root(spark)}/quarantine")
    # One pass over the input: the tagged rows are written once, partitioned
    # by validity, and the two tables are the two partitions.
    staged = tagged.withColumn("valido", F.size("motivos") == 0)
    staged.write.partitionBy("valido").parquet(base)
    rows = tagged.schema
    switch(spark, f"{table}_validas", f"{base}/valido=true", rows)
    switch(spark, f"{table}_rechazadas", f"{base}/valido=false", rows)
    back = spark.read.schema(staged.schema).parquet(base)
    return back.select(*VENTAS.columns, "motivos")


ASSIGN_SERIAL_IDS_SQL = """
WITH m AS (SELECT coalesce(max(venta_id), 0) AS m FROM ventas)
SELECT venta_id, cliente_id, producto_id, fecha, cantidad, monto_total FROM ventas WHERE venta_id IS NOT NULL
UNION ALL
SELECT m.m + row_number() OVER (ORDER BY fecha NULLS FIRST, cliente_id NULLS FIRST, producto_id NULLS FIRST,
                                         cantidad NULLS FIRST, monto_total NULLS FIRST),
       cliente_id, producto_id, fecha, cantidad, monto_total
FROM ventas CROSS JOIN m WHERE venta_id IS NULL
"""

SERIAL_ORDER = ("fecha", "cliente_id", "producto_id", "cantidad", "monto_total")


def assign_serial_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Give sales without an id new ids after the largest one, in a fixed order."""
    ventas = read_table(spark, tables_dir, "ventas").select(*VENTAS.columns)
    return serial.assign_serial_ids(
        ventas, "venta_id", [F.col(c).asc_nulls_first() for c in SERIAL_ORDER])


def customer_duplicate_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer ids that share an e-mail address directly or through a chain."""
    return clusters.duplicate_clusters(read_table(spark, tables_dir, "clientes"))


def customer_duplicate_clusters_by_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer ids whose name and address agree, directly or through a chain.

    Stored customers and new registrations count together; case, white space
    and the Unicode form of a spelling don't matter, accents and punctuation do.
    """
    columns = ["cliente_id", "nombre", "direccion"]
    people = read_table(spark, tables_dir, "clientes").select(*columns).union(
        read_table(spark, tables_dir, "clientes_altas").select(*columns))
    return clusters.shared_key_groups(clusters.person_links(people))
