"""Declared-constraint checks as jobs that return the offending rows or keys.

Parquet tables enforce no keys, uniqueness, lengths or references, so each
rule of the table contracts is checked here.  Every check is an aggregate or
an anti/outer join against *distinct* keys, so hot keys are reduced map-side
and a repeated dimension row never multiplies a fact row.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mercato.schema import CONTRACTS


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def null_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """NULLs in every declared-required column: (tabla, columna, nulos), one row each."""
    parts = []
    for name, contract in CONTRACTS.items():
        counts = tables[name].agg(*[
            F.count_if(F.col(c).isNull()).alias(c) for c in contract.required
        ])
        parts.append(
            counts.select(F.explode(F.array(*[
                F.struct(F.lit(name).alias("tabla"), F.lit(c).alias("columna"),
                         F.col(c).cast("bigint").alias("nulos"))
                for c in contract.required
            ])).alias("r")).select("r.*")
        )
    return union_all(parts)


def key_counts(df: DataFrame, key: str) -> DataFrame:
    """Rows per key value (the NULL key is one group)."""
    return df.groupBy(F.col(key).alias("id")).agg(F.count(F.lit(1)).alias("filas"))


def primary_key_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """Keys on two or more rows, plus one row per table for NULL keys: (tabla, id, filas)."""
    parts = []
    for name, contract in CONTRACTS.items():
        k = key_counts(tables[name], contract.key)
        parts.append(
            k.where((F.col("filas") > 1) | F.col("id").isNull())
            .select(F.lit(name).alias("tabla"), F.col("id").cast("bigint").alias("id"), "filas")
        )
    return union_all(parts)


def unique_violations(df: DataFrame, column: str) -> DataFrame:
    """Non-NULL values held by two or more rows, compared exactly."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(column).agg(F.count(F.lit(1)).alias("filas"))
        .where(F.col("filas") > 1)
    )


def distinct_keys(df: DataFrame, key: str, alias: str) -> DataFrame:
    return df.select(F.col(key).alias(alias)).where(F.col(alias).isNotNull()).distinct()


def broken_references(ventas: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """One row per sale and reference that points to no row: (venta_id, columna, valor).

    NULL references pass.  Repeated keys do not matter to an anti-join, and
    without a ``distinct`` Spark can split the partition of a busy customer.
    """
    parts = []
    for column, table in CONTRACTS["ventas"].references.items():
        key = CONTRACTS[table].key
        keys = dims[table].select(F.col(key).alias("_k")).where(F.col("_k").isNotNull())
        parts.append(
            ventas.where(F.col(column).isNotNull())
            .join(keys, F.col(column) == F.col("_k"), "left_anti")
            .select("venta_id", F.lit(column).alias("columna"), F.col(column).alias("valor"))
        )
    return union_all(parts)


def length_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """Text over its declared length in code points: (tabla, id, columna, largo).

    One scan per table: each row yields the (column, length) pairs over
    their limits.
    """
    parts = []
    for name in ("clientes", "productos"):
        contract = CONTRACTS[name]
        checks = F.array(*[
            F.when(F.char_length(c) > limit,
                   F.struct(F.lit(c).alias("columna"), F.char_length(c).cast("int").alias("largo")))
            for c, limit in contract.max_length.items()
        ])
        parts.append(
            tables[name].select(F.col(contract.key).alias("id"), F.explode(checks).alias("v"))
            .where(F.col("v").isNotNull())
            .select(F.lit(name).alias("tabla"), "id", "v.columna", "v.largo")
        )
    return union_all(parts)


def repeated_key_flag(df: DataFrame, key: str) -> DataFrame:
    """Distinct non-NULL key values that occur on two or more rows, flagged."""
    return (
        df.where(F.col(key).isNotNull())
        .groupBy(F.col(key).alias("_rk")).agg(F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") > 1)
        .select("_rk", F.lit(True).alias("_repeated"))
    )


SALE_REASONS = ("id_nulo", "id_repetido", "fecha_nula", "cantidad_nula", "monto_nulo",
                "cliente_inexistente", "producto_inexistente")


def tag_invalid_sales(ventas: DataFrame, clientes: DataFrame, productos: DataFrame) -> DataFrame:
    """Every sale with ``motivos``: all declared rules it breaks, in a fixed order."""
    # Stored, the key tables are plain join sides, and Spark can split busy keys.  Joined by
    # hash, a task holds these keys in memory, not the sales of a busy customer.
    rep = repeated_key_flag(ventas, "venta_id").checkpoint().hint("shuffle_hash")
    cust = distinct_keys(clientes, "cliente_id", "_c").withColumn("_c_ok", F.lit(True)).checkpoint().hint("shuffle_hash")
    prod = distinct_keys(productos, "producto_id", "_p").withColumn("_p_ok", F.lit(True)).checkpoint()

    def spread(column: str) -> Column:
        # Rows without a key would all meet in one task; their flags are not used.
        return F.coalesce(column, F.xxhash64(*CONTRACTS["ventas"].columns))

    # The sale id comes last: it leaves the rows evenly spread for whoever sorts or writes them.
    joined = (
        ventas.join(cust, spread("cliente_id") == F.col("_c"), "left")
        .join(prod, spread("producto_id") == F.col("_p"), "left")
        .join(rep, spread("venta_id") == F.col("_rk"), "left")
    )
    reasons: list[tuple[str, Column]] = [
        ("id_nulo", F.col("venta_id").isNull()),
        ("id_repetido", F.col("venta_id").isNotNull() & F.col("_repeated").isNotNull()),
        ("fecha_nula", F.col("fecha").isNull()),
        ("cantidad_nula", F.col("cantidad").isNull()),
        ("monto_nulo", F.col("monto_total").isNull()),
        ("cliente_inexistente", F.col("cliente_id").isNotNull() & F.col("_c_ok").isNull()),
        ("producto_inexistente", F.col("producto_id").isNotNull() & F.col("_p_ok").isNull()),
    ]
    motivos = F.filter(F.array(*[F.when(cond, F.lit(label)) for label, cond in reasons]),
                       lambda x: x.isNotNull())
    return joined.select(*CONTRACTS["ventas"].columns, motivos.alias("motivos"))


def quality_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows breaking each declared rule: (tabla, regla, filas), every rule present."""
    clientes, productos, ventas = tables["clientes"], tables["productos"], tables["ventas"]

    def repeated_rows(df: DataFrame, col: str) -> Column:
        # Rows whose non-NULL value occurs on two or more rows.
        return df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("n")) \
            .agg(F.coalesce(F.sum(F.when(F.col("n") > 1, F.col("n"))), F.lit(0)).cast("bigint").alias("filas"))

    def counted(table: str, df: DataFrame, rules: dict[str, Column]) -> DataFrame:
        agg = df.agg(*[F.count_if(cond).alias(r) for r, cond in rules.items()])
        return agg.select(F.explode(F.array(*[
            F.struct(F.lit(table).alias("tabla"), F.lit(r).alias("regla"),
                     F.col(r).cast("bigint").alias("filas"))
            for r in rules
        ])).alias("x")).select("x.*")

    def single(table: str, rule: str, df: DataFrame) -> DataFrame:
        return df.select(F.lit(table).alias("tabla"), F.lit(rule).alias("regla"), "filas")

    refs = broken_references(ventas, {"clientes": clientes, "productos": productos})
    ref_counts = refs.groupBy("columna").agg(F.count(F.lit(1)).alias("filas"))
    ref_rules = spark_rows(ventas, [("cliente_id", "cliente_inexistente"),
                                    ("producto_id", "producto_inexistente")])
    refs_out = ref_rules.join(ref_counts, "columna", "left").select(
        F.lit("ventas").alias("tabla"), "regla",
        F.coalesce(F.col("filas"), F.lit(0)).cast("bigint").alias("filas"))

    return union_all([
        single("clientes", "clave_repetida", repeated_rows(clientes, "cliente_id")),
        counted("clientes", clientes, {
            "nombre_nulo": F.col("nombre").isNull(),
            "nombre_largo": F.char_length("nombre") > 100,
            "email_largo": F.char_length("email") > 100,
        }),
        single("clientes", "email_repetido", repeated_rows(clientes, "email")),
        single("productos", "clave_repetida", repeated_rows(productos, "producto_id")),
        counted("productos", productos, {
            "nombre_nulo": F.col("nombre").isNull(),
            "nombre_largo": F.char_length("nombre") > 100,
            "precio_nulo": F.col("precio").isNull(),
            "categoria_larga": F.char_length("categoria") > 50,
        }),
        single("ventas", "clave_repetida", repeated_rows(ventas, "venta_id")),
        counted("ventas", ventas, {
            "clave_nula": F.col("venta_id").isNull(),
            "fecha_nula": F.col("fecha").isNull(),
            "cantidad_nula": F.col("cantidad").isNull(),
            "monto_nulo": F.col("monto_total").isNull(),
        }),
        refs_out,
    ])


def spark_rows(anchor: DataFrame, rows: list[tuple[str, str]]) -> DataFrame:
    """A tiny fixed (columna, regla) label table in the anchor's session."""
    return anchor.sparkSession.createDataFrame(rows, "columna string, regla string")
