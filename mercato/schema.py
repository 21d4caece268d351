"""Declared table contracts: types, text limits, required columns and keys.

The loader checks incoming sheets against these contracts; the quality jobs
report where stored tables break them.  Types follow the declared DDL with
keys widened to 64 bits.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import SparkSession
from pyspark.sql import types as T


@dataclass(frozen=True)
class TableContract:
    name: str
    schema: T.StructType
    key: str
    required: tuple[str, ...]
    max_length: dict[str, int] = field(default_factory=dict)
    unique: tuple[str, ...] = ()
    references: dict[str, str] = field(default_factory=dict)  # column -> table

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]

    def ddl(self) -> str:
        return ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in self.schema.fields)


CLIENTES = TableContract(
    name="clientes",
    schema=T.StructType([
        T.StructField("cliente_id", T.LongType()),
        T.StructField("nombre", T.StringType()),
        T.StructField("email", T.StringType()),
        T.StructField("direccion", T.StringType()),
    ]),
    key="cliente_id",
    required=("nombre",),
    max_length={"nombre": 100, "email": 100},
    unique=("email",),
)

PRODUCTOS = TableContract(
    name="productos",
    schema=T.StructType([
        T.StructField("producto_id", T.LongType()),
        T.StructField("nombre", T.StringType()),
        T.StructField("precio", T.DecimalType(10, 2)),
        T.StructField("categoria", T.StringType()),
    ]),
    key="producto_id",
    required=("nombre", "precio"),
    max_length={"nombre": 100, "categoria": 50},
)

VENTAS = TableContract(
    name="ventas",
    schema=T.StructType([
        T.StructField("venta_id", T.LongType()),
        T.StructField("cliente_id", T.LongType()),
        T.StructField("producto_id", T.LongType()),
        T.StructField("fecha", T.TimestampNTZType()),
        T.StructField("cantidad", T.IntegerType()),
        T.StructField("monto_total", T.DecimalType(12, 2)),
    ]),
    key="venta_id",
    required=("fecha", "cantidad", "monto_total"),
    references={"cliente_id": "clientes", "producto_id": "productos"},
)

CONTRACTS = {c.name: c for c in (CLIENTES, PRODUCTOS, VENTAS)}

# Load order: dimensions before the fact table that points at them.
LOAD_ORDER = ("clientes", "productos", "ventas")


def create_tables(spark: SparkSession, database: str = "default") -> None:
    """Create the three typed tables if they do not exist (idempotent).

    Parquet tables cannot enforce keys or NOT NULL; those rules are checked
    by the jobs in :mod:`mercato.operators.quality`.
    """
    for contract in CONTRACTS.values():
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {database}.{contract.name} "
            f"({contract.ddl()}) USING parquet"
        )
