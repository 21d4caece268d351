"""Star-schema joins of sales with their customer and product.

Both joins are inner equi-joins: a NULL or unmatched key drops the sale and a
dimension key present k times yields k rows, exactly as SQL joins do.  The
walk-in customer holds a large share of sales, so customers are joined by hash:
a task then holds its customers in memory while the sales pass by, where a
sort-merge join would first gather and sort all sales of a busy customer.
Products have no hint: adaptive execution picks the join from runtime sizes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def customer_names(clientes: DataFrame) -> DataFrame:
    return clientes.select("cliente_id", F.col("nombre").alias("cliente"))


def product_attrs(productos: DataFrame) -> DataFrame:
    return productos.select(
        "producto_id", F.col("nombre").alias("producto"), "categoria", "precio"
    )


def star_join(ventas: DataFrame, clientes: DataFrame, productos: DataFrame) -> DataFrame:
    """Sales with customer name and product attributes; fecha reduced to its date."""
    sales = ventas.select(
        "venta_id", "cliente_id", "producto_id",
        F.to_date("fecha").alias("fecha"), "cantidad", "monto_total",
    )
    return (
        sales.join(customer_names(clientes).hint("shuffle_hash"), "cliente_id")
        .join(product_attrs(productos), "producto_id")
        .select(
            "venta_id", "cliente_id", "producto_id", "fecha", "cantidad", "monto_total",
            "cliente", "producto", "categoria", "precio",
        )
    )


def sales_product_join(ventas: DataFrame, productos: DataFrame) -> DataFrame:
    """Sales with their product only, so unknown or NULL customers stay."""
    sales = ventas.select(
        "venta_id", "cliente_id", "producto_id",
        F.to_date("fecha").alias("fecha"), "cantidad", "monto_total",
    )
    return sales.join(product_attrs(productos), "producto_id").select(
        "venta_id", "cliente_id", "producto_id", "fecha", "cantidad", "monto_total",
        "producto", "categoria", "precio",
    )


def line_total(cantidad: str = "cantidad", precio: str = "precio") -> F.Column:
    """Quantity times list price, exact: int × decimal(10,2) gives decimal(21,2)."""
    return (F.col(cantidad).cast("decimal(10,0)") * F.col(precio)).cast("decimal(21,2)")
