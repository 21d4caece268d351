"""Report metrics: total billed, sales counted, revenue per name, top entries.

The report's numbers are sums of the *stored* amount over joined sales, with
products and customers grouped by **name** (namesakes merge), NULL names
excluded from the tops, and ties going to the smallest name.

Plan shape, chosen for very large fact tables:

1. Sales are pre-aggregated to one row per (group, cliente_id, producto_id)
   before joining.  Joined sums are linear, so joining the partial sums gives
   the same result as joining every sale (a dimension key present k times
   multiplies the pair's sum and count by k, as the row join would), while the
   join and its shuffle see only distinct pairs.  A hot customer is spread over
   its products by the hash of the pair, and map-side combining shrinks it
   before any exchange.
2. One ``GROUPING SETS`` aggregate computes the per-product, per-customer and
   overall sums in a single pass over the joined pairs.
3. A final aggregate per report group picks the tops with ``min(struct(-amount,
   name))``: a partial-aggregatable arg-max that breaks ties by name without a
   window or a sort.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mercato.operators.joins import customer_names
from mercato.operators.period import sale_date

METRIC_COLUMNS = (
    "registros", "total", "producto_top", "monto_producto", "cliente_top", "monto_cliente",
)


def pair_sums(ventas: DataFrame, by: dict[str, Column] | None = None,
              where: Column | None = None) -> DataFrame:
    """Sum and count of dated sales per (group, cliente_id, producto_id).

    Only rows that can join (both ids non-NULL) and fall in a period (date
    non-NULL) are kept; ``where`` narrows them further.
    """
    by = by or {}
    cond = (F.col("cliente_id").isNotNull() & F.col("producto_id").isNotNull()
            & F.col("fecha").isNotNull())
    if where is not None:
        cond = cond & where
    keyed = ventas.where(cond).select(
        *[expr.alias(name) for name, expr in by.items()],
        "cliente_id", "producto_id", "monto_total",
    )
    return keyed.groupBy(*by.keys(), "cliente_id", "producto_id").agg(
        F.sum("monto_total").alias("monto"),
        F.count(F.lit(1)).alias("filas"),
    )


def joined_pair_sums(pairs: DataFrame, clientes: DataFrame, productos: DataFrame) -> DataFrame:
    """Attach customer and product names to the pair sums (inner joins)."""
    products = productos.select("producto_id", F.col("nombre").alias("producto"))
    return pairs.join(customer_names(clientes), "cliente_id").join(products, "producto_id")


def _arg_max(level: Column, amount: str, name: str) -> Column:
    """Largest amount at a grouping level, ties to the smallest name, NULL names skipped."""
    key = F.struct(
        (-F.coalesce(F.col(amount), F.lit(0).cast("decimal(22,2)"))).alias("neg"),
        F.col(name).alias("name"),
    )
    return F.min(F.when(level & F.col(name).isNotNull(), key))


def metrics_by(joined: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Report numbers per group from joined pair sums; every group present in the input.

    Output: *by, registros, total, producto_top, monto_producto, cliente_top,
    monto_cliente.  Groups without joined rows are simply absent; a global
    aggregate (``by=()``) always returns its one row.
    """
    sets = joined.groupingSets(
        [[*by, "producto"], [*by, "cliente"], list(by)], *by, "producto", "cliente"
    ).agg(
        F.sum("monto").alias("monto"),
        F.sum("filas").alias("filas"),
        F.grouping("producto").alias("gp"),
        F.grouping("cliente").alias("gc"),
    )
    is_total = (F.col("gp") == 1) & (F.col("gc") == 1)
    is_product = (F.col("gp") == 0) & (F.col("gc") == 1)
    is_customer = (F.col("gp") == 1) & (F.col("gc") == 0)
    picked = sets.groupBy(*by).agg(
        F.sum(F.when(is_total, F.col("filas"))).alias("registros"),
        F.sum(F.when(is_total, F.col("monto"))).alias("total"),
        _arg_max(is_product, "monto", "producto").alias("tp"),
        _arg_max(is_customer, "monto", "cliente").alias("tc"),
    )
    zero = F.lit(0).cast("decimal(22,2)")
    return picked.select(
        *by,
        F.coalesce(F.col("registros"), F.lit(0).cast("bigint")).alias("registros"),
        F.coalesce(F.col("total"), zero).cast("decimal(22,2)").alias("total"),
        F.col("tp.name").alias("producto_top"),
        (-F.col("tp.neg")).cast("decimal(22,2)").alias("monto_producto"),
        F.col("tc.name").alias("cliente_top"),
        (-F.col("tc.neg")).cast("decimal(22,2)").alias("monto_cliente"),
    )


def revenue_by_name(joined: DataFrame, name: str, out: str) -> DataFrame:
    """Stored amount per non-NULL name; a name whose amounts are all NULL gets 0.00."""
    return (
        joined.where(F.col(name).isNotNull())
        .groupBy(F.col(name).alias(out))
        .agg(F.coalesce(F.sum("monto"), F.lit(0).cast("decimal(22,2)")).cast("decimal(22,2)").alias("monto"))
    )


def top_name(revenue: DataFrame, name: str, out: str, amount: str) -> DataFrame:
    """The name with the largest amount (``monto``), ties to the smallest name; one row of NULLs if there is none."""
    return revenue.agg(F.min(F.struct((-F.col("monto")).alias("neg"), F.col(name).alias("name"))).alias("top")).select(
        F.col("top.name").alias(out), (-F.col("top.neg")).cast("decimal(22,2)").alias(amount))


def report_metrics(ventas: DataFrame, clientes: DataFrame, productos: DataFrame,
                   by: dict[str, Column] | None = None, where: Column | None = None) -> DataFrame:
    """Pre-aggregate, join and compute the report numbers per group."""
    by = by or {}
    joined = joined_pair_sums(pair_sums(ventas, by, where), clientes, productos)
    return metrics_by(joined, tuple(by.keys()))


def month_key() -> dict[str, Column]:
    """Grouping by calendar month of the sale date (NULL dates belong to no month)."""
    return {"mes": F.trunc(sale_date(), "month")}


def rounded_mean(col: str, scale: int = 2, out_type: str = "decimal(12,2)") -> Column:
    """Exact mean of the non-NULL values rounded once, halves away from zero.

    ``avg`` on decimals rounds to 6 places before any final rounding; the
    exact sum divided by the count does not.  NULL when there is no value.
    """
    total = F.sum(F.col(col))
    n = F.count(F.col(col))
    return F.round(F.try_divide(total, n.cast("decimal(20,0)")), scale).cast(out_type)


def category_summary(ventas: DataFrame, productos: DataFrame,
                     by: dict[str, Column] | None = None) -> DataFrame:
    """Per category (NULL a group): total, number of sales and exact rounded mean.

    Sales are first reduced to one row per (group, producto_id) with their
    sum, row count and count of non-NULL amounts; the join to the catalogue
    then multiplies those partials for repeated product ids exactly as a row
    join would, and the per-category mean is the exact ratio of the sums.
    """
    by = by or {}
    partial = (
        ventas.where(F.col("producto_id").isNotNull())
        .select(*[e.alias(n) for n, e in by.items()], "producto_id", "monto_total")
        .groupBy(*by.keys(), "producto_id")
        .agg(
            F.sum("monto_total").alias("s"),
            F.count(F.lit(1)).alias("n"),
            F.count("monto_total").alias("nm"),
        )
    )
    joined = partial.join(productos.select("producto_id", "categoria"), "producto_id")
    total = F.sum("s")
    return joined.groupBy(*by.keys(), "categoria").agg(
        total.cast("decimal(22,2)").alias("total_ventas"),
        F.sum("n").alias("total_transacciones"),
        # A sum of sums has so wide a type that dividing it would round first.
        F.round(F.try_divide(total.cast("decimal(22,2)"), F.sum("nm").cast("decimal(20,0)")), 2)
        .cast("decimal(12,2)").alias("promedio_venta"),
    )
