"""Report metrics kept up to date while sales rows stream in.

Each micro-batch of new sales is reduced to partial sums per
(cliente_id, producto_id) — the same pre-aggregation the batch report uses —
plus the batch's first and last date, and stored as an attempt of its
micro-batch (:mod:`mercato.streaming.state`), so a replayed batch counts once.  The metrics
are the batch report over the accumulated partials: sums are linear, so
partials of any split of the rows give exactly the whole-table numbers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from mercato.operators import metrics
from mercato.operators.period import sale_date
from mercato.streaming.state import read_committed, write_attempt

PAIRS = "pares"
PERIOD = "periodo"


def process_batch(batch: DataFrame, batch_id: int, state_dir: str) -> None:
    sales = batch.checkpoint()
    write_attempt(metrics.pair_sums(sales), state_dir, PAIRS, batch_id)
    write_attempt(sales.agg(F.min(sale_date()).alias("fecha_min"), F.max(sale_date()).alias("fecha_max")),
                  state_dir, PERIOD, batch_id)


def start(sales_stream: DataFrame, state_dir: str, checkpoint: str,
          available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    writer = (
        sales_stream.writeStream
        .foreachBatch(lambda df, batch_id: process_batch(df, batch_id, state_dir))
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime=processing_time or "1 minute")
    return writer.start()


def current_metrics(spark: SparkSession, state_dir: str, clientes: DataFrame,
                    productos: DataFrame) -> DataFrame:
    """The headline report row over every row streamed so far (none while nothing joins)."""
    pairs = (
        read_committed(spark, state_dir, PAIRS)
        .groupBy("cliente_id", "producto_id")
        .agg(F.sum("monto").alias("monto"), F.sum("filas").alias("filas"))
    )
    per = read_committed(spark, state_dir, PERIOD)
    lo = per.select(F.min("fecha_min")).scalar()
    hi = per.select(F.max("fecha_max")).scalar()
    m = metrics.metrics_by(metrics.joined_pair_sums(pairs, clientes, productos))
    return m.where(F.col("registros") > 0).select(
        lo.alias("fecha_min"), hi.alias("fecha_max"), *metrics.METRIC_COLUMNS)
