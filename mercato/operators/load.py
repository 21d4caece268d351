"""Table loads by replace, append or upsert, and ordered change batches.

All are set operations on DataFrames; the caller publishes the result with
:func:`mercato.sinks.tables.publish` (new location, then switch).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def replace(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """The incoming rows, unless there are none: then the stored rows stay."""
    return stored if incoming.isEmpty() else incoming.select(*stored.columns)


def append(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Stored rows followed by incoming rows; nothing is checked or removed."""
    return stored.unionByName(incoming.select(*stored.columns))


def key_problems(batch: DataFrame, key: str) -> DataFrame:
    """Why a batch is unusable as an upsert: NULL keys or keys present twice.

    Output: (motivo, filas) for each problem found; empty for a clean batch.
    """
    nulls = batch.where(F.col(key).isNull()).agg(F.count(F.lit(1)).alias("filas")) \
        .select(F.lit("clave_nula").alias("motivo"), "filas")
    dups = (
        batch.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > 1).agg(F.count(F.lit(1)).alias("filas"))
        .select(F.lit("clave_repetida").alias("motivo"), "filas")
    )
    return nulls.unionByName(dups).where(F.col("filas") > 0)


def upsert(stored: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Stored rows whose key is not in the batch (repeats kept) plus every batch row.

    The batch must have unique, non-NULL keys (see :func:`key_problems`).
    The result is idempotent: applying the same batch twice equals once.
    """
    keys = batch.select(key).distinct()
    return stored.join(keys, key, "left_anti").unionByName(batch.select(*stored.columns))


def batch_problems(batches: DataFrame, batch_col: str, key: str) -> DataFrame:
    """Per rejected batch: (batch, motivos) where motivos lists clave_nula / clave_repetida."""
    nulls = batches.where(F.col(key).isNull()).select(batch_col).distinct() \
        .withColumn("motivo", F.lit("clave_nula"))
    dups = (
        batches.where(F.col(key).isNotNull()).groupBy(batch_col, key).agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > 1).select(batch_col).distinct()
        .withColumn("motivo", F.lit("clave_repetida"))
    )
    return nulls.unionByName(dups).groupBy(batch_col).agg(
        F.array_sort(F.collect_set("motivo")).alias("motivos"))


def apply_batches(stored: DataFrame, batches: DataFrame, batch_col: str, key: str) -> DataFrame:
    """Apply change batches in ascending order, as a single set operation.

    Applying valid batches one after another leaves, for every key touched by
    some valid batch, exactly the row of the *last* valid batch holding it,
    and leaves untouched keys as they were.  That closed form is computed
    directly: no loop over batches, no sequential state.
    """
    rejected = batch_problems(batches, batch_col, key).select(batch_col)
    valid = batches.join(rejected, batch_col, "left_anti")
    last = valid.groupBy(key).agg(F.max(batch_col).alias(batch_col))
    winners = valid.join(last, [key, batch_col])
    untouched = stored.join(last.select(key), key, "left_anti")
    return untouched.unionByName(winners.select(*stored.columns))


def batch_history(stored: DataFrame, batches: DataFrame, batch_col: str, key: str, time_col: str) -> DataFrame:
    """Every row the table held while the batches were applied in ascending order.

    Adds the batch that brought a row and its time (``<batch_col>``, ``desde``;
    NULL for stored rows), and the next valid batch with the same key and that
    row's time (``<batch_col>_fin``, ``hasta``; NULL while the row is current).
    """
    rejected = batch_problems(batches, batch_col, key).select(batch_col)
    valid = batches.join(rejected, batch_col, "left_anti").select(*stored.columns, batch_col, F.col(time_col).alias("desde"))
    # A valid batch holds a key once, so a key has at most one row per batch here.
    later = F.lead(F.struct(batch_col, "desde")).over(Window.partitionBy(key).orderBy(batch_col))
    first = valid.groupBy(key).agg(F.min(F.struct(batch_col, "desde")).alias("next"))
    before = stored.join(first, key, "left").select(
        *stored.columns, F.lit(None).cast(valid.schema[batch_col].dataType).alias(batch_col),
        F.lit(None).cast(valid.schema["desde"].dataType).alias("desde"), "next")
    return before.unionByName(valid.withColumn("next", later)).select(
        *stored.columns, batch_col, "desde",
        F.col("next")[batch_col].alias(f"{batch_col}_fin"), F.col("next")["desde"].alias("hasta"))
