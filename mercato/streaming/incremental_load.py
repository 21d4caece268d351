"""Streaming load of sales from files as they arrive.

Files stream in (``readStream`` over the folder's rows, in modification
order).  Each micro-batch, in ``foreachBatch``:

* inspects the new files once (content hash, whether a workbook opens) and
  records them in a file register;
* decodes their sale rows (ventas sheet or CSV lines) and stores the good
  rows, and the rejected ones in quarantine;

each written as an attempt of its micro-batch (:mod:`mercato.streaming.state`),
so a batch replayed after a restart counts once: nothing is loaded twice or lost.
Progress (source offsets) lives in the stream's checkpoint.

The loaded table is the stored rows of the files that are *current* by the
register: per path the newest version, and of byte-identical current files
only the earliest.  A newer version of a path therefore withdraws the older
version's rows, a later identical copy adds nothing, and the result depends
only on the set of files seen — not on arrival order or on where the stream
was stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from mercato.schema import VENTAS
from mercato.sources import files as FS
from mercato.sources.sales_files import sale_rows
from mercato.streaming.state import read_committed, write_attempt

REGISTER = "registro"
ROWS = "filas"
QUARANTINE = "cuarentena"


def process_batch(batch: DataFrame, batch_id: int, state_dir: str) -> None:
    """Register, decode and store one micro-batch of files (idempotent per batch id)."""
    files = FS.spread_files(batch.select("archivo_id", "ruta", "modificado", "contenido")).checkpoint()
    meta = files.select("archivo_id", "ruta", "modificado").join(FS.inspect(files), "archivo_id")
    meta = meta.withColumn("clase", FS.classify(FS.file_name(), F.col("error"))).checkpoint()
    _write(meta, state_dir, REGISTER, batch_id)
    # By name alone, since workbooks that don't open give no rows; a join would gather the files in few tasks.
    named = files.where(F.col("archivo_id").isNotNull()).withColumn("clase", FS.classify(FS.file_name(), F.lit(None).cast("string")))
    rows = sale_rows(named.where(F.col("clase") == "xlsx"), named.where(F.col("clase") == "csv")).checkpoint()
    _write(rows.where("ok").drop("ok"), state_dir, ROWS, batch_id)
    _write(rows.where(~F.col("ok")).drop("ok"), state_dir, QUARANTINE, batch_id)


def _write(df: DataFrame, state_dir: str, name: str, batch_id: int) -> None:
    write_attempt(df, state_dir, name, batch_id)


def start(files_stream: DataFrame, state_dir: str, checkpoint: str,
          available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Start the load; ``files_stream`` has the file-folder columns."""
    writer = (
        files_stream.writeStream
        .foreachBatch(lambda df, batch_id: process_batch(df, batch_id, state_dir))
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime=processing_time or "1 minute")
    return writer.start()


def _read_state(spark: SparkSession, state_dir: str, name: str) -> DataFrame:
    return read_committed(spark, state_dir, name)


def current_rows(spark: SparkSession, state_dir: str, with_position: bool = False) -> DataFrame:
    """The loaded sales: rows of the current files, with their path and fecha as a date."""
    register = _read_state(spark, state_dir, REGISTER).drop("clase")
    current = FS.triage_meta(register).where(
        F.col("vigente") & F.col("clase").isin("xlsx", "csv")).select("archivo_id", "ruta")
    rows = _read_state(spark, state_dir, ROWS)
    extra = ["archivo_id", "fila"] if with_position else []
    return rows.join(current, "archivo_id").select(
        "ruta", *[c if c != "fecha" else F.to_date("fecha").alias("fecha") for c in VENTAS.columns],
        *extra)


def loaded_files(spark: SparkSession, state_dir: str) -> DataFrame:
    """The file register with each file's class and whether it is current."""
    register = _read_state(spark, state_dir, REGISTER).drop("clase")
    return FS.triage_meta(register)
