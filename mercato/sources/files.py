"""The incoming file folder: classification and current versions.

Files arrive as rows (archivo_id, ruta, modificado, contenido) — the
``archivos`` table, or ``spark.read.format("binaryFile")`` renamed to those
columns.  One executor pass over the content computes each file's SHA-256 and
tries to open it as a workbook; everything else works on that small,
one-row-per-file table, never moving content through a shuffle.

Current versions: per path the latest ``modificado`` (ties: larger id); of
current files with identical content only the earliest (modificado, then id)
counts, so a byte-identical re-upload is loaded once.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mercato.sources.xlsx import _arrow_schema, _open
from mercato.shipping import ship_with_tasks

INSPECT_SCHEMA = T.StructType([
    T.StructField("archivo_id", T.LongType()),
    T.StructField("firma", T.StringType()),
    T.StructField("hojas", T.ArrayType(T.StringType())),
    T.StructField("error", T.StringType()),
])

LOCK_PREFIX = "~$"
BROADCAST_FILES = 1_000_000


def file_name(ruta: str = "ruta") -> Column:
    return F.element_at(F.split(F.col(ruta), "/"), -1)


def from_binary_files(df: DataFrame) -> DataFrame:
    """Adapt ``spark.read.format('binaryFile')`` output to the file-folder columns."""
    return df.select(
        F.xxhash64("path").alias("archivo_id"), F.col("path").alias("ruta"),
        F.col("modificationTime").cast("timestamp_ntz").alias("modificado"),
        F.col("length").alias("tamano"), F.col("content").alias("contenido"),
    )


def spread_files(files: DataFrame) -> DataFrame:
    """Give decoding at least one task per core, each with about as many files.

    Decoding is CPU-bound (XML parsing, hashing), so the files are dealt out
    round-robin.  The partitions of a scan don't do: Parquet rows are read by
    the one task whose split holds the middle of their row group, so a table of
    a few large row groups has many partitions, most of them empty.  Call it on
    the table as read, where counting partitions only plans the scan.
    """
    cores = files.sparkSession.sparkContext.defaultParallelism
    return files.repartition(max(cores, files.rdd.getNumPartitions()))


def inspect(files: DataFrame) -> DataFrame:
    """(archivo_id, firma, hojas, error) for every file, in one pass over the content."""
    arrow_schema = _arrow_schema(INSPECT_SCHEMA)

    def run(batches):
        for batch in batches:
            out = []
            for aid, content in zip(batch.column("archivo_id").to_pylist(),
                                    batch.column("contenido").to_pylist()):
                content = content or b""
                wb, err = _open(content)
                out.append({"archivo_id": aid, "firma": hashlib.sha256(content).hexdigest(),
                            "hojas": wb.sheet_names if wb else None, "error": err})
            yield pa.RecordBatch.from_pylist(out, schema=arrow_schema)

    return files.select("archivo_id", "contenido").mapInArrow(run, INSPECT_SCHEMA)


def triage(files: DataFrame) -> DataFrame:
    """One row per file: archivo_id, ruta, modificado, clase, vigente, copia_de, firma, hojas, error.

    clase: 'bloqueo' (name starts with '~$'), 'csv', 'xlsx' (opens as a
    workbook), 'ilegible' (.xlsx that does not), else 'otro'.
    """
    meta = files.select("archivo_id", "ruta", "modificado").join(inspect(files), "archivo_id")
    return triage_meta(meta.checkpoint())


def classify(name: Column, error: Column) -> Column:
    return (
        F.when(name.startswith(LOCK_PREFIX), "bloqueo")
        .when(name.endswith(".csv"), "csv")
        .when(name.endswith(".xlsx") & error.isNull(), "xlsx")
        .when(name.endswith(".xlsx"), "ilegible")
        .otherwise("otro")
    )


def triage_meta(meta: DataFrame) -> DataFrame:
    """Triage from per-file metadata (archivo_id, ruta, modificado, firma, hojas, error)."""
    order = F.struct("modificado", "archivo_id")
    first_copy = meta.groupBy("firma").agg(F.min(order)["archivo_id"].alias("primero"))
    latest = meta.groupBy("ruta").agg(F.max(order)["archivo_id"].alias("ultimo"))
    m = meta.join(first_copy, "firma").join(latest, "ruta")
    is_latest = F.col("archivo_id") == F.col("ultimo")
    latest_first = (
        m.where(is_latest).groupBy("firma")
        .agg(F.min(F.struct("modificado", "archivo_id"))["archivo_id"].alias("primero_vigente"))
    )
    return m.join(latest_first, "firma", "left").select(
        "archivo_id", "ruta", "modificado", classify(file_name(), F.col("error")).alias("clase"),
        (is_latest & (F.col("archivo_id") == F.col("primero_vigente"))).alias("vigente"),
        F.when(F.col("primero") != F.col("archivo_id"), F.col("primero")).alias("copia_de"),
        "firma", "hojas", "error",
    )


def current_files(files: DataFrame, triaged: DataFrame, clase: str) -> DataFrame:
    """Content rows of the current files of one class.

    A semi-join against one id per file.  Up to ``BROADCAST_FILES`` ids are sent
    to every task, so the content is not shuffled and stays spread as it was.
    """
    ids = triaged.where(F.col("vigente") & (F.col("clase") == clase)).select("archivo_id")
    if ids.count() <= BROADCAST_FILES:
        ids = F.broadcast(ids)
    return files.join(ids, "archivo_id", "left_semi")


ship_with_tasks(__name__)
