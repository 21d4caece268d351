"""Exactly-once micro-batch output without deleting anything.

A micro-batch may run more than once (a restart replays the last batch whose
commit was not recorded).  Each run writes its output to a fresh attempt
folder ``<name>/lote=<batch>/intento=<attempt>`` and, once that write has
committed, records the attempt in ``<name>_hechos``.  Readers take, per
batch, only the latest recorded attempt, so a replayed batch counts once and
an attempt cut off mid-write is never read.  Earlier attempts stay on disk.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_attempt(df: DataFrame, state_dir: str, name: str, batch_id: int) -> None:
    base = state_dir.rstrip("/")
    attempt = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    df.write.parquet(f"{base}/{name}/lote={batch_id}/intento={attempt}")
    df.sparkSession.createDataFrame([(batch_id, attempt)], "lote int, intento string") \
        .write.parquet(f"{base}/{name}_hechos/lote={batch_id}/intento={attempt}")


def has_committed(spark: SparkSession, state_dir: str, name: str) -> bool:
    """Whether any attempt has been recorded under this name."""
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{state_dir.rstrip('/')}/{name}_hechos")
    return path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(path)


def read_committed(spark: SparkSession, state_dir: str, name: str) -> DataFrame:
    """Rows of the latest recorded attempt of every batch (one small table picks them)."""
    base = state_dir.rstrip("/")
    done = spark.read.parquet(f"{base}/{name}_hechos")
    latest = done.groupBy("lote").agg(F.max("intento").alias("intento"))
    data = spark.read.parquet(f"{base}/{name}")
    return data.join(latest, ["lote", "intento"], "left_semi").drop("lote", "intento")
