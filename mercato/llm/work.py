"""Tables an operator writes for itself on the cluster's shared storage."""

from __future__ import annotations

import uuid

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.session import checkpoint_dir


def work_folder(spark: SparkSession, name: str) -> str:
    """A new folder name under the shared checkpoint folder."""
    return f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once and read it back, so later steps never recompute it.

    The rows survive lost executors, unlike cached ones.
    """
    folder = work_folder(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def small_batches(df: DataFrame) -> DataFrame:
    """``df``, with its session set to send Python workers a few megabytes of rows at a time, however long texts are."""
    df.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", "4MB")
    return df


def join_classes(rows: DataFrame, classes: DataFrame, keys: list[str], size: str) -> DataFrame:
    """Join each row to its class; ``size`` is the column of ``classes`` that counts the class's rows.

    Both sides are read twice, so they should be stored or cheap.  At most a
    thousand classes can each have a thousandth of all rows.  They are joined by
    broadcast, so that none of them fills a task.
    """
    busy = F.broadcast(classes.where(F.col(size) > F.lit(max(rows.count() // 1000, 1))))
    return rows.join(busy, keys).union(rows.join(busy.select(*keys), keys, "left_anti").join(classes, keys))


def labelled(documents: DataFrame, labels: DataFrame, column: str, broadcast_rows: int = 2_000_000) -> DataFrame:
    """(doc_id, text, label) of the documents that ``labels`` gives a 0 or 1 in ``column``.

    Labels of up to ``broadcast_rows`` rows (16 bytes each) are sent to every
    executor, so that no text is shuffled; more are joined by a shuffle.
    """
    known = labels.select("doc_id", F.col(column).cast("int").alias("label")).where(F.col("label").isin(0, 1))
    if known.count() <= broadcast_rows:
        known = F.broadcast(known)
    return documents.select("doc_id", "text").join(known, "doc_id")


def unlabelled(documents: DataFrame, known: DataFrame, broadcast_rows: int = 2_000_000) -> DataFrame:
    """The rows of ``documents`` whose doc_id is not in ``known``, ready to be read several times.

    Up to ``broadcast_rows`` known ids are sent to every executor, so that no text
    is shuffled; with more, the texts are shuffled once and the result is stored.
    """
    ids = known.select("doc_id")
    if ids.count() <= broadcast_rows:
        return documents.join(F.broadcast(ids), "doc_id", "left_anti")
    return staged(documents.join(ids, "doc_id", "left_anti"), "unlabelled")


def fold(doc_id: str = "doc_id", folds: int = 5) -> Column:
    """A document's fold, from the CRC-32 of its id as text."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % F.lit(folds)


def fit_logistic(x: np.ndarray, y: np.ndarray, weights: np.ndarray | None = None, ridge: float = 1e-3, steps: int = 25) -> np.ndarray:
    """Weights of a logistic regression by Newton steps; the last one is the intercept."""
    x = np.column_stack([x, np.ones(len(x))])
    weights = np.ones(len(x)) if weights is None else weights
    w = np.zeros(x.shape[1])
    keep = np.full(len(w), ridge * max(weights.sum(), 1.0))
    keep[-1] = 1e-9
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (weights * (p - y)) + keep * w
        curve = (x * (weights * np.maximum(p * (1 - p), 1e-6))[:, None]).T @ x + np.diag(keep)
        step = np.linalg.solve(curve, slope)
        w -= step * min(1.0, 5 / max(np.abs(step).max(), 1e-12))
        if np.abs(step).max() < 1e-6:
            break
    return w
