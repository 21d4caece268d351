"""Exact copies among texts, by an index of live digests that can grow and shrink.

The index deals SHA-256 digests to buckets.  A bucket holds its digests, each with
the smallest doc_id and the number of rows that have it, and a cuckoo filter over
them.  A digest that the filter doesn't know is new and is added unseen; one that
it knows is looked up in the bucket, which tells real copies from chance hits.  A
filter that overflows is built anew, larger, from the bucket's digests.

Texts are equal if they are the same after each run of white space (space, tab,
line feed, vertical tab, form feed, carriage return) has become one space.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.llm.cuckoo import CuckooFilter
from mercato.llm.work import join_classes, small_batches, staged
from mercato.sources.tables import read_table

#: White space that is not a single space already.
_SPACES = re.compile(rb"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+")
_CHUNK = 1 << 13  # rows looked up at a time
_BUCKET_ROWS = 50_000
_STATE = "bucket int, digest binary, doc_id long, copies long, slots binary"


def text_digest(text: bytes | None) -> bytes:
    """SHA-256 of a UTF-8 text with its white space made even; NULL counts as empty."""
    return hashlib.sha256(_SPACES.sub(b" ", text or b"")).digest()


@dataclass(frozen=True)
class CopyIndex:
    """``documents`` has the live rows (doc_id, digest, bucket), ``state`` what every bucket holds.

    Rows of ``state`` are digests with their smallest doc_id and number of rows;
    one more row per bucket, without a digest, holds the filter's slots.  Both are
    stored tables.  Changes return a new index and leave the old one as it is.
    """

    documents: DataFrame
    state: DataFrame
    buckets: int


def _signed(documents: DataFrame, buckets: int) -> DataFrame:
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            digests = [text_digest(t.as_buffer() if t.is_valid else None) for t in batch["text"]]
            dealt = np.frombuffer(b"".join(digests), ">u4").reshape(-1, 8)[:, -1] % buckets
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(digests, pa.binary()), pa.array(dealt.astype(np.int32))], ["doc_id", "digest", "bucket"])

    rows = small_batches(documents).select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return rows.mapInArrow(sign, "doc_id long, digest binary, bucket int")


def _combined(rows: pd.DataFrame) -> pd.DataFrame:
    return rows.groupby(["bucket", "digest"], as_index=False).agg({"doc_id": "min", "copies": "sum"})


def _counted(signed: DataFrame) -> DataFrame:
    """One row per digest and batch, so that a text with very many copies sends few rows to its bucket."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.to_pandas(types_mapper={pa.int64(): pd.Int64Dtype()}.get).assign(copies=1)
            yield pa.RecordBatch.from_pandas(_combined(rows)[["bucket", "digest", "doc_id", "copies"]], preserve_index=False)

    return signed.select("bucket", "digest", "doc_id").mapInArrow(count, "bucket int, digest binary, doc_id long, copies long")


def _keys(digests: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(digests), "<u8").reshape(-1, 4)[:, 0]


class _Bucket:
    """A bucket's digests with [smallest doc_id, rows], and the filter over them."""

    def __init__(self, state: pd.DataFrame):
        held = state[state["digest"].notna()]
        self.held = {d: [None if pd.isna(i) else int(i), int(n)] for d, i, n in zip(held["digest"], held["doc_id"], held["copies"])}
        slots = state["slots"].dropna()
        self.filter = CuckooFilter(np.frombuffer(slots.iat[0], np.uint16).copy()) if len(slots) else CuckooFilter.sized(len(self.held))

    def add(self, rows: pd.DataFrame) -> None:
        """Count rows with distinct digests."""
        digests = rows["digest"].tolist()
        new = []
        for digest, doc_id, copies, hit in zip(digests, rows["doc_id"], rows["copies"], self.filter.contains(_keys(digests))):
            doc_id = None if pd.isna(doc_id) else int(doc_id)
            known = self.held.get(digest) if hit else None
            if known is None:
                self.held[digest] = [doc_id, int(copies)]
                new.append(digest)
            else:
                known[0] = min((i for i in (known[0], doc_id) if i is not None), default=None)
                known[1] += int(copies)
        if new and not self.filter.insert(_keys(new)):
            self.resize()

    def resize(self) -> None:
        size = 2 * len(self.held)
        self.filter = CuckooFilter.sized(size)
        while not self.filter.insert(_keys(list(self.held))):
            size *= 2
            self.filter = CuckooFilter.sized(size)

    def replace(self, rows: pd.DataFrame) -> None:
        """Give digests what is left of them; those without any row leave the index."""
        gone = []
        for digest, doc_id, copies in zip(rows["digest"], rows["doc_id"], rows["copies"]):
            if copies:
                self.held[digest] = [None if pd.isna(doc_id) else int(doc_id), int(copies)]
            else:
                del self.held[digest]
                gone.append(digest)
        if gone:
            self.filter.delete(_keys(gone))

    def rows(self, bucket: int) -> pd.DataFrame:
        ids = [i for i, _ in self.held.values()]
        return pd.DataFrame({
            "bucket": bucket, "digest": [*self.held, None], "doc_id": pd.array([*ids, None], "Int64"),
            "copies": pd.array([*(n for _, n in self.held.values()), None], "Int64"),
            "slots": [None] * len(ids) + [self.filter.slots.tobytes()]})


def _changed(rows: DataFrame, state: DataFrame, replace: bool) -> DataFrame:
    def change(key: tuple, rows: pd.DataFrame, state: pd.DataFrame) -> pd.DataFrame:
        bucket = _Bucket(state)
        if replace:
            bucket.replace(rows)
        else:
            for k in range(0, len(rows), _CHUNK):
                bucket.add(_combined(rows.iloc[k : k + _CHUNK].astype({"doc_id": "Int64"})))
        return bucket.rows(key[0])

    return staged(rows.groupBy("bucket").cogroup(state.groupBy("bucket")).applyInPandas(change, _STATE), "copy-buckets")


def new_index(spark: SparkSession, buckets: int = 256) -> CopyIndex:
    """An empty index; a bucket should get some ten thousand different texts."""
    return CopyIndex(spark.createDataFrame([], "doc_id long, digest binary, bucket int"), spark.createDataFrame([], _STATE), buckets)


def add_texts(index: CopyIndex, documents: DataFrame) -> CopyIndex:
    """The index with all rows of ``documents`` (doc_id, text) added."""
    signed = staged(_signed(documents, index.buckets), "text-digests")
    return CopyIndex(index.documents.union(signed), _changed(_counted(signed), index.state, replace=False), index.buckets)


def remove_texts(index: CopyIndex, doc_ids: DataFrame) -> CopyIndex:
    """The index without the rows whose doc_id is in ``doc_ids`` (doc_id); ids that it doesn't hold don't matter."""
    gone = doc_ids.select(F.col("doc_id").cast("long").alias("doc_id")).distinct()
    left = staged(index.documents.join(gone, "doc_id", "left_anti").select("doc_id", "digest", "bucket"), "text-digests")
    touched = staged(index.documents.join(gone, "doc_id", "left_semi").select("bucket", "digest").distinct(), "removed-digests")
    # What is left of a text with very many copies is added up before it meets the removed ones.
    rest = left.groupBy("digest").agg(F.min("doc_id").alias("doc_id"), F.count(F.lit(1)).alias("copies"))
    changes = touched.join(rest, "digest", "left").select("bucket", "digest", "doc_id", F.coalesce("copies", F.lit(0)).alias("copies"))
    return CopyIndex(left, _changed(changes, index.state, replace=True), index.buckets)


def copy_groups(index: CopyIndex) -> DataFrame:
    """(doc_id, keep_id, group_size, kept, digest) of every live row; the smallest doc_id of equal texts stays.

    Rows without a doc_id count in their group and stay only if no row of it has
    one.  Rows that repeat a doc_id and its text are all marked as kept.
    """
    classes = index.state.where(F.col("digest").isNotNull()).select("digest", F.col("doc_id").alias("keep_id"), F.col("copies").alias("group_size"))
    rows = index.documents.select("doc_id", "digest")
    joined = join_classes(rows, classes, ["digest"], "group_size")
    return joined.select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "digest")


def copied_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact copies among all documents: which row stays for each, and how many share its text."""
    documents = read_table(spark, tables_dir, "documents")
    index = add_texts(new_index(spark, max(256, documents.count() // _BUCKET_ROWS)), documents)
    return copy_groups(index).withColumn("text_sha256", F.lower(F.hex("digest"))).drop("digest")
