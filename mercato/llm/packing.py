"""Pack documents into training sequences along a Hilbert curve.

Each document's hashed words are projected to a few dimensions, and the place of
that point on a Hilbert curve is its sort key: documents near each other on the
curve use similar words.  A range sort by that key lays them out, and each
partition fills its sequences one after the other, cutting documents where a
sequence is full, so that only its last sequence needs padding.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mercato.llm.text import slices, word_hashes
from mercato.llm.tokens import token_ids
from mercato.llm.work import staged
from mercato.sources.tables import read_table

DIMENSIONS, BITS = 4, 12
_PIECE = pa.schema([(c, pa.int64()) for c in ("doc_id", "start", "length", "doc_tokens", "sequence_id", "offset")] + [("ids", pa.binary())])


def project(texts: list[str | None]) -> np.ndarray:
    """Each text's point: a random projection of its word counts, scaled to a grid of 2**BITS cells a side."""
    points = np.zeros((len(texts), DIMENSIONS))
    for begin, end in slices(texts):
        hashes, bounds = word_hashes(texts[begin:end])
        for d in range(DIMENSIONS):
            signs = ((hashes >> np.uint64(d)) & np.uint64(1)).astype(np.int64) * 2 - 1
            total = np.concatenate([[0], np.cumsum(signs)])[bounds]
            points[begin:end, d] = np.diff(total) / np.maximum(np.diff(bounds), 1)
    # Most points lie near the middle; the square root spreads them over the grid.
    spread = np.sign(points) * np.sqrt(np.abs(points))
    return ((spread + 1) / 2 * ((1 << BITS) - 1)).astype(np.int64)


def hilbert_keys(points: np.ndarray) -> np.ndarray:
    """Distance along the Hilbert curve of each grid point (rows of DIMENSIONS coordinates)."""
    x = points.T.copy()
    for bit in range(BITS - 1, 0, -1):
        low = (1 << bit) - 1
        for d in range(DIMENSIONS):
            turned = (x[d] >> bit) & 1 == 1
            swap = np.where(turned, 0, (x[0] ^ x[d]) & low)
            x[0] ^= np.where(turned, low, swap)
            x[d] ^= swap
    for d in range(1, DIMENSIONS):
        x[d] ^= x[d - 1]
    flip = np.zeros(len(points), np.int64)
    for bit in range(BITS - 1, 0, -1):
        flip ^= np.where((x[-1] >> bit) & 1 == 1, (1 << bit) - 1, 0)
    x ^= flip
    key = np.zeros(len(points), np.int64)
    for bit in range(BITS - 1, -1, -1):
        for d in range(DIMENSIONS):
            key = (key << 1) | ((x[d] >> bit) & 1)
    return key


def pack_documents(documents: DataFrame, vocabulary_file: str, end_id: int, length: int = 2048) -> DataFrame:
    """Pieces of documents in sequences of ``length`` ids.

    Returns doc_id, start (its document's ids before the piece), length,
    doc_tokens, sequence_id, offset and ids (binary, little-endian unsigned
    32-bit).  Every row of ``documents`` is packed, whatever its doc_id; a NULL
    text is one end id.  Only a partition's last sequence can be short and needs
    padding to ``length``.
    """
    placed = documents.select("doc_id", "text").withColumn("place", _curve("text"))
    encoded, width = token_ids(placed, vocabulary_file, end_id, keep=("doc_id", "place"))
    kind = f"<u{width}"

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequence, offset = TaskContext.get().partitionId() << 32, 0
        for batch in batches:
            for k in range(0, batch.num_rows, 500):
                rows = []
                some = batch.slice(k, 500)
                for doc_id, text in zip(some["doc_id"].to_pylist(), some["ids"].to_pylist()):
                    ids = np.frombuffer(text, kind).astype("<u4")
                    start = 0
                    while start < len(ids):
                        piece = ids[start : start + length - offset]
                        rows.append((doc_id, start, len(piece), len(ids), sequence, offset, piece.tobytes()))
                        start += len(piece)
                        offset += len(piece)
                        if offset == length:
                            sequence, offset = sequence + 1, 0
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), _PIECE.types)], schema=_PIECE)

    # The tie-breakers spread copies, which share a place, over partitions.
    order = ("place", "doc_id", F.xxhash64("ids"))
    return (
        staged(encoded, "token-ids").repartitionByRange(*order).sortWithinPartitions(*order)
        .mapInArrow(fill, "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary")
    )


@F.pandas_udf(T.LongType())
def _curve(texts: pd.Series) -> pd.Series:
    return pd.Series(hilbert_keys(project(texts.tolist())))


def packed_corpus(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack all documents into sequences of 2048 ids, id 1 after each, and list the pieces with their checksums."""
    return pack_table(read_table(spark, tables_dir, "documents"), tokenizer_dir)


def pack_table(documents: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """The pieces of ``documents`` as ``packed_corpus`` lists them."""
    vocabulary = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_documents(documents, vocabulary, end_id=1).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
