"""Token-id files: canonical Huffman codes from global counts, in ascending document order.

A file starts with the code lengths, so it can be read alone, and then holds
segments of about a million ids: document ids, their id counts, a bit-offset
checkpoint for every block of ids, and the bits.  Blocks decode independently.
All numbers are little-endian.  Spark's text sink commits the files, so they can
lie on any storage, and a lost or repeated task leaves no partial or double file.
"""

from __future__ import annotations

import os
import struct
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.llm import huffman
from mercato.llm.tokens import token_ids
from mercato.llm.work import staged, work_folder
from mercato.sources.tables import read_table

_CODE = struct.Struct("<4sI")  # mark, symbols; then a byte of code length for each
_SEGMENT = struct.Struct("<4sIQIQ")  # mark, documents, ids, checkpoints, bytes of bits
_SEGMENT_IDS = 1 << 20


def write_token_files(ids: DataFrame, width: int, folder: str) -> None:
    """Write the rows (doc_id, ids) to ``folder`` in ascending order of doc_id.

    ``ids`` is binary with ``width`` bytes per id, and read more than once, so it
    should be a stored table.  Rows without a doc_id come first and keep it NULL.
    A document is never cut: it must fit in a task's memory.
    """
    kind = f"<u{width}"

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            own = np.bincount(np.frombuffer(b"".join(batch["ids"]), kind), minlength=len(total))
            own[: len(total)] += total
            total = own
        used = np.flatnonzero(total)
        yield pd.DataFrame({"id": used, "n": total[used]})

    # One row per symbol of the vocabulary at most.
    counts = ids.select("ids").mapInPandas(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).toPandas()
    table = np.zeros(int(counts["id"].max()) + 1 if len(counts) else 0, np.int64)
    table[counts["id"].to_numpy(int)] = counts["n"]
    lengths = huffman.code_lengths(table)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes = huffman.canonical_codes(lengths)
        yield _record(_code_record(lengths))
        names, texts, size = [], [], 0
        for batch in batches:
            for name, text in zip(batch["doc_id"].to_pylist(), batch["ids"].to_pylist()):
                names.append(name)
                texts.append(text)
                size += len(text) // width
                if size >= _SEGMENT_IDS:
                    yield _record(_segment(names, texts, kind, codes, lengths))
                    names, texts, size = [], [], 0
        if names:
            yield _record(_segment(names, texts, kind, codes, lengths))

    ordered = ids.select("doc_id", "ids").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "ids")
    ordered.mapInArrow(encode, "record binary").select(F.col("record").cast("string")).write.text(folder)


def _code_record(lengths: np.ndarray) -> bytes:
    return _CODE.pack(b"CODE", len(lengths)) + lengths.tobytes()


def _code_lengths(content: bytes) -> np.ndarray:
    mark, symbols = _CODE.unpack_from(content)
    if mark != b"CODE":
        raise ValueError("not a token file")
    return np.frombuffer(content, np.uint8, symbols, _CODE.size)


def _record(content: bytes) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict({"record": [content]})


def _segment(names: list, texts: list[bytes], kind: str, codes: np.ndarray, lengths: np.ndarray) -> bytes:
    ids = np.frombuffer(b"".join(texts), kind)
    bits, offsets = huffman.pack(ids, codes, lengths)
    known = np.array([n is not None for n in names], np.uint8)
    doc_ids = np.array([int(n or 0) for n in names], "<i8")
    sizes = np.array([len(t) for t in texts], "<u8") // np.dtype(kind).itemsize
    head = _SEGMENT.pack(b"SEGM", len(names), len(ids), len(offsets), len(bits))
    return head + known.tobytes() + doc_ids.tobytes() + sizes.tobytes() + offsets.tobytes() + bits


def _segments(content: bytes) -> Iterator[tuple]:
    """(known, doc_ids, sizes, offsets, ids, bits) of each segment; one line feed follows every record."""
    at = _CODE.size + len(_code_lengths(content)) + 1
    while at < len(content):
        mark, docs, ids, checkpoints, size = _SEGMENT.unpack_from(content, at)
        if mark != b"SEGM":
            raise ValueError(f"no segment at byte {at}")
        at += _SEGMENT.size
        parts = []
        for kind, n in (("u1", docs), ("<i8", docs), ("<u8", docs), ("<u8", checkpoints)):
            parts.append(np.frombuffer(content, kind, n, at))
            at += parts[-1].nbytes
        yield *parts, ids, content[at : at + size]
        at += size + 1


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids) of every document; ``start`` counts the ids before it in all files.

    ``ids`` is binary, little-endian unsigned 32-bit.
    """
    files = spark.read.format("binaryFile").load(folder).select("path", "content")

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"]):
                parts = [(known, docs, ids) for known, docs, _, _, ids, _ in _segments(content)]
                if parts:
                    yield pd.DataFrame({"path": [path], "known": [bool(parts[0][0][0])], "first": [parts[0][1][0]], "n": [sum(p[2] for p in parts)]})

    # One small row per file gives each its place.
    found = files.mapInPandas(measure, "path string, known boolean, first long, n long").toPandas()
    found = found.sort_values(["known", "first"])
    before = dict(zip(found["path"], (found["n"].cumsum() - found["n"]).tolist()))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch["path"].to_pylist(), batch["content"].to_pylist()):
                start = before.get(path, 0)
                table = huffman.decoding_table(_code_lengths(content))
                for known, docs, sizes, offsets, count, bits in _segments(content):
                    ids = huffman.unpack(bits, offsets, count, table).astype("<u4").tobytes()
                    sizes = sizes.astype(np.int64)
                    ends = np.cumsum(sizes)
                    yield pa.RecordBatch.from_pydict({
                        "doc_id": pa.array(docs, mask=known == 0), "start": start + ends - sizes, "n_tokens": sizes,
                        "ids": [ids[4 * (e - n) : 4 * e] for e, n in zip(ends.tolist(), sizes.tolist())],
                    })
                    start += count

    return files.mapInArrow(decode, "doc_id long, start long, n_tokens long, ids binary")


def encoded_corpus(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write all documents' ids as token files, read them back and list each document's place and checksum.

    An id 2 ends each document.  ``ids_crc32`` is over the ids as unsigned 32-bit numbers.
    """
    vocabulary = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    ids, width = token_ids(read_table(spark, tables_dir, "documents"), vocabulary, end_id=2)
    folder = work_folder(spark, "token-files")
    write_token_files(staged(ids, "token-ids"), width, folder)
    return read_token_files(spark, folder).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
