"""Web archives in WARC 1.1, compressed as Zstandard with a shared dictionary.

A file opens with a skippable frame that holds the dictionary; then every record
is a frame of its own.  Spark's text sink commits the files: it writes each row's
bytes as they are, and the row separator is an empty skippable frame, which
every reader passes over.  So archives can lie on any storage, and lost or
repeated tasks leave no partial files.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.llm.work import work_folder
from mercato.sources.tables import read_table

_SKIPPABLE = re.compile(rb"[\x50-\x5f]\x2a\x4d\x18", re.DOTALL)
_DICTIONARY = b"\x5d\x2a\x4d\x18"
_BETWEEN = "\x50\x2a\x4d\x18\0\0\0\0"
_REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_ID = "<urn:page:{}>"


def write_archives(pages: DataFrame, folder: str, revisit_bytes: int = 1000, sample_rows: int = 500, dictionary_bytes: int = 1 << 16) -> None:
    """Write a record for every row of ``pages`` (page_id, url, html) to ``folder``.

    The payload is the html in UTF-8; NULL counts as empty.  Of equal payloads of
    at least ``revisit_bytes`` bytes the largest page_id's record is a response
    and the others are revisits that refer to it; all smaller ones are responses,
    and so are rows without a page_id.  Rows that share a page_id but not their
    html are records of their own, and keep their payloads.  The dictionary is trained on the pages
    that come first by hash of their ids, ``sample_rows`` at most.
    """
    html = F.coalesce("html", F.lit(""))
    pages = pages.select("page_id", "url", html.alias("html"), F.sha1(html.cast("binary")).alias("digest"), F.octet_length(html).alias("bytes"))
    large = pages.where((F.col("bytes") >= revisit_bytes) & F.col("page_id").isNotNull()).select("page_id", "digest")
    first = large.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.count(F.lit(1)).alias("n")).where("n > 1")
    revisits = large.join(first, "digest").where("page_id < refers_to").select("page_id", "digest", "refers_to").distinct()

    sampled = pages.select("page_id").orderBy(F.xxhash64("page_id"), "page_id").limit(sample_rows).distinct()
    sample = [r.html.encode() for r in pages.join(F.broadcast(sampled), "page_id").select("html").collect()]
    try:
        dictionary = zstandard.train_dictionary(dictionary_bytes, sample).as_bytes()
    except zstandard.ZstdError:  # too few or too short pages to learn from
        dictionary = b""
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trained = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
        compressor = zstandard.ZstdCompressor(dict_data=trained)
        yield pa.RecordBatch.from_pydict({"frame": [_DICTIONARY + len(dictionary).to_bytes(4, "little") + dictionary]})
        for batch in batches:
            for k in range(0, batch.num_rows, 200):
                yield pa.RecordBatch.from_pydict({"frame": [compressor.compress(_record(date=date, **r)) for r in batch.slice(k, 200).to_pylist()]})

    rows = pages.join(revisits, ["page_id", "digest"], "left").withColumn("html", F.when(F.col("refers_to").isNull(), F.col("html")))
    rows.mapInArrow(write, "frame binary").select(F.col("frame").cast("string")).write.option("lineSep", _BETWEEN).text(folder)


def _record(date: str, page_id: int | None, url: str | None, html: str | None, digest: str, bytes: int, refers_to: int | None) -> bytes:
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {bytes}\r\n\r\n".encode() + (html or "").encode()
    address = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url or "")
    head = {
        "WARC-Type": "response" if refers_to is None else "revisit", "WARC-Record-ID": _ID.format("" if page_id is None else page_id),
        "WARC-Date": date, "WARC-Target-URI": address, "WARC-Payload-Digest": "sha1:" + base64.b32encode(bytearray.fromhex(digest)).decode(),
        "Content-Type": "application/http; msgtype=response", "Content-Length": len(block),
    }
    if refers_to is not None:
        head |= {"WARC-Refers-To": _ID.format(refers_to), "WARC-Profile": _REVISIT}
    return b"WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in head.items()).encode() + b"\r\n" + block + b"\r\n\r\n"


def frames(content: bytes) -> Iterator[bytes]:
    """The decompressed frames of an archive, with the dictionary of its leading skippable frame."""
    at, view, decompressor = 0, memoryview(content), zstandard.ZstdDecompressor()
    while at < len(content):
        if _SKIPPABLE.match(content, at):
            size = int.from_bytes(content[at + 4 : at + 8], "little")
            if at == 0 and content[:4] == _DICTIONARY and size:
                found = content[8 : 8 + size]
                if found[:4] == b"\x28\xb5\x2f\xfd":  # the dictionary may itself be compressed
                    found = decompressor.decompressobj().decompress(found)
                decompressor = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(found))
            at += 8 + size
            continue
        frame, parts = decompressor.decompressobj(), []
        while not frame.eof:
            if at >= len(content):
                raise ValueError("the last record is cut off")
            fed = view[at : at + 16_384]
            parts.append(frame.decompress(fed))
            at += len(fed) - len(frame.unused_data)
        yield b"".join(parts)


def parse_record(record: bytes) -> dict:
    """A record's fields; ``error`` says what is wrong with its headers or lengths, if anything."""
    head, _, rest = record.partition(b"\r\n\r\n")
    version, *lines = head.decode("utf-8", "replace").split("\r\n")
    fields = {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}
    out = dict.fromkeys(("record_type", "page_id", "url", "refers_to", "payload_bytes", "payload_digest", "payload", "error"))
    try:
        if version not in ("WARC/1.0", "WARC/1.1"):
            raise ValueError("no WARC version")
        if missing := [k for k in ("warc-type", "warc-record-id", "warc-date", "content-length") if k not in fields]:
            raise ValueError(f"no {missing[0]}")
        size = int(fields["content-length"])
        if len(rest) != size + 4 or rest[size:] != b"\r\n\r\n":
            raise ValueError(f"content-length is {size}, but {len(rest) - 4} bytes follow")
        http, _, payload = rest[:size].partition(b"\r\n\r\n")
        length = re.search(rb"(?i)\r\ncontent-length: *(\d+)", http)
        digest = base64.b32decode(fields.get("warc-payload-digest", "").removeprefix("sha1:")).hex()
        out |= {"record_type": fields["warc-type"], "url": fields.get("warc-target-uri") or None, "payload_digest": digest,
                "page_id": _number(fields["warc-record-id"]), "refers_to": _number(fields.get("warc-refers-to", "")),
                "payload_bytes": int(length[1]) if length else len(payload)}
        if fields["warc-type"] == "response":
            if len(payload) != out["payload_bytes"] or hashlib.sha1(payload).hexdigest() != digest:
                raise ValueError("the payload does not match its length and digest")
            out["payload"] = payload
    except ValueError as problem:
        out["error"] = str(problem)
    return out


def _number(name: str) -> int | None:
    found = re.fullmatch(r"<urn:page:(-?\d+)>", name)
    return int(found[1]) if found else None


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """A row per record: record_type, page_id, url, refers_to, payload_bytes, payload_digest, payload, error.

    Digests are SHA-1 in hexadecimal.  A revisit has no payload of its own; its
    length and digest are those of the full one.  Records with wrong headers or
    lengths, and a file's broken rest, come as rows with ``error``.
    """
    kinds = {"record_type": pa.string(), "page_id": pa.int64(), "url": pa.string(), "refers_to": pa.int64(),
             "payload_bytes": pa.int64(), "payload_digest": pa.string(), "payload": pa.binary(), "error": pa.string()}
    schema = pa.schema(list(kinds.items()))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch["content"]:
                rows = []
                try:
                    for record in frames(content.as_py()):
                        rows.append(parse_record(record))
                        if len(rows) == 200:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows = []
                except (ValueError, zstandard.ZstdError) as problem:
                    rows.append({"error": str(problem)})
                yield pa.RecordBatch.from_pylist(rows, schema)

    files = spark.read.format("binaryFile").load(folder).select("content")
    return files.mapInArrow(read, "record_type string, page_id long, url string, refers_to long, payload_bytes long, payload_digest string, payload binary, error string")


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages, read the archives back, and list what each record says of its page."""
    folder = work_folder(spark, "archives")
    write_archives(read_table(spark, tables_dir, "pages"), folder)
    return read_archives(spark, folder).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "error")
