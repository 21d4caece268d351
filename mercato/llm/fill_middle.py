"""Fill-in-the-middle training texts: the end of a text moves before its middle.

All texts of a batch lie end to end as UTF-8 bytes.  Two cuts divide each text
into prefix, middle and suffix, and every part moves as a whole: at its first
byte the distance changes, so a difference array of those changes, summed up,
gives every byte its new place.  One scatter per window of bytes then writes all
outputs, and the same distances taken back (a gather) restore the texts.

Marks stand before the parts: ``<P>`` prefix, ``<S>`` suffix, ``<M>`` middle.  A
text that holds one of them, or is empty, stays plain.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.llm.work import small_batches
from mercato.sources.tables import read_table

MARKS = ("<P>", "<S>", "<M>")
FORMS = ("plain", "psm", "spm")
#: The order of prefix (0), middle (1) and suffix (2) in the output of each form.
ORDER = {"psm": (0, 2, 1), "spm": (2, 0, 1)}
_MARK_OF_PART = (b"<P>", b"<M>", b"<S>")
WINDOW = 1 << 18  # bytes whose places are computed at a time
BATCH_BYTES = 1 << 23


def _content(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts end to end, and where each begins (one more at the end)."""
    texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
    _, offsets, data = texts.buffers()
    begins = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return raw[begins[0] : begins[-1]], begins - begins[0]


def _texts(raw: np.ndarray, begins: np.ndarray) -> pa.Array:
    return pa.LargeStringArray.from_buffers(len(begins) - 1, pa.py_buffer(begins.astype(np.int64)), pa.py_buffer(raw)).cast(pa.string())


def _byte_places(raw: np.ndarray, characters: np.ndarray) -> np.ndarray:
    """The bytes at which the characters with these ascending numbers begin; the end for a number past the last."""
    out = np.full(len(characters), len(raw), np.int64)
    seen = 0
    for begin in range(0, len(raw), WINDOW):
        starts = np.flatnonzero((raw[begin : begin + WINDOW] & 0xC0) != 0x80)
        own = slice(*np.searchsorted(characters, [seen, seen + len(starts)]))
        out[own] = begin + starts[characters[own] - seen]
        seen += len(starts)
    return out


def _moves(begins: np.ndarray, distances: np.ndarray, size: int) -> Iterator[tuple[slice, np.ndarray]]:
    """Each window of bytes with the distance that every byte moves; ``begins`` are the parts' ascending first bytes."""
    steps = np.diff(distances, prepend=0)
    carried = 0
    for begin in range(0, size, WINDOW):
        end = min(begin + WINDOW, size)
        own = slice(*np.searchsorted(begins, [begin, end]))
        change = np.zeros(end - begin, np.int64)
        np.add.at(change, begins[own] - begin, steps[own])  # empty parts begin at the same byte as the next one
        change[0] += carried
        moved = np.cumsum(change)
        carried = moved[-1]
        yield slice(begin, end), moved


def rearrange(texts: pa.Array, first: np.ndarray, second: np.ndarray, forms: np.ndarray) -> pa.Array:
    """The texts in their forms, cut after ``first`` and after ``second`` characters (ignored where plain)."""
    raw, begins = _content(texts)
    characters = pc.fill_null(pc.utf8_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    before = np.cumsum(characters) - characters
    plain = forms == "plain"
    cuts = np.stack([np.where(plain, characters, first), np.where(plain, characters, second)], 1) + before[:, None]
    places = np.column_stack([begins[:-1], _byte_places(raw, cuts.ravel()).reshape(-1, 2), begins[1:]])
    parts, lengths = places[:, :3], np.diff(places, axis=1)
    ends = np.cumsum(lengths.sum(axis=1) + np.where(plain, 0, 9))
    target = np.repeat(np.concatenate([[0], ends[:-1]])[:, None], 3, axis=1)
    out = np.empty(int(ends[-1]) if len(ends) else 0, np.uint8)
    for form, order in ORDER.items():
        own = np.flatnonzero(forms == form)
        at = target[own, 0]
        for part in order:
            for k, letter in enumerate(_MARK_OF_PART[part]):
                out[at + k] = letter
            target[own, part] = at + 3
            at = at + 3 + lengths[own, part]
    for window, moved in _moves(parts.ravel(), (target - parts).ravel(), len(raw)):
        out[np.arange(window.start, window.stop) + moved] = raw[window]
    return _texts(out, np.concatenate([[0], ends]))


def restore(outputs: pa.Array, forms: np.ndarray) -> pa.Array:
    """The texts from which ``rearrange`` made these outputs."""
    raw, begins = _content(outputs)
    opening = np.flatnonzero(raw[:-2] == ord("<")) if len(raw) > 2 else np.zeros(0, np.int64)
    opening = opening[np.isin(raw[opening + 1], list(b"PSM")) & (raw[opening + 2] == ord(">"))]
    rows = np.searchsorted(begins, opening, side="right") - 1
    opening = opening[forms[rows] != "plain"]
    moved = np.flatnonzero(forms != "plain")
    if len(opening) != 3 * len(moved):
        raise ValueError("an output lacks its marks")
    opening = opening.reshape(-1, 3)
    # Where each part lies in the output, and how long it is.
    source = np.repeat(begins[:-1, None], 3, axis=1)
    lengths = np.zeros((len(forms), 3), np.int64)
    lengths[:, 0] = np.diff(begins)
    until = np.column_stack([opening[:, 1:], begins[1:][moved]])
    for form, order in ORDER.items():
        own = forms[moved] == form
        for place, part in enumerate(order):
            source[moved[own], part] = opening[own, place] + 3
            lengths[moved[own], part] = until[own, place] - opening[own, place] - 3
    ends = np.cumsum(lengths.ravel())
    parts = ends - lengths.ravel()
    out = np.empty(int(ends[-1]) if len(ends) else 0, np.uint8)
    for window, distance in _moves(parts, source.ravel() - parts, len(out)):
        out[window] = raw[np.arange(window.start, window.stop) + distance]
    return _texts(out, np.concatenate([[0], ends[2::3]]))


def _portions(batch: pa.RecordBatch, column: str) -> Iterator[pa.RecordBatch]:
    """Neighbouring rows of about BATCH_BYTES bytes of text in all; a longer text stands alone."""
    sizes = pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False)
    begin = held = 0
    for at, size in enumerate(sizes.tolist()):
        if at > begin and held + size > BATCH_BYTES:
            yield batch.slice(begin, at - begin)
            begin, held = at, 0
        held += size
    if begin < len(sizes):
        yield batch.slice(begin)


def fill_middle(documents: DataFrame, seed: int = 1, moved_percent: int = 90, suffix_first_percent: int = 20) -> DataFrame:
    """One row per row of ``documents`` (doc_id, text): doc_id, n, form, prefix_chars, middle_chars, output.

    Cuts and form come from the SHA-256 of the seed and doc_id, so a rerun gives
    the same texts.  ``moved_percent`` of the texts are rearranged, and of those
    ``suffix_first_percent`` start with the suffix (form spm, otherwise psm).  n
    counts code points.  A NULL text counts as empty; empty texts and texts that
    hold a mark stay plain and have no part lengths.  Rows without a doc_id are
    all cut by the same draw.
    """
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))).cast("binary"), 256)
    draw = [F.conv(F.substring("drawn", 1 + 8 * k, 8), 16, 10).cast("long") for k in range(4)]
    text = F.coalesce("text", F.lit(""))
    marked = F.lit(False)
    for mark in MARKS:
        marked = marked | F.contains("text", F.lit(mark))
    cuts = [draw[k] % (F.col("n") + 1) for k in (0, 1)]
    rows = (
        small_batches(documents).select("doc_id", text.alias("text"), drawn.alias("drawn"))
        .withColumn("n", F.char_length("text").cast("long"))
        .select("doc_id", "n", F.when((F.col("n") == 0) | marked | (draw[2] % 100 >= moved_percent), "plain")
                .when(draw[3] % 100 < suffix_first_percent, "spm").otherwise("psm").alias("form"),
                F.least(*cuts).alias("first"), F.greatest(*cuts).alias("second"), "text")
    )

    def move(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in _portions(whole, "text"):
                first, second = (batch[c].to_numpy() for c in ("first", "second"))
                forms = np.array(batch["form"].to_pylist(), object)
                output = rearrange(batch["text"], first, second, forms)
                plain = forms == "plain"
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"], batch["n"], batch["form"], pa.array(first, mask=plain), pa.array(second - first, mask=plain), output],
                    ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(move, f"doc_id {kind}, n long, form string, prefix_chars long, middle_chars long, output string")


def restore_texts(rearranged: DataFrame) -> DataFrame:
    """``rearranged`` with the column ``restored``: each text as it was, from its output and form alone."""
    columns = [c for c in rearranged.columns if c != "restored"]

    def back(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in _portions(whole, "output"):
                restored = restore(batch["output"], np.array(batch["form"].to_pylist(), object))
                yield pa.RecordBatch.from_arrays([*batch.columns, restored], [*columns, "restored"])

    rows = rearranged.select(*columns)
    return rows.mapInArrow(back, rows.withColumn("restored", F.lit("")).schema)


def middle_filled_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rearrange every document and list, with its parts, the digests of the new text and of the text restored from it."""
    done = restore_texts(fill_middle(read_table(spark, tables_dir, "documents")))
    return done.select("doc_id", "n", "form", "prefix_chars", "middle_chars",
                       F.sha2(F.col("output").cast("binary"), 256).alias("output_sha256"),
                       F.sha2(F.col("restored").cast("binary"), 256).alias("restored_sha256"))
