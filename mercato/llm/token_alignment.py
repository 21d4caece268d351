"""Which tokens of two vocabularies cover the same stretches of a text.

Both vocabularies cut the same bytes, so the ends of their tokens are two
ascending lists of byte offsets.  Mostly one token of the one meets one of the
other: while the lists agree at the current index shift, the walk probes twice as
far each time and skips the whole stretch.  Where they disagree it steps to the
next end that both have, which closes an irregular group and sets the new shift.

The tokens that end at a shared offset are linked.  One of two linked tokens ends
with the bytes of the other, so there are never more kinds of links than there
are such pairs in the two vocabularies, however large the corpus is.
"""

from __future__ import annotations

import functools
import os
from array import array
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from mercato.llm.text import slices
from mercato.llm.tokens import PieceEncoder
from mercato.llm.work import small_batches, staged
from mercato.sources.tables import read_table

_END = 1 << 62
_CHECKED = 1 << 16  # tokens whose bytes are joined at a time


def shared_ends(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The indices in both ascending arrays of the ends that both hold; their last ends must be equal."""
    size = len(a)
    # The last entries differ, so that no comparison can run past the arrays.
    a = array("q", a.astype(np.int64).tobytes() + array("q", [_END, -1]).tobytes())
    b = array("q", b.astype(np.int64).tobytes() + array("q", [_END, -2]).tobytes())
    firsts, shifts, lengths = [], [], []
    i = j = 0
    while i < size:
        x, y = a[i], b[j]
        while x != y:
            if x < y:
                i += 1
                x = a[i]
            else:
                j += 1
                y = b[j]
        first = i
        i += 1
        j += 1
        if a[i] == b[j]:
            i += 1
            j += 1
            step = 1
            while a[i : i + step] == b[j : j + step]:
                i += step
                j += step
                step *= 2
            while step > 1:
                step //= 2
                if a[i : i + step] == b[j : j + step]:
                    i += step
                    j += step
        firsts.append(first)
        shifts.append(j - i)
        lengths.append(i - first)
    lengths = np.array(lengths, np.int64)
    at = np.repeat(np.array(firsts, np.int64) - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())
    kept = at < size
    return at[kept], (at + np.repeat(np.array(shifts, np.int64), lengths))[kept]


def _byte_letters() -> dict[str, int]:
    """The letters by which byte-level vocabularies write bytes: printable ones as themselves, others from 256 on."""
    shown = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + k): b for k, b in enumerate(hidden)}


class _Side:
    """One vocabulary: ids of texts, and the bytes of every token."""

    def __init__(self, tokens: list[bytes]):
        self.tokens = tokens
        self.sizes = np.array([len(t) for t in tokens], np.int64)

    def spells(self, ids: np.ndarray, content: bytes) -> bool:
        """Whether the tokens' bytes, joined, are ``content``."""
        at = 0
        for k in range(0, len(ids), _CHECKED):
            part = b"".join(map(self.tokens.__getitem__, ids[k : k + _CHECKED].tolist()))
            if content[at : at + len(part)] != part:
                return False
            at += len(part)
        return at == len(content)


class ByteLevelSide(_Side):
    """A byte-level vocabulary; a space goes before the text."""

    def __init__(self, vocabulary: str):
        self.encoder = PieceEncoder(vocabulary)
        letters = _byte_letters()
        known = self.encoder.tokenizer.get_vocab()
        tokens = [b""] * (max(known.values()) + 1)
        for token, at in known.items():
            tokens[at] = bytes(letters[c] for c in token) if all(c in letters for c in token) else token.encode()
        super().__init__(tokens)

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        return [np.frombuffer(x, self.encoder.kind) for x in self.encoder.encode([" " + t for t in texts])]


class PieceSide(_Side):
    """A vocabulary of pieces with bytes to fall back on; it puts a space before the text itself."""

    def __init__(self, model: bytes):
        self.encoder = SentencePieceProcessor(model_proto=model)
        pieces = [self.encoder.id_to_piece(k) for k in range(self.encoder.get_piece_size())]
        super().__init__([bytes([int(p[3:5], 16)]) if self.encoder.is_byte(k) else p.replace("▁", " ").encode() for k, p in enumerate(pieces)])

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(x, np.int32) for x in self.encoder.encode(texts, out_type=int, num_threads=1)]


@functools.lru_cache(maxsize=1)
def _sides(vocabulary: str, model: bytes) -> tuple[ByteLevelSide, PieceSide]:
    return ByteLevelSide(vocabulary), PieceSide(model)


def align(texts: list[str], a: _Side, b: _Side) -> Iterator[tuple[np.ndarray, ...]]:
    """Per text: ids of both sides, and the index of each group's last token on either side.

    A text whose tokens don't spell it on both sides has no tokens.
    """
    found = []
    for text, x, y in zip(texts, a.encode(texts), b.encode(texts)):
        content = b" " + text.encode()
        good = text != "" and a.spells(x, content) and b.spells(y, content)
        found.append((x, y) if good else (x[:0], y[:0]))
    # All texts lie end to end, so one walk does them all.
    bounds_a, bounds_b = (np.cumsum([0] + [len(f[k]) for f in found]) for k in (0, 1))
    ends_a, ends_b = (np.cumsum(side.sizes[np.concatenate([f[k] for f in found])]) for k, side in ((0, a), (1, b)))
    last_a, last_b = shared_ends(ends_a, ends_b)
    groups = np.searchsorted(last_a, bounds_a)
    for k, (x, y) in enumerate(found):
        own = slice(groups[k], groups[k + 1])
        yield x, y, last_a[own] - bounds_a[k], last_b[own] - bounds_b[k]


def align_tokens(documents: DataFrame, vocabulary_file: str, model_file: str) -> DataFrame:
    """(doc_id, ids_a, ids_b, last_a, last_b) per row of ``documents`` (doc_id, text), as little-endian 32-bit numbers.

    ids_a come from the byte-level vocabulary, ids_b from the piece model; a
    space stands before the text for both, and names of special tokens are plain
    text.  last_a and last_b hold the index of each group's last token on either
    side.  NULL and empty texts have no tokens, nor have texts that either side
    changes, for example by normalising characters.  The files are read here and
    travel with the tasks.
    """
    vocabulary, model = Path(vocabulary_file).read_text(encoding="utf-8"), Path(model_file).read_bytes()
    names = ["doc_id", "ids_a", "ids_b", "last_a", "last_b"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sides = _sides(vocabulary, model)
        for batch in batches:
            texts = [t or "" for t in batch["text"].to_pylist()]
            for begin, end in slices(texts, 1 << 18):
                columns = zip(*([x.astype("<u4").tobytes() for x in row] for row in align(texts[begin:end], *sides)))
                yield pa.RecordBatch.from_arrays([batch["doc_id"][begin:end], *(pa.array(c, pa.binary()) for c in columns)], names)

    rows = small_batches(documents).select("doc_id", "text")
    return rows.mapInArrow(run, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, " + ", ".join(f"{n} binary" for n in names[1:]))


def _links(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Both ids of each link as one number, and where each row's links begin (one more at the end)."""
    parts, counts = [], [0]
    for columns in zip(*(batch[c].to_pylist() for c in ("ids_a", "ids_b", "last_a", "last_b"))):
        ids_a, ids_b, last_a, last_b = (np.frombuffer(c, "<u4") for c in columns)
        parts.append(ids_b[last_b].astype(np.uint64) << np.uint64(32) | ids_a[last_a])
        counts.append(len(last_a))
    return np.concatenate([np.zeros(0, np.uint64), *parts]), np.cumsum(counts)


def link_counts(aligned: DataFrame) -> DataFrame:
    """(link, n): how often each pair of ids is linked in all rows; ``link`` holds b's id in its upper half, a's in its lower."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds, counts = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        for whole in batches:
            for k in range(0, whole.num_rows, 500):
                found, n = np.unique(_links(whole.slice(k, 500))[0], return_counts=True)
                kinds, at = np.unique(np.concatenate([kinds, found]), return_inverse=True)
                counts = np.bincount(at, np.concatenate([counts, n]), len(kinds)).astype(np.int64)
        yield pa.RecordBatch.from_pydict({"link": kinds.view(np.int64), "n": counts})

    found = aligned.select("ids_a", "ids_b", "last_a", "last_b").mapInArrow(count, "link long, n long")
    return found.groupBy("link").agg(F.sum("n").alias("n"))


def group_text(ids_a: np.ndarray, ids_b: np.ndarray, last_a: np.ndarray, last_b: np.ndarray) -> bytes:
    """The groups as ``a1,a2|b1;a3|b2,b3``: decimal ids in order."""
    if not len(last_a):
        return b""
    # Each id goes to its group's place, side a first, and is followed by one sign.
    order = np.argsort(np.concatenate([2 * np.searchsorted(last_a, np.arange(len(ids_a))), 2 * np.searchsorted(last_b, np.arange(len(ids_b))) + 1]), kind="stable")
    signs = np.full(len(order), ord(","), np.uint8)
    signs[last_a], signs[len(ids_a) + last_b] = ord("|"), ord(";")
    ids = np.concatenate([ids_a, ids_b])[order].astype(np.int64)
    width = len(str(int(ids.max())))
    places = 10 ** np.arange(width - 1, -1, -1)
    digits = np.empty((len(ids), width + 1), np.uint8)
    digits[:, :-1] = ids[:, None] // places % 10 + ord("0")
    digits[:, -1] = signs[order]
    shown = np.ones(digits.shape, bool)
    shown[:, : width - 1] = ids[:, None] >= places[:-1]
    return digits[shown][:-1].tobytes()


def alignment_summary(aligned: DataFrame) -> DataFrame:
    """Per row of ``aligned``: numbers of tokens, groups and links, how usual its links are, and its groups as text.

    ``aligned`` is read twice, so it should be a stored table.  n_best counts
    links that are their b id's most frequent ones in all rows, ties included;
    count_sum adds up how often each link occurs in all rows.  ``groups`` is the
    binary form of :func:`group_text`.
    """
    counts = link_counts(small_batches(aligned)).toArrow()  # bounded by the vocabularies, see above
    kinds, n = counts["link"].to_numpy().astype(np.uint64), counts["n"].to_numpy()
    order = np.argsort(kinds)
    kinds, n = kinds[order], n[order]
    b = (kinds >> np.uint64(32)).astype(np.int64)
    highest = np.zeros(int(b.max()) + 1 if len(b) else 0, np.int64)
    np.maximum.at(highest, b, n)
    shared = aligned.sparkSession.sparkContext.broadcast((kinds, n, n == highest[b]))
    numbers = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds, n, best = shared.value
        for whole in batches:
            for k in range(0, whole.num_rows, 200):
                batch = whole.slice(k, 200)
                links, begins = _links(batch)
                at = np.searchsorted(kinds, links)
                sums = [np.concatenate([[0], np.cumsum(x[at])]) for x in (best, n)]
                size_a, size_b = (np.array([len(x) // 4 for x in batch[c].to_pylist()]) for c in ("ids_a", "ids_b"))
                texts = [group_text(*(np.frombuffer(x, "<u4") for x in row)) for row in zip(*(batch[c].to_pylist() for c in ("ids_a", "ids_b", "last_a", "last_b")))]
                values = [size_a, size_b, np.diff(begins), np.diff(begins), *(np.diff(s[begins]) for s in sums)]
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"], *(pa.array(v, pa.int64()) for v in values), pa.array(texts, pa.binary())], ["doc_id", *numbers, "groups"])

    kind = aligned.schema["doc_id"].dataType.simpleString()
    return aligned.mapInArrow(summarise, f"doc_id {kind}, " + ", ".join(f"{c} long" for c in numbers) + ", groups binary")


def aligned_corpus(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Align all documents between the byte-level and the piece vocabulary; the groups are given by their digest."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    aligned = align_tokens(read_table(spark, tables_dir, "documents"),
                           os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"))
    found = alignment_summary(staged(aligned, "aligned-tokens"))
    digest = F.when(F.length("groups") == 0, "").otherwise(F.sha2("groups", 256))
    return found.withColumn("groups_sha256", digest).drop("groups")
