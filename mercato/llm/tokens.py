"""Token ids of whole texts, with each distinct piece of text encoded about once per worker.

The supported vocabularies never merge across the start of a run of white
space, nor between a letter or digit and a full stop or comma.  So a text's ids
are those of the pieces between such places, one after the other.  Words repeat:
most pieces are found, by a 64-bit hash, among those encoded before.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from tokenizers import Tokenizer

from mercato.llm.text import slices, span_hashes
from mercato.llm.work import small_batches

_SLOTS = 21  # bits: pieces that a worker remembers, 14 bytes each besides their ids
_POOL = 1 << 24  # ids kept for them
_LONGEST = 64  # bytes of a piece that is remembered

_WHITE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_PLAIN = np.array([chr(b).isalnum() and b < 128 for b in range(256)])
_STOP = np.isin(np.arange(256), [44, 46])


def piece_starts(raw: np.ndarray) -> np.ndarray:
    """A mark for each UTF-8 byte at which a new piece may start."""
    before = np.concatenate([[0, 0, 0], raw]).astype(np.uint8)
    last, second, third = before[2:-1], before[1:-2], before[:-3]
    # White space beyond ASCII, and some characters like it, never end a piece.
    unsure = (last >= 128) & ((second == 0xC2) | np.isin(third, [0xE1, 0xE2, 0xE3]))
    return _WHITE[raw] & ~_WHITE[last] & ~unsure | _STOP[raw] & _PLAIN[last]


class PieceEncoder:
    """Encodes texts as little-endian ids of ``width`` bytes."""

    def __init__(self, vocabulary: str):
        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.tokenizer.encode_special_tokens = True  # their names in a text are ordinary text
        self.width = id_width(self.tokenizer.get_vocab_size())
        self.kind = f"<u{self.width}"
        # Between pieces that are encoded in one go stands a token that none of them has.
        feed = self._ids(["\n"])[0]
        self.between = ("\n", feed[0]) if len(feed) == 1 else (" 0 ", self._ids(["0"])[0][0])
        self._forget()

    def _forget(self) -> None:
        self.keys = np.zeros(1 << _SLOTS, np.uint64)
        self.first = np.zeros(1 << _SLOTS, np.int32)
        self.count = np.zeros(1 << _SLOTS, np.uint16)
        self.pool = np.zeros(0, self.kind)

    def _ids(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _encode_pieces(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids, and how many each piece has."""
        text, mark = self.between
        sign = text.strip(" ")
        alone = [k for k, p in enumerate(pieces) if sign in p or p[:1].isdigit() or p[:2].isspace() or p[-1:].isspace()]
        ids: list = [None] * len(pieces)
        for k, own in zip(alone, self._ids([pieces[k] for k in alone])):
            ids[k] = np.array(own, self.kind)
        rest = sorted(set(range(len(pieces))).difference(alone))
        for k in range(0, len(rest), 500):
            some = rest[k : k + 500]
            found = np.array(self._ids([text.join(pieces[i] for i in some)])[0], self.kind)
            cuts = np.flatnonzero(found == mark)
            if len(cuts) == len(some) - 1:
                own = [found[a:b] for a, b in zip([0, *(cuts + 1)], [*cuts, len(found)])]
            else:
                own = [np.array(x, self.kind) for x in self._ids([pieces[i] for i in some])]
            for i, x in zip(some, own):
                ids[i] = x
        return np.concatenate([np.zeros(0, self.kind), *ids]), np.array([len(x) for x in ids], np.int64)

    def encode(self, texts: list[str | None]) -> list[bytes]:
        return [ids for begin, end in slices(texts) for ids in self._encode(texts[begin:end])]

    def _encode(self, texts: list[str | None]) -> list[bytes]:
        coded = [(t or "").encode() for t in texts]
        content = b"\0" + b"".join(coded)
        raw = np.frombuffer(content, np.uint8)
        begins = np.cumsum([1] + [len(c) for c in coded])
        marks = piece_starts(np.append(raw, np.uint8(0)))
        marks[begins[:-1]] = True
        starts = np.flatnonzero(marks[1:-1]) + 1
        ends = np.append(starts[1:], len(raw))
        keys = span_hashes(raw.astype(np.uint64) + np.uint64(1), starts, ends) | np.uint64(1)
        slots = (keys >> np.uint64(64 - _SLOTS)).astype(np.int64)
        first, count = self.first[slots].astype(np.int64), self.count[slots].astype(np.int64)
        missed = np.flatnonzero((self.keys[slots] != keys) | (ends - starts > _LONGEST))
        new, at, which = np.unique(keys[missed], return_index=True, return_inverse=True)
        long = ends[missed] - starts[missed] > _LONGEST
        if long.any():  # long pieces are told apart by place, not by hash
            at, which = np.arange(len(missed)), np.arange(len(missed))
            new = keys[missed]
        own = missed[at]
        ids, counts = self._encode_pieces([content[a:b].decode() for a, b in zip(starts[own].tolist(), ends[own].tolist())])
        places = np.cumsum(counts) - counts + len(self.pool)
        pool = np.concatenate([self.pool, ids])
        first[missed], count[missed] = places[which], counts[which]
        if len(pool) > _POOL:
            self._forget()
        else:
            self.pool = pool
            kept = ends[own] - starts[own] <= _LONGEST
            slot = slots[own][kept]
            self.keys[slot], self.first[slot], self.count[slot] = new[kept], places[kept], counts[kept]
        total = np.concatenate([[0], np.cumsum(count)])
        out = pool[np.repeat(first - total[:-1], count) + np.arange(total[-1])].tobytes()
        cuts = (total[np.searchsorted(starts, begins)] * self.width).tolist()
        return [out[a:b] for a, b in zip(cuts[:-1], cuts[1:])]


def id_width(vocabulary_size: int) -> int:
    return 2 if vocabulary_size <= 1 << 16 else 4


@functools.lru_cache(maxsize=2)
def _encoder(vocabulary: str) -> PieceEncoder:
    return PieceEncoder(vocabulary)


def token_ids(documents: DataFrame, vocabulary_file: str, end_id: int, keep: tuple[str, ...] = ("doc_id",)) -> tuple[DataFrame, int]:
    """The columns ``keep`` and ``ids``, each row's text followed by ``end_id``, and the bytes per id.

    ``ids`` is binary, little-endian.  A NULL text counts as empty.  The file is
    read here and travels with the tasks.
    """
    vocabulary = Path(vocabulary_file).read_text(encoding="utf-8")
    width = id_width(Tokenizer.from_str(vocabulary).get_vocab_size())
    end = end_id.to_bytes(width, "little")
    rows = small_batches(documents).select(*keep, "text")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(vocabulary)
        for whole in batches:
            for k in range(0, whole.num_rows, 1000):
                batch = whole.slice(k, 1000)
                ids = [x + end for x in encoder.encode(batch.column(len(keep)).to_pylist())]
                yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(ids, pa.binary())], [*keep, "ids"])

    schema = T.StructType([*rows.schema.fields[:-1], T.StructField("ids", T.BinaryType())])
    return rows.mapInArrow(encode, schema), width
