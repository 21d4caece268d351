"""Find benchmark questions and answers inside documents.

Benchmark texts are cut into windows of ten consecutive words, and one
Aho-Corasick automaton of all windows reads each normalised document once.
Matches are mapped back to word numbers and to characters of the original text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.llm.text import FOLD
from mercato.llm.work import small_batches
from mercato.sources.tables import read_table

WINDOW = 10
_SPACED = FOLD.replace(b"\0", b" ")
_WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def normal_words(text: str | None) -> list[bytes]:
    """Words of digits, letters and characters beyond ASCII, with A-Z in lower case."""
    return (text or "").encode().translate(_SPACED).split()


def windows(text: str | None) -> set[str]:
    """Every ``WINDOW`` consecutive words of a text, or all of them where there are fewer."""
    words = normal_words(text)
    return {" " + b" ".join(words[k : k + WINDOW]).decode() + " " for k in range(max(1, len(words) - WINDOW + 1))} if words else set()


def _automaton(items: list[tuple]) -> ahocorasick.Automaton:
    found: dict[str, list] = {}
    for item, text in items:
        for window in windows(text):
            found.setdefault(window, []).append(item)
    automaton = ahocorasick.Automaton()
    for window, names in found.items():
        automaton.add_word(window, (window.count(" ") - 1, names))
    if found:
        automaton.make_automaton()
    return automaton


def find_passages(documents: DataFrame, benchmark: DataFrame, part_chars: int = 20_000_000) -> DataFrame:
    """One row per row of ``documents`` (doc_id, text): n_words, items, n_hit, spans.

    ``items`` are the sorted distinct item_ids (as strings) of which a window
    occurs; an item without an item_id is still found and named "".  ``n_hit``
    counts the words inside any occurrence, ``spans`` gives them as pairs of
    character offsets (begin, end) in the original text.  NULL has no words.

    A test set is small, but nothing relies on it: every task holds the windows
    of about ``part_chars`` characters of it, and a larger set takes several passes.
    """
    sized = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item"), "text").where(F.col("text").isNotNull())
    chars = sized.agg(F.sum(F.length("text"))).first()[0] or 0
    parts = int(chars // part_chars) + 1
    state = small_batches(documents).select("doc_id", "text", F.array().cast("array<string>").alias("items"), F.array().cast("array<long>").alias("hits"))
    for part in range(parts):
        own = sized.where(F.pmod(F.xxhash64("item", "text"), F.lit(parts)) == part) if parts > 1 else sized
        state = _scan(state, [tuple(r) for r in own.distinct().collect()], last=part == parts - 1)
    return state.withColumn("n_hit", F.size("hits").cast("long")).drop("hits")


def _scan(state: DataFrame, items: list[tuple], last: bool) -> DataFrame:
    """Add the matches of ``items``; only the last pass gives up the text, for word counts and spans."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = _automaton(items)
        for batch in batches:
            counts, names, hits, spans = [], [], [], []
            for text, before, seen in zip(*(batch[c].to_pylist() for c in ("text", "items", "hits"))):
                words = normal_words(text)
                plain = " " + b" ".join(words).decode() + " "
                matches = list(automaton.iter(plain)) if words and len(automaton) else []
                if matches:
                    hit = np.zeros(len(words), bool)
                    hit[seen] = True
                    spaces = np.flatnonzero(np.frombuffer(plain.encode("utf-32-le"), "<u4") == 32)
                    ends = np.searchsorted(spaces, [at for at, _ in matches]).tolist()
                    for end, (_, (n, _)) in zip(ends, matches):
                        hit[end - n : end] = True
                    seen = np.flatnonzero(hit).tolist()
                    before = sorted({*before, *(item for _, (_, own) in matches for item in own)})
                counts.append(len(words))
                names.append(before)
                hits.append(seen)
                spans.append(_spans(text, seen) if last and seen else [])
            columns = {"doc_id": batch["doc_id"], "items": pa.array(names, pa.list_(pa.string())), "hits": pa.array(hits, pa.list_(pa.int64()))}
            columns |= {"n_words": pa.array(counts, pa.int64()), "spans": pa.array(spans, pa.list_(pa.list_(pa.int64())))} if last else {"text": batch["text"]}
            yield pa.RecordBatch.from_pydict(columns)

    kept = "n_words long, spans array<array<long>>" if last else "text string"
    return state.mapInArrow(scan, f"doc_id {state.schema['doc_id'].dataType.simpleString()}, items array<string>, hits array<long>, {kept}")


def _spans(text: str, hits: list[int]) -> list[list[int]]:
    """Character ranges of runs of neighbouring words, by word numbers."""
    words = [m.span() for m in _WORD.finditer(text)]
    breaks = [k for k in range(1, len(hits)) if hits[k] != hits[k - 1] + 1]
    return [[words[hits[a]][0], words[hits[b - 1]][1]] for a, b in zip([0, *breaks], [*breaks, len(hits)])]


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents hold passages of the benchmark, how many of their words, and of which items."""
    found = find_passages(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))
