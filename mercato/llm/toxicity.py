"""Toxicity from two class-conditional Kneser-Ney models of words.

One model reads toxic texts, the other ordinary ones.  As Kneser-Ney's
continuation counts do, both count a word by the different pairs of neighbours
that it stands between, so repeated lines and copies add nothing.  From every count
a discount is taken; what it frees goes to counts that both classes share.  A word
that both classes have hardly seen thus tells nothing.  A text's evidence
is the difference of the two log-likelihoods per word, over the whole text and
for its most toxic word; a logistic curve turns both into a score between 0 and 1.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mercato.llm.text import mix, slices, word_hashes
from mercato.llm.work import fit_logistic, fold, labelled, small_batches, staged
from mercato.sources.tables import read_table

WORD_BITS = 48  # of a word's hash
PART_WORDS = 1 << 22  # a task holds this many words of the model at a time, in up to 16 bytes each
DISCOUNT = 1.5  # a word that a class has seen between one pair of neighbours only is left to the shared counts
PRIME = 1_000_003  # deals words out to the parts of a model


def word_keys(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Each word as a number below 2**WORD_BITS, and where each text's words begin."""
    hashes, begins = word_hashes([(t or "").lower() for t in texts])
    return hashes >> np.uint64(64 - WORD_BITS), begins


def continuation_counts(texts: DataFrame) -> DataFrame:
    """Between how many different pairs of neighbours each word of ``texts`` (text, label, held) stands.

    Columns: word; toxic, ordinary and either, by the texts' label; and the same
    without held rows, ending in _unheld.  The edges of a text count as neighbours.
    Pairs of neighbours are told apart by 32 bits, so that of a word's first hundred million about one in a hundred is missed.
    """

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch["text"].to_pylist()
            toxic, held = (batch[c].to_numpy(zero_copy_only=False).astype(bool) for c in ("label", "held"))
            kinds = np.where(toxic, 1, 2) * np.where(held, 1, 5)
            for begin, end in slices(rows):
                words, begins = word_keys(rows[begin:end])
                some, edge = np.diff(begins) > 0, np.zeros(1, np.uint64)
                before, after = np.concatenate([edge, words])[:-1], np.concatenate([words, edge])[1:]
                before[begins[:-1][some]] = after[begins[1:][some] - 1] = 0
                around = mix(before + mix(after + np.uint64(1))) >> np.uint64(32)  # a shorter hash makes a smaller shuffle
                kind = np.repeat(kinds[begin:end], np.diff(begins))
                once = np.unique(mix(words + mix(around + kind.astype(np.uint64))), return_index=True)[1]
                yield pa.RecordBatch.from_pydict({
                    "word": words[once].astype(np.int64), "around": around[once].astype(np.int64), "kinds": kind[once].astype(np.int8)})

    def seen(bits: int) -> Column:
        return F.count_if(F.col("kinds").bitwiseAND(F.lit(bits)) != 0)

    found = texts.select("text", "label", "held").mapInArrow(places, "word long, around long, kinds byte")
    return found.groupBy("word", "around").agg(F.bit_or("kinds").cast("int").alias("kinds")).groupBy("word").agg(
        seen(1).alias("toxic"), seen(2).alias("ordinary"), seen(3).alias("either"),
        seen(4).alias("toxic_unheld"), seen(8).alias("ordinary_unheld"), seen(12).alias("either_unheld"))


def log_ratios(counts: DataFrame, discount: float = DISCOUNT) -> DataFrame:
    """(word, ratio): log of the word's probability in toxic over that in ordinary texts, less that of an unseen word.

    If a class has no words, every ratio is 0.
    """
    taken = {c: F.least(F.col(c).cast("double"), F.lit(discount)) for c in ("toxic", "ordinary")}
    total = counts.agg(F.sum("either").alias("either"), *(F.sum(t).alias(c) for c, t in taken.items())).first()
    if not total.toxic or not total.ordinary:
        return counts.select("word", F.lit(0.0).alias("ratio"))
    # An unseen word's probability is its shared count times what the class has freed.
    shared = F.col("either") / F.lit(total.either)
    toxic, ordinary = (F.log((F.col(c) - t) / F.lit(total[c]) + shared) for c, t in taken.items())
    return counts.select("word", (toxic - ordinary).alias("ratio"))


def _places(words: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """A word's bucket among 2**bits, and the mark that tells it from all others there."""
    rest = WORD_BITS - bits
    return (words >> np.uint64(rest)).astype(np.int64), (words & np.uint64((1 << rest) - 1)).astype(np.uint32)


def word_table(words: np.ndarray, ratios: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(begins, marks, ratios): the words by bucket, and where each bucket begins; there are more buckets than words."""
    bits = max(WORD_BITS - 32, len(words).bit_length())
    order = np.argsort(words)
    buckets, marks = _places(words[order], bits)
    begins = np.concatenate([[0], np.cumsum(np.bincount(buckets, minlength=1 << bits))]).astype(np.int32)
    return begins, np.append(marks, np.uint32(0)), np.append(ratios[order], 0).astype(np.float32)


def word_ratios(words: np.ndarray, table: tuple[np.ndarray, np.ndarray, np.ndarray]) -> np.ndarray:
    """Each word's ratio in a table, 0 if it is not there."""
    begins, marks, ratios = table
    buckets, own = _places(words, len(begins).bit_length() - 1)
    at, ends = begins[buckets], begins[buckets + 1]
    found = (marks[at] == own) & (at < ends)
    out = np.where(found, ratios[at], np.float32(0))
    left = np.flatnonzero(~found & (at + 1 < ends))
    while len(left):
        at[left] += 1
        found = marks[at[left]] == own[left]
        out[left[found]] = ratios[at[left[found]]]
        left = left[~found & (at[left] + 1 < ends[left])]
    return out


def word_model(ratios: DataFrame, part_words: int = PART_WORDS) -> list[Broadcast]:
    """Tables of all words of ``ratios`` (word, ratio), in as many parts as keep each near ``part_words``."""
    ratios = staged(ratios.select("word", "ratio"), "word-ratios")
    parts = ratios.count() // part_words + 1
    model = []
    for part in range(parts):
        own = ratios.where(F.col("word") % PRIME % parts == part).toArrow()
        table = word_table(own["word"].to_numpy().astype(np.uint64), own["ratio"].to_numpy())
        model.append(ratios.sparkSession.sparkContext.broadcast(table))
    return model


def _table(part: Broadcast) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A part's table, read anew: ``value`` would keep each part that the task has used in memory."""
    path = getattr(part, "_path", None)
    return part.load_from_path(path) if path else part.value


def _ratios(words: np.ndarray, model: list[Broadcast]) -> np.ndarray:
    if len(model) == 1:
        return word_ratios(words, model[0].value)
    out = np.zeros(len(words), np.float32)
    parts = words % np.uint64(PRIME) % np.uint64(len(model))
    for k, part in enumerate(model):
        own = np.flatnonzero(parts == k)
        out[own] = word_ratios(words[own], _table(part))
    return out


def evidence(texts: list[str | None], model: list[Broadcast]) -> np.ndarray:
    """Per text: the log-likelihood difference per word, and that of its most toxic word."""
    out = np.zeros((len(texts), 2))
    # Each slice reads every part of the model once, so slices are larger where there are several.
    for begin, end in slices(texts, 1 << 18 if len(model) == 1 else 1 << 22):
        words, begins = word_keys(texts[begin:end])
        some = np.flatnonzero(np.diff(begins))
        if len(some):
            ratios = _ratios(words, model).astype(np.float64)
            out[begin + some, 0] = np.add.reduceat(ratios, begins[some]) / np.diff(begins)[some]
            out[begin + some, 1] = np.maximum.reduceat(ratios, begins[some])
    return out


def toxicity_scorer(texts: DataFrame, calibration_rows: int = 20_000) -> Callable[[str], Column]:
    """Learn from ``texts`` (doc_id, text, label: 1 toxic, 0 not); returns a function from a text column to its score.

    The curve needs texts that its model has not seen, so about ``calibration_rows``
    rows, a quarter of them at most, are held back from a first model.  The
    model that scores then counts all rows.  Without rows of both labels nothing
    is known, and every score is 0.  NULL and empty texts count as ordinary
    unless the labels say otherwise.
    """
    texts = small_batches(texts).select("doc_id", "text", "label")
    share = min(0.25, calibration_rows / max(texts.count(), 1))
    texts = texts.withColumn("held", F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < int(share * (1 << 30)))
    counts = staged(continuation_counts(texts), "word-counts")
    unheld = counts.select("word", *(F.col(f"{c}_unheld").alias(c) for c in ("toxic", "ordinary", "either")))
    first = word_model(log_ratios(unheld.where("either > 0")))

    @F.pandas_udf(T.ArrayType(T.DoubleType()))
    def measured(column: pd.Series) -> pd.Series:
        return pd.Series(list(evidence(column.tolist(), first)))

    rows = texts.where("held").select("label", measured("text").alias("x")).collect()
    for part in first:
        part.destroy()
    rows.sort(key=lambda r: (r.x, r.label))
    y = np.array([r.label for r in rows])
    if len(set(y.tolist())) < 2:
        return lambda column: F.lit(0.0)
    x = np.array([r.x for r in rows])
    scale = x.std(axis=0) + 1e-9
    w = fit_logistic(x / scale, y)
    model = word_model(log_ratios(counts))

    @F.pandas_udf(T.DoubleType())
    def score(column: pd.Series) -> pd.Series:
        z = evidence(column.tolist(), model) / scale @ w[:-1] + w[-1]
        return pd.Series(1 / (1 + np.exp(-np.clip(z, -30, 30))))

    return score


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document; one fold of five is held out of all learning, so that accuracy can be measured on it."""
    documents = read_table(spark, tables_dir, "documents")
    known = labelled(documents, read_table(spark, tables_dir, "labels"), "toxic")
    score = toxicity_scorer(known.where(fold() != 0))
    return (
        documents.select("doc_id", (fold() == 0).alias("held_out"), score("text").alias("score"))
        .withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
    )
