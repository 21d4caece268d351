"""Text quality by co-training two classifiers that see different sides of a document.

The content view knows only what is written: letter triples and how words
repeat.  The page view knows only where and how the text stands: source,
language, length, lines, and the shares of kinds of characters.  Both start from
the labelled rows.  In each round both views score all unlabelled documents; each
labels those it is surest of, and the other view learns from them.  At the end each view is
calibrated on labelled rows that neither has learned from, and a document's
score joins the two.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mercato.llm.text import slices, word_hashes
from mercato.llm.work import fit_logistic, small_batches, staged, unlabelled
from mercato.sources.tables import read_table

TRIPLES = 256  # hashed letter triples
CONTENT = TRIPLES + 2
NAMES = 16  # hashed source and language names, each
PAGE = 8 + 2 * NAMES

#: Kinds of bytes: 0 other, 1 small letter or beyond ASCII, 2 capital letter, 3 digit, 4 white space, 5 line end.
_KIND = np.array([5 if b == 10 else 4 if b in (9, 13, 32) else 3 if 48 <= b <= 57 else 2 if 65 <= b <= 90
                  else 1 if 97 <= b <= 122 or b >= 128 else 0 for b in range(256)], np.uint8)


def views(texts: list[str | None], sources: list[str | None], langs: list[str | None]) -> np.ndarray:
    """Each document's content and page features, side by side; a NULL counts as an empty string."""
    out = np.zeros((len(texts), CONTENT + PAGE), np.float32)
    for begin, end in slices(texts):
        coded = [(t or "").encode() for t in texts[begin:end]]
        sizes = np.array([len(c) for c in coded])
        raw = np.frombuffer(b"".join(coded) + b"\0\0", np.uint8)
        row = np.repeat(np.arange(end - begin), sizes)
        own = out[begin:end]
        wide = raw.astype(np.uint32)
        triple = ((wide[:-2] | wide[1:-1] << 8 | wide[2:] << 16) * np.uint32(2654435761)) >> np.uint32(24)
        counts = np.bincount(row * TRIPLES + triple, minlength=(end - begin) * TRIPLES).reshape(-1, TRIPLES)
        total = np.maximum(sizes, 1)[:, None]
        own[:, :TRIPLES] = np.sqrt(counts / total)
        hashes, bounds = word_hashes(texts[begin:end])
        words = np.diff(bounds)
        same = np.concatenate([[0], np.cumsum(np.concatenate([[False], hashes[1:] == hashes[:-1]]))])[: len(hashes) + 1]
        own[:, TRIPLES] = (same[bounds[1:]] - same[bounds[:-1]]) / np.maximum(words, 1)
        own[:, TRIPLES + 1] = np.log1p(words)
        kinds = np.bincount(row * 6 + _KIND[raw[:-2]], minlength=(end - begin) * 6).reshape(-1, 6)
        own[:, CONTENT : CONTENT + 6] = np.sqrt(kinds / total)
        own[:, CONTENT + 6] = np.log1p(sizes)
        own[:, CONTENT + 7] = np.log1p(sizes / (kinds[:, 5] + 1))
    rows = np.arange(len(texts))
    for at, names in enumerate((sources, langs)):
        out[rows, [CONTENT + 8 + at * NAMES + zlib.crc32((n or "").encode()) % NAMES for n in names]] = 1
    return out


def _logit(x: np.ndarray, w: np.ndarray) -> np.ndarray:
    return np.clip(x @ w[:-1] + w[-1], -30, 30)


SIDES = (slice(0, CONTENT), slice(CONTENT, CONTENT + PAGE))


def surest(documents: DataFrame, fits: list[np.ndarray], known: list[set[int]], counts: dict[int, int]) -> dict[tuple[int, int], list]:
    """What each view would teach: per (view, label) the rows (key, x) that it is surest of, among all ``documents``.

    ``documents`` has key, text, source and lang; equal keys count once.
    ``known`` holds per view the keys that it has taught already, ``counts`` how
    many rows of each label are wanted.  Only rows with odds of e to 1 count.
    """
    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = {(view, label): (np.zeros(0, np.int64), np.zeros(0), np.zeros((0, CONTENT + PAGE), np.float32)) for view in (0, 1) for label in (0, 1)}
        taught = [np.array(sorted(k), np.int64) for k in known]
        for batch in batches:
            key = batch["key"].to_numpy()
            x = views(*(batch[c].to_pylist() for c in ("text", "source", "lang")))
            for (view, label), held in best.items():
                sure = _logit(x[:, SIDES[view]], fits[view]) * (1 if label else -1)
                own = np.flatnonzero((sure > 1) & ~np.isin(key, taught[view]))
                keys, values, rows = (np.concatenate(both) for both in zip(held, (key[own], sure[own], x[own])))
                order = np.lexsort([keys, -values])
                order = order[np.sort(np.unique(keys[order], return_index=True)[1])][: counts[label]]
                best[view, label] = keys[order], values[order], rows[order]
        for (view, label), (keys, values, rows) in best.items():
            yield pa.RecordBatch.from_pydict({
                "view": np.full(len(keys), view, np.int32), "label": np.full(len(keys), label, np.int32), "key": keys, "sure": values,
                "x": pa.array([r.tobytes() for r in rows], pa.binary())})

    found = staged(documents.mapInArrow(choose, "view int, label int, key long, sure double, x binary"), "surest")
    out = {}
    for view, label in ((0, 0), (0, 1), (1, 0), (1, 1)):
        rows = found.where((F.col("view") == view) & (F.col("label") == label)).dropDuplicates(["key"])
        out[view, label] = rows.orderBy(F.desc("sure"), "key").limit(counts[label]).select("key", "x").collect()
    return out


def co_train(x: np.ndarray, y: np.ndarray, documents: DataFrame, rounds: int = 4, taught_rows: int = 800) -> np.ndarray:
    """Weights of the joint score over all features and, last, its intercept.

    ``x`` and ``y`` are labelled rows, ``documents`` all unlabelled ones (see
    :func:`surest`).  In each round a view labels up to ``taught_rows`` of them for
    the other, in the labels' proportion.
    """
    check = np.arange(len(y)) % 4 == 0
    good = y[~check].mean()
    rows, labels = [x[~check]] * 2, [y[~check]] * 2
    known: list[set[int]] = [set(), set()]
    for k in range(rounds + 1):
        fits = [fit_logistic(r[:, s], t, steps=12) for r, t, s in zip(rows, labels, SIDES)]
        if k == rounds:
            break
        for (view, label), chosen in surest(documents, fits, known, {1: int(taught_rows * good), 0: int(taught_rows * (1 - good))}).items():
            known[view].update(r.key for r in chosen)
            rows[1 - view] = np.concatenate([rows[1 - view], *(np.frombuffer(r.x, np.float32)[None].astype(np.float64) for r in chosen)])
            labels[1 - view] = np.concatenate([labels[1 - view], np.full(len(chosen), label)])
    own = np.stack([_logit(x[check][:, s], w) for s, w in zip(SIDES, fits)], 1)
    joint = fit_logistic(own, y[check])
    return np.concatenate([fits[0][:-1] * joint[0], fits[1][:-1] * joint[1], [joint[0] * fits[0][-1] + joint[1] * fits[1][-1] + joint[2]]])


def quality_scorer(documents: DataFrame, labels: DataFrame, labelled_rows: int = 8_000) -> Callable[..., Column]:
    """Learn from ``documents`` and ``labels`` (doc_id, quality); returns a function of text, source and lang columns.

    It gives the probability that a document is good.  At most ``labelled_rows``
    labelled documents are learned from, by hash of their ids; all others take
    part in the exchange between the views.  If labels contradict each other, each
    counts.  Too few labels of either kind teach nothing: every score is 1.
    """
    @F.pandas_udf(T.BinaryType())
    def features(text: pd.Series, source: pd.Series, lang: pd.Series) -> pd.Series:
        return pd.Series([v.tobytes() for v in views(text.tolist(), source.tolist(), lang.tolist())])

    known = labels.select("doc_id", F.col("quality").cast("int").alias("quality")).where(F.col("quality").isin(0, 1))
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(labelled_rows)
    # At most labelled_rows small rows, so no text is shuffled for them.
    chosen = small_batches(documents).select("doc_id", "text", "source", "lang").join(F.broadcast(chosen), "doc_id")
    rows = chosen.select(F.xxhash64("doc_id", F.lit(2)).alias("at"), "quality", features("text", "source", "lang").alias("x")).collect()
    rows.sort(key=lambda r: (r.at, r.x, r.quality))
    y = np.array([r.quality for r in rows])
    if len(y) < 8 or len(set(y[np.arange(len(y)) % 4 == 0])) < 2 or len(set(y[np.arange(len(y)) % 4 > 0])) < 2:
        return lambda text, source, lang: F.lit(1.0)
    others = unlabelled(documents.select("doc_id", "text", "source", "lang"), known).select(
        F.xxhash64("text", "source", "lang").alias("key"), "text", "source", "lang")
    weights = co_train(np.array([np.frombuffer(r.x, np.float32) for r in rows], np.float64), y, others)

    @F.pandas_udf(T.DoubleType())
    def score(text: pd.Series, source: pd.Series, lang: pd.Series) -> pd.Series:
        return pd.Series(1 / (1 + np.exp(-_logit(views(text.tolist(), source.tolist(), lang.tolist()), weights))))

    return score


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(doc_id, score, keep) of every document; ``keep`` marks those at least as likely good as not."""
    documents = read_table(spark, tables_dir, "documents")
    score = quality_scorer(documents, read_table(spark, tables_dir, "labels"))
    return documents.select("doc_id", score("text", "source", "lang").alias("score")).withColumn("keep", F.col("score") >= 0.5)
