import math
import random
import re

import numpy as np
from pyspark.sql import functions as F

from mercato.llm.toxicity import continuation_counts, evidence, log_ratios, toxicity_scorer, word_keys, word_model


def test_every_labelled_text_teaches(spark):
    # Made-up words stand for insults; each is in one text only.
    rng = random.Random(3)
    words = ["".join(rng.choices("bcdfghjklmnpqrstvwxz", k=9)) for _ in range(120)]
    ordinary = [(1000 + k, " ".join(rng.choices(["aia", "oue", "eau", "uoi", "iea"], k=12)), 0) for k in range(120)]
    texts = spark.createDataFrame([(k, f"aia {w} oue {w}", 1) for k, w in enumerate(words)] + ordinary, "doc_id long, text string, label int")
    score = toxicity_scorer(texts)
    asked = spark.createDataFrame([(w,) for w in words], "text string")
    assert asked.where(score("text") < 0.9).count() == 0
    assert texts.where("label = 0").where(score(F.col("text")) > 0.1).count() == 0


def test_ratios_are_those_of_a_plain_model(spark):
    rows = [("You fool, you FOOL", 1, False), ("a fool and a knave", 1, True), ("a kind word and a smile", 0, False),
            ("you and a friend", 0, False), ("you and a friend", 0, True), (None, 0, False), ("?!", 1, False)]
    texts = spark.createDataFrame(rows, "text string, label int, held boolean")
    for suffix, kept in (("", rows), ("_unheld", [r for r in rows if not r[2]])):
        places = {0: set(), 1: set()}
        for text, label, _ in kept:
            words = re.findall("[a-z]+", (text or "").lower())
            places[label] |= set(zip([None, *words], words, [*words[1:], None]))
        either = places[0] | places[1]
        expected = {}
        for word in {p[1] for p in either}:
            logs = []
            for label in (1, 0):
                counts = {w: sum(p[1] == w for p in places[label]) for _, w, _ in places[label]}
                freed = sum(min(n, 1.5) for n in counts.values())
                shared = sum(p[1] == word for p in either) / len(either)
                unseen = freed * shared / sum(counts.values())
                logs.append(math.log(max(counts.get(word, 0) - 1.5, 0) / sum(counts.values()) + unseen) - math.log(unseen))
            expected[int(word_keys([word])[0][0])] = logs[0] - logs[1]
        counts = continuation_counts(texts).select("word", *(F.col(c + suffix).alias(c) for c in ("toxic", "ordinary", "either"))).where("either > 0")
        found = {r.word: r.ratio for r in log_ratios(counts).collect()}
        assert found.keys() == expected.keys() and all(math.isclose(found[w], expected[w], abs_tol=1e-9) for w in found)


def test_one_label_or_no_rows_tell_nothing(spark):
    rows = spark.createDataFrame([(k, "some text", 1) for k in range(50)], "doc_id long, text string, label int")
    for texts in (rows, rows.limit(0)):
        assert rows.select(toxicity_scorer(texts)("text").alias("s")).where("s != 0").count() == 0


def test_model_keeps_every_word(spark):
    rng = np.random.default_rng(5)
    letters = rng.integers(97, 123, (60_000, 6), dtype=np.uint8)
    texts = [w.tobytes().decode() for w in letters]
    words = np.unique(word_keys(texts)[0])
    ratios = rng.normal(size=len(words)).astype(np.float32)
    rows = spark.createDataFrame(list(zip(words.astype(np.int64).tolist(), ratios.tolist())), "word long, ratio double")
    asked = [" ".join(texts[k : k + 3]) for k in range(0, 15_000, 3)] + ["unseen 0123456789", "", None]
    expected = []
    for text in asked:
        own = word_keys([text])[0]
        at = np.minimum(np.searchsorted(words, own), len(words) - 1)
        found = np.where(words[at] == own, ratios[at], 0)
        expected.append([found.mean(), found.max()] if len(found) else [0, 0])
    for part_words in (1 << 22, 25_000):
        model = word_model(rows, part_words)
        assert len(model) == len(words) // part_words + 1
        assert sum(len(part.value[1]) - 1 for part in model) == len(words)
        assert np.allclose(evidence(asked, model), expected, atol=1e-5)
    assert not evidence(asked, word_model(rows.limit(0))).any()
