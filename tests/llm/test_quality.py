import numpy as np
from pyspark.sql import functions as F

from mercato.llm import quality
from mercato.llm.work import fold, unlabelled


def test_labels_that_were_held_out(spark, sf001):
    documents, labels = (spark.read.parquet(f"{sf001}/{t}.parquet") for t in ("documents", "labels"))
    score = quality.quality_scorer(documents, labels.where(fold() != 0))
    asked = documents.join(labels.where(fold() == 0), "doc_id").select("quality", score("text", "source", "lang").alias("score")).collect()
    y, p = np.array([r.quality for r in asked]), np.array([r.score >= 0.5 for r in asked])
    assert (p[y == 1]).mean() >= 0.95 and (~p[y == 0]).mean() >= 0.8


def test_surest_rows_of_all_documents(spark):
    rows = [(k, "word " * (k % 50), "web", None) for k in range(500)] + [(7, "word " * 7, "web", None)] * 30 + [(9999, None, None, None)]
    table = spark.createDataFrame(rows, "key long, text string, source string, lang string").repartition(6)
    x = quality.views(*([r[c] for r in rows] for c in (1, 2, 3)))
    fits = [np.zeros(quality.CONTENT + 1), np.zeros(quality.PAGE + 1)]
    fits[0][quality.TRIPLES + 1], fits[0][-1] = 2.0, -4.0  # the more words, the better
    fits[1][6], fits[1][-1] = -2.0, 5.0  # the fewer bytes, the better
    got = quality.surest(table, fits, [{49, 99}, set()], {1: 20, 0: 15})
    for (view, label), chosen in got.items():
        sure = quality._logit(x[:, quality.SIDES[view]], fits[view]) * (1 if label else -1)
        best = {r[0]: s for r, s in zip(rows, sure) if s > 1 and not (view == 0 and r[0] in (49, 99))}
        expected = sorted(best, key=lambda k: (-best[k], k))[: 20 if label else 15]
        assert [round(best[r.key], 4) for r in chosen] == [round(best[k], 4) for k in expected]
        assert len({r.key for r in chosen}) == len(chosen)


def test_too_few_labels_and_empty_tables(spark):
    documents = spark.createDataFrame([(1, "a", "web", "es")], "doc_id long, text string, source string, lang string")
    labels = spark.createDataFrame([(1, 1), (1, None)], "doc_id long, quality int")
    for rows in (documents, documents.limit(0)):
        score = quality.quality_scorer(rows, labels)
        assert rows.where(score(F.col("text"), F.col("source"), F.col("lang")) < 1).count() == 0


def test_texts_are_not_shuffled_to_leave_out_labelled_ones(spark, monkeypatch):
    documents = spark.createDataFrame([(k, f"text {k}", "web", "es") for k in range(60)], "doc_id long, text string, source string, lang string")
    labels = spark.createDataFrame([(k, k // 2 % 2) for k in range(40)], "doc_id long, quality int")
    seen = []

    def keep(x, y, others):
        plan = others._jdf.queryExecution().executedPlan().toString()
        seen.append((plan, sorted(r.text for r in others.collect())))
        return np.zeros(quality.CONTENT + quality.PAGE + 1)

    monkeypatch.setattr(quality, "co_train", keep)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        quality.quality_scorer(documents, labels)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    (plan, texts), = seen
    assert "SortMergeJoin" not in plan and texts == sorted(f"text {k}" for k in range(40, 60))


def test_many_labels_leave_out_the_same_documents(spark):
    documents = spark.createDataFrame([(k, f"text {k}") for k in [*range(9), None]], "doc_id long, text string")
    known = spark.createDataFrame([(1,), (1,), (5,), (None,)], "doc_id long")
    few, many = (sorted(r.text for r in unlabelled(documents, known, n).collect()) for n in (10, 1))
    assert few == many == sorted(f"text {k}" for k in [0, 2, 3, 4, 6, 7, 8, None])
