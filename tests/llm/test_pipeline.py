import os

from pyspark.sql import functions as F

import corpus_pipeline
from mercato.llm.quality import quality_scores
from mercato.llm.toxicity import toxicity_scores


def test_stages_filter_and_pack(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    odd = [(10**9 + k, text, None, None, None) for k, text in enumerate([None, "", "word " * 40_000])]
    docs = docs.union(spark.createDataFrame(odd, docs.schema)).withColumn("score", F.lit("mine"))
    seen, left = docs.count(), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = corpus_pipeline.staged(stage(spark, docs, sf001), "stage")
        assert after.columns == docs.columns and after.join(docs, after.columns, "left_anti").where("text is not null and lang is not null").count() == 0
        left[name], docs = after.count(), after
    assert 0.4 * seen < left["decontamination"] <= left["near_duplicates"] < left["quality"] < left["toxicity"] < seen
    pieces = corpus_pipeline.pack(spark, docs, sf001)
    assert pieces.select("doc_id").distinct().count() == left["decontamination"]


def test_repeated_rows_stay_once(spark):
    one, two = "one two three four five six seven", "a text of quite other words than that"
    rows = [(1, one), (1, one), (2, one), (3, two), (3, two), (4, "alone here"), (None, two), (None, two)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    left = corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()
    assert sorted((r.doc_id or 0, r.text) for r in left) == [(0, two), (0, two), (1, one), (3, two), (4, "alone here")]


def test_empty_tables(spark, sf001, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        spark.read.parquet(f"{sf001}/{name}.parquet").limit(0).write.parquet(os.path.join(tmp_path, f"{name}.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_classifiers_on_held_out_rows(spark, sf001):
    folder = sf001.replace("sf0.01", "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    toxic = toxicity_scores(spark, folder).join(labels, "doc_id").where("held_out").toPandas()
    # Some labels name texts toxic that hold no toxic word.
    assert (toxic.predicted == toxic.toxic).mean() > 0.96 and (toxic.predicted[toxic.toxic == 0]).mean() < 0.02
    assert toxic.predicted[toxic.toxic == 1].mean() > 0.8
    good = quality_scores(spark, folder).join(labels, "doc_id")
    assert good.where("keep = (quality = 1)").count() > 0.98 * good.count()
