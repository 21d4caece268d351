"""Prepare a text corpus for training: filter, deduplicate, decontaminate and pack it.

Each stage takes ``(spark, docs, tables_dir)`` and returns a DataFrame, which is
written as Parquet and read again as the next stage's ``docs``.  All but the last
return the columns they were given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mercato.llm.decontamination import find_passages
from mercato.llm.near_texts import near_texts
from mercato.llm.packing import pack_table
from mercato.llm.quality import quality_scorer
from mercato.llm.toxicity import toxicity_scorer
from mercato.llm.work import labelled, staged
from mercato.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Leave out documents that are more likely toxic than not."""
    score = toxicity_scorer(labelled(docs, read_table(spark, tables_dir, "labels"), "toxic"))
    return docs.where(score("text") < 0.5)


def drop_poor(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Leave out documents that are more likely of poor quality than not."""
    score = quality_scorer(docs, read_table(spark, tables_dir, "labels"))
    return docs.where(score("text", "source", "lang") >= 0.5)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep of each group of near-duplicates the document with the smallest id, once if its row is repeated."""
    left = docs.join(near_texts(docs).where("not kept").select("doc_id"), "doc_id", "left_anti").select(docs.columns)
    # Only rows with a repeated id are compared, so that the other texts are not shuffled for it.
    repeated = docs.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").select("doc_id")
    once = left.join(repeated, "doc_id", "left_semi").select(docs.columns).dropDuplicates(["doc_id", "text"])
    return left.join(repeated, "doc_id", "left_anti").select(docs.columns).union(once)


def drop_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Leave out documents that hold a passage of the benchmark."""
    found = find_passages(docs, read_table(spark, tables_dir, "benchmark"))
    return docs.join(found.where("n_hit > 0").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Lay the remaining documents out in training sequences."""
    return pack_table(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", drop_poor),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the stored documents and return the packed pieces."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, tables_dir), f"corpus-{name}")
    return docs
