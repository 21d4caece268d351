"""Find the same people in two customer lists although they were typed with errors.

People are compared only if they share a key that a typing error leaves intact:
the numbers of the address with any word of the name, or the e-mail address.  A
pair agrees more or less in name, address and e-mail.  How much each agreement
counts is learned from all compared pairs, without labels: expectation
maximisation splits them into the same and different people, so that in each
class the three agreements are independent.  The odds of a pair follow from how
often its agreements occur in either class.
"""

from __future__ import annotations

import re
import unicodedata

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mercato.shipping import ship_with_tasks

FIELDS = ("nombre", "direccion", "email")
MISSING, DIFFERENT, CLOSE, EQUAL = range(4)
_LETTERS = 5  # of a text for each wrong one that still counts as close


@F.pandas_udf(T.StringType())
def plain_text(s: pd.Series) -> pd.Series:
    """Lower case without accents, white space and punctuation as single spaces; NULL if nothing is left."""
    sign = re.compile(r"[\W_]+")

    def one(x: str | None) -> str | None:
        if x is None:
            return None
        letters = "".join(c for c in unicodedata.normalize("NFKD", x.lower()) if not unicodedata.combining(c))
        return sign.sub(" ", letters).strip() or None

    return s.map(one)


def people(customers: DataFrame) -> DataFrame:
    """Each distinct person as typed, with their smallest cliente_id and the keys by which they are found."""
    typed = customers.select("cliente_id", *FIELDS).distinct().select(
        "cliente_id", *[plain_text(c).alias(c) for c in FIELDS])
    numbers = F.concat_ws(" ", F.regexp_extract_all("direccion", F.lit("([0-9]+)")))
    by_number = F.when((numbers != "") & F.col("nombre").isNotNull(), F.transform(
        F.array_distinct(F.split("nombre", " ")), lambda word: F.concat_ws("|", numbers, word)))
    keys = F.concat(F.coalesce(by_number, F.array().cast("array<string>")), F.array_compact(F.array(F.concat(F.lit("@"), "email"))))
    return typed.groupBy(*FIELDS).agg(F.min("cliente_id").alias("cliente_id")).select(
        "cliente_id", *FIELDS, numbers.alias("numeros"), keys.alias("claves"))


def _agreement(field: str) -> Column:
    a, b = F.col(f"a.{field}"), F.col(f"b.{field}")
    shorter = F.least(F.length(a), F.length(b))
    close = F.levenshtein(a, b) * _LETTERS <= shorter
    if field == "direccion":
        close &= F.col("a.numeros") == F.col("b.numeros")  # another number is another house
    if field == "email":
        close = F.lit(False)
    return F.when(a.isNull() | b.isNull(), MISSING).when(a == b, EQUAL).when(close, CLOSE).otherwise(DIFFERENT)


def compared_pairs(left: DataFrame, right: DataFrame) -> DataFrame:
    """(left_id, right_id, nombre, direccion, email): the agreements of all pairs of :func:`people` that share a key."""
    a, b = (side.withColumn("clave", F.explode("claves")).alias(name) for side, name in ((left, "a"), (right, "b")))
    # A pair that shares several keys is compared at the first of them only.
    first = F.array_min(F.array_intersect("a.claves", "b.claves")) == F.col("a.clave")
    return a.join(b, F.col("a.clave") == F.col("b.clave")).where(first).select(
        F.col("a.cliente_id").alias("left_id"), F.col("b.cliente_id").alias("right_id"), *[_agreement(f).alias(f) for f in FIELDS])


def learn_odds(patterns: np.ndarray, counts: np.ndarray, steps: int = 200) -> np.ndarray:
    """The probability that pairs of each pattern are the same person.

    ``patterns`` has a row of agreements per pattern, ``counts`` how many pairs
    show it.  A missing value is no evidence.  The start takes pairs for the same
    person if nothing in them differs.
    """
    known = patterns != MISSING
    same = np.where((patterns == DIFFERENT).any(axis=1), 0.01, 0.99)
    for _ in range(steps):
        odds = np.zeros(len(patterns))
        for weight, sign in ((same * counts, 1), ((1 - same) * counts, -1)):
            odds += sign * np.log(weight.sum() + 1)
            for field in range(patterns.shape[1]):
                # One pair of each kind more, so that nothing is impossible.
                seen = np.bincount(patterns[:, field], weight, 4)[1:] + 1
                odds += sign * np.where(known[:, field], np.log(seen / seen.sum())[patterns[:, field] - 1], 0)
        same = 1 / (1 + np.exp(-odds))
    return same


def match_people(left: DataFrame, right: DataFrame, least: float = 0.5) -> DataFrame:
    """(cliente_id, candidato, probabilidad): for each id of ``left`` the id of ``right`` that is most probably the same person.

    An id that both lists hold is itself; without a candidate of at least
    ``least`` both other columns are NULL.  Equally probable candidates give way
    to the smallest id.
    """
    right_people = people(right).checkpoint()
    typed = left.select("cliente_id", *FIELDS).distinct().select("cliente_id", *[plain_text(c).alias(c) for c in FIELDS]).distinct().checkpoint()
    left_people = people(left).checkpoint()
    pairs = compared_pairs(left_people, right_people).checkpoint()
    found = pairs.groupBy(*FIELDS).count().orderBy(*FIELDS).collect()  # 48 patterns at most
    ids = left.select("cliente_id").distinct()
    if found:
        table = np.array([tuple(r) for r in found])
        same = learn_odds(table[:, :3], table[:, 3].astype(float))
        odds = left.sparkSession.createDataFrame([(*map(int, p), float(s)) for p, s in zip(table[:, :3], same)],
                                                 "nombre int, direccion int, email int, probabilidad double")
        best = pairs.join(F.broadcast(odds.where(F.col("probabilidad") >= least)), list(FIELDS)).groupBy("left_id").agg(
            F.min(F.struct((-F.col("probabilidad")).alias("p"), F.col("right_id").alias("id"))).alias("best"))
        # Everybody who was typed alike has the same candidate.
        alike = [typed[f].eqNullSafe(left_people[f]) for f in FIELDS]
        by_id = typed.join(left_people.withColumnRenamed("cliente_id", "left_id"), alike).select(typed["cliente_id"], "left_id").join(best, "left_id")
        ids = ids.join(by_id.groupBy("cliente_id").agg(F.min("best").alias("best")), "cliente_id", "left")
    else:
        ids = ids.withColumn("best", F.lit(None).cast("struct<p:double,id:bigint>"))
    held = right.select("cliente_id", F.lit(True).alias("held")).distinct()
    return ids.join(held, "cliente_id", "left").select(
        "cliente_id", F.when(F.col("held"), F.col("cliente_id")).otherwise(F.col("best.id")).alias("candidato"),
        F.when(F.col("held"), 1.0).otherwise(-F.col("best.p")).alias("probabilidad"))


ship_with_tasks(__name__)
