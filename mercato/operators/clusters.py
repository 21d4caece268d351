"""Connected components, and customers grouped by a shared e-mail address or by name and address.

Components come from alternating star rounds: each node hands its larger
neighbours to the smallest node it knows, then its smaller ones.  Chains halve
from round to round, so a path of n links settles in about log n rounds, and no
node's neighbours are ever gathered in one place — every step is a minimum
combined map-side or a join that adaptive execution can split.  An address
shared by a huge number of customers gives one link per customer, to the
smallest of them, never a set of pairs.
"""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mercato.shipping import ship_with_tasks
from mercato.sinks.tables import stored


@F.pandas_udf(T.StringType())
def normal_email(s: pd.Series) -> pd.Series:
    """Address normal form: ends stripped of spaces, Unicode NFC, lower case."""
    def one(x):
        if x is None:
            return None
        return unicodedata.normalize("NFC", x.strip(" ")).lower()
    return s.map(one)


# Unicode white space, no-break spaces included.
WHITE_SPACE = "[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+"


@F.pandas_udf(T.StringType())
def normal_text(s: pd.Series) -> pd.Series:
    """Name and address normal form: Unicode NFC, lower case, single spaces, none at the ends."""
    space = re.compile(WHITE_SPACE)
    return s.map(lambda x: None if x is None else space.sub(" ", unicodedata.normalize("NFC", x).lower()).strip(" "))


def email_links(clientes: DataFrame) -> DataFrame:
    """Distinct (cliente_id, key) edges; NULL and empty addresses link nothing."""
    return (
        clientes.where(F.col("email").isNotNull())
        .select("cliente_id", normal_email("email").alias("key"))
        .where(F.col("key") != "")
        .distinct()
    )


def _star_round(links: DataFrame) -> DataFrame:
    both = links.select(F.col("hi").alias("n"), F.col("lo").alias("m")).union(links.select("lo", "hi"))
    # Roots are stored before they are joined, so that the join can split a node with very many neighbours.
    root = stored(both.groupBy("n").agg(F.min("m").alias("root")).select("n", F.least("n", "root").alias("root")))
    large = both.where(F.col("m") > F.col("n")).join(root, "n").select(F.col("m").alias("hi"), F.col("root").alias("lo"))
    root = stored(large.groupBy("hi").agg(F.min("lo").alias("root")))
    small = large.join(root, "hi").select(F.col("lo").alias("hi"), F.col("root").alias("lo"))
    return small.where(F.col("hi") != F.col("lo")).union(root).distinct()


def _settled(links: DataFrame) -> bool:
    """Every link goes to a root: no node has two, and no root has one itself."""
    roots = links.select(F.col("lo").alias("hi"), F.lit(1).alias("n")).distinct()
    seen = links.select("hi", F.lit(1).alias("n")).union(roots)
    return not seen.groupBy("hi").agg(F.sum("n").alias("n")).where(F.col("n") > 1).take(1)


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of the links in columns ``a`` and ``b``.

    A component's id is its smallest node.  Repeated links, loops and either
    direction are fine; a node that only links to itself is a component alone.
    """
    nodes = links.select(F.col("a").alias("node")).union(links.select("b")).where(F.col("node").isNotNull()).distinct()
    stars = stored(
        links.where(F.col("a") != F.col("b"))
        .select(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo"))
        .distinct()
    )
    while not _settled(stars):
        stars = stored(_star_round(stars))
    return (
        nodes.join(stars.withColumnRenamed("hi", "node"), "node", "left")
        .select("node", F.coalesce("lo", "node").alias("component"))
    )


def person_links(customers: DataFrame) -> DataFrame:
    """Distinct (cliente_id, key) edges, the key being name and address; a NULL or blank one links nothing."""
    return (
        customers.where(F.col("nombre").isNotNull() & F.col("direccion").isNotNull())
        .select("cliente_id", "nombre", "direccion").distinct()
        .select("cliente_id", normal_text("nombre").alias("nombre"), normal_text("direccion").alias("direccion"))
        .where((F.col("nombre") != "") & (F.col("direccion") != ""))
        # A normal form holds no line break, so the pair can be told apart.
        .select("cliente_id", F.concat_ws("\n", "nombre", "direccion").alias("key"))
        .distinct()
    )


def group_labels(edges: DataFrame) -> DataFrame:
    """(cliente_id, grupo) for every id of the (cliente_id, key) edges; grupo is the group's smallest id."""
    # Both sides are files, so that Spark knows their size and broadcasts no large set of keys,
    # and so that the join can split a key that very many ids share.
    edges = stored(edges)
    first = stored(edges.groupBy("key").agg(F.min("cliente_id").alias("b")))
    labels = connected_components(stored(edges.join(first, "key").select(F.col("cliente_id").alias("a"), "b")))
    return labels.select(F.col("node").alias("cliente_id"), F.col("component").alias("grupo"))


def duplicate_clusters(clientes: DataFrame) -> DataFrame:
    """Customer ids sharing an e-mail address directly or through a chain: (cliente_id, grupo, tamano)."""
    return shared_key_groups(email_links(clientes))


def shared_key_groups(edges: DataFrame) -> DataFrame:
    """Groups of two or more ids that share a key directly or through a chain: (cliente_id, grupo, tamano)."""
    labels = group_labels(edges)
    sizes = labels.groupBy("grupo").agg(F.count(F.lit(1)).alias("tamano"))
    return (
        labels.join(sizes.where(F.col("tamano") > 1), "grupo")
        .select("cliente_id", "grupo", "tamano")
    )


def merge_registrations(customers: DataFrame, registered: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Find where newly registered ids belong, and the rows of customers who are really new.

    Returns (cliente_id, destino, nuevo) per registered id, and one row per new
    customer with the columns of ``customers``.  Of an id's registrations the
    greatest by name, e-mail and address is taken, so a known value wins over NULL.
    """
    columns = ["cliente_id", "nombre", "email", "direccion"]
    both = customers.select(*columns).union(registered.select(*columns))
    held = customers.select("cliente_id", F.lit(True).alias("stored"), F.lit(False).alias("registered"))
    ids = held.union(registered.select("cliente_id", F.lit(False), F.lit(True))).groupBy("cliente_id").agg(
        F.bool_or("stored").alias("stored"), F.bool_or("registered").alias("registered"))
    grouped = stored(
        ids.join(group_labels(person_links(both)), "cliente_id", "left")
        .withColumn("grupo", F.coalesce("grupo", "cliente_id"))
    )
    homes = stored(grouped.where("stored").groupBy("grupo").agg(F.min("cliente_id").alias("home")))
    mapping = (
        grouped.where("registered").join(homes, "grupo", "left")
        .select("cliente_id",
                F.when(F.col("stored"), F.col("cliente_id")).otherwise(F.coalesce("home", "grupo")).alias("destino"),
                F.col("home").isNull().alias("nuevo"))
    )
    new = mapping.where(F.col("nuevo") & (F.col("destino") == F.col("cliente_id"))).select("cliente_id")
    rows = registered.join(new, "cliente_id", "left_semi").groupBy("cliente_id").agg(
        F.max(F.struct("nombre", "email", "direccion")).alias("row"))
    return mapping, rows.select("cliente_id", "row.*").select(*customers.columns)


ship_with_tasks(__name__)
