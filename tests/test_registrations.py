"""Customers grouped by name and address, merged registrations and product history."""

from __future__ import annotations

import unicodedata

import duckdb
import pytest

from mercato.operators import clusters
from mercato.plans import loading, quality
from mercato.sinks.tables import stored
from tests.oracle import assert_same


def brute_groups(rows):
    """id -> smallest id of its group, by union-find over equal names and addresses."""
    parent = {cid: cid for cid, _, _ in rows}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    first = {}
    for cid, *texts in rows:
        if None in texts:
            continue
        key = tuple(" ".join(unicodedata.normalize("NFC", t).lower().split()) for t in texts)
        if "" in key:
            continue
        a, b = sorted((find(cid), find(first.setdefault(key, cid))))
        parent[b] = a
    return {cid: find(cid) for cid in parent}


def people(folder, table):
    return duckdb.sql(f"SELECT cliente_id, nombre, direccion FROM '{folder}/{table}.parquet'").fetchall()


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_groups_and_merged_ids_match_union_find(spark, request, which):
    folder = request.getfixturevalue(which)
    stored, registered = people(folder, "clientes"), people(folder, "clientes_altas")
    groups = brute_groups(stored + registered)
    members = {}
    for cid, group in groups.items():
        members.setdefault(group, set()).add(cid)
    got = {tuple(r) for r in quality.customer_duplicate_clusters_by_name(spark, folder).collect()}
    assert got == {(c, g, len(m)) for g, m in members.items() if len(m) > 1 for c in m}

    held = {r[0] for r in stored}
    want = set()
    for cid in {r[0] for r in registered}:
        known = members[groups[cid]] & held
        home = cid if cid in held else min(known or {groups[cid]})
        want.add((cid, home, home not in held))
    mapping = loading.merge_customer_registrations(spark, folder, f"fusion_{which}")
    assert {tuple(r) for r in mapping.collect()} == want
    merged = spark.table(f"fusion_{which}")
    new = {home for _, home, fresh in want if fresh}
    assert merged.count() == len(stored) + len(new)
    assert {r[0] for r in merged.select("cliente_id").collect()} == held | new


def test_second_merge_adds_nobody(spark):
    # Made-up people: a namesake at another address, and one person registered twice.
    schema = "cliente_id long, nombre string, email string, direccion string"
    stored = spark.createDataFrame([(5, "Ana Gómez", None, "Calle 1")], schema)
    registered = spark.createDataFrame([
        (90, "ANA  GÓMEZ", "a@x", "calle 1 "), (91, "Ana Gómez", None, "Calle 2"), (92, "ana gómez", "b@x", "Calle 2"),
        (93, None, None, "Calle 2"), (93, None, None, "Calle 2")], schema)
    mapping, new = clusters.merge_registrations(stored, registered)
    want = {90: (5, False), 91: (91, True), 92: (91, True), 93: (93, True)}
    assert {r[0]: tuple(r[1:]) for r in mapping.collect()} == want
    again, more = clusters.merge_registrations(stored.union(new), registered)
    assert more.count() == 0
    assert {r[0]: r[1] for r in again.collect()} == {k: v[0] for k, v in want.items()}


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_product_history(spark, request, which):
    folder = request.getfixturevalue(which)
    history = loading.product_history(spark, folder, f"historial_{which}")
    assert_same(history, loading.PRODUCT_HISTORY_SQL, folder)
    current = history.where("lote_fin is null").select(*loading.PRODUCT_COLUMNS)
    assert_same(current, loading.PRODUCT_BATCH_UPSERT_SQL, folder)


def estimated_size(df):
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def test_estimated_size_stays_small_through_the_rounds_of_a_long_chain(spark):
    chain = spark.range(1, 100).selectExpr("id AS a", "id + 1 AS b")
    found = clusters.connected_components(chain)
    assert {r.component for r in found.collect()} == {1}
    assert estimated_size(found).bit_length() < 100


def test_stored_texts_are_known_to_be_large(spark, scratch_dir):
    # Made-up addresses that take next to no room in a compressed file.
    spark.range(2000).selectExpr("id", "repeat('Calle 1 ', 100) AS direccion").write.parquet(f"{scratch_dir}/people")
    people = spark.read.parquet(f"{scratch_dir}/people").distinct()
    assert estimated_size(stored(people)) > 2000 * 800
