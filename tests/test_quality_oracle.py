"""Quality jobs equal their SQL statements; clusters equal a brute-force union-find."""

from __future__ import annotations

import unicodedata

import duckdb
import pytest

from mercato.plans import quality as Q
from tests.oracle import assert_same

CASES = [
    (Q.check_not_null, Q.CHECK_NOT_NULL_SQL),
    (Q.check_primary_key, Q.CHECK_PRIMARY_KEY_SQL),
    (Q.check_unique, Q.CHECK_UNIQUE_SQL),
    (Q.check_foreign_keys, Q.CHECK_FOREIGN_KEYS_SQL),
    (Q.conform_types, Q.CONFORM_TYPES_SQL),
    (Q.data_quality_summary, Q.DATA_QUALITY_SUMMARY_SQL),
    (Q.quarantine_invalid_sales, Q.QUARANTINE_INVALID_SALES_SQL),
    (Q.assign_serial_ids, Q.ASSIGN_SERIAL_IDS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_job_matches_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    assert_same(job(spark, folder), sql, folder)


def brute_clusters(rows):
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_key = {}
    for cid, email in rows:
        if email is None:
            continue
        key = unicodedata.normalize("NFC", email.strip(" ")).lower()
        if key == "":
            continue
        parent.setdefault(cid, cid)
        if key in by_key:
            a, b = find(cid), find(by_key[key])
            if a != b:
                parent[max(a, b)] = min(a, b)
        else:
            by_key[key] = cid
    groups = {}
    for cid in parent:
        groups.setdefault(find(cid), []).append(cid)
    out = set()
    for members in groups.values():
        if len(members) > 1:
            for m in members:
                out.add((m, min(members), len(members)))
    return out


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_duplicate_clusters_match_union_find(spark, request, which):
    folder = request.getfixturevalue(which)
    rows = duckdb.sql(f"SELECT cliente_id, email FROM '{folder}/clientes.parquet'").fetchall()
    got = {tuple(r) for r in Q.customer_duplicate_clusters(spark, folder).collect()}
    assert got == brute_clusters(rows)
    assert len(got) > 0
