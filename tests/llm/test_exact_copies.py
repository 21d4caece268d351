import hashlib
import random
import re

import numpy as np
import pandas as pd
import pytest

from mercato.llm import exact_copies as ec
from mercato.llm.cuckoo import CuckooFilter


def test_filter_finds_all_keys_and_forgets_deleted_ones():
    keys = np.unique(np.random.default_rng(1).integers(0, 1 << 63, 40_000).astype(np.uint64))
    held, others = keys[::2], keys[1::2]
    own = CuckooFilter.sized(len(held))
    for part in np.array_split(held, 7):
        assert own.insert(part[~own.contains(part)]) and own.contains(part).all()
    own = CuckooFilter.sized(len(held))
    assert own.insert(held) and own.contains(held).all()
    assert own.contains(others).mean() < 0.001
    own.delete(held[:9000])
    assert own.contains(held[9000:]).all() and own.contains(held[:9000]).mean() < 0.001
    own.delete(held[9000:])
    assert not own.slots.any()
    with pytest.raises(KeyError):
        own.delete(keys[:1])


def test_equal_marks_are_deleted_one_by_one():
    keys = np.array([5, 5 | 1 << 40, 5 | 1 << 41], np.uint64)  # same mark and buckets in a small filter
    own = CuckooFilter.sized(10)
    assert own.insert(keys)
    own.delete(keys[:2])
    assert own.contains(keys).all()
    own.delete(keys[2:])
    assert not own.slots.any()


def test_full_filter_says_so():
    keys = np.random.default_rng(2).integers(0, 1 << 63, 5000).astype(np.uint64)
    assert not CuckooFilter.sized(10).insert(keys)


def expected(rows):
    groups = {}
    for doc_id, text in rows:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", text or ""), []).append(doc_id)
    out = []
    for text, ids in groups.items():
        keep = min((i for i in ids if i is not None), default=None)
        out += [(i, keep, len(ids), i == keep, hashlib.sha256(text.encode()).hexdigest()) for i in ids]
    return sorted(out, key=str)


def found(index):
    return sorted(((r.doc_id, r.keep_id, r.group_size, r.kept, r.digest.hex()) for r in ec.copy_groups(index).collect()), key=str)


TEXTS = [None, "", " ", "\n\t ", "a b", "a  b", "a\r\nb", "a\x0bb", "a b", "a\x1fb", " a b", "a b ", "ñandú", "日本 語", "x" * 300_000, "x " * 200_000]


def frame(spark, rows):
    return spark.createDataFrame([(d, t, b"", 0) for d, t in rows], "doc_id long, text string, digest binary, copies int")


def test_adding_and_removing_equals_a_plain_count(spark):
    rng = random.Random(4)
    words = [f"text {k}" for k in range(3000)]
    rows = list(enumerate(TEXTS * 2 + [rng.choice(words) for _ in range(4000)] + ["very common"] * 2000)) + [(None, "a b"), (None, "alone"), (7, "x")]
    rng.shuffle(rows)
    index = ec.new_index(spark, 3)
    for k in range(0, len(rows), 3000):  # later loads overflow the filters of the first
        index = ec.add_texts(index, frame(spark, rows[k : k + 3000]).repartition(4))
        assert found(index) == expected(rows[: k + 3000])
    gone = set(rng.sample(range(len(rows)), 3500)) | {-1}
    index = ec.remove_texts(index, spark.createDataFrame([(g,) for g in gone] * 2, "doc_id long"))
    rows = [r for r in rows if r[0] not in gone]
    assert found(index) == expected(rows)
    more = [(100_000 + k, w) for k, w in enumerate(words)]
    assert found(ec.add_texts(index, frame(spark, more))) == expected(rows + more)


def test_chance_hits_are_told_from_copies(monkeypatch):
    # A filter that takes every key for present leaves all decisions to the buckets.
    state = ec._Bucket(ec._Bucket(pd.DataFrame(columns=["digest", "doc_id", "copies", "slots"])).rows(0))
    monkeypatch.setattr(state.filter, "contains", lambda keys: np.ones(len(keys), bool))
    digests = [hashlib.sha256(bytes([k])).digest() for k in range(50)]
    state.add(pd.DataFrame({"digest": digests, "doc_id": range(50), "copies": 1}))
    state.add(pd.DataFrame({"digest": digests[:20], "doc_id": range(100, 120), "copies": 2}))
    assert [state.held[d] for d in digests] == [[k, 3 if k < 20 else 1] for k in range(50)]


def test_empty_table_and_stored_documents(spark, sf0001):
    assert ec.copy_groups(ec.add_texts(ec.new_index(spark), frame(spark, []))).count() == 0
    rows = [(r.doc_id, r.text) for r in spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "text").collect()]
    got = sorted(((r.doc_id, r.keep_id, r.group_size, r.kept, r.text_sha256) for r in ec.copied_documents(spark, sf0001).collect()), key=str)
    assert got == expected(rows)
