import hashlib
import os
from collections import Counter

import numpy as np
import pytest
import sentencepiece
import tokenizers
from pyspark.sql import functions as F

from mercato.llm import token_alignment as ta
from mercato.llm.work import staged

FILES = [os.path.join(os.environ["TOKENIZER_DIR"], f) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
ODD = ["", None, "a", " ", "  two  spaces ", "tabs\tand\r\nlines\n\n", "ñandú café 日本語 😀", "a <s> b </s> <|endoftext|> c", "bar▁under", "ﬁ ligature", "0123456789 3.14,15",
       "café", "nul\0byte", "　wide", "internationalisation of misspeled wrods", "a" * 3000]


@pytest.mark.parametrize("density", [0.02, 0.3, 0.9, 1.0])
def test_shared_ends(density):
    rng = np.random.default_rng(int(density * 100))
    for size in (1, 2, 3, 50, 5000):
        a, b = (np.union1d(np.flatnonzero(rng.random(size) < density), size) for _ in range(2))
        if density == 0.9:  # long equal stretches between the differences
            b = np.union1d(np.setdiff1d(a, rng.choice(a, len(a) // 50)), size)
        i, j = ta.shared_ends(a, b)
        assert a[i].tolist() == b[j].tolist() == np.intersect1d(a, b).tolist()
    assert [x.tolist() for x in ta.shared_ends(np.zeros(0), np.zeros(0))] == [[], []]


def by_definition(texts):
    """Everything from the plain definition, with sets of offsets."""
    a = tokenizers.Tokenizer.from_file(FILES[0])
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=FILES[1])
    letters = ta._byte_letters()
    docs, counts = [], Counter()
    for text in texts:
        x = a.encode(" " + (text or ""), add_special_tokens=False)
        y = b.encode(text or "")
        bytes_x = [bytes(letters[c] for c in t) for t in x.tokens]
        bytes_y = [bytes([int(p[3:5], 16)]) if b.is_byte(k) else p.replace("▁", " ").encode() for k, p in ((k, b.id_to_piece(k)) for k in y)]
        if not text or not b"".join(bytes_x) == b"".join(bytes_y) == (" " + text).encode():
            docs.append(None)
            continue
        ends_x, ends_y = np.cumsum([len(t) for t in bytes_x]).tolist(), np.cumsum([len(t) for t in bytes_y]).tolist()
        links = [(i, j) for e in sorted(set(ends_x) & set(ends_y)) for i in [ends_x.index(e)] for j in [ends_y.index(e)]]
        groups, before = [], (0, 0)
        for i, j in links:
            groups.append(",".join(map(str, x.ids[before[0] : i + 1])) + "|" + ",".join(map(str, y[before[1] : j + 1])))
            before = (i + 1, j + 1)
        pairs = [(x.ids[i], y[j]) for i, j in links]
        counts.update(pairs)
        docs.append((len(x.ids), len(y), len(groups), pairs, ";".join(groups)))
    best = {}
    for (_, k), n in counts.items():
        best[k] = max(best.get(k, 0), n)
    return [(0,) * 6 + ("",) if d is None else
            (*d[:3], len(d[3]), sum(counts[p] == best[p[1]] for p in d[3]), sum(counts[p] for p in d[3]), hashlib.sha256(d[4].encode()).hexdigest()) for d in docs]


def test_same_as_the_definition(spark, sf0001):
    texts = ODD * 3 + [r.text for r in spark.read.parquet(f"{sf0001}/documents.parquet").select("text").collect() if len(r.text or "") < 20_000]
    # Other columns may have the names of results.
    rows = spark.createDataFrame([(k, t, b"x", 7) for k, t in enumerate(texts)], "doc_id long, text string, ids_a binary, n_a int").repartition(5)
    aligned = staged(ta.align_tokens(rows, *FILES), "aligned-test")
    got = ta.alignment_summary(aligned).orderBy("doc_id").collect()
    expected = by_definition(texts)
    for r, e in zip(got, expected, strict=True):
        digest = hashlib.sha256(r.groups).hexdigest() if r.groups else ""
        assert (r.n_a, r.n_b, r.n_groups, r.n_links, r.n_best, r.count_sum, digest) == e, texts[r.doc_id]


def test_links_have_few_kinds(spark, sf0001):
    aligned = staged(ta.align_tokens(spark.read.parquet(f"{sf0001}/documents.parquet"), *FILES), "aligned-test")
    a, b = ta._sides(open(FILES[0], encoding="utf-8").read(), open(FILES[1], "rb").read())
    for r in ta.link_counts(aligned).select((F.col("link").bitwiseAND(0xFFFFFFFF)).alias("a"), F.shiftright("link", 32).alias("b")).collect():
        x, y = a.tokens[r.a], b.tokens[r.b]
        assert x.endswith(y) or y.endswith(x)


def test_empty_table(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert ta.alignment_summary(staged(ta.align_tokens(empty, *FILES), "aligned-test")).count() == 0
