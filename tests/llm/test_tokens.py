import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from mercato.llm import huffman, packing
from mercato.llm.token_files import encoded_corpus, read_token_files, write_token_files

TEXTS = [None, "", " ", "a", "The cat sat.", "  two  spaces \n\n and lines\t\n x", "don't we'll 'sore' <|endoftext|>!", "é́ ÉTÉ   x\x1c y\x1c\x1dz!\x1c",
         "日本語 テキスト", "end \n", "word " * 3000, "a\n b\n  c\n\n d  ", "1,250.50 ... x.y,z"]


@pytest.fixture()
def tables(spark, tmp_path):
    rows = [(i * 7 % 64, t, i) for i, t in enumerate(TEXTS * 4)]
    spark.createDataFrame(rows, "doc_id long, text string, ids int").repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, text string").write.parquet(f"{tmp_path}/none/documents.parquet")
    return str(tmp_path), {i: t for i, t, _ in rows}


def expected(texts, name, end):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    tokenizer.encode_special_tokens = True
    return {i: np.array(tokenizer.encode(t or "", add_special_tokens=False).ids + [end], "<u4") for i, t in texts.items()}


def test_token_files_round_trip(spark, tables):
    folder, texts = tables
    ids = expected(texts, "byte_bpe_50k.json", 2)
    start, want = 0, []
    for i in sorted(ids):
        want.append((i, start, len(ids[i]), zlib.crc32(ids[i].tobytes())))
        start += len(ids[i])
    assert sorted(tuple(r) for r in encoded_corpus(spark, folder).collect()) == want
    assert encoded_corpus(spark, f"{folder}/none").count() == 0


def test_rows_without_an_id_come_first(spark, tmp_path):
    rows = [(None, b"\1\0"), (5, b"\2\0\3\0"), (5, b"\2\0"), (-4, b"")]
    write_token_files(spark.createDataFrame(rows, "doc_id long, ids binary"), 2, f"{tmp_path}/files")
    got = sorted((r.start, r.n_tokens, r.doc_id) for r in read_token_files(spark, f"{tmp_path}/files").collect())
    assert got == [(0, 1, None), (1, 0, -4), (1, 1, 5), (2, 2, 5)]


def test_code_lengths_are_limited_and_complete():
    lengths = huffman.code_lengths(np.array([0, *(2**i for i in range(40))]))
    assert lengths[0] == 0 and lengths.max() == huffman.LONGEST
    assert sum(2.0 ** -int(n) for n in lengths[1:]) == 1


def test_packing_covers_every_id_once(spark, tables):
    folder, texts = tables
    ids = expected(texts, "word_bpe_49k.json", 1)
    rows = packing.packed_corpus(spark, folder).collect()
    for i, own in ids.items():
        at = 0
        for r in sorted((r for r in rows if r.doc_id == i), key=lambda r: r.start):
            assert (r.start, r.doc_tokens) == (at, len(own))
            assert r.ids_crc32 == zlib.crc32(own[at : at + r.length].tobytes())
            at += r.length
        assert at == len(own)
    fill = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == fill.get(r.sequence_id, 0)
        fill[r.sequence_id] = r.offset + r.length
    assert max(fill.values()) <= 2048
    assert packing.packed_corpus(spark, f"{folder}/none").count() == 0


def test_hilbert_curve_visits_neighbours(monkeypatch):
    monkeypatch.setattr(packing, "BITS", 3)
    side = np.arange(8)
    points = np.stack(np.meshgrid(*[side] * packing.DIMENSIONS), -1).reshape(-1, packing.DIMENSIONS)
    keys = packing.hilbert_keys(points)
    assert sorted(keys) == list(range(len(points)))
    assert (np.abs(np.diff(points[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()
