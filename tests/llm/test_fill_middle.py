import hashlib

import numpy as np
import pytest

from mercato.llm import fill_middle as fm


def expected(doc_id, text):
    """The definition, one text at a time."""
    text = text or ""
    drawn = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(drawn[8 * k : 8 * k + 8], 16) for k in range(4)]
    n = len(text)
    a, b = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    if not text or any(m in text for m in fm.MARKS) or h[2] % 100 >= 90:
        return n, "plain", None, None, text
    prefix, middle, suffix = text[:a], text[a:b], text[b:]
    if h[3] % 100 < 20:
        return n, "spm", a, b - a, f"<S>{suffix}<P>{prefix}<M>{middle}"
    return n, "psm", a, b - a, f"<P>{prefix}<S>{suffix}<M>{middle}"


ODD = ["", None, "a", "ñ", "日本語のテキスト", "😀 emoji 😀", "holds <P> itself", "<M>", "<S", "S><M", "P>", "<<<>>>", "a\0b\n\r\t", "é " * 50]


def check(spark, rows):
    documents = spark.createDataFrame([(d, t, "own", 1) for d, t in rows], "doc_id long, text string, output string, n int")
    got = fm.restore_texts(fm.fill_middle(documents)).collect()
    assert len(got) == len(rows)
    key = lambda r: (r[0] is None, r[0] or 0, str(r[1:]))
    assert sorted(((r.doc_id, r.n, r.form, r.prefix_chars, r.middle_chars, r.output, r.restored) for r in got), key=key) == sorted(
        ((d, *expected(d, t), t or "") for d, t in rows), key=key)


def test_same_as_the_definition(spark):
    check(spark, [(k, ODD[k % len(ODD)]) for k in range(400)] + [(None, "no id"), (None, None), (3, "repeated id"), (3, "repeated id")])


@pytest.mark.parametrize("window", [1, 7])
def test_windows_may_cut_anywhere(window, monkeypatch):
    import pyarrow as pa

    monkeypatch.setattr(fm, "WINDOW", window)
    rows = [(k, ODD[k % len(ODD)]) for k in range(200)]
    n, forms, first, middle, outputs = (np.array(x, object) for x in zip(*(expected(*r) for r in rows)))
    first = np.array([x or 0 for x in first])
    texts = pa.array([t for _, t in rows], pa.string())
    made = fm.rearrange(texts, first, first + np.array([x or 0 for x in middle]), forms)
    assert made.to_pylist() == outputs.tolist()
    assert fm.restore(made, forms).to_pylist() == [t or "" for _, t in rows]
    assert fm.restore(made[50:90], forms[50:90]).to_pylist() == [t or "" for _, t in rows[50:90]]


def test_very_long_text_and_empty_table(spark):
    long = "palabra ñandú 日本 " * 300_000
    check(spark, [(k, long if k == 5 else "short") for k in range(8)])
    assert fm.restore_texts(fm.fill_middle(spark.createDataFrame([], "doc_id long, text string"))).count() == 0


def test_missing_marks_are_an_error():
    import pyarrow as pa

    with pytest.raises(ValueError):
        fm.restore(pa.array(["<P>a<S>b"]), np.array(["psm"], object))


def test_stored_documents(spark, sf0001):
    documents = spark.read.parquet(f"{sf0001}/documents.parquet")
    texts = {r.doc_id: r.text for r in documents.select("doc_id", "text").collect()}
    got = fm.middle_filled_corpus(spark, sf0001).collect()
    assert len(got) == len(texts)
    for r in got:
        n, form, prefix, middle, output = expected(r.doc_id, texts[r.doc_id])
        assert (r.n, r.form, r.prefix_chars, r.middle_chars) == (n, form, prefix, middle)
        assert r.output_sha256 == hashlib.sha256(output.encode()).hexdigest()
        assert r.restored_sha256 == hashlib.sha256((texts[r.doc_id] or "").encode()).hexdigest()
