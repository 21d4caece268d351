import glob
import hashlib

import zstandard

from mercato.llm.warc import archived_pages, frames, parse_record, read_archives, write_archives


def test_archives_round_trip(spark, tmp_path):
    page = "<html>é" + "word " * 300
    rows = [(i, f"http://a.example/{i} x\r\n", page if i % 3 == 0 else f"<p>{i}</p>" * i, 1) for i in range(40)]
    rows += [(100, None, None, 1), (101, "", "", 1), (102, "http://b.example", "short", 1), (103, "http://b.example", "short", 1)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, digest int").repartition(3)
    pages.write.parquet(f"{tmp_path}/pages.parquet")
    last = {}
    for i, _, html, _ in rows:
        last[html] = i
    want = []
    for i, _, html, _ in rows:
        raw = (html or "").encode()
        revisit = len(raw) >= 1000 and last[html] != i
        want.append((i, len(raw), hashlib.sha1(raw).hexdigest(), "revisit" if revisit else "response", last[html] if revisit else None, None))
    assert sorted(tuple(r) for r in archived_pages(spark, str(tmp_path)).collect()) == want

    write_archives(pages, f"{tmp_path}/archives")
    payloads = {r.page_id: r.payload for r in read_archives(spark, f"{tmp_path}/archives").collect() if r.record_type == "response"}
    assert all(payloads[i] == (html or "").encode() for i, _, html, _ in rows if i in payloads) and len(payloads) == 31
    write_archives(pages.limit(0), f"{tmp_path}/none")
    assert read_archives(spark, f"{tmp_path}/none").count() == 0


def test_a_repeated_page_id_loses_no_payload(spark, tmp_path):
    one, other = "first " * 300, "second " * 300
    rows = [(1, "u", one), (1, "u", other), (2, "u", one), (2, "u", one)]
    write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), f"{tmp_path}/archives")
    found = read_archives(spark, f"{tmp_path}/archives").collect()
    assert sorted((r.page_id, r.record_type, r.refers_to, (r.payload or b"").decode()) for r in found) == [
        (1, "response", None, other), (1, "revisit", 2, ""), (2, "response", None, one), (2, "response", None, one)]


def test_damaged_records_are_reported(spark, tmp_path):
    """Deliberately corrupted archives, made up for the test."""
    write_archives(spark.createDataFrame([(1, "u", "x" * 50)], "page_id long, url string, html string").coalesce(1), f"{tmp_path}/one")
    content = next(c for c in (open(f, "rb").read() for f in glob.glob(f"{tmp_path}/one/part-*")) if len(list(frames(c))))
    record = next(frames(content))
    assert parse_record(record)["error"] is None
    assert "bytes follow" in parse_record(record[:-3])["error"]
    assert "payload" in parse_record(record.replace(b"xx", b"xy"))["error"]
    assert parse_record(record.replace(b"WARC-Date", b"Date"))["error"] == "no warc-date"
    (tmp_path / "bad").mkdir()
    (tmp_path / "bad/a.warc.zst").write_bytes(zstandard.compress(record) + zstandard.compress(record)[:-9])
    assert [r.error is None for r in read_archives(spark, f"{tmp_path}/bad").collect()] == [True, False]
