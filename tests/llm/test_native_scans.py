import datetime as dt
import random

from mercato.llm.license_texts import LICENSE_TEXTS, joined_lines, license_wordings, whole_licenses
from mercato.llm.licenses import known_licenses, scan_licenses
from mercato.llm.url_lists import judge_captures, list_intervals


def test_licences_are_known_by_their_words(spark):
    mit, isc = LICENSE_TEXTS["MIT"], LICENSE_TEXTS["ISC"]
    texts = {
        1: ("MIT", mit), 2: ("MIT", f"Copyright (c) 2020 Some Body <a@b.example>\n\n{mit.upper()}"),
        3: ("MIT", "\n".join(f" * {line}" for line in mit.replace("sublicense", "sub-licence").replace(" ", "\n", 40).split("\n"))),
        4: ("ISC", f"© Somebody\nAll rights reserved.\n{isc}".replace("copyright notice", "\ncopyright notice")),
        5: (None, mit + " Except on Sundays."), 6: (None, mit[:200]), 7: (None, None), 8: (None, ""), 9: (None, "Copyright 2020 A"),
        **{10 + k: (name, text) for k, (name, text) in enumerate(LICENSE_TEXTS.items())},
    }
    documents = spark.createDataFrame([(i, t, "x", "y") for i, (_, t) in texts.items()], "doc_id long, text string, digest string, license_id string")
    found = {r.doc_id: r for r in scan_licenses(documents, known_licenses(spark)).collect()}
    assert {i: r.license_id for i, r in found.items()} == {i: name for i, (name, _) in texts.items()}
    assert {i for i, r in found.items() if r.digest is None} == {7, 8, 9}
    assert scan_licenses(documents.limit(0), known_licenses(spark)).count() == 0


def test_titled_and_long_licences(spark):
    whole = dict(whole_licenses())
    assert {"Apache-2.0", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0", "MPL-2.0", "CC0-1.0"} <= set(whole)
    holder = "Copyright (c) 2021, Some Body\nAll rights reserved.\n\n"
    texts = [
        ("MIT", f"MIT License\n\n{holder}{LICENSE_TEXTS['MIT']}"), ("MIT", f"The MIT License (MIT)\n\n{holder}{LICENSE_TEXTS['MIT']}"),
        ("BSD-3-Clause", f"BSD 3-Clause License\n\n{holder}{LICENSE_TEXTS['BSD-3-Clause']}"),
        ("Apache-2.0", whole["Apache-2.0"].replace("[yyyy] [name of copyright owner]", "2021 Some Body")),
        ("Apache-2.0", whole["Apache-2.0"].split("   APPENDIX")[0]), ("GPL-3.0", whole["GPL-3.0"].replace("\n", "\r\n")),
        (None, whole["GPL-3.0"][:9000]), (None, "MIT License"), *license_wordings(),
    ]
    documents = spark.createDataFrame([(k, text) for k, (_, text) in enumerate(texts)], "doc_id long, text string")
    found = {r.doc_id: r.license_id for r in scan_licenses(documents, known_licenses(spark)).collect()}
    assert found == {k: name for k, (name, _) in enumerate(texts)}


def test_every_clause_counts_in_every_layout(spark):
    """Licences with a clause altered for the test, and whole ones with one line per paragraph."""
    whole = dict(whole_licenses())
    holder = "Copyright (c) 2021 Some Body"
    altered = {
        "Apache-2.0": ("(c) You must retain", "(c) You may remove"), "MPL-1.1": ("(c) the licenses granted", "(c) no licenses granted"),
        "MPL-2.0": ("(c) under Patent Claims", "(c) under all Claims"), "GPL-3.0": ("Everyone is permitted", "Nobody is permitted"),
    }
    texts = [(name, joined_lines(text)) for name, text in whole.items()]
    texts += [("MIT", f"{holder} {LICENSE_TEXTS['MIT']}"), ("MIT", f"(c) 2021 Some Body\n{LICENSE_TEXTS['MIT']}")]
    for name, (old, new) in altered.items():
        assert old in whole[name]
        texts += [(None, whole[name].replace(old, new)), (None, joined_lines(whole[name]).replace(old, new))]
    documents = spark.createDataFrame([(k, text) for k, (_, text) in enumerate(texts)], "doc_id long, text string")
    found = {r.doc_id: r.license_id for r in scan_licenses(documents, known_licenses(spark)).collect()}
    assert found == {k: name for k, (name, _) in enumerate(texts)}


def test_lists_as_of_the_fetch(spark):
    rng = random.Random(2)
    start = dt.date(2023, 11, 20)
    domains = ["a.example", "b.a.example", "c.example", "example", "d.example"]
    entries = [(rng.choice("xyz"), rng.choice(domains), start + dt.timedelta(rng.randint(0, 150)), rng.choice(["add", "remove"])) for _ in range(300)]
    entries += [(None, "a.example", start, "add"), ("x", None, start, "add"), ("x", "d.example", None, "add"), ("x", "d.example", start, "keep")]
    hosts = ["a.example", "B.a.example", "www.b.a.example.", "c.example:8080", "u:p@d.example", "other.test", "nota.example"]
    captures = [(i, f"https://{rng.choice(hosts)}/p?q=1", dt.datetime(2023, 12, 1, 23, 59) + dt.timedelta(rng.randint(-40, 200)), 0) for i in range(400)]
    captures += [(900, None, dt.datetime(2024, 1, 1), 0), (901, "no address", dt.datetime(2024, 1, 1), 0), (902, "http://a.example/", None, 0)]

    def lists(url, fetched):
        if not url or "://" not in url or not fetched:
            return []
        host = url.split("/")[2].split("@")[-1].split(":")[0].lower().rstrip(".")
        found = set()
        for name in "xyz":
            for domain in domains:
                past = [(day, act) for n, d, day, act in entries if (n, d) == (name, domain) and day and day <= fetched.date() and act in ("add", "remove")]
                if past and ("." + host).endswith("." + domain) and (max(past)[0], "add") in past:
                    found.add(name)
        return sorted(found)

    changes = spark.createDataFrame(entries, "list string, domain string, day date, action string")
    pages = spark.createDataFrame(captures, "page_id long, url string, fetched timestamp_ntz, day int")
    got = {r.page_id: (r.lists, r.blocked) for r in judge_captures(pages, changes).collect()}
    assert got == {i: (own := lists(url, fetched), bool(own)) for i, url, fetched, _ in captures}
    assert not any(r.blocked for r in judge_captures(pages, changes.limit(0)).collect())
    assert judge_captures(pages.limit(0), changes).count() == 0 and list_intervals(changes.limit(0)).count() == 0
