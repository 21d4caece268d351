import hashlib
import random
import re

from mercato.llm.decontamination import benchmark_leaks, find_passages

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force(text, items):
    own, hit, found = words(text), set(), set()
    for item, question in items:
        asked = words(question)
        for k in range(max(1, len(asked) - 9)):
            window = asked[k : k + 10]
            for at in range(len(own) - len(window) + 1):
                if window and own[at : at + len(window)] == window:
                    hit |= set(range(at, at + len(window)))
                    found.add(str(item))
    return len(own), len(hit), len(found), hashlib.sha256(",".join(sorted(found)).encode()).hexdigest(), bool(hit)


def made_up_tables():
    """Invented word salad with questions copied into some texts."""
    rng = random.Random(4)
    some = lambda n: " ".join(rng.choice(["ab", "CD", "éf", "7", "x1"]) + rng.choice("pqrs") for _ in range(n))
    items = [(i, some(n)) for i, n in enumerate([30, 12, 10, 10, 4, 2, 0, 15])] + [(8, None), (9, "?!"), (2, items_text := some(11)), (11, items_text)]
    docs = [(0, None), (1, ""), (2, "..."), (3, some(2000))]
    for i in range(4, 40):
        question = (rng.choice(items)[1] or "").replace(" ", rng.choice([" ", ", ", "\n- "])).upper()
        docs.append((i, f"{some(rng.randint(0, 30))} {question} {some(5)}"))
    return docs, items


def test_equals_brute_force(spark, tmp_path):
    docs, items = made_up_tables()
    spark.createDataFrame([(*d, 0) for d in docs], "doc_id long, text string, items int").repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    got = {r[0]: tuple(r)[1:] for r in benchmark_leaks(spark, str(tmp_path)).collect()}
    assert got == {i: brute_force(t, items) for i, t in docs}


def test_several_passes_and_spans(spark):
    docs, items = made_up_tables()
    documents = spark.createDataFrame(docs, "doc_id long, text string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    once = {r.doc_id: r.asDict() for r in find_passages(documents, benchmark).collect()}
    assert {r.doc_id: r.asDict() for r in find_passages(documents, benchmark, part_chars=100).collect()} == once
    for i, text in docs:
        assert sum(len(words(text[a:b])) for a, b in once[i]["spans"]) == once[i]["n_hit"]
    assert not any(r.n_hit for r in find_passages(documents, benchmark.limit(0)).collect())
    assert find_passages(documents.limit(0), benchmark).count() == 0
