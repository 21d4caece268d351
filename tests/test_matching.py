"""People found again despite typing errors, which the tests make up from stored customers."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from mercato.operators import matching as M

SCHEMA = "cliente_id long, nombre string, email string, direccion string"


def mistyped(text, rng):
    """One letter wrong, missing or added."""
    at = rng.choice([k for k, c in enumerate(text) if c.isalpha()])
    return text[:at] + rng.choice([rng.choice("bdfgklmnprstvz"), "", text[at] + rng.choice("aeiou")]) + text[at + 1 :]


def test_finds_mistyped_people_and_no_mixtures(spark, sf001):
    rng = random.Random(11)
    customers = spark.read.parquet(f"{sf001}/clientes.parquet")
    registered = spark.read.parquet(f"{sf001}/clientes_altas.parquet")
    rows = [r for r in customers.where("nombre is not null and direccion is not null").orderBy("cliente_id", "nombre", "direccion").collect()
            if any(c.isdigit() for c in r.direccion) and r.nombre.strip()]
    plain = dict(spark.createDataFrame([(x,) for r in rows for x in (r.nombre, r.direccion)], "x string").distinct().select("x", M.plain_text("x")).collect())
    together = {(plain[r.nombre], plain[r.direccion]) for r in rows}
    typed = {900_000 + k: r for k, r in enumerate(rng.sample(rows, 500))}
    added = [(k, mistyped(r.nombre, rng), None, mistyped(r.direccion, rng)) for k, r in typed.items()]
    mixed = [(950_000 + k, a.nombre, None, b.direccion) for k, (a, b) in enumerate(zip(rng.sample(rows, 500), rng.sample(rows, 500)))
             if (plain[a.nombre], plain[b.direccion]) not in together]
    more = spark.createDataFrame(added + mixed, SCHEMA)
    got = {r.cliente_id: r for r in M.match_people(registered.select(*more.columns).union(more), customers).collect()}
    assert len(got) == registered.select("cliente_id").union(more.select("cliente_id")).distinct().count()
    people = {}
    for r in rows:
        people.setdefault(r.cliente_id, set()).add((plain[r.nombre], plain[r.direccion]))
    right = [(plain[r.nombre], plain[r.direccion]) in people.get(got[k].candidato, ()) for k, r in typed.items()]
    print("found", np.mean(right), "mixtures", np.mean([got[m[0]].candidato is not None for m in mixed]))
    assert np.mean(right) >= 0.9
    assert np.mean([got[m[0]].candidato is not None for m in mixed]) <= 0.02
    assert all((r.candidato is None) == (r.probabilidad is None) and (r.probabilidad or 1) >= 0.5 for r in got.values())


def test_known_ids_missing_values_and_repeats(spark):
    stored = [(k, f"Nombre{k} Apellido{k}", None, f"Calle Larga {k}, Pueblo") for k in range(1, 60)] + [(7, None, None, None)]
    new = [(7, "Other Name", None, None), (100, "NOMBRE12\u00a0 apellido12", None, "calle larga 12 Pueblo"), (101, None, None, None),
           (102, "", " ", "\t"), (103, "Nombre12 Apellido12", None, None)]
    frames = [spark.createDataFrame(r, SCHEMA) for r in (new + new, stored)]
    got = {r.cliente_id: r.candidato for r in M.match_people(*frames).collect()}
    assert got == {7: 7, 100: 12, 101: None, 102: None, 103: None}
    shuffled = [f.orderBy(F.rand(3)).repartition(5) for f in frames]
    assert {r.cliente_id: r.candidato for r in M.match_people(*shuffled).collect()} == got
    assert M.match_people(frames[0].limit(0), frames[1]).count() == 0
    assert {r.candidato for r in M.match_people(frames[0], frames[1].limit(0)).collect()} == {None}


def test_learns_the_classes_that_made_the_pairs():
    rng = np.random.default_rng(2)
    same = rng.random(200_000) < 0.2
    draw = lambda p, q: np.where(same, rng.choice(3, len(same), p=p), rng.choice(3, len(same), p=q)) + 1
    pairs = np.stack([draw([0.02, 0.2, 0.78], [0.9, 0.08, 0.02]), draw([0.1, 0.2, 0.7], [0.95, 0.03, 0.02]), draw([0.3, 0, 0.7], [0.99, 0, 0.01])], 1)
    pairs[rng.random(pairs.shape) < 0.3] = M.MISSING
    patterns, at, counts = np.unique(pairs, axis=0, return_inverse=True, return_counts=True)
    learned = M.learn_odds(patterns, counts.astype(float))
    truth = np.bincount(at.ravel(), same) / counts
    assert (np.abs(learned - truth) * counts).sum() / counts.sum() < 0.01
