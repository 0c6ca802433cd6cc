"""Vector codes against a plain-Python version, on vectors made up for the tests."""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from stationframe.llm import vector_codes

SCHEMA = "vec_id long, embedding array<float>, label int, code string, error long"


def expected(rows, parts=8, entries=16, rounds=6):
    kept = sorted((r[0], [math.floor(4096 * x) for x in r[1]], r[2]) for r in rows
                  if r[1] is not None and all(x is not None and math.isfinite(x) for x in r[1]))
    width = len(kept[0][1]) // parts
    cut = {k: [tuple(v[p * width:(p + 1) * width]) for p in range(parts)] for k, v, _ in kept}
    books = [[cut[k][p] for k, *_ in kept[:entries]] for p in range(parts)]

    def nearest(part, book):
        return min((sum((a - b) ** 2 for a, b in zip(part, e)), i) for i, e in enumerate(book))

    for _ in range(rounds):
        for p in range(parts):
            held = [[] for _ in books[p]]
            for v in cut.values():
                held[nearest(v[p], books[p])[1]].append(v[p])
            books[p] = [tuple(sum(c) // len(h) for c in zip(*h)) if h else e for h, e in zip(held, books[p])]
    found = {k: [nearest(v[p], books[p]) for p in range(parts)] for k, v in cut.items()}
    errors = {k: sum(d for d, _ in f) for k, f in found.items()}
    by_label = {}
    for k, _, label in kept:
        by_label[label] = by_label.get(label, 0) + errors[k]
    text = ",".join(str(x) for book in books for e in book for x in e)
    return {k: ("".join(f"{i:02x}" for _, i in found[k]), errors[k], by_label[label], hashlib.sha256(text.encode()).hexdigest())
            for k, _, label in kept}


@pytest.mark.parametrize("step", [None, 0.25])
def test_codes_match_plain_python(spark, step):
    rng = np.random.default_rng(5)
    x = rng.normal(size=(300, 32)) * rng.choice([0.1, 1, 30], size=(300, 1))
    if step:  # many equal distances
        x = np.round(x / 8) * step
    rows = [(1000 - 3 * k, [float(np.float32(c)) for c in v], [None, 1, 1, 1, 2][k % 5], "old", k) for k, v in enumerate(x)]
    rows += [(1001 + k, rows[0][1], 1, "copy", 0) for k in range(40)]
    rows += [(-5, None, 1, "", 0), (-4, [None] * 32, 2, "", 0), (-3, [float("nan")] * 32, 1, "", 0), (-2, [float("inf")] + [0.0] * 31, 1, "", 0)]
    found = vector_codes.compressed_vectors(spark.createDataFrame(rows, SCHEMA).repartition(3)).collect()
    assert {r[0]: tuple(r[1:]) for r in found} == expected(rows) and len(found) == 340


def test_odd_tables(spark):
    few = [(1, [0.5] * 16, None, "", 0), (2, [0.25] * 8, None, "", 0), (3, [0.5] * 16, None, "", 0), (4, [1.0, 2.0], 1, "", 0), (5, [], 1, "", 0)]
    got = {r.vec_id: (r.code, r.error, r.label_error) for r in vector_codes.compressed_vectors(spark.createDataFrame(few, SCHEMA)).collect()}
    assert got == {1: ("00" * 8, 0, 0), 2: (None, None, 0), 3: ("00" * 8, 0, 0), 4: (None, None, None), 5: (None, None, None)}
    assert vector_codes.compressed_vectors(spark.createDataFrame([], SCHEMA)).collect() == []


def test_codes_decode_to_vectors_at_the_stated_distance(spark):
    rng = np.random.default_rng(6)
    df = spark.createDataFrame([(k, rng.normal(size=16).tolist()) for k in range(200)], "id long, vector array<double>")
    books = vector_codes.fit_codebooks(df)
    coded = df.select("vector", vector_codes.encoded(F.col("vector"), books).alias("c"))
    for r in coded.select("vector", "c.error", vector_codes.decoded(F.col("c.code"), books).alias("near")).collect():
        whole = np.floor(np.array(r.vector) * 4096) - np.floor(np.array(r.near) * 4096)
        assert (whole ** 2).sum() == r.error


def test_remembered_cells_leave_out_no_nearest_entry():
    rng = np.random.default_rng(7)
    memo = vector_codes.CellMemo(rng.integers(-900, 900, size=(16, 4)))
    for _ in range(3):
        x = rng.integers(-1500, 1500, size=(5000, 4))
        exact = ((x[:, None] - memo.entries) ** 2).sum(axis=2)
        near, distance = memo.nearest(x)
        assert (near == exact.argmin(axis=1)).all() and (distance == exact.min(axis=1)).all()
    assert not memo.open.all()
