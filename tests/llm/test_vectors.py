"""Exact search against every inner product."""

from __future__ import annotations

import math

import numpy as np

from menulytics.llm import vectors


def plain(rows, queries, k=5):
    usable = {i: [math.floor(256 * x) for x in v] for i, v in rows if i is not None and v and all(x is not None and math.isfinite(x) for x in v)}
    out = set()
    for q in usable.keys() & queries:
        scores = sorted((-sum(a * b for a, b in zip(usable[q], v)), i) for i, v in usable.items() if i != q and len(v) == len(usable[q]))
        out |= {(q, rank, i, -s) for rank, (s, i) in enumerate(scores[:k], 1)}
    return out


def test_matches_every_product(spark, monkeypatch):
    draw = np.random.default_rng(0)
    rows = [(i, [float(x) for x in draw.normal(size=24).round(draw.integers(0, 3))]) for i in range(300)]
    rows += [(400 + i, rows[50][1]) for i in range(12)]
    rows += [(500, None), (550, []), (600, [None] * 24), (650, [float("nan")] * 24), (700, [1.0, 2.0]), (750, [3.0, -1.0]), (800, [1e12] * 24), (None, rows[0][1])]
    frame = spark.createDataFrame([(i, v, 1) for i, v in rows], "vec_id long, embedding array<double>, score int").repartition(3)
    queries = {i for i, _ in rows if i is not None and i % 50 == 0}
    monkeypatch.setattr(vectors, "BATCH", 40)
    for size in (1000, 4):
        monkeypatch.setattr(vectors, "QUERY_BLOCK", size)
        found = vectors.nearest(frame, frame.where("vec_id % 50 = 0")).collect()
        assert {tuple(r) for r in found} == plain(rows, queries)


def test_empty_table(spark):
    frame = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert vectors.nearest(frame, frame).count() == 0
