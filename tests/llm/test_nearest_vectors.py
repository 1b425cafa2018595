"""Recall against brute force, exact distances, copies and odd vectors."""

import numpy as np
import pytest

from boardlens.llm import nearest_vectors

RNG = np.random.default_rng(3)


def frame(spark, rows):
    return spark.createDataFrame([(i, v, 0) for i, v in rows],
                                 "vec_id long, embedding array<float>, bucket int")


def search(spark, rows, every=10):
    df = frame(spark, rows)
    out = {}
    for r in nearest_vectors.nearest(df, df.filter(f"vec_id % {every} = 0")).collect():
        out.setdefault(r.query_id, []).append((r["rank"], r.vec_id, r.score))
    return {q: sorted(found) for q, found in out.items()}


def brute(rows, query, count=10):
    x = dict(rows)
    near = sorted((float(np.linalg.norm(np.float64(np.float32(v)) - np.float64(np.float32(x[query])))), i)
                  for i, v in rows if i != query)
    return near[:count]


def test_recall_and_distances(spark):
    centres = RNG.normal(size=(40, 24))
    points = centres[RNG.integers(0, 40, 3000)] + RNG.normal(scale=0.6, size=(3000, 24))
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    rows = [(i, p.tolist()) for i, p in enumerate(points)]
    found = search(spark, rows, 50)
    hits = 0
    for query, got in found.items():
        true = {i: d for d, i in brute(rows, query)}
        assert [rank for rank, *_ in got] == list(range(1, 11))
        assert [s for *_, s in got] == sorted(s for *_, s in got)
        for _, i, score in got:
            hits += i in true
            assert score == pytest.approx(true.get(i, score), abs=1e-12)
    assert len(found) == 60 and hits >= 0.9 * 600


def test_copies_and_odd_vectors(spark, monkeypatch):
    monkeypatch.setattr(nearest_vectors, "CELL_ROWS", 5)    # cells are split
    same, other = [1.0, 2.0, 3.0], [3.0, -1.0, 0.5]
    rows = [(i, same) for i in range(40)] + [(100, other), (101, None), (102, [0.0, 0.0, 0.0]),
            (103, [float("nan"), 1.0, 1.0]), (104, [None, 1.0, 1.0]), (105, [1.0, 1.0]), (110, [])]
    found = search(spark, rows)
    assert set(found) == {0, 10, 20, 30, 100}
    for query in (0, 10, 20, 30):
        smallest = [i for i in range(12) if i != query][:10]
        assert found[query] == [(n + 1, i, 0.0) for n, i in enumerate(smallest)]
    assert [i for _, i, _ in found[100]] == list(range(10))


def test_opposite_vectors_are_found_too(spark):
    towards = RNG.normal(size=64)
    rows = [(0, towards.tolist())] + [(i, (-towards * i + RNG.normal(size=64)).tolist()) for i in range(1, 5)]
    got = search(spark, rows)[0]
    assert [i for _, i, _ in got] == [i for _, i in brute(rows, 0)]


def test_query_of_another_length(spark):
    rows = frame(spark, [(1, [1.0, 0.0]), (2, [0.0, 1.0])])
    queries = frame(spark, [(7, [1.0, 0.1, 0.0]), (8, [1.0, 0.1, 0.1]), (9, [1.0, 0.1])])
    found = nearest_vectors.nearest(rows, queries).collect()
    assert sorted((r.query_id, r["rank"], r.vec_id) for r in found) == [(9, 1, 1), (9, 2, 2)]


def test_few_and_no_rows(spark):
    assert [i for _, i, _ in search(spark, [(0, [1.0, 0.0]), (5, [0.0, 1.0])])[0]] == [5]
    assert search(spark, []) == {}
