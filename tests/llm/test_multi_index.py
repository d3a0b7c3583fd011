"""Nearest neighbours compared with all pairs."""

from __future__ import annotations

import os

import numpy as np
import pytest

from tablework.llm.multi_index import nearest
from tablework.session import read_table

SCHEMA = "vec_id long, embedding array<float>, score string"


def test_recall_and_odd_vectors(spark):
    rng = np.random.default_rng(0)
    x = (rng.normal(size=(20, 8))[rng.integers(0, 20, 1500)] + 0.3 * rng.normal(size=(1500, 8))).astype(np.float32)
    x[40:60] = x[40]
    rows = [(i, v.tolist(), "own") for i, v in enumerate(x)]
    odd = [(2000, None, ""), (2001, [0.0] * 8, ""), (2002, [float("nan")] * 8, ""), (2003, [None] + [1.0] * 7, ""),
           (2004, [float("inf")] * 8, ""), (2005, [1.0, 2.0], ""), (2006, [], "")]
    vectors = spark.createDataFrame(rows + odd, SCHEMA)
    found = nearest(vectors, vectors.where("vec_id % 50 = 0"), sample=800, cell_rows=50, share=0.4).collect()
    d = x.astype(np.float64)
    cosine = d @ d.T / np.linalg.norm(d, axis=1) / np.linalg.norm(d, axis=1)[:, None]
    hits = 0
    for q in range(0, 1500, 50):
        want = [int(j) for j in np.lexsort((np.arange(1500), -np.round(cosine[q], 12))) if j != q][:5]
        got = sorted((r for r in found if r.query_id == q), key=lambda r: r["rank"])
        assert [r["rank"] for r in got] == [1, 2, 3, 4, 5]
        assert all(abs(r.score - cosine[q, r.vec_id]) < 1e-12 for r in got)
        hits += len(set(want) & {r.vec_id for r in got})
        if q == 50:
            assert [r.vec_id for r in got] == [40, 41, 42, 43, 44]
    assert hits >= 0.9 * 5 * 30 and {r.query_id for r in found} == set(range(0, 1500, 50))


@pytest.mark.parametrize("size", ["sf0.01", "sf0.1"])
def test_recall_on_tables_of_vectors_without_clusters(spark, size):
    vectors = read_table(spark, os.path.join(os.environ["TEST_DATA_DIR"], size), "embeddings").select("vec_id", "embedding")
    rows = vectors.collect()
    keys, x = np.array([r.vec_id for r in rows]), np.array([r.embedding for r in rows], np.float64)
    x /= np.linalg.norm(x, axis=1)[:, None]
    asked = np.flatnonzero(keys % 10 == 0)
    cosine = x[asked] @ x.T
    cosine[np.arange(len(asked)), asked] = -np.inf
    want = {(int(keys[q]), int(keys[j])) for q, c in zip(asked, cosine, strict=True) for j in np.argsort(-c)[:5]}
    found = {(r.query_id, r.vec_id) for r in nearest(vectors, vectors.where("vec_id % 10 = 0")).collect()}
    assert len(want & found) >= 0.92 * len(want)


def test_few_and_no_vectors(spark):
    vectors = spark.createDataFrame([(0, [1.0, 0.0], ""), (1, [1.0, 1.0], "")], SCHEMA)
    assert [(r.query_id, r.vec_id) for r in nearest(vectors, vectors.where("vec_id = 0")).collect()] == [(0, 1)]
    none = vectors.limit(0)
    assert nearest(none, none).count() == 0
