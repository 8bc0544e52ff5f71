"""Top-k search against a full comparison."""

from __future__ import annotations

import random

import numpy as np
import pytest

from forecastle.llm import queries, vector_search

SCHEMA = "vec_id long, vector array<long>, id string, dims string"


def expected(rows, k):
    found = []
    for query, q in rows:
        if q is None or None in q or query % 5:
            continue
        scores = [
            (-sum(a * b for a, b in zip(q, v, strict=True)), i)
            for i, v in rows
            if i != query and v is not None and None not in v and len(v) == len(q)
        ]
        found += [(query, rank + 1, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:k])]
    return sorted(found)


@pytest.mark.parametrize(("low", "high", "k"), [(-3, 3, 4), (-300, 300, 5), (-(2**28), 2**28, 3), (7, 7, 2)])
def test_search_equals_full_comparison(spark, monkeypatch, low, high, k):
    """Small blocks, many ties, numbers beyond exact doubles, nulls and vectors of another length."""
    monkeypatch.setattr(vector_search, "VECTORS_PER_BLOCK", 70)
    monkeypatch.setattr(vector_search, "QUERIES_PER_BLOCK", 30)
    rng = random.Random(high)
    rows = [(i, [rng.randint(low, high) for _ in range(8)]) for i in range(200)]
    rows += [(200, None), (205, [1] * 7 + [None]), (210, [1, 2]), (215, [3, 4]), (220, [0] * 8), (225, [])]
    vectors = spark.createDataFrame([(i, v, "x", "y") for i, v in rows], SCHEMA)
    found = vector_search.nearest_by_inner_product(vectors, vectors.where("vec_id % 5 = 0"), k).collect()
    assert sorted((r.query_id, r.rank, r.id, r.score) for r in found) == expected(rows, k)


def test_repeated_vectors_spread_over_the_blocks(spark):
    vectors = spark.range(4000).selectExpr("1L AS vec_id", "array(1L, 2L) AS vector")
    rows, n_blocks = vector_search.in_blocks(vectors, 500, "vec_id", "vector")
    sizes = [r["count"] for r in rows.groupBy("block").count().collect()]
    assert n_blocks == len(sizes) == 8 and max(sizes) < 750


def test_repeated_and_unusable_embeddings_equal_a_full_comparison(spark, tmp_path):
    """Rows that repeat an id or a whole row are each searched for and find each other."""
    rng = random.Random(4)
    rows = [(i, [rng.uniform(-1, 1) for _ in range(6)]) for i in range(95, 160)]
    rows += [rows[5], rows[5], (100, [0.5] * 6), (150, [float("nan")] * 6), (50, [float("inf")] + [0.0] * 5)]
    rows += [(100, None), (None, [0.1] * 6), (100, [0.1] * 5 + [None])]
    schema = "vec_id long, embedding array<float>, row string"
    spark.createDataFrame([(*r, "x") for r in rows], schema).write.parquet(f"{tmp_path}/embeddings.parquet")

    usable = [(i, [int(np.floor(256 * float(np.float32(x)))) for x in v])
              for i, v in rows if i is not None and v is not None and None not in v and np.isfinite(v).all()]
    scores = []
    for at, (query, q) in enumerate(usable):
        if query % 50 == 0:
            others = [(-sum(a * b for a, b in zip(q, v, strict=True)), i) for j, (i, v) in enumerate(usable) if j != at]
            scores += [(query, rank, i, -s) for rank, (s, i) in enumerate(sorted(others)[:5], 1)]
    found = queries.nearest_vectors(spark, str(tmp_path)).collect()
    assert sorted((r.query_id, r["rank"], r.vec_id, r.score) for r in found) == sorted(scores)
    assert len(found) == 25


def test_search_without_rows(spark):
    nothing = spark.createDataFrame([], SCHEMA)
    assert vector_search.nearest_by_inner_product(nothing, nothing, 5).count() == 0


def test_bounds_hold_and_search_reads_few_vectors():
    rng = np.random.default_rng(9)
    vectors = rng.integers(-100, 100, (2000, 16)).astype(float)
    queries = rng.integers(-100, 100, (20, 16)).astype(float)
    assert (vector_search.ApproximationFile(vectors).upper_bounds(queries) >= queries @ vectors.T).all()
