"""Exact search against all inner products."""

import math
import random

import numpy as np
import pytest

from tidemark.llm import vector_search

SCHEMA = "vec_id long, embedding array<float>, label int"


@pytest.mark.parametrize("sizes", [(8192, 1024), (7, 3)])
def test_matches_brute_force(spark, monkeypatch, sizes):
    monkeypatch.setattr(vector_search, "CANDIDATE_BLOCK", sizes[0])
    monkeypatch.setattr(vector_search, "QUERY_BLOCK", sizes[1])
    draw = random.Random(4)
    rows = [(i, [draw.choice([0.0, 0.0, draw.gauss(0, 0.1)]) for _ in range(6)], 0) for i in range(60)]
    rows[20:30] = [(i, rows[5][1], 0) for i in range(20, 30)]           # ties
    odd = [(100, None, 0), (101, [0.1, None], 0), (102, [math.nan], 0), (103, [math.inf], 0)]
    vectors = vector_search.integer_vectors(spark.createDataFrame(rows + odd + rows[:3], SCHEMA))
    got = vector_search.nearest(vectors.where("vec_id % 5 = 0"), vectors, 5).collect()
    whole = {i: [math.floor(256 * float(np.float32(x))) for x in v] for i, v, _ in rows}
    expected = set()
    for q in range(0, 60, 5):
        ranked = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)
        expected |= {(q, rank, i, -score) for rank, (score, i) in enumerate(ranked[:5], 1)}
    assert {tuple(r) for r in got} == expected and len(got) == len(expected)


def test_fewer_candidates_than_asked_for_and_none(spark):
    two = vector_search.integer_vectors(spark.createDataFrame([(0, [1.0], 0), (1, [], 0)], SCHEMA))
    assert [tuple(r) for r in vector_search.nearest(two.where("vec_id = 0"), two).collect()] == [(0, 1, 1, 0)]
    none = two.where("vec_id > 9")
    assert vector_search.nearest(none, none).count() == 0
