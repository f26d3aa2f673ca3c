"""Cover-tree search against all inner products."""

import numpy as np
import pytest

from spinlog.llm.covertree import CoverTree, block_count, top_neighbours


@pytest.mark.parametrize("spread", [1, 40])
def test_equals_brute_force(spark, spread):
    random = np.random.default_rng(spread)
    centres = random.integers(-200, 200, (12, 8))
    points = centres[random.integers(0, 12, 900)] + random.integers(-spread, spread + 1, (900, 8))
    points[100:200] = points[0]  # many equal vectors, so that scores tie
    rows = [(i, points[i].tolist()) for i in range(900)] + [(None, [1] * 8), (1000, None), (1001, [1, None])]
    vectors = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    got = top_neighbours(vectors, vectors.where("vec_id % 10 = 0"), k=4, rows_per_block=200, leaf_size=16).collect()
    expected = []
    for query in range(0, 900, 10):
        scores = points @ points[query]
        best = sorted((-scores[i], i) for i in range(900) if i != query)[:4]
        expected += [(query, rank, i, -score) for rank, (score, i) in enumerate(best, 1)]
    assert sorted(map(tuple, got)) == expected


def test_few_and_no_vectors(spark):
    few = spark.createDataFrame([(1, [2, 3]), (2, [1])], "vec_id long, vector array<long>")
    assert sorted(map(tuple, top_neighbours(few, few).collect())) == [(1, 1, 2, 2), (2, 1, 1, 2)]
    assert top_neighbours(few.where("false"), few.where("false")).count() == 0


def test_empty_vectors_take_no_part(spark):
    rows = [(i, []) for i in range(20)] + [(30, [2]), (31, [3])]
    vectors = spark.createDataFrame([(*r, "x", 1) for r in rows], "vec_id long, vector array<long>, block string, score int")
    assert sorted(map(tuple, top_neighbours(vectors, vectors).collect())) == [(30, 1, 31, 6), (31, 1, 30, 6)]
    assert top_neighbours(vectors.where("vec_id < 20"), vectors.where("vec_id < 20")).count() == 0


def test_vectors_far_apart_share_leaves():
    points = np.random.default_rng(1).integers(-90, 90, (3000, 64))
    tree = CoverTree(np.arange(3000), points, leaf_size=100)
    sizes = (tree.end - tree.start)[~tree.inner]
    assert sizes.sum() == 3000 and sizes.max() <= 100 and len(sizes) < 60


def test_trees_are_sent_less_often_than_the_table_grows():
    assert [block_count(n * 100, 100) for n in (0, 1, 8, 32, 128)] == [1, 2, 9, 17, 33]
