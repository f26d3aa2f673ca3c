"""Connected components on shapes that are slow or skewed for simpler methods."""

from spinlog.operators.components import connected_components


def label(spark, pairs):
    found = connected_components(spark.createDataFrame(pairs, "a long, b long")).collect()
    assert len(found) == len({row["node"] for row in found})
    return {row["node"]: row["component"] for row in found}


def test_long_chain_star_and_separate_pairs(spark):
    chain = [(i, i + 1) for i in range(1, 300)]
    star = [(5000, i) for i in range(1000, 1200)]
    got = label(spark, chain + star + [(9001, 9000), (9000, 9001)])
    assert all(got[i] == 1 for i in range(1, 301))
    assert all(got[i] == 1000 for i in [*range(1000, 1200), 5000])
    assert got[9001] == got[9000] == 9000


def test_nulls_loops_and_no_edges(spark):
    assert label(spark, [(1, None), (None, None), (3, 3), (4, 2)]) == {4: 2, 2: 2}
    assert label(spark, []) == {}
