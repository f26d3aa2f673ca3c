"""Source targets, cuts and repeats of the mix."""

from collections import defaultdict

import pytest

from spinlog.llm import mixing
from tests.llm.rows import documents


def shares(sizes, weights=(1, 2, 3), most=3):
    """Targets by repeated sharing, as a reader would do it by hand."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    targets, open_ = {}, set(names)
    while open_:
        left = sum(sizes.values()) - sum(targets.values())
        each = {s: left * weight[s] / sum(weight[x] for x in open_) for s in open_}
        over = {s for s in open_ if each[s] > most * sizes[s]}
        targets |= {s: most * sizes[s] for s in over} if over else each
        open_ = open_ - over if over else set()
    return targets


def test_mix_meets_targets(spark):
    rows = [(i, "word " * (1 + i % 9), "en", source) for i, source in enumerate(["a"] * 400 + ["b"] * 30 + ["c"] * 90 + [None] * 10)]
    got = mixing.mix_sources(documents(spark, rows), rows_per_range=50).collect()
    sources = {i: source for i, _, _, source in rows}
    sizes, taken, targets = defaultdict(int), defaultdict(int), {}
    for row in got:
        sizes[sources[row.doc_id]] += row.size
        taken[sources[row.doc_id]] += row.taken
        targets[sources[row.doc_id]] = row.target
        assert 0 <= row.taken <= 3 * row.size
    assert len(got) == len(rows) and targets == pytest.approx(shares(sizes))
    assert all(abs(taken[s] - targets[s]) <= 1 for s in sizes)
    assert sorted(got) == sorted(mixing.mix_sources(documents(spark, rows), rows_per_range=50).collect())


def test_odd_rows(spark):
    docs = documents(spark)
    assert mixing.mix_sources(docs).count() == docs.count()
    assert mixing.mix_sources(documents(spark, [])).count() == 0
    mixed = mixing.mixed_documents(docs)
    assert mixed.columns == docs.columns and mixed.where("doc_id in (4, 5, 6)").count() == 0


def test_a_large_document_is_taken_in_part(spark):
    rows = [(1, "word " * 1000, "en", "a"), (2, "word " * 100, "en", "b"), (3, "word " * 200, "en", "b")]
    taken = {r.doc_id: r.taken for r in mixing.mix_sources(documents(spark, rows)).collect()}
    # Weights 1 and 2 share 1300 words: 433 of source a, and 866 of b, whose 300 come twice and a part once more.
    assert taken[1] == 433 and taken[2] + taken[3] == 866 and taken[2] >= 200 and taken[3] >= 400
