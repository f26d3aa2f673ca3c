"""Exact copies and similar texts against plain comparisons of all rows."""

from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from spinlog.llm import exactdedup, ngramjoin
from spinlog.llm.shingles import word_hashes
from tests.llm.rows import DOCUMENTS, STORY, documents


@pytest.mark.parametrize("count", [1, 2, 1000])
def test_golomb_codes_round_trip(count):
    values = np.unique(np.random.default_rng(count).integers(0, 2 ** 63, count, dtype=np.uint64))
    assert (exactdedup.golomb_decode(len(values), *exactdedup.golomb_encode(values)) == values).all()


def test_exact_copies(spark):
    texts = defaultdict(list)
    for i, text, *_ in DOCUMENTS:
        texts[(text or "").encode().lower()].append(i)
    expected = set()
    for group in texts.values():
        keep = max((i for i in group if i is not None), default=None)
        expected |= {(i, keep, len(group), i == keep) for i in group}
    got = exactdedup.find_copies(documents(spark)).drop("text_sha256").collect()
    assert len(got) == len(expected) and set(map(tuple, got)) == expected
    assert exactdedup.find_copies(documents(spark, [])).count() == 0
    kept = exactdedup.drop_copies(documents(spark))
    assert kept.columns == documents(spark).columns
    assert Counter(r.doc_id for r in kept.collect()) == Counter([2, 3, 5, 6, 8, 9, 10, 11, None, 12, 12])


def jaccard(a, b):
    a, b = ({tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} for w in (a.lower().split(), b.lower().split()))
    return len(a & b) / len(a | b)


def test_similar_texts_against_all_pairs(spark):
    words = STORY.split()
    rows = [(100 + i, " ".join(words[:i] + ["new"] * (i % 4) + words[i + i % 4:]), "en", "web") for i in range(0, 110, 3)]
    rows += [(500 + i, f"{i} " * 30, "en", "web") for i in range(5)]
    ids = {i: text for i, text, *_ in rows}
    links, group = Counter(), {i: i for i in ids}
    distinct = {text: i for i, text in sorted(ids.items(), reverse=True)}
    for a, b in combinations(sorted(distinct.values()), 2):
        if jaccard(ids[a], ids[b]) >= 0.8:
            links[a] += 1
            links[b] += 1
            low, high = sorted((group[a], group[b]))
            group = {i: low if g == high else g for i, g in group.items()}
    options = ngramjoin.JoinOptions(block=10)  # several blocks, so that pairs cross them
    got = ngramjoin.similar_documents(documents(spark, rows), options).collect()
    assert {r.doc_id: (r.n_links, r.group_id) for r in got} == {i: (links[distinct[ids[i]]], group[distinct[ids[i]]]) for i in ids}
    assert sum(links.values()) > 50


@pytest.mark.parametrize(("text", "words"), [
    ("one—two… «drei»\u00a0été, it’s 👍", "one two drei été it s 👍"), ("漢字、かな。abc漢x１", "漢 字 か な abc 漢 x１"), ("ไทย ok", "ไ ท ย ok")])
def test_words_beyond_ascii(text, words):
    hashes, owner = word_hashes(pa.array([text, *words.split()]))
    assert hashes[owner == 0].tolist() == hashes[owner > 0].tolist() and len(set(owner)) == len(owner) - (owner == 0).sum() + 1


def test_similar_texts_without_spaces(spark):
    text = "".join(chr(0x4E00 + i * i % 5000) + "，" * (i % 9 == 0) for i in range(200))  # made up for the test
    rows = [(1, text, "zh", "web"), (2, text[:100] + "一" + text[101:], "zh", "web"), (3, text[::-1], "zh", "web")]
    got = {r.doc_id: r.group_id for r in ngramjoin.similar_documents(documents(spark, rows)).collect()}
    assert got == {1: 1, 2: 1, 3: 3}


def test_similar_odd_rows(spark):
    got = {r.doc_id: (r.copy_id, r.n_links, r.group_id) for r in ngramjoin.similar_documents(documents(spark)).collect()}
    assert set(got) == {i for i, *_ in DOCUMENTS if i is not None}
    assert got[2] == (1, 1, 1) and got[3] == (3, 1, 1) and got[8] == (7, 0, 7)
    assert all(got[i] == (i, 0, i) for i in (4, 5, 6, 9, 10, 11, 12))
    assert ngramjoin.similar_documents(documents(spark, [])).count() == 0


def test_repeated_rows_and_ids_add_no_links(spark):
    near, other = STORY.replace("quick0", "slow0"), " ".join(STORY.split()[::-1])
    rows = [(1, STORY, "en", "web")] * 3 + [(2, near, "en", "web"), (3, other, "en", "web"), (3, STORY + " end", "en", "web"),
                                            (4, other + " end", "en", "web")]
    got = {r.doc_id: (r.copy_id, r.n_links, r.group_id) for r in ngramjoin.similar_documents(documents(spark, rows)).collect()}
    # Document 3 has two texts: one is like 1 and 2, the other like 4. It stays, since its second group is named after it.
    assert got == {1: (1, 2, 1), 2: (2, 2, 1), 3: (3, 2, 3), 4: (4, 1, 3)}
    kept = ngramjoin.drop_similar(documents(spark, rows))
    assert Counter(r.doc_id for r in kept.collect()) == {1: 3, 3: 2}


def test_posterior_limits_grow_with_the_values_compared():
    options = ngramjoin.JoinOptions()
    limits = [options.least_matches(n) / n for n in (32, 64, 96, 128)]
    assert limits == sorted(limits) and 0.2 < limits[0] < limits[-1] < 0.8
