"""Periodic runs against a search of every period."""

import hashlib
import random

import numpy as np
import pytest

from spinlog.llm import queries
from spinlog.llm.wordruns import find_runs, runs_of
from tests.llm.rows import documents


def every_run(words, least_length=6, least_periods=4):
    """(start, length, period) of each run, found by comparing the words with themselves at every distance."""
    found = []
    for period in range(1, len(words) // least_periods + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            run = words[start:end + period]
            if (end > start and len(run) >= max(least_length, least_periods * period)
                    and not any(run[:-p] == run[p:] for p in range(1, period))):
                found.append((start, len(run), period))
            start = end + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def phrases(draw, letters):
    """Words of a few letters in which short phrases are often repeated."""
    words = []
    for _ in range(draw.randint(0, 5)):
        words += (draw.choices(letters, k=draw.randint(1, 7)) * 12)[:draw.randint(1, 60)] + draw.choices(letters, k=draw.randint(0, 3))
    return words


@pytest.mark.parametrize("least", [(6, 4), (2, 2), (8, 3)])
def test_equals_search_of_every_period(least):
    draw = random.Random(sum(least))
    for _ in range(200):
        texts = [phrases(draw, range(draw.randint(1, 5))) for _ in range(draw.randint(1, 5))]
        words, numbers = np.array(sum(texts, []), dtype=np.int32), np.repeat(np.arange(len(texts)), list(map(len, texts)))
        begins = np.cumsum([0, *map(len, texts)])
        expected = [[b + s, n, p] for b, text in zip(begins, texts) for s, n, p in every_run(text, *least)]
        assert runs_of(words, numbers, *least).tolist() == expected


def test_texts(spark):
    draw = random.Random(7)
    texts = [(100 + i, draw.choice(" \t\n").join(phrases(draw, ["ha", "Ha", "é", "no,"])), "en", "web") for i in range(60)]
    texts += [(1, "ha " * 30_000, "en", "web"), (2, None, None, None), (3, " \n\x0b\x0c ", "en", None), (4, " a " * 6, "en", None),
              (5, "a b c d " * 4 + "a b", "en", "web"), (5, "a b c d " * 4 + "a b", "en", "web"), (None, "x " * 6, "en", "web")]
    docs = documents(spark, texts)
    found, summaries = sorted(find_runs(docs).collect(), key=str), sorted(queries.run_summaries(docs).collect(), key=str)
    assert len(found) == len(summaries) == len(texts)
    expected, expected_summaries = [], []
    for doc_id, text, *_ in texts:
        words = (text or "").encode().split()
        runs = every_run(words) if doc_id != 1 else [(0, 30_000, 1)]
        repeated = {i for start, length, period in runs for i in range(start + period, start + length)}
        kept = b" ".join(w for i, w in enumerate(words) if i not in repeated)
        expected.append((doc_id, runs, kept.decode()))
        best = min(((-length, start, period) for start, length, period in runs), default=None)
        longest = (None,) * 4 if best is None else (best[1], -best[0], best[2], 1000 * -best[0] // best[2])
        lines = "".join(f"{s},{n},{p}\n" for s, n, p in runs).encode()
        expected_summaries.append((doc_id, len(runs), *longest, hashlib.sha256(lines).hexdigest(), hashlib.sha256(kept).hexdigest()))
    assert sorted(((r.doc_id, [tuple(x) for x in r.runs], r.text) for r in found), key=str) == sorted(expected, key=str)
    assert sorted(map(tuple, summaries), key=str) == sorted(expected_summaries, key=str)
    assert find_runs(documents(spark, [])).count() == 0
