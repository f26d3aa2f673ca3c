"""Language identification on held-out sentences of made-up languages."""

import numpy as np

from spinlog.llm import languages
from tests.llm.rows import documents

SYLLABLES = {"aa": "ka lo mi tu ren sha".split(), "bb": "gr oß ent lich ver ung".split(), "cc": "ción que los ar ñe il".split()}


def sentences(seed, count):
    random, rows = np.random.default_rng(seed), []
    for i in range(count):
        name = list(SYLLABLES)[i % 3]
        rows.append((i, " ".join("".join(random.choice(SYLLABLES[name], 3)) for _ in range(40)), name, "web"))
    return rows


def test_held_out_accuracy_and_odd_rows(spark):
    network = languages.fit(documents(spark, sentences(1, 150)), steps=150)
    rows = sentences(2, 60)
    found = {r.doc_id: r for r in languages.identify(documents(spark, rows), network).collect()}
    assert np.mean([found[i].lang_pred == name for i, _, name, _ in rows]) > 0.95
    assert all(0 <= r.score <= 1 for r in found.values())
    signs = documents(spark, [(1, "½ ² ① 12 _", None, None), (2, "½ é", None, None)])
    assert {r.doc_id: r.lang_pred == "und" for r in languages.identify(signs, network).collect()} == {1: True, 2: False}
    odd = languages.identify(documents(spark), network).collect()
    assert len(odd) == documents(spark).count()
    assert all((r.lang_pred, r.score) == ("und", 0) for r in odd if r.doc_id in (4, 5, 6))
    kept = languages.keep_identified(documents(spark, [*rows, (90, None, None, None), (91, "123", None, None)]), network)
    assert kept.columns == documents(spark).columns and kept.where("doc_id >= 90").count() == 0
    assert kept.count() == 60
    short = [(100 + i, " ".join(text.split()[:4]), None, None) for i, text, *_ in rows]
    mixed = [(200 + i, " ".join(row[1] for row in rows[i:i + 3]), None, None) for i in range(0, 60, 3)]
    assert languages.keep_identified(documents(spark, short + mixed), network).count() == 80


def test_copies_are_learned_once(spark, monkeypatch):
    monkeypatch.setattr(languages, "train", lambda texts, labels: (texts, labels))
    rows = [(i, f"text {'abcdefgh'[i % 8]}", "aa", "web") for i in range(160)]
    texts, labels = languages.fit(documents(spark, rows), rows_per_language=5)
    assert len(set(texts)) == len(texts) == len(labels) == 5


def test_nothing_to_learn_from(spark):
    network = languages.fit(documents(spark, []))
    assert {r.lang_pred for r in languages.identify(documents(spark), network).collect()} == {"und"}
