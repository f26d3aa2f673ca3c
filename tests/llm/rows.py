"""Small tables with the rows that break careless code; all texts, names and numbers are made up for the tests."""

from __future__ import annotations

WORDS = "the quick brown fox jumps over a lazy dog while seven wizards mix twelve jugs of blue paint".split()
STORY = " ".join(WORDS[i * i % len(WORDS)] + str(i // 7) for i in range(120))

DOCUMENTS = [
    (1, STORY, "en", "web"),
    (2, STORY.upper(), "en", "web"),
    (3, STORY.replace("quick0", "slow0"), "en", "books"),
    (4, "", "en", None),
    (5, None, None, None),
    (6, "   \n\t ", "en", "web"),
    (7, "Hello", "en", "web"),
    (8, "hello", None, "web"),
    (9, "x" * 50_000, "en", "web"),
    (10, "Zażółć  gęślą jaźń 漢字 👩‍👩‍👧 ▁ <|endoftext|> it's", "pl", "books"),
    (11, " ".join(f"word{i}" for i in range(20_000)), "en", "books"),
    (None, "no id here", "en", "web"),
    (12, "repeated row", "en", "web"),
    (12, "repeated row", "en", "web"),
]


def documents(spark, rows=None):
    """A documents table whose extra columns have names that operators might use for themselves."""
    rows = DOCUMENTS if rows is None else rows
    extra = [(*row, 0, b"x", "y", 1.5) for row in rows]
    return spark.createDataFrame(extra, "doc_id long, text string, lang string, source string, size int, digest binary, "
                                        "content string, score double").repartition(3)
