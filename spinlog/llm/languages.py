"""Language identification with a small convolutional network over bytes, trained in numpy.

Filters of several widths slide over fixed-length windows of a text's UTF-8 bytes; each filter's largest
response feeds a softmax over the languages. A text's prediction averages all its windows, so the whole
text counts. The network is fitted on a bounded sample of labelled rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spinlog.session import ship_by_value

WINDOW = 256
WIDTHS = (2, 3, 4)
UNKNOWN = "und"


def has_letter(text: str) -> bool:
    return any(map(str.isalpha, text))


def windows(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Fixed-length windows of all texts, padded with 0, and the number of windows of each text."""
    counts = np.array([max(1, -(-len(x) // WINDOW)) for x in texts])
    padded = b"".join(x.ljust(n * WINDOW, b"\0") for x, n in zip(texts, counts.tolist(), strict=True))
    return np.frombuffer(padded, dtype=np.uint8).reshape(-1, WINDOW), counts


@dataclass
class ByteNetwork:
    """Filters ``[width][position, byte, filter]``, then weights and biases of the softmax."""

    languages: list[str]
    filters: list[np.ndarray]
    weights: np.ndarray
    bias: np.ndarray

    def tables(self) -> list[tuple[list[int], list[np.ndarray]]]:
        """Each filter bank as lookups of byte pairs, with a single byte for what an odd width leaves."""
        out = []
        for bank in self.filters:
            steps = list(range(0, len(bank) - 1, 2))
            pairs = [(bank[i][:, None] + bank[i + 1][None]).reshape(65536, -1) for i in steps]
            out.append((steps + [len(bank) - 1] * (len(bank) % 2), pairs + [bank[-1]] * (len(bank) % 2)))
        return out

    def features(self, x: np.ndarray, tables: list) -> np.ndarray:
        """The largest response of every filter in every window."""
        pair = x[:, :-1].astype(np.int32) * 256 + x[:, 1:]
        out = []
        for bank, (steps, lookups) in zip(self.filters, tables, strict=True):
            places = WINDOW - len(bank) + 1
            total = None
            for step, lookup in zip(steps, lookups, strict=True):
                part = lookup.take((pair if len(lookup) == 65536 else x)[:, step:step + places], axis=0)
                total = part if total is None else np.add(total, part, out=total)
            out.append(total.max(axis=1))
        return np.hstack(out)

    def predict_windows(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Probabilities of the languages for every window of all texts, and the number of windows of each text."""
        x, counts = windows(texts)
        tables = self.tables()
        parts = [softmax(self.features(x[i:i + 128], tables) @ self.weights + self.bias) for i in range(0, len(x), 128)]
        return np.vstack(parts), counts

    def predict(self, texts: list[bytes]) -> np.ndarray:
        """Probabilities of the languages for each text, averaged over its windows."""
        found, counts = self.predict_windows(texts)
        return np.add.reduceat(found, np.cumsum(counts) - counts, axis=0) / counts[:, None]

    def known_share(self, texts: list[bytes], least_score: float) -> np.ndarray:
        """The share of each text's windows in which any one language has at least ``least_score``."""
        found, counts = self.predict_windows(texts)
        return np.add.reduceat((found.max(axis=1) >= least_score).astype(float), np.cumsum(counts) - counts) / counts


def softmax(scores: np.ndarray) -> np.ndarray:
    scores = np.exp(scores - scores.max(axis=1, keepdims=True))
    return scores / scores.sum(axis=1, keepdims=True)


def train(texts: list[bytes], labels: list[str], filters: int = 8, steps: int = 400, batch: int = 128,
          rate: float = 0.01, seed: int = 0) -> ByteNetwork:
    """Fit a network with Adam on random windows of the texts, each language drawn equally often."""
    random, languages = np.random.default_rng(seed), sorted(set(labels))
    x, counts = windows(texts)
    y = np.repeat([languages.index(label) for label in labels], counts)
    groups = [np.flatnonzero(y == i) for i in range(len(languages))]
    network = ByteNetwork(languages, [random.normal(0, 0.1, (w, 256, filters)).astype(np.float32) for w in WIDTHS],
                          random.normal(0, 0.1, (filters * len(WIDTHS), len(languages))).astype(np.float32),
                          np.zeros(len(languages), dtype=np.float32))
    values = [*network.filters, network.weights, network.bias]
    mean, square = [np.zeros_like(v) for v in values], [np.zeros_like(v) for v in values]
    for step in range(1, steps + 1):
        rows = np.array([random.choice(groups[i % len(groups)]) for i in range(batch)])
        part, target = x[rows].astype(np.int64), y[rows]
        responses = [sum(bank[j][part[:, j:WINDOW - len(bank) + 1 + j]] for j in range(len(bank)))
                     for bank in network.filters]
        places = [r.argmax(axis=1) for r in responses]
        pooled = np.hstack([r.max(axis=1) for r in responses])
        error = softmax(pooled @ network.weights + network.bias)
        error[np.arange(batch), target] -= 1
        error /= batch
        back = np.split(error @ network.weights.T, len(WIDTHS), axis=1)
        slopes = []
        for bank, place, flow in zip(network.filters, places, back, strict=True):
            slope = np.zeros_like(bank)
            for j in range(len(bank)):
                np.add.at(slope[j], (np.take_along_axis(part, place + j, 1), np.arange(filters)[None]), flow)
            slopes.append(slope)
        for i, slope in enumerate([*slopes, pooled.T @ error, error.sum(axis=0)]):
            mean[i] = 0.9 * mean[i] + 0.1 * slope
            square[i] = 0.999 * square[i] + 0.001 * slope ** 2
            values[i] -= rate * (mean[i] / (1 - 0.9 ** step)) / (np.sqrt(square[i] / (1 - 0.999 ** step)) + 1e-8)
    return network


def fit(labelled: DataFrame, rows_per_language: int = 400, **options) -> ByteNetwork:
    """Train on all windows of at most ``rows_per_language`` different texts of each language.

    ``labelled`` has ``text`` and ``lang``; rows without either or without letters are left out. Rows
    follow from a hash of the text, so a rerun learns the same network. Without any usable row
    every text is ``und``.
    """
    usable = (labelled.select("text", "lang").where("lang is not null").where(F.col("text").rlike(r"\p{L}"))
              .withColumn("text_hash", F.xxhash64("text")))
    chosen = (usable.select("lang", "text_hash").distinct()
              .withColumn("place", F.row_number().over(Window.partitionBy("lang").orderBy("text_hash")))
              .where(F.col("place") <= rows_per_language))
    sample = (usable.join(F.broadcast(chosen), ["lang", "text_hash"]).groupBy("lang", "place").agg(F.min("text").alias("text"))
              .orderBy("lang", "place").collect())
    if not sample:
        return ByteNetwork([], [], np.zeros((0, 0)), np.zeros(0))
    return train([row["text"].encode() for row in sample], [row["lang"] for row in sample], **options)


def identify(docs: DataFrame, network: ByteNetwork) -> DataFrame:
    """Predict the language of every row's whole ``text``: ``doc_id``, ``lang_pred``, ``score``.

    ``score`` is the predicted language's mean probability. Texts that are null or have no letter are
    ``und`` with score 0. Every input row gives one output row; other columns are ignored.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 200):
                part = batch.slice(start, 200)
                texts = [text or "" for text in part.column(1).to_pylist()]
                usable = [i for i, text in enumerate(texts) if network.languages and has_letter(text)]
                names, scores = [UNKNOWN] * len(texts), [0.0] * len(texts)
                if usable:
                    found = network.predict([texts[i].encode() for i in usable])
                    for i, best, score in zip(usable, found.argmax(axis=1), found.max(axis=1).tolist(), strict=True):
                        names[i], scores[i] = network.languages[best], min(1.0, score)
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(names), pa.array(scores, pa.float64())],
                                                 ["doc_id", "lang_pred", "score"])

    return docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(
        run, "doc_id long, lang_pred string, score double")


def keep_identified(docs: DataFrame, network: ByteNetwork, least_score: float = 0.5, least_share: float = 0.5) -> DataFrame:
    """The rows of ``docs`` whose text is in known languages, columns as they are.

    At least ``least_share`` of a text's windows must each be in some language with ``least_score`` or more; the
    languages may differ, so a text in several of them stays. Texts that are null or have no letter are dropped.
    Rows are judged one by one, so ids may repeat or be null.
    """
    place = docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 200):
                part = batch.slice(start, 200)
                usable = [bool(network.languages and has_letter(text or "")) for text in part.column(place).to_pylist()]
                part = part.filter(pa.array(usable))
                if part.num_rows:
                    shares = network.known_share([text.encode() for text in part.column(place).to_pylist()], least_score)
                    yield part.filter(pa.array(shares >= least_share))

    return docs.mapInArrow(run, docs.schema)


ship_by_value(__name__)
