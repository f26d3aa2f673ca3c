"""Periodic runs of words: stretches that repeat one phrase again and again.

The suffixes of a text are united into classes by falling length of their common prefix, each class with its positions
in order. Two positions that become neighbours at a distance within that length start a run whose period is the distance.
Only places where five words occur more than once can belong to a run, so the rest of a text is set aside first.
"""

from __future__ import annotations

from bisect import bisect
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from spinlog.session import ship_by_value

RUNS = "array<struct<start: long, length: long, period: long>>"


def group_size(least_length: int, least_periods: int) -> int:
    """The most words that a group may have so that each group inside a run comes again a period before or after."""
    return min(max(least_length, least_periods * q) - 2 * q + 1 for q in range(1, least_length + 1))


def repetitive_stretches(words: np.ndarray, texts: np.ndarray, shared: int, least_periods: int) -> tuple[np.ndarray, np.ndarray]:
    """Begins and ends of stretches that hold every run of ``words``; ``texts`` numbers the text of each word.

    Every group of ``shared`` words inside a run comes again in it. A stretch is therefore a row of places whose groups
    are repeated in their text, and its nearest repeat is no further off than a run's period may be.
    """
    count = len(words) - shared + 1
    if count < 2:
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
    place_bits = np.uint64(int(count).bit_length())
    key = texts[:count].astype(np.uint64)
    for i in range(shared):
        key = (key + words[i:count + i].astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
        key ^= key >> np.uint64(29)
    # Sorted by hash, then place. A chance collision only keeps a stretch that has no run.
    key = np.sort((key >> place_bits << place_bits) | np.arange(count, dtype=np.uint64))
    place = (key & ((np.uint64(1) << place_bits) - np.uint64(1))).astype(np.int64)
    same = np.flatnonzero(key[1:] >> place_bits == key[:-1] >> place_bits)
    near = np.full(count + 1, len(words))  # distance to the next equal group
    near[place[same]] = place[same + 1] - place[same]
    repeated = np.zeros(count + 2, dtype=bool)
    repeated[1 + place[same]] = repeated[1 + place[same + 1]] = True
    repeated[1 + np.flatnonzero(texts[:count] != texts[shared - 1:])] = False  # groups across two texts
    edges = np.flatnonzero(repeated[1:] != repeated[:-1]).reshape(-1, 2)
    if not len(edges):
        return edges[:, 0], edges[:, 1]
    nearest = np.minimum.reduceat(near, edges.ravel())[::2]
    begins, ends = edges[least_periods * nearest <= edges[:, 1] - edges[:, 0] + shared - 1].T
    return begins, ends + shared - 1


def common_prefixes(words: np.ndarray, texts: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Neighbours in the sorted order of suffixes within each text, by falling number of words in common.

    Returns that number and the two places, for pairs with at least ``least`` words in common. Ranks of prefixes of 1, 2,
    4, ... words are sorted in turn and kept, so memory is the number of words times the logarithm of the longest repeat.
    """
    n = len(words)
    rank = np.unique(texts * (int(words.max()) + 1) + words, return_inverse=True)[1]
    ranks = []
    while True:
        ranks.append(np.append(rank, -1))
        if rank.max() == n - 1:
            break
        ahead = np.arange(n) + (1 << len(ranks) - 1)
        inside = ahead < n
        inside[inside] = texts[ahead[inside]] == texts[inside]
        following = np.where(inside, rank[np.minimum(ahead, n - 1)] + 1, 0)
        rank = np.unique(rank * (n + 1) + following, return_inverse=True)[1]
    order = np.argsort(rank)
    left, right = order[:-1].copy(), order[1:].copy()
    shared = np.zeros(n - 1, dtype=np.int64)
    for level in range(len(ranks) - 1, -1, -1):
        step = (ranks[level][left] == ranks[level][right]).astype(np.int64) << level
        shared, left, right = shared + step, left + step, right + step
    falling = np.argsort(-shared, kind="stable")
    falling = falling[:np.searchsorted(-shared[falling], -least, side="right")]
    return shared[falling], order[:-1][falling], order[1:][falling]


def runs_of(words: np.ndarray, texts: np.ndarray, least_length: int = 6, least_periods: int = 4) -> np.ndarray:
    """All runs of at least ``least_length`` words and ``least_periods`` periods, as rows of start, length and period.

    ``words`` are numbers of words of several texts in a row, ``texts`` the rising number of the text of each.
    """
    least = group_size(least_length, least_periods)
    begins, ends = repetitive_stretches(words, texts, least, least_periods)
    if not len(begins):
        return np.zeros((0, 3), dtype=np.int64)
    sizes = ends - begins
    stretch = np.repeat(np.arange(len(begins)), sizes)
    origin = np.repeat(begins - (np.cumsum(sizes) - sizes), sizes) + np.arange(len(stretch))  # stretches may overlap
    first_words = np.append(True, (np.diff(stretch) != 0) | (np.diff(texts[origin]) != 0))
    common = common_prefixes(words[origin], np.cumsum(first_words), least)
    known, inner = words[origin].tolist(), (~first_words).tolist()
    owner, classes, found = list(range(len(known))), [[i] for i in range(len(known))], {}
    for shared, a, b in zip(*(x.tolist() for x in common), strict=True):
        while owner[a] != a:
            owner[a] = a = owner[owner[a]]
        while owner[b] != b:
            owner[b] = b = owner[owner[b]]
        if len(classes[a]) < len(classes[b]):
            a, b = b, a
        large, small = classes[a], classes[b]
        owner[b], classes[b] = a, None
        last = -1
        for place in small:
            at = bisect(large, place)
            pairs = [(place, large[at])] if at < len(large) else []
            if at and large[at - 1] != last:  # those of one class were compared when it was made
                pairs.append((large[at - 1], place))
            for first, second in pairs:
                period = second - first
                # A run starts where the word before breaks the period.
                if (period * (least_periods - 1) <= shared and period + shared >= least_length
                        and not (inner[first] and known[first - 1] == known[second - 1])):
                    run = first, period + shared
                    found[run] = min(period, found.get(run, period))
            last = place
            large.insert(at, place)
    if not found:
        return np.zeros((0, 3), dtype=np.int64)
    runs = np.array([(start, length, period) for (start, length), period in found.items()])
    runs[:, 0] = origin[runs[:, 0]]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _lists(values: pa.Array, sizes: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32()), values)


def find_runs(docs: DataFrame, least_length: int = 6, least_periods: int = 4) -> DataFrame:
    """Find the periodic runs in every whole ``text`` and collapse them.

    Words are separated by ASCII white space and numbered from 0. A run is a stretch of at least ``least_length`` words
    and ``least_periods`` times its smallest period that no neighbouring word extends. Returns ``doc_id``, ``runs`` (start,
    length and period of each, by start, then period) and ``text``: the words that no run repeats, joined by one space;
    of each run its first period stays.

    A null text counts as empty and has no runs. Every input row gives one output row, repeated or null ids included;
    other columns are ignored.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            split = pc.ascii_split_whitespace(pc.ascii_trim_whitespace(batch.column(1).fill_null("")))
            words, sizes = split.flatten(), pc.list_value_length(split).to_numpy().astype(np.int64)
            filled = pc.not_equal(words, "").to_numpy(zero_copy_only=False)  # a blank text gives one empty word
            texts = np.repeat(np.arange(len(sizes)), sizes)[filled]
            words, sizes = words.filter(pa.array(filled)), np.bincount(texts, minlength=len(sizes))
            runs = runs_of(words.dictionary_encode().indices.to_numpy(), texts, least_length, least_periods)
            begins, (start, length, period) = np.cumsum(sizes) - sizes, runs.T
            changes = np.zeros(len(words) + 1, dtype=np.int64)
            np.add.at(changes, start + period, 1)
            np.add.at(changes, start + length, -1)
            kept = np.cumsum(changes)[:-1] == 0
            text = texts[start]
            spans = pa.StructArray.from_arrays([pa.array(x) for x in (start - begins[text], length, period)],
                                               ["start", "length", "period"])
            left = _lists(words.filter(pa.array(kept)), np.bincount(texts[kept], minlength=len(sizes)))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), _lists(spans, np.bincount(text, minlength=len(sizes))), pc.binary_join(left, " ")],
                ["doc_id", "runs", "text"])

    return docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(run, f"doc_id long, runs {RUNS}, text string")


ship_by_value(__name__)
