"""Hashes of word n-grams and MinHash signatures, computed for whole batches of texts at once."""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from spinlog.session import ship_by_value

_RANDOM = np.random.default_rng(20240229)
BYTE_VALUES = _RANDOM.integers(1, 2 ** 63, 256, dtype=np.uint64)
WORD_BYTES = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])
# Code points of scripts written without spaces: Thai, Lao, Burmese, Khmer, Tai, Balinese, Javanese, Chinese, Japanese, Yi.
UNSPACED = ((0xE00, 0xEFF), (0x1000, 0x109F), (0x1780, 0x17FF), (0x1950, 0x19FF), (0x1A20, 0x1AAF), (0x1B00, 0x1B7F),
            (0x2E80, 0x2FDF), (0x3005, 0x3007), (0x3021, 0x312F), (0x31A0, 0x31FF), (0x3400, 0x4DBF), (0x4E00, 0xA4CF),
            (0xA980, 0xA9FF), (0xAA60, 0xAADF), (0xF900, 0xFAFF), (0xFF66, 0xFF9F), (0x1AFF0, 0x1B16F), (0x20000, 0x3FFFF))
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 2 ** 64)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x7FB5D329728EA185)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x81DADEF4BC2DD44D)
    return x ^ (x >> np.uint64(33))


def _powers(base: int, count: int) -> np.ndarray:
    out = np.full(count, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def _beyond_ascii(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of punctuation and white space beyond ASCII, and places where a character that is a word starts or has ended."""
    leads = np.flatnonzero(data >= 0xC0)
    lead = data[leads].astype(np.int32)
    widths = 2 + (lead >= 0xE0) + (lead >= 0xF0)
    points = lead & (0x7F >> widths)
    for i in range(1, 4):
        more = widths > i
        points[more] = points[more] << 6 | data[leads[more] + i] & 0x3F
    found, which = np.unique(points, return_inverse=True)
    between = np.array([unicodedata.category(chr(x))[0] in "PZ" or x in (0x85, 0x200B) for x in found.tolist()], dtype=bool)[which]
    alone = np.array([any(low <= x <= high for low, high in UNSPACED) for x in found.tolist()], dtype=bool)[which]
    separators = np.concatenate([leads[between & (widths > i)] + i for i in range(4)])
    return separators, np.concatenate([leads[alone], leads[alone] + widths[alone]])


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A hash of every word and the position of the text it is in.

    Words are runs of letters and digits, compared in lower case; beyond ASCII all but punctuation and white
    space counts as a letter. In scripts written without spaces every character is a word. Hashes are differences of one running sum over the bytes, so no word is handled on its own.
    """
    texts = pc.utf8_lower(pc.fill_null(texts, "").cast(pa.large_string()))
    ends = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if ends[0] == ends[-1]:
        return np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.int64)
    data = np.frombuffer(texts.buffers()[2], dtype=np.uint8)[ends[0]:ends[-1]]
    ends = ends - ends[0]
    inside = WORD_BYTES[data]
    separators, around = _beyond_ascii(data)
    inside[separators] = False
    first, last = inside.copy(), inside.copy()
    borders = ends[(ends > 0) & (ends < len(data))]
    apart = np.zeros(len(data), dtype=bool)
    apart[borders] = True
    apart[around[around < len(data)]] = True
    first[1:] &= ~inside[:-1] | apart[1:]
    last[:-1] &= ~inside[1:] | apart[1:]
    starts, stops = np.flatnonzero(first), np.flatnonzero(last)
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(BYTE_VALUES[data] * _powers(BASE, len(data)), out=sums[1:])
    hashes = (sums[stops + 1] - sums[starts]) * _powers(INVERSE, len(data))[starts]
    return mixed(hashes), np.searchsorted(ends, starts, side="right") - 1


def shingle_hashes(texts: pa.Array, words: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``words`` words and the position of their text; repeats are kept.

    A text with fewer words has one shingle, all its words; one without words has none.
    """
    hashes, owner = word_hashes(texts)
    counts = np.bincount(owner, minlength=len(texts))
    factors = _powers(BASE, words + 1)[1:]
    if len(hashes) >= words:
        full = owner[: len(owner) - words + 1] == owner[words - 1:]
        runs = sum(hashes[i:len(hashes) - words + 1 + i] * factors[i] for i in range(words))[full]
        places = owner[: len(owner) - words + 1][full]
    else:
        runs, places = np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.int64)
    short = np.flatnonzero((counts > 0) & (counts < words))
    if len(short):
        starts = np.cumsum(counts) - counts
        extra = [int((hashes[starts[i]:starts[i] + counts[i]] * factors[:counts[i]]).sum(dtype=np.uint64)) for i in short]
        runs, places = np.concatenate([runs, np.array(extra, dtype=np.uint64)]), np.concatenate([places, short])
        order = np.argsort(places, kind="stable")
        runs, places = runs[order], places[order]
    return mixed(runs), places


def signatures(shingles: np.ndarray, places: np.ndarray, factors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The texts that have shingles, and 16 bits of each of their minimum hashes under every factor."""
    if not len(places):
        return np.zeros(0, dtype=np.int64), np.zeros((0, len(factors)), dtype=np.uint16)
    starts = np.flatnonzero(np.diff(places, prepend=-1))
    out, product = np.empty((len(starts), len(factors)), dtype=np.uint16), np.empty_like(shingles)
    for i, factor in enumerate(factors):
        np.multiply(shingles, factor, out=product)
        out[:, i] = (np.minimum.reduceat(product, starts) >> np.uint64(8)).astype(np.uint16)
    return places[starts], out


def small_parts(batches: Iterator[pa.RecordBatch], column: int, most_bytes: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """Cut batches so that the texts of a part take about ``most_bytes``; a longer text is a part of its own."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(sizes) // most_bytes
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
        for start, end in zip(cuts[:-1], cuts[1:], strict=True):
            if end > start:
                yield batch.slice(start, end - start)


ship_by_value(__name__)
