"""Packing of documents into training sequences along a space-filling curve.

Each document's token ids are counted into a vector of hashed buckets, which is projected to four dimensions and
placed on a Hilbert curve. Documents sorted along the curve have similar neighbours, so a sequence filled with
consecutive documents holds related text. Ranges of the curve are packed independently of each other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spinlog.llm.wordids import TextEncoder
from spinlog.session import materialize, ship_by_value

BUCKETS, DIMENSIONS, BITS = 256, 4, 15
PART = 4096  # ids that one row carries at most, so that ranges of equal rows hold about equal numbers of ids

PIECES = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


def hilbert_index(cells: np.ndarray, bits: int) -> np.ndarray:
    """Positions on the Hilbert curve of rows of non-negative whole coordinates below ``2 ** bits``.

    Coordinates are turned and reflected bit by bit into Gray code, whose bits are then interleaved (Skilling, 2004).
    """
    x = [column.astype(np.int64) for column in cells.T]
    for bit in range(bits - 1, 0, -1):
        below = (1 << bit) - 1
        for i in range(len(x)):
            high = (x[i] >> bit) & 1 == 1
            swapped = np.where(high, 0, (x[0] ^ x[i]) & below)
            x[0] = np.where(high, x[0] ^ below, x[0] ^ swapped)
            x[i] = x[i] ^ swapped if i else x[0]
    for i in range(1, len(x)):
        x[i] = x[i] ^ x[i - 1]
    flips = np.zeros_like(x[0])
    for bit in range(bits - 1, 0, -1):
        flips ^= np.where((x[-1] >> bit) & 1 == 1, (1 << bit) - 1, 0)
    index = np.zeros_like(x[0])
    for bit in range(bits - 1, -1, -1):
        for column in x:
            index = (index << 1) | (((column ^ flips) >> bit) & 1)
    return index


def curve_keys(ids: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The place on the curve of each document, from all ids in a row and the number that each document has."""
    bucket = (ids.astype(np.uint32) * np.uint32(2654435761)) >> np.uint32(24)  # the top 8 bits of a multiplicative hash
    cells = np.repeat(np.arange(len(lengths)) * BUCKETS, lengths) + bucket
    vectors = np.log1p(np.bincount(cells, minlength=len(lengths) * BUCKETS).reshape(-1, BUCKETS))
    vectors /= np.maximum(np.sqrt((vectors ** 2).sum(axis=1, keepdims=True)), 1e-9)
    axes = np.random.default_rng(0).standard_normal((BUCKETS, DIMENSIONS))
    places = vectors @ (axes / np.sqrt((axes ** 2).sum(axis=0)))  # from -1 to 1
    return hilbert_index(np.minimum((places + 1) * 2 ** (BITS - 1), 2 ** BITS - 1), BITS)


def _encoded(docs: DataFrame, tokenizer: bytes, end: int) -> DataFrame:
    """Each row's ids in parts, and its place on the curve; ``row`` tells rows of equal id and place apart."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, row = TextEncoder(tokenizer), TaskContext.get().partitionId() << 33
        for batch in batches:
            ids = encoder.encode(batch.column(1), end)
            stops = np.frombuffer(ids.buffers()[1], dtype=np.int64)[:len(ids) + 1] // encoder.id_type.itemsize
            flat = np.frombuffer(ids.buffers()[2], dtype=encoder.id_type, count=stops[-1])
            lengths = np.diff(stops)
            parts = -(-lengths // PART)
            text = np.repeat(np.arange(len(ids)), parts)
            start = (np.arange(len(text)) - np.repeat(np.cumsum(parts) - parts, parts)) * PART
            cuts = pa.py_buffer(np.append(stops[text] + start, stops[-1]) * encoder.id_type.itemsize)
            pieces = pa.Array.from_buffers(pa.large_binary(), len(text), [None, cuts, ids.buffers()[2]])
            columns = {"doc_id": batch.column(0).take(pa.array(text)), "row": row + text, "place": curve_keys(flat, lengths)[text],
                       "doc_tokens": lengths[text], "start": start, "ids": pieces.cast(pa.binary())}
            row += len(ids)
            yield pa.RecordBatch.from_pydict({name: pa.array(column) for name, column in columns.items()})

    return docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(
        run, "doc_id long, row long, place long, doc_tokens long, start long, ids binary")


class Packer:
    """Cuts documents in a row into sequences of ``size`` ids, and what is left at the end into powers of two."""

    def __init__(self, size: int, first_sequence: int):
        self.size, self.sequence = size, first_sequence
        # Pieces that don't fill a sequence yet: document, whether it has no id, its length, start, length; and their ids.
        self.open, self.open_ids = np.zeros((5, 0), dtype=np.int64), np.zeros(0, dtype=np.uint32)

    def _cut(self, pieces: np.ndarray, ids: np.ndarray, bounds: np.ndarray) -> pa.RecordBatch:
        """Pieces laid end to end and cut at ``bounds``, the rising ends of sequences, of which the last ends all."""
        documents, missing, doc_tokens, starts, lengths = pieces
        ends = np.cumsum(lengths)
        fresh = starts == 0  # other pieces continue the one before
        fresh[0] = True
        begins = np.union1d((ends - lengths)[fresh], bounds[:-1])
        piece, sequence = np.searchsorted(ends, begins, side="right"), np.searchsorted(bounds, begins, side="right")
        data = pa.py_buffer(np.ascontiguousarray(ids, dtype="<u4"))
        stops = pa.py_buffer((np.append(begins, ends[-1]) * 4).astype(np.int32))
        columns = {
            "doc_id": pa.array(documents[piece], mask=missing[piece].astype(bool)),
            "start": starts[piece] + begins - (ends - lengths)[piece],
            "length": np.diff(begins, append=ends[-1]),
            "ids": pa.Array.from_buffers(pa.binary(), len(begins), [None, stops, data]),
            "doc_tokens": doc_tokens[piece],
            "sequence_id": self.sequence + sequence,
            "offset": begins - np.concatenate([[0], bounds])[sequence],
        }
        self.sequence += len(bounds)
        return pa.RecordBatch.from_pydict({name: pa.array(column) for name, column in columns.items()})

    def add(self, documents: pa.Array, doc_tokens: np.ndarray, starts: np.ndarray, lengths: np.ndarray,
            ids: np.ndarray) -> Iterator[pa.RecordBatch]:
        """The pieces of all sequences that these parts of documents fill."""
        missing = documents.is_null().to_numpy(zero_copy_only=False)
        pieces = np.hstack([self.open, [documents.fill_null(0).to_numpy(), missing, doc_tokens, starts, lengths]])
        ids = np.concatenate([self.open_ids, ids])
        full = len(ids) // self.size * self.size
        taken = np.clip(full - (np.cumsum(pieces[4]) - pieces[4]), 0, pieces[4])  # of each piece, by full sequences
        if full:
            yield self._cut(np.vstack([pieces[:4], taken])[:, taken > 0], ids[:full], np.arange(self.size, full + 1, self.size))
        pieces[3:] += [taken, -taken]
        self.open, self.open_ids = pieces[:, pieces[4] > 0], ids[full:]

    def finish(self) -> Iterator[pa.RecordBatch]:
        """The rest, in sequences whose lengths are falling powers of two and so need no padding."""
        left = len(self.open_ids)
        if left:
            powers = [1 << bit for bit in range(left.bit_length() - 1, -1, -1) if left >> bit & 1]
            yield self._cut(self.open, self.open_ids, np.cumsum(powers))


def pack_documents(docs: DataFrame, tokenizer: bytes, end: int, size: int = 2048,
                   tokens_per_range: int = 1 << 26) -> DataFrame:
    """Pack the ids of every whole ``text``, each followed by the id ``end``, into sequences of at most ``size`` ids.

    Returns one row per piece of a document: ``doc_id``, ``start`` (the document's ids before it), ``length``, ``ids``
    (little-endian unsigned 32-bit), ``doc_tokens`` (ids of the document), ``sequence_id`` and ``offset`` (ids before it
    in its sequence). Every id lies in exactly one piece, and neighbouring sequences hold neighbours on the curve.
    Sequences are full, but for those of falling powers of two at the end of a range. ``tokenizer`` is the content of a
    tokenizer's JSON file.

    A null text counts as empty and is packed as ``end`` alone. Every input row is packed once, rows with a repeated or
    null id included; other columns are ignored. However many documents share a place on the curve, ranges are cut
    between them, at about ``tokens_per_range`` ids each.
    """
    id_type = TextEncoder(tokenizer).id_type
    encoded = materialize(_encoded(docs, tokenizer, end), "packing_ids")
    total = encoded.where("start = 0").agg(F.sum("doc_tokens")).first()[0] or 0
    ranges = max(1 + total // tokens_per_range,
                 int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = Packer(size, TaskContext.get().partitionId() << 33)
        for batch in batches:
            ids = batch.column(3).cast(pa.large_binary())
            stops = np.frombuffer(ids.buffers()[1], dtype=np.int64)[ids.offset:ids.offset + len(ids) + 1] // id_type.itemsize
            flat = np.frombuffer(ids.buffers()[2] or b"", dtype=id_type)[stops[0]:stops[-1]]
            yield from packer.add(batch.column(0), batch.column(1).to_numpy(), batch.column(2).to_numpy(), np.diff(stops), flat)
        yield from packer.finish()

    order = ["place", "doc_id", "row", "start"]
    return (encoded.repartitionByRange(ranges, *order).sortWithinPartitions(*order)
            .select("doc_id", "doc_tokens", "start", "ids").mapInArrow(run, PIECES))


ship_by_value(__name__)
