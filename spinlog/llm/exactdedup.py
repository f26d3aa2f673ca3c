"""Exact de-duplication that exchanges compressed fingerprints before it moves any text.

Every task fingerprints its rows. Each sender then sorts its fingerprints, Golomb-codes the gaps and
sends one block to each owner of a fingerprint range; an owner answers with a bitmap of those that
occur more than once. Only rows marked there are suspects, and only suspects' texts are shuffled and
compared byte by byte.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spinlog.session import materialize, ship_by_value


def golomb_encode(values: np.ndarray) -> tuple[int, bytes, bytes]:
    """Code sorted unsigned 64-bit values: the remainder width, unary quotients and packed remainders.

    Gaps between random sorted values are geometric, for which Golomb codes are the shortest; a power of
    two as divisor lets both parts be packed as bits.
    """
    gaps = np.diff(values, prepend=np.uint64(0))
    width = max(0, int(np.log2(max(1.0, float(values[-1]) / len(values) * np.log(2)))))
    ends = np.cumsum((gaps >> np.uint64(width)).astype(np.int64) + 1) - 1
    quotients = np.zeros(ends[-1] + 1, dtype=np.uint8)
    quotients[ends] = 1
    places = np.arange(width, dtype=np.uint64)
    remainders = ((gaps[:, None] >> places) & np.uint64(1)).astype(np.uint8)
    return width, np.packbits(quotients).tobytes(), np.packbits(remainders).tobytes()


def golomb_decode(count: int, width: int, quotients: bytes, remainders: bytes) -> np.ndarray:
    """The sorted values that :func:`golomb_encode` coded."""
    ends = np.flatnonzero(np.unpackbits(np.frombuffer(quotients, dtype=np.uint8)))[:count]
    gaps = (np.diff(ends, prepend=-1) - 1).astype(np.uint64) << np.uint64(width)
    if width:
        bits = np.unpackbits(np.frombuffer(remainders, dtype=np.uint8), count=count * width).reshape(count, width)
        gaps |= (bits.astype(np.uint64) << np.arange(width, dtype=np.uint64)).sum(axis=1, dtype=np.uint64)
    return np.cumsum(gaps, dtype=np.uint64)


def _fingerprints(docs: DataFrame) -> DataFrame:
    """One row per input row: sender (its task), ``doc_id``, SHA-256 of the normalised text, fingerprint."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sender = TaskContext.get().partitionId()
        for batch in batches:
            digests = [hashlib.sha256((x.as_py() or "").encode().lower()).digest() for x in batch.column(1)]
            prints = np.frombuffer(b"".join(x[:8] for x in digests), dtype=">i8").astype(np.int64)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(digests), sender, dtype=np.int32)), batch.column(0),
                 pa.array(digests, pa.binary()), pa.array(prints)], ["sender", "doc_id", "digest", "print"])

    return docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(
        run, "sender int, doc_id long, digest binary, print long")


def _suspect_prints(prints: DataFrame, owners: int) -> DataFrame:
    """Fingerprints that occur more than once, found by the exchange of coded blocks and bitmaps."""
    def send(rows: pd.DataFrame) -> pd.DataFrame:
        values, counts = np.unique(rows["print"].to_numpy().view(np.uint64), return_counts=True)
        if not len(values):
            return pd.DataFrame(columns=["sender", "owner", "count", "width", "quotients", "remainders", "repeated"])
        owner = ((values >> np.uint64(32)) * np.uint64(owners)) >> np.uint64(32)
        out = []
        for cut in np.split(np.arange(len(values)), np.flatnonzero(np.diff(owner)) + 1):
            own = int(owner[cut[0]])
            base = np.uint64(-(-(own << 32) // owners) << 32)
            out.append((int(rows["sender"].iloc[0]), own, len(cut), *golomb_encode(values[cut] - base),
                        np.packbits(counts[cut] > 1).tobytes()))
        return pd.DataFrame(out, columns=["sender", "owner", "count", "width", "quotients", "remainders", "repeated"])

    def answer(blocks: pd.DataFrame) -> pd.DataFrame:
        lists = [golomb_decode(*x) for x in zip(blocks["count"], blocks["width"], blocks["quotients"],
                                                blocks["remainders"], strict=True)]
        values, counts = np.unique(np.concatenate(lists), return_counts=True)
        shared = values[counts > 1]
        bitmaps = [np.packbits(np.isin(x, shared) | np.unpackbits(np.frombuffer(own, dtype=np.uint8), count=len(x))
                               .astype(bool)).tobytes() for x, own in zip(lists, blocks["repeated"], strict=True)]
        return blocks[["sender", "owner", "count", "width", "quotients", "remainders"]].assign(bitmap=bitmaps)

    def receive(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for blocks in batches:
            for row in blocks.itertuples(index=False):
                marked = np.unpackbits(np.frombuffer(row.bitmap, dtype=np.uint8), count=row.count_).astype(bool)
                base = np.uint64(-(-(int(row.owner) << 32) // owners) << 32)
                values = golomb_decode(row.count_, row.width, row.quotients, row.remainders)[marked] + base
                yield pd.DataFrame({"print": values.view(np.int64)})

    block = "sender int, owner int, count long, width int, quotients binary, remainders binary"
    sent = prints.select("sender", "print").groupBy("sender").applyInPandas(send, f"{block}, repeated binary")
    answered = sent.groupBy("owner").applyInPandas(answer, f"{block}, bitmap binary")
    return answered.withColumnRenamed("count", "count_").mapInPandas(receive, "print long").distinct()


def find_copies(docs: DataFrame, rows_per_owner: int = 1_000_000) -> DataFrame:
    """Group rows whose texts are equal after lower-casing A-Z; the largest ``doc_id`` of a group stays.

    Returns ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` (of the normalised text).
    A null text counts as empty. Rows repeated with the same id and text come back once but count in
    ``group_size``; a null id is smaller than any other. Other columns are ignored. ``rows_per_owner``
    bounds how many fingerprints one owner decodes, so owners grow with the table.
    """
    prints = materialize(_fingerprints(docs), "fingerprints")
    owners = 1 + prints.count() // rows_per_owner
    owners = max(owners, int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    suspects = materialize(prints.join(_suspect_prints(prints, owners), "print", "left_semi")
                           .groupBy("doc_id", "digest").agg(F.count("*").alias("rows")), "suspects")
    # Texts of suspects only. Grouping by the text itself compares bytes and merges copies before the shuffle.
    wanted = suspects.select(F.col("doc_id").alias("suspect_id")).distinct()
    texts = docs.selectExpr("cast(doc_id as long) doc_id", "coalesce(text, '') text")
    texts = texts.join(wanted, texts.doc_id.eqNullSafe(wanted.suspect_id), "left_semi")
    return _verified(prints, suspects, texts)


def _verified(prints: DataFrame, suspects: DataFrame, texts: DataFrame) -> DataFrame:
    def lowered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            raw = [x.as_py().encode().lower() for x in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(raw, pa.binary())], ["doc_id", "bytes"])

    groups = (texts.mapInArrow(lowered, "doc_id long, bytes binary")
              .groupBy("bytes").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
              .select(F.unhex(F.sha2("bytes", 256)).alias("digest"), "keep_id", "group_size"))
    rows = prints.select("doc_id", "digest").distinct()
    return (rows.join(groups, "digest", "left")
            .select("doc_id", F.coalesce("keep_id", "doc_id").alias("keep_id"),
                    F.coalesce("group_size", F.lit(1)).alias("group_size"),
                    F.coalesce("keep_id", "doc_id").eqNullSafe(F.col("doc_id")).alias("kept"),
                    F.lower(F.hex("digest")).alias("text_sha256")))


def drop_copies(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that stay, with all their columns; rows without an id are never dropped."""
    dropped = find_copies(docs).where("not kept").select("doc_id")
    return docs.join(materialize(dropped, "dropped_copies"), "doc_id", "left_anti").select(docs.columns)


ship_by_value(__name__)
