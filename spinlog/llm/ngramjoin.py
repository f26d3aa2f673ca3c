"""Similarity join on word n-grams: every pair of texts whose Jaccard similarity reaches a threshold.

Texts with equal n-gram sets form one class. MinHash bands propose pairs of classes; a pair's signatures
are compared a few values at a time, and it is dropped once the posterior probability of reaching the
threshold falls below a tolerance. The rest are verified exactly on their n-gram sets. Pairs are compared
inside tasks, which return links per class and one edge to its smallest partner, never the pairs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spinlog.llm.shingles import shingle_hashes, signatures, small_parts
from spinlog.operators.components import connected_components
from spinlog.session import materialize, ship_by_value


@dataclass(frozen=True)
class JoinOptions:
    """``bands`` of ``band_values`` MinHash values: 32 of 4 miss a pair at similarity 0.8 once in 20 million.

    ``step`` values are compared between two looks at the posterior. A bucket of more than ``block`` classes
    is compared block by block in separate tasks.
    """

    words: int = 5
    threshold: float = 0.8
    bands: int = 32
    band_values: int = 4
    step: int = 32
    tolerance: float = 1e-5
    block: int = 1000

    @property
    def values(self) -> int:
        return self.bands * self.band_values

    def factors(self) -> np.ndarray:
        return np.random.default_rng(7).integers(0, 2 ** 63, self.values, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

    def least_matches(self, compared: int) -> int:
        """The fewest equal values among ``compared`` that leave the pair a chance above the tolerance.

        With a uniform prior the similarity's posterior is a beta distribution, whose tail is a binomial sum.
        """
        tail = 0.0
        for equal in range(compared + 1):
            tail += comb(compared + 1, equal) * self.threshold ** equal * (1 - self.threshold) ** (compared + 1 - equal)
            if tail >= self.tolerance:
                return equal
        return compared + 1


def ngram_digest(ngrams: bytes) -> bytes:
    return hashlib.blake2b(ngrams, digest_size=16).digest()


def _classes(docs: DataFrame, options: JoinOptions) -> DataFrame:
    """``doc_id`` with a digest of its n-gram set and its MinHash signature, for texts that have words."""
    factors = options.factors()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in small_parts(batches, 1):
            shingles, places = shingle_hashes(part.column(1), options.words)
            rows, signed = signatures(shingles, places, factors)
            cuts = np.flatnonzero(np.diff(places, prepend=-1))[1:]
            digests = [ngram_digest(np.unique(x).tobytes()) for x in np.split(shingles, cuts)] if len(rows) else []
            yield pa.RecordBatch.from_arrays(
                [part.column(0).take(pa.array(rows)), pa.array(digests, pa.binary()),
                 pa.array([x.tobytes() for x in signed], pa.binary())], ["doc_id", "ngrams", "signature"])

    return docs.selectExpr("cast(doc_id as long) doc_id", "text").where("doc_id is not null").mapInArrow(
        run, "doc_id long, ngrams binary, signature binary")


def _buckets(classes: DataFrame, options: JoinOptions) -> DataFrame:
    """Members of every bucket of two or more classes: ``bucket``, ``band``, ``class_id`` and ``size``.

    Buckets of different bands with the same members propose the same pairs, so only the first band's stays.
    """
    width = 2 * options.band_values
    band = F.explode(F.sequence(F.lit(0), F.lit(options.bands - 1))).alias("band")
    value = F.substr("signature", F.col("band") * width + 1, F.lit(width))
    members = (classes.select("class_id", "signature", band)
               .select("class_id", "band", F.xxhash64("band", value).alias("bucket")))
    counted = (members.groupBy("bucket").agg(F.count("*").alias("size"), F.bit_xor(F.xxhash64("class_id")).alias("members"),
                                             F.min("band").alias("band"))
               .where("size > 1").groupBy("size", "members").agg(F.min(F.struct("band", "bucket")).alias("first"))
               .select("size", F.col("first.bucket").alias("kept")))
    return members.join(counted, F.col("bucket") == F.col("kept")).select("bucket", "band", "class_id", "size")


def _cells(buckets: DataFrame, options: JoinOptions) -> DataFrame:
    """Deal each bucket into cells of two blocks; a member meets every block of its bucket in some cell."""
    blocks = F.ceil(F.col("size") / options.block).cast("int")
    own = F.pmod(F.xxhash64("class_id", F.lit(3)), blocks).cast("int")
    other = F.explode(F.sequence(F.lit(0), blocks - 1))
    return (buckets.withColumn("own", own).withColumn("other", other)
            .withColumn("cell", F.xxhash64("bucket", F.least("own", "other"), F.greatest("own", "other")))
            .withColumn("crossing", F.col("own") != F.col("other"))
            .select("cell", "band", "class_id", "own", "crossing"))


def whole_cells(batches: Iterator[pa.RecordBatch], most_rows: int = 4096) -> Iterator[pa.Table]:
    """Rows sorted by their first column, in tables that never divide the rows of one value."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        for start in range(0, batch.num_rows, most_rows):
            part = batch.slice(start, most_rows)
            keys = part.column(0).to_numpy()
            cut = int(np.searchsorted(keys, keys[-1]))
            if held and (cut or held[-1].column(0)[-1].as_py() != keys[-1]):
                yield pa.Table.from_batches([*held, part.slice(0, cut)])
                held = []
            elif cut:
                yield pa.Table.from_batches([part.slice(0, cut)])
            held.append(part.slice(cut))
    if held:
        yield pa.Table.from_batches(held)


def proposed_pairs(cells: np.ndarray, most: int = 1 << 17) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions of all pairs within runs of equal ``cells``, in portions of about ``most``."""
    ends = np.searchsorted(cells, cells, side="right")
    partners = ends - np.arange(len(cells)) - 1
    portion = np.cumsum(partners) // most
    cuts = [0, *(np.flatnonzero(np.diff(portion)) + 1).tolist(), len(cells)]
    for start, end in zip(cuts[:-1], cuts[1:], strict=True):
        counts = partners[start:end]
        left = np.repeat(np.arange(start, end), counts)
        right = left + 1 + np.arange(len(left)) - np.repeat(np.cumsum(counts) - counts, counts)
        if len(left):
            yield left, right


def likely_pairs(table: pa.Table, options: JoinOptions) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of a cell that no earlier band proposes and that survive the incremental comparison."""
    cells, bands, own = (table.column(name).to_numpy() for name in ("cell", "band", "own"))
    crossing = table.column("crossing").to_numpy()
    signed = np.frombuffer(b"".join(table.column("signature").to_pylist()), dtype=np.uint16).reshape(len(cells), -1)
    keys = signed.reshape(len(cells), options.bands, options.band_values)
    limits = [(n, options.least_matches(n)) for n in range(options.step, options.values + 1, options.step)]
    for left, right in proposed_pairs(cells):
        keep = ~crossing[left] | (own[left] != own[right])
        left, right, equal = left[keep], right[keep], 0
        for compared, least in limits:
            part = slice(compared - options.step, compared)
            equal = equal + (signed[left, part] == signed[right, part]).sum(axis=1)
            keep = equal >= least
            left, right, equal = left[keep], right[keep], equal[keep]
        if len(left):
            first = (keys[left] == keys[right]).all(axis=2).argmax(axis=1)
            keep = first == bands[left]
            yield left[keep], right[keep]


def common_counts(sets: list[np.ndarray], left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """How many values the sets at ``left`` and ``right`` share; ``left`` is sorted."""
    used, places = np.unique(np.concatenate([left, right]), return_inverse=True)
    sizes = np.array([len(sets[i]) for i in used])
    values, codes = np.unique(np.concatenate([sets[i] for i in used]), return_inverse=True)
    codes = np.split(codes, np.cumsum(sizes)[:-1])
    marked, out = np.zeros(len(values), dtype=bool), np.empty(len(left), dtype=np.int64)
    lefts, rights = places[:len(left)], places[len(left):]
    bounds = [0, *(np.flatnonzero(np.diff(lefts)) + 1).tolist(), len(left)]
    for start, end in zip(bounds[:-1], bounds[1:], strict=True):
        marked[codes[lefts[start]]] = True
        for i in range(start, end, 256):
            partners = [codes[j] for j in rights[i:min(i + 256, end)]]
            lengths = np.array([len(x) for x in partners])
            out[i:min(i + 256, end)] = np.add.reduceat(marked[np.concatenate(partners)], np.cumsum(lengths) - lengths,
                                                       dtype=np.int64)
        marked[codes[lefts[start]]] = False
    return out


def _promising(cells: DataFrame, options: JoinOptions) -> DataFrame:
    """Rows of ``cells`` that have a likely partner in their cell."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_cells(batches):
            marked = np.zeros(table.num_rows, dtype=bool)
            for left, right in likely_pairs(table, options):
                marked[left] = marked[right] = True
            yield from table.filter(pa.array(marked)).combine_chunks().to_batches()

    return cells.mapInArrow(run, cells.schema)


def merge_roots(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Join the trees of all pairs; ``roots`` holds the smallest position of every position's tree."""
    while True:
        a, b = roots[left], roots[right]
        if (a == b).all():
            return roots
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while (roots != roots[roots]).any():
            roots = roots[roots]


def _links(cells: DataFrame, options: JoinOptions) -> DataFrame:
    """Verified links per row of ``cells``, with one class that it is connected to in its cell."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_cells(batches, 512):
            ids = table.column("class_id").to_numpy()
            sets = [np.frombuffer(x, dtype=np.uint64) for x in table.column("ngram_set").to_pylist()]
            sizes = np.array([len(x) for x in sets])
            links, roots = np.zeros(len(ids), dtype=np.int64), np.arange(len(ids))
            for left, right in likely_pairs(table, options):
                if len(left):
                    common = common_counts(sets, left, right)
                    keep = common >= options.threshold * (sizes[left] + sizes[right] - common) - 1e-9
                    left, right = left[keep], right[keep]
                    links += np.bincount(left, minlength=len(ids)) + np.bincount(right, minlength=len(ids))
                    roots = merge_roots(roots, left, right)
            linked = np.flatnonzero(links)
            yield pa.RecordBatch.from_arrays([pa.array(ids[linked]), pa.array(links[linked]), pa.array(ids[roots[linked]])],
                                             ["class_id", "links", "partner"])

    return cells.mapInArrow(run, "class_id long, links long, partner long")


def _ngram_sets(docs: DataFrame, wanted: DataFrame, options: JoinOptions) -> DataFrame:
    """One set of sorted n-gram hashes per class of ``wanted`` (``class_id``, ``ngrams`` and a member, ``first_id``).

    An id can come with several texts and a text several times, so each text is held against the digest of its class.
    ``wanted`` grows with the corpus, so it is joined by sorting at every size and never broadcast.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in small_parts(batches, 2):
            shingles, places = shingle_hashes(part.column(2), options.words)
            sets = [np.unique(x).tobytes() for x in np.split(shingles, np.flatnonzero(np.diff(places)) + 1)]
            rows = places[np.flatnonzero(np.diff(places, prepend=-1))]
            digests = part.column(1).take(pa.array(rows)).to_pylist()
            own = [i for i, digest in enumerate(digests) if ngram_digest(sets[i]) == digest]
            yield pa.RecordBatch.from_arrays([part.column(0).take(pa.array(rows[own])),
                                              pa.array([sets[i] for i in own], pa.binary())], ["class_id", "ngram_set"])

    texts = (docs.select(F.col("doc_id").cast("long").alias("first_id"), "text").join(wanted.hint("merge"), "first_id")
             .select("class_id", "ngrams", "text"))
    return (texts.mapInArrow(run, "class_id long, ngram_set binary")
            .groupBy("class_id").agg(F.first("ngram_set").alias("ngram_set")))


def similar_documents(docs: DataFrame, options: JoinOptions = JoinOptions()) -> DataFrame:
    """Join ``docs`` with itself on n-gram similarity; one row per ``doc_id``.

    Returns ``doc_id``; ``copy_id``, the smallest id with the same set of n-grams; ``n_links``, how many other
    such sets reach the threshold with this one; and ``group_id``, the smallest id that links lead to. A text
    that is null or has no words is alone. Rows that repeat an id come back once; an id with several texts gets
    the largest of their values, so that every group keeps the id it is named after. Rows without an id are
    left out, since links could not name them. Other columns are ignored.
    """
    signed = materialize(_classes(docs, options), "ngram_signatures")
    classes = materialize(signed.groupBy("ngrams", "signature").agg(F.min("doc_id").alias("first_id"))
                          .withColumn("class_id", F.monotonically_increasing_id()), "ngram_classes")
    cells = (_cells(_buckets(classes, options), options).join(classes.select("class_id", "signature"), "class_id")
             .select("cell", "band", "class_id", "own", "crossing", "signature"))
    likely = materialize(_promising(cells.repartition("cell").sortWithinPartitions("cell"), options), "likely_links")
    wanted = classes.select("class_id", "ngrams", "first_id").join(likely.select("class_id"), "class_id", "left_semi")
    likely = (likely.join(_ngram_sets(docs, wanted, options), "class_id")
              .select("cell", "band", "class_id", "own", "crossing", "signature", "ngram_set"))
    found = materialize(_links(likely.repartition("cell").sortWithinPartitions("cell"), options), "verified_links")
    groups = connected_components(found.select(F.col("class_id").alias("a"), F.col("partner").alias("b")))
    links = materialize(found.groupBy("class_id").agg(F.sum("links").alias("n_links"))
                        .join(groups.withColumnRenamed("node", "class_id"), "class_id")
                        .join(classes.select("class_id", "first_id"), "class_id"), "linked_classes")
    names = links.groupBy("component").agg(F.min("first_id").alias("group_id"))
    links = links.join(names, "component").select("class_id", "n_links", "group_id")
    copies = (signed.select("doc_id", "ngrams").join(classes.select("ngrams", "class_id", "first_id"), "ngrams")
              .join(links, "class_id", "left").groupBy("doc_id")
              .agg(F.max("first_id").alias("copy_id"), F.max("n_links").alias("n_links"),
                   F.max(F.coalesce("group_id", "first_id")).alias("group_id")))
    return (docs.select(F.col("doc_id").cast("long").alias("doc_id")).where("doc_id is not null").distinct()
            .join(copies, "doc_id", "left")
            .select("doc_id", F.coalesce("copy_id", "doc_id").alias("copy_id"), F.coalesce("n_links", F.lit(0)).alias("n_links"),
                    F.coalesce("group_id", "doc_id").alias("group_id")))


def drop_similar(docs: DataFrame, options: JoinOptions = JoinOptions()) -> DataFrame:
    """``docs`` with one document of each group of similar ones, the smallest id; rows without an id stay."""
    dropped = materialize(similar_documents(docs, options).where("group_id <> doc_id").select("doc_id"), "dropped_similar")
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)


ship_by_value(__name__)
