"""Exact top-k inner-product search with cover trees over both queries and data.

Vectors are packed into blocks, and each block becomes one cover tree. Every query tree meets every data
tree once: pairs of nodes are dropped when the largest inner product that their covering radii allow is
below the worst kth score within the query node. Block pairs are independent tasks of bounded size.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from math import isqrt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spinlog.session import materialize, ship_by_value

NO_SCORE = np.iinfo(np.int64).min


class CoverTree:
    """Points in subtree order, and per node its centre, covering radius, span of points and children.

    A node's children are ``shrink`` times narrower than the node; their centres lie further apart than
    that from each other, and every point belongs to the first centre that covers it. Points that lie too far apart
    to share a centre are packed into leaves of ``leaf_size``, so that no tree falls into leaves of single points.
    """

    def __init__(self, ids: np.ndarray, points: np.ndarray, leaf_size: int, shrink: float = 1.3, patience: int = 16):
        self.center, self.radius, self.start, self.end, self.children = [], [], [], [], []
        order = np.arange(len(ids))
        values = points.astype(np.float64)
        pending = [(0, len(ids), None)]
        while pending:
            start, end, parent = pending.pop()
            node, members = len(self.center), order[start:end]
            distance = np.sqrt(((values[members] - values[members[0]]) ** 2).sum(axis=1))
            self.center.append(start)
            self.radius.append(distance.max())
            self.start.append(start)
            self.end.append(end)
            self.children.append([])
            if parent is not None:
                self.children[parent].append(node)
            if end - start <= leaf_size:
                continue
            reach, parts, sparse, misses = distance.max() / shrink, [], [], 0
            while len(members) and misses < patience and reach > 0:
                distance = np.sqrt(((values[members] - values[members[0]]) ** 2).sum(axis=1))
                near = members[distance <= reach]
                members = members[distance > reach]
                alone = len(near) < leaf_size / 4
                (sparse if alone else parts).append(near)
                misses = misses + 1 if alone else 0
            rest = np.concatenate([*sparse, members])
            parts += [rest[i:i + leaf_size] for i in range(0, len(rest), leaf_size)]
            order[start:end] = np.concatenate(parts)
            for part in parts:
                pending.append((start, start + len(part), node))
                start += len(part)
        self.ids, self.points = ids[order], points[order]
        self.radius, self.start, self.end = map(np.array, (self.radius, self.start, self.end))
        self.children = [np.array(x, dtype=np.int64) for x in self.children]
        self.inner = np.array([len(x) > 0 for x in self.children])


def search(queries: CoverTree, data: CoverTree, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` best scores and ids of ``data`` for every query; equal scores go to the smaller id.

    A vector is no candidate of a query with its own id. Missing places hold ``NO_SCORE``.
    """
    scores = np.full((len(queries.ids), k), NO_SCORE)
    ids = np.full((len(queries.ids), k), -1)
    # The narrowest kind of number in which every product and sum is exact.
    largest = max(abs(float(x)) for tree in (queries, data) for x in (tree.points.min(), tree.points.max()))
    highest = largest ** 2 * queries.points.shape[1]
    kind = np.float32 if highest < 2 ** 24 else np.float64 if highest < 2 ** 52 else np.int64
    query_points, data_points = queries.points.astype(kind), data.points.astype(kind)
    query_centers, data_centers = (x.points[x.center].astype(np.float64) for x in (queries, data))
    query_norms, data_norms = (np.sqrt((x ** 2).sum(axis=1)) for x in (query_centers, data_centers))

    def bounds(q: int, nodes: np.ndarray) -> np.ndarray:
        reach = queries.radius[q] * (data_norms[nodes] + data.radius[nodes]) + data.radius[nodes] * query_norms[q]
        top = data_centers[nodes] @ query_centers[q] + reach
        return top + 1e-9 * (np.abs(top) + reach) + 1e-6

    def compare(q: int, nodes: np.ndarray) -> None:
        """Score all points below ``nodes`` for the queries below ``q``."""
        rows, sizes = slice(queries.start[q], queries.end[q]), data.end[nodes] - data.start[nodes]
        columns = np.arange(sizes.sum()) + np.repeat(data.start[nodes] - np.cumsum(sizes) + sizes, sizes)
        block = query_points[rows] @ data_points[columns].T
        for i in np.flatnonzero(block.max(axis=1) >= scores[rows, -1]):
            at = queries.start[q] + i
            good = np.flatnonzero(block[i] >= scores[at, -1])
            good = good[data.ids[columns[good]] != queries.ids[at]]
            if len(good) > 4 * k:
                good = good[block[i, good] >= np.partition(block[i, good], -k)[-k]]
            all_scores = np.concatenate([scores[at], block[i, good].astype(np.int64)])
            all_ids = np.concatenate([ids[at], data.ids[columns[good]]])
            best = np.lexsort((all_ids, ~all_scores))[:k]
            scores[at], ids[at] = all_scores[best], all_ids[best]

    pending = [(0, np.array([0]))]
    while pending:
        q, nodes = pending.pop()
        worst = scores[queries.start[q]:queries.end[q], -1].min()
        top = bounds(q, nodes)
        nodes = nodes[top >= worst][np.argsort(top[top >= worst])]
        if not len(nodes):
            continue
        inner = data.inner[nodes]
        if len(queries.children[q]):
            wide = inner & (data.radius[nodes] >= queries.radius[q])
            narrower = np.concatenate([nodes[~wide], *(data.children[d] for d in nodes[wide])])
            pending.extend((child, narrower) for child in queries.children[q])
        else:
            # Leaves with the highest bounds come first, so that their scores prune the others.
            leaves, top = nodes[~inner], bounds(q, nodes[~inner])
            end, size = len(leaves), 16
            while end and top[end - 1] >= scores[queries.start[q]:queries.end[q], -1].min():
                compare(q, leaves[max(0, end - size):end])
                end, size = max(0, end - size), min(64, size * 4)
            if inner.any():
                pending.append((q, np.concatenate([data.children[d] for d in nodes[inner]])))
    return scores, ids


def _trees(vectors: DataFrame, blocks: int, leaf_size: int) -> DataFrame:
    """One row per block of ``vec_id``, ``vector``: the pickled cover tree."""
    def build(rows: pd.DataFrame) -> pd.DataFrame:
        width = max(map(len, rows["vector"]))
        points = np.zeros((len(rows), width), dtype=np.int64)
        for i, vector in enumerate(rows["vector"]):
            points[i, :len(vector)] = vector
        # Trees travel to many tasks, so they hold the narrowest integers that fit.
        points = points.astype(np.result_type(np.min_scalar_type(min(points.min(), -1)), np.min_scalar_type(-1 - max(points.max(), 0))))
        tree = CoverTree(rows["vec_id"].to_numpy(), points, leaf_size)
        return pd.DataFrame({"block": [int(rows["block"].iloc[0])], "tree": [pickle.dumps(tree.__dict__)]})

    return (vectors.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int"))
            .groupBy("block").applyInPandas(build, "block int, tree binary"))


def block_count(rows: int, rows_per_block: int) -> int:
    """How many blocks to cut a table into. Every tree is sent to every tree of the other side.

    Beyond eight blocks their number grows with the square root of the table, and blocks grow with it, up to sixteen times
    ``rows_per_block``.
    """
    full = rows // rows_per_block
    return 1 + max(full // 16, min(full, isqrt(8 * full)))


def top_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 5, rows_per_block: int = 8192,
                   leaf_size: int = 256) -> DataFrame:
    """The ``k`` vectors with the largest inner product for every query, found exactly.

    Both tables hold ``vec_id`` and integer components ``vector``; a vector that is empty or whose id or components are null
    takes no part, and a shorter one counts as 0 beyond its end. Returns ``query_id``, ``rank`` (from 1),
    ``vec_id`` and ``score``; fewer than ``k`` rows where there are fewer candidates. Equal scores go to
    the smaller id. Ids are taken as unique: rows that repeat one are candidates of their own. Products
    must fit in a long.
    """
    def packed(rows: DataFrame) -> tuple[DataFrame, int]:
        usable = (rows.where("vec_id is not null and size(vector) > 0 and not exists(vector, x -> x is null)")
                  .selectExpr("cast(vec_id as long) vec_id", "vector"))
        blocks = block_count(usable.count(), rows_per_block)
        return materialize(_trees(usable, blocks, leaf_size), "cover_trees"), blocks

    data, blocks = packed(vectors)
    asked, query_blocks = packed(queries)

    def meet(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        trees = {}
        for batch in batches:
            for is_query, blob in zip(batch["is_query"], batch["tree"], strict=True):
                trees[is_query] = CoverTree.__new__(CoverTree)
                trees[is_query].__dict__ = pickle.loads(blob)
        if len(trees) == 2:
            width = max(x.points.shape[1] for x in trees.values())
            for x in trees.values():
                x.points = np.pad(x.points, ((0, 0), (0, width - x.points.shape[1])))
            scores, ids = search(trees[True], trees[False], k)
            found = scores > NO_SCORE
            yield pd.DataFrame({"query_id": np.repeat(trees[True].ids, k)[found.ravel()],
                                "vec_id": ids[found], "score": scores[found]})

    def dealt(trees: DataFrame, is_query: bool, others: int, pair: str) -> DataFrame:
        """Each tree once for every tree of the other side, with the number of their pair."""
        return (trees.withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(others - 1))))
                .select(F.expr(pair).cast("int").alias("pair"), F.lit(is_query).alias("is_query"), "tree"))

    # One partition for each pair of trees, to which both are sent.
    pairs = (dealt(asked, True, blocks, f"block * {blocks} + other")
             .unionByName(dealt(data, False, query_blocks, f"other * {blocks} + block"))
             .repartitionById(blocks * query_blocks, F.col("pair")))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (pairs.mapInPandas(meet, "query_id long, vec_id long, score long")
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


ship_by_value(__name__)
