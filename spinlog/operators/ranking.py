"""Numbered top-k within groups that stays cheap when one group is huge.

``row_number() <= k`` over a window lets Spark insert a partial WindowGroupLimit before the shuffle, so
each map task forwards at most k rows per group and a hot group never lands whole on one reducer. That
rewrite only fires up to ``spark.sql.optimizer.windowGroupLimitThreshold``; above it, the rows are first
cut to k per (group, salt bucket) and then numbered per group, which is equally exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Salt buckets used to pre-cut groups when k is too large for the built-in group limit.
SALT_BUCKETS = 64


def _group_limit_threshold(df: DataFrame) -> int:
    value = df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold", "1000")
    return int(value)


def top_k(df: DataFrame, partition_by: list[str], order_by: list[Column], k: int | None,
          rank_col: str, salt_by: list[str] | None = None) -> DataFrame:
    """Add ``rank_col`` = row_number within ``partition_by`` by ``order_by`` and keep ranks <= k.

    ``order_by`` must be a total order within each group for the result to be deterministic. With
    ``k=None`` every row is numbered and kept. ``salt_by`` names columns spreading a group's rows over
    salt buckets when k exceeds the built-in limit threshold (default: all columns).
    """
    window = Window.partitionBy(*partition_by).orderBy(*order_by)
    if k is None:
        return df.withColumn(rank_col, F.row_number().over(window).cast("long"))
    if k > _group_limit_threshold(df):
        salt = F.pmod(F.xxhash64(*(salt_by or df.columns)), F.lit(SALT_BUCKETS))
        pre = Window.partitionBy(*partition_by, "_salt").orderBy(*order_by)
        df = (df.withColumn("_salt", salt)
              .withColumn("_pre_rank", F.row_number().over(pre))
              .where(F.col("_pre_rank") <= k)
              .drop("_salt", "_pre_rank"))
    return (df.withColumn(rank_col, F.row_number().over(window).cast("long"))
            .where(F.col(rank_col) <= k))


def number_all(df: DataFrame, group: list[str], coarse: list[Column], fine: list[Column], rank_col: str) -> DataFrame:
    """Number every row of each group by ``coarse``, then ``fine``, without sorting a whole group in one task.

    Rows with equal ``coarse`` values are numbered among themselves and moved up by the rows before them, which
    are counted per value. ``coarse`` is given in ascending order and holds no nulls.
    """
    keys = [f"_coarse{i}" for i in range(len(coarse))]
    df = df.withColumns(dict(zip(keys, coarse)))
    before = Window.partitionBy(*group).orderBy(*keys).rowsBetween(Window.unboundedPreceding, -1)
    starts = (df.groupBy(*group, *keys).agg(F.count("*").alias("_rows"))
              .withColumn("_start", F.coalesce(F.sum("_rows").over(before), F.lit(0))).drop("_rows"))
    position = F.row_number().over(Window.partitionBy(*group, *keys).orderBy(*fine))
    return (df.withColumn("_position", position).join(starts, [*group, *keys])
            .withColumn(rank_col, F.col("_start") + F.col("_position")).drop(*keys, "_position", "_start"))


def rank_band(df: DataFrame, partition_by: list[str], order_by: list[Column], offset: int, n: int,
              rank_col: str) -> DataFrame:
    """Ranks offset+1 .. offset+n of each group, renumbered from 1."""
    ranked = top_k(df, partition_by, order_by, offset + n, "_band_rank")
    return (ranked.where(F.col("_band_rank") > offset)
            .withColumn(rank_col, (F.col("_band_rank") - offset).cast("long"))
            .drop("_band_rank"))
