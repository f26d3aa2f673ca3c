"""Bounded-memory summaries: heavy hitters, distinct counts and quantiles.

Heavy hitters use the Misra-Gries summary, which is mergeable: each partition keeps at most ``k``
weighted counters, the partition summaries are summed by key in one small shuffle, and a final prune
keeps ``k``. Every estimate undercounts its true weight by at most ``total / (k + 1)``.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spinlog.functions.calendar import month_start
from spinlog.operators.listening import plays_per_track, track_artist
from spinlog.session import ship_by_value
from spinlog.sources.catalog import Catalog

ship_by_value(__name__)

# Counters kept per summary; 1000 bounds the undercount below total/1000.
HEAVY_HITTER_COUNTERS = 1000
_TOTAL_KEY = "__total__"


def _prune(counts: pd.Series, k: int) -> pd.Series:
    """Subtract the (k+1)-th largest counter from all and drop those left at or below zero."""
    if len(counts) <= k:
        return counts
    cut = counts.nlargest(k + 1).iloc[-1]
    counts = counts - cut
    return counts[counts > 0]


def _summarise(keys: list[str], weight: str, k: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        summary = pd.Series(dtype="int64")
        total = 0
        for pdf in batches:
            if pdf.empty:
                continue
            grouped = pdf.groupby(keys, sort=False)[weight].sum()
            total += int(grouped.sum())
            if len(summary):
                grouped = pd.concat([summary, grouped]).groupby(level=list(range(len(keys)))).sum()
            summary = _prune(grouped, k)
        out = summary.reset_index()
        out.columns = [*keys, "weight"]
        out["is_total"] = False
        total_row = {**{c: _TOTAL_KEY for c in keys}, "weight": total, "is_total": True}
        yield pd.concat([out, pd.DataFrame([total_row])], ignore_index=True)
    return run


def heavy_hitters(items: DataFrame, keys: list[str], weight: str, k: int = HEAVY_HITTER_COUNTERS) -> DataFrame:
    """Misra-Gries estimates of the heaviest ``keys`` groups, with ``total`` the overall weight.

    ``items`` has string ``keys`` columns and an integral ``weight``. Returns at most ``k`` rows of
    ``keys``, ``estimate`` and ``total``.
    """
    schema = T.StructType([*[T.StructField(c, T.StringType()) for c in keys],
                           T.StructField("weight", T.LongType()), T.StructField("is_total", T.BooleanType())])
    partial = items.select(*keys, F.col(weight).cast("long").alias(weight)).mapInPandas(
        _summarise(keys, weight, k), schema)
    merged = partial.groupBy(*keys, "is_total").agg(F.sum("weight").alias("weight"))
    everything = Window.partitionBy(F.lit(0))
    ranked = Window.partitionBy(F.lit(0)).orderBy(F.col("weight").desc())
    # Only the k largest can outlive the cut, so the windows below see k + 1 rows at most.
    counters = merged.where(~F.col("is_total")).orderBy(F.desc("weight")).limit(k + 1)
    total = merged.where("is_total").select(F.col("weight").alias("total"))
    cut = (counters.withColumn("_pos", F.row_number().over(ranked))
           .withColumn("_cut", F.max(F.when(F.col("_pos") == k + 1, F.col("weight"))).over(everything)))
    estimates = (cut.withColumn("estimate", F.col("weight") - F.coalesce("_cut", F.lit(0)))
                 .where(F.col("estimate") > 0).select(*keys, "estimate"))
    return _attach_total(estimates, total)


def _attach_total(estimates: DataFrame, total: DataFrame) -> DataFrame:
    """Attach the single-row total to every estimate through a constant join key."""
    return (estimates.withColumn("_one", F.lit(1))
            .join(total.withColumn("_one", F.lit(1)), "_one").drop("_one"))


def approx_global_top_tracks(catalog: Catalog, n: int = 100, k: int = HEAVY_HITTER_COUNTERS) -> DataFrame:
    """At most ``n`` (artist, title) groups whose estimated plays reach 1% of all joined plays."""
    per_track = plays_per_track(catalog.play.where(F.col("track_id").isNotNull()))
    items = (per_track.join(track_artist(catalog), ["library_id", "track_id"])
             .select("artist_name", "track_name", "plays"))
    hitters = heavy_hitters(items, ["artist_name", "track_name"], "plays", k)
    return (hitters.where(F.col("estimate") * 100 >= F.col("total"))
            .orderBy(F.col("estimate").desc(), "artist_name", "track_name").limit(n)
            .select("artist_name", "track_name", F.col("estimate").alias("plays")))


def approx_distinct_tracks_monthly(play: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct non-null tracks per (library, month)."""
    return (play.groupBy("library_id", month_start(F.col("played_at")).alias("month"))
            .agg(F.approx_count_distinct("track_id", rsd).alias("distinct_tracks")))


PERCENTILES = [0.5, 0.9, 0.99]


def play_count_percentiles(track: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate play-count quantiles per library (rank error at most 1/accuracy of the count)."""
    qs = F.array(*[F.lit(q) for q in PERCENTILES])
    per_library = track.groupBy("library_id").agg(
        F.percentile_approx("play_count", qs, accuracy).alias("values"))
    return (per_library.select("library_id", F.posexplode("values").alias("i", "value"))
            .select("library_id", qs[F.col("i")].alias("q"), F.col("value").cast("int").alias("value")))
