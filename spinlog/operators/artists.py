"""Artists across libraries: several spellings of one artist, and artists that the same libraries play."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spinlog.operators.ranking import top_k
from spinlog.session import materialize, ship_by_value
from spinlog.sources.catalog import Catalog

ship_by_value(__name__)


def _plain_spellings(names: pd.Series) -> pd.Series:
    return names.map(lambda n: unicodedata.normalize("NFC", n).lower().strip(), na_action="ignore")


def spelling_merge(catalog: Catalog) -> DataFrame:
    """Each artist row with the row its library should use for all spellings of that artist.

    Names are one artist's when they differ only in case, in how accents are encoded or in white space at the
    ends. The spelling with most tracks stands for all (ties: the smallest id). A null name matches only nulls.
    """
    # Spark has no function for Unicode normal forms, so names go through Python in Arrow batches.
    spelling = F.pandas_udf(_plain_spellings, "string")("artist_name")
    plays = catalog.play.groupBy("track_id").agg(F.count("*").alias("plays"))
    sizes = (catalog.track.select("track_id", "artist_id").join(plays, "track_id", "left").groupBy("artist_id")
             .agg(F.count("*").alias("tracks"), F.sum(F.coalesce("plays", F.lit(0))).alias("plays")))
    artists = catalog.artist.join(sizes, "artist_id", "left").na.fill(0, ["tracks", "plays"])
    artists = materialize(artists.withColumn("spelling", spelling), "spellings")
    groups = artists.groupBy("library_id", "spelling").agg(
        F.max_by(F.struct("artist_id", "artist_name"), F.struct("tracks", -F.col("artist_id"))).alias("merged"),
        F.count("*").alias("spellings"), F.sum("tracks").alias("tracks"), F.sum("plays").alias("plays")).alias("g")
    same = F.col("a.library_id").eqNullSafe(F.col("g.library_id")) & F.col("a.spelling").eqNullSafe(F.col("g.spelling"))
    return artists.alias("a").join(groups, same).select(
        "a.artist_id", "a.library_id", "a.artist_name", F.col("merged.artist_id").alias("merged_id"),
        F.col("merged.artist_name").alias("merged_name"), "spellings", "g.tracks", "g.plays")


def similar_artists(catalog: Catalog, k: int = 10, min_shared: int = 2) -> DataFrame:
    """For each artist, the ``k`` others whose listeners overlap most: libraries playing both over playing either.

    Two artists that share ``min_shared`` libraries share at least one outside any ``min_shared - 1`` of them.
    So the libraries with most artists never form pairs; whether both artists occur there is looked up after.
    """
    heard = (catalog.play.select("library_id", "track_id").distinct()
             .join(catalog.track.select("track_id", "artist_id"), "track_id").select("library_id", "artist_id").distinct()
             .join(catalog.artist.select("artist_id", "artist_name"), "artist_id")
             .select("library_id", "artist_name").distinct())
    heard = materialize(heard, "heard")
    widest = [r["library_id"] for r in heard.groupBy("library_id").count().orderBy(F.desc("count"), "library_id")
              .limit(min_shared - 1).collect()]
    in_widest = F.col("library_id").isin(widest)
    artists = (heard.groupBy("artist_name").agg(F.count("*").alias("libraries"),
                                                F.collect_set(F.when(in_widest, F.col("library_id"))).alias("widest"))
               .where(F.col("libraries") >= min_shared))
    rest = heard.where(~in_widest).join(artists, "artist_name", "left_semi")
    pairs = (rest.withColumnRenamed("artist_name", "a").join(rest.withColumnRenamed("artist_name", "b"), "library_id")
             .where("a < b").groupBy("a", "b").agg(F.count("*").alias("n")))
    shared = F.col("n") + F.size(F.array_intersect("widest_a", "widest_b"))
    for side in ("a", "b"):
        pairs = pairs.join(artists.toDF(side, f"libraries_{side}", f"widest_{side}"), side)
    pairs = (pairs.withColumn("shared", shared).where(F.col("shared") >= min_shared)
             .withColumn("similarity", F.col("shared") / (F.col("libraries_a") + F.col("libraries_b") - F.col("shared"))))
    both = F.explode(F.array(F.struct(F.col("a").alias("artist_name"), F.col("b").alias("similar_artist")),
                             F.struct(F.col("b").alias("artist_name"), F.col("a").alias("similar_artist"))))
    links = pairs.select(both.alias("link"), "shared", "similarity").select("link.*", "shared", "similarity")
    order = [F.desc("similarity"), F.desc("shared"), F.asc("similar_artist")]
    return top_k(links, ["artist_name"], order, k, "rank").select("artist_name", "rank", "similar_artist", "shared",
                                                                  "similarity")
