"""How likely each stored track is to be loved, learned from listening history with Spark ML.

Features are per-track aggregates of the play history (computed with one partial aggregate per
track), made relative to each library's own catalog date so libraries of different ages compare:
track length, lifetime and recorded plays, recency of the last play, age in the library, months with plays and the
share of plays in the last 90 days. A logistic regression fits ``loved`` on them; its probability is
the score. Training and scoring are distributed ML pipeline stages.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.ml.functions import vector_to_array

from spinlog.sources.catalog import Catalog

FEATURES = ["log_play_count", "log_history_plays", "days_since_played", "days_in_library", "months_played",
            "recent_share", "log_length"]


def track_features(catalog: Catalog) -> DataFrame:
    """One row per track with the FEATURES columns and the ``loved`` label."""
    c = F.col
    as_of = catalog.play.groupBy("library_id").agg(F.max("played_at").alias("as_of"))
    plays = catalog.play.where(c("track_id").isNotNull()).join(as_of, "library_id")
    per_track = plays.groupBy("library_id", "track_id").agg(
        F.count(F.lit(1)).alias("history_plays"),
        F.max("played_at").alias("last_play"),
        F.countDistinct(F.trunc(F.to_date("played_at"), "month")).alias("months_played"),
        F.sum(F.when(F.datediff(c("as_of"), c("played_at")) <= 90, 1).otherwise(0)).alias("recent_plays"))
    tracks = (catalog.track.select("track_id", "library_id", "itunes_id", "play_count", "date_added", "loved",
                                   "length")
              .join(as_of, "library_id", "left")
              .join(per_track, ["library_id", "track_id"], "left"))
    def days(a, b):
        return F.coalesce(F.datediff(a, b).cast("double"), F.lit(3650.0))

    return tracks.select(
        "track_id", "library_id", "itunes_id", c("loved").cast("double").alias("label"),
        F.log1p(F.coalesce(c("play_count"), F.lit(0))).alias("log_play_count"),
        F.log1p(F.coalesce(c("history_plays"), F.lit(0))).alias("log_history_plays"),
        days(c("as_of"), c("last_play")).alias("days_since_played"),
        days(c("as_of"), c("date_added")).alias("days_in_library"),
        F.coalesce(c("months_played"), F.lit(0)).cast("double").alias("months_played"),
        F.coalesce(c("recent_plays") / c("history_plays"), F.lit(0.0)).alias("recent_share"),
        F.log1p(F.coalesce(c("length"), F.lit(0))).alias("log_length"))


def propensity_model(features: DataFrame):
    """Fit scaler + logistic regression on labelled feature rows; returns the fitted pipeline."""
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01),
    ])
    return pipeline.fit(features.where(F.col("label").isNotNull()))


def score(model, features: DataFrame) -> DataFrame:
    scored = model.transform(features)
    return scored.select("track_id", "library_id", "itunes_id", F.col("label").cast("boolean").alias("loved"),
                         vector_to_array("probability")[1].alias("score"))


def loved_propensity(catalog: Catalog) -> DataFrame:
    features = track_features(catalog).cache()
    return score(propensity_model(features), features)
