"""Play history: every last-played time the snapshots ever showed, and appends to the stored history.

A snapshot records only each track's latest play, so the history is the set of distinct
(track, last-played) observations across snapshots. Late, repeated or out-of-order snapshots add
nothing new, which makes the rebuild a plain de-duplicating aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spinlog.functions.text import as_timestamp
from spinlog.sources import snapshots as S

HISTORY_KEY = ["library_id", "persistent_id", "played_at"]


def observations(rows: DataFrame) -> DataFrame:
    """(library_id, persistent_id, played_at, snapshot_ts) of kept rows showing a last-played time."""
    return (rows.select("library_id", "snapshot_ts", S.tag("Persistent ID").alias("persistent_id"),
                        as_timestamp(S.tag("Play Date UTC")).alias("played_at"))
            .where(F.col("persistent_id").isNotNull() & F.col("played_at").isNotNull()))


def rebuild(snapshots: DataFrame) -> DataFrame:
    """One row per distinct (library, persistent id, played_at) over valid snapshots, with first_seen."""
    return (observations(S.valid_kept_rows(snapshots))
            .groupBy(*HISTORY_KEY).agg(F.min("snapshot_ts").alias("first_seen")))
