"""Listening analytics over the stored play history.

Plays are the fact table and can be enormous, with hot tracks and a hot library. Every report therefore
aggregates plays per (library, track[, period]) first, so joins to the track, album and artist
dimensions see one row per track rather than one per play, and only then rolls up further.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spinlog.functions.calendar import in_range, month_start
from spinlog.operators.ranking import number_all, top_k
from spinlog.sources.catalog import Catalog


def plays_per_track(play: DataFrame, by: list | None = None) -> DataFrame:
    """Play rows per (library_id, track_id, *by) with count, first and last play; null track ids kept."""
    return (play.groupBy("library_id", "track_id", *(by or []))
            .agg(F.count(F.lit(1)).alias("plays"), F.min("played_at").alias("first_played"),
                 F.max("played_at").alias("last_played")))


def plays_in_period(play: DataFrame, start, end) -> DataFrame:
    return play.where(in_range(F.col("played_at"), start, end))


def library_summary(catalog: Catalog) -> DataFrame:
    """One row per library found in any catalog table: sizes, plays, listening time, first/last play."""
    def sized(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy("library_id").agg(F.count(F.lit(1)).alias(name))

    per_track = plays_per_track(catalog.play)
    lengths = catalog.track.select("library_id", "track_id", "length")
    listened = (per_track.join(lengths, ["library_id", "track_id"])
                .groupBy("library_id").agg(F.sum(F.col("plays") * F.col("length")).alias("listened_ms")))
    plays = per_track.groupBy("library_id").agg(
        F.sum("plays").alias("plays"), F.min("first_played").alias("first_play"),
        F.max("last_played").alias("last_play"))
    out = sized(catalog.artist, "artists")
    for part in (sized(catalog.album, "albums"), sized(catalog.track, "tracks"), plays, listened):
        out = out.join(part, "library_id", "full_outer")
    return out.select(
        "library_id",
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("artists", "albums", "tracks", "plays", "listened_ms")],
        "first_play", "last_play")


def track_artist(catalog: Catalog) -> DataFrame:
    """Each track with its artist's name (inner join within the library)."""
    return (catalog.track.select("library_id", "track_id", "track_name", "artist_id")
            .join(catalog.artist.select("library_id", "artist_id", "artist_name"), ["library_id", "artist_id"]))


def artist_monthly_plays(catalog: Catalog) -> DataFrame:
    """Plays per (library, artist, month) and the artist's rank that month."""
    monthly = plays_per_track(catalog.play.withColumn("month", month_start(F.col("played_at"))), ["month"])
    per_artist = (monthly.join(track_artist(catalog), ["library_id", "track_id"])
                  .groupBy("library_id", "artist_name", "month").agg(F.sum("plays").alias("plays")))
    order = Window.partitionBy("library_id", "month").orderBy(F.col("plays").desc(), F.col("artist_name").asc())
    return per_artist.withColumn("rank", F.row_number().over(order).cast("long"))


def artist_rank_changes(catalog: Catalog) -> DataFrame:
    """Each artist's monthly rank against its rank in the previous calendar month."""
    ranks = artist_monthly_plays(catalog).select("library_id", "artist_name", "month", "rank")
    previous = ranks.select("library_id", "artist_name", F.add_months("month", 1).alias("month"),
                            F.col("rank").alias("prev_rank"))
    return (ranks.join(previous, ["library_id", "artist_name", "month"], "left")
            .withColumn("change", F.col("prev_rank") - F.col("rank")))


def top_albums(catalog: Catalog, n: int = 10) -> DataFrame:
    """Each library's ``n`` most played albums; tracks_played counts its distinct played tracks."""
    per_track = plays_per_track(catalog.play.where(F.col("track_id").isNotNull()))
    per_album = (per_track.join(catalog.track.select("library_id", "track_id", "album_id"), ["library_id", "track_id"])
                 .groupBy("library_id", "album_id")
                 .agg(F.sum("plays").alias("plays"), F.count(F.lit(1)).alias("tracks_played"))
                 .join(catalog.album.select("library_id", "album_id", "album_name"), ["library_id", "album_id"]))
    return top_k(per_album, ["library_id"], [F.col("plays").desc(), F.col("album_id").asc()], n, "rank")


def never_played_tracks(catalog: Catalog) -> DataFrame:
    played = catalog.play.where(F.col("track_id").isNotNull()).select("track_id")
    return catalog.track.join(played, "track_id", "left_anti")


def play_count_reconciliation(catalog: Catalog) -> DataFrame:
    """Each track's reported play count against the plays its history holds."""
    history = catalog.play.where(F.col("track_id").isNotNull()).groupBy("track_id").agg(
        F.count(F.lit(1)).alias("history_plays"))
    return (catalog.track.select("track_id", "library_id", "play_count")
            .join(history, "track_id", "left")
            .withColumn("history_plays", F.coalesce("history_plays", F.lit(0)).cast("long"))
            .withColumn("gap", F.col("play_count").cast("long") - F.col("history_plays")))


def listening_streaks(play: DataFrame) -> DataFrame:
    """Each library's longest run of consecutive play days; ties go to the earliest start.

    Plays are first reduced to distinct (library, day), so each library's window holds at most one row
    per calendar day of its history.
    """
    days = play.select("library_id", F.to_date("played_at").alias("day")).distinct()
    order = Window.partitionBy("library_id").orderBy("day")
    islands = (days.withColumn("island", F.date_sub("day", F.row_number().over(order).cast("int")))
               .groupBy("library_id", "island")
               .agg(F.count(F.lit(1)).alias("streak_days"), F.min("day").alias("streak_start")))
    best = top_k(islands, ["library_id"], [F.col("streak_days").desc(), F.col("streak_start").asc()], 1, "_pick")
    return best.select("library_id", "streak_days", "streak_start")


def hourly_listening(play: DataFrame) -> DataFrame:
    """Plays by (library, weekday 1=Monday..7=Sunday, hour) of the stored wall time."""
    return (play.groupBy("library_id", (F.weekday("played_at") + 1).alias("weekday"),
                         F.hour("played_at").alias("hour"))
            .agg(F.count(F.lit(1)).alias("plays")))


def library_growth(track: DataFrame) -> DataFrame:
    """Tracks added per month and the running total per library."""
    monthly = (track.where(F.col("date_added").isNotNull())
               .groupBy("library_id", month_start(F.col("date_added")).alias("month"))
               .agg(F.count(F.lit(1)).alias("added")))
    running = (Window.partitionBy("library_id").orderBy("month")
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return monthly.withColumn("total", F.sum("added").over(running).cast("long"))


def cross_library_top_tracks(catalog: Catalog, n: int = 100) -> DataFrame:
    """The ``n`` (artist, title) groups with most plays over all libraries."""
    per_track = plays_per_track(catalog.play.where(F.col("track_id").isNotNull()))
    groups = (per_track.join(track_artist(catalog), ["library_id", "track_id"])
              .groupBy("artist_name", "track_name")
              .agg(F.sum("plays").alias("plays"), F.countDistinct("library_id").alias("libraries")))
    return groups.orderBy(F.col("plays").desc(), "artist_name", "track_name").limit(n)


def monthly_play_counts(play: DataFrame) -> DataFrame:
    return (play.groupBy("library_id", "track_id", month_start(F.col("played_at")).alias("month"))
            .agg(F.count(F.lit(1)).alias("plays")))


def play_details(catalog: Catalog) -> DataFrame:
    """Each play with its track, album and artist; the dimensions are joined first, then plays once."""
    dims = (catalog.track.select("library_id", "track_id", "itunes_id", "track_name", "album_id", "artist_id")
            .join(catalog.artist.select("library_id", "artist_id", "artist_name"), ["library_id", "artist_id"])
            .join(catalog.album.select("library_id", "album_id", "artist_id", "album_name", "release_year"),
                  ["library_id", "album_id", "artist_id"]))
    return (catalog.play.where(F.col("track_id").isNotNull())
            .join(dims, ["library_id", "track_id"])
            .select("play_id", "library_id", "played_at", "itunes_id", "track_name", "album_name",
                    "release_year", "artist_name"))


def listening_by(catalog: Catalog, period: str) -> DataFrame:
    """Plays, distinct tracks and listened milliseconds per (library, period of played_at)."""
    bucket = F.to_date("played_at") if period == "day" else month_start(F.col("played_at"))
    per_track = plays_per_track(catalog.play.withColumn(period, bucket), [period])
    lengths = catalog.track.select("library_id", "track_id", "length")
    return (per_track.join(lengths, ["library_id", "track_id"], "left")
            .groupBy("library_id", period)
            .agg(F.sum("plays").alias("plays"), F.count("track_id").alias("tracks"),
                 F.coalesce(F.sum(F.col("plays") * F.col("length")), F.lit(0)).cast("long").alias("listened_ms")))


def artist_discovery(catalog: Catalog) -> DataFrame:
    per_track = plays_per_track(catalog.play.where(F.col("track_id").isNotNull()))
    return (per_track.join(track_artist(catalog), ["library_id", "track_id"])
            .groupBy("library_id", "artist_name")
            .agg(F.min("first_played").alias("first_played"), F.max("last_played").alias("last_played"),
                 F.sum("plays").alias("plays")))


def album_completion(catalog: Catalog) -> DataFrame:
    """Share of each album's tracks that have at least one play."""
    played = catalog.play.where(F.col("track_id").isNotNull()).select("track_id").distinct() \
        .withColumn("played", F.lit(1))
    per_album = (catalog.track.select("library_id", "track_id", "album_id")
                 .join(played, "track_id", "left")
                 .groupBy("library_id", "album_id")
                 .agg(F.count(F.lit(1)).alias("tracks"), F.count("played").alias("tracks_played")))
    return (per_album.join(catalog.album.select("library_id", "album_id", "album_name"), ["library_id", "album_id"])
            .withColumn("completion", F.col("tracks_played") / F.col("tracks")))


def forgotten_favourites(catalog: Catalog, min_plays: int = 5, quiet_days: int = 180) -> DataFrame:
    """Tracks played ``min_plays`` times or more, but not in the last ``quiet_days`` before the library's last play."""
    per_track = plays_per_track(catalog.play)
    ends = per_track.groupBy("library_id").agg(F.max("last_played").alias("end"))
    quiet_since = F.col("end") - F.make_dt_interval(hours=F.lit(24 * quiet_days))
    tracks = catalog.track.select("library_id", "track_id", "itunes_id", "track_name")
    found = (per_track.where(F.col("plays") >= min_plays).join(tracks, ["library_id", "track_id"])
             .join(ends, "library_id").where(F.col("last_played") < quiet_since))
    # Persistent ids are random, so their first characters split equally played tracks evenly.
    coarse = [-F.col("plays"), F.coalesce(F.substring("itunes_id", 1, 2), F.lit(""))]
    return number_all(found, ["library_id"], coarse, [F.asc("itunes_id"), F.asc("track_id")], "row_number").select(
        "library_id", "row_number", "itunes_id", "track_name", "plays", F.col("last_played").alias("last_play"))
