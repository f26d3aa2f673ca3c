"""Landed snapshot rows: de-duplication, the music filter, snapshot validity and staging.

A snapshot is ``(library_id, snapshot_ts)``. The same snapshot may land several times, so rows that
differ only in ``landed_at`` and ``source_file`` count once. Each row carries its tags as an ordered
array of ``(tag, value)`` text pairs; a tag's value is that of its first element with exactly that name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spinlog.functions.text import slug
from spinlog.session import materialize

SNAPSHOT_KEY = ["library_id", "snapshot_ts"]
ROW_COLUMNS = ["library_id", "snapshot_ts", "track_key", "tags"]

# Location fragment that marks an audiobook; matched literally and case-sensitively.
AUDIOBOOK_MARK = "iTunes%20Media/Audiobooks"

# Music filter reasons, in the order they are tested; the first that applies wins.
FILTER_REASONS = ["podcast", "music_video", "missing_tags", "audiobook", "kept"]

# Staging columns and the tags they hold, as text: merge fields first, then export-only fields.
STAGING_TAGS = {
    "persistent_id": "Persistent ID",
    "track_id": "Track ID",
    "name": "Name",
    "artist": "Artist",
    "album": "Album",
    "year": "Year",
    "total_time": "Total Time",
    "track_number": "Track Number",
    "play_count": "Play Count",
    "play_date_utc": "Play Date UTC",
    "date_added": "Date Added",
    "bpm": "BPM",
    "loved": "Loved",
    "location": "Location",
}
EXPORT_TAGS = {
    "album_artist": "Album Artist",
    "grouping": "Grouping",
    "genre": "Genre",
    "size": "Size",
    "bit_rate": "Bit Rate",
    "sample_rate": "Sample Rate",
    "comments": "Comments",
    "compilation": "Compilation",
    "play_date": "Play Date",
}


def tag(name: str, tags: str = "tags") -> Column:
    """Value of the first element of ``tags`` named exactly ``name``; null when there is none."""
    arr = F.col(tags)
    position = F.array_position(arr.getField("tag"), F.lit(name)).cast("int")
    return F.get(arr.getField("value"), position - 1)


def has_tag(name: str, tags: str = "tags") -> Column:
    """True when some element of ``tags`` is named exactly ``name``, whatever its value."""
    return F.array_contains(F.col(tags).getField("tag"), F.lit(name))


def filter_reason(tags: str = "tags") -> Column:
    """Why the music filter drops a track, or ``kept``; reasons are tested in FILTER_REASONS order."""
    location = tag("Location", tags)
    return (F.when(F.coalesce(tag("Podcast", tags) == "true", F.lit(False)), F.lit("podcast"))
            .when(has_tag("Music Video", tags), F.lit("music_video"))
            .when(~(has_tag("Artist", tags) & has_tag("Album", tags) & has_tag("Year", tags)), F.lit("missing_tags"))
            .when(F.coalesce(location.contains(AUDIOBOOK_MARK), F.lit(False)), F.lit("audiobook"))
            .otherwise(F.lit("kept")))


def is_kept(tags: str = "tags") -> Column:
    return filter_reason(tags) == "kept"


def distinct_rows(snapshots: DataFrame) -> DataFrame:
    """One row per distinct (library_id, snapshot_ts, track_key, tags): repeated deliveries count once."""
    return snapshots.select(*ROW_COLUMNS).dropDuplicates()


def kept_rows(snapshots: DataFrame) -> DataFrame:
    """Distinct rows that pass the music filter."""
    return distinct_rows(snapshots).where(is_kept())


def snapshot_status(snapshots: DataFrame) -> DataFrame:
    """One row per snapshot with ``valid``: no Persistent ID is carried by two different kept rows.

    A snapshot with no kept rows is valid (and stages nothing). The result has one row per snapshot, so
    it stays small next to the track rows it is later joined with.
    """
    # Digests stand in for the tags, which need not be shuffled to tell rows apart. An id whose kept rows all have
    # one digest is on one row, however often that was delivered. Other rows have no digest, but name their snapshot.
    rows = snapshots.select(*SNAPSHOT_KEY, tag("Persistent ID").alias("persistent_id"),
                            F.when(is_kept(), F.xxhash64("track_key", "tags")).alias("row"))
    ids = rows.groupBy(*SNAPSHOT_KEY, "persistent_id").agg(F.min("row").alias("first"), F.max("row").alias("last"))
    once = F.col("persistent_id").isNull() | F.col("first").eqNullSafe(F.col("last"))
    return ids.groupBy(*SNAPSHOT_KEY).agg(F.bool_and(once).alias("valid"))


def valid_snapshots(snapshots: DataFrame) -> DataFrame:
    return snapshot_status(snapshots).where("valid").select(*SNAPSHOT_KEY)


def rejected_snapshots(snapshots: DataFrame) -> DataFrame:
    """Snapshots that cannot be staged because a Persistent ID repeats among their kept rows."""
    return snapshot_status(snapshots).where(~F.col("valid")).select(*SNAPSHOT_KEY)


def latest_valid_snapshots(snapshots: DataFrame) -> DataFrame:
    """Each library's valid snapshot with the greatest snapshot_ts."""
    return valid_snapshots(snapshots).groupBy("library_id").agg(F.max("snapshot_ts").alias("snapshot_ts"))


def latest_kept_rows(snapshots: DataFrame) -> DataFrame:
    """Kept distinct rows of each library's latest valid snapshot (the staging rows, tags untouched).

    The list of these snapshots is written first. Spark then knows how small it is and sends it to the rows, so that
    the tags of older snapshots never move.
    """
    latest = materialize(latest_valid_snapshots(snapshots), "latest_snapshots")
    return kept_rows(snapshots.join(latest, SNAPSHOT_KEY, "left_semi"))


def valid_kept_rows(snapshots: DataFrame) -> DataFrame:
    """Kept distinct rows of every valid snapshot."""
    return kept_rows(snapshots.join(valid_snapshots(snapshots), SNAPSHOT_KEY, "left_semi"))


def with_tag_columns(rows: DataFrame, columns: dict[str, str], keep: list[str] | None = None) -> DataFrame:
    """Project rows to ``keep`` plus one text column per tag in ``columns`` (column name → tag name)."""
    keep = keep if keep is not None else ["library_id", "snapshot_ts"]
    return rows.select(*keep, *[tag(t).alias(c) for c, t in columns.items()])


def staging(snapshots: DataFrame, export_fields: bool = False) -> DataFrame:
    """Staging: one text row per kept track of each library's latest valid snapshot."""
    columns = dict(STAGING_TAGS)
    if export_fields:
        columns.update(EXPORT_TAGS)
    return with_tag_columns(latest_kept_rows(snapshots), columns)


def full_staging(snapshots: DataFrame) -> DataFrame:
    """Staging with every tag that its rows carry, each as a text column under its slugged name.

    Tags whose slugs are equal share a column, which takes the first one present. The set of tag names
    is the player's vocabulary, so it is read to Spark's driver to name the columns.
    """
    rows = materialize(latest_kept_rows(snapshots).select(*SNAPSHOT_KEY, "tags"), "staged")
    names = (rows.select(F.explode(F.col("tags").getField("tag")).alias("tag")).distinct()
             .select("tag", slug(F.col("tag")).alias("name")).orderBy("tag").collect())
    columns: dict[str, list[str]] = {c: [] for c in ("persistent_id", *EXPORT_TAGS, *STAGING_TAGS)}
    for row in names:
        if row["name"] not in SNAPSHOT_KEY:
            columns.setdefault(row["name"], []).append(row["tag"])
    return rows.select(*SNAPSHOT_KEY, *[F.coalesce(*map(tag, tags), F.lit(None).cast("string")).alias(name)
                                        for name, tags in columns.items()])


def publish_staging(staged: DataFrame, rejected: DataFrame, root: str) -> None:
    """Write staging partitioned by library, replacing only the libraries present in ``staged``.

    Dynamic partition overwrite leaves every other library's staging untouched, so libraries can be
    re-staged independently. A large library is split over several tasks. Rejected snapshots are appended to a report beside the staging data.
    """
    (staged.hint("rebalance", "library_id").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("library_id").parquet(f"{root}/staging"))
    rejected.write.mode("append").parquet(f"{root}/rejected")
