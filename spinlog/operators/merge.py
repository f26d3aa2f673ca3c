"""Incremental merge of staged snapshots into the catalog, as pure functions from old tables to new.

Order matters and mirrors an import: artists, then albums, then updates of matched tracks, then inserts
of unseen tracks, then one play per track at its last-played time. Every join is an equi-join keyed by
``library_id`` plus ids or names, so libraries merge in parallel and never affect each other. Disjunctive
matches ("same persistent id OR same natural key") are split into two equi-joins, never a nested loop.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spinlog.functions import text as X
from spinlog.operators.ranking import top_k
from spinlog.session import materialize as materialize_df
from spinlog.sources.catalog import ALBUM_SCHEMA, ARTIST_SCHEMA, PLAY_SCHEMA, TRACK_SCHEMA, Catalog

NATURAL_KEY = ["track_name", "album_name", "artist_name", "track_number"]

# Largest positive bigint; surrogate ids are non-negative 63-bit hashes.
_ID_MASK = 0x7FFFFFFFFFFFFFFF


def staged_tracks(staged: DataFrame) -> DataFrame:
    """Staging text typed for merging: names as text, numbers cast, the documented defaults applied."""
    c = F.col
    return staged.select(
        "library_id", "snapshot_ts", "persistent_id",
        c("name").alias("track_name"), c("album").alias("album_name"), c("artist").alias("artist_name"),
        X.as_int(c("year")).alias("year"),
        X.as_long(c("total_time")).alias("length"),
        F.coalesce(X.as_int(c("play_count")), F.lit(0)).alias("play_count"),
        X.as_timestamp(c("play_date_utc")).alias("last_played"),
        X.as_timestamp(c("date_added")).alias("date_added"),
        F.coalesce(X.as_int(c("track_number")), F.lit(1)).alias("track_number"),
        X.as_int(c("bpm")).alias("bpm"),
        F.coalesce(X.as_boolean(c("loved")), F.lit(False)).alias("loved"),
    )


def surrogate_id(table: str, *key: Column, attempt: int = 0) -> Column:
    """A stable non-negative bigint for a natural key (``attempt`` re-seeds after a collision)."""
    return F.xxhash64(F.lit(table), F.lit(attempt), *key).bitwiseAND(F.lit(_ID_MASK))


def assign_ids(new_rows: DataFrame, table: str, key: list[str], id_col: str, stored_ids: DataFrame) -> DataFrame:
    """Give ``new_rows`` ids that collide neither with ``stored_ids`` (an ``id_col`` column) nor each other.

    Ids are hashes of the natural key, so the same input always gets the same id. Stored ids are only probed with
    the new ones: they are never sorted or grouped, and a few new ids are sent to where the stored ones lie. A new
    row whose first hash is taken is re-hashed with a second seed. A second collision of 63-bit hashes is vanishingly
    rare, and the unique-key check that guards every publish would still catch it. The new rows are written first,
    as they are read twice.
    """
    keys = [F.col(k) for k in key]
    first = materialize_df(new_rows.withColumn(id_col, surrogate_id(table, *keys)), "new_rows")
    ids = first.select(id_col)
    taken = (stored_ids.select(id_col).join(ids, id_col, "left_semi")
             .unionByName(ids.groupBy(id_col).count().where("count > 1").select(id_col)).distinct())
    return (first.join(taken.withColumn("_taken", F.lit(True)), id_col, "left")
            .withColumn(id_col, F.when(F.col("_taken"), surrogate_id(table, *keys, attempt=1)).otherwise(F.col(id_col)))
            .drop("_taken"))


def named_albums(catalog: Catalog) -> DataFrame:
    """Stored albums with their artist's name."""
    return catalog.album.join(catalog.artist.select("library_id", "artist_id", "artist_name"),
                              ["library_id", "artist_id"], "left")


def named_tracks(catalog: Catalog) -> DataFrame:
    """Stored tracks with album and artist names (null when the referenced row is missing)."""
    return (catalog.track
            .join(catalog.album.select("library_id", "album_id", "album_name"), ["library_id", "album_id"], "left")
            .join(catalog.artist.select("library_id", "artist_id", "artist_name"), ["library_id", "artist_id"], "left"))


# -- artists and albums -------------------------------------------------------------------------------

def new_artists(artist: DataFrame, staged: DataFrame) -> DataFrame:
    """Distinct staged artist names with no stored artist of exactly that name in the library."""
    names = staged.where(F.col("artist").isNotNull()).select("library_id", F.col("artist").alias("artist_name")).distinct()
    return names.join(artist.select("library_id", "artist_name"), ["library_id", "artist_name"], "left_anti")


def merge_artists(artist: DataFrame, staged: DataFrame) -> DataFrame:
    """Stored artists unchanged plus the new ones, with ``is_new``."""
    added = assign_ids(new_artists(artist, staged), "artist", ["library_id", "artist_name"], "artist_id", artist)
    return (artist.select("artist_id", "library_id", "artist_name", F.lit(False).alias("is_new"))
            .unionByName(added.select("artist_id", "library_id", "artist_name", F.lit(True).alias("is_new"))))


def candidate_albums(staged: DataFrame) -> DataFrame:
    """(album, artist) pairs of staged rows with Album and Year, release year = greatest integer Year."""
    return (staged.where(F.col("album").isNotNull() & F.col("year").isNotNull())
            .groupBy("library_id", F.col("album").alias("album_name"), F.col("artist").alias("artist_name"))
            .agg(F.max(X.as_int(F.col("year"))).alias("release_year")))


def merge_albums(album: DataFrame, artist: DataFrame, staged: DataFrame) -> DataFrame:
    """Stored albums (year never revised) plus unseen (album, artist) pairs, with names and ``is_new``.

    ``artist`` must already hold every staged artist (the result of ``merge_artists``).
    """
    stored = album.join(artist.select("library_id", "artist_id", "artist_name"), ["library_id", "artist_id"], "left")
    fresh = candidate_albums(staged).join(stored.select("library_id", "album_name", "artist_name"),
                                          ["library_id", "album_name", "artist_name"], "left_anti")
    fresh = fresh.join(artist.select("library_id", "artist_id", "artist_name"), ["library_id", "artist_name"])
    fresh = assign_ids(fresh, "album", ["library_id", "album_name", "artist_name"], "album_id", album)
    cols = ["album_id", "library_id", "album_name", "artist_id", "artist_name", "release_year"]
    return (stored.select(*cols, F.lit(False).alias("is_new"))
            .unionByName(fresh.select(*cols, F.lit(True).alias("is_new"))))


def album_years(merged_albums: DataFrame) -> DataFrame:
    return merged_albums.select("library_id", "album_name", "artist_name", "album_id", "artist_id", "release_year")


# -- tracks ---------------------------------------------------------------------------------------------

def _best_first() -> list:
    return [F.col("play_count").desc(), F.col("persistent_id").asc()]


def match_tracks(catalog: Catalog, staged: DataFrame) -> DataFrame:
    """Each staged row's stored track: by persistent id, else by natural key, else none.

    No stored track is matched twice. Stored tracks can share a natural key, as it names albums and artists but does
    not identify them. Those left unmatched by id are numbered by id, the staged rows of the key by plays (then the
    smaller persistent id), and equal numbers match. A null in the key never matches.
    """
    rows = staged_tracks(staged)
    stored = named_tracks(catalog).select("library_id", "track_id", "itunes_id", *NATURAL_KEY)
    by_id = (rows.select("library_id", "persistent_id")
             .join(stored.select("library_id", F.col("itunes_id").alias("persistent_id"), "track_id"),
                   ["library_id", "persistent_id"])
             .withColumn("match", F.lit("id")))
    key = ["library_id", *NATURAL_KEY]
    free = stored.join(by_id.select("library_id", "track_id"), ["library_id", "track_id"], "left_anti")
    # A library's key is repeated within one snapshot at most, so these groups stay small.
    free = free.withColumn("_pick", F.row_number().over(Window.partitionBy(*key).orderBy("track_id")))
    rest = (rows.join(by_id, ["library_id", "persistent_id"], "left_anti")
            .withColumn("_pick", F.row_number().over(Window.partitionBy(*key).orderBy(*_best_first()))))
    natural = (rest.join(free.select(*key, "_pick", "track_id"), [*key, "_pick"])
               .select("library_id", "persistent_id", "track_id", F.lit("natural").alias("match")))
    matched = by_id.select("library_id", "persistent_id", "track_id", "match").unionByName(natural)
    return (rows.select("library_id", "persistent_id")
            .join(matched, ["library_id", "persistent_id"], "left")
            .select("library_id", "persistent_id", "track_id", F.coalesce("match", F.lit("none")).alias("match")))


UPDATED_COLUMNS = ["track_name", "length", "album_name", "artist_name", "play_count", "last_played", "date_added",
                   "track_number", "bpm", "loved", "itunes_id"]


def update_tracks(catalog: Catalog, staged: DataFrame, matches: DataFrame | None = None) -> DataFrame:
    """Every stored track; matched ones take all staged values (nulls included), ids never change."""
    matches = matches if matches is not None else match_tracks(catalog, staged)
    incoming = (staged_tracks(staged).withColumnRenamed("persistent_id", "itunes_id")
                .join(matches.where(F.col("track_id").isNotNull())
                      .select("library_id", F.col("persistent_id").alias("itunes_id"), "track_id"),
                      ["library_id", "itunes_id"])
                .select("track_id", F.lit(True).alias("_matched"), *[F.col(c).alias(f"_new_{c}") for c in UPDATED_COLUMNS]))
    stored = named_tracks(catalog)
    merged = stored.join(incoming, "track_id", "left")
    return merged.select(
        "track_id", "library_id",
        *[F.when(F.col("_matched"), F.col(f"_new_{c}")).otherwise(F.col(c)).alias(c) for c in UPDATED_COLUMNS])


def insert_candidates(updated: DataFrame, staged: DataFrame, albums: DataFrame, compat: bool = False) -> DataFrame:
    """Staged rows that become new tracks: album year agrees, not stored by id or key, best per key.

    ``albums`` is the merged album table with names. With ``compat`` a stored track with the same name,
    album and artist blocks an insert whatever its track number.
    """
    rows = staged_tracks(staged).join(
        album_years(albums).select("library_id", "album_name", "artist_name", "release_year"),
        ["library_id", "album_name", "artist_name"])
    rows = rows.where(F.col("year") == F.col("release_year"))
    rows = rows.join(updated.select("library_id", F.col("itunes_id").alias("persistent_id")),
                     ["library_id", "persistent_id"], "left_anti")
    blocking = ["track_name", "album_name", "artist_name"] if compat else NATURAL_KEY
    known = updated.select("library_id", *blocking).where(_all_not_null(blocking))
    rows = rows.join(known, ["library_id", *blocking], "left_anti")
    return top_k(rows, ["library_id", *NATURAL_KEY], _best_first(), 1, "_pick").drop("_pick")


def _all_not_null(cols: list[str]) -> Column:
    cond = F.col(cols[0]).isNotNull()
    for c in cols[1:]:
        cond = cond & F.col(c).isNotNull()
    return cond


def insert_tracks(candidates: DataFrame, albums: DataFrame, stored_track_ids: DataFrame) -> DataFrame:
    """The result of ``insert_candidates`` as rows in the track schema, with collision-free ids."""
    fresh = candidates.join(album_years(albums).select("library_id", "album_name", "artist_name", "album_id", "artist_id"),
                       ["library_id", "album_name", "artist_name"])
    fresh = fresh.withColumnRenamed("persistent_id", "itunes_id")
    return assign_ids(fresh, "track", ["library_id", "itunes_id"], "track_id", stored_track_ids)


def new_plays(tracks: DataFrame, play: DataFrame, compat: bool = False) -> DataFrame:
    """One play per track at its last-played time, unless the history already holds it.

    By default a play is known when the same track has a play at that instant. With ``compat`` any play
    of the library at that instant hides it.
    """
    candidates = tracks.where(F.col("last_played").isNotNull()).select(
        "library_id", "track_id", "itunes_id", F.col("last_played").alias("played_at"))
    if compat:
        return _unseen(candidates, play, ["library_id", "played_at"])
    return _unseen(candidates, play, ["track_id", "played_at"])


def _unseen(candidates: DataFrame, play: DataFrame, key: list[str]) -> DataFrame:
    """Candidates whose key no play has. Plays are probed with the candidates' keys and only those found move on."""
    known = play.select(*key).join(candidates.select(*key), key, "left_semi").distinct()
    return candidates.join(known, key, "left_anti")


def late_plays(catalog: Catalog, staged: DataFrame, compat: bool = False) -> DataFrame:
    """Plays that older snapshots show for stored tracks, found by persistent id, else by natural key.

    ``staged`` may hold several snapshots of a library. Returns rows of the play table not yet in the history.
    """
    rows = staged_tracks(staged).where(F.col("last_played").isNotNull())
    stored = named_tracks(catalog).select("library_id", "track_id", "itunes_id", *NATURAL_KEY)
    ids = stored.select("library_id", F.col("itunes_id").alias("persistent_id"), "track_id")
    by_id = rows.join(ids, ["library_id", "persistent_id"])
    # Of stored tracks that share a key, the one with the smallest id is meant.
    keyed = stored.groupBy("library_id", *NATURAL_KEY).agg(F.min("track_id").alias("track_id"))
    by_key = (rows.join(ids, ["library_id", "persistent_id"], "left_anti")
              .join(keyed, ["library_id", *NATURAL_KEY]))
    seen = by_id.select("library_id", "track_id", "last_played").union(by_key.select("library_id", "track_id", "last_played"))
    fresh = new_plays(seen.distinct().withColumn("itunes_id", F.lit(None).cast("string")), catalog.play, compat)
    return (assign_ids(fresh, "play", ["library_id", "track_id", "played_at"], "play_id", catalog.play)
            .select("play_id", "library_id", "track_id", "played_at"))


# -- whole merge ---------------------------------------------------------------------------------------

def tracks_with_ids(updated: DataFrame, catalog: Catalog, albums: DataFrame, matches: DataFrame) -> DataFrame:
    """Updated tracks in the track schema, and ``is_changed``: matched ones point at their staged album and artist."""
    matched_ids = matches.where(F.col("track_id").isNotNull()).select("track_id", F.lit(True).alias("_matched"))
    resolved = album_years(albums).select("library_id", "album_name", "artist_name",
                                          F.col("album_id").alias("_album_id"), F.col("artist_id").alias("_artist_id"))
    stored_ids = catalog.track.select("track_id", "album_id", "artist_id")
    out = (updated.join(matched_ids, "track_id", "left")
           .join(stored_ids, "track_id", "left")
           .join(resolved, ["library_id", "album_name", "artist_name"], "left"))
    return out.select(
        "track_id", "library_id", "track_name", "length",
        F.when(F.col("_matched"), F.col("_album_id")).otherwise(F.col("album_id")).alias("album_id"),
        F.when(F.col("_matched"), F.col("_artist_id")).otherwise(F.col("artist_id")).alias("artist_id"),
        "play_count", "last_played", "date_added", "track_number", "bpm", "loved", "itunes_id",
        F.coalesce("_matched", F.lit(False)).alias("is_changed"))


class MergeResult:
    """The merged catalog, the rows of it that are new or were overwritten, and the pieces each step produced."""

    def __init__(self, catalog: Catalog, changed: Catalog, artists: DataFrame, albums: DataFrame, matches: DataFrame,
                 updated: DataFrame, inserted: DataFrame, plays: DataFrame):
        self.catalog = catalog
        self.changed = changed
        self.artists = artists
        self.albums = albums
        self.matches = matches
        self.updated = updated
        self.inserted = inserted
        self.plays = plays


def merge_snapshot(catalog: Catalog, staged: DataFrame, compat: bool = False,
                   materialize: bool = False) -> MergeResult:
    """Merge one staged snapshot per library into ``catalog`` (artists, albums, tracks, then plays).

    With ``materialize`` each step's output is checkpointed before the next step reads it: every step
    then plans against a short lineage and no step is recomputed by later ones (the checkpoints live in
    the session's checkpoint folder). Without it only new rows are written, before they get their ids.
    """
    def step(df: DataFrame) -> DataFrame:
        return materialize_df(df, "merge") if materialize else df

    artists = step(merge_artists(catalog.artist, staged))
    artist_table = artists.select(*ARTIST_SCHEMA.names)
    albums = step(merge_albums(catalog.album, artist_table, staged))
    album_table = albums.select(*ALBUM_SCHEMA.names)
    matches = step(match_tracks(catalog, staged))
    updated = step(update_tracks(catalog, staged, matches))
    candidates = insert_candidates(updated, staged, albums, compat)
    inserted = step(insert_tracks(candidates, albums, catalog.track.select("track_id")))
    tracks = step(tracks_with_ids(updated, catalog, albums, matches)
                  .unionByName(inserted.select(*TRACK_SCHEMA.names, F.lit(True).alias("is_changed"))))
    fresh = new_plays(tracks, catalog.play, compat)
    fresh = step(assign_ids(fresh, "play", ["library_id", "track_id", "played_at"], "play_id", catalog.play))
    play = fresh.select(*PLAY_SCHEMA.names)
    merged = Catalog(artist_table, album_table, tracks.select(*TRACK_SCHEMA.names), catalog.play.unionByName(play))
    changed = Catalog(artists.where("is_new").select(*ARTIST_SCHEMA.names), albums.where("is_new").select(*ALBUM_SCHEMA.names),
                      tracks.where("is_changed").select(*TRACK_SCHEMA.names), play)
    return MergeResult(merged, changed, artists, albums, matches, updated, inserted, fresh)
