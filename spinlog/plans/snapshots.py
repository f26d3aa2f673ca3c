"""Jobs over landed snapshot rows: staging, typing, audits, changes, history and identities."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spinlog.functions import text as X
from spinlog.operators import history, identity, listening, staging
from spinlog.sources import snapshots as S
from spinlog.sources.catalog import Catalog, read_table


def _snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "track_snapshots")


def staging_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each library's latest valid snapshot, kept tracks only, merge and export fields as text.

    The staging is published per library under a fresh folder (rejected snapshots reported beside it)
    and the published rows are returned.
    """
    from spinlog.session import fresh_dir

    snaps = _snapshots(spark, tables_dir)
    root = fresh_dir(spark, "staging")
    staged = S.staging(snaps)
    S.publish_staging(staged, S.rejected_snapshots(snaps), root)
    # The schema keeps library ids text; partition folders alone would turn ids of digits into numbers.
    return spark.read.schema(staged.schema).parquet(f"{root}/staging").select(
        "library_id", "snapshot_ts", *S.STAGING_TAGS)


def typed_tracks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staging cast to track fields with defaults, flagging text that does not cast."""
    return staging.typed(S.staging(_snapshots(spark, tables_dir)))


def staging_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Slugged staging column names each snapshot produces, with how many kept rows carry each."""
    return staging.staging_columns(_snapshots(spark, tables_dir))


def staging_duplicate_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Persistent ids repeated among one snapshot's kept rows (the snapshot cannot be staged)."""
    return staging.duplicate_ids(_snapshots(spark, tables_dir))


def staging_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalog rules broken by the latest staging, per (library, persistent id, rule)."""
    return staging.staging_violations(S.staging(_snapshots(spark, tables_dir)))


def snapshot_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per delivered snapshot: landings, distinct track rows, and whether it arrived late."""
    return staging.snapshot_inventory(_snapshots(spark, tables_dir))


def late_snapshot_replay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Snapshots overtaken by a newer snapshot of their library that landed first."""
    return staging.late_snapshots(_snapshots(spark, tables_dir))


def track_filter_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tracks per snapshot kept by the music filter, or the reason they were dropped."""
    return staging.filter_audit(_snapshots(spark, tables_dir))


def snapshot_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tracks added, removed, renamed or played between consecutive valid snapshots."""
    return staging.snapshot_changes(_snapshots(spark, tables_dir))


def missed_plays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per library, play-count increases the last-played history cannot record."""
    return staging.missed_plays(_snapshots(spark, tables_dir))


def duplicate_natural_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged tracks sharing a natural key, marking the one the merge keeps."""
    return staging.duplicate_natural_keys(S.staging(_snapshots(spark, tables_dir)))


def removed_tracks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored tracks absent from their library's latest valid snapshot."""
    snaps = _snapshots(spark, tables_dir)
    staged = S.staging(snaps).select("library_id", F.col("persistent_id").alias("itunes_id"))
    track = read_table(spark, tables_dir, "track")
    return (track.join(S.latest_valid_snapshots(snaps), "library_id", "left_semi")
            .join(staged, ["library_id", "itunes_id"], "left_anti")
            .select("track_id", "library_id", "itunes_id", "track_name"))


def genre_plays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plays per genre per library, the genre read from the latest snapshot."""
    catalog = Catalog.read(spark, tables_dir)
    genres = (S.with_tag_columns(S.latest_kept_rows(_snapshots(spark, tables_dir)),
                                 {"itunes_id": "Persistent ID", "genre": "Genre"}, ["library_id"])
              .where(F.col("itunes_id").isNotNull()))
    per_track = listening.plays_per_track(catalog.play.where(F.col("track_id").isNotNull()))
    tracks = catalog.track.select("library_id", "track_id", "itunes_id")
    return (per_track.join(tracks, ["library_id", "track_id"])
            .join(genres, ["library_id", "itunes_id"], "left")
            .groupBy("library_id", "genre").agg(F.sum("plays").alias("plays")))


def play_history_rebuild(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct last-played time observed per track across valid snapshots."""
    return history.rebuild(_snapshots(spark, tables_dir))


def track_identity_chains(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Persistent ids linked into track identities across renames and id changes."""
    return identity.identity_chains(_snapshots(spark, tables_dir))


def _staged_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.staging(_snapshots(spark, tables_dir), export_fields=True)


def duration_seconds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged durations in whole seconds, halves rounded to even."""
    staged = _staged_text(spark, tables_dir).where(F.col("total_time").isNotNull())
    return staged.select("library_id", "persistent_id", X.duration_seconds(F.col("total_time")).alias("seconds"))


def location_to_path(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged location URLs as plain playlist paths."""
    staged = _staged_text(spark, tables_dir).where(F.col("location").isNotNull())
    return staged.select("library_id", "persistent_id", X.location_to_path(F.col("location")).alias("path"))


SANITIZED_FIELDS = ["name", "artist", "album_artist", "album", "grouping", "genre", "comments"]


def xml_sanitize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged text fields with XML-forbidden characters replaced by '?'."""
    staged = _staged_text(spark, tables_dir)
    return staged.select("library_id", "persistent_id",
                         *[X.xml_sanitize(F.col(c)).alias(c) for c in SANITIZED_FIELDS])


def compilation_flag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each staged track's compilation flag, true only for the text 'true'."""
    staged = _staged_text(spark, tables_dir)
    return staged.select("library_id", "persistent_id", X.compilation_flag(F.col("compilation")).alias("compilation"))


def extinf_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each staged track's M3U information line."""
    staged = _staged_text(spark, tables_dir)
    line = X.extinf_line(X.duration_seconds(F.col("total_time")), F.col("name"), F.col("artist"))
    return staged.select("library_id", "persistent_id", line.alias("line"))


def _t(name: str) -> str:
    return f"list_filter(tags, lambda e: e.tag = '{name}')[1].value"


def _has(name: str) -> str:
    return f"len(list_filter(tags, lambda e: e.tag = '{name}')) > 0"


_KEPT = (f"NOT coalesce({_t('Podcast')} = 'true', false) AND NOT {_has('Music Video')} "
         f"AND {_has('Artist')} AND {_has('Album')} AND {_has('Year')} "
         f"AND NOT coalesce(contains({_t('Location')}, 'iTunes%20Media/Audiobooks'), false)")

_STAGED = f"""
rows AS (SELECT DISTINCT library_id, snapshot_ts, track_key, tags FROM track_snapshots),
kept AS (SELECT * FROM rows WHERE {_KEPT}),
bad AS (SELECT DISTINCT library_id, snapshot_ts FROM kept WHERE {_t('Persistent ID')} IS NOT NULL
        GROUP BY library_id, snapshot_ts, {_t('Persistent ID')} HAVING count(*) > 1),
valid AS (SELECT DISTINCT library_id, snapshot_ts FROM rows EXCEPT SELECT library_id, snapshot_ts FROM bad),
latest AS (SELECT library_id, max(snapshot_ts) AS snapshot_ts FROM valid GROUP BY library_id),
staged_rows AS (SELECT k.* FROM kept k JOIN latest USING (library_id, snapshot_ts)),
staged AS (
  SELECT library_id, snapshot_ts, {_t('Persistent ID')} AS persistent_id, {_t('Track ID')} AS track_id,
    {_t('Name')} AS name, {_t('Artist')} AS artist, {_t('Album')} AS album, {_t('Year')} AS year,
    {_t('Total Time')} AS total_time, {_t('Track Number')} AS track_number, {_t('Play Count')} AS play_count,
    {_t('Play Date UTC')} AS play_date_utc, {_t('Date Added')} AS date_added, {_t('BPM')} AS bpm,
    {_t('Loved')} AS loved, {_t('Location')} AS location, {_t('Genre')} AS genre,
    {_t('Compilation')} AS compilation, {_t('Album Artist')} AS album_artist, {_t('Grouping')} AS grouping,
    {_t('Comments')} AS comments
  FROM staged_rows
)"""

STAGING_LATEST_SQL = f"""
WITH {_STAGED}
SELECT library_id, snapshot_ts, persistent_id, track_id, name, artist, album, year, total_time, track_number,
       play_count, play_date_utc, date_added, bpm, loved, location FROM staged
"""

STAGING_COLUMNS_SQL = f"""
WITH {_STAGED}, cols AS (
  SELECT library_id, snapshot_ts, track_key, tags, unnest(list_distinct(list_transform(tags, lambda e: replace(lower(e.tag), ' ', '_')))) AS column_name
  FROM kept
)
SELECT library_id, snapshot_ts, column_name, count(*) AS tracks FROM cols GROUP BY ALL
"""

STAGING_DUPLICATE_IDS_SQL = f"""
WITH {_STAGED}
SELECT library_id, snapshot_ts, {_t('Persistent ID')} AS persistent_id, count(*) AS copies
FROM kept WHERE {_t('Persistent ID')} IS NOT NULL GROUP BY ALL HAVING count(*) > 1
"""

TRACK_FILTER_AUDIT_SQL = f"""
WITH rows AS (SELECT DISTINCT library_id, snapshot_ts, track_key, tags FROM track_snapshots)
SELECT library_id, snapshot_ts,
  CASE WHEN coalesce({_t('Podcast')} = 'true', false) THEN 'podcast'
       WHEN {_has('Music Video')} THEN 'music_video'
       WHEN NOT ({_has('Artist')} AND {_has('Album')} AND {_has('Year')}) THEN 'missing_tags'
       WHEN coalesce(contains({_t('Location')}, 'iTunes%20Media/Audiobooks'), false) THEN 'audiobook'
       ELSE 'kept' END AS reason,
  count(*) AS tracks
FROM rows GROUP BY ALL
"""

_ARRIVALS = """
arr AS (SELECT library_id, snapshot_ts, min(landed_at) AS first_landed_at, max(landed_at) AS last_landed_at,
               count(DISTINCT landed_at) AS deliveries FROM track_snapshots GROUP BY ALL),
newer AS (SELECT a.library_id, a.snapshot_ts, max(b.snapshot_ts) AS newer_ts FROM arr a JOIN arr b
          ON a.library_id = b.library_id AND b.snapshot_ts > a.snapshot_ts AND b.first_landed_at < a.first_landed_at
          GROUP BY ALL)"""

SNAPSHOT_INVENTORY_SQL = f"""
WITH {_ARRIVALS},
rows AS (SELECT library_id, snapshot_ts, count(*) AS track_rows
         FROM (SELECT DISTINCT library_id, snapshot_ts, track_key, tags FROM track_snapshots) GROUP BY ALL)
SELECT a.library_id, a.snapshot_ts, a.first_landed_at, a.last_landed_at, a.deliveries, r.track_rows,
       n.newer_ts IS NOT NULL AS late
FROM arr a JOIN rows r USING (library_id, snapshot_ts) LEFT JOIN newer n USING (library_id, snapshot_ts)
"""

LATE_SNAPSHOT_REPLAY_SQL = f"""
WITH {_ARRIVALS}
SELECT a.library_id, a.snapshot_ts, a.first_landed_at, n.newer_ts
FROM arr a JOIN newer n USING (library_id, snapshot_ts)
"""

REMOVED_TRACKS_SQL = f"""
WITH {_STAGED}
SELECT t.track_id, t.library_id, t.itunes_id, t.track_name FROM track t
WHERE t.library_id IN (SELECT library_id FROM latest)
  AND NOT EXISTS (SELECT 1 FROM staged s WHERE s.library_id = t.library_id AND s.persistent_id = t.itunes_id)
"""

GENRE_PLAYS_SQL = f"""
WITH {_STAGED}
SELECT p.library_id, s.genre, count(*) AS plays
FROM play p JOIN track t ON t.track_id = p.track_id AND t.library_id = p.library_id
LEFT JOIN staged s ON s.library_id = t.library_id AND s.persistent_id = t.itunes_id
GROUP BY ALL
"""

PLAY_HISTORY_REBUILD_SQL = f"""
WITH {_STAGED}, obs AS (
  SELECT k.library_id, k.snapshot_ts, {_t('Persistent ID')} AS persistent_id,
         CASE WHEN regexp_full_match({_t('Play Date UTC')}, '\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}')
              THEN TRY_CAST({_t('Play Date UTC')} AS TIMESTAMP) END AS played_at
  FROM kept k JOIN valid v USING (library_id, snapshot_ts)
)
SELECT library_id, persistent_id, played_at, min(snapshot_ts) AS first_seen FROM obs
WHERE persistent_id IS NOT NULL AND played_at IS NOT NULL GROUP BY ALL
"""

DURATION_SECONDS_SQL = f"""
WITH {_STAGED}
SELECT library_id, persistent_id, CAST(round_even(TRY_CAST(total_time AS BIGINT) / 1000, 0) AS BIGINT) AS seconds
FROM staged WHERE total_time IS NOT NULL
"""

COMPILATION_FLAG_SQL = f"""
WITH {_STAGED}
SELECT library_id, persistent_id, coalesce(compilation = 'true', false) AS compilation FROM staged
"""

EXTINF_LINES_SQL = f"""
WITH {_STAGED}
SELECT library_id, persistent_id,
  '#EXTINF:' || CAST(CAST(round_even(TRY_CAST(total_time AS BIGINT) / 1000, 0) AS BIGINT) AS VARCHAR)
    || ',' || name || ' - ' || artist AS line
FROM staged
"""

XML_SANITIZE_SQL = f"""
WITH {_STAGED}
SELECT library_id, persistent_id,
  {", ".join(f"regexp_replace({c}, '[\\x00-\\x08\\x0B\\x0C\\x0E-\\x1F\\x{{FFFE}}\\x{{FFFF}}]', '?', 'g') AS {c}"
             for c in SANITIZED_FIELDS)}
FROM staged
"""


def library_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every tag of every track in the landed library files, in file order; bad files are quarantined."""
    from spinlog.session import fresh_dir, materialize
    from spinlog.sources import library_files as L

    parsed = materialize(L.parse_files(read_table(spark, tables_dir, "library_files")), "parsed")
    L.quarantined(parsed).write.parquet(f"{fresh_dir(spark, 'library_scan')}/quarantine")
    return L.scanned_tags(parsed)


def bad_library_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed files that are not well-formed property lists, with the reason; the list is also written out."""
    from spinlog.session import materialize
    from spinlog.sources import library_files as L

    return materialize(L.quarantined(L.parse_files(read_table(spark, tables_dir, "library_files"))), "quarantine")


LIVE_MONTHLY_COUNTS_SQL = f"""
WITH h AS ({PLAY_HISTORY_REBUILD_SQL})
SELECT library_id, persistent_id, CAST(date_trunc('month', played_at) AS DATE) AS month,
       count(DISTINCT played_at) AS plays
FROM h GROUP BY ALL
"""

_INT = "TRY_CAST({0} AS INTEGER)"
_TS = ("CASE WHEN regexp_full_match({0}, '\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}') "
       "THEN TRY_CAST({0} AS TIMESTAMP) END")

_PAIRS = f"""
{_STAGED},
vkept AS (
  SELECT k.library_id, k.snapshot_ts, {_t('Persistent ID')} AS pid, {_t('Name')} AS name,
         coalesce({_INT.format(_t('Play Count'))}, 0) AS pc, {_t('Play Date UTC')} AS pud
  FROM kept k JOIN valid USING (library_id, snapshot_ts) WHERE {_t('Persistent ID')} IS NOT NULL
),
seq AS (
  SELECT library_id, snapshot_ts, lag(snapshot_ts) OVER (PARTITION BY library_id ORDER BY snapshot_ts) AS prev_ts
  FROM valid
),
cur AS (SELECT v.*, s.prev_ts FROM vkept v JOIN seq s USING (library_id, snapshot_ts) WHERE s.prev_ts IS NOT NULL),
prev AS (SELECT v.pid, v.name, v.pc, v.pud, s.library_id, s.snapshot_ts FROM vkept v
         JOIN seq s ON s.library_id = v.library_id AND s.prev_ts = v.snapshot_ts)"""

SNAPSHOT_CHANGES_SQL = f"""
WITH {_PAIRS},
j AS (
  SELECT coalesce(c.library_id, p.library_id) AS library_id, coalesce(c.snapshot_ts, p.snapshot_ts) AS snapshot_ts,
         coalesce(c.pid, p.pid) AS persistent_id, c.pid IS NOT NULL AS in_cur, p.pid IS NOT NULL AS in_prev,
         c.name AS name, p.name AS prev_name, c.pc AS pc, p.pc AS prev_pc
  FROM cur c FULL OUTER JOIN prev p
    ON c.library_id = p.library_id AND c.snapshot_ts = p.snapshot_ts AND c.pid = p.pid
)
SELECT library_id, snapshot_ts, persistent_id, 'added' AS change, NULL::BIGINT AS plays_delta FROM j WHERE NOT in_prev
UNION ALL SELECT library_id, snapshot_ts, persistent_id, 'removed', NULL FROM j WHERE NOT in_cur
UNION ALL SELECT library_id, snapshot_ts, persistent_id, 'renamed', NULL FROM j
  WHERE in_cur AND in_prev AND name IS DISTINCT FROM prev_name
UNION ALL SELECT library_id, snapshot_ts, persistent_id, 'played', CAST(pc - prev_pc AS BIGINT) FROM j
  WHERE in_cur AND in_prev AND pc > prev_pc
"""

MISSED_PLAYS_SQL = f"""
WITH {_PAIRS},
pairs AS (
  SELECT c.library_id, CAST(c.pc - p.pc AS BIGINT) AS delta,
         CASE WHEN c.pud IS NOT NULL AND c.pud IS DISTINCT FROM p.pud THEN 1 ELSE 0 END AS recorded
  FROM cur c JOIN prev p ON c.library_id = p.library_id AND c.snapshot_ts = p.snapshot_ts AND c.pid = p.pid
),
libs AS (SELECT DISTINCT library_id FROM seq WHERE prev_ts IS NOT NULL),
sums AS (
  SELECT library_id, count(*) AS pairs, sum(CASE WHEN delta > 0 THEN delta ELSE 0 END) AS total_delta,
         sum(recorded) AS recorded_plays, sum(greatest(delta - recorded, 0)) AS missed
  FROM pairs GROUP BY library_id
)
SELECT l.library_id, CAST(coalesce(pairs, 0) AS BIGINT) AS pairs, CAST(coalesce(total_delta, 0) AS BIGINT) AS total_delta,
       CAST(coalesce(recorded_plays, 0) AS BIGINT) AS recorded_plays, CAST(coalesce(missed, 0) AS BIGINT) AS missed
FROM libs l LEFT JOIN sums USING (library_id)
"""

DUPLICATE_NATURAL_KEYS_SQL = f"""
WITH {_STAGED},
k AS (
  SELECT library_id, persistent_id, name, album, artist, coalesce(track_number, '1') AS num,
         coalesce({_INT.format('play_count')}, 0) AS pc
  FROM staged WHERE name IS NOT NULL AND album IS NOT NULL AND artist IS NOT NULL
),
g AS (
  SELECT *, count(*) OVER (PARTITION BY library_id, name, album, artist, num) AS size,
         row_number() OVER (PARTITION BY library_id, name, album, artist, num ORDER BY pc DESC, persistent_id) AS pick
  FROM k
)
SELECT library_id, persistent_id, name, album, artist, {_INT.format('num')} AS track_number,
       CAST(pc AS INTEGER) AS play_count, pick = 1 AS keeper
FROM g WHERE size > 1
"""

STAGING_VIOLATIONS_SQL = f"""
WITH {_STAGED},
r AS (
  SELECT library_id, persistent_id, 'name' AS rule FROM staged WHERE name IS NULL
  UNION ALL SELECT library_id, persistent_id, 'length' FROM staged WHERE total_time IS NULL
  UNION ALL SELECT library_id, persistent_id, 'year_range' FROM staged
    WHERE {_INT.format('year')} NOT BETWEEN 1900 AND 2050
  UNION ALL SELECT library_id, persistent_id, 'id_length' FROM staged WHERE length(persistent_id) > 16
  UNION ALL SELECT library_id, persistent_id, 'cast' FROM staged WHERE
       (year IS NOT NULL AND {_INT.format('year')} IS NULL)
    OR (total_time IS NOT NULL AND TRY_CAST(total_time AS BIGINT) IS NULL)
    OR (play_count IS NOT NULL AND {_INT.format('play_count')} IS NULL)
    OR (track_number IS NOT NULL AND {_INT.format('track_number')} IS NULL)
    OR (bpm IS NOT NULL AND {_INT.format('bpm')} IS NULL)
    OR (play_date_utc IS NOT NULL AND ({_TS.format('play_date_utc')}) IS NULL)
    OR (date_added IS NOT NULL AND ({_TS.format('date_added')}) IS NULL)
)
SELECT DISTINCT library_id, persistent_id, rule FROM r
"""

TYPED_TRACKS_SQL = f"""
WITH {_STAGED},
t AS (
  SELECT library_id, persistent_id AS itunes_id, name AS track_name, artist, album,
    {_INT.format('year')} AS year_v, TRY_CAST(total_time AS BIGINT) AS length_v, {_INT.format('play_count')} AS pc_v,
    {_TS.format('play_date_utc')} AS lp_v, {_TS.format('date_added')} AS da_v,
    {_INT.format('track_number')} AS tn_v, {_INT.format('bpm')} AS bpm_v,
    CASE WHEN loved = 'true' THEN true WHEN loved = 'false' THEN false END AS loved_v,
    year, total_time, play_count, play_date_utc, date_added, track_number, bpm, loved
  FROM staged
)
SELECT library_id, itunes_id, track_name, artist, album, year_v AS year, length_v AS length,
  CASE WHEN play_count IS NULL THEN 0 ELSE pc_v END AS play_count, lp_v AS last_played, da_v AS date_added,
  CASE WHEN track_number IS NULL THEN 1 ELSE tn_v END AS track_number, bpm_v AS bpm,
  CASE WHEN loved IS NULL THEN false ELSE loved_v END AS loved,
  (year IS NOT NULL AND year_v IS NULL) OR (total_time IS NOT NULL AND length_v IS NULL)
  OR (play_count IS NOT NULL AND pc_v IS NULL) OR (play_date_utc IS NOT NULL AND lp_v IS NULL)
  OR (date_added IS NOT NULL AND da_v IS NULL) OR (track_number IS NOT NULL AND tn_v IS NULL)
  OR (bpm IS NOT NULL AND bpm_v IS NULL) OR (loved IS NOT NULL AND loved_v IS NULL) AS cast_error
FROM t
"""
