"""Listening-report jobs over the stored catalog, each with its reference SQL where the result is exact."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spinlog.functions.calendar import month_bounds
from spinlog.operators import artists, listening, sketches
from spinlog.sources.catalog import Catalog, read_table


def library_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per library: catalog sizes, plays, listening time, first and last play."""
    return listening.library_summary(Catalog.read(spark, tables_dir))


def artist_monthly_plays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plays per artist per month, ranked within the library and month."""
    return listening.artist_monthly_plays(Catalog.read(spark, tables_dir)).select(
        "library_id", "artist_name", "month", "plays", "rank")


def artist_rank_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Month-over-month change of each artist's play rank."""
    return listening.artist_rank_changes(Catalog.read(spark, tables_dir)).select(
        "library_id", "artist_name", "month", "rank", "prev_rank", "change")


def top_albums(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each library's ten most played albums."""
    return listening.top_albums(Catalog.read(spark, tables_dir)).select(
        "library_id", "rank", "album_id", "album_name", "plays", "tracks_played")


def never_played_tracks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored tracks with no play in the history."""
    return listening.never_played_tracks(Catalog.read(spark, tables_dir)).select(
        "track_id", "library_id", "itunes_id", "track_name", "date_added")


def play_count_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reported play count against recorded history, per track."""
    return listening.play_count_reconciliation(Catalog.read(spark, tables_dir)).select(
        "track_id", "library_id", "play_count", "history_plays", "gap")


def listening_streaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each library's longest run of consecutive days with a play."""
    return listening.listening_streaks(read_table(spark, tables_dir, "play"))


def hourly_listening(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plays by weekday and hour of day per library."""
    return listening.hourly_listening(read_table(spark, tables_dir, "play"))


def library_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tracks added per month and the running total."""
    return listening.library_growth(read_table(spark, tables_dir, "track")).select(
        "library_id", "month", "added", "total")


def cross_library_top_tracks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 100 most played (artist, title) groups across all libraries."""
    return listening.cross_library_top_tracks(Catalog.read(spark, tables_dir)).select(
        "artist_name", "track_name", "plays", "libraries")


def monthly_play_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plays per track per calendar month."""
    return listening.monthly_play_counts(read_table(spark, tables_dir, "play")).select(
        "library_id", "track_id", "month", "plays")


def plays_in_period(spark: SparkSession, tables_dir: str, year: int = 2019, month: int = 1) -> DataFrame:
    """Stored plays inside one calendar month (half-open bounds reach the Parquet scan)."""
    start, end = month_bounds(year, month)
    return listening.plays_in_period(read_table(spark, tables_dir, "play"), start, end).select(
        "play_id", "library_id", "track_id", "played_at")


def play_details(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each play with its track, album and artist."""
    return listening.play_details(Catalog.read(spark, tables_dir))


def daily_listening(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plays, distinct tracks and time listened per library per day."""
    return listening.listening_by(Catalog.read(spark, tables_dir), "day").select(
        "library_id", "day", "plays", "tracks", "listened_ms")


def listening_time_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plays and time listened per library per month."""
    return listening.listening_by(Catalog.read(spark, tables_dir), "month").select(
        "library_id", "month", "plays", "listened_ms")


def artist_discovery(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First and last play of each artist per library, and plays since."""
    return listening.artist_discovery(Catalog.read(spark, tables_dir)).select(
        "library_id", "artist_name", "first_played", "last_played", "plays")


def album_completion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each album's tracks that were played."""
    return listening.album_completion(Catalog.read(spark, tables_dir)).select(
        "album_id", "library_id", "album_name", "tracks", "tracks_played", "completion")


def forgotten_favourites(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A playlist per library of tracks once played often, but not for half a year."""
    return listening.forgotten_favourites(Catalog.read(spark, tables_dir))


def artist_spelling_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each artist row with the spelling that stands for all of its library's spellings of that artist."""
    return artists.spelling_merge(Catalog.read(spark, tables_dir))


def similar_artists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten artists to suggest for each artist: those most often played by the same libraries."""
    return artists.similar_artists(Catalog.read(spark, tables_dir))


def approx_global_top_tracks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Heavy-hitter (artist, title) groups across libraries from Misra-Gries summaries."""
    return sketches.approx_global_top_tracks(Catalog.read(spark, tables_dir))


def approx_distinct_tracks_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct tracks played per library per month."""
    return sketches.approx_distinct_tracks_monthly(read_table(spark, tables_dir, "play")).select(
        "library_id", "month", "distinct_tracks")


def play_count_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate lifetime play-count quantiles per library."""
    return sketches.play_count_percentiles(read_table(spark, tables_dir, "track"))


LIBRARY_SUMMARY_SQL = """
WITH libs AS (
  SELECT library_id FROM artist UNION SELECT library_id FROM album
  UNION SELECT library_id FROM track UNION SELECT library_id FROM play
)
SELECT l.library_id,
  (SELECT count(*) FROM artist a WHERE a.library_id = l.library_id) AS artists,
  (SELECT count(*) FROM album a WHERE a.library_id = l.library_id) AS albums,
  (SELECT count(*) FROM track t WHERE t.library_id = l.library_id) AS tracks,
  (SELECT count(*) FROM play p WHERE p.library_id = l.library_id) AS plays,
  CAST(coalesce((SELECT sum(t.length) FROM play p JOIN track t ON t.track_id = p.track_id AND t.library_id = p.library_id
            WHERE p.library_id = l.library_id), 0) AS BIGINT) AS listened_ms,
  (SELECT min(played_at) FROM play p WHERE p.library_id = l.library_id) AS first_play,
  (SELECT max(played_at) FROM play p WHERE p.library_id = l.library_id) AS last_play
FROM libs l
"""

ARTIST_MONTHLY_PLAYS_SQL = """
WITH m AS (
  SELECT p.library_id, ar.artist_name, CAST(date_trunc('month', p.played_at) AS DATE) AS month, count(*) AS plays
  FROM play p JOIN track t ON t.track_id = p.track_id AND t.library_id = p.library_id
  JOIN artist ar ON ar.artist_id = t.artist_id AND ar.library_id = t.library_id
  GROUP BY ALL
)
SELECT library_id, artist_name, month, plays,
  row_number() OVER (PARTITION BY library_id, month ORDER BY plays DESC, artist_name) AS rank
FROM m
"""

ARTIST_RANK_CHANGES_SQL = f"""
WITH r AS ({ARTIST_MONTHLY_PLAYS_SQL})
SELECT c.library_id, c.artist_name, c.month, c.rank, p.rank AS prev_rank, p.rank - c.rank AS change
FROM r c LEFT JOIN r p ON p.library_id = c.library_id AND p.artist_name = c.artist_name
  AND p.month = CAST(c.month - INTERVAL 1 MONTH AS DATE)
"""

TOP_ALBUMS_SQL = """
WITH a AS (
  SELECT t.library_id, al.album_id, al.album_name, count(*) AS plays, count(DISTINCT t.track_id) AS tracks_played
  FROM play p JOIN track t ON t.track_id = p.track_id AND t.library_id = p.library_id
  JOIN album al ON al.album_id = t.album_id AND al.library_id = t.library_id
  GROUP BY ALL
), r AS (
  SELECT *, row_number() OVER (PARTITION BY library_id ORDER BY plays DESC, album_id) AS rank FROM a
)
SELECT library_id, rank, album_id, album_name, plays, tracks_played FROM r WHERE rank <= 10
"""

NEVER_PLAYED_TRACKS_SQL = """
SELECT track_id, library_id, itunes_id, track_name, date_added FROM track t
WHERE NOT EXISTS (SELECT 1 FROM play p WHERE p.track_id = t.track_id)
"""

PLAY_COUNT_RECONCILIATION_SQL = """
SELECT t.track_id, t.library_id, t.play_count, count(p.play_id) AS history_plays,
       t.play_count - count(p.play_id) AS gap
FROM track t LEFT JOIN play p ON p.track_id = t.track_id
GROUP BY t.track_id, t.library_id, t.play_count
"""

LISTENING_STREAKS_SQL = """
WITH d AS (SELECT DISTINCT library_id, CAST(played_at AS DATE) AS day FROM play),
g AS (SELECT library_id, day, day - CAST(row_number() OVER (PARTITION BY library_id ORDER BY day) AS INTEGER) AS island FROM d),
s AS (SELECT library_id, count(*) AS streak_days, min(day) AS streak_start FROM g GROUP BY library_id, island),
r AS (SELECT *, row_number() OVER (PARTITION BY library_id ORDER BY streak_days DESC, streak_start) AS pick FROM s)
SELECT library_id, streak_days, streak_start FROM r WHERE pick = 1
"""

HOURLY_LISTENING_SQL = """
SELECT library_id, CAST(isodow(played_at) AS INTEGER) AS weekday, CAST(hour(played_at) AS INTEGER) AS hour,
       count(*) AS plays
FROM play GROUP BY ALL
"""

LIBRARY_GROWTH_SQL = """
WITH m AS (
  SELECT library_id, CAST(date_trunc('month', date_added) AS DATE) AS month, count(*) AS added
  FROM track WHERE date_added IS NOT NULL GROUP BY ALL
)
SELECT library_id, month, added,
  CAST(sum(added) OVER (PARTITION BY library_id ORDER BY month) AS BIGINT) AS total
FROM m
"""

CROSS_LIBRARY_TOP_TRACKS_SQL = """
SELECT ar.artist_name, t.track_name, count(*) AS plays, count(DISTINCT p.library_id) AS libraries
FROM play p JOIN track t ON t.track_id = p.track_id AND t.library_id = p.library_id
JOIN artist ar ON ar.artist_id = t.artist_id AND ar.library_id = t.library_id
GROUP BY ALL ORDER BY plays DESC, artist_name, track_name LIMIT 100
"""

MONTHLY_PLAY_COUNTS_SQL = """
SELECT library_id, track_id, CAST(date_trunc('month', played_at) AS DATE) AS month, count(*) AS plays
FROM play GROUP BY ALL
"""

PLAYS_IN_PERIOD_SQL = """
SELECT play_id, library_id, track_id, played_at FROM play
WHERE played_at >= TIMESTAMP '2019-01-01' AND played_at < TIMESTAMP '2019-02-01'
"""

PLAY_DETAILS_SQL = """
SELECT p.play_id, p.library_id, p.played_at, t.itunes_id, t.track_name, al.album_name, al.release_year, ar.artist_name
FROM play p JOIN track t ON t.track_id = p.track_id AND t.library_id = p.library_id
JOIN artist ar ON ar.artist_id = t.artist_id AND ar.library_id = t.library_id
JOIN album al ON al.album_id = t.album_id AND al.artist_id = t.artist_id AND al.library_id = t.library_id
"""

DAILY_LISTENING_SQL = """
SELECT p.library_id, CAST(p.played_at AS DATE) AS day, count(*) AS plays, count(DISTINCT p.track_id) AS tracks,
       CAST(coalesce(sum(t.length), 0) AS BIGINT) AS listened_ms
FROM play p LEFT JOIN track t ON t.track_id = p.track_id AND t.library_id = p.library_id
GROUP BY ALL
"""

LISTENING_TIME_MONTHLY_SQL = """
SELECT p.library_id, CAST(date_trunc('month', p.played_at) AS DATE) AS month, count(*) AS plays,
       CAST(coalesce(sum(t.length), 0) AS BIGINT) AS listened_ms
FROM play p LEFT JOIN track t ON t.track_id = p.track_id AND t.library_id = p.library_id
GROUP BY ALL
"""

ARTIST_DISCOVERY_SQL = """
SELECT p.library_id, ar.artist_name, min(p.played_at) AS first_played, max(p.played_at) AS last_played,
       count(*) AS plays
FROM play p JOIN track t ON t.track_id = p.track_id AND t.library_id = p.library_id
JOIN artist ar ON ar.artist_id = t.artist_id AND ar.library_id = t.library_id
GROUP BY ALL
"""

ALBUM_COMPLETION_SQL = """
WITH t AS (
  SELECT t.library_id, t.album_id, t.track_id,
         EXISTS (SELECT 1 FROM play p WHERE p.track_id = t.track_id) AS played
  FROM track t
)
SELECT al.album_id, al.library_id, al.album_name, count(*) AS tracks,
       count(*) FILTER (WHERE played) AS tracks_played,
       (count(*) FILTER (WHERE played))::DOUBLE / count(*) AS completion
FROM album al JOIN t ON t.album_id = al.album_id AND t.library_id = al.library_id
GROUP BY ALL
"""


def loved_propensity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each stored track's modelled chance of being loved, from its listening history."""
    from spinlog.operators import propensity

    return propensity.loved_propensity(Catalog.read(spark, tables_dir))

FORGOTTEN_FAVOURITES_SQL = """
WITH ends AS (SELECT library_id, max(played_at) AS last FROM play GROUP BY ALL),
counts AS (
  SELECT t.library_id, t.track_id, t.itunes_id, t.track_name, count(*) AS plays, max(p.played_at) AS last_play
  FROM play p JOIN track t ON t.track_id = p.track_id AND t.library_id = p.library_id GROUP BY ALL
)
SELECT c.library_id, row_number() OVER (PARTITION BY c.library_id ORDER BY plays DESC, itunes_id, track_id) AS row_number,
       itunes_id, track_name, plays, last_play
FROM counts c JOIN ends e ON e.library_id = c.library_id
WHERE plays >= 5 AND last_play < e.last - INTERVAL 4320 HOURS
"""

ARTIST_SPELLING_MERGE_SQL = r"""
WITH plays AS (SELECT track_id, count(*) AS plays FROM play GROUP BY ALL),
sizes AS (
  SELECT artist_id, count(*) AS tracks, sum(coalesce(plays, 0)) AS plays
  FROM track LEFT JOIN plays USING (track_id) GROUP BY ALL
),
named AS (
  SELECT a.*, coalesce(s.tracks, 0) AS n_tracks, coalesce(s.plays, 0) AS n_plays,
         regexp_replace(lower(nfc_normalize(artist_name)), '^[\s\pZ]+|[\s\pZ]+$', '', 'g') AS spelling
  FROM artist a LEFT JOIN sizes s USING (artist_id)
)
SELECT artist_id, library_id, artist_name, first_value(artist_id) OVER best AS merged_id,
       first_value(artist_name) OVER best AS merged_name, count(*) OVER alike AS spellings,
       CAST(sum(n_tracks) OVER alike AS BIGINT) AS tracks, CAST(sum(n_plays) OVER alike AS BIGINT) AS plays
FROM named
WINDOW alike AS (PARTITION BY library_id, spelling),
       best AS (PARTITION BY library_id, spelling ORDER BY n_tracks DESC, artist_id)
"""

SIMILAR_ARTISTS_SQL = """
WITH heard AS (
  SELECT DISTINCT p.library_id, a.artist_name
  FROM play p JOIN track t ON t.track_id = p.track_id JOIN artist a ON a.artist_id = t.artist_id
),
sizes AS (SELECT artist_name, count(*) AS n FROM heard GROUP BY ALL),
pairs AS (
  SELECT x.artist_name, y.artist_name AS similar_artist, count(*) AS shared
  FROM heard x JOIN heard y ON x.library_id = y.library_id AND x.artist_name <> y.artist_name
  GROUP BY ALL HAVING count(*) >= 2
),
scored AS (
  SELECT p.*, shared / (a.n + b.n - shared) AS similarity
  FROM pairs p JOIN sizes a ON a.artist_name = p.artist_name JOIN sizes b ON b.artist_name = p.similar_artist
)
SELECT artist_name, row_number() OVER (PARTITION BY artist_name ORDER BY similarity DESC, shared DESC, similar_artist) AS rank,
       similar_artist, shared, similarity
FROM scored QUALIFY rank <= 10
"""
