"""Chart jobs: monthly, all months, yearly, lifetime top-n and rank band, and the pre-limit candidates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spinlog.functions.calendar import month_bounds, year_bounds
from spinlog.operators import charts
from spinlog.sources.catalog import Catalog, read_table


def monthly_chart(spark: SparkSession, tables_dir: str, year: int = 2019, month: int = 1) -> DataFrame:
    """A month's most-played tracks per library: 2 per album, 5 per artist, at least 2 plays, top 50."""
    start, end = month_bounds(year, month)
    return charts.period_chart(Catalog.read(spark, tables_dir), start, end).select(*charts.CHART_COLUMNS)


def yearly_chart(spark: SparkSession, tables_dir: str, year: int = 2019) -> DataFrame:
    """A year's chart under the monthly chart's caps and limit."""
    start, end = year_bounds(year)
    return charts.period_chart(Catalog.read(spark, tables_dir), start, end).select(*charts.CHART_COLUMNS)


def monthly_charts_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every month's chart for every library in one pass."""
    return (charts.all_month_charts(Catalog.read(spark, tables_dir))
            .select("library_id", "month", "itunes_id", "row_number", "count", "track_name"))


def chart_candidates(spark: SparkSession, tables_dir: str, year: int = 2019, month: int = 1) -> DataFrame:
    """The monthly chart before its limit, with both cap ranks."""
    start, end = month_bounds(year, month)
    chart = charts.period_chart(Catalog.read(spark, tables_dir), start, end, limit=None)
    return chart.select("library_id", "itunes_id", "row_number", "count", "album_rows", "artist_rows")


def chart_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each track's career on the monthly charts."""
    monthly = charts.all_month_charts(Catalog.read(spark, tables_dir))
    return (monthly.groupBy("library_id", "itunes_id")
            .agg(F.count(F.lit(1)).alias("months_charted"), F.min("row_number").alias("best_row_number"),
                 F.min("month").alias("first_month"), F.max("month").alias("last_month")))


def top_n_chart(spark: SparkSession, tables_dir: str, n: int = 500) -> DataFrame:
    """Each library's tracks with the highest lifetime play count, numbered from 1."""
    return charts.lifetime_chart(read_table(spark, tables_dir, "track"), n).select(*charts.CHART_COLUMNS)


def rank_band_chart(spark: SparkSession, tables_dir: str, offset: int = 500, n: int = 500) -> DataFrame:
    """Positions offset+1 .. offset+n of the lifetime ranking, renumbered from 1."""
    return charts.lifetime_band(read_table(spark, tables_dir, "track"), offset, n).select(*charts.CHART_COLUMNS)


_CHART_SQL = """
WITH counts AS (
  SELECT t.library_id, t.track_id, t.itunes_id, t.track_name, t.album_id, t.artist_id {month_col},
         count(*) AS cnt
  FROM play p
  JOIN track t ON t.track_id = p.track_id AND t.library_id = p.library_id
  JOIN album al ON al.album_id = t.album_id AND al.artist_id = t.artist_id AND al.library_id = t.library_id
  JOIN artist ar ON ar.artist_id = t.artist_id AND ar.library_id = t.library_id
  {where}
  GROUP BY ALL
), ranked AS (
  SELECT *,
    row_number() OVER (PARTITION BY library_id {month_part}, album_id ORDER BY cnt DESC, itunes_id, track_id) AS album_rows,
    row_number() OVER (PARTITION BY library_id {month_part}, artist_id ORDER BY cnt DESC, itunes_id, track_id) AS artist_rows
  FROM counts
), numbered AS (
  SELECT *, row_number() OVER (PARTITION BY library_id {month_part} ORDER BY cnt DESC, itunes_id, track_id) AS rn
  FROM ranked WHERE album_rows <= 2 AND artist_rows <= 5 AND cnt >= 2
)
SELECT {select} FROM numbered {limit}
"""

MONTHLY_CHART_SQL = _CHART_SQL.format(
    month_col="", month_part="",
    where="WHERE p.played_at >= TIMESTAMP '2019-01-01' AND p.played_at < TIMESTAMP '2019-02-01'",
    select="library_id, itunes_id, CAST(rn AS BIGINT) AS row_number, CAST(cnt AS BIGINT) AS count, track_name",
    limit="WHERE rn <= 50")

YEARLY_CHART_SQL = _CHART_SQL.format(
    month_col="", month_part="",
    where="WHERE p.played_at >= TIMESTAMP '2019-01-01' AND p.played_at < TIMESTAMP '2020-01-01'",
    select="library_id, itunes_id, CAST(rn AS BIGINT) AS row_number, CAST(cnt AS BIGINT) AS count, track_name",
    limit="WHERE rn <= 50")

MONTHLY_CHARTS_ALL_SQL = _CHART_SQL.format(
    month_col=", CAST(date_trunc('month', p.played_at) AS DATE) AS month", month_part=", month",
    where="",
    select="library_id, month, itunes_id, CAST(rn AS BIGINT) AS row_number, CAST(cnt AS BIGINT) AS count, track_name",
    limit="WHERE rn <= 50")

CHART_CANDIDATES_SQL = _CHART_SQL.format(
    month_col="", month_part="",
    where="WHERE p.played_at >= TIMESTAMP '2019-01-01' AND p.played_at < TIMESTAMP '2019-02-01'",
    select="library_id, itunes_id, CAST(rn AS BIGINT) AS row_number, CAST(cnt AS BIGINT) AS count, "
           "CAST(album_rows AS BIGINT) AS album_rows, CAST(artist_rows AS BIGINT) AS artist_rows",
    limit="")

CHART_RUNS_SQL = f"""
WITH charts AS ({MONTHLY_CHARTS_ALL_SQL})
SELECT library_id, itunes_id, count(*) AS months_charted, min(row_number) AS best_row_number,
       min(month) AS first_month, max(month) AS last_month
FROM charts GROUP BY library_id, itunes_id
"""

_LIFETIME_SQL = """
WITH ranked AS (
  SELECT library_id, itunes_id, track_name, CAST(play_count AS BIGINT) AS count,
         row_number() OVER (PARTITION BY library_id ORDER BY play_count DESC, itunes_id, track_id) AS rn
  FROM track
)
SELECT library_id, itunes_id, CAST(rn - {offset} AS BIGINT) AS row_number, count, track_name
FROM ranked WHERE rn > {offset} AND rn <= {offset} + {n}
"""
TOP_N_CHART_SQL = _LIFETIME_SQL.format(offset=0, n=500)
RANK_BAND_CHART_SQL = _LIFETIME_SQL.format(offset=500, n=500)
