"""Catalog check jobs: each returns the violations of one family of rules (empty when all hold)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spinlog.operators import quality
from spinlog.sources.catalog import Catalog


def check_not_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Required catalog values that are missing."""
    return quality.check_not_null(Catalog.read(spark, tables_dir))


def check_unique(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeated values of catalog keys that must be unique."""
    return quality.check_unique(Catalog.read(spark, tables_dir))


def check_foreign_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalog references to an artist, album or track missing from the same library."""
    return quality.check_foreign_keys(Catalog.read(spark, tables_dir))


def check_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalog values outside their allowed range (as of 2020-01-01)."""
    return quality.check_ranges(Catalog.read(spark, tables_dir))


CHECK_NOT_NULL_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, {quality.ROW_ID[t]} AS row_id, '{c}' AS column_name FROM {t} WHERE {c} IS NULL"
    for t, cols in quality.REQUIRED.items() for c in cols)

CHECK_UNIQUE_SQL = " UNION ALL ".join(
    f"SELECT '{'|'.join(k)}' AS key_name, concat_ws('|', {', '.join(f'CAST({c} AS VARCHAR)' for c in k)}) AS key_value, "
    f"count(*) AS copies FROM {t} WHERE {' AND '.join(f'{c} IS NOT NULL' for c in k)} "
    f"GROUP BY {', '.join(k)} HAVING count(*) > 1"
    for t, keys in quality.UNIQUE_KEYS.items() for k in keys)

CHECK_FOREIGN_KEYS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, s.{quality.ROW_ID[t]} AS row_id, '{c}' AS column_name, s.{c} AS missing_id "
    f"FROM {t} s WHERE s.{c} IS NOT NULL AND NOT EXISTS "
    f"(SELECT 1 FROM {target} r WHERE r.{target_id} = s.{c} AND r.library_id = s.library_id)"
    for t, c, target, target_id in quality.REFERENCES)

CHECK_RANGES_SQL = """
SELECT 'album' AS table_name, album_id AS row_id, 'release_year' AS rule FROM album
  WHERE release_year NOT BETWEEN 1900 AND 2050
UNION ALL SELECT 'track', track_id, 'play_count' FROM track WHERE play_count < 0
UNION ALL SELECT 'track', track_id, 'date_added' FROM track WHERE date_added > TIMESTAMP '2020-01-01 00:00:00'
UNION ALL SELECT 'track', track_id, 'itunes_id' FROM track WHERE length(itunes_id) > 16
"""
