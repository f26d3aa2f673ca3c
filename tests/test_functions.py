"""Scalar rendering rules and chart edge cases, on small rows built here."""

from __future__ import annotations

import datetime as dt
import plistlib

from pyspark.sql import functions as F

from spinlog.functions import text as X
from spinlog.sources.catalog import ALBUM_SCHEMA, ARTIST_SCHEMA, PLAY_SCHEMA, TRACK_SCHEMA, Catalog


def _one_column(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_duration_rounds_half_to_even(spark):
    assert _one_column(spark, ["500", "1500", "2500", "2501", "3500"], X.duration_seconds) == [0, 2, 2, 3, 4]


def test_location_decoding(spark):
    got = _one_column(spark, ["a+b%20c", "100%", "%zz%41", "%2541", "Beyonc%C3%A9", "file://localhost/m/a.mp3"],
                      X.location_to_path)
    assert got == ["a+b c", "100%", "%zzA", "%41", "Beyoncé", "localhost/m/a.mp3"]


def test_xml_sanitize(spark):
    got = _one_column(spark, ["a\u0001b", "c\u000bd", "e￾f", "t\tn\nr\r", "emoji \U0001F600", None],
                      X.xml_sanitize)
    assert got == ["a?b", "c?d", "e?f", "t\tn\nr\r", "emoji \U0001F600", None]


def test_compilation_flag(spark):
    assert _one_column(spark, ["true", "false", None], X.compilation_flag) == [True, False, False]


def test_strict_casts(spark):
    assert _one_column(spark, ["2019-01-02 03:04:05", "2019-02-30 00:00:00", "2019-01-02"], X.as_timestamp) == [
        dt.datetime(2019, 1, 2, 3, 4, 5), None, None]
    assert _one_column(spark, ["true", "false", "yes", None], X.as_boolean) == [True, False, None, None]


def _catalog(spark, tracks, plays):
    """One library, one artist; ``tracks`` = (track_id, album_id, itunes_id); ``plays`` = (track_id, time)."""
    lib = "0000000000000001"
    artist = spark.createDataFrame([(1, lib, "Solo")], ARTIST_SCHEMA)
    albums = sorted({a for _, a, _ in tracks})
    album = spark.createDataFrame([(a, lib, f"Album {a}", 1, 2000) for a in albums], ALBUM_SCHEMA)
    track = spark.createDataFrame(
        [(t, lib, f"T{t}", 1000, a, 1, 0, None, None, 1, None, False, i) for t, a, i in tracks], TRACK_SCHEMA)
    play = spark.createDataFrame([(n, lib, t, at) for n, (t, at) in enumerate(plays)], PLAY_SCHEMA)
    return Catalog(artist, album, track, play)


def _entries(spark, rows):
    schema = ("library_id string, playlist_name string, itunes_id string, row_number bigint, track_id string, "
              "name string, artist string, album_artist string, album string, grouping string, genre string, "
              "size string, total_time string, track_number string, year string, bpm string, bit_rate string, "
              "sample_rate string, comments string, play_count string, compilation string, location string, "
              "date_added string, play_date string, play_date_utc string")
    return spark.createDataFrame(rows, schema)


def _entry(row_number, track_id, pid, location="file:///m/x.mp3", name="Song & <Co>", compilation="true"):
    return ("LIB", "List", pid, row_number, track_id, name, "Artist\u0001", None, "Album", None, "Pop", "1000",
            "2500", "1", "2001", None, "320", "44100", None, "3", compilation, location,
            "2019-01-01 00:00:00", "3600000000", "2019-01-02 00:00:00")
