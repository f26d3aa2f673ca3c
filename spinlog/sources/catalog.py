"""The stored catalog: four typed tables, every row scoped by ``library_id``."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

ARTIST_SCHEMA = T.StructType([
    T.StructField("artist_id", T.LongType()),
    T.StructField("library_id", T.StringType()),
    T.StructField("artist_name", T.StringType()),
])

ALBUM_SCHEMA = T.StructType([
    T.StructField("album_id", T.LongType()),
    T.StructField("library_id", T.StringType()),
    T.StructField("album_name", T.StringType()),
    T.StructField("artist_id", T.LongType()),
    T.StructField("release_year", T.IntegerType()),
])

TRACK_SCHEMA = T.StructType([
    T.StructField("track_id", T.LongType()),
    T.StructField("library_id", T.StringType()),
    T.StructField("track_name", T.StringType()),
    T.StructField("length", T.LongType()),
    T.StructField("album_id", T.LongType()),
    T.StructField("artist_id", T.LongType()),
    T.StructField("play_count", T.IntegerType()),
    T.StructField("last_played", T.TimestampNTZType()),
    T.StructField("date_added", T.TimestampNTZType()),
    T.StructField("track_number", T.IntegerType()),
    T.StructField("bpm", T.IntegerType()),
    T.StructField("loved", T.BooleanType()),
    T.StructField("itunes_id", T.StringType()),
])

PLAY_SCHEMA = T.StructType([
    T.StructField("play_id", T.LongType()),
    T.StructField("library_id", T.StringType()),
    T.StructField("track_id", T.LongType()),
    T.StructField("played_at", T.TimestampNTZType()),
])

SCHEMAS = {"artist": ARTIST_SCHEMA, "album": ALBUM_SCHEMA, "track": TRACK_SCHEMA, "play": PLAY_SCHEMA}


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table stored as ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


@dataclass(frozen=True)
class Catalog:
    """The four catalog tables as DataFrames."""

    artist: DataFrame
    album: DataFrame
    track: DataFrame
    play: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, tables_dir: str) -> "Catalog":
        return cls(*(conform(read_table(spark, tables_dir, n), n) for n in ("artist", "album", "track", "play")))

    @classmethod
    def empty(cls, spark: SparkSession) -> "Catalog":
        return cls(*(spark.createDataFrame([], SCHEMAS[n]) for n in ("artist", "album", "track", "play")))

    def tables(self) -> dict[str, DataFrame]:
        return {"artist": self.artist, "album": self.album, "track": self.track, "play": self.play}


def table_paths(tables_dir: str, names=("artist", "album", "track", "play")) -> dict[str, list[str]]:
    """Parquet paths of stored tables, for adopting them into a catalog store without copying."""
    return {n: [f"{tables_dir.rstrip('/')}/{n}.parquet"] for n in names}


def conform(df: DataFrame, name: str) -> DataFrame:
    """Project a stored table to its declared schema: column order and types."""
    schema = SCHEMAS[name]
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])
