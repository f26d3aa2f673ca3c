"""Landed library files (XML property lists) parsed into one row per track, its tags in file order.

Each distinct path is parsed once, from its latest landed copy. A property list pairs every ``<key>``
with the element after it, which column-oriented XML readers do not keep, so a Python worker reads each
file with the standard library's ``plistlib``, some thousand tracks at a time. Files are spread over tasks
by path; a file that is not a well-formed property list with a top-level ``Tracks`` dictionary yields no
tags and a quarantine row instead.
"""

from __future__ import annotations

import base64
import datetime as dt
import plistlib
from collections.abc import Iterator
from itertools import chain
from xml.parsers import expat

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spinlog.session import ship_by_value

ship_by_value(__name__)

TAGS = "array<struct<tag: string, value: string>>"
PARSED_SCHEMA = ("file_path string, library_id string, landed_at timestamp_ntz, written_at timestamp_ntz, "
                 f"track_key bigint, tags {TAGS}, error string")


def render_value(value) -> str:
    """A plist value as the text staging stores: decimal integers, true/false, UTC dates, plain strings."""
    if isinstance(value, bool):
        return "true" if value else "false"
    if isinstance(value, int):
        return str(value)
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value.strftime("%Y-%m-%d %H:%M:%S")
    if isinstance(value, bytes):
        return base64.b64encode(value).decode("ascii")
    if isinstance(value, float):
        return repr(value)
    return str(value)


Entries = list[tuple[int, list[dict]]]


def track_cuts(data: bytes, tracks: int) -> tuple[int, list[int]]:
    """Where the root element starts, and where to cut the Tracks dictionary so that parts hold ``tracks`` entries.

    The last cut is the dictionary's end; without entries there are none.
    """
    parser = expat.ParserCreate()
    path: list[str] = []
    cuts: list[int] = []
    key: list[str] = []
    root = entries = 0
    inside = False

    def start(name: str, _attributes: dict) -> None:
        nonlocal root, entries, inside
        if not path:
            root = parser.CurrentByteIndex
        path.append(name)
        if inside:
            if len(path) == 4 and name == "key":
                if entries % tracks == 0:
                    cuts.append(parser.CurrentByteIndex)
                entries += 1
        elif path == ["plist", "dict", "key"]:
            key.clear()
            parser.CharacterDataHandler = key.append
        elif path == ["plist", "dict", "dict"] and "".join(key) == "Tracks":
            cuts.clear()
            entries, inside = 0, True

    def end(_name: str) -> None:
        nonlocal inside
        if len(path) == 3:
            parser.CharacterDataHandler = None
            if inside and cuts:
                cuts.append(parser.CurrentByteIndex)
            inside = False
        path.pop()

    parser.StartElementHandler, parser.EndElementHandler = start, end
    parser.Parse(data, True)
    return root, cuts


def _entries(tracks: dict) -> Iterator[tuple[str, int, list[dict]]]:
    for key, entry in tracks.items():
        if not isinstance(entry, dict):
            raise ValueError(f"track {key!r} is not a dictionary")
        number = int(key)
        if not -1 << 63 <= number < 1 << 63:
            raise ValueError(f"track key {key} does not fit a bigint")
        yield key, number, [{"tag": tag, "value": render_value(value)} for tag, value in entry.items()]


def parse_library(body: str, tracks: int = 5000) -> tuple[dt.datetime | None, Iterator[Entries]]:
    """The header's Date, and the key and tags of every entry of the top-level Tracks dictionary, in parts.

    Raises ValueError when the body is not a well-formed property list holding a Tracks dictionary. The whole
    file is checked before the first part is given, so a broken one gives none. A part holds at most ``tracks``
    entries; of all others only the keys are kept. An entry whose key comes again later is replaced by that one.
    """
    data = body.encode("utf-8")

    def load(start: int, end: int) -> dict:
        return plistlib.loads(data[:root] + b"<plist><dict>" + data[start:end] + b"</dict></plist>", fmt=plistlib.FMT_XML)

    try:
        root, cuts = track_cuts(data, tracks)
        library = plistlib.loads(data[:cuts[0]] + data[cuts[-1]:] if cuts else data, fmt=plistlib.FMT_XML)
        parts = [*zip(cuts[:-1], cuts[1:])]
        if not isinstance(library, dict) or not isinstance(library.get("Tracks"), dict):
            raise ValueError("no top-level Tracks dictionary")
        # Only a file without the usual root element still has its tracks here.
        uncut = [(number, tags) for _, number, tags in _entries(library["Tracks"])]
        last = {key: start for start, end in parts for key, *_ in _entries(load(start, end))}
    except Exception as exc:
        raise ValueError(f"not a well-formed library: {type(exc).__name__}: {exc}") from None
    date = library.get("Date")
    cut = ([(number, tags) for key, number, tags in _entries(load(start, end)) if last[key] == start] for start, end in parts)
    return (date if isinstance(date, dt.datetime) else None), chain([uncut] if uncut else [], cut)


def _parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([
        ("file_path", pa.string()), ("library_id", pa.string()), ("landed_at", pa.timestamp("us")),
        ("written_at", pa.timestamp("us")), ("track_key", pa.int64()),
        ("tags", pa.list_(pa.struct([("tag", pa.string()), ("value", pa.string())]))), ("error", pa.string())])
    for batch in batches:
        for i in range(batch.num_rows):
            file = batch.slice(i, 1).to_pylist()[0]
            try:
                file["written_at"], parts = parse_library(file.pop("body") or "")
            except ValueError as exc:
                yield pa.RecordBatch.from_pylist([file | {"error": str(exc)}], schema=schema)
                continue
            empty = True
            for entries in parts:
                empty = False
                yield pa.RecordBatch.from_pylist([file | {"track_key": key, "tags": tags} for key, tags in entries], schema=schema)
            if empty:
                yield pa.RecordBatch.from_pylist([file], schema=schema)


def latest_copies(files: DataFrame) -> DataFrame:
    """One row per file_path: its most recently landed copy (of several at that time, the greatest body)."""
    latest = F.max_by(F.struct("library_id", "landed_at", "body"), F.struct("landed_at", "body"))
    return (files.groupBy("file_path").agg(latest.alias("f"))
            .select("file_path", "f.library_id", "f.landed_at", "f.body"))


def parse_files(files: DataFrame) -> DataFrame:
    """One row per track of the latest copy of every landed file, or one with the error of a broken file.

    A file without tracks gives one row that has neither. The grouping by path already spreads the files.
    """
    return latest_copies(files).mapInArrow(_parse_batches, PARSED_SCHEMA)


def scanned_tags(parsed: DataFrame) -> DataFrame:
    """One row per tag, numbered from 1 in file order."""
    return (parsed.select("file_path", "library_id", "track_key", F.posexplode("tags").alias("position", "t"))
            .select("file_path", "library_id", "track_key", (F.col("position") + 1).alias("position"), "t.tag", "t.value"))


def quarantined(parsed: DataFrame) -> DataFrame:
    return (parsed.where(F.col("error").isNotNull())
            .select("file_path", "library_id", "landed_at", F.col("error").alias("reason")))


def as_snapshot_rows(parsed: DataFrame) -> DataFrame:
    """Parsed tracks as landed snapshot rows; a file without a Date counts as written when it landed."""
    return parsed.where(F.col("track_key").isNotNull()).select(
        "library_id", F.coalesce("written_at", "landed_at").alias("snapshot_ts"), "landed_at",
        F.col("file_path").alias("source_file"), "track_key", "tags")
