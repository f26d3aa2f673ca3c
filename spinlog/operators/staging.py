"""Staging and snapshot audits: typing, rule checks, filter reasons, inventories and changes.

All inputs are landed snapshot rows (see ``spinlog.sources.snapshots``). Snapshot-level results (one row
per snapshot) are small; row-level work is keyed by (library, snapshot, persistent id) so no library's
rows ever need to meet in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spinlog.functions import text as X
from spinlog.operators.ranking import top_k
from spinlog.session import materialize
from spinlog.sources import snapshots as S

INTEGER_FIELDS = ["year", "total_time", "play_count", "track_number", "bpm"]
TIMESTAMP_FIELDS = ["play_date_utc", "date_added"]


def typed(staged: DataFrame) -> DataFrame:
    """Cast staging text to track fields with defaults; ``cast_error`` marks present text that failed."""
    c = F.col
    fields = {
        "year": X.as_int(c("year")),
        "length": X.as_long(c("total_time")),
        "play_count": X.as_int(c("play_count")),
        "last_played": X.as_timestamp(c("play_date_utc")),
        "date_added": X.as_timestamp(c("date_added")),
        "track_number": X.as_int(c("track_number")),
        "bpm": X.as_int(c("bpm")),
        "loved": X.as_boolean(c("loved")),
    }
    sources = {"year": "year", "length": "total_time", "play_count": "play_count", "last_played": "play_date_utc",
               "date_added": "date_added", "track_number": "track_number", "bpm": "bpm", "loved": "loved"}
    failed = [c(src).isNotNull() & fields[f].isNull() for f, src in sources.items()]
    cast_error = failed[0]
    for flag in failed[1:]:
        cast_error = cast_error | flag
    defaults = {"play_count": 0, "track_number": 1, "loved": False}
    out = [
        F.when(c(sources[f]).isNull(), F.lit(defaults[f])).otherwise(expr).alias(f) if f in defaults else expr.alias(f)
        for f, expr in fields.items()
    ]
    return staged.select(
        "library_id", c("persistent_id").alias("itunes_id"), c("name").alias("track_name"), "artist", "album",
        *out, cast_error.alias("cast_error"))


def staging_violations(staged: DataFrame) -> DataFrame:
    """Catalog rules broken by staged rows: one row per (library, persistent id, rule)."""
    c = F.col
    int_bad = [c(f).isNotNull() & X.as_int(c(f)).isNull() for f in ("year", "play_count", "track_number", "bpm")]
    int_bad.append(c("total_time").isNotNull() & X.as_long(c("total_time")).isNull())
    int_bad += [c(f).isNotNull() & X.as_timestamp(c(f)).isNull() for f in TIMESTAMP_FIELDS]
    cast_bad = int_bad[0]
    for flag in int_bad[1:]:
        cast_bad = cast_bad | flag
    year = X.as_int(c("year"))
    rules = F.array(
        F.when(c("name").isNull(), F.lit("name")),
        F.when(c("total_time").isNull(), F.lit("length")),
        F.when(~year.between(1900, 2050), F.lit("year_range")),
        F.when(F.length("persistent_id") > 16, F.lit("id_length")),
        F.when(cast_bad, F.lit("cast")),
    )
    return (staged.select("library_id", "persistent_id", F.explode(F.array_compact(rules)).alias("rule"))
            .distinct())


def filter_audit(snapshots: DataFrame) -> DataFrame:
    """Tracks per snapshot and music-filter reason."""
    return (S.distinct_rows(snapshots)
            .groupBy(*S.SNAPSHOT_KEY, S.filter_reason().alias("reason"))
            .agg(F.count(F.lit(1)).alias("tracks")))


def staging_columns(snapshots: DataFrame) -> DataFrame:
    """Per snapshot, every slugged tag name found on its kept rows and how many kept rows carry it."""
    names = F.array_distinct(F.transform("tags", lambda t: X.slug(t.getField("tag"))))
    return (S.kept_rows(snapshots)
            .select(*S.SNAPSHOT_KEY, F.explode(names).alias("column_name"))
            .groupBy(*S.SNAPSHOT_KEY, "column_name").agg(F.count(F.lit(1)).alias("tracks")))


def duplicate_ids(snapshots: DataFrame) -> DataFrame:
    """Persistent ids carried by two or more different kept rows of one snapshot."""
    pid = S.tag("Persistent ID")
    return (S.kept_rows(snapshots).where(pid.isNotNull())
            .groupBy(*S.SNAPSHOT_KEY, pid.alias("persistent_id")).agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") > 1))


def snapshot_arrivals(snapshots: DataFrame) -> DataFrame:
    """One row per snapshot: landing range, deliveries, and ``newer_ts``, the greatest later snapshot
    of the library that landed first (null when none did).

    For each snapshot, the greatest snapshot_ts among snapshots that first landed strictly earlier is
    found with a running maximum over first-landing times; when it exceeds the snapshot's own ts, it is
    exactly the greatest newer snapshot that overtook it.
    """
    arrivals = snapshots.groupBy(*S.SNAPSHOT_KEY).agg(
        F.min("landed_at").alias("first_landed_at"), F.max("landed_at").alias("last_landed_at"),
        F.countDistinct("landed_at").alias("deliveries"))
    at_time = arrivals.groupBy("library_id", "first_landed_at").agg(F.max("snapshot_ts").alias("_ts_at"))
    before = Window.partitionBy("library_id").orderBy("first_landed_at").rowsBetween(
        Window.unboundedPreceding, -1)
    earlier = at_time.select("library_id", "first_landed_at", F.max("_ts_at").over(before).alias("_max_before"))
    return (arrivals.join(earlier, ["library_id", "first_landed_at"])
            .withColumn("newer_ts", F.when(F.col("_max_before") > F.col("snapshot_ts"), F.col("_max_before")))
            .drop("_max_before"))


def snapshot_inventory(snapshots: DataFrame) -> DataFrame:
    rows = S.distinct_rows(snapshots).groupBy(*S.SNAPSHOT_KEY).agg(F.count(F.lit(1)).alias("track_rows"))
    return (snapshot_arrivals(snapshots).join(rows, S.SNAPSHOT_KEY)
            .select(*S.SNAPSHOT_KEY, "first_landed_at", "last_landed_at", "deliveries", "track_rows",
                    F.col("newer_ts").isNotNull().alias("late")))


def late_snapshots(snapshots: DataFrame) -> DataFrame:
    return (snapshot_arrivals(snapshots).where(F.col("newer_ts").isNotNull())
            .select(*S.SNAPSHOT_KEY, "first_landed_at", "newer_ts"))


def consecutive_valid(snapshots: DataFrame) -> DataFrame:
    """(library_id, snapshot_ts, prev_ts) for each valid snapshot with an earlier valid one."""
    order = Window.partitionBy("library_id").orderBy("snapshot_ts")
    return (S.valid_snapshots(snapshots)
            .withColumn("prev_ts", F.lag("snapshot_ts").over(order))
            .where(F.col("prev_ts").isNotNull()))


def _numbered_valid(snapshots: DataFrame) -> DataFrame:
    """Valid snapshots, numbered by time within their library, with the time of the next one."""
    by_time = Window.partitionBy("library_id").orderBy("snapshot_ts")
    return materialize(S.valid_snapshots(snapshots).withColumn("number", F.row_number().over(by_time))
                       .withColumn("next_ts", F.lead("snapshot_ts").over(by_time)), "valid_snapshots")


def _followed_rows(snapshots: DataFrame, numbered: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Kept rows of valid snapshots, each with ``before``, the same persistent id's row one snapshot earlier.

    ``vanishes`` marks ids that the next valid snapshot lacks. Rows are followed by one shuffle on the id.
    """
    rows = S.with_tag_columns(snapshots.where(S.is_kept()).join(numbered, S.SNAPSHOT_KEY),
                              {"persistent_id": "Persistent ID", **columns}, [*numbered.columns])
    by_id = Window.partitionBy("library_id", "persistent_id").orderBy("number")
    before, after = F.lag(F.struct("number", *columns)).over(by_id), F.lead("number").over(by_id)
    # An id has one kept row in a valid snapshot, so rows that are equal here are repeated deliveries.
    return (rows.where(F.col("persistent_id").isNotNull()).distinct()
            .withColumn("before", before).withColumn("after", after)
            .withColumn("before", F.when(F.col("before.number") == F.col("number") - 1, F.col("before")))
            .withColumn("vanishes", F.col("next_ts").isNotNull() & ~F.col("after").eqNullSafe(F.col("number") + 1)))


def _count(column: str) -> Column:
    return F.coalesce(X.as_int(F.col(column)), F.lit(0)).cast("long")


def snapshot_changes(snapshots: DataFrame) -> DataFrame:
    """Tracks added, removed, renamed or played more between consecutive valid snapshots."""
    c = F.col
    rows = _followed_rows(snapshots, _numbered_valid(snapshots), {"name": "Name", "play_count": "Play Count"})
    more = _count("play_count") - _count("before.play_count")

    def event(when: Column, change: str, at: str = "snapshot_ts", delta: Column = F.lit(None).cast("long")) -> Column:
        return F.when(when, F.struct(c(at).alias("snapshot_ts"), F.lit(change).alias("change"), delta.alias("plays_delta")))

    both = c("before").isNotNull()
    events = F.array(event(~both & (c("number") > 1), "added"), event(c("vanishes"), "removed", "next_ts"),
                     event(both & ~c("name").eqNullSafe(c("before.name")), "renamed"),
                     event(both & (more > 0), "played", delta=more))
    return (rows.select("library_id", "persistent_id", F.explode(F.array_compact(events)).alias("e"))
            .select("library_id", "e.snapshot_ts", "persistent_id", "e.change", "e.plays_delta"))


def missed_plays(snapshots: DataFrame) -> DataFrame:
    """Per library: plays the history cannot record because snapshots keep only the last play."""
    c = F.col
    numbered = _numbered_valid(snapshots)
    rows = _followed_rows(snapshots, numbered, {"play_count": "Play Count", "play_date_utc": "Play Date UTC"})
    recorded = c("play_date_utc").isNotNull() & ~c("play_date_utc").eqNullSafe(c("before.play_date_utc"))
    sums = (rows.where(c("before").isNotNull())
            .select("library_id", (_count("play_count") - _count("before.play_count")).alias("delta"),
                    recorded.cast("long").alias("recorded"))
            .groupBy("library_id").agg(
                F.count(F.lit(1)).alias("pairs"), F.sum(F.greatest("delta", F.lit(0))).alias("total_delta"),
                F.sum("recorded").alias("recorded_plays"),
                F.sum(F.greatest(c("delta") - c("recorded"), F.lit(0))).alias("missed")))
    return (numbered.where("number = 2").select("library_id").join(sums, "library_id", "left")
            .na.fill(0, ["pairs", "total_delta", "recorded_plays", "missed"]))


def duplicate_natural_keys(staged: DataFrame) -> DataFrame:
    """Staged rows sharing (Name, Album, Artist, Track Number or '1') with another; which one the merge keeps.

    Group size and keeper are plain aggregates (partial before the shuffle), joined back by key, so a
    heavily repeated key is never gathered into one window.
    """
    c = F.col
    key = ["library_id", "name", "album", "artist", "_number"]
    rows = (staged.where(c("name").isNotNull() & c("album").isNotNull() & c("artist").isNotNull())
            .withColumn("_number", F.coalesce(c("track_number"), F.lit("1")))
            .withColumn("_count", F.coalesce(X.as_int(c("play_count")), F.lit(0))))
    groups = (rows.groupBy(*key)
              .agg(F.count(F.lit(1)).alias("_size"),
                   F.min(F.struct((-c("_count").cast("long")).alias("k"), c("persistent_id").alias("p"))).alias("_best"))
              .where(c("_size") > 1))
    return (rows.join(groups, key)
            .select("library_id", "persistent_id", "name", "album", "artist",
                    X.as_int(c("_number")).alias("track_number"), c("_count").alias("play_count"),
                    (c("persistent_id").eqNullSafe(c("_best.p"))).alias("keeper")))
