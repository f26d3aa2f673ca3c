"""Track identities across persistent-id changes, as connected components of id links.

Two persistent ids of a library are linked when they share (Name, Album, Artist, Track Number or '1')
inside one snapshot, or when between consecutive valid snapshots one vanishes and the other appears with
that same key. Each key group is linked as a star to its smallest id (never all pairs), and their
connected components are the identities.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spinlog.operators.components import connected_components
from spinlog.operators.staging import consecutive_valid
from spinlog.sources import snapshots as S

KEY_TAGS = {"persistent_id": "Persistent ID", "name": "Name", "album": "Album", "artist": "Artist",
            "track_number": "Track Number"}
KEY = ["name", "album", "artist", "number"]


def _keyed_rows(snapshots: DataFrame) -> DataFrame:
    rows = S.with_tag_columns(S.valid_kept_rows(snapshots), KEY_TAGS)
    return (rows.where(F.col("persistent_id").isNotNull())
            .withColumn("number", F.coalesce("track_number", F.lit("1")))
            .drop("track_number"))


def _star_edges(members: DataFrame, group: list[str]) -> DataFrame:
    """Link every member of each group to the group's smallest persistent id."""
    complete = members.where(F.col("name").isNotNull() & F.col("album").isNotNull() & F.col("artist").isNotNull())
    hubs = complete.groupBy(*group).agg(F.min("persistent_id").alias("hub"))
    return (complete.join(hubs, group)
            .select("library_id", F.col("persistent_id").alias("src"), F.col("hub").alias("dst"))
            .where(F.col("src") != F.col("dst")))


def id_links(snapshots: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(vertices, edges): every persistent id of valid snapshots, and links between them."""
    rows = _keyed_rows(snapshots)
    vertices = rows.select("library_id", "persistent_id").distinct()
    same_snapshot = _star_edges(rows, ["library_id", "snapshot_ts", *KEY])
    pairs = consecutive_valid(snapshots)
    current = rows.join(pairs, S.SNAPSHOT_KEY, "left_semi")
    previous = (rows.join(pairs.select("library_id", F.col("prev_ts").alias("snapshot_ts"),
                                       F.col("snapshot_ts").alias("_cur")), S.SNAPSHOT_KEY)
                .withColumn("snapshot_ts", F.col("_cur")).drop("_cur"))
    ident = [*S.SNAPSHOT_KEY, "persistent_id"]
    appeared = current.join(previous, ident, "left_anti")
    vanished = previous.join(current, ident, "left_anti")
    across = _star_edges(appeared.unionByName(vanished), ["library_id", "snapshot_ts", *KEY])
    return vertices, same_snapshot.unionByName(across).distinct()


def components(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Label every vertex with the smallest persistent id of its connected component."""
    width = F.length("library_id") + 1

    def node(persistent_id: str) -> Column:
        return F.concat("library_id", F.lit("|"), persistent_id)

    labels = connected_components(edges.select(node("src").alias("a"), node("dst").alias("b")))
    named = vertices.withColumn("node", node("persistent_id")).join(labels, "node", "left")
    return named.select("library_id", "persistent_id",
                        F.coalesce(F.substr("component", width + 1), "persistent_id").alias("identity"))


def identity_chains(snapshots: DataFrame) -> DataFrame:
    vertices, edges = id_links(snapshots)
    return components(vertices, edges)
