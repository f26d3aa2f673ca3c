"""Mixing of text sources to target weights, with DataFrame functions alone.

Each document gets a hash-random key. Within its source, documents are ranged by that key, running sums
of their sizes are taken per range and offset by the totals of the ranges before, and the source is cut
where its budget is reached. A source whose budget exceeds its size is repeated in whole epochs first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spinlog.session import materialize

WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = (1, 2, 3), max_epochs: int = 3) -> DataFrame:
    """Words to take of each source: ``source``, ``source_size``, ``target``.

    ``sizes`` has one row per source. Sources in code-point order, null last, weigh ``weights`` in turn
    and share the sum of all sizes. No target exceeds ``max_epochs`` times its source's size; what is cut
    off there is shared anew by weight. Sources ordered by size per weight reach that limit in turn, so
    the level at which the rest share follows from running sums over the sources.
    """
    by_name = Window.orderBy(F.col("source").isNull(), "source")
    weight = F.element_at(F.array(*map(F.lit, weights)), ((F.row_number().over(by_name) - 1) % len(weights) + 1))
    limit = (F.col("source_size") * max_epochs).cast("double")
    by_limit = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").isNull(), "source")
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    after = by_limit.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.orderBy(F.lit(1)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    # If all sources before this one are at their limit, the rest share this much per unit of weight. The
    # first source that this leaves below its own limit sets the level for all that follow.
    share = ((F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0.0)))
             / F.sum("weight").over(after))
    return (sizes.withColumn("weight", weight).withColumn("limit", limit).withColumn("share", share)
            .withColumn("free", F.col("share") * F.col("weight") <= F.col("limit"))
            .withColumn("level", F.first(F.when(F.col("free"), F.col("share")), ignorenulls=True)
                        .over(by_limit.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)))
            .select("source", "source_size",
                    F.least("limit", F.coalesce(F.col("level") * F.col("weight"), F.col("limit"))).alias("target")))


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = (1, 2, 3), max_epochs: int = 3, seed: int = 0,
                rows_per_range: int = 100_000) -> DataFrame:
    """How much the mix takes of every document.

    Returns ``doc_id``, ``size`` (words), ``source_size``, ``target`` (of its source), ``taken`` (words
    taken, repeats counted) and ``epochs``. Of the document that crosses its source's budget only the missing words
    are taken, so each source meets its target to the word. ``epochs`` is how often the document comes where documents
    are taken whole: then the one that crosses the budget is in if that lands nearer to it. Keys hash the id and the
    text's digest, so a rerun gives the same mix. A null text has no words and is never taken; a null
    source is a source of its own. Every input row gives one output row; other columns are ignored.
    ``rows_per_range`` bounds the rows that one range sorts, so a source of any size is split.
    """
    sized = materialize(docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), "source", word_count(F.col("text")).alias("size"),
        F.xxhash64(F.lit(seed), "doc_id", "text").alias("key")), "mixing_sizes")
    ranges = 1 + sized.count() // rows_per_range
    ranges = max(ranges, int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    # Keys are uniform, so equal slices of their span hold equal shares of a source.
    sized = sized.withColumn("range", F.floor((F.col("key") / F.lit(2.0 ** 64) + 0.5) * ranges))
    totals = materialize(sized.groupBy("source", "range").agg(F.sum("size").alias("range_size")), "mixing_ranges")
    targets = source_targets(totals.groupBy("source").agg(F.sum("range_size").alias("source_size")),
                             weights, max_epochs)
    earlier = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (totals.withColumn("offset", F.coalesce(F.sum("range_size").over(earlier), F.lit(0)))
               .join(targets.withColumnRenamed("source", "target_source"),
                     F.col("source").eqNullSafe(F.col("target_source")))
               .select(F.col("source").alias("range_source"), F.col("range").alias("range_no"), "offset",
                       "source_size", "target"))
    within = Window.partitionBy("source", "range").orderBy("key", "doc_id").rowsBetween(Window.unboundedPreceding, -1)
    placed = (sized.withColumn("within", F.coalesce(F.sum("size").over(within), F.lit(0)))
              .join(materialize(offsets, "mixing_offsets"),
                    F.col("source").eqNullSafe(F.col("range_source")) & (F.col("range") == F.col("range_no"))))
    whole = F.floor(F.col("target") / F.greatest("source_size", F.lit(1)))
    left = F.col("target") - whole * F.col("source_size")  # of the budget, for the last epoch
    before = F.col("offset") + F.col("within")
    epochs = F.when(F.col("size") == 0, 0).otherwise(whole + (before + F.col("size") / 2 < left).cast("long"))
    taken = whole * F.col("size") + F.greatest(F.lit(0), F.least(F.col("size"), F.floor(left) - before))
    return (placed.withColumn("epochs", epochs.cast("long"))
            .select("doc_id", "size", "source_size", "target", taken.cast("long").alias("taken"),
                    "epochs"))


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: each row of ``docs`` as often as :func:`mix_sources` takes it, with all its columns.

    Rows without an id or without words have nothing to weigh and are left out.
    """
    epochs = materialize(mix_sources(docs, **options).where("epochs > 0")
                         .groupBy(F.col("doc_id").alias("mixed_id")).agg(F.max("epochs").alias("mixed_epochs")),
                         "mixing_epochs")
    # With a row for nearly every document, the counts are never broadcast.
    return (docs.join(epochs.hint("merge"), F.col("doc_id") == F.col("mixed_id"))
            .withColumn("mixed_epoch", F.explode(F.sequence(F.lit(1).cast("long"), "mixed_epochs")))
            .select(docs.columns))
