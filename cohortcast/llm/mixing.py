"""Mix the documents of several sources to target weights.

Every source gets a budget of words.  Its documents lie in a random order, given by a hash of their
ids, and are taken one after another until the budget is used up; the last one is cut to fit.  A budget
above the source's size takes whole epochs first.  The running word counts behind the cut are prefix
sums: each source's order is split into ranges, the ranges are summed, and a document's place is the sum
of the ranges before its own plus its place in there.  No task ever sorts a whole source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cohortcast.session import ensure_checkpoint_dir
from cohortcast.sources.tables import read_table

WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float, most_epochs: float) -> DataFrame:
    """Each source's word budget: its weight's part of ``share`` times all words, up to ``most_epochs`` times its size.

    ``sizes`` has a row per source with ``source`` and ``source_size``.  Sources in order of code points,
    null last, take the ``weights`` in turn.  What a full source can't take goes to the others by weight.

    Sources fill up in order of capacity per weight.  So one pass in that order tells the level (words per
    weight) at which those that are left take what is left.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(order) - 1) % len(weights)
    rows = sizes.withColumn("_weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn + 1))
    rows = rows.withColumn("_room", F.col("source_size") * float(most_epochs))
    filling = Window.orderBy(F.col("_room") / F.col("_weight"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    before = F.coalesce(F.sum("_room").over(filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    left = F.sum("_weight").over(filling.rowsBetween(0, Window.unboundedFollowing))
    rows = rows.withColumn("_level", (F.sum("source_size").over(everything) * float(share) - before) / left)
    # The first source that has room above its level, and all after it, take that level.
    rows = rows.withColumn("_place", F.row_number().over(filling))
    fits = F.col("_room") >= F.col("_level") * F.col("_weight")
    rows = rows.withColumn("_level", F.min_by("_level", F.when(fits, F.col("_place"))).over(everything))
    target = F.least("_room", F.coalesce(F.col("_level") * F.col("_weight"), F.col("_room")))
    return rows.select("source", "source_size", target.alias("target"))


def mix_documents(documents: DataFrame, weights: tuple[float, ...] = (1.0,), share: float = 1.0, most_epochs: float = 2.0) -> DataFrame:
    """How many words of each document a mix with the given source ``weights`` takes.

    Returns doc_id, source, size (words of the text; 0 for a null text), source_size, target (the source's
    budget, see :func:`source_targets`) and taken: ``size`` times the whole epochs, and what the last,
    partial epoch takes of the document.  A source's taken words add up to its target, rounded to a
    word.  The same documents give the same mix, whatever their order.  Documents without a source are
    one source; repeated rows are documents of their own; an empty table gives an empty result; other
    columns are not read.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    key = F.xxhash64(F.lit("mix"), "doc_id")
    rows = documents.select(
        "doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        # 53 bits of the hash as a number from 0 to 1.
        (key.bitwiseAND(F.lit((1 << 53) - 1)) / float(1 << 53)).alias("_key"),
    ).checkpoint()
    totals = rows.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("_rows"))
    # As many ranges as a range has rows: both grow with the root of the source.
    plan = source_targets(totals, weights, share, most_epochs).join(
        totals.select(F.col("source").alias("_source"), F.ceil(F.sqrt("_rows")).alias("_ranges")),
        F.col("source").eqNullSafe(F.col("_source"))).drop("source")
    rows = rows.join(plan, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
    rows = rows.withColumn("_range", F.floor(F.col("_key") * F.col("_ranges")))
    sums = rows.groupBy("source", "_range").agg(F.sum("size").alias("_sum"))
    ahead = Window.partitionBy("source").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = sums.select(F.col("source").alias("_source"), F.col("_range").alias("_at"),
                         F.coalesce(F.sum("_sum").over(ahead), F.lit(0)).alias("_start"))
    inside = Window.partitionBy("source", "_range").orderBy("_key", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("_inside", F.coalesce(F.sum("size").over(inside), F.lit(0)))
    rows = rows.join(starts, F.col("source").eqNullSafe(F.col("_source")) & (F.col("_range") == F.col("_at")))
    budget = F.round("target").cast("long")
    epochs = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0)
    rest = budget - epochs * F.col("source_size") - F.col("_start") - F.col("_inside")
    taken = epochs * F.col("size") + F.greatest(F.lit(0), F.least(F.col("size"), rest))
    return rows.select("doc_id", "source", "size", "source_size", "target", taken.cast("long").alias("taken"))


def first_words(text: Column, count: Column) -> Column:
    """The first ``count`` words of a text, each with the white space before it."""
    words = F.regexp_extract_all(text, F.lit(rf"[\x20\x09-\x0D]*{WORD}"), F.lit(0))
    return F.array_join(F.slice(words, F.lit(1), count.cast("int")), "")


def mixed_texts(documents: DataFrame, mix: DataFrame) -> DataFrame:
    """The texts of a mix: doc_id, epoch (from 0) and text, the last epoch of a document cut after the words taken.

    ``mix`` comes from :func:`mix_documents` over the same documents, whose ids must be unique here.
    """
    taken = mix.where("taken > 0").select("doc_id", F.col("size").alias("_size"), F.col("taken").alias("_taken"))
    rows = documents.select("doc_id", "text").join(taken, "doc_id")
    rows = rows.withColumn("epoch", F.explode(F.sequence(F.lit(0), (F.ceil(F.col("_taken") / F.col("_size")) - 1).cast("int"))))
    left = F.col("_taken") - F.col("epoch") * F.col("_size")
    return rows.select("doc_id", "epoch", F.when(left >= F.col("_size"), F.col("text")).otherwise(first_words(F.col("text"), left)).alias("text"))


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents mixed with source weights 3, 1, 2 in turn, to one and a half times their words."""
    mix = mix_documents(read_table(spark, data_dir, "documents"), (3.0, 1.0, 2.0), share=1.5, most_epochs=2.0)
    return mix.select("doc_id", "size", "source_size", "target", "taken", "source")
