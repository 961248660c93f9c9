"""Rebuild the basketball history from archived season pages, and compare it with the stored one."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortcast.functions.columns import fill_blank, trim_space
from cohortcast.operators import evaluate
from cohortcast.plans import scoring
from cohortcast.plans.flow import write_parquet
from cohortcast.session import output_dir
from cohortcast.sources.tables import HOOP_COLUMNS, read_table
from cohortcast.spec import NBA

FIELDS = [name for name, _ in scoring.NBA_LAYOUT]


def rebuilt_history(pages: DataFrame) -> DataFrame:
    """One row per player and season in the layout of ``hoop_totals``, from the latest fetch of each page.

    A player on several pages of a season takes the row fetched last, then the higher page id and place.
    """
    rows = scoring.nba_page_rows(pages)
    rows = rows.select("season", "page_id", "row_pos", "fetched_at", *[fill_blank(c).alias(c) for c in ("player_id", "name", *FIELDS)])
    rows = rows.withColumn("_who", F.struct("season", "player_id"))
    won = evaluate.latest_by(rows, "_who", ["fetched_at", "page_id", "row_pos"], ["name", *FIELDS])
    return won.select("_who.*", "name", *FIELDS).select(*HOOP_COLUMNS)


def history_differences(rebuilt: DataFrame, stored: DataFrame) -> DataFrame:
    """``season, player_id, field, stored, page`` where the pages show a value that no stored row has.

    Blank text counts as '0' and outer white space not at all.  Of several stored values the smallest is shown.
    A player-season on one side only is one row with field 'row' and 'yes' under that side.
    """
    keys = ["season", "player_id"]
    shown = rebuilt.select(*keys, F.struct(*[trim_space(c).alias(c) for c in FIELDS]).alias("_page"))
    kept = stored.groupBy(*keys).agg(F.struct(*[F.collect_set(trim_space(fill_blank(c))).alias(c) for c in FIELDS]).alias("_stored"))
    both = shown.join(kept, keys, "full")
    yes = F.lit("yes")
    one_side = F.array(F.struct(
        F.lit("row").alias("field"), F.when(F.col("_page").isNull(), yes).alias("stored"), F.when(F.col("_stored").isNull(), yes).alias("page")))
    differing = F.filter(F.array(*[F.struct(
        F.lit(c).alias("field"), F.array_min(f"_stored.{c}").alias("stored"),
        F.when(~F.array_contains(f"_stored.{c}", F.col(f"_page.{c}")), F.col(f"_page.{c}")).alias("page")) for c in FIELDS]),
        lambda x: x.page.isNotNull())
    found = F.when(F.col("_page").isNull() | F.col("_stored").isNull(), one_side).otherwise(differing)
    return both.select(*keys, F.inline(found))


def nba_history_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the seasons 1980 to 2015 from the archived pages and list every difference from the stored history.

    Writes the rebuilt history, the differences and their number in each season, 0 included.
    """
    seasons = F.col("season").between(NBA.first_period, NBA.last_period)
    out = output_dir(spark, "nba_history_rebuild", data_dir)
    rebuilt = write_parquet(rebuilt_history(read_table(spark, data_dir, "past_pages").where(seasons)), f"{out}/history")
    found = write_parquet(history_differences(rebuilt, read_table(spark, data_dir, "hoop_totals").where(seasons)), f"{out}/differences")
    every = spark.range(NBA.first_period, NBA.last_period + 1).select(F.col("id").cast("int").alias("season"))
    every.join(found, "season", "left").groupBy("season").agg(F.count("field").alias("n_differences")).write.mode("overwrite").parquet(f"{out}/counts")
    return found
