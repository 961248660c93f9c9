"""Typed access to the input tables of a data folder (one Parquet dataset per table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name``; Catalyst prunes columns and pushes filters into the scan."""
    return spark.read.parquet(table_path(data_dir, name))


BATTING_COLUMNS = (
    "player_id", "year_id", "stint", "team_id", "lg_id", "g", "ab", "r", "h", "doubles",
    "triples", "hr", "rbi", "sb", "cs", "bb", "so", "ibb", "hbp", "sh", "sf", "gidp",
    "ingested_at",
)

HOOP_TEXT_COLUMNS = (
    "name", "age", "position", "team", "games", "mp", "fg_pct", "fg3m", "fg3_pct", "ft_pct",
    "reb", "ast", "stl", "blk", "tov", "pts",
)

HOOP_COLUMNS = ("player_id", "name", "season") + HOOP_TEXT_COLUMNS[1:]

PEOPLE_COLUMNS = (
    "player_id", "line_no", "name_first", "name_last", "name_given", "birth_year",
    "birth_month", "birth_country", "bats", "throws", "debut", "weight", "height",
)


def read_period_extracts(spark: SparkSession, root: str, period_col: str, columns: tuple[str, ...] | None = None) -> DataFrame:
    """Stack per-period extracts stored as ``<root>/<period_col>=<value>/`` folders.

    One scan over all extracts; each row is tagged with its extract's period from the folder
    name, duplicates kept.  Extract folders may be listed in any order.
    """
    df = spark.read.option("basePath", root).parquet(root)
    df = df.withColumn(period_col, df[period_col].cast("int"))
    return df.select(*columns) if columns else df
