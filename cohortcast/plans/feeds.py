"""Batting feed jobs: CSV export, current-table upserts (batch and streaming)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortcast.operators.upsert import read_table_ordered, upsert_table
from cohortcast.session import output_dir
from cohortcast.sources.csv_io import read_text_csv, write_csv
from cohortcast.sources.tables import BATTING_COLUMNS, read_table
from cohortcast.streaming.batting_feed import KEYS, PARTITION, VERSION, run_stream_upsert


def csv_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the batting table as headered CSV part files (replacing the folder) and read it back as text."""
    path = f"{output_dir(spark, 'csv_sink', data_dir)}/batting_csv"
    write_csv(read_table(spark, data_dir, "batting"), path)
    return read_text_csv(spark, path, line_breaks=True)


def batting_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the batting feed into the current table: the latest version per player, season and stint."""
    path = f"{output_dir(spark, 'batting_upsert', data_dir)}/current"
    upsert_table(read_table(spark, data_dir, "batting"), path, KEYS, VERSION, PARTITION)
    return read_table_ordered(spark, path, BATTING_COLUMNS)


def batting_stream_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same current table, kept up to date from the feed read as a stream."""
    out = output_dir(spark, "batting_stream_upsert", data_dir)
    # As a pattern, the path may name one file or a folder of part files.
    feed = f"{data_dir.rstrip('/')}/{{batting.parquet}}"
    return run_stream_upsert(spark, feed, f"{out}/current", f"{out}/progress")
