"""Report jobs over submitted forecasts and the player dimension: ordering, paging, search."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortcast.operators import ordering
from cohortcast.operators.reports import text_search
from cohortcast.session import output_dir
from cohortcast.sources.tables import read_table

REPORT_RUN = "nba-2016-mean"


def report_order():
    """Prediction descending as numbers (nulls last), then player id by code point, then line."""
    return [F.col("predicted").desc_nulls_last(), F.col("player_id").asc(), F.col("line_no").asc()]


def _points_report(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = read_table(spark, data_dir, "forecast_runs")
    return lines.filter((F.col("run_id") == REPORT_RUN) & (F.col("stat") == "pts")).select("line_no", "player_id", "predicted")


def sort_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The points report ordered by prediction (numbers, highest first), with global positions."""
    pos = ordering.global_positions(_points_report(spark, data_dir), report_order())
    return pos.select("pos", "line_no", "player_id", "predicted")


def page_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page 3 of 50 rows of the ordered points report."""
    return ordering.page(_points_report(spark, data_dir), report_order(), 3, 50).select("pos", "line_no", "player_id", "predicted")


def last_report_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """The last page of 50 rows of the ordered points report: the lowest forecasts.

    The report is written in order once, and the page reads only its own part of that copy.  Each run
    writes a copy of its own, so pages of an earlier one stay readable.
    """
    path = output_dir(spark, f"ordered_report/{uuid.uuid4().hex}", data_dir)
    copy = ordering.write_ordered(_points_report(spark, data_dir), report_order(), path)
    return copy.page(spark, copy.last_page(50), 50).select("pos", "line_no", "player_id", "predicted")


def page_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The second page of ten players (ascending id) with all their forecast lines."""
    lines = read_table(spark, data_dir, "forecast_runs").filter(F.col("run_id") == REPORT_RUN)
    out = ordering.page_of_groups(lines.select("player_id", "line_no", "stat", "predicted"), "player_id", 2, 10)
    return out.select("group_pos", "player_id", "line_no", "stat", "predicted")


def text_search_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Player dimension lines whose id or name contains 'ROS', ignoring case."""
    people = read_table(spark, data_dir, "people")
    return text_search(people, "ROS", "player_id", ["name_first", "name_last"])
