"""CSV round trips keep every value: quotes, separators, line breaks, spaces, empty strings."""

from __future__ import annotations

import os

# Made-up rows for the test.
ROWS = [
    ("a", 1, ' lead and trail ', 'quote " inside'),
    ("b", 2, "comma, here", "line\nbreak"),
    ("c", 3, "", None),
    ("d", None, "Ünïcödé", "x"),
]
SCHEMA = "k string, n int, s string, t string"


def test_batting_sink_round_trips_values_and_instants(spark):
    from pyspark.sql import functions as F

    from cohortcast.plans import feeds
    from cohortcast.sources.tables import read_table
    from tests.helpers import bag, data_dir

    d = data_dir("odd")
    back = feeds.csv_sink(spark, d)
    batting = read_table(spark, d, "batting")
    text = [c for c in batting.columns if c != "ingested_at"]
    want = batting.select(*[F.col(c).cast("string") for c in text], "ingested_at")
    got = back.select(*text, F.col("ingested_at").cast("timestamp").alias("ingested_at"))
    assert bag(got.collect()) == bag(want.collect())
