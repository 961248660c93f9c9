"""The streaming upsert: files in several batches, a stop and a restart, same table as a batch merge."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from cohortcast.operators.upsert import latest_versions
from cohortcast.plans import feeds
from cohortcast.streaming.batting_feed import KEYS, VERSION, run_stream_upsert
from cohortcast.sources.tables import BATTING_COLUMNS, read_table
from tests.helpers import bag, data_dir


def test_restart_resumes_without_loss_or_double_apply(spark):
    batting = read_table(spark, data_dir("odd"), "batting")
    base = tempfile.mkdtemp(prefix="stream-test-")
    feed, table, progress = f"{base}/feed", f"{base}/table", f"{base}/progress"
    # The feed arrives as eight files in no particular order; corrections may come first.
    parts = batting.withColumn("_part", (F.hash("player_id", "stint", "ingested_at") % 8 + 8) % 8)
    for i in (3, 0, 5):
        parts.filter(F.col("_part") == i).drop("_part").write.mode("append").parquet(feed)
    run_stream_upsert(spark, feed, table, progress, max_files_per_trigger=1)
    for i in (1, 7, 2, 6, 4):
        parts.filter(F.col("_part") == i).drop("_part").write.mode("append").parquet(feed)
    out = run_stream_upsert(spark, feed, table, progress, max_files_per_trigger=2)
    again = run_stream_upsert(spark, feed, table, progress)
    want = bag(latest_versions(batting, list(KEYS), VERSION).select(*BATTING_COLUMNS).collect())
    assert bag(out.collect()) == want
    assert bag(again.collect()) == want


def test_feed_stored_as_part_files(spark, tmp_path):
    feed = spark.read.parquet(data_dir("sf0.001") + "/batting.parquet")
    feed.repartition(3).write.parquet(str(tmp_path / "batting.parquet"))
    assert feeds.batting_stream_upsert(spark, str(tmp_path)).count() == feed.select("player_id", "year_id", "stint").distinct().count()
