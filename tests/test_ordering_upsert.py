"""Global positions and pages against a sorted list; upserts are idempotent and order-free."""

from __future__ import annotations

import datetime as dt
import random
import shutil

from pyspark.sql import functions as F

from cohortcast.operators import ordering
from cohortcast.operators.upsert import _merged, latest_versions, read_table_ordered, staging_path, upsert_table
from cohortcast.session import output_dir


def _rows():
    rnd = random.Random(11)
    rows = []
    for i in range(500):
        pred = None if i % 37 == 0 else round(rnd.uniform(0, 30), 1)
        rows.append((i, f"p{rnd.randint(0, 60):03d}", pred))
    return rows


def _order():
    return [F.col("predicted").desc_nulls_last(), F.col("player_id").asc(), F.col("line_no").asc()]


def _expected(rows):
    return sorted(rows, key=lambda r: (r[2] is None, -(r[2] or 0), r[1], r[0]))


def test_global_positions(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "line_no bigint, player_id string, predicted double").repartition(5)
    got = sorted((r.pos, r.line_no) for r in ordering.global_positions(df, _order(), partitions=4).collect())
    assert got == [(i + 1, r[0]) for i, r in enumerate(_expected(rows))]


def test_pages_cover_every_row_once(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "line_no bigint, player_id string, predicted double")
    seen = []
    for p in range(1, 12):
        seen += [(r.pos, r.line_no) for r in ordering.page(df, _order(), p, 50).collect()]
    assert sorted(seen) == [(i + 1, r[0]) for i, r in enumerate(_expected(rows))]


def test_a_late_page_of_an_ordered_copy_reads_only_its_own_part(spark, tmp_path):
    rows = _rows()
    df = spark.createDataFrame(rows, "line_no bigint, player_id string, predicted double").repartition(5)
    copy = ordering.write_ordered(df, _order(), str(tmp_path / "copy"), block_rows=100)
    wanted = [(i + 1, r[0]) for i, r in enumerate(_expected(rows))]
    pages = [copy.page(spark, p, 30).collect() for p in range(1, copy.last_page(30) + 1)]
    assert sorted((r.pos, r.line_no) for page in pages for r in page) == wanted
    assert len(pages) == 17 and all(len(page) == 30 for page in pages[:-1])
    for part in (tmp_path / "copy").glob("_block=[0-3]/*.parquet"):
        part.write_bytes(b"not to be read")
    assert sorted((r.pos, r.line_no) for r in copy.page(spark, 15, 30).collect()) == wanted[420:450]


def test_an_empty_report_has_one_empty_page(spark, tmp_path):
    df = spark.createDataFrame([], "line_no bigint, player_id string, predicted double")
    copy = ordering.write_ordered(df, _order(), str(tmp_path / "copy"))
    assert copy.last_page(50) == 1 and copy.page(spark, 1, 50).count() == 0


BATTING = "player_id string, year_id int, stint int, g int, ingested_at timestamp"


def _feed():
    t = dt.datetime(2000, 1, 1)
    return [
        ("a", 2000, 1, 10, t), ("a", 2000, 1, 12, t + dt.timedelta(days=30)),  # late correction
        ("a", 2000, 1, 12, t + dt.timedelta(days=30)),  # exact repeat
        ("b", 2001, 1, 5, t), ("b", 2001, 1, None, t), ("b", 2001, 1, 7, t),  # tie: greatest g wins
        ("c", 2001, 2, 3, t),
    ]


def test_latest_versions(spark):
    df = spark.createDataFrame(_feed(), BATTING)
    got = sorted((r.player_id, r.year_id, r.stint, r.g) for r in latest_versions(df, ["player_id", "year_id", "stint"], "ingested_at").collect())
    assert got == [("a", 2000, 1, 12), ("b", 2001, 1, 7), ("c", 2001, 2, 3)]


def test_latest_versions_of_some_columns_are_those_of_whole_rows(spark):
    rows = [("a", 1, x, y, z) for x in (None, 3, 5) for y in (None, 8, 2) for z in (9, None, 4)] + [("b", 2, None, 1, 1), ("b", 1, 7, 7, 7), (None, 1, 2, 3, None)]
    df = spark.createDataFrame(rows, "id string, version int, x int, y int, z int")
    whole = latest_versions(df, ["id"], "version")
    for columns in (["x"], ["y"], ["z", "x"]):
        some = latest_versions(df, ["id"], "version", columns)
        assert some.columns == ["id", *columns]
        assert sorted(some.collect(), key=str) == sorted(whole.select("id", *columns).collect(), key=str)


def test_upsert_twice_and_in_pieces(spark):
    feed = _feed()
    cols = ["player_id", "year_id", "stint", "g", "ingested_at"]
    keys = ["player_id", "year_id", "stint"]
    whole = f"{output_dir(spark, 'test_upsert_whole')}/t"
    pieces = f"{output_dir(spark, 'test_upsert_pieces')}/t"
    for _ in range(2):
        upsert_table(spark.createDataFrame(feed, BATTING), whole, keys, "ingested_at", "year_id")
    for chunk in (feed[4:], feed[:2], feed[2:4]):
        upsert_table(spark.createDataFrame(chunk, BATTING), pieces, keys, "ingested_at", "year_id")
    a = sorted(tuple(r) for r in read_table_ordered(spark, whole, cols).collect())
    b = sorted(tuple(r) for r in read_table_ordered(spark, pieces, cols).collect())
    assert a == b and len(a) == 3


def test_upsert_recovers_a_season_lost_in_a_cut_write(spark, tmp_path):
    path, args = str(tmp_path / "table"), (["id"], "v", "year")
    rows = lambda *x: spark.createDataFrame(x, "id int, v int, year int")
    upsert_table(rows((1, 1, 2000), (2, 1, 2000), (3, 1, 2001)), path, *args)
    batch = rows((2, 5, 2000))
    # The state after a stop: the merged rows are staged, the old season is gone, the new one not there yet.
    staged = rows((1, 1, 2000), (2, 5, 2000))
    staged.write.parquet(staging_path(spark, path, "batch-1"))
    shutil.rmtree(tmp_path / "table" / "year=2000")
    upsert_table(batch, path, *args, name="batch-1")
    assert sorted(map(tuple, spark.read.parquet(path).select("id", "v", "year").collect())) == [(1, 1, 2000), (2, 5, 2000), (3, 1, 2001)]


def test_upsert_reads_touched_seasons_only(spark, tmp_path):
    path = str(tmp_path / "table")
    batch = spark.createDataFrame([(1, 1, 2000), (3, 1, 2001)], "id int, v int, year int")
    upsert_table(batch, path, ["id"], "v", "year")
    merged = _merged(batch.where("year = 2001"), path, ["id"], "v", "year")
    assert "PartitionFilters: [isnotnull(year" in merged._jdf.queryExecution().toString()
