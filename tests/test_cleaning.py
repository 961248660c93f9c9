"""Boundary cases of filters, blank handling, number parsing, ids and peer lists."""

from __future__ import annotations

from cohortcast.functions.columns import fill_blank, id_from_link, parse_double, parse_int
from cohortcast.operators.cleaning import cast_text_columns, min_exposure, min_usage, period_range, rates_or_zero
from cohortcast.operators.dimension import birth_years, derive_age
from cohortcast.operators.reports import text_search, upsert_point
from cohortcast.plans.baseball import explode_peers


def test_period_range_inclusive(spark):
    df = spark.createDataFrame([(1979,), (1980,), (2014,), (2015,), (None,)], "y int")
    assert sorted(r.y for r in period_range(df, "y", 1980, 2014).collect()) == [1980, 2014]


def test_min_exposure_strict(spark):
    df = spark.createDataFrame([(121,), (122,), (None,)], "g int")
    assert [r.g for r in min_exposure(df, "g", 121).collect()] == [122]


def test_min_usage_strict(spark):
    df = spark.createDataFrame([(1050.0, 70.0), (1051.0, 70.0)], "mp double, g double")
    assert [r.mp for r in min_usage(df, "mp", "g", 15.0).collect()] == [1051.0]


def test_fill_blank(spark):
    df = spark.createDataFrame([(None,), ("",), ("\t",), ("  ",), (".512",), (" n/a ",)], "v string")
    assert [r.v for r in df.select(fill_blank("v").alias("v")).collect()] == ["0", "0", "0", "0", ".512", " n/a "]


def test_parse_numbers(spark):
    df = spark.createDataFrame([(" 12",), (".456",), ("n/a",), ("—",), ("1,0408",), ("",), (None,), ("12.5",)], "v string")
    rows = df.select(parse_double("v").alias("d"), parse_int("v").alias("i")).collect()
    assert [r.d for r in rows] == [12.0, 0.456, None, None, None, None, None, 12.5]
    assert [r.i for r in rows] == [12, None, None, None, None, None, None, None]


def test_bad_fields_count(spark):
    df = spark.createDataFrame([("n/a", " 3 ", "")], "a string, b string, c string")
    r = cast_text_columns(df, ["a", "b", "c"], [], "bad").collect()[0]
    assert (r.a, r.b, r.c, r.bad) == (None, 3, None, 1)


def test_rates_or_zero(spark):
    df = spark.createDataFrame([("140", "70"), ("", "70"), ("5", "0"), ("5", "x")], "v string, g string")
    out = df.select(rates_or_zero({"v": "v"}, "g")["v"].alias("r")).collect()
    assert [r.r for r in out] == [2.0, 0.0, 0.0, 0.0]


def test_birth_year_last_non_blank_wins(spark):
    people = spark.createDataFrame(
        [("a", 1, 1990), ("a", 2, None), ("b", 1, 1980), ("b", 2, 1981), ("c", 1, None)],
        "player_id string, line_no bigint, birth_year int")
    got = {r.player_id: (r.n_lines, r.birth_year) for r in birth_years(people).collect()}
    assert got == {"a": (2, 1990), "b": (2, 1981), "c": (1, None)}


def test_derive_age(spark):
    people = spark.createDataFrame([("x", 1, 1990), ("y", 1, None)], "player_id string, line_no bigint, birth_year int")
    facts = spark.createDataFrame([("x", 2014), ("y", 2014), ("z", 2014), ("x", 2014)], "player_id string, year_id int")
    rows = derive_age(facts, people).collect()
    assert sorted((r.player_id, r.age) for r in rows) == [("x", 24), ("x", 24)]


def test_id_from_link(spark):
    df = spark.createDataFrame([("/p/x/doe01.html",), ("/p/x/j.doe01.html",), ("/p/x/plain",)], "h string")
    assert [r.i for r in df.select(id_from_link("h").alias("i")).collect()] == ["doe01", "j", "plain"]


def test_explode_peer_list(spark):
    df = spark.createDataFrame([("a", "a;b;b;c;"), ("d", None), ("e", ";;f")], "player string, similar_players string")
    assert sorted((r.player, r.peer) for r in explode_peers(df).collect()) == [("a", "b"), ("a", "b"), ("a", "c"), ("e", "f")]


def test_upsert_point(spark):
    series = spark.createDataFrame([("p", 23, 2000, 10.0), ("q", 23, 2000, 10.0)], "k string, age int, year_id int, value double")
    points = spark.createDataFrame([("p", 24, 15.0), ("q", 23, 15.0)], "k string, age int, value double")
    got = sorted(tuple(r) for r in upsert_point(series, points, "k", "age", "value", ["year_id", "value"]).collect())
    assert got == [("p", 23.0, 10.0, False), ("p", 24.0, 15.0, True), ("q", 23.0, 15.0, True)]


def test_text_search_unicode_case(spark):
    # Invented names, made up for the test.
    people = spark.createDataFrame(
        [("a1", " Öla", "Berg"), ("b2", "ola", None), ("c3", "Ann", "ROSE"), ("dros4", None, None)],
        "player_id string, name_first string, name_last string")
    assert sorted(r.player_id for r in text_search(people, "öla", "player_id", ["name_first", "name_last"]).collect()) == ["a1"]
    assert sorted(r.player_id for r in text_search(people, "ROS", "player_id", ["name_first", "name_last"]).collect()) == ["c3", "dros4"]


def test_id_from_link_extension_only(spark):
    df = spark.createDataFrame([("/p/x/j.doe01.html",), ("/p/x/plain",)], "h string")
    assert [r.i for r in df.select(id_from_link("h", strip_extension_only=True).alias("i")).collect()] == ["j.doe01", "plain"]
