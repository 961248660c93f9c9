"""Scoring jobs: actuals extracted from stored stat pages, forecasts from submitted runs.

Stat pages hold one statistics table per page (``players_standard_batting`` for baseball,
``totals`` for basketball); only the latest fetch of each url is read.  Submitted forecasts are
the lines of ``forecast_runs``; each line is scored on its own.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortcast.functions.columns import fill_blank, id_from_link, parse_double, parse_int
from cohortcast.operators import evaluate
from cohortcast.operators.upsert import latest_versions
from cohortcast.plans.flow import curve_forecast, peer_forecast_flow, reused, write_parquet
from cohortcast.session import output_dir
from cohortcast.sources import html_tables as H
from cohortcast.sources.tables import read_table
from cohortcast.spec import MISS_MARGIN, MLB, NBA, SWEEP_STEP, SWEEP_STEPS
from cohortcast.streaming.batting_feed import KEYS, VERSION

MLB_TABLE = "players_standard_batting"
NBA_TABLE = "totals"

# Basketball totals layout: output column -> 0-based td position on the totals table.
NBA_LAYOUT = (
    ("age", 3), ("position", 2), ("team", 4), ("games", 5), ("mp", 7), ("fg_pct", 10),
    ("fg3m", 11), ("fg3_pct", 13), ("ft_pct", 20), ("reb", 23), ("ast", 24), ("stl", 25),
    ("blk", 26), ("tov", 27), ("pts", 29),
)
# Baseball actuals: output column -> header name on the batting table.
MLB_FIELDS = (("age", "Age"), ("g", "G"), ("ab", "AB"), ("h", "H"), ("hr", "HR"), ("rbi", "RBI"))


def _league_pages(spark: SparkSession, data_dir: str, league: str) -> DataFrame:
    return read_table(spark, data_dir, "stat_pages").filter(F.col("league") == league)


def nba_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Basketball ``full_table`` rows in the 18-column layout, blanks not yet filled."""
    return nba_page_rows(_league_pages(spark, data_dir, "nba"))


def nba_page_rows(pages: DataFrame) -> DataFrame:
    """Rows of the latest fetches of basketball ``pages``, as :func:`nba_rows` has them."""
    rows = H.table_rows(pages, NBA_TABLE, key_columns=("page_id", "season", "fetched_at"), with_header=False)
    return H.latest_fetches(pages, rows.select(
        "page_id", "row_pos", "fetched_at",
        H.link_id(1).alias("player_id"), H.cell(1).alias("name"), "season",
        *[H.cell(i).alias(name) for name, i in NBA_LAYOUT],
    ))


def nba_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Basketball totals from the latest page fetches, blank fields filled with '0'."""
    return nba_rows(spark, data_dir).select(
        "page_id", "row_pos", fill_blank("player_id").alias("player_id"), fill_blank("name").alias("name"),
        "season", *[fill_blank(n).alias(n) for n, _ in NBA_LAYOUT],
    )


def nba_totals_scrape(spark: SparkSession, data_dir: str) -> DataFrame:
    """The basketball totals of :func:`nba_totals`, published.

    Written once as a Parquet table and exported from it as headered CSV, so pages are parsed
    once.
    """
    path = output_dir(spark, "nba_totals_scrape", data_dir)
    table = write_parquet(nba_totals(spark, data_dir), f"{path}/totals")
    table.write.mode("overwrite").option("header", True).option("escape", '"').csv(f"{path}/totals_csv")
    return table


def mlb_actuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Baseball ``full_table`` rows of the latest page fetches, with cells named by the header."""
    pages = _league_pages(spark, data_dir, "mlb")
    rows = H.table_rows(pages, MLB_TABLE, key_columns=("page_id", "fetched_at"))
    return H.latest_fetches(pages, rows.select(
        "page_id", "row_pos", "fetched_at",
        H.link_id(1).alias("player_id"), H.cell(1).alias("name"),
        *[parse_int(F.get(F.col("cells"), F.array_position(F.col("header"), hdr).cast("int") - 1)).alias(col)
          for col, hdr in MLB_FIELDS],
        H.header_map().alias("cells"),
    ))


def mlb_actuals_scrape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Baseball actuals by header name; written as a table and exported as headered CSV.

    The CSV export carries the named cells as JSON text, since CSV has no map type.
    """
    path = output_dir(spark, "mlb_actuals_scrape", data_dir)
    table = write_parquet(mlb_actuals(spark, data_dir), f"{path}/actuals")
    (table.withColumn("cells", F.to_json("cells")).write.mode("overwrite")
     .option("header", True).option("escape", '"').csv(f"{path}/actuals_csv"))
    return table


def id_from_link_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Player links on every page: one row per page and distinct href, with its count and id."""
    links = H.page_links(read_table(spark, data_dir, "stat_pages"))
    links = links.filter(F.col("href").startswith("/players/"))
    return links.groupBy("page_id", "href").agg(F.count(F.lit(1)).alias("n")).select(
        "page_id", "href", F.col("n").cast("bigint").alias("n"), id_from_link("href").alias("player_id"))


# ----------------------------------------------------------------------------- actuals per player

def mlb_winners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per baseball player: the row of the latest fetch, then the highest row_pos."""
    rows = mlb_actuals(spark, data_dir).filter(F.col("player_id").isNotNull())
    return evaluate.latest_by(rows, "player_id", ["fetched_at", "row_pos", "page_id"], ["name", "rbi", "h"])


def nba_winners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per basketball player: the winning page row's name and per-game pts, ast and reb."""
    rows = nba_rows(spark, data_dir).filter(F.col("player_id").isNotNull())
    w = evaluate.latest_by(rows, "player_id", ["fetched_at", "row_pos", "page_id"], ["name", "games", "pts", "ast", "reb"])
    g = parse_double("games")
    g = F.when(g != 0, g)
    return w.select("player_id", "name", *[F.try_divide(parse_double(s), g).alias(s) for s in ("pts", "ast", "reb")])


def _long_actuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(league, player_id, stat, name, actual)`` for both leagues and all forecast stats."""
    mlb = mlb_winners(spark, data_dir).select(
        F.lit("mlb").alias("league"), "player_id", "name",
        F.inline(F.array(*[F.struct(F.lit(s).alias("stat"), F.col(s).cast("double").alias("actual")) for s in ("rbi", "h")])))
    nba = nba_winners(spark, data_dir).select(
        F.lit("nba").alias("league"), "player_id", "name",
        F.inline(F.array(*[F.struct(F.lit(s).alias("stat"), F.col(s).cast("double").alias("actual")) for s in ("pts", "ast", "reb")])))
    return mlb.unionByName(nba)


def scored_lines(spark: SparkSession, data_dir: str, league: str | None = None, stat: str | None = None) -> DataFrame:
    """Forecast lines with non-null predictions, each with its actual (null when none) and error."""
    lines = read_table(spark, data_dir, "forecast_runs").filter(F.col("predicted").isNotNull())
    if league:
        lines = lines.filter(F.col("league") == league)
    if stat:
        lines = lines.filter(F.col("stat") == stat)
    act = _long_actuals(spark, data_dir)
    if league:
        act = act.filter(F.col("league") == league)
    if stat:
        act = act.filter(F.col("stat") == stat)
    act = act.filter(F.col("actual").isNotNull())
    j = lines.join(act, ["league", "player_id", "stat"], "left")
    return j.withColumn("error", F.when(F.col("actual").isNotNull(), evaluate.relative_error(F.col("predicted"), F.col("actual"))))


def relative_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Relative error of every forecast line that has an actual, both leagues, all stats."""
    s = scored_lines(spark, data_dir).filter(F.col("actual").isNotNull())
    return s.select("line_no", "run_id", "player_id", "stat", "predicted", "actual", "error")


def forecast_misses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines whose relative error exceeds 0.1, with the player's name for review."""
    s = scored_lines(spark, data_dir).filter(F.col("actual").isNotNull() & (F.col("error") > MISS_MARGIN))
    return s.select("line_no", "run_id", "stat", "name", "player_id", "actual", "predicted", "error")


def join_actuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each baseball RBI forecast line paired with the player's winning actual row."""
    lines = read_table(spark, data_dir, "forecast_runs").filter((F.col("league") == "mlb") & (F.col("stat") == "rbi"))
    win = mlb_winners(spark, data_dir).select("player_id", "name", F.col("rbi").cast("double").alias("actual"))
    return lines.join(win, "player_id", "inner").select("line_no", "run_id", "player_id", "name", "predicted", "actual")


def missing_actuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run, forecast ids on none of their league's pages; the per-run counts are written too."""
    on_pages = (
        mlb_actuals(spark, data_dir).select(F.lit("mlb").alias("league"), "player_id")
        .unionByName(nba_rows(spark, data_dir).select(F.lit("nba").alias("league"), fill_blank("player_id").alias("player_id")))
        .filter(F.col("player_id").isNotNull())
    )
    lines = read_table(spark, data_dir, "forecast_runs")
    missing = lines.join(on_pages, ["league", "player_id"], "left_anti").groupBy("run_id", "player_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_lines"))
    out = output_dir(spark, "missing_actuals", data_dir)
    missing = write_parquet(missing, f"{out}/missing")
    # Every run has a count, 0 included.
    counts = lines.select("run_id").distinct().join(missing, "run_id", "left").groupBy("run_id").agg(F.count("n_lines").alias("n_missing"))
    counts.write.mode("overwrite").parquet(f"{out}/counts")
    return missing


def _score(spark: SparkSession, data_dir: str, league: str, stat: str, name: str) -> DataFrame:
    # Three outputs read the scored lines: score them (and parse the pages) once.
    s = reused(scored_lines(spark, data_dir, league, stat))
    out = output_dir(spark, name, data_dir)
    s.filter(F.col("actual").isNotNull() & (F.col("error") > MISS_MARGIN)).select(
        "run_id", "line_no", "name", "player_id", "actual", "predicted", "error"
    ).write.mode("overwrite").parquet(f"{out}/misses")
    unmatched = s.filter(F.col("actual").isNull()).select("run_id", "player_id").distinct()
    unmatched.write.mode("overwrite").parquet(f"{out}/unmatched_ids")
    unmatched.groupBy("run_id").agg(F.count(F.lit(1)).alias("n_unmatched_ids")).write.mode("overwrite").parquet(f"{out}/unmatched_counts")
    return evaluate.score_summary(s, ["run_id"], MISS_MARGIN)


def mlb_forecast_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per baseball run: 2015 RBI forecasts scored at margin 0.1, misses and unmatched ids written."""
    return _score(spark, data_dir, "mlb", "rbi", "mlb_forecast_score")


def nba_forecast_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per basketball run: 2016 points-per-game forecasts scored at margin 0.1."""
    return _score(spark, data_dir, "nba", "pts", "nba_forecast_score")


def nba_accuracy_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy of each basketball run's points forecasts at margins 0, 0.05, ..., 2.0; written."""
    s = scored_lines(spark, data_dir, "nba", "pts")
    curve = evaluate.accuracy_sweep(s, ["run_id"], evaluate.margins(SWEEP_STEPS, SWEEP_STEP))
    return write_parquet(curve, f"{output_dir(spark, 'nba_accuracy_sweep', data_dir)}/curve")


def mlb_accuracy_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy of each baseball run's RBI forecasts at margins 0, 0.05, ..., 2.0; written.

    The baseball counterpart of the basketball curve: the same 41 margins over the lines scored
    by :func:`mlb_forecast_score`.
    """
    s = scored_lines(spark, data_dir, "mlb", "rbi")
    curve = evaluate.accuracy_sweep(s, ["run_id"], evaluate.margins(SWEEP_STEPS, SWEEP_STEP))
    return write_parquet(curve, f"{output_dir(spark, 'mlb_accuracy_sweep', data_dir)}/curve")


def forecast_accuracy_by_cluster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per baseball run and player cluster: RBI forecast lines, matched lines, misses at 0.1.

    The cluster is that of the player's 2014 panel row (nearest start centre); a player whose
    2014 rows fall in two clusters counts in both.  Lines of players without a 2014 panel row
    are left out.  Shows which player profiles the forecasts serve badly.
    """
    from cohortcast.plans import baseball

    s = scored_lines(spark, data_dir, "mlb", "rbi")
    clusters = baseball.current_snapshot(spark, data_dir).select("player_id", "cluster").distinct()
    return evaluate.score_summary(s.join(clusters, "player_id", "inner"), ["run_id", "cluster"], MISS_MARGIN)


def own_forecast_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy of this library's own next-season forecasts at the 41 margins, for both sports and methods.

    Runs the peer-mean and the age-curve forecasts, and scores RBI and points per game against the stat
    pages.  A league and method without forecasts has rows too, with counts of 0.  Writes the accuracy
    curves, and the forecast ids without an actual with their number.
    """
    from cohortcast.plans import baseball, basketball

    out = output_dir(spark, "own_forecast_score", data_dir)
    sports = [
        (MLB, baseball, baseball.start_centres(spark, data_dir), "rbi"),
        (NBA, basketball, basketball.complete_centres(spark, data_dir), "pts"),
    ]
    forecasts, runs = [], []
    for preset, sport, start, stat in sports:
        # One clustering for both methods, in a folder of its own: the forecast jobs' outputs stay as they are.
        own = f"{out}/{preset.name}"
        mean, clustered, _ = peer_forecast_flow(spark, reused(sport.panel(spark, data_dir)), sport.COLS, preset, start, own,
                                                sport.PANEL_COLUMNS, list_edges=False)
        curve = curve_forecast(clustered, sport.COLS, preset, f"{own}/curves")
        for method, rows in (("mean", mean), ("curve", curve)):
            runs.append((preset.name, method))
            forecasts.append(rows.select(F.lit(preset.name).alias("league"), F.lit(method).alias("method"), "player_id",
                                         F.lit(stat).alias("stat"), F.col(stat).alias("predicted")))
    forecasts = reduce(DataFrame.unionByName, forecasts)
    actuals = _long_actuals(spark, data_dir).filter(F.col("actual").isNotNull())
    scored = forecasts.filter(F.col("predicted").isNotNull()).join(actuals, ["league", "player_id", "stat"], "left")
    scored = reused(scored.withColumn("error", F.when(F.col("actual").isNotNull(), evaluate.relative_error(F.col("predicted"), F.col("actual")))))
    group, margin_list = ["league", "method"], evaluate.margins(SWEEP_STEPS, SWEEP_STEP)
    unmatched = scored.filter(F.col("actual").isNull()).select(*group, "player_id").distinct()
    unmatched.write.mode("overwrite").parquet(f"{out}/unmatched_ids")
    unmatched.groupBy(*group).agg(F.count(F.lit(1)).alias("n_unmatched_ids")).write.mode("overwrite").parquet(f"{out}/unmatched_counts")
    every = spark.createDataFrame([(*run, m) for run in runs for m in margin_list], "league string, method string, margin double")
    curve = every.join(evaluate.accuracy_sweep(scored, group, margin_list, with_forecasts=True), [*group, "margin"], "left")
    return write_parquet(curve.fillna(0, ["n_forecasts", "n_matched", "n_misses"]), f"{out}/curves")


def last_season_values(spark: SparkSession, data_dir: str, seasons: DataFrame | None = None) -> DataFrame:
    """``(league, player_id, stat, season, repeat)``: what each player did in each season, in the terms of the forecasts.

    Baseball has season totals over the latest delivered rows; basketball per-game values of the row with
    most games, then the highest value.  With ``seasons``, rows of a column ``season``, only these are worked out.
    """
    batting, hoops = read_table(spark, data_dir, "batting"), read_table(spark, data_dir, "hoop_totals")
    if seasons is not None:
        # There are as many different seasons as years, however many rows, so every task can have them all.
        seasons = F.broadcast(seasons.select("season").distinct())
        batting = batting.join(seasons.withColumnRenamed("season", "year_id"), "year_id", "left_semi")
        hoops = hoops.join(seasons, "season", "left_semi")
    batting = latest_versions(batting, KEYS, VERSION)
    totals = batting.groupBy("player_id", "year_id").agg(*[F.sum(s).cast("double").alias(s) for s in MLB.stats])
    mlb = totals.select(F.lit("mlb").alias("league"), "player_id", F.col("year_id").alias("season"),
                        F.inline(F.array(*[F.struct(F.lit(s).alias("stat"), F.col(s).alias("repeat")) for s in MLB.stats])))
    games = parse_double("games")
    rows = hoops.select(
        "player_id", "season", F.when(games != 0, games).alias("games"),
        F.inline(F.array(*[F.struct(F.lit(s).alias("stat"), parse_double(s).alias("total")) for s in NBA.stats])))
    best = rows.where("games IS NOT NULL AND total IS NOT NULL").groupBy("player_id", "season", "stat").agg(
        F.max(F.struct("games", "total")).alias("_row"))
    nba = best.select(F.lit("nba").alias("league"), "player_id", "season", "stat", (F.col("_row.total") / F.col("_row.games")).alias("repeat"))
    return mlb.unionByName(nba).where("repeat IS NOT NULL")


def forecast_skill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each run beats repeating the player's last season: mean errors of both, per run and stat; written.

    ``skill`` is the share of the repetition's error that the forecast saves.  Lines without an actual or a
    last season are left out.
    """
    last_season = (F.col("target_season") - 1).alias("season")
    lines = scored_lines(spark, data_dir).where("actual IS NOT NULL").select("*", last_season)
    repeats = last_season_values(spark, data_dir, read_table(spark, data_dir, "forecast_runs").select(last_season))
    lines = lines.join(repeats, ["league", "player_id", "stat", "season"])
    ours, theirs = F.abs(F.col("predicted") - F.col("actual")), F.abs(F.col("repeat") - F.col("actual"))
    skill = lines.groupBy("run_id", "stat").agg(
        F.count(F.lit(1)).alias("n_lines"), F.avg(ours).alias("forecast_mae"), F.avg(theirs).alias("repeat_mae"),
        F.count_if(ours < theirs).alias("n_better"))
    skill = skill.withColumn("skill", F.when(F.col("repeat_mae") != 0, 1 - F.col("forecast_mae") / F.col("repeat_mae")))
    return write_parquet(skill, f"{output_dir(spark, 'forecast_skill', data_dir)}/skill")
