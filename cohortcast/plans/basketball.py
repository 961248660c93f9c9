"""Basketball jobs: scraped season totals to per-game panels, clusters, peers and reports.

Input is ``hoop_totals`` (all stats as scraped text) and ``start_centres``.  A text field
"reads as a number" when, trimmed of white space, it is a plain decimal number.
"""

from __future__ import annotations

from dataclasses import replace
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortcast.functions.columns import fill_blank, parse_double, parse_int, parse_whole, trim_space
from cohortcast.operators import clustering, evaluate, peers
from cohortcast.operators.cleaning import cast_text_columns, fill_blanks, min_exposure, min_usage, rates_or_zero
from cohortcast.operators.reports import two_row_comparison
from cohortcast.plans import scoring
from cohortcast.plans.flow import curve_forecast, peer_forecast_flow, reused, write_parquet
from cohortcast.session import output_dir
from cohortcast.sources.tables import HOOP_COLUMNS, HOOP_TEXT_COLUMNS, read_table
from cohortcast.spec import NBA, LeaguePreset

COLS = peers.PanelColumns(entity="player_id", period="season", age="age", cluster="cluster")
STATS = list(NBA.stats)
PANEL_COLUMNS = ["cluster", "player_id", "name", "age", "season", "games", "pts", "ast", "reb"]
PERCENTAGES = ("fg_pct", "fg3_pct", "ft_pct")
ALL_STATS = replace(NBA, stats=(*NBA.stats, "stl", "blk", "tov", "fg3m", *PERCENTAGES))


def panel_with_rejects(raw: DataFrame, preset: LeaguePreset = NBA) -> tuple[DataFrame, DataFrame]:
    """``(panel, rejects)`` of season totals in the layout of ``hoop_totals``.

    The panel has the preset's stats per game, percentages as they stand.  Rejects are the rows in the
    preset's seasons with a used field that does not read as a number.  Points, assists and rebounds must
    be there; blank text in any other stat counts as 0, as the scraper writes it.
    """
    fields = {"age": parse_whole("age"), "games": parse_whole("games"), "mp": parse_double("mp")}
    fields |= {s: parse_double(s if s in STATS else fill_blank(s)) for s in preset.stats}
    # Parsed once per row into a struct, which the filters and the panel both read.
    parsed = raw.filter(F.col("season").between(preset.first_period, preset.last_period)).withColumn(
        "_n", F.struct(*[v.alias(name) for name, v in fields.items()]))
    readable = reduce(and_, [F.col(f"_n.{name}").isNotNull() for name in fields])
    rejects = parsed.filter(~readable).drop("_n")
    typed = parsed.filter(readable).select("player_id", "name", "season", "_n.*")
    typed = min_usage(min_exposure(typed, "games", preset.min_exposure), "mp", "games", preset.usage_ratio)
    panel = typed.select("player_id", "name", "season", "age", "games", *[
        (F.col(s) if s in PERCENTAGES else F.col(s) / F.col("games")).alias(s) for s in preset.stats])
    return panel, rejects


def panel(spark: SparkSession, data_dir: str) -> DataFrame:
    return panel_with_rejects(read_table(spark, data_dir, "hoop_totals"))[0]


def write_rejects(rejects: DataFrame, out: str) -> None:
    """Set aside the unreadable rows, with their count."""
    rejects = write_parquet(rejects, f"{out}/rejected_rows")
    rejects.groupBy().agg(F.count(F.lit(1)).alias("n_rejected")).write.mode("overwrite").parquet(f"{out}/rejected_count")


def start_centres(spark: SparkSession, data_dir: str) -> clustering.Centres:
    sc = read_table(spark, data_dir, "start_centres").filter(F.col("league") == NBA.name)
    return clustering.load_centres(sc, STATS)


def complete_centres(spark: SparkSession, data_dir: str) -> clustering.Centres:
    """The start centres that have every coordinate; no row is nearest to any other."""
    return [c for c in start_centres(spark, data_dir) if None not in c[1]]


# ----------------------------------------------------------------------------- forecast jobs

def nba_peer_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-game peer-mean forecasts of 2016 for 2015 players; rejects, centres, panel, edges written."""
    out = output_dir(spark, "nba_peer_forecast", data_dir)
    p, rejects = panel_with_rejects(read_table(spark, data_dir, "hoop_totals"))
    write_rejects(rejects, out)
    fc, _, _ = peer_forecast_flow(spark, reused(p), COLS, NBA, complete_centres(spark, data_dir), out, PANEL_COLUMNS)
    return fc


def nba_all_stats_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """2016 forecasts of ten stats: the three of the peer forecast, steals, blocks, turnovers, threes and percentages.

    The start centres know three stats, so each panel row first joins its nearest one on those, and
    every group's mean on all ten stats is where its cluster starts.
    """
    out = output_dir(spark, "nba_all_stats_forecast", data_dir)
    p, rejects = panel_with_rejects(read_table(spark, data_dir, "hoop_totals"), ALL_STATS)
    write_rejects(rejects, out)
    p = reused(p)
    near = clustering.assign_clusters(p, STATS, start_centres(spark, data_dir))
    start = clustering.cluster_means(near, ALL_STATS.stats)
    fc, _, _ = peer_forecast_flow(spark, p, COLS, ALL_STATS, start, out, [*PANEL_COLUMNS, *ALL_STATS.stats[len(STATS):]],
                                  list_edges=False)
    return fc


def add_seasons(history: DataFrame, scraped: DataFrame) -> DataFrame:
    """The history with the scraped rows added; a scraped season replaces the history's rows of it."""
    kept = history.join(scraped.select("season").distinct(), "season", "left_anti")
    return kept.select(*HOOP_COLUMNS).unionByName(scraped.select(*HOOP_COLUMNS))


def nba_season_rollover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the season on the stat pages to the history, written out, and forecast its players' next one."""
    out = output_dir(spark, "nba_season_rollover", data_dir)
    scraped = reused(scoring.nba_totals(spark, data_dir))
    history = write_parquet(add_seasons(read_table(spark, data_dir, "hoop_totals"), scraped), f"{out}/history")
    season = NBA.current_period + 1
    preset = replace(NBA, last_period=season, current_period=season)
    p, rejects = panel_with_rejects(history, preset)
    write_rejects(rejects, out)
    fc, _, _ = peer_forecast_flow(spark, reused(p), COLS, preset, complete_centres(spark, data_dir), out, PANEL_COLUMNS,
                                  list_edges=False)
    return fc


def nba_forecast_mllib(spark: SparkSession, data_dir: str) -> DataFrame:
    """The peer forecast with 40 clusters from MLlib's own k-means (k-means|| start, its own
    convergence tolerance), used as fitted."""
    p = reused(panel(spark, data_dir))
    result = clustering.mllib_kmeans(p, STATS, NBA.k, NBA.max_rounds)
    fc, _, _ = peer_forecast_flow(spark, p, COLS, NBA, result.centres, output_dir(spark, "nba_forecast_mllib", data_dir),
                                  PANEL_COLUMNS, refine=False)
    return fc


def nba_curve_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """2016 per-game stats from a quadratic age curve fitted by gradient descent to peers' careers."""
    p = reused(panel(spark, data_dir))
    result = clustering.lloyd_kmeans(p, STATS, complete_centres(spark, data_dir), NBA.max_rounds)
    clustered = reused(clustering.assign_clusters(p, STATS, result.centres).select(*PANEL_COLUMNS))
    return curve_forecast(clustered, COLS, NBA, output_dir(spark, "nba_curve_forecast", data_dir))


def cluster_centers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The refined basketball centres with their ids, written with stat names as header.

    Of the 40 start centres, those without a coordinate are left out.
    """
    result = clustering.lloyd_kmeans(panel(spark, data_dir), STATS, complete_centres(spark, data_dir), NBA.max_rounds)
    df = clustering.centres_with_counts(spark, result, STATS, count_col=None)
    return write_parquet(df, f"{output_dir(spark, 'cluster_centers', data_dir)}/centres")


def assign_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each panel row labelled with its nearest given start centre."""
    p = clustering.assign_clusters(panel(spark, data_dir), STATS, start_centres(spark, data_dir))
    return p.select("player_id", "season", *STATS, "cluster")


# ----------------------------------------------------------------------------- cleaning jobs

def cast_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scraped text fields as integers and doubles; unreadable text counted in ``bad_fields``."""
    raw = read_table(spark, data_dir, "hoop_totals")
    ints = ["age", "games", "mp", "fg3m", "reb", "ast", "stl", "blk", "tov", "pts"]
    doubles = ["fg_pct", "fg3_pct", "ft_pct"]
    out = cast_text_columns(raw, ints, doubles, "bad_fields")
    return out.select("player_id", "name", "season", "age", "position", "team", "games", "mp", "fg_pct", "fg3m",
                      "fg3_pct", "ft_pct", "reb", "ast", "stl", "blk", "tov", "pts",
                      F.col("bad_fields").cast("int").alias("bad_fields"))


def fill_blanks_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null or blank text fields written as '0', as the scraper writes them."""
    raw = read_table(spark, data_dir, "hoop_totals")
    return fill_blanks(raw, [c for c in ("player_id",) + HOOP_TEXT_COLUMNS])


def min_usage_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows whose minutes exceed 15 per game, strictly; rows stay as text."""
    raw = read_table(spark, data_dir, "hoop_totals")
    return min_usage(raw, parse_double("mp"), parse_double("games"), NBA.usage_ratio)


def per_exposure_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Points, assists and rebounds per game; field-goal percentage copied."""
    raw = read_table(spark, data_dir, "hoop_totals")
    g = parse_double("games")
    g0 = F.when(g != 0, g)
    return raw.select(
        "player_id", "season", parse_int("games").alias("games"),
        *[F.try_divide(parse_double(s), g0).alias(s) for s in STATS],
        parse_double("fg_pct").alias("fg_pct"),
    )


def rates_or_zero_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest-time per-game values, 0.0 when a value or the games count is unusable."""
    raw = read_table(spark, data_dir, "hoop_totals")
    stats = ["fg3m", "reb", "ast", "stl", "blk", "tov", "pts"]
    rates = rates_or_zero({s: s for s in stats}, "games")
    return raw.select("player_id", "season", F.coalesce(parse_double("mp"), F.lit(0.0)).alias("mp"), *[rates[s].alias(s) for s in stats])


# ----------------------------------------------------------------------------- report jobs

def models_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each current player's 2015 season and its forecast as two rows, Actual and Predicted."""
    p = clustering.assign_clusters(panel(spark, data_dir), STATS, start_centres(spark, data_dir))
    cur = p.filter(F.col("season") == NBA.current_period)
    lines = read_table(spark, data_dir, "forecast_runs").filter(F.col("run_id") == "nba-2016-mean")
    first = evaluate.first_by(lines, ["player_id", "stat"], ["line_no"], ["predicted"])
    wide = first.groupBy("player_id").agg(
        *[F.max(F.when(F.col("stat") == s, F.col("predicted"))).alias(f"p_{s}") for s in STATS])
    complete = None
    for s in STATS:
        complete = F.col(f"p_{s}").isNotNull() if complete is None else (complete & F.col(f"p_{s}").isNotNull())
    wide = wide.filter(complete)
    j = cur.join(wide, "player_id", "inner")
    actual = {"type": F.lit("Actual"), "age": F.col("age").cast("int"), **{s: F.col(s).cast("double") for s in STATS}}
    predicted = {"type": F.lit("Predicted"), "age": (F.col("age") + 1).cast("int"),
                 **{s: F.col(f"p_{s}").cast("double") for s in STATS}}
    return two_row_comparison(j, ["player_id", "name", "cluster"], actual, predicted)


# Stat code -> display label of the career pivot.
DATASET_LABELS = (
    ("fg3m", "3-point Field Goals"), ("reb", "Rebounds"), ("ast", "Assists"), ("stl", "Steals"),
    ("blk", "Blocks"), ("tov", "Turnovers"), ("pts", "Points"),
)
DATASET_AGES = list(range(20, 37))


def dataset_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per player and stat with a column per age 20..36 (latest season, then largest value).

    The name is that of the player's latest season at any age.
    """
    raw = read_table(spark, data_dir, "hoop_totals")
    rows = raw.withColumn("_age", parse_int("age")).filter(F.col("_age").between(DATASET_AGES[0], DATASET_AGES[-1]))
    names = raw.groupBy("player_id").agg(
        F.min_by(trim_space("name"), F.struct(-F.col("season"), trim_space("name"))).alias("name"))
    long = rows.select(
        "player_id", "season", "_age",
        F.inline(F.array(*[F.struct(F.lit(code).alias("stat"), parse_double(code).alias("v")) for code, _ in DATASET_LABELS])),
    )
    piv = long.groupBy("player_id", "stat").pivot("_age", DATASET_AGES).agg(
        F.max_by(F.col("v"), F.struct(F.col("season"), F.col("v"))))
    label = F.create_map(*[x for code, lab in DATASET_LABELS for x in (F.lit(code), F.lit(lab))])
    return piv.join(names, "player_id", "inner").select(
        "player_id", label[F.col("stat")].alias("stat"), "name",
        *[F.col(str(a)).cast("double").alias(f"age{a}") for a in DATASET_AGES])


def nba_cluster_view(spark: SparkSession, data_dir: str, x: str = "reb", y: str = "pts") -> DataFrame:
    """Basketball centres and member seasons as labelled points on two per-game stats.

    The scatter report's basketball view: members are labelled by name, centres by
    ``'center ' + id``; clusters come from the given start centres.  Defaults: rebounds across,
    points up.
    """
    centres = start_centres(spark, data_dir)
    cl = clustering.assign_clusters(panel(spark, data_dir), STATS, centres)
    cframe = clustering.centres_frame(spark, centres, STATS).select(
        "cluster", F.lit(True).alias("is_center"),
        F.concat(F.lit("center "), F.col("cluster").cast("string")).alias("label"),
        F.col(x).alias("x"), F.col(y).alias("y"))
    members = cl.select("cluster", F.lit(False).alias("is_center"), F.col("name").alias("label"),
                        F.col(x).cast("double").alias("x"), F.col(y).cast("double").alias("y"))
    return cframe.unionByName(members)
