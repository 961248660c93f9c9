"""Baseball jobs: the batting feed and player dimension to clusters, peers and forecasts.

Inputs are the ``batting``, ``people``, ``start_centres`` and ``peer_lists`` tables of a data
folder.  The panel is the age-enriched batting table restricted to 1980-2014 seasons with more
than 121 games and known RBI and hits; every row counts, repeats included.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortcast.functions.columns import poly_features
from cohortcast.operators import clustering, peers, regression
from cohortcast.operators.cleaning import drop_incomplete, min_exposure, period_range, project_rename
from cohortcast.operators.dimension import birth_years, derive_age
from cohortcast.operators.hot_keys import ordered_chunks, spread_join
from cohortcast.plans.flow import curve_forecast, peer_forecast_flow, reused, write_parquet
from cohortcast.session import output_dir
from cohortcast.sources.tables import read_table
from cohortcast.spec import CUBIC_CURVE, MLB, QUADRATIC_CURVE

COLS = peers.PanelColumns(entity="player_id", period="year_id", age="age", cluster="cluster")
STATS = list(MLB.stats)
PANEL_COLUMNS = ["cluster", "player_id", "age", "year_id", "g", "rbi", "h"]


# ----------------------------------------------------------------------------- inputs

def enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batting rows with ``age`` from the player dimension (rows without a birth year drop)."""
    return derive_age(read_table(spark, data_dir, "batting"), read_table(spark, data_dir, "people"))


def panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """The forecast panel: ``player_id, year_id, age, g, rbi, h`` with rbi and h as doubles."""
    e = enriched(spark, data_dir)
    e = period_range(e, "year_id", MLB.first_period, MLB.last_period)
    e = min_exposure(e, "g", MLB.min_exposure)
    e = drop_incomplete(e, ["rbi", "h"])
    return e.select("player_id", "year_id", "age", "g",
                    F.col("rbi").cast("double").alias("rbi"), F.col("h").cast("double").alias("h"))


def start_centres(spark: SparkSession, data_dir: str) -> clustering.Centres:
    sc = read_table(spark, data_dir, "start_centres").filter(F.col("league") == MLB.name)
    return clustering.load_centres(sc, STATS)


def clustered_on_start(spark: SparkSession, data_dir: str, materialize: bool = False) -> DataFrame:
    """The panel labelled with its nearest *given* start centre (no refinement).

    Jobs that read it in several branches ask for it ``materialize``-d: computed once and
    checkpointed to the shared folder.
    """
    cl = clustering.assign_clusters(panel(spark, data_dir), STATS, start_centres(spark, data_dir)).select(*PANEL_COLUMNS)
    return reused(cl) if materialize else cl


def clustered_refined(spark: SparkSession, data_dir: str) -> DataFrame:
    """The panel labelled with the refined clusters of the forecast jobs, computed once."""
    p = reused(panel(spark, data_dir))
    result = clustering.lloyd_kmeans(p, STATS, start_centres(spark, data_dir), MLB.max_rounds)
    return reused(clustering.assign_clusters(p, STATS, result.centres).select(*PANEL_COLUMNS))


# ----------------------------------------------------------------------------- cleaning jobs

def mlb_age_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the age-enriched batting table (replacing the previous run) and return it."""
    return write_parquet(enriched(spark, data_dir), f"{output_dir(spark, 'mlb_age_enrich', data_dir)}/batting_with_age")


def player_birth_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """One birth year per player id: the last line that has one."""
    return birth_years(read_table(spark, data_dir, "people")).select(
        "player_id", F.col("n_lines").cast("bigint").alias("n_lines"), "birth_year")


def seasons_in_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batting rows of the preset season range, 1980 to 2014 inclusive."""
    return period_range(read_table(spark, data_dir, "batting"), "year_id", MLB.first_period, MLB.last_period)


def qualified_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batting rows with more than 121 games, strictly."""
    return min_exposure(read_table(spark, data_dir, "batting"), "g", MLB.min_exposure)


def complete_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batting rows with no null among the columns the forecast uses."""
    return drop_incomplete(read_table(spark, data_dir, "batting"), ["player_id", "year_id", "g", "rbi", "h"])


# ----------------------------------------------------------------------------- forecast jobs

def mlb_peer_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refine the 15 start centres, publish centres, clustered panel, edges and forecasts."""
    out = output_dir(spark, "mlb_peer_forecast", data_dir)
    fc, _, _ = peer_forecast_flow(spark, reused(panel(spark, data_dir)), COLS, MLB, start_centres(spark, data_dir),
                                  out, PANEL_COLUMNS)
    return fc


def mlb_forecast_mllib(spark: SparkSession, data_dir: str) -> DataFrame:
    """The peer forecast with clusters from MLlib's own k-means (k = 15, k-means|| start, its own
    convergence tolerance), used as fitted."""
    p = reused(panel(spark, data_dir))
    result = clustering.mllib_kmeans(p, STATS, MLB.k, MLB.max_rounds)
    out = output_dir(spark, "mlb_forecast_mllib", data_dir)
    fc, _, _ = peer_forecast_flow(spark, p, COLS, MLB, result.centres, out, PANEL_COLUMNS, refine=False)
    return fc


def mlb_curve_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """2015 RBI and hits from a quadratic age curve fitted by gradient descent to peers' careers."""
    return curve_forecast(clustered_refined(spark, data_dir), COLS, MLB, output_dir(spark, "mlb_curve_forecast", data_dir))


def peer_curve_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cubic home-run age curves over each listed player's similar players, as a coefficient table."""
    pairs = explode_peers(read_table(spark, data_dir, "peer_lists"))
    # All of a player's rows of a season have one age, so each season is summed before the birth years
    # are joined: a player id with very many rows enters the join as one row per season.
    seasons = read_table(spark, data_dir, "batting").filter(F.col("hr").isNotNull()).groupBy("player_id", "year_id").agg(
        F.count(F.lit(1)).alias("_rows"), F.avg("hr").alias("hr"))
    history = derive_age(seasons, read_table(spark, data_dir, "people"))
    deg = CUBIC_CURVE.degree
    peer_m = history.groupBy(F.col("player_id").alias("peer")).agg(
        *regression.moment_aggs(F.col("age"), F.col("hr"), deg, weight=F.col("_rows")))
    pair_counts = pairs.groupBy("player", "peer").agg(F.count(F.lit(1)).alias("_m"))
    moments = regression.weighted_sum_moments(pair_counts.join(peer_m, "peer", "inner"), ["player"], "_m", deg)
    fits = regression.gd_fit(moments, ["player"], CUBIC_CURVE)
    table = fits.select("player", "intercept", "w1", "w2", "w3")
    return write_parquet(table, f"{output_dir(spark, 'peer_curve_fit', data_dir)}/coefficients")


def player_peer_chart(spark: SparkSession, data_dir: str, player_id: str | None = None, stat: str = "rbi") -> DataFrame:
    """One player's chart of ``stat`` (rbi or h) by age: its peers' careers, its own, and its forecast.

    Without ``player_id`` it is the player with most RBI in 2014, of equals the one with the smallest id.
    Lines are 'peer' (the player is its own peer too), 'own' and 'forecast'.  A player without a
    2014 panel row gives no rows.
    """
    if stat not in STATS:
        raise ValueError(f"stat must be one of {STATS}, not {stat!r}")
    cl = clustered_refined(spark, data_dir)
    if player_id is None:
        top = cl.filter(F.col("year_id") == MLB.current_period).orderBy(F.desc("rbi"), "player_id").first()
        player_id = top.player_id if top else ""
    chosen = F.col("player_id") == F.lit(player_id)
    # With no season on the other players' rows, the chosen player is the only current one.
    focus = cl.withColumn("year_id", F.when(chosen, F.col("year_id")))
    matched = peers.entity_peer_sets(focus, COLS, MLB.current_period, MLB.band).select(F.col("peer_id").alias("player_id"))
    own = peers.current_rows(focus, COLS, MLB.current_period).groupBy("player_id").agg((F.max("age") + 1).alias("age"))
    forecast = peers.peer_mean_forecast(focus, COLS, MLB.current_period, MLB.band, [stat]).join(own, "player_id")

    def line(name: str, points: DataFrame) -> DataFrame:
        return points.select(F.lit(name).alias("line"), "player_id", F.col("age").cast("double").alias("x"), F.col(stat).alias("y"))

    return (line("peer", cl.join(matched, "player_id", "left_semi"))
            .unionByName(line("own", cl.filter(chosen).join(own, "player_id", "left_semi")))
            .unionByName(line("forecast", forecast)))


def mlb_forecast_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each 2014 batter, whether it has a forecast or which requirement it misses first; counts are written.

    Statuses in order: 'no birth year', 'too few games', 'missing stats', 'no outcomes' (no peer has a
    season one year older) and 'forecast'.  Each batting row is judged on its own.
    """
    enough = F.coalesce(F.col("g") > MLB.min_exposure, F.lit(False))
    complete = enough & F.col("rbi").isNotNull() & F.col("h").isNotNull()
    batters = read_table(spark, data_dir, "batting").filter(F.col("year_id") == MLB.current_period).groupBy("player_id").agg(
        F.max("g").alias("max_g"), F.max(enough).alias("_enough"), F.max(complete).alias("_complete"))
    born = birth_years(read_table(spark, data_dir, "people")).select("player_id", "birth_year")
    forecasts = peers.peer_mean_forecast(clustered_refined(spark, data_dir), COLS, MLB.current_period, MLB.band, STATS)
    status = (F.when(F.col("birth_year").isNull(), "no birth year").when(~F.col("_enough"), "too few games")
              .when(~F.col("_complete"), "missing stats").when(F.col("n_obs").isNull(), "no outcomes").otherwise("forecast"))
    gaps = batters.join(born, "player_id", "left").join(forecasts.select("player_id", "n_obs"), "player_id", "left")
    out = output_dir(spark, "mlb_forecast_gaps", data_dir)
    gaps = write_parquet(gaps.select("player_id", "max_g", status.alias("status")), f"{out}/players")
    gaps.groupBy("status").agg(F.count(F.lit(1)).alias("n_players")).write.mode("overwrite").parquet(f"{out}/counts")
    return gaps


# ----------------------------------------------------------------------------- matching jobs

def project_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clustered panel under the history export's column names and order."""
    return project_rename(clustered_on_start(spark, data_dir), [
        ("cluster", "Cluster", "int"), ("player_id", "PlayerId", None), ("age", "Age", "int"),
        ("year_id", "Season", "int"), ("g", "Games", "int"), ("rbi", "RBI", "double"), ("h", "H", "double"),
    ])


def current_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Id, age and cluster of every clustered panel row of 2014."""
    return peers.current_rows(clustered_on_start(spark, data_dir), COLS, MLB.current_period)


def match_peers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The match edges of every 2014 row, written as the matches output."""
    edges = peers.match_edges(clustered_on_start(spark, data_dir, materialize=True), COLS, MLB.current_period, MLB.band)
    return write_parquet(edges, f"{output_dir(spark, 'match_peers', data_dir)}/matches")


def match_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The peers of each cohort of 2014 players: the match edges without a row for every pair.

    Writes the 2014 rows with their cohorts, too.  Joined on cluster and current_age, the two tables are the
    edges of :func:`match_peers`; unlike these, they grow in line with the panel.
    """
    players, matched = peers.factored_matches(clustered_on_start(spark, data_dir, materialize=True), COLS, MLB.current_period, MLB.band)
    out = output_dir(spark, "match_cohorts", data_dir)
    write_parquet(players, f"{out}/players")
    return write_parquet(matched, f"{out}/peers")


def _edges_and_panel(spark: SparkSession, data_dir: str) -> tuple[tuple[DataFrame, DataFrame], DataFrame]:
    cl = clustered_on_start(spark, data_dir, materialize=True)
    return peers.factored_matches(cl, COLS, MLB.current_period, MLB.band), cl


def peer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every qualifying season of each matched peer, attached to each edge."""
    edges, cl = _edges_and_panel(spark, data_dir)
    return peers.peer_history(edges, cl, COLS, STATS)


def peer_next_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each edge's peer seasons at the current player's age + 1."""
    edges, cl = _edges_and_panel(spark, data_dir)
    return peers.peer_next_age(edges, cl, COLS, STATS)


def peer_mean_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next-season RBI and hits as peer-outcome means, clusters from the given centres."""
    return peers.peer_mean_forecast(clustered_on_start(spark, data_dir, materialize=True), COLS, MLB.current_period, MLB.band, STATS)


def cohort_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """The forecast of each (cluster, age) cohort of 2014 rows."""
    out = peers.cohort_forecast(clustered_on_start(spark, data_dir, materialize=True), COLS, MLB.current_period, MLB.band, STATS)
    return out.select("cluster", "age", F.col("n_current").cast("bigint").alias("n_current"),
                      F.col("n_obs").cast("bigint").alias("n_obs"), "rbi", "h")


def match_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Edges, distinct peers and outcome rows per 2014 player, without listing edges."""
    return peers.match_counts(clustered_on_start(spark, data_dir, materialize=True), COLS, MLB.current_period, MLB.band)


def distinct_peers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (current player, peer) pairs, each player paired with itself."""
    return peers.entity_peer_sets(clustered_on_start(spark, data_dir, materialize=True), COLS, MLB.current_period, MLB.band)


def peer_trajectories(spark: SparkSession, data_dir: str) -> DataFrame:
    """RBI-by-age careers of every distinct peer of every 2014 player."""
    cl = clustered_on_start(spark, data_dir, materialize=True)
    careers = cl.select(F.col("player_id").alias("peer_id"), F.col("age").cast("double").alias("x"),
                        F.col("rbi").cast("double").alias("y"))
    return peers.entity_peer_sets(cl, COLS, MLB.current_period, MLB.band, careers)


def trajectory_with_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each forecast player's RBI career with the forecast point upserted at the target age."""
    from cohortcast.operators.reports import upsert_point

    cl = clustered_on_start(spark, data_dir, materialize=True)
    fc = reused(peers.peer_mean_forecast(cl, COLS, MLB.current_period, MLB.band, STATS))
    cur_age = (peers.current_rows(cl, COLS, MLB.current_period)
               .groupBy("player_id").agg((F.max("age") + 1).alias("_target")))
    points = fc.join(cur_age, "player_id", "inner").select("player_id", F.col("_target").alias("age"),
                                                           F.col("rbi").alias("value"))
    career = cl.select("player_id", "age", "year_id", F.col("rbi").alias("value"))
    return upsert_point(career, points, "player_id", "age", "value", ["year_id", "value"])


def listed_peer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explicit peer lists joined to the peers' full, unfiltered season history.

    An id that stands for very many seasons is spread over several tasks.
    """
    pairs = explode_peers(read_table(spark, data_dir, "peer_lists"))
    hist = enriched(spark, data_dir).select(F.col("player_id").alias("peer"), "year_id", "stint", "age", "g", "hr")
    return spread_join(hist, pairs, "peer").select("player", "peer", "year_id", "stint", "age", "g", "hr")


def explode_peers(peer_lists: DataFrame) -> DataFrame:
    """One ``(player, peer)`` row per listed token; empty tokens and self pairs drop."""
    tok = peer_lists.select("player", F.explode(F.split(F.col("similar_players"), ";")).alias("peer"))
    return tok.filter((F.col("peer") != "") & (F.col("peer") != F.col("player")))


def explode_peer_list(spark: SparkSession, data_dir: str) -> DataFrame:
    return explode_peers(read_table(spark, data_dir, "peer_lists"))


# ----------------------------------------------------------------------------- clustering jobs

def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each panel row with its unscaled ``[rbi, h]`` feature list."""
    p = panel(spark, data_dir)
    return p.select("player_id", "year_id", "age", F.array(*[F.col(s).cast("double") for s in STATS]).alias("features"))


def kmeans_lloyd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reproducible clustering: the 15 start centres refined until assignments settle."""
    result = clustering.lloyd_kmeans(panel(spark, data_dir), STATS, start_centres(spark, data_dir), MLB.max_rounds)
    return clustering.centres_with_counts(spark, result, STATS)


def kmeans_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """15 centres from MLlib's k-means (fixed seed), polished to a fixed point; written with stat names."""
    result = clustering.mllib_kmeans(panel(spark, data_dir), STATS, MLB.k, MLB.max_rounds, seed=1,
                                     polish_rounds=MLB.max_rounds)
    df = clustering.centres_with_counts(spark, result, STATS, count_col=None)
    return write_parquet(df, f"{output_dir(spark, 'kmeans_fit', data_dir)}/centres")


def cluster_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per start centre: coordinates, member rows, distinct players, means and age range."""
    cl = clustered_on_start(spark, data_dir)
    centres = clustering.centres_frame(spark, start_centres(spark, data_dir), STATS).select(
        "cluster", F.col("rbi").alias("center_rbi"), F.col("h").alias("center_h"))
    agg = cl.groupBy("cluster").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct("player_id").alias("n_players"),
        F.avg("rbi").alias("mean_rbi"), F.avg("h").alias("mean_h"),
        F.min("age").alias("min_age"), F.max("age").alias("max_age"))
    return centres.join(agg, "cluster", "left").select(
        "cluster", "center_rbi", "center_h",
        F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows"),
        F.coalesce("n_players", F.lit(0)).cast("bigint").alias("n_players"),
        "mean_rbi", "mean_h", F.col("min_age").cast("int").alias("min_age"), F.col("max_age").cast("int").alias("max_age"))


def cluster_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Centres and member seasons as labelled (rbi, h) points for the cluster scatter."""
    cl = clustered_on_start(spark, data_dir)
    centres = clustering.centres_frame(spark, start_centres(spark, data_dir), STATS).select(
        "cluster", F.lit(True).alias("is_center"),
        F.concat(F.lit("center "), F.col("cluster").cast("string")).alias("label"),
        F.col("rbi").alias("x"), F.col("h").alias("y"))
    members = cl.select("cluster", F.lit(False).alias("is_center"), F.col("player_id").alias("label"),
                        F.col("rbi").cast("double").alias("x"), F.col("h").cast("double").alias("y"))
    return centres.unionByName(members)


def collect_careers(spark: SparkSession, data_dir: str) -> DataFrame:
    """All season rows of each player as one list ordered by season, stint, age, g, rbi, h.

    Rows are first gathered and sorted per (player, season), which splits a hot id's rows
    across many groups and tasks; the per-player step then only orders the season lists and
    concatenates them, instead of sorting every row of the hot id in one task.
    """
    e = enriched(spark, data_dir)
    row = F.struct("year_id", "stint", "age", "g", "rbi", "h")
    seasons = e.groupBy("player_id", "year_id").agg(
        F.count(F.lit(1)).alias("n"), F.sort_array(F.collect_list(row)).alias("rows"))
    per_player = seasons.groupBy("player_id").agg(
        F.sum("n").alias("n_rows"),
        F.sort_array(F.collect_list(F.struct("year_id", "rows"))).alias("_seasons"))
    return per_player.select(
        "player_id", F.col("n_rows").cast("bigint").alias("n_rows"),
        F.flatten(F.transform("_seasons", lambda s: s["rows"])).alias("career"))


def career_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each player's season rows in the order of :func:`collect_careers`, in lists of bounded length.

    An id that stands for very many players has many lists instead of one that outgrows a row.
    """
    chunks = ordered_chunks(enriched(spark, data_dir), "player_id", ["year_id", "stint"], ["age", "g", "rbi", "h"])
    return chunks.select("player_id", F.col("chunk").cast("int").alias("chunk"), "n_rows", F.col("rows").alias("career"))


# ----------------------------------------------------------------------------- regression jobs

def quadratic_age_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """``[age, age^2/100]`` on every peer-history row."""
    ph = peer_history(spark, data_dir)
    return ph.select("current_player_id", "peer_id", "age", "rbi", "h", poly_features("age", 2).alias("features"))


def polynomial_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Degree-3 scaled age features on every enriched row."""
    e = enriched(spark, data_dir)
    return e.select("player_id", "year_id", "stint", "age", poly_features("age", 3).alias("features"))


def _own_moments(spark: SparkSession, data_dir: str, shift: float) -> DataFrame:
    p = panel(spark, data_dir)
    long = p.select("player_id", "age", F.explode(F.array(
        *[F.struct(F.lit(s).alias("stat"), F.col(s).alias("y")) for s in STATS])).alias("_s")
    ).select("player_id", "age", "_s.stat", "_s.y")
    return regression.group_moments(long, ["player_id", "stat"], "age", "y", 2, shift=shift)


def grouped_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gradient-descent quadratic age curve per player and stat over the player's own seasons."""
    fits = regression.gd_fit(_own_moments(spark, data_dir, 0.0), ["player_id", "stat"], QUADRATIC_CURVE)
    return fits.select("player_id", "stat", "n", "iterations", "intercept", "w1", "w2")


def grouped_ols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares quadratic age curve per player and stat; null below three distinct ages."""
    fits = regression.ols_fit(_own_moments(spark, data_dir, regression.SHIFT), ["player_id", "stat"], 2)
    return fits.select("player_id", "stat", "n", "n_ages", "intercept", "w1", "w2")


def regression_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each least-squares curve evaluated at the player's 2014 age + 1."""
    models = grouped_ols(spark, data_dir).filter(F.col("intercept").isNotNull())
    p = panel(spark, data_dir)
    target = p.filter(F.col("year_id") == MLB.current_period).groupBy("player_id").agg(
        (F.max("age") + 1).cast("double").alias("age"))
    return models.join(target, "player_id", "inner").select(
        "player_id", "stat", "age", regression.curve_value(F.col("age"), 2).alias("value"))


def training_mse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean squared training error of each least-squares curve, over the group's own rows."""
    models = grouped_ols(spark, data_dir).filter(F.col("intercept").isNotNull())
    p = panel(spark, data_dir)
    long = p.select("player_id", "age", F.explode(F.array(
        *[F.struct(F.lit(s).alias("stat"), F.col(s).alias("y")) for s in STATS])).alias("_s")
    ).select("player_id", "age", "_s.stat", "_s.y")
    resid = F.col("y") - regression.curve_value(F.col("age"), 2)
    return long.join(models, ["player_id", "stat"], "inner").groupBy("player_id", "stat").agg(
        F.first("n").alias("n"), F.avg(resid * resid).alias("mse"))


def model_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the least-squares models as a Parquet table, replacing earlier content, and read it back."""
    path = f"{output_dir(spark, 'model_roundtrip', data_dir)}/models"
    return write_parquet(grouped_ols(spark, data_dir), path)


def attach_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each current row with its player's first submitted RBI forecast line; rows without one drop."""
    from cohortcast.operators.evaluate import first_by

    cur = current_snapshot(spark, data_dir)
    lines = read_table(spark, data_dir, "forecast_runs").filter(
        (F.col("run_id") == "mlb-2015-mean") & (F.col("stat") == "rbi"))
    first = first_by(lines, ["player_id"], ["line_no"], ["predicted"])
    return cur.join(first, "player_id", "inner").select("player_id", "age", "cluster", "predicted")


def mlb_models_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each 2014 baseball row and its submitted forecast as two rows, Actual and Predicted.

    Forecasts are the first line per player and stat of the run ``mlb-2015-mean``; a row whose
    player lacks a non-null RBI or hits forecast drops out.  The Predicted row carries the
    target age (age + 1).
    """
    from cohortcast.operators.evaluate import first_by
    from cohortcast.operators.reports import two_row_comparison

    cur = clustered_on_start(spark, data_dir).filter(F.col("year_id") == MLB.current_period)
    lines = read_table(spark, data_dir, "forecast_runs").filter(F.col("run_id") == "mlb-2015-mean")
    first = first_by(lines, ["player_id", "stat"], ["line_no"], ["predicted"])
    wide = first.groupBy("player_id").agg(
        *[F.max(F.when(F.col("stat") == s, F.col("predicted"))).alias(f"p_{s}") for s in STATS])
    wide = wide.filter(F.col("p_rbi").isNotNull() & F.col("p_h").isNotNull())
    j = cur.join(wide, "player_id", "inner")
    actual = {"type": F.lit("Actual"), "age": F.col("age").cast("int"), **{s: F.col(s).cast("double") for s in STATS}}
    predicted = {"type": F.lit("Predicted"), "age": (F.col("age") + 1).cast("int"),
                 **{s: F.col(f"p_{s}").cast("double") for s in STATS}}
    return two_row_comparison(j, ["player_id", "cluster"], actual, predicted)
