"""What lies ahead of baseball players: ranges and ten-year outlooks from their peers, and a learned forecast.

Ranges and outlooks use the clusters and matches of the peer forecast.  Players with the same profile
(the clusters and ages of their current rows) share their peers, so each profile is worked out once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cohortcast.operators import peers
from cohortcast.operators.dimension import birth_years, derive_age
from cohortcast.operators.similar import nearest_careers
from cohortcast.operators.upsert import latest_versions
from cohortcast.plans import baseball, scoring
from cohortcast.plans.flow import reused, write_parquet
from cohortcast.session import output_dir
from cohortcast.sources.tables import read_table
from cohortcast.spec import MLB
from cohortcast.streaming.batting_feed import KEYS, VERSION

YEARS_AHEAD = 10
PERCENTILES = {"low": 10, "median": 50, "high": 90}

#: Games of a season; totals far beyond belong to ids that stand for several players.
SEASON_GAMES = 162


def _profiles(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The clustered panel, the players' profiles and the profiles' peers, each computed once."""
    clustered = baseball.clustered_refined(spark, data_dir)
    players, matched = peers.profile_peers(clustered, baseball.COLS, MLB.current_period, MLB.band)
    return clustered, reused(players), reused(matched)


def mlb_forecast_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 10th, 50th and 90th percentile of the peers' outcomes for each forecast, and whether the 2015 actual fell inside.

    A percentile is a value that occurs: the smallest one that so many outcomes do not exceed.  Writes the ranges,
    and the share of actuals inside for each stat.
    """
    clustered, players, matched = _profiles(spark, data_dir)
    values = F.inline(F.array(*[F.struct(F.lit(s).alias("stat"), F.col(s).cast("int").alias("value")) for s in baseball.STATS]))
    outcomes = clustered.select(F.col("player_id").alias("peer_id"), (F.col("age") - 1).alias("age"), values)
    outcomes = outcomes.groupBy("peer_id", "age", "stat", "value").agg(F.count(F.lit(1)).alias("n"))
    spread = matched.join(outcomes, ["peer_id", "age"]).groupBy("profile", "stat", "value").agg(F.sum(F.col("m") * F.col("n")).alias("n"))
    group = Window.partitionBy("profile", "stat")
    spread = spread.withColumn("upto", F.sum("n").over(group.orderBy("value"))).withColumn("n_obs", F.sum("n").over(group))
    ranges = spread.groupBy("profile", "stat", "n_obs").agg(*[
        F.min(F.when(F.col("upto") * 100 >= F.col("n_obs") * q, F.col("value"))).alias(name) for name, q in PERCENTILES.items()])
    actuals = scoring.mlb_winners(spark, data_dir)
    actuals = actuals.select("player_id", F.inline(F.array(*[F.struct(F.lit(s).alias("stat"), F.col(s).alias("actual")) for s in baseball.STATS])))
    rows = players.join(ranges, "profile").join(actuals, ["player_id", "stat"], "left").select(
        "player_id", "stat", *PERCENTILES, "n_obs", "actual", F.col("actual").between(F.col("low"), F.col("high")).alias("inside"))
    out = output_dir(spark, "mlb_forecast_ranges", data_dir)
    rows = write_parquet(rows, f"{out}/ranges")
    rows.groupBy("stat").agg(F.count("inside").alias("n_actuals"), F.avg(F.col("inside").cast("int")).alias("share_inside")).write.mode(
        "overwrite").parquet(f"{out}/coverage")
    return rows


def mlb_career_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """RBI and hits of each 2014 player for the next ten years, and the share of peers who still play regularly then.

    Means are over all outcomes of the matched peers at that age.  A peer counts for a year if it has
    reached that age by 2014; it is active if it has a panel season at it.  Every player has ten rows.
    """
    clustered, players, matched = _profiles(spark, data_dir)
    ahead = F.explode(F.sequence(F.lit(1), F.lit(YEARS_AHEAD))).alias("years_ahead")
    seasons = clustered.groupBy(F.col("player_id").alias("peer_id"), F.col("age").alias("out_age")).agg(
        F.count(F.lit(1)).alias("n"), *[F.sum(s).alias(s) for s in baseball.STATS])
    years = F.col("out_age") - F.col("age")
    outcomes = matched.join(seasons, "peer_id").where(years.between(1, YEARS_AHEAD)).groupBy("profile", years.alias("years_ahead")).agg(
        F.sum(F.col("m") * F.col("n")).alias("n_obs"), F.count(F.lit(1)).alias("n_active"),
        *[F.sum(F.col("m") * F.col(s)).alias(s) for s in baseball.STATS])
    born = clustered.groupBy(F.col("player_id").alias("peer_id")).agg(F.min(F.col("year_id") - F.col("age")).alias("born"))
    # Peers are counted by birth year first, so that only these counts are repeated for each year ahead.
    by_year = matched.join(born, "peer_id").groupBy("profile", "age", "born").agg(F.count(F.lit(1)).alias("n"))
    reached = F.sum(F.when(F.col("born") + F.col("age") + F.col("years_ahead") <= MLB.current_period, F.col("n")).otherwise(0))
    outlook = by_year.select("*", ahead).groupBy("profile", "age", "years_ahead").agg(reached.alias("n_peers"))
    outlook = outlook.join(outcomes, ["profile", "years_ahead"], "left").fillna(0, ["n_obs", "n_active"])
    rows = players.join(outlook, "profile").select(
        "player_id", "years_ahead", (F.col("age") + F.col("years_ahead")).alias("age"),
        *[F.try_divide(F.col(s), F.col("n_obs").cast("double")).alias(s) for s in baseball.STATS], "n_obs", "n_peers", "n_active",
        F.try_divide(F.col("n_active").cast("double"), F.col("n_peers").cast("double")).alias("active_share"))
    return write_parquet(rows, f"{output_dir(spark, 'mlb_career_outlook', data_dir)}/outlook")


def similar_player_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten players whose careers up to the same age are most like each 2014 player's, as lists joined by ';'.

    Careers are compared by RBI and hits so far.  The lists are written in the layout of ``peer_lists``, which
    curve fitting reads.
    """
    current = latest_versions(read_table(spark, data_dir, "batting"), KEYS, VERSION, baseball.STATS)
    seasons = derive_age(current, read_table(spark, data_dir, "people")).groupBy("player_id", "age").agg(
        F.coalesce(F.sum("rbi"), F.lit(0)).alias("rbi"), F.coalesce(F.sum("h"), F.lit(0)).alias("h"),
        F.max(F.col("year_id") == MLB.current_period).alias("is_current"))
    so_far = Window.partitionBy("player_id").orderBy("age")
    careers = reused(seasons.select("player_id", "age", "is_current", *[F.sum(s).over(so_far).alias(s) for s in baseball.STATS]))
    near = nearest_careers(careers.where("is_current"), careers, "player_id", "age", baseball.STATS, 10)
    lists = near.groupBy("player_id").agg(F.sort_array(F.collect_list(F.struct("rank", "other"))).alias("_own"))
    lists = lists.select(F.col("player_id").alias("player"), F.array_join("_own.other", ";").alias("similar_players"))
    return write_parquet(lists, f"{output_dir(spark, 'similar_player_lists', data_dir)}/lists")


def season_features(totals: DataFrame, born: DataFrame) -> DataFrame:
    """A row per player and season that follows one with a total: the last three seasons, the age, and the RBI it brought.

    ``rbi`` is null where the next season is unknown.  Seasons without a row count as 0, an unknown age as 28.
    """
    stats = ["rbi", "h", "hr", "ab", "g"]
    past = totals.select("player_id", F.explode(F.array(*[F.lit(i) for i in (1, 2, 3)])).alias("ago"), "year_id", *stats)
    past = past.withColumn("season", F.col("year_id") + F.col("ago")).groupBy("player_id", "season").agg(*[
        F.coalesce(F.max(F.when(F.col("ago") == i, F.col(s))), F.lit(0)).cast("double").alias(f"{s}{i}") for s in stats for i in (1, 2, 3)],
        F.count_if(F.col("ago") == 1).alias("_last"))
    rows = past.where("_last > 0").drop("_last").join(
        totals.select("player_id", F.col("year_id").alias("season"), F.col("rbi").cast("double").alias("rbi")), ["player_id", "season"], "left")
    rows = rows.join(born, "player_id", "left")
    age = F.coalesce(F.col("season") - F.col("birth_year"), F.lit(28)).cast("double")
    return rows.withColumn("age", age).withColumn("past_prime", F.greatest(age - 28, F.lit(0.0))).drop("birth_year")


def mlb_learned_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """2015 RBI of every 2014 batter from a model of all past seasons, part-time players included.

    Boosted trees learn from seasons up to 2014 how the RBI of a season follow from the three before it and
    the age.  Ids that stand for several players are forecast but not learned from.  Saves the model and writes
    the forecasts, and their mean error against the stat pages beside that of repeating 2014.
    """
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.regression import GBTRegressor

    current = latest_versions(read_table(spark, data_dir, "batting"), KEYS, VERSION)
    totals = reused(current.groupBy("player_id", "year_id").agg(*[F.sum(s).alias(s) for s in ("rbi", "h", "hr", "ab", "g")]))
    born = birth_years(read_table(spark, data_dir, "people")).select("player_id", "birth_year")
    rows = season_features(totals, born)
    inputs = [c for c in rows.columns if c not in ("player_id", "season", "rbi")]
    rows = reused(VectorAssembler(inputCols=inputs, outputCol="features").transform(rows).select("player_id", "season", "rbi", "features", "g1"))
    known = rows.where((F.col("season") <= MLB.current_period) & F.col("rbi").isNotNull() & (F.col("g1") <= 1.1 * SEASON_GAMES))
    out = output_dir(spark, "mlb_learned_forecast", data_dir)
    target = rows.where(F.col("season") == MLB.current_period + 1)
    last = totals.where(F.col("year_id") == MLB.current_period).select("player_id", F.col("rbi").alias("last_rbi"))
    if known.isEmpty():
        forecasts = target.select("player_id", F.lit(0.0).alias("prediction"))
    else:
        model = GBTRegressor(labelCol="rbi", maxDepth=4, maxIter=30, lossType="absolute", seed=1).fit(known)
        model.write().overwrite().save(f"{out}/model")
        forecasts = model.transform(target)
    rows = write_parquet(last.join(forecasts, "player_id").select(
        "player_id", "last_rbi", F.greatest(F.col("prediction"), F.lit(0.0)).alias("rbi")), f"{out}/forecasts")
    actuals = scoring.mlb_winners(spark, data_dir).select("player_id", F.col("rbi").alias("actual"))
    rows.join(actuals, "player_id").where("last_rbi IS NOT NULL AND actual IS NOT NULL").agg(
        F.count(F.lit(1)).alias("n_players"), F.avg(F.abs(F.col("rbi") - F.col("actual"))).alias("forecast_mae"),
        F.avg(F.abs(F.col("last_rbi") - F.col("actual"))).alias("repeat_mae")).write.mode("overwrite").parquet(f"{out}/errors")
    return rows
