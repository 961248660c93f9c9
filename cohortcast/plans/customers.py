"""Customers by order year as a stand-in panel for players by season.

The panel is built from ``orders``, ``lineitem`` and ``customer``: one row per customer and
order year with the number of order lines (exposure) and the sums of quantity, discount and
tax points.  The synthetic age ``period - (1964 + custkey mod 16)`` lets the matching rule's
young and old bands occur.  Clusters come from a fixed rule on per-line values, not k-means.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortcast.operators import evaluate, peers
from cohortcast.plans.flow import reused
from cohortcast.sources.tables import read_table
from cohortcast.spec import CUSTOMERS, SWEEP_STEP, SWEEP_STEPS

COLS = peers.PanelColumns(entity="entity_id", period="period", age="age", cluster="cluster")
STATS = list(CUSTOMERS.stats)
HOLDOUT_PERIOD = 2000


def order_years(spark: SparkSession, data_dir: str, first: int | None = None, last: int | None = None) -> DataFrame:
    """The customer panel without names, for order years from ``first`` to ``last``.

    The years are a range of order dates, which the scan of the orders applies.
    """
    orders = read_table(spark, data_dir, "orders").filter(
        F.col("o_custkey").isNotNull() & F.col("o_orderdate").isNotNull())
    if first is not None:
        orders = orders.filter(F.col("o_orderdate") >= F.make_timestamp_ntz(*map(F.lit, (first, 1, 1, 0, 0, 0))))
    if last is not None:
        orders = orders.filter(F.col("o_orderdate") < F.make_timestamp_ntz(*map(F.lit, (last + 1, 1, 1, 0, 0, 0))))
    orders = orders.select("o_orderkey", "o_custkey", F.year("o_orderdate").alias("period"))
    lines = read_table(spark, data_dir, "lineitem").select("l_orderkey", "l_quantity", "l_discount", "l_tax")
    joined = orders.join(lines, orders["o_orderkey"] == lines["l_orderkey"], "inner")
    sums = joined.groupBy(F.col("o_custkey").cast("bigint").alias("entity_id"), "period").agg(
        F.count(F.lit(1)).alias("exposure"),
        F.sum("l_quantity").cast("double").alias("qty"),
        F.sum(F.round(F.col("l_discount") * 100)).cast("double").alias("disc"),
        F.sum(F.round(F.col("l_tax") * 100)).cast("double").alias("tax"),
    )
    return sums.withColumn("age", (F.col("period") - (F.lit(1964) + F.col("entity_id") % 16)).cast("int"))


def customer_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per customer and order year: line count and sums of quantity, discount and tax.

    Lines are aggregated per (customer, year) before the customer names are attached, so the
    name lookup joins the small aggregated side.
    """
    names = read_table(spark, data_dir, "customer").select(F.col("c_custkey").alias("entity_id"), F.col("c_name").alias("name"))
    return order_years(spark, data_dir).join(names, "entity_id", "left").select(
        "entity_id", "name", "period", "age", "exposure", "qty", "disc", "tax")


def clustered_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filtered per-line panel with the rule-based cluster ``floor(qty/5)*100 + floor(disc/2)``."""
    p = order_years(spark, data_dir, CUSTOMERS.first_period, CUSTOMERS.last_period)
    p = p.filter((F.col("exposure") > CUSTOMERS.min_exposure) & F.col("qty").isNotNull()
                 & F.col("disc").isNotNull() & F.col("tax").isNotNull())
    p = p.filter(F.col("qty") > F.col("exposure") * F.lit(CUSTOMERS.usage_ratio))
    e = F.col("exposure").cast("double")
    p = p.select("entity_id", "period", "age", *[(F.col(s) / e).alias(s) for s in STATS])
    return p.withColumn("cluster", (F.floor(F.col("qty") / 5) * 100 + F.floor(F.col("disc") / 2)).cast("int"))


def customer_peer_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each 1999 customer's 2000 per-line quantity, discount and tax from its peers."""
    return peers.peer_mean_forecast(reused(clustered_panel(spark, data_dir)), COLS, CUSTOMERS.current_period,
                                    CUSTOMERS.band, STATS)


def customer_holdout_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-line quantity forecasts scored against unfiltered 2000 actuals over 41 margins."""
    fc = customer_peer_forecast(spark, data_dir).select("entity_id", F.col("qty").alias("predicted"))
    act = order_years(spark, data_dir, HOLDOUT_PERIOD, HOLDOUT_PERIOD).select(
        "entity_id", F.try_divide(F.col("qty"), F.col("exposure").cast("double")).alias("actual"))
    act = act.filter(F.col("actual").isNotNull())
    scored = fc.join(act, "entity_id", "left").withColumn(
        "error", F.when(F.col("actual").isNotNull(), evaluate.relative_error(F.col("predicted"), F.col("actual"))))
    curve = evaluate.accuracy_sweep(scored, [], evaluate.margins(SWEEP_STEPS, SWEEP_STEP), with_forecasts=True)
    return curve.select("margin", "n_forecasts", "n_matched", "n_misses", "accuracy")
