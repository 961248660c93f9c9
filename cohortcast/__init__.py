"""cohortcast: peer-cohort forecasting on entity-by-period panels, built on Spark DataFrames.

The library clusters entity-periods (player seasons, customer years) by their statistics,
matches each current entity to historical peers of the same cluster and a similar age, forecasts
the next period from the peers' outcomes or from a fitted age curve, scores forecasts against
actual results, and shapes the results into report tables.  Every step is a DataFrame to
DataFrame function that Spark plans, partitions and shuffles; only k cluster centres and a few
summary rows ever reach the driver.
"""

__version__ = "0.1.0"
