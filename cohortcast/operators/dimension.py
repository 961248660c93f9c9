"""Entity dimension lookups: one birth year per id, and age derived from it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def birth_years(people: DataFrame, id_col: str = "player_id", order_col: str = "line_no",
                year_col: str = "birth_year") -> DataFrame:
    """One row per id: its line count and the birth year of its last line that has one.

    ``max_by`` ignores rows whose ordering value is null, so a blank later record never erases
    an earlier birth year.  The aggregate combines map-side, so a hot id costs one partial row
    per task.
    """
    last_known = F.when(F.col(year_col).isNotNull(), F.col(order_col))
    return people.groupBy(id_col).agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.max_by(F.col(year_col), last_known).cast("int").alias(year_col),
    )


def derive_age(facts: DataFrame, people: DataFrame, period_col: str = "year_id",
               id_col: str = "player_id", age_col: str = "age") -> DataFrame:
    """Append ``age = period - birth_year``; ids without a usable birth year drop out.

    The dimension side is one row per id.  The join is an equi-join on the id; adaptive query
    execution broadcasts the dimension when it is small and splits skewed fact partitions (a hot
    placeholder id) when it is not.
    """
    years = (
        birth_years(people, id_col=id_col)
        .filter(F.col("birth_year").isNotNull())
        .select(id_col, "birth_year")
    )
    return (
        facts.join(years, id_col, "inner")
        .withColumn(age_col, (F.col(period_col) - F.col("birth_year")).cast("int"))
        .select(*facts.columns, age_col)
    )
