"""The nearest points in a plane, within groups, without comparing all pairs."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cohortcast.session import ensure_checkpoint_dir

#: Width of the cells where points are sparse; every next round doubles it.
CELL = 16

#: Widths of the cells where they are dense.
DENSE_CELLS = (1, 2, 4, 8)


def _cell(x: str, width: Column) -> Column:
    return F.floor(F.col(x) / width)


def with_first_widths(left: DataFrame, points: DataFrame, key: str, group: str, k: int, number: str | None = None) -> DataFrame:
    """Each row of ``left`` with the ``_width`` of the cells that it is first compared in.

    It is the smallest one of which a quarter, the one with the row, holds ``k`` others: these are all within the width.
    A row of ``points`` is one point, or as many as its column ``number`` says.
    """
    widths = F.explode(F.array(*[F.lit(w) for w in DENSE_CELLS])).alias("_width")
    half = F.col("_width") / 2
    # The cells of all widths lie within the widest ones, so rows are dealt out by these once and then counted for each width.
    widest = F.lit(max(DENSE_CELLS) / 2)
    many = F.col(number) if number else F.lit(1)
    dealt = points.select(group, "_x", "_y", many.alias("_n"), _cell("_x", widest).alias("_bx"), _cell("_y", widest).alias("_by"))
    cells = dealt.repartition(group, "_bx", "_by").select("*", widths).groupBy(
        group, "_bx", "_by", "_width", _cell("_x", half).alias("_cx"), _cell("_y", half).alias("_cy"))
    dense = cells.agg(F.sum("_n").alias("_n")).where(F.col("_n") > k).select(group, "_width", "_cx", "_cy")
    own = left.select("*", widths).withColumns({"_cx": _cell("_wx", half), "_cy": _cell("_wy", half)})
    first = own.join(dense, [group, "_width", "_cx", "_cy"], "left_semi").groupBy(key, group).agg(F.min("_width").alias("_width"))
    return left.join(first, [key, group], "left").fillna(CELL, ["_width"])


def nearest_careers(wanted: DataFrame, careers: DataFrame, key: str, group: str, stats: Sequence[str], k: int) -> DataFrame:
    """The ``k`` other keys of the same ``group`` nearest to each row of ``wanted``: key, rank (from 1) and other.

    Nearest is the smallest Euclidean distance between the two whole-number ``stats``; ties go to the smaller
    key.  Rows of ``wanted`` are also rows of ``careers``; both have one row per key and group.

    First the nearest places are sought: the different pairs of stats in a group, each with its number of keys.  There
    are fewer of them than careers, and they go without keys.  The plane is cut into square cells.  A row is compared
    with its own cell and the eight around it, which hold everything within a cell's width.  If ``k`` others are that
    near, their places are the answer; if not, the row goes on to a round with wider cells, until the cells hold all there
    is.  The first cells are smaller where places are dense, so that a row is compared with few others however many there
    are.  Then the keys at these places are ranked.  Of equal points only the first ``k + 1`` keys can be among the
    nearest, so the others are left out first.
    """
    ensure_checkpoint_dir(careers.sparkSession)
    x, y = stats
    points = careers.where(F.col(key).isNotNull()).select(F.col(key).alias("other"), group, F.col(x).alias("_x"), F.col(y).alias("_y"))
    same = Window.partitionBy(group, "_x", "_y").orderBy("other")
    points = points.withColumn("_nth", F.row_number().over(same)).where(F.col("_nth") <= k + 1).drop("_nth").checkpoint()
    places = points.groupBy(group, "_x", "_y").agg(F.count(F.lit(1)).alias("_n")).checkpoint()
    left = wanted.select(key, group, F.col(x).alias("_wx"), F.col(y).alias("_wy"))
    bounds = places.agg(*[f(c) for c in ("_x", "_y") for f in (F.min, F.max)]).first()
    if bounds[0] is None:
        return left.select(key, F.lit(0).alias("rank"), F.col(key).alias("other")).limit(0)
    extent = max(bounds[1] - bounds[0], bounds[3] - bounds[2])
    around = F.array(*[F.lit(i) for i in (-1, 0, 1)])
    own = Window.partitionBy(key, group)
    left = with_first_widths(left, places, key, group, k, "_n").checkpoint()
    found, width, widths = [], CELL, (*DENSE_CELLS, CELL)
    while True:
        last = width > extent
        rows = left.select("*", F.explode(around).alias("_dx")).select("*", F.explode(around).alias("_dy"))
        rows = rows.select(key, group, "_wx", "_wy", "_width", (_cell("_wx", F.col("_width")) + F.col("_dx")).alias("_cx"),
                           (_cell("_wy", F.col("_width")) + F.col("_dy")).alias("_cy"))
        cells = places.withColumn("_width", F.explode(F.array(*[F.lit(w) for w in widths])))
        cells = cells.withColumns({"_cx": _cell("_x", F.col("_width")), "_cy": _cell("_y", F.col("_width"))})
        square = (F.col("_x") - F.col("_wx")) ** 2 + (F.col("_y") - F.col("_wy")) ** 2
        near = rows.join(cells, [group, "_width", "_cx", "_cy"]).withColumn("_square", square)
        if not last:
            near = near.where(F.col("_square") <= F.col("_width").cast("double") ** 2)
        # The row itself is one of those at its own place.  Every place that is left has another, so k places are enough.
        near = near.withColumn("_n", F.col("_n") - (F.col("_square") == 0).cast("int")).where("_n > 0")
        near = near.withColumn("_rank", F.rank().over(own.orderBy("_square"))).where(F.col("_rank") <= k)
        # Places with k others nearer than they are don't count either; squares are whole numbers.
        nearer = F.coalesce(F.sum("_n").over(own.orderBy("_square").rangeBetween(Window.unboundedPreceding, -1)), F.lit(0))
        near = near.withColumns({"_full": F.sum("_n").over(own) >= k, "_nearer": nearer}).where(F.col("_nearer") < k)
        near = near.select(key, group, "_x", "_y", "_square", "_full").checkpoint()
        found.append(near if last else near.where("_full"))
        left = left.join(near.where("_full"), [key, group], "left_anti").checkpoint()
        if last or left.isEmpty():
            break
        width *= 2
        widths, left = (width,), left.withColumn("_width", F.lit(width))
    near = reduce(DataFrame.unionByName, found).join(points, [group, "_x", "_y"]).where(F.col("other") != F.col(key))
    near = near.withColumn("rank", F.row_number().over(own.orderBy("_square", "other"))).where(F.col("rank") <= k)
    return near.select(key, "rank", "other")
