"""Ordered reports: global positions without a single-partition sort, pages and top-k."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from cohortcast.session import ensure_checkpoint_dir


def global_positions(df: DataFrame, order: Sequence[Column], pos_col: str = "pos",
                     partitions: int | None = None) -> DataFrame:
    """Add the 1-based position of every row in ``order`` (which must be a total order).

    Rows are range-partitioned on the order, so partition ``i`` holds a contiguous slice of it.
    The tagged rows are checkpointed to the shared folder (fixing which slice each row is in,
    and cutting lineage), the slice sizes are counted (one small row per partition), and each
    row's position is its slice offset plus its row number within the slice.  No step gathers
    the table into one task.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    ranges = df.repartitionByRange(partitions, *order) if partitions else df.repartitionByRange(*order)
    tagged = ranges.withColumn("_slice", F.spark_partition_id())
    tagged = tagged.checkpoint(eager=True)
    sizes = sorted((int(r[0]), int(r[1])) for r in tagged.groupBy("_slice").count().collect())
    offsets, run = [], 0
    for sl, cnt in sizes:
        offsets.append((sl, run))
        run += cnt
    off_df = spark.createDataFrame(offsets or [(0, 0)], "_slice int, _offset bigint")
    w = Window.partitionBy("_slice").orderBy(*order)
    out = tagged.join(F.broadcast(off_df), "_slice", "inner")
    return out.withColumn(pos_col, (F.col("_offset") + F.row_number().over(w)).cast("bigint")).drop("_slice", "_offset")


def page(df: DataFrame, order: Sequence[Column], page_no: int, page_size: int, pos_col: str = "pos") -> DataFrame:
    """Rows ``(page_no - 1) * page_size + 1 .. page_no * page_size`` of ``order``, with positions.

    A top-k: each task keeps its best ``page_no * page_size`` rows, so only that many rows per
    task reach the final merge; positions are numbered within the (bounded) page.
    """
    skip = (page_no - 1) * page_size
    top = df.orderBy(*order).offset(skip).limit(page_size)
    w = Window.orderBy(*order)
    return top.withColumn(pos_col, (F.lit(skip) + F.row_number().over(w)).cast("bigint"))


def page_of_groups(df: DataFrame, key: str, page_no: int, page_size: int, pos_col: str = "group_pos") -> DataFrame:
    """All rows of the groups on one page of the distinct ``key`` values in ascending order."""
    skip = (page_no - 1) * page_size
    keys = df.select(key).distinct().orderBy(F.col(key).asc()).offset(skip).limit(page_size)
    w = Window.orderBy(F.col(key).asc())
    keys = keys.withColumn(pos_col, (F.lit(skip) + F.row_number().over(w)).cast("bigint"))
    return df.join(F.broadcast(keys), key, "inner")


@dataclass(frozen=True)
class OrderedCopy:
    """A report written in order, in folders of ``block_rows`` consecutive positions.

    Paging through a long report sorts it once: every page, however late, is then read from the one or
    few folders that its positions fall in.
    """

    path: str
    schema: StructType
    rows: int
    block_rows: int

    def page(self, spark: SparkSession, page_no: int, page_size: int) -> DataFrame:
        """Rows ``(page_no - 1) * page_size + 1 .. page_no * page_size``, with their positions in ``pos``."""
        first, last = (page_no - 1) * page_size + 1, page_no * page_size
        blocks = F.col("_block").between((first - 1) // self.block_rows, (last - 1) // self.block_rows)
        rows = spark.read.schema(self.schema).parquet(self.path)
        return rows.where(blocks & F.col("pos").between(first, last)).drop("_block")

    def last_page(self, page_size: int) -> int:
        """Number of the last page; 1 for an empty report."""
        return max(1, -(-self.rows // page_size))


def write_ordered(df: DataFrame, order: Sequence[Column], path: str, block_rows: int = 1_000_000) -> OrderedCopy:
    """Write ``df`` in ``order`` (which must be a total order) to ``path``, a folder that does not exist yet."""
    placed = global_positions(df, order).withColumn("_block", F.floor((F.col("pos") - 1) / block_rows).cast("long"))
    placed.write.partitionBy("_block").parquet(path)
    schema = StructType([f for f in placed.schema.fields if f.name != "_block"]).add("_block", LongType())
    rows = df.sparkSession.read.schema(schema).parquet(path).count()
    return OrderedCopy(path, schema, rows, block_rows)
