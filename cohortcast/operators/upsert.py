"""Keep a current table of the latest delivered version per key.

Merging is a max per key: for each key the row with the greatest ``(version column, remaining
columns in table order)`` wins, nulls lowest.  ``max`` over a struct is associative,
commutative and idempotent, so applying a feed twice, in any order or split, gives the same
table.  It combines map-side, so a hot key costs one partial row per task.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from cohortcast.session import shared_root

# Rows written by one task when a merged table is rewritten.
ROWS_PER_WRITER = 2_000_000


def latest_versions(df: DataFrame, keys: Sequence[str], version: str, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per key: the latest version, ties broken by the other columns in order.

    With ``columns``, only the keys and these are returned.  Columns after the last of them are not moved:
    they only choose between rows that are equal in all that is returned.
    """
    rest = [c for c in df.columns if c not in keys and c != version]
    if columns is not None:
        rest = rest[:max((rest.index(c) + 1 for c in columns if c in rest), default=0)]
    packed = F.struct(F.col(version).alias(version), *[F.col(c).alias(c) for c in rest])
    merged = df.groupBy(*keys).agg(F.max(packed).alias("_v"))
    wanted = df.columns if columns is None else [*keys, *columns]
    return merged.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in [version] + rest]).select(*wanted)


def _read_existing(spark: SparkSession, path: str, schema) -> DataFrame | None:
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def _merged(batch: DataFrame, path: str, keys: Sequence[str], version: str, partition_col: str) -> DataFrame:
    """The batch merged with the current rows of the partitions that it touches."""
    existing = _read_existing(batch.sparkSession, path, batch.schema)
    if existing is None:
        return latest_versions(batch, keys, version)
    # Partition values are few, and as literals they prune the scan to the folders they name.
    touched = [r[0] for r in batch.select(partition_col).distinct().collect()]
    own = F.col(partition_col).isin([x for x in touched if x is not None])
    current = existing.where(own | F.col(partition_col).isNull() if None in touched else own)
    return latest_versions(current.unionByName(batch), keys, version)


def staging_path(spark: SparkSession, path: str, name: str) -> str:
    """Where the merged rows of batch ``name`` wait to be moved into the table at ``path``."""
    return f"{shared_root(spark)}/cohortcast-staging/{hashlib.sha1(path.encode('utf-8')).hexdigest()[:12]}-{name}"


def upsert_table(batch: DataFrame, path: str, keys: Sequence[str], version: str,
                 partition_col: str, name: str | None = None) -> None:
    """Merge ``batch`` into the Parquet table at ``path`` (partitioned by ``partition_col``).

    Only partitions that the batch touches are read and rewritten (dynamic partition overwrite).
    The merged rows are first written to a staging folder under the shared root, so the final write
    never reads the files it replaces.  That write removes old partitions before the new ones are in
    place.  If it is cut short, a retry under the same ``name`` finds the staged rows complete and
    writes them again, so no partition is lost.  A staging folder made by this call is removed at the end.
    """
    spark = batch.sparkSession
    staging = staging_path(spark, path, name or uuid.uuid4().hex)
    jvm = spark.sparkContext._jvm
    folder = jvm.org.apache.hadoop.fs.Path(staging)
    files = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    complete = files.exists(jvm.org.apache.hadoop.fs.Path(staging, "_SUCCESS"))
    if not complete:
        _merged(batch, path, keys, version, partition_col).write.mode("overwrite").parquet(staging)
    staged = spark.read.schema(batch.schema).parquet(staging)
    parts = max(1, -(-staged.count() // ROWS_PER_WRITER))
    if parts < staged.rdd.getNumPartitions():
        staged = staged.coalesce(parts)
    # Each task writes its own rows of every partition it holds; no partition value is funnelled
    # through one task, so a large season does not become one huge writer.
    (staged.sortWithinPartitions(partition_col).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(partition_col).parquet(path))
    if not complete:
        files.delete(folder, True)


def read_table_ordered(spark: SparkSession, path: str, columns: Sequence[str]) -> DataFrame:
    """The upserted table with its columns in table order (the partition column moves back)."""
    return spark.read.parquet(path).select(*columns)
