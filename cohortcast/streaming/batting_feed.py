"""Keep the current batting table up to date from the feed read as a stream.

The feed is a folder of Parquet files read with ``readStream``; each micro-batch is merged into
the persistent table with :func:`cohortcast.operators.upsert.upsert_table` inside
``foreachBatch``.  The table itself is the state: no streaming state store duplicates it, and
no watermark drops a correction however late it arrives.

Progress is saved in the stream checkpoint.  A batch that is re-run after a stop is merged
again, which leaves the same table because the merge is idempotent; files already committed
are never read again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from cohortcast.operators.upsert import read_table_ordered, upsert_table

KEYS = ("player_id", "year_id", "stint")
VERSION = "ingested_at"
PARTITION = "year_id"


def run_stream_upsert(spark: SparkSession, source: str, table_path: str, checkpoint_path: str,
                      file_glob: str = "*", keys: Sequence[str] = KEYS, version: str = VERSION,
                      partition_col: str = PARTITION, max_files_per_trigger: int | None = None) -> DataFrame:
    """Process every feed file available under folder ``source`` (names matching ``file_glob``)
    and return the resulting table."""
    schema = spark.read.option("pathGlobFilter", file_glob).parquet(source).schema
    reader = spark.readStream.schema(schema).option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    feed = reader.parquet(source)

    def merge(batch: DataFrame, batch_id: int) -> None:
        # The query keeps its id over restarts, so a batch that is run again has the same name.
        query_id = batch.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")
        upsert_table(batch, table_path, keys, version, partition_col, name=f"{query_id}-{batch_id}")

    query = (feed.writeStream.foreachBatch(merge)
             .option("checkpointLocation", checkpoint_path)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
    return read_table_ordered(spark, table_path, schema.fieldNames())
