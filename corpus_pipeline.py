"""Prepare a corpus for training: five stages from raw documents to token ids.

``STAGES`` lists the stages in order.  Each takes (spark, docs, data_dir) and returns a DataFrame, which
``run`` writes as Parquet in the shared folder and reads again for the next stage.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from cohortcast.llm import byte_bpe, decontamination, line_dedup, quality, simhash
from cohortcast.session import output_dir
from cohortcast.sources.tables import read_table


def drop_poor_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality classifier, trained on the labels, does not reject."""
    return quality.drop_poor(docs, read_table(spark, data_dir, "labels"))


def drop_recurring_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without the lines that an earlier document has, and without documents that had no others."""
    left = line_dedup.drop_recurring_lines(docs)
    return left.where("text <> ''")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates (4-word shingles, at most 4 bits apart)."""
    return simhash.drop_near_duplicates(docs, words=4, most_bits=4)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no ten words in a row of the benchmark."""
    return decontamination.drop_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """doc_id, token ids and the digests of ids and decoded text of each document."""
    return byte_bpe.tokenize(docs)


STAGES = [
    ("quality", drop_poor_documents),
    ("lines", drop_recurring_lines),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("tokens", tokenize),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``data_dir``.

    Each run writes to a folder of its own under the shared folder, so runs side by side don't meet.
    """
    folder = f"{output_dir(spark, 'corpus_pipeline', data_dir)}/{uuid4().hex}"
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
