"""The corpus pipeline from raw documents to tokens."""

import corpus_pipeline
from tests.helpers import data_dir


def test_stages_drop_and_keep_what_they_should(spark, tmp_path):
    folder = data_dir("sf0.01")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, sizes = docs.columns, [docs.count()]
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, folder).write.parquet(f"{tmp_path}/{name}")
        docs = spark.read.parquet(f"{tmp_path}/{name}")
        sizes.append(docs.count())
        if name != "tokens":
            assert docs.columns == columns
    assert sizes == sorted(sizes, reverse=True) and sizes[-1] == sizes[-2] > 0.7 * sizes[0]


def test_no_documents_give_no_tokens(spark, tmp_path):
    folder = data_dir("sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, folder).write.parquet(f"{tmp_path}/{name}")
        docs = spark.read.parquet(f"{tmp_path}/{name}")
    assert docs.count() == 0
