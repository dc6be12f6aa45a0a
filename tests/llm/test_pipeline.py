"""The stages of the corpus pipeline, each on the sample tables and on tables without rows."""

from __future__ import annotations

from conftest import data_dir

import corpus_pipeline


def test_stages_keep_columns_and_only_remove_documents(spark):
    folder = data_dir("sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, left = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder)
        assert docs.columns == columns, name
        assert 0.6 * left < docs.count() <= left, name
        left = docs.count()


def test_whole_run_and_odd_tables(spark):
    sampled = corpus_pipeline.run(spark, data_dir("odd"))
    assert sampled.count() == sampled.select("doc_id").distinct().count() > 0


def test_no_documents(spark):
    folder = data_dir("sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet").where("false")
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, folder).count() == 0
