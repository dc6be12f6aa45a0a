"""From crawled documents to a training mix, stage by stage.

Every stage gets the documents that the one before kept, as a table read back
from Parquet, and returns those that it keeps.  A lost executor therefore costs
a part of one stage, never an earlier one.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.config import new_run_dir
from postlens.llm import compression_quality, decontamination, language_id, mixing
from postlens.llm.near_duplicates import without_near_duplicates

#: A document stays if its language is recognised with at least this probability.
SURE_LANGUAGE = 0.5

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def in_known_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents without a letter and those in no language that the labelled ones have."""
    language = language_id.identifier(language_id.fit(docs))
    return docs.where(language(F.col("text"))["score"] >= SURE_LANGUAGE)


def of_good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that are probably junk."""
    quality = compression_quality.scorer(compression_quality.fit(docs, _table(spark, tables_dir, "labels")))
    return docs.where(quality(F.col("text")) >= compression_quality.GOOD_FROM)


def one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return without_near_duplicates(docs)


def without_benchmark_items(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold a copy of a benchmark item, also an edited one."""
    leaks = decontamination.finder(docs, _table(spark, tables_dir, "benchmark"))
    return docs.where(F.size(leaks(F.col("text"))) == 0)


def in_target_mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Sample documents so that sources, languages and topics have their target shares of the tokens.

    Adds topic, tokens and chance; columns of these names that the documents have are replaced.
    """
    mixed, added = mixing.mixed(docs), ("topic", "tokens", "chance")
    own = [name for name in docs.columns if name.lower() not in added]
    return mixed.where("mix.taken").select(*own, *[f"mix.{name}" for name in added])


STAGES: list[tuple[str, Stage]] = [
    ("language", in_known_language),
    ("quality", of_good_quality),
    ("near_duplicates", one_of_each_group),
    ("decontamination", without_benchmark_items),
    ("mixing", in_target_mix),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each stage's result is written and read back."""
    docs, folder = _table(spark, tables_dir, "documents"), new_run_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
