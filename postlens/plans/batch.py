"""The batch enrichment job: archive, quarantine and geocode cache in one run.

1. The log is parsed once into the staging table (`Inputs.staged`).
2. Rejected messages go to the quarantine with their reason.
3. Profile keys the cache lacks are resolved against the gazetteer once each;
   the new cache version is the imported dump plus those results (negatives
   included).
4. Valid messages are located (point, place vertex, else geocoded profile)
   and written to the day-partitioned archive.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.operators.enrich import check_post_schema
from postlens.operators.geocode import cache_misses, geocode_addresses, locate
from postlens.plans.inputs import INTERNAL_COLUMNS, Inputs
from postlens.schemas import POST_COLUMNS
from postlens.sinks.archive import read_by_day, write_by_day


@dataclass
class BatchResult:
    archive: DataFrame
    quarantine: DataFrame
    cache: DataFrame


def resolved_cache(inputs: Inputs) -> DataFrame:
    """The imported cache plus every missing profile key resolved now."""
    misses = geocode_addresses(cache_misses(inputs.valid_posts, inputs.cache), inputs.gazetteer)
    imported = inputs.cache.select("address_key", "lon", "lat", F.lit(False).alias("resolved_here"))
    added = misses.select("address_key", "lon", "lat", F.lit(True).alias("resolved_here"))
    return imported.unionByName(added)


def run_enrich_batch(spark: SparkSession, inputs: Inputs, root: str) -> BatchResult:
    quarantine_path, cache_path, archive_path = (
        f"{root}/quarantine",
        f"{root}/geocode_cache",
        f"{root}/archive",
    )
    inputs.rejected.write.mode("errorifexists").parquet(quarantine_path)
    resolved_cache(inputs).write.mode("errorifexists").parquet(cache_path)
    cache = spark.read.parquet(cache_path).select("address_key", "lon", "lat")
    # Posts are located against the cache version just written, so every
    # profile key is resolved once and read back, never resolved again.
    located = locate(inputs.valid_posts, cache, spark.createDataFrame([], inputs.gazetteer.schema))
    enriched = located.select(*POST_COLUMNS, *[c for c in INTERNAL_COLUMNS if c not in POST_COLUMNS])
    write_by_day(check_post_schema(enriched), archive_path)
    return BatchResult(
        archive=read_by_day(spark, archive_path),
        quarantine=spark.read.parquet(quarantine_path),
        cache=spark.read.parquet(cache_path),
    )
