"""Posts that their authors deleted: noted for good, removed from every store and kept out of them.

The feed names deleted posts in notices, before or after the post itself
arrives.  The ids are noted in a table beside the stores.  New rows are
compared with it before they are stored; `remove_deleted` takes out what was
stored earlier, and can run between micro-batches at any interval.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.operators.parse import deleted_post_ids
from postlens.sinks.files import exists
from postlens.sinks.scratch import Scratch
from postlens.sinks.stores import MAX_PARALLEL_WRITES, Sink, purge_store, read_store_rows

_SCHEMA = "id string, batch_id bigint"


def _table(root: str) -> str:
    return f"{root.rstrip('/')}/deleted_posts"


def note_deleted(rejected: DataFrame, root: str, batch_id: int) -> None:
    """Add the posts that the notices among the rejected messages name; the same batch again changes nothing."""
    ids = deleted_post_ids(rejected).withColumn("batch_id", F.lit(int(batch_id)).cast("bigint"))
    ids.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(_table(root))


def deleted_posts(spark: SparkSession, root: str) -> DataFrame:
    """Ids of all posts noted as deleted, each once."""
    if not exists(spark, _table(root)):
        return spark.createDataFrame([], "id string")
    return spark.read.schema(_SCHEMA).parquet(_table(root)).select("id").distinct()


def without_deleted(rows: DataFrame, deleted: DataFrame) -> DataFrame:
    """The rows of posts that are not deleted.

    The table of deleted posts grows for ever, while few of them are among the
    rows at hand: these are picked first, so that only they meet whole rows.
    """
    named = deleted.join(rows.select("id").distinct(), "id", "left_semi")
    return rows.join(named, "id", "left_anti")


def remove_deleted(spark: SparkSession, sinks: list[Sink], root: str) -> list[str]:
    """Remove deleted posts from every store, permanent or rolling; returns the names of the stores that had any.

    A store without such a post keeps its files.  The deleted posts that a store
    holds are few: they are found once, from its ids alone, and noted in a table,
    so that the rewrite need not shuffle whole rows.  Stores are independent and
    are rewritten at the same time.
    """
    deleted = deleted_posts(spark, root)

    def purge(sink: Sink) -> bool:
        held = read_store_rows(spark, sink, root).select("id").join(deleted, "id", "left_semi").distinct()
        held = Scratch(spark, "deletions").keep("held", held)
        if held.isEmpty():
            return False
        purge_store(spark, sink, root, lambda rows: rows.join(held, "id", "left_anti"))
        return True

    supported = [s for s in sinks if s.supported]
    with ThreadPoolExecutor(max_workers=max(1, min(len(supported), MAX_PARALLEL_WRITES))) as pool:
        return [s.name for s, changed in zip(supported, pool.map(purge, supported)) if changed]


def removal_report(rows: DataFrame, deleted: DataFrame) -> DataFrame:
    """For each deleted post the number of its rows among `rows`, 0 if it never arrived."""
    counts = rows.select("id").join(deleted, "id", "left_semi").groupBy("id").agg(F.count("*").alias("n"))
    return deleted.join(counts, "id", "left").select("id", F.coalesce("n", F.lit(0)).cast("bigint").alias("rows_removed"))
