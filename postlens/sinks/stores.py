"""Post stores: search index, document stores and Parquet folders.

Writers work in two modes:

- `live` writes through the Spark connectors of the registered engines
  (Elasticsearch for `elasticsearch`, the MongoDB connector for `mongo`);
  credentials come from the environment and never appear in options that are
  logged or in the registry;
- `files` writes each store as Parquet under a root folder.  It is what the
  tests and offline runs use, and it keeps each engine's semantics: the
  search index is keyed by post id, document stores append.

Every write is tagged with a batch id and overwrites only that batch's
partition, so replaying a micro-batch adds no rows.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from urllib.parse import quote_plus

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postlens.operators.archive import ARRIVAL_ORDER, latest_by_key
from postlens.schemas import MESSAGE_SCHEMA, POST_COLUMNS, POST_SCHEMA
from postlens.sinks.files import exists
from postlens.sinks.snapshots import current_snapshot, publish_snapshot, snapshot_label
from postlens.sources.settings import SUPPORTED_ENGINES

# Store writes of one batch submitted to Spark at the same time.
MAX_PARALLEL_WRITES = 8

MODE_FILES = "files"
MODE_LIVE = "live"

ES_FORMAT = "org.elasticsearch.spark.sql"
MONGO_FORMAT = "mongodb"

# Columns of a store in files mode: the post, its arrival and the batch that brought it.
_STORE_SCHEMA = T.StructType(
    [*POST_SCHEMA.fields, *[MESSAGE_SCHEMA[c] for c in ARRIVAL_ORDER], T.StructField("batch_id", T.LongType())]
)

# Environment variables holding store credentials.
ENV_MONGO_USER = "POSTLENS_MONGO_USER"
ENV_MONGO_PASSWORD = "POSTLENS_MONGO_PASSWORD"
ENV_ES_USER = "POSTLENS_ES_USER"
ENV_ES_PASSWORD = "POSTLENS_ES_PASSWORD"


@dataclass(frozen=True)
class Sink:
    name: str
    engine: str
    uri: str | None = None
    host: str | None = None
    port: str | None = None
    index_name: str | None = None
    doc_type: str | None = None
    database_name: str | None = None
    collection: str | None = None
    path: str | None = None
    time_minutes: int | None = None

    @property
    def supported(self) -> bool:
        return self.engine in SUPPORTED_ENGINES

    def __repr__(self) -> str:
        return f"Sink({self.name!r}, {self.engine!r})"


def sinks_from_rows(rows: list[dict]) -> list[Sink]:
    return [Sink(**{k: r.get(k) for k in Sink.__dataclass_fields__}) for r in rows]


def store_path(root: str, sink: Sink) -> str:
    """Folder of a store in files mode (a registry path is relative to root)."""
    if sink.engine == "parquet" and sink.path:
        if sink.path.startswith("/") or "://" in sink.path:
            return sink.path.rstrip("/")
        return f"{root.rstrip('/')}/{sink.path.strip('/')}"
    return f"{root.rstrip('/')}/{sink.engine}/{sink.name}"


# -- connector options ----------------------------------------------------------------


def search_index_options(sink: Sink) -> dict[str, str]:
    """Elasticsearch connector options: documents keyed by post id."""
    options = {
        "es.nodes": sink.host or "",
        "es.port": str(int(sink.port)) if sink.port else "9200",
        "es.resource": f"{sink.index_name}/{sink.doc_type}" if sink.doc_type else f"{sink.index_name}",
        "es.mapping.id": "id",
        "es.write.operation": "upsert",
        "es.nodes.wan.only": "true",
    }
    user, password = os.environ.get(ENV_ES_USER), os.environ.get(ENV_ES_PASSWORD)
    if user and password:
        options["es.net.http.auth.user"] = user
        options["es.net.http.auth.pass"] = password
    return options


def document_store_uri(sink: Sink) -> str:
    """MongoDB connection string, authenticating against the sink's database.

    User and password come from the environment and are escaped, so a `@`
    or `:` in a password cannot change the host part.
    """
    user = os.environ.get(ENV_MONGO_USER)
    password = os.environ.get(ENV_MONGO_PASSWORD)
    hosts = (sink.uri or "").rstrip("/")
    auth = f"{quote_plus(user)}:{quote_plus(password or '')}@" if user else ""
    return f"mongodb://{auth}{hosts}/{sink.database_name}?authSource={quote_plus(sink.database_name or 'admin')}"


def document_store_options(sink: Sink) -> dict[str, str]:
    """Documents are replaced by `_id`, so writing a batch again adds none."""
    return {
        "operationType": "replace",
        "idFieldList": "_id",
        "connection.uri": document_store_uri(sink),
        "database": sink.database_name or "",
        "collection": sink.collection or "",
    }


# -- writers ----------------------------------------------------------------------------


def _with_batch(rows: DataFrame, batch_id: int) -> DataFrame:
    return rows.withColumn("batch_id", F.lit(int(batch_id)).cast("bigint"))


def _overwrite_batch(rows: DataFrame, path: str) -> None:
    (
        rows.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id")
        .parquet(path)
    )


def write_search_index(
    rows: DataFrame, sink: Sink, batch_id: int, root: str, mode: str = MODE_FILES
) -> None:
    """Upsert rows into the search index, one document per post id.

    Live, the most recently received version of an id in the batch is sent,
    so the result does not depend on write order.  In files mode every row
    received is kept with its arrival position and the index is the latest
    row per id (`read_store`).
    """
    if mode == MODE_LIVE:
        docs = latest_by_key(rows.select(*POST_COLUMNS, *ARRIVAL_ORDER), "id", ARRIVAL_ORDER)
        docs.select(*POST_COLUMNS).write.format(ES_FORMAT).options(**search_index_options(sink)).mode(
            "append"
        ).save()
        return
    _overwrite_batch(_with_batch(rows.select(*POST_COLUMNS, *ARRIVAL_ORDER), batch_id), store_path(root, sink))


def write_document_store(
    rows: DataFrame, sink: Sink, batch_id: int, root: str, mode: str = MODE_FILES
) -> None:
    """Append every row (repeats included) to a document store."""
    if mode == MODE_LIVE:
        # One document for each message: a repeated post stays a document of its own.
        own_id = F.concat_ws("-", "kafka_partition", "kafka_offset").alias("_id")
        rows.select(own_id, *POST_COLUMNS).write.format(MONGO_FORMAT).options(
            **document_store_options(sink)
        ).mode("append").save()
        return
    _overwrite_batch(_with_batch(rows.select(*POST_COLUMNS, *ARRIVAL_ORDER), batch_id), store_path(root, sink))


def write_parquet_store(rows: DataFrame, sink: Sink, batch_id: int, root: str) -> None:
    """Append every row to a Parquet store, replacing only this batch."""
    _overwrite_batch(_with_batch(rows.select(*POST_COLUMNS, *ARRIVAL_ORDER), batch_id), store_path(root, sink))


def write_sink(rows: DataFrame, sink: Sink, batch_id: int, root: str, mode: str = MODE_FILES) -> bool:
    """Write rows to one sink; False (and nothing written) when unsupported."""
    if sink.engine == "elasticsearch":
        write_search_index(rows, sink, batch_id, root, mode)
    elif sink.engine == "mongo":
        write_document_store(rows, sink, batch_id, root, mode)
    elif sink.engine == "parquet":
        write_parquet_store(rows, sink, batch_id, root)
    else:
        return False
    return True


def fan_out(
    spark: SparkSession,
    rows: DataFrame,
    sinks: list[Sink],
    batch_id: int,
    root: str,
    mode: str = MODE_FILES,
) -> DataFrame:
    """Write the rows once to every supported sink; report what was sent.

    The rows are persisted for the duration of the writes so that they are
    computed once, not once per sink.  An empty input writes nothing.
    """
    persisted = rows.persist()
    try:
        count = persisted.count()
        targets = [s for s in sinks if s.supported and count > 0]
        # Each store write is an independent Spark job over the persisted
        # rows; submitting them together lets the scheduler overlap them.
        with ThreadPoolExecutor(max_workers=max(1, min(len(targets), MAX_PARALLEL_WRITES))) as pool:
            futures = {s.name: pool.submit(write_sink, persisted, s, batch_id, root, mode) for s in targets}
            done = {name: f.result() for name, f in futures.items()}
        report = []
        for sink in sinks:
            written = done.get(sink.name, sink.supported)
            report.append((sink.name, sink.engine, written, count if written else 0))
    finally:
        persisted.unpersist()
    return spark.createDataFrame(report, "name string, engine string, written boolean, rows_sent bigint")


def _retained(store: str) -> str:
    """Where a purged store keeps what it retained; Spark does not read it as a part of the store."""
    return f"{store}/_retained"


def read_store_rows(spark: SparkSession, sink: Sink, root: str) -> DataFrame:
    """Every row that a files-mode store holds: what the last purge retained, and all batches since."""
    store = store_path(root, sink)
    if not exists(spark, store):
        return spark.createDataFrame([], _STORE_SCHEMA)
    batches = spark.read.schema(_STORE_SCHEMA).parquet(store)
    kept = current_snapshot(spark, _retained(store))
    if kept is None:
        return batches
    rows = spark.read.schema(T.StructType([*_STORE_SCHEMA.fields, T.StructField("day", T.DateType())])).parquet(kept)
    newer = batches.where(F.col("batch_id") > snapshot_label(kept))
    return rows.unionByName(newer, allowMissingColumns=True)


def purge_store(spark: SparkSession, sink: Sink, root: str, keep: Callable[[DataFrame], DataFrame]) -> None:
    """Rewrite a files-mode store to the rows that `keep` returns.

    They become a new snapshot that stands for all batches received so far, so
    readers see the store before or after the purge, and a replayed batch adds
    nothing.  Run it between micro-batches.  Files of earlier batches are not
    read any more; the storage's own life-cycle rules may delete them.
    """
    store = store_path(root, sink)
    if not exists(spark, store):
        return
    last = spark.read.schema(_STORE_SCHEMA).parquet(store).agg(F.max("batch_id")).first()[0]
    before = current_snapshot(spark, _retained(store))
    through = max([-1 if last is None else last, *([snapshot_label(before)] if before else [])])
    rows = keep(read_store_rows(spark, sink, root)).drop("day")
    day = F.to_date(F.substring("date", 1, 10)).alias("day")
    publish_snapshot(spark, _retained(store), rows.select("*", day), partition_by=("day",), label=through)


def read_store(spark: SparkSession, sink: Sink, root: str) -> DataFrame:
    """Contents of a files-mode store; the search index is keyed by id."""
    rows = read_store_rows(spark, sink, root)
    if sink.engine == "elasticsearch":
        return latest_by_key(rows.select(*POST_COLUMNS, *ARRIVAL_ORDER), "id", ARRIVAL_ORDER)
    return rows
