"""The post log: one text payload per message with its log position.

Batch jobs read a Parquet copy of the log; streaming jobs read either a folder
of Parquet files that grows over time or a Kafka topic.  Every reader returns
the same four columns, so the transforms downstream do not care which.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.schemas import MESSAGE_SCHEMA
from postlens.sinks.files import is_folder
from postlens.sources.tables import read_table, table_path

MESSAGE_COLUMNS = [f.name for f in MESSAGE_SCHEMA.fields]


def read_post_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole log as a batch, unchanged (empty payloads are kept)."""
    return read_table(spark, tables_dir, "post_messages").select(*MESSAGE_COLUMNS)


def read_post_messages_stream(
    spark: SparkSession,
    path: str,
    max_files_per_trigger: int | None = None,
    file_glob: str | None = None,
) -> DataFrame:
    """The log as a stream over a folder of Parquet files.

    `file_glob` restricts the files taken from the folder.  The file source
    records every file it has consumed in the query's checkpoint, so a
    restart neither skips nor repeats a message.
    """
    reader = spark.readStream.schema(MESSAGE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    return reader.parquet(path).select(*MESSAGE_COLUMNS)


def read_table_stream(spark: SparkSession, tables_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The `post_messages` table of a folder as a stream, whether it is one file or a folder of files."""
    path = table_path(tables_dir, "post_messages")
    if is_folder(spark, path):
        return read_post_messages_stream(spark, path, max_files_per_trigger)
    # The file source takes folders only: read the parent and pick the file.
    folder, name = path.rsplit("/", 1)
    return read_post_messages_stream(spark, folder, max_files_per_trigger, file_glob=name)


def spread_for_parsing(messages: DataFrame, tasks: int | None) -> DataFrame:
    """Deal the messages to `tasks` tasks before they are parsed; None leaves them as they are read.

    Worth its shuffle only for a log of a few large files with one row group
    each, which reads as a few splits although parsing is the expensive step.
    """
    return messages.repartition(tasks, "kafka_partition", "kafka_offset") if tasks else messages


def kafka_stream_options(
    bootstrap_servers: str, topic: str, max_offsets_per_trigger: int | None = None
) -> dict[str, str]:
    """Source options for reading the log from a Kafka topic."""
    options = {
        "kafka.bootstrap.servers": bootstrap_servers,
        "subscribe": topic,
        "startingOffsets": "earliest",
        "failOnDataLoss": "true",
    }
    if max_offsets_per_trigger:
        options["maxOffsetsPerTrigger"] = str(max_offsets_per_trigger)
    return options


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Map Kafka source rows to the log's columns.

    Only the message value is used; the broker time becomes a UTC wall-clock
    TIMESTAMP_NTZ like the Parquet copy of the log.
    """
    micros = F.unix_micros(F.col("timestamp"))
    return records.select(
        F.col("partition").cast("int").alias("kafka_partition"),
        F.col("offset").cast("bigint").alias("kafka_offset"),
        F.timestamp_add(
            "MICROSECOND", micros, F.expr("timestamp_ntz'1970-01-01 00:00:00'")
        ).alias("kafka_ts"),
        F.col("value").cast("string").alias("value"),
    )


def read_post_messages_kafka(
    spark: SparkSession,
    bootstrap_servers: str,
    topic: str,
    max_offsets_per_trigger: int | None = None,
) -> DataFrame:
    """The log as a stream from Kafka (needs the Kafka connector on the classpath)."""
    records = (
        spark.readStream.format("kafka")
        .options(**kafka_stream_options(bootstrap_servers, topic, max_offsets_per_trigger))
        .load()
    )
    return from_kafka_records(records)
