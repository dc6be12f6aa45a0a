"""Posts stored by UTC event day, of which some days can be replaced in one step.

Each write goes to a folder of its own.  A small pointer file says for each day
which folder holds it, and is swapped as a whole: readers see all replaced days
or none of them, and days that did not change keep their files.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postlens.sinks.archive import write_by_day
from postlens.sinks.files import read_text, replace_text
from postlens.sinks.snapshots import POINTER


def day_folders(spark: SparkSession, store: str) -> dict[str, str]:
    """The folder that holds each day."""
    text = read_text(spark, f"{store}/{POINTER}")
    return json.loads(text)["days"] if text else {}


def replace_days(spark: SparkSession, store: str, rows: DataFrame) -> None:
    """Store the rows, which are all rows of their days; other days stay as they are."""
    folder = f"{store}/{uuid.uuid4().hex[:12]}"
    write_by_day(rows, folder, all_columns=True)
    written = {r.day: f"{folder}/day={r.day}" for r in rows.select(F.substring("date", 1, 10).alias("day")).distinct().collect()}
    schema = T.StructType([f for f in rows.withColumn("ts_ms", F.lit(0).cast("bigint")).schema.fields if f.name != "day"])
    known = day_folders(spark, store)
    replace_text(spark, f"{store}/{POINTER}", json.dumps({"schema": schema.jsonValue(), "days": known | written}))


def read_days(spark: SparkSession, store: str, days: list[str] | None = None) -> DataFrame:
    """The rows of the given days (yyyy-MM-dd), or of all; files of other days are not opened."""
    text = read_text(spark, f"{store}/{POINTER}")
    if not text:
        raise FileNotFoundError(f"{store} has no stored days")
    stored = json.loads(text)
    schema = T.StructType.fromJson(stored["schema"])
    folders = [folder for day, folder in stored["days"].items() if days is None or day in days]
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)
