"""Profile of every field in the feed's payloads, to notice changes of its format."""

from __future__ import annotations

import json
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_TYPES = {dict: "object", list: "array", str: "string", float: "number", bool: "boolean", type(None): "null"}


def field_types(payload: str) -> set[tuple[str, str]]:
    """Path and JSON type of every value inside a JSON object, such as ("entities.hashtags.[].text", "string")."""
    found, left = set(), [("", json.loads(payload, strict=False, parse_int=float))]
    while left:
        before, value = left.pop()
        if isinstance(value, dict):
            parts = value.items()
        else:
            parts = (("[]", part) for part in value)
        for name, part in parts:
            # A name may hold half of a surrogate pair, which UTF-8 cannot express.
            path = before + name.encode("utf-8", "replace").decode()
            found.add((path, _TYPES[type(part)]))
            if isinstance(part, (dict, list)):
                left.append((f"{path}.", part))
    return found


def _profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per path and type of each batch, so that few rows are shuffled."""
    for batch in batches:
        seen: dict[tuple[str, str], list] = {}
        for payload, at in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            for field in field_types(payload):
                n, first, last = seen.get(field, (0, at, at))
                seen[field] = [n + 1, min(first, at), max(last, at)]
        rows = [[path, kind, *counts] for (path, kind), counts in seen.items()]
        columns = list(zip(*rows)) or [()] * 5
        types = [pa.string(), pa.string(), pa.int64(), pa.int64(), pa.int64()]
        names = ["path", "type", "messages", "first_seen", "last_seen"]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)


def field_profile(messages: DataFrame) -> DataFrame:
    """For each path and type: the messages that have such a value, and when the first and last of them arrived.

    `messages` needs value (a JSON object) and kafka_ts.  [] stands for any
    element of an array.  Where an object repeats a name, the last value counts.
    """
    kind = messages.schema["kafka_ts"].dataType
    micros = messages.select("value", F.unix_micros(F.col("kafka_ts").cast("timestamp")).alias("at"))
    found = micros.mapInArrow(_profile, "path string, type string, messages long, first_seen long, last_seen long")
    return found.groupBy("path", "type").agg(
        F.sum("messages").alias("messages"),
        F.timestamp_micros(F.min("first_seen")).cast(kind).alias("first_seen"),
        F.timestamp_micros(F.max("last_seen")).cast(kind).alias("last_seen"),
    )
