"""Passing each post id through a stream once, keeping its first arrival.

The ids already seen are Spark streaming state (checkpointed with the query).
Ids are dealt to hash buckets, and one Python call serves all ids of a bucket in
a micro-batch; each bucket keeps its ids in a map that is read and written entry
by entry, so state of any size is never loaded whole.  Within a micro-batch the
earliest arrival, by (kafka_ts, kafka_partition, kafka_offset), wins; later
copies, in the same or any later batch, are dropped.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

from postlens.config import use_scalable_state_store
from postlens.operators.parse import parse_messages

FIRST_ARRIVAL_SCHEMA = "id string, kafka_partition int, kafka_offset bigint, kafka_ts timestamp_ntz"

#: More than the cores of a large cluster. A running query's checkpoint depends on it.
ID_BUCKETS = 1024

_ORDER = ["kafka_ts", "kafka_partition", "kafka_offset"]
_OUTPUT = ["id", "kafka_partition", "kafka_offset", "kafka_ts"]

# The state function runs in Python workers; ship it by value so executors
# need no copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class FirstArrivals(StatefulProcessor):
    """For each bucket, the first arrival of every id that no earlier micro-batch had."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.seen = handle.getMapState("seen", "id string", "seen boolean")

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        first: pd.DataFrame | None = None
        for chunk in rows:
            both = chunk[_OUTPUT] if first is None else pd.concat([first, chunk[_OUTPUT]])
            first = both.sort_values(_ORDER).drop_duplicates("id")
        if first is None:
            return
        new = first[[not self.seen.containsKey((i,)) for i in first["id"]]]
        for i in new["id"]:
            self.seen.updateValue((i,), (True,))
        yield new

    def close(self) -> None:
        pass


def first_arrivals(valid_messages: DataFrame) -> DataFrame:
    """Streaming DataFrame of the first arrival of each id (append mode).

    Map state needs the RocksDB state store, which is chosen here unless the
    session has picked a provider.
    """
    use_scalable_state_store(valid_messages.sparkSession)
    bucket = F.pmod(F.xxhash64("id"), F.lit(ID_BUCKETS)).alias("bucket")
    return valid_messages.select(bucket, *_OUTPUT).groupBy("bucket").transformWithStateInPandas(
        FirstArrivals(), FIRST_ARRIVAL_SCHEMA, "Append", "None"
    )


def valid_message_ids(messages: DataFrame) -> DataFrame:
    """Valid messages (as in the conformance rules) with their post id."""
    parsed = parse_messages(messages)
    return parsed.where(F.col("reason").isNull()).select(
        F.col("post_id").alias("id"), "kafka_partition", "kafka_offset", "kafka_ts"
    )
