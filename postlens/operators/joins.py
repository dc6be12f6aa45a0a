"""Skew-safe lookup join.

Posts are looked up by keys that can be extremely uneven: one bot account
with one profile location can write a third of the log, and posts without a
key (no profile, or located by point) share a null key.  A plain shuffled
join would send all of those rows to a single task.

`attach_by_key` therefore splits the work:

- `per_key` holds one row per key with `rows`, the number of left rows that
  carry it (computed by the caller with a partial aggregation, which is cheap
  for hot keys);
- keys holding at least `hot_share` of all keyed rows are hot.  There are at
  most `1 / hot_share` of them, so their values are broadcast: a size bound
  by construction, whatever the data;
- every other row joins the remaining keys through a normal shuffle.  Rows of
  hot keys and rows without a key get a unique join key derived from their own
  columns, so they spread evenly over the shuffle and match nothing.

The per-key table is written once to the work folder (it is read by three
branches of the plan), which also cuts its lineage.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.config import new_run_dir
from postlens.sinks.files import remove_own

HOT_KEY_SHARE = 1e-4

_HOT_KEY = "__hot_key"
_JOIN_KEY = "__join_key"

_LOOKUPS: ContextVar[list[str] | None] = ContextVar("lookups", default=None)


@contextmanager
def lookups_removed_after(spark: SparkSession) -> Iterator[None]:
    """Delete the per-key tables that joins write inside this block.

    For blocks that also finish every action on the joined rows, such as a
    micro-batch; elsewhere the result is read later and still needs them.
    """
    made: list[str] = []
    token = _LOOKUPS.set(made)
    try:
        yield
    finally:
        _LOOKUPS.reset(token)
        for path in made:
            remove_own(spark, path)


def attach_by_key(
    left: DataFrame,
    key: str,
    per_key: DataFrame,
    salt_cols: list[str],
    rows_col: str = "rows",
    hot_share: float = HOT_KEY_SHARE,
) -> DataFrame:
    """Left-join the value columns of `per_key` onto `left` by `key`.

    `per_key` must hold one row per key.  Value columns keep their names; the
    result has exactly the rows of `left`.
    """
    values = [c for c in per_key.columns if c not in (key, rows_col)]
    # The per-key table feeds three branches (threshold, hot, cold); write it
    # once so its joins against large lookup tables run once.
    spark = per_key.sparkSession
    path = new_run_dir(spark, "lookup")
    per_key.write.parquet(path)
    if (made := _LOOKUPS.get()) is not None:
        made.append(path)
    per_key = spark.read.parquet(path)
    total = per_key.select(F.coalesce(F.sum(rows_col), F.lit(0))).scalar()
    threshold = total * F.lit(hot_share)
    is_hot = F.col(rows_col) >= threshold

    hot = per_key.where(is_hot).select(
        F.col(key).alias(_HOT_KEY), *[F.col(c).alias(f"__hot_{c}") for c in values]
    )
    cold = per_key.where(~is_hot).select(
        F.col(key).alias(_JOIN_KEY), *[F.col(c).alias(f"__cold_{c}") for c in values]
    )

    marked = left.join(F.broadcast(hot), F.col(key) == F.col(_HOT_KEY), "left")
    spread = F.concat(
        F.lit("\u0000"), F.xxhash64(*[F.col(c) for c in salt_cols]).cast("string")
    )
    marked = marked.withColumn(
        _JOIN_KEY,
        F.when(F.col(_HOT_KEY).isNull() & F.col(key).isNotNull(), F.col(key)).otherwise(spread),
    )
    joined = marked.join(cold, _JOIN_KEY, "left")
    from_hot = F.col(_HOT_KEY).isNotNull()
    return joined.select(
        *left.columns,
        *[
            F.when(from_hot, F.col(f"__hot_{c}")).otherwise(F.col(f"__cold_{c}")).alias(c)
            for c in values
        ],
    )
