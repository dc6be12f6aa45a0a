"""Labelled rows to learn from: the training split and samples of a bounded size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Of so many parts of the rows, one is held out for measuring and never learnt from.
SPLITS = 5

#: Labels with fewer rows than the largest so many are not learnt.
MOST_CLASSES = 256


def held_out(key: Column) -> Column:
    """True for the rows that no model may learn from, the same rows in every run."""
    return F.crc32(key.cast("string").cast("binary")) % SPLITS == 0


def class_sizes(rows: DataFrame, label: str) -> dict:
    """Rows of each label, for the MOST_CLASSES most frequent labels; null is no label."""
    sizes = rows.where(F.col(label).isNotNull()).groupBy(label).count()
    found = sizes.orderBy(F.desc("count"), label).limit(MOST_CLASSES).collect()
    return {row[0]: row[1] for row in found}


def balanced_sample(rows: DataFrame, key: str, label: str, per_class: int, sizes: dict) -> DataFrame:
    """About `per_class` rows of each label, or all of a smaller class.

    Rows are picked by a hash of their key, so the choice does not depend on
    how the table is partitioned, and nothing is sorted or shuffled.
    """
    if not sizes:
        return rows.where(F.lit(False))
    position = F.pmod(F.xxhash64(F.col(key), F.lit("sample")), F.lit(1 << 20)) / F.lit(float(1 << 20))
    share = F.create_map(*[F.lit(x) for name, n in sizes.items() for x in (name, per_class / n)])
    return rows.where(position < share[F.col(label)])


def excerpt(text: Column, key: Column, chars: int) -> Column:
    """A stretch of at most `chars` characters from a place that the key decides."""
    room = F.greatest(F.length(text) - chars, F.lit(0)) + 1
    return F.substring(text, (F.pmod(F.xxhash64(key, F.lit("excerpt")), room) + 1).cast("int"), F.lit(chars))


def labelled_excerpts(
    documents: DataFrame, labels: DataFrame, label: str, per_class: int, chars: int
) -> tuple[list[tuple[str, int]], dict]:
    """Excerpts of training documents with a 0/1 label, and the number of rows of each label.

    At most about 2 * per_class excerpts of `chars` characters reach the driver.
    """
    known = labels.where(~held_out(F.col("doc_id")) & F.col(label).isin(0, 1)).select("doc_id", F.col(label).alias("label"))
    sizes = class_sizes(known, "label")
    picked = balanced_sample(known, "doc_id", "label", per_class, sizes)
    texts = documents.select("doc_id", "text").join(F.broadcast(picked), "doc_id")
    rows = texts.select("doc_id", "label", excerpt(F.col("text"), F.col("doc_id"), chars).alias("text")).collect()
    found = [(r.text or "", int(r.label)) for r in sorted(rows, key=lambda r: (r.doc_id, r.text or ""))]
    return found, sizes
