"""Near-duplicate documents by consistent weighted sampling of their shingles.

A text is the set of its five-word shingles, each weighted by how often the
text has it and by how rare it is.  Improved consistent weighted sampling draws
shingles so that two texts agree on a draw with the probability of their
weighted Jaccard similarity.  Draws are joined to bands; texts that agree on a
band are candidates, and candidates are verified by their exact similarity.

Groups of copies can be very large, so no bucket is expanded to pairs.  Equal
texts are one node from the start.  In each round, each bucket compares one
text of each class known so far with a text of one other class.  Texts that turn
out to be similar join their classes, and texts of one class are never compared
again.  So a round costs at most one comparison for each text and band.

Texts with a common template fill the same buckets though few of them are
similar.  After some rounds, texts of buckets that still hold several classes
are therefore put together anew, by their rarest shingles: two similar texts
always have one in common among the rarest that make up a fifth of each text.
After some more rounds, all texts that still share such a shingle and are of
different classes are compared, so that none of these is left out.
What comes out are enough links to connect each group, not all of its pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlens.operators.components import components
from postlens.sinks.scratch import Scratch
from postlens.llm.words import Texts, shingles, slices, split_words

SHINGLE_WORDS = 5
SIMILAR = 0.8

#: At similarity 0.8, 18 bands of 5 draws miss one pair in a thousand.
BANDS = 18
DRAWS = 5
#: Rounds of comparisons in the buckets of the bands, and then in those of rare shared shingles.
ROUNDS = (3, 4)
#: Share of the weight of two texts together that similar ones have in common at least.
SHARED = SIMILAR / (1 + SIMILAR) * (1 - 1e-9)

#: Tables of keys with at most so many rows, some ten megabytes, are sent to all tasks; larger ones are shuffled.
FEW_KEYS = 250_000

#: Shingles are counted in so many hashed bins, the size of the only table sent to all tasks.
BINS = 1 << 18
_PARTS = 16

#: A shingle weighs less from this share of documents on, down to the least weight if all have it.
RARE_SHARE = 0.02
LEAST_WEIGHT = 0.8

#: Weights are rounded to steps of their logarithm; a sampling table has one row for each step.
_STEP = 1 / 12
_LOWEST = float(np.log(LEAST_WEIGHT))
_LEVELS = 40
_POOL = 1 << 16


def _level(weight: np.ndarray) -> np.ndarray:
    return np.clip(np.rint((np.log(weight) - _LOWEST) / _STEP), 0, _LEVELS - 1).astype(np.uint8)


LEVEL_WEIGHTS = np.exp(_LOWEST + _STEP * np.arange(_LEVELS))


def sampling_table(seed: int = 11) -> np.ndarray:
    """For each weight level and each of a pool of random triples, the shingle's place in the draw.

    With r and c from Gamma(2, 1) and b uniform, a shingle of weight S has
    t = floor(ln S / r + b) and the value ln c - r (t - b) - r; the smallest
    value is drawn.  Values are kept as integers of the same order.
    """
    random = np.random.default_rng(seed)
    r, c = random.gamma(2, 1, _POOL), random.gamma(2, 1, _POOL)
    b = random.random(_POOL)
    table = np.empty((_LEVELS, _POOL), np.uint32)
    for row, weight in zip(table, np.log(LEVEL_WEIGHTS)):
        bits = (np.log(c) - r * (np.floor(weight / r + b) - b) - r).astype(np.float32).view(np.uint32)
        row[:] = np.where(bits >> 31, ~bits, bits | np.uint32(1 << 31))
    return table


def weighted_shingles(texts: Texts, rarity: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text number, 32-bit hash and weight level of each distinct shingle, in order."""
    text, h = shingles(split_words(texts)[0], SHINGLE_WORDS)
    keys, times = np.unique((text.astype(np.uint64) << np.uint64(32)) | (h >> np.uint64(32)), return_counts=True)
    h = keys.astype(np.uint32)
    return (keys >> np.uint64(32)).astype(np.int64), h, _level((1 + np.log(times)) * rarity[h % BINS])


def draws(
    texts: Texts, rarity: np.ndarray, table: np.ndarray, bands: int = BANDS, each: int = DRAWS
) -> tuple[np.ndarray, np.ndarray]:
    """Numbers of the texts that have shingles, and for each text the hashes of its bands of `each` draws."""
    text, h, level = weighted_shingles(texts, rarity)
    if len(text) == 0:
        return np.zeros(0, np.int64), np.zeros((0, bands), np.int64)
    first = np.flatnonzero(np.r_[True, text[1:] != text[:-1]])
    odd = np.random.default_rng(5).integers(0, 1 << 32, bands * each, dtype=np.uint32) | np.uint32(1)
    row, flat, own = level.astype(np.uint32) << np.uint32(16), table.ravel(), h.astype(np.uint64)
    out = np.zeros((len(first), bands), np.uint64)
    for k, factor in enumerate(odd):
        place = (h * factor + (factor >> np.uint32(7))) >> np.uint32(16)
        drawn = np.minimum.reduceat((flat[row + place].astype(np.uint64) << np.uint64(32)) | own, first)
        band = k // each
        out[:, band] = (out[:, band] + np.uint64(band + 1)) * np.uint64(0x9E3779B97F4A7C15) ^ drawn
    out ^= out >> np.uint64(29)
    out *= np.uint64(0xBF58476D1CE4E5B9)
    out ^= out >> np.uint64(32)
    return text[first], out.view(np.int64)


def _count_bins(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many texts of a task have a shingle in each bin, cut into parts; part -1 has the number of texts."""
    counts, rows = np.zeros(BINS, np.int64), 0
    for batch in batches:
        rows += batch.num_rows
        for _, texts in slices(batch.column(0)):
            text, h = shingles(split_words(texts)[0], SHINGLE_WORDS)
            keys = np.unique((text.astype(np.uint64) << np.uint64(32)) | ((h >> np.uint64(32)) % np.uint64(BINS)))
            counts += np.bincount(keys.astype(np.uint32), minlength=BINS)
    yield _parts(counts, rows)


def _parts(counts: np.ndarray, rows: int) -> pa.RecordBatch:
    parts = [np.array([rows]), *np.split(counts, _PARTS)] if rows else []
    return pa.RecordBatch.from_arrays(
        [pa.array(range(-1, len(parts) - 1), pa.int32()), pa.array([p.astype("<i8").tobytes() for p in parts], pa.binary())],
        ["part", "counts"],
    )


def _add_bins(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum the arrays of each part."""
    total: dict[int, np.ndarray] = {}
    for batch in batches:
        for part, counts in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            total[part] = total.get(part, 0) + np.frombuffer(counts, "<i8")
    yield pa.RecordBatch.from_arrays(
        [pa.array(total, pa.int32()), pa.array([x.tobytes() for x in total.values()], pa.binary())], ["part", "counts"]
    )


def _bin_counts(counted: DataFrame) -> tuple[np.ndarray, int]:
    """How many of all texts have a shingle in each bin, and the number of texts."""
    rows = counted.repartition(_PARTS + 1, "part").mapInArrow(_add_bins, "part int, counts binary").collect()
    found = {r.part: np.frombuffer(r.counts, "<i8") for r in rows}
    if not found:
        return np.zeros(BINS, np.int64), 0
    return np.concatenate([found[i] for i in range(_PARTS)]), int(found[-1][0])


def shingle_counts(documents: DataFrame, text: str = "text") -> tuple[np.ndarray, int]:
    """How many documents have a shingle in each bin, and the number of documents."""
    return _bin_counts(documents.select(text).mapInArrow(_count_bins, "part int, counts binary"))


def shingle_rarity(documents: DataFrame, text: str = "text") -> np.ndarray:
    """Weight of the shingles of each bin, from the share of all documents that have one there."""
    return _rarity(*shingle_counts(documents, text))


def _rarity(counts: np.ndarray, texts: int) -> np.ndarray:
    if not texts:
        return np.ones(BINS)
    share = counts / texts
    fall = np.clip(1 - np.log(np.maximum(share, 1e-12)) / np.log(RARE_SHARE), 0, 1)
    return 1 - (1 - LEAST_WEIGHT) * fall


def _drawer(rarity: np.ndarray) -> Callable[[Column], Column]:
    @F.arrow_udf("array<long>")
    def drawn(text: pa.Array) -> pa.Array:
        found = np.zeros(len(text), np.int64)
        # Made here rather than sent with every job, as it is larger than the code that makes it.
        table, parts = sampling_table(), [np.zeros(0, np.int64)]
        for first, texts in slices(text):
            at, bands = draws(texts, rarity, table)
            found[first + at] = BANDS
            parts.append(bands.ravel())
        return pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(found)]).astype(np.int32), np.concatenate(parts))

    return drawn


def _packer(rarity: np.ndarray) -> Callable[[Column], Column]:
    """A column function: text to its shingle hashes, in order, followed by their weight levels."""

    @F.arrow_udf("binary")
    def packed(text: pa.Array) -> pa.Array:
        out: list[bytes] = []
        for _, texts in slices(text):
            number, h, level = weighted_shingles(texts, rarity)
            at = np.searchsorted(number, np.arange(len(texts) + 1))
            out += [h[i:j].astype("<u4").tobytes() + level[i:j].tobytes() for i, j in zip(at[:-1], at[1:])]
        return pa.array(out, pa.binary())

    return packed


def _unpacked(pack: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and weights of a packed text's shingles."""
    n = len(pack) // 5
    return np.frombuffer(pack, "<u4", n), LEVEL_WEIGHTS[np.frombuffer(pack, np.uint8, offset=n * 4)]


def weighted_jaccard(one: bytes, other: bytes) -> float:
    """Sum of the smaller weights over the sum of the larger ones, for two packed texts."""
    (h, v), (k, w) = _unpacked(one), _unpacked(other)
    if len(h) == 0 or len(k) == 0:
        return float(len(h) == len(k))
    at = np.minimum(np.searchsorted(k, h), len(k) - 1)
    same = k[at] == h
    shared = np.minimum(v[same], w[at[same]]).sum()
    return float(shared / (v.sum() + w.sum() - shared))


def _similarity(one: Column, other: Column) -> Column:
    @F.arrow_udf("double")
    def similarity(one: pa.Array, other: pa.Array) -> pa.Array:
        return pa.array([weighted_jaccard(a.as_buffer(), b.as_buffer()) for a, b in zip(one, other)], pa.float64())

    return similarity(one, other)


def _rare_end(counts: np.ndarray) -> Callable[[Column], Column]:
    """A column function: packed text to its rarest shingles, which two similar texts cannot all have apart.

    Shingles are in one order for all texts, the rarest first.  `left` is the
    weight of a shingle and all after it, so no text that has none of those
    before in common shares more.  `weight` is that of the whole text.
    """

    @F.arrow_udf("struct<weight: double, shingles: array<struct<bucket: long, left: double>>>")
    def rarest(pack: pa.Array) -> pa.Array:
        weights, buckets, lefts = np.zeros(len(pack)), [np.zeros(0, np.int64)], [np.zeros(0)]
        for i, p in enumerate(pack):
            h, weight = _unpacked(p.as_buffer())
            order = np.lexsort((h, counts[h % BINS]))
            left = np.cumsum(weight[order][::-1])[::-1]
            weights[i] = left[0]
            n = np.count_nonzero(left >= SIMILAR * (1 - 1e-9) * left[0])
            buckets.append(h[order[:n]].astype(np.int64))
            lefts.append(left[:n])
        ends = np.cumsum([len(b) for b in buckets]).astype(np.int32)
        shingles = pa.StructArray.from_arrays([np.concatenate(buckets), np.concatenate(lefts)], ["bucket", "left"])
        return pa.StructArray.from_arrays([pa.array(weights), pa.ListArray.from_arrays(ends, shingles)], ["weight", "shingles"])

    return rarest


def _by_rare_shingles(placed: DataFrame, packs: DataFrame, counts: np.ndarray, scratch: Scratch) -> DataFrame:
    """The texts of all open buckets in new ones, one for each of their rarest shingles: node, label, bucket, weight, left, early.

    Of two similar texts, the lighter one has a common shingle among its `early` ones, about a ninth of its weight.
    """
    several = F.min("label") != F.max("label")
    still = placed.groupBy("bucket").agg(several.alias("open")).where("open").select("bucket")
    nodes = placed.join(still, "bucket", "left_semi").groupBy("node").agg(F.first("label").alias("label"))
    nodes = scratch.keep("doubtful", nodes)
    rare = packs.join(_hint(nodes), "node").select("node", "label", _rare_end(counts)(F.col("pack")).alias("rare"))
    rare = rare.select("node", "label", "rare.weight", F.inline("rare.shingles"))
    rare = scratch.keep("rare", rare.withColumn("early", F.col("left") >= 2 * SHARED * F.col("weight")))
    shared = rare.groupBy("bucket").agg(several.alias("open"), F.max("early").alias("early")).where("open AND early").select("bucket")
    return rare.join(shared, "bucket", "left_semi")


def _not_compared(rare: DataFrame, links: DataFrame, scratch: Scratch) -> DataFrame:
    """All pairs of different classes that share a rare shingle and have enough weight left from there to be similar.

    Texts of a bucket's largest class meet only those outside it, so a large
    class costs no more than there are pairs to compare.
    """
    classes = components(links)
    rare = rare.drop("label").join(classes, "node", "left").withColumn("label", F.coalesce("component", "node")).drop("component")
    rare = scratch.keep("classed", rare)
    sizes = rare.groupBy("bucket", "label").agg(F.count("*").alias("n"))
    largest = sizes.groupBy("bucket").agg(F.max_by("label", F.struct("n", "label")).alias("largest"), F.count("*").alias("classes"))
    rare = rare.join(largest.where("classes > 1").drop("classes"), "bucket").withColumn("inside", F.col("label") == F.col("largest"))
    one = rare.where("early").select(
        "bucket", F.col("inside").alias("side"), F.col("node").alias("leader"), F.col("label").alias("leader_label"),
        F.col("weight").alias("leader_weight"), F.col("left").alias("leader_left"),
    )
    sides = F.when(F.col("inside"), F.array(F.lit(False))).otherwise(F.array(F.lit(False), F.lit(True)))
    other = rare.select("bucket", F.explode(sides).alias("side"), "node", "label", "weight", "left")
    lighter = F.struct("leader_weight", "leader") < F.struct("weight", "node")
    enough = F.least("leader_left", "left") >= SHARED * (F.col("leader_weight") + F.col("weight"))
    pairs = one.join(other, ["bucket", "side"]).where((F.col("leader_label") != F.col("label")) & lighter & enough)
    return scratch.keep("not_compared", pairs.select("leader", "leader_label", "node", "label").distinct())


def _hint(keys: DataFrame) -> DataFrame:
    """Broadcast the keys if they are few, so that the texts or shingles they are joined with need no shuffle."""
    return F.broadcast(keys) if keys.count() <= FEW_KEYS else keys


def _compared(pairs: DataFrame, packs: DataFrame) -> DataFrame:
    """The pairs (leader, node and their labels) whose texts are similar."""
    one = packs.join(_hint(pairs), "node").withColumnRenamed("pack", "one")
    leaders = _hint(pairs.select(F.col("leader").alias("node")).distinct())
    other = packs.join(leaders, "node", "left_semi").select(F.col("node").alias("leader"), F.col("pack").alias("other"))
    found = one.join(other, "leader").withColumn("found", _similarity(F.col("one"), F.col("other")))
    return found.where(F.col("found") >= SIMILAR).select("leader", "leader_label", "node", "label")


def _round(placed: DataFrame, packs: DataFrame, turn: int, scratch: Scratch) -> tuple[DataFrame, DataFrame]:
    """Compare one text of each class in a bucket with one of another class.

    `placed` has node, bucket and label, the class of the node so far.  Returns
    the links found, and the rows of buckets that had several classes, with new labels.
    """
    place = F.xxhash64("node", F.lit(turn))
    members = placed.groupBy("bucket", "label").agg(F.min(F.struct(place.alias("place"), "node")).alias("first"), F.count("*").alias("n"))
    members = scratch.keep(f"members{turn}", members.select("bucket", "label", "first.*", "n"))
    # A large class is likely to take in others; in every other round, others have a chance to meet.
    chosen = F.struct("n", "place") if turn % 2 == 0 else F.struct("place")
    leading = F.max_by(F.struct(F.col("node").alias("leader"), F.col("label").alias("leader_label")), chosen)
    leaders = members.groupBy("bucket").agg(leading.alias("l"), F.count("*").alias("classes")).where(F.col("classes") > 1)
    leaders = scratch.keep(f"leaders{turn}", leaders.select("bucket", "l.*"))
    pairs = members.join(leaders, "bucket").where(F.col("label") != F.col("leader_label"))
    pairs = scratch.keep(f"pairs{turn}", pairs.select("leader", "leader_label", "node", "label").distinct())
    links = scratch.keep(f"links{turn}", _compared(pairs, packs))

    # All classes that one leader joins take the smallest label among them.
    names = links.groupBy("leader_label").agg(F.min(F.least("label", "leader_label")).alias("name"))
    named = links.join(names, "leader_label").select("label", "name").union(names)
    named = named.groupBy("label").agg(F.min("name").alias("name"))
    rest = placed.join(leaders.select("bucket"), "bucket", "left_semi").join(named, "label", "left")
    rest = scratch.keep(f"placed{turn}", rest.select("node", "bucket", F.coalesce("name", "label").alias("label")))
    scratch.forget(*[f"{name}{turn}" for name in ("members", "leaders", "pairs")], f"placed{turn - 1}")
    return links.select("leader", "node"), rest


def _links(nodes: DataFrame, documents: DataFrame, counts: np.ndarray, rarity: np.ndarray, scratch: Scratch) -> DataFrame:
    """Pairs of similar nodes that connect every group; nodes: node, first_id, drawn."""
    placed = nodes.select("node", F.explode("drawn").alias("bucket"))
    shared = placed.groupBy("bucket").agg(F.count("*").alias("n")).where(F.col("n") > 1).select("bucket")
    placed = scratch.keep("placed-1", placed.join(shared, "bucket").select("node", "bucket", F.col("node").alias("label")))
    wanted = nodes.join(placed.select("node").distinct(), "node", "left_semi").select("node", F.col("first_id").alias("doc_id"))
    texts = documents.select("doc_id", "text").join(_hint(scratch.keep("wanted", wanted)), "doc_id")
    texts = texts.where(F.unhex(F.md5("text")) == F.col("node"))
    packs = scratch.keep("packs", texts.select("node", _packer(rarity)(F.col("text")).alias("pack")).dropDuplicates(["node"]))

    links, turn, rare = [], 0, None
    for rounds in ROUNDS:
        if links:
            rare = scratch.keep("by_shingle", _by_rare_shingles(placed, packs, counts, scratch))
            placed = rare.where("early").select("node", "bucket", "label")
        for _ in range(rounds):
            found, placed = _round(placed, packs, turn, scratch)
            links.append(found)
            turn += 1
    rest = _not_compared(rare, reduce(DataFrame.union, links), scratch)
    links.append(scratch.keep("last_links", _compared(rest, packs)).select("leader", "node"))
    scratch.forget("packs", "wanted", "doubtful", "rare", "by_shingle", "classed", "not_compared", f"placed{turn - 1}")
    return reduce(DataFrame.union, links)


def _node(text: Column, doc_id: Column) -> Column:
    """What equal texts have in common; a null text has its doc_id instead."""
    return F.coalesce(F.unhex(F.md5(text)), F.encode(doc_id.cast("string"), "utf-8"), F.lit(b""))


def _classified(documents: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Every document's node, and for each node its class and whether the class is kept in it."""
    scratch = Scratch(documents.sparkSession, "near-duplicates")
    counts, texts = shingle_counts(documents)
    rarity = _rarity(counts, texts)
    node = _node(F.col("text"), F.col("doc_id"))
    placed = documents.select("doc_id", node.alias("node"), _drawer(rarity)(F.col("text")).alias("drawn"))
    placed = scratch.keep("placed", placed)
    nodes = placed.groupBy("node").agg(F.min("doc_id").alias("first_id"), F.first("drawn").alias("drawn"), F.count("*").alias("n"))
    nodes = scratch.keep("nodes", nodes)
    found = components(_links(nodes.where(F.size("drawn") > 0), documents, counts, rarity, scratch))
    named = nodes.select("node", "first_id", "n").join(found, "node", "left")
    named = named.select("node", "first_id", "n", F.coalesce("component", "node").alias("component"))
    first = F.min(F.struct(F.isnull("first_id"), "first_id", "node")).alias("first")
    classes = named.groupBy("component").agg(first, F.sum("n").alias("class_size")).where("component IS NOT NULL")
    joined = named.join(classes, "component")
    kept = (F.col("node") == F.col("first.node")).alias("kept")
    return placed.select("doc_id", "node"), joined.select("node", F.col("first.first_id").alias("class_id"), "class_size", kept)


def near_duplicate_classes(documents: DataFrame) -> DataFrame:
    """One row for each document with the class of near duplicates it belongs to.

    `documents` needs doc_id and text.  Columns returned: doc_id, class_id (the
    smallest doc_id of the class) and class_size.  Equal texts are always in
    one class, also empty ones; texts without a word are like no other text; a
    null text is a class of its own.
    """
    placed, classes = _classified(documents)
    return placed.join(classes, "node").select("doc_id", "class_id", "class_size")


def without_near_duplicates(documents: DataFrame) -> DataFrame:
    """The documents of which each class keeps one, the one with the smallest doc_id; repeated rows go too."""
    _, classes = _classified(documents)
    kept = classes.where("kept").select(F.col("node").alias("__node"), F.col("class_id").alias("__first"))
    joined = documents.withColumn("__node", _node(F.col("text"), F.col("doc_id"))).join(kept, "__node")
    first = joined.where(F.col("doc_id").eqNullSafe(F.col("__first")))
    return first.dropDuplicates(["__node"]).drop("__node", "__first")
