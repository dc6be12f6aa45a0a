"""Find benchmark items that leaked into documents, also where they were edited.

Three-word runs of the items that are rare in the documents are seeds: a text
is compared with an item only where it has one of the item's seeds.  There the
words of both are aligned by the Smith-Waterman method, so that changed, added
and left-out words cost a little and the rest still counts.  The score is the
best alignment's share of what a perfect copy of the item would reach.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlens.llm.words import runs, slices, split_words

SEED_WORDS = 3

#: A seed is rare if at most this share of documents has it.
RARE_SHARE = 1e-3

#: Others are kept too, unless this many times as many documents have them as the item's median seed: most seeds
#: of an item that leaked often are frequent for that reason alone, while stock phrases stand out.
STOCK_PHRASE = 3

#: A text leaks an item from this score on.
LEAKED = 0.5

#: Points for equal words, and the costs of a changed and of an extra word.
MATCH, CHANGE, GAP = 2, 1, 1

#: Items are handled in blocks of so many, each sent to all tasks: a few megabytes.
BLOCK_ITEMS = 20_000


@dataclass
class Items:
    """A block of items: their words one after another, and the seeds with their places."""

    ids: list[int]
    words: np.ndarray
    bounds: np.ndarray
    seeds: np.ndarray
    places: np.ndarray


def _block(rows: list[tuple[int, str]]) -> Items:
    """All three-word runs of the items, ordered by hash; shorter items have no seed."""
    words, seeds, places, sizes = [np.zeros(0, np.uint64)], [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], []
    for _, texts in slices(pa.array([t for _, t in rows], pa.string())):
        found, _ = split_words(texts)
        at, h = runs(found, SEED_WORDS)
        places.append(at + sum(map(len, words)))
        words.append(found.hash)
        seeds.append(h)
        sizes += np.bincount(found.text, minlength=len(texts)).tolist()
    h, at = np.concatenate(seeds), np.concatenate(places)
    order = np.argsort(h, kind="stable")
    return Items([i for i, _ in rows], np.concatenate(words), np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64), h[order], at[order])


def _blocks(benchmark: DataFrame) -> Iterator[Items]:
    rows: list[tuple[int, str]] = []
    for row in benchmark.select("item_id", "text").where("item_id IS NOT NULL AND text IS NOT NULL").toLocalIterator():
        rows.append((row.item_id, row.text))
        if len(rows) == BLOCK_ITEMS:
            yield _block(rows)
            rows = []
    if rows:
        yield _block(rows)


def _seed_documents(documents: DataFrame, seeds: np.ndarray) -> tuple[np.ndarray, int]:
    """In how many documents each of the (distinct, ordered) seeds occurs, and the number of documents."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, rows = np.zeros(len(seeds), np.int64), 0
        for batch in batches:
            rows += batch.num_rows
            for _, texts in slices(batch.column(0)):
                words, _ = split_words(texts)
                at, h = runs(words, SEED_WORDS)
                place = np.minimum(np.searchsorted(seeds, h), len(seeds) - 1)
                hit = seeds[place] == h
                pairs = np.unique(words.text[at[hit]] * len(seeds) + place[hit])
                total += np.bincount(pairs % len(seeds), minlength=len(seeds))
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(np.r_[-1, used]), pa.array(np.r_[rows, total[used]])], ["seed", "n"])

    counted = documents.select("text").mapInArrow(count, "seed long, n long").groupBy("seed").agg(F.sum("n").alias("n")).collect()
    total = np.zeros(len(seeds), np.int64)
    for row in counted:
        if row.seed >= 0:
            total[row.seed] = row.n
    return total, next((row.n for row in counted if row.seed == -1), 0)


def _with_rare_seeds(items: Items, documents: DataFrame) -> Items:
    """Keep the seeds that few documents have, or not many more than have the item's other seeds."""
    if len(items.seeds) == 0:
        return items
    distinct, which = np.unique(items.seeds, return_inverse=True)
    counts, n = _seed_documents(documents, distinct)
    often = counts[which]
    item = np.searchsorted(items.bounds, items.places, side="right") - 1
    order = np.lexsort((often, item))
    size = np.bincount(item, minlength=len(items.ids))
    # The upper median: a text that holds half of an item leaks it.
    median = often[order][np.minimum((np.cumsum(size) - size) + size // 2, len(order) - 1)]
    kept = often <= np.maximum(RARE_SHARE * n, STOCK_PHRASE * median[item])
    return Items(items.ids, items.words, items.bounds, items.seeds[kept], items.places[kept])


def alignment(text: np.ndarray, item: np.ndarray) -> float:
    """Best local alignment of two word sequences, as a share of the item's perfect score."""
    steps = GAP * np.arange(len(text) + 1)
    before, best = np.zeros(len(text) + 1, np.int64), 0
    for word in item:
        now = np.maximum(before - GAP, 0)
        now[1:] = np.maximum(now[1:], before[:-1] + np.where(text == word, MATCH, -CHANGE))
        before = np.maximum.accumulate(now + steps) - steps
        best = max(best, int(before.max()))
    return best / (MATCH * max(1, len(item)))


def _found(column: pa.Array, items: Items) -> list[list[dict]]:
    """For each text, the items it leaks with their scores."""
    out: list[list[dict]] = [[] for _ in range(len(column))]
    if len(items.seeds) == 0:
        return out
    for start, texts in slices(column):
        words, _ = split_words(texts)
        at, h = runs(words, SEED_WORDS)
        low, high = np.searchsorted(items.seeds, h), np.searchsorted(items.seeds, h, side="right")
        hit = np.flatnonzero(high > low)
        times = (high - low)[hit]
        seed = np.repeat(low[hit], times) + np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
        at, place = np.repeat(at[hit], times), items.places[seed]
        item = np.searchsorted(items.bounds, place, side="right") - 1
        text = words.text[at]
        length = np.diff(items.bounds)[item]
        # The stretch around a seed holds any copy that the seed is part of; stretches that overlap are aligned as one.
        begin = np.maximum(at - (place - items.bounds[item]) - length // 2, np.searchsorted(words.text, text))
        end = np.minimum(begin + 2 * length + SEED_WORDS, np.searchsorted(words.text, text, side="right"))
        stretches: dict[tuple[int, int], list[list[int]]] = {}
        for i in np.lexsort((begin, item, text)).tolist():
            known = stretches.setdefault((int(text[i]), int(item[i])), [])
            if known and begin[i] <= known[-1][1]:
                known[-1][1] = max(known[-1][1], int(end[i]))
            else:
                known.append([int(begin[i]), int(end[i])])
        best: dict[tuple[int, int], float] = {}
        for key, known in stretches.items():
            wanted = items.words[items.bounds[key[1]] : items.bounds[key[1] + 1]]
            best[key] = max(alignment(words.hash[first:last], wanted) for first, last in known)
        for (t, k), score in sorted(best.items()):
            if score >= LEAKED:
                out[start + t].append({"item_id": items.ids[k], "score": score})
    return out


def finder(documents: DataFrame, benchmark: DataFrame) -> Callable[[Column], Column]:
    """A column function: text to an array of struct(item_id, score), empty for clean and null texts.

    `documents` tells which seeds are rare.  Null items and items of fewer than
    three words cannot be found.
    """

    def search(items: Items) -> Callable[[Column], Column]:
        @F.arrow_udf("array<struct<item_id: long, score: double>>")
        def leaked(text: pa.Array) -> pa.Array:
            kind = pa.list_(pa.struct([("item_id", pa.int64()), ("score", pa.float64())]))
            return pa.array(_found(text, items), kind)

        return leaked

    blocks = [search(_with_rare_seeds(items, documents)) for items in _blocks(benchmark)]
    none = F.array().cast("array<struct<item_id: long, score: double>>")
    return lambda text: F.concat(none, *[block(text) for block in blocks])
