"""Ranked search for words, by bit-sliced signatures that tell which documents cannot matter.

`build_index` packs documents of similar vocabulary size into blocks.  A block
holds a Bloom signature of each document, stored by bit: row r has bit r of
all its documents.  A term sets a few bits for being there, others for
occurring twice, four times and so on.  A document seems to have a term if all
of the term's bits are set, so it may seem to have too many terms, never too few.

`search` adds up the weights of the terms that each document seems to have.
That is an upper bound of its score.  Documents whose bound is below the worst
of the best scores so far are excluded for certain; all others are scored
exactly, from the counts that the block holds too.  So the result is exact.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postlens.sinks.scratch import Scratch
from postlens.llm.words import Texts, mixed, slices, split_words

#: Bits that a term sets for each of its levels, and bits in a signature for each term of the largest document.
HASHES = 3
BITS_PER_TERM = 8

#: A term that occurs so many times reaches the next level.
LEVELS = (1, 2, 4, 8)

#: Blocks hold about so many terms, a few megabytes.
BLOCK_TERMS = 1 << 18

#: Queries are answered in blocks of about so many terms, which are sent to all tasks.
QUERY_TERMS = 200_000

_INDEX_COLUMNS = ("ids", "lengths", "bounds", "terms", "counts", "signature")
INDEX_SCHEMA = ", ".join(f"{name} binary" for name in _INDEX_COLUMNS)


@dataclass
class Block:
    """Documents with their number of words, and their distinct terms with counts: those of document i from bounds[i] on."""

    ids: np.ndarray
    lengths: np.ndarray
    bounds: np.ndarray
    terms: np.ndarray
    counts: np.ndarray

    def pick(self, which: np.ndarray) -> Block:
        """The block of the given documents."""
        size = np.diff(self.bounds)[which]
        bounds = np.concatenate([[0], np.cumsum(size)])
        at = np.repeat(self.bounds[which] - bounds[:-1], size) + np.arange(bounds[-1])
        return Block(self.ids[which], self.lengths[which], bounds, self.terms[at], self.counts[at])


def _counted(ids: np.ndarray, texts: Texts) -> Block:
    words, _ = split_words(texts)
    order = np.lexsort((words.hash, words.text))
    text, term = words.text[order], words.hash[order]
    first = np.flatnonzero(np.r_[True, (text[1:] != text[:-1]) | (term[1:] != term[:-1])][: len(text)])
    bounds = np.searchsorted(text[first], np.arange(len(texts) + 1))
    return Block(ids, np.bincount(text, minlength=len(texts)), bounds, term[first], np.diff(np.r_[first, len(text)]))


def _joined(blocks: list[Block]) -> Block:
    sizes = np.concatenate([np.diff(b.bounds) for b in blocks])
    columns = [np.concatenate([getattr(b, name) for b in blocks]) for name in ("ids", "lengths", "terms", "counts")]
    return Block(columns[0], columns[1], np.concatenate([[0], np.cumsum(sizes)]), columns[2], columns[3])


def _signature_rows(terms: np.ndarray, level: int, rows: int) -> list[np.ndarray]:
    """Where each term's bits of a level are; `rows` is a power of two."""
    h = mixed(terms ^ np.uint64((level + 1) * 0x2545F4914F6CDD1D))
    step = (h >> np.uint64(32)) | np.uint64(1)
    return [((h + np.uint64(k) * step) & np.uint64(rows - 1)).astype(np.int64) for k in range(HASHES)]


def _signature(block: Block) -> np.ndarray:
    """Row r has bit r of every document's signature, eight documents a byte."""
    rows = 1 << math.ceil(math.log2(BITS_PER_TERM * int(np.diff(block.bounds).max())))
    bits = np.zeros((rows, len(block.ids)), bool)
    document = np.repeat(np.arange(len(block.ids)), np.diff(block.bounds))
    for level, least in enumerate(LEVELS):
        reached = block.counts >= least
        for row in _signature_rows(block.terms[reached], level, rows):
            bits[row, document[reached]] = True
    return np.packbits(bits, axis=1)


def _index_rows(block: Block) -> pa.RecordBatch:
    """One row for each group of documents of similar vocabulary size; those without a term are left out."""
    size = np.diff(block.bounds)
    kind = np.where(size > 0, np.ceil(np.log2(np.maximum(size, 1))), -1)
    rows = []
    for k in np.unique(kind[kind >= 0]):
        part = block.pick(np.flatnonzero(kind == k))
        columns = (part.ids, part.lengths, part.bounds, part.terms, part.counts.astype(np.int32), _signature(part))
        rows.append([c.tobytes() for c in columns])
    return pa.RecordBatch.from_arrays([pa.array(c, pa.binary()) for c in zip(*rows)] or [pa.array([], pa.binary())] * 6, list(_INDEX_COLUMNS))


def _build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    waiting: list[Block] = []
    for batch in batches:
        ids = batch.column(0).to_numpy(zero_copy_only=False)
        for first, texts in slices(batch.column(1)):
            waiting.append(_counted(ids[first : first + len(texts)], texts))
            if sum(len(b.terms) for b in waiting) >= BLOCK_TERMS:
                yield _index_rows(_joined(waiting))
                waiting = []
    if waiting:
        yield _index_rows(_joined(waiting))


def build_index(documents: DataFrame) -> DataFrame:
    """The index of a table with doc_id (long) and text; write it to a table to search it more than once.

    Terms are runs of ASCII letters, digits and non-ASCII characters, with A-Z
    lower-cased.  Null texts, texts without a term and rows without a doc_id are
    not in the index.
    """
    rows = documents.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long"), "text")
    return rows.mapInArrow(_build, INDEX_SCHEMA)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[Block, np.ndarray]]:
    """The blocks of an index with their signatures."""
    for batch in batches:
        for i in range(batch.num_rows):
            ids, lengths, bounds, terms, counts, signature = (batch.column(name)[i].as_buffer() for name in _INDEX_COLUMNS)
            block = Block(
                np.frombuffer(ids, np.int64), np.frombuffer(lengths, np.int64), np.frombuffer(bounds, np.int64),
                np.frombuffer(terms, np.uint64), np.frombuffer(counts, np.int32).astype(np.int64),
            )
            yield block, np.frombuffer(signature, np.uint8).reshape(-1, -(-len(block.ids) // 8))


@dataclass
class Queries:
    """A block of queries with the distinct terms of each, and all terms in order with their weights."""

    ids: list[int] = field(default_factory=list)
    terms: list[np.ndarray] = field(default_factory=list)
    vocabulary: np.ndarray | None = None
    weights: np.ndarray | None = None


def _query_blocks(queries: DataFrame) -> Iterator[Queries]:
    found, size = Queries(), 0
    for row in queries.where("item_id IS NOT NULL").select("item_id", "text").distinct().toLocalIterator():
        _, texts = next(slices(pa.array([row.text], pa.string())))
        terms = np.unique(split_words(texts)[0].hash)
        if size and size + len(terms) > QUERY_TERMS:
            yield found
            found, size = Queries(), 0
        found.ids.append(row.item_id)
        found.terms.append(terms)
        size += len(terms)
    if size:
        yield found


def _term_counts(index: DataFrame, vocabulary: np.ndarray) -> tuple[np.ndarray, int, int]:
    """In how many documents each term occurs, the number of documents and that of all their words."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, documents, words = np.zeros(len(vocabulary), np.int64), 0, 0
        for block, _ in _blocks(batches):
            at = np.minimum(np.searchsorted(vocabulary, block.terms), len(vocabulary) - 1)
            total += np.bincount(at[vocabulary[at] == block.terms], minlength=len(vocabulary))
            documents, words = documents + len(block.ids), words + int(block.lengths.sum())
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(np.r_[-2, -1, used]), pa.array(np.r_[documents, words, total[used]])], ["term", "n"])

    counted = {r.term: r.n for r in index.mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).collect()}
    return np.array([counted.get(i, 0) for i in range(len(vocabulary))]), counted.get(-2, 0), counted.get(-1, 0)


def _gain(times: np.ndarray | int, damping: np.ndarray) -> np.ndarray:
    """Points in a million for a term that occurs `times` times."""
    return 1_000_000_000 * times // (1000 * times + 8 * damping)


def _bounds(terms: np.ndarray, weights: np.ndarray, signature: np.ndarray, steps: np.ndarray) -> np.ndarray:
    """No document of the block has a higher score than this."""
    total = np.zeros(steps.shape[1])
    for level, step in enumerate(steps):
        one, *others = _signature_rows(terms, level, len(signature))
        seems = signature[one]
        for row in others:
            seems &= signature[row]
        used = np.flatnonzero(seems.any(axis=1))
        if len(used) == 0:
            continue
        total += step * (weights[used] @ np.unpackbits(seems[used], axis=1, count=len(total)).astype(np.float32))
    # Room for rounding.
    return total * 1.0001


def _scores(block: Block, damping: np.ndarray, terms: np.ndarray, weights: np.ndarray) -> np.ndarray:
    at = np.minimum(np.searchsorted(terms, block.terms), len(terms) - 1)
    hit = np.flatnonzero(terms[at] == block.terms)
    document = np.searchsorted(block.bounds, hit, side="right") - 1
    points = weights[at[hit]] * _gain(block.counts[hit], damping[document])
    total = np.zeros(len(block.ids), np.int64)
    np.add.at(total, document, points)
    return total


def _best(scores: np.ndarray, ids: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    order = np.lexsort((ids, -scores))[:most]
    return scores[order], ids[order]


def _searcher(queries: Queries, documents: int, words: int, most: int):
    """A task's function: the best documents among its own, for each query."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = [queries.weights[np.searchsorted(queries.vocabulary, terms)] for terms in queries.terms]
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in queries.ids]
        for block, signature in _blocks(batches):
            damping = 10 + 90 * block.lengths * documents // words
            # At most so many points for a term that seems to reach a level but not the next.
            reached = [_gain(least - 1, damping) for least in LEVELS[1:]] + [np.full(len(damping), 1_000_000)]
            steps = np.diff(np.stack([np.zeros_like(damping), *reached]), axis=0)
            for i, terms in enumerate(queries.terms):
                if len(terms) == 0:
                    continue
                bound = _bounds(terms, weights[i], signature, steps)
                # The likeliest first: their scores exclude most others.
                order = np.argsort(-bound, kind="stable")
                for some in (order[:most], order[most:]):
                    needed = best[i][0][-1] if len(best[i][0]) == most else 1
                    some = some[bound[some] >= needed]
                    if len(some):
                        scores = _scores(block.pick(some), damping[some], terms, weights[i])
                        good = scores >= needed
                        found = [np.concatenate(pair) for pair in zip(best[i], (scores[good], block.ids[some][good]))]
                        best[i] = _best(*found, most)
        query = np.repeat(np.arange(len(best)), [len(scores) for scores, _ in best])
        scores, ids = (np.concatenate([np.zeros(0, np.int64), *part]) for part in zip(*best))
        columns = [query, np.array(queries.ids, np.int64)[query], ids, scores]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["query", "item_id", "doc_id", "score"])

    return run


def search(index: DataFrame, queries: DataFrame, most: int = 10) -> DataFrame:
    """The best documents for each query: item_id, rank (from 1), doc_id and score.

    `index` is a table that `build_index` made; `queries` has item_id (long) and
    text.  A term counts once for a query.  It weighs more the fewer documents
    have it; its repetitions in a document count less and less, and less in long
    documents.  Only scores above 0 are returned; of equal scores, the smaller
    doc_id comes first.  Repeated queries are answered once; queries without
    a term or an item_id have no result.
    """
    scratch = Scratch(index.sparkSession, "search")
    found = None
    for number, block in enumerate(_query_blocks(queries)):
        block.vocabulary = np.unique(np.concatenate(block.terms))
        having, documents, words = _term_counts(index, block.vocabulary)
        if documents == 0:
            break
        block.weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for n in having.tolist()])
        hits = index.mapInArrow(_searcher(block, documents, words, most), "query long, item_id long, doc_id long, score long")
        # The best of each task, then of groups of tasks, then of all.
        for keys in (["query", F.pmod(F.xxhash64("doc_id"), F.lit(64))], ["query"]):
            place = F.row_number().over(Window.partitionBy(*keys).orderBy(F.desc("score"), "doc_id"))
            hits = hits.withColumn("rank", place).where(F.col("rank") <= most)
        hits = scratch.keep(f"hits{number}", hits.select("item_id", "rank", "doc_id", "score"))
        found = hits if found is None else found.union(hits)
    if found is None:
        return index.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    return found


def searched(documents: DataFrame, queries: DataFrame, most: int = 10) -> DataFrame:
    """Index the documents in the cluster's shared folder, and search them (see `search`)."""
    return search(Scratch(documents.sparkSession, "search-index").keep("index", build_index(documents)), queries, most)
