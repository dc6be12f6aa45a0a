"""Main text of web pages by wrapper induction.

Pages of one host are laid beside each other: each page's tree is aligned with
a typical page of the host by simple tree matching.  Nodes whose text is the
same on nearly all pages are the host's template; what varies fills its slots.
The part of the template whose slots hold most of the varying text is where
the host puts its articles.

Pages are dealt to tasks by host, and very large hosts to many tasks.  A task
works on one run of a host's pages at a time, so memory does not depend on the
size of a host, and every page takes part in finding its own template.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import accumulate
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlens.llm.dom import Node, parse

#: Pages that are compared with each other, and the characters of html they may have together.
RUN_PAGES = 200
RUN_CHARS = 8_000_000

#: So many matches of subtrees are remembered while the pages of a run are aligned.
MATCHES = 1 << 18

#: A node is template if at least so many pages, and this share of those that have the node, agree on its text.
LEAST_PAGES = 5
CONSTANT_SHARE = 0.8

#: A part of the tree holds the article if it has this share of the varying text.
ARTICLE_SHARE = 0.7

#: Hosts with more than this share of all pages are dealt to several tasks. There are at most 1 / share of them.
LARGE_HOST = 0.002


@dataclass(eq=False, slots=True)
class _Kind:
    """What alike subtrees have in common; there is one object for each kind.

    `text` is None if no text of the tree on the other side equals it.  `texts`
    are all that may, and `shape` is the kind without any of them.  `blocks` is
    the number of text blocks.
    """

    label: str
    text: str | None
    children: tuple[_Kind, ...]
    texts: frozenset[str]
    blocks: int
    shape: _Kind


class Matcher:
    """Simple tree matching of one tree with others: the most nodes that correspond in order, and which.

    Nodes correspond if their labels and their parents do; equal text counts
    double.  Subtrees of the same kinds are matched once, and one subtree with
    all of the same shape in a list together, as arrays, so that trees of any
    size are matched in full.
    """

    def __init__(self, one: Node):
        self._one = one
        self._kinds: dict[tuple, _Kind] = {}
        self._known: dict[str, int] | None = None
        self._kind = self._kind_of(one)
        self._known = {text: i for i, text in enumerate(self._kind.texts)}
        self._aligned = lru_cache(MATCHES)(self._align)

    def match(self, other: Node) -> tuple[int, list[tuple[Node, Node]]]:
        pairs: list[tuple[Node, Node]] = []
        kind = self._kind_of(other)
        open_pairs = [(self._one, self._kind, other, kind)]
        if self._kind.label != kind.label:
            return 0, pairs
        while open_pairs:
            one, a, other, b = open_pairs.pop()
            pairs.append((one, other))
            for i, j in self._match(a, b)[1]:
                open_pairs.append((one.children[i], a.children[i], other.children[j], b.children[j]))
        return self._match(self._kind, kind)[0], pairs

    def _kind_of(self, node: Node) -> _Kind:
        text = node.text if node.label == "#" and (self._known is None or node.text in self._known) else None
        return self._made(node.label, text, tuple([self._kind_of(child) for child in node.children]))

    def _made(self, label: str, text: str | None, children: tuple[_Kind, ...]) -> _Kind:
        kind = self._kinds.get((label, text, children))
        if kind is None:
            texts = frozenset([] if text is None else [text]).union(*[child.texts for child in children])
            blocks = (label == "#") + sum([child.blocks for child in children])
            kind = self._kinds[label, text, children] = _Kind(label, text, children, texts, blocks, None)
            kind.shape = self._made(label, None, tuple([child.shape for child in children])) if texts else kind
        return kind

    def _match(self, one: _Kind, other: _Kind) -> tuple[int, list[tuple[int, int]]]:
        """How many nodes of two subtrees correspond, and the places of the children that do."""
        if one.label != other.label:
            return 0, []
        if not one.children or not other.children:
            return 1 + (one.text is not None and one.text == other.text), []
        if one.texts.isdisjoint(other.texts):
            one, other = one.shape, other.shape
        return self._aligned(one, other)

    def _codes(self, kinds: list[_Kind]) -> np.ndarray:
        """Numbers of the texts of subtrees of one shape: a row for each text block, a column for each subtree."""

        found: list[int] = []

        def add(kind: _Kind) -> None:
            if kind.label == "#":
                found.append(-1 if kind.text is None else self._known[kind.text])
            for child in kind.children:
                add(child)

        for kind in kinds:
            add(kind)
        return np.array(found, np.int32).reshape(len(kinds), -1).T.copy()

    def _scores(self, one: _Kind, shape: _Kind, texts: frozenset[str], codes: np.ndarray) -> np.ndarray | int:
        """How many nodes of a subtree correspond with each of those of one shape that have these texts."""
        if one.label != shape.label:
            return 0
        if one.texts.isdisjoint(texts):
            return self._match(one.shape, shape)[0]
        if not one.children or not shape.children:
            return np.int32(1) + (codes[0] == self._known[one.text]) if one.text is not None else 1
        if len(one.children) == len(shape.children) == 1:
            return 1 + self._scores(one.children[0], shape.children[0], texts, codes)
        best: list[np.ndarray | int] = [0] * (len(shape.children) + 1)
        starts = [0, *accumulate([child.blocks for child in shape.children])]
        for a in one.children:
            row: list[np.ndarray | int] = [0]
            for j, b in enumerate(shape.children):
                found = best[j] + self._scores(a, b, texts, codes[starts[j] : starts[j + 1]])
                row.append(np.maximum(np.maximum(best[j + 1], row[j]), found))
            best = row
        return 1 + best[-1]

    def _align(self, one: _Kind, other: _Kind) -> tuple[int, list[tuple[int, int]]]:
        a, b = one.children, other.children
        score, first, most = 1, 0, min(len(a), len(b))
        # Children that nothing else can match better are a pair at once.
        while first < most and (
            a[first] is b[first]
            or a[first].shape is b[first].shape
            and a[first].texts.isdisjoint(other.texts)
            and b[first].texts.isdisjoint(one.texts)
        ):
            score += self._match(a[first], b[first])[0]
            first += 1
        pairs = [(i, i) for i in range(first)]
        a, b = a[first:], b[first:]
        if not a or not b:
            return score, pairs

        shapes = {kind.shape: None for kind in b}
        columns = {shape: i for i, shape in enumerate(shapes)}
        column = np.array([columns[kind.shape] for kind in b])
        plain: dict[_Kind, np.ndarray] = {}
        groups: dict[_Kind, list[int]] = {}
        for j, kind in enumerate(b):
            if kind.texts:
                groups.setdefault(kind.shape, []).append(j)
        alike = [(shape, np.array(at), frozenset().union(*[b[j].texts for j in at]), self._codes([b[j] for j in at])) for shape, at in groups.items()]

        def below(above: np.ndarray, kind: _Kind) -> np.ndarray:
            """The best scores of the children up to this one with the first 0, 1, 2... of the others."""
            if kind.shape not in plain:
                plain[kind.shape] = np.array([self._match(kind.shape, shape)[0] for shape in shapes], np.int32)
            found = plain[kind.shape][column]
            for shape, at, texts, codes in alike:
                if not kind.texts.isdisjoint(texts):
                    found[at] = self._match(kind, b[at[0]])[0] if len(at) == 1 else self._scores(kind, shape, texts, codes)
            found += above[:-1]
            row = above.copy()
            np.maximum.accumulate(np.maximum(found, above[1:]), out=row[1:])
            return row

        # Only some rows are kept; those between them are made again on the way back.
        every = isqrt(len(a))
        row = np.zeros(len(b) + 1, np.int32)
        kept = [row]
        for i, kind in enumerate(a, 1):
            row = below(row, kind)
            if i % every == 0:
                kept.append(row)
        score += int(row[-1])
        i, j = len(a), len(b)
        while i and j:
            start = (i - 1) // every * every
            rows = [kept[start // every]]
            for kind in a[start:i]:
                rows.append(below(rows[-1], kind))
            while i > start and j:
                now, above = rows[i - start], rows[i - start - 1]
                if now[j] == above[j]:
                    i -= 1
                elif now[j] == now[j - 1]:
                    j -= 1
                else:
                    i, j = i - 1, j - 1
                    pairs.append((first + i, first + j))
        return score, pairs


def match(one: Node, other: Node) -> tuple[int, list[tuple[Node, Node]]]:
    """The most nodes of two trees that correspond in order, and which (see `Matcher`)."""
    return Matcher(one).match(other)


def _blocks(node: Node, constant: set[int]) -> Iterator[str]:
    if node.label == "#" and id(node) not in constant:
        yield node.text
    for child in node.children:
        yield from _blocks(child, constant)


def _find(node: Node, labels: tuple[str, ...]) -> list[Node]:
    """The outermost elements with one of the labels."""
    if node.label in labels:
        return [node]
    return [found for child in node.children for found in _find(child, labels)]


def _article_place(reference: Node, varying: dict[int, int]) -> Node:
    """Walk down from the root while one child has nearly all of the varying text."""

    def weight(node: Node) -> int:
        return varying.get(id(node), 0) + sum(map(weight, node.children))

    place, total = reference, weight(reference)
    while total:
        inner = [c for c in place.children if c.label != "#" and c.children and weight(c) >= ARTICLE_SHARE * total]
        if not inner or all(c.label == "#" for c in inner[0].children):
            break
        place = inner[0]
    return place


def extract_run(pages: list[str]) -> list[str]:
    """Main text of pages of one host: its blocks joined by an empty line."""
    trees = [parse(html) for html in pages]
    typical = sorted(trees, key=lambda tree: tree.size)[len(trees) // 3]
    matcher = Matcher(typical)
    aligned = [matcher.match(tree)[1] for tree in trees]
    seen: dict[int, dict[str, int]] = {}
    varying: dict[int, int] = {}
    # Copies of a page say nothing about what the host repeats, so each page counts once.
    for pairs in {html: pairs for html, pairs in zip(pages, aligned)}.values():
        for node, own in pairs:
            if node.label == "#":
                texts = seen.setdefault(id(node), {})
                texts[own.text] = texts.get(own.text, 0) + 1
    template: dict[int, str] = {}
    for node, texts in seen.items():
        text, times = max(texts.items(), key=lambda x: x[1])
        if times >= LEAST_PAGES and times >= CONSTANT_SHARE * sum(texts.values()):
            template[node] = text
        else:
            varying[node] = sum(len(t) * n for t, n in texts.items())
    place = _article_place(typical, varying)
    out = []
    for tree, pairs in zip(trees, aligned):
        constant = {id(own) for node, own in pairs if template.get(id(node)) == own.text and own.label == "#"}
        parts = _find(tree, ("article",)) or _find(tree, ("main",)) or [own for node, own in pairs if node is place] or [tree]
        found = [block for part in parts for block in _blocks(part, constant)]
        # A page that is all template is an article that its neighbours repeat.
        out.append("\n\n".join(found or [block for part in parts for block in _blocks(part, set())]))
    return out


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows ordered by host (first column; html is the last) to the same rows with text for html."""
    run: list[dict] = []
    size, host = 0, None

    def done(schema: pa.Schema) -> pa.RecordBatch:
        texts = extract_run([row["html"] or "" for row in run])
        columns = [pa.array([row[n] for row in run], schema.field(n).type) for n in schema.names[1:-1]]
        return pa.RecordBatch.from_arrays([*columns, pa.array(texts, pa.string())], [*schema.names[1:-1], "text"])

    schema = None
    for batch in batches:
        schema = batch.schema
        for row in batch.to_pylist():
            if run and (row["host"] != host or len(run) >= RUN_PAGES or size >= RUN_CHARS):
                yield done(schema)
                run, size = [], 0
            host = row["host"]
            run.append(row)
            size += len(row["html"] or "")
    if run:
        yield done(schema)


def host_of(url: Column) -> Column:
    """Lower-case host of an address; empty if there is none."""
    return F.coalesce(F.lower(F.regexp_extract(url, r"://([^/?#]*)", 1)), F.lit(""))


def main_texts(pages: DataFrame) -> DataFrame:
    """page_id, url and text of every page; the text is empty if the page has none or its html is null."""
    pages = pages.select(host_of(F.col("url")).alias("host"), "page_id", "url", "html")
    sizes = pages.groupBy("host").count()
    large = sizes.crossJoin(F.broadcast(sizes.agg(F.sum("count").alias("all")))).where(F.col("count") > LARGE_HOST * F.col("all"))
    large = large.select("host", F.ceil(F.col("count") / F.greatest(LARGE_HOST * F.col("all"), F.lit(RUN_PAGES))).alias("tasks"))
    dealt = pages.join(F.broadcast(large), "host", "left")
    turn = F.pmod(F.xxhash64("page_id"), F.coalesce("tasks", F.lit(1)))
    dealt = dealt.withColumn("turn", turn).repartition("host", "turn").sortWithinPartitions("host", "turn")
    return dealt.select("host", "page_id", "url", "html").mapInArrow(_extract, "page_id long, url string, text string")
