"""Find personal data in texts, also terms that give it away, and take it out.

E-mail addresses, IP addresses, card and phone numbers are found by their form
and are protected.  Taking them out is not enough if a word near them tells as
much: a name that occurs only next to one address stands for that address.  So
the documents tell how strongly terms reveal a protected value.  The value has
information -log p(value); a term that occurs near it gives away
log(p(value, term) / (p(value) p(term))) of that.  A term that gives away at
least DISCLOSED of it is sensitive wherever it occurs, and is generalised to
what kind of term it is, or removed.

Only terms within a few words of a protected value are paired with it, so the
pairs grow with the number of values, not with the length of the texts.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlens.sinks.scratch import Scratch
from postlens.llm.words import slices, split_words

#: Kinds found by their form, in the order in which spans with equal starts are listed.
KINDS = ("email", "ip", "card", "phone")
#: Kind of a term that reveals a protected value.
TERM = "term"

#: A term is sensitive if it gives away this share of a value's information.
DISCLOSED = 0.9
#: Terms count as near within so many words on either side.
NEAR_WORDS = 8
#: A term must occur near the value in so many different surroundings; copies of one text are one.
SURROUNDINGS = 3
#: Shorter terms, in bytes, reveal nothing.
TERM_BYTES = 3

#: Size of the filter that is sent to all tasks instead of a table of terms, in parts as Spark's bitmaps have.
_PART_BITS = 1 << 15
_PARTS = 1 << 8

_LOCAL = b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(rb"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(rb"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(rb"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(rb"\+[0-9][ ().0-9-]+[0-9]")
_NOT_DIGITS = bytes(sorted(set(range(256)) - set(b"0123456789")))


def _emails(text: bytes) -> Iterator[tuple[int, int]]:
    """From each @ outwards, so that long stretches without one cost nothing."""
    free, at = 0, text.find(b"@")
    while at >= 0:
        before = text[free:at]
        start = free + len(before.rstrip(_LOCAL))
        free = at + 1
        if start < at and (domain := _DOMAIN.match(text, at + 1)):
            yield start, domain.end()
            free = domain.end()
        at = text.find(b"@", free)


def _is_ip(found: re.Match[bytes]) -> bool:
    parts = [part.lstrip(b"0") for part in found[0].split(b".")]
    return all(len(part) <= 3 and int(part or b"0") <= 255 for part in parts)


def _is_card(found: re.Match[bytes]) -> bool:
    digits = found[0].translate(None, b" -")
    if not 14 <= len(digits) <= 19:
        return False
    numbers = [d - 48 for d in reversed(digits)]
    return (sum(numbers[::2]) + sum(sum(divmod(2 * d, 10)) for d in numbers[1::2])) % 10 == 0


def _is_phone(found: re.Match[bytes]) -> bool:
    return 10 <= len(found[0].translate(None, _NOT_DIGITS)) <= 15


def protected_spans(text: bytes) -> list[tuple[int, int, int]]:
    """Start, number of the kind and end of each protected value, in bytes, in order."""
    spans = [(start, 0, end) for start, end in _emails(text)]
    for kind, pattern, valid in ((1, _IP, _is_ip), (2, _CARD, _is_card), (3, _PHONE, _is_phone)):
        spans += [(m.start(), kind, m.end()) for m in pattern.finditer(text) if valid(m)]
    return sorted(spans)


class _Slice:
    """A slice of texts with its terms, and which of them lie outside protected values."""

    def __init__(self, first: int, texts):
        self.first, self.texts = first, texts
        data = texts.data.tobytes()
        self.spans = [protected_spans(data[i:j]) for i, j in zip(texts.bounds[:-1], texts.bounds[1:])]
        self.data = data

    def terms(self):
        words, _ = split_words(self.texts)
        covered = np.zeros(len(self.data) + 1, np.int64)
        for i, spans in enumerate(self.spans):
            for start, _, end in spans:
                covered[self.texts.bounds[i] + start] += 1
                covered[self.texts.bounds[i] + end] -= 1
        covered = np.concatenate([[0], np.cumsum(np.cumsum(covered) > 0)])
        free = (covered[words.end] == covered[words.start]) & (words.end - words.start >= TERM_BYTES)
        return words.text[free], words.start[free], words.end[free], words.hash[free].view(np.int64)


def _sliced(column: pa.Array) -> Iterator[_Slice]:
    for first, texts in slices(column):
        yield _Slice(first, texts)


def _surroundings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each text and protected value in it: hashes of the value, of all terms near it, and of each."""
    for batch in batches:
        values, around, near = [], [], []
        for part in _sliced(batch.column(0)):
            if not any(part.spans):
                continue
            text, start, end, term = part.terms()
            for i, spans in enumerate(part.spans):
                own: dict[int, list[np.ndarray]] = {}
                low, high = np.searchsorted(text, (i, i + 1))
                for begin, kind, stop in spans:
                    at = part.texts.bounds[i]
                    value = hash_of(KINDS[kind], part.data[at + begin : at + stop])
                    before = low + np.searchsorted(end[low:high], at + begin, side="right")
                    after = low + np.searchsorted(start[low:high], at + stop)
                    own.setdefault(value, []).append(np.r_[term[max(low, before - NEAR_WORDS) : before], term[after : min(high, after + NEAR_WORDS)]])
                for value, terms in own.items():
                    terms = np.unique(np.concatenate(terms))
                    values.append(value)
                    around.append(int(np.bitwise_xor.reduce(terms)) if len(terms) else 0)
                    near.append(terms)
        columns = [pa.array(values, pa.int64()), pa.array(around, pa.int64()), pa.array(near, pa.list_(pa.int64()))]
        yield pa.RecordBatch.from_arrays(columns, ["value", "around", "terms"])


def hash_of(kind: str, value: bytes) -> int:
    """The same number for all ways to write a value."""
    plain = value.lower() if kind in ("email", "ip") else value.translate(None, _NOT_DIGITS)
    return int.from_bytes(hashlib.blake2b(plain, digest_size=8, person=kind.encode()).digest(), "little", signed=True)


def _term_filter(terms: DataFrame) -> np.ndarray:
    """A fixed number of bits, set for every term (column `term`) and few others."""
    bit = F.pmod("term", F.lit(_PARTS * _PART_BITS))
    parts = terms.groupBy(F.floor(bit / _PART_BITS).alias("part")).agg(F.bitmap_construct_agg(bit % _PART_BITS).alias("bits"))
    found = np.zeros((_PARTS, _PART_BITS // 8), np.uint8)
    for row in parts.collect():
        found[row.part] = np.frombuffer(row.bits, np.uint8)
    return found.ravel()


def _passes(bits: np.ndarray, term: np.ndarray) -> np.ndarray:
    bit = np.mod(term, _PARTS * _PART_BITS)
    return (bits[bit >> 3] >> (bit & 7).astype(np.uint8)) & 1 == 1


def _counter(bits: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A task's function: in how many texts each term that passes the filter occurs."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in _sliced(batch.column(0)):
                text, _, _, term = part.terms()
                known = _passes(bits, term)
                once = np.unique(np.stack([text[known], term[known]]), axis=1)[1]
                found, n = np.unique(once, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(n)], ["term", "n"])

    return count


def revealing_terms(documents: DataFrame, scratch: Scratch) -> DataFrame:
    """Hashes of the terms (column `term`) that reveal some protected value."""
    texts = documents.select("text")
    near = scratch.keep("near", texts.mapInArrow(_surroundings, "value long, around long, terms array<long>"))
    pairs = near.select("value", "around", F.explode("terms").alias("term")).groupBy("value", "term")
    pairs = pairs.agg(F.count("*").alias("together"), F.count_distinct("around").alias("surroundings"))
    pairs = scratch.keep("pairs", pairs.where(F.col("surroundings") >= SURROUNDINGS))
    counted = texts.mapInArrow(_counter(_term_filter(pairs)), "term long, n long").groupBy("term").agg(F.sum("n").alias("term_texts"))
    values = near.groupBy("value").agg(F.count("*").alias("value_texts"))
    known = pairs.join(counted, "term").join(values, "value")
    total = float(documents.count())
    information = F.log(F.lit(total) / F.col("value_texts"))
    given_away = F.log(F.lit(total) * F.col("together") / (F.col("value_texts") * F.col("term_texts")))
    revealing = known.where((information > 0) & (given_away >= DISCLOSED * information))
    return scratch.keep("revealing", revealing.select("term").distinct())


def _finder(bits: np.ndarray) -> Callable[[Column], Column]:
    """A column function: text to its protected values, and to the terms that pass the filter."""
    span = [("start", pa.int64()), ("kind", pa.int32()), ("end", pa.int64())]

    @F.arrow_udf(
        "spans array<struct<start: long, kind: int, end: long>>, terms array<struct<start: long, kind: int, end: long, term: long>>"
    )
    def found(column: pa.Array) -> pa.Array:
        spans, terms = [], []
        for part in _sliced(column):
            text, start, end, term = part.terms() if bits.any() else [np.zeros(0, np.int64)] * 4
            known = np.flatnonzero(_passes(bits, term))
            at = np.searchsorted(text[known], np.arange(len(part.texts) + 1))
            for i, own in enumerate(part.spans):
                if not own and at[i] == at[i + 1]:
                    spans.append([])
                    terms.append([])
                    continue
                begin, stop = part.texts.bounds[i : i + 2]
                characters = np.flatnonzero((part.texts.data[begin:stop] & 0xC0) != 0x80)
                place = lambda byte: np.searchsorted(characters, byte).tolist()
                own = np.array(own, np.int64).reshape(-1, 3)
                spans.append([dict(zip(("start", "kind", "end"), s)) for s in zip(place(own[:, 0]), own[:, 1].tolist(), place(own[:, 2]))])
                here = known[at[i] : at[i + 1]]
                rows = zip(place(start[here] - begin), place(end[here] - begin), term[here].tolist())
                terms.append([{"start": s, "kind": len(KINDS), "end": e, "term": t} for s, e, t in rows])
        return pa.StructArray.from_arrays(
            [pa.array(spans, pa.list_(pa.struct(span))), pa.array(terms, pa.list_(pa.struct([*span, ("term", pa.int64())])))], ["spans", "terms"]
        )

    return found


def personal_data(documents: DataFrame) -> DataFrame:
    """Personal data of each document: doc_id and spans, an array of struct(kind, start, end).

    `documents` needs doc_id and text.  Places are in characters, `end` is the
    first one after the value.  Spans are in order of their start, then of
    KINDS; terms that reveal a protected value come last.  Null and empty texts
    have no spans; repeated rows each have their own result.
    """
    scratch = Scratch(documents.sparkSession, "personal-data")
    revealing = revealing_terms(documents, scratch)
    found = documents.select("doc_id", _finder(_term_filter(revealing))(F.col("text")).alias("found"))
    found = found.select(F.monotonically_increasing_id().alias("row"), "doc_id", "found.*")
    # Written once, as the number of a row must not change.  The filter lets some other terms pass; the join does not.
    found = scratch.keep("found", found)
    terms = found.select("row", F.explode("terms").alias("t")).select("row", "t.*").join(revealing, "term", "left_semi")
    terms = terms.groupBy("row").agg(F.collect_list(F.struct("start", "kind", "end")).alias("sure"))
    every = F.concat("spans", F.coalesce("sure", F.array().cast("array<struct<start: long, kind: int, end: long>>")))
    names = F.array(*[F.lit(kind) for kind in (*KINDS, TERM)])
    named = F.transform(F.array_sort(every), lambda s: F.struct(F.get(names, s["kind"]).alias("kind"), s["start"], s["end"]))
    return found.join(terms, "row", "left").select("doc_id", named.alias("spans"))


def _general(kind: str, value: str) -> str:
    """What takes the place of a value: what kind of thing it is; nothing for a common word."""
    if kind != TERM:
        return f"[{kind}]"
    return "[number]" if any(c.isdigit() for c in value) else "[name]" if value[:1].isupper() else ""


def sanitised(text: Column, spans: Column) -> Column:
    """The text with its personal data generalised or removed; `spans` as `personal_data` returns them.

    Where spans overlap, the first one stands for all.  Null texts stay null.
    """

    @F.arrow_udf("string")
    def clean(text: pa.Array, spans: pa.Array) -> pa.Array:
        out: list[str | None] = []
        for value, found in zip(text.to_pylist(), spans.to_pylist()):
            parts, reach = [], 0
            for s in found or []:
                if s["start"] >= reach:
                    parts += [value[reach : s["start"]], _general(s["kind"], value[s["start"] : s["end"]])]
                reach = max(reach, s["end"])
            out.append(None if value is None else "".join([*parts, value[reach:]]))
        return pa.array(out, pa.string())

    return clean(text, spans)
