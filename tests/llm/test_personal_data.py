"""Personal data by form, and terms that reveal it. All names, addresses and numbers are made up for the test."""

from __future__ import annotations

import random
import re

import pytest
from made_up import prose, table
from pyspark.sql import functions as F

from postlens.llm.personal_data import personal_data, protected_spans, sanitised

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def _valid(kind: str, value: str) -> bool:
    digits = [int(c) for c in value if c.isascii() and c.isdigit()]
    if kind == "ip":
        return all(int(part) <= 255 for part in value.split("."))
    if kind == "card":
        doubled = [d if i % 2 == 0 else 2 * d - 9 * (d > 4) for i, d in enumerate(reversed(digits))]
        return 14 <= len(digits) <= 19 and sum(doubled) % 10 == 0
    return kind == "email" or 10 <= len(digits) <= 15


def _expected(text: str) -> list[tuple[str, int, int]]:
    found = [
        (m.start(), i, m.end(), kind)
        for i, (kind, pattern) in enumerate(PATTERNS.items())
        for m in re.finditer(pattern, text)
        if _valid(kind, m[0])
    ]
    return [(kind, start, end) for start, _, end, kind in sorted(found)]


def _spans(spark, texts) -> list[list[tuple[str, int, int]]]:
    return [[tuple(s) for s in r.spans] for r in personal_data(table(spark, texts)).orderBy("doc_id").collect()]


def test_forms_equal_plain_patterns(spark):
    pick = random.Random(2)
    pieces = ["a", "b.c", "@", "@x.y", ".", "-", " ", "+1", "(", ")", "4111 1111 1111 1111", "10.0.0.1", "1.2.3", "0255", "256", "é", "%", "7", "\n"]
    texts = ["".join(pick.choices(pieces, k=pick.randint(1, 25))) for _ in range(3000)]
    texts += ["mail ana@example.org, call +1 (377) 555-0100 or 4111-1111-1111-1111 from 192.0.2.7é"]
    assert [[s for s in found if s[0] != "term"] for found in _spans(spark, texts)] == [_expected(t) for t in texts]


@pytest.mark.parametrize("unit", ["a", "1", "@", "1.", "+1", "1 ", "+1(", "a@b", "a@b."])
def test_long_texts_take_linear_time(unit):
    protected_spans((unit * 300_000).encode())


def _letters(pick: random.Random) -> list[str]:
    """Letters about people, some with a name that occurs only near one address, some copied."""
    texts = [f"{prose(i, 60)} Write to Quillon at quill.{i % 3}@example.org soon. {prose(-i, 60)}" for i in range(30) if i % 3 == 0]
    texts += [f"{prose(i, 40)} The desk desk@example.org answers. {prose(-i, 40)}" for i in range(100, 130)]
    texts += [f"{prose('one', 30)} Tarquin keeps tar@example.org open. {prose('two', 30)}"] * 6
    texts += [f"{prose(i, 80)} Nobody knows where Quillon went."[: pick.randint(300, 900)] for i in range(200, 201)]
    return texts + [prose(i, 90) + " The desk answers, write soon." for i in range(300, 600)]


def test_terms_that_occur_near_one_value_only(spark):
    texts = _letters(random.Random(1))
    spans = _spans(spark, texts)
    terms = {(i, texts[i][s:e]) for i, found in enumerate(spans) for kind, s, e in found if kind == "term"}
    # The name is sensitive everywhere; common words and what only copies of one text hold are not.
    assert {term for _, term in terms} == {"Quillon"}
    assert {i for i, _ in terms} == {i for i, text in enumerate(texts) if "Quillon" in text}
    assert [[s for s in found if s[0] != "term"] for found in spans] == [_expected(t) for t in texts]


def test_sanitised_and_odd_rows(spark):
    texts = [None, "", "ana@example.org", "ünter ana@example.org +1 (377) 555-0100.", "Quillon met 17 old friends"]
    spans = [None, [], [("email", 0, 15)], [("email", 6, 21), ("phone", 22, 39), ("ip", 30, 35)], [("term", 0, 7), ("term", 12, 14), ("term", 15, 18)]]
    rows = spark.createDataFrame(list(zip(range(5), texts, spans)), "i int, text string, spans array<struct<kind: string, start: long, end: long>>")
    clean = [r[0] for r in rows.orderBy("i").select(sanitised(F.col("text"), F.col("spans"))).collect()]
    assert clean == [None, "", "[email]", "ünter [email] [phone].", "[name] met [number]  friends"]
    assert _spans(spark, [None, "", (2, "a@b.c"), (2, "a@b.c")]) == [[], [], [("email", 0, 5)], [("email", 0, 5)]]
    assert _spans(spark, []) == []
