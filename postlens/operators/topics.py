"""Topic tagging, phrase tracking and rule audits.

Rules are settings, loaded once and collected to the Spark driver.  They travel
in the plan as one literal array, which is searched for every post with
`filter` and `exists`: no join, no explode, no Python, and the same expression
for a dozen keywords as for many thousands.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.sources.settings import TopicRule


def literal(value: object, schema: str) -> Column:
    """A nested constant; Spark evaluates it once, when it optimises the plan."""
    return F.from_json(F.lit(json.dumps(value)), schema)


def topics_expression(lower_text: Column, rules: list[TopicRule]) -> Column:
    """Names of the matching rules, in rule order, each name once.

    A rule matches if any of its keywords is a substring of the lowered text.
    Keywords are used as stored: one with capitals never matches, an empty one
    always does, and a rule without keywords never does.
    """
    ordered = [
        {"name": r.name, "keywords": [k for k in dict.fromkeys(r.keywords) if k is not None]}
        for r in sorted(rules, key=lambda r: r.rule_order)
    ]
    known = literal(ordered, "array<struct<name: string, keywords: array<string>>>")
    hit = F.filter(known, lambda r: F.exists(r["keywords"], lambda k: F.contains(lower_text, k)))
    return F.array_distinct(F.array_compact(F.transform(hit, lambda r: r["name"])))


# -- phrase tracking ----------------------------------------------------------------


def phrase_words(rules: list[TopicRule]) -> list[list[str]]:
    """Words of every tracked phrase with at least one word, in rule order.

    The words were lowered and split by Spark when the rules were loaded
    (`collect_topic_rules`), exactly like the post texts they are compared
    with.
    """
    ordered = sorted(rules, key=lambda r: r.rule_order)
    return [list(w) for w in dict.fromkeys(tuple(w) for r in ordered for w in r.topic_words if w)]


def tracked_expression(tokens: Column, words: list[list[str]]) -> Column:
    """True when every word of at least one phrase equals one of the tokens."""
    phrases = literal([list(dict.fromkeys(w)) for w in words], "array<array<string>>")
    found = F.exists(phrases, lambda phrase: F.forall(phrase, lambda word: F.array_contains(tokens, word)))
    return F.coalesce(found, F.lit(False))


# -- rule audit ---------------------------------------------------------------------


def keyword_hit_counts(posts: DataFrame, rules: list[TopicRule], spark: SparkSession) -> DataFrame:
    """Posts matched by each keyword of each rule, zero counts included.

    Posts give one row for each keyword they match; those are counted on each
    task before the shuffle.
    """
    pairs = [(r.rule_order, r.name, k) for r in rules for k in dict.fromkeys(r.keywords) if k is not None]
    schema = "rule_order int, name string, keyword string"
    listed = spark.createDataFrame(pairs, schema)
    entries = [{"rule_order": order, "name": name, "keyword": k} for order, name, k in pairs]
    known = literal(entries, "array<struct<rule_order: int, name: string, keyword: string>>")
    lowered = posts.select(F.lower(F.col("text")).alias("lowered"))
    hits = lowered.select(F.inline(F.filter(known, lambda e: F.contains(F.col("lowered"), e["keyword"]))))
    counts = hits.groupBy("rule_order", "name", "keyword").agg(F.count(F.lit(1)).alias("posts"))
    return listed.join(counts, ["rule_order", "name", "keyword"], "left").select(
        "rule_order", "name", "keyword", F.coalesce("posts", F.lit(0)).cast("bigint").alias("posts")
    )
