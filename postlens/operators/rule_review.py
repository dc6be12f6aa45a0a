"""Reviewing the topic rules: what a change does, and which keywords are missing."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postlens.functions.text import tokens
from postlens.operators.topics import literal, topics_expression
from postlens.sources.settings import TopicRule

GAINED, LOST = "gained", "lost"


def keyword_rule_changes(current: DataFrame, before: list[TopicRule], after: list[TopicRule]) -> DataFrame:
    """Posts that gain or lose a topic when the rules `after` replace the rules `before`.

    One row per post and topic name that only one of the rule sets gives it.
    Both sets are applied in one pass over the posts.
    """
    lowered = F.lower(F.col("text"))
    tagged = current.select("id", topics_expression(lowered, before).alias("old"), topics_expression(lowered, after).alias("new"))
    changes = F.concat(
        F.transform(F.array_except("new", "old"), lambda t: F.struct(t.alias("topic"), F.lit(GAINED).alias("change"))),
        F.transform(F.array_except("old", "new"), lambda t: F.struct(t.alias("topic"), F.lit(LOST).alias("change"))),
    )
    return tagged.select("id", F.inline(changes))


def keyword_rule_counts(current: DataFrame, before: list[TopicRule], after: list[TopicRule]) -> DataFrame:
    """Posts of each topic under the old and the new rules; a topic of only one set counts 0 under the other."""
    lowered = F.lower(F.col("text"))
    tagged = current.select(topics_expression(lowered, before).alias("old"), topics_expression(lowered, after).alias("new"))
    either = tagged.select(F.explode(F.array_union("old", "new")).alias("topic"), "old", "new")
    return either.groupBy("topic").agg(
        F.count_if(F.array_contains("old", F.col("topic"))).alias("posts_before"),
        F.count_if(F.array_contains("new", F.col("topic"))).alias("posts_after"),
    )


def keyword_suggestions(current: DataFrame, rules: list[TopicRule], most: int = 10) -> DataFrame:
    """Words typical of posts that a rule's phrases admit but its keywords fail to tag.

    A word that a of A missed posts and b of B posts not admitted have scores
    a / A - b / B.  Scores are compared as whole numbers over A * B, so equal
    ones tie exactly.  Words are counted per task before anything is shuffled.
    """
    known = [
        {
            "rule_order": r.rule_order,
            "name": r.name,
            "phrases": [list(dict.fromkeys(w)) for w in r.topic_words if w],
            "keywords": [k for k in r.keywords if k is not None],
        }
        for r in rules
    ]
    listed = literal(known, "array<struct<rule_order: int, name: string, phrases: array<array<string>>, keywords: array<string>>>")
    posts = current.select(F.lower(F.col("text")).alias("lowered"), F.array_distinct(tokens(F.col("text"))).alias("words"))
    admits = F.filter(listed, lambda r: F.exists(r["phrases"], lambda p: F.forall(p, lambda w: F.array_contains("words", w))))
    missed = lambda r: ~F.exists(r["keywords"], lambda k: F.contains(F.col("lowered"), k))
    admitted = F.transform(admits, lambda r: F.struct(r["rule_order"].alias("rule_order"), r["name"].alias("name"), missed(r).alias("missed")))
    posts = posts.select("words", admitted.alias("admitted"))

    total = posts.agg(F.count(F.lit(1)).alias("n"))
    per_rule = posts.select(F.inline("admitted")).groupBy("rule_order", "name").agg(
        F.count(F.lit(1)).alias("admitted_posts"), F.count_if("missed").alias("missed_posts")
    )
    words = posts.select(F.explode("words").alias("word"), "admitted")
    everywhere = words.groupBy("word").agg(F.count(F.lit(1)).alias("with_word"))
    by_rule = words.select("word", F.inline("admitted")).groupBy("rule_order", "name", "word").agg(
        F.count(F.lit(1)).alias("admitted_with"), F.count_if("missed").alias("posts")
    )
    # One row per rule, and one row: both are as small as the rule set.
    sizes = F.broadcast(per_rule.crossJoin(total))
    scored = by_rule.where("posts > 0").join(everywhere, "word").join(sizes, ["rule_order", "name"])
    others = (F.col("n") - F.col("admitted_posts")).alias("others")
    scored = scored.select("*", others, (F.col("with_word") - F.col("admitted_with")).alias("others_with"))
    exact = lambda a, b: F.col(a).cast("decimal(19,0)") * F.col(b).cast("decimal(19,0)")
    rank_by = F.when(F.col("others") > 0, exact("posts", "others") - exact("others_with", "missed_posts")).otherwise(F.col("posts"))
    score = F.col("posts") / F.col("missed_posts") - F.when(F.col("others") > 0, F.col("others_with") / F.col("others")).otherwise(0.0)
    best = scored.withColumn("exact", rank_by).where("exact > 0").select("*", score.alias("score"))
    order = Window.partitionBy("rule_order", "name").orderBy(F.desc("exact"), "word")
    ranked = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
    return ranked.select("rule_order", "name", "rank", "word", "posts", "score")
