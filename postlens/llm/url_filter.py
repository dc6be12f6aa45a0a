"""Allow or block web addresses: explicit rules first, then a tree of path templates per host.

A path's segments that hold numbers or long codes become wildcards, and so do
segments at a place where a host has very many different ones.  Each template
counts the addresses that explicit rules allow and block, and so does each
beginning of it.  From the host down to the template, the share of blocked
addresses is smoothed towards that of the place above, and what other hosts
have at the same place counts a little too.  A branch that does not differ
significantly from all branches beside it is merged with them.  A template is
blocked if its share is at least one half.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlens.operators.joins import attach_by_key
from postlens.sinks.scratch import Scratch

ALLOW, BLOCK = "allow", "block"

#: Segments of a template; what lies deeper is one last wildcard.
DEPTH = 6

#: A place in the tree with more different segments than this becomes a wildcard.
MOST_BRANCHES = 50

#: Branches are merged with those beside them if their blocked shares lie within so many standard errors.
SIMILAR_WITHIN = 1.96

#: Weight, in addresses, of the share above when a place's own is smoothed; and of all hosts' for a host.
PRIOR = 5.0

#: Weight, in addresses, of the same place on all hosts; less if they have fewer.
ELSEWHERE = 10.0

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class UrlRule:
    """`place` is a host and the beginning of a path, such as example.org/news/; it holds for subdomains too."""

    verdict: str
    place: str

    def fits(self, host: Column, path: Column) -> Column:
        name, slash, start = self.place.partition("/")
        return ((host == name) | host.endswith(f".{name}")) & path.startswith(slash + start)


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host with A-Z lower-cased, and path without query and fragment; both empty if there is no ://."""
    host = F.translate(F.regexp_extract(url, r"://([^/?#]*)", 1), _UPPER, _LOWER)
    path = F.regexp_extract(url, r"://[^/?#]*([^?#]*)", 1)
    return F.coalesce(host, F.lit("")), F.coalesce(path, F.lit(""))


def longest_rule(rules: list[UrlRule], host: Column, path: Column) -> Column:
    """Struct (rule, verdict) of the longest rule that fits, else null; the first of equally long ones."""
    chain = None
    for rule in sorted(rules, key=lambda r: -len(r.place)):
        found = F.struct(F.lit(rule.place).alias("rule"), F.lit(rule.verdict).alias("verdict"))
        chain = F.when(rule.fits(host, path), found) if chain is None else chain.when(rule.fits(host, path), found)
    return chain if chain is not None else F.lit(None).cast("struct<rule: string, verdict: string>")


def _shape(path: Column) -> Column:
    """The path's segments with numbers and codes as wildcards: /en/41.html gives [en, *.html]."""
    segments = F.filter(F.split(path, "/"), lambda s: s != "")
    general = F.transform(
        segments,
        lambda s: F.when(s.rlike(r"^[0-9a-fA-F-]{16,}$"), "*").otherwise(F.regexp_replace(s, r"[0-9]+", "*")),
    )
    return F.when(F.size(general) > DEPTH, F.concat(F.slice(general, 1, DEPTH), F.array(F.lit("**")))).otherwise(general)


def _generalised(shapes: DataFrame, scratch: Scratch) -> DataFrame:
    """Replace segments by wildcards, from the root down, where a template has too many branches.

    shapes: one row per host and shape, with `template` to be rewritten.
    """
    for place in range(1, DEPTH + 1):
        before = F.slice("template", 1, place - 1) if place > 1 else F.array().cast("array<string>")
        own = F.try_element_at(F.col("template"), F.lit(place))
        keyed = shapes.withColumn("before", F.array_join(before, "/"))
        # A host's segments are counted once each, before anything is grouped by host alone.
        branches = keyed.where(own.isNotNull()).select("host", "before", own.alias("own")).distinct()
        wide = branches.groupBy("host", "before").count().where(F.col("count") > MOST_BRANCHES).select("host", "before", F.lit(True).alias("wide"))
        later = F.slice("template", place + 1, DEPTH + 1)
        widened = F.concat(before, F.array(F.lit("*")), later)
        joined = keyed.join(wide, ["host", "before"], "left")
        shapes = joined.withColumn("template", F.when(F.col("wide") & own.isNotNull(), widened).otherwise(F.col("template")))
        shapes = scratch.keep(f"{place}", shapes.drop("before", "wide"))
        scratch.forget(f"{place - 1}")
    return shapes


def _place_shares(templates: DataFrame, scratch: Scratch) -> DataFrame:
    """Smoothed share of blocked addresses of every host and template (host, template, known, blocked)."""
    sums = [F.sum("known").alias("known"), F.sum("blocked").alias("blocked")]
    depths = F.sequence(F.lit(0), F.size("template"))
    beginnings = F.explode(F.transform(depths, lambda d: F.struct(d.alias("depth"), F.slice("template", 1, d).alias("place"))))
    below = templates.select("host", "template", "known", "blocked", beginnings.alias("at")).select("*", "at.*").drop("at")
    places = scratch.keep("places", below.groupBy("host", "depth", "place").agg(*sums))

    above = F.when(F.col("depth") > 0, F.slice("place", 1, F.col("depth") - 1))
    around = places.select("host", above.alias("above"), F.col("known").alias("known_around"), F.col("blocked").alias("blocked_around"))
    around = around.where("above IS NOT NULL").groupBy("host", "above").agg(F.sum("known_around").alias("known_around"), F.sum("blocked_around").alias("blocked_around"))
    every = places.groupBy("place").agg(F.count("*").alias("rows"), *[s.alias(f"{n}_elsewhere") for s, n in zip((F.sum("known"), F.sum("blocked")), ("known", "blocked"))])
    counted = attach_by_key(places.withColumn("above", above).withColumn("key", F.to_json("place")), "key", every.withColumn("key", F.to_json("place")).drop("place"), ["host", "key"])
    counted = counted.join(around, ["host", "above"], "left")

    pooled = (F.col("blocked_around") + 1) / (F.col("known_around") + 2)
    own = F.col("blocked") / F.col("known")
    alike = (F.col("known") > 0) & (F.abs(own - pooled) <= SIMILAR_WITHIN * F.sqrt(pooled * (1 - pooled) / F.col("known")))
    merged = F.coalesce(alike, F.lit(False))
    weight = F.least(F.lit(ELSEWHERE), F.col("known_elsewhere"))
    lent = F.when(F.col("known_elsewhere") > 0, weight * F.col("blocked_elsewhere") / F.col("known_elsewhere")).otherwise(0.0)
    evidence = counted.select(
        "host", "place", "depth",
        (F.when(merged, F.col("known_around")).otherwise(F.col("known")) + weight).alias("known"),
        (F.when(merged, F.col("blocked_around")).otherwise(F.col("blocked")) + lent).alias("blocked"),
    )
    chains = below.select("host", "template", "place").join(evidence, ["host", "place"])
    chains = chains.groupBy("host", "template").agg(F.array_sort(F.collect_list(F.struct("depth", "known", "blocked"))).alias("chain"))
    share = F.aggregate("chain", F.lit(0.5), lambda s, at: (at["blocked"] + PRIOR * s) / (at["known"] + PRIOR))
    return chains.select("host", "template", share.alias("block_share"))


def template_verdicts(judged: DataFrame) -> DataFrame:
    """Columns host, shape, template, block_share and verdict for every host and path shape.

    judged: host, shape and `ruled` (verdict of an explicit rule or null) of every address.
    """
    scratch = Scratch(judged.sparkSession, "url-templates")
    counts = judged.groupBy("host", "shape").agg(
        F.count("ruled").alias("known"), F.count(F.when(F.col("ruled") == BLOCK, 1)).alias("blocked")
    )
    shapes = _generalised(scratch.keep("0", counts.withColumn("template", F.col("shape"))), scratch)
    templates = shapes.groupBy("host", "template").agg(F.sum("known").alias("known"), F.sum("blocked").alias("blocked"))
    found = shapes.select("host", "shape", "template").join(_place_shares(templates, scratch), ["host", "template"])
    return found.withColumn("verdict", F.when(F.col("block_share") >= 0.5, BLOCK).otherwise(ALLOW))


def judge_urls(pages: DataFrame, rules: list[UrlRule]) -> DataFrame:
    """page_id, host, path, rule, verdict and template of every page; null addresses have an empty host and path."""
    host, path = host_and_path(F.col("url"))
    parts = pages.select("page_id", host.alias("host"), path.alias("path"))
    judged = parts.withColumn("found", longest_rule(rules, F.col("host"), F.col("path")))
    judged = judged.select("page_id", "host", "path", "found.rule", F.col("found.verdict").alias("ruled"), _shape(F.col("path")).alias("shape"))
    learnt = template_verdicts(judged)
    joined = judged.join(learnt.select("host", "shape", "template", "verdict"), ["host", "shape"], "left")
    template = F.concat(F.lit("/"), F.array_join("template", "/"))
    return joined.select("page_id", "host", "path", "rule", F.coalesce("ruled", "verdict").alias("verdict"), template.alias("template"))
