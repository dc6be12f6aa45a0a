"""Mix sources to target shares: raked token weights and a calibrated sample.

Documents fall into cells of source, language and topic.  Iterative
proportional fitting scales the cells' tokens to the target share of every
source, language and topic in turn until all fit.  A document's chance of being
taken is its cell's scale, calibrated so that the sample has the wanted size.
Only DataFrame operations are used; what is iterated on has one row per cell.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlens.sinks.scratch import Scratch

MARGINS = ("source", "lang", "topic")

#: Share of all tokens that the sample takes.
SAMPLE_SHARE = 0.5

#: Default targets: shares in the corpus to this power, which lifts the rare ones.
TEMPER = 0.7

#: Fitting ends when no margin is off by more than this share of its target, or after so many sweeps.
TOLERANCE = 0.01
MOST_SWEEPS = 12

#: Words that tell a document's topic; the topic with the most different words wins, the first if equal.
TOPICS = {
    "law": "license licensed licence copyright warranty court law contract liability rights gesetz recht loi droit ley derecho",
    "technology": "software computer data code internet version server user technik daten logiciel données datos red",
    "health": "health doctor patient disease medicine hospital gesundheit arzt santé médecin salud médico",
    "business": "market company price money bank trade firma preis marché entreprise mercado empresa",
    "science": "research theory energy study experiment species forschung energie recherche énergie estudio energía",
}
OTHER = "other"

_PUNCTUATION = ".,;:!?()[]\"'|\n\t\r"


def _words(text: Column) -> Column:
    spaced = F.translate(F.lower(F.coalesce(text, F.lit(""))), _PUNCTUATION, " " * len(_PUNCTUATION))
    return F.array_remove(F.split(spaced, " "), "")


def topic_of(words: Column) -> Column:
    """The topic whose words occur most, or `other`."""
    hits = [F.struct(F.size(F.array_intersect(words, F.array(*map(F.lit, TOPICS[t].split())))).alias("n"), F.lit(-i).alias("i"), F.lit(t).alias("topic")) for i, t in enumerate(TOPICS)]
    best = F.greatest(*hits)
    return F.when(best["n"] > 0, best["topic"]).otherwise(OTHER)


def described(documents: DataFrame) -> DataFrame:
    """The documents with struct column `__cell`: source, lang, topic and tokens. Null sources and languages are `unknown`."""
    words = documents.withColumn("__words", _words(F.col("text")))
    known = lambda c: F.coalesce(F.col(c).cast("string"), F.lit("unknown")).alias(c)
    # Only words of some topic can decide, and there are few of them in a text.
    listed = F.array_intersect("__words", F.array(*[F.lit(w) for t in TOPICS.values() for w in dict.fromkeys(t.split())]))
    cell = F.struct(known("source"), known("lang"), topic_of(listed).alias("topic"), F.size("__words").cast("long").alias("tokens"))
    return words.withColumn("__cell", cell).drop("__words")


def tempered_targets(cells: DataFrame, margin: str, power: float = TEMPER) -> DataFrame:
    """Target share of each value of a margin: its share of tokens to a power, scaled to sum to one."""
    raised = cells.groupBy(margin).agg(F.pow(F.sum("tokens").cast("double"), F.lit(power)).alias("raised")).where("raised > 0")
    return raised.crossJoin(F.broadcast(raised.agg(F.sum("raised").alias("all")))).select(margin, (F.col("raised") / F.col("all")).alias("target"))


def rake(cells: DataFrame, targets: dict[str, DataFrame]) -> DataFrame:
    """The cells with `mass`: their share of tokens after fitting to the targets.

    A target is a DataFrame of the margin's values and `target`.  Values
    without tokens are left out and the other targets scaled up; cells whose
    value has no target get none.
    """
    scratch = Scratch(cells.sparkSession, "raking")
    total = cells.agg(F.sum("tokens")).first()[0] or 1
    wanted = {}
    for margin, target in targets.items():
        present = target.join(cells.where("tokens > 0").select(margin).distinct(), margin, "left_semi")
        whole = present.agg(F.sum("target")).first()[0] or 1.0
        wanted[margin] = scratch.keep(margin, present.select(margin, (F.col("target") / whole).alias("target")))
    fitted = cells.withColumn("mass", F.col("tokens") / F.lit(float(total)))
    for sweep in range(MOST_SWEEPS):
        off = F.lit(0.0)
        for margin, target in wanted.items():
            have = fitted.groupBy(margin).agg(F.sum("mass").alias("have"))
            scale = have.join(target, margin, "left").select(margin, F.when(F.col("have") > 0, F.coalesce("target", F.lit(0.0)) / F.col("have")).otherwise(0.0).alias("scale"))
            fitted = fitted.join(scale, margin).withColumn("mass", F.col("mass") * F.col("scale"))
            off = F.greatest(off, F.when(F.col("mass") > 0, F.abs(F.col("scale") - 1)).otherwise(0.0))
            fitted = fitted.withColumn(f"off_{margin}", off).drop("scale")
            off = F.col(f"off_{margin}")
        fitted = scratch.keep(f"{sweep}", fitted)
        scratch.forget(f"{sweep - 1}")
        worst = fitted.agg(F.max(off)).first()[0] or 0.0
        fitted = fitted.select(*cells.columns, "mass")
        if worst <= TOLERANCE:
            break
    return fitted


def chances(fitted: DataFrame, share: float = SAMPLE_SHARE) -> DataFrame:
    """The cells with `chance`, proportional to mass over tokens, at most 1, so that `share` of all tokens is expected.

    Cells that reach 1 are taken whole and the others raised, until the
    expected size is right; if too few cells have mass, all of those are taken.
    """
    tokens = F.col("tokens").cast("double")
    total = float(fitted.agg(F.sum("tokens")).first()[0] or 0)
    pull = F.when(tokens > 0, F.col("mass") / tokens).otherwise(0.0)
    scale = share * total
    for _ in range(50):
        full = pull * scale >= 1
        row = fitted.agg(F.sum(F.when(full, tokens).otherwise(0.0)), F.sum(F.when(~full, pull * tokens).otherwise(0.0))).first()
        if not row[1]:
            break
        raised = max(scale, (share * total - row[0]) / row[1])
        if raised <= scale * (1 + 1e-9):
            break
        scale = raised
    return fitted.withColumn("chance", F.least(F.lit(1.0), pull * scale))


def mixed(documents: DataFrame, targets: dict[str, DataFrame] | None = None, share: float = SAMPLE_SHARE) -> DataFrame:
    """The documents with struct `mix`: source, lang, topic, tokens, chance and taken.

    Whether a document is taken depends on its doc_id and its cell only, so the
    same documents are taken in every run.  Texts without words have no tokens
    and are not taken.  A column that is already called mix is replaced.
    """
    placed = described(documents)
    cells = placed.groupBy(*[F.col(f"__cell.{m}").alias(m) for m in MARGINS]).agg(F.sum("__cell.tokens").alias("tokens"))
    cells = Scratch(documents.sparkSession, "cells").keep("cells", cells)
    fitted = chances(rake(cells, targets or {m: tempered_targets(cells, m) for m in MARGINS}), share)
    by_cell = fitted.select(F.struct(*MARGINS).alias("__place"), F.col("chance").alias("__chance"))
    own = F.struct(*[F.col(f"__cell.{m}").alias(m) for m in MARGINS])
    joined = placed.join(by_cell, own == F.col("__place"), "left")
    drawn = F.pmod(F.xxhash64("doc_id", F.lit("mix")), F.lit(1 << 30)) / F.lit(float(1 << 30))
    mix = F.struct(*[F.col(f"__cell.{m}").alias(m) for m in (*MARGINS, "tokens")], F.col("__chance").alias("chance"), (drawn < F.col("__chance")).alias("taken"))
    return joined.withColumn("mix", mix).drop("__cell", "__place", "__chance")
