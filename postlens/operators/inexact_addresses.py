"""Match addresses that the gazetteer lacks: by a place name they contain, else by the closest spelling.

Neither search compares all pairs.  Contained names are found by an equi-join
on runs of whole words.  Spellings are found by an equi-join on what is left
of both after up to two deletions: two texts within two edits of each other
always have such a rest in common.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlens.functions.text import is_blank
from postlens.operators.joins import attach_by_key

#: Spellings differ by at most so many inserted, deleted or replaced characters.
MOST_EDITS = 2

#: Deletions are made among the first characters only, which finds the same pairs with fewer variants.
VARIED_CHARS = 16

_WHITE_SPACE = r"(?U)\s+"


def _words(text: Column) -> Column:
    return F.filter(F.split(text, _WHITE_SPACE), lambda word: word != "")


def _word_runs(words: Column, longest: int) -> Column:
    """All runs of up to `longest` consecutive words, each once, joined by single spaces."""
    starts = F.sequence(F.lit(1), F.size(words))

    def from_start(start: Column) -> Column:
        lengths = F.sequence(F.lit(1), F.least(F.lit(longest), F.size(words) - start + 1))
        return F.transform(lengths, lambda n: F.array_join(F.slice(words, start, n), " "))

    runs = F.array_distinct(F.flatten(F.transform(starts, from_start)))
    return F.when(F.size(words) > 0, runs)


def _shortened(text: Column) -> Column:
    """The text without one of its characters, for each of them; only itself if it is empty."""
    without = F.transform(
        F.sequence(F.lit(1), F.greatest(F.length(text), F.lit(1))),
        lambda i: F.concat(text.substr(F.lit(1), i - 1), text.substr(i + 1, F.length(text))),
    )
    return F.array_distinct(without)


def spelling_variants(text: Column) -> Column:
    """Hashes of the text's beginning with none, one and two characters deleted."""
    start = text.substr(1, VARIED_CHARS)
    one = _shortened(start)
    two = F.flatten(F.transform(one, _shortened))
    return F.array_distinct(F.transform(F.concat(F.array(start), one, two), lambda v: F.xxhash64(v)))


def contained_places(addresses: DataFrame, places: DataFrame) -> DataFrame:
    """For each address the longest key whose words it contains side by side; ties go to the smaller key."""
    preferred = F.struct(-F.length("matched_key"), F.col("matched_key"))
    place = F.struct("matched_key", "lon", "lat")
    named = places.select("*", _words(F.col("matched_key")).alias("words"))
    longest = named.agg(F.max(F.size("words"))).first()[0] or 0
    if longest == 0:
        return places.select(F.lit("").alias("address_key"), *places.columns).limit(0)
    # Keys may differ in white space only.
    names = named.groupBy(F.array_join("words", " ").alias("run")).agg(F.min_by(place, preferred).alias("place"))
    runs = addresses.select("address_key", F.explode(_word_runs(_words(F.col("address_key")), longest)).alias("run"))
    # A popular name stands in many addresses.
    per_run = runs.groupBy("run").agg(F.count("*").alias("rows")).join(names, "run")
    found = attach_by_key(runs, "run", per_run, ["address_key", "run"]).where(F.col("place").isNotNull())
    found = found.select("address_key", "place.*")
    return found.groupBy("address_key").agg(F.min_by(place, preferred).alias("place")).select("address_key", "place.*")


def closest_spellings(addresses: DataFrame, places: DataFrame) -> DataFrame:
    """For each address the key with the fewest edits, if within MOST_EDITS; ties go to the smaller key."""
    asked = addresses.select("address_key", F.explode(spelling_variants(F.col("address_key"))).alias("variant"))
    known = places.select("*", F.explode(spelling_variants(F.col("matched_key"))).alias("variant"))
    alike = F.abs(F.length("address_key") - F.length("matched_key")) <= MOST_EDITS
    pairs = asked.join(known, "variant").where(alike)
    edits = F.levenshtein("address_key", "matched_key", MOST_EDITS)
    near = pairs.select("address_key", "matched_key", "lon", "lat", edits.alias("edits")).where("edits >= 0")
    best = F.min_by(F.struct("matched_key", "edits", "lon", "lat"), F.struct("edits", "matched_key"))
    return near.groupBy("address_key").agg(best.alias("place")).select("address_key", "place.*")


def match_inexactly(addresses: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """address_key, matched_key, edits (null for a contained name), lon and lat of every address with a match.

    `addresses` holds each address_key once.  Blank gazetteer keys and those at
    exactly [0, 0], which means unknown, match nothing.
    """
    nowhere = F.coalesce((F.col("lon") == 0) & (F.col("lat") == 0), F.lit(False))
    places = gazetteer.where(~is_blank(F.col("address_key")) & ~nowhere)
    places = places.select(F.col("address_key").alias("matched_key"), "lon", "lat")
    contained = contained_places(addresses, places)
    rest = addresses.join(contained.select("address_key"), "address_key", "left_anti")
    columns = ["address_key", "matched_key", "edits", "lon", "lat"]
    contained = contained.withColumn("edits", F.lit(None).cast("int"))
    return contained.select(columns).unionByName(closest_spellings(rest, places).select(columns))
