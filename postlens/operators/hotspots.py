"""Hotspots on the map: areas of any shape where many posts lie close together.

Points become unit vectors, so straight lines through the globe stand for
great-circle distances, also at the poles and the date line.  Space is cut into
cubes so small that any two points in one are within reach of each other:

- all posts of a cube with enough posts are dense;
- the dense posts of one cube always belong together, so hotspots are found by
  linking cubes, not posts.

Whether a point has enough posts within reach, or two cubes have dense points
within reach, is told in one of two ways.  Most cubes hold a few points: these
are sent to the cubes around them and compared there at once, so that only what
is within reach leaves the comparison.  Around a crowded cube the bounds of what
the cubes hold are compared instead.  Where bounds do not tell, both sides are
halved along each axis and their parts compared, until the parts are small
enough to compare their points.  So a city with millions of points costs little
more than a village.
"""

from __future__ import annotations

import math
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlens.functions.geo import EARTH_RADIUS_KM, haversine_km, unit_vector
from postlens.operators.components import components
from postlens.sinks.scratch import Scratch

#: A post is dense if so many posts, itself included, lie within REACH_KM of it.
DENSE_POSTS = 10
REACH_KM = 10.0

#: Two parts are compared point by point if they have at most so many pairs.
FEW_PAIRS = 256

#: A cube with more points is crowded; two others have few pairs.
FEW_POINTS = math.isqrt(FEW_PAIRS)

#: Bounds decide only beyond this relative distance from the reach; rounding errors are far smaller.
_ROUNDING = 1e-9

_AXES = ("x", "y", "z")


def _chord(km: float) -> float:
    return 2 * math.sin(km / (2 * EARTH_RADIUS_KM))


def _side(reach_km: float) -> float:
    """The side of a cube at level 0; its diagonal is just below the reach."""
    return _chord(reach_km) * (1 - 10 * _ROUNDING) / math.sqrt(3)


def _cube(level: int, reach_km: float) -> Column:
    """The cube of a point; each level halves its sides."""
    side = _side(reach_km) / 2**level
    return F.struct(*[F.floor(F.col(a) / F.lit(side)).cast("long").alias(a) for a in _AXES])


def _parts(points: DataFrame, level: int, reach_km: float, side: str) -> DataFrame:
    """What the cubes of one level hold of each node: number of points and posts, and bounds on each axis.

    Columns begin with `side`.  `of` is the cube's place one level above.
    """
    held = points.groupBy("node", _cube(level, reach_km).alias("cube")).agg(
        F.count("*").alias("points"),
        F.sum("posts").alias("posts"),
        *[F.min(a).alias(f"{a}_min") for a in _AXES],
        *[F.max(a).alias(f"{a}_max") for a in _AXES],
    )
    of = F.struct(*[F.floor(F.col("cube")[a] / 2).cast("long").alias(a) for a in _AXES])
    held = held.withColumn("of", of)
    return held.select(*[F.col(c).alias(f"{side}_{c}") for c in held.columns])


def _node(cube: Column, reach_km: float) -> Column:
    """A short name of a level 0 cube: its place in one number, unless the reach is a few metres only."""
    bits = 21
    if 1 / _side(reach_km) >= 2 ** (bits - 1) - 4:
        return cube
    x, y, z = (cube[a] + 2 ** (bits - 1) for a in _AXES)
    return F.shiftleft(x, 2 * bits).bitwiseOR(F.shiftleft(y, bits)).bitwiseOR(z)


def _around(cube: Column, reach_km: float, low: dict[str, Column], high: dict[str, Column]) -> Column:
    """The cubes on the globe's surface that can hold a point within reach of the box from `low` to `high` in `cube`."""
    side = _side(reach_km)
    steps = F.array(*[F.struct(*[F.lit(s).alias(a) for a, s in zip(_AXES, step)]) for step in product(range(-2, 3), repeat=3)])
    near = F.transform(steps, lambda s: F.struct(*[(cube[a] + s[a]).cast("long").alias(a) for a in _AXES]))

    def reached(c: Column) -> Column:
        centre = F.sqrt(sum(((c[a] + 0.5) * side * ((c[a] + 0.5) * side) for a in _AXES), F.lit(0.0)))
        gaps = [F.greatest(F.lit(0.0), c[a] * side - high[a], low[a] - (c[a] + 1) * side) for a in _AXES]
        return (F.abs(centre - 1) <= side) & (sum((g * g for g in gaps), F.lit(0.0)) <= (_chord(reach_km) * (1 + _ROUNDING)) ** 2)

    return F.filter(near, reached)


def _few_in_reach(left: DataFrame, right: DataFrame, keys: list[str], reach_km: float) -> DataFrame:
    """Keys and r_posts of all pairs of points within reach, where the right one's cube is not crowded.

    With both nodes as keys, neither cube is.
    """
    place = {a: F.col(a) for a in _AXES}
    sent = left.where(F.col("cube_points") <= FEW_POINTS) if len(keys) == 2 else left
    sent = sent.withColumn("to", F.explode(_around(_cube(0, reach_km), reach_km, place, place)))
    sent = sent.select(_node(F.col("to"), reach_km).alias("r_cube_node"), *[F.col(c).alias(f"l_{c}") for c in ("node", "longitude", "latitude")])
    if len(keys) == 2:
        sent = sent.where("l_node < r_cube_node")
    there = right.where(F.col("cube_points") <= FEW_POINTS).select(
        F.col("cube_node").alias("r_cube_node"), *[F.col(c).alias(f"r_{c}") for c in ("node", "longitude", "latitude", "posts")]
    )
    near = haversine_km(*[F.col(c) for c in ("l_longitude", "l_latitude", "r_longitude", "r_latitude")]) <= reach_km
    return sent.join(there, "r_cube_node").where(near).groupBy(*keys).agg(F.sum("r_posts").alias("r_posts"))


def _within_reach(scratch: Scratch, name: str, left: DataFrame, right: DataFrame, keys: list[str], needed: int, reach_km: float) -> DataFrame:
    """The keys (of l_node, r_node) for which at least `needed` posts of `right` are within reach of `left`.

    Both sides have node, x, y, z, longitude, latitude and posts, and of their
    level 0 cube its name cube_node and its points in `right`, cube_points.
    With both nodes as keys, which are cubes then, each pair of different nodes
    is looked at once.
    """
    found = scratch.keep(f"{name}-few", _few_in_reach(left, right, keys, reach_km))
    crowded = _parts(right.where(F.col("cube_points") > FEW_POINTS), 0, reach_km, "r")
    low, high = ({a: F.col(f"r_{a}_{end}") for a in _AXES} for end in ("min", "max"))
    around = crowded.withColumn("l_cube", F.explode(_around(F.col("r_cube"), reach_km, low, high)))
    pairs = around.join(_parts(left, 0, reach_km, "l"), "l_cube")
    if len(keys) == 2:
        # Two crowded cubes find each other from both sides.
        pairs = pairs.where((F.col("l_node") < F.col("r_node")) | ((F.col("l_points") <= FEW_POINTS) & (F.col("l_node") != F.col("r_node"))))
    reach, level = _chord(reach_km), 0
    while True:
        gaps = [F.greatest(F.lit(0.0), F.col(f"l_{a}_min") - F.col(f"r_{a}_max"), F.col(f"r_{a}_min") - F.col(f"l_{a}_max")) for a in _AXES]
        spans = [F.greatest(F.col(f"l_{a}_max") - F.col(f"r_{a}_min"), F.col(f"r_{a}_max") - F.col(f"l_{a}_min")) for a in _AXES]
        least, most = (F.sqrt(sum((d * d for d in ds), F.lit(0.0))) for ds in (gaps, spans))
        judged = pairs.where(least <= reach * (1 + _ROUNDING)).select(
            "l_node", "l_cube", "r_node", "r_cube", "r_posts",
            F.when(most <= reach * (1 - _ROUNDING), "near").when(F.col("l_points") * F.col("r_points") <= FEW_PAIRS, "few").otherwise("open").alias("state"),
        )
        judged = scratch.keep(f"{name}-pairs-{level}", judged)

        few = judged.where("state = 'few'").drop("r_posts")
        for side, points in (("l", left), ("r", right)):
            own = points.select("node", _cube(level, reach_km).alias("cube"), "longitude", "latitude", "posts")
            few = few.join(own.select(*[F.col(c).alias(f"{side}_{c}") for c in own.columns]), [f"{side}_node", f"{side}_cube"])
        few = few.where(haversine_km(*[F.col(c) for c in ("l_longitude", "l_latitude", "r_longitude", "r_latitude")]) <= reach_km)
        counts = judged.where("state = 'near'").select(*keys, "r_posts").union(few.select(*keys, "r_posts"))
        found = scratch.keep(f"{name}-found-{level}", counts.union(found).groupBy(*keys).agg(F.sum("r_posts").alias("r_posts")))

        enough = found.where(F.col("r_posts") >= needed).select(*keys)
        unsettled = judged.where("state = 'open'").join(enough, keys, "left_anti")
        if unsettled.isEmpty():
            return enough
        level += 1
        pairs = unsettled.select("l_node", F.col("l_cube").alias("l_of"), "r_node", F.col("r_cube").alias("r_of"))
        pairs = pairs.join(_parts(left, level, reach_km, "l"), ["l_node", "l_of"]).join(_parts(right, level, reach_km, "r"), ["r_node", "r_of"])


def hotspots(posts: DataFrame, dense_posts: int = DENSE_POSTS, reach_km: float = REACH_KM) -> DataFrame:
    """hotspot_id, longitude, latitude and posts of every hotspot.

    `posts` needs id (digits), longitude and latitude; posts without a place on
    the globe are ignored.  Dense posts belong to one hotspot if a chain of
    dense posts joins them, each within reach of the next.  A hotspot has the
    id and the place of its dense post with the least id.
    """
    scratch = Scratch(posts.sparkSession, "hotspots")
    placed = posts.where("longitude BETWEEN -180 AND 180 AND latitude BETWEEN -90 AND 90")
    digits = F.ltrim(F.col("id"), F.lit("0"))
    first = F.min(F.struct(F.length(digits).alias("size"), digits.alias("digits"), "id", "longitude", "latitude"))
    # Posts at one point are handled as one, with their number.
    points = placed.groupBy("longitude", "latitude").agg(F.count("*").alias("posts"), first.alias("first"))
    x, y, z = unit_vector(F.col("longitude"), F.col("latitude"))
    points = points.select("*", x.alias("x"), y.alias("y"), z.alias("z")).withColumn("cube_node", _node(_cube(0, reach_km), reach_km))
    points = scratch.keep("points", points)
    held = points.groupBy("cube_node").agg(F.count("*").alias("cube_points"), F.sum("posts").alias("cube_posts"))
    points = scratch.keep("held-points", points.join(held, "cube_node").withColumn("node", F.col("cube_node")))
    scratch.forget("points")

    full, own = F.col("cube_posts") >= dense_posts, F.struct("longitude", "latitude")
    thin = points.where(~full).withColumn("node", own)
    enough = _within_reach(scratch, "dense", thin, points, ["l_node"], dense_posts, reach_km)
    dense = thin.join(enough.withColumnRenamed("l_node", "node"), "node", "left_semi").withColumn("node", F.col("cube_node"))
    dense = scratch.keep("all-dense", points.where(full).unionByName(dense))

    links = _within_reach(scratch, "links", dense, dense, ["l_node", "r_node"], 1, reach_km)
    cubes = dense.groupBy("node").agg(F.sum("posts").alias("posts"), F.min("first").alias("first"))
    named = cubes.join(components(links), "node", "left").groupBy(F.coalesce("component", "node").alias("hotspot"))
    found = named.agg(F.sum("posts").alias("posts"), F.min("first").alias("first"))
    return found.select(F.col("first.id").alias("hotspot_id"), "first.longitude", "first.latitude", "posts")
