"""Spatial jobs: nearest gazetteer place and geographic clusters.

Nearest place is an exact nearest-neighbour search done as equi-joins on a
grid in 3-D: points become unit vectors, so straight-line (chord) distance is
monotone in great-circle distance and has no trouble at the poles or the date
line.  A query looks at its own grid cell and the 26 around it; every place
within one cell size is among those candidates, so an answer closer than the
cell size is exact.  Queries without such an answer move on to a grid twice
as coarse, until the cell size covers the whole sphere.  Each level is a
shuffle join on the cell; distinct query points are searched once and the
answer is attached to posts afterwards.
"""

from __future__ import annotations

import math
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.config import new_run_dir
from postlens.functions.geo import haversine_km, unit_vector
from postlens.operators.joins import attach_by_key

# Places per grid cell aimed at by the first level.
PLACES_PER_CELL = 2.0
_NEIGHBOURS = list(product((-1, 0, 1), repeat=3))


def _cells(x, y, z, h: float):
    return [F.floor(c / F.lit(h)).cast("long") for c in (x, y, z)]


def _with_xyz(df: DataFrame, lon: str, lat: str) -> DataFrame:
    x, y, z = unit_vector(F.col(lon), F.col(lat))
    return df.select("*", x.alias("x"), y.alias("y"), z.alias("z"))


def _search_level(queries: DataFrame, places: DataFrame, h: float) -> DataFrame:
    """Best candidate per query among the 27 cells around it at cell size `h`."""
    cx, cy, cz = _cells(F.col("x"), F.col("y"), F.col("z"), h)
    offsets = F.array(*[F.array(*[F.lit(o) for o in off]) for off in _NEIGHBOURS])
    probes = queries.select(
        "qid",
        "qlon",
        "qlat",
        "x",
        "y",
        "z",
        F.explode(
            F.transform(offsets, lambda o: F.struct((cx + o[0]).alias("i"), (cy + o[1]).alias("j"), (cz + o[2]).alias("k")))
        ).alias("cell"),
    ).select("qid", "qlon", "qlat", "x", "y", "z", "cell.i", "cell.j", "cell.k")
    pi, pj, pk = _cells(F.col("px"), F.col("py"), F.col("pz"), h)
    binned = places.select("address_key", "plon", "plat", "px", "py", "pz", pi.alias("i"), pj.alias("j"), pk.alias("k"))
    pairs = probes.join(binned, ["i", "j", "k"])
    dist = haversine_km(F.col("qlon"), F.col("qlat"), F.col("plon"), F.col("plat"))
    chord = F.sqrt(
        F.pow(F.col("x") - F.col("px"), 2) + F.pow(F.col("y") - F.col("py"), 2) + F.pow(F.col("z") - F.col("pz"), 2)
    )
    best = pairs.groupBy("qid").agg(
        F.min_by(F.struct(dist.alias("distance_km"), F.col("address_key"), chord.alias("chord")), F.struct(dist, F.col("address_key"))).alias("b")
    )
    return best.select("qid", "b.distance_km", "b.address_key", "b.chord")


def nearest_place_of_points(points: DataFrame, gazetteer: DataFrame, work: str) -> DataFrame:
    """Nearest gazetteer place of each distinct point (`qid`, `qlon`, `qlat`).

    Returns qid, address_key, distance_km for every point, exactly.
    """
    spark = points.sparkSession
    n_places = gazetteer.count()
    if n_places == 0:
        return points.select("qid", F.lit(None).cast("string").alias("address_key"), F.lit(None).cast("double").alias("distance_km"))
    h = min(2.0, math.sqrt(4 * math.pi * PLACES_PER_CELL / n_places))
    places = _with_xyz(
        gazetteer.select("address_key", F.col("lon").alias("plon"), F.col("lat").alias("plat")), "plon", "plat"
    ).select("address_key", "plon", "plat", F.col("x").alias("px"), F.col("y").alias("py"), F.col("z").alias("pz"))
    pending = _with_xyz(points, "qlon", "qlat")
    answers = []
    level = 0
    while True:
        final = h >= 2.0
        found = _search_level(pending, places, h)
        exact = found if final else found.where(F.col("chord") <= F.lit(h * (1 - 1e-9)))
        path = f"{work}/level-{level}"
        exact.select("qid", "address_key", "distance_km").write.parquet(path)
        answers.append(spark.read.parquet(path))
        if final:
            break
        rest = pending.join(spark.read.parquet(path).select("qid"), "qid", "left_anti")
        rest_path = f"{work}/pending-{level}"
        rest.write.parquet(rest_path)
        pending = spark.read.parquet(rest_path)
        if pending.isEmpty():
            break
        h = min(2.0, h * 2)
        level += 1
    result = answers[0]
    for more in answers[1:]:
        result = result.unionByName(more)
    return result


def nearest_places(current: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Nearest gazetteer place of every post located by point or place box."""
    spark = current.sparkSession
    posts = current.where(
        F.col("method").isin("point", "place") & F.col("longitude").isNotNull() & F.col("latitude").isNotNull()
    ).select("id", "longitude", "latitude")
    loc_key = F.concat_ws(",", F.col("longitude").cast("string"), F.col("latitude").cast("string"))
    keyed = posts.select("*", loc_key.alias("qid"))
    points = keyed.groupBy("qid").agg(
        F.first("longitude").alias("qlon"), F.first("latitude").alias("qlat"), F.count(F.lit(1)).alias("rows")
    )
    work = new_run_dir(spark, "nearest_place")
    points_path = f"{work}/points"
    points.write.parquet(points_path)
    points = spark.read.parquet(points_path)
    nearest = nearest_place_of_points(points.select("qid", "qlon", "qlat"), gazetteer, work)
    per_key = points.select("qid", "rows").join(nearest, "qid", "left")
    attached = attach_by_key(keyed, "qid", per_key, ["id"])
    return attached.select("id", "address_key", "distance_km")


def geo_clusters(current: DataFrame, k: int = 20, seed: int = 7, max_iter: int = 40) -> DataFrame:
    """Group located posts into `k` geographic clusters with k-means.

    Points are clustered as unit vectors, so distance is true proximity on
    the globe.  Posts sharing a point are clustered once, weighted by their
    number (many posts share a place vertex or a town), which gives the same
    clusters as clustering every post.  Each cluster's centre is projected
    back to longitude and latitude.  One row per cluster: cluster,
    center_lon, center_lat, posts; none if no post is located.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import VectorAssembler

    located = current.where(F.col("longitude").isNotNull() & F.col("latitude").isNotNull())
    if located.isEmpty():
        return current.sparkSession.createDataFrame([], "cluster int, center_lon double, center_lat double, posts bigint")
    distinct_points = located.groupBy("longitude", "latitude").agg(F.count(F.lit(1)).cast("double").alias("w"))
    pts = _with_xyz(distinct_points, "longitude", "latitude")
    features = VectorAssembler(inputCols=["x", "y", "z"], outputCol="features").transform(pts)
    model = KMeans(
        k=k, seed=seed, maxIter=max_iter, featuresCol="features", predictionCol="cluster", weightCol="w"
    ).fit(features)
    assigned = model.transform(features)
    agg = assigned.groupBy("cluster").agg(
        F.sum("w").alias("posts"),
        (F.sum(F.col("x") * F.col("w")) / F.sum("w")).alias("mx"),
        (F.sum(F.col("y") * F.col("w")) / F.sum("w")).alias("my"),
        (F.sum(F.col("z") * F.col("w")) / F.sum("w")).alias("mz"),
    )
    return agg.select(
        F.col("cluster").cast("int"),
        F.degrees(F.atan2("my", "mx")).alias("center_lon"),
        F.degrees(F.atan2("mz", F.sqrt(F.col("mx") ** 2 + F.col("my") ** 2))).alias("center_lat"),
        F.col("posts").cast("bigint"),
    )
