"""Where zip prefixes lie, distances between them, and the nearest of many places."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlake.operators.ranking import medians
from orderlake.session import checkpoint_dir

EARTH_KM = 6371.0

# Side of a cell of the finest grid in earth radii (about 13 km), how much wider the cells of each
# next grid are, and how many grids it takes until neighbouring cells span the earth.
CELL, WIDER, GRIDS = 0.002, 4, 6


def padded_prefix(prefix: str) -> Column:
    """A zip prefix with the leading zeros that it may have lost."""
    return F.when(F.length(prefix) < 5, F.lpad(prefix, 5, "0")).otherwise(F.col(prefix))


def locate_prefixes(geolocation: DataFrame) -> DataFrame:
    """Columns prefix, lat, lng: each padded prefix at the median of its distinct finite points."""
    finite = lambda c: F.abs(c) < float("inf")  # also false for NaN, which Spark takes as the largest value
    points = geolocation.select(padded_prefix("geolocation_zip_code_prefix").alias("prefix"), F.col("geolocation_lat").alias("lat"),
                                F.col("geolocation_lng").alias("lng"))
    points = points.filter(F.col("prefix").isNotNull() & finite("lat") & finite("lng")).distinct()
    return medians(points, "prefix", "lat").join(medians(points, "prefix", "lng"), "prefix")


def distance_km(lat: str, lng: str, other_lat: str, other_lng: str) -> Column:
    """Great-circle distance between two points given in degrees."""
    half = lambda a, b: F.pow(F.sin(F.radians(F.col(b) - F.col(a)) / 2), 2)
    bend = half(lat, other_lat) + F.cos(F.radians(lat)) * F.cos(F.radians(other_lat)) * half(lng, other_lng)
    # Rounding can take it just above 1.  (least() would turn an unknown place into 1.)
    return 2 * EARTH_KM * F.asin(F.sqrt(F.when(bend > 1, 1.0).otherwise(bend)))


def _with_position(df: DataFrame) -> DataFrame:
    """Adds x, y, z: the point on a sphere of radius 1, where near points are near in every coordinate."""
    lat, lng = F.radians("lat"), F.radians("lng")
    return df.withColumns({"x": F.cos(lat) * F.cos(lng), "y": F.cos(lat) * F.sin(lng), "z": F.sin(lat)})


def nearest(places: DataFrame, others: DataFrame, count: int) -> DataFrame:
    """The ``count`` nearest others of every place: place, rank, other, distance_km.

    places (place, lat, lng) and others (other, lat, lng) lie anywhere on earth; equally near
    others are ranked by ``other``.  A place first looks into the cells around its own.  If fewer
    than ``count`` others lie within a cell's width, which those cells cover in full, it looks into
    the wider cells of the next grid; neighbouring cells of the last one span the earth.  So only
    places in empty regions ever meet others from afar.
    """
    checkpoint_dir(places.sparkSession)
    # Others at one point are equally far from everywhere, so only the first few of them can count.
    same = Window.partitionBy("lat", "lng").orderBy("other")
    others = _with_position(others.withColumn("_n", F.row_number().over(same)).filter(F.col("_n") <= count).drop("_n")
                            .withColumnsRenamed({"lat": "other_lat", "lng": "other_lng"})
                            .withColumns({"lat": F.col("other_lat"), "lng": F.col("other_lng")})).drop("lat", "lng").checkpoint()
    waiting, found = _with_position(places).checkpoint(), None
    by_distance = Window.partitionBy("place").orderBy("distance_km", "other")
    for grid in range(GRIDS):
        width = CELL * WIDER ** grid
        cell = lambda c: F.floor(F.col(c) / width)
        around = lambda c: F.explode(F.array(*(cell(c) + step for step in (-1, 0, 1))))
        asked = waiting.select("place", "lat", "lng", "x", "y", "z", around("x").alias("i")).select("*", around("y").alias("j")).select(
            "*", around("z").alias("k")).withColumnsRenamed({"x": "px", "y": "py", "z": "pz"})
        pairs = asked.join(others.withColumns({"i": cell("x"), "j": cell("y"), "k": cell("z")}), ["i", "j", "k"])
        straight = F.sqrt(sum(F.pow(F.col(f"p{c}") - F.col(c), 2) for c in "xyz"))
        ranked = (pairs.select("place", "other", distance_km("lat", "lng", "other_lat", "other_lng").alias("distance_km"),
                               straight.alias("straight"))
                  .withColumn("rank", F.row_number().over(by_distance)).filter(F.col("rank") <= count))
        last = grid == GRIDS - 1
        sure = ranked.groupBy("place").agg(F.count_if(F.col("straight") < width * (1 - 1e-9)).alias("n")).filter(F.col("n") == count)
        settled = (ranked if last else ranked.join(sure, "place", "left_semi")).drop("straight").checkpoint()
        found = settled if found is None else found.unionByName(settled)
        waiting = waiting.join(settled, "place", "left_anti").checkpoint()
    return found.select("place", "rank", "other", "distance_km")
