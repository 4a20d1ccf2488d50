"""Places near other places on the globe, without comparing all with all.

A place is a point of the unit sphere, and space is cut into cubic cells on several
levels, each half as wide as the level above.  Points within one cell width of each
other are in the same cell or in neighbouring ones, so an equi-join on the cell finds
them.  Distances are great-circle distances on a sphere of 6371 km radius.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

EARTH_KM = 6371.0
# The cells of the deepest level are about 1.5 km wide; those of level 0 span half the globe.
LEVELS = 14
CELL = ["__level", "__x", "__y", "__z"]


def distance_km(lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column) -> Column:
    """Great-circle distance of two positions given in degrees, exactly 0 for equal ones."""
    half_lat, half_lon = F.radians(lat_b - lat_a) / 2, F.radians(lon_b - lon_a) / 2
    h = F.sin(half_lat) * F.sin(half_lat) + F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b)) * F.sin(half_lon) * F.sin(half_lon)
    return 2 * EARTH_KM * F.asin(F.sqrt(F.least(h, F.lit(1.0))))


def _cells(df: DataFrame, levels: Column, around: int = 0) -> DataFrame:
    """Each row once for its cell on each of ``levels``, and for the cells ``around`` that one."""
    lat, lon = F.radians("latitude"), F.radians("longitude")
    axes = {"__x": F.cos(lat) * F.cos(lon), "__y": F.cos(lat) * F.sin(lon), "__z": F.sin(lat)}
    out = df.withColumn("__level", F.explode(levels))
    for name, position in axes.items():
        place = F.floor(position * F.pow(F.lit(2.0), F.col("__level") - 1))
        out = out.withColumn(name, F.explode(F.sequence(place - around, place + around)) if around else place)
    return out


def nearest(points: DataFrame, places: DataFrame, k: int, others_only: bool = False) -> DataFrame:
    """The ``k`` places nearest to each point (all if fewer): ``id``, ``place``, ``km``, ``rank`` from 1 and further columns of ``places``.

    Both frames have ``id`` (once each), ``latitude`` and ``longitude``.  Places at the
    same distance, to the millimetre, are ranked by id.  With ``others_only`` a place
    isn't near the point with its own id.

    A point is looked up on the level above the deepest one whose own cell holds more
    than ``k`` places: those are at most one cell width of the level above away, so no
    nearer place can lie outside the neighbouring cells.
    """
    every = F.sequence(F.lit(0), F.lit(LEVELS - 1))
    placed = _cells(places.withColumnRenamed("id", "place"), every)
    full = placed.groupBy(*CELL).count().where(F.col("count") > k).select(*CELL, F.lit(True).alias("__full"))
    known = points.select("id", "latitude", "longitude")
    deepest = _cells(known, every).join(full, CELL, "left").groupBy("id", "latitude", "longitude").agg(F.max(F.when(F.col("__full"), F.col("__level"))).alias("deepest"))
    searched = _cells(deepest, F.array(F.greatest(F.coalesce("deepest", F.lit(0)) - 1, F.lit(0))), around=1)
    searched = searched.select("id", F.col("latitude").alias("__lat"), F.col("longitude").alias("__lon"), *CELL)
    pairs = searched.join(placed, CELL)
    if others_only:
        pairs = pairs.where(F.col("id") != F.col("place"))
    pairs = pairs.withColumn("km", distance_km(F.col("__lat"), F.col("__lon"), F.col("latitude"), F.col("longitude")))
    order = Window.partitionBy("id").orderBy(F.round("km", 6), "place")
    carried = [c for c in places.columns if c not in ("id", "latitude", "longitude")]
    return pairs.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("id", "place", "km", "rank", *carried)


def within_reach(places: DataFrame, reach_km: float) -> DataFrame:
    """All pairs of different places at most ``reach_km`` apart, in both orders: ``id``, ``place`` and ``km``."""
    chord = 2 * math.sin(min(reach_km / EARTH_KM, math.pi) / 2)
    level = LEVELS - 1 if chord <= 0 else max(0, min(LEVELS - 1, math.floor(1 - math.log2(chord))))
    here = _cells(places.select("id", "latitude", "longitude"), F.array(F.lit(level)), around=1)
    there = _cells(places.select(F.col("id").alias("place"), F.col("latitude"), F.col("longitude")), F.array(F.lit(level)))
    pairs = here.withColumnsRenamed({"latitude": "__lat", "longitude": "__lon"}).join(there, CELL).where(F.col("id") != F.col("place"))
    km = distance_km(F.col("__lat"), F.col("__lon"), F.col("latitude"), F.col("longitude"))
    return pairs.select("id", "place", km.alias("km")).where(F.col("km") <= reach_km)
