"""The nearest places on a sphere, found through cubes whose size follows the density of places."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabflow.session import checkpointed

EARTH_RADIUS = 6_371_000.0
AT = ["latitude", "longitude"]

_AXES = ["__tabflow_x", "__tabflow_y", "__tabflow_z"]
_SIDE, _REACH, _COUNT = "__tabflow_side", "__tabflow_reach", "__tabflow_count"
# Sides of the cubes in metres; the two largest cubes hold the whole Earth.
_SIDES = [float(1 << n) for n in range(2, 26)]


def metres_between(latitude: Column, longitude: Column, to_latitude: Column, to_longitude: Column) -> Column:
    """Great-circle distance in metres between two points given in degrees."""
    north, east = F.radians(to_latitude - latitude) / 2, F.radians(to_longitude - longitude) / 2
    chord = F.pow(F.sin(north), 2) + F.cos(F.radians(latitude)) * F.cos(F.radians(to_latitude)) * F.pow(F.sin(east), 2)
    return 2 * EARTH_RADIUS * F.asin(F.sqrt(F.least(chord, F.lit(1.0))))


def _in_space(points: DataFrame) -> DataFrame:
    """``points`` with their position in metres, all three coordinates from 0 to the Earth's diameter."""
    north, east = F.radians("latitude"), F.radians("longitude")
    position = [F.cos(north) * F.cos(east), F.cos(north) * F.sin(east), F.sin(north)]
    return points.withColumns({axis: EARTH_RADIUS * (1 + p) for axis, p in zip(_AXES, position)})


def _in_cubes(points: DataFrame, sides: list[float]) -> DataFrame:
    """Each of ``points`` once per side, with the number of its cube on every axis."""
    sized = points.withColumn(_SIDE, F.explode(F.array(*[F.lit(s) for s in sides])))
    return sized.withColumns({axis: F.floor(F.col(axis) / F.col(_SIDE)) for axis in _AXES})


def nearest_places(asked: DataFrame, places: DataFrame, kind: str, ties: list[str], k: int = 5) -> DataFrame:
    """The ``k`` nearest of ``places`` for each distinct point of ``asked`` with the same ``kind``.

    Both have the columns ``kind``, ``latitude`` and ``longitude``, without nulls.  Returns
    ``asked``'s three columns, ``position`` from 1, the columns ``ties`` of the place, and
    ``metres``, rounded down.  Places at equally many metres are taken in order of ``ties``;
    equal rows of ``places`` are one place.

    The smallest cube around a point that holds ``k`` places bounds how far its nearest ones
    can be, so only cubes within that reach are searched: small ones in a dense town, large
    ones in the country.  Of the places at one spot only the first ``k`` can ever be taken.
    """
    where = [kind, *AT]
    at_spot = Window.partitionBy(*where).orderBy(*ties)
    first = places.select(*where, *ties).distinct().withColumn(_COUNT, F.row_number().over(at_spot)).where(F.col(_COUNT) <= k).drop(_COUNT)
    offered = checkpointed(_in_space(first))
    points = _in_space(asked.select(*where).distinct())

    cube = [kind, _SIDE, *_AXES]
    filled = _in_cubes(offered, _SIDES[:-1]).groupBy(*cube).agg(F.count(F.lit(1)).alias(_COUNT)).where(F.col(_COUNT) >= k)
    around = _in_cubes(points, _SIDES[:-1]).join(filled, cube).groupBy(*where).agg(F.min(_SIDE).alias(_SIDE))
    side = F.coalesce(_SIDE, F.lit(_SIDES[-2]))
    diagonal = F.least(side * math.sqrt(3), F.lit(2 * EARTH_RADIUS))
    # Two metres more, as distances that differ by less than one count as equal.
    reach = 2 * EARTH_RADIUS * F.asin(diagonal / (2 * EARTH_RADIUS)) + 2
    reaching = checkpointed(points.join(around, where, "left").withColumns({_REACH: reach, _SIDE: side * 2}))

    searched = reaching
    for axis in _AXES:
        ends = [F.floor((F.col(axis) + sign * F.col(_REACH)) / F.col(_SIDE)) for sign in (-1, 1)]
        searched = searched.withColumn(axis, F.explode(F.sequence(*ends)))
    # At most one value per size of cube.
    used = [r[_SIDE] for r in reaching.select(_SIDE).distinct().collect()]
    found = _in_cubes(offered.withColumnsRenamed({c: f"__tabflow_{c}" for c in AT}), used or _SIDES[:1])
    metres = F.floor(metres_between(*[F.col(c) for c in AT], *[F.col(f"__tabflow_{c}") for c in AT]))
    near = searched.join(found, cube).select(*where, *ties, metres.alias("metres"), _REACH).where(F.col("metres") <= F.col(_REACH))
    nearest = Window.partitionBy(*where).orderBy("metres", *ties)
    ranked = near.withColumn("position", F.row_number().over(nearest)).where(F.col("position") <= k)
    return ranked.select(*where, "position", *ties, "metres")
