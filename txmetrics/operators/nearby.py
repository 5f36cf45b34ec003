"""Spatial join of points to the places within a given radius."""

from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txmetrics.functions import geo
from txmetrics.operators.lookup import prepare_lookup


def join_within_radius(
    points: DataFrame, places: DataFrame, radius_km: float
) -> DataFrame:
    """Left join each point to every place at most `radius_km` away, adding `distance_km`.

    `points` has `latitude` and `longitude`; `places` has `place_latitude` and `place_longitude`.
    Unmatched points are kept with nulls. Coordinates are bucketed into a 3D grid with cells as wide
    as the radius, and each place is replicated to its own cell and the 26 adjacent ones. This gives
    an equi-join that needs no special handling for the poles or the antimeridian.
    """
    point_coords = geo.point_from_columns()
    place_coords = geo.point_from_columns("place_")
    axes = ("_x", "_y", "_z")
    offsets = F.lit([list(offset) for offset in product((-1, 0, 1), repeat=3)])
    cell_cols = {
        axis: F.floor(coord / radius_km) + F.col("_step")[i]
        for i, (axis, coord) in enumerate(zip(axes, geo.to_cartesian_km(place_coords)))
    }
    grid_df = (
        places.withColumn("_step", F.explode(offsets))
        .withColumns(cell_cols)
        .drop("_step")
    )

    same_cell = [
        F.floor(coord / radius_km) == F.col(axis)
        for axis, coord in zip(axes, geo.to_cartesian_km(point_coords))
    ]
    distance = geo.distance_km(point_coords, place_coords)
    return (
        points.join(
            prepare_lookup(grid_df), [*same_cell, distance <= radius_km], "left"
        )
        .withColumn("distance_km", distance)
        .drop(*axes)
    )
