"""Location enrichment and spatial clustering of payments."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txmetrics import scratch
from txmetrics.functions import geo, money, text
from txmetrics.operators.components import with_component
from txmetrics.operators.lookup import prepare_lookup
from txmetrics.operators.nearby import join_within_radius

CELLS_PER_DEGREE = 128


def _normalise_places(places: DataFrame) -> DataFrame:
    """Normalise places, drop unnamed ones and prefix columns to avoid collisions in joins."""
    return places.select(
        "place_id",
        *(text.normalise(name).alias(f"place_{name}") for name in ("city", "country")),
        *(F.col(name).alias(f"place_{name}") for name in ("latitude", "longitude")),
    ).filter(text.all_non_empty("place_city"))


def look_up_countries(transactions: DataFrame, places: DataFrame) -> DataFrame:
    """Look up each transaction's place and country by city name, choosing the nearest match.

    Places with an unknown distance rank last, and ties are broken by the lowest `place_id`.
    """
    tx_point = geo.point_from_columns()
    place_point = geo.point_from_columns("place_")
    distance = F.when(
        geo.is_valid_point(tx_point) & geo.is_valid_point(place_point),
        geo.distance_km(tx_point, place_point),
    )
    nearest = F.min(
        F.struct(distance.otherwise(float("inf")), "place_id", "place_country")
    )
    candidates = prepare_lookup(
        _normalise_places(places).filter(text.all_non_empty("place_country"))
    )
    return (
        transactions.join(candidates, F.col("city") == F.col("place_city"), "left")
        .groupBy("transaction_id", "city", "latitude", "longitude")
        .agg(
            nearest["place_id"].alias("place_id"),
            F.coalesce(nearest["place_country"], F.lit(geo.UNKNOWN_COUNTRY)).alias(
                "country"
            ),
        )
        .drop("latitude", "longitude")
    )


def impute_missing_cities(
    transactions: DataFrame, places: DataFrame, radius_km: float = 50.0
) -> DataFrame:
    """Find the nearest place within `radius_km` for transactions with coordinates but no city."""
    missing_city = transactions.filter(
        ~text.all_non_empty("city") & geo.is_valid_point(geo.point_from_columns())
    )
    candidates = _normalise_places(places).filter(
        geo.is_valid_point(geo.point_from_columns("place_"))
    )
    nearest = F.min(
        F.struct("distance_km", "place_id", F.col("place_city").alias("city"))
    )
    return (
        join_within_radius(missing_city, candidates, radius_km)
        .groupBy("transaction_id")
        .agg(
            *(nearest[name].alias(name) for name in ("place_id", "city", "distance_km"))
        )
    )


def find_hotspots(payments: DataFrame, min_payments: int = 5) -> DataFrame:
    """Cluster adjacent grid cells with at least `min_payments` each, keyed by their lowest cell."""
    # Cell IDs are row-major. Rows are padded beyond the longitude range to prevent wraparound.
    row_width = 2 * 360 * CELLS_PER_DEGREE
    dense_cells = scratch.checkpoint(
        payments.filter(geo.is_valid_point(geo.point_from_columns()))
        .groupBy(
            F.floor(F.col("latitude") * CELLS_PER_DEGREE).cast("int").alias("cell_lat"),
            F.floor(F.col("longitude") * CELLS_PER_DEGREE)
            .cast("int")
            .alias("cell_lon"),
        )
        .agg(F.count("*").alias("rows"), money.sum_cents().alias("cents"))
        .filter(F.col("rows") >= min_payments)
        .withColumn(
            "cell", F.col("cell_lat").cast("bigint") * row_width + F.col("cell_lon")
        )
    )
    forward_offsets = F.lit([1, row_width - 1, row_width, row_width + 1])
    edges = (
        dense_cells.select(
            F.col("cell").alias("a"), F.explode(forward_offsets).alias("step")
        )
        .withColumn("b", F.col("a") + F.col("step"))
        .join(dense_cells.select(F.col("cell").alias("b")), "b", "left_semi")
    )
    min_cell = F.min(F.struct("cell_lat", "cell_lon"))
    return (
        with_component(dense_cells, "cell", edges)
        .groupBy("component")
        .agg(
            min_cell["cell_lat"].alias("cell_lat"),
            min_cell["cell_lon"].alias("cell_lon"),
            F.count("*").alias("cells"),
            F.sum("rows").alias("transactions"),
            money.from_cents(F.sum("cents")).alias("total"),
        )
        .drop("component")
    )
