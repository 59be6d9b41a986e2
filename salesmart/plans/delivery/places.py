"""Aggregate the large, noisy geolocation table into zip centroids, city names and zones."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    floor,
    min_by,
    struct,
    when,
)

from salesmart.functions.columns import row_count
from salesmart.functions.geo import is_valid_coordinate
from salesmart.functions.text import normalize_text
from salesmart.operators.components import connected_components
from salesmart.operators.joins import skew_join
from salesmart.operators.percentiles import exact_percentiles, median
from salesmart.sources.scratch import materialize
from salesmart.sources.staging import Staging


def _read_geolocation(staging: Staging) -> DataFrame:
    """Read the geolocation table and strip the ``geolocation_`` prefix from its column names."""
    df = staging.typed("geolocation")
    return df.toDF(*(name.removeprefix("geolocation_") for name in df.columns))


def build_zip_centroids(staging: Staging) -> DataFrame:
    """Compute the count and median ``lat`` and ``lng`` of distinct points per zip prefix."""
    valid_locations = _read_geolocation(staging).where(
        col("zip_code_prefix").isNotNull() & is_valid_coordinate("lat", "lng")
    )
    points = valid_locations.select("zip_code_prefix", "lat", "lng").distinct()
    centroids = exact_percentiles(
        points, ["zip_code_prefix"], lat=median("lat"), lng=median("lng")
    )
    return centroids.withColumnRenamed("rows", "points")


def with_position(df: DataFrame, centroids: DataFrame, party: str) -> DataFrame:
    """Add ``<party>_position``: the centroid of ``<party>_zip_code_prefix``, null if unmatched."""
    join_key = f"{party}_zip_code_prefix"
    positions = centroids.select(
        col("zip_code_prefix").alias(join_key),
        struct("lat", "lng").alias(f"{party}_position"),
    )
    return skew_join(df, positions, join_key, "left")


def zip_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each zip prefix's median position, robust to swapped or sign-flipped coordinates."""
    return build_zip_centroids(Staging(spark, data_dir))


def zip_city_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select a canonical city name for each zip prefix.

    Spellings that differ only in case, accents and spacing are grouped under one ``city_key``.
    The most frequent key is returned with its most frequent spelling and its ``share`` of the
    prefix's rows.
    """

    def most_frequent(value_col: str, *extra_cols: str) -> Column:
        return F.min(
            struct((-col("rows")).alias("negated_rows"), value_col, *extra_cols)
        )

    locations = _read_geolocation(Staging(spark, data_dir)).where(
        "zip_code_prefix IS NOT NULL AND city IS NOT NULL"
    )
    spelling_counts = locations.groupBy("zip_code_prefix", "city").agg(
        row_count().alias("rows")
    )
    city_counts = (
        spelling_counts.withColumn("city_key", normalize_text("city"))
        .groupBy("zip_code_prefix", "city_key")
        .agg(
            # Drop blank names after aggregating; an earlier filter would normalize each name twice.
            F.sum(when(col("city_key") != "", col("rows"))).alias("rows"),
            most_frequent("city")["city"].alias("city_name"),
            row_count().alias("spellings"),
        )
        .where("rows > 0")
    )
    top_cities = city_counts.groupBy("zip_code_prefix").agg(
        most_frequent("city_key", "city_name", "spellings").alias("winner"),
        F.sum("rows").alias("rows"),
    )
    return top_cities.selectExpr(
        "zip_code_prefix",
        "winner.city_key",
        "winner.city_name",
        "winner.spellings",
        "-winner.negated_rows / rows AS share",
    )


def delivery_zones(
    spark: SparkSession, data_dir: str, cells_per_degree: int = 32, min_points: int = 2
) -> DataFrame:
    """Cluster dense grid cells into contiguous delivery zones.

    A cell is dense if it has at least ``min_points`` distinct positions. Dense cells that share
    an edge or corner belong to the same zone. A zone is identified by its southernmost, then
    westernmost, cell.
    """
    valid_locations = _read_geolocation(Staging(spark, data_dir)).where(
        is_valid_coordinate("lat", "lng")
    )
    cells = (
        valid_locations.select("lat", "lng")
        .distinct()
        .groupBy(
            floor(col("lat") * cells_per_degree).cast("int").alias("cell_y"),
            floor(col("lng") * cells_per_degree).cast("int").alias("cell_x"),
        )
        .agg(row_count().alias("points"))
    )
    # Cell IDs are row-major, with padding so that neighbour offsets do not wrap across grid rows.
    row_length = 360 * cells_per_degree + 3
    cell_id = col("cell_y").cast("long") * row_length + col("cell_x")
    dense_cells = materialize(
        cells.where(col("points") >= min_points).withColumn("node", cell_id)
    )

    east_north_offsets = (1, row_length - 1, row_length, row_length + 1)
    neighbours = explode(
        array(*(col("node") + offset for offset in east_north_offsets))
    )
    candidate_edges = dense_cells.select(
        col("node").alias("cell"), neighbours.alias("node")
    )
    edges = candidate_edges.join(dense_cells, "node", "left_semi")

    zoned_cells = dense_cells.join(connected_components(edges), "node", "left")
    zoned_cells = zoned_cells.withColumn("component", coalesce("component", "node"))
    zones = zoned_cells.groupBy("component").agg(
        min_by("cell_y", "node").alias("zone_y"),
        min_by("cell_x", "node").alias("zone_x"),
        row_count().alias("zone_cells"),
        F.sum("points").alias("zone_points"),
    )
    return skew_join(zoned_cells, zones, "component").drop("component", "node")
