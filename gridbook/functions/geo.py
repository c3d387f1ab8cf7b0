"""Geospatial helpers for coordinate conversion and great-circle distance."""

from pyspark.sql import DataFrame

EARTH_RADIUS_M = 6_371_000
HAS_VALID_COORDINATES = "longitude BETWEEN -180 AND 180 AND latitude BETWEEN -90 AND 90"


def with_cartesian_coordinates(df: DataFrame) -> DataFrame:
    """Filter to rows with valid coordinates and add Earth-centred ``x``, ``y`` and ``z`` columns in metres.

    A grid over these axes has a uniform cell size and no discontinuity at the poles or the antimeridian.
    """
    return df.where(HAS_VALID_COORDINATES).selectExpr(
        "*",
        f"{EARTH_RADIUS_M} * cos(radians(latitude)) * cos(radians(longitude)) AS x",
        f"{EARTH_RADIUS_M} * cos(radians(latitude)) * sin(radians(longitude)) AS y",
        f"{EARTH_RADIUS_M} * sin(radians(latitude)) AS z",
    )


def distance(left: str, right: str) -> str:
    """Build SQL for the haversine distance in metres between two rows. Equal coordinates give exactly 0."""

    def build_haversine_sql(column: str) -> str:
        return f"pow(sin(radians(CAST({right}.{column} AS double) - CAST({left}.{column} AS double)) / 2), 2)"

    cos_lat_product = f"cos(radians(CAST({left}.latitude AS double))) * cos(radians(CAST({right}.latitude AS double)))"
    haversine_sum = f"{build_haversine_sql('latitude')} + {cos_lat_product} * {build_haversine_sql('longitude')}"
    return f"2 * {EARTH_RADIUS_M} * asin(sqrt(least(1, {haversine_sum})))"
