"""Geospatial distance functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from martwright.functions.arguments import ColumnOrName, as_column, require_choice

# The earth's radius in miles, and the length of a mile in each supported unit.
EARTH_RADIUS_MILES = 3961
UNITS_PER_MILE = {"mi": 1.0, "km": 1.60934}


def haversine_distance(
    from_lat: ColumnOrName,
    from_lon: ColumnOrName,
    to_lat: ColumnOrName,
    to_lon: ColumnOrName,
    unit: str = "mi",
) -> Column:
    """Return the great-circle distance between points given in degrees; null if a coordinate is null or not finite."""
    require_choice("unit", unit, UNITS_PER_MILE)
    from_lat, from_lon, to_lat, to_lon = (
        as_column(c).cast("double") for c in (from_lat, from_lon, to_lat, to_lon)
    )
    cos_lat_product = F.cos(F.radians(from_lat)) * F.cos(F.radians(to_lat))
    haversine = _haversine(to_lat - from_lat) + cos_lat_product * _haversine(
        to_lon - from_lon
    )
    # Clamp `haversine`: rounding can push it just outside [0, 1], where sqrt or asin is undefined.
    central_angle = 2 * F.asin(
        F.sqrt(F.least(F.greatest(haversine, F.lit(0.0)), F.lit(1.0)))
    )
    # Multiplying by zero gives 0 for finite numbers only, and is much cheaper than testing `haversine`.
    is_finite = from_lat * 0 + from_lon * 0 + to_lat * 0 + to_lon * 0 == 0
    return F.when(is_finite, central_angle * EARTH_RADIUS_MILES) * UNITS_PER_MILE[unit]


def _haversine(degrees: Column) -> Column:
    return F.pow(F.sin(F.radians(degrees / 2)), 2)
