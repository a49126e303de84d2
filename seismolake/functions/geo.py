"""Coordinate rounding shared by both sides of the location join, and distances on a sphere."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

COORD_PRECISION = 2
EARTH_RADIUS_KM = 6371.0


def round_coord(x: Column, precision: int = COORD_PRECISION) -> Column:
    """Round half away from zero on the decimal value as written (1.005 -> 1.01, -0.125 -> -0.13).

    Spark's ``round`` on a double goes through the shortest decimal text of the
    value, so ties on 3- and 4-decimal coordinates resolve as written.
    """
    return F.round(x, precision)


def on_sphere(longitude: Column, latitude: Column) -> list[Column]:
    """Place as ``x, y, z`` in km from the centre of the earth.

    Two places are never further apart along any of the three than over ground,
    at the poles and across the 180-degree meridian too.
    """
    lon, lat = F.radians(longitude), F.radians(latitude)
    return [EARTH_RADIUS_KM * F.cos(lat) * F.cos(lon), EARTH_RADIUS_KM * F.cos(lat) * F.sin(lon), EARTH_RADIUS_KM * F.sin(lat)]


def great_circle_km(longitude_a: Column, latitude_a: Column, longitude_b: Column, latitude_b: Column) -> Column:
    """Distance over ground between two places, by the haversine formula."""
    half_lat = F.sin(F.radians(latitude_b - latitude_a) / 2)
    half_lon = F.sin(F.radians(longitude_b - longitude_a) / 2)
    share = half_lat * half_lat + F.cos(F.radians(latitude_a)) * F.cos(F.radians(latitude_b)) * half_lon * half_lon
    return 2 * EARTH_RADIUS_KM * F.asin(F.least(F.lit(1.0), F.sqrt(share)))
