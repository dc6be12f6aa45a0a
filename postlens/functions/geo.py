"""Point and distance expressions.  Points are `[longitude, latitude]`."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0


def first_vertex(box_coordinates: Column) -> Column:
    """First vertex of the first ring of a bounding box (not its centre)."""
    return F.get(F.get(box_coordinates, 0), 0)


def point_or_null(lon: Column, lat: Column) -> Column:
    """`[lon, lat]`, or null when either is null or both are exactly zero.

    Geocoders answer "unknown" with `[0, 0]`, so a geocoded zero point is
    treated as no location.
    """
    return F.when(
        lon.isNotNull() & lat.isNotNull() & ~((lon == 0) & (lat == 0)),
        F.array(lon, lat),
    )


def unit_vector(lon: Column, lat: Column) -> tuple[Column, Column, Column]:
    """Cartesian coordinates of a point on the unit sphere."""
    lam, phi = F.radians(lon), F.radians(lat)
    return (F.cos(phi) * F.cos(lam), F.cos(phi) * F.sin(lam), F.sin(phi))


def haversine_km(lon1: Column, lat1: Column, lon2: Column, lat2: Column) -> Column:
    """Great-circle distance in km on a sphere of radius 6371.0 km."""
    phi1, phi2 = F.radians(lat1), F.radians(lat2)
    dphi = phi2 - phi1
    dlam = F.radians(lon2) - F.radians(lon1)
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(phi1) * F.cos(phi2) * F.pow(F.sin(dlam / 2), 2)
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.least(F.lit(1.0), F.sqrt(a)))
