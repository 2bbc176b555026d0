"""Distances between cell centres and points."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Kilometres per degree that the planar metric applies to both axes.
KM_PER_DEGREE = 111.139
# Sphere radius, in kilometres, of the great-circle metric.
EARTH_RADIUS_KM = 6371.0

PLANAR = "planar"
HAVERSINE = "haversine"


def planar_degrees(ax: Column, ay: Column, bx: Column, by: Column) -> Column:
    """Euclidean distance in degrees, longitude and latitude counted alike."""
    dx = ax - bx
    dy = ay - by
    return F.sqrt(dx * dx + dy * dy)


def planar_km(ax: Column, ay: Column, bx: Column, by: Column) -> Column:
    """Planar distance converted with one factor for both axes."""
    return planar_degrees(ax, ay, bx, by) * F.lit(KM_PER_DEGREE)


def haversine_km(lon1: Column, lat1: Column, lon2: Column, lat2: Column) -> Column:
    """Great-circle distance between two (longitude, latitude) points in km."""
    p1 = F.radians(lat1)
    p2 = F.radians(lat2)
    dphi = F.radians(lat2 - lat1)
    dlmb = F.radians(lon2 - lon1)
    h = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.sqrt(F.least(F.lit(1.0), h)))


def distance_km(ax: Column, ay: Column, bx: Column, by: Column, metric: str = PLANAR) -> Column:
    """Distance in kilometres between (ax, ay) and (bx, by) by the metric."""
    if metric == PLANAR:
        return planar_km(ax, ay, bx, by)
    if metric == HAVERSINE:
        return haversine_km(ax, ay, bx, by)
    raise ValueError(f"unknown metric {metric!r}; use 'planar' or 'haversine'")


def km_to_degree_box(max_km: float, metric: str, max_abs_lat: float) -> tuple[float, float]:
    """Half-widths (longitude, latitude) in degrees of a box that holds every
    point within ``max_km`` of its centre under the metric."""
    if metric == PLANAR:
        d = max_km / KM_PER_DEGREE
        return d, d
    if metric == HAVERSINE:
        dlat = math.degrees(max_km / EARTH_RADIUS_KM)
        cos_lat = math.cos(math.radians(min(89.0, max_abs_lat + dlat)))
        return dlat / cos_lat, dlat
    raise ValueError(f"unknown metric {metric!r}; use 'planar' or 'haversine'")
