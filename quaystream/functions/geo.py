"""Great-circle distance between two positions given in degrees."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def haversine_m(lat1: Column, lon1: Column, lat2: Column, lon2: Column, radius_m: float = 6_371_000.0) -> Column:
    """Haversine distance in metres.

    The deltas are taken in degrees and then converted, and ``a`` is clamped to
    [0, 1] so rounding error near antipodes cannot produce NaN.
    """
    phi1 = F.radians(lat1)
    phi2 = F.radians(lat2)
    dphi = F.radians(lat2 - lat1)
    dlam = F.radians(lon2 - lon1)
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(phi1) * F.cos(phi2) * F.pow(F.sin(dlam / 2), 2)
    a = F.least(F.greatest(a, F.lit(0.0)), F.lit(1.0))
    return F.lit(radius_m) * 2 * F.atan2(F.sqrt(a), F.sqrt(1 - a))
