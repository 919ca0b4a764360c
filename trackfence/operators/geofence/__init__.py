"""Test points and lines against project boundaries using joins and built-in Spark expressions."""

from trackfence.operators.geofence.fence import (
    ALLOWED,
    EVICTED,
    HAS_BOUNDARY_ROW,
    Geofence,
)

__all__ = ["ALLOWED", "EVICTED", "HAS_BOUNDARY_ROW", "Geofence"]
