"""Longitude/latitude bounding boxes as Spark SQL expression strings."""

from __future__ import annotations

from typing import NamedTuple

from trackfence.functions.sphere import EARTH_RADIUS_M, Position
from trackfence.operators.geofence.surfaces import Surface

# Bounding box padding in degrees, to allow for floating-point error in computed positions.
PADDING = 1e-12


class BoundingBox(NamedTuple):
    """The longitude and latitude bounds of a geometry."""

    west: str
    east: str
    south: str
    north: str

    @classmethod
    def of(cls, struct: str) -> BoundingBox:
        return cls(*(f"{struct}.{field}" for field in cls._fields))

    def columns(self) -> list[str]:
        return [f"{value} AS {field}" for field, value in self._asdict().items()]

    def overlaps(self, other: BoundingBox) -> str:
        return (
            f"{self.west} <= {other.east} AND {self.east} >= {other.west}"
            f" AND {self.south} <= {other.north} AND {self.north} >= {other.south}"
        )

    def with_bulge(self) -> BoundingBox:
        """Expand the box to cover great-circle arcs between its points, which curve towards the nearer pole."""
        lat_margin = f"pow({self.east} - {self.west}, 2) * {1 / 360}D"
        return self._replace(
            south=f"({self.south} - IF({self.south} < 0, {lat_margin}, 0) - {PADDING})",
            north=f"({self.north} + IF({self.north} > 0, {lat_margin}, 0) + {PADDING})",
        )

    def all_around_if(self, condition: str) -> BoundingBox:
        """Cover all longitudes if ``condition`` holds, for geometries whose longitude range isn't a single interval."""
        return self._replace(
            west=f"IF({condition}, -540D, {self.west})",
            east=f"IF({condition}, 540D, {self.east})",
        )


def line_bounding_box(coords: str, surface: Surface) -> BoundingBox:
    """Return the bounding box of a line."""
    min_lon = f"array_min({coords}.lon)"
    max_lon = f"array_max({coords}.lon)"
    west = surface.longitude(min_lon)
    east = surface.longitude(max_lon)
    vertex_bbox = BoundingBox(
        west, east, f"array_min({coords}.lat)", f"array_max({coords}.lat)"
    )
    return vertex_bbox.with_bulge().all_around_if(
        f"{max_lon} - {min_lon} >= 180 OR {east} < {west}"
    )


def circle_bounding_box(centre: Position, radius_m: str) -> BoundingBox:
    """Return the bounding box of all points within ``radius_m`` of ``centre`` on the sphere."""
    angular_radius = f"(CAST({radius_m} AS DOUBLE) / {EARTH_RADIUS_M}D)"
    lat_delta = f"degrees({angular_radius})"
    lon_delta = (
        f"degrees(asin(least(1D, sin({angular_radius}) / cos(radians({centre.lat})))))"
    )
    lon, lat = centre
    bbox = BoundingBox(
        f"({lon} - {lon_delta})",
        f"({lon} + {lon_delta})",
        f"({lat} - {lat_delta})",
        f"({lat} + {lat_delta})",
    )
    return bbox.all_around_if(
        f"abs({lat}) + {lat_delta} >= 90 OR abs({lon}) + {lon_delta} > 180"
    )
