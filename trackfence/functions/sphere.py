"""Spherical geometry formulas as Spark SQL strings.

Arguments and results are SQL expressions, so the formulas can be nested inside the lambdas of
higher-order functions. Angles are in degrees, and coordinates are in (longitude, latitude) order.
"""

from __future__ import annotations

from typing import NamedTuple

EARTH_RADIUS_M = 6371008.8


class Position(NamedTuple):
    """A longitude/latitude pair of SQL expressions."""

    lon: str
    lat: str

    @classmethod
    def of(cls, struct: str) -> Position:
        return cls(f"{struct}.lon", f"{struct}.lat")

    def struct(self) -> str:
        return f"named_struct('lon', {self.lon}, 'lat', {self.lat})"

    def columns(self) -> list[str]:
        return [f"{self.lon} AS lon", f"{self.lat} AS lat"]


class Vector(NamedTuple):
    """An Earth-centred Cartesian vector whose z axis points north."""

    x: str
    y: str
    z: str

    @classmethod
    def of(cls, struct: str) -> Vector:
        return cls(f"{struct}.x", f"{struct}.y", f"{struct}.z")

    def struct(self) -> str:
        return f"named_struct('x', {self.x}, 'y', {self.y}, 'z', {self.z})"

    def columns(self) -> list[str]:
        return [f"{self.x} AS x", f"{self.y} AS y", f"{self.z} AS z"]

    def dot(self, other: Vector) -> str:
        return f"({self.x} * {other.x} + {self.y} * {other.y} + {self.z} * {other.z})"

    def cross(self, other: Vector) -> Vector:
        return Vector(
            f"({self.y} * {other.z} - {self.z} * {other.y})",
            f"({self.z} * {other.x} - {self.x} * {other.z})",
            f"({self.x} * {other.y} - {self.y} * {other.x})",
        )

    def minus(self, other: Vector) -> Vector:
        return Vector(*(f"({left} - {right})" for left, right in zip(self, other)))

    def towards(self, other: Vector, fraction: str) -> Vector:
        """Linearly interpolate by ``fraction`` along the chord to ``other``."""
        return Vector(
            *(
                f"({start} + {fraction} * ({end} - {start}))"
                for start, end in zip(self, other)
            )
        )

    def norm(self) -> str:
        return f"sqrt(pow({self.x}, 2) + pow({self.y}, 2) + pow({self.z}, 2))"


def unit_vector(position: Position) -> Vector:
    """Convert a position to a unit vector."""
    lon = f"radians({position.lon})"
    lat = f"radians({position.lat})"
    return Vector(
        f"(cos({lat}) * cos({lon}))", f"(cos({lat}) * sin({lon}))", f"sin({lat})"
    )


def vector_to_position(vector: Vector) -> Position:
    """Convert a vector to a position. The vector does not need to be normalized."""
    x, y, z = vector
    return Position(
        f"degrees(atan2({y}, {x}))", f"degrees(atan2({z}, hypot({x}, {y})))"
    )


def longitude_delta(from_lon: str, to_lon: str) -> str:
    """Return the shortest signed longitude difference, in the range -180 to 180."""
    delta = f"({to_lon} - {from_lon})"
    return f"IF(abs({delta}) > 180, {delta} - 360 * sign({delta}), {delta})"


def distance_m(a: Position, b: Position) -> str:
    """Return the great-circle distance in metres, or null if either position is null."""
    haversine = (
        f"pow(sin(radians({b.lat} - {a.lat}) / 2), 2)"
        f" + cos(radians({a.lat})) * cos(radians({b.lat})) * pow(sin(radians({b.lon} - {a.lon}) / 2), 2)"
    )
    # Rounding error can push the haversine of antipodal points above 1, where asin returns NaN.
    return f"({2 * EARTH_RADIUS_M}D * nanvl(asin(sqrt({haversine})), pi() / 2))"


def length_m(coords: str) -> str:
    """Return the length in metres of the polyline through an array of vertices."""
    segment_length = distance_m(
        Position.of(f"{coords}[i - 1]"), Position.of(f"{coords}[i]")
    )
    return f"aggregate(sequence(1, array_size({coords}) - 1), 0D, (so_far, i) -> so_far + {segment_length})"


def bearing(a: Position, b: Position) -> str:
    """Return the initial bearing from ``a`` to ``b``, in degrees clockwise from north."""
    lat_a = f"radians({a.lat})"
    lat_b = f"radians({b.lat})"
    delta_lon = f"radians({b.lon} - {a.lon})"
    north = (
        f"cos({lat_a}) * sin({lat_b}) - sin({lat_a}) * cos({lat_b}) * cos({delta_lon})"
    )
    return f"degrees(atan2(sin({delta_lon}) * cos({lat_b}), {north}))"


def destination(start: Position, east_m: str, north_m: str) -> Position:
    """Return the position at an offset in the azimuthal equidistant projection centred on ``start``."""
    angle = f"(hypot({east_m}, {north_m}) / {EARTH_RADIUS_M}D)"
    azimuth = f"atan2({east_m}, {north_m})"
    lat = f"radians({start.lat})"
    # Compute the destination in a frame rotated so that the start is at longitude 0.
    rotated = vector_to_position(
        Vector(
            f"(cos({angle}) * cos({lat}) - sin({angle}) * cos({azimuth}) * sin({lat}))",
            f"(sin({angle}) * sin({azimuth}))",
            f"(cos({angle}) * sin({lat}) + sin({angle}) * cos({azimuth}) * cos({lat}))",
        )
    )
    return Position(
        f"(pmod({start.lon} + {rotated.lon} + 180, 360) - 180)", rotated.lat
    )


def distance_to_arc_m(point: Vector, a: Vector, b: Vector) -> str:
    """Return the distance in metres from ``point`` to the minor arc from ``a`` to ``b``, all given as unit vectors."""
    chord = b.minus(a)
    normal = a.cross(chord)
    projects_onto_arc = f"{a.cross(point.minus(a)).dot(normal)} > 0 AND {point.minus(b).cross(b).dot(normal)} > 0"
    cross_track_angle = (
        f"asin(least(1D, abs({point.minus(a).dot(normal)}) / {normal.norm()}))"
    )
    nearest_endpoint_angle = (
        f"2 * asin(least(2D, {point.minus(a).norm()}, {point.minus(b).norm()}) / 2)"
    )
    return f"({EARTH_RADIUS_M}D * IF({projects_onto_arc}, {cross_track_angle}, {nearest_endpoint_angle}))"
