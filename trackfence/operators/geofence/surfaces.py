"""Spherical and planar models of the edges between vertices, as Spark SQL expression strings."""

from __future__ import annotations

from abc import ABC, abstractmethod

from trackfence.functions.sphere import (
    Position,
    Vector,
    vector_to_position,
    unit_vector,
)


class Surface(ABC):
    """Maps positions to vectors so that every edge lies in a plane through the origin.

    Side and intersection tests can then use the same dot and cross products on any surface.
    """

    wraps_around: bool

    @abstractmethod
    def longitude(self, lon: str) -> str:
        """Normalize a stored longitude to this surface's range."""

    @abstractmethod
    def vector(self, point: Position) -> Vector:
        """Convert a position on the surface to a vector."""

    @abstractmethod
    def position(self, vector: Vector) -> Position:
        """Convert a vector, or any point on the chord between two vectors, to a position."""

    def locate(self, vertex: str) -> Position:
        """Return the position of a stored point or vertex on this surface."""
        return Position(self.longitude(f"{vertex}.lon"), f"{vertex}.lat")


class Sphere(Surface):
    """A surface whose edges are minor great-circle arcs."""

    wraps_around = True

    def longitude(self, lon: str) -> str:
        return lon

    def vector(self, point: Position) -> Vector:
        return unit_vector(point)

    def position(self, vector: Vector) -> Position:
        return vector_to_position(vector)


class Plane(Surface):
    """A surface whose edges are straight in a longitude/latitude plane centred on the area's first vertex, ``_origin``."""

    wraps_around = False

    def longitude(self, lon: str) -> str:
        return f"({lon} + CASE WHEN {lon} < _origin - 180 THEN 360 WHEN {lon} >= _origin + 180 THEN -360 ELSE 0 END)"

    def vector(self, point: Position) -> Vector:
        return Vector(f"radians({point.lon} - _origin)", f"radians({point.lat})", "1D")

    def position(self, vector: Vector) -> Position:
        return Position(f"(degrees({vector.x}) + _origin)", f"degrees({vector.y})")


SURFACES: dict[str, Surface] = {"spherical": Sphere(), "planar": Plane()}
