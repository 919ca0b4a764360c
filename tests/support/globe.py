"""Simple, slow reference implementations of spherical geometry, used to verify the optimized code."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

RADIUS_M = 6371008.8


def to_unit_vectors(points) -> np.ndarray:
    lon, lat = np.radians(np.asarray(points, dtype=float)).T
    return np.stack(
        [np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)], axis=-1
    )


def positions(vectors: np.ndarray) -> list[tuple[float, float]]:
    x, y, z = vectors.T
    return list(
        zip(
            np.degrees(np.arctan2(y, x)).tolist(),
            np.degrees(np.arctan2(z, np.hypot(x, y))).tolist(),
        )
    )


def great_circle_distance_m(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return RADIUS_M * np.arctan2(
        np.linalg.norm(np.cross(a, b), axis=-1), (a * b).sum(axis=-1)
    )


def distance_to_arcs_m(p: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Return point-to-arc distances by ternary search. The nearest point of a distant arc may be an endpoint."""
    p, a, b = np.broadcast_arrays(p, a, b)

    def distance_at(fraction: np.ndarray) -> np.ndarray:
        return great_circle_distance_m(p, a + fraction[:, None] * (b - a))

    low, high = np.zeros(len(p)), np.ones(len(p))
    for _ in range(50):
        mid_low = (2 * low + high) / 3
        mid_high = (low + 2 * high) / 3
        is_decreasing = distance_at(mid_low) > distance_at(mid_high)
        low = np.where(is_decreasing, mid_low, low)
        high = np.where(is_decreasing, high, mid_high)
    return np.minimum(
        distance_at(low),
        np.minimum(great_circle_distance_m(p, a), great_circle_distance_m(p, b)),
    )


class GnomonicProjection:
    """Gnomonic projection, which maps great circles to straight lines. Projected points are complex numbers."""

    def __init__(self, centre: tuple[float, float]):
        self.centre = to_unit_vectors(centre)
        self.east = to_unit_vectors((centre[0] + 90, 0))
        self.north = np.cross(self.centre, self.east)

    def project(self, points) -> np.ndarray:
        vectors = to_unit_vectors(points)
        return (vectors @ self.east + 1j * (vectors @ self.north)) / (
            vectors @ self.centre
        )

    def positions(self, points: np.ndarray) -> list[tuple[float, float]]:
        return positions(
            self.centre
            + points.real[:, None] * self.east
            + points.imag[:, None] * self.north
        )


def is_inside(point: complex, rings: Sequence[np.ndarray]) -> bool:
    """Return whether an odd number of the open rings wind around the point (even-odd rule)."""
    return (
        sum(
            abs(np.angle((np.roll(ring, -1) - point) / (ring - point)).sum()) > np.pi
            for ring in rings
        )
        % 2
        == 1
    )


def find_crossing_fractions(
    start: complex, end: complex, rings: Sequence[np.ndarray]
) -> list[float]:
    """Return the sorted fractions along the segment from start to end at which it crosses a ring edge."""
    edge_starts = np.concatenate(rings)
    edge_vectors = np.concatenate([np.roll(ring, -1) - ring for ring in rings])
    cross_products = (np.conj(end - start) * edge_vectors).imag
    segment_fractions = (
        np.conj(edge_starts - start) * edge_vectors
    ).imag / cross_products
    edge_fractions = (
        np.conj(edge_starts - start) * (end - start)
    ).imag / cross_products
    return sorted(
        segment_fractions[
            (segment_fractions > 0)
            & (segment_fractions < 1)
            & (edge_fractions > 0)
            & (edge_fractions < 1)
        ]
    )
