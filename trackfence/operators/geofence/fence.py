"""Index project boundaries and run spatial tests against them at scale."""

from __future__ import annotations

from functools import cached_property
from typing import NamedTuple

from pyspark.sql import DataFrame

from trackfence.functions.geometry import first_vertex, last_vertex
from trackfence.functions.sphere import Position, length_m
from trackfence.operators.constraints import ConstraintError
from trackfence.operators.geofence import border, index
from trackfence.operators.geofence.areas import cover_with_cells, describe_areas
from trackfence.operators.geofence.boxes import (
    BoundingBox,
    circle_bounding_box,
    line_bounding_box,
)
from trackfence.operators.geofence.surfaces import SURFACES
from trackfence.operators.skew import Salting
from trackfence.runtime.limits import (
    broadcast_if_small,
    fits_broadcast,
    repartition_if_small,
)
from trackfence.runtime.workspace import materialize, materialize_counting

# Predicates on geofence results. A null geometry in a project with an area is neither allowed nor evicted.
ALLOWED = "(fence != 'area' OR contained <=> true)"
EVICTED = "(contained <=> false)"
HAS_BOUNDARY_ROW = "(fence != 'no_row')"

_BOX = BoundingBox("_box_west", "_box_east", "_box_south", "_box_north")


class _LookupTable(NamedTuple):
    """A lookup table with one row per ``key``. ``is_small`` means it is known to fit the broadcast limit."""

    table: DataFrame
    key: list[str]
    is_small: bool

    def attach_to(self, df: DataFrame) -> DataFrame:
        if self.is_small or df.isStreaming:
            return df.join(
                self.table.hint("broadcast" if self.is_small else "merge"),
                self.key,
                "left",
            )
        return Salting(df, df.count(), self.key).join(df, self.table, "left")


class Geofence:
    """Tests each row's ``geom`` against the area of its ``project_id``.

    Rows are joined to a strip index of the boundaries. To avoid shuffling the rows, the index is broadcast
    if it fits the limit, based on an upper bound from the vertex count or, failing that, its measured size.
    Above the limit, shuffle joins are used and hot strips and projects are salted, whether or not they have
    an area. In both cases a dominant project causes no skew. Batch and streaming DataFrames are supported.

    Args:
        boundaries: at most one row per ``project_id``, with its ``area`` or null if unrestricted.
        edges: ``"spherical"`` for great-circle edges, ``"planar"`` for straight lines in longitude/latitude.
        reuse: materialize the index once, for jobs that test many batches.

    Raises:
        ConstraintError: ``boundaries`` has a duplicate or null ``project_id``.
    """

    def __init__(
        self, boundaries: DataFrame, edges: str = "spherical", reuse: bool = False
    ):
        if edges not in SURFACES:
            raise ValueError(f"edges must be one of {sorted(SURFACES)}, not {edges!r}")
        self.boundaries = boundaries
        self._surface = SURFACES[edges]
        self._reuse = reuse
        self._areas = index.add_index_layout(describe_areas(boundaries, self._surface))
        self._n_areas, n_projects, self._n_vertices = boundaries.selectExpr(
            "count(*)",
            "count(DISTINCT project_id)",
            "coalesce(sum(array_size(flatten(flatten(area.polygons)))), 0)",
        ).collect()[0]
        if n_projects != self._n_areas:
            raise ConstraintError(
                f"boundaries has {self._n_areas - n_projects} rows with a null or repeated project"
            )

    def attach(self, df: DataFrame) -> DataFrame:
        """Add ``fence``, the project's boundary status: ``area``, ``null_area`` or ``no_row``."""
        return self._with_area(df, "project_id").select(*df.columns, "fence")

    def test_points(
        self, df: DataFrame, on: str = "project_id", only_if: str = "true"
    ) -> DataFrame:
        """Add ``fence`` and ``contained``, which is true if the point is strictly inside the area.

        Points in holes or on the border are not inside. ``contained`` is null if the area or point is
        missing. Rows that fail the SQL predicate ``only_if`` skip the test and also get null.
        """
        lon, lat = self._surface.locate("geom")
        joined_df = self._with_strip(
            df, BoundingBox(lon, lon, lat, lat), for_shapes=False, on=on
        )
        side = border.point_side(Position(_BOX.west, _BOX.south), self._surface)
        return _select_results(
            joined_df,
            [*df.columns, "fence"],
            only_if,
            contained=self._is_inside("shape", side),
        )

    def test_lines(
        self, df: DataFrame, count_ends: bool = False, only_if: str = "true"
    ) -> DataFrame:
        """Add ``fence`` and ``contained``, which is true if the line intersects the interior but not the exterior.

        A line may touch or follow the border. ``contained`` is null if the area or line is missing, or the row
        fails ``only_if``. With ``count_ends``, also add ``ends_inside``, the number of endpoints strictly inside.
        """
        result_exprs = {
            "contained": f"coalesce(_settled, {border.line_side('shape.coords', _BOX, self._surface)}) > 0"
        }
        if count_ends:
            endpoints = first_vertex("shape"), last_vertex("shape")
            inside_exprs = (
                self._is_inside(endpoint, border.vertex_side(endpoint, self._surface))
                for endpoint in endpoints
            )
            result_exprs["ends_inside"] = " + ".join(
                f"IF({is_inside}, 1, 0)" for is_inside in inside_exprs
            )
        return _select_results(
            self._near_lines(df), [*df.columns, "fence"], only_if, **result_exprs
        )

    def clip_lines(self, df: DataFrame) -> DataFrame:
        """Add ``total_m``, the line's length, and ``inside_m``, its length inside the area or on the border.

        Both are null if the area or line is missing.
        """
        self._require_sphere()
        total_length = length_m("shape.coords")
        clipped_length = border.length_inside_metres(
            "shape.coords", _BOX, self._surface
        )
        inside_length = f"CASE _settled WHEN -1 THEN 0D WHEN 1 THEN {total_length} ELSE least({total_length}, {clipped_length}) END"
        return _select_results(
            self._near_lines(df),
            df.columns,
            total_m=total_length,
            inside_m=inside_length,
        )

    def measure_border(self, df: DataFrame, max_distance_m: float | str) -> DataFrame:
        """Test points like :meth:`test_points` and add ``border_m``, the distance to the border.

        ``border_m`` is null unless the distance is less than ``max_distance_m``, a number or a SQL expression.
        """
        self._require_sphere()
        point = Position.of("shape")
        return _select_results(
            self._with_strip(
                df,
                circle_bounding_box(Position.of("geom"), str(max_distance_m)),
                for_shapes=True,
            ),
            [*df.columns, "fence"],
            contained=self._is_inside("shape", border.point_side(point, self._surface)),
            border_m=f"IF(_settled IS NULL, {border.metres_to_border(point, _BOX)}, NULL)",
        )

    def areas_containing(self, df: DataFrame) -> DataFrame:
        """Return one row per point and containing area, with the area's id in ``area_project_id``.

        Candidates come from an equi-join on the one-degree grid cells that each area may intersect.
        """
        self._require_sphere()
        cells, counts = materialize_counting(
            cover_with_cells(self._areas, self._surface)
        )
        candidates = (
            df.selectExpr(
                "*", "floor(geom.lon) AS _cell_x", "floor(geom.lat) AS _cell_y"
            )
            .join(broadcast_if_small(cells, counts["rows"]), ["_cell_x", "_cell_y"])
            .selectExpr(*df.columns, "_area AS area_project_id")
        )
        return (
            self.test_points(candidates, on="area_project_id")
            .filter("contained")
            .select(*candidates.columns)
        )

    @cached_property
    def _headers(self) -> _LookupTable:
        area_metadata = self._areas.drop("_rings")
        is_small = fits_broadcast(area_metadata.sparkSession, self._n_areas)
        return _LookupTable(
            materialize(area_metadata) if self._reuse else area_metadata,
            ["_area"],
            is_small,
        )

    @cached_property
    def _point_strips(self) -> _LookupTable:
        return self._build_strips(for_shapes=False)

    @cached_property
    def _shape_strips(self) -> _LookupTable:
        return self._build_strips(for_shapes=True)

    def _build_strips(self, for_shapes: bool) -> _LookupTable:
        spark = self._areas.sparkSession
        strips = index.build_strips(self._areas, self._surface, for_shapes)
        n_entries = index.max_index_entries(self._n_areas, self._n_vertices, for_shapes)
        if self._reuse or not fits_broadcast(spark, n_entries, index.EDGE_BYTES):
            strips = materialize(strips)
            n_entries = index.count_index_entries(strips)
        return _LookupTable(
            strips, index.STRIP_KEY, fits_broadcast(spark, n_entries, index.EDGE_BYTES)
        )

    def _with_area(self, df: DataFrame, on: str) -> DataFrame:
        fence_expr = "CASE _has_area WHEN true THEN 'area' WHEN false THEN 'null_area' ELSE 'no_row' END AS fence"
        return self._headers.attach_to(df.selectExpr("*", f"{on} AS _area")).selectExpr(
            "*", fence_expr
        )

    def _with_strip(
        self, df: DataFrame, bbox: BoundingBox, for_shapes: bool, on: str = "project_id"
    ) -> DataFrame:
        """Join each row to the strip containing its bounding box. ``_edges`` is set only where ``_settled`` is null."""
        keyed_df = (
            self._with_area(repartition_if_small(df) if for_shapes else df, on)
            .selectExpr("*", *(f"{value} AS {name}" for name, value in zip(_BOX, bbox)))
            .selectExpr("*", f"{index.level_for(_BOX) if for_shapes else 0} AS _level")
            .selectExpr("*", f"{index.strip_of(_BOX.west)} AS _strip")
        )
        strips = self._shape_strips if for_shapes else self._point_strips
        return index.narrow_to_bands(strips.attach_to(keyed_df), _BOX, self._surface)

    def _is_inside(self, point: str, side: str) -> str:
        return f"(coalesce(_settled, {side}) > 0 AND NOT {border.at_pole_vertex(f'{point}.lat', self._surface)})"

    def _near_lines(self, df: DataFrame) -> DataFrame:
        return self._with_strip(
            df, line_bounding_box("geom.coords", self._surface), for_shapes=True
        )

    def _require_sphere(self) -> None:
        if not self._surface.wraps_around:
            raise ValueError("this needs a geofence with spherical edges")


def _select_results(
    joined_df: DataFrame, keep: list[str], only_if: str = "true", **result_exprs: str
) -> DataFrame:
    """Select the ``keep`` columns and the result expressions, which are null for rows that cannot be tested.

    The results are wrapped in a single-row generator to block predicate pushdown. This stops Catalyst from
    inlining a result's expression into a downstream filter, so each row is tested once. The expressions refer
    to the geometry as ``shape``, because Spark 4.1 prunes the wrong columns if a generator references a
    column's nested fields.
    """
    fields = ", ".join(f"{sql} AS {name}" for name, sql in result_exprs.items())
    result_struct = (
        f"IF(_has_area AND shape IS NOT NULL AND {only_if}, struct({fields}), NULL)"
    )
    return joined_df.selectExpr(
        *keep, f"inline(transform(array(geom), shape -> {result_struct}))"
    )
