"""Test syncing from flat query results that store geometry as coordinates and WKT."""

from __future__ import annotations

import pyarrow as pa
import pytest
from pyspark.errors import SparkRuntimeException

from tests.support.tables import SQUARE, at_hour, make_boundary, frame, values
from trackfence.model import LOCATION, MOVEMENT
from trackfence.plans.setup import create_tables
from trackfence.plans.sync import run_sync
from trackfence.sources.database import DatabaseSource

OUTER = "(0 0, 10 0, 10 10, 0 10, 0 0)"
HOLE = "(1 1, 2 1, 1 2, 1 1)"
ISLAND = "(20 0, 21 0, 20 1, 20 0)"


def make_database_source(spark, **rows_by_table: list[dict]) -> DatabaseSource:
    return DatabaseSource(
        {
            table: spark.createDataFrame(pa.Table.from_pylist(rows))
            for table, rows in rows_by_table.items()
        }
    )


def test_syncs_from_flat_query_results(spark, store):
    animal_key = {"project_id": "park", "animal_id": "007"}
    start = f"{at_hour(2)}.0000000"
    end = f"{at_hour(26)}.0000000"
    measures = {"duration": 24, "distance": 12.345, "speed": 0.456}
    source = make_database_source(
        spark,
        locations=[
            {
                **animal_key,
                "fix_id": lon,
                "fix_date": start,
                "lat": 5,
                "lon": lon,
                "status": None,
            }
            for lon in (6, 11)
        ],
        movements=[
            {
                **animal_key,
                **measures,
                "start_date": start,
                "end_date": end,
                "wkt": "LINESTRING (6 5, 7 5)",
            }
        ],
        boundaries=[{"project_id": "park", "wkt": f"POLYGON ({OUTER})"}],
        opted_projects=[{"project_id": "park"}],
    )
    create_tables(store)
    state = run_sync(source, store, source["opted_projects"]).state

    assert values(state[LOCATION.published], "*") == [
        (1, "park", "007", at_hour(2), 6, (6, 5, 4326))
    ]
    assert values(
        state[MOVEMENT.published], "end_date", "duration_t", "geom.coords.lon"
    ) == [(at_hour(26), "24.0", [6, 7])]


def test_parses_polygons_with_holes_and_multipolygons(spark):
    hole = [(1, 1), (2, 1), (1, 2)]
    island = [(20, 0), (21, 0), (20, 1)]
    wkt_by_project = {
        "a": f"polygon( {OUTER} ,{HOLE})",
        "b": f"MULTIPOLYGON (({OUTER}, {HOLE}), ({ISLAND})) ",
        "c": None,
    }
    source = make_database_source(
        spark,
        boundaries=[
            {"project_id": project, "wkt": wkt}
            for project, wkt in wkt_by_project.items()
        ],
    )
    expected = [
        make_boundary("a", [SQUARE, hole]),
        make_boundary("b", [SQUARE, hole], [island]),
        make_boundary("c"),
    ]
    assert values(source["boundaries"], "*") == values(
        frame(spark, "boundaries", expected), "*"
    )


# These boundaries are intentionally malformed.
@pytest.mark.parametrize(
    "text",
    [
        "",
        "POLYGON EMPTY",
        "POLYGON ((0 0, 1 0, 1 1, 0 1))",
        f"POLYGON ({OUTER}",
        f"POLYGON ({OUTER}), ({ISLAND})",
    ],
)
def test_malformed_boundary_raises_instead_of_disabling_geofence(spark, text):
    with pytest.raises(SparkRuntimeException, match="malformed WKT"):
        make_database_source(spark, boundaries=[{"project_id": "park", "wkt": text}])[
            "boundaries"
        ].collect()
