"""Test the format and directory layout of exported files."""

from __future__ import annotations

import csv
import json
from pathlib import Path

import pytest

from tests.support.tables import fix, frame, make_movement, published, values
from trackfence.analytics.grids import compute_tile_counts
from trackfence.model import LOCATION
from trackfence.sources import exports


def list_subfolders(path: str) -> list[str]:
    return sorted(child.name for child in Path(path).iterdir() if child.is_dir())


def test_geojson_is_newline_delimited_and_partitioned_by_project(spark, tmp_path):
    fixes = published(
        [fix(2, (-153.5, 58.25), animal='Ñu,"2"'), fix(3, None, project="other")]
    )
    export_path = exports.write_geojson(
        frame(spark, LOCATION.published, fixes), LOCATION, str(tmp_path)
    )

    assert list_subfolders(export_path) == ["project_id=other", "project_id=park"]
    without_point, with_point = (
        json.loads(file.read_text("utf-8"))
        for file in sorted(Path(export_path).glob("*/part-*"))
    )
    assert without_point["geometry"] is None
    assert with_point == {
        "type": "Feature",
        "id": 1,
        "geometry": {"type": "Point", "coordinates": [-153.5, 58.25]},
        "properties": {
            "project_id": "park",
            "animal_id": 'Ñu,"2"',
            "fix_id": 2,
            "fix_date": "2022-03-13T02:00:00.000000",
        },
    }


def test_rerun_replaces_export_only_on_success(spark, tmp_path):
    df = frame(
        spark, LOCATION.published, published([fix(1), fix(2, project="withdrawn")])
    )
    first_path = exports.write_geojson(df, LOCATION, str(tmp_path))
    exports.write_geojson(df.filter("fix_id = 1"), LOCATION, str(tmp_path))
    with pytest.raises(Exception, match="lost the source"):
        exports.write_geojson(
            df.filter("raise_error('lost the source') IS NULL"), LOCATION, str(tmp_path)
        )

    assert list_subfolders(exports.get_current_export(spark, str(tmp_path))) == [
        "project_id=park"
    ]
    assert values(exports.read_geojson(spark, LOCATION, str(tmp_path)), "fix_id") == [1]
    superseded = exports.list_superseded_exports(spark, str(tmp_path))
    assert (
        first_path in superseded
        and exports.get_current_export(spark, str(tmp_path)) not in superseded
    )


def test_csv_is_readable_by_standard_parser(spark, tmp_path):
    animals = ["", " 007 ", 'a,"b"\\', "two\nlines", "Ñu"]
    export_path = exports.write_wkt_csv(
        frame(
            spark,
            "movements",
            [make_movement(2, animal=name, speed=None) for name in animals],
        ),
        str(tmp_path),
    )
    rows = []
    for file in Path(export_path).glob("part-*"):
        with file.open(newline="", encoding="utf-8") as csv_file:
            rows += csv.DictReader(csv_file)

    assert sorted(row["animal_id"] for row in rows) == animals
    assert {(row["start_date"], row["speed"], row["wkt"]) for row in rows} == {
        ("2022-03-13T02:00:00.000000", "", "LINESTRING (5.0 5.0, 6.0 4.0)")
    }


# These rows are intentionally malformed.
@pytest.mark.parametrize(
    "ending", ['1.0,1.0,1.0,"LINESTRING (1 2, 3"', "1.0,fast,1.0,", "1.0"]
)
def test_read_fails_on_malformed_csv_line(spark, tmp_path, ending):
    export_path = exports.write_wkt_csv(
        frame(spark, "movements", [make_movement(1)]), str(tmp_path)
    )
    header = "project_id,animal_id,start_date,end_date,duration,distance,speed,wkt"
    (Path(export_path) / "extra.csv").write_text(
        f"{header}\npark,01,2022-01-01T00:00:00.000000,2022-01-01T01:00:00.000000,{ending}\n"
    )
    with pytest.raises(Exception, match="(?i)malformed|FAILED_READ_FILE"):
        exports.read_wkt_csv(spark, str(tmp_path)).collect()


def test_tiles_are_partitioned_by_zoom(spark, tmp_path):
    tiles_df = compute_tile_counts(
        frame(spark, LOCATION.published, published([fix(1, (180, -90))])), max_zoom=2
    )
    assert list_subfolders(exports.write_tiles(tiles_df, str(tmp_path))) == [
        "zoom=0",
        "zoom=1",
        "zoom=2",
    ]
    assert values(tiles_df, "zoom", "tile_x", "tile_y") == [
        (0, 0, 0),
        (1, 1, 1),
        (2, 3, 3),
    ]
