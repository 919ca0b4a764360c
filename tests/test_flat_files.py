"""Test syncing from a database CSV dump. The rows are synthetic, and some are intentionally malformed."""

from __future__ import annotations

from pathlib import Path

import pytest

from tests.support.tables import at_hour, values
from trackfence.cli import main
from trackfence.model import LOCATION, MOVEMENT
from trackfence.plans.setup import create_tables

HEADER = "fix_id,project_id,animal_id,fix_date,lat,lon,status"
TIME = f"{at_hour(2)}.0000019"
CSV_DUMP = {
    "locations": [
        HEADER,
        f'1,park," 0,""é",{TIME},5,6,',
        f'2,park,01,{TIME},5,6,""',
        f"3,open,01,{TIME},,,",
    ],
    "movements": [
        "project_id,animal_id,start_date,end_date,duration,distance,speed,wkt",
        *(
            f'{project},01,{at_hour(1)},{TIME},1,2,3,"LINESTRING (6 5, 7 5)"'
            for project in ("open", "park", "unlisted")
        ),
    ],
    "boundaries": [
        "project_id,wkt",
        'park,"POLYGON ((0 0, 10 0, 10 10, 0 10, 0 0))"',
        "open,",
    ],
}


def run_sync(source_dir: Path, store, *second_file_lines: str) -> None:
    for table, lines in CSV_DUMP.items():
        (source_dir / f"{table}.csv").mkdir()
        (source_dir / f"{table}.csv" / "1.csv").write_text(
            "\n".join(lines), encoding="utf-8"
        )
    (source_dir / "locations.csv" / "2.csv").write_text(
        "\n".join(second_file_lines), encoding="utf-8"
    )
    main(
        [
            "sync",
            "--flat",
            "--source",
            str(source_dir),
            "--state",
            store.folder,
            "--project",
            "park",
            "--project",
            "open",
        ]
    )


def test_preserves_nulls_empty_strings_quotes_and_microseconds(store, tmp_path):
    create_tables(store)
    run_sync(tmp_path, store, HEADER, f"4,park,01,{TIME},5,20,")
    state = store.snapshot()
    expected_time = at_hour(2).replace(microsecond=1)
    assert values(
        state[LOCATION.published], "fix_id", "animal_id", "fix_date", "geom"
    ) == [
        (1, ' 0,"é', expected_time, (6, 5, 4326)),
        (3, "01", expected_time, None),
    ]
    assert values(state[MOVEMENT.published], "project_id", "geom.srid") == [
        ("open", 4326),
        ("park", 4326),
    ]


@pytest.mark.parametrize(
    ("lines", "complaint"),
    [
        ([HEADER.removesuffix(",status"), f"4,park,01,{TIME},5,6"], "header|READ_FILE"),
        (
            [HEADER.replace("status", "remark"), f"4,park,01,{TIME},5,6,"],
            "header|READ_FILE",
        ),
        ([HEADER, f"4,park,01,{TIME},5,6"], "MALFORMED|READ_FILE"),
        ([HEADER, f"4,unlisted,01,{TIME},five,6,H"], "MALFORMED|READ_FILE"),
        ([HEADER, "4,unlisted,01,2022-02-30 00:00:00,5,6,H"], "unreadable fix_date"),
        ([HEADER, f"4,unlisted,01,{TIME},5,,H"], "unreadable lat and lon"),
    ],
)
def test_malformed_file_aborts_sync_without_changing_state(
    store, tmp_path, lines, complaint
):
    initial_state = create_tables(store)
    with pytest.raises(Exception, match=complaint):
        run_sync(tmp_path, store, *lines)
    assert store.snapshot() == initial_state
