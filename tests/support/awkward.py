"""Generate a small, complete synthetic dataset covering every edge case the schemas allow.

The data is skewed: one animal has about half of the fixes, and one fix and one movement are heavily
duplicated in the published tables. The movement ledger is deliberately corrupted with duplicate keys.
"""

from __future__ import annotations

import random
from datetime import timedelta
from pathlib import Path

from tests.support.tables import (
    make_boundary,
    make_change,
    fix,
    make_line,
    make_project_rows,
    make_point,
    published,
    write_tables,
)

AREAS = {
    "park": (
        (5.02, 5.02),
        [[(5, 5), (5.04, 5.001), (5.041, 5.04), (5.021, 5.017), (5.001, 5.041)]],
    ),
    "date/line: 50%": (
        (179.99, -66.02),
        [[(179.97, -66), (-179.98, -66.001), (-179.981, -66.04), (179.971, -66.041)]],
    ),
    "": ((-0.001, 0.001), [[(-0.02, -0.021), (0.021, -0.02), (0.001, 0.03)]]),
    "opted out": ((5.02, 5.02), [[(5.01, 5.011), (5.06, 5.01), (5.03, 5.06)]]),
}
AREA_CENTRES = {project: centre for project, (centre, _) in AREAS.items()}
AREA_CENTRES |= {"no limit": (5.02, 5.02), "Ñø row": (60, 89.97)}
EDGE_CASE_ANIMAL_IDS = [
    "",
    " 01",
    "01 ",
    'a,"b"\\',
    "two\r\nlines",
    "\N{BEAR FACE}",
    "Ａ",
]
EDGE_CASE_NUMBERS = [None, float("nan"), float("inf"), 1e39, -181.0, 90.5, -0.0]


def write_edge_case_tables(folder: Path) -> str:
    rng = random.Random(7)
    fixes = _fixes(rng)
    movements = _generate_movements(rng, fixes)
    published_fixes = rng.sample(fixes, 200)
    published_movements = [
        row for row in rng.sample(movements, 200) if None not in row.values()
    ]
    edited_fixes = [
        {
            **row,
            **rng.choice(
                [{"geom": None}, {"animal_id": "renamed"}, {"project_id": "gone"}]
            ),
        }
        for row in published_fixes[:15]
    ]
    labelled_movements = [
        {**row, "speed_t": rng.choice([None, "", "1.0"]), "geom": None}
        for row in published_movements[:15]
    ]
    ledger_movements = [
        row
        for row in movements
        if row not in published_movements[:20] and rng.random() < 0.6
    ]
    return write_tables(
        folder,
        locations=fixes[10:],
        movements=movements[10:],
        boundaries=[
            *(
                make_boundary(project, polygon)
                for project, (_, polygon) in AREAS.items()
            ),
            make_boundary("no limit"),
        ],
        boundary_drafts=[
            make_boundary("park"),
            make_boundary("no limit", AREAS["park"][1]),
            make_boundary("Ñø row"),
            make_boundary("new"),
        ],
        opted_projects=make_project_rows(
            *(project for project in AREA_CENTRES if project != "opted out"),
            "park",
            "PARK",
            "opted out ",
        ),
        location_ledger=published_fixes[20:] + [{"fix_id": -1}],
        movement_ledger=ledger_movements + ledger_movements[::4],
        published_locations=published(
            edited_fixes + published_fixes[:180] + published_fixes[50:51] * 90
        ),
        published_movements=published(
            labelled_movements + published_movements + published_movements[50:51] * 90
        ),
        location_changes=_generate_changes(rng, fixes),
        transfer_rows=_generate_transfers(rng, fixes, movements),
        corrections=_generate_corrections(rng),
    )


def _random_position(rng: random.Random, project: str) -> tuple[float, float] | None:
    lon, lat = AREA_CENTRES[project]
    jittered = (
        (lon + rng.uniform(-0.025, 0.025) + 180) % 360 - 180,
        lat + rng.uniform(-0.025, 0.025),
    )
    return rng.choices(
        [jittered, (lon + 0.001, lat), None, (0, 0), (-180, -70), (180, 90)],
        [80, 10, 4, 2, 2, 2],
    )[0]


def _fixes(rng: random.Random) -> list[dict]:
    animal_keys = [("park", "busy")] * 200 + [
        (rng.choice(list(AREA_CENTRES)), rng.choice(EDGE_CASE_ANIMAL_IDS))
        for _ in range(220)
    ]
    rng.shuffle(animal_keys)
    return [
        fix(
            fix_id,
            _random_position(rng, project),
            rng.randrange(200) / 2 + rng.choice([0, 0, 1 / 6, 1e-9]),
            project,
            animal,
        )
        | {"status": rng.choices([None, "", " ", "h"], [17, 1, 1, 1])[0]}
        for fix_id, (project, animal) in enumerate(animal_keys)
    ]


def _generate_movements(rng: random.Random, fixes: list[dict]) -> list[dict]:
    def get_animal_key(row: dict) -> dict:
        return {"project_id": row["project_id"], "animal_id": row["animal_id"]}

    sorted_fixes = sorted(
        fixes, key=lambda row: (*get_animal_key(row).values(), row["fix_date"])
    )
    metric_values = [
        None,
        0.0,
        -0.25,
        0.35,
        20000.25,
        123456.7,
        1.5e9,
        0.04,
        7.0,
        1234.549,
    ]
    movements = [
        {
            **get_animal_key(start),
            "start_date": start["fix_date"],
            "end_date": end["fix_date"],
        }
        | {
            column: rng.choice(metric_values)
            for column in ("duration", "distance", "speed")
        }
        | {
            "geom": start["geom"]
            and end["geom"]
            and make_line(
                [(row["geom"]["lon"], row["geom"]["lat"]) for row in (start, end)]
            )
        }
        for start, end in zip(sorted_fixes, sorted_fixes[1:])
        if get_animal_key(start) == get_animal_key(end)
        and start["fix_date"] < end["fix_date"]
    ]
    inverted_date_movements = [
        {**row, "end_date": row["start_date"] - timedelta(days=40)}
        for row in movements[::25]
    ]
    return rng.sample(
        movements + inverted_date_movements,
        len(movements) + len(inverted_date_movements),
    )


def _generate_changes(rng: random.Random, fixes: list[dict]) -> list[dict]:
    changed_fixes = rng.choices(fixes[:40], k=100) + fixes[20:21] * 50
    changes = [
        make_change(
            change_id,
            rng.choice(["insert", "update", "delete", "touch"]),
            rng.choice([0, 1, 2, 9]),
            row,
        )
        | {
            "geom": make_point(_random_position(rng, row["project_id"])),
            "status": rng.choice([None, None, ""]),
        }
        for change_id, row in enumerate(changed_fixes)
    ]
    return changes + changes[::7]


def _generate_transfers(
    rng: random.Random, fixes: list[dict], movements: list[dict]
) -> list[dict]:
    # These deliberately include malformed timestamp and WKT strings.
    edge_case_timestamps = [
        None,
        "",
        "2022-02-29 00:00:00",
        "0000-01-01 00:00:00",
        "2022-03-13 02:30:00.9999999",
        "2022-03-13 24:00:00",
    ]
    edge_case_wkts = [
        None,
        "LINESTRING (1 2)",
        " linestring( +1. .5e1,-180  9E1 ) ",
        "LINESTRING (1 2, 3 91)",
        "LINESTRING (1 2, 3 4",
    ]
    source_rows = [
        row | {"kind": "location", "lon": 1.5, "lat": -2.5}
        for row in rng.choices(fixes[:60], k=80)
    ]
    source_rows += [
        row | {"kind": "movement", "wkt": "LINESTRING (1 2, 3 4)"}
        for row in rng.choices(movements[:60], k=80)
    ]
    rows = [
        {
            column: str(value) if column.endswith("_date") else value
            for column, value in row.items()
        }
        for row in source_rows
    ]
    edge_cases_by_column = {
        "project_id": [None],
        "fix_id": [None],
        "fix_date": edge_case_timestamps,
        "end_date": edge_case_timestamps,
        "lat": EDGE_CASE_NUMBERS,
        "speed": EDGE_CASE_NUMBERS,
        "wkt": edge_case_wkts,
    }
    transfers = [
        {
            **row,
            "transfer_id": transfer_id,
            **{
                column: rng.choice(edge_cases)
                for column, edge_cases in edge_cases_by_column.items()
                if rng.random() < 0.15
            },
        }
        for transfer_id, row in enumerate(rows)
    ]
    return transfers + transfers[::9]


def _generate_corrections(rng: random.Random) -> list[dict]:
    corrections = [
        {
            "correction_id": correction_id,
            "kind": rng.choice(["location", "movement"]),
            "row_id": rng.choice([-5, 3, 3, rng.randrange(30)]),
        }
        | {
            column: rng.choice([*EDGE_CASE_NUMBERS, *[rng.uniform(-90, 90)] * 12])
            for column in ("lon", "lat", "speed")
        }
        for correction_id in range(90)
    ]
    return corrections + corrections[::5]
