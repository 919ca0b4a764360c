"""End-to-end CLI tests covering the lifecycle of a small deployment."""

from __future__ import annotations

import shutil
from pathlib import Path

import pytest

from tests.support.tables import (
    OUTSIDE,
    SQUARE,
    at_hour,
    make_boundary,
    fix,
    make_project_rows,
    make_movement,
    values,
    write_tables,
)
from trackfence.cli import main
from trackfence.queries.catalog import get_all_queries


def test_setup_sync_maintain_and_query(spark, tmp_path, capsys):
    source = write_tables(
        tmp_path / "source",
        locations=[fix(1), fix(2, OUTSIDE), fix(3, project="other")],
        movements=[make_movement(1)],
        boundaries=[make_boundary("park", [SQUARE])],
        opted_projects=make_project_rows("park"),
        transfer_rows=[
            fix(4)
            | {
                "transfer_id": 1,
                "kind": "location",
                "fix_date": str(at_hour(4)),
                "lon": 1,
                "lat": 1,
            }
        ],
        corrections=[
            {"correction_id": 1, "kind": "location", "row_id": 2, "lon": 2, "lat": 2}
        ],
    )
    state_args = ["--state", str(tmp_path / "state")]
    common_args = ["--source", source, *state_args]

    main(["setup", *state_args])
    main(["sync", *common_args, "--project", "park", "--project", "other"])
    assert (
        "|location|0        |0           |0          |2    |" in capsys.readouterr().out
    )
    for command in ("load", "correct", "withdraw"):
        main([command, *common_args])
    main(
        [
            "stream",
            "locations",
            "--inbox",
            write_tables(tmp_path / "inbox", locations=[fix(5)]),
            *common_args,
        ]
    )
    main(["compact", *state_args])

    main(
        [
            "sql",
            "SELECT fix_id, geom.lon FROM published_locations",
            *state_args,
            "--output",
            str(tmp_path / "shown"),
        ]
    )
    assert values(spark.read.parquet(str(tmp_path / "shown")), "*") == [
        (1, 2),
        (4, 1),
        (5, 5),
    ]
    main(
        [
            "query",
            "locations_to_remove",
            "--source",
            source,
            "--with-state",
            state_args[1],
            "--output",
            str(tmp_path / "gone"),
        ]
    )
    assert values(spark.read.parquet(str(tmp_path / "gone")), "*") == [
        (4, "deleted"),
        (5, "deleted"),
    ]

    capsys.readouterr()
    main(["export-map", *state_args, "--to", str(tmp_path / "map")])
    assert [
        Path(path, "_SUCCESS").exists() for path in capsys.readouterr().out.split()
    ] == [True] * 3


def read_superseded_paths(capsys) -> list[str]:
    return [
        line.split(": ")[1]
        for line in capsys.readouterr().out.splitlines()
        if line.startswith("superseded: ")
    ]


def test_second_export_reports_first_as_superseded(spark, tmp_path, capsys):
    export_args = [
        "export-wkt",
        "--source",
        write_tables(tmp_path, movements=[make_movement(1)]),
        "--to",
        str(tmp_path / "out"),
    ]
    main(export_args)
    [first_path] = capsys.readouterr().out.split()
    main(export_args)
    assert read_superseded_paths(capsys) == [first_path]


def test_drop_reports_all_paths_still_containing_dropped_rows(spark, tmp_path, capsys):
    tables = {
        "locations": [fix(1)],
        "movements": [],
        "boundaries": [],
        "opted_projects": make_project_rows("park"),
    }
    main(["setup", "--state", str(tmp_path / "first")])
    main(
        [
            "sync",
            "--source",
            write_tables(tmp_path / "source", **tables),
            "--state",
            str(tmp_path / "first"),
        ]
    )
    copied_state_dir = shutil.copytree(tmp_path / "first", tmp_path / "state")
    capsys.readouterr()
    main(["drop", "published_locations", "--state", str(copied_state_dir)])
    remaining_paths = {
        *copied_state_dir.glob("published_locations/*"),
        *copied_state_dir.glob("location_handover/*"),
    }
    assert set(map(Path, read_superseded_paths(capsys))) == remaining_paths
    main(
        ["sql", "SELECT fix_id FROM location_ledger", "--state", str(copied_state_dir)]
    )
    assert "|1 " in capsys.readouterr().out


def test_saved_model_scores_animal_with_single_fix(spark, tmp_path):
    fixes = [
        fix(1),
        fix(2),
        fix(3, OUTSIDE),
        fix(4, animal="02"),
        fix(5, OUTSIDE, animal="03"),
    ]
    source = write_tables(
        tmp_path / "source",
        locations=fixes,
        boundaries=[make_boundary("park", [SQUARE])],
    )
    model_args = ["exits", "--source", source, "--model", str(tmp_path / "model")]
    main(["train", *model_args])
    main(["score", *model_args, "--output", str(tmp_path / "scores")])
    scores_df = spark.read.parquet(str(tmp_path / "scores"))
    assert values(scores_df, "fix_id", "has_left", "score BETWEEN 0 AND 1") == [
        (2, True, True),
        (4, False, True),
    ]


def test_lists_all_queries_with_descriptions(capsys):
    main(["queries"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(get_all_queries())
    assert all(line.endswith(".") for line in lines)


def test_rejects_unknown_query():
    with pytest.raises(SystemExit):
        main(["query", "everything", "--source", "somewhere"])
