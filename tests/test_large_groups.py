"""Tests that operators return the same result when a large group is split across many partitions."""

from __future__ import annotations

import random
from collections import defaultdict

import pyarrow as pa
import pytest

from tests.support.tables import fix, frame, values
from trackfence.model import LOCATION
from trackfence.operators.components import connected_components
from trackfence.operators.row_ids import assign_row_ids
from trackfence.operators.skew import join_key_summary
from trackfence.operators.tracks import TrackWindow, running_max, nearest_non_null
from trackfence.runtime.limits import BROADCAST_BYTES_CONF, KEY_BYTES, TASK_ROWS_CONF

DISABLE_COALESCING = ("spark.sql.adaptive.coalescePartitions.enabled", "false")


@pytest.fixture(scope="module")
def fixes() -> list[dict]:
    """Return skewed fixes: most belong to one animal, and most of those share one timestamp."""
    rng = random.Random(6)
    rows = [
        fix(
            i,
            hour=rng.choice([5, 5, 5, rng.randrange(10)]),
            animal=rng.choice(["busy"] * 8 + ["", "z"]),
            status=rng.choice([None] * 99 + ["H"]),
        )
        for i in range(600)
    ]
    return rng.sample(rows, len(rows))


@pytest.mark.parametrize("task_rows", [1000, 50])
def test_track_window_computes_running_aggregates(spark, configure, fixes, task_rows):
    configure(TASK_ROWS_CONF, task_rows)
    track_window = TrackWindow.of(frame(spark, "locations", fixes))
    result = (
        track_window.with_earlier(
            before=nearest_non_null("fix_id"),
            hidden=nearest_non_null("IF(status IS NULL, NULL, fix_id)"),
            highest=running_max("fix_id"),
        )
        .with_later(after=nearest_non_null("fix_id"))
        .with_count("descents", "fix_id < before")
    )

    expected = []
    for animal in ("busy", "", "z"):
        track = sorted(
            (row for row in fixes if row["animal_id"] == animal),
            key=lambda row: (row["fix_date"], row["fix_id"]),
        )
        ids = [row["fix_id"] for row in track]
        for i, fix_id in enumerate(ids):
            last_hidden_id = [
                None,
                *(row["fix_id"] for row in track[:i] if row["status"]),
            ][-1]
            descents = sum(b < a for a, b in zip(ids, ids[1 : i + 1]))
            expected.append(
                (
                    fix_id,
                    [None, *ids][i],
                    last_hidden_id,
                    max(ids[:i], default=None),
                    [*ids, None][i + 1],
                    descents,
                )
            )
    assert values(
        result.rows, "fix_id", "before", "hidden", "highest", "after", "descents"
    ) == sorted(expected)
    assert track_window.in_blocks == (task_rows == 50)


def test_rows_with_same_timestamp_are_split_across_blocks(spark, configure, fixes):
    configure(TASK_ROWS_CONF, 50)
    block_sizes = values(
        TrackWindow.of(frame(spark, "locations", fixes))
        .frame.groupBy("_block")
        .count(),
        "count",
    )
    assert max(block_sizes) < len(fixes) / 4


def test_summary_join_avoids_skew_when_summary_is_too_large_to_broadcast(
    spark, configure
):
    configure(*DISABLE_COALESCING)
    configure(TASK_ROWS_CONF, 100)
    configure(BROADCAST_BYTES_CONF, 10 * KEY_BYTES)
    skewed_df = spark.range(2000, numPartitions=8).selectExpr(
        "id", "IF(id % 2 = 0, -1, id) AS key"
    )
    joined_df = join_key_summary(skewed_df, skewed_df.groupBy("key").count(), ["key"])

    assert values(joined_df, "id", "count") == [
        (i, 1 if i % 2 else 1000) for i in range(2000)
    ]
    assert max(joined_df.rdd.glom().map(len).collect()) < 300


def test_row_ids_are_consecutive_and_ordered_across_partitions(spark, configure, fixes):
    configure(*DISABLE_COALESCING)
    numbered_df, max_row_id = assign_row_ids(
        frame(spark, "locations", fixes).repartition(5),
        LOCATION.creation_order,
        after=2**40,
    )
    sorted_fixes = sorted(
        fixes, key=lambda row: [row[name] for name in LOCATION.creation_order]
    )
    assert numbered_df.rdd.getNumPartitions() > 1
    assert values(numbered_df, "row_id", "fix_id") == list(
        enumerate((row["fix_id"] for row in sorted_fixes), 2**40 + 1)
    )
    assert max_row_id == 2**40 + len(fixes)


def test_assign_row_ids_preserves_max_id_on_empty_input(spark):
    assert (
        assign_row_ids(frame(spark, "locations"), LOCATION.creation_order, after=7)[1]
        == 7
    )


def test_connected_components_of_long_chain_star_and_isolated_edges(spark, configure):
    configure(TASK_ROWS_CONF, 200)
    chain = [(i, i + 1) for i in range(3000)]
    star = [(5000, 5001 + i) for i in range(1500)]
    edges = chain + star + [(9000, 9001), (9001, 9000), (9002, 9002)]
    random.Random(8).shuffle(edges)
    edges_df = spark.createDataFrame(
        pa.table(
            {side: [{"id": edge[i]} for edge in edges] for i, side in enumerate("ab")}
        )
    )

    nodes_by_component = defaultdict(set)
    for node, component in values(
        connected_components(edges_df.repartition(16)), "node.id", "component"
    ):
        nodes_by_component[component].add(node)
    assert sorted(nodes_by_component.values(), key=min) == [
        set(range(3001)),
        set(range(5000, 6501)),
        {9000, 9001},
        {9002},
    ]
