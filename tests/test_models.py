"""Tests for the ML models: held-out accuracy, temporal leakage and edge-case input."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import globe
from tests.support.tables import (
    INSIDE,
    OUTSIDE,
    SQUARE,
    make_boundary,
    fix,
    frame,
    make_movement,
    published,
    values,
    write_tables,
)
from trackfence.model import MOVEMENT
from trackfence.models import behaviour, boundary_exit, classifier, hidden_fixes
from trackfence.operators.geofence import Geofence
from trackfence.queries import ecology

HOURS_PER_YEAR = 24 * 365


def area_under_roc(scored_df, label: str) -> float:
    pdf = scored_df.toPandas()
    assert pdf.score.between(0, 1).all()
    n_pos = pdf[label].sum()
    n_neg = (~pdf[label]).sum()
    return (pdf.score.rank()[pdf[label]].sum() - n_pos * (n_pos + 1) / 2) / (
        n_pos * n_neg
    )


def test_predicts_hidden_fixes_without_label_leakage(spark, sample_folder, tmp_path):
    scored_df = ecology.predict_hidden_fixes(spark, sample_folder)
    assert area_under_roc(scored_df, "hidden") > 0.8

    flipped_status = F.expr(
        "IF(year(fix_date) < 2023, status, IF(status IS NULL, 'H', NULL))"
    )
    locations_df = spark.read.parquet(f"{sample_folder}/locations.parquet")
    locations_df.withColumn("status", flipped_status).write.parquet(
        f"{tmp_path}/locations.parquet"
    )
    rescored_df = ecology.predict_hidden_fixes(spark, str(tmp_path))
    assert values(rescored_df, "fix_id", "score") == values(
        scored_df, "fix_id", "score"
    )


def test_predicts_boundary_exits(spark, sample_folder):
    assert (
        area_under_roc(ecology.predict_boundary_exit(spark, sample_folder), "exits")
        > 0.8
    )


def test_exit_features_do_not_depend_on_later_fixes(spark):
    geofence = Geofence(frame(spark, "boundaries", [make_boundary("park", [SQUARE])]))
    past_fixes = [fix(1, OUTSIDE), fix(2, (9.99, 5))]
    features = [feature.value for feature in boundary_exit.FEATURES]
    no_exit_rows, exit_rows = (
        values(
            boundary_exit.build_examples(
                frame(spark, "locations", [*past_fixes, next_fix]), geofence
            ),
            "exits",
            *features,
        )
        for next_fix in (fix(3, INSIDE), fix(30, OUTSIDE))
    )
    assert [no_exit_rows[0][0], exit_rows[0][0]] == [False, True]
    assert no_exit_rows[0][1:] == exit_rows[0][1:]


def test_scores_single_fix_without_training_data(spark, tmp_path):
    folder = write_tables(
        tmp_path,
        locations=[fix(1, hour=HOURS_PER_YEAR), fix(2, None, hour=HOURS_PER_YEAR)],
    )
    assert values(ecology.predict_hidden_fixes(spark, folder), "*") == [
        (1, False, pytest.approx(0.5))
    ]


def test_saved_model_scores_match_trained_model(spark, tmp_path):
    fixes = [
        fix(
            i,
            (5 + i / 100, 6 if i % 10 == 5 else 5),
            status="R" if i % 10 == 5 else None,
        )
        for i in range(200)
    ]
    examples_df = hidden_fixes.examples(frame(spark, "locations", fixes))
    model = classifier.train(examples_df, hidden_fixes.FEATURES, hidden_fixes.LABEL)
    model.save(spark, str(tmp_path / "model"))

    expected_df = model.score(examples_df)
    actual_df = hidden_fixes.score_fixes(
        frame(spark, "locations", fixes), f"{tmp_path}/model"
    )
    assert (
        model.converged
        and classifier.Classifier.load(spark, str(tmp_path / "model")) == model
    )
    assert not classifier.train(
        examples_df, hidden_fixes.FEATURES, hidden_fixes.LABEL, max_iterations=2
    ).converged
    assert values(actual_df, "fix_id", "score") == values(
        expected_df, "fix_id", "score"
    )
    assert values(actual_df.where("score > 0.5"), "fix_id") == list(range(5, 200, 10))


def simulate_movements(
    seed: int, project: str, speed_scale: float
) -> tuple[list[dict], list[str]]:
    """Simulate an animal switching between the three behaviours and return its movements and true states."""
    rng = np.random.default_rng(seed)
    state = 0
    heading = 0.0
    position = 0j
    positions = [0j]
    speeds = []
    states = []
    for _ in range(900):
        state = state if rng.random() < 0.85 else rng.integers(3)
        speeds.append(speed_scale * rng.lognormal(np.log([10, 100, 700])[state], 0.6))
        heading += rng.vonmises(0, [0.01, 0.3, 4][state])
        position += speeds[-1] * np.exp(1j * heading) / globe.RADIUS_M
        positions.append(position)
        states.append(behaviour.STATES[state])
    points = globe.GnomonicProjection((179.9, 50)).positions(np.array(positions))
    return [
        make_movement(i, points[i : i + 2], project, speed=speed)
        for i, speed in enumerate(speeds)
    ], states


def test_recovers_behaviour_states_for_species_with_different_speeds(spark):
    (hare_movements, hare_states), (wolf_movements, wolf_states) = simulate_movements(
        1, "hare", 1
    ), simulate_movements(2, "wolf", 8)
    bursts_df = behaviour.make_bursts(
        frame(spark, MOVEMENT.published, published(hare_movements + wolf_movements))
    )
    model = behaviour.fit(bursts_df.where("project_id = 'hare'"))
    predicted_states = [
        state
        for _, state in values(behaviour.decode(bursts_df, model), "row_id", "state")
    ]

    assert np.mean(np.array(predicted_states[:900]) == hare_states) > 0.93
    assert np.mean(np.array(predicted_states[900:]) == wolf_states) > 0.93
    assert model.persistence[2] > 2 > abs(model.persistence[0])


def test_behaviour_states_are_independent_of_burst_size(spark):
    movements = simulate_movements(3, "hare", 1)[0]
    movements_df = frame(
        spark,
        MOVEMENT.published,
        published(movements[:32] + movements[33:500] + movements[505:]),
    )

    def fit_and_decode(steps_per_burst: int) -> list:
        bursts_df = behaviour.make_bursts(movements_df, steps_per_burst)
        model = behaviour.fit(bursts_df, max_iterations=2)
        assert not model.converged
        return values(
            behaviour.decode(bursts_df, model), "row_id", "state", "probability"
        )

    expected = [
        (row_id, state, pytest.approx(probability, abs=1e-9))
        for row_id, state, probability in fit_and_decode(10_000)
    ]
    assert fit_and_decode(16) == expected and fit_and_decode(256) == expected


def test_assigns_state_to_every_distinct_movement(spark):
    edge_cases = [
        make_movement(1, None),
        make_movement(2, (INSIDE, INSIDE), speed=0),
        make_movement(3, speed=-4),
        make_movement(9, speed=3e38),
    ]
    rows = published([*edge_cases, make_movement(1, project="alone"), make_movement(1)])
    bursts_df = behaviour.make_bursts(frame(spark, MOVEMENT.published, rows))
    decoded = values(
        behaviour.decode(bursts_df, behaviour.fit(bursts_df)),
        "row_id",
        "state",
        "probability",
    )
    assert [row[0] for row in decoded] == [1, 2, 3, 4, 5]
    assert all(
        state in behaviour.STATES and 1 / 3 <= probability <= 1
        for _, state, probability in decoded
    )
