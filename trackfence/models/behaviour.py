"""Classify movements as resting, feeding or travelling with a hidden Markov model (HMM).

In each state, log speed is normally distributed and the turning angle follows a von Mises distribution
centred on 0 or 180 degrees. Speeds are standardised per project first, so that species with different
typical speeds can share one model.

Tracks are split into bursts of bounded length. Each burst is reduced to a 3x3 transfer matrix, and the
forward and backward messages are propagated through those, so results don't depend on burst boundaries.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackfence.functions.geometry import first_vertex, last_vertex
from trackfence.functions.sphere import Position, bearing
from trackfence.model import ANIMAL_KEY, MOVEMENT, STEP_ORDER
from trackfence.operators.publishing import deduplicate_published
from trackfence.operators.skew import join_key_summary
from trackfence.operators.tracks import TrackWindow, nearest_non_null
from trackfence.runtime.limits import broadcast_if_small
from trackfence.runtime.workspace import materialize

STATES = ["resting", "feeding", "travelling"]
N_STATES = len(STATES)

MIN_STEPS_PER_BURST = 256

# Convergence tolerance: training stops when an iteration improves the log-likelihood per step by at most this much.
MIN_GAIN = 2e-3
MIN_SPREAD = 0.05

# Column indices into the per-state expected counts. The transition counts follow these columns.
_STEPS, _PACE, _PACE_SQUARED, _TURNS, _STRAIGHTNESS, _LIKELIHOOD, _N_SUMS = range(7)

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class BehaviourModel:
    """HMM parameters, with states ordered from slowest to fastest.

    Attributes:
        shares: the relative frequency of each state, also used as the initial state distribution.
        transitions: the state transition probability matrix.
        pace, spread: the mean and standard deviation of the standardised log speed.
        persistence: the signed von Mises concentration; positive for keeping course, negative for reversing.
        converged: whether training met the convergence tolerance within the iteration limit.
    """

    shares: np.ndarray
    transitions: np.ndarray
    pace: np.ndarray
    spread: np.ndarray
    persistence: np.ndarray
    converged: bool = False

    @classmethod
    def first_guess(cls) -> BehaviourModel:
        uniform = np.full(N_STATES, 1 / N_STATES)
        return cls(
            uniform,
            0.7 * np.eye(N_STATES) + 0.3 * uniform,
            np.linspace(-1.2, 1.2, N_STATES),
            1.2 * uniform,
            0 * uniform,
        )

    @classmethod
    def from_counts(cls, counts: np.ndarray) -> BehaviourModel:
        """Estimate parameters from expected counts (M-step). One pseudo-count per state keeps them all defined."""
        prior = cls.first_guess()
        n_steps = counts[:, _STEPS] + 1
        mean = (counts[:, _PACE] + prior.pace) / n_steps
        variance = (
            counts[:, _PACE_SQUARED] + prior.pace**2 + prior.spread**2
        ) / n_steps - mean**2
        mean_cosine = np.clip(
            counts[:, _STRAIGHTNESS] / (counts[:, _TURNS] + 1), -0.99, 0.99
        )
        transition_counts = counts[:, _N_SUMS:] + prior.transitions
        order = np.argsort(mean)
        return cls(
            shares=(n_steps / n_steps.sum())[order],
            transitions=(
                transition_counts / transition_counts.sum(axis=1, keepdims=True)
            )[np.ix_(order, order)],
            pace=mean[order],
            spread=np.sqrt(np.maximum(variance, MIN_SPREAD**2))[order],
            persistence=(mean_cosine * (2 - mean_cosine**2) / (1 - mean_cosine**2))[
                order
            ],
        )


def make_bursts(
    published_movements: DataFrame, steps_per_burst: int | None = None
) -> DataFrame:
    """Deduplicate each animal's movements, group them into ordered ``steps`` arrays and materialize the result.

    The default burst size is about the square root of the total step count, which also bounds the bursts per animal.
    """
    steps_per_burst = steps_per_burst or max(
        MIN_STEPS_PER_BURST, math.isqrt(published_movements.count())
    )
    start = Position.of(first_vertex())
    end = Position.of(last_vertex())
    has_bearing = f"{first_vertex()} != {last_vertex()}"
    steps = deduplicate_published(published_movements, MOVEMENT).selectExpr(
        "row_id",
        *MOVEMENT.key,
        "log1p(greatest(speed, 0)) AS log_speed",
        f"IF({has_bearing}, {bearing(start, end)}, NULL) AS course_out",
        f"IF({has_bearing}, {bearing(end, start)} + 180, NULL) AS course_in",
    )
    speed_stats = steps.groupBy("project_id").agg(
        F.avg("log_speed").alias("mean"), F.stddev_pop("log_speed").alias("deviation")
    )
    is_contiguous = "start_date <=> before.end_date"
    step_struct = f"""
        struct(
            start_date, end_date, row_id, {is_contiguous} AS follows,
            (log_speed - mean) / greatest(deviation, {MIN_SPREAD}) AS pace,
            IF({is_contiguous}, cos(radians(course_out - before.course_in)), NULL) AS straightness
        )
    """
    return materialize(
        TrackWindow.of(
            join_key_summary(steps, speed_stats, ["project_id"]),
            STEP_ORDER,
            derived_from=published_movements,
        )
        .with_earlier(before=nearest_non_null("struct(end_date, course_in)"))
        .with_count("place")
        .rows.groupBy(
            *ANIMAL_KEY, F.expr(f"(place - 1) DIV {steps_per_burst} AS burst")
        )
        .agg(F.expr(f"sort_array(collect_list({step_struct})) AS steps"))
    )


def fit(bursts: DataFrame, max_iterations: int = 100) -> BehaviourModel:
    """Train with Baum-Welch, aggregating a small matrix of expected counts per iteration. Warn on non-convergence."""
    observations = bursts.withColumn(
        "steps", F.expr("arrays_zip(steps.follows, steps.pace, steps.straightness)")
    )
    model = BehaviourModel.first_guess()
    log_likelihood = -np.inf
    n_bursts = bursts.count()
    for _ in range(max_iterations):
        counts = _compute_expected_counts(
            _add_burst_messages(observations, n_bursts, model), model
        )
        model = BehaviourModel.from_counts(counts)
        gain = counts[:, _LIKELIHOOD].sum() - log_likelihood
        log_likelihood = counts[:, _LIKELIHOOD].sum()
        if gain <= MIN_GAIN * counts[:, _STEPS].sum():
            return replace(model, converged=True)
    log.warning(
        "the behaviour model has not converged after %d iterations", max_iterations
    )
    return model


def decode(bursts: DataFrame, model: BehaviourModel) -> DataFrame:
    """Return each movement's most probable ``state`` given its whole track, and its posterior ``probability``."""

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            posteriors, _ = _forward_backward(batch, model)
            steps, burst_idx = (
                batch["steps"].flatten(),
                batch["steps"].value_parent_indices(),
            )
            yield pa.record_batch(
                {
                    "row_id": steps.field("row_id"),
                    **{name: batch[name].take(burst_idx) for name in ANIMAL_KEY},
                    **{name: steps.field(name) for name in STEP_ORDER},
                    "state": pa.array(STATES).take(posteriors.argmax(axis=1)),
                    "probability": posteriors.max(axis=1),
                }
            )

    return _add_burst_messages(bursts, bursts.count(), model).mapInArrow(
        decode_batches,
        "row_id bigint, project_id string, animal_id string, start_date timestamp_ntz, end_date timestamp_ntz,"
        " state string, probability double",
    )


def _compute_expected_counts(bursts: DataFrame, model: BehaviourModel) -> np.ndarray:
    def compute_batch_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, counts = _forward_backward(batch, model)
            yield pa.record_batch({"counts": [counts.ravel()]})

    sum_exprs = [
        f"coalesce(sum(counts[{i}]), 0D)"
        for i in range(N_STATES * (_N_SUMS + N_STATES))
    ]
    return np.reshape(
        bursts.mapInArrow(compute_batch_counts, "counts array<double>")
        .selectExpr(*sum_exprs)
        .collect()[0],
        (N_STATES, -1),
    )


def _add_burst_messages(
    bursts: DataFrame, n_bursts: int, model: BehaviourModel
) -> DataFrame:
    """Add each burst's incoming forward (``before``) and backward (``after``) messages from the rest of its track."""

    def compute_transfer_matrices(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            transfers = _StepBatch(batch["steps"], model).transfer_matrices()
            yield batch.drop_columns("steps").append_column(
                "transfer", _to_list_array(transfers)
            )

    def propagate_messages(track: pa.Table) -> pa.Table:
        track = track.sort_by("burst")
        transfers = (
            track["transfer"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(-1, N_STATES, N_STATES)
        )
        forward, backward = np.full((2, len(track), N_STATES), 1 / N_STATES)
        for i in range(1, len(track)):
            forward[i] = _normalise(forward[i - 1] @ transfers[i - 1])
            backward[-i - 1] = _normalise(transfers[-i] @ backward[-i])
        messages = track.drop_columns("transfer").append_column(
            "before", _to_list_array(forward)
        )
        return messages.append_column("after", _to_list_array(backward))

    key_schema = "project_id string, animal_id string, burst bigint"
    transfers = bursts.mapInArrow(
        compute_transfer_matrices, f"{key_schema}, transfer array<double>"
    )
    messages = transfers.groupBy(*ANIMAL_KEY).applyInArrow(
        propagate_messages, f"{key_schema}, before array<double>, after array<double>"
    )
    return bursts.join(broadcast_if_small(messages, n_bursts), [*ANIMAL_KEY, "burst"])


class _StepBatch:
    """The flattened steps of a batch of bursts, with their scaled emission likelihoods per state in ``fits``.

    A step that isn't contiguous with the previous one starts a new sequence, independent of the previous state.
    """

    def __init__(self, bursts: pa.ListArray, model: BehaviourModel):
        steps = bursts.flatten()
        lengths = bursts.value_lengths().to_numpy()
        self._model = model
        self.follows = steps.field("follows").to_numpy(zero_copy_only=False)
        scaled_speed = steps.field("pace").to_numpy()
        turn_cosine = steps.field("straightness").fill_null(0).to_numpy()
        has_turn = steps.field("straightness").is_valid().to_numpy(zero_copy_only=False)
        self.observations = np.column_stack(
            [
                np.ones_like(scaled_speed),
                scaled_speed,
                scaled_speed**2,
                has_turn,
                turn_cosine,
            ]
        )

        log_emissions = -(
            ((scaled_speed[:, None] - model.pace) / model.spread) ** 2
        ) / 2 - np.log(model.spread)
        log_emissions += turn_cosine[:, None] * model.persistence - has_turn[
            :, None
        ] * np.log(np.i0(model.persistence))
        self.peak = log_emissions.max(axis=1)
        self.fits = np.exp(log_emissions - self.peak[:, None])

        # Vectorise across bursts: process all first steps together, then all second steps, and so on.
        self.last = np.cumsum(lengths) - 1
        active_bursts = (
            np.flatnonzero(lengths > depth) for depth in range(lengths.max())
        )
        self.by_depth = [
            (burst_idx, (self.last + 1 - lengths)[burst_idx] + depth)
            for depth, burst_idx in enumerate(active_bursts)
        ]

    def moves_into(self, step_idx: np.ndarray) -> np.ndarray:
        """Return each given step's transition matrix, weighted by its emission likelihoods."""
        transition_probs = np.where(
            self.follows[step_idx, None, None],
            self._model.transitions,
            self._model.shares,
        )
        return transition_probs * self.fits[step_idx, None, :]

    def transfer_matrices(self) -> np.ndarray:
        """Return the normalised product of each burst's emission-weighted transition matrices."""
        products = np.tile(np.eye(N_STATES), (len(self.last), 1, 1))
        for burst_idx, step_idx in self.by_depth:
            products[burst_idx] = _normalise(
                products[burst_idx] @ self.moves_into(step_idx), (1, 2)
            )
        return products


def _forward_backward(
    batch: pa.RecordBatch, model: BehaviourModel
) -> tuple[np.ndarray, np.ndarray]:
    """Compute each step's state posteriors and the expected counts for all bursts in a batch (E-step)."""
    steps = _StepBatch(batch["steps"], model)
    forward, backward = (
        np.array(batch[name].flatten()).reshape(-1, N_STATES)
        for name in ("before", "after")
    )
    prev_alpha = np.empty_like(steps.fits)
    scale = np.empty(len(steps.fits))
    for burst_idx, step_idx in steps.by_depth:
        prev_alpha[step_idx] = forward[burst_idx]
        joint = np.einsum(
            "ni,nij->nj", prev_alpha[step_idx], steps.moves_into(step_idx)
        )
        scale[step_idx], forward[burst_idx] = joint.sum(axis=1), _normalise(joint)

    beta = np.empty_like(steps.fits)
    for burst_idx, step_idx in steps.by_depth[::-1]:
        beta[step_idx] = backward[burst_idx]
        backward[burst_idx] = _normalise(
            np.einsum("nij,nj->ni", steps.moves_into(step_idx), beta[step_idx])
        )

    transition_posteriors = _normalise(
        prev_alpha[:, :, None]
        * steps.moves_into(np.arange(len(scale)))
        * beta[:, None, :],
        (1, 2),
    )
    posteriors = np.minimum(transition_posteriors.sum(axis=1), 1)
    step_stats = np.column_stack([steps.observations, np.log(scale) + steps.peak])
    return posteriors, np.hstack(
        [posteriors.T @ step_stats, transition_posteriors[steps.follows].sum(axis=0)]
    )


def _normalise(weights: np.ndarray, axes: int | tuple[int, ...] = -1) -> np.ndarray:
    return weights / weights.sum(axis=axes, keepdims=True)


def _to_list_array(rows: np.ndarray) -> pa.Array:
    return pa.FixedSizeListArray.from_arrays(rows.ravel(), rows[0].size).cast(
        pa.list_(pa.float64())
    )
