"""Binary logistic regression on binned features, trained from aggregated counts."""

from __future__ import annotations

import json
import logging
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackfence.runtime.workspace import materialize

log = logging.getLogger(__name__)


class Feature(NamedTuple):
    """A SQL expression and its bin edges in ascending order. Nulls get their own bin."""

    value: str
    limits: Sequence[float]

    @property
    def bins(self) -> range:
        """The feature's bin indices."""
        return range(len(self.limits) + 2)

    def bin_number(self) -> str:
        """Return a SQL expression for the value's bin index."""
        when_clauses = " ".join(
            f"WHEN {self.value} < {edge} THEN {bin_idx}"
            for bin_idx, edge in enumerate(self.limits, 1)
        )
        return f"CASE WHEN ({self.value}) IS NULL THEN 0 {when_clauses} ELSE {self.bins[-1]} END"


class Classifier(NamedTuple):
    """A fitted model: the binned features, one weight per bin, and the intercept."""

    features: list[Feature]
    weights: list[list[float]]
    intercept: float
    converged: bool

    def score(self, examples: DataFrame) -> DataFrame:
        """Add ``score``, the predicted probability of the positive class, using one weight lookup per feature."""
        terms = [
            f"array({', '.join(f'{weight}D' for weight in weights)})[{feature.bin_number()}]"
            for feature, weights in zip(self.features, self.weights)
        ]
        return examples.selectExpr(
            "*", f"1 / (1 + exp(-({self.intercept}D + {' + '.join(terms)}))) AS score"
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model as a single line of JSON in a new directory."""
        spark.range(1, numPartitions=1).select(
            F.lit(json.dumps(self._asdict()))
        ).write.text(path)
        log.info("stored the model in %s", path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Classifier:
        """Load a saved model."""
        params = json.loads(spark.read.text(path).first().value)
        return cls(
            **params
            | {"features": [Feature(*feature) for feature in params["features"]]}
        )


def train(
    examples: DataFrame,
    features: Sequence[Feature],
    label_col: str,
    max_iterations: int = 200,
) -> Classifier:
    """Fit a logistic regression with one weight per bin. Non-convergence is logged and recorded on the model.

    The examples are scanned once and counted per combination of bins and label. The solver iterates over
    that aggregate, whose size is bounded regardless of input size. One pseudo-count per class keeps the
    fit defined when there are few or no examples.
    """
    features_by_col = {f"bin_{i}": feature for i, feature in enumerate(features)}
    bin_cols = [
        F.expr(f"{feature.bin_number()} AS {name}")
        for name, feature in features_by_col.items()
    ]
    counts = examples.groupBy(
        F.expr(f"CAST({label_col} AS DOUBLE) AS label"), *bin_cols
    ).count()
    pseudo_counts = examples.sparkSession.sql(
        "SELECT explode(array(0D, 1D)) AS label, 1L AS count"
    )

    one_hot_exprs = [
        f"IF({name} = {bin_idx}, 1D, 0D)"
        for name, feature in features_by_col.items()
        for bin_idx in feature.bins
    ]
    training_df = (
        counts.unionByName(pseudo_counts, allowMissingColumns=True)
        # Sort these few thousand rows in a single partition so the fit is exactly reproducible.
        .repartition(1)
        .sortWithinPartitions(*counts.columns)
        .withColumn(
            "features", array_to_vector(F.expr(f"array({', '.join(one_hot_exprs)})"))
        )
    )
    lr_model = LogisticRegression(
        weightCol="count", regParam=1e-3, maxIter=max_iterations, tol=1e-4
    ).fit(materialize(training_df))
    if not (converged := lr_model.summary.totalIterations < max_iterations):
        log.warning(
            "the model of %s has not converged after %d iterations",
            label_col,
            max_iterations,
        )
    weights = iter(lr_model.coefficients.toArray().tolist())
    return Classifier(
        list(features),
        [[next(weights) for _ in feature.bins] for feature in features],
        lr_model.intercept,
        converged,
    )


def backtest(
    examples: DataFrame,
    features: Sequence[Feature],
    label_col: str,
    label_date_col: str,
    cutoff: str,
    model_path: str,
) -> DataFrame:
    """Train on historical examples, save the model, and score those with ``fix_date`` on or after ``cutoff``.

    Training uses only examples whose label was known before the cutoff, according to ``label_date_col``.
    """
    examples = materialize(examples)
    cutoff_ts = F.lit(cutoff).cast("timestamp_ntz")
    model = train(
        examples.filter(F.col(label_date_col) < cutoff_ts), features, label_col
    )
    model.save(examples.sparkSession, model_path)
    return model.score(examples.filter(F.col("fix_date") >= cutoff_ts)).select(
        "fix_id", label_col, "score"
    )
