"""Collapse exact duplicates to one representative per text for similarity search."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackfence.llm.support.documents import TEXT_KEY
from trackfence.llm.support.stages import (
    CheckpointedStage,
    skew_safe_join,
    checkpoint_stage,
)


class DistinctTexts:
    """The distinct texts in ``occurrences``, whose rows have a ``place``, a fingerprint and text-level attributes.

    ``rows`` has one row per text with those attributes, its ``first`` place and its occurrence count, ``group_size``.
    """

    def __init__(self, occurrences: CheckpointedStage):
        self._occurrences = occurrences
        by_text = occurrences.rows.groupBy(*occurrences.rows.drop("place").columns)
        distinct = checkpoint_stage(
            by_text.agg(F.min("place").alias("first"), F.count("*").alias("group_size"))
        )
        self.rows = distinct.rows
        self.count = distinct.count

    def grouped(self, compared: DataFrame, components: DataFrame) -> DataFrame:
        """Return every occurrence with the ``first`` place and ``group_size`` of its duplicate group.

        A group is all occurrences of one text or, for ``compared`` texts labeled in ``components``, of all texts
        in the same connected component.
        """
        text_stats = self.rows.select(*TEXT_KEY, "first", "group_size")
        labels = compared.select(*TEXT_KEY).join(components.hint("merge"), "node")
        labeled = checkpoint_stage(text_stats.join(labels.hint("merge"), TEXT_KEY))
        component_agg = F.expr(
            "struct(min(first) AS first, sum(group_size) AS group_size) AS whole"
        )
        component_groups = skew_safe_join(
            labeled, labeled.rows.groupBy("component").agg(component_agg), ["component"]
        )
        exact_groups = text_stats.filter("group_size > 1").join(
            labeled.rows.hint("merge"), TEXT_KEY, "left_anti"
        )
        groups = component_groups.select(*TEXT_KEY, "whole.*").unionByName(exact_groups)
        joined = skew_safe_join(self._occurrences, groups, TEXT_KEY, "left")
        return joined.withColumn("first", F.coalesce("first", "place")).fillna(
            1, ["group_size"]
        )


def deduplicate_by_node(texts: DataFrame, **sum_exprs: str) -> CheckpointedStage:
    """Checkpoint one row per ``node``, dropping duplicates from repeated fetches."""
    return checkpoint_stage(
        texts.groupBy("node")
        .agg(F.min(F.struct(*texts.columns)).alias("one"))
        .select("one.*"),
        **sum_exprs,
    )
