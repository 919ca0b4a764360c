"""Spatiotemporal encounters between animals and the resulting contact groups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackfence.model import ANIMAL_KEY
from trackfence.operators.components import connected_components
from trackfence.operators.proximity import find_contacts, find_meetings
from trackfence.operators.rules import VISIBLE
from trackfence.operators.skew import join_key_summary
from trackfence.operators.tallies import count_by_conditions
from trackfence.runtime.workspace import materialize


def find_encounters(
    locations: DataFrame, max_metres: float = 200, max_seconds: int = 600
) -> DataFrame:
    """Return one row per animal pair that met, with the count of matching visible fix pairs and first and last times."""
    return find_meetings(locations.filter(VISIBLE), max_metres, max_seconds).selectExpr(
        "a.project_id AS project_a",
        "a.animal_id AS animal_a",
        "b.project_id AS project_b",
        "b.animal_id AS animal_b",
        "* EXCEPT (a, b)",
    )


def find_contact_groups(
    locations: DataFrame, max_metres: float = 200, max_seconds: int = 600
) -> DataFrame:
    """Assign every animal to its connected component in the contact graph, identified by the smallest member key."""
    edges = materialize(
        find_contacts(locations.filter(VISIBLE), max_metres, max_seconds)
    )
    components = connected_components(edges)
    component_stats = components.groupBy("component").agg(
        F.min("node").alias("smallest"), F.count("*").alias("group_size")
    )
    memberships = join_key_summary(
        components, component_stats, ["component"]
    ).selectExpr("node.*", "smallest", "group_size")
    degrees = count_by_conditions(
        edges.selectExpr("inline(array(a, b))"), ANIMAL_KEY, n_contacts="true"
    )
    return (
        locations.select(*ANIMAL_KEY)
        .distinct()
        .join(memberships, ANIMAL_KEY, "left")
        .join(degrees, ANIMAL_KEY, "left")
        .selectExpr(
            *ANIMAL_KEY,
            *(
                f"coalesce(smallest.{name}, {name}) AS group_{name}"
                for name in ANIMAL_KEY
            ),
            "coalesce(group_size, 1) AS group_size",
            "coalesce(n_contacts, 0) AS n_contacts",
        )
    )
