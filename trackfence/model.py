"""Data model shared by all jobs: keys, measures and the two published record types."""

from __future__ import annotations

from dataclasses import dataclass

ANIMAL_KEY = ["project_id", "animal_id"]
MOVEMENT_KEY = [*ANIMAL_KEY, "start_date", "end_date"]
TRACK_ORDER = ["fix_date", "fix_id"]
STEP_ORDER = ["start_date", "end_date"]

MEASURES = ["duration", "distance", "speed"]
LABEL_COLUMN_BY_MEASURE = {measure: f"{measure}_t" for measure in MEASURES}


@dataclass(frozen=True, eq=False)
class RecordKind:
    """A record type published to the map, with its key columns, creation order and table names."""

    name: str
    key: list[str]
    creation_order: list[str]
    source: str
    ledger: str
    published: str
    handover: str


LOCATION = RecordKind(
    name="location",
    key=["fix_id"],
    creation_order=[*ANIMAL_KEY, *TRACK_ORDER],
    source="locations",
    ledger="location_ledger",
    published="published_locations",
    handover="location_handover",
)
MOVEMENT = RecordKind(
    name="movement",
    key=MOVEMENT_KEY,
    creation_order=MOVEMENT_KEY,
    source="movements",
    ledger="movement_ledger",
    published="published_movements",
    handover="movement_handover",
)
KINDS = (LOCATION, MOVEMENT)

STATE_TABLES = (
    LOCATION.published,
    LOCATION.ledger,
    MOVEMENT.published,
    MOVEMENT.ledger,
)
