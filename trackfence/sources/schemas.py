"""Declared schemas for all source and state tables.

Timestamps have no time zone. Durations are in hours, distances in metres and speeds in metres per hour.
"""

from __future__ import annotations

from pyspark.sql.types import StructType

VERTEX = "struct<lon:double,lat:double>"
POINT = "struct<lon:double,lat:double,srid:int>"
LINE = f"struct<coords:array<{VERTEX}>,srid:int>"
AREA = f"struct<polygons:array<array<array<{VERTEX}>>>,srid:int>"

_ANIMAL_FIELDS = {"project_id": "string", "animal_id": "string"}
_MOVEMENT_KEY_FIELDS = {
    **_ANIMAL_FIELDS,
    "start_date": "timestamp_ntz",
    "end_date": "timestamp_ntz",
}
_FIX_FIELDS = {"fix_id": "bigint", **_ANIMAL_FIELDS, "fix_date": "timestamp_ntz"}
_LOCATION_FIELDS = {**_FIX_FIELDS, "geom": POINT, "status": "string"}
_MOVEMENT_FIELDS = {
    **_MOVEMENT_KEY_FIELDS,
    "duration": "double",
    "distance": "double",
    "speed": "double",
    "geom": LINE,
}
_BOUNDARY_FIELDS = {"project_id": "string", "area": AREA}
_TRANSFER_FIELDS = {
    "transfer_id": "bigint",
    "kind": "string",
    **_ANIMAL_FIELDS,
    "fix_id": "bigint",
    "fix_date": "string",
    "lat": "double",
    "lon": "double",
    "start_date": "string",
    "end_date": "string",
    "duration": "double",
    "distance": "double",
    "speed": "double",
    "wkt": "string",
}
_CORRECTION_FIELDS = {
    "correction_id": "bigint",
    "kind": "string",
    "row_id": "bigint",
    "lon": "double",
    "lat": "double",
    "speed": "double",
}

TABLES: dict[str, dict[str, str]] = {
    # Source tables.
    "locations": _LOCATION_FIELDS,
    "movements": _MOVEMENT_FIELDS,
    "boundaries": _BOUNDARY_FIELDS,
    "opted_projects": {"project_id": "string"},
    # Incoming changes to process.
    "location_changes": {
        "change_id": "bigint",
        "changed_at": "timestamp_ntz",
        "op": "string",
        **_LOCATION_FIELDS,
    },
    "transfer_rows": _TRANSFER_FIELDS,
    "corrections": _CORRECTION_FIELDS,
    "boundary_drafts": _BOUNDARY_FIELDS,
    # Rows published to the map, and ledgers of the keys already published.
    "published_locations": {
        "row_id": "bigint",
        **_ANIMAL_FIELDS,
        "fix_date": "timestamp_ntz",
        "fix_id": "bigint",
        "geom": POINT,
    },
    "published_movements": {
        "row_id": "bigint",
        **_MOVEMENT_KEY_FIELDS,
        "duration": "float",
        "distance": "float",
        "speed": "float",
        "duration_t": "string",
        "distance_t": "string",
        "speed_t": "string",
        "geom": LINE,
    },
    "location_ledger": {"fix_id": "bigint"},
    "movement_ledger": _MOVEMENT_KEY_FIELDS,
    # Quarantined and rejected rows.
    "quarantined_movements": _MOVEMENT_FIELDS,
    "quarantined_transfers": {**_TRANSFER_FIELDS, "outcome": "string"},
    "rejected_corrections": {**_CORRECTION_FIELDS, "reason": "string"},
    # Fixes retracted and added on each replayed day.
    "replayed_changes": {"run_date": "date", "fix_id": "bigint", "action": "string"},
    # Tables maintained by streaming queries.
    "live_locations": {**_FIX_FIELDS, "geom": POINT, "change_id": "bigint"},
    "latest_positions": {**_FIX_FIELDS, "geom": POINT},
    "daily_counts": {
        "project_id": "string",
        "fix_day": "date",
        "n_fixes": "bigint",
        "hidden": "bigint",
        "no_point": "bigint",
        "outside": "bigint",
    },
    "crossing_alerts": {
        **_FIX_FIELDS,
        "direction": "string",
        "previous_fix_id": "bigint",
    },
    "applied_changes": {"fix_id": "bigint", "change_id": "bigint"},
    "sided_fixes": {"slice": "int", **_FIX_FIELDS, "inside": "boolean"},
    "month_end_fixes": {"slice": "int", **_FIX_FIELDS, "inside": "boolean"},
}

# Per-run change feed of each published table, for syncing an external map.
TABLES |= {
    f"{kind}_handover": {
        "run": "bigint",
        "op": "string",
        **TABLES[f"published_{kind}s"],
    }
    for kind in ("location", "movement")
}

# Sort columns for stored rows. Each table uses the ones it has.
_STORAGE_ORDER = [
    "run",
    "slice",
    "project_id",
    "animal_id",
    "fix_day",
    "fix_date",
    "start_date",
    "fix_id",
]


class SchemaError(ValueError):
    """A declared column is missing from a table or has the wrong type."""


def columns(table: str) -> list[str]:
    """Return a table's declared column names in order."""
    return list(TABLES[table])


def order(table: str) -> list[str]:
    """Return a table's sort columns, which cluster rows that are read and updated together."""
    return [name for name in _STORAGE_ORDER if name in TABLES[table]] or columns(table)[
        :1
    ]


def ddl(table: str) -> str:
    """Return a table's declared schema as a DDL string."""
    return ", ".join(f"{name} {data_type}" for name, data_type in TABLES[table].items())


def require_schema(table: str, actual_schema: StructType) -> None:
    """Raise :class:`SchemaError` if a declared column is missing or has the wrong type. Extra columns are allowed."""
    actual_types = {
        field.name: field.dataType.simpleString() for field in actual_schema
    }
    errors = [
        f"{name} should be {data_type} but is {actual_types.get(name, 'missing')}"
        for name, data_type in TABLES[table].items()
        if actual_types.get(name) != data_type
    ]
    if errors:
        raise SchemaError(f"{table}: {'; '.join(errors)}")
