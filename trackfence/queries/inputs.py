"""Shared helpers for loading the input tables of named queries."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from trackfence.model import KINDS, RecordKind
from trackfence.operators.changes import find_additions, find_retractions
from trackfence.operators.geofence import Geofence
from trackfence.plans.setup import register_external_tables
from trackfence.runtime.parallel import map_in_parallel
from trackfence.runtime.workspace import new_scratch_path
from trackfence.sources.store import StateStore
from trackfence.sources.tables import ParquetSource, Source

# A path to a folder of tables, or a source that is already open.
Folder = str | ParquetSource


def open_source_for_read(spark: SparkSession, folder: Folder) -> ParquetSource:
    """Open the source for a read-only query, skipping schema validation."""
    return (
        folder
        if isinstance(folder, ParquetSource)
        else ParquetSource(spark, folder, verify=False)
    )


def open_source_for_write(spark: SparkSession, folder: Folder) -> ParquetSource:
    """Open the source for a job that writes, with schema validation enabled."""
    return folder if isinstance(folder, ParquetSource) else ParquetSource(spark, folder)


def open_with_scratch_state(
    spark: SparkSession, folder: Folder, *state_tables: str
) -> tuple[ParquetSource, StateStore]:
    """Open the source and a scratch state store initialized from ``state_tables``."""
    tables = open_source_for_write(spark, folder)
    store = StateStore(spark, new_scratch_path(spark, "state"))
    register_external_tables(store, tables, state_tables)
    return tables, store


def get_pending_additions(tables: Source, kind: RecordKind) -> DataFrame:
    """Return the source rows that the next sync will try to publish."""
    geofence = Geofence(tables["boundaries"])
    return find_additions(
        kind,
        tables[kind.source],
        tables[kind.ledger],
        geofence,
        tables["opted_projects"],
    )


def get_pending_retractions(tables: Source, kind: RecordKind) -> DataFrame:
    """Return the keys that the next sync will retract, with the reason for each."""
    return find_retractions(
        kind, tables[kind.source], tables[kind.ledger], Geofence(tables["boundaries"])
    )


def union_kinds(
    spark: SparkSession, build_df: Callable[[RecordKind], DataFrame]
) -> DataFrame:
    """Union the results of ``build_df`` for locations and movements, adding a leading ``kind`` column."""
    dfs = map_in_parallel(
        spark,
        lambda kind: build_df(kind).selectExpr(f"'{kind.name}' AS kind", "*"),
        KINDS,
    )
    return reduce(DataFrame.union, dfs)
