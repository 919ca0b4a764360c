"""Jobs that modify the published state, each run against a scratch state store."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trackfence.analytics import previews
from trackfence.functions.geometry import coordinates, line_ends
from trackfence.model import (
    ANIMAL_KEY,
    KINDS,
    LABEL_COLUMN_BY_MEASURE,
    LOCATION,
    MEASURES,
    MOVEMENT,
    MOVEMENT_KEY,
    STATE_TABLES,
    RecordKind,
)
from trackfence.operators.geofence import Geofence
from trackfence.operators.ledger import filter_untracked
from trackfence.operators.publishing import to_common_layout
from trackfence.plans import (
    backlog,
    corrections,
    handover,
    loading,
    maintenance,
    setup,
    sync,
)
from trackfence.plans.drill import simulate_sync_failure
from trackfence.plans.updates import row_id_counter_name, allocate_row_ids
from trackfence.quality import reconcile
from trackfence.queries.inputs import Folder, union_kinds, open_with_scratch_state
from trackfence.runtime.workspace import materialize
from trackfence.sources.store import Snapshot, StateStore


def sync_run(spark: SparkSession, folder: Folder) -> DataFrame:
    """Run the scheduled sync and report retractions, quarantined rows and additions per record kind."""
    tables, store = open_with_scratch_state(spark, folder, *STATE_TABLES)
    return sync.run_sync(tables, store, tables["opted_projects"]).report()


def sync_locations(spark: SparkSession, folder: Folder) -> DataFrame:
    """Sync only the fixes and return the published table with new rows flagged."""
    return _run_sync(spark, folder, LOCATION).select(
        "row_id", *ANIMAL_KEY, "fix_date", "fix_id", *coordinates(), "is_new"
    )


def sync_movements(spark: SparkSession, folder: Folder) -> DataFrame:
    """Sync only the movements and return the published table with new rows flagged."""
    published_df = _run_sync(spark, folder, MOVEMENT)
    return published_df.select(
        "row_id",
        *MOVEMENT_KEY,
        *MEASURES,
        *LABEL_COLUMN_BY_MEASURE.values(),
        *line_ends(),
        "is_new",
    )


def sync_change_set(spark: SparkSession, folder: Folder) -> DataFrame:
    """Sync twice to check idempotency, update a replica from the stored change sets, and return the changes."""
    tables, store = open_with_scratch_state(spark, folder, *STATE_TABLES)
    _, replica_store = open_with_scratch_state(
        spark, tables, *(kind.published for kind in KINDS)
    )
    first_state, second_state = (
        sync.run_sync(tables, store, tables["opted_projects"], strict=False).state
        for _ in range(2)
    )
    if second_state != first_state:
        raise RuntimeError("a second sync of the same source handed over changes")
    snapshot = StateStore(spark, store.folder).snapshot()
    handover.validate_replica(handover.sync_replica(replica_store, snapshot), snapshot)
    return union_kinds(
        spark,
        lambda kind: to_common_layout(
            handover.read_changes_after(snapshot, kind, 0), kind, "op"
        ),
    )


def sync_restart_after_stop(spark: SparkSession, folder: Folder) -> DataFrame:
    """Fail a sync between the published table and ledger writes, rerun it, and count keys per animal."""
    tables, store = open_with_scratch_state(spark, folder)
    setup.copy_tables(store, tables)
    simulate_sync_failure(
        tables, store, tables["opted_projects"], unwritten=MOVEMENT.ledger
    )
    sync.run_sync(tables, store, tables["opted_projects"])
    state = store.snapshot()
    return union_kinds(
        spark,
        lambda kind: reconcile.count_keys_per_animal(
            kind, state[kind.ledger], state[kind.published]
        ),
    )


def setup_and_first_publish(spark: SparkSession, folder: Folder) -> DataFrame:
    """Create empty state tables, publish the full backlog, and count published rows per animal."""
    tables, store = open_with_scratch_state(spark, folder)
    setup.create_tables(store)
    sync.run_sync(tables, store, tables["opted_projects"])
    state = setup.create_tables(store)
    return previews.compute_extent_per_animal(
        state[LOCATION.published], state[MOVEMENT.published]
    )


def rebuild_published_tables(spark: SparkSession, folder: Folder) -> DataFrame:
    """Rebuild the published state from scratch and report keys added and removed per project."""
    tables, store = open_with_scratch_state(spark, folder)
    setup.copy_tables(store, tables)
    state = sync.rebuild(tables, store, tables["opted_projects"]).state
    return union_kinds(
        spark,
        lambda kind: reconcile.compute_key_churn(
            kind, tables[kind.published], state[kind.published]
        ),
    )


def drop_published_tables(spark: SparkSession, folder: Folder) -> DataFrame:
    """Drop the published tables one at a time and count the rows and keys a new reader sees at each stage."""
    tables, store = open_with_scratch_state(spark, folder)
    stage_counts = [_count_rows_and_keys(setup.copy_tables(store, tables), 0)]
    for stage, kind in enumerate(KINDS, 1):
        setup.drop_published_table(StateStore(spark, store.folder), kind.published)
        stage_counts.append(
            _count_rows_and_keys(StateStore(spark, store.folder).snapshot(), stage)
        )
    return reduce(DataFrame.union, stage_counts)


def apply_removals(spark: SparkSession, folder: Folder) -> DataFrame:
    """Run only the retraction phase of the sync and return the deleted published rows."""
    takedowns = sync.run_takedown(
        *open_with_scratch_state(spark, folder, *STATE_TABLES)
    )
    return union_kinds(
        spark, lambda kind: takedowns[kind].deleted_rows.select("row_id", *ANIMAL_KEY)
    )


def apply_additions(spark: SparkSession, folder: Folder) -> DataFrame:
    """Run the sync with retractions disabled and report additions per record kind."""
    tables, store = open_with_scratch_state(spark, folder, *STATE_TABLES)
    result = sync.run_sync(
        tables, store, tables["opted_projects"], retract=False, strict=False
    )
    return result.report().drop("retracted", "rows_deleted")


def backfill_labels(spark: SparkSession, folder: Folder) -> DataFrame:
    """Backfill missing display labels on published movements and return all labels."""
    _, store = open_with_scratch_state(spark, folder, MOVEMENT.published)
    return maintenance.backfill_labels(store)[MOVEMENT.published].select(
        "row_id", *LABEL_COLUMN_BY_MEASURE.values()
    )


def load_location_rows(spark: SparkSession, folder: Folder) -> DataFrame:
    """Load location transfer rows and return each outcome, with the stored values for loaded rows."""
    tables, store = open_with_scratch_state(
        spark, folder, LOCATION.published, LOCATION.ledger
    )
    outcomes_df = loading.load_transfers(tables["transfer_rows"], LOCATION, store)
    return _select_load_outcomes(
        outcomes_df, *ANIMAL_KEY, "fix_id", "fix_date", *coordinates()
    )


def load_movement_rows(spark: SparkSession, folder: Folder) -> DataFrame:
    """Load movement transfer rows and return each outcome, with the stored values for loaded rows."""
    tables, store = open_with_scratch_state(
        spark, folder, MOVEMENT.published, MOVEMENT.ledger
    )
    outcomes_df = loading.load_transfers(tables["transfer_rows"], MOVEMENT, store)
    float_measures = [
        F.expr(f"CAST({measure} AS FLOAT) AS {measure}") for measure in MEASURES
    ]
    return _select_load_outcomes(
        outcomes_df,
        *MOVEMENT_KEY,
        *float_measures,
        F.expr("size(geom.coords) AS n_vertices"),
        *line_ends(),
    )


def correct_location_points(spark: SparkSession, folder: Folder) -> DataFrame:
    """Apply position corrections to published fixes and return every row with its correction, if any."""
    tables, store = open_with_scratch_state(spark, folder, LOCATION.published)
    applied_df = corrections.correct_points(tables["corrections"], store)
    published_df = store.snapshot()[LOCATION.published]
    return published_df.select("row_id", "fix_id", *coordinates()).join(
        applied_df, "row_id", "left"
    )


def correct_movement_speeds(spark: SparkSession, folder: Folder) -> DataFrame:
    """Apply speed corrections to published movements and return every row with its correction, if any."""
    tables, store = open_with_scratch_state(spark, folder, MOVEMENT.published)
    applied_df = corrections.correct_speeds(tables["corrections"], store)
    published_df = store.snapshot()[MOVEMENT.published]
    return published_df.select("row_id", "speed", "speed_t").join(
        applied_df, "row_id", "left"
    )


def assign_row_ids(spark: SparkSession, folder: Folder) -> DataFrame:
    """Reserve consecutive row IDs for all untracked fixes, ordered by project, animal and time."""
    tables, store = open_with_scratch_state(
        spark, folder, LOCATION.published, LOCATION.ledger
    )
    state = store.snapshot()
    untracked_df = filter_untracked(
        tables["locations"], LOCATION, state[LOCATION.ledger]
    ).select(*LOCATION.creation_order)
    numbered_df, reservation = allocate_row_ids(state, LOCATION, untracked_df)
    state.commit(reservation)
    return numbered_df.select("fix_id", "row_id")


def repair_published_state(spark: SparkSession, folder: Folder) -> DataFrame:
    """Deduplicate the published tables, align the ledgers with them, and return the remaining rows."""
    _, store = open_with_scratch_state(spark, folder, *STATE_TABLES)
    return union_kinds(spark, maintenance.repair_state(store).get)


def refresh_stale_locations(spark: SparkSession, folder: Folder) -> DataFrame:
    """Propagate source updates to the published fixes and return the changed rows."""
    tables, store = open_with_scratch_state(spark, folder, LOCATION.published)
    refreshed_df = maintenance.refresh_locations(
        tables["locations"], Geofence(tables["boundaries"]), store
    )
    return refreshed_df.select(
        "row_id", "fix_id", *ANIMAL_KEY, "fix_date", *coordinates(), "moved"
    )


def withdraw_opted_out_projects(spark: SparkSession, folder: Folder) -> DataFrame:
    """Unpublish projects that are no longer opted in and report the changes per record kind."""
    tables, store = open_with_scratch_state(spark, folder, *STATE_TABLES)
    return maintenance.withdraw_unlisted_projects(
        tables["locations"], tables["opted_projects"], store
    )


def merge_location_changes(spark: SparkSession, folder: Folder) -> DataFrame:
    """Merge the change feed into a copy of the source fixes and return the merged table."""
    tables, store = open_with_scratch_state(spark, folder, LOCATION.source)
    merged_df = backlog.merge_feed(tables["location_changes"], store)[LOCATION.source]
    return merged_df.select("fix_id", *ANIMAL_KEY, "fix_date", *coordinates(), "status")


def derive_movements(spark: SparkSession, folder: Folder) -> DataFrame:
    """Merge the change feed, regenerate movements from the visible fixes, and return the stored result."""
    tables, store = open_with_scratch_state(spark, folder, LOCATION.source)
    backlog.merge_feed(tables["location_changes"], store)
    return backlog.regenerate_movements(store)[MOVEMENT.source].select(
        *MOVEMENT_KEY, *MEASURES, *line_ends()
    )


def replay_daily_syncs(spark: SparkSession, folder: Folder) -> DataFrame:
    """Replay the change feed and report the retractions and additions of each daily sync."""
    tables, store = open_with_scratch_state(spark, folder, LOCATION.ledger)
    return backlog.replay_daily_syncs(
        tables["locations"],
        tables["location_changes"],
        Geofence(tables["boundaries"]),
        tables["opted_projects"],
        store,
    )


def _run_sync(spark: SparkSession, folder: Folder, kind: RecordKind) -> DataFrame:
    tables, store = open_with_scratch_state(spark, folder, kind.published, kind.ledger)
    previous_max_id = store.snapshot().counters[row_id_counter_name(kind)]
    state = sync.run_sync(
        tables, store, tables["opted_projects"], [kind], strict=False
    ).state
    return state[kind.published].selectExpr(
        "*", f"row_id > {previous_max_id} AS is_new"
    )


def _count_rows_and_keys(state: Snapshot, stage: int) -> DataFrame:
    """Count rows and distinct keys per table, materializing the result because the next drop deletes files."""

    def count_table(kind: RecordKind, table: str) -> DataFrame:
        row_count_expr = (
            "count(*)" if table == kind.ledger else "coalesce(sum(count), 0)"
        )
        return (
            state.get(table)
            .groupBy(*kind.key)
            .count()
            .selectExpr(
                f"{stage} AS stage",
                f"'{table}' AS table_name",
                f"{table in state} AS present",
                f"IF({table in state}, {row_count_expr}, NULL) AS n_rows",
                f"IF({table in state}, count(*), NULL) AS n_keys",
            )
        )

    table_counts = (
        count_table(kind, table)
        for kind in KINDS
        for table in (kind.published, kind.ledger)
    )
    return materialize(reduce(DataFrame.union, table_counts))


def _select_load_outcomes(
    outcomes_df: DataFrame, *stored_columns: Column | str
) -> DataFrame:
    stored_struct = F.when(F.expr(loading.IS_LOADED), F.struct(*stored_columns)).alias(
        "stored"
    )
    return outcomes_df.select("transfer_id", "outcome", stored_struct).select(
        "transfer_id", "outcome", "stored.*"
    )
