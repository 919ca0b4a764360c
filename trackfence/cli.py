"""Publish animal GPS tracks to a public map, excluding data outside each project's boundary."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Callable, Iterable, Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from trackfence.analytics.grids import compute_tile_counts
from trackfence.model import KINDS, LOCATION, MOVEMENT
from trackfence.models import boundary_exit, classifier, hidden_fixes
from trackfence.operators.geofence import Geofence
from trackfence.operators.rules import create_projects_df
from trackfence.plans import corrections, handover, loading, maintenance, setup, sync
from trackfence.queries.catalog import get_all_queries
from trackfence.runtime.session import build_session
from trackfence.sources import exports
from trackfence.sources.flat_files import FlatFileSource
from trackfence.sources.store import StateStore
from trackfence.sources.tables import ParquetSource, Source
from trackfence.streaming import crossings, live_views, publisher
from trackfence.streaming.runner import read_file_stream

STREAMS = [
    "locations",
    "movements",
    "changes",
    "crossings",
    "daily-counts",
    "latest-positions",
]

OPTIONS = {
    "--source": {
        "required": True,
        "help": "folder of source tables, each named <table>.parquet",
    },
    "--flat": {
        "action": "store_true",
        "help": "the source tables are database dumps, each named <table>.csv",
    },
    "--mirror": {
        "required": True,
        "metavar": "STATE",
        "help": "state folder with a copy of the published tables",
    },
    "--model": {
        "required": True,
        "metavar": "FOLDER",
        "help": "where the model is stored",
    },
    "--state": {
        "required": True,
        "help": "state folder with the published tables and ledgers",
    },
    "--project": {
        "action": "append",
        "help": "an opted-in project; repeat it to replace the opted_projects table",
    },
    "--link": {
        "metavar": "FOLDER",
        "help": "take over existing published tables and ledgers where they lie",
    },
    "--copy": {"metavar": "FOLDER", "help": "take them over as copies"},
    "--to": {"required": True, "metavar": "FOLDER", "help": "folder of exports"},
    "--inbox": {"required": True, "help": "folder in which Parquet files arrive"},
    "--every": {
        "help": "keep running, with a batch at this interval, such as '1 minute'"
    },
    "--with-state": {
        "metavar": "STATE",
        "help": "take published tables and ledgers from this state folder",
    },
    "--output": {
        "metavar": "FOLDER",
        "help": "write the whole result to a new Parquet folder instead of showing it",
    },
    "stream": {"choices": STREAMS},
    "table": {"choices": [kind.published for kind in KINDS]},
    "target": {"choices": ["exits", "hidden"], "help": "what the model predicts"},
    "query": {
        "choices": list(get_all_queries()),
        "metavar": "NAME",
        "help": "see the 'queries' command",
    },
    "statement": {},
}


class JobContext:
    """A command's parsed options and the resources they refer to, initialized lazily."""

    def __init__(self, options: argparse.Namespace):
        self.options = options

    @cached_property
    def spark(self) -> SparkSession:
        return SparkSession.getActiveSession() or build_session()

    @cached_property
    def source(self) -> Source:
        source_cls = (
            FlatFileSource if getattr(self.options, "flat", False) else ParquetSource
        )
        return source_cls(self.spark, self.options.source)

    @cached_property
    def store(self) -> StateStore:
        return StateStore(self.spark, self.options.state)

    @cached_property
    def projects(self) -> DataFrame:
        return (
            create_projects_df(self.spark, self.options.project)
            if self.options.project
            else self.source["opted_projects"]
        )

    def deliver(self, result_df: DataFrame) -> None:
        if getattr(self.options, "output", None):
            result_df.write.parquet(self.options.output)
        else:
            result_df.show(truncate=False)


def _print_superseded(paths: Iterable[str]) -> None:
    """Print superseded paths. Commands never delete earlier output, so these may still contain retracted positions."""
    for path in paths:
        print(f"superseded: {path}")


COMMANDS: dict[str, tuple[Callable[[JobContext], None], Sequence[str]]] = {}


def command(name: str, *options: str) -> Callable:
    """Register a function as a command that takes the named :data:`OPTIONS`."""

    def register(handler: Callable[[JobContext], None]) -> Callable[[JobContext], None]:
        COMMANDS[name] = (handler, options)
        return handler

    return register


@command("setup", "--state", "--link", "--copy")
def _setup(job: JobContext) -> None:
    """Create the published tables and ledgers if they do not exist."""
    if job.options.link:
        setup.register_external_tables(
            job.store, ParquetSource(job.spark, job.options.link)
        )
    if job.options.copy:
        setup.copy_tables(job.store, ParquetSource(job.spark, job.options.copy))
    setup.create_tables(job.store)


@command("sync", "--source", "--flat", "--state", "--project")
def _sync(job: JobContext) -> None:
    """Retract rows that are no longer publishable, publish new rows, and backfill labels."""
    job.deliver(sync.run_sync(job.source, job.store, job.projects).report())
    _print_superseded(job.store.leftovers())


@command("takedown", "--source", "--flat", "--state")
def _takedown(job: JobContext) -> None:
    """Retract rows that are no longer publishable, without publishing new ones."""
    sync.run_takedown(job.source, job.store)
    _print_superseded(job.store.leftovers())


@command("rebuild", "--source", "--flat", "--state", "--project")
def _rebuild(job: JobContext) -> None:
    """Drop the published tables and ledgers, and republish everything from the source."""
    job.deliver(sync.rebuild(job.source, job.store, job.projects).report())
    _print_superseded(job.store.leftovers())


@command("drop", "table", "--state")
def _drop(job: JobContext) -> None:
    """Drop a published table without republishing it."""
    _print_superseded(setup.drop_published_table(job.store, job.options.table))


@command("hand-over", "--state", "--mirror")
def _hand_over(job: JobContext) -> None:
    """Apply pending change sets to a replica of the published tables."""
    handover.sync_replica(
        StateStore(job.spark, job.options.mirror), job.store.snapshot()
    )


@command("load", "--source", "--state")
def _load_transfers(job: JobContext) -> None:
    """Load the rows staged in the transfer_rows table."""
    for kind in KINDS:
        loading.load_transfers(job.source["transfer_rows"], kind, job.store)


@command("correct", "--source", "--state")
def _apply_corrections(job: JobContext) -> None:
    """Apply the updates in the corrections table."""
    corrections.correct_points(job.source["corrections"], job.store)
    corrections.correct_speeds(job.source["corrections"], job.store)


@command("label", "--state")
def _fill_labels(job: JobContext) -> None:
    """Backfill missing display labels."""
    maintenance.backfill_labels(job.store)


@command("repair", "--state")
def _repair_tables(job: JobContext) -> None:
    """Deduplicate the published tables and reconcile the ledgers with them."""
    maintenance.repair_state(job.store)


@command("refresh", "--source", "--state")
def _refresh(job: JobContext) -> None:
    """Propagate source updates to the published fixes."""
    maintenance.refresh_locations(
        job.source["locations"], Geofence(job.source["boundaries"]), job.store
    )


@command("withdraw", "--source", "--state", "--project")
def _withdraw(job: JobContext) -> None:
    """Withdraw all projects that are not opted in."""
    job.deliver(
        maintenance.withdraw_unlisted_projects(
            job.source["locations"], job.projects, job.store
        )
    )
    _print_superseded(job.store.leftovers())


@command("compact", "--state")
def _compact(job: JobContext) -> None:
    """Compact each table fragmented by appends into a single directory."""
    job.store.snapshot().compact()


@command("leftovers", "--state")
def _list_unused_folders(job: JobContext) -> None:
    """List directories the state no longer references. They are safe to delete while no job is running."""
    for path in job.store.leftovers():
        print(path)


@command("export-map", "--state", "--to")
def _export_map(job: JobContext) -> None:
    """Export the published tables as GeoJSON and as counts per map tile, and print the output paths."""
    state = job.store.snapshot()
    for kind in KINDS:
        print(
            exports.write_geojson(
                state[kind.published], kind, f"{job.options.to}/{kind.source}"
            )
        )
    print(
        exports.write_tiles(
            compute_tile_counts(state[LOCATION.published]), f"{job.options.to}/tiles"
        )
    )
    for layer in (*(kind.source for kind in KINDS), "tiles"):
        _print_superseded(
            exports.list_superseded_exports(job.spark, f"{job.options.to}/{layer}")
        )


@command("export-wkt", "--source", "--to")
def _export_wkt(job: JobContext) -> None:
    """Export the source movements as CSV with WKT lines, and print the output path."""
    print(exports.write_wkt_csv(job.source["movements"], job.options.to))
    _print_superseded(exports.list_superseded_exports(job.spark, job.options.to))


@command("train", "target", "--source", "--model")
def _train_model(job: JobContext) -> None:
    """Train a model on all source fixes to predict boundary exits or hidden fixes."""
    locations_df = job.source["locations"]
    model_path = job.options.model
    if job.options.target == "exits":
        boundary_exit.train_and_save(
            locations_df, Geofence(job.source["boundaries"]), model_path
        )
    else:
        training_df = hidden_fixes.examples(locations_df)
        classifier.train(training_df, hidden_fixes.FEATURES, hidden_fixes.LABEL).save(
            job.spark, model_path
        )


@command("score", "target", "--source", "--model", "--output")
def _score(job: JobContext) -> None:
    """Score each animal's latest in-boundary fix (exits) or every fix (hidden) with a saved model."""
    locations_df = job.source["locations"]
    model_path = job.options.model
    if job.options.target == "exits":
        job.deliver(
            boundary_exit.score_latest_fixes(
                locations_df, Geofence(job.source["boundaries"]), model_path
            )
        )
    else:
        job.deliver(hidden_fixes.score_fixes(locations_df, model_path))


@command("stream", "stream", "--inbox", "--source", "--state", "--project", "--every")
def _run_stream(job: JobContext) -> None:
    """Start or resume a streaming query on an input directory. Boundaries are read at startup."""
    name = job.options.stream
    store = job.store
    trigger_interval = job.options.every
    table = {"movements": "movements", "changes": "location_changes"}.get(
        name, "locations"
    )
    stream_df = read_file_stream(job.spark, job.options.inbox, table)
    geofence = Geofence(job.source["boundaries"], reuse=True)
    if name == "crossings":
        query = crossings.alert_on_crossings(
            stream_df, geofence, store, trigger_interval
        )
    elif name == "daily-counts":
        query = live_views.count_fixes_daily(
            stream_df, geofence, store, trigger_interval
        )
    elif name == "latest-positions":
        query = live_views.track_latest_positions(
            stream_df, geofence, job.projects, store, trigger_interval
        )
    elif name == "changes":
        live_views.initialize_live_locations(
            job.source["locations"], geofence, job.projects, store
        )
        query = live_views.apply_location_changes(
            stream_df, geofence, job.projects, store, trigger_interval
        )
    else:
        kind = LOCATION if name == "locations" else MOVEMENT
        query = publisher.publish_arrivals(
            stream_df, kind, geofence, job.projects, store, trigger_interval
        )
    query.awaitTermination()


@command("queries")
def _list_queries(job: JobContext) -> None:
    """List the named queries."""
    for name, query in get_all_queries().items():
        print(f"{name:34}{query.__doc__}")


@command("query", "query", "--source", "--with-state", "--output")
def _run_query(job: JobContext) -> None:
    """Run a named query without modifying the source or the state."""
    table_paths, counters = {}, {}
    if job.options.with_state:
        state = StateStore(job.spark, job.options.with_state).snapshot()
        table_paths = {table: state.paths(table) for table in state.parts}
        counters = state.counters
    tables = ParquetSource(
        job.spark, job.options.source, elsewhere=table_paths, counters=counters
    )
    job.deliver(get_all_queries()[job.options.query](job.spark, tables))


@command("sql", "statement", "--state", "--output")
def _run_sql(job: JobContext) -> None:
    """Run a Spark SQL statement against the tables in the state store."""
    job.store.snapshot().create_views()
    job.deliver(job.spark.sql(job.options.statement))


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. Exceptions propagate so that the scheduler sees a non-zero exit code."""
    parser = argparse.ArgumentParser(prog="trackfence", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (handler, options) in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in options:
            subparser.add_argument(option, **OPTIONS[option])
    args = parser.parse_args(argv)

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("trackfence").setLevel(logging.INFO)
    args.run(JobContext(args))
