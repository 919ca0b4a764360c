"""The state store: Parquet tables that are updated together in atomic commits."""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterable, Mapping
from dataclasses import dataclass, field
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from trackfence.runtime.parallel import map_in_parallel
from trackfence.sources import schemas
from trackfence.sources.commits import CommitLog
from trackfence.sources.tables import empty_table

# Maps each table name to its Parquet directories and files.
Parts = Mapping[str, list[str]]


class MissingTableError(LookupError):
    """The table is not in the state store. Either it was never created or the store path is wrong."""


@dataclass
class Update:
    """Changes for one commit: tables to replace, rows to append, files to remove from tables, and counters to set."""

    replace: dict[str, DataFrame] = field(default_factory=dict)
    append: dict[str, DataFrame] = field(default_factory=dict)
    retire: dict[str, list[str]] = field(default_factory=dict)
    counters: dict[str, int] = field(default_factory=dict)


@dataclass(frozen=True)
class Snapshot:
    """An immutable view of the state store at one commit. It remains readable after later commits."""

    store: StateStore = field(compare=False)
    version: int
    parts: Parts
    counters: Mapping[str, int]

    def __contains__(self, table: str) -> bool:
        return table in self.parts

    def __getitem__(self, table: str) -> DataFrame:
        if table not in self:
            raise MissingTableError(f"{self.store.folder} has no table {table}")
        return self.get(table)

    def get(self, table: str) -> DataFrame:
        """Read a table, returning an empty DataFrame if it doesn't exist yet."""
        return (
            self._read(table, self.paths(table))
            if table in self
            else empty_table(self.store.spark, table)
        )

    def paths(self, table: str) -> list[str]:
        """Return a table's Parquet directories and files, for external readers."""
        return [self.store.log.path_of(part) for part in self.parts.get(table, [])]

    def located(self, table: str) -> DataFrame:
        """Read a table with each row's file name in a ``_file`` column, for use with :meth:`rewrite`."""
        return self[table].selectExpr("*", "_metadata.file_name AS _file")

    def rewrite(
        self,
        table: str,
        affected_df: DataFrame,
        transform: Callable[[DataFrame], DataFrame],
    ) -> Update:
        """Build a copy-on-write update that applies ``transform`` to the files containing the affected rows.

        ``affected_df`` must come from :meth:`located`. All other files keep their paths. Rows are sorted by key,
        so each file covers a key range and a change to one project or animal touches few files. One name per
        affected file is collected to the driver.
        """
        file_names = {
            unquote(name)
            for (name,) in affected_df.select("_file").distinct().collect()
        }
        files = (
            [
                file
                for file in self._files(table)
                if file.rpartition("/")[2] in file_names
            ]
            if file_names
            else []
        )
        if not files:
            return Update()
        df = self._read(table, map(self.store.log.path_of, files))
        return Update(append={table: transform(df)}, retire={table: files})

    def require_absent(self, tables: Iterable[str]) -> None:
        """Raise if any of the tables already exists, so that importing external tables can't overwrite its rows."""
        if existing_tables := [table for table in tables if table in self]:
            raise FileExistsError(
                f"{self.store.folder} already has {', '.join(existing_tables)}"
            )

    def create_views(self) -> None:
        """Register each table as a temporary view of the same name, for ad hoc SQL."""
        for table in self.parts:
            self[table].createOrReplaceTempView(table)

    def commit(self, *updates: Update) -> Snapshot:
        """Write the updates and commit them atomically. Nothing is written if there are no changes.

        A table that is both replaced and appended to receives the union of both sets of rows.
        """
        parts = dict(self.parts)
        counters = dict(self.counters)
        pending_writes: dict[str, list[DataFrame]] = {}
        for update in updates:
            parts.update(
                {
                    table: self._without(table, parts[table], files)
                    for table, files in update.retire.items()
                }
            )
            parts.update({table: [] for table in update.replace})
            counters.update(update.counters)
            for table, df in [*update.replace.items(), *update.append.items()]:
                pending_writes.setdefault(table, []).append(
                    df.selectExpr(*schemas.columns(table))
                )
        return self._add_parts(
            parts,
            {
                table: reduce(DataFrame.union, pending_writes[table])
                for table in pending_writes
            },
            counters,
        )

    def compact(self) -> Snapshot:
        """Rewrite each multi-part table as a single part, sorted in its storage order."""
        fragmented_tables = [
            table for table, parts in self.parts.items() if len(parts) > 1
        ]
        return self.commit(
            Update(
                replace={
                    table: self[table].orderBy(*schemas.order(table))
                    for table in fragmented_tables
                }
            )
        )

    def _files(self, table: str) -> list[str]:
        return sorted(map(self.store.log.part_at, self[table].inputFiles()))

    def _without(
        self, table: str, parts: list[str], files: Collection[str]
    ) -> list[str]:
        """Return ``parts`` without ``files``, expanding each affected directory into its remaining files."""
        removed_files = set(files)
        affected_dirs = {
            parent for file in removed_files for parent in _parent_dirs(file)
        }.intersection(parts)
        expanded_files = (
            [
                file
                for file in self._files(table)
                if affected_dirs.intersection(_parent_dirs(file))
            ]
            if affected_dirs
            else []
        )
        return [
            part
            for part in [*parts, *expanded_files]
            if part not in removed_files and part not in affected_dirs
        ]

    def _read(self, table: str, paths: Iterable[str]) -> DataFrame:
        return self.store.spark.read.schema(schemas.ddl(table)).parquet(*paths)

    def _add_parts(
        self,
        retained_parts: Parts,
        new_dfs: Mapping[str, DataFrame],
        counters: Mapping[str, int],
    ) -> Snapshot:
        store, parts = self.store, dict(retained_parts)
        new_parts = map_in_parallel(
            store.spark, lambda table: store.write_part(table, new_dfs[table]), new_dfs
        )
        for table, part in zip(new_dfs, new_parts):
            parts[table] = [*parts.get(table, []), part]
        return store.advance(self, parts, counters)


class StateStore:
    """A directory of versioned tables that supports one writer at a time.

    Each table is a list of parts, which are Parquet directories or files. A commit writes new parts and then one
    manifest listing the parts of all tables, so an interrupted run leaves the last committed state intact.
    """

    def __init__(self, spark: SparkSession, state_dir: str):
        self.spark = spark
        self.log = CommitLog(spark, state_dir)
        self.folder = self.log.folder

    def snapshot(self) -> Snapshot:
        """Return the latest committed snapshot."""
        version, manifest = self.log.latest()
        parts = {
            table: list(table_parts)
            for table, table_parts in manifest.get("tables", {}).items()
        }
        return Snapshot(self, version, parts, manifest.get("counters", {}))

    def create(self, tables: Iterable[str]) -> Snapshot:
        """Create empty tables with their declared schemas. Existing tables are left unchanged."""
        state = self.snapshot()
        return state.commit(
            Update(
                replace={
                    table: state.get(table) for table in tables if table not in state
                }
            )
        )

    def link(
        self, paths: Mapping[str, list[str]], counters: Mapping[str, int]
    ) -> Snapshot:
        """Create tables that reference external Parquet data, which is never copied or modified."""
        state = self.snapshot()
        state.require_absent(paths)
        external_parts = {
            table: list(map(self.log.outside_part, paths[table])) for table in paths
        }
        return self.advance(
            state, {**state.parts, **external_parts}, {**state.counters, **counters}
        )

    def drop(self, tables: Iterable[str]) -> Snapshot:
        """Drop tables but keep the counters, so that row IDs are never reused.

        Parts written by this process are deleted. Older parts remain and are listed by :meth:`leftovers`.
        """
        state = self.snapshot()
        dropped_tables = set(tables)
        retained_parts = {
            table: parts
            for table, parts in state.parts.items()
            if table not in dropped_tables
        }
        new_state = self.advance(state, retained_parts, state.counters)
        for table in dropped_tables:
            self.log.delete_own_parts(table)
        return new_state

    def leftovers(self, table: str | None = None) -> list[str]:
        """List paths the latest snapshot doesn't reference, for one table or all. They may still hold retracted rows."""
        live_parts = {
            part for parts in self.snapshot().parts.values() for part in parts
        }
        return (
            self.log.paths_other_than(live_parts)
            if table is None
            else self.log.paths_other_than(live_parts, table)
        )

    def write_part(self, table: str, df: DataFrame) -> str:
        """Write ``df`` to a new part, which is invisible to readers until a commit references it."""
        schemas.require_schema(table, df.schema)
        part = self.log.new_part(table)
        df.write.parquet(self.log.path_of(part))
        return part

    def advance(
        self, state: Snapshot, parts: Parts, counters: Mapping[str, int]
    ) -> Snapshot:
        """Commit the next version after ``state``, unless the parts and counters are unchanged."""
        if (parts, counters) == (state.parts, state.counters):
            return state
        self.log.add(state.version + 1, {"tables": parts, "counters": counters})
        return Snapshot(self, state.version + 1, parts, counters)


def _parent_dirs(path: str) -> list[str]:
    return [path[:index] for index, char in enumerate(path) if char == "/"]
