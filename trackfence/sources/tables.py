"""Read-only access to the source tables."""

from __future__ import annotations

from collections.abc import Collection, Mapping
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from trackfence.runtime.parallel import map_in_parallel
from trackfence.sources import schemas
from trackfence.sources.missing_columns import require_columns_in_all_files


class Source(Protocol):
    """Looks up tables by name. A dict of DataFrames with the declared schemas satisfies this protocol."""

    def __getitem__(self, table: str) -> DataFrame: ...


class ParquetSource:
    """Reads each table from a ``<table>.parquet`` file or directory under ``source_dir``.

    Tables are read with their declared schemas. Spark fills a missing column with nulls, and a
    missing ``status`` would make hidden fixes visible, so every file's schema is validated first.

    Args:
        verify: whether to validate schemas, at one job per table. Disable only if nothing will be published.
        elsewhere: path overrides for tables outside ``source_dir``, such as those in a state store.
        counters: the counters of that state store.
    """

    def __init__(
        self,
        spark: SparkSession,
        source_dir: str,
        verify: bool = True,
        elsewhere: Mapping[str, list[str]] | None = None,
        counters: Mapping[str, int] | None = None,
    ):
        self.counters = counters or {}
        self._spark = spark
        self._folder = str(source_dir).rstrip("/")
        self._verify = verify
        self._elsewhere = elsewhere or {}
        self._tables: dict[str, DataFrame] = {}

    def paths(self, table: str) -> list[str]:
        """Return the paths of a table's Parquet data."""
        return self._elsewhere.get(table, [f"{self._folder}/{table}.parquet"])

    def __getitem__(self, table: str) -> DataFrame:
        if table not in self._tables:
            if self._verify:
                self._check_files(table)
            self._tables[table] = self._spark.read.schema(schemas.ddl(table)).parquet(
                *self.paths(table)
            )
        return self._tables[table]

    def _check_files(self, table: str) -> None:
        """Validate file schemas. Schema merging reads all footers on the executors and fails on type conflicts."""
        merged_df = self._spark.read.option("mergeSchema", "true").parquet(
            *self.paths(table)
        )
        schemas.require_schema(table, merged_df.schema)
        if len(merged_df.inputFiles()) > 1:
            require_columns_in_all_files(self._spark, table, self.paths(table))


def open_tables(
    spark: SparkSession, source: Source, tables: Collection[str]
) -> dict[str, DataFrame]:
    """Open tables concurrently and validate each against its declared schema."""
    dfs_by_table = dict(
        zip(tables, map_in_parallel(spark, lambda table: source[table], tables))
    )
    for table, df in dfs_by_table.items():
        schemas.require_schema(table, df.schema)
    return dfs_by_table


def empty_table(spark: SparkSession, table: str) -> DataFrame:
    """Return an empty DataFrame with a table's declared schema."""
    null_exprs = (
        f"CAST(NULL AS {data_type}) AS {name}"
        for name, data_type in schemas.TABLES[table].items()
    )
    return spark.sql(f"SELECT {', '.join(null_exprs)} WHERE false")
