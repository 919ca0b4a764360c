"""Distinguish columns that are missing from a Parquet file from columns that are null.

Spark reads both as null, and a null ``status`` makes a fix visible. However, a column can declare a default
for files that lack it. Using a sentinel that never occurs in real data as that default lets the executors
detect such files at read time, on any file system.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from trackfence.sources import schemas

# Missing-column sentinel for each data type. Geometries are checked through their srid field.
_SENTINELS = {
    "string": "'\\u0001 no such column'",
    "int": f"{1 - 2**31}",
    "bigint": f"{1 - 2**63}L",
    "float": "-3.4E38F",
    "double": "-1.7E308D",
    "timestamp_ntz": "TIMESTAMP_NTZ '1601-01-01 00:00:00.000007'",
}


def schema_with_sentinels(table: str) -> StructType:
    """Return a table's declared schema, with defaults that make missing columns read as sentinels."""

    def sentinel_sql(field: StructField) -> str:
        if not isinstance(field.dataType, StructType):
            return _SENTINELS.get(field.dataType.simpleString(), "NULL")
        struct_args = (
            f"'{child.name}', {_SENTINELS.get(child.dataType.simpleString(), 'array()')}"
            for child in field.dataType
        )
        return f"CAST(named_struct({', '.join(struct_args)}) AS {field.dataType.simpleString()})"

    schema = StructType.fromDDL(schemas.ddl(table))
    return StructType(
        [
            StructField(
                field.name,
                field.dataType,
                metadata={"EXISTS_DEFAULT": sentinel_sql(field)},
            )
            for field in schema
        ]
    )


def require_columns_in_all_files(
    spark: SparkSession, table: str, paths: Sequence[str]
) -> None:
    """Raise :class:`SchemaError` if any file is missing a declared column.

    Sentinels fall outside the min/max statistics of real columns, so Spark reads only the footers of valid files.
    """
    df = spark.read.schema(schema_with_sentinels(table)).parquet(*paths)
    # Select all columns, because nested schema pruning drops a struct's default.
    if (
        invalid_row := df.filter(_any_sentinel_predicate(table))
        .selectExpr(_missing_column_message_expr(table), "input_file_name()", "*")
        .first()
    ):
        raise schemas.SchemaError(" in ".join(invalid_row[:2]))


def fail_on_sentinels(df: DataFrame, table: str) -> DataFrame:
    """Fail the job when a row with a sentinel is evaluated. Used for streams, whose files aren't known in advance."""
    guard_template = f"IF({_any_sentinel_predicate(table)}, raise_error({_missing_column_message_expr(table)}), {{0}}) AS {{0}}"
    return df.selectExpr(*map(guard_template.format, df.columns))


def _sentinel_predicates(table: str) -> dict[str, str]:
    return {
        name: (
            f"{name} = {_SENTINELS[data_type]}"
            if data_type in _SENTINELS
            else f"{name}.srid = {_SENTINELS['int']}"
        )
        for name, data_type in schemas.TABLES[table].items()
        if data_type in _SENTINELS or "srid" in data_type
    }


def _any_sentinel_predicate(table: str) -> str:
    return " OR ".join(_sentinel_predicates(table).values())


def _missing_column_message_expr(table: str) -> str:
    when_clauses = " ".join(
        f"WHEN {predicate} THEN '{table}: {name} is missing'"
        for name, predicate in _sentinel_predicates(table).items()
    )
    return f"CASE {when_clauses} END"
