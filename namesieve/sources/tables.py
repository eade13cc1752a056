"""Reading the name tables: declared schemas, strict reads, catalog lookups.

Tables are Parquet data sets. Reads name their columns and types up front so
that a changed upstream schema fails loudly instead of yielding NULL columns,
and so that Spark prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

NAME_ENTRIES_SCHEMA = T.StructType(
    [
        T.StructField("entry_id", T.LongType()),
        T.StructField("source_id", T.IntegerType()),
        T.StructField("name", T.StringType()),
        T.StructField("locale", T.StringType()),
        T.StructField("entered_at", T.TimestampType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)

PERSON_NAMES_SCHEMA = T.StructType(
    [
        T.StructField("record_id", T.LongType()),
        T.StructField("source_id", T.IntegerType()),
        T.StructField("first_name", T.StringType()),
        T.StructField("middle_name", T.StringType()),
        T.StructField("last_name", T.StringType()),
        T.StructField("age", T.LongType()),
        T.StructField("updated_at", T.TimestampType()),
    ]
)

NAME_CORRECTIONS_SCHEMA = T.StructType(
    [
        T.StructField("change_id", T.LongType()),
        T.StructField("record_id", T.LongType()),
        T.StructField("op", T.StringType()),
        T.StructField("first_name", T.StringType()),
        T.StructField("middle_name", T.StringType()),
        T.StructField("last_name", T.StringType()),
        T.StructField("age", T.LongType()),
        T.StructField("changed_at", T.TimestampType()),
    ]
)

NAME_REVIEWS_SCHEMA = T.StructType(
    [
        T.StructField("review_id", T.LongType()),
        T.StructField("entry_id", T.LongType()),
        T.StructField("reviewer", T.StringType()),
        T.StructField("is_invalid", T.BooleanType()),
        T.StructField("reason", T.StringType()),
        T.StructField("reviewed_at", T.TimestampType()),
    ]
)

NAME_SOURCES_SCHEMA = T.StructType(
    [
        T.StructField("source_id", T.IntegerType()),
        T.StructField("source_code", T.StringType()),
        T.StructField("system", T.StringType()),
        T.StructField("region", T.StringType()),
        T.StructField("created_at", T.TimestampType()),
        T.StructField("is_active", T.BooleanType()),
    ]
)

SCHEMAS: dict[str, T.StructType] = {
    "name_entries": NAME_ENTRIES_SCHEMA,
    "person_names": PERSON_NAMES_SCHEMA,
    "name_corrections": NAME_CORRECTIONS_SCHEMA,
    "name_reviews": NAME_REVIEWS_SCHEMA,
    "name_sources": NAME_SOURCES_SCHEMA,
}


class SchemaMismatch(ValueError):
    """The stored columns or types differ from the declared schema."""


def table_path(tables_dir: str, table: str) -> str:
    """Location of ``table`` in a folder holding one Parquet data set per table."""
    return os.path.join(tables_dir, f"{table}.parquet")


def check_schema(actual: T.StructType, declared: T.StructType) -> None:
    """Raise SchemaMismatch unless names and types match, in order (nullability aside)."""
    found = [(f.name, f.dataType) for f in actual.fields]
    wanted = [(f.name, f.dataType) for f in declared.fields]
    if found != wanted:
        raise SchemaMismatch(
            "stored schema "
            + ", ".join(f"{n} {t.simpleString()}" for n, t in found)
            + " differs from declared "
            + ", ".join(f"{n} {t.simpleString()}" for n, t in wanted)
        )


def read_parquet(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read a Parquet data set; with ``schema``, fail unless the stored schema matches.

    The stored schema comes from file footers, so the check reads no rows.
    """
    if schema is None:
        return spark.read.parquet(path)
    check_schema(spark.read.parquet(path).schema, schema)
    return spark.read.schema(schema).parquet(path)


def check_every_file(spark: SparkSession, path: str, declared: T.StructType, at_once: int = 16) -> None:
    """Raise SchemaMismatch, naming the files, if any file of a data set differs from ``declared``.

    A data set's own schema is that of one file, and merged schemas hide a missing
    column. So each footer is read by a task of its own, ``at_once`` at a time;
    no rows are read.
    """

    def difference(file: str) -> str | None:
        try:
            check_schema(spark.read.parquet(file).schema, declared)
        except SchemaMismatch as error:
            return f"{file}: {error}"
        return None

    files = [unquote(file) for file in spark.read.schema(declared).parquet(path).inputFiles()]
    with ThreadPoolExecutor(at_once) as pool:
        differences = [d for d in pool.map(difference, files) if d]
    if differences:
        raise SchemaMismatch("\n".join(differences))


def read_table(spark: SparkSession, tables_dir: str, table: str, strict: bool = True) -> DataFrame:
    """Read one of the five name tables from ``tables_dir`` with its declared schema."""
    schema = SCHEMAS.get(table) if strict else None
    return read_parquet(spark, table_path(tables_dir, table), schema)


def read_catalog_table(spark: SparkSession, table: str, required: Sequence[str]) -> DataFrame:
    """Resolve ``table`` through the catalog and check that ``required`` columns exist.

    A missing table raises Spark's AnalysisException; a missing column raises
    ValueError. Neither yields an empty result.
    """
    df = spark.table(table)
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise ValueError(f"table {table!r} has no column(s) {missing}; it has {df.columns}")
    return df


def rows(spark: SparkSession, data: Iterable[tuple], schema: T.StructType | str) -> DataFrame:
    """A table from literal rows with an explicit schema (for samples and tests)."""
    return spark.createDataFrame(list(data), schema)


def bounded_broadcast(df: DataFrame, max_rows: int) -> DataFrame:
    """Mark ``df`` for broadcast only if it has at most ``max_rows`` rows.

    The count stops after max_rows + 1 rows, so the check is cheap even when
    the side turns out to be large; a large side is left to Spark's planner,
    which then chooses a shuffle join.
    """
    size = df.limit(max_rows + 1).count()
    return F.broadcast(df) if size <= max_rows else df


def stream_source_path(path: str) -> str:
    """A path the file stream source accepts for ``path``.

    A folder is watched as is. A single file is turned into a glob that
    matches only that file, because the stream source lists folders.
    """
    if os.path.isfile(path):
        return path[:-1] + "[" + path[-1] + "]"
    return path
