"""Helpers the corpus operations share: stored intermediates and ranks without hot tasks."""

from __future__ import annotations

from collections.abc import Sequence
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from namesieve.sources.workspace import new_run_dir

#: ASCII white space: space, tab, line feed, vertical tab, form feed, carriage return.
WHITE_SPACE = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"
#: The folder of each table that ``stored`` wrote in this run.
_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a fresh folder in the shared work folder and read it back.

    Later steps then read files that outlive any executor, and nothing
    before this point is computed twice. Texts take a quarter less disk with zstd than with Spark's default.
    """
    path = new_run_dir(df.sparkSession, label)
    df.write.parquet(path, compression="zstd")
    table = df.sparkSession.read.schema(df.schema).parquet(path)
    _folders[table] = path
    return table


def discard(*tables: DataFrame) -> None:
    """Free the disk of tables that ``stored`` returned, when nothing will read them any more."""
    for table in tables:
        context = table.sparkSession.sparkContext
        folder = context._jvm.org.apache.hadoop.fs.Path(_folders.pop(table))
        folder.getFileSystem(context._jsc.hadoopConfiguration()).delete(folder, True)


def shard_count(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def shard_of(shards: int, *columns: str | Column) -> Column:
    """A shard number from 0 to ``shards - 1``, the same in every run."""
    return F.pmod(F.xxhash64(*columns), F.lit(shards)).cast("int")


def preceding_rows(cells: DataFrame, group: Sequence[str], stratum: str | None = None) -> DataFrame:
    """For counted cells (``group``, ``stratum``, ``shard``, ``rows``), the rows before each cell.

    Adds ``before``: the rows of the same group in lower strata, or in the same
    stratum and a lower shard. The sums run first over strata, then over the
    shards of one stratum, so a window never sees more than one row per stratum
    or per shard, however many rows a group has.
    """
    if stratum is None:
        within = Window.partitionBy(*group).orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
        return cells.withColumn("before", F.coalesce(F.sum("rows").over(within), F.lit(0)))
    strata = cells.groupBy(*group, stratum).agg(F.sum("rows").alias("stratum_rows"))
    lower = Window.partitionBy(*group).orderBy(stratum).rowsBetween(Window.unboundedPreceding, -1)
    strata = strata.withColumn("lower", F.coalesce(F.sum("stratum_rows").over(lower), F.lit(0)))
    keys = [*group, stratum]
    return (
        preceding_rows(cells, keys)
        .join(strata.select(*keys, "lower"), keys)
        .withColumn("before", F.col("before") + F.col("lower"))
        .drop("lower")
    )
