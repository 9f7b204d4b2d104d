"""Reading the tables the jobs work on.

Every table is one Parquet dataset named ``<name>.parquet`` inside a folder.
Readers return lazy DataFrames, so the columns a job selects and the filters it
applies are pushed into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "collections",
    "projections",
    "point_lines",
    "points",
    "point_changes",
    "series",
    "readings",
    "embeddings",
    "events",
)


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read table ``name`` from folder ``base``."""
    return spark.read.parquet(table_path(base, name))


class Tables:
    """Lazy accessor for the tables of one folder: ``Tables(spark, base).points``."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.base, name)


def publish(tables: dict[str, DataFrame], out_dir: str) -> dict[str, DataFrame]:
    """Write each DataFrame as the Parquet table ``out_dir/<name>`` and return
    the tables read back from there.

    A folder that already exists is refused, so a rerun never mixes its rows
    with an earlier run's. Reading the written files back also cuts the
    lineage: later steps, and a task retried after a lost executor, read the
    files instead of recomputing the job."""
    spark = next(iter(tables.values())).sparkSession
    out = {}
    for name, df in tables.items():
        path = f"{out_dir.rstrip('/')}/{name}"
        df.write.mode("errorifexists").parquet(path)
        out[name] = spark.read.parquet(path)
    return out
