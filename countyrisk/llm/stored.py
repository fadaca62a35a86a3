"""Intermediate tables kept in the session's shared folder.

A step that is read more than once, or that ends a long lineage, is written
as Parquet under ``spark.checkpoint.dir`` and read back. The files outlive any
executor, so a lost one costs only the tasks it was running.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from countyrisk.session import new_run_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh shared folder and return it read from there."""
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of a tables folder."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")
