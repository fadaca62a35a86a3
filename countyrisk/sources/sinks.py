"""Table sinks: full overwrite, per-partition overwrite, CSV export."""

from __future__ import annotations

from pyspark.sql import DataFrame


def overwrite_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Replace the table at ``path`` with ``df`` and return the stored table.

    Reading the stored copy back cuts the lineage, so later steps start from
    the written files instead of recomputing the plan.
    """
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    stored = df.sparkSession.read.parquet(path)
    return stored.select(*df.columns)


def overwrite_partitions(df: DataFrame, path: str, partition_by: list[str]) -> None:
    """Replace only the partitions present in ``df``; others stay untouched.

    Rows are clustered by the partition columns with a rebalance hint:
    adaptive execution merges small partitions into one file and splits an
    oversized one (a storm month, say) over several tasks instead of one.
    """
    (
        df.hint("rebalance", *partition_by)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )


def export_csv(df: DataFrame, path: str, partition_by: list[str]) -> None:
    """Headered CSV, one folder per value of the partition columns, replacing earlier files."""
    (
        df.hint("rebalance", *partition_by)
        .write.mode("overwrite")
        .option("header", "true")
        .partitionBy(*partition_by)
        .csv(path)
    )
