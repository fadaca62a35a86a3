"""Exact global orderings without a single-partition window.

A window without ``partitionBy`` moves every row into one task. Instead,
rows are cut into ordered buckets by approximate quantiles of the sort key
(computed in one distributed pass), per-bucket totals are turned into
offsets on a table whose size is bounded by the bucket count, and exact
positions are finished inside each bucket. Equal keys always fall into the
same bucket, so ties are exact. The bucket splits are fixed literals once
computed, so recomputing a lost partition gives the same buckets.
"""

from __future__ import annotations

import math

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKETS = 1024
_RELATIVE_ERROR = 1.0 / (8 * DEFAULT_BUCKETS)
# Rows that one task compares in memory.
DEALT_ROWS = 500_000


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """Broadcast hint for a side proven to have at most ``max_rows`` rows.

    The count stops at ``max_rows + 1``; above the bound the plain
    DataFrame is returned and Spark plans a shuffle join instead.
    """
    rows = df.limit(max_rows + 1).count()
    return F.broadcast(df) if rows <= max_rows else df


def quantile_splits(df: DataFrame, column: str, buckets: int = DEFAULT_BUCKETS) -> list[float]:
    """Strictly increasing bucket edges (with infinite ends) for ``column``.

    ``approxQuantile`` returns at most ``buckets - 1`` inner edges, so the
    list that reaches the driver is bounded by the bucket count.
    """
    probs = [i / buckets for i in range(1, buckets)]
    inner = df.stat.approxQuantile(column, probs, _RELATIVE_ERROR) if buckets > 1 else []
    edges = sorted({float(v) for v in inner if v is not None and not math.isnan(v)})
    return [-math.inf] + [e for e in edges if math.isfinite(e)] + [math.inf]


def bucketize(df: DataFrame, column: str, splits: list[float], out: str) -> DataFrame:
    """Add the ordered bucket of ``column``; NULL keys get the last bucket."""
    last = len(splits) - 1
    source = f"__{out}_key"
    with_key = df.withColumn(source, F.col(column).cast("double"))
    bucketed = Bucketizer(splits=splits, inputCol=source, outputCol=out, handleInvalid="keep").transform(
        with_key
    )
    return bucketed.withColumn(out, F.coalesce(F.col(out).cast("int"), F.lit(last))).drop(source)


def exclusive_running_sums(
    totals: DataFrame, group_cols: list[str], order_col: str, sum_cols: list[str], prefix: str = "before_"
) -> DataFrame:
    """Running sums over earlier ``order_col`` values within each group.

    Meant for per-bucket totals, whose size is bounded by the bucket count.
    """
    w = Window.partitionBy(*group_cols).orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    return totals.select(
        "*", *[F.coalesce(F.sum(c).over(w), F.lit(0)).alias(f"{prefix}{c}") for c in sum_cols]
    )


def global_rank(
    df: DataFrame,
    primary: str,
    tie_cols: list[str],
    ties_descending: bool = True,
    rank_col: str = "rank",
    buckets: int = DEFAULT_BUCKETS,
    pairs_broadcast_rows: int = 1_000_000,
) -> DataFrame:
    """SQL ``rank()`` over all rows, ordered by ``primary`` ascending (NULLs
    last) and then by ``tie_cols`` (descending by default, NULLs last).

    Rows that compare equal share a rank and the next rank skips. Equal rows
    are first folded into one row per distinct key with its row count
    (partial aggregation), so a key held by a large share of the rows costs
    one row. Distinct keys are ranked bucket by bucket: a key's rank is 1
    plus the rows of all earlier keys. Ranks are joined back on the key,
    broadcast when the distinct keys are few enough, else a shuffle join
    whose skewed keys adaptive execution splits.
    """
    keys = [primary, *tie_cols]
    pairs = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("__n"))
    splits = quantile_splits(pairs.where(F.col(primary).isNotNull()), primary, buckets)
    bucketed = bucketize(pairs, primary, splits, "__bucket")
    sizes = bucketed.groupBy("__bucket").agg(F.sum("__n").alias("__rows"))
    offsets = exclusive_running_sums(
        sizes.withColumn("__all", F.lit(0)), ["__all"], "__bucket", ["__rows"]
    ).select("__bucket", F.col("before___rows").alias("__offset"))
    offsets = broadcast_if_small(offsets, len(splits) + 1)
    tie_order = [F.col(c).desc_nulls_last() if ties_descending else F.col(c).asc_nulls_last() for c in tie_cols]
    earlier = (
        Window.partitionBy("__bucket")
        .orderBy(F.col(primary).asc_nulls_last(), *tie_order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    ranked = bucketed.join(offsets, "__bucket").select(
        *[F.col(k).alias(f"__k_{i}") for i, k in enumerate(keys)],
        (F.col("__offset") + F.coalesce(F.sum("__n").over(earlier), F.lit(0)) + 1).cast("int").alias(rank_col),
    )
    ranked = broadcast_if_small(ranked, pairs_broadcast_rows)
    cond = None
    for i, k in enumerate(keys):
        term = df[k].eqNullSafe(ranked[f"__k_{i}"])
        cond = term if cond is None else cond & term
    joined = df.join(ranked, cond, "inner")
    return joined.drop(*[f"__k_{i}" for i in range(len(keys))])


def deal_out(rows: DataFrame, *columns: str) -> DataFrame:
    """Rows with equal ``columns`` brought together, in partitions whose number follows from the row count.

    Counting takes a job of its own, which is short on stored tables.
    """
    return rows.repartition(max(1, -(-rows.count() // DEALT_ROWS)), *(F.col(f"`{c}`") for c in columns))
