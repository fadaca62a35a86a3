"""Hold-out splits of labelled training rows, class balance and weights.

* The time split cuts at a date: distinct dates are bounded by the calendar
  span (a few thousand), so finding the cut-off is a small job whatever the
  row count.
* The stratified fallback holds out an exact number of rows per class,
  chosen by a seeded hash of the row keys. Rows are ranked inside hash
  buckets and bucket offsets are added, so no task ranks a whole class and
  the choice does not depend on partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from countyrisk.operators.ordering import broadcast_if_small, exclusive_running_sums
from countyrisk.schema import (
    COUNTY_DAY_KEYS,
    SPLIT_SEED,
    STRATIFIED_STRATEGY,
    TARGET,
    TEST_FRACTION,
    TIME_STRATEGY,
)

HASH_BUCKET_BITS = 16
# Two classes by 2**16 hash buckets.
HASH_OFFSET_ROWS_BOUND = 2 * (1 << HASH_BUCKET_BITS) + 1


def time_cutoff(rows: DataFrame, test_fraction: float = TEST_FRACTION):
    """The cut-off date: distinct dates ascending, 0-based position floor((1 - f) n).

    Returns a ``datetime.date`` or None when there are no rows.
    """
    dates = rows.select("event_date").distinct()
    n = dates.count()
    if n == 0:
        return None
    position = int(n * (1.0 - test_fraction))
    position = min(position, n - 1)
    return dates.orderBy("event_date").offset(position).limit(1).first()[0]


def time_holdout_split(rows: DataFrame, cutoff) -> DataFrame:
    """Tag rows 'train' before the cut-off date and 'test' on or after it."""
    cut = F.lit(cutoff).cast("date")
    return rows.withColumns(
        {
            "split": F.when(F.col("event_date") < cut, F.lit("train")).otherwise(F.lit("test")),
            "split_date": cut,
            "validation_strategy": F.lit(TIME_STRATEGY),
        }
    )


def split_class_coverage(split_rows: DataFrame, label: str = TARGET) -> DataFrame:
    """Two rows, train and test: rows, distinct classes and whether the
    stratified fallback is needed (either side with fewer than 2 classes)."""
    sides = ["train", "test"]
    agg = split_rows.agg(
        *[F.count_if(F.col("split") == s).alias(f"{s}_rows") for s in sides],
        *[
            F.count_distinct(F.when(F.col("split") == s, F.col(label))).alias(f"{s}_classes")
            for s in sides
        ],
    )
    fallback = (F.col("train_classes") < 2) | (F.col("test_classes") < 2)
    cells = F.array(
        *[
            F.struct(
                F.lit(s).alias("split"),
                F.col(f"{s}_rows").cast("bigint").alias("rows"),
                F.col(f"{s}_classes").cast("bigint").alias("classes"),
            )
            for s in sides
        ]
    )
    return agg.select(F.explode(cells).alias("c"), fallback.alias("fallback_needed")).select(
        "c.split", "c.rows", "c.classes", "fallback_needed"
    )


def needs_fallback(split_rows: DataFrame, label: str = TARGET) -> bool:
    """True when either side of the split lacks a class (one small aggregate)."""
    row = split_class_coverage(split_rows, label).select("fallback_needed").first()
    return bool(row[0]) if row is not None else True


def _hash_key(seed: int, keys: list[str]) -> F.Column:
    return F.xxhash64(F.lit(seed), *[F.col(k) for k in keys])


def stratified_holdout_split(
    rows: DataFrame,
    label: str = TARGET,
    test_fraction: float = TEST_FRACTION,
    seed: int = SPLIT_SEED,
    keys: list[str] = COUNTY_DAY_KEYS,
) -> DataFrame:
    """Hold out exactly max(1, round(f * n_c)) rows of each class c.

    The rows held out are those with the smallest seeded hash of their keys
    within their class, so the split is repeatable and independent of
    partitioning. Fails when a class has fewer than 2 rows.
    """
    counts = {r[0]: r[1] for r in rows.groupBy(label).count().collect()}
    for cls in (0, 1):
        if counts.get(cls, 0) < 2:
            raise ValueError(
                f"Stratified hold-out needs at least 2 rows of class {cls}; found {counts.get(cls, 0)}."
            )
    quota = {cls: max(1, int(round(test_fraction * n))) for cls, n in counts.items()}

    hashed = rows.withColumn("__h", _hash_key(seed, keys)).withColumn(
        "__bucket", F.shiftright(F.col("__h"), 64 - HASH_BUCKET_BITS)
    )
    sizes = hashed.groupBy(label, "__bucket").agg(F.count(F.lit(1)).alias("__n"))
    offsets = exclusive_running_sums(sizes, [label], "__bucket", ["__n"]).select(
        label, "__bucket", F.col("before___n").alias("__offset")
    )
    offsets = broadcast_if_small(offsets, HASH_OFFSET_ROWS_BOUND)
    within = Window.partitionBy(label, "__bucket").orderBy("__h", *keys)
    ranked = hashed.join(offsets, [label, "__bucket"]).withColumn(
        "__position", F.col("__offset") + F.row_number().over(within)
    )
    limit = F.lit(None).cast("bigint")
    for cls, m in quota.items():
        limit = F.when(F.col(label) == cls, F.lit(m)).otherwise(limit)
    out = ranked.withColumns(
        {
            "split": F.when(F.col("__position") <= limit, F.lit("test")).otherwise(F.lit("train")),
            "split_date": F.lit(None).cast("date"),
            "validation_strategy": F.lit(STRATIFIED_STRATEGY),
        }
    )
    return out.select(*rows.columns, "split", "split_date", "validation_strategy")


def class_weights(train_rows: DataFrame, label: str = TARGET) -> DataFrame:
    """Two rows (classes 0 and 1): row count and balanced weight n / (2 n_c)."""
    agg = train_rows.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col(label) == 0).alias("n0"),
        F.count_if(F.col(label) == 1).alias("n1"),
    )
    cells = F.array(
        *[
            F.struct(
                F.lit(c).cast("int").alias(label),
                F.col(f"n{c}").cast("bigint").alias("rows"),
                F.try_divide(F.col("n").cast("double"), F.lit(2.0) * F.col(f"n{c}")).alias("weight"),
            )
            for c in (0, 1)
        ]
    )
    return agg.select(F.explode(cells).alias("c")).select(f"c.{label}", "c.rows", "c.weight")


def class_distribution(split_rows: DataFrame, label: str = TARGET) -> DataFrame:
    """Six rows: labelled rows per class overall and on each side of the split."""
    agg = split_rows.agg(
        *[
            F.count_if((F.col(label) == c) & cond).alias(f"{name}_{c}")
            for name, cond in (
                ("all", F.lit(True)),
                ("train", F.col("split") == "train"),
                ("test", F.col("split") == "test"),
            )
            for c in (0, 1)
        ]
    )
    cells = F.array(
        *[
            F.struct(F.lit(name).alias("split"), F.lit(c).cast("int").alias(label), F.col(f"{name}_{c}").cast("bigint").alias("rows"))
            for name in ("all", "train", "test")
            for c in (0, 1)
        ]
    )
    return agg.select(F.explode(cells).alias("c")).select("c.split", f"c.{label}", "c.rows")
