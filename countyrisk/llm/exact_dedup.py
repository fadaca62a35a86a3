"""Exact deduplication of texts against a persistent digest index.

The index is a Parquet table with one row per distinct text, bucketed and
sorted by the text's SHA-256. A delivery of documents is reduced to its
distinct digests, those are anti-joined with the index by sort-merge (the index
is not shuffled), and the unseen ones are appended. Everything runs as
built-in Spark expressions.

Two texts are equal when they match after all ASCII white space is removed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from countyrisk.llm.stored import stored

BUCKETS = 64


def text_digest(text: Column) -> Column:
    """SHA-256 of the text without ASCII white space; a missing text counts as empty."""
    return F.unhex(F.sha2(F.regexp_replace(F.coalesce(text, F.lit("")), "[\\x20\\x09-\\x0D]+", ""), 256))


class DigestIndex:
    """Digests of every text seen so far and the document that stands for each.

    ``path`` holds the files and must be shared storage. Opening the same path
    again, also in a later session, continues the index. ``buckets`` is fixed
    when the index is first made.
    """

    def __init__(self, spark: SparkSession, table: str, path: str, buckets: int = BUCKETS, id_type: str = "bigint"):
        self.spark, self.table, self.buckets = spark, table, buckets
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {table} (digest BINARY, keep_id {id_type}) USING parquet "
            f"CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS LOCATION '{path}'"
        )

    def read(self) -> DataFrame:
        return self.spark.table(self.table)

    def append(self, entries: DataFrame) -> None:
        """Add digests that the index does not hold yet, one file per bucket."""
        (
            entries.select("digest", "keep_id")
            .repartition(self.buckets, "digest")
            .write.mode("append")
            .format("parquet")
            .bucketBy(self.buckets, "digest")
            .sortBy("digest")
            .saveAsTable(self.table)
        )
        self.spark.catalog.refreshTable(self.table)


def deduplicate(documents: DataFrame, index: DigestIndex, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Decide for every document of a delivery whether it stays, and add new texts to the index.

    Of equal texts in the delivery the one with the most code points stays,
    then the smallest id; a text that the index already holds is a copy of the
    document recorded there. Delivering the same documents again gives the same
    answer, so a stopped run can simply be repeated.

    Returns one row per input row: the id, ``keep_id`` (document that stands
    for the text), ``group_size`` (rows of this delivery with the text),
    ``kept`` and ``text_sha256``. A missing text equals an empty one. Rows that
    repeat an id are one document and share its answer. Other input columns
    are ignored.
    """
    digests = stored(
        documents.select(
            F.col(id_col).alias("id"),
            text_digest(F.col(text_col)).alias("digest"),
            F.length(F.coalesce(F.col(text_col), F.lit(""))).alias("n_points"),
        ),
        "text-digests",
    )
    # Map-side aggregation leaves one row per task and text, however many copies there are.
    best = F.min(F.struct((-F.col("n_points")).alias("n"), F.col("id").isNull().alias("no_id"), F.col("id").alias("id")))
    texts = stored(digests.groupBy("digest").agg(best.getField("id").alias("keep_id"), F.count("*").alias("group_size")), "texts")
    index.append(texts.join(index.read().hint("merge"), "digest", "left_anti"))
    # Both sides are read from files, so adaptive execution can split the copies of one text over tasks.
    standing = stored(texts.drop("keep_id").join(index.read().hint("merge"), "digest"), "standing-texts")
    return digests.join(standing, "digest").select(
        F.col("id").alias(id_col),
        "keep_id",
        "group_size",
        F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )
