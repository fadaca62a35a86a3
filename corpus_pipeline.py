"""Pipeline that turns the documents table into packed training sequences.

``STAGES`` lists the steps in order. Each takes the session, the documents
that the step before it left, and the tables folder. All but the last return
documents with the same columns.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from countyrisk.llm import jobs, language, line_dedup, packing, quality, shingle_join, word_tokens
from countyrisk.llm.stored import read_table, stored


def identify_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that are in none of the known languages."""
    model = language.fit_language_model(docs)
    return docs.where(model.identify(F.col("text"))["accepted"])


def select_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that are more likely junk or abusive than clean."""
    model = quality.fit_quality_model(jobs.graded_documents(spark, tables_dir))
    return docs.where(jobs.clean_probability(model.grade(F.col("text"))) >= 0.5)


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut passages that an earlier document holds, and count the characters anew.

    Documents of which nothing is left are dropped: earlier ones hold all they said.
    """
    found = line_dedup.remove_repeated_passages(docs)
    emptied = (F.col("lines_removed") > 0) & ~F.col("text").rlike("\\S")
    found = found.where(~F.coalesce(emptied, F.lit(False))).select(docs.columns)
    return found.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates."""
    groups = shingle_join.similar_documents(docs, width=5, percent=80)
    copies = groups.where("doc_id != component_id").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Place every document's tokens in sequences of 4096."""
    vocabulary = word_tokens.read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return packing.pack(packing.token_pieces(docs, vocabulary))


STAGES = [
    ("language identification", identify_language),
    ("quality classifier", select_quality),
    ("line deduplication", remove_repeated_lines),
    ("near duplicates", keep_one_of_similar),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each stage's result is stored and read again."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
