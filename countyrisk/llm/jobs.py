"""Corpus jobs: each reads the tables in a folder and returns its whole result.

The operators in this package are general; the jobs fix their parameters for the
tables ``documents``, ``labels``, ``pages`` and ``embeddings``. Vocabulary files
are taken from ``tokenizer_dir``, by default the folder that the environment
variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from countyrisk.llm import byte_bpe, html_text, language, licenses, line_dedup, metric_search, odd_sketches, packing, quality, shingle_join, token_alignment, word_tokens
from countyrisk.llm.exact_dedup import DigestIndex, deduplicate
from countyrisk.llm.stored import read_table
from countyrisk.session import new_run_dir


def _vocabulary_file(name: str, tokenizer_dir: str | None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which document stands for each distinct text, from a fresh digest index."""
    path = new_run_dir(spark, "digest-index")
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    index = DigestIndex(spark, "text_digests_" + path.rpartition("-")[2], path, buckets)
    return deduplicate(read_table(spark, tables_dir, "documents"), index)


def graded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents with a rating: 0 for junk, 1 for usable but abusive text, 2 for clean text."""
    labels = read_table(spark, tables_dir, "labels").groupBy("doc_id").agg(F.min("quality").alias("quality"), F.max("toxic").alias("toxic"))
    grade = F.when(F.col("quality") == 0, 0).when(F.col("toxic") == 1, 1).when(F.col("quality") == 1, 2)
    return read_table(spark, tables_dir, "documents").select("doc_id", "text").join(labels, "doc_id").select("doc_id", "text", grade.alias("grade"))


def clean_probability(grade: Column) -> Column:
    """Chance of the clean grade, from a graded text; 0 if no rated document has that grade."""
    return F.coalesce(F.get(grade["at_least"], F.lit(1)), F.lit(0.0))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected grade of every document, the chance that it is usable and that it is clean, and whether it is selected."""
    model = quality.fit_quality_model(graded_documents(spark, tables_dir))
    graded = read_table(spark, tables_dir, "documents").select("doc_id", model.grade(F.col("text")).alias("q"))
    clean = clean_probability(F.col("q"))
    return graded.select(
        "doc_id",
        F.col("q.expected_grade").alias("expected_grade"),
        F.coalesce(F.get("q.at_least", F.lit(0)), F.lit(0.0)).alias("p_usable"),
        clean.alias("p_clean"),
        (clean >= 0.5).alias("kept"),
    )


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learned from four fifths of the labelled ones; the rest is held out."""
    documents = read_table(spark, tables_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = language.fit_language_model(documents.where(~held_out))
    found = documents.select("doc_id", held_out.alias("held_out"), model.identify(F.col("text")).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.accepted")


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Components of documents whose four-word shingles overlap by at least 85 %."""
    return shingle_join.similar_documents(read_table(spark, tables_dir, "documents"), width=4, percent=85)


def packed_sequences(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document's place in training sequences of 4096 tokens."""
    vocabulary = word_tokens.read_vocabulary(_vocabulary_file("word_bpe_49k.json", tokenizer_dir))
    return packing.pack(packing.token_pieces(read_table(spark, tables_dir, "documents"), vocabulary))


def byte_tokens(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Digests of every document's byte-level token ids and of the text decoded from them."""
    ranks = byte_bpe.read_ranks(_vocabulary_file("byte_bpe_50k.tiktoken", tokenizer_dir))
    return byte_bpe.encode_documents(read_table(spark, tables_dir, "documents"), ranks, with_ids=False)


def stated_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licenses that each document states, with their place in the text."""
    return licenses.scan_licenses(read_table(spark, tables_dir, "documents"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every web page."""
    return html_text.extract_main_text(read_table(spark, tables_dir, "pages"))


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest vectors to every fiftieth, by id."""
    return metric_search.nearest_vectors(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the passages that an earlier one holds."""
    found = line_dedup.remove_repeated_passages(read_table(spark, tables_dir, "documents"))
    return found.select("doc_id", "text", F.length("text").cast("long").alias("n_chars"), "lines_removed")


def aligned_tokens(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How the tokens of two vocabularies line up in every document."""
    ranks = byte_bpe.read_ranks(_vocabulary_file("byte_bpe_50k.tiktoken", tokenizer_dir))
    model = token_alignment.read_model(_vocabulary_file("piece_bpe_32k.model", tokenizer_dir))
    return token_alignment.align_tokens(read_table(spark, tables_dir, "documents"), ranks, model)[0]


def sketched_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Components of documents that share at least 80 % of their word pairs, and which documents stay."""
    return odd_sketches.near_duplicates(read_table(spark, tables_dir, "documents"), width=2, percent=80)
