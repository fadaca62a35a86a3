"""Removal of passages that repeat across a corpus, found by windows of three sentences.

Lines are split at sentence ends. Every run of three consecutive sentences is
hashed, and so is every one or two that alone exceed 50 words. A window seen more
than once keeps its first occurrence (smallest document id, then position); the
sentences that later occurrences cover join up to runs. A run goes as a whole if it
fills three lines or exceeds 50 words, so short common sentences within a line stay.
Everything runs as built-in Spark expressions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from countyrisk.llm.stored import stored

#: Runs of more words than this repeat a passage, however few lines they fill.
PASSAGE_WORDS = 50
#: A sentence ends after its mark and closing quotes or brackets; the white space belongs to the next one.
_SENTENCE_END = "(?<=[.!?][\"'\u201d\u2019)\\]]{0,2})(?=\\s)"


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once however often it is used within lambdas."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _pieces(text: Column) -> Column:
    """All sentences of a text as written, with their line numbers; a blank line is one."""
    return F.flatten(
        F.transform(
            F.split(text, "\n"),
            lambda x, i: F.transform(F.split(x, _SENTENCE_END), lambda s: F.struct(i.alias("line"), s.alias("raw"))),
        )
    )


def _sentences(pieces: Column) -> Column:
    """The non-blank pieces: place among all pieces, line number, normal form and number of words."""
    plain = F.transform(
        pieces, lambda x, i: F.struct(i.alias("at"), x["line"].alias("line"), F.trim(F.regexp_replace(x["raw"], "\\s+", " ")).alias("plain"))
    )
    return F.transform(
        F.filter(plain, lambda x: x["plain"] != ""),
        lambda x: F.struct(
            x["at"].alias("at"),
            x["line"].alias("line"),
            (F.length(x["plain"]) - F.length(F.replace(x["plain"], F.lit(" "), F.lit(""))) + 1).alias("words"),
            F.xxhash64(x["plain"]).alias("a"),
            F.xxhash64(F.lit(1), x["plain"]).alias("b"),
        ),
    )


def _windows() -> Column:
    """Windows over the column ``sentences``: the first one's index, how many there are and two 64-bit hashes."""

    def windows(size: int) -> Column:
        def window(first: Column, i: Column) -> Column:
            parts = [first, *(F.get(F.col("sentences"), i + k) for k in range(1, size))]
            wanted = parts[-1]["a"].isNotNull()
            if size < 3:
                wanted &= sum((p["words"] for p in parts[1:]), first["words"]) > PASSAGE_WORDS
            hashes = [F.xxhash64(*(p[h] for p in parts)).alias(h) for h in ("a", "b")]
            return F.when(wanted, F.struct(i.alias("at"), F.lit(size).alias("size"), *hashes))

        return F.transform("sentences", window)

    return F.array_compact(F.concat(*(windows(size) for size in (1, 2, 3))))


def _passages(sentences: Column, covered: Column) -> Column:
    """Places of the pieces to cut: covered runs that fill three lines or exceed the number of words."""
    starts = F.filter(covered, lambda x, k: (k == 0) | (F.get(covered, k - 1) != x - 1))
    ends = F.filter(covered, lambda x, k: (k == F.size(covered) - 1) | (F.get(covered, k + 1) != x + 1))

    def opens_line(i: Column) -> Column:
        return (i == 0) | (F.get(sentences, i - 1)["line"] != F.get(sentences, i)["line"])

    def repeated(run: Column) -> Column:
        within = F.sequence(run["start"], run["end"])
        words = F.aggregate(within, F.lit(0), lambda n, i: n + F.get(sentences, i)["words"])
        opened = F.aggregate(within, F.lit(0), lambda n, i: n + opens_line(i).cast("int"))
        cut_short = (run["end"] < F.size(sentences) - 1) & ~opens_line(run["end"] + 1)
        return (words > PASSAGE_WORDS) | (opened - cut_short.cast("int") >= 3)

    runs = F.filter(F.zip_with(starts, ends, lambda s, e: F.struct(s.alias("start"), e.alias("end"))), repeated)
    return F.flatten(F.transform(runs, lambda r: F.transform(F.sequence(r["start"], r["end"]), lambda i: F.get(sentences, i)["at"])))


def _without(pieces: Column, cut: Column) -> Column:
    """The text of the pieces that are not cut; lines of which nothing is left go with their line ends."""

    def written(left: Column) -> Column:
        def piece(at: Column, k: Column) -> Column:
            own, line = F.get(pieces, at), F.get(pieces, at)["line"]
            same_line = (k > 0) & (F.get(pieces, F.get(left, k - 1))["line"] == line)
            opens = (at == 0) | (F.get(pieces, at - 1)["line"] != line)
            text = F.when(same_line | opens, own["raw"]).otherwise(F.ltrim(own["raw"]))
            return F.when(same_line | (k == 0), text).otherwise(F.concat(F.lit("\n"), text))

        return F.array_join(F.transform(left, piece), "")

    return _with(F.array_except(F.sequence(F.lit(0), F.size(pieces) - 1), cut), written)


def remove_repeated_passages(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents with later occurrences of repeated passages cut from their text.

    Returns every input column, the text replaced, plus ``lines_removed``, the
    number of lines that lost text (which replaces an input column of that name).
    Sentences compare with white space runs as one blank and trimmed; blank lines
    never start a window and stay. Words are what white space separates. Missing
    texts and rows without an id stay as they are. Rows that repeat an id are one
    document, so they are not repeats of each other. Each distinct sentence of a
    removed passage survives at its first place in the corpus.
    """
    seen = stored(
        documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
        .where("id IS NOT NULL AND text IS NOT NULL")
        .select("id", _with(_pieces(F.col("text")), _sentences).alias("sentences"))
        .select("id", F.explode(_windows()).alias("w"))
        .select("id", "w.*"),
        "sentence-windows",
    )
    place = F.struct("id", "at")
    repeated = stored(
        seen.groupBy("a", "b").agg(F.min(place).alias("first"), F.max(place).alias("last")).where("first != last").drop("last"),
        "repeated-windows",
    )
    # Both sides come from files, so adaptive execution can split a window that very many documents hold.
    covered = (
        seen.join(repeated, ["a", "b"])
        .where(place != F.col("first"))
        .groupBy("id")
        .agg(F.collect_set(F.struct("at", "size")).alias("w"))
        .select("id", F.transform("w", lambda w: F.sequence(w["at"], w["at"] + w["size"] - 1)).alias("w"))
        .select("id", F.array_sort(F.array_distinct(F.flatten("w"))).alias("covered"))
    )
    source = documents.drop("lines_removed")
    # A struct holds the input row, so its column names cannot clash with those used here.
    joined = source.select(F.struct(*[F.col(f"`{c}`") for c in source.columns]).alias("row")).join(
        covered, F.col("row")[id_col] == F.col("id"), "left"
    )
    text = F.col("row")[text_col]

    def shortened(pieces: Column) -> Column:
        def result(cut: Column) -> Column:
            lines = F.array_distinct(F.transform(cut, lambda i: F.get(pieces, i)["line"]))
            return F.struct(F.when(F.size(cut) == 0, text).otherwise(_without(pieces, cut)).alias("text"), F.size(lines).alias("lines"))

        return _with(_with(_sentences(pieces), lambda s: _with(F.col("covered"), lambda c: _passages(s, c))), result)

    found = joined.select("row", F.when(F.col("covered").isNotNull(), _with(_pieces(text), shortened)).alias("found"))
    return found.select(
        *[(F.coalesce("found.text", F.col("row")[c]) if c == text_col else F.col("row")[c]).alias(c) for c in source.columns],
        F.coalesce("found.lines", F.lit(0)).alias("lines_removed"),
    )
