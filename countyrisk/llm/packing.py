"""Packing of token sequences into training sequences of fixed capacity.

Best fit in bulk-synchronous rounds. Documents of one length are
interchangeable, and so are sequences with the same gap, so a round works on
runs: a length or gap, and how many there are. Runs are sorted into ranges of
size; each range sweeps downwards in its own task and gives every run of documents the
smallest gaps that hold it, in rank order. Gaps are then updated, those that a
range couldn't use move to the next lower range, and the round repeats. Once
nothing fits, the largest documents left open as many sequences as the rest
needs at least. The plan's size depends on the capacity, not on the number of
documents; each document then finds its place by its rank among those of its length.
"""

from __future__ import annotations

import zlib
from bisect import bisect
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from countyrisk.llm import word_tokens
from countyrisk.llm.stored import stored

_RANGES = 8
_BLOCKS = 256
_PLACED = "kind string, size long, first long, n long, per_sequence long, sequence long, offset long"


def token_pieces(
    documents: DataFrame, vocabulary: str, end_id: int = 1, capacity: int = 4096, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Tokenise whole texts, end each with ``end_id``, and cut those above ``capacity``.

    Returns one row per piece: the id, ``piece`` (from 0), ``start`` (ids of the
    document before it), ``length`` and ``ids_crc32``. A missing text is empty
    and gives one piece, the end id. ``vocabulary`` is the content of the
    tokenizer's JSON file.
    """
    end = np.array([end_id], "<u4").tobytes()

    def cut(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizer = word_tokens.load(vocabulary)
        for part in parts:
            rows = []
            for i, text in zip(part["id"], part["text"]):
                ids = tokenizer.encode(text or "") + end
                for k in range(0, len(ids), 4 * capacity):
                    piece = ids[k : k + 4 * capacity]
                    rows.append((i, k // (4 * capacity), k // 4, len(piece) // 4, zlib.crc32(piece)))
            yield pd.DataFrame(rows, columns=["id", "piece", "start", "length", "ids_crc32"])

    source = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = source.schema["id"].dataType.simpleString()
    found = source.mapInPandas(cut, f"id {id_type}, piece int, start long, length long, ids_crc32 long")
    return found.withColumnRenamed("id", id_col)


def _sweep(capacity: int):
    def sweep(part: pd.DataFrame) -> pd.DataFrame:
        """Match one range's documents with its gaps, from the largest size down."""
        rows, gaps = [], []
        waiting = sorted(part.loc[part["is_gap"], ["size", "first", "n"]].itertuples(index=False, name=None))
        for size, first, n in sorted(part.loc[~part["is_gap"], ["size", "first", "n"]].itertuples(index=False, name=None), reverse=True):
            while waiting and waiting[-1][0] >= size:
                gaps.append(waiting.pop())
            while n and gaps:
                gap, sequence, free = gaps.pop()
                each = gap // size
                full, rest = divmod(min(n, free * each), each)
                for used, per, start in ((full, each, 0), (min(rest, 1), rest, full)):
                    if used:
                        rows.append(("placed", size, first, used * per, per, sequence + start, capacity - gap))
                        rows.append(("used gap", gap - per * size, sequence + start, used, 0, 0, 0))
                        first, n = first + used * per, n - used * per
                taken = full + min(rest, 1)
                if free > taken:
                    gaps.append((gap, sequence + taken, free - taken))
            if n:
                rows.append(("left", size, first, n, 0, 0, 0))
        rows += [("unused gap", *gap, 0, 0, 0) for gap in waiting + gaps]
        frame = pd.DataFrame(rows, columns=["kind", "size", "first", "n", "per_sequence", "sequence", "offset"])
        return frame.assign(size_range=part["size_range"].iloc[0])

    return sweep


def plan_packing(spark: SparkSession, counts: dict[int, int], capacity: int) -> pd.DataFrame:
    """Places for ``counts[length]`` documents of each length.

    Each row places documents ``first`` to ``first + n - 1`` of length ``size``,
    ``per_sequence`` to a sequence, from sequence ``sequence`` on, at ``offset``.
    """
    home = lambda size: min(size * _RANGES // (capacity + 1), _RANGES - 1)
    left = {size: (0, n) for size, n in counts.items() if n}
    placed, gaps, sequences = [], [], 0

    def open_sequences(most: int, at_least: int = 0) -> None:
        nonlocal sequences
        for size in sorted(left, reverse=True):
            first, n = left[size]
            if size < at_least or most <= 0:
                return
            used = min(n, most)
            placed.append((size, first, used, 1, sequences, 0))
            if capacity > size:
                gaps.append((home(capacity - size), capacity - size, sequences, used))
            sequences, most = sequences + used, most - used
            left.pop(size)
            if n > used:
                left[size] = (first + used, n - used)

    # Two documents above half the capacity never share a sequence.
    open_sequences(sum(counts.values()), capacity // 2 + 1)
    while left:
        # A gap visits the highest range, its own or lower, that still has documents.
        ranges = sorted({home(size) for size in left})
        gaps = [(ranges[bisect(ranges, at) - 1], size, *run) for at, size, *run in gaps if at >= ranges[0] and size >= min(left)]
        if not gaps:
            open_sequences(max(1, -(-sum(size * n for size, (_, n) in left.items()) // capacity)))
            continue
        runs = [(home(size), False, size, first, n) for size, (first, n) in left.items()]
        runs += [(at, True, size, first, n) for at, size, first, n in gaps]
        frame = pd.DataFrame(runs, columns=["size_range", "is_gap", "size", "first", "n"])
        swept = spark.createDataFrame(frame).groupBy("size_range").applyInPandas(_sweep(capacity), f"{_PLACED}, size_range int").collect()
        left, gaps = {}, []
        for r in swept:
            if r["kind"] == "placed":
                placed.append((r["size"], r["first"], r["n"], r["per_sequence"], r["sequence"], r["offset"]))
            elif r["kind"] == "left":
                left[r["size"]] = (r["first"], r["n"])
            elif r["kind"] == "used gap":
                gaps.append((home(r["size"]), r["size"], r["first"], r["n"]))
            elif r["size_range"] > 0:
                gaps.append((r["size_range"] - 1, r["size"], r["first"], r["n"]))
    return pd.DataFrame(placed, columns=["size", "first", "n", "per_sequence", "sequence", "offset"]).sort_values(["size", "first"])


def pack(pieces: DataFrame, capacity: int = 4096, length_col: str = "length", order: tuple[str, ...] = ("doc_id", "piece")) -> DataFrame:
    """Give every piece a ``sequence_id`` and an ``offset`` there, without gaps from 0.

    ``pieces`` are rows with a length from 1 to ``capacity``, told apart by the
    columns in ``order``; all their columns are returned, except that earlier
    columns of the two result names are replaced. An empty input gives an empty result.
    """
    pieces = stored(pieces.drop("sequence_id", "offset"), "pieces")
    row = pieces.select(
        F.struct(*[F.col(f"`{c}`") for c in pieces.columns]).alias("row"),
        F.col(length_col).cast("long").alias("length"),
        F.pmod(F.xxhash64(*order), F.lit(_BLOCKS)).alias("block"),
    )
    # A length that very many pieces share is ranked in blocks, each block behind the ones before it.
    in_block = row.groupBy("length", "block").count()
    before = in_block.selectExpr("length", "block", "sum(count) OVER (PARTITION BY length ORDER BY block) - count AS before")
    counts = {r["length"]: r["n"] for r in in_block.groupBy("length").agg(F.sum("count").alias("n")).collect()}
    plan = plan_packing(pieces.sparkSession, counts, capacity)
    keys = (plan["size"].to_numpy(np.int64) << 48) + plan["first"].to_numpy(np.int64)
    table = plan[["first", "per_sequence", "sequence", "offset"]].to_numpy(np.int64)

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        length, rank = length.to_numpy(np.int64), rank.to_numpy(np.int64)
        first, per, sequence, offset = table[np.searchsorted(keys, (length << 48) + rank, side="right") - 1].T
        return pd.DataFrame({"sequence_id": sequence + (rank - first) // per, "offset": offset + (rank - first) % per * length})

    ranked = row.selectExpr(
        "*", f"row_number() OVER (PARTITION BY length, block ORDER BY {', '.join(f'row.`{c}`' for c in order)}) - 1 AS at"
    )
    placed = ranked.join(before, ["length", "block"]).select("row", place("length", F.col("at") + F.col("before")).alias("place"))
    return placed.select("row.*", "place.*")
