"""Alignment of two tokenizers' tokens over a corpus.

Both tokenizers cover the same bytes. Where a token of each ends at the same
byte, both sequences are cut; the tokens between two cuts are linked with each
other. The cuts are the keys that two dictionaries from byte end to token index
share. How many documents link a pair of token ids tells which ids of the two
vocabularies correspond.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from countyrisk.llm import byte_bpe
from countyrisk.llm.stored import stored

#: Pairs whose counts go to every task; those of the rest are joined by key.
MOST_COMMON_PAIRS = 1 << 19
_MOST_GROUPS = 200_000
_BATCH = 1 << 19
#: Added to B's ids, so that a group's bytes tell them from A's.
_SECOND = np.uint32(1 << 31)


class PieceTokenizer:
    """Encoder for the ``sentencepiece`` model in ``data``, which puts a blank before a text."""

    def __init__(self, data: bytes):
        self.model = sentencepiece.SentencePieceProcessor(model_proto=data)
        pieces = [(i, self.model.id_to_piece(i)) for i in range(self.model.get_piece_size())]
        tokens = [bytes([int(p[3:5], 16)]) if self.model.is_byte(i) else p.replace("▁", " ").encode() for i, p in pieces]
        self.lengths = np.array([len(t) for t in tokens])
        self.starts, self.spelling = np.cumsum(self.lengths) - self.lengths, np.frombuffer(b"".join(tokens), np.uint8)

    def encode(self, texts: list[str]) -> list[list[int]]:
        return self.model.encode(texts, num_threads=1)

    def spell(self, ids: np.ndarray, ends: np.ndarray) -> bytes:
        """The tokens' bytes in a row; ``ends`` tells where each token ends there."""
        lengths = self.lengths[ids]
        return self.spelling[np.repeat(self.starts[ids] - ends + lengths, lengths) + np.arange(ends[-1])].tobytes()


@lru_cache(maxsize=2)
def load(data: bytes) -> PieceTokenizer:
    """The tokenizer of a file's content; a worker process keeps it between tasks."""
    return PieceTokenizer(data)


def read_model(path: str) -> bytes:
    return Path(path).read_bytes()


class Groups(dict):
    """Groups of linked tokens as text (``a1,a2|b1``), by their ids' bytes, written when first asked for."""

    def __init__(self) -> None:
        #: For each pair of ids, how often a group links it.
        self.links: dict[bytes, list[tuple[int, int]]] = {}

    def __missing__(self, tokens: bytes) -> str:
        ids = np.frombuffer(tokens, "<u4")
        a, b = ids[ids < _SECOND].tolist(), (ids[ids >= _SECOND] - _SECOND).tolist()
        self.links[tokens] = [(i << 32 | j, n * m) for i, n in Counter(a).items() for j, m in Counter(b).items()]
        self[tokens] = found = ",".join(map(str, a)) + "|" + ",".join(map(str, b))
        return found

    def make_room(self) -> None:
        if len(self) > _MOST_GROUPS:
            self.clear()
            self.links.clear()


def cut(a: np.ndarray, b: np.ndarray, ends_a: np.ndarray, ends_b: np.ndarray) -> list[bytes]:
    """Slices of both id lists between the bytes where tokens of both end; ids of ``b`` are marked as such."""
    index_a = dict(zip(ends_a.tolist(), range(4, 4 * len(a) + 4, 4)))
    index_b = dict(zip(ends_b.tolist(), range(4, 4 * len(b) + 4, 4)))
    # Keys come in ascending order, and so do the common ones.
    ends = list(filter(index_a.__contains__, index_b))
    to_a, to_b = list(map(index_a.__getitem__, ends)), list(map(index_b.__getitem__, ends))
    a, b = a.astype("<u4").tobytes(), (b.astype("<u4") + _SECOND).tobytes()
    return [a[i:k] + b[j:m] for i, k, j, m in zip([0, *to_a], to_a, [0, *to_b], to_b)]


def _align(ranks: bytes, model: bytes):
    names = "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "a", "b", "links"

    def align(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        first, second, groups = byte_bpe.load(ranks), load(model), Groups()

        def align_text(text: str, a: np.ndarray, b: list[int]) -> tuple:
            b = np.array(b, np.int64)
            ends_b = np.cumsum(second.lengths[b])
            if not text or second.spell(b, ends_b) != b" " + text.encode():
                return 0, 0, 0, 0, "", [], [], []
            slices = cut(a, b, np.cumsum(first.lengths[a]), ends_b)
            groups.make_room()
            digest = hashlib.sha256(";".join(map(groups.__getitem__, slices)).encode()).hexdigest()
            links: dict[int, int] = {}
            for group, n in Counter(slices).items():
                for pair, m in groups.links[group]:
                    links[pair] = links.get(pair, 0) + n * m
            pairs, counts = np.fromiter(links, np.int64, len(links)), np.fromiter(links.values(), np.int64, len(links))
            return len(a), len(b), len(slices), int(counts.sum()), digest, pairs >> 32, pairs & 0xFFFFFFFF, counts

        for part in parts:
            ids, texts = part["id"].to_numpy(), [t or "" for t in part["text"]]
            at = 0
            while at < len(texts):
                to, size = at, 0
                while to < len(texts) and (to == at or size + len(texts[to]) <= _BATCH):
                    size += len(texts[to])
                    to += 1
                own = texts[at:to]
                rows = map(align_text, own, first.encode([" " + t for t in own]), second.encode(own))
                yield pd.DataFrame({"id": ids[at:to]} | dict(zip(names, zip(*rows))))
                at = to

    return align


def align_tokens(documents: DataFrame, ranks: bytes, model: bytes, id_col: str = "doc_id", text_col: str = "text") -> tuple[DataFrame, DataFrame]:
    """Link the tokens of a byte-level vocabulary (A) and a piece vocabulary (B) over whole texts.

    Each text is encoded with a blank before it. Returns two tables.

    The first has a row per input row: its id, the numbers of tokens ``n_a`` and
    ``n_b``, of groups ``n_groups`` and of linked token occurrences ``n_links``;
    ``n_best``, the links whose pair is in as many documents as any pair of its A id;
    ``count_sum``, the sum over links of the documents that hold their pair; and
    ``groups_sha256``, a digest of the groups written as ``a1,a2|b1;a3|b2,b3``.
    A missing or empty text, or one that B's tokens don't spell out byte by byte, has
    no tokens: zeros and an empty digest. Repeated rows each count as a document.

    The second has a row per linked pair of ids: ``a``, ``b``, ``documents`` that hold it,
    and ``best``, whether no pair of ``a`` is in more.
    """
    source = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    schema = (
        f"id {source.schema['id'].dataType.simpleString()}, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
        "a array<int>, b array<int>, links array<long>"
    )
    aligned = stored(source.mapInPandas(_align(ranks, model), schema).withColumn("row", F.monotonically_increasing_id()), "aligned-texts")
    links = aligned.select("row", F.explode(F.arrays_zip("a", "b", "links")).alias("l")).select(
        "row", F.shiftleft(F.col("l.a").cast("long"), 32).bitwiseOR(F.col("l.b").cast("long")).alias("pair"), "l.links"
    )
    counts = links.groupBy("pair").agg(F.count("*").alias("documents")).withColumn("a", F.shiftright("pair", 32).cast("int"))
    # The window of an A id has at most as many rows as B has ids.
    best = F.col("documents") == F.max("documents").over(Window.partitionBy("a"))
    counts = stored(counts.withColumn("best", best), "pair-documents")

    # Pairs in at least ``least`` documents are few enough for every task.
    sizes = counts.groupBy(F.floor(F.log2("documents")).cast("int").alias("power")).count().collect()
    least, n = 1 << 62, 0
    for power, count in sorted(sizes, reverse=True):
        n += count
        if n > MOST_COMMON_PAIRS:
            break
        least = 1 << power
    common, rare = counts.where(F.col("documents") >= least).drop("a"), counts.where(F.col("documents") < least).drop("a")
    sums = F.sum(F.when(F.col("best"), F.col("links")).otherwise(0)).alias("n_best"), F.sum(F.col("links") * F.col("documents")).alias("count_sum")
    found = links.join(F.broadcast(common), "pair").groupBy("row").agg(*sums)
    if least > 1:
        others = links.join(F.broadcast(common.select("pair")), "pair", "left_anti").join(rare, "pair").groupBy("row").agg(*sums)
        found = found.unionByName(others).groupBy("row").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    result = aligned.join(found, "row", "left").select(
        F.col("id").alias(id_col), "n_a", "n_b", "n_groups", "n_links",
        F.coalesce("n_best", F.lit(0)).alias("n_best"), F.coalesce("count_sum", F.lit(0)).alias("count_sum"), "groups_sha256",
    )
    pairs = counts.select("a", F.col("pair").bitwiseAND(0xFFFFFFFF).cast("int").alias("b"), "documents", "best")
    return result, pairs
