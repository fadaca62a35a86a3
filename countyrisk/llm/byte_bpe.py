"""Byte-level BPE encoding and decoding of whole texts.

Texts become arrays of codepoint classes. Where a token may begin depends on a
small automaton over those classes; its transition functions are composed
block by block, which is associative, so a scan finds the state at every character
at once, without a regular expression. The slices between the boundaries are
merged into token ids, once per distinct slice, and each token's byte length is
kept, so that ids can be turned back into exactly the bytes they came from.
"""

from __future__ import annotations

import base64
import hashlib
from array import array
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Classes of characters: end of a text, letter, number, other, blank, other white
#: space, and an apostrophe that begins a contraction of one or of two letters.
END, LETTER, NUMBER, OTHER, BLANK, SPACE, SHORT, LONG = range(8)
#: States after a character: as its class, or inside a contraction with two, one or no letters to come.
_TWO, _ONE, _DONE = 6, 7, 8
_STATES = 9
_BLOCK = 512
_MOST_SLICES = 300_000
_BATCH = 1 << 19


def _automaton() -> tuple[np.ndarray, np.ndarray]:
    """Next state and whether a token begins, by class and state before."""
    after, begins = np.zeros((8, _STATES), np.uint8), np.ones((8, _STATES), bool)
    for c in range(8):
        after[c] = min(c, SPACE)
    after[LETTER, _TWO], after[LETTER, _ONE] = _ONE, _DONE
    after[SHORT], after[LONG] = _ONE, _TWO
    after[SHORT:, [OTHER, BLANK]] = OTHER
    begins[LETTER, [LETTER, BLANK, _TWO, _ONE]] = False
    begins[NUMBER, [NUMBER, BLANK]] = False
    begins[OTHER, [OTHER, BLANK]] = begins[SHORT:, [OTHER, BLANK]] = False
    begins[BLANK : SPACE + 1, [BLANK, SPACE]] = False
    begins[END] = False
    return after.ravel(), begins


_AFTER, _BEGINS = _automaton()


@lru_cache(maxsize=1)
def _classes() -> np.ndarray:
    """The class of every codepoint, by the character tables of the library that the ranks are made for.

    Those of Python may be older or newer, and then tell other letters apart.
    """
    table = np.full(0x110000, OTHER, np.uint8)
    every = "".join(chr(c) for c in range(0x110000) if not 0xD800 <= c < 0xE000)
    for kind, members in ((LETTER, r"\p{L}"), (NUMBER, r"\p{N}"), (SPACE, r"\s")):
        found = tiktoken.Encoding("members", pat_str=members, mergeable_ranks={bytes([b]): b for b in range(256)}, special_tokens={})
        table[np.frombuffer(bytes(found.encode_ordinary(every)).decode().encode("utf-32-le"), np.uint32)] = kind
    table[ord(" ")] = BLANK
    return table


def scan_states(classes: np.ndarray) -> np.ndarray:
    """The automaton's state after each character, started at the end of a text."""
    n = len(classes)
    rows = -(-n // _BLOCK)
    steps = np.full(rows * _BLOCK, END, np.intp)
    steps[:n] = classes
    steps = np.ascontiguousarray(steps.reshape(rows, _BLOCK).T) * _STATES
    # Each block's transition function, then the composition of all blocks up to each.
    function = np.tile(np.arange(_STATES, dtype=np.uint8), (rows, 1))
    for step in steps:
        function = _AFTER[step[:, None] + function]
    width = 1
    while width < rows:
        function[width:] = np.take_along_axis(function[width:], function[:-width].astype(np.intp), axis=1)
        width *= 2
    state = np.concatenate([[END], function[:-1, END]]).astype(np.uint8)
    states = np.empty((_BLOCK, rows), np.uint8)
    for i, step in enumerate(steps):
        states[i] = state = _AFTER[step + state]
    return states.T.ravel()[:n]


def split_texts(texts: list[str]) -> list[list[str]]:
    """The slices of each text within which bytes are merged."""
    joined = "\n".join([*texts, ""])
    code = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)
    classes = _classes()[code]
    quotes = np.flatnonzero(code == ord("'"))
    if len(quotes):
        ahead = np.concatenate([code, np.zeros(2, np.uint32)])
        one, two = ahead[quotes + 1], ahead[quotes + 2]
        classes[quotes[np.isin(one, [ord(c) for c in "stmd"])]] = SHORT
        pairs = [(ord(a), ord(b)) for a, b in ("re", "ve", "ll")]
        classes[quotes[np.any([(one == a) & (two == b) for a, b in pairs], axis=0)]] = LONG
    ends = np.cumsum([len(t) + 1 for t in texts]) - 1
    classes[ends] = END
    states = scan_states(classes)
    before = np.concatenate([[END], states[:-1]])
    following = np.concatenate([classes[1:], [END]])
    begins = _BEGINS[classes, before]
    # The last white space before a word stands alone or, if it is a blank, joins the word.
    begins |= ((classes == BLANK) | (classes == SPACE)) & (following != BLANK) & (following != SPACE) & (following != END)
    starts = np.flatnonzero(begins)
    found, at = [], np.searchsorted(starts, np.concatenate([[0], ends + 1]))
    for k, end in enumerate(ends.tolist()):
        own = starts[at[k] : at[k + 1]].tolist()
        found.append([joined[a:b] for a, b in zip(own, [*own[1:], end])])
    return found


class _Slices(dict):
    """Slice to the bytes of its ids, merged when first asked for."""

    def __init__(self, merges: tiktoken.Encoding):
        self.merges = merges

    def __missing__(self, piece: str) -> bytes:
        if len(self) >= _MOST_SLICES:
            self.clear()
        found = array("I", self.merges._encode_single_piece(piece.encode("utf-8", "replace"))).tobytes()
        if len(piece) < 64:
            self[piece] = found
        return found


class ByteBpe:
    """Encoder and decoder for the ranks in ``data``, lines of a base64 token and its id."""

    def __init__(self, data: bytes):
        ranks = {base64.b64decode(token): int(i) for token, i in (line.split() for line in data.splitlines() if line)}
        self.slices = _Slices(tiktoken.Encoding("bytes", pat_str=r"[\s\S]+", mergeable_ranks=ranks, special_tokens={}))
        self.tokens = [b""] * (max(ranks.values()) + 1)
        for token, i in ranks.items():
            self.tokens[i] = token
        self.lengths = np.array([len(t) for t in self.tokens])

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of each text."""
        return [np.frombuffer(b"".join(map(self.slices.__getitem__, own)), "<u4") for own in split_texts(texts)]

    def offsets(self, ids: np.ndarray) -> np.ndarray:
        """Where each token ends in the text's bytes."""
        return np.cumsum(self.lengths[ids])

    def decode(self, ids: np.ndarray) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids.tolist()))


@lru_cache(maxsize=2)
def load(data: bytes) -> ByteBpe:
    """The encoder of a file's content; a worker process keeps it, and its slices, between tasks."""
    return ByteBpe(data)


def read_ranks(path: str) -> bytes:
    return Path(path).read_bytes()


def _batches(texts: list[str]) -> Iterator[list[str]]:
    """Runs of texts of about half a million characters; a longer text goes alone."""
    batch, size = [], 0
    for text in texts:
        if batch and size + len(text) > _BATCH:
            yield batch
            batch, size = [], 0
        batch.append(text)
        size += len(text) + 1
    if batch:
        yield batch


def encode_documents(
    documents: DataFrame, ranks: bytes, id_col: str = "doc_id", text_col: str = "text", with_ids: bool = True
) -> DataFrame:
    """Encode whole texts and decode the ids again.

    Returns the id, ``n_tokens``, ``ids_sha256`` (of the ids as little-endian
    32-bit integers), ``decoded_sha256`` (of the decoded bytes) and, if asked for,
    ``ids`` and ``offsets`` (where each token ends in the UTF-8 text). A
    missing text is empty. Other input columns are ignored.
    """

    def encode(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bpe = load(ranks)
        for part in parts:
            at = 0
            for texts in _batches([t or "" for t in part["text"]]):
                encoded = bpe.encode(texts)
                found = {
                    "id": part["id"].iloc[at : at + len(texts)].to_numpy(),
                    "n_tokens": [len(ids) for ids in encoded],
                    "ids_sha256": [hashlib.sha256(ids.tobytes()).hexdigest() for ids in encoded],
                    "decoded_sha256": [hashlib.sha256(bpe.decode(ids)).hexdigest() for ids in encoded],
                }
                if with_ids:
                    found |= {"ids": [ids.astype(np.int32) for ids in encoded], "offsets": [bpe.offsets(ids) for ids in encoded]}
                at += len(texts)
                yield pd.DataFrame(found)

    source = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    schema = f"id {source.schema['id'].dataType.simpleString()}, n_tokens long, ids_sha256 string, decoded_sha256 string"
    schema += ", ids array<int>, offsets array<long>" * with_ids
    return source.mapInPandas(encode, schema).withColumnRenamed("id", id_col)
