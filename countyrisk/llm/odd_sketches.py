"""Near duplicates by MinHash bands and odd sketches.

A document's set of word shingles gives a number of MinHash samples. Bands of a few
samples each are the keys by which similar sets find each other. All samples are
also folded into an odd sketch: each flips one bit, so a bit tells whether an odd
number of samples fell on it. Where two sketches are laid over each other, samples
that both sets have cancel out, and the number of differing bits estimates the
similarity, the better the higher it is. Pairs whose estimate is within reach of the
threshold are confirmed on their full sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from countyrisk.llm.families import linked_families, shared_keys
from countyrisk.llm.shingle_join import MOST_REMEMBERED, label_documents
from countyrisk.llm.shingles import mix, set_digest, shingle_set
from countyrisk.llm.stored import stored

#: Two sets of similarity 0.8 share no band once in 7 million pairs.
BANDS, BAND_SAMPLES = 40, 5
SAMPLES = BANDS * BAND_SAMPLES
SKETCH_BITS = 1024
#: Standard deviations by which an estimate may fall short before a pair is ruled out.
TOLERANCE = 6
_CHUNK = 4096
_FACTORS = (mix(np.arange(1, SAMPLES + 1, dtype=np.uint64)) >> np.uint64(32)).astype(np.uint32)[:, None] | np.uint32(1)
_SALT = mix(np.arange(SAMPLES, dtype=np.uint64) + np.uint64(1 << 40))


def samples(tokens: np.ndarray) -> np.ndarray:
    """MinHash samples of a non-empty set of hashes."""
    short = (mix(tokens) >> np.uint64(32)).astype(np.uint32)
    found = np.full(SAMPLES, np.iinfo(np.uint32).max)
    for i in range(0, len(short), _CHUNK):
        np.minimum(found, (short[i : i + _CHUNK] * _FACTORS).min(axis=1), out=found, casting="unsafe")
    return mix(found.astype(np.uint64) + _SALT)


def band_keys(found: np.ndarray) -> np.ndarray:
    """One key per band; samples are salted by their place, so bands never share keys."""
    key = np.zeros(BANDS, np.uint64)
    for column in found.reshape(BANDS, BAND_SAMPLES).T:
        key = mix(key * np.uint64(0x9E3779B97F4A7C15) + column)
    return key.astype(np.int64)


def odd_sketch(found: np.ndarray) -> bytes:
    """A bitmap in which every sample has flipped one bit."""
    flips = np.bincount((found % np.uint64(SKETCH_BITS)).astype(np.int64), minlength=SKETCH_BITS)
    return np.packbits((flips & 1).astype(np.uint8)).tobytes()


def most_differing_bits(percent: int) -> float:
    """Bits in which the sketches of two sets of at least this similarity differ at most."""
    part = percent / 100
    differing = SAMPLES * (1 - part) + TOLERANCE * (SAMPLES * part * (1 - part)) ** 0.5
    # A differing sample flips a bit for each side; some of these fall on the same bit.
    expected = SKETCH_BITS / 2 * (1 - (1 - 2 / SKETCH_BITS) ** (2 * differing))
    return expected + TOLERANCE


def _summaries(width: int):
    def summaries(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known: dict[int, bytes] = {}
        for part in parts:
            rows = []
            for row, text in zip(part["id"], part["text"]):
                tokens = shingle_set(text or "", width)
                if not len(tokens):
                    rows.append((row, 0, None, None, None))
                    continue
                node, keys = set_digest(tokens), None
                if node not in known:
                    # Copies need keys once; a task may give them again after very many sets.
                    if len(known) > MOST_REMEMBERED // 10:
                        known.clear()
                    found = samples(tokens)
                    known[node], keys = odd_sketch(found), band_keys(found)
                rows.append((row, len(tokens), node, known[node], keys))
            frame = pd.DataFrame(rows, columns=["id", "n_shingles", "node", "sketch", "keys"])
            yield frame.assign(id=part["id"].to_numpy(), node=pd.array([r[2] for r in rows], "Int64"))

    return summaries


def confirmed_links(
    sketches: tuple[np.ndarray, np.ndarray], texts: tuple[list[str], list[str]], nodes: tuple, labels: tuple, percent: int, width: int
) -> list[tuple[int, int]]:
    """Links between visitors (first of each pair) and members (second) whose labels aren't joined yet.

    Only pairs that the sketches don't rule out are compared on their full sets.
    """
    part = np.unique(np.concatenate(labels), return_inverse=True)[1]
    sets: dict[tuple[int, int], np.ndarray] = {}

    def full_set(side: int, i: int) -> np.ndarray:
        if (side, i) not in sets:
            tokens = shingle_set(texts[side][i] or "", width)
            # Another text under a repeated id isn't the one meant.
            sets[side, i] = tokens if len(tokens) and set_digest(tokens) == nodes[side][i] else tokens[:0]
        return sets[side, i]

    found, most, first = [], most_differing_bits(percent), len(nodes[0])
    for q in range(first):
        differing = np.bitwise_count(sketches[1] ^ sketches[0][q]).sum(axis=1)
        near = np.flatnonzero(differing <= most)
        for k in near[np.argsort(differing[near], kind="stable")].tolist():
            if part[q] == part[first + k]:
                continue
            a, b = full_set(0, q), full_set(1, k)
            both = len(np.intersect1d(a, b, assume_unique=True))
            if both and 100 * both >= percent * (len(a) + len(b) - both):
                part[part == part[first + k]] = part[q]
                found.append((int(nodes[0][q]), int(nodes[1][k])))
        sets.pop((0, q), None)
    return found


def _verify(percent: int, width: int):
    def verify(rows: pd.DataFrame) -> pd.DataFrame:
        sides = [rows[rows["member"] == side] for side in (0, 1)]
        if not len(sides[0]) or not len(sides[1]):
            return pd.DataFrame([], columns=["a", "b"])
        bits = tuple(np.frombuffer(b"".join(s["sketch"]), np.uint64).reshape(len(s), -1) for s in sides)
        columns = (tuple(s[c].to_numpy() for s in sides) for c in ("node", "label"))
        return pd.DataFrame(confirmed_links(bits, tuple(s["text"].tolist() for s in sides), *columns, percent, width), columns=["a", "b"])

    return verify


def near_duplicates(
    documents: DataFrame, width: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Put documents whose sets of word shingles are similar into one component.

    Words are parted by ASCII white space and compare with A-Z lower-cased; a text
    with fewer than ``width`` words is one shingle. Two documents are linked when they
    share at least ``percent`` per cent of their shingles. Returns one row per input row:
    the id, ``n_shingles``, ``component_id``, the smallest id that links lead to, and ``kept``,
    whether it is the document's own. A document without words is linked with
    nothing; a row without an id is alone and has neither component nor decision. Repeated
    rows share their component. Every reported link is confirmed on full sets; a link
    right at 80 % is missed once in millions.
    """
    source = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    schema = f"id {source.schema['id'].dataType.simpleString()}, n_shingles long, node long, sketch binary, keys array<long>"
    summary = stored(source.mapInPandas(_summaries(width), schema), "sketches")
    shared = shared_keys(summary.where("keys IS NOT NULL").select(F.explode("keys").alias("key"), "node"))
    sets = summary.where("node IS NOT NULL").groupBy("node").agg(F.min("id").alias("id"), F.min("sketch").alias("sketch"))
    roots = linked_families(source, sets.withColumn("least", F.lit(1)), shared, _verify(percent, width))
    return label_documents(summary, roots, id_col).withColumn("kept", F.col(id_col) == F.col("component_id"))
