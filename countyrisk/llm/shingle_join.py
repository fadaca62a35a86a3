"""Groups of similar documents by the Jaccard similarity of their word shingles.

The join is exact. Documents with the same shingles count once. Two sets can be
similar only if they share a slice of shingles (see ``Slices``). Sets that share many
are partitioned into groups of bounded size, and each group's union of
shingles is its row of the token-group matrix. A set visits its group's leader, then the
groups of sets that it shares enough slices with and isn't joined with yet. It overlaps
a member at most as much as the union, so a group is opened for a set only if that
bound reaches the threshold. An opened group yields the links that join parts not joined
before, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from countyrisk.llm.families import linked_families, shared_keys
from countyrisk.llm.shingles import Slices, set_digest, shingle_set
from countyrisk.llm.stored import stored

#: Sets whose keys a task remembers to have given.
MOST_REMEMBERED = 1_000_000


def _summaries(percent: int, width: int):
    def summaries(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        slices, keyed = Slices(percent), set()
        for part in parts:
            for i in range(0, len(part), 500):
                own = part.iloc[i : i + 500]
                sets = [shingle_set(t or "", width) for t in own["text"]]
                nodes = [set_digest(s) if len(s) else None for s in sets]
                keys = []
                for node, tokens in zip(nodes, sets):
                    # Copies need keys once; a task may give them again after very many sets.
                    keys.append((None, None) if node is None or node in keyed else slices.keys(tokens))
                    keyed.add(node)
                if len(keyed) > MOST_REMEMBERED:
                    keyed.clear()
                yield pd.DataFrame(
                    {
                        "id": own["id"].to_numpy(),
                        "n_shingles": [len(s) for s in sets],
                        "node": pd.array(nodes, "Int64"),
                        "least": pd.array([least for _, least in keys], "Int64"),
                        "keys": [k if k is None else k.astype(np.int64) for k, _ in keys],
                    }
                )

    return summaries


def find_links(
    visitors: list[np.ndarray], members: list[np.ndarray], nodes: np.ndarray, percent: int, labels: np.ndarray | None = None
) -> list[tuple[int, int]]:
    """Links between visiting sets and a group's members that join parts not joined before.

    ``nodes`` names the visitors, then the members; equal ``labels`` mark those that are
    joined already. A visitor's overlap with the union of the group bounds its overlap with
    each member.
    """
    if not visitors or not members:
        return []
    sizes = np.array([len(m) for m in members])
    union, column = np.unique(np.concatenate(members), return_inverse=True)
    starts = np.concatenate([[0], np.cumsum(sizes)[:-1]])
    part = np.unique(nodes if labels is None else labels, return_inverse=True)[1]
    found, marked = [], np.zeros(len(union), np.int64)
    for q, tokens in enumerate(visitors):
        at = np.searchsorted(union, tokens)
        at[at == len(union)] = 0
        at = at[union[at] == tokens]
        if 100 * len(at) < percent * len(tokens):
            continue
        marked[at] = 1
        overlap = np.add.reduceat(marked[column], starts)
        marked[at] = 0
        for k in np.flatnonzero(100 * overlap >= percent * (len(tokens) + sizes - overlap)) + len(visitors):
            if part[q] != part[k]:
                part[part == part[k]] = part[q]
                found.append((int(nodes[q]), int(nodes[k])))
    return found


def _open_groups(percent: int, width: int):
    def open_groups(part: pd.DataFrame) -> pd.DataFrame:
        sets, names, labels = ([], []), ([], []), ([], [])
        for node, label, member, text in zip(part["node"], part["label"], part["member"], part["text"]):
            tokens = shingle_set(text or "", width)
            # Another text under a repeated id isn't the one meant.
            if len(tokens) and set_digest(tokens) == node:
                for known, value in ((sets, tokens), (names, node), (labels, label)):
                    known[member].append(value)
        found = find_links(*sets, np.array([*names[0], *names[1]]), percent, np.array([*labels[0], *labels[1]]))
        return pd.DataFrame(found, columns=["a", "b"])

    return open_groups


def label_documents(summary: DataFrame, roots: DataFrame, id_col: str) -> DataFrame:
    """Each document with its number of shingles and the smallest id of its component.

    ``summary`` holds ``id``, ``n_shingles`` and ``node``, ``roots`` the ``component`` of linked nodes.
    """
    labelled = stored(
        summary.select("id", "n_shingles", "node")
        .join(roots.select("node", "component"), "node", "left")
        .select("id", "n_shingles", F.coalesce("component", "node").alias("label")),
        "labelled-documents",
    )
    # Both sides come from files, so adaptive execution can split a component that very many documents share.
    smallest = stored(labelled.where("label IS NOT NULL AND id IS NOT NULL").groupBy("label").agg(F.min("id").alias("component_id")), "component-ids")
    return labelled.join(smallest, "label", "left").select(
        F.col("id").alias(id_col), "n_shingles", F.when(F.col("id").isNotNull(), F.coalesce("component_id", "id")).alias("component_id")
    )


def similar_documents(
    documents: DataFrame, width: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Put documents that are linked, directly or through others, into one component.

    Two documents are linked when the intersection of their sets of ``width``-word
    shingles is at least ``percent`` per cent of the union. Words are parted by
    ASCII white space and compare with A-Z lower-cased; a text of fewer words is
    one shingle. Returns one row per input row: the id, ``n_shingles`` and
    ``component_id``, the smallest id of the component. A document without words
    or text is alone, and so is a row without an id. Other columns are ignored.
    """
    source = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = source.schema["id"].dataType.simpleString()
    summary = stored(
        source.mapInPandas(_summaries(percent, width), f"id {id_type}, n_shingles long, node long, least long, keys array<long>"), "shingle-summaries"
    )
    shared = shared_keys(summary.where("keys IS NOT NULL").select(F.explode("keys").alias("key"), "node"))
    # One document stands for each distinct set.
    sets = summary.where("node IS NOT NULL").groupBy("node").agg(F.min("id").alias("id"), F.min("least").alias("least"))
    return label_documents(summary, linked_families(source, sets, shared, _open_groups(percent, width)), id_col)
