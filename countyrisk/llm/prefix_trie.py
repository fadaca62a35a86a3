"""Prefix trie of conversations: how many share each opening, and what sharing it saves.

Turns are dictionary-encoded, so a conversation is a short array of turn ids.
Distinct conversations are range-partitioned in the order of these arrays. Each
shard builds a ternary search tree, inserting the median of every range first,
which keeps it balanced, and one iterative pass sums up its nodes. An opening that
conversations of several shards share lies on the first or the last path of
each of them. Those paths are merged afterwards: two rows a shard.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from countyrisk.llm.stored import stored

#: Conversation ids that are joined to one text before they are hashed: those of a span this wide.
ID_SPAN = 256
TURNS_PER_SHARD = 2_000_000
NO_ENDS = hashlib.sha256(b"").hexdigest()

_SUMS = "n_convs long, conv_id long, n_children long, n_leaves long, saved long, size long, ends string"
_NODES = (
    "depth int, conv_id long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, "
    "ends_sha256 string, spine long"
)
_SHARD = f"{_NODES}, path array<long>, sums array<struct<{_SUMS.replace(' ', ':').replace(',:', ',')}>>"


@dataclass
class Node:
    """A prefix: its own last turn's size, and sums over the conversations below it."""

    size: int = 0
    members: int = 0
    first: int | None = None
    children: int = 0
    leaves: int = 0
    saved: int = 0
    ends: str | None = None
    spines: list[int] = field(default_factory=list)

    def add(self, members: int, first: int | None) -> None:
        self.members += members
        if first is not None and (self.first is None or first < self.first):
            self.first = first

    def close(self) -> None:
        """Count the node itself, once everything below it has been added."""
        self.leaves = self.leaves or 1
        self.saved += (self.members - 1) * self.size

    def add_child(self, child: Node) -> None:
        self.add(child.members, child.first)
        self.children += 1
        self.leaves += child.leaves
        self.saved += child.saved

    def sums(self) -> tuple:
        return self.members, self.first, self.children, self.leaves, self.saved, self.size, self.ends

    def row(self, depth: int, parent: int | None, spine: int | None) -> tuple:
        return depth, self.first, parent, self.members, self.children, self.leaves, self.saved, self.ends or NO_ENDS, spine


class TernarySearchTree:
    """Sequences of turn ids. A parent is always created before its children."""

    def __init__(self) -> None:
        self.nodes, self.parent, self.depth = [Node()], [-1], [0]
        self.turn, self.less, self.more, self.equal = [0], [0], [0], [0]

    def insert(self, turns: list[int], sizes: list[int]) -> int:
        """The node where the sequence ends; missing ones are created."""
        at = 0
        for depth, (turn, size) in enumerate(zip(turns, sizes), 1):
            links, above = self.equal, at
            while child := links[at]:
                at = child
                if turn == self.turn[at]:
                    break
                links = self.less if turn < self.turn[at] else self.more
            else:
                child = links[at] = len(self.nodes)
                at = child
                self.nodes.append(Node(size))
                self.parent.append(above)
                self.depth.append(depth)
                self.turn.append(turn)
                for empty in (self.less, self.more, self.equal):
                    empty.append(0)
        return at

    def path(self, end: int) -> list[int]:
        """Nodes from the root to ``end``."""
        found = []
        while end >= 0:
            found.append(end)
            end = self.parent[end]
        return found[::-1]


def medians_first(n: int) -> Iterator[int]:
    """0 to n - 1, the middle of every range before its halves."""
    ranges = [(0, n)]
    while ranges:
        low, high = ranges.pop()
        if low < high:
            middle = (low + high) // 2
            yield middle
            ranges += [(middle + 1, high), (low, middle)]


def _distinct(parts: Iterator[pd.DataFrame]) -> Iterator[tuple]:
    """Each distinct sequence with its members' number, smallest id and hashed ids, from rows in order."""
    turns = None
    for part in parts:
        for ids, sizes, n, first, names in zip(part["turns"], part["sizes"], part["n"], part["first"], part["names"]):
            ids = ids.tolist()
            if ids != turns:
                if turns is not None:
                    yield turns, kept, members, smallest, digest.hexdigest()
                turns, kept, members, smallest, digest = ids, sizes.tolist(), 0, first, hashlib.sha256()
            digest.update(("," * bool(members) + names).encode())
            members += n
    if turns is not None:
        yield turns, kept, members, smallest, digest.hexdigest()


def _build_shard(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    found = list(_distinct(parts))
    if not found:
        return
    tree, ends = TernarySearchTree(), {}
    for i in medians_first(len(found)):
        turns, sizes, members, first, digest = found[i]
        ends[i] = end = tree.insert(turns, sizes)
        tree.nodes[end].add(members, first)
        tree.nodes[end].ends = digest
    # Other shards may share nodes of the outer paths, so these are left open. Smallest id and number name a path.
    spines, spine_of = [], {}
    for i in dict.fromkeys((0, len(found) - 1)):
        turns, _, _, name, _ = found[i]
        own = [node for node in tree.path(ends[i]) if node not in spine_of]
        spine_of |= dict.fromkeys(own, name)
        spines.append((name, turns, own))
    rows = []
    for at in range(len(tree.nodes) - 1, 0, -1):
        if at not in spine_of:
            tree.nodes[at].close()
            tree.nodes[tree.parent[at]].add_child(tree.nodes[at])
    for at in range(1, len(tree.nodes)):
        if at not in spine_of:
            above = tree.parent[at]
            known = None if above in spine_of else tree.nodes[above].first
            rows.append(tree.nodes[at].row(tree.depth[at], known, spine_of.get(above)) + (None, None))
    for name, turns, own in spines:
        skipped = [None] * (len(turns) + 1 - len(own))
        rows.append((None,) * 8 + (name, turns, skipped + [tree.nodes[node].sums() for node in own]))
    yield _frame(rows, ["path", "sums"])


def _frame(rows: list[tuple], more: list[str]) -> pd.DataFrame:
    names = [c.split()[0] for c in _NODES.split(", ")]
    frame = pd.DataFrame(rows, columns=names + more, dtype=object)
    return frame.astype({c: "Int64" for c in names if c != "ends_sha256"})


def _merge_spines(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Nodes of the outer paths of all shards, which come in order; ``spines`` lists the paths a node is on."""
    stack, turns, rows = [Node()], [], []

    def close(depth: int) -> None:
        while len(stack) > depth:
            node = stack.pop()
            node.close()
            if stack:
                stack[-1].add_child(node)
            rows.append(node.row(len(stack), None, node.spines[0]) + (node.spines,))

    for part in parts:
        for name, path, sums in zip(part["spine"], part["path"], part["sums"]):
            path = path.tolist()
            same = next((i for i, (a, b) in enumerate(zip(turns, path)) if a != b), min(len(turns), len(path)))
            close(same + 1)
            stack += [Node() for _ in path[same:]]
            turns = path
            for node, found in zip(stack, sums):
                node.spines.append(name)
                if found is not None:
                    node.add(found["n_convs"], found["conv_id"])
                    node.children += found["n_children"]
                    node.leaves += found["n_leaves"]
                    node.saved += found["saved"]
                    node.size, node.ends = found["size"], node.ends or found["ends"]
            if rows:
                yield _frame(rows, ["spines"])
                rows.clear()
    if turns or stack[0].members:
        close(0)
        yield _frame(rows, ["spines"])


def prefix_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    id_col: str = "conv_id",
    order_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
) -> DataFrame:
    """One row per distinct opening of the conversations, from the empty one at depth 0.

    A conversation's turns are its rows in the order of ``order_col``, null first,
    and rows that tie in an order that depends only on their content; repeated rows
    count as turns. A null role or text is empty. ``conversations`` may list
    the ids of all conversations; those without rows in ``turns`` have no turns. Rows
    without an id belong to no conversation. Without conversations there are no rows.

    A node's members are the conversations that begin with it. ``conv_id`` is the
    smallest member, ``parent_conv_id`` that of the node one turn shorter, ``n_convs``
    the number of members, ``n_children`` that of nodes one turn longer and
    ``n_leaves`` that of nodes without children in the subtree, the node included.
    ``saved_tokens`` counts the text bytes that storing each node of the subtree once
    saves. ``ends_sha256`` is the SHA-256 of the ids that end here, ascending and
    joined by commas. A conversation's ids must fit into a task's memory, 12 bytes a turn.
    """
    spark = turns.sparkSession
    role, text = F.coalesce(role_col, F.lit("")), F.coalesce(text_col, F.lit(""))
    rows = stored(
        turns.where(F.col(id_col).isNotNull()).select(
            F.col(id_col).cast("long").alias("conv"),
            F.col(order_col).alias("place"),
            F.unhex(F.md5(F.concat_ws(":", F.length(role), role, text))).alias("digest"),
            F.octet_length(text).alias("size"),
        ),
        "turn-digests",
    )
    dictionary = stored(rows.select("digest").distinct().withColumn("turn_id", F.monotonically_increasing_id()), "turn-dictionary")
    listed = F.array_sort(F.collect_list(F.struct(F.col("place").isNotNull().alias("placed"), "place", "turn_id", "size")))
    sequences = rows.join(dictionary, "digest").groupBy("conv").agg(listed.alias("t"))
    sequences = sequences.select("conv", F.col("t.turn_id").alias("turns"), F.col("t.size").alias("sizes"))
    if conversations is not None:
        ids = conversations.select(F.col(id_col).cast("long").alias("conv")).where("conv IS NOT NULL").distinct()
        none = F.array().cast("array<long>"), F.array().cast("array<int>")
        sequences = ids.join(sequences, "conv", "left").select(
            "conv", F.coalesce("turns", none[0]).alias("turns"), F.coalesce("sizes", none[1]).alias("sizes")
        )
    # Copies of a conversation are one row per span of ids, however many there are.
    names = F.array_join(F.transform(F.array_sort(F.collect_list("conv")), lambda c: c.cast("string")), ",")
    copies = stored(
        sequences.groupBy("turns", "sizes", F.floor(F.col("conv") / ID_SPAN).alias("span")).agg(
            F.count("*").alias("n"), F.min("conv").alias("first"), names.alias("names")
        ),
        "conversations",
    )
    length = copies.agg(F.sum(F.size("turns") + 1)).first()[0] or 0
    shards = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-length // TURNS_PER_SHARD))
    found = stored(
        copies.repartitionByRange(shards, "turns").sortWithinPartitions("turns", "span").mapInPandas(_build_shard, _SHARD), "trie-shards"
    )
    outer = found.where("path IS NOT NULL").select("spine", "path", "sums")
    merged = stored(
        outer.repartition(1).sortWithinPartitions("path").mapInPandas(_merge_spines, f"{_NODES}, spines array<long>"), "trie-spines"
    )
    inner = found.where("path IS NULL").drop("path", "sums")
    known = inner.where("spine IS NULL").drop("spine")
    parents = merged.select(F.explode("spines").alias("spine"), (F.col("depth") + 1).alias("depth"), F.col("conv_id").alias("above"))
    below = inner.where("spine IS NOT NULL").unionByName(merged.drop("spines")).join(parents, ["spine", "depth"], "left")
    return known.unionByName(below.withColumn("parent_conv_id", F.col("above")).select(known.columns)).select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"
    )
