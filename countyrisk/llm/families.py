"""Families of similar sets: which sets to compare, so that no link is lost and few are compared twice.

Similar sets share keys. A set is first compared with its leader only: the set
that shares keys with most others, and so usually the text that the others were
copied from. Most of a family is then joined, at the cost of one comparison a set.
Only sets that share a key and are still apart go on: those of the smaller part
visit the groups in which the larger part's sets lie.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from countyrisk.llm.stored import stored
from countyrisk.operators.components import connected_components

GROUP_SIZE = 256
BLOCK_SIZE = 1024


def _several(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Keys that several nodes hold, with these nodes; rows come in order of key and node.

    A partition's first and last key are always passed on, since their other
    nodes may lie in the next partition.
    """
    last, held = None, None
    for part in parts:
        if not len(part):
            continue
        key, node = part["key"].to_numpy(np.int64), part["node"].to_numpy(np.int64)
        if held is not None:
            key, node = np.concatenate([[held[0]], key]), np.concatenate([[held[1]], node])
        new = np.concatenate([[True], (key[1:] != key[:-1]) | (node[1:] != node[:-1])])
        key, node = key[new], node[new]
        same = key[1:] == key[:-1]
        shared = np.concatenate([[last is None or key[0] == last], same]) | np.concatenate([same, [False]])
        # The last row waits for the next part.
        held, last = (key[-1], node[-1]), key[-2] if len(key) > 1 else last
        yield pd.DataFrame({"key": key[:-1], "node": node[:-1]})[shared[:-1]]
    if held is not None:
        yield pd.DataFrame([held], columns=["key", "node"])


def shared_keys(keyed: DataFrame) -> DataFrame:
    """Distinct ``key`` and ``node`` of the keys that several nodes hold.

    Range partitioning by both spreads a key that very many nodes hold over several tasks.
    """
    n = max(int(keyed.sparkSession.conf.get("spark.sql.shuffle.partitions")), 1)
    in_order = keyed.repartitionByRange(n, "key", "node").sortWithinPartitions("key", "node")
    return stored(in_order.mapInPandas(_several, "key long, node long"), "shared-keys")


def _leaders(shared: DataFrame) -> DataFrame:
    """For each node the most popular one among those that lead its keys."""
    sizes = shared.groupBy("key").agg(F.count("*").alias("size"))
    popular = shared.join(sizes, "key").groupBy("node").agg(F.sum("size").alias("popularity"))
    first = shared.join(popular, "node").groupBy("key").agg(F.max(F.struct("popularity", "node")).alias("first"))
    found = shared.join(first, "key").groupBy("node").agg(F.max("first").alias("first"))
    return stored(found.select("node", F.col("first.node").alias("leader")), "leaders")


def _compare(source: DataFrame, visits: DataFrame, members: DataFrame, find: Callable[[pd.DataFrame], pd.DataFrame]) -> DataFrame:
    """Links between the visitors of a group and its members; visitors come in blocks."""
    blocks = visits.groupBy("group").agg(F.ceil(F.count("*") / BLOCK_SIZE).cast("int").alias("blocks"))
    visitors = visits.join(blocks, "group").withColumn("block", F.pmod(F.xxhash64("node"), "blocks").cast("int")).withColumn("member", F.lit(0))
    residents = members.join(blocks, "group").withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    rows = visitors.unionByName(residents.withColumn("member", F.lit(1))).drop("blocks")
    # Texts move rather than their shingles, which take more room.
    return source.join(rows, "id").groupBy("group", "block").applyInPandas(find, "a long, b long")


def linked_families(
    source: DataFrame, sets: DataFrame, shared: DataFrame, find: Callable[[pd.DataFrame], pd.DataFrame]
) -> DataFrame:
    """``node`` and ``component`` of all sets that are linked with another one.

    ``source`` holds ``id`` and ``text``. ``sets`` has a row per distinct set: ``node``,
    the ``id`` of a text that has it, ``least``, the keys that it shares at least with
    any similar set, and whatever else ``find`` needs. ``shared`` is the result of
    ``shared_keys``. ``find`` gets the visitors and members of a group with their
    texts and the ``label`` of the part that each belongs to, and returns links between
    parts. It must not miss a link between a visitor and a member in different parts,
    unless other links join these parts.
    """
    leaders = _leaders(shared)
    known = stored(sets.join(leaders, "node"), "keyed-sets")
    labelled = known.withColumn("label", F.col("node"))
    stars = labelled.where("node != leader").withColumn("group", F.col("leader"))
    centres = labelled.join(stars.select(F.col("leader").alias("node")).distinct(), "node", "left_semi").withColumn("group", F.col("node"))
    links = stored(_compare(source, stars, centres, find), "leader-links")
    parts = connected_components(links)

    labels = known.join(parts, "node", "left").withColumn("label", F.coalesce("component", "node")).drop("component")
    sizes = labels.groupBy("label").agg(F.count("*").alias("size"))
    groups = known.groupBy("leader").agg(F.ceil(F.count("*") / GROUP_SIZE).alias("parts"))
    part = F.xxhash64("leader", F.pmod(F.xxhash64("node"), "parts")).alias("group")
    members = stored(labels.join(sizes, "label").join(groups, "leader").select(*labels.columns, "size", part), "group-members")
    slices = shared.join(members.select("node", "leader", "size", "label"), "node")
    apart = slices.groupBy("key").agg(F.min("label").alias("low"), F.max("label").alias("high")).where("low != high").select("key")
    slices = stored(slices.join(apart, "key"), "keys-still-apart")
    if slices.isEmpty():
        return parts
    # Families first: however many groups a family fills, a key names it once. The largest part in
    # a family or group stands for all: a set of any smaller one has to visit it.
    largest, own = F.max(F.struct("size", "label")).alias("larger"), F.struct("size", "label").alias("own")
    held = slices.groupBy("key", "leader").agg(largest)
    visits = slices.select("key", "node", own).join(held, "key").where("own < larger").groupBy("node", "leader").agg(F.count("*").alias("keys"))
    visits = visits.withColumnRenamed("leader", "visited").join(members.drop("group"), "node").where("keys >= least")
    filled = members.groupBy(F.col("leader").alias("visited"), "group").agg(largest)
    visits = stored(visits.withColumn("own", own).join(filled, "visited").where("own < larger").select(members.columns), "visits")
    return connected_components(links.union(_compare(source, visits, members, find)))
