"""Connected components of a link table by repeated contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from countyrisk.session import new_run_dir


def _stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh shared folder and read it from there: a lost executor costs no earlier round."""
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` for every node of ``links`` (columns ``a`` and ``b``).

    In each round every node points to its smallest neighbour, if that is smaller
    than itself, and links are redrawn between what their ends point to. Nodes must be
    hashes: their order is random then and the links shrink by a constant factor
    a round. The smallest neighbour is a partial aggregate: a node linked with very
    many others costs one row per task. A component is named by one of its nodes.
    """
    left = _stored(links.select("a", "b").where("a != b"), "links")
    found = None
    while not left.isEmpty():
        both = left.union(left.select("b", "a"))
        target = _stored(both.groupBy("a").agg(F.least("a", F.min("b")).alias("to")), "link-targets")
        if found is None:
            found = target.toDF("node", "component")
        else:
            moved = target.toDF("component", "to")
            found = _stored(
                found.join(moved, "component", "left").select("node", F.coalesce("to", "component").alias("component")), "components"
            )
        ends = left.join(target.toDF("a", "to_a"), "a").join(target.toDF("b", "to_b"), "b")
        left = _stored(
            ends.select(F.least("to_a", "to_b").alias("a"), F.greatest("to_a", "to_b").alias("b")).where("a != b").distinct(), "links"
        )
    return found if found is not None else left.toDF("node", "component")
