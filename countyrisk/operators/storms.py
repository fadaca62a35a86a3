"""Storm footprints: major outages that touch in space and follow each other in time.

Readings are put into grid cells and hours first. A storm is then a connected group
of hit cells, so a storm that moves across the grid, splits or grows stays one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from countyrisk.operators.components import connected_components
from countyrisk.schema import MAJOR_OUTAGE_THRESHOLD

#: Grid cells per degree of latitude and longitude.
CELLS_PER_DEGREE = 2

#: Steps in hours, rows and columns to later neighbours; with their opposites they reach every neighbour once.
_STEPS = [(0, 0, 1)] + [(0, 1, x) for x in (-1, 0, 1)] + [(1, y, x) for y in (-1, 0, 1) for x in (-1, 0, 1)]


def _usable(coordinate: Column, limit: int) -> Column:
    return coordinate.between(-limit, limit) & (coordinate != 0)


def cell_hits(readings: DataFrame, threshold: int = MAJOR_OUTAGE_THRESHOLD) -> DataFrame:
    """Cells and hours with a count of ``threshold`` or more, and the largest such count.

    Readings without usable coordinates are left out: missing, zero or off the globe.
    """
    placed = readings.where((F.col("customers_out") >= threshold) & _usable(F.col("latitude"), 90) & _usable(F.col("longitude"), 180))
    return placed.groupBy(
        F.floor(F.unix_timestamp("event_timestamp") / 3600).alias("hour"),
        F.floor(F.col("latitude") * CELLS_PER_DEGREE).alias("row"),
        F.floor(F.col("longitude") * CELLS_PER_DEGREE).alias("column"),
    ).agg(F.max("customers_out").alias("peak"))


def _node(hour: Column, row: Column, column: Column) -> Column:
    return F.md5(F.concat_ws(",", hour, row, column))


def storm_footprints(readings: DataFrame, threshold: int = MAJOR_OUTAGE_THRESHOLD) -> DataFrame:
    """One row per storm and cell: when the storm hit the cell, and its largest count there.

    Two hits are one storm if their hours are equal or successive and their
    cells equal or touching, corners included. A storm is named by its first hour and, of
    the cells hit then, the southernmost, then westernmost.
    """
    hits = cell_hits(readings, threshold).withColumn("node", _node(F.col("hour"), F.col("row"), F.col("column")))
    steps = F.array(*[F.struct(*[F.lit(v).alias(n) for v, n in zip(step, ("h", "y", "x"))]) for step in _STEPS])
    near = hits.select(F.col("node").alias("a"), "hour", "row", "column", F.explode(steps).alias("step")).select(
        "a", _node(F.col("hour") + F.col("step.h"), F.col("row") + F.col("step.y"), F.col("column") + F.col("step.x")).alias("node")
    )
    links = near.join(hits.select("node"), "node").select("a", F.col("node").alias("b"))
    # A hit without neighbours is a storm of its own.
    grouped = hits.join(connected_components(links), "node", "left").withColumn("storm", F.coalesce("component", "node"))
    cells = grouped.groupBy("storm", "row", "column").agg(
        F.min("hour").alias("first"), F.max("hour").alias("last"), F.max("peak").alias("peak_customers_out")
    )
    starts = cells.groupBy("storm").agg(F.min(F.struct("first", "row", "column")).alias("start"))

    def time(hour: str) -> Column:
        return F.timestamp_seconds(F.col(hour) * 3600)

    def degrees(index: str) -> Column:
        return F.col(index) / F.lit(float(CELLS_PER_DEGREE))

    return cells.join(starts, "storm").select(
        time("start.first").alias("storm_started_at"),
        degrees("start.row").alias("storm_latitude"),
        degrees("start.column").alias("storm_longitude"),
        degrees("row").alias("cell_latitude"),
        degrees("column").alias("cell_longitude"),
        time("first").alias("first_hit_at"),
        time("last").alias("last_hit_at"),
        "peak_customers_out",
    )
