"""Numbering the rows of a table from 0 without gaps and without one task seeing them all."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from payerlens.session import write_aside


def dense_index(df: DataFrame, order: list[Column], out: str) -> DataFrame:
    """Add ``out``: 0, 1, 2, ... over all rows in ``order``.

    Rows are dealt out by ranges of ``order`` and sorted there.  Only the number of
    rows in each range is added up in one place.  The table is written aside once, so
    rows that tie keep their number when a task runs again.
    """
    keys = [f"_o{i}" for i in range(len(order))]
    keyed = df.select("*", *[o.alias(k) for o, k in zip(order, keys)])
    sorted_ = keyed.repartitionByRange(*keys).sortWithinPartitions(*keys).drop(*keys)
    placed = write_aside(sorted_.withColumn("_place", F.monotonically_increasing_id()), "numbered")
    placed = placed.withColumn("_range", F.shiftright("_place", 33))
    counts = placed.groupBy("_range").agg(F.min("_place").alias("_first"), F.count(F.lit(1)).alias("_rows"))
    earlier = F.sum("_rows").over(Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1))
    starts = counts.select("_range", (F.coalesce(earlier, F.lit(0)) - F.col("_first")).alias("_shift"))
    # One row per range, so the table is as small as the number of tasks.
    return placed.join(F.broadcast(starts), "_range").withColumn(out, F.col("_place") + F.col("_shift")).drop("_range", "_place", "_shift")
