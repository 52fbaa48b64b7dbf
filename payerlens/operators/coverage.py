"""Proportion of days covered (PDC) with early refills carried forward.

For a member and drug group, fills are ordered by date.  Each fill starts on
the later of its fill date and the day after the previous fill's supply runs
out, and covers ``days_supply`` consecutive days.  With ``d`` the day offset of
the fill in the year, ``s`` its supply and ``C`` the running sum of supplies,
the end (exclusive) of fill i is ``C_i + max_{j<=i}(d_j - C_j + s_j)``; this is
a running sum and a running maximum, so no per-day rows are produced.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F



def covered_days(fills: DataFrame, keys: list[str], year: int) -> DataFrame:
    """Per key: number of fills and days of ``year`` covered, from :func:`covered_by_month`."""
    return covered_by_month(fills, keys, year).groupBy(*keys).agg(
        F.sum("fills").alias("fills"), F.sum("covered_days").cast("int").alias("covered_days"), F.first("days_in_year").alias("days_in_year")
    )


def covered_by_month(fills: DataFrame, keys: list[str], year: int) -> DataFrame:
    """Per key and ``fill_month``: number of fills and the days of ``year`` that they cover.

    A fill's days count under the month of the fill, also those in later months.
    """
    return fill_intervals(fills, keys, year).groupBy(*keys, "fill_month").agg(
        F.count(F.lit(1)).alias("fills"),
        F.sum(F.col("to_day") - F.col("from_day")).cast("int").alias("covered_days"),
        F.first("days_in_year").alias("days_in_year"),
    )


def days_covered_by_any(intervals: DataFrame, keys: list[str]) -> DataFrame:
    """Per key: fills, and days that at least one of the ``intervals`` covers; a day counts once.

    Of the intervals that start on one day only the longest matters, so a key
    has at most as many rows as the year has days when they are put in order.
    """
    longest = intervals.groupBy(*keys, "from_day").agg(F.max("to_day").alias("to_day"), F.count(F.lit(1)).alias("fills"))
    earlier = Window.partitionBy(*keys).orderBy("from_day").rowsBetween(Window.unboundedPreceding, -1)
    reached = F.greatest(F.col("from_day"), F.coalesce(F.max("to_day").over(earlier), F.lit(0)))
    new = longest.withColumn("_new", F.greatest(F.lit(0), F.col("to_day") - reached))
    return new.groupBy(*keys).agg(F.sum("fills").alias("fills"), F.sum("_new").cast("int").alias("covered_days"))


def fill_intervals(fills: DataFrame, keys: list[str], year: int) -> DataFrame:
    """Each fill with the days of ``year`` it covers, from ``from_day`` up to but not including ``to_day``, counted from 0.

    ``fills`` has ``fill_date`` (inside the year), ``days_supply`` (> 0) and
    ``rx_id``; each row is one distinct fill.  Days past 31 December are lost.

    The running sum C and the running maximum of ``d - C + s`` are computed
    per (key, fill month) chunk, so one key with very many fills is spread
    over up to twelve tasks: inside a chunk both run locally, and a small
    table of per-chunk totals and maxima carries the earlier months' sum and
    maximum forward.
    """
    jan1 = F.make_date(F.lit(year), F.lit(1), F.lit(1))
    leap = year % 4 == 0 and (year % 100 != 0 or year % 400 == 0)
    n = F.lit(366 if leap else 365).cast("long")
    order = [F.col("fill_date"), F.col("rx_id"), F.col("days_supply")]
    staged = (
        fills.withColumn("_d", F.datediff("fill_date", jan1).cast("long"))
        .withColumn("_s", F.col("days_supply").cast("long"))
        .withColumn("_b", F.month("fill_date"))
    )
    w = Window.partitionBy(*keys, "_b").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    staged = staged.withColumn("_lc", F.sum("_s").over(w))
    staged = staged.withColumn("_lm", F.max(F.col("_d") - F.col("_lc") + F.col("_s")).over(w))
    parts = staged.groupBy(*keys, "_b").agg(F.sum("_s").alias("_ts"), F.max(F.col("_d") - F.col("_lc") + F.col("_s")).alias("_tm"))
    before = Window.partitionBy(*keys).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.withColumn("_off_c", F.coalesce(F.sum("_ts").over(before), F.lit(0).cast("long")))
    parts = parts.withColumn("_off_m", F.max(F.col("_tm") - F.col("_off_c")).over(before)).drop("_ts", "_tm")
    # Keys and month are never NULL here, so the join reuses the window's partitioning.
    joined = staged.join(parts, [*keys, "_b"], "inner")
    c = F.col("_lc") + F.col("_off_c")
    m = F.greatest(F.col("_off_m"), F.col("_lm") - F.col("_off_c"))
    e = c + m
    end = F.least(e, n)
    return joined.select(
        *keys, F.col("_b").alias("fill_month"), F.least(e - F.col("_s"), end).alias("from_day"), end.alias("to_day"), n.cast("int").alias("days_in_year")
    )
