"""Enrollment span operators: merge spans and list the calendar months they wholly cover.

Spans are rows with a start date and an inclusive end date, open-ended when
the end is NULL.  Rows with a NULL start, or an end before the start, cover
nothing.  Months are produced by ``sequence`` over at most the requested
years, so the output is bounded by months per span, never by days.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

OPEN_END = "9999-12-31"


def valid_spans(df: DataFrame, start: str = "enrollment_start", end: str = "enrollment_end") -> DataFrame:
    """Rows whose span covers at least one day, with the open end made explicit."""
    end_or_open = F.coalesce(F.col(end), F.to_date(F.lit(OPEN_END)))
    return (
        df.where(F.col(start).isNotNull())
        .withColumn("_span_end", end_or_open)
        .where(F.col("_span_end") >= F.col(start))
        .withColumn("_span_start", F.col(start))
    )


def merge_spans(df: DataFrame, keys: list[str], start: str = "enrollment_start", end: str = "enrollment_end") -> DataFrame:
    """Union of overlapping or adjacent spans per key, as (keys, _span_start, _span_end).

    A running maximum of the end date over spans sorted by start marks where a
    new merged span begins; the merged spans are then one aggregate per group.
    """
    spans = valid_spans(df, start, end).select(*keys, "_span_start", "_span_end")
    w = Window.partitionBy(*keys).orderBy("_span_start", "_span_end")
    prev_end = F.max("_span_end").over(w.rowsBetween(Window.unboundedPreceding, -1))
    starts_new = F.when(prev_end.isNull() | (F.col("_span_start") > F.date_add(prev_end, 1)), 1).otherwise(0)
    grouped = spans.withColumn("_new", starts_new).withColumn(
        "_grp", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0))
    )
    return grouped.groupBy(*keys, "_grp").agg(
        F.min("_span_start").alias("_span_start"), F.max("_span_end").alias("_span_end")
    ).drop("_grp")


def _first_whole_month(start: Column) -> Column:
    return F.when(F.dayofmonth(start) == 1, start).otherwise(F.add_months(F.trunc(start, "MM"), 1))


def _last_whole_month(end: Column) -> Column:
    return F.when(end == F.last_day(end), F.trunc(end, "MM")).otherwise(F.add_months(F.trunc(end, "MM"), -1))


def whole_months(spans: DataFrame, first_year: int, last_year: int) -> DataFrame:
    """Explode spans (with ``_span_start`` / ``_span_end``) into the months they wholly cover.

    Adds a ``month`` column (first day of the month) limited to
    ``first_year``..``last_year``; spans covering no whole month give no rows.
    """
    lo = F.greatest(_first_whole_month(F.col("_span_start")), F.make_date(F.lit(first_year), F.lit(1), F.lit(1)))
    hi = F.least(_last_whole_month(F.col("_span_end")), F.make_date(F.lit(last_year), F.lit(12), F.lit(1)))
    months = F.when(lo <= hi, F.sequence(lo, hi, F.expr("INTERVAL 1 MONTH")))
    return spans.withColumn("month", F.explode(months))
