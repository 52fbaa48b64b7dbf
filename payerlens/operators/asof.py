"""As-of lookup: for each probe row, the latest event of the same entity up to the probe's time, or the next one after it.

Probes and events are unioned and sorted per entity; ``last(..., ignorenulls)``
over the running frame carries the latest event forward to every probe.  This
avoids the fan-out of a range join (every probe times every earlier event).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def asof_latest(
    probes: DataFrame,
    events: DataFrame,
    by: str,
    probe_time: str,
    event_time: str,
    value: str,
    out: str,
    tiebreak: str | None = None,
) -> DataFrame:
    """Distinct (``by``, ``probe_time``) of ``probes`` with ``out`` = the ``value`` of the latest event.

    Events on the probe's own date count.  Among events of one date, the one
    with the greatest ``tiebreak`` (then value) is the latest.
    """
    keys = probes.select(F.col(by).alias("_by"), F.col(probe_time).alias("_t")).where(F.col("_t").isNotNull()).distinct()
    ev = events.where(F.col(event_time).isNotNull() & F.col(value).isNotNull()).select(
        F.col(by).alias("_by"),
        F.col(event_time).alias("_t"),
        F.lit(0).alias("_kind"),
        (F.col(tiebreak) if tiebreak else F.lit(None).cast("long")).alias("_tb"),
        F.col(value).alias("_v"),
    )
    pr = keys.select("_by", "_t", F.lit(1).alias("_kind"), F.lit(None).cast(ev.schema["_tb"].dataType).alias("_tb"), F.lit(None).cast(ev.schema["_v"].dataType).alias("_v"))
    w = Window.partitionBy("_by").orderBy("_t", "_kind", "_tb", "_v").rowsBetween(Window.unboundedPreceding, 0)
    carried = ev.unionByName(pr).withColumn("_latest", F.last("_v", ignorenulls=True).over(w))
    return carried.where(F.col("_kind") == 1).select(F.col("_by").alias(by), F.col("_t").alias(probe_time), F.col("_latest").alias(out))


def asof_next(probes: DataFrame, events: DataFrame, by: list[str], probe_time: str, event_time: str, out: str) -> DataFrame:
    """Distinct (``by``, ``probe_time``) of ``probes`` with ``out`` = the date of the first event after the probe's day.

    Both sides are reduced to their distinct days first, so an entity never has
    more rows than there are days, however many probes and events fall on them.  Rows with
    NULL keys or dates are left out.
    """
    days = lambda df, time, is_event: df.select(*by, F.col(time).alias("_t")).dropna().distinct().withColumn("_event", F.lit(is_event))
    # Latest first; on a shared day the probe comes before the event, so it doesn't see it.
    w = Window.partitionBy(*by).orderBy(F.desc("_t"), "_event").rowsBetween(Window.unboundedPreceding, 0)
    both = days(events, event_time, True).unionByName(days(probes, probe_time, False))
    seen = both.withColumn(out, F.last(F.when(F.col("_event"), F.col("_t")), ignorenulls=True).over(w))
    return seen.where(~F.col("_event")).select(*by, F.col("_t").alias(probe_time), out)
