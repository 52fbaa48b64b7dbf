"""Profile the dimensions of the semantic model, to refresh their sample values and descriptions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payerlens.operators.ranking import top_k_per_group
from payerlens.plans.model import DIMENSIONS


def dimension_sample_values(tables: dict[str, DataFrame], k: int = 10) -> DataFrame:
    """The ``k`` most frequent values of every dimension as text, with its distinct values and NULL rows.

    All rows of a table count, repeated ones too.  A dimension without values keeps one row with a NULL value.
    Each table is read once; its rows are counted by dimension and value before anything is shuffled.
    """
    counts = None
    for name in dict.fromkeys(d.table for d in DIMENSIONS):
        columns = [F.struct(F.lit(d.name).alias("dimension"), F.col(d.column).cast("string").alias("value")) for d in DIMENSIONS if d.table == name]
        values = tables[name].select(F.inline(F.array(*columns))).groupBy("dimension", "value").agg(F.count("*").alias("value_rows"))
        counts = values if counts is None else counts.unionByName(values)
    present = F.col("value").isNotNull()
    totals = counts.groupBy("dimension").agg(F.count_if(present).alias("distinct_values"), F.sum(F.when(~present, F.col("value_rows"))).alias("null_rows"))
    top = top_k_per_group(counts.where(present), ["dimension"], [F.desc("value_rows"), F.asc("value")], k, "value_rank")
    names = counts.sparkSession.createDataFrame([(d.name,) for d in DIMENSIONS], "dimension string")
    zero = lambda c: F.coalesce(c, F.lit(0)).alias(c)
    return names.join(totals, "dimension", "left").join(top, "dimension", "left").select(
        "dimension", F.coalesce("value_rank", F.lit(1)).alias("value_rank"), "value", zero("value_rows"), zero("distinct_values"), zero("null_rows")
    )
