"""Top-k helpers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, order: list[Column], k: int) -> DataFrame:
    """Global top-k: Spark plans this as a per-partition top-k then one small merge."""
    return df.orderBy(*order).limit(k)


def top_k_per_group(df: DataFrame, group: list[str], order: list[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """Keep the first ``k`` rows of each group by ``order``, numbered 1..k without ties."""
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


def _group_key(group: list[str]) -> Column:
    """A non-null key that equals exactly when every group column is equal or both NULL."""
    return F.struct(
        *[F.struct(F.col(g).isNull().alias("n"), F.coalesce(F.col(g).cast("string"), F.lit("")).alias("v")).alias(g) for g in group]
    )


def _with_offsets(
    df: DataFrame, group: list[str], bucket: list[Column], order: list[Column], value: Column, out: str
) -> DataFrame:
    """Running sum of ``value`` per group, computed per (group, bucket) chunk plus earlier chunks' totals.

    Keys are non-null, so the join back is a plain equi-join on the same
    columns the window was partitioned by and the large side is not shuffled again.
    """
    chunk = [f"_b{i}" for i in range(len(bucket))]
    keyed = df.select("*", _group_key(group).alias("_gk"), *[b.alias(c) for b, c in zip(bucket, chunk)], value.alias("_v"))
    local = F.sum("_v").over(Window.partitionBy("_gk", *chunk).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0))
    staged = keyed.withColumn("_local", local)
    totals = staged.groupBy("_gk", *chunk).agg(F.sum("_v").alias("_t"))
    before = Window.partitionBy("_gk").orderBy(*chunk).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.withColumn("_off", F.sum("_t").over(before)).drop("_t")
    joined = staged.join(offsets, ["_gk", *chunk], "inner")
    total = F.when(F.col("_off").isNull(), F.col("_local")).otherwise(F.col("_local") + F.col("_off"))
    return joined.select(*[F.col(c) for c in df.columns], total.alias(out))


def balanced_row_number(df: DataFrame, group: list[str], order: list[Column], out: str, bucket: list[Column]) -> DataFrame:
    """``row_number()`` over ``group`` ordered by ``order``, without putting a large group in one task.

    ``bucket`` is a coarse, non-null key computed from the row that never
    decreases along ``order`` within a group (for example the month of the
    ordering date, or a fixed-length prefix of an ordering id).  Rows are numbered
    inside each (group, bucket) chunk, and the sizes of the group's earlier
    chunks, taken from a small per-chunk count table, are added.  A group
    holding a large share of the rows is thus spread over its chunks, and
    every step is a deterministic function of the rows, so recomputed tasks
    agree.  ``order`` must order the rows of a group totally.
    """
    return _with_offsets(df, group, bucket, order, F.lit(1).cast("long"), out).withColumn(out, F.col(out).cast("int"))


def balanced_running_sum(
    df: DataFrame, group: list[str], order: list[Column], value: Column, out: str, bucket: list[Column]
) -> DataFrame:
    """Running sum of ``value`` within ``group`` in ``order`` (this row included), chunked like :func:`balanced_row_number`."""
    return _with_offsets(df, group, bucket, order, value, out)
