"""Join helpers with explicit size checks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payerlens.session import write_aside

# Rule tables (formulary, code sets, benefit schedule, vocabularies) are small
# by nature; beyond this many rows the planner chooses the join strategy.
RULE_TABLE_MAX_ROWS = 200_000


def bounded_broadcast(df: DataFrame, max_rows: int = RULE_TABLE_MAX_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast only after checking that it holds at most ``max_rows`` rows.

    Used for rule tables whose size does not grow with the claims.  A larger
    input is returned unmarked, so adaptive execution picks a shuffle join.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def one_row_per_key(df: DataFrame, key: str | list[str], cols: list[str]) -> DataFrame:
    """One row per key carrying ``cols`` from a single source row.

    Used where a dimension key repeats (repeated enrollment rows, repeated
    provider rows) and the consumer must not be multiplied.  The kept row is
    the smallest by ``cols`` so reruns agree; partial aggregation keeps a hot
    key from landing whole in one task.
    """
    keys = [key] if isinstance(key, str) else list(key)
    if not cols:
        return df.select(*keys).distinct()
    picked = F.min(F.struct(*[F.col(c) for c in cols])).alias("_row")
    return df.groupBy(*keys).agg(picked).select(*keys, *[F.col(f"_row.{c}").alias(c) for c in cols])


def stored_row_per_key(df: DataFrame, key: str, cols: list[str]) -> DataFrame:
    """``one_row_per_key`` written aside, for joins with a fact table whose keys are skewed.

    Joined directly, the aggregate already lies hashed by key, the join reuses
    that, and all fact rows of a busy key stay in one task.
    """
    return write_aside(one_row_per_key(df, key, cols), f"one-row-per-{key}")
