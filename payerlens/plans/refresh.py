"""Publishing the four payer tables with every key and relationship holding.

New rows are merged into the given tables.  Rows that break a rule are set aside with
their reason instead of being published: a key that several different rows claim, or a
member or provider that isn't among the published ones.  Parents are settled before the rows that
name them, so a member set aside takes its claims along and the published tables are
consistent as a whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from payerlens.session import write_aside
from payerlens.sources.tables import PAYER_COLUMNS, PAYER_TABLES

SET_ASIDE = "_set_aside"

# For each table, the reason for setting a row aside and the parent table it needs, by column; first reason first.
PARENTS = {
    "members": {},
    "providers": {},
    "medical_claims": {"member_id": ("orphan_member", "members"), "provider_id": ("orphan_provider", "providers")},
    "pharmacy_claims": {"member_id": ("orphan_member", "members")},
}
REASONS = ("duplicate_key", "orphan_member", "orphan_provider")


def _judged(rows: DataFrame, table: str, published: dict[str, DataFrame]) -> DataFrame:
    """Each distinct row once with its number of ``copies`` and the ``reason`` to set it aside, if any.

    A key's rows are counted and joined back, never gathered, so a key repeated very
    often can be split over tasks.
    """
    columns = [c for c, _, _ in PAYER_COLUMNS[table]]
    key = columns[0]
    distinct = write_aside(rows.groupBy(*columns).agg(F.count(F.lit(1)).alias("copies")), f"distinct-{table}")
    shared = distinct.groupBy(key).agg(F.count(F.lit(1)).alias("_rows")).where("_rows > 1").withColumnRenamed(key, "_key")
    out = distinct.join(shared, F.col(key).eqNullSafe(F.col("_key")), "left")
    reason: Column = F.when(F.col("_rows") > 1, "duplicate_key")
    for column, (name, parent) in PARENTS[table].items():
        known = published[parent].select(F.col(PAYER_COLUMNS[parent][0][0]).alias(f"_known_{column}"))
        out = out.join(known, F.col(column) == F.col(f"_known_{column}"), "left")
        reason = reason.when(F.col(column).isNotNull() & F.col(f"_known_{column}").isNull(), name)
    return out.select(*columns, "copies", reason.alias("reason"))


def refresh_payer_tables(spark: SparkSession, given: dict[str, DataFrame], delivered: dict[str, DataFrame], target: str) -> DataFrame:
    """Merge ``delivered`` rows into the ``given`` tables and publish them under ``<target>/<table>.parquet``.

    Rows equal in every column count once.  The others are set aside, under
    ``<target>/_set_aside/<table>``, for the first reason that holds: ``duplicate_key``
    (all rows of the key go, as nothing tells which is current), ``orphan_member`` or ``orphan_provider``.
    Both folders replace earlier ones; ``given`` may not be read from ``target``.  Returns
    the row counts per table; they add up to ``rows_in``.  Publishing the
    published tables again sets nothing aside.
    """
    published: dict[str, DataFrame] = {}
    reports = []
    for table in PAYER_TABLES:
        columns = [c for c, _, _ in PAYER_COLUMNS[table]]
        rows = given[table].select(*columns)
        if table in delivered:
            rows = rows.unionByName(delivered[table].select(*columns))
        judged = write_aside(_judged(rows, table, published), f"judged-{table}")
        judged.where("reason is null").select(*columns).write.mode("overwrite").parquet(f"{target}/{table}.parquet")
        judged.where("reason is not null").select(*columns, "reason").write.mode("overwrite").parquet(f"{target}/{SET_ASIDE}/{table}")
        published[table] = spark.read.schema(judged.select(*columns).schema).parquet(f"{target}/{table}.parquet")
        with_reason = lambda reason: F.count(F.when(F.col("reason") == reason, 1)).alias(reason)
        reports.append(
            judged.agg(
                F.coalesce(F.sum("copies"), F.lit(0)).cast("long").alias("rows_in"),
                F.coalesce(F.sum(F.col("copies") - 1), F.lit(0)).cast("long").alias("repeats"),
                *[with_reason(r) for r in REASONS],
                F.count(F.when(F.col("reason").isNull(), 1)).alias("rows_published"),
            ).select(F.lit(table).alias("tbl"), "*")
        )
    out = reports[0]
    for r in reports[1:]:
        out = out.unionByName(r)
    return out


def set_aside(spark: SparkSession, target: str, table: str) -> DataFrame:
    """Rows of ``table`` that the last refresh of ``target`` did not publish, with their reason."""
    return spark.read.parquet(f"{target}/{SET_ASIDE}/{table}")
