"""Parsing raw CSV extract lines into typed payer rows, with a reason for every rejected line.

Input is one row per physical line: ``file_name, line_no, line``.  The target
table is the file name's prefix before its ``_yyyymmdd`` date.  Line 1 is the
header and blank lines are skipped.  Spark's CSV parser splits the fields; ``NULL``,
``null`` and empty fields are NULL.  A line is rejected for the first failing
reason of: field_count, null_id, bad_type, too_long.  Everything is column
expressions, so parsing runs in the scan's stage with no shuffle besides the
de-duplication of repeated (file, line) rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payerlens.sources.tables import PAYER_COLUMNS, PAYER_TABLES

# Quotes inside a quoted field are doubled.
CSV_OPTIONS = {"mode": "PERMISSIVE", "escape": '"', "columnNameOfCorruptRecord": "_malformed"}
NULL_TOKENS = ("NULL", "null", "")
DATE_SHAPE = r"^\d{4}-\d{2}-\d{2}$"
AMOUNT_SHAPE = r"^-?\d{1,8}(\.\d{1,2})?$"
INTEGER_SHAPE = r"^-?\d{1,5}$"
TRUE_TOKENS = ("true", "t", "yes", "y", "on", "1")
FALSE_TOKENS = ("false", "f", "no", "n", "off", "0")
REASONS = ("field_count", "null_id", "bad_type", "too_long")


def target_table(file_name: Column) -> Column:
    return F.regexp_extract(file_name, r"^(.+?)_\d{8}", 1)


def csv_fields(line: Column, columns: list[str]) -> Column:
    """The line's fields as text under ``columns``; ``_malformed`` is set if it has fewer or more of them."""
    return F.from_csv(line, ", ".join(f"`{c}` string" for c in [*columns, "_malformed"]), CSV_OPTIONS)


def field_values(line: Column, fields: Column, columns: list[str]) -> list[Column]:
    """The fields with NULL tokens turned into NULL; a quote that is never closed stays part of the last field."""
    values = [fields[c] for c in columns]
    unclosed = F.length(F.regexp_replace(line, '[^"]', "")) % 2 == 1
    values[-1] = F.when(unclosed & line.endswith(F.concat(F.lit('"'), values[-1])), F.concat(F.lit('"'), values[-1])).otherwise(values[-1])
    return [F.when(~v.isin(*NULL_TOKENS), v) for v in values]


def data_lines(feed_lines: DataFrame) -> DataFrame:
    """Distinct (file_name, line_no) data lines with their target table; header and blank lines dropped."""
    lines = feed_lines.dropDuplicates(["file_name", "line_no"])
    return lines.where((F.col("line_no") != 1) & (F.trim(F.col("line")) != "")).withColumn("tbl", target_table(F.col("file_name")))


def _bad_value(kind: str, v: Column) -> Column:
    if kind == "date":
        return ~(v.rlike(DATE_SHAPE) & F.try_to_date(v, "yyyy-MM-dd").isNotNull())
    if kind == "decimal(10,2)":
        return ~v.rlike(AMOUNT_SHAPE)
    if kind == "int":
        return ~v.rlike(INTEGER_SHAPE)
    if kind == "boolean":
        return ~F.lower(v).isin(*TRUE_TOKENS, *FALSE_TOKENS)
    return F.lit(False)


def _typed(kind: str, v: Column) -> Column:
    if kind == "date":
        return F.to_date(v, "yyyy-MM-dd")
    if kind == "decimal(10,2)":
        return v.cast("decimal(10,2)")
    if kind == "int":
        return v.cast("int")
    if kind == "boolean":
        return F.when(v.isNull(), F.lit(None).cast("boolean")).otherwise(F.lower(v).isin(*TRUE_TOKENS))
    return v


def classify(lines: DataFrame, table: str) -> DataFrame:
    """Lines of one target table with ``reason`` (NULL when the line loads) and the typed columns."""
    cols = PAYER_COLUMNS[table]
    names = [name for name, _, _ in cols]
    rows = lines.where(F.col("tbl") == table).withColumn("_fields", csv_fields(F.col("line"), names))
    count_ok = F.col("_fields._malformed").isNull()
    values = [F.when(count_ok, v) for v in field_values(F.col("line"), F.col("_fields"), names)]
    bad_type = F.lit(False)
    too_long = F.lit(False)
    for (name, kind, width), v in zip(cols, values):
        bad_type = bad_type | F.coalesce(v.isNotNull() & _bad_value(kind, v), F.lit(False))
        if width is not None:
            too_long = too_long | F.coalesce(F.char_length(v) > width, F.lit(False))
    reason = (
        F.when(~count_ok, "field_count")
        .when(values[0].isNull(), "null_id")
        .when(bad_type, "bad_type")
        .when(too_long, "too_long")
    )
    typed = [F.when(reason.isNull(), _typed(kind, v)).alias(name) for (name, kind, _), v in zip(cols, values)]
    return rows.select("file_name", "line_no", "tbl", "line", reason.alias("reason"), *typed)


def classified_lines(feed_lines: DataFrame) -> dict[str, DataFrame]:
    """Per target table: every data line with its reason and typed columns."""
    lines = data_lines(feed_lines)
    return {t: classify(lines, t) for t in PAYER_TABLES}


def accepted_rows(feed_lines: DataFrame) -> dict[str, DataFrame]:
    """Per target table: the typed rows of all data lines that load."""
    return {t: df.where(F.col("reason").isNull()).select(*[c for c, _, _ in PAYER_COLUMNS[t]]) for t, df in classified_lines(feed_lines).items()}


def rejected_lines(feed_lines: DataFrame) -> DataFrame:
    """Every rejected data line: file_name, line_no, tbl, reason, line."""
    parts = [df.where(F.col("reason").isNotNull()).select("file_name", "line_no", "tbl", "reason", "line") for df in classified_lines(feed_lines).values()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def file_counts(feed_lines: DataFrame) -> DataFrame:
    """Per file: target table, loaded and rejected data lines."""
    parts = [
        df.groupBy("file_name", "tbl").agg(
            F.count(F.when(F.col("reason").isNull(), 1)).alias("rows_loaded"),
            F.count(F.when(F.col("reason").isNotNull(), 1)).alias("rows_rejected"),
        )
        for df in classified_lines(feed_lines).values()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
