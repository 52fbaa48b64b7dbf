import datetime as dt
import glob
import os
import re
import tempfile
from decimal import Decimal

from pyspark.sql import functions as F

from payerlens.plans import loading
from payerlens.sources.csv_feed import classified_lines, csv_fields, field_values, rejected_lines
from payerlens.sources.tables import PAYER_COLUMNS, PAYER_TABLES, Tables
from payerlens.streaming import feed_load

TRUE = {"true", "t", "yes", "y", "on", "1"}
FALSE = {"false", "f", "no", "n", "off", "0"}


def _split(line):
    fields, cur, inside = [], [], False
    for ch in line:
        if ch == '"':
            inside = not inside
            cur.append(ch)
        elif ch == "," and not inside:
            fields.append("".join(cur))
            cur = []
        else:
            cur.append(ch)
    fields.append("".join(cur))
    out = []
    for f in fields:
        if len(f) >= 2 and f[0] == '"' and f[-1] == '"':
            f = f[1:-1].replace('""', '"')
        out.append(None if f in ("NULL", "null", "") else f)
    return out


def _bad(kind, v):
    if kind == "date":
        if not re.fullmatch(r"\d{4}-\d{2}-\d{2}", v):
            return True
        try:
            dt.date.fromisoformat(v)
            return False
        except ValueError:
            return True
    if kind == "decimal(10,2)":
        return not re.fullmatch(r"-?\d{1,8}(\.\d{1,2})?", v)
    if kind == "int":
        return not re.fullmatch(r"-?\d{1,5}", v)
    if kind == "boolean":
        return v.lower() not in TRUE | FALSE
    return False


def reference_reason(table, line):
    cols = PAYER_COLUMNS[table]
    f = _split(line)
    if len(f) != len(cols):
        return "field_count"
    if f[0] is None:
        return "null_id"
    if any(v is not None and _bad(kind, v) for (_, kind, _), v in zip(cols, f)):
        return "bad_type"
    if any(v is not None and w is not None and len(v) > w for (_, _, w), v in zip(cols, f)):
        return "too_long"
    return None


def _reference(rows):
    seen = {}
    for file_name, line_no, line in rows:
        seen[(file_name, line_no)] = line
    result = {}
    for (file_name, line_no), line in seen.items():
        if line_no == 1 or line.strip(" ") == "":
            continue
        table = re.match(r"^(.+?)_\d{8}", file_name).group(1)
        result[(file_name, line_no)] = (table, reference_reason(table, line))
    return result


def test_rejects_match_reference_parser(spark, sf001):
    feed = Tables(spark, sf001).feed_lines
    expected = _reference([tuple(r) for r in feed.collect()])
    got = {(r["file_name"], r["line_no"]): (r["tbl"], r["reason"]) for r in rejected_lines(feed).collect()}
    assert got == {k: v for k, v in expected.items() if v[1] is not None}
    assert set(r for _, r in got.values()) == {"field_count", "null_id", "bad_type", "too_long"}


def test_load_is_idempotent_and_counts_add_up(spark, sf001):
    feed = Tables(spark, sf001).feed_lines
    target = tempfile.mkdtemp(prefix="payerlens-load-")
    first = sorted(tuple(r) for r in loading.load_feed(spark, feed, target).collect())
    counts_1 = {r["tbl"]: r["row_count"] for r in loading.table_row_counts(spark, target).collect()}
    second = sorted(tuple(r) for r in loading.load_feed(spark, feed, target).collect())
    counts_2 = {r["tbl"]: r["row_count"] for r in loading.table_row_counts(spark, target).collect()}
    assert first == second
    assert counts_1 == counts_2
    expected = _reference([tuple(r) for r in feed.collect()])
    per_file = {}
    for (file_name, _), (_, reason) in expected.items():
        loaded, rejected = per_file.get(file_name, (0, 0))
        per_file[file_name] = (loaded + (reason is None), rejected + (reason is not None))
    assert {r[0]: (r[2], r[3]) for r in first} == per_file
    assert sum(counts_1.values()) == sum(v[0] for v in per_file.values())


def test_export_then_load_round_trip(spark, sf0001):
    t = Tables(spark, sf0001)
    tables = {n: getattr(t, n) for n in PAYER_TABLES}
    target = tempfile.mkdtemp(prefix="payerlens-export-")
    summary = {r["tbl"]: (r["row_count"], r["files"]) for r in loading.export_csv(spark, tables, target, single=True).collect()}
    feed_rows = []
    for name in PAYER_TABLES:
        assert summary[name] == (tables[name].count(), 1)
        for path in sorted(glob.glob(os.path.join(target, name, "*.csv"))):
            with open(path, encoding="utf-8", newline="") as fh:
                text = fh.read()
            lines = text.split("\n")
            if lines and lines[-1] == "":
                lines.pop()
            assert lines[0] == ",".join(c for c, _, _ in PAYER_COLUMNS[name])
            file_name = f"{name}_20240101_b{os.path.basename(path)[:10]}.csv"
            feed_rows += [(file_name, i + 1, line) for i, line in enumerate(lines)]
    feed = spark.createDataFrame(feed_rows, "file_name string, line_no int, line string")
    for name, df in classified_lines(feed).items():
        cols = [c for c, _, _ in PAYER_COLUMNS[name]]
        back = df.where(F.col("reason").isNull()).select(*cols)
        orig = tables[name].select(
            *[F.when(F.col(c) == "", None).otherwise(F.col(c)).alias(c) if k == "string" else F.col(c) for c, k, _ in PAYER_COLUMNS[name]]
        )
        assert df.where(F.col("reason").isNotNull()).count() == 0 or name in ()
        assert back.exceptAll(orig).count() == 0 and orig.exceptAll(back).count() == 0


def test_unclosed_quote_keeps_the_rest_in_one_field(spark):
    # Broken and whole lines made up for this test.
    lines = ['a,b,"c', 'a,b,"c,d', '"a,b",c,d', 'a,b,c', '"a,""b",c,"d,e', '"a,b,c', 'a,b', 'a,b,c,d', ' a ,"NULL",""']
    df = spark.createDataFrame([(x,) for x in lines], "line string").withColumn("f", csv_fields(F.col("line"), ["x", "y", "z"]))
    got = df.select("line", F.col("f._malformed").isNotNull().alias("bad"), F.array(*field_values(F.col("line"), F.col("f"), ["x", "y", "z"])).alias("f"))
    for row in got.collect():
        expected = _split(row.line)
        assert row.bad == (len(expected) != 3), row.line
        assert row.bad or row.f == expected, row.line


def test_many_small_files_load_in_one_batch(spark, tmp_path):
    # Extract lines made up for the test.
    rows = [(f"providers_202501{day:02}_b000000.csv", n, line) for day in range(1, 13) for n, line in ((1, "header"), (2, f"PRV{day},Ann,Surgery,1,In-Network,X,5.00"))]
    landing, target = str(tmp_path / "landing"), str(tmp_path / "target")
    spark.createDataFrame(rows, feed_load.FEED_SCHEMA).withColumn("arrival", F.col("file_name")).write.partitionBy("arrival").parquet(landing)
    feed_load.start_feed_load(spark, f"{landing}/*/*.parquet", target, str(tmp_path / "checkpoint"), bytes_per_batch=1 << 20).awaitTermination()
    ledger = loading.loaded_files(spark, target).collect()
    assert sorted((r.file_name, r.rows_loaded, r.rows_rejected) for r in ledger) == sorted((f, 1, 0) for f in {r[0] for r in rows})
    assert len({r.load_id for r in ledger}) == 1
