"""The manifest against a plain tree of digests over small tables made up for these tests."""

import hashlib

import pytest
from pyspark.sql import functions as F

from payerlens.llm import manifest

SCHEMA = "doc_id long, lang string, text string, root string"


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def tree(nodes):
    """The last node that remains, and for each leaf the digests before and after its own, upwards."""
    paths, spans = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        above, above_spans = [], []
        for i in range(0, len(nodes), 8):
            run = nodes[i : i + 8]
            for k, span in enumerate(spans[i : i + 8]):
                for leaf in span:
                    paths[leaf].append(("".join(run[:k]), "".join(run[k + 1 :])))
            above.append(sha(*run))
            above_spans.append(sum(spans[i : i + 8], []))
        nodes, spans = above, above_spans
    return nodes[0], paths


def framed(*values):
    return sha(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def table(spark, rows):
    docs = spark.createDataFrame([(*r, "clash") for r in rows], SCHEMA)
    return docs.select("doc_id", "lang", manifest.leaf_digest(F.col("doc_id"), F.col("text")).alias("digest"))


@pytest.mark.parametrize("sizes", [{"en": 1}, {"en": 8}, {"en": 75, "de": 9, None: 3, "ü": 1}, {f"l{i:02}": 1 + i % 3 for i in range(19)}])
def test_every_row_is_proved(spark, sizes):
    rows = [(i * 7 % 1009, lang, None if i == 2 else "ä" * i) for lang, n in sizes.items() for i in range(n)]
    subroots, ways = [], {}
    for lang in sorted(sizes, key=lambda x: (x is not None, (x or "").encode())):
        own = sorted(r for r in rows if r[1] == lang)
        subroot, paths = tree([framed(r[0], r[2]) for r in own])
        ways[lang] = dict(zip([r[0] for r in own], paths)), len(subroots)
        subroots.append(subroot)
    root, tops = tree(subroots)

    proved = manifest.prove(table(spark, rows)).withColumn("again", manifest.folded(F.col("digest"), F.col("path"))).collect()
    assert len(proved) == len(rows)
    for row in proved:
        paths, place = ways[row.lang]
        assert [tuple(s) for s in row.path] == paths[row.doc_id] + tops[place]
        assert (row.subroot, row.root, row.again) == (subroots[place], root, root)


def test_repeated_and_unknown_ids_are_rows_of_their_own(spark):
    rows = [(None, "en", "a"), (None, "en", "b"), (3, "en", "c"), (3, "en", "c"), (3, "en", "d")] * 5
    proved = manifest.prove(table(spark, rows))
    assert proved.count() == 25
    assert proved.where(manifest.folded(F.col("digest"), F.col("path")) != F.col("root")).count() == 0
    other = manifest.folded(F.sha2(F.lit("another row"), 256), F.col("path"))
    assert proved.where(other == F.col("root")).count() == 0


def test_no_rows_give_no_proofs(spark):
    assert manifest.prove(table(spark, [])).count() == 0
