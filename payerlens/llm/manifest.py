"""A Merkle manifest of a document table: one digest per row, one per run of eight, up to a single root.

Rows are leaves.  Each language has a tree of its own over its rows in order of
their id: every eight consecutive nodes become the digest of their digests, until
one is left.  A last tree over the languages' roots gives the root of the table.

The manifest is content-addressed: its records lead from a digest to the digests
it was made of.  To prove a row, a request descends from the root.  The octal digits
of the row's rank choose the child at each level, and the children not chosen are
collected.  Requests that share a path descend as one, so a level never has more of
them than it has nodes.  Read backwards, what they collected leads from the row
to the root.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from payerlens.llm.shared import stored
from payerlens.operators.joins import bounded_broadcast

FANOUT = 8
PATH = "array<struct<before:string,after:string>>"


def leaf_digest(*fields: Column) -> Column:
    """The digest of a row's fields in order: ``-`` for null, else byte length, colon, and the value as text."""
    texts = [f.cast("string") for f in fields]
    framed = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*framed), 256)


@dataclass
class Trees:
    """Levels of one or more trees: ``levels[0]`` holds the leaves, the others nodes with their ``children``.

    All have ``tree``, ``idx`` (place in its level), ``size`` (nodes the tree has there) and ``digest``.
    """

    levels: list[DataFrame]

    @property
    def roots(self) -> DataFrame:
        """``tree`` and ``digest`` of the last node that remains of each tree."""
        tops = [level.where("size = 1").select("tree", "digest") for level in self.levels]
        out = tops[0]
        for top in tops[1:]:
            out = out.unionByName(top)
        return out

    def records(self) -> DataFrame:
        """Every inner node once: ``digest`` and its ``children``."""
        out = None
        for level in self.levels[1:]:
            part = level.select("digest", "children")
            out = part if out is None else out.unionByName(part)
        return None if out is None else out.dropDuplicates(["digest"])


def build(leaves: DataFrame) -> Trees:
    """Hash ``leaves`` (``tree``, ``idx``, ``size``, ``digest``) level by level until each tree has one node."""
    levels = [leaves]
    most = leaves.agg(F.max("size")).first()[0] or 0
    while most > 1:
        below = levels[-1].where("size > 1")
        runs = below.groupBy("tree", F.floor(F.col("idx") / FANOUT).alias("idx")).agg(
            F.ceil(F.first("size") / FANOUT).alias("size"), F.array_sort(F.collect_list(F.struct("idx", "digest")))["digest"].alias("children")
        )
        levels.append(stored(runs.withColumn("digest", F.sha2(F.array_join("children", ""), 256)), "manifest-level"))
        most = -(-most // FANOUT)
    return Trees(levels)


def _opened(nodes: DataFrame, level: DataFrame) -> DataFrame:
    """``nodes`` with the children that the records of their digests name."""
    records = level.select("digest", "children").dropDuplicates(["digest"])
    return nodes.join(records, "digest").select("tree", F.col("idx").alias("parent"), "children", "path", "top")


def descend(trees: Trees, above: DataFrame, requests: DataFrame) -> DataFrame:
    """``requests`` (``tree``, ``idx`` and more) with ``path`` from the root down and ``top``, the digest of their tree's root.

    ``above`` gives for each ``tree`` the ``path`` that leads from the overall root to its own root.
    """
    wanted, own = requests, [c for c in requests.columns if c not in ("tree", "idx")]
    state = None
    for height in reversed(range(len(trees.levels))):
        level = trees.levels[height]
        starts = level.where("size = 1").select("tree", "idx", "digest").join(above, "tree").withColumn("top", F.col("digest"))
        if height == 0:
            starts = starts.select("tree", "path", "top").join(requests, "tree")
            return starts.select(*requests.columns, "path", "top") if state is None else state.unionByName(starts.select(*requests.columns, "path", "top"))
        nodes = starts if state is None else state.unionByName(starts)
        if height > 1:
            span = FANOUT ** (height - 1)
            wanted, own = requests.select("tree", F.floor(F.col("idx") / span).alias("idx")).distinct(), []
        else:
            wanted, own = requests, [c for c in requests.columns if c not in ("tree", "idx")]
        asked = wanted.withColumn("parent", F.floor(F.col("idx") / FANOUT)).join(_opened(nodes, level), ["tree", "parent"])
        digit = (F.col("idx") % FANOUT).cast("int")
        others = F.struct(
            F.array_join(F.slice("children", F.lit(1), digit), "").alias("before"),
            F.array_join(F.slice("children", digit + 2, F.lit(FANOUT)), "").alias("after"),
        )
        chosen = [] if height == 1 else [F.get("children", digit).alias("digest")]
        state = asked.select("tree", "idx", *own, *chosen, F.concat("path", F.array(others)).alias("path"), "top")
    raise AssertionError("a manifest has at least one level")


def _ranked(leaves: DataFrame) -> DataFrame:
    """Number each language's rows by ``doc_id``, as ``tree``, ``idx`` and ``size``.

    Rows are dealt out by ranges of (language, id), so a large language spreads over
    many tasks; only row counts per range are added up in one place.
    """
    order = ["lang", "doc_id", "digest", "_read"]
    ranges = leaves.withColumn("_read", F.monotonically_increasing_id()).repartitionByRange(*order).sortWithinPartitions(*order)
    placed = stored(ranges.drop("_read").withColumn("_place", F.monotonically_increasing_id()), "manifest-leaves")
    placed = placed.withColumn("_range", F.shiftright("_place", 33))
    counts = placed.groupBy("lang", "_range").agg(F.min("_place").alias("_first"), F.count("*").alias("_rows"))
    of_lang = Window.partitionBy("lang")
    earlier = F.coalesce(F.sum("_rows").over(of_lang.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    starts = counts.select(
        F.col("lang").alias("_lang"), F.col("_range").alias("_r"), (earlier - F.col("_first")).alias("_shift"),
        F.sum("_rows").over(of_lang).alias("size"), F.dense_rank().over(Window.orderBy("lang")).cast("long").alias("tree"),
    )
    starts = bounded_broadcast(starts)
    joined = placed.join(starts, placed["lang"].eqNullSafe(F.col("_lang")) & (F.col("_range") == F.col("_r")))
    return joined.withColumn("idx", F.col("_place") + F.col("_shift")).drop("_lang", "_r", "_range", "_place", "_shift")


def prove(leaves: DataFrame) -> DataFrame:
    """``leaves`` with the way from each row to the root: ``subroot``, ``root`` and ``path``.

    ``leaves`` has ``doc_id``, ``lang`` and ``digest`` and may have more columns
    (not ``tree``, ``idx``, ``size``, ``path`` or ``top``, nor names that start with an
    underscore).  ``path`` lists, from the row upwards, the digests before and after its
    own at each level.  Rows with equal ids are leaves of their own, in order of their
    digests; a null language is a language, null ids come first.  No rows give no rows.
    """
    ranked = stored(_ranked(leaves), "manifest-ranked")
    languages = build(ranked.select("tree", "idx", "size", "digest"))
    roots = languages.roots
    count = roots.count()
    tops = build(stored(roots.select(F.lit(0).alias("tree"), (F.col("tree") - 1).alias("idx"), F.lit(count).cast("long").alias("size"), "digest"), "manifest-roots"))
    root = tops.roots.first()
    above = leaves.sparkSession.range(1).select(F.lit(0).alias("tree"), F.array().cast(PATH).alias("path"))
    to_language = descend(tops, above, tops.levels[0].select("tree", "idx")).select((F.col("idx") + 1).alias("tree"), "path")
    requests = ranked.withColumnRenamed("digest", "leaf").drop("size")
    found = descend(languages, stored(to_language, "manifest-languages"), requests)
    return found.select(
        *[F.col("leaf").alias("digest") if c == "digest" else F.col(c) for c in leaves.columns],
        F.col("top").alias("subroot"), F.lit(root.digest if root else None).cast("string").alias("root"), F.reverse("path").alias("path"),
    )


def proof_digest(path: Column) -> Column:
    """The digest of all digests on a path, from the row upwards."""
    return F.sha2(F.array_join(F.transform(path, lambda s: F.concat(s["before"], s["after"])), ""), 256)


def folded(leaf: Column, path: Column) -> Column:
    """The root that ``leaf`` leads to along ``path``; any change of the row leads elsewhere."""
    return F.aggregate(path, leaf, lambda below, s: F.sha2(F.concat(s["before"], below, s["after"]), 256))
