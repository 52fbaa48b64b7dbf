"""Near-duplicate vectors by an exact range join over a metric space.

Vectors of one label are linked when their cosine reaches a limit, that is when the
angle between them is at most ``reach``.  Angles obey the triangle inequality, so
pivots can partition the vectors without losing a link:

* A vector within 1.5 reach of a pivot lives in the cell of its nearest pivot, any
  other vector in the outer cell of its label.
* A vector is also a guest of every other cell that could hold a neighbour: a
  pivot's cell if it lies within 2.5 reach of the pivot, the outer cell unless it lies within
  half the reach of its own pivot.

So every vector meets all its neighbours in its own cell, and cells are joined
independently.  Vectors within half the reach of their pivot, its core, are all linked
with each other.  They are only counted, so thousands of copies cost no more than
as many single vectors.  Pivots are taken where a bounded sample is dense; they decide the
cost, never the result.  Cells larger than a block are compared block by block.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from payerlens.llm.components import components
from payerlens.llm.shared import stored
from payerlens.operators.joins import bounded_broadcast

SAMPLE_ROWS = 10_000
MAX_PIVOTS = 1_000
DENSE = 5
BLOCK_ROWS = 16_000
OUTER = -1
CORE, HOME, GUEST = 0, 1, 2
SLACK = 1e-6
_STEP = 500
_PLACES = "array<struct<cell:int,side:int>>"


def unit_vector(values: list[float | None] | None) -> bytes | None:
    """The vector at length one as packed doubles; None if it is null, empty, zero, or holds a null, infinite or undefined value."""
    if not values or any(v is None for v in values):
        return None
    x = np.array(values, np.float64)
    if not np.isfinite(x).all() or not x.any():
        return None
    x /= np.abs(x).max()
    return (x / np.sqrt(x @ x)).tobytes()


def _unit(vector: Column) -> Column:
    @arrow_udf("binary")
    def unit(column: pa.Array) -> pa.Array:
        return pa.array([unit_vector(v) for v in column.to_pylist()], pa.binary())

    return unit(vector)


def _rows(packed: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(packed), np.float64).reshape(len(packed), -1)


def _angles(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    return np.arccos(np.clip(x @ y.T, -1, 1))


@dataclass
class Pivots:
    """Pivots by group: their vectors and the numbers of their cells."""

    reach: float
    groups: dict[str, tuple[np.ndarray, np.ndarray]]

    @classmethod
    def choose(cls, sample: list[tuple[str, bytes]], reach: float) -> Pivots:
        """Take vectors with at least ``DENSE`` sampled ones within half the reach, most first, none within the reach of another."""
        by_group: dict[str, list[bytes]] = {}
        for group, packed in sample:
            by_group.setdefault(group, []).append(packed)
        found = []
        for group, packed in sorted(by_group.items()):
            x = _rows(packed)
            near = np.concatenate([(_angles(x[i : i + _STEP], x) <= reach / 2).sum(1) for i in range(0, len(x), _STEP)])
            free = near >= DENSE
            while free.any():
                best = int(np.argmax(np.where(free, near, 0)))
                found.append((int(near[best]), group, x[best]))
                free &= _angles(x[best : best + 1], x)[0] > reach
                free[best] = False
        found.sort(key=lambda f: (-f[0], f[1]))
        groups: dict[str, tuple[list, list]] = {}
        for cell, (_, group, vector) in enumerate(found[:MAX_PIVOTS]):
            vectors, cells = groups.setdefault(group, ([], []))
            vectors.append(vector)
            cells.append(cell)
        return cls(reach, {g: (np.array(v), np.array(c)) for g, (v, c) in groups.items()})

    def places(self, group: str, packed: bytes) -> list[dict[str, int]]:
        """The cells a vector belongs to, its own first."""
        if group not in self.groups:
            return [{"cell": OUTER, "side": HOME}]
        vectors, cells = self.groups[group]
        angle = _angles(vectors, np.frombuffer(packed, np.float64)[None])[:, 0]
        nearest = int(np.argmin(angle))
        guest = angle <= 2.5 * self.reach + SLACK
        if angle[nearest] > 1.5 * self.reach:
            out = [{"cell": OUTER, "side": HOME}]
        else:
            core = angle[nearest] <= self.reach / 2 - SLACK
            out = [{"cell": int(cells[nearest]), "side": CORE if core else HOME}]
            if not core:
                out.append({"cell": OUTER, "side": GUEST})
            guest[nearest] = False
        return out + [{"cell": int(c), "side": GUEST} for c in cells[guest]]


def _places(group: Column, unit: Column, pivots: Pivots) -> Column:
    @arrow_udf(_PLACES)
    def places(groups: pa.Array, units: pa.Array) -> pa.Array:
        found = [pivots.places(g, u) for g, u in zip(groups.to_pylist(), units.to_pylist())]
        return pa.array(found, pa.list_(pa.struct([("cell", pa.int32()), ("side", pa.int32())])))

    return places(group, unit)


class _Forest:
    """Components of the rows of two blocks, kept as each row's smallest known partner."""

    def __init__(self, n: int) -> None:
        self.root = np.arange(n)

    def link(self, row: int, others: np.ndarray) -> None:
        roots = np.unique(np.append(self.root[others], self.root[row]))
        if len(roots) > 1:
            self.root[np.isin(self.root, roots[1:])] = roots[0]


def _compare(limit: float):
    """Count the links of one pair of blocks and name a partner for each linked row, so that partners join its component."""

    def compare(table: pa.Table) -> pa.Table:
        first = np.array(table["first"].to_pylist(), bool)
        side = table["side"].to_numpy()
        x = _rows(table["unit"].to_pylist())
        same = not (~first).any()
        left = np.flatnonzero(first)
        right = left if same else np.flatnonzero(~first)
        links, forest = np.zeros(len(x), np.int64), _Forest(len(x))
        for start in range(0, len(left), _STEP):
            part = left[start : start + _STEP]
            close = x[part] @ x[right].T >= limit
            if same:
                close[np.arange(len(part)), np.arange(start, start + len(part))] = False
            else:
                links[right] += close.sum(0)
            links[part] += close.sum(1)
            for i in np.flatnonzero(close.any(1)):
                forest.link(part[i], right[close[i]])
        linked = np.flatnonzero(links)
        nodes = table["node"].combine_chunks()
        return pa.table({
            "node": nodes.take(pa.array(linked)),
            "partner": nodes.take(pa.array(forest.root[linked])),
            "links": pa.array(np.where(side[linked] == GUEST, 0, links[linked])),
        })

    return compare


def near_duplicate_vectors(vectors: DataFrame, min_cosine: float = 0.93) -> DataFrame:
    """For every row of ``vectors`` (``vec_id``, ``embedding``, ``label``): ``n_links`` and ``component_id``.

    Rows with equal labels and equally long vectors are linked when the cosine of
    their vectors, in double precision, is at least ``min_cosine`` (above 0).  Rows
    without a label, and vectors that are null, empty, zero or not finite throughout, are
    linked with nothing.  ``component_id`` is the smallest id reachable over links.  Rows
    that repeat an id are vectors of their own; a null id is never a component's name unless all its ids are null.
    """
    if not 0 < min_cosine < 1:
        raise ValueError("min_cosine lies between 0 and 1")
    reach = float(np.arccos(min_cosine))
    node = F.struct(F.col("vec_id").isNull().alias("unknown"), F.col("vec_id").alias("id"), F.monotonically_increasing_id().alias("row"))
    read = stored(vectors.select(node.alias("node"), "label", _unit(F.col("embedding")).alias("unit")), "vectors")
    group = F.concat_ws(":", F.octet_length("unit"), F.col("label").cast("string"))
    usable = read.where("unit is not null and label is not null").select("node", group.alias("group"), "unit")

    share = min(1.0, SAMPLE_ROWS / max(1, usable.count()))
    sample = usable.where(F.pmod(F.xxhash64("node"), F.lit(1_000_000)) < int(share * 1_000_000)).select("group", "unit")
    pivots = Pivots.choose([(r.group, bytes(r.unit)) for r in sample.collect()], reach)

    placed = usable.withColumn("place", F.explode(_places(F.col("group"), F.col("unit"), pivots)))
    members = stored(placed.select("node", "group", "unit", "place.cell", "place.side"), "cell-members")

    in_core = F.col("side") == CORE
    blocks = lambda rows: F.ceil(F.count(F.when(rows, 1)) / BLOCK_ROWS).cast("int")
    cells = members.groupBy("group", "cell").agg(
        blocks(in_core).alias("cores"), blocks(~in_core).alias("shells"),
        F.count(F.when(in_core, 1)).alias("core_rows"), F.min(F.when(in_core, F.col("node"))).alias("core_node"),
    )
    known = members.join(bounded_broadcast(stored(cells, "cells")), ["group", "cell"])
    cored = known.where(in_core & (F.col("core_rows") > 1)).select("node", F.col("core_node").alias("partner"), (F.col("core_rows") - 1).alias("links"))

    # Shell blocks meet each other and every core block; core blocks need not meet.
    shell = F.pmod(F.xxhash64("node"), F.col("shells")).cast("int")
    core = F.pmod(F.xxhash64("node"), F.col("cores")).cast("int")
    pair = lambda kind, i, j, first: F.struct(F.lit(kind).alias("kind"), i.alias("i"), j.alias("j"), first.alias("first"))
    upto = lambda n: F.when(n > 0, F.sequence(F.lit(0), n - 1)).otherwise(F.array().cast("array<int>"))
    with_shells = F.transform(upto(F.col("shells")), lambda s: pair("shell", F.least(s, shell), F.greatest(s, shell), shell <= s))
    with_cores = F.transform(upto(F.col("cores")), lambda c: pair("core", c, shell, F.lit(False)))
    from_core = F.transform(upto(F.col("shells")), lambda s: pair("core", core, s, F.lit(True)))
    meetings = F.explode(F.when(in_core, from_core).otherwise(F.concat(with_shells, with_cores)))
    met = known.select("node", "group", "cell", "side", "unit", meetings.alias("pair")).select("node", "group", "cell", "side", "unit", "pair.*")
    schema = f"node {read.schema['node'].dataType.simpleString()}, partner {read.schema['node'].dataType.simpleString()}, links long"
    compared = met.groupBy("group", "cell", "kind", "i", "j").applyInArrow(_compare(min_cosine), schema)

    linked = stored(compared.unionByName(cored), "vector-links")
    counts = linked.groupBy("node").agg(F.sum("links").alias("links"))
    roots = components(linked.select(F.col("node").alias("a"), F.col("partner").alias("b")))
    return read.select("node").join(counts, "node", "left").join(roots, "node", "left").select(
        F.col("node.id").alias("vec_id"), F.coalesce("links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("root.id", "node.id").alias("component_id")
    )
