"""Near-duplicate vectors against all pairs on small tables made up for these tests."""

import numpy as np
import pytest

from payerlens.llm import embedding_duplicates

SCHEMA = "vec_id long, embedding array<double>, label int, n_links string, node string"


def all_pairs(rows, limit):
    """Links and smallest reachable id per row, rows told apart by their place."""
    links, root = [0] * len(rows), list(range(len(rows)))
    usable = [embedding_duplicates.unit_vector(v) for _, v, _ in rows]
    for i, a in enumerate(usable):
        for j in range(i):
            b = usable[j]
            if a is None or b is None or len(a) != len(b) or rows[i][2] is None or rows[i][2] != rows[j][2]:
                continue
            if np.frombuffer(a) @ np.frombuffer(b) >= limit:
                links[i] += 1
                links[j] += 1
                old, new = root[i], root[j]
                root = [new if r == old else r for r in root]
    least = {r: min((rows[i][0] for i in range(len(rows)) if root[i] == r and rows[i][0] is not None), default=None) for r in set(root)}
    return sorted(((i, links[k], least[root[k]]) for k, (i, _, _) in enumerate(rows)), key=str)


@pytest.fixture(scope="module")
def rows():
    """Dense groups of every width, a chain across cells, copies, and vectors that link with nothing."""
    rng = np.random.default_rng(5)
    rows = []
    for width in (0.0, 0.02, 0.08, 0.15, 0.25):
        centre = rng.normal(size=8)
        rows += [(centre / np.linalg.norm(centre) + width * rng.normal(size=8), 1) for _ in range(60)]
    turn = lambda a: np.array([np.cos(a), np.sin(a), *[0.0] * 6])
    rows += [(turn(0.2 * k), 1) for k in range(12)] + [(turn(0.0) * 3, 1)] * 40 + [(rng.normal(size=8), 2) for _ in range(150)]
    rows = [([float(v) for v in x], label) for x, label in rows]
    rows += [(rows[0][0], None), (None, 1), ([], 1), ([0.0] * 8, 1), ([1.0, None], 1), ([float("nan"), 1.0], 1), ([float("inf"), 1.0], 1), ([1e200, 1e200], 1), ([2.0, 2.0], 1)]
    ids = rng.permutation(len(rows))
    rows = [(int(i), v, label) for i, (v, label) in zip(ids, rows)]
    return rows + [(None, *rows[0][1:]), rows[1], rows[1]]


@pytest.mark.parametrize("block", [25, 16_000])
def test_links_match_all_pairs(spark, monkeypatch, rows, block):
    monkeypatch.setattr(embedding_duplicates, "BLOCK_ROWS", block)
    table = spark.createDataFrame([(*r, "x", "y") for r in rows], SCHEMA)
    found = embedding_duplicates.near_duplicate_vectors(table, 0.93).collect()
    assert sorted(map(tuple, found), key=str) == all_pairs(rows, 0.93)


def test_dense_groups_get_pivots(rows):
    reach = float(np.arccos(0.93))
    sample = [("g", embedding_duplicates.unit_vector(v)) for _, v, label in rows if label == 1 and v and len(v) == 8 and any(v)]
    pivots = embedding_duplicates.Pivots.choose(sample, reach)
    assert len(pivots.groups["g"][1]) >= 3
    assert pivots.places("g", sample[0][1])[0]["side"] == embedding_duplicates.CORE
    assert pivots.places("other", sample[0][1]) == [{"cell": embedding_duplicates.OUTER, "side": embedding_duplicates.HOME}]


def test_no_rows_give_no_vectors(spark):
    assert embedding_duplicates.near_duplicate_vectors(spark.createDataFrame([], SCHEMA)).count() == 0
