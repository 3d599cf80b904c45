"""Vector groups and vector codes against plain numpy versions."""

import numpy as np
import pytest

from salesmart.llm import near_vectors as near
from salesmart.llm import vector_codes

SCHEMA = "vec_id long, embedding array<float>, label int"


def frame(spark, rows):
    return spark.createDataFrame([(i, None if v is None else [None if x is None else float(x) for x in v], 0) for i, v in rows], SCHEMA)


def plain_groups(rows, least):
    """Number of links and smallest reachable id by comparing every two vectors."""
    found = []
    for i, a in rows:
        for j, b in rows:
            if i < j and a is not None and b is not None and len(a) == len(b):
                a64, b64 = (np.array(v, np.float32).astype(float) for v in (a, b))
                with np.errstate(all="ignore"):
                    if a64 @ b64 / np.sqrt(a64 @ a64 * (b64 @ b64)) >= least:
                        found.append((i, j))
    label = {i: i for i, _ in rows}
    for _ in rows:
        for i, j in found:
            label[i] = label[j] = min(label[i], label[j])
    links = [i for pair in found for i in pair]
    return {i: (links.count(i), label[i]) for i, _ in rows}


def near_rows(rng, groups, length):
    """Vectors scattered about common centres, some near, some far, and exact copies."""
    rows = []
    for _ in range(groups):
        centre = rng.normal(size=length)
        for _ in range(rng.integers(1, 9)):
            v = centre + rng.normal(size=length) * rng.choice([0.02, 0.15, 0.25, 0.4])
            rows += [v] * rng.integers(1, 3)
    return [(7 * n, v) for n, v in enumerate(rows)]


@pytest.mark.parametrize("length,chunk", [(64, 65_536), (10, 40), (3, 5), (1, 2)])
def test_groups_equal_brute_force(spark, monkeypatch, length, chunk):
    monkeypatch.setattr(near, "CHUNK", chunk)
    monkeypatch.setattr(near, "TILE", 16)
    rows = near_rows(np.random.default_rng(length), 30, length)
    rows += [(1, None), (2, [0] * length), (3, [float("nan")] * length), (4, [None] * length), (5, [1.0] * (length + 1)), (6, [])]
    got = near.near_vectors(frame(spark, rows)).collect()
    assert {r.vec_id: (r.n_links, r.component_id) for r in got} == plain_groups(rows, 0.95)


def test_cuts_keep_every_pair_within_reach():
    rng = np.random.default_rng(4)
    points = np.rint(rng.choice([-300, 0, 300], (2000, 3)) + rng.normal(size=(2000, 3)) * 40)
    tree = near._grow(points, 30, 1000.0)
    assert tree is not None
    leaves = list(near._leaves(tree, points, 30))
    assert sum(home.sum() for _, _, home in leaves) == len(points)
    close = np.sqrt(((points[:, None] - points) ** 2).sum(2)) <= 30
    for _, rows, home in leaves:
        assert set(np.flatnonzero(close[rows[home]].any(0))) <= set(rows)


def test_groups_of_repeated_rows_missing_ids_and_empty_tables(spark):
    got = near.near_vectors(frame(spark, [(3, [1, 0]), (3, [1, 0]), (None, [1, 0.1]), (9, [0, 1]), (None, None)])).collect()
    assert sorted((str(r.vec_id), r.n_links, r.component_id) for r in got) == [("3", 2, 3), ("3", 2, 3), ("9", 0, 9), ("None", 0, None), ("None", 2, None)]
    assert near.near_vectors(frame(spark, [])).collect() == []


def plain_codes(rows, parts, entries, rounds):
    ids = [i for i, v in sorted(rows)]
    points = np.floor(np.array([np.float32(v) for _, v in sorted(rows)], float) * 256).astype(int).reshape(len(ids), parts, -1)
    books = points[:entries].copy().swapaxes(0, 1)

    def choose():
        away = ((points[:, :, None] - books[None]) ** 2).sum(3)
        return away.argmin(2), away.min(2).sum(1)

    for _ in range(rounds):
        code, _ = choose()
        for p in range(parts):
            for e in range(books.shape[1]):
                if (code[:, p] == e).any():
                    books[p, e] = points[code[:, p] == e, p].sum(0) // (code[:, p] == e).sum()
    code, error = choose()
    return {i: (c.tolist(), int(e)) for i, c, e in zip(ids, code, error, strict=True)}, books


@pytest.mark.parametrize("count,rounds", [(5, 2), (700, 2), (300, 0), (300, 4)])
def test_codes_equal_plain_version(spark, count, rounds):
    rng = np.random.default_rng(count)
    rows = [(3 * i, v) for i, v in enumerate(np.round(rng.normal(size=(count, 8)), 1))]
    rows += [(10**6 + i, rows[0][1]) for i in range(count)]  # a crowded entry
    bad = [(1, None), (2, [None] * 8), (4, [float("inf")] * 8), (5, [1.0] * 4), (None, [1.0] * 8), rows[0]]
    codes, books = vector_codes.compress(frame(spark, rows + bad), parts=4, entries=16, rounds=rounds)
    expected, plain_books = plain_codes(rows, 4, 16, rounds)
    assert {r.vec_id: (r.code, r.error) for r in codes.collect()} == expected
    assert books.tolist() == plain_books.tolist()


def test_codes_of_an_empty_table(spark):
    codes, books = vector_codes.compress(frame(spark, [(1, None)]))
    assert codes.collect() == [] and books.size == 0
