import random

import numpy as np
import pytest
import xxhash

from salesmart.llm import simhash


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    shingles = [b" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_equals_brute_force(spark):
    rng = random.Random(5)
    words = ["Ab", "cé", "d", "EE", "ff,", "g h"]
    rows = [(0, None), (1, ""), (2, " \n"), (3, "one two"), (4, "ONE\ttwo")]
    for i in range(5, 60):
        base = [rng.choice(words) + str(rng.randrange(30)) for _ in range(rng.choice([3, 4, 40, 400]))]
        rows += [(10 * i, " ".join(base)), (10 * i + 1, " ".join(base[:-1] + ["new"])), (10 * i + 2, " ".join(base))]
    got = simhash.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    codes = {i: plain_fingerprint(t) for i, t in rows}
    label = {i: i for i in codes}

    def find(x):
        while label[x] != x:
            x = label[x]
        return x

    for a in codes:
        for b in codes:
            if (codes[a] ^ codes[b]).bit_count() <= 4:
                x, y = sorted((find(a), find(b)))
                label[y] = x
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in got} == {i: (f"{c:016x}", find(i)) for i, c in codes.items()}


@pytest.mark.parametrize("total", [10, 10**5, 10**10])
def test_parts_leave_no_pair_out(total):
    rng = np.random.default_rng(1)
    both = np.full((64, 64), total // 4) + np.eye(64, dtype=int) * (total // 4)
    plan = simhash.plan_parts(total, both, 4)
    assert sum(t + 1 for _, t in plan) == 5
    for _ in range(300):
        a = rng.integers(0, 2**63, dtype=np.uint64)
        b = a ^ np.uint64(sum(1 << int(i) for i in rng.choice(64, 4, replace=False)))
        keys, row = simhash._keys(np.array([a, b]), plan)
        assert set(keys[row == 0]) & set(keys[row == 1])


def test_large_keys_are_split(spark, monkeypatch):
    monkeypatch.setattr(simhash, "BLOCK", 8)
    codes = [1 << i for i in range(30)] + [3 << i for i in range(30)] + [0b1111111 << 40]
    df = spark.createDataFrame([(c,) for c in codes], "simhash long")
    found = simhash.links(df, 2).collect()
    assert all((a ^ b).bit_count() <= 2 for a, b in found)
    assert {x for pair in found for x in pair} == set(codes) - {0b1111111 << 40}


def test_empty_table_and_missing_ids(spark):
    assert simhash.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).collect() == []
    rows = [(None, "a b c d e"), (7, "a b c d e"), (None, "x")]
    got = simhash.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(str(r.component_id) for r in got) == ["7", "7", "None"]
