"""Basket mining, co-purchase rank and identity groups against brute force."""

import itertools
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from salesmart.operators import approx, graph, mining
from salesmart.operators.curate import curated_state
from salesmart.plans import warehouse as W
from salesmart import specs as S


@pytest.fixture(scope="module")
def lines(spark, tiny_root):
    return W.curated_lines(spark, tiny_root).cache()


def _baskets(lines):
    baskets = defaultdict(set)
    for r in lines.select("order_id", "product_id").collect():
        baskets[r[0]].add(r[1])
    return baskets


def test_pair_counts_and_sets(lines):
    baskets = _baskets(lines)
    pairs = Counter(p for b in baskets.values() for p in itertools.combinations(sorted(b), 2))
    want = {p: c for p, c in pairs.items() if c >= 2}
    got = {(r[0], r[1]): r[2] for r in mining.product_pair_counts(lines, min_orders=2).collect()}
    assert got == want
    n = len(baskets)
    sets = {tuple(r["items"]): r["orders"] for r in mining.frequent_product_sets(lines, min_support=3 / n).collect()}
    singles = Counter(p for b in baskets.values() for p in b)
    assert {k[0]: v for k, v in sets.items() if len(k) == 1} == {p: c for p, c in singles.items() if c >= 3}
    assert {k: v for k, v in sets.items() if len(k) == 2} == {p: c for p, c in pairs.items() if c >= 3}


def test_pair_counts_of_long_equal_orders(spark):
    # Three invented orders of the same sixty products: 1,770 pairs, but 2^60 frequent sets.
    lines = spark.range(180).selectExpr("concat('O-', id % 3) as order_id", "concat('P-', id div 3) as product_id")
    pairs = mining.product_pair_counts(lines.unionByName(lines), min_orders=3)
    assert pairs.agg(F.count("*"), F.min("orders"), F.max("orders")).first() == (60 * 59 // 2, 3, 3)


def test_copurchase_rank_matches_dense_pagerank(lines):
    baskets = _baskets(lines)
    products = sorted({p for b in baskets.values() for p in b})
    index = {p: i for i, p in enumerate(products)}
    n = len(products)
    w = np.zeros((n, n))
    for b in baskets.values():
        for a, c in itertools.permutations(b, 2):
            w[index[a], index[c]] += 1
    total = w.sum(axis=1)
    r = np.full(n, 1.0 / n)
    for _ in range(500):
        share = np.divide(r, total, out=np.zeros(n), where=total > 0)
        dangling = r[total == 0].sum()
        r = 0.15 / n + 0.85 * (w.T @ share + dangling / n)
    got = {row[0]: row[1] for row in mining.copurchase_rank(lines).collect()}
    assert abs(sum(got.values()) - 1.0) < 1e-9
    for p, i in index.items():
        assert got[p] == pytest.approx(r[i], abs=1e-9)


def test_identity_groups_match_union_find(spark, tiny_root, odd_root):
    for root in (tiny_root, odd_root):
        customers = curated_state(W.checked(spark, root, S.CUSTOMERS), S.CUSTOMERS)
        rows = customers.collect()
        parent = {r["customer_id"]: r["customer_id"] for r in rows}

        def find(x):
            while parent[x] != x:
                parent[x] = parent[parent[x]]
                x = parent[x]
            return x

        def union(a, b):
            ra, rb = find(a), find(b)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)

        keys = defaultdict(list)
        for r in rows:
            if r["customer_email"] is not None:
                keys[("e", r["customer_email"].strip().lower())].append(r["customer_id"])
            if r["customer_name"] is not None and r["postal_code"] is not None:
                name = " ".join(r["customer_name"].split()).lower()
                keys[("n", name, r["postal_code"])].append(r["customer_id"])
        for members in keys.values():
            for m in members[1:]:
                union(members[0], m)
        groups = defaultdict(list)
        for c in parent:
            groups[find(c)].append(c)
        want = {c: (min(g), len(g)) for g in groups.values() for c in g}
        got = {r[0]: (r[1], r[2]) for r in graph.identity_groups(customers).collect()}
        assert got == want


def test_estimates_within_bounds(spark, lines):
    dated = lines.filter(F.col("purchase_date").isNotNull() & F.col("customer_id").isNotNull())
    truth = {
        r[0]: r[1]
        for r in dated.groupBy(F.trunc(F.to_date("purchase_date"), "month")).agg(F.countDistinct("customer_id")).collect()
    }
    est = {r[0]: r[1] for r in approx.approx_distinct_buyers_per_month(lines).collect()}
    assert set(est) == set(truth)
    errors = [abs(est[m] - truth[m]) / truth[m] for m in truth]
    assert max(errors) <= 0.10
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


def test_sampled_monthly_sales(lines):
    dated = lines.filter(F.col("purchase_date").isNotNull())
    exact = {
        r[0]: float(r[1] or 0)
        for r in dated.groupBy(F.trunc(F.to_date("purchase_date"), "month")).agg(F.sum("sales")).collect()
    }
    # Sampling everything gives the exact totals with no error.
    full = {r["purchase_month"]: r for r in approx.sampled_monthly_sales(lines, fraction=1.0).collect()}
    assert {m: float(r["estimated_sales"]) for m, r in full.items()} == pytest.approx(exact, abs=0.01)
    assert all(r["standard_error"] == 0 for r in full.values())
    # Summed over all months the estimate lies within three combined standard errors.
    est = approx.sampled_monthly_sales(lines, fraction=0.3).collect()
    total = sum(float(r["estimated_sales"]) for r in est)
    error = sum(r["standard_error"] ** 2 for r in est) ** 0.5
    assert abs(total - sum(exact.values())) <= 3 * error


def test_long_chain_is_one_component(spark):
    n = 300
    nodes = spark.range(n + 2)
    edges = spark.range(n).selectExpr("id as src", "id + 1 as dst")
    got = dict(graph.connected_components(nodes, edges).collect())
    assert got == {i: 0 if i <= n else i for i in range(n + 2)}
