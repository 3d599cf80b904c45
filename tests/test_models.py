"""Predictive views: held-out accuracy against the majority class, exact trend fits."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from salesmart import specs as S
from salesmart.functions import convert as C
from salesmart.operators import models, reports
from salesmart.plans import warehouse as W


@pytest.fixture(scope="module")
def lines(spark, tiny_root):
    return W.curated_lines(spark, tiny_root).cache()


def test_late_delivery_model_matches_or_beats_training_majority(spark, tiny_root, lines):
    out, accuracy, baseline = models.late_delivery_predictions(
        lines, W.dimension(spark, tiny_root, S.PRODUCTS), W.dimension(spark, tiny_root, S.CUSTOMERS)
    )
    assert out.count() > 0
    assert out.filter((F.col("late_probability") < 0) | (F.col("late_probability") > 1)).count() == 0
    assert accuracy >= baseline - 0.02


def test_churn_scores(lines):
    scored, accuracy, baseline = models.churn_scores(lines)
    buyers = lines.filter(F.col("customer_id").isNotNull() & F.col("purchase_date").isNotNull())
    assert scored.count() == buyers.select("customer_id").distinct().count()
    assert scored.filter((F.col("churn_risk") < 0) | (F.col("churn_risk") > 1)).count() == 0
    assert accuracy >= baseline - 0.02


def test_churn_scores_compute_each_line_once(spark, lines):
    computed = spark.sparkContext.accumulator(0)

    def count(order):
        computed.add(1)
        return order

    counted = F.udf(count, "string").asNondeterministic()
    seen = lines.withColumn("order_id", counted("order_id"))
    models.churn_scores(seen)[0].collect()
    assert 0 < computed.value <= lines.count()


def test_late_delivery_model_computes_each_line_once(spark, tiny_root, lines):
    computed = spark.sparkContext.accumulator(0)

    def count(order):
        computed.add(1)
        return order

    seen = lines.withColumn("order_id", F.udf(count, "string").asNondeterministic()("order_id"))
    out, _, _ = models.late_delivery_predictions(seen, W.dimension(spark, tiny_root, S.PRODUCTS), W.dimension(spark, tiny_root, S.CUSTOMERS))
    out.collect()
    assert 0 < computed.value <= lines.count()


def test_segments_cover_every_buyer(lines):
    rfm = reports.rfm_scores(lines)
    segments = models.customer_segments(rfm, k=4)
    assert segments.count() == rfm.count()
    assert {r[0] for r in segments.select("segment").distinct().collect()} <= {0, 1, 2, 3}


def test_trend_forecast_matches_least_squares(spark, tiny_root, lines):
    products = W.dimension(spark, tiny_root, S.PRODUCTS)
    forecast = models.monthly_sales_forecast(lines, products, horizon=6)
    joined = lines.filter(F.col("purchase_date").isNotNull()).join(products.select("product_id", "category"), "product_id")
    monthly = (
        joined.groupBy("category", C.month_start("purchase_date").alias("m"))
        .agg(F.coalesce(F.sum("sales"), F.lit(0)).cast("double").alias("y"))
        .collect()
    )
    by_cat = {}
    for r in monthly:
        t = (r["m"].year - 2000) * 12 + (r["m"].month - 1)
        by_cat.setdefault(r["category"], []).append((t, r["y"]))
    got = {(r["category"], r["months_ahead"]): float(r["forecast_sales"]) for r in forecast.collect()}
    for cat, points in by_cat.items():
        ts, ys = np.array([p[0] for p in points], float), np.array([p[1] for p in points], float)
        slope, intercept = np.polyfit(ts, ys, 1) if len(points) > 1 else (0.0, ys[0])
        for step in range(1, 7):
            want = max(intercept + slope * (ts.max() + step), 0.0)
            assert got[(cat, step)] == pytest.approx(want, abs=0.011)


def test_segment_recommendations_match_brute_force(spark, lines):
    segments = models.customer_segments(reports.rfm_scores(lines), k=4).cache()
    got = models.segment_recommendations(lines, segments, k=10).collect()
    seg = {r["customer_id"]: r["segment"] for r in segments.collect()}
    bought = {}
    for r in lines.filter("customer_id is not null").select("customer_id", "product_id").distinct().collect():
        bought.setdefault(r[0], set()).add(r[1])
    popularity = {}
    for c, products in bought.items():
        if c in seg:
            for p in products:
                popularity.setdefault(seg[c], {}).setdefault(p, 0)
                popularity[seg[c]][p] += 1
    want = {}
    for c, s in seg.items():
        ranked = sorted(popularity.get(s, {}).items(), key=lambda kv: (-kv[1], kv[0]))
        picks = [p for p, _ in ranked if p not in bought.get(c, set())][:10]
        want[c] = picks
    have = {}
    for r in sorted(got, key=lambda r: (r["customer_id"], r["rank"])):
        have.setdefault(r["customer_id"], []).append(r["product_id"])
    assert {c: v for c, v in want.items() if v} == have
