"""Estimates, basket mining, identity resolution and predictive jobs.

Each takes (spark, root) and returns a DataFrame; inputs are the final
curated lines and dimensions of ``plans.warehouse``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart import specs as S
from salesmart.operators import approx, graph, mining, models, reports
from salesmart.operators.curate import curated_state
from salesmart.plans import warehouse as W


def approx_distinct_buyers_per_month(spark: SparkSession, root: str) -> DataFrame:
    """Distinct buyers per purchase month from a HyperLogLog++ sketch."""
    return approx.approx_distinct_buyers_per_month(W.curated_lines(spark, root))


def approx_sales_quantiles_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Approximate sales quartiles and 99th percentile per category."""
    return approx.approx_sales_quantiles_by_category(W.curated_lines(spark, root), W.dimension(spark, root, S.PRODUCTS))


def approx_top_products(spark: SparkSession, root: str) -> DataFrame:
    """Products ordered in more than 0.1% of lines."""
    return approx.frequent_products(W.curated_lines(spark, root))


def sampled_monthly_sales(spark: SparkSession, root: str) -> DataFrame:
    """Monthly sales estimated from a 10% stratified sample of lines."""
    return approx.sampled_monthly_sales(W.curated_lines(spark, root))


def frequent_product_sets(spark: SparkSession, root: str) -> DataFrame:
    """Product sets of one to three items in at least 0.05% of orders."""
    return mining.frequent_product_sets(W.curated_lines(spark, root))


def product_association_rules(spark: SparkSession, root: str) -> DataFrame:
    """'Buyers of A also buy B' rules with confidence of at least 10%."""
    return mining.product_association_rules(W.curated_lines(spark, root))


def product_pair_counts(spark: SparkSession, root: str) -> DataFrame:
    """Product pairs bought together in at least five orders."""
    return mining.product_pair_counts(W.curated_lines(spark, root))


def product_copurchase_rank(spark: SparkSession, root: str) -> DataFrame:
    """PageRank of products on the weighted co-purchase graph."""
    return mining.copurchase_rank(W.curated_lines(spark, root))


def customer_identity_groups(spark: SparkSession, root: str) -> DataFrame:
    """Customer records that probably belong to one party."""
    customers = curated_state(W.checked(spark, root, S.CUSTOMERS), S.CUSTOMERS)
    return graph.identity_groups(customers)


def customer_segments_kmeans(spark: SparkSession, root: str) -> DataFrame:
    """Four k-means spending segments over recency, frequency and money."""
    return models.customer_segments(reports.rfm_scores(W.curated_lines(spark, root)))


def monthly_sales_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Six-month sales forecast per category from a linear trend."""
    return models.monthly_sales_forecast(W.curated_lines(spark, root), W.dimension(spark, root, S.PRODUCTS))


def customer_churn_model(spark: SparkSession, root: str) -> DataFrame:
    """Each customer's risk of not buying in the next six months."""
    scored, accuracy, baseline = models.churn_scores(W.curated_lines(spark, root))
    return scored.withColumn("model_accuracy", F.lit(accuracy)).withColumn("baseline_accuracy", F.lit(baseline))


def late_delivery_model(spark: SparkSession, root: str) -> DataFrame:
    """Held-out predictions of deliveries taking more than seven days."""
    predictions, accuracy, baseline = models.late_delivery_predictions(
        W.curated_lines(spark, root), W.dimension(spark, root, S.PRODUCTS), W.dimension(spark, root, S.CUSTOMERS)
    )
    return predictions.withColumn("model_accuracy", F.lit(accuracy)).withColumn(
        "baseline_accuracy", F.lit(baseline)
    )


def product_recommendations(spark: SparkSession, root: str) -> DataFrame:
    """Ten products per customer popular in the customer's spending segment and not yet bought."""
    lines = W.curated_lines(spark, root)
    segments = models.customer_segments(reports.rfm_scores(lines))
    return models.segment_recommendations(lines, segments)
