"""Cheap estimates over curated order lines: sketches, quantiles, heavy hitters, samples."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.functions import convert as C

# Relative standard deviation of the distinct-count sketch (HyperLogLog++).
DISTINCT_RSD = 0.01
# percentile_approx accuracy: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_distinct_buyers_per_month(lines: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """HyperLogLog++ estimate of distinct customer_id per purchase month."""
    dated = lines.filter(F.col("purchase_date").isNotNull() & F.col("customer_id").isNotNull())
    return dated.groupBy(C.month_start("purchase_date").alias("purchase_month")).agg(
        F.approx_count_distinct("customer_id", rsd).cast("bigint").alias("buyers_estimate")
    )


def approx_sales_quantiles_by_category(lines: DataFrame, products_dim: DataFrame) -> DataFrame:
    """Quartiles and 99th percentile of line sales per category from a mergeable sketch."""
    joined = lines.filter(F.col("sales").isNotNull()).join(products_dim.select("product_id", "category"), "product_id")
    q = F.percentile_approx("sales", [0.25, 0.5, 0.75, 0.99], QUANTILE_ACCURACY)
    grouped = joined.groupBy("category").agg(q.alias("_q"))
    return grouped.select(
        "category",
        *[F.col("_q")[i].cast("decimal(7,2)").alias(name) for i, name in enumerate(["q25", "q50", "q75", "q99"])],
    )


def frequent_products(lines: DataFrame, share: float = 0.001) -> DataFrame:
    """Products ordered in more than ``share`` of all lines, with their line counts.

    Counting is one distributed aggregation with map-side combining, so each
    task holds one counter per product it sees and the counts are exact,
    which meets any stated error bound.
    """
    named = lines.filter(F.col("product_id").isNotNull())
    counts = named.groupBy("product_id").agg(F.count(F.lit(1)).alias("line_estimate"))
    total = named.count()
    return counts.filter(F.col("line_estimate") > F.lit(share * total))


def sampled_monthly_sales(lines: DataFrame, fraction: float = 0.1, seed: int = 17) -> DataFrame:
    """Monthly sales estimated from a stratified Bernoulli sample of lines.

    Every purchase month is a stratum sampled at ``fraction``; totals are
    Horvitz-Thompson estimates (sample sum / fraction) with their standard
    error sqrt((1 - f) / f^2 * sum of squared sampled values).
    """
    dated = lines.filter(F.col("purchase_date").isNotNull()).withColumn(
        "purchase_month", C.month_start("purchase_date")
    ).withColumn("_stratum", F.date_format("purchase_month", "yyyy-MM"))
    # One entry per calendar month: the strata list is bounded by the calendar.
    months = [r[0] for r in dated.select("_stratum").distinct().collect()]
    sample = dated.sampleBy("_stratum", {m: fraction for m in months}, seed)
    value = F.coalesce(F.col("sales"), F.lit(0)).cast("double")
    grouped = sample.groupBy("purchase_month").agg(
        F.count(F.lit(1)).alias("sample_lines"),
        F.sum(value).alias("_sum"),
        F.sum(value * value).alias("_sq"),
    )
    f = float(fraction)
    return grouped.select(
        "purchase_month",
        "sample_lines",
        (F.col("sample_lines") / f).cast("bigint").alias("estimated_lines"),
        (F.col("_sum") / f).cast("decimal(20,2)").alias("estimated_sales"),
        F.sqrt(F.col("_sq") * (1 - f) / (f * f)).alias("standard_error"),
        F.lit(f).alias("sampling_fraction"),
    )
