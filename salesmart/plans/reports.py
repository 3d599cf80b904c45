"""Analytic and audit jobs: each takes (spark, root) and returns a DataFrame.

Inputs are the final curated lines and the final dimensions computed by
``plans.warehouse`` from the full landed history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salesmart import specs as S
from salesmart.operators import quality, reports, sequence
from salesmart.operators.curate import curated_state
from salesmart.plans import warehouse as W
from salesmart.sources.tables import read_feed


def _lines(spark, root):
    return W.curated_lines(spark, root)


def monthly_sales_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Sales, quantity and profit per purchase month and product category."""
    return reports.monthly_sales_by_category(_lines(spark, root), W.dimension(spark, root, S.PRODUCTS))


def sales_by_region_segment(spark: SparkSession, root: str) -> DataFrame:
    """Sales and distinct buyers per customer region and segment."""
    return reports.sales_by_region_segment(_lines(spark, root), W.dimension(spark, root, S.CUSTOMERS))


def customer_cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    """Share of each first-purchase cohort buying again k months later."""
    return reports.customer_cohort_retention(_lines(spark, root))


def rfm_scores(spark: SparkSession, root: str) -> DataFrame:
    """Recency, frequency and monetary quintile scores per buyer."""
    return reports.rfm_scores(_lines(spark, root))


def delivery_lead_time_by_ship_mode(spark: SparkSession, root: str) -> DataFrame:
    """Delivery lead-time statistics per ship mode and purchase year."""
    return reports.delivery_lead_time_by_ship_mode(_lines(spark, root))


def top_products_per_month(spark: SparkSession, root: str) -> DataFrame:
    """The ten best-selling products of each purchase month."""
    return reports.top_products_per_month(_lines(spark, root))


def top_customers_by_spend(spark: SparkSession, root: str) -> DataFrame:
    """The hundred biggest spenders with their share of all sales."""
    return reports.top_customers_by_spend(_lines(spark, root))


def discount_band_profitability(spark: SparkSession, root: str) -> DataFrame:
    """Profit margin per discount level and category."""
    return reports.discount_band_profitability(_lines(spark, root), W.dimension(spark, root, S.PRODUCTS))


def monthly_growth_yoy(spark: SparkSession, root: str) -> DataFrame:
    """Year-over-year growth of monthly sales from the orders fact."""
    return reports.monthly_growth_yoy(W.orders_fact_refresh(spark, root))


def customer_running_spend(spark: SparkSession, root: str) -> DataFrame:
    """Each customer's cumulative spend after every line."""
    return sequence.running_spend(_lines(spark, root))


def purchase_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Every line's previous purchase by the same customer and the gap in days."""
    return sequence.purchase_gaps(_lines(spark, root))


def order_baskets(spark: SparkSession, root: str) -> DataFrame:
    """Order-level line, item, value and profit totals."""
    return reports.order_baskets(_lines(spark, root))


def sales_by_region_at_purchase(spark: SparkSession, root: str) -> DataFrame:
    """Sales per customer region as recorded when each line was bought."""
    return reports.sales_by_region_at_purchase(_lines(spark, root), W.customer_history(spark, root))


def _curated_customers(spark, root):
    return curated_state(W.checked(spark, root, S.CUSTOMERS), S.CUSTOMERS)


def shared_email_customers(spark: SparkSession, root: str) -> DataFrame:
    """Normalised email addresses used by more than one customer."""
    return reports.shared_email_customers(_curated_customers(spark, root))


def customer_lifetime_summary(spark: SparkSession, root: str) -> DataFrame:
    """Whole-history purchase summary per curated customer."""
    return reports.customer_lifetime_summary(_curated_customers(spark, root), _lines(spark, root))


def product_first_sale_lag(spark: SparkSession, root: str) -> DataFrame:
    """Days from a product's catalog date to its first sale."""
    products = curated_state(W.checked(spark, root, S.PRODUCTS), S.PRODUCTS)
    return reports.product_first_sale_lag(products, _lines(spark, root))


def order_status_mix_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Share of lines per normalised status and purchase month."""
    return reports.order_status_mix_by_month(_lines(spark, root))


def late_arriving_lines(spark: SparkSession, root: str) -> DataFrame:
    """Landed order rows that arrived more than 30 days after purchase."""
    return reports.late_arriving_lines(read_feed(spark, root, S.ORDERS))


def landing_latency_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Landing lag distribution per landing month."""
    return reports.landing_latency_by_month(read_feed(spark, root, S.ORDERS))


def profit_outlier_lines(spark: SparkSession, root: str) -> DataFrame:
    """Lines whose profit is more than four deviations from their sub-category mean."""
    return reports.profit_outlier_lines(_lines(spark, root), W.dimension(spark, root, S.PRODUCTS))


def orphan_order_lines(spark: SparkSession, root: str) -> DataFrame:
    """Curated lines that drop out of a fact for want of a dimension member."""
    return reports.orphan_order_lines(
        _lines(spark, root), W.dimension(spark, root, S.CUSTOMERS), W.dimension(spark, root, S.PRODUCTS)
    )


def duplicate_key_report(spark: SparkSession, root: str) -> DataFrame:
    """Business keys that landed more than once, per feed."""
    parts = [quality.duplicate_keys(read_feed(spark, root, s), s) for s in (S.ORDERS, S.CUSTOMERS, S.PRODUCTS)]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Violation counts per zone, entity and rule."""
    parts = [quality.landing_violations(read_feed(spark, root, s), s) for s in (S.ORDERS, S.CUSTOMERS, S.PRODUCTS)]
    lines = _lines(spark, root)
    customers = W.dimension(spark, root, S.CUSTOMERS)
    products = W.dimension(spark, root, S.PRODUCTS)
    parts += [
        quality.missing_members(lines, customers, "customer_id", "missing_customer"),
        quality.missing_members(lines, products, "product_id", "missing_product"),
        quality.inactive_members(customers, S.CUSTOMERS),
        quality.inactive_members(products, S.PRODUCTS),
    ]
    return quality.quality_report(parts)
