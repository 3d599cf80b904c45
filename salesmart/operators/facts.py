"""The three stored aggregate facts, recomputed from curated order lines.

Each fact is one grouped aggregation with partial (map-side) aggregation.
The customer fact's mean gap between purchases needs no window: consecutive
day gaps telescope, so their mean is (last date - first date) / (dated
lines - 1), computed exactly from a min, a max and a count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.functions import convert as C
from salesmart.operators.keys import assign_keys


def _month_rows(lines: DataFrame) -> DataFrame:
    """Monthly aggregates without keys; ``_month_number`` kept for ordering."""
    return lines.groupBy(
        F.year("purchase_date").cast("bigint").alias("order_year"),
        F.month("purchase_date").alias("_month_number"),
        F.date_format("purchase_date", "MMM").alias("order_month"),
    ).agg(
        F.count(F.lit(1)).alias("order_count"),
        F.sum("sales").cast("decimal(20,2)").alias("total_sales"),
        F.sum("quantity").cast("bigint").alias("total_sales_quantity"),
        F.sum("discount").cast("decimal(10,2)").alias("total_discount_amt"),
        F.sum("profit").cast("decimal(20,2)").alias("net_profit"),
    )


MONTHLY_COLUMNS = [
    "order_fact_key",
    "order_year",
    "order_month",
    "order_count",
    "total_sales",
    "total_sales_quantity",
    "total_discount_amt",
    "net_profit",
]


def _number_months(rows: DataFrame) -> DataFrame:
    # At most one row per calendar month, so numbering in one window is cheap.
    newest_first = Window.orderBy(
        F.col("order_year").desc_nulls_first(), F.col("_month_number").desc_nulls_first()
    )
    keyed = rows.withColumn("order_fact_key", F.row_number().over(newest_first).cast("bigint"))
    return keyed.select(*MONTHLY_COLUMNS)


def monthly_orders(lines: DataFrame) -> DataFrame:
    """orders_fact: per purchase year and month, line count and sums.

    Rows are keyed 1, 2, ... newest month first, the NULL-date row first.
    """
    return _number_months(_month_rows(lines))


def month_number(name) -> Column:
    """1 to 12 from a three-letter English month name."""
    return F.month(F.to_date(F.concat(F.lit("2000 "), name, F.lit(" 1")), "yyyy MMM d"))


def _same_month(left: DataFrame, right: DataFrame) -> Column:
    return left["order_year"].eqNullSafe(right["order_year"]) & left["order_month"].eqNullSafe(
        right["order_month"]
    )


def touched_months(changes: DataFrame) -> DataFrame:
    """Months holding an old or new image of a changed line."""
    return changes.select(
        F.year("purchase_date").cast("bigint").alias("order_year"),
        F.date_format("purchase_date", "MMM").alias("order_month"),
    ).distinct()


def monthly_orders_incremental(previous: DataFrame, lines: DataFrame, changes: DataFrame) -> DataFrame:
    """The monthly fact after a change set, recomputing only touched months.

    ``previous`` is the stored fact, ``lines`` the new curated lines and
    ``changes`` the change rows between the old and new lines (both images).
    Months a correction moved every line out of disappear.
    """
    # At most one row per calendar month: sent to the lines, so that these stay where they are.
    touched = F.broadcast(touched_months(changes))
    kept = previous.join(touched, _same_month(previous, touched), "left_anti").select(
        *[c for c in MONTHLY_COLUMNS if c != "order_fact_key"]
    )
    kept = kept.withColumn("_month_number", month_number(F.col("order_month")))
    dated = lines.withColumn("_y", F.year("purchase_date").cast("bigint")).withColumn(
        "_m", F.date_format("purchase_date", "MMM")
    )
    affected = dated.join(
        touched,
        dated["_y"].eqNullSafe(touched["order_year"]) & dated["_m"].eqNullSafe(touched["order_month"]),
        "left_semi",
    ).drop("_y", "_m")
    fresh = _month_rows(affected)
    return _number_months(kept.unionByName(fresh))


def _customer_rows(lines: DataFrame, customers_dim: DataFrame) -> DataFrame:
    # Aggregate per customer_id before the join: each customer_id maps to one
    # dimension row, and the map-side combine absorbs a customer with a huge
    # share of the lines, so the join only sees one row per customer.
    per_customer = lines.filter(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("order_count"),
        F.sum("sales").cast("decimal(20,2)").alias("amount_spent"),
        F.count("purchase_date").alias("_dated"),
        F.min("purchase_date").alias("_first"),
        F.max("purchase_date").alias("_last"),
    )
    dim = customers_dim.select("customer_id", "customer_dim_key")
    per_key = per_customer.join(dim, "customer_id")
    frequency = C.exact_mean_2dp(C.midnights_between("_first", "_last"), F.col("_dated") - 1)
    return per_key.select(
        "customer_dim_key",
        "order_count",
        "amount_spent",
        F.when(F.col("_dated") >= 2, frequency).alias("avg_purchase_frequency"),
    )


CUSTOMER_COLUMNS = [
    "customer_sales_fact_key",
    "customer_dim_key",
    "order_count",
    "amount_spent",
    "avg_purchase_frequency",
]


def _number_customers(rows: DataFrame) -> DataFrame:
    keyed = assign_keys(rows, [F.col("customer_dim_key")], "customer_sales_fact_key")
    return keyed.select(*CUSTOMER_COLUMNS)


def customer_sales(lines: DataFrame, customers_dim: DataFrame) -> DataFrame:
    """customer_sales_fact: lines, spend and mean days between purchases.

    Lines join the dimension on customer_id; unmatched lines drop out and
    inactive members count.
    """
    return _number_customers(_customer_rows(lines, customers_dim))


def customer_sales_incremental(
    previous: DataFrame, lines: DataFrame, customers_dim: DataFrame, touched: DataFrame
) -> DataFrame:
    """The customer fact after changes, recomputing only ``touched`` customer_ids.

    ``touched`` lists customer_id values whose lines changed (old or new
    image) or whose dimension row was inserted.
    """
    ids = touched.select("customer_id").filter(F.col("customer_id").isNotNull()).distinct()
    dim_touched = customers_dim.join(ids, "customer_id", "left_semi")
    kept = previous.join(dim_touched.select("customer_dim_key"), "customer_dim_key", "left_anti").drop(
        "customer_sales_fact_key"
    )
    fresh = _customer_rows(lines.join(ids, "customer_id", "left_semi"), dim_touched)
    return _number_customers(kept.unionByName(fresh))


def _product_rows(lines: DataFrame, products_dim: DataFrame) -> DataFrame:
    # Aggregate per product_id first (one dimension row per product_id).
    per_product = lines.groupBy("product_id").agg(
        F.sum("sales").cast("decimal(20,2)").alias("total_sales"),
        F.sum("quantity").alias("_qty"),
        F.count("quantity").alias("_n"),
    )
    dim = products_dim.select("product_id", "product_dim_key")
    per_key = per_product.join(dim, "product_id")
    return per_key.select(
        "product_dim_key", "total_sales", C.exact_mean_2dp("_qty", "_n").alias("avg_quantity_ordered")
    )


PRODUCT_COLUMNS = ["product_sales_fact_key", "product_dim_key", "total_sales", "avg_quantity_ordered"]


def _number_products(rows: DataFrame) -> DataFrame:
    keyed = assign_keys(rows, [F.col("product_dim_key")], "product_sales_fact_key")
    return keyed.select(*PRODUCT_COLUMNS)


def product_sales_incremental(
    previous: DataFrame, lines: DataFrame, products_dim: DataFrame, touched: DataFrame
) -> DataFrame:
    """The product fact after changes, recomputing only ``touched`` product_ids."""
    ids = touched.select("product_id").filter(F.col("product_id").isNotNull()).distinct()
    dim_touched = products_dim.join(ids, "product_id", "left_semi")
    kept = previous.join(dim_touched.select("product_dim_key"), "product_dim_key", "left_anti").drop(
        "product_sales_fact_key"
    )
    fresh = _product_rows(lines.join(ids, "product_id", "left_semi"), dim_touched)
    return _number_products(kept.unionByName(fresh))


def product_sales(lines: DataFrame, products_dim: DataFrame) -> DataFrame:
    """product_sales_fact: total sales and exact mean quantity per product."""
    return _number_products(_product_rows(lines, products_dim))
