"""Warehouse jobs over the full landed history.

Curated tables, dimensions, change feeds, histories and facts are computed
as the state reached after applying every landed day in order, using the
set-based replay in ``operators.timeline``. The incremental pipeline in
``salesmart.pipeline`` produces the same tables batch by batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart import specs as S
from salesmart.operators import curate, facts, timeline
from salesmart.operators.keys import assign_keys, unique_keys
from salesmart.sources.tables import read_feed, read_removals

# The day of the initial bulk files, loaded before any daily batch.
INITIAL_LOAD_DAY = "2019-01-01"
# Moment at which the audit view of curated order lines is rebuilt.
ORDERS_AS_OF = "2022-07-01 00:00:00"


def checked(spark: SparkSession, root: str, spec: S.EntitySpec) -> DataFrame:
    return curate.check(read_feed(spark, root, spec), spec)


def curated(checked_rows: DataFrame, spec: S.EntitySpec) -> DataFrame:
    """Curated table with a unique surrogate key per business key.

    Only uniqueness and stability matter for curated keys, so they come from
    ``unique_keys`` (one shuffle) rather than dense numbering, which would
    checkpoint the whole table. The incremental pipeline continues from the
    highest key issued when later batches add keys.
    """
    state = curate.curated_state(checked_rows, spec)
    keyed = unique_keys(state, list(spec.key), spec.surrogate_key)
    return keyed.select(spec.surrogate_key, *spec.names)


def curated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Final curated order lines without surrogate keys (for aggregates)."""
    return curate.curated_state(checked(spark, root, S.ORDERS), S.ORDERS).drop("first_time")


def changes(spark: SparkSession, root: str, spec: S.EntitySpec) -> DataFrame:
    return timeline.day_changes(checked(spark, root, spec), read_removals(spark, root, spec), spec)


def dimension(spark: SparkSession, root: str, spec: S.EntitySpec) -> DataFrame:
    return timeline.dimension_state(changes(spark, root, spec), spec)


# -- validation ---------------------------------------------------------------


def validate_order_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every rule each landed order record breaks, one row per rule."""
    return curate.violations(read_feed(spark, root, S.ORDERS), S.ORDERS)


def validate_customers(spark: SparkSession, root: str) -> DataFrame:
    """Every rule each landed customer record breaks, one row per rule."""
    return curate.violations(read_feed(spark, root, S.CUSTOMERS), S.CUSTOMERS)


def validate_products(spark: SparkSession, root: str) -> DataFrame:
    """Every rule each landed product record breaks, one row per rule."""
    return curate.violations(read_feed(spark, root, S.PRODUCTS), S.PRODUCTS)


# -- typed landing rows -----------------------------------------------------------


def _typed(spark: SparkSession, root: str, spec: S.EntitySpec) -> DataFrame:
    return checked(spark, root, spec).drop("_violations").withColumnRenamed("_valid", "is_valid")


def curate_customers(spark: SparkSession, root: str) -> DataFrame:
    """Every landed customer record typed, with whether it passes all rules."""
    return _typed(spark, root, S.CUSTOMERS)


def curate_orders(spark: SparkSession, root: str) -> DataFrame:
    """Every landed order record typed, with whether it passes all rules."""
    return _typed(spark, root, S.ORDERS)


def curate_products(spark: SparkSession, root: str) -> DataFrame:
    """Every landed product record typed, with whether it passes all rules."""
    return _typed(spark, root, S.PRODUCTS)


# -- curated zone -------------------------------------------------------------


def curate_orders_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Curated order lines: last valid version per (order_id, product_id)."""
    return curated(checked(spark, root, S.ORDERS), S.ORDERS)


def curate_customers_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Curated customers: last valid version per customer_id."""
    return curated(checked(spark, root, S.CUSTOMERS), S.CUSTOMERS)


def curate_products_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Curated products: last valid version per product_id."""
    return curated(checked(spark, root, S.PRODUCTS), S.PRODUCTS)


def curated_orders_as_of(spark: SparkSession, root: str, as_of: str = ORDERS_AS_OF) -> DataFrame:
    """Curated order lines as they stood at ``as_of``: later files are invisible."""
    landed = read_feed(spark, root, S.ORDERS).filter(
        F.col("file_time") < F.lit(as_of).cast("timestamp_ntz")
    )
    state = curate.curated_state(curate.check(landed, S.ORDERS), S.ORDERS)
    return state.select(*S.ORDERS.names)


# -- dimensions, change feeds, history ---------------------------------------


def _dim_load(spark: SparkSession, root: str, spec: S.EntitySpec, day: str) -> DataFrame:
    landed = read_feed(spark, root, spec).filter(F.to_date("file_time") == F.lit(day).cast("date"))
    state = curate.curated_state(curate.check(landed, spec), spec)
    now = timeline.next_midnight(F.lit(day).cast("date"))
    rows = state.select(
        *spec.names,
        now.alias("added_timestamp"),
        now.alias("updated_timestamp"),
        F.lit("Y").alias("active_flag"),
    )
    keyed = assign_keys(rows, [F.col(k) for k in spec.key], spec.dim_key)
    return keyed.select(spec.dim_key, *spec.names, *S.DIM_AUDIT)


def customers_dim_load(spark: SparkSession, root: str) -> DataFrame:
    """Customer dimension first loaded from the initial bulk files."""
    return _dim_load(spark, root, S.CUSTOMERS, INITIAL_LOAD_DAY)


def products_dim_load(spark: SparkSession, root: str) -> DataFrame:
    """Product dimension first loaded from the initial bulk files."""
    return _dim_load(spark, root, S.PRODUCTS, INITIAL_LOAD_DAY)


def customers_dim_sync(spark: SparkSession, root: str) -> DataFrame:
    """Customer dimension after every daily change set has been applied."""
    return dimension(spark, root, S.CUSTOMERS)


def products_dim_sync(spark: SparkSession, root: str) -> DataFrame:
    """Product dimension after every daily change set has been applied."""
    return dimension(spark, root, S.PRODUCTS)


# Moment at which the audit views of the dimensions are rebuilt.
CUSTOMERS_DIM_AS_OF = "2022-07-01 00:00:00"


def dimension_as_of(spark: SparkSession, root: str, spec: S.EntitySpec, as_of: str) -> DataFrame:
    """A dimension as it stood at ``as_of``: only daily batches applied before it count."""
    applied = changes(spark, root, spec).filter(
        timeline.next_midnight(F.col("day")) <= F.lit(as_of).cast("timestamp_ntz")
    )
    return timeline.dimension_state(applied, spec)


def customers_dim_as_of(spark: SparkSession, root: str, as_of: str = CUSTOMERS_DIM_AS_OF) -> DataFrame:
    """The customer dimension as it stood at ``as_of``, for audits of facts built then."""
    return dimension_as_of(spark, root, S.CUSTOMERS, as_of)


def products_dim_as_of(spark: SparkSession, root: str, as_of: str = CUSTOMERS_DIM_AS_OF) -> DataFrame:
    """The product dimension as it stood at ``as_of``, for audits of facts built then."""
    return dimension_as_of(spark, root, S.PRODUCTS, as_of)


def customer_change_feed(spark: SparkSession, root: str) -> DataFrame:
    """Net daily changes of the curated customers, as tagged change rows."""
    return timeline.change_feed(changes(spark, root, S.CUSTOMERS), S.CUSTOMERS)


def product_change_feed(spark: SparkSession, root: str) -> DataFrame:
    """Net daily changes of the curated products, as tagged change rows."""
    return timeline.change_feed(changes(spark, root, S.PRODUCTS), S.PRODUCTS)


def customer_history(spark: SparkSession, root: str) -> DataFrame:
    """Versions of each customer with validity intervals."""
    return timeline.history(changes(spark, root, S.CUSTOMERS), S.CUSTOMERS)


def product_history(spark: SparkSession, root: str) -> DataFrame:
    """Versions of each product with validity intervals."""
    return timeline.history(changes(spark, root, S.PRODUCTS), S.PRODUCTS)


# -- facts ----------------------------------------------------------------------


def orders_fact_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Monthly orders fact recomputed from all curated order lines."""
    return facts.monthly_orders(curated_lines(spark, root))


def customer_sales_fact_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Per-customer lines, spend and purchase frequency, by dimension key."""
    return facts.customer_sales(curated_lines(spark, root), dimension(spark, root, S.CUSTOMERS))


def product_sales_fact_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Per-product sales and mean quantity, by dimension key."""
    return facts.product_sales(curated_lines(spark, root), dimension(spark, root, S.PRODUCTS))
