"""Analytic reports over curated order lines, dimensions and histories.

Every report is a grouped aggregation (combined map-side), an equi-join of
aggregated or dimension-sized inputs, or a window over an already
aggregated table whose size is bounded by months or catalog entries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.functions import convert as C
from salesmart.operators.keys import rank_by
from salesmart.session import checkpoint_dir

# Reference moment for recency scoring.
RFM_REFERENCE = "2025-01-01 00:00:00"


def _timestampdiff_micros(start: str, end: str):
    """Microseconds from column ``start`` to column ``end`` (zoneless)."""
    return F.expr(f"timestampdiff(MICROSECOND, `{start}`, `{end}`)")


def _hours_between(start: str, end: str):
    return _timestampdiff_micros(start, end).cast("double") / 3.6e9


def monthly_sales_by_category(lines: DataFrame, products_dim: DataFrame) -> DataFrame:
    # Pre-aggregate per (month, product) so the dimension join sees one row
    # per product and month, then roll up to categories.
    per_product = lines.groupBy(C.month_start("purchase_date").alias("purchase_month"), "product_id").agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum("sales").alias("_sales"),
        F.sum("quantity").alias("_qty"),
        F.sum("profit").alias("_profit"),
    )
    joined = per_product.join(products_dim.select("product_id", "category"), "product_id")
    return joined.groupBy("purchase_month", "category").agg(
        F.sum("_n").alias("line_count"),
        F.sum("_sales").cast("decimal(20,2)").alias("total_sales"),
        F.sum("_qty").cast("bigint").alias("total_quantity"),
        F.sum("_profit").cast("decimal(20,2)").alias("total_profit"),
    )


def sales_by_region_segment(lines: DataFrame, customers_dim: DataFrame) -> DataFrame:
    # One row per customer_id before the join; each maps to one dimension
    # row, so buyers is a plain count afterwards.
    per_customer = lines.filter(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("sales").alias("_sales")
    )
    dim = customers_dim.select("customer_id", "customer_dim_key", "region", "segment")
    joined = per_customer.join(dim, "customer_id")
    return joined.groupBy("region", "segment").agg(
        F.count(F.lit(1)).alias("buyers"),
        F.sum("_n").alias("line_count"),
        F.sum("_sales").cast("decimal(20,2)").alias("total_sales"),
    )


def customer_cohort_retention(lines: DataFrame) -> DataFrame:
    active = (
        lines.filter(F.col("customer_id").isNotNull() & F.col("purchase_date").isNotNull())
        .select("customer_id", C.month_start("purchase_date").alias("month"))
        .distinct()
    )
    # At most one row per customer and calendar month.
    per_customer = Window.partitionBy("customer_id")
    active = active.withColumn("cohort_month", F.min("month").over(per_customer))
    active = active.withColumn(
        "months_since", F.months_between("month", "cohort_month").cast("int")
    )
    sizes = active.filter(F.col("months_since") == 0).groupBy("cohort_month").agg(
        F.count(F.lit(1)).alias("cohort_size")
    )
    counts = active.groupBy("cohort_month", "months_since").agg(
        F.count(F.lit(1)).alias("active_customers")
    )
    return counts.join(sizes, "cohort_month").select(
        "cohort_month",
        "months_since",
        "active_customers",
        "cohort_size",
        (F.col("active_customers") / F.col("cohort_size")).cast("double").alias("retention"),
    )


def rfm_scores(lines: DataFrame, reference: str = RFM_REFERENCE) -> DataFrame:
    buyers = (
        lines.filter(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.max("purchase_date").alias("_last"),
            F.countDistinct("order_id").alias("frequency"),
            F.coalesce(F.sum("sales"), F.lit(0)).cast("decimal(20,2)").alias("monetary"),
        )
        .filter(F.col("_last").isNotNull())
    )
    ref = F.lit(reference).cast("timestamp_ntz")
    buyers = buyers.withColumn("recency_days", C.midnights_between("_last", ref).cast("int")).drop("_last")
    # One stored copy of the buyer table feeds the count and all three ranks.
    checkpoint_dir(buyers.sparkSession)
    buyers = buyers.checkpoint(eager=True)
    n = buyers.count()

    def score(rank_col: str):
        return (F.lit(1) + F.floor(F.lit(5) * (F.col(rank_col) - 1) / F.lit(max(n, 1)))).cast("int")

    scored = rank_by(buyers, "recency_days", "_r", descending=True)
    scored = rank_by(scored, "frequency", "_f")
    scored = rank_by(scored, "monetary", "_m")
    return scored.select(
        "customer_id",
        "recency_days",
        "frequency",
        "monetary",
        score("_r").alias("r_score"),
        score("_f").alias("f_score"),
        score("_m").alias("m_score"),
    )


def delivery_lead_time_by_ship_mode(lines: DataFrame) -> DataFrame:
    timed = lines.filter(F.col("purchase_date").isNotNull() & F.col("delivered_date").isNotNull())
    timed = timed.select(
        "ship_mode",
        F.year("purchase_date").cast("int").alias("purchase_year"),
        _hours_between("purchase_date", "delivered_date").alias("_h"),
    )
    return timed.groupBy("ship_mode", "purchase_year").agg(
        F.count(F.lit(1)).alias("lines"),
        F.avg("_h").alias("mean_hours"),
        F.max("_h").alias("max_hours"),
        F.avg(F.when(F.col("_h") > 168, 1.0).otherwise(0.0)).alias("late_share"),
    )


def top_products_per_month(lines: DataFrame, k: int = 10) -> DataFrame:
    sold = lines.filter(F.col("purchase_date").isNotNull() & F.col("sales").isNotNull())
    totals = sold.groupBy(C.month_start("purchase_date").alias("purchase_month"), "product_id").agg(
        F.sum("sales").cast("decimal(20,2)").alias("total_sales")
    )
    # One row per product sold in the month: bounded by the catalog.
    best = Window.partitionBy("purchase_month").orderBy(F.col("total_sales").desc(), "product_id")
    ranked = totals.withColumn("rank", F.row_number().over(best).cast("int"))
    return ranked.filter(F.col("rank") <= k).select("purchase_month", "rank", "product_id", "total_sales")


def top_customers_by_spend(lines: DataFrame, k: int = 100) -> DataFrame:
    counted = lines.filter(F.col("customer_id").isNotNull() & F.col("sales").isNotNull())
    spend = counted.groupBy("customer_id").agg(F.sum("sales").cast("decimal(20,2)").alias("spend"))
    total = counted.agg(F.sum("sales")).first()[0]
    # orderBy + limit plans a distributed top-k; only k rows reach one task.
    top = spend.orderBy(F.col("spend").desc(), "customer_id").limit(k)
    ranked = top.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.col("spend").desc(), "customer_id")).cast("int")
    )
    share = F.col("spend").cast("double") / F.lit(float(total) if total else None)
    return ranked.select("rank", "customer_id", "spend", share.cast("double").alias("share"))


def discount_band_profitability(lines: DataFrame, products_dim: DataFrame) -> DataFrame:
    per_product = lines.groupBy("discount", "product_id").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("sales").alias("_sales"), F.sum("profit").alias("_profit")
    )
    joined = per_product.join(products_dim.select("product_id", "category"), "product_id")
    grouped = joined.groupBy("discount", "category").agg(
        F.sum("_n").alias("lines"),
        F.sum("_sales").cast("decimal(20,2)").alias("total_sales"),
        F.sum("_profit").cast("decimal(20,2)").alias("total_profit"),
    )
    margin = F.when(
        F.col("total_sales").isNotNull() & (F.col("total_sales") != 0),
        F.col("total_profit").cast("double") / F.col("total_sales").cast("double"),
    )
    return grouped.withColumn("margin", margin)


def monthly_growth_yoy(orders_fact: DataFrame) -> DataFrame:
    current = orders_fact.filter(F.col("order_year").isNotNull()).select(
        "order_year", "order_month", "total_sales"
    )
    prior = current.select(
        (F.col("order_year") + 1).alias("order_year"),
        "order_month",
        F.col("total_sales").alias("prior_sales"),
    )
    joined = current.join(prior, ["order_year", "order_month"], "left")
    growth = F.when(
        F.col("prior_sales").isNotNull() & (F.col("prior_sales") != 0),
        (F.col("total_sales") - F.col("prior_sales")).cast("double") / F.col("prior_sales").cast("double"),
    )
    return joined.select("order_year", "order_month", "total_sales", "prior_sales", growth.alias("growth"))


def order_baskets(lines: DataFrame) -> DataFrame:
    return lines.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.sum("quantity").cast("bigint").alias("item_count"),
        F.sum("sales").cast("decimal(20,2)").alias("order_value"),
        F.sum("profit").cast("decimal(20,2)").alias("order_profit"),
        F.max("customer_id").alias("customer_id"),
        F.min("purchase_date").alias("first_purchase"),
    )


def sales_by_region_at_purchase(lines: DataFrame, history: DataFrame) -> DataFrame:
    """Sales per region as recorded when each line was bought.

    Lines meet the customer's versions through an equi-join on customer_id
    with the validity interval as a join condition; intervals of one key do
    not overlap, so each line keeps at most one version. Lines bought before
    the first version take the first version.
    """
    dated = lines.filter(F.col("customer_id").isNotNull() & F.col("purchase_date").isNotNull()).select(
        "customer_id", "purchase_date", "sales"
    )
    versions = history.select(
        F.col("customer_id").alias("_c"), "version", "valid_from", "valid_to", "region"
    )
    within = (
        (dated["customer_id"] == versions["_c"])
        & ((dated["purchase_date"] >= versions["valid_from"]) | (versions["version"] == 1))
        & (versions["valid_to"].isNull() | (dated["purchase_date"] < versions["valid_to"]))
    )
    joined = dated.join(versions, within, "left")
    return joined.groupBy(F.year("purchase_date").cast("int").alias("purchase_year"), "region").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.sum("sales").cast("decimal(20,2)").alias("total_sales"),
    )


def normalised_email(c):
    """Email with surrounding white space removed, lower-cased."""
    return F.lower(F.regexp_replace(c, r"(?U)^\s+|\s+$", ""))


def shared_email_customers(customers: DataFrame) -> DataFrame:
    keyed = customers.select(normalised_email(F.col("customer_email")).alias("email_key"), "customer_id")
    grouped = keyed.filter(F.col("email_key").isNotNull()).groupBy("email_key").agg(
        F.countDistinct("customer_id").alias("customers"),
        F.sort_array(F.collect_set("customer_id")).alias("customer_ids"),
    )
    return grouped.filter(F.col("customers") >= 2)


def customer_lifetime_summary(customers: DataFrame, lines: DataFrame) -> DataFrame:
    cancelled = F.lower(F.trim(F.col("order_status"))) == "cancelled"
    per_customer = lines.filter(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.min("purchase_date").alias("first_purchase"),
        F.max("purchase_date").alias("last_purchase"),
        F.countDistinct("order_id").alias("orders"),
        F.count(F.lit(1)).alias("lines"),
        F.sum("sales").cast("decimal(20,2)").alias("spend"),
        F.sum("profit").cast("decimal(20,2)").alias("profit"),
        F.count(F.when(cancelled, 1)).alias("cancelled_lines"),
    )
    joined = customers.select("customer_id").join(per_customer, "customer_id", "left")
    zero = F.lit(0).cast("bigint")
    return joined.select(
        "customer_id",
        "first_purchase",
        "last_purchase",
        F.coalesce("orders", zero).alias("orders"),
        F.coalesce("lines", zero).alias("lines"),
        "spend",
        "profit",
        F.coalesce("cancelled_lines", zero).alias("cancelled_lines"),
    )


def product_first_sale_lag(products: DataFrame, lines: DataFrame) -> DataFrame:
    first = lines.groupBy("product_id").agg(F.min("purchase_date").alias("first_sale"))
    catalogued = products.filter(F.col("date_added").isNotNull()).select("product_id", "date_added")
    joined = catalogued.join(first, "product_id", "left")
    return joined.select(
        "product_id",
        "date_added",
        "first_sale",
        F.datediff(F.to_date("first_sale"), F.col("date_added")).alias("lag_days"),
    )


def order_status_mix_by_month(lines: DataFrame) -> DataFrame:
    counts = lines.groupBy(
        C.month_start("purchase_date").alias("purchase_month"),
        F.lower(F.trim(F.col("order_status"))).alias("status"),
    ).agg(F.count(F.lit(1)).alias("lines"))
    # Months times statuses: a small table.
    month = Window.partitionBy("purchase_month")
    return counts.withColumn("share", (F.col("lines") / F.sum("lines").over(month)).cast("double"))


def orphan_order_lines(lines: DataFrame, customers_dim: DataFrame, products_dim: DataFrame) -> DataFrame:
    cust = customers_dim.select("customer_id")
    prod = products_dim.select("product_id")
    base = lines.select("order_id", "product_id", "customer_id", "sales")
    no_customer = base.join(cust, "customer_id", "left_anti").withColumn("side", F.lit("customer"))
    no_product = base.join(prod, "product_id", "left_anti").withColumn("side", F.lit("product"))
    cols = ["order_id", "product_id", "side", "customer_id", "sales"]
    return no_customer.select(*cols).unionByName(no_product.select(*cols))


def profit_outlier_lines(lines: DataFrame, products_dim: DataFrame, threshold: float = 4.0) -> DataFrame:
    joined = lines.filter(F.col("profit").isNotNull()).join(
        products_dim.select("product_id", "sub_category"), "product_id"
    ).select("order_id", "product_id", "sub_category", "profit")
    stats = joined.groupBy("sub_category").agg(
        F.avg(F.col("profit").cast("double")).alias("_mean"),
        F.stddev_pop(F.col("profit").cast("double")).alias("_sd"),
    )
    scored = joined.join(stats, joined["sub_category"].eqNullSafe(stats["sub_category"])).drop(
        stats["sub_category"]
    )
    z = (F.col("profit").cast("double") - F.col("_mean")) / F.col("_sd")
    return scored.filter((F.col("_sd") > 0) & (F.abs(z) > threshold)).select(
        "order_id", "product_id", "sub_category", "profit", z.alias("z")
    )


def late_arriving_lines(landed: DataFrame, threshold_days: int = 30) -> DataFrame:
    """Landed order rows that arrived more than ``threshold_days`` after purchase."""
    needed = landed.select("source_file", "source_row", "order_id", "product_id", "file_time", "purchase_date")
    once = needed.dropDuplicates(["source_file", "source_row"])
    parsed = once.select(
        "source_file", "source_row", "order_id", "product_id", "file_time",
        C.parse_timestamp("purchase_date").alias("_p"),
    ).filter(F.col("_p").isNotNull())
    micros = _timestampdiff_micros("_p", "file_time")
    late = parsed.filter(micros > F.lit(threshold_days * 86_400_000_000))
    return late.select(
        "source_file",
        "source_row",
        "order_id",
        "product_id",
        C.month_start("_p").alias("purchase_month"),
        F.floor(micros / F.lit(86_400_000_000)).cast("bigint").alias("lag_days"),
    )


def exact_ranks(df: DataFrame, group: str, value: str, targets: dict, bucket_width: float) -> DataFrame:
    """Exact value at given 1-based ranks of ``value`` within each ``group``.

    ``targets`` maps an output name to a Column of the group row count ``n``
    giving the wanted rank. The result also carries ``n`` and ``max_value``. Pass one counts rows per (group, bucket of
    ``bucket_width``) -- a table bounded by the value range, not by the rows --
    and a running sum over it finds the bucket holding each wanted rank and
    the rank inside it. Pass two sorts only the rows of those buckets. No
    global sort and no group ever has to fit in one task; only one bucket
    per wanted rank does.
    """
    bucketed = df.select(group, value, F.floor(F.col(value) / bucket_width).alias("_b"))
    hist = bucketed.groupBy(group, "_b").agg(F.count(F.lit(1)).alias("_c"), F.max(value).alias("_top"))
    per_group = Window.partitionBy(group)
    upto = Window.partitionBy(group).orderBy("_b").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    hist = (
        hist.withColumn("n", F.sum("_c").over(per_group))
        .withColumn("max_value", F.max("_top").over(per_group))
        .withColumn("_upto", F.sum("_c").over(upto))
    )
    wanted = []
    for name, rank in targets.items():
        hit = hist.withColumn("_rank", rank).filter(
            (F.col("_upto") >= F.col("_rank")) & (F.col("_upto") - F.col("_c") < F.col("_rank"))
        )
        wanted.append(
            hit.select(
                group, "_b", "n", "max_value", F.lit(name).alias("_name"),
                (F.col("_rank") - (F.col("_upto") - F.col("_c"))).alias("_j"),
            )
        )
    picks = wanted[0]
    for w in wanted[1:]:
        picks = picks.unionByName(w)
    rows = bucketed.join(picks.select(group, "_b").distinct(), [group, "_b"], "left_semi")
    in_bucket = Window.partitionBy(group, "_b").orderBy(value)
    ranked = rows.withColumn("_j", F.row_number().over(in_bucket))
    found = ranked.join(picks, [group, "_b", "_j"]).groupBy(group, "n", "max_value")
    return found.pivot("_name", list(targets)).agg(F.first(value))


def landing_latency_by_month(landed: DataFrame) -> DataFrame:
    """Rows, lower median, 99th percentile and maximum landing lag per month.

    Percentiles are exact (the values at positions ceil(n / 2) and
    ceil(99 n / 100)), found by ``exact_ranks`` without sorting whole months;
    the maximum comes from the same bucket histogram.
    """
    # Copies share (source_file, source_row); keep only the columns needed.
    needed = landed.select("source_file", "source_row", "file_time", "purchase_date")
    once = needed.dropDuplicates(["source_file", "source_row"])
    parsed = once.select(
        "file_time", C.parse_timestamp("purchase_date").alias("_p")
    ).select(
        C.month_start("file_time").alias("landing_month"),
        _hours_between("_p", "file_time").alias("lag_hours"),
    ).filter(F.col("lag_hours").isNotNull())
    targets = {
        "median_hours": F.expr("(n + 1) div 2"),
        "p99_hours": F.expr("(n * 99 + 99) div 100"),
    }
    # One-minute buckets.
    picked = exact_ranks(parsed, "landing_month", "lag_hours", targets, 1.0 / 60)
    return picked.select(
        "landing_month", F.col("n").alias("rows"), "median_hours", "p99_hours", F.col("max_value").alias("max_hours")
    )
