"""Per-customer ordered sequences that stay parallel for very large buyers.

A window partitioned by customer puts each customer's lines into one task;
a wholesale account holding a large share of all lines would then sort that
share alone. These operators split each customer's sequence into chunks by
purchase day (the day is a prefix of the ordering, so chunks are ordered),
work inside each (customer, day) chunk, and stitch chunks together with a
small per-chunk summary whose per-customer size is bounded by the calendar.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.functions import convert as C

ORDER = ("purchase_date", "order_id", "product_id")


def _chunked(lines: DataFrame) -> DataFrame:
    return lines.withColumn("_chunk", F.to_date("purchase_date"))


def purchase_gaps(lines: DataFrame) -> DataFrame:
    """Each line's previous purchase by the same customer and the gap in days.

    Order within a customer: purchase_date ascending with NULL dates last,
    then order_id, product_id. NULL customer_id forms one group.
    """
    rows = _chunked(lines.select("order_id", "product_id", "customer_id", "purchase_date"))
    in_chunk = Window.partitionBy("customer_id", "_chunk").orderBy(*ORDER)
    rows = rows.withColumn("_lag", F.lag("purchase_date").over(in_chunk)).withColumn(
        "_first", F.row_number().over(in_chunk) == 1
    )
    # Last purchase of each dated chunk, and of the chunk before it.
    chunks = (
        rows.filter(F.col("_chunk").isNotNull())
        .groupBy("customer_id", "_chunk")
        .agg(F.max("purchase_date").alias("_chunk_last"))
    )
    by_chunk = Window.partitionBy("customer_id").orderBy("_chunk")
    chunks = chunks.select(
        F.col("customer_id").alias("_c"),
        F.col("_chunk").alias("_k"),
        F.lag("_chunk_last").over(by_chunk).alias("_before"),
        F.when(F.lead("_chunk").over(by_chunk).isNull(), F.col("_chunk_last")).alias("_overall_last"),
    )
    dated = rows.filter(F.col("_chunk").isNotNull())
    dated = dated.join(
        chunks, dated["customer_id"].eqNullSafe(chunks["_c"]) & (dated["_chunk"] == chunks["_k"]), "left"
    ).select(
        "order_id",
        "product_id",
        "customer_id",
        "purchase_date",
        F.when(F.col("_first"), F.col("_before")).otherwise(F.col("_lag")).alias("previous_purchase"),
    )
    # Undated lines follow all dated ones: the first takes the last dated
    # purchase, the rest follow an undated line.
    last_dated = chunks.filter(F.col("_overall_last").isNotNull()).select("_c", "_overall_last")
    undated = rows.filter(F.col("_chunk").isNull())
    undated = undated.join(last_dated, undated["customer_id"].eqNullSafe(last_dated["_c"]), "left").select(
        "order_id",
        "product_id",
        "customer_id",
        "purchase_date",
        F.when(F.col("_first"), F.col("_overall_last")).alias("previous_purchase"),
    )
    both = dated.unionByName(undated)
    return both.withColumn(
        "gap_days", C.midnights_between("previous_purchase", "purchase_date").cast("int")
    )


def running_spend(lines: DataFrame) -> DataFrame:
    """Cumulative spend per customer after every line, in purchase order.

    NULL customer_id lines are ignored; NULL sales count as 0.
    """
    rows = _chunked(
        lines.filter(F.col("customer_id").isNotNull()).select(
            "customer_id", "order_id", "product_id", "purchase_date",
            F.coalesce(F.col("sales"), F.lit(0)).cast("decimal(20,2)").alias("_amount"),
        )
    )
    in_chunk = (
        Window.partitionBy("customer_id", "_chunk")
        .orderBy(*ORDER)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    rows = rows.withColumn("_run", F.sum("_amount").over(in_chunk)).withColumn(
        "_pos", F.row_number().over(Window.partitionBy("customer_id", "_chunk").orderBy(*ORDER))
    )
    chunks = rows.groupBy("customer_id", "_chunk").agg(
        F.sum("_amount").alias("_total"), F.count(F.lit(1)).alias("_lines")
    )
    earlier = (
        Window.partitionBy("customer_id")
        .orderBy(F.col("_chunk").asc_nulls_last())
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    chunks = chunks.select(
        F.col("customer_id").alias("_c"),
        F.col("_chunk").alias("_k"),
        F.coalesce(F.sum("_total").over(earlier), F.lit(0)).alias("_spend_before"),
        F.coalesce(F.sum("_lines").over(earlier), F.lit(0)).alias("_lines_before"),
    )
    joined = rows.join(
        chunks, (rows["customer_id"] == chunks["_c"]) & rows["_chunk"].eqNullSafe(chunks["_k"])
    )
    return joined.select(
        "customer_id",
        (F.col("_lines_before") + F.col("_pos")).cast("bigint").alias("line_number"),
        "order_id",
        "product_id",
        (F.col("_spend_before") + F.col("_run")).cast("decimal(20,2)").alias("running_spend"),
    )
