"""What became of landed order records, and how reported months moved as they arrived."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart import specs as S
from salesmart.functions import convert as C
from salesmart.operators.curate import ARRIVAL, latest_valid


def restatements(checked: DataFrame) -> DataFrame:
    """Changes of each purchase month's totals by landing month, with the totals they lead to.

    Each line's last version of a landing month replaces its version of the
    month before: the old values leave their purchase month and the new ones
    enter theirs. Only these signed changes are added up; no month is ever
    computed whole. Landing months that change none of a month's totals give
    no row, so repeated records restate nothing.
    """
    spec = S.ORDERS
    key = list(spec.key)
    landing = F.to_date(F.trunc("file_time", "month"))
    versions = latest_valid(checked.withColumn("landing_month", landing), spec, by=("landing_month",))
    values = F.struct(
        C.month_start("purchase_date").alias("purchase_month"),
        F.coalesce("sales", F.lit(0)).alias("sales"),
        F.coalesce("profit", F.lit(0)).alias("profit"),
    )
    # At most one row for each line and calendar month.
    by_month = Window.partitionBy(*key).orderBy("landing_month")
    moves = versions.select(*key, "landing_month", values.alias("new")).withColumn("old", F.lag("new").over(by_month))
    moves = moves.filter(~F.col("old").eqNullSafe(F.col("new")))

    def side(image: str, sign: int) -> DataFrame:
        return moves.filter(F.col(image).isNotNull()).select(
            f"{image}.purchase_month",
            "landing_month",
            F.lit(sign).alias("lines"),
            *[(F.col(f"{image}.{c}") * sign).cast("decimal(20,2)").alias(c) for c in ("sales", "profit")],
        )

    changes = side("new", 1).unionByName(side("old", -1)).groupBy("purchase_month", "landing_month").agg(
        F.sum("lines").cast("long").alias("line_change"),
        *[F.sum(c).cast("decimal(20,2)").alias(f"{c}_change") for c in ("sales", "profit")],
    )
    changes = changes.filter("line_change != 0 or sales_change != 0 or profit_change != 0")
    so_far = Window.partitionBy("purchase_month").orderBy("landing_month")
    return changes.select(
        "purchase_month",
        "landing_month",
        F.sum("line_change").over(so_far).alias("total_lines"),
        F.sum("sales_change").over(so_far).cast("decimal(20,2)").alias("total_sales"),
        F.sum("profit_change").over(so_far).cast("decimal(20,2)").alias("total_profit"),
        "line_change",
        "sales_change",
        "profit_change",
    )


def record_fates(checked: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """One row for each landed order record: rejected, superseded (and by what) or current (and in which facts).

    ``customers`` and ``products`` hold the ids of all dimension members.
    Versions of a line are chained within each landing day, and the days by
    their first records, so that a line that lands very often is spread over
    as many tasks as it has days.
    """
    key = list(S.ORDERS.key)
    # Reloaded files repeat whole rows, so grouping by the record's place counts its copies.
    columns = [*key, "customer_id", "file_time", "_valid"]
    records = checked.groupBy("source_file", "source_row", *columns).agg(F.count(F.lit(1)).alias("copies"))
    records = records.withColumn("arrival", F.struct(*ARRIVAL)).withColumn("day", F.to_date("file_time"))
    valid = records.filter("_valid")
    days = valid.groupBy(*key, "day").agg(F.min("arrival").alias("first"))
    days = days.withColumn("next_day", F.lead("first").over(Window.partitionBy(*key).orderBy("day"))).drop("first")
    in_day = Window.partitionBy(*key, "day").orderBy("arrival")
    chained = valid.withColumn("next", F.lead("arrival").over(in_day)).join(days, [*key, "day"])
    chained = chained.withColumn("next", F.coalesce("next", "next_day"))
    current = chained.filter("next is null")
    for ids, name, flag in ((customers, "customer_id", "in_customer_fact"), (products, "product_id", "in_product_fact")):
        current = current.join(ids.select(name).distinct().withColumn(flag, F.lit(True)), name, "left")

    def shown(rows: DataFrame, fate: str) -> DataFrame:
        after = F.col("next") if "next" in rows.columns else F.lit(None).cast("struct<source_file: string, source_row: bigint>")
        flags = [F.coalesce(f, F.lit(False)) if f in rows.columns else F.lit(False) for f in ("in_customer_fact", "in_product_fact")]
        return rows.select(
            "source_file",
            "source_row",
            *key,
            "copies",
            F.lit(fate).alias("fate"),
            after["source_file"].alias("next_file"),
            after["source_row"].alias("next_row"),
            flags[0].alias("in_customer_fact"),
            flags[1].alias("in_product_fact"),
        )

    superseded = shown(chained.filter("next is not null"), "superseded")
    return shown(records.filter("not _valid"), "rejected").unionByName(superseded).unionByName(shown(current, "current"))
