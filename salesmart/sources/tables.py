"""Reading the warehouse's Parquet tables with declared column lists.

Selecting the needed columns right at the scan lets Catalyst prune the
Parquet read schema and push filters into the reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salesmart.specs import LINEAGE, EntitySpec

FEEDS = {"customers": "customer_feed", "products": "product_feed", "orders": "order_feed"}


def read_table(spark: SparkSession, root: str, name: str, columns=None) -> DataFrame:
    """Read ``<root>/<name>.parquet``, optionally keeping only ``columns``."""
    df = spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")
    return df.select(*columns) if columns else df


def spread(df: DataFrame, by: list[str]) -> DataFrame:
    """Hash-spread a scan that yields far fewer partitions than there are cores.

    A landed table written as one file with one row group is scanned by a
    single task, which would then type and validate every record alone. On
    inputs that already split into enough partitions this is a no-op, so it
    adds no shuffle at scale.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() * 2 <= cores:
        return df.repartition(cores, *by)
    return df


def read_feed(spark: SparkSession, root: str, spec: EntitySpec) -> DataFrame:
    """The landed text records of an entity with their lineage columns."""
    df = read_table(spark, root, FEEDS[spec.entity], [*spec.names, *LINEAGE])
    return spread(df, ["source_file", "source_row"])


def read_removals(spark: SparkSession, root: str, spec: EntitySpec) -> DataFrame:
    """Outside deletions of one entity: business key and removal time."""
    df = read_table(spark, root, "key_removals", ["entity", "business_key", "removed_at"])
    return df.filter(df.entity == spec.removal_entity).select("business_key", "removed_at")
