"""Erasing removed customers' personal data from every stored table of a warehouse."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.operators.timeline import next_midnight
from salesmart.stored import StoredWarehouse

#: What personal columns hold afterwards.
ERASED = {"customer_email": "erased", "customer_name": "erased", "city": None, "state": None, "postal_code": None}


def privacy_requests(removals: DataFrame) -> DataFrame:
    """Customers removed on a privacy request, with the midnight after their last one."""
    asked = (F.col("entity") == "customer") & (F.lower(F.trim("reason")) == "privacy request")
    return removals.filter(asked).groupBy(F.col("business_key").alias("customer_id")).agg(next_midnight(F.to_date(F.max("removed_at"))).alias("erase_until"))


def blank(rows: DataFrame, requests: DataFrame, concerned: Column) -> DataFrame:
    """Rows with the personal columns erased where their customer asked for it and ``concerned`` holds."""
    marked = rows.join(requests, "customer_id", "left").withColumn("_erase", F.coalesce(F.col("erase_until").isNotNull() & concerned, F.lit(False)))
    values = {c: F.when(F.col("_erase"), F.lit(v).cast(rows.schema[c].dataType)).otherwise(F.col(c)) for c, v in ERASED.items()}
    return marked.withColumns(values).select(*rows.columns)


def erase_customers(warehouse: StoredWarehouse, requests: DataFrame) -> list[str]:
    """Erase what was known of customers up to their request; data of those who returned later stay.

    Landed and quarantined records, the curated table, the dimension and the
    history are stored anew without earlier states, and become valid
    together. Then their old folders are deleted. Returns the old folders
    that an earlier run wrote, which are left to whoever keeps the storage.
    Temporary checkpoint files go with ``spark.cleaner.referenceTracking.cleanCheckpoints``.
    """
    tables = warehouse.tables
    landed = F.col("file_time") < F.col("erase_until")
    history = tables.rows("customers_history")
    # A dimension member keeps its values when it returns, until an update: a version that follows on the last without a gap.
    before = F.lag("valid_to").over(Window.partitionBy("customer_id").orderBy("version"))
    updates = history.withColumn("_update", before == F.col("valid_from")).join(requests, "customer_id")
    updated = updates.filter("_update and valid_from > erase_until").select("customer_id").distinct()
    anew = {
        "landing_customers": blank(tables.rows("landing_customers"), requests, landed),
        "quarantine_customers": blank(tables.rows("quarantine_customers"), requests, landed),
        # A removal deletes the curated row, so a customer who still has one returned later.
        "curated_customers": tables.rows("curated_customers"),
        "customers_dim": blank(tables.rows("customers_dim"), requests.join(updated, "customer_id", "left_anti"), F.lit(True)),
        "customers_history": blank(history, requests, F.col("valid_from") <= F.col("erase_until")),
    }
    old, versions = [], []
    for name, rows in anew.items():
        version = tables.versions[name]
        if version.folders:
            folder = tables.current_folder(name, rows) if name in tables.keys else tables.write(name, rows)
            versions.append(replace(version, folders=(folder,)))
            old += version.folders
    tables.commit(tables.until, versions)
    if tables.versions["landing_customers"].folders:
        warehouse.feeds["customers"] = tables.rows("landing_customers")
    return tables.discard(old)
