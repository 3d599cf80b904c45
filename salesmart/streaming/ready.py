"""Order lines released once their customer and product are both known.

Lines, customers and products arrive as streams, in any order and at any
distance. Each micro-batch updates stored tables: when each customer and
product first landed, every line's latest version, and the released lines. A
batch touches only lines that it brings or whose customer or product it
brings. No watermark: a line waits as long as it takes.

All tables of a batch become valid by one commit record that also holds the
batch's number, so a batch repeated after a stop is either new or known.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from salesmart import specs as S
from salesmart.commits import Tables, Version
from salesmart.operators import curate
from salesmart.operators.merge import ARRIVAL_COL, latest_in_batch

KEYS = {
    "known_customers": ("customer_id",),
    "known_products": ("product_id",),
    "latest_lines": S.ORDERS.key,
    "released_lines": S.ORDERS.key,
}
ARRIVAL_TYPE = "struct<file_time: timestamp_ntz, source_row: bigint, source_file: string>"
SCHEMAS = {
    "known_customers": "customer_id string, first_at timestamp_ntz",
    "known_products": "product_id string, first_at timestamp_ntz",
    "latest_lines": f"order_id string, product_id string, customer_id string, sales decimal(7,2), {ARRIVAL_COL} {ARRIVAL_TYPE}",
    "released_lines": "order_id string, product_id string, customer_id string, sales decimal(7,2), line_at timestamp_ntz, ready_at timestamp_ntz, held boolean",
}
#: The entry of the commit record whose row count is the number of batches taken in.
BATCHES = "batches"


def ready_tables(spark: SparkSession, root: str) -> Tables:
    return Tables(spark, root, KEYS, SCHEMAS)


def _put(tables: Tables, versions: dict[str, Version], name: str, touched: DataFrame, state: DataFrame, newer=None) -> DataFrame | None:
    """Give the ``touched`` keys of a table their ``state`` (a key without one goes); returns the stored changes, if any.

    With ``newer``, a condition on ``old`` and ``new``, other rows stay as they are.
    """
    key = list(KEYS[name])
    held = tables.rows(name).join(touched, key, "left_semi")

    def image(rows: DataFrame, side: str) -> DataFrame:
        return rows.select(*key, F.struct(*[c for c in rows.columns if c not in key]).alias(side))

    changes = image(held, "old").join(image(state, "new"), key, "full_outer").filter(~F.col("old").eqNullSafe(F.col("new")))
    if newer is not None:
        changes = changes.filter(F.col("old").isNull() | newer)
    folder = tables.write(name, changes)
    stored = tables.changes(folder)
    if stored.isEmpty():
        return None
    versions[name] = Version(name, (*tables.versions[name].folders, folder))
    return stored


def take_batch(tables: Tables, landed: dict[str, DataFrame], batch_id: int) -> None:
    """Merge one batch of landed records of each entity and release what is ready."""
    if tables.versions.get(BATCHES, Version(BATCHES)).rows > batch_id:
        return
    versions: dict[str, Version] = {}
    touched = []
    for spec, name in ((S.CUSTOMERS, "known_customers"), (S.PRODUCTS, "known_products")):
        checked = curate.check(landed[spec.entity], spec).filter("_valid")
        first = checked.groupBy(*spec.key).agg(F.min("file_time").alias("first_at"))
        changed = _put(tables, versions, name, first.select(*spec.key), first, F.col("new.first_at") < F.col("old.first_at"))
        if changed is not None:
            touched.append((changed.select(*spec.key), spec.key[0]))
    lines = latest_in_batch(curate.check(landed["orders"], S.ORDERS), S.ORDERS)
    lines = lines.select(*tables.spark.createDataFrame([], SCHEMAS["latest_lines"]).columns)
    newer = F.col(f"new.{ARRIVAL_COL}") > F.col(f"old.{ARRIVAL_COL}")
    changed = _put(tables, versions, "latest_lines", lines.select(*S.ORDERS.key), lines, newer)

    ahead = tables.with_versions(versions)
    lines = ahead.rows("latest_lines")
    keys = [lines.join(ids, column, "left_semi").select(*S.ORDERS.key) for ids, column in touched]
    if changed is not None:
        keys.append(changed.select(*S.ORDERS.key))
    if keys:
        again = reduce(DataFrame.unionByName, keys).distinct()
        since = {name: ahead.rows(name).withColumnRenamed("first_at", name) for name in ("known_customers", "known_products")}
        ready = lines.join(again, list(S.ORDERS.key), "left_semi")
        ready = ready.join(since["known_customers"], "customer_id").join(since["known_products"], "product_id")
        line_at = F.col(f"{ARRIVAL_COL}.file_time")
        ready = ready.select(
            *S.ORDERS.key, "customer_id", "sales", line_at.alias("line_at"), F.greatest(line_at, *since).alias("ready_at")
        ).withColumn("held", F.col("ready_at") > F.col("line_at"))
        _put(tables, versions, "released_lines", again, ready)
    tables.commit(dt.date.today(), [*versions.values(), Version(BATCHES, rows=batch_id + 1)])
    tables.compact()


def release_lines(
    spark: SparkSession, feeds: dict[str, DataFrame], root: str, checkpoint: str, available_now: bool = True, interval: str = "1 minute"
) -> StreamingQuery:
    """Keep ``released_lines`` under ``root`` current from streams of landed order, customer and product records."""
    columns = sorted({c for spec in S.SPECS.values() for c in spec.names})
    streams = [
        feed.select(
            F.lit(entity).alias("entity"),
            *[(F.col(c) if c in S.SPECS[entity].names else F.lit(None).cast("string")).alias(c) for c in columns],
            *S.LINEAGE,
        )
        for entity, feed in feeds.items()
    ]

    def merge(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        take_batch(ready_tables(batch.sparkSession, root), {e: batch.filter(F.col("entity") == e) for e in S.SPECS}, batch_id)
        batch.unpersist()

    writer = reduce(DataFrame.unionByName, streams).writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)).start()
