"""Dense surrogate keys and ranks without funnelling rows through one task.

A global ``row_number()`` over an unpartitioned window moves every row into a
single partition. Instead, rows are range-partitioned on the ordering
columns, sorted inside each range and numbered locally; a tiny per-range
count table (one row per partition) supplies each range's offset.

Range boundaries come from a sample whose seed depends on the plan
instance, so two separately planned reads of the same ranged rows may see
different ranges. The ranged rows, with their range id and position, are
therefore checkpointed once and both the counts and the numbering read that
copy. The input is checkpointed first as well, so the range sample and the
shuffle read a stored copy instead of computing the input twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.session import checkpoint_dir

#: Rows of one range. Fewer rows than this are numbered in a single sorted partition.
RANGE_ROWS = 100_000


def _pinned(df: DataFrame) -> DataFrame:
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def _ranged(df: DataFrame, order_by: list, partitions: int | None) -> DataFrame:
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    part = F.spark_partition_id().cast("long")
    ranged = (
        df.repartitionByRange(n, *order_by)
        .sortWithinPartitions(*order_by)
        .withColumn("_part", part)
        # monotonically_increasing_id holds the partition id in its upper 31
        # bits and the row's position in the (sorted) partition in the rest.
        .withColumn("_pos", F.monotonically_increasing_id() - F.shiftleft(part, 33))
    )
    return _pinned(ranged)


def _offsets(ranged: DataFrame, weight=None) -> DataFrame:
    w = F.lit(1) if weight is None else F.col(weight)
    sizes = ranged.groupBy("_part").agg(F.sum(w).alias("_n"))
    # One row per partition, so an unpartitioned window is cheap here.
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    return sizes.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))


def assign_keys(
    df: DataFrame,
    order_by: list,
    name: str,
    start: int = 0,
    partitions: int | None = None,
) -> DataFrame:
    """Add ``name`` = start + 1, start + 2, ... in ``order_by`` order.

    ``order_by`` must be a total order (ties broken) for the numbering to be
    repeatable. ``start`` lets new rows continue after keys already issued.
    """
    pinned = _pinned(df)
    if partitions is None:
        ranges = 1 + pinned.count() // RANGE_ROWS
        if ranges == 1:
            placed = pinned.coalesce(1).sortWithinPartitions(*order_by)
            return placed.withColumn(name, F.lit(start) + F.monotonically_increasing_id() + F.lit(1))
        partitions = min(ranges, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    ranged = _ranged(pinned, order_by, partitions)
    numbered = ranged.join(F.broadcast(_offsets(ranged)), "_part").withColumn(
        name, F.lit(start) + F.col("_offset") + F.col("_pos") + F.lit(1)
    )
    return numbered.drop("_part", "_pos", "_offset")


def unique_keys(df: DataFrame, by: list[str], name: str, partitions: int | None = None) -> DataFrame:
    """Add ``name``: a unique, repeatable long per row, not dense.

    Rows are hash-partitioned by ``by`` (a unique key) into a fixed number of
    partitions and sorted by it, so a recomputed task rebuilds exactly the
    same partition in the same order, and the partition id plus position
    (``monotonically_increasing_id``) identifies each row. One shuffle, no
    sample and no checkpoint -- the choice for surrogate keys of large tables
    where only uniqueness and stability matter.
    """
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    placed = df.repartition(n, *by).sortWithinPartitions(*by)
    return placed.withColumn(name, F.monotonically_increasing_id() + F.lit(1))


def rank_by(df: DataFrame, value: str, name: str, descending: bool = False) -> DataFrame:
    """SQL ``rank()`` over all rows by one column: ties share the lowest rank.

    The distinct values and their counts are aggregated first (combined
    map-side, so a heavily repeated value costs nothing extra). Each value's
    rank is 1 + the number of rows with a smaller value: a running sum of
    counts inside each value range plus the totals of the ranges before it.
    The ranks are joined back on the value.
    """
    counts = _pinned(df.groupBy(value).agg(F.count(F.lit(1)).alias("_cnt")))
    order = F.col(value).desc_nulls_last() if descending else F.col(value).asc_nulls_first()
    ranged = _ranged(counts, [order], None)
    within = Window.partitionBy("_part").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    value_ranks = (
        ranged.join(F.broadcast(_offsets(ranged, "_cnt")), "_part")
        .withColumn("_before", F.coalesce(F.sum("_cnt").over(within), F.lit(0)))
        .select(F.col(value).alias("_value"), (F.col("_offset") + F.col("_before") + 1).alias(name))
    )
    joined = df.join(value_ranks, df[value].eqNullSafe(value_ranks["_value"]), "left")
    return joined.drop("_value")
