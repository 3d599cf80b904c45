"""Replaying landed history through the incremental warehouse in batches.

Used to backfill a new warehouse from landing tables, and to check that the
incremental path reaches the same state as a full recompute. Batches are
calendar periods of ``file_time`` (day, month or year); the period list is
one row per period with data, bounded by the calendar. Each batch's version
number is the period's first day counted from 1970-01-01, so a rerun maps a
period to the same version and skips completed work.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart import specs as S
from salesmart.pipeline import Warehouse

EPOCH = dt.date(1970, 1, 1)
UNITS = {"day": "day", "month": "month", "year": "year"}


def period_start(col, period: str):
    return F.to_date(F.date_trunc(UNITS[period], col))


def period_end(start: dt.date, period: str) -> dt.date:
    if period == "day":
        return start + dt.timedelta(days=1)
    if period == "month":
        return (start.replace(day=28) + dt.timedelta(days=4)).replace(day=1)
    return start.replace(year=start.year + 1)


def periods(landed: DataFrame, period: str) -> list[dt.date]:
    """Distinct periods holding landed rows, oldest first."""
    rows = landed.select(period_start(F.col("file_time"), period).alias("p")).distinct().collect()
    return sorted(r["p"] for r in rows if r["p"] is not None)


def version_of(start: dt.date) -> int:
    return (start - EPOCH).days


def replay_orders(
    warehouse: Warehouse,
    landed: DataFrame,
    period: str = "month",
    after_batch: Callable[[int, dt.date, dt.date], None] | None = None,
) -> list[int]:
    """Upsert landed order rows period by period; returns the versions written.

    ``after_batch(version, start, end)`` runs after each upsert, for example
    to maintain a fact incrementally.
    """
    done = []
    for start in periods(landed, period):
        end = period_end(start, period)
        batch = landed.filter(
            (F.col("file_time") >= F.lit(start).cast("timestamp_ntz"))
            & (F.col("file_time") < F.lit(end).cast("timestamp_ntz"))
        )
        # Landed tables lie in order of time, so a period's rows would be typed by the few tasks that read its files.
        batch = batch.repartition("source_file", "source_row")
        version = version_of(start)
        warehouse.upsert(S.ORDERS, batch, version)
        if after_batch is not None:
            after_batch(version, start, end)
        done.append(version)
    return done
