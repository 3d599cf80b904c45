"""Daily batch replay of a curated table as one set-based job.

The warehouse applies each calendar day's landed records as one batch: the
day's upserts, then the day's outside removals. Replaying thousands of days
one job at a time would schedule thousands of Spark jobs. Because a key's
curated row depends only on that key's own records and removals, the whole
replay is expressed per key instead:

1. reduce the valid records to the last version per (key, day) -- an
   aggregation with map-side combining, so a key that lands a million times
   on one day still yields one row;
2. merge in the removals per (key, day);
3. order each key's event days (at most one row per calendar day, so a
   window per key is bounded by the calendar, not by the data) and compare
   each day's end state with the previous one.

The result is the stream of net changes -- inserts, deletes and the two
images of an update -- from which the dimension's final state and the
version history follow by further per-key aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart import specs as S
from salesmart.operators.curate import latest_valid
from salesmart.operators.keys import assign_keys


def next_midnight(day: Column) -> Column:
    """The moment a day's batch is applied: the following midnight."""
    return F.date_add(day, 1).cast("timestamp_ntz")


def day_records(checked: DataFrame, removals: DataFrame | None, spec: S.EntitySpec) -> DataFrame:
    """What reaches each key on each day: key columns, ``day``, ``landed`` and ``removed``.

    ``landed`` is the day's last valid version (NULL if none), ``removed``
    whether an outside removal names the key that day.
    """
    key = list(spec.key)
    per_day = latest_valid(checked.withColumn("day", F.to_date("file_time")), spec, by=("day",))
    upserts = per_day.select(*key, "day", F.struct(*spec.names).alias("landed"))
    if removals is None:
        return upserts.withColumn("removed", F.lit(False))
    removed = removals.select(F.col("business_key").alias(key[0]), F.to_date("removed_at").alias("day")).distinct()
    both = upserts.join(removed.withColumn("removed", F.lit(True)), [*key, "day"], "full_outer")
    return both.withColumn("removed", F.coalesce("removed", F.lit(False)))


def day_events(records: DataFrame, spec: S.EntitySpec, held: DataFrame | None = None) -> DataFrame:
    """``day_records`` with the key's state before (``old``) and after (``new``) each day; NULL where absent.

    ``held`` has the key columns and the state before the first day
    (``held``), for keys that have one; its columns are carried along.
    """
    key = list(spec.key)
    by_day = Window.partitionBy(*key).orderBy("day")
    # Upserts apply before removals, so a removal day always ends absent.
    changed = F.when(F.col("removed"), F.lit(None)).otherwise(F.col("landed"))
    events = records.withColumn("new", changed).withColumn("old", F.lag("new").over(by_day))
    if held is None:
        return events
    first = F.row_number().over(by_day) == 1
    return events.withColumn("_first", first).join(held, key, "left").withColumn(
        "old", F.when(F.col("_first"), F.col("held")).otherwise(F.col("old"))
    ).drop("_first")


def net_day_changes(events: DataFrame) -> DataFrame:
    """``day_events`` that left another state than they found, with ``change`` ('INSERT', 'DELETE' or 'UPDATE')."""
    change = (
        F.when(F.col("old").isNull() & F.col("new").isNotNull(), "INSERT")
        .when(F.col("old").isNotNull() & F.col("new").isNull(), "DELETE")
        .when(
            F.col("old").isNotNull() & F.col("new").isNotNull() & ~F.col("old").eqNullSafe(F.col("new")),
            "UPDATE",
        )
    )
    return events.withColumn("change", change).filter(F.col("change").isNotNull())


def day_changes(checked: DataFrame, removals: DataFrame | None, spec: S.EntitySpec) -> DataFrame:
    """Net change per key and event day.

    Output columns: key columns, ``day``, ``change`` ('INSERT', 'DELETE' or
    'UPDATE'), ``old`` and ``new`` structs of the entity's columns (NULL where
    absent). Days on which a key's end state did not change are dropped.
    """
    return net_day_changes(day_events(day_records(checked, removals, spec), spec)).drop("landed", "removed")


def change_feed(changes: DataFrame, spec: S.EntitySpec) -> DataFrame:
    """Tagged change rows as a change-data feed presents them.

    An insert gives ('INSERT', false), a delete ('DELETE', false) with the old
    values, an update two rows ('DELETE', true) old and ('INSERT', true) new.
    ``kind`` names the row: INSERT, DELETE, UPDATE_OLD or UPDATE.
    """
    images = F.explode(
        F.filter(
            F.array(
                F.when(
                    F.col("change") == "INSERT",
                    F.struct(F.col("new").alias("v"), F.lit("INSERT").alias("a"), F.lit(False).alias("u"), F.lit("INSERT").alias("k")),
                ),
                F.when(
                    F.col("change") == "DELETE",
                    F.struct(F.col("old").alias("v"), F.lit("DELETE").alias("a"), F.lit(False).alias("u"), F.lit("DELETE").alias("k")),
                ),
                F.when(
                    F.col("change") == "UPDATE",
                    F.struct(F.col("old").alias("v"), F.lit("DELETE").alias("a"), F.lit(True).alias("u"), F.lit("UPDATE_OLD").alias("k")),
                ),
                F.when(
                    F.col("change") == "UPDATE",
                    F.struct(F.col("new").alias("v"), F.lit("INSERT").alias("a"), F.lit(True).alias("u"), F.lit("UPDATE").alias("k")),
                ),
            ),
            lambda x: x.isNotNull(),
        )
    ).alias("img")
    rows = changes.select(F.col("day").alias("batch_day"), images)
    return rows.select(
        "batch_day",
        *[F.col(f"img.v.{c}").alias(c) for c in spec.names],
        F.col("img.a").alias("_action"),
        F.col("img.u").alias("_is_update"),
        F.col("img.k").alias("kind"),
    )


def dimension_state(changes: DataFrame, spec: S.EntitySpec) -> DataFrame:
    """Final dimension after applying every day's changes in order.

    A key enters the dimension on its first insert, numbered after all
    earlier keys in (day, business key) order. Updates overwrite attributes
    but keep the key, flag and both audit times. A delete sets the flag to
    'N' and stamps updated_timestamp. A key that returns after a delete is
    not reactivated and its re-insert changes nothing; later updates do
    overwrite its attributes.
    """
    key = list(spec.key)
    per_key = changes.groupBy(*key).agg(
        F.min(F.when(F.col("change") == "INSERT", F.col("day"))).alias("_first"),
        F.max(F.when(F.col("change") == "DELETE", F.col("day"))).alias("_last_delete"),
        # Attributes come from the latest update, else from the first insert;
        # re-inserts after a delete do not touch them.
        F.max_by("new", F.when(F.col("change") == "UPDATE", F.col("day"))).alias("_updated"),
        F.min_by("new", F.when(F.col("change") == "INSERT", F.col("day"))).alias("_inserted"),
    ).filter(F.col("_first").isNotNull())
    attrs = F.coalesce(F.col("_updated"), F.col("_inserted"))
    added = next_midnight(F.col("_first"))
    rows = per_key.select(
        "_first",
        *[attrs[c].alias(c) for c in spec.names],
        added.alias("added_timestamp"),
        F.coalesce(next_midnight(F.col("_last_delete")), added).alias("updated_timestamp"),
        F.when(F.col("_last_delete").isNotNull(), "N").otherwise("Y").alias("active_flag"),
    )
    keyed = assign_keys(rows, [F.col("_first"), *[F.col(k) for k in key]], spec.dim_key)
    return keyed.select(spec.dim_key, *spec.names, *S.DIM_AUDIT)


def dimension_changes(changes: DataFrame, dim: DataFrame, spec: S.EntitySpec, issued: int) -> DataFrame:
    """Rows of a stored dimension that further days of changes insert or alter.

    The rules are those of ``dimension_state``. Output: key columns, ``old``
    (NULL for new members) and ``new``. Dimension keys continue after
    ``issued``.
    """
    key = list(spec.key)
    attributes = [c for c in spec.names if c not in key]
    day = F.col("day")
    found = changes.groupBy(*key).agg(
        F.min(F.when(F.col("change") == "INSERT", day)).alias("_first"),
        F.max(F.when(F.col("change") == "DELETE", day)).alias("_gone"),
        F.max_by("new", F.when(F.col("change") == "UPDATE", day)).alias("_updated"),
        F.min_by("new", F.when(F.col("change") == "INSERT", day)).alias("_inserted"),
    )
    columns = [*attributes, spec.dim_key, *S.DIM_AUDIT]
    members = dim.join(found.select(*key), key, "left_semi").select(*key, F.struct(*columns).alias("old"))
    both = found.join(members, key, "left")
    known = both.filter("old is not null").select(
        *key,
        "old",
        F.struct(
            *[F.when(F.col("_updated").isNotNull(), F.col(f"_updated.{c}")).otherwise(F.col(f"old.{c}")).alias(c) for c in attributes],
            F.col(f"old.{spec.dim_key}").alias(spec.dim_key),
            F.col("old.added_timestamp").alias("added_timestamp"),
            F.coalesce(next_midnight(F.col("_gone")), "old.updated_timestamp").alias("updated_timestamp"),
            F.when(F.col("_gone").isNotNull(), "N").otherwise(F.col("old.active_flag")).alias("active_flag"),
        ).alias("new"),
    )
    fresh = both.filter("old is null and _first is not null").select(*key, "old", "_first", "_gone", F.coalesce("_updated", "_inserted").alias("_v"))
    fresh = assign_keys(fresh, [F.col("_first"), *[F.col(k) for k in key]], spec.dim_key, start=issued)
    added = next_midnight(F.col("_first"))
    fresh = fresh.select(
        *key,
        "old",
        F.struct(
            *[F.col(f"_v.{c}").alias(c) for c in attributes],
            spec.dim_key,
            added.alias("added_timestamp"),
            F.coalesce(next_midnight(F.col("_gone")), added).alias("updated_timestamp"),
            F.when(F.col("_gone").isNotNull(), "N").otherwise("Y").alias("active_flag"),
        ).alias("new"),
    )
    return known.filter(~F.col("old").eqNullSafe(F.col("new"))).unionByName(fresh)


def history(changes: DataFrame, spec: S.EntitySpec) -> DataFrame:
    """One row per version of each key, with validity interval.

    Inserts and updates open a version valid from the batch's moment; the
    next change of the key (an update or a delete) closes it.
    """
    key = list(spec.key)
    by_day = Window.partitionBy(*key).orderBy("day")
    stamped = changes.select(
        *key,
        "day",
        "change",
        "new",
        F.lead("day").over(by_day).alias("_next"),
    ).filter(F.col("change") != "DELETE")
    versions = stamped.withColumn("version", F.row_number().over(by_day).cast("bigint"))
    valid_to = next_midnight(F.col("_next"))
    return versions.select(
        *key,
        "version",
        *[F.col(f"new.{c}").alias(c) for c in spec.names if c not in key],
        next_midnight(F.col("day")).alias("valid_from"),
        valid_to.alias("valid_to"),
        F.col("_next").isNull().alias("is_current"),
    )


def history_changes(changes: DataFrame, stored: DataFrame, spec: S.EntitySpec) -> DataFrame:
    """Rows of a stored ``history`` that further days of changes add or close.

    ``stored`` is the history so far. Output: key columns, ``version``,
    ``old`` (NULL for new versions) and ``new``.
    """
    key = list(spec.key)
    columns = [*[c for c in spec.names if c not in key], "valid_from", "valid_to", "is_current"]
    first = changes.groupBy(*key).agg(next_midnight(F.min("day")).alias("_closed"))
    held = stored.join(first, key)
    last = held.groupBy(*key).agg(F.max("version").alias("_last"))
    fresh = history(changes, spec).join(last, key, "left")
    image = F.struct(*columns)
    fresh = fresh.select(*key, (F.col("version") + F.coalesce("_last", F.lit(0))).alias("version"), image.alias("new"))
    closed = held.filter("is_current").select(
        *key,
        "version",
        F.struct(*columns[:-2], F.col("_closed").alias("valid_to"), F.lit(False).alias("is_current")).alias("new"),
        image.alias("old"),
    )
    return closed.unionByName(fresh.withColumn("old", F.lit(None).cast(closed.schema["old"].dataType))).select(*key, "version", "old", "new")
