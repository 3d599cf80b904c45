"""The set-based daily replay must equal applying the batches one day at a time."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from salesmart import specs as S
from salesmart.operators import curate, timeline
from salesmart.sources.tables import read_feed, read_removals


def brute_force(checked_rows, removal_rows, spec):
    """Day-by-day upsert, removal, diff and dimension merge in plain Python."""
    key = spec.key[0]
    names = spec.names
    by_day, removed = {}, {}
    for r in checked_rows:
        if r["_valid"]:
            by_day.setdefault(r["file_time"].date(), []).append(r)
    for k, at in removal_rows:
        removed.setdefault(at.date(), set()).add(k)
    curated, next_pk = {}, 1
    dim, feed, versions = {}, [], {}
    for day in sorted(set(by_day) | set(removed)):
        now = dt.datetime.combine(day + dt.timedelta(days=1), dt.time())
        before = {pk: (k, a) for k, (pk, a) in curated.items()}
        for r in sorted(by_day.get(day, []), key=lambda r: (r["file_time"], r["source_row"], r["source_file"])):
            attrs = tuple(r[c] for c in names)
            if r[key] in curated:
                curated[r[key]] = (curated[r[key]][0], attrs)
            else:
                curated[r[key]] = (next_pk, attrs)
                next_pk += 1
        for k in removed.get(day, ()):
            curated.pop(k, None)
        after = {pk: (k, a) for k, (pk, a) in curated.items()}
        changes = []
        for pk in after.keys() - before.keys():
            changes.append(("INSERT", False, "INSERT", after[pk]))
        for pk in before.keys() - after.keys():
            changes.append(("DELETE", False, "DELETE", before[pk]))
        for pk in after.keys() & before.keys():
            if after[pk][1] != before[pk][1]:
                changes.append(("DELETE", True, "UPDATE_OLD", before[pk]))
                changes.append(("INSERT", True, "UPDATE", after[pk]))
        for action, upd, kind, (k, attrs) in changes:
            feed.append((day, *attrs, action, upd, kind))
        # Dimension merge, one statement per batch.
        inserts = []
        for action, upd, kind, (k, attrs) in changes:
            if action == "INSERT" and upd and k in dim:
                dim[k]["attrs"] = attrs
            elif action == "DELETE" and not upd and k in dim:
                dim[k]["flag"], dim[k]["updated"] = "N", now
            elif action == "INSERT" and not upd and k not in dim:
                inserts.append((k, attrs))
        for k, attrs in sorted(inserts):
            dim[k] = {"key": len(dim) + 1, "attrs": attrs, "added": now, "updated": now, "flag": "Y"}
        # History: inserts and updates open a version, any change closes one.
        for action, upd, kind, (k, attrs) in changes:
            if kind in ("DELETE", "UPDATE_OLD"):
                if versions.get(k) and versions[k][-1]["valid_to"] is None:
                    versions[k][-1]["valid_to"] = now
        for action, upd, kind, (k, attrs) in changes:
            if action == "INSERT":
                versions.setdefault(k, []).append({"attrs": attrs, "valid_from": now, "valid_to": None})
    dim_rows = {
        (d["key"], *d["attrs"], d["added"], d["updated"], d["flag"]) for d in dim.values()
    }
    hist_rows = {
        (k, i + 1, *v["attrs"][1:], v["valid_from"], v["valid_to"], v["valid_to"] is None)
        for k, vs in versions.items()
        for i, v in enumerate(vs)
    }
    return set(feed), dim_rows, hist_rows


@pytest.mark.parametrize("spec", [S.CUSTOMERS, S.PRODUCTS], ids=lambda s: s.entity)
@pytest.mark.parametrize("which", ["tiny", "odd"])
def test_replay_matches_day_by_day(spark, spec, which, tiny_root, odd_root):
    root = tiny_root if which == "tiny" else odd_root
    checked = curate.check(read_feed(spark, root, spec), spec)
    removals = read_removals(spark, root, spec)
    rows = [r.asDict() for r in checked.collect()]
    removal_rows = [(r["business_key"], r["removed_at"]) for r in removals.collect()]
    want_feed, want_dim, want_hist = brute_force(rows, removal_rows, spec)

    changes = timeline.day_changes(checked, removals, spec)
    got_feed = {tuple(r) for r in timeline.change_feed(changes, spec).collect()}
    got_dim = {tuple(r) for r in timeline.dimension_state(changes, spec).collect()}
    got_hist = {tuple(r) for r in timeline.history(changes, spec).collect()}
    assert got_feed == want_feed
    assert got_dim == want_dim
    assert got_hist == want_hist


def test_removal_then_return_stays_inactive(spark):
    # Invented records for the test.
    spec = S.PRODUCTS
    rows = [
        ("P-1", "Lamp", None, None, None, "1/2/2020", None, "f1", 1, dt.datetime(2020, 1, 1, 8)),
        ("P-1", "Lamp v2", None, None, None, "1/2/2020", None, "f3", 1, dt.datetime(2020, 1, 5, 8)),
        ("P-1", "Lamp v3", None, None, None, "1/2/2020", None, "f4", 1, dt.datetime(2020, 1, 6, 8)),
        ("P-2", "Desk", None, None, None, None, None, "f1", 2, dt.datetime(2020, 1, 1, 8)),
    ]
    schema = ", ".join(f"{c} string" for c in spec.names) + ", source_file string, source_row long, file_time timestamp_ntz"
    landed = spark.createDataFrame(rows, schema)
    removals = spark.createDataFrame(
        [("P-1", dt.datetime(2020, 1, 3, 9)), ("P-1", dt.datetime(2020, 1, 3, 10))],
        "business_key string, removed_at timestamp_ntz",
    )
    changes = timeline.day_changes(curate.check(landed, spec), removals, spec)
    dim = {r["product_id"]: r for r in timeline.dimension_state(changes, spec).collect()}
    assert dim["P-1"]["active_flag"] == "N"
    assert dim["P-1"]["updated_timestamp"] == dt.datetime(2020, 1, 4)
    # The re-insert is ignored; the edit on the next day overwrites.
    assert dim["P-1"]["product_name"] == "Lamp v3"
    assert dim["P-2"]["active_flag"] == "Y"
    hist = sorted(
        (r["version"], r["product_name"], r["valid_to"])
        for r in timeline.history(changes, spec).filter(F.col("product_id") == "P-1").collect()
    )
    assert hist == [
        (1, "Lamp", dt.datetime(2020, 1, 4)),
        (2, "Lamp v2", dt.datetime(2020, 1, 7)),
        (3, "Lamp v3", None),
    ]


def test_dimension_as_of(spark, tiny_root):
    from salesmart.plans import warehouse as W

    first = sorted(tuple(r) for r in W.customers_dim_as_of(spark, tiny_root, "2019-01-02 00:00:00").collect())
    load = sorted(tuple(r) for r in W.customers_dim_load(spark, tiny_root).collect())
    assert first == load
    final = sorted((tuple(r) for r in W.customers_dim_as_of(spark, tiny_root, "2100-01-01 00:00:00").collect()), key=repr)
    synced = sorted((tuple(r) for r in W.customers_dim_sync(spark, tiny_root).collect()), key=repr)
    assert final == synced


def test_product_dimension_as_of_first_day(spark, tiny_root):
    from salesmart.plans import warehouse as W

    first = sorted(tuple(r) for r in W.products_dim_as_of(spark, tiny_root, "2019-01-02 00:00:00").collect())
    assert first == sorted(tuple(r) for r in W.products_dim_load(spark, tiny_root).collect())
