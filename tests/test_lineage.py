"""Restatements and record fates against versions replayed one by one in Python."""

import datetime as dt
from collections import Counter, defaultdict

import pytest

from salesmart import specs as S
from salesmart.plans import lineage, warehouse


def month(at):
    return at and at.date().replace(day=1)


@pytest.fixture(scope="module")
def records(spark, odd_root):
    return [r.asDict() for r in warehouse.checked(spark, odd_root, S.ORDERS).collect()]


def in_order(records):
    return sorted(records, key=lambda r: (r["file_time"], r["source_row"], r["source_file"]))


def test_restatements_equal_month_by_month_totals(spark, odd_root, records):
    by_landing = defaultdict(list)
    for r in in_order(r for r in records if r["_valid"]):
        by_landing[month(r["file_time"])].append(r)
    lines, before, expected = {}, {}, {}
    for landing in sorted(by_landing):
        lines.update({(r["order_id"], r["product_id"]): r for r in by_landing[landing]})
        totals = defaultdict(lambda: (0, 0, 0))
        for r in lines.values():
            n, sales, profit = totals[month(r["purchase_date"])]
            totals[month(r["purchase_date"])] = n + 1, sales + (r["sales"] or 0), profit + (r["profit"] or 0)
        for purchase in totals.keys() | before.keys():
            now, was = totals.get(purchase, (0, 0, 0)), before.get(purchase, (0, 0, 0))
            if now != was:
                expected[purchase, landing] = (*now, *(a - b for a, b in zip(now, was, strict=True)))
        before = dict(totals)
    got = lineage.monthly_sales_restatements(spark, odd_root).collect()
    assert {(r.purchase_month, r.landing_month): tuple(r[2:]) for r in got} == expected and len(got) == len(expected)


def test_fates_equal_replayed_versions(spark, odd_root, records):
    copies = Counter((r["source_file"], r["source_row"]) for r in records)
    single = {(r["source_file"], r["source_row"]): r for r in records}
    members = [{r[1] for r in job(spark, odd_root).collect()} for job in (warehouse.customers_dim_sync, warehouse.products_dim_sync)]
    chains, expected = defaultdict(list), {}
    for r in in_order(single.values()):
        place = r["source_file"], r["source_row"]
        ids = r["order_id"], r["product_id"]
        if r["_valid"]:
            chains[ids].append(place)
        else:
            expected[place] = (*ids, copies[place], "rejected", None, None, False, False)
    for ids, chain in chains.items():
        for place, after in zip(chain, [*chain[1:], None], strict=True):
            if after:
                expected[place] = (*ids, copies[place], "superseded", *after, False, False)
            else:
                expected[place] = (*ids, copies[place], "current", None, None, single[place]["customer_id"] in members[0], ids[1] in members[1])
    got = lineage.order_record_fates(spark, odd_root).collect()
    assert {tuple(r[:2]): tuple(r[2:]) for r in got} == expected and len(got) == len(expected)


def test_a_line_that_moves_restates_both_months(spark):
    # Invented versions of one line: landed in January, corrected to another purchase month in March.
    from salesmart.operators import curate
    from salesmart.operators import lineage as L

    schema = ", ".join(f"{c} string" for c in S.ORDERS.names) + ", source_file string, source_row long, file_time timestamp_ntz"
    base = dict.fromkeys(S.ORDERS.names) | {"order_id": "1", "product_id": "P"}
    versions = [({"purchase_date": "1/5/2024 9:00", "sales": "3"}, 1), ({"purchase_date": "1/5/2024 9:00", "sales": "3"}, 2), ({"sales": "4"}, 3)]
    rows = [(*(base | v).values(), f"{m}.csv", 1, dt.datetime(2024, m, 9)) for v, m in versions]
    got = L.restatements(curate.check(spark.createDataFrame(rows, schema), S.ORDERS)).collect()
    told = sorted((str(r.purchase_month), r.landing_month.month, r.total_lines, int(r.sales_change)) for r in got)
    assert told == [("2024-01-01", 1, 1, 3), ("2024-01-01", 3, 0, -3), ("None", 3, 1, 4)]
