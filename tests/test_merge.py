"""The batch-at-a-time merge path against the set-based replay, case by case."""

import datetime as dt

import pytest

from salesmart import specs as S
from salesmart.operators import curate, timeline

SCHEMA = ", ".join(f"{c} string" for c in S.PRODUCTS.names) + ", source_file string, source_row long, file_time timestamp_ntz"


def product(pid, name, day, row=1, colors=None, hour=8):
    # Invented catalogue records for the test.
    return (pid, name, colors, "Home", "Lamps", "1/2/2020", "Maker", f"f{day}", row, dt.datetime(2020, 1, day, hour))


ROWS = [
    product("P-1", "Lamp", 1),
    product("P-2", "Desk", 1, 2),
    product("P-3", None, 1, 3),  # invalid: no name
    product("P-1", "Lamp v2", 2),
    product("P-2", "Desk", 2, 2),  # identical resend
    product("P-4", "Chair", 2, 3),
    product("P-2", "Desk", 4),  # returns after its removal
    product("P-2", "Desk v2", 5),
    product("P-5", "Shelf", 5, 2),  # inserted and removed on the same day
    product("P-1", "Lamp v3", 6),
    product("P-4", "Chair", 6, 2, colors="Red"),  # NULL to value
    product("P-4", "Chair", 6, 1, colors="Blue"),  # earlier row of the same day loses
]
REMOVALS = [
    ("P-3", dt.datetime(2020, 1, 2, 9)),  # never curated
    ("P-2", dt.datetime(2020, 1, 3, 9)),
    ("P-5", dt.datetime(2020, 1, 5, 23)),
    ("P-1", dt.datetime(2020, 1, 5, 9)),
]


@pytest.fixture(scope="module")
def landed(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


@pytest.fixture(scope="module")
def removals(spark):
    return spark.createDataFrame(REMOVALS, "business_key string, removed_at timestamp_ntz")


def test_dimension_cases(spark, landed, removals, scratch_dir):
    changes = timeline.day_changes(curate.check(landed, S.PRODUCTS), removals, S.PRODUCTS)
    dim = {r["product_id"]: r for r in timeline.dimension_state(changes, S.PRODUCTS).collect()}
    assert "P-3" not in dim and "P-5" not in dim
    # Update of an active member overwrites attributes, keeps times and key.
    assert dim["P-4"]["colors"] == "Red"
    assert dim["P-4"]["updated_timestamp"] == dim["P-4"]["added_timestamp"] == dt.datetime(2020, 1, 3)
    # Deleted, returned, edited: inactive, stamped at the delete, latest attributes.
    assert dim["P-2"]["active_flag"] == "N"
    assert dim["P-2"]["updated_timestamp"] == dt.datetime(2020, 1, 4)
    assert dim["P-2"]["product_name"] == "Desk v2"
    # Deleted then returned with new values: the re-insert changes nothing.
    assert dim["P-1"]["active_flag"] == "N"
    assert dim["P-1"]["product_name"] == "Lamp v2"
    keys = [dim[k]["product_dim_key"] for k in ("P-1", "P-2", "P-4")]
    assert keys == [1, 2, 3]


def test_rejected_records_keep_their_rules_and_valid_ones_have_none(spark):
    checked = curate.check(spark.createDataFrame(ROWS, SCHEMA), S.PRODUCTS)
    assert checked.filter("_valid and _violations is not null").isEmpty()
    broken = curate.explode_violations(checked, "_violations", ["product_id"]).collect()
    assert [tuple(r) for r in broken] == [("P-3", "product_name", "not_null")]
