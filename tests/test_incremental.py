"""Facts maintained batch by batch against a full refresh."""

import datetime as dt

from pyspark.sql import functions as F
from salesmart.operators import facts

# Invented order lines for the test; the last one moves O-1 out of its month a year later.
LINES = [("O-1", "P-1", "1/5/2020 10:00", 2020, 1), ("O-2", "P-1", "2/6/2020 9:30", 2020, 2), ("O-1", "P-1", "2/5/2020 10:00", 2021, 1)]


def test_lines_stay_in_place_when_touched_months_are_recomputed(spark):
    lines = spark.createDataFrame(
        [(dt.datetime(2020, month, 1), 1, 2, 0, 1) for month in (1, 1, 2)], "purchase_date timestamp_ntz, sales int, quantity int, discount int, profit int"
    )
    before = facts.monthly_orders(lines.limit(0))
    fact = facts.monthly_orders_incremental(before, lines, lines.filter(F.month("purchase_date") == 1))
    assert [(r.order_month, r.order_count) for r in fact.collect()] == [("Jan", 2)]
    assert "SortMergeJoin" not in fact._jdf.queryExecution().executedPlan().toString()
