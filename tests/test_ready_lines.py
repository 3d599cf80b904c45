"""Lines held back until their customer and product are known."""

import random

from salesmart import specs as S
from salesmart.plans import warehouse
from salesmart.sources.tables import read_feed
from salesmart.streaming import ready


def plain_result(checked):
    """The final state from all records at once."""
    first = {}
    for entity, key in (("customers", "customer_id"), ("products", "product_id")):
        for r in checked[entity]:
            if r["_valid"]:
                first[entity, r[key]] = min(r["file_time"], first.get((entity, r[key]), r["file_time"]))
    lines = {}
    for r in sorted((r for r in checked["orders"] if r["_valid"]), key=lambda r: (r["file_time"], r["source_row"], r["source_file"])):
        lines[r["order_id"], r["product_id"]] = r
    found = set()
    for key, r in lines.items():
        known = first.get(("customers", r["customer_id"])), first.get(("products", r["product_id"]))
        if None not in known:
            at = max(r["file_time"], *known)
            found.add((*key, r["customer_id"], r["sales"], r["file_time"], at, at > r["file_time"]))
    return found


def test_same_result_for_other_batches_and_repeats(spark, odd_root, scratch_dir):
    checked = {e: [r.asDict() for r in warehouse.checked(spark, odd_root, s).collect()] for e, s in S.SPECS.items()}
    feeds = {e: read_feed(spark, odd_root, s) for e, s in S.SPECS.items()}
    # Records dealt to batches at random, so that customers and corrections come early and late.
    files = sorted({r["source_file"] for rows in checked.values() for r in rows})
    random.Random(1).shuffle(files)
    for batch in range(3):
        part = spark.createDataFrame([(f,) for f in files[batch::3]], "source_file string")
        landed = {e: feed.join(part, "source_file", "left_semi") for e, feed in feeds.items()}
        for _ in range(2 if batch == 1 else 1):  # a batch repeated after a stop
            ready.take_batch(ready.ready_tables(spark, scratch_dir), landed, batch)
    got = ready.ready_tables(spark, scratch_dir).rows("released_lines")
    columns = ["order_id", "product_id", "customer_id", "sales", "line_at", "ready_at", "held"]
    got = [tuple(r) for r in got.select(columns).collect()]
    assert set(got) == plain_result(checked) and len(got) == len(set(got))
    assert {r[-1] for r in got} == {True, False}
