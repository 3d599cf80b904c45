import os

from salesmart.__main__ import main


def test_job_writes_parquet(spark, tiny_root, scratch_dir):
    out = os.path.join(scratch_dir, "fact")
    assert main(["orders_fact_refresh", tiny_root, out]) == 0
    assert spark.read.parquet(out).count() > 0
