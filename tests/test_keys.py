from pyspark.sql import Window
from pyspark.sql import functions as F

from salesmart.operators import keys
from salesmart.operators.keys import assign_keys, rank_by


def test_assign_keys_matches_row_number(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 5003).cast("string").alias("k"), "id")
    got = assign_keys(df, [F.col("k"), F.col("id")], "key", start=10, partitions=7)
    assert dict(got.dtypes)["key"] == "bigint"
    want = df.withColumn("key", F.row_number().over(Window.orderBy("k", "id")) + 10)
    assert sorted(map(tuple, got.select("k", "id", "key").collect())) == sorted(
        map(tuple, want.select("k", "id", "key").collect())
    )


def test_rank_by_matches_rank_with_ties_and_nulls(spark):
    values = [None, 3, 3, 1, 7, None, 7, 7, 2] * 50
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i long, v int")
    for descending in (False, True):
        got = rank_by(df, "v", "r", descending=descending)
        order = F.col("v").desc_nulls_last() if descending else F.col("v").asc_nulls_first()
        want = df.withColumn("r", F.rank().over(Window.orderBy(order)))
        assert sorted(map(tuple, got.select("i", "v", "r").collect())) == sorted(
            map(tuple, want.select("i", "v", "r").collect())
        )


def test_unique_keys_are_unique_and_repeatable(spark):
    df = spark.range(0, 3000).select((F.col("id") * 37 % 3001).cast("string").alias("k"))
    first = {r["k"]: r["pk"] for r in keys.unique_keys(df, ["k"], "pk", partitions=5).collect()}
    again = {r["k"]: r["pk"] for r in keys.unique_keys(df.orderBy(F.desc("k")), ["k"], "pk", partitions=5).collect()}
    assert len(set(first.values())) == len(first) == 3000
    assert first == again


def test_few_rows_are_numbered_in_one_partition(spark):
    df = spark.range(0, 5000, numPartitions=6).select((F.col("id") * 7919 % 5003).alias("k"))
    got = assign_keys(df, [F.col("k")], "key", start=10)
    assert got.rdd.getNumPartitions() == 1
    assert [row.key for row in sorted(got.filter("k % 2 = 0").collect())] == [
        n for n, k in enumerate(sorted(i * 7919 % 5003 for i in range(5000)), 11) if k % 2 == 0
    ]
