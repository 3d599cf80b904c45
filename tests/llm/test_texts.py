import pyarrow as pa
from pyspark.sql import functions as F

from salesmart.llm.texts import AT_ONCE, map_texts


def test_long_texts_are_worked_on_a_part_at_a_time(spark):
    def start():
        return lambda texts: [pa.array([sum(map(len, texts))] * len(texts), pa.int64())]

    # Made up for the test: long texts beside a null and an empty one.
    df = spark.range(40).repartition(1).withColumn("text", F.when(F.col("id") > 1, F.repeat(F.lit("ab "), 100_000)).when(F.col("id") == 1, ""))
    rows = map_texts(df, "text", "together long", start, ["id"]).collect()
    assert sorted(row.id for row in rows) == list(range(40))
    assert max(row.together for row in rows) <= AT_ONCE + 300_000
