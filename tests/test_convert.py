import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from salesmart.functions import convert as C


def one(spark, expr_col, value, schema="s string"):
    return spark.createDataFrame([(value,)], schema).select(expr_col.alias("v")).first()["v"]


def test_timestamp_forms(spark):
    ts = C.parse_timestamp(F.col("s"))
    assert one(spark, ts, "3/4/2020 5:06") == dt.datetime(2020, 3, 4, 5, 6)
    assert one(spark, ts, "03/04/2020 05:06") == dt.datetime(2020, 3, 4, 5, 6)
    # A daylight-saving gap in many zones: the zoneless value must stay.
    assert one(spark, ts, "3/8/2020 2:30") == dt.datetime(2020, 3, 8, 2, 30)
    for bad in ["2/30/2020 1:00", "2021-03-04 05:06:00", "13/1/2020 1:00", "1/1/2020 24:00", "x", ""]:
        assert one(spark, ts, bad) is None, bad
    assert one(spark, ts, None) is None


def test_date_forms(spark):
    d = C.parse_date(F.col("s"))
    assert one(spark, d, "2/3/2020") == dt.date(2020, 2, 3)
    assert one(spark, d, "02/03/2020") == dt.date(2020, 2, 3)
    assert one(spark, d, "2/30/2020") is None
    assert one(spark, d, "2020-02-03") is None


def test_money_rounding_and_range(spark):
    m = C.to_money(F.col("s"))
    assert one(spark, m, "1.005") == Decimal("1.01")
    assert one(spark, m, "-1.005") == Decimal("-1.01")
    assert one(spark, m, "99999.994") == Decimal("99999.99")
    assert one(spark, m, "99999.995") is None
    assert one(spark, m, "100000") is None
    assert one(spark, m, "$5.00") is None
    assert one(spark, m, "N/A") is None


def test_whole_numbers(spark):
    w = C.to_whole(F.col("s"))
    assert one(spark, w, "01234") == 1234
    assert one(spark, w, "2.5") == 3
    assert one(spark, w, "-2.5") == -3
    assert one(spark, w, "07") == 7
    assert one(spark, w, "K9R-123") is None


def test_midnights_between(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2020, 1, 1, 23, 59), dt.datetime(2020, 1, 2, 0, 1))], "a timestamp_ntz, b timestamp_ntz"
    )
    assert df.select(C.midnights_between("a", "b")).first()[0] == 1


def test_exact_mean_rounds_half_away_from_zero(spark):
    rows = [(3, 2), (1, 200), (201, 200), (51, 101), (-3, 2), (0, 0)]
    df = spark.createDataFrame(rows, "s long, n long")
    got = [r[0] for r in df.select(C.exact_mean_2dp("s", "n")).collect()]
    assert got == [Decimal("1.50"), Decimal("0.01"), Decimal("1.01"), Decimal("0.50"), Decimal("-1.50"), None]


def test_exact_mean_of_many_rows(spark):
    df = spark.createDataFrame([(10_000, 2_000_001), (10_001, 2_000_000)], "s long, n long")
    assert [str(r[0]) for r in df.select(C.exact_mean_2dp("s", "n")).collect()] == ["0.00", "0.01"]


def test_trailing_line_break_is_no_number(spark):
    df = spark.createDataFrame([("12",), ("12\n",)], "c string")
    assert [r[0] for r in df.select(C.to_whole("c")).collect()] == [12, None]
