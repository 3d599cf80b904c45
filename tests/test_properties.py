"""Property tests: typing and exact means against Python's decimal arithmetic."""

from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st

from salesmart.functions import convert as C

money_text = st.builds(
    lambda sign, whole, frac: f"{sign}{whole}{'.' + frac if frac is not None else ''}",
    st.sampled_from(["", "-", "+"]),
    st.integers(min_value=0, max_value=150_000).map(str),
    st.one_of(st.none(), st.text(alphabet="0123456789", min_size=0, max_size=5)),
)


def expected_money(text):
    value = Decimal(text).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    return value if abs(value) < 100_000 else None


@settings(max_examples=5, deadline=None)
@given(st.lists(money_text, min_size=1, max_size=200))
def test_money_matches_half_away_from_zero(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [r[0] for r in df.select(C.to_money("s")).collect()]
    assert got == [expected_money(t) for t in texts]


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(st.integers(-9_999_999, 9_999_999), st.integers(100, 10**6)), min_size=1, max_size=200))
def test_exact_mean_matches_decimal(spark, pairs):
    # |sum| < 10^7 and count >= 100 keep every mean inside decimal(7,2).
    df = spark.createDataFrame(pairs, "s long, n long")
    got = [r[0] for r in df.select(C.exact_mean_2dp("s", "n")).collect()]
    want = [(Decimal(s) / Decimal(n)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP) for s, n in pairs]
    assert got == want
