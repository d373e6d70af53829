"""Exact ratios against Python's decimal arithmetic on random values."""

from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from leadlens.functions.columns import percent_label, safe_ratio, scaled

CENTS = st.integers(min_value=0, max_value=10**13)
COUNTS = st.integers(min_value=0, max_value=10**12)


def half_up(value: Decimal, digits: int) -> Decimal:
    return value.quantize(Decimal(1).scaleb(-digits), rounding=ROUND_HALF_UP)


@settings(max_examples=1, deadline=None)
@given(st.lists(st.tuples(CENTS, COUNTS), min_size=200, max_size=200))
def test_cost_ratios_match_decimal_half_up(spark, pairs):
    pairs += [(201, 2), (100, 0), (250, 100), (50, 100), (1, 3)]
    df = spark.createDataFrame([(Decimal(c).scaleb(-2), n) for c, n in pairs],
                               "spend decimal(18,2), n long")
    got = df.select(
        safe_ratio(F.col("spend"), F.col("n"), 0).alias("per"),
        safe_ratio(F.col("spend"), F.col("n"), 2).alias("cpc"),
        safe_ratio(scaled(F.col("spend"), 1000), F.col("n"), 2).alias("cpm"),
        percent_label(F.col("n"), F.lit(10**12)).alias("pct")).collect()
    for (c, n), row in zip(pairs, got):
        spend = Decimal(c).scaleb(-2)
        if n == 0:
            assert row["per"] is None and row["cpc"] is None and row["cpm"] is None
        else:
            assert row["per"] == half_up(spend / n, 0)
            assert row["cpc"] == half_up(spend / n, 2)
            assert row["cpm"] == half_up(spend * 1000 / n, 2)
        assert row["pct"] == f"{half_up(Decimal(n) * 100 / Decimal(10**12), 2)}%"
