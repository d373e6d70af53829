"""Scalar cleaning rules, flags and exact ratios."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from leadlens.config import DEFAULT_CONFIG, ReportWindow
from leadlens.functions import columns as C


def one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("r")).first()["r"]


def test_ad_key_collapses_separators_and_keeps_other_punctuation(spark):
    assert one(spark, C.ad_key("v"), " Sale--Up_400% ") == "sale up 400%"
    assert one(spark, C.ad_key("v"), "A_-_B\tc") == "a b c"
    assert one(spark, C.ad_key("v"), None) is None


def test_strict_email_removes_listed_invisibles_only(spark):
    assert one(spark, C.email_strict("v"), "A\u200d b@x.test") == "ab@x.test"
    assert one(spark, C.email_strict("v"), "a\ufeff\u200c@x.test\t") == "a@x.test"
    # U+200B and U+00A0 are not part of the rule.
    assert one(spark, C.email_strict("v"), "a\u200b@x") == "a\u200b@x"
    assert one(spark, C.email_strict("v"), "a\u00a0@x") == "a\u00a0@x"


def test_light_email_trims_spaces_only(spark):
    assert one(spark, C.email_light("v"), "  ANN@X.test ") == "ann@x.test"
    assert one(spark, C.email_light("v"), "\tann@x") == "\tann@x"
    assert one(spark, C.email_light("v"), "") == ""


def test_phone_rules(spark):
    assert one(spark, C.phone_light("v"), "+91 90000-00002") == "0000-00002"
    assert one(spark, C.phone_strict("v"), "+91 90000-00002") == "9000000002"
    assert one(spark, C.phone_strict("v"), None) == ""
    assert one(spark, C.phone_light_crm("v"), None) == ""
    assert one(spark, C.phone_light("v"), " 123456 ") == "123456"


def test_strip_label_keeps_inner_and_outer_spaces(spark):
    assert one(spark, C.strip_label("v"), "\U0001F680Software Builders") == "Software Builders"
    assert one(spark, C.strip_label("v"), "\U0001F680 Software Builders") == " Software Builders"


def test_month_lag_crosses_year_end(spark):
    df = spark.createDataFrame([(date(2025, 12, 31), date(2026, 1, 1))], "c date, s date")
    assert df.select(C.month_lag("c", "s").alias("r")).first()["r"] == 1


def test_safe_ratio_rounds_half_up_once_and_nulls_on_zero(spark):
    df = spark.createDataFrame([(Decimal("2.01"), 2), (Decimal("1.00"), 0), (Decimal("1.005"), 1)],
                               "n decimal(18,3), d long")
    got = [r["r"] for r in df.select(C.safe_ratio(F.col("n"), F.col("d"), 2).alias("r")).collect()]
    assert got == [Decimal("1.01"), None, Decimal("1.01")]


def test_percent_label_formats_two_places(spark):
    df = spark.createDataFrame([(1, 40), (0, 4000), (5, 0), (None, 10)], "n long, d long")
    got = [r["r"] for r in df.select(C.percent_label(F.col("n"), F.col("d")).alias("r")).collect()]
    assert got == ["2.50%", "0.00%", None, None]


def test_icp_rules(spark):
    cfg = DEFAULT_CONFIG
    df = spark.createDataFrame(
        [("Data Engineering", "3 yrs", None), ("Data Engineering", None, None),
         ("Data Engineering", "0 yrs (College)", None), ("Data Engineering", "3 yrs", "Student"),
         ("Data engineering", "3 yrs", None)], "e string, x string, r string")
    got = [r["f"] for r in df.select(C.application_icp("e", "x", "r", cfg).alias("f")).collect()]
    assert got == [1, 0, 0, 0, 0]
    df = spark.createDataFrame([("\U0001F4BBSoftware Builders", "2 yrs"),
                                ("\U0001F4BB Software Builders", "2 yrs"),
                                ("Software Builders", "Not employed (Student)")], "e string, x string")
    got = [r["f"] for r in df.select(C.inbound_icp("e", "x", cfg).alias("f")).collect()]
    assert got == [1, 0, 0]


def test_window_rules():
    with pytest.raises(ValueError):
        ReportWindow(date(2026, 3, 30), date(2026, 4, 2))
    w = ReportWindow.from_typed("  sEptember ", "2026", "1", "17")
    assert (w.start, w.end) == (date(2026, 9, 1), date(2026, 9, 17))
    for bad in [("", "2026", "1", "2"), ("Septober", "2026", "1", "2"), ("June", "2026", "1", "31")]:
        with pytest.raises(ValueError):
            ReportWindow.from_typed(*bad)
    lo, hi = ReportWindow(date(2026, 9, 1), date(2026, 9, 17)).utc_bounds("Asia/Kolkata")
    assert str(lo) == "2026-08-31 18:30:00" and str(hi) == "2026-09-17 18:30:00"
    prev = ReportWindow(date(2026, 3, 29), date(2026, 3, 31)).previous_month_same_days()
    assert (prev.start, prev.end) == (date(2026, 2, 28), date(2026, 2, 28))


def test_json_text_needs_one_whole_value(spark):
    # Made-up payloads: text after the object makes them invalid.
    rows = spark.createDataFrame([('{"a": "1"}',), ('{"a": "1"} more',), ('{"a": "1"}, {}',), (None,)], "p string")
    assert [r[0] for r in rows.select(C.json_text("p", "a")).collect()] == ["1", None, None, None]


def test_text_after_a_closing_bracket_is_no_json(spark):
    made = ['{"a": "1"}] junk', '{"a": "1"}, 2', '[1], [2', ' {"a": "1"} ', "", None]
    rows = spark.createDataFrame([(i, p) for i, p in enumerate(made)], "i int, p string").orderBy("i")
    assert [r[0] for r in rows.select(C.json_text("p", "a")).collect()] == [None, None, None, "1", None, None]
