"""Enrollments still to come from recent lead months, by the growth that older months saw."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leadlens.config import ReportConfig, ReportWindow
from leadlens.functions.columns import month_lag


def prospect_lags(crm: DataFrame, cfg: ReportConfig) -> DataFrame:
    """Per prospect with a creation date: its ``cohort`` (month of the earliest) and ``lag``, the
    months until its earliest enrollment in a report track; null without one, 0 if it came first."""
    enrolled = F.when(F.col("course_enrolled").isin(*cfg.track_courses), F.col("enrolled_on"))
    firsts = (crm.where(F.col("prospect_id").isNotNull()).groupBy("prospect_id")
              .agg(F.min("lead_created_on").alias("created"), F.min(enrolled).alias("enrolled"))
              .where(F.col("created").isNotNull()))
    lag = month_lag("created", "enrolled")
    return firsts.select(F.trunc("created", "month").alias("cohort"), F.when(lag < 0, 0).otherwise(lag).alias("lag"))


def development_triangle(lags: DataFrame, month) -> DataFrame:
    """``cohort``, ``leads``, ``age`` and ``enrolled``: how many of a cohort's prospects had enrolled
    when it was 0, 1, 2, ... months old, up to ``month``. One row per cohort and age."""
    sizes = lags.groupBy("cohort").agg(F.count(F.lit(1)).alias("leads"))
    known = month_lag("cohort", F.lit(month))
    ages = (sizes.where(known >= 0)
            .select("cohort", "leads", F.explode(F.sequence(F.lit(0), known)).alias("age")))
    new = lags.where(F.col("lag").isNotNull()).groupBy("cohort", F.col("lag").alias("age")).agg(
        F.count(F.lit(1)).alias("new"))
    so_far = Window.partitionBy("cohort").orderBy("age").rowsBetween(Window.unboundedPreceding, 0)
    return ages.join(new, ["cohort", "age"], "left").select(
        "cohort", "leads", "age", F.coalesce(F.sum("new").over(so_far), F.lit(0)).alias("enrolled"))


def enrollment_forecast(crm: DataFrame, w: ReportWindow, cfg: ReportConfig) -> DataFrame:
    """Per month of leads: prospects, those enrolled by the window's month, and those expected in the end.

    From one age to the next, enrollments grow as they did over all cohorts old enough to tell;
    a cohort's expected number is its present one times all growth still ahead of it.
    """
    triangle = development_triangle(prospect_lags(crm, cfg), w.month_start)
    by_age = Window.partitionBy("cohort").orderBy("age")
    steps = triangle.select("age", "enrolled", F.lead("enrolled").over(by_age).alias("next")).where("next IS NOT NULL")
    growth = steps.groupBy("age").agg(
        F.coalesce(F.try_divide(F.sum("next").cast("double"), F.sum("enrolled")), F.lit(1.0)).alias("growth"))
    # One row per month of age, so a single task may multiply them.
    ahead = growth.select("age", F.product("growth").over(
        Window.orderBy(F.col("age").desc()).rowsBetween(Window.unboundedPreceding, 0)).alias("ahead"))
    latest = triangle.groupBy("cohort", "leads").agg(F.max(F.struct("age", "enrolled")).alias("_now"))
    return (latest.select("cohort", "leads", "_now.age", "_now.enrolled").join(ahead, "age", "left")
            .select("cohort", "leads", "enrolled",
                    (F.col("enrolled") * F.coalesce("ahead", F.lit(1.0))).alias("expected")))
