"""Enrollments and their single-credit attribution to ads.

An enrollment is the latest CRM state of a strictly cleaned email within the
window's month; it is matched to the window's touches by primary email,
alternate email or phone, and exactly one ad key wins it.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leadlens.config import ReportConfig, ReportWindow
from leadlens.functions.columns import day_start, email_strict, flag, month_lag, phone_strict
from leadlens.operators.util import HEAVY_ROWS, join_heavy

ENROLLMENT_COLUMNS = ("email", "course_enrolled", "sale_date", "alt_email", "phone",
                      "lead_created_on")
CANDIDATE_COLUMNS = ("email", "course_enrolled", "sale_date", "lead_created_on", "ad_key",
                     "match_rank")


def _enrollment_rows(crm: DataFrame) -> DataFrame:
    return crm.select(
        email_strict("email").alias("email"), "course_enrolled", "enrolled_on",
        email_strict("alt_email").alias("alt_email"), phone_strict("phone").alias("phone"),
        "lead_created_on", "modified_on")


def _latest_per(rows: DataFrame, keys: list[str]) -> DataFrame:
    """The latest row per key: greatest modified_on with null counting as
    latest, then the carried columns ascending with nulls last."""
    order = Window.partitionBy(*keys).orderBy(
        F.col("modified_on").desc_nulls_first(),
        *[F.col(c).asc_nulls_last() for c in ("course_enrolled", "enrolled_on", "alt_email",
                                              "phone", "lead_created_on")])
    return rows.withColumn("_rn", F.row_number().over(order)).where(F.col("_rn") == 1).drop("_rn")


def latest_enrollments(crm: DataFrame, w: ReportWindow, cfg: ReportConfig) -> DataFrame:
    """Enrollments sold in the window.

    Order matters: first the latest row per cleaned email among rows enrolled
    in the window's month, then the course and day filters, so a later row for
    another course or day hides an earlier valid one.
    """
    month_rows = crm.where(
        F.col("prospect_id").isNotNull()
        & (F.col("enrolled_on") >= day_start(w.month_start))
        & (F.col("enrolled_on") < day_start(w.month_end + timedelta(days=1))))
    latest = _latest_per(_enrollment_rows(month_rows), ["email"])
    day = F.dayofmonth("enrolled_on")
    return (latest
            .where(F.col("course_enrolled").isin(*cfg.track_courses)
                   & day.between(w.start.day, w.end.day))
            .select("email", "course_enrolled", F.to_date("enrolled_on").alias("sale_date"),
                    "alt_email", "phone", "lead_created_on"))


def enrollment_match_keys(enrollments: DataFrame) -> DataFrame:
    """Each enrollment once per way it can be matched: ``(kind, value, match_rank)``.

    Rank 1 is the primary email; rank 2 a non-blank alternate email that
    differs from a non-null primary; rank 3 a non-blank phone. Matching all
    three through one equi-join replaces an OR-join, which would plan as a
    nested loop.
    """
    e, alt, ph = F.col("email"), F.col("alt_email"), F.col("phone")
    keys = F.array(
        F.when(e.isNotNull(), F.struct(F.lit("email").alias("kind"), e.alias("value"),
                                       F.lit(1).alias("match_rank"))),
        F.when(alt.isNotNull() & (alt != "") & e.isNotNull() & (alt != e),
               F.struct(F.lit("email").alias("kind"), alt.alias("value"),
                        F.lit(2).alias("match_rank"))),
        F.when(ph.isNotNull() & (ph != ""),
               F.struct(F.lit("phone").alias("kind"), ph.alias("value"),
                        F.lit(3).alias("match_rank"))))
    return (enrollments.withColumn("_k", F.explode(keys))
            .where(F.col("_k").isNotNull())
            .select("*", "_k.kind", "_k.value", "_k.match_rank").drop("_k"))


def touch_match_keys(touches: DataFrame) -> DataFrame:
    """Each touch (or touch contact) once by email and once by non-blank phone."""
    t_email, t_phone = F.col("email"), F.col("phone")
    keys = F.array(
        F.when(t_email.isNotNull(), F.struct(F.lit("email").alias("kind"), t_email.alias("value"))),
        F.when(t_phone.isNotNull() & (t_phone != ""),
               F.struct(F.lit("phone").alias("kind"), t_phone.alias("value"))))
    return (touches.withColumn("_k", F.explode(keys)).where(F.col("_k").isNotNull())
            .select("*", "_k.kind", "_k.value").drop("_k"))


def match_candidates(enrollments: DataFrame, touches: DataFrame,
                     touch_cols: tuple[str, ...] = (), distinct: bool = False,
                     heavy_rows: int = HEAVY_ROWS) -> DataFrame:
    """Every (enrollment, touch) pair matching by email, alternate or phone,
    with its rank. A phone match needs the touch email to differ null-safely
    from both CRM emails. ``touches`` may be raw touches (one row per touch)
    or distinct contacts; ``touch_cols`` are carried from the touch side.

    With ``distinct`` the touch side is first reduced to distinct
    ``(kind, value, ad_key, touch email)``, which is all a winner depends on:
    a value shared by very many contacts (a blank email) then meets each
    enrollment once per ad key instead of once per contact. Touches of a value with
    more than ``heavy_rows`` of them are matched in parts.
    """
    ek = enrollment_match_keys(enrollments)
    tk = touch_match_keys(touches).select(
        "kind", "value", F.col("ad_key"), F.col("email").alias("_t_email"), *touch_cols)
    if distinct:
        tk = tk.distinct()
    pairs = join_heavy(tk, ek, ["kind", "value"], heavy_rows)
    phone_ok = (~F.col("_t_email").eqNullSafe(F.col("email"))
                & ~F.col("_t_email").eqNullSafe(F.col("alt_email")))
    return pairs.where((F.col("match_rank") < 3) | phone_ok).drop("kind", "value", "_t_email")


def conversion_candidates(enrollments: DataFrame, touches: DataFrame) -> DataFrame:
    return match_candidates(enrollments, touches).select(*CANDIDATE_COLUMNS)


def pick_winners(candidates: DataFrame) -> DataFrame:
    """One winning ad key per enrollment email (null email is one group):
    smallest sale date, then match rank, then ad key with null last. A
    min-of-struct aggregate keeps a partial step on every task."""
    best = F.min(F.struct(
        F.col("sale_date").isNull().alias("_a"), F.col("sale_date").alias("sale_date"),
        F.col("match_rank").alias("match_rank"),
        F.col("ad_key").isNull().alias("_b"), F.col("ad_key").alias("ad_key"),
        F.col("course_enrolled").isNull().alias("_c"), F.col("course_enrolled").alias("course_enrolled"),
        F.col("lead_created_on").isNull().alias("_d"), F.col("lead_created_on").alias("lead_created_on")))
    return (candidates.groupBy("email").agg(best.alias("_w"))
            .select("email", "_w.course_enrolled", "_w.sale_date", "_w.lead_created_on",
                    "_w.ad_key", "_w.match_rank"))


def cohort_conversions(winners: DataFrame, cfg: ReportConfig) -> DataFrame:
    """Per winning ad key: enrollments by track and by lead age (M0 = lead
    created in the sale month, M-1 = the month before). Winners are unique
    per email, so each count is a sum of flags over non-null emails."""
    lag = month_lag("lead_created_on", "sale_date")
    known = F.col("email").isNotNull()
    aggs = []
    for short, course in cfg.tracks:
        for months in (0, 1):
            cond = known & (F.col("course_enrolled") == course) & (lag == months)
            aggs.append(F.sum(flag(cond)).cast("long").alias(f"m{months}_{short}"))
    return winners.groupBy("ad_key").agg(*aggs)


def unattributed_enrollments(enrollments: DataFrame, candidates: DataFrame) -> DataFrame:
    """Enrollments whose email (null as its own value) has no candidate."""
    matched = candidates.select("email").distinct()
    return enrollments.join(matched, enrollments["email"].eqNullSafe(matched["email"]),
                            "left_anti").select(*ENROLLMENT_COLUMNS)


def linear_attribution(candidates: DataFrame, cfg: ReportConfig) -> DataFrame:
    """Each enrollment's credit split equally over the distinct ad keys (null
    is one key) that matched it, summed per key and track."""
    pairs = candidates.where(F.col("email").isNotNull()).select(
        "email", "course_enrolled", "ad_key").distinct()
    keys_per_email = pairs.groupBy("email").agg(F.count(F.lit(1)).alias("_k"))
    shared = pairs.join(keys_per_email, "email")
    credit = F.lit(1.0) / F.col("_k")
    (eng, eng_course), (gen, gen_course) = cfg.tracks[0], cfg.tracks[1]
    return shared.groupBy("ad_key").agg(
        F.sum(F.when(F.col("course_enrolled") == eng_course, credit).otherwise(0.0))
        .alias(f"{eng}_credit"),
        F.sum(F.when(F.col("course_enrolled") == gen_course, credit).otherwise(0.0))
        .alias(f"{gen}_credit"))


def touch_attribution(candidates: DataFrame, cfg: ReportConfig, last: bool) -> DataFrame:
    """Credit each enrollment (non-null email) to one touched ad: the earliest
    touch (``last=False``) or the latest touch on or before the sale date
    (``last=True``); ties by match rank, then ad key with null last."""
    rows = candidates.where(F.col("email").isNotNull())
    if last:
        rows = rows.where(F.to_date("event_at") <= F.col("sale_date"))
        first_key = F.col("event_at").desc_nulls_last()
    else:
        first_key = F.col("event_at").asc_nulls_last()
    order = Window.partitionBy("email").orderBy(
        first_key, F.col("match_rank").asc(), F.col("ad_key").asc_nulls_last())
    picked = rows.withColumn("_rn", F.row_number().over(order)).where(F.col("_rn") == 1)
    (eng, eng_course), (gen, gen_course) = cfg.tracks[0], cfg.tracks[1]
    counts = picked.groupBy("ad_key").agg(
        F.sum(flag(F.col("course_enrolled") == eng_course)).cast("long").alias("eng"),
        F.sum(flag(F.col("course_enrolled") == gen_course)).cast("long").alias("gen"))
    return counts.withColumn("total", F.col("eng") + F.col("gen")).select(
        "ad_key", F.col("eng").alias(eng), F.col("gen").alias(gen), "total")


def time_to_enrollment(winners: DataFrame) -> DataFrame:
    """Per winning ad key: days from lead creation to sale of its enrollments."""
    rows = winners.where(F.col("email").isNotNull() & F.col("lead_created_on").isNotNull())
    days = F.datediff(F.col("sale_date"), F.to_date("lead_created_on"))
    return rows.withColumn("_days", days).groupBy("ad_key").agg(
        F.count(F.lit(1)).alias("conversions"), F.min("_days").alias("min_days"),
        F.max("_days").alias("max_days"), F.avg("_days").alias("avg_days"))


def monthly_enrollments(crm: DataFrame) -> DataFrame:
    """Distinct prospects enrolled per calendar month and course as written."""
    rows = crm.where(F.col("prospect_id").isNotNull() & F.col("enrolled_on").isNotNull()
                     & F.col("course_enrolled").isNotNull())
    return (rows.select(F.trunc(F.to_date("enrolled_on"), "month").alias("month"),
                        "course_enrolled", "prospect_id").distinct()
            .groupBy("month", "course_enrolled").agg(F.count(F.lit(1)).alias("prospects")))


def cohort_lag_matrix(crm: DataFrame, cfg: ReportConfig) -> DataFrame:
    """For every sale month, its whole-month enrollments by course and by the
    months between lead creation and the sale month. All months are computed
    in one pass: the month is part of the partition key of the latest-row pick."""
    rows = crm.where(F.col("prospect_id").isNotNull() & F.col("enrolled_on").isNotNull())
    with_month = _enrollment_rows(rows).withColumn(
        "month", F.trunc(F.to_date("enrolled_on"), "month"))
    latest = _latest_per(with_month, ["month", "email"])
    kept = latest.where(F.col("course_enrolled").isin(*cfg.track_courses))
    return (kept.groupBy("month", "course_enrolled", month_lag("lead_created_on", "month").alias("lag"))
            .agg(F.countDistinct("email").alias("enrollments")))
