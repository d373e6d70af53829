"""Enrollment propensity: which of the window's leads are likely to enroll.

A lead is a non-blank touch email of a window. Its features come from its
touches in that window: touch count, channels used, qualified flag, distinct
ad keys, whether a phone was given, and how early in the window it first
appeared. The label is whether a CRM row with that (strictly cleaned) email
records an enrollment in a report track within ``horizon_days`` after the
window starts.

The model is a Spark ML logistic regression trained on the leads of the
months before the window (each labelled on its own horizon) and applied to
the window's leads; features and labels are distributed aggregations, and
training runs on the executors. When the training months hold only one
class, every lead gets that class's observed rate.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadlens.config import ReportConfig, ReportWindow
from leadlens.functions.columns import day_start, email_strict, flag
from leadlens.operators.touches import all_touches

FEATURES = ("touches", "signup", "inbound", "application", "is_icp", "ads", "has_phone",
            "first_day")


def lead_features(touches: DataFrame, w: ReportWindow) -> DataFrame:
    """One row per lead email with its touch features."""
    rows = touches.where(F.col("email").isNotNull() & (F.col("email") != ""))
    has_phone = F.col("phone").isNotNull() & (F.col("phone") != "")
    return rows.groupBy("email").agg(
        F.count(F.lit(1)).cast("double").alias("touches"),
        *[F.max(flag(F.col("channel") == c)).cast("double").alias(c)
          for c in ("signup", "inbound", "application")],
        F.max("is_icp").cast("double").alias("is_icp"),
        F.count_distinct("ad_key").cast("double").alias("ads"),
        F.max(flag(has_phone)).cast("double").alias("has_phone"),
        F.datediff(F.to_date(F.min("event_at")), F.lit(w.start)).cast("double").alias("first_day"))


def enrolled_emails(crm: DataFrame, w: ReportWindow, cfg: ReportConfig,
                    horizon_days: int) -> DataFrame:
    """Strict emails with an enrollment in a report track from the window's
    start through ``horizon_days`` later."""
    hi = w.start + timedelta(days=horizon_days)
    return (crm.where(F.col("course_enrolled").isin(*cfg.track_courses)
                      & (F.col("enrolled_on") >= day_start(w.start))
                      & (F.col("enrolled_on") < day_start(hi)))
            .select(email_strict("email").alias("email")).where(F.col("email").isNotNull())
            .distinct().withColumn("label", F.lit(1.0)))


def labelled_leads(inputs, lookup: DataFrame, w: ReportWindow, cfg: ReportConfig,
                   horizon_days: int) -> DataFrame:
    touches = all_touches(inputs, lookup, w, cfg, with_time=True)
    feats = lead_features(touches, w)
    labels = enrolled_emails(inputs.crm_activity, w, cfg, horizon_days)
    return feats.join(labels, "email", "left").withColumn(
        "label", F.coalesce(F.col("label"), F.lit(0.0)))


def _pipeline() -> Pipeline:
    return Pipeline(stages=[
        VectorAssembler(inputCols=list(FEATURES), outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01)])


def training_windows(w: ReportWindow, months: int = 3) -> list[ReportWindow]:
    """The ``months`` whole calendar months before ``w``, latest first."""
    out, cursor = [], w.month_start
    for _ in range(months):
        prev = cursor - timedelta(days=1)
        out.append(ReportWindow.whole_month(prev.year, prev.month))
        cursor = prev.replace(day=1)
    return out


def fit_and_score(train: DataFrame, leads: DataFrame) -> DataFrame:
    """Fit on ``train`` and add ``propensity`` to ``leads``."""
    stats = train.agg(F.count(F.lit(1)).alias("n"), F.sum("label").alias("pos")).first()
    n, pos = stats["n"], stats["pos"] or 0.0
    if n == 0 or pos in (0, n):
        rate = float(pos) / n if n else 0.0
        return leads.withColumn("propensity", F.lit(rate))
    model = _pipeline().fit(train)
    return model.transform(leads).withColumn(
        "propensity", vector_to_array("probability")[1]).drop("raw", "features", "rawPrediction",
                                                            "probability", "prediction")


def training_set(inputs, lookup: DataFrame, w: ReportWindow, cfg: ReportConfig,
                 horizon_days: int, months: int) -> DataFrame:
    parts = [labelled_leads(inputs, lookup, t, cfg, horizon_days)
             for t in training_windows(w, months)]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def enrollment_propensity(inputs, lookup: DataFrame, w: ReportWindow, cfg: ReportConfig,
                          horizon_days: int = 45, months: int = 3) -> DataFrame:
    """The window's leads with their features and enrollment probability."""
    train = training_set(inputs, lookup, w, cfg, horizon_days, months)
    current = lead_features(all_touches(inputs, lookup, w, cfg, with_time=True), w)
    return fit_and_score(train, current).select("email", *FEATURES, "propensity")


def area_under_roc(scored: DataFrame) -> float:
    """Area under the ROC curve of ``propensity`` against ``label``."""
    return BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="propensity") \
        .evaluate(scored)
