"""Stored report runs: the stamped snapshot refresh and the monthly backfill."""

from __future__ import annotations

import hashlib
from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlens.config import DEFAULT_CONFIG, DEFAULT_WINDOW, ReportConfig, ReportWindow
from leadlens.plans.report import FunnelReport, present
from leadlens.sources.io import Inputs, load_inputs, stamp_run
from leadlens.sources.schemas import TABLES
from leadlens.sources.sinks import (committed_children, file_stamps, read_snapshot, run_folder, write_run,
                                    write_snapshot)


def refresh_snapshot(inputs: Inputs, out_path: str, month: str, year: str | int,
                     first_day: str | int, last_day: str | int, clock: datetime,
                     cfg: ReportConfig = DEFAULT_CONFIG, fmt: str = "parquet") -> DataFrame:
    """Validate typed window arguments, compute the report, stamp it and
    replace the stored snapshot atomically. Returns the stored snapshot.

    Invalid arguments raise before anything is written. The stored snapshot
    becomes the new run only once it is completely written, and rerunning
    with the same arguments and clock stores the same rows again. A ``csv``
    snapshot is one for readers: labelled columns in display order, TOTAL last.
    """
    w = ReportWindow.from_typed(month, year, first_day, last_day)
    synced = clock.astimezone(timezone.utc).replace(tzinfo=None) if clock.tzinfo else clock
    synced = synced.replace(microsecond=0)
    report = FunnelReport(inputs, w, cfg).report
    write_snapshot(stamp_run(present(report, cfg) if fmt == "csv" else report, w, synced), out_path, fmt)
    return read_snapshot(inputs.ad_daily.sparkSession, out_path, fmt)


def report_snapshot_refresh(spark: SparkSession, base: str, window: ReportWindow | None = None,
                            clock: datetime | None = None, out_path: str | None = None,
                            cfg: ReportConfig | None = None) -> DataFrame:
    """Refresh the stored snapshot for ``window`` (typed as month name, year
    and days) into ``out_path``, by default a folder in the shared checkpoint
    location keyed by the input folder."""
    w = window or DEFAULT_WINDOW
    clock = clock or datetime.now(timezone.utc)
    out = out_path or run_folder(spark, base, "report_snapshot")
    return refresh_snapshot(load_inputs(spark, base), out, w.start.strftime("%B"), w.start.year,
                            w.start.day, w.end.day, clock, cfg or DEFAULT_CONFIG)


def report_months(inputs: Inputs, cfg: ReportConfig = DEFAULT_CONFIG) -> list[date]:
    """First days of the months with in-scope ad delivery (a handful of rows)."""
    months = (inputs.ad_daily
              .where((F.col("platform") == F.lit(cfg.platform))
                     & F.col("campaign_name").isin(*cfg.campaigns) & F.col("date").isNotNull())
              .select(F.trunc("date", "month").alias("month")).distinct().orderBy("month"))
    return [r["month"] for r in months.collect()]


def monthly_report(inputs: Inputs, month: date, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """The whole-month report without its ordering column, tagged by month."""
    w = ReportWindow.whole_month(month.year, month.month)
    report = FunnelReport(inputs, w, cfg).report
    return report.drop("row_order").withColumn("month", F.lit(month))


def backfill_monthly_reports(inputs: Inputs, out_path: str, cfg: ReportConfig = DEFAULT_CONFIG,
                             redo: tuple[date, ...] = ()) -> DataFrame:
    """Store one partition per report month under ``out_path``.

    Months with a committed run are skipped, so a restart computes only the
    rest; months in ``redo`` are computed again as a newer run, which then
    replaces the month wholly for readers. Each month is its own Spark job
    over the whole tables; no month depends on another.
    """
    spark = inputs.ad_daily.sparkSession
    months = report_months(inputs, cfg)
    for m in months:
        folder = f"{out_path.rstrip('/')}/month={m.isoformat()}"
        if m not in redo and committed_children(spark, folder, "run="):
            continue
        write_run(monthly_report(inputs, m, cfg).drop("month"), folder)
    stored = None
    for m in months:
        runs = committed_children(spark, f"{out_path.rstrip('/')}/month={m.isoformat()}", "run=")
        part = spark.read.parquet(runs[-1]).withColumn("month", F.lit(m))
        stored = part if stored is None else stored.unionByName(part)
    if stored is None:
        return monthly_report(inputs, date(1970, 1, 1), cfg).where(F.lit(False))
    return stored


def monthly_report_backfill(spark: SparkSession, base: str, out_path: str | None = None,
                            cfg: ReportConfig | None = None) -> DataFrame:
    """The stored monthly reports over the tables under ``base``, computed where missing.

    By default they lie in a folder for the present names, sizes and times of all input
    files: a restart goes on where the last run stopped, and changed inputs are reported anew."""
    if out_path is None:
        files = sorted(file_stamps(spark, base, TABLES).items())
        out_path = f"{run_folder(spark, base, 'monthly_report')}/{hashlib.sha1(repr(files).encode()).hexdigest()[:12]}"
    return backfill_monthly_reports(load_inputs(spark, base), out_path, cfg or DEFAULT_CONFIG)
