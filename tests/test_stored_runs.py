"""Stored report runs: atomic snapshot replacement and a restartable backfill."""

import os
from datetime import date, datetime, timezone

import pytest

from conftest import data_dir
from leadlens.plans.refresh import backfill_monthly_reports, refresh_snapshot, report_months
from leadlens.sources.io import load_inputs
from leadlens.sources.sinks import current_version, read_snapshot


def test_snapshot_replaced_whole_and_untouched_by_failed_run(spark, scratch_dir):
    inputs = load_inputs(spark, data_dir("sf0.001"))
    out = os.path.join(scratch_dir, "snap")
    first = refresh_snapshot(inputs, out, "March", "2026", "1", "17",
                             datetime(2026, 3, 18, 3, 0, 0, 123456, tzinfo=timezone.utc))
    rows = first.collect()
    assert {r["synced_at"] for r in rows} == {datetime(2026, 3, 18, 3, 0, 0)}
    assert {(r["window_start"], r["window_end"]) for r in rows} == {(date(2026, 3, 1), date(2026, 3, 17))}
    version = current_version(spark, out)
    for bad in [("", "2026", "1", "2"), ("Marchh", "2026", "1", "2"), ("February", "2026", "1", "30")]:
        with pytest.raises(ValueError):
            refresh_snapshot(inputs, out, *bad, datetime(2026, 3, 19, tzinfo=timezone.utc))
    assert current_version(spark, out) == version
    second = refresh_snapshot(inputs, out, " april ", 2026, 2, 9,
                              datetime(2026, 4, 10, 1, 0, tzinfo=timezone.utc)).collect()
    assert {r["window_start"] for r in second} == {date(2026, 4, 2)}
    assert len(read_snapshot(spark, out).collect()) == len(second)
    rerun = refresh_snapshot(inputs, out, "April", 2026, 2, 9,
                             datetime(2026, 4, 10, 1, 0, tzinfo=timezone.utc)).collect()
    assert sorted(map(tuple, rerun)) == sorted(map(tuple, second))


def test_reversed_window_stores_only_total(spark, scratch_dir):
    inputs = load_inputs(spark, data_dir("sf0.001"))
    rows = refresh_snapshot(inputs, os.path.join(scratch_dir, "s"), "March", 2026, 17, 1,
                            datetime(2026, 3, 18, tzinfo=timezone.utc)).collect()
    assert [r["ad_id"] for r in rows] == ["TOTAL"] and rows[0]["spend"] is None


def test_backfill_restarts_and_redoes_one_month(spark, scratch_dir):
    inputs = load_inputs(spark, data_dir("sf0.001"))
    out = os.path.join(scratch_dir, "monthly")
    months = report_months(inputs)
    assert months
    full = backfill_monthly_reports(inputs, out).collect()
    assert {r["month"] for r in full} == set(months)
    assert sum(1 for r in full if r["ad_id"] == "TOTAL") == len(months)
    runs = {m: sorted(os.listdir(f"{out}/month={m}")) for m in months}
    again = backfill_monthly_reports(inputs, out).collect()
    assert {m: sorted(os.listdir(f"{out}/month={m}")) for m in months} == runs
    redo = backfill_monthly_reports(inputs, out, redo=(months[0],)).collect()
    assert len(os.listdir(f"{out}/month={months[0]}")) == len(runs[months[0]]) + 1
    assert sorted(map(tuple, again)) == sorted(map(tuple, full)) == sorted(map(tuple, redo))


def test_quarantine_and_clean_tables_make_up_the_input(spark, scratch_dir):
    from leadlens.operators.ads import store_quarantine
    from leadlens.sources.io import load_table
    ad_daily = load_table(spark, data_dir("odd"), "ad_daily")
    q, c = os.path.join(scratch_dir, "q"), os.path.join(scratch_dir, "c")
    store_quarantine(ad_daily, q, c)
    quarantined, clean = read_snapshot(spark, q), read_snapshot(spark, c)
    assert quarantined.count() + clean.count() == ad_daily.count()
    assert set(clean.columns) == set(ad_daily.columns)
    assert {r["reason"] for r in quarantined.select("reason").distinct().collect()} <= {
        "null", "invalid", "missing"}


def test_lead_tables_one_per_channel(spark, scratch_dir):
    from leadlens.operators.merge import lead_events, store_lead_tables
    inputs = load_inputs(spark, data_dir("odd"))
    folders = store_lead_tables(lead_events(inputs.signups, inputs.inbound_forms,
                                            inputs.applications), scratch_dir)
    ids = {"signup": ("signups", "signup_id"), "inbound": ("inbound_forms", "response_id"),
           "application": ("applications", "application_id")}
    for channel, folder in folders.items():
        table, key = ids[channel]
        stored = read_snapshot(spark, folder)
        assert stored.count() == getattr(inputs, table).select(key).distinct().count()
        assert stored.select("source_id").distinct().count() == stored.count()


def test_audit_jobs_store_their_tables(spark):
    """Both jobs answer from what they stored, and the stored tables together hold every row."""
    from leadlens.plans import jobs
    from leadlens.sources.io import load_table
    from leadlens.sources.sinks import run_folder
    base = data_dir("odd")
    quarantined = jobs.ad_payload_quarantine(spark, base)
    folder = run_folder(spark, base, "ad_payloads")
    total = quarantined.count() + read_snapshot(spark, f"{folder}/clean").count()
    assert total == load_table(spark, base, "ad_daily").count()
    events = jobs.lead_table_dedup(spark, base)
    folder = run_folder(spark, base, "lead_tables")
    stored = {c: read_snapshot(spark, f"{folder}/{c}").count() for c in ("signup", "inbound", "application")}
    assert {r["channel"]: r["count"] for r in events.groupBy("channel").count().collect()} == stored


def test_profiles_list_every_column_of_empty_tables(spark):
    from leadlens.operators import quality
    from leadlens.sources.schemas import TABLES
    empty = {name: spark.createDataFrame([], schema) for name, schema in TABLES.items()}
    profile = quality.input_profile(empty).collect()
    assert {(r["table_name"], r["column_name"]) for r in profile} == {(n, c) for n, s in TABLES.items() for c in s.names}
    assert {r["rows"] for r in profile} == {0}
    assert {tuple(r)[2:] for r in quality.contact_quality_profile(empty).collect()} == {(0,) * 5}


def test_schema_mismatch_fails_the_load(spark, scratch_dir):
    from leadlens.sources.io import SchemaMismatch, load_table
    bad = os.path.join(scratch_dir, "ad_aliases.parquet")
    spark.createDataFrame([("a", 1)], "variant string, canonical int").write.parquet(bad)
    with pytest.raises(SchemaMismatch):
        load_table(spark, scratch_dir, "ad_aliases")


def test_command_line_refresh(spark, scratch_dir, capsys):
    from leadlens.__main__ import main
    out = os.path.join(scratch_dir, "cli")
    args = ["--base", data_dir("sf0.001"), "--out", out, "--month", "june", "--year", "2026",
            "--first-day", "2", "--last-day", "29", "--format", "csv"]
    assert main(args, spark) == 0
    stored = read_snapshot(spark, out, "csv")
    assert stored.columns[:4] == ["Ad ID", "Ad Name", "Ad Group Name", "Campaign Name"] and len(stored.columns) == 29 + 3
    ids = [r["Ad ID"] for r in stored.collect()]
    assert "synced_at" in stored.columns and ids.index("TOTAL") == len(ids) - 1
    with pytest.raises(ValueError):
        main([*args[:4], "--month", "Juno", *args[6:]], spark)
    assert len(os.listdir(out)) == 1
