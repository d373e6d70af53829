"""Streaming feeds: files arriving in several batches, with a restart, give
the same result as one batch over the whole tables."""

import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from compare import compare, duck_connection
from conftest import data_dir
from leadlens.operators import tables_sql as S
from leadlens.streaming import feeds
from leadlens.sources.io import load_table
from leadlens.sources.sinks import current_parts, merge_into_parts, read_parts

TABLES = ("signups", "inbound_forms", "applications", "ad_daily", "crm_activity", "ad_aliases")


def split_files(src: str, dst: str, parts: int) -> dict[str, list[str]]:
    """Write each table as ``parts`` files, rows shuffled so loads and
    restatements arrive out of order."""
    out = {}
    for t in TABLES:
        table = pq.read_table(f"{src}/{t}.parquet")
        n = table.num_rows
        order = sorted(range(n), key=lambda i: (i * 7919) % max(n, 1))
        table = table.take(order)
        files = []
        for k in range(parts if t != "ad_aliases" else 1):
            chunk = table.slice(k * n // parts, (k + 1) * n // parts - k * n // parts) \
                if t != "ad_aliases" else table
            path = f"{dst}/{t}-{k:03d}.parquet"
            files.append(path)
            pq.write_table(chunk, path)
        out[t] = files
    return out


@pytest.fixture()
def arriving(scratch_dir):
    incoming = os.path.join(scratch_dir, "incoming")
    staged = os.path.join(scratch_dir, "staged")
    os.makedirs(incoming)
    os.makedirs(staged)
    files = split_files(data_dir("sf0.001"), staged, 4)
    return scratch_dir, incoming, files


def _deliver(files, incoming, upto):
    for t, paths in files.items():
        for p in paths[:upto] if t != "ad_aliases" else paths:
            target = os.path.join(incoming, os.path.basename(p))
            if not os.path.exists(target):
                os.link(p, target)


@pytest.mark.parametrize("feed", ["daily_leads", "ad_spend", "prospect_funnel"])
def test_feed_survives_restart_and_matches_batch(spark, arriving, feed):
    scratch, incoming, files = arriving
    out, chk = os.path.join(scratch, "out"), os.path.join(scratch, "chk")
    aliases = load_table(spark, data_dir("sf0.001"), "ad_aliases")

    def run():
        if feed == "daily_leads":
            return feeds.run_daily_leads(spark, incoming, aliases, out, chk, max_files=1)
        if feed == "ad_spend":
            return feeds.run_ad_spend(spark, incoming, out, chk, max_files=1)
        return feeds.run_prospect_funnel(spark, incoming, out, chk, max_files=1)

    _deliver(files, incoming, 2)
    run()
    _deliver(files, incoming, 4)
    got = run()
    again = run()
    sql = getattr(S, f"STREAMING_{feed.upper()}_SQL")
    con = duck_connection(data_dir("sf0.001"))
    assert compare(got, con, sql) == []
    assert compare(again, con, sql) == []


@pytest.mark.parametrize("table", ["crm_activity", "ad_daily"])
def test_incremental_file_merge_survives_restart(spark, arriving, table):
    scratch, incoming, files = arriving
    out, chk = os.path.join(scratch, "out"), os.path.join(scratch, "chk")
    run = feeds.run_activity_merge if table == "crm_activity" else feeds.run_restatement_merge
    _deliver(files, incoming, 1)
    run(spark, incoming, out, chk, max_files=1)
    _deliver(files, incoming, 3)
    run(spark, incoming, out, chk, max_files=1)
    _deliver(files, incoming, 4)
    got = run(spark, incoming, out, chk, max_files=2)
    sql = S.CRM_ACTIVITY_INCREMENTAL_MERGE_SQL if table == "crm_activity" \
        else S.AD_DAILY_RESTATEMENT_MERGE_SQL
    assert compare(got.select(*load_table(spark, data_dir("sf0.001"), table).columns),
                   duck_connection(data_dir("sf0.001")), sql) == []


def test_a_merge_writes_changed_parts_only_and_reads_each_once(spark, scratch_dir):
    def merge(*days):
        rows = spark.createDataFrame([(d, n) for d, n in days], "day string, n int")
        merge_into_parts(rows, scratch_dir, F.substring("day", 1, 7), lambda df: df.groupBy("day").agg(F.max("n").alias("n")))
        return current_parts(spark, scratch_dir)

    first = merge(("2026-01-01", 1), ("2026-02-01", 1))
    for n in range(5):
        last = merge(("2026-02-01", n), ("2026-02-02", n))
    assert last.keys() == first.keys() == {"2026-01", "2026-02"}
    assert last["2026-01"] == first["2026-01"] and last["2026-02"] != first["2026-02"]
    table = read_parts(spark, scratch_dir, spark.createDataFrame([], "day string, n int").schema)
    assert sorted(map(tuple, table.collect())) == [("2026-01-01", 1), ("2026-02-01", 4), ("2026-02-02", 4)]
    assert len(table.inputFiles()) == 2


def test_a_file_written_again_under_its_name_counts_anew(spark, scratch_dir):
    rows = load_table(spark, data_dir("sf0.001"), "crm_activity").where("activity_id IS NOT NULL").dropDuplicates(["activity_id"])
    table = pq.read_table(f"{data_dir('sf0.001')}/crm_activity.parquet")
    pq.write_table(table, f"{scratch_dir}/crm_activity.parquet")
    assert feeds.crm_activity_incremental_merge(spark, scratch_dir).count() == rows.count()
    pq.write_table(table.slice(0, 1), f"{scratch_dir}/crm_activity.parquet")
    assert feeds.crm_activity_incremental_merge(spark, scratch_dir).count() == 1
    pq.write_table(table.slice(0, 0), f"{scratch_dir}/crm_activity-2.parquet")
    assert feeds.crm_activity_incremental_merge(spark, scratch_dir).count() == 1
