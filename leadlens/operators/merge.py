"""Keeping current tables from repeated and restated loads.

Both merges are idempotent reductions: merging a batch into a table equals
reducing the union of everything ever loaded, so loads may arrive in any
order, in any batching, and a rerun after a stop gives the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadlens.operators.touches import application_event_time
from leadlens.sources.sinks import write_snapshot

AD_DAY_KEY = ("ad_id", "date")


def latest_restatements(ad_daily: DataFrame) -> DataFrame:
    """One row per ``(ad_id, date)``: the load with the greatest ``loaded_at``.

    A max-of-struct aggregate, so each task keeps one row per ad and day
    before the shuffle. Rows equal in ad, day and load time are copies, so
    the pick is unique.
    """
    payload = [c for c in ad_daily.columns if c not in (*AD_DAY_KEY, "loaded_at")]
    latest = F.max(F.struct(F.col("loaded_at").alias("loaded_at"),
                            *[F.col(c).alias(c) for c in payload]))
    return (ad_daily.groupBy(*AD_DAY_KEY).agg(latest.alias("_s"))
            .select(*[F.col(c) if c in AD_DAY_KEY else F.col(f"_s.{c}").alias(c)
                      for c in ad_daily.columns]))


def merge_restatements(current: DataFrame | None, batch: DataFrame) -> DataFrame:
    """The current table after upserting ``batch``: a later load of an ad and
    day replaces an earlier one, an older load never replaces a newer one."""
    rows = batch if current is None else current.unionByName(batch)
    return latest_restatements(rows)


def dedupe_by_id(df: DataFrame, key: str) -> DataFrame:
    """One row per id; rows sharing an id are identical copies."""
    return df.dropDuplicates([key])


def merge_new_rows(current: DataFrame | None, batch: DataFrame, key: str) -> DataFrame:
    """Rows of ``batch`` whose id is not yet in ``current``, once each."""
    fresh = dedupe_by_id(batch, key)
    return fresh if current is None else fresh.join(current.select(key), key, "left_anti")


def lead_events(signups: DataFrame, inbound_forms: DataFrame,
                applications: DataFrame) -> dict[str, DataFrame]:
    """Deduplicated lead events per channel, keyed by ``(channel, source_id)``,
    with raw contact fields and the event time."""
    cols = ["utm_medium", "utm_source", "email", "phone"]
    return {
        "signup": dedupe_by_id(signups, "signup_id").select(
            F.lit("signup").alias("channel"), F.col("signup_id").alias("source_id"), *cols,
            F.col("date_joined").alias("event_at")),
        "inbound": dedupe_by_id(inbound_forms, "response_id").select(
            F.lit("inbound").alias("channel"), F.col("response_id").alias("source_id"), *cols,
            F.col("created_at").alias("event_at")),
        "application": dedupe_by_id(applications, "application_id").select(
            F.lit("application").alias("channel"), F.col("application_id").alias("source_id"),
            *cols, application_event_time().alias("event_at")),
    }


def store_lead_tables(events: dict[str, DataFrame], out_path: str) -> dict[str, str]:
    """Store one deduplicated table per channel under ``out_path`` (each a
    snapshot, replaced whole for readers on rerun). Returns each channel's
    table folder, read with :func:`leadlens.sources.sinks.read_snapshot`."""
    folders = {}
    for channel, df in events.items():
        folder = f"{out_path.rstrip('/')}/{channel}"
        write_snapshot(df, folder)
        folders[channel] = folder
    return folders
