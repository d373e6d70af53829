"""Structured Streaming jobs that keep result tables current as files arrive.

Each job reads an input table as a file stream with its declared schema and
a checkpoint, so a restart resumes after the last committed micro-batch.

Every result is an idempotent, order-independent reduction per key (a
distinct, a min, a max, a latest-by-load-time). Each micro-batch is reduced and merged into
a stored table that is kept in parts, by month or by key. Only parts that have new
rows are written again, and reading costs the same however many batches came before. A
replayed batch changes nothing, and rows may arrive in any order, however late.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlens.config import DEFAULT_CONFIG, ReportConfig
from leadlens.functions.columns import email_light, is_paid_source
from leadlens.operators.aliases import alias_lookup, resolve_ad_key
from leadlens.operators.merge import latest_restatements
from leadlens.operators.touches import application_event_time
from leadlens.sources.io import load_table
from leadlens.sources.schemas import TABLES
from leadlens.sources.sinks import feed_folder, merge_into_parts, read_parts


def file_stream(spark: SparkSession, folder: str, name: str,
                max_files: int | None = None) -> DataFrame:
    """Stream the files of table ``name`` under ``folder``: ``<name>*.parquet``, each a file or
    a folder of part files."""
    reader = spark.readStream.schema(TABLES[name])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(f"{folder.rstrip('/')}/{name}*.parquet")


def month_of(day: Column) -> Column:
    """The month of a date or timestamp as the name of a part; 'none' for null."""
    return F.coalesce(F.date_format(day, "yyyy-MM"), F.lit("none"))


def key_part(key: str, parts: int = 64) -> Column:
    """One of ``parts`` names for parts, by the key's hash."""
    return F.pmod(F.xxhash64(key), F.lit(parts)).cast("string")


def _run(stream: DataFrame, path: str, checkpoint: str, part: Column, partial, combine=None) -> DataFrame:
    """Drain the stream's available files into the table at ``path`` and return it.
    ``partial`` reduces a batch, and ``combine`` (by default the same) stored and new rows."""
    def write(batch: DataFrame, batch_id: int) -> None:
        merge_into_parts(partial(batch), path, part, combine or partial)

    query = (stream.writeStream.foreachBatch(write)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    spark = stream.sparkSession
    return read_parts(spark, path, partial(spark.createDataFrame([], stream.schema)).schema)


# -- daily paid leads ----------------------------------------------------------

def lead_stream_touches(spark: SparkSession, folder: str, ad_aliases: DataFrame,
                        cfg: ReportConfig = DEFAULT_CONFIG,
                        max_files: int | None = None) -> DataFrame:
    """Paid touches of all three channels as one stream, with their day
    (stored day for signups, local day otherwise); no window."""
    lookup = alias_lookup(ad_aliases)

    def local(c):
        return F.to_date(F.convert_timezone(F.lit("UTC"), F.lit(cfg.local_tz), c))

    def shape(df, channel, day, cond):
        keyed = resolve_ad_key(df.where(cond), "utm_medium", lookup)
        return keyed.select(F.lit(channel).alias("channel"), day.alias("day"), "ad_key",
                            email_light("email").alias("email"))

    signups = shape(file_stream(spark, folder, "signups", max_files), "signup",
                    F.to_date("date_joined"),
                    is_paid_source("utm_source", cfg)
                    & (F.col("course_slug") == cfg.signup_course_slug)
                    & (F.col("marketing_slug") == cfg.signup_marketing_slug))
    inbound = shape(file_stream(spark, folder, "inbound_forms", max_files), "inbound",
                    local(F.col("created_at")),
                    is_paid_source("utm_source", cfg)
                    & F.col("from_source").isin(*cfg.inbound_placements))
    apps = shape(file_stream(spark, folder, "applications", max_files), "application",
                 local(application_event_time()),
                 is_paid_source("utm_source", cfg)
                 & F.col("course_slug").isin(*cfg.application_courses)
                 & application_event_time().isNotNull())
    return signups.unionByName(inbound).unionByName(apps)


def _daily_lead_pairs(rows: DataFrame) -> DataFrame:
    """Distinct (channel, day, ad_key, email) pairs. A null email is kept as
    one pair so a key whose touches carry no email still has a (zero) row."""
    return rows.select("channel", "day", "ad_key", "email").distinct()


def daily_leads_from_pairs(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy("channel", "day", "ad_key").agg(
        F.count("email").alias("leads"))


def run_daily_leads(spark: SparkSession, folder: str, ad_aliases: DataFrame, out_path: str,
                    checkpoint: str, cfg: ReportConfig = DEFAULT_CONFIG,
                    max_files: int | None = None) -> DataFrame:
    """Bring the stored daily paid-lead counts up to date with every file in
    ``folder``. The stored state is the set of distinct (channel, day, key,
    email) pairs; counts are derived from it, so late rows update old days."""
    stream = lead_stream_touches(spark, folder, ad_aliases, cfg, max_files)
    return daily_leads_from_pairs(_run(stream, out_path, checkpoint, month_of(F.col("day")), _daily_lead_pairs))


# -- monthly ad spend ----------------------------------------------------------

def monthly_spend(current: DataFrame) -> DataFrame:
    """Monthly spend and delivery per ad from the current restated rows."""
    return current.groupBy("ad_id", F.trunc("date", "month").alias("month")).agg(
        F.sum("cost").cast("decimal(18,2)").alias("spend"),
        F.sum("impressions").alias("impressions"),
        F.coalesce(F.sum("outbound_clicks"), F.lit(0)).cast("long").alias("link_clicks"))


def run_ad_spend(spark: SparkSession, folder: str, out_path: str, checkpoint: str,
                 max_files: int | None = None) -> DataFrame:
    """Keep the current (latest load per ad and day) delivery table up to date
    and return monthly spend derived from it; a restatement arriving later
    revises its month."""
    return monthly_spend(run_restatement_merge(spark, folder, out_path, checkpoint, max_files))


# -- per-prospect funnel state ---------------------------------------------------

def prospect_state_delta(rows: DataFrame, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per prospect: earliest lead-stage assignment, stages reached and the
    latest modification. Every field is a min or max, so partial states of
    any batches combine into the same final state."""
    assign = F.col("event").isin(*cfg.assignment_events) & (F.col("prospect_stage") == cfg.lead_stage)
    stage = F.col("event") == cfg.stage_event
    return rows.where(F.col("prospect_id").isNotNull()).groupBy("prospect_id").agg(
        F.min(F.when(assign, F.col("modified_on"))).alias("first_assigned_at"),
        *[F.max(F.coalesce(stage & (F.col("current_stage") == s), F.lit(False))).alias(n)
          for n, s in zip(("reached_prospect", "reached_scheduled", "reached_done"), cfg.stages)],
        F.max("modified_on").alias("last_modified_on"))


def combine_prospect_states(states: DataFrame) -> DataFrame:
    return states.groupBy("prospect_id").agg(
        F.min("first_assigned_at").alias("first_assigned_at"),
        *[F.max(c).alias(c) for c in ("reached_prospect", "reached_scheduled", "reached_done")],
        F.max("last_modified_on").alias("last_modified_on"))


def run_prospect_funnel(spark: SparkSession, folder: str, out_path: str, checkpoint: str,
                        cfg: ReportConfig = DEFAULT_CONFIG,
                        max_files: int | None = None) -> DataFrame:
    """Keep the per-prospect funnel table up to date with CRM files."""
    stream = file_stream(spark, folder, "crm_activity", max_files)
    return _run(stream, out_path, checkpoint, key_part("prospect_id"),
                lambda batch: prospect_state_delta(batch, cfg), combine_prospect_states).select(
        "prospect_id", "first_assigned_at", "reached_prospect", "reached_scheduled",
        "reached_done", "last_modified_on")


# -- jobs over a folder of input files --------------------------------------------

def _folders(spark: SparkSession, base: str, name: str, *tables: str) -> tuple[str, str]:
    root = feed_folder(spark, base, name, tables)
    return f"{root}/table", f"{root}/checkpoint"


def streaming_daily_leads(spark: SparkSession, base: str,
                          cfg: ReportConfig | None = None) -> DataFrame:
    """Daily paid leads per channel and ad key, kept current from the lead
    files under ``base``."""
    out, chk = _folders(spark, base, "streaming_daily_leads", "signups", "inbound_forms", "applications", "ad_aliases")
    return run_daily_leads(spark, base, load_table(spark, base, "ad_aliases"), out, chk,
                           cfg or DEFAULT_CONFIG)


def streaming_ad_spend(spark: SparkSession, base: str) -> DataFrame:
    """Monthly spend per ad, kept current from the delivery files under ``base``."""
    out, chk = _folders(spark, base, "streaming_ad_spend", "ad_daily")
    return run_ad_spend(spark, base, out, chk)


def streaming_prospect_funnel(spark: SparkSession, base: str,
                              cfg: ReportConfig | None = None) -> DataFrame:
    """Per-prospect funnel state, kept current from the CRM files under ``base``."""
    out, chk = _folders(spark, base, "streaming_prospect_funnel", "crm_activity")
    return run_prospect_funnel(spark, base, out, chk, cfg or DEFAULT_CONFIG)


# -- incremental loads of input files ----------------------------------------------

def run_activity_merge(spark: SparkSession, folder: str, out_path: str, checkpoint: str,
                       max_files: int | None = None) -> DataFrame:
    """Merge new CRM activity files from ``folder`` into the stored activity
    table (one row per activity id) and return it. The stream's checkpoint
    records which files were loaded, so a restart skips them. Copies of a row
    share its month, so a month's part is all that a late copy must be compared with."""
    return _run(file_stream(spark, folder, "crm_activity", max_files), out_path, checkpoint,
                month_of(F.col("modified_on")), lambda df: df.dropDuplicates(["activity_id"]))


def run_restatement_merge(spark: SparkSession, folder: str, out_path: str, checkpoint: str,
                          max_files: int | None = None) -> DataFrame:
    """Upsert new ad delivery files into the stored current table: per ad and
    day the load with the greatest ``loaded_at``, whatever the arrival order."""
    return _run(file_stream(spark, folder, "ad_daily", max_files), out_path, checkpoint,
                month_of(F.col("date")), latest_restatements)


def crm_activity_incremental_merge(spark: SparkSession, base: str) -> DataFrame:
    """The deduplicated CRM activity table kept from the files under ``base``."""
    out, chk = _folders(spark, base, "crm_activity_incremental_merge", "crm_activity")
    return run_activity_merge(spark, base, out, chk)


def ad_daily_restatement_merge(spark: SparkSession, base: str) -> DataFrame:
    """The current ad delivery table (latest load per ad and day) kept from
    the files under ``base``."""
    out, chk = _folders(spark, base, "ad_daily_restatement_merge", "ad_daily")
    return run_restatement_merge(spark, base, out, chk)
