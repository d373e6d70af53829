"""CRM change-log views: current state, stage history and stage transitions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leadlens.config import ReportConfig


def _one_per_activity(crm: DataFrame, *columns: str) -> DataFrame:
    """``(prospect_id, activity_id, modified_on, *columns)`` of rows with a
    prospect and a modified time, once per activity id. Rows sharing an id are
    copies, so a distinct over the few needed columns is enough (a hash
    aggregate on the keys, no per-column buffers)."""
    return (crm.where(F.col("prospect_id").isNotNull() & F.col("modified_on").isNotNull())
            .select("prospect_id", "activity_id", "modified_on", *columns).distinct())


def crm_prospect_latest_state(crm: DataFrame) -> DataFrame:
    """Each prospect's most recently modified row (ties: greatest activity id).

    A max-of-struct aggregate: the partial step on every task keeps one row
    per prospect, so a catch-all prospect never gathers its rows in one place.
    """
    rows = crm.where(F.col("prospect_id").isNotNull() & F.col("modified_on").isNotNull())
    payload = [c for c in crm.columns if c not in ("modified_on", "activity_id")]
    latest = F.max(F.struct(F.col("modified_on").alias("modified_on"),
                            F.col("activity_id").alias("activity_id"),
                            *[F.col(c).alias(c) for c in payload]))
    return rows.groupBy(F.col("prospect_id").alias("_pid")).agg(latest.alias("_s")) \
        .select(*[F.col(f"_s.{c}").alias(c) for c in crm.columns])


def with_previous(rows: DataFrame, key: str, ts: str, tie: str, value: str,
                  grain: str = "day") -> DataFrame:
    """Add ``_first`` (first row of its key's sequence ordered by ``ts, tie``)
    and ``_prev`` (``value`` of the row before) to every row.

    A two-level scan: rows are ordered within ``(key, time bucket)`` only,
    and each bucket learns the last value of the key's previous bucket from a
    one-row-per-bucket summary taken from the same window pass. A key holding
    a large share of all rows is thus spread over many buckets instead of
    being sorted in one task.
    """
    bucketed = rows.withColumn("_bucket", F.date_trunc(grain, F.col(ts)))
    local = Window.partitionBy(key, "_bucket").orderBy(ts, tie)
    whole = local.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    ordered = bucketed.withColumns({
        "_rn": F.row_number().over(local),
        "_prev_local": F.lag(value).over(local),
        "_bucket_last": F.last(value).over(whole),
    })
    seq = Window.partitionBy(key).orderBy("_bucket")
    carried = (ordered.where(F.col("_rn") == 1)
               .select(key, "_bucket",
                       F.lag("_bucket_last").over(seq).alias("_prev_bucket"),
                       F.lag("_bucket").over(seq).isNull().alias("_first_bucket")))
    first_in_bucket = F.col("_rn") == 1
    return (ordered.join(carried, [key, "_bucket"])
            .withColumn("_first", first_in_bucket & F.col("_first_bucket"))
            .withColumn("_prev", F.when(first_in_bucket, F.col("_prev_bucket"))
                        .otherwise(F.col("_prev_local")))
            .drop("_prev_local", "_prev_bucket", "_first_bucket", "_bucket_last"))


def prospect_stage_history(crm: DataFrame, grain: str = "day") -> DataFrame:
    """One validity interval per run of equal ``prospect_stage`` values
    (null equals null) in each prospect's time-ordered activity.

    Change points come from :func:`with_previous`; run numbers are a running
    count of change points, made global per prospect by adding the counts of
    earlier buckets; each run is then one grouped row, and a run's end is the
    start of the next run, found by an equi-join on the run number.
    """
    rows = _one_per_activity(crm, "prospect_stage")
    marked = with_previous(rows, "prospect_id", "modified_on", "activity_id", "prospect_stage",
                           grain)
    changed = F.col("_first") | ~F.col("prospect_stage").eqNullSafe(F.col("_prev"))
    local = Window.partitionBy("prospect_id", "_bucket").orderBy("modified_on", "activity_id")
    marked = marked.withColumn("_chg", F.when(changed, 1).otherwise(0)).withColumns({
        "_local_run": F.sum("_chg").over(local.rowsBetween(Window.unboundedPreceding, 0)),
        "_bucket_runs": F.sum("_chg").over(
            local.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)),
        "_rn2": F.row_number().over(local),
    })
    before = (Window.partitionBy("prospect_id").orderBy("_bucket")
              .rowsBetween(Window.unboundedPreceding, -1))
    offsets = (marked.where(F.col("_rn2") == 1)
               .select("prospect_id", "_bucket",
                       F.coalesce(F.sum("_bucket_runs").over(before), F.lit(0)).alias("_offset")))
    numbered = marked.join(offsets, ["prospect_id", "_bucket"]).withColumn(
        "_run", F.col("_offset") + F.col("_local_run"))
    runs = numbered.groupBy("prospect_id", "_run").agg(
        F.min(F.struct(F.col("modified_on").alias("t"), F.col("activity_id").alias("i"),
                       F.col("prospect_stage").alias("s"))).alias("_head"),
        F.count(F.lit(1)).alias("rows"))
    runs = runs.select("prospect_id", "_run", F.col("_head.s").alias("prospect_stage"),
                       F.col("_head.t").alias("valid_from"), "rows")
    following = runs.select("prospect_id", (F.col("_run") - 1).alias("_run"),
                            F.col("valid_from").alias("valid_to"))
    return runs.join(following, ["prospect_id", "_run"], "left").select(
        "prospect_id", "prospect_stage", "valid_from", "valid_to", "rows")


def stage_transition_counts(crm: DataFrame, cfg: ReportConfig, grain: str = "day") -> DataFrame:
    """Counts of consecutive stage-change pairs whose stage differs."""
    rows = (_one_per_activity(crm.where((F.col("event") == F.lit(cfg.stage_event))
                                        & F.col("current_stage").isNotNull()), "current_stage"))
    marked = with_previous(rows, "prospect_id", "modified_on", "activity_id", "current_stage", grain)
    moves = marked.where(~F.col("_first") & (F.col("_prev") != F.col("current_stage"))).select(
        "prospect_id", F.col("_prev").alias("from_stage"), F.col("current_stage").alias("to_stage"))
    return moves.groupBy("from_stage", "to_stage").agg(
        F.count(F.lit(1)).alias("transitions"),
        F.count_distinct("prospect_id").alias("prospects"))
