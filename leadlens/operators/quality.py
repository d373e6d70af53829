"""Data-quality audits of the inputs: column profiles, repeated rows,
contact hygiene and roster problems.

Profiles melt every table into ``(table, column, value)`` cells and
aggregate them in two steps with partial aggregation, so wide tables cost
one shuffle rather than one distinct aggregate per column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from leadlens.functions.columns import email_light, flag
from leadlens.sources.schemas import RECORD_KEYS

ASCII_SPACE = "[ \\t\\n\\x0B\\f\\r]"
HIDDEN = "[\\t\\u00A0\\u200B\\u200C\\u200D\\uFEFF]"


def _cells(name: str, df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per cell of ``df``: table, column, whether the column is text,
    and the value as text."""
    fields = [f for f in df.schema.fields if columns is None or f.name in columns]
    cells = F.explode(F.array(*[
        F.struct(F.lit(f.name).alias("column_name"),
                 F.lit(isinstance(f.dataType, T.StringType)).alias("is_text"),
                 F.col(f.name).cast("string").alias("value"))
        for f in fields]))
    return df.select(F.lit(name).alias("table_name"), cells.alias("_c")).select(
        "table_name", "_c.column_name", "_c.is_text", "_c.value")


def _blank(value) -> F.Column:
    return F.regexp_replace(value, " ", "") == ""


def _every_column(counts: DataFrame, columns: list[tuple[str, str]]) -> DataFrame:
    """``counts`` with a row of zeros for each of the ``columns`` whose table is empty."""
    measures = [c for c in counts.columns if c not in ("table_name", "column_name")]
    known = counts.sparkSession.createDataFrame(columns, "table_name string, column_name string")
    zeros = known.select("*", *[F.lit(0).cast("long").alias(c) for c in measures])
    return counts.unionByName(zeros).groupBy("table_name", "column_name").agg(*[F.sum(c).alias(c) for c in measures])


def input_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table and column: rows, nulls, blanks (text that is empty without
    U+0020 spaces) and exact distinct non-null values."""
    cells = None
    for name, df in tables.items():
        part = _cells(name, df)
        cells = part if cells is None else cells.unionByName(part)
    per_value = cells.groupBy("table_name", "column_name", "is_text", "value").agg(
        F.count(F.lit(1)).alias("n"))
    v = F.col("value")
    counts = per_value.groupBy("table_name", "column_name").agg(
        F.sum("n").cast("long").alias("rows"),
        F.sum(F.when(v.isNull(), F.col("n")).otherwise(0)).cast("long").alias("nulls"),
        F.sum(F.when(F.col("is_text") & _blank(v), F.col("n")).otherwise(0)).cast("long")
        .alias("blanks"),
        F.count(v).cast("long").alias("distinct_values"))
    return _every_column(counts, [(name, c) for name, df in tables.items() for c in df.columns])


def duplicate_row_audit(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table: rows, distinct whole rows, and record keys carried by two or
    more different rows (nulls compare equal)."""
    out = None
    for name, df in tables.items():
        key = list(RECORD_KEYS[name])
        distinct_rows = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
        per_key = distinct_rows.groupBy(*key).agg(F.count(F.lit(1)).alias("_versions"),
                                                  F.sum("_n").alias("_rows"))
        part = per_key.agg(
            F.coalesce(F.sum("_rows"), F.lit(0)).cast("long").alias("rows"),
            F.coalesce(F.sum("_versions"), F.lit(0)).cast("long").alias("distinct_rows"),
            F.coalesce(F.sum(flag(F.col("_versions") > 1)), F.lit(0)).cast("long").alias("conflicting_keys")
        ).select(F.lit(name).alias("table_name"), "rows", "distinct_rows", "conflicting_keys")
        out = part if out is None else out.unionByName(part)
    return out


CONTACT_COLUMNS = {
    "signups": ("email", "phone"),
    "inbound_forms": ("email", "phone"),
    "applications": ("email", "phone"),
    "crm_activity": ("email", "alt_email", "phone"),
}


def _phone_malformed(v) -> F.Column:
    digits = F.regexp_replace(v, "[^0-9]", "")
    long_ = F.length(digits) > 10
    trimmed = (F.when(long_ & digits.startswith("91"), F.substring(digits, 3, 1_000_000))
               .when(long_ & digits.startswith("0"), F.substring(digits, 2, 1_000_000))
               .otherwise(digits))
    return F.length(trimmed) != 10


def contact_quality_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Per source table and contact column: missing, blank, padded,
    hidden-character and malformed values; every row counts."""
    cells = None
    for name, cols in CONTACT_COLUMNS.items():
        part = _cells(name, tables[name], list(cols))
        cells = part if cells is None else cells.unionByName(part)
    v = F.col("value")
    blank = v.isNotNull() & _blank(v)
    usable = v.isNotNull() & ~_blank(v)
    email_ok = v.rlike(f"^[^@ \\t\\n\\x0B\\f\\r]+@[^@ \\t\\n\\x0B\\f\\r]+$")
    is_phone = F.col("column_name") == "phone"
    malformed = usable & F.when(is_phone, _phone_malformed(v)).otherwise(~email_ok)
    counts = cells.groupBy("table_name", "column_name").agg(
        F.sum(flag(v.isNull())).cast("long").alias("nulls"),
        F.sum(flag(blank)).cast("long").alias("blanks"),
        F.sum(flag(usable & (F.trim(v) != v))).cast("long").alias("padded"),
        F.sum(flag(v.rlike(HIDDEN))).cast("long").alias("hidden"),
        F.sum(flag(malformed)).cast("long").alias("malformed"))
    return _every_column(counts, [(name, c) for name, cols in CONTACT_COLUMNS.items() for c in cols])


def owner_roster_overlaps(owner_roster: DataFrame) -> DataFrame:
    """Roster periods of one owner, role and course that share a day (one row
    per unordered pair, earlier-starting period first), and periods that end
    before they start. Copies of a row do not overlap each other, but each
    reversed one is listed."""
    def periods(roster: DataFrame) -> DataFrame:
        return roster.select(email_light("lead_owner").alias("owner"), "user_role", "course",
                             F.col("effective_from").alias("f"), F.col("effective_to").alias("t"))

    rows = periods(owner_roster.distinct()).withColumn("rid", F.monotonically_increasing_id())
    proper = rows.where(F.col("t").isNull() | (F.col("t") >= F.col("f")))
    a, b = proper.alias("a"), proper.alias("b")
    # Order of the pair: start, then end (open last), then row identity.
    a_first = ((F.col("a.f") < F.col("b.f"))
               | ((F.col("a.f") == F.col("b.f"))
                  & ((F.col("a.t") < F.col("b.t"))
                     | (F.col("a.t").isNotNull() & F.col("b.t").isNull())
                     | ((F.col("a.t").eqNullSafe(F.col("b.t"))) & (F.col("a.rid") < F.col("b.rid"))))))
    overlap = F.col("a.t").isNull() | (F.col("b.f") <= F.col("a.t"))
    pairs = a.join(b, (F.col("a.owner").eqNullSafe(F.col("b.owner")))
                   & (F.col("a.user_role") == F.col("b.user_role"))
                   & (F.col("a.course") == F.col("b.course"))
                   & a_first & overlap, "inner")
    overlaps = pairs.select(
        F.col("a.owner").alias("lead_owner"), F.col("a.user_role").alias("user_role"),
        F.col("a.course").alias("course"), F.lit("overlap").alias("issue"),
        F.col("a.f").alias("from_a"), F.col("a.t").alias("to_a"),
        F.col("b.f").alias("from_b"), F.col("b.t").alias("to_b"))
    reversed_ = periods(owner_roster).where(F.col("t") < F.col("f")).select(
        F.col("owner").alias("lead_owner"), "user_role", "course", F.lit("reversed").alias("issue"),
        F.col("f").alias("from_a"), F.col("t").alias("to_a"),
        F.lit(None).cast("date").alias("from_b"), F.lit(None).cast("date").alias("to_b"))
    return overlaps.unionByName(reversed_)
