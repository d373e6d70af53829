"""Loading the inputs and writing results.

Inputs are read from Parquet (or any format Spark reads) and checked against
the declared schemas before any work starts, so a changed upstream file fails
loudly instead of producing a quietly wrong report.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlens.sources.schemas import SCHEMAS, TABLES


class SchemaMismatch(ValueError):
    """An input file's columns or types differ from the declared schema."""


def check_schema(df: DataFrame, name: str) -> DataFrame:
    """Return ``df`` with the declared columns in declared order, or raise."""
    declared = SCHEMAS[name]
    found = {f.name: f.dataType for f in df.schema.fields}
    want = {f.name: f.dataType for f in declared.fields}
    missing = sorted(set(want) - set(found))
    extra = sorted(set(found) - set(want))
    wrong = sorted(c for c in set(want) & set(found) if found[c] != want[c])
    if missing or extra or wrong:
        detail = [f"missing {missing}" if missing else "", f"unexpected {extra}" if extra else "",
                  ", ".join(f"{c} is {found[c].simpleString()} not {want[c].simpleString()}"
                            for c in wrong)]
        raise SchemaMismatch(f"{name}: " + "; ".join(d for d in detail if d))
    return df.select(*declared.fieldNames())


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def load_table(spark: SparkSession, base: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read one input table from ``base`` and check it against its schema."""
    if fmt == "parquet":
        df = spark.read.parquet(table_path(base, name))
    else:
        df = spark.read.format(fmt).schema(SCHEMAS[name]).option("header", True).load(
            f"{base.rstrip('/')}/{name}")
    return check_schema(df, name)


@dataclass(frozen=True)
class Inputs:
    """The seven report inputs as lazy DataFrames."""

    ad_daily: DataFrame
    signups: DataFrame
    inbound_forms: DataFrame
    applications: DataFrame
    crm_activity: DataFrame
    owner_roster: DataFrame
    ad_aliases: DataFrame

    def replace(self, **frames: DataFrame) -> Inputs:
        values = {name: getattr(self, name) for name in TABLES}
        values.update(frames)
        return Inputs(**values)


def load_inputs(spark: SparkSession, base: str, fmt: str = "parquet") -> Inputs:
    """Scan the inputs under ``base`` (one ``<name>.parquet`` each)."""
    return Inputs(**{name: load_table(spark, base, name, fmt) for name in TABLES})


def inputs_from_tables(spark: SparkSession, names: dict[str, str] | None = None) -> Inputs:
    """Use catalog tables or views (for example a saved roster query) as inputs."""
    names = names or {}
    return Inputs(**{t: check_schema(spark.table(names.get(t, t)), t) for t in TABLES})


def load_roster(spark: SparkSession, source) -> DataFrame:
    """The owner roster from a DataFrame, a catalog table or view name (for
    example a saved query), or a folder holding ``owner_roster.parquet``."""
    if isinstance(source, DataFrame):
        return check_schema(source, "owner_roster")
    if "/" in source:
        return load_table(spark, source, "owner_roster")
    return check_schema(spark.table(source), "owner_roster")


def stamp_run(report: DataFrame, window, synced_at) -> DataFrame:
    """Add the refresh time (UTC, whole seconds) and the window used to every row."""
    synced = synced_at.replace(microsecond=0)
    if synced.tzinfo is not None:
        synced = synced.astimezone(timezone.utc).replace(tzinfo=None)
    return report.withColumns({
        "synced_at": F.lit(synced.isoformat(sep=" ")).cast("timestamp_ntz"),
        "window_start": F.lit(window.start),
        "window_end": F.lit(window.end),
    })
