"""Column functions: cleaning rules, flags and exact ratios.

Each function maps Columns to a Column made only of Spark built-ins, so every
rule stays inside whole-stage code generation.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from leadlens.config import ReportConfig, ReportWindow

# Characters removed by the strict email rule: ASCII white space (space, tab,
# LF, VT, FF, CR) and the invisible U+200C, U+200D and U+FEFF. U+200B and
# U+00A0 are kept.
STRICT_EMAIL_STRIP = "[ \\t\\n\\x0B\\f\\r\\u200C\\u200D\\uFEFF]"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def ts_literal(value: datetime) -> Column:
    """A zone-less timestamp constant (never shifted by the session zone)."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def day_start(value: date) -> Column:
    """Midnight of a date as a zone-less timestamp constant."""
    return ts_literal(datetime(value.year, value.month, value.day))


def ad_key(col: Column | str) -> Column:
    """Normalised ad name: runs of '-', '_' and white space become one space,
    then lower-case and trim. Other punctuation stays; null stays null."""
    return F.trim(F.lower(F.regexp_replace(_c(col), r"[-_\s]+", " ")))


def email_light(col: Column | str) -> Column:
    """Trim outer U+0020 spaces and lower-case. Also used for owner names."""
    return F.lower(F.trim(_c(col)))


def email_strict(col: Column | str) -> Column:
    """Delete ASCII white space, U+200C, U+200D and U+FEFF, then lower-case."""
    return F.lower(F.regexp_replace(_c(col), STRICT_EMAIL_STRIP, ""))


def phone_light(col: Column | str) -> Column:
    """Last ten characters after trimming U+0020 spaces; punctuation stays."""
    return F.right(F.trim(_c(col)), F.lit(10))


def phone_light_crm(col: Column | str) -> Column:
    """CRM form of :func:`phone_light`: null is taken as ''."""
    return phone_light(F.coalesce(_c(col), F.lit("")))


def phone_strict(col: Column | str) -> Column:
    """Digits only (null as ''), last ten."""
    return F.right(F.regexp_replace(F.coalesce(_c(col), F.lit("")), "[^0-9]", ""), F.lit(10))


def strip_label(col: Column | str) -> Column:
    """Keep ASCII letters, digits, space and '/'; no trim, no case change."""
    return F.regexp_replace(_c(col), "[^a-zA-Z0-9 /]", "")


def is_json(payload: Column | str) -> Column:
    """Whether the whole text is one JSON value. The parser stops after a first value, so the
    text is read as the first element of an array and its own hash as the second: only a text
    that is one value leaves the hash in second place."""
    text = _c(payload)
    own = F.xxhash64(text)
    whole = F.try_parse_json(F.concat(F.lit("["), text, F.lit(","), own.cast("string"), F.lit("]")))
    return F.coalesce(F.try_variant_get(whole, "$[1]", "bigint") == own, F.lit(False))


def json_text(payload: Column | str, field: str) -> Column:
    """One top-level JSON field as text; null for null or invalid JSON."""
    return F.when(is_json(payload), F.get_json_object(_c(payload), f"$.{field}"))


def month_lag(created: Column | str, sale: Column | str) -> Column:
    """Calendar months from the month of ``created`` to the month of ``sale``."""
    months = F.months_between(F.trunc(_c(sale), "month"), F.trunc(_c(created), "month"))
    return months.cast("int")


def identity(email: Column | str, phone: Column | str) -> Column:
    """A lead's identity: the email, else the phone."""
    return F.coalesce(_c(email), _c(phone))


def in_window(col: Column | str, w: ReportWindow) -> Column:
    """Stored calendar day of a date or zone-less timestamp lies in ``w``.

    Written as a half-open range on the raw column so the filter reaches the
    Parquet scan.
    """
    c = _c(col)
    return (c >= day_start(w.start)) & (c < day_start(w.end + timedelta(days=1)))


def in_date_window(col: Column | str, w: ReportWindow) -> Column:
    """A date column lies in ``w`` (inclusive)."""
    return _c(col).between(F.lit(w.start), F.lit(w.end))


def in_local_window(col: Column | str, w: ReportWindow, tz: str) -> Column:
    """The local calendar day (zone ``tz``) of a UTC timestamp lies in ``w``."""
    lo, hi = w.utc_bounds(tz)
    c = _c(col)
    return (c >= ts_literal(lo)) & (c < ts_literal(hi))


def is_paid_source(col: Column | str, cfg: ReportConfig) -> Column:
    """Lower-cased (untrimmed) utm_source is one of the paid sources."""
    return F.lower(_c(col)).isin(*cfg.paid_sources)


def flag(cond: Column) -> Column:
    """A 0/1 integer flag; a null condition is 0."""
    return F.when(cond, F.lit(1)).otherwise(F.lit(0))


def inbound_icp(expertise: Column | str, experience: Column | str, cfg: ReportConfig) -> Column:
    """Qualified inbound lead: stripped expertise equals the target label and
    experience is present and not a student label."""
    exp = _c(experience)
    return flag((strip_label(expertise) == F.lit(cfg.inbound_icp_expertise))
                & exp.isNotNull() & ~exp.isin(*cfg.inbound_excluded_experience))


def application_icp(expertise: Column | str, experience: Column | str, role: Column | str,
                    cfg: ReportConfig) -> Column:
    """Qualified application: exact expertise, non-student experience, and a
    role that is not the student label (a null role passes)."""
    exp, r = _c(experience), _c(role)
    return flag((_c(expertise) == F.lit(cfg.application_icp_expertise))
                & exp.isNotNull() & ~exp.isin(*cfg.application_excluded_experience)
                & (r.isNull() | (r != F.lit(cfg.application_excluded_role))))


def safe_ratio(num: Column, den: Column, digits: int) -> Column:
    """``num / den`` in exact decimal, rounded half up once to ``digits``
    places; null when the divisor is 0 or null. ``num`` is a decimal of at
    most 25 digits and ``den`` a whole number."""
    q = F.try_divide(num, den.cast("decimal(20,0)"))
    return F.round(q, digits).cast(f"decimal(18,{digits})")


def scaled(value: Column, factor: int) -> Column:
    """``value * factor`` as an exact decimal."""
    digits = len(str(factor))
    return value.cast("decimal(20,2)") * F.lit(factor).cast(f"decimal({digits},0)")


def percent_label(num: Column, den: Column) -> Column:
    """``100 * num / den`` to two places followed by '%'; null stays null."""
    return F.concat(safe_ratio(scaled(num, 100), den, 2).cast("string"), F.lit("%"))
