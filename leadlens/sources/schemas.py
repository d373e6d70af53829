"""Declared schemas of the seven report inputs and of the CRM's lead links.

Timestamps are zone-less and hold UTC (``TimestampNTZType``); money is
``decimal(18,2)``. Every column is nullable.
"""

from __future__ import annotations

from pyspark.sql import types as T

_S, _L, _D, _TS = T.StringType(), T.LongType(), T.DateType(), T.TimestampNTZType()
_MONEY = T.DecimalType(18, 2)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


AD_DAILY = _schema(
    ("ad_id", _S), ("ad_name", _S), ("ad_group_id", _S), ("ad_group_name", _S),
    ("campaign_name", _S), ("platform", _S), ("raw_payload", _S), ("date", _D),
    ("cost", _MONEY), ("impressions", _L), ("inline_link_clicks", _L),
    ("outbound_clicks", _L), ("loaded_at", _TS),
)

SIGNUPS = _schema(
    ("signup_id", _L), ("user_id", _L), ("utm_medium", _S), ("utm_source", _S),
    ("email", _S), ("phone", _S), ("course_slug", _S), ("marketing_slug", _S),
    ("date_joined", _TS),
)

INBOUND_FORMS = _schema(
    ("response_id", _L), ("utm_medium", _S), ("utm_source", _S), ("email", _S),
    ("phone", _S), ("expertise", _S), ("experience", _S), ("from_source", _S),
    ("created_at", _TS),
)

APPLICATIONS = _schema(
    ("application_id", _L), ("user_id", _L), ("utm_medium", _S), ("utm_source", _S),
    ("email", _S), ("phone", _S), ("expertise", _S), ("experience", _S), ("role", _S),
    ("course_slug", _S), ("created_at", _TS), ("updated_at", _TS),
)

CRM_ACTIVITY = _schema(
    ("activity_id", _L), ("prospect_id", _S), ("email", _S), ("alt_email", _S),
    ("phone", _S), ("event", _S), ("prospect_stage", _S), ("current_stage", _S),
    ("lead_owner", _S), ("course_enrolled", _S), ("enrolled_on", _TS),
    ("lead_created_on", _TS), ("modified_on", _TS),
)

OWNER_ROSTER = _schema(
    ("lead_owner", _S), ("user_role", _S), ("course", _S),
    ("effective_from", _D), ("effective_to", _D),
)

AD_ALIASES = _schema(("variant", _S), ("canonical", _S))

# Lead rows filed under CRM prospects; one of the three lead ids is set.
LEAD_LINKS = _schema(
    ("link_id", _L), ("signup_id", _L), ("response_id", _L), ("application_id", _L),
    ("prospect_id", _S), ("linked_at", _TS),
)

TABLES: dict[str, T.StructType] = {
    "ad_daily": AD_DAILY,
    "signups": SIGNUPS,
    "inbound_forms": INBOUND_FORMS,
    "applications": APPLICATIONS,
    "crm_activity": CRM_ACTIVITY,
    "owner_roster": OWNER_ROSTER,
    "ad_aliases": AD_ALIASES,
}

# Every table a job may read: the report inputs and those that only audits need.
SCHEMAS: dict[str, T.StructType] = TABLES | {"lead_links": LEAD_LINKS}

# Columns that identify one record of each table (a repeated key with a
# different row is a conflicting version).
RECORD_KEYS: dict[str, tuple[str, ...]] = {
    "ad_daily": ("ad_id", "date"),
    "signups": ("signup_id",),
    "inbound_forms": ("response_id",),
    "applications": ("application_id",),
    "crm_activity": ("activity_id",),
    "owner_roster": ("lead_owner", "course", "effective_from"),
    "ad_aliases": ("variant",),
}
