"""Reference SQL, for DuckDB, of the whole-table queries: CRM views, input
audits, merged current tables and the final state of the streaming feeds.

Each constant is a complete statement over the input tables registered as
views under their own names; tests compare it with the Spark job.
"""

from __future__ import annotations

from pyspark.sql import types as T

from leadlens.config import DEFAULT_CONFIG
from leadlens.plans.report_sql import DIGITS, K, LIGHT, LOCAL_DAY, STRICT, quoted
from leadlens.sources.schemas import TABLES

_C = DEFAULT_CONFIG

CRM_PROSPECT_LATEST_STATE_SQL = """
SELECT activity_id, prospect_id, email, alt_email, phone, event, prospect_stage, current_stage,
       lead_owner, course_enrolled, enrolled_on, lead_created_on, modified_on
FROM crm_activity WHERE prospect_id IS NOT NULL AND modified_on IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY prospect_id ORDER BY modified_on DESC, activity_id DESC) = 1
"""

_ONE_PER_ACTIVITY = """
SELECT * FROM crm_activity WHERE prospect_id IS NOT NULL AND modified_on IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY activity_id) = 1
"""

PROSPECT_STAGE_HISTORY_SQL = f"""
WITH r AS ({_ONE_PER_ACTIVITY}),
o AS (
  SELECT prospect_id, activity_id, modified_on, prospect_stage,
         CASE WHEN row_number() OVER w > 1 AND lag(prospect_stage) OVER w IS NOT DISTINCT FROM prospect_stage
              THEN 0 ELSE 1 END AS chg
  FROM r WINDOW w AS (PARTITION BY prospect_id ORDER BY modified_on, activity_id)
),
g AS (
  SELECT *, sum(chg) OVER (PARTITION BY prospect_id ORDER BY modified_on, activity_id
                           ROWS UNBOUNDED PRECEDING) AS run
  FROM o
),
runs AS (
  SELECT prospect_id, run, any_value(prospect_stage) AS prospect_stage,
         min(modified_on) AS valid_from, count(*) AS n
  FROM g GROUP BY prospect_id, run
)
SELECT prospect_id, prospect_stage, valid_from,
       lead(valid_from) OVER (PARTITION BY prospect_id ORDER BY run) AS valid_to,
       CAST(n AS BIGINT) AS rows
FROM runs
"""

STAGE_TRANSITION_COUNTS_SQL = f"""
WITH r AS ({_ONE_PER_ACTIVITY}),
s AS (SELECT * FROM r WHERE event = '{_C.stage_event}' AND current_stage IS NOT NULL),
p AS (
  SELECT prospect_id,
         lag(current_stage) OVER (PARTITION BY prospect_id ORDER BY modified_on, activity_id) AS from_stage,
         current_stage AS to_stage
  FROM s
)
SELECT from_stage, to_stage, CAST(count(*) AS BIGINT) AS transitions,
       CAST(count(DISTINCT prospect_id) AS BIGINT) AS prospects
FROM p WHERE from_stage IS NOT NULL AND from_stage <> to_stage GROUP BY from_stage, to_stage
"""

MONTHLY_ENROLLMENTS_SQL = """
SELECT CAST(date_trunc('month', enrolled_on) AS DATE) AS month, course_enrolled,
       CAST(count(DISTINCT prospect_id) AS BIGINT) AS prospects
FROM crm_activity
WHERE prospect_id IS NOT NULL AND enrolled_on IS NOT NULL AND course_enrolled IS NOT NULL
GROUP BY 1, 2
"""

COHORT_LAG_MATRIX_SQL = f"""
WITH r AS (
  SELECT {STRICT('email')} AS email, course_enrolled, enrolled_on, {STRICT('alt_email')} AS alt_email,
         {DIGITS('phone')} AS phone, lead_created_on, modified_on,
         CAST(date_trunc('month', enrolled_on) AS DATE) AS month
  FROM crm_activity WHERE prospect_id IS NOT NULL AND enrolled_on IS NOT NULL
),
latest AS (
  SELECT * FROM r
  QUALIFY row_number() OVER (
    PARTITION BY month, email
    ORDER BY modified_on DESC NULLS FIRST, course_enrolled ASC NULLS LAST, enrolled_on ASC NULLS LAST,
             alt_email ASC NULLS LAST, phone ASC NULLS LAST, lead_created_on ASC NULLS LAST) = 1
)
SELECT month, course_enrolled,
       CAST((year(month) * 12 + month(month))
            - (year(lead_created_on) * 12 + month(lead_created_on)) AS INTEGER) AS lag,
       CAST(count(DISTINCT email) AS BIGINT) AS enrollments
FROM latest
WHERE course_enrolled IN ({quoted(_C.track_courses)})
GROUP BY 1, 2, 3
"""

_RECORD_KEYS = {
    "ad_daily": "ad_id, date", "signups": "signup_id", "inbound_forms": "response_id",
    "applications": "application_id", "crm_activity": "activity_id",
    "owner_roster": "lead_owner, course, effective_from", "ad_aliases": "variant",
}

DUPLICATE_ROW_AUDIT_SQL = "\nUNION ALL\n".join(f"""
SELECT '{t}' AS table_name,
       CAST((SELECT count(*) FROM {t}) AS BIGINT) AS rows,
       CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS BIGINT) AS distinct_rows,
       CAST((SELECT count(*) FROM (SELECT {k} FROM (SELECT DISTINCT * FROM {t})
                                   GROUP BY {k} HAVING count(*) > 1)) AS BIGINT) AS conflicting_keys"""
                                               for t, k in _RECORD_KEYS.items())


def _profile_select(table: str, column: str, text: bool) -> str:
    blanks = f"count(*) FILTER (WHERE replace({column}, ' ', '') = '')" if text else "0"
    return (f"SELECT '{table}' AS table_name, '{column}' AS column_name, "
            f"CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count({column}) AS BIGINT) AS nulls, "
            f"CAST({blanks} AS BIGINT) AS blanks, "
            f"CAST(count(DISTINCT {column}) AS BIGINT) AS distinct_values FROM {table}")


INPUT_PROFILE_SQL = "\nUNION ALL\n".join(
    _profile_select(t, f.name, isinstance(f.dataType, T.StringType))
    for t, schema in TABLES.items() for f in schema.fields)

_CONTACTS = [("signups", "email"), ("signups", "phone"), ("inbound_forms", "email"),
             ("inbound_forms", "phone"), ("applications", "email"), ("applications", "phone"),
             ("crm_activity", "email"), ("crm_activity", "alt_email"), ("crm_activity", "phone")]
_DIG = "regexp_replace(v, '[^0-9]', '', 'g')"
_PHONE_BAD = (f"length(CASE WHEN length({_DIG}) > 10 AND {_DIG} LIKE '91%' THEN substr({_DIG}, 3) "
              f"WHEN length({_DIG}) > 10 AND {_DIG} LIKE '0%' THEN substr({_DIG}, 2) "
              f"ELSE {_DIG} END) <> 10")
_EMAIL_BAD = "NOT regexp_full_match(v, '[^@ \\t\\n\\v\\f\\r]+@[^@ \\t\\n\\v\\f\\r]+')"

CONTACT_QUALITY_PROFILE_SQL = f"""
WITH cells AS (
  {' UNION ALL '.join(f"SELECT '{t}' AS table_name, '{c}' AS column_name, {c} AS v FROM {t}"
                      for t, c in _CONTACTS)}
)
SELECT table_name, column_name,
       CAST(count(*) FILTER (WHERE v IS NULL) AS BIGINT) AS nulls,
       CAST(count(*) FILTER (WHERE v IS NOT NULL AND replace(v, ' ', '') = '') AS BIGINT) AS blanks,
       CAST(count(*) FILTER (WHERE v IS NOT NULL AND replace(v, ' ', '') <> ''
                              AND trim(v, ' ') <> v) AS BIGINT) AS padded,
       CAST(count(*) FILTER (WHERE regexp_matches(v, '[\\t\\x{{00A0}}\\x{{200B}}\\x{{200C}}\\x{{200D}}\\x{{FEFF}}]'))
            AS BIGINT) AS hidden,
       CAST(count(*) FILTER (WHERE v IS NOT NULL AND replace(v, ' ', '') <> '' AND
            CASE WHEN column_name = 'phone' THEN {_PHONE_BAD} ELSE {_EMAIL_BAD} END) AS BIGINT)
         AS malformed
FROM cells GROUP BY table_name, column_name
"""

OWNER_ROSTER_OVERLAPS_SQL = f"""
WITH r AS (
  SELECT {LIGHT('lead_owner')} AS owner, user_role, course, effective_from AS f, effective_to AS t,
         row_number() OVER () AS rid
  FROM (SELECT DISTINCT * FROM owner_roster)
),
p AS (SELECT * FROM r WHERE t IS NULL OR t >= f)
SELECT a.owner AS lead_owner, a.user_role, a.course, 'overlap' AS issue,
       a.f AS from_a, a.t AS to_a, b.f AS from_b, b.t AS to_b
FROM p a JOIN p b
  ON a.owner IS NOT DISTINCT FROM b.owner AND a.user_role = b.user_role AND a.course = b.course
 AND a.rid <> b.rid
 AND (a.f < b.f OR (a.f = b.f AND (a.t < b.t OR (a.t IS NOT NULL AND b.t IS NULL)
                                   OR (a.t IS NOT DISTINCT FROM b.t AND a.rid < b.rid))))
 AND (a.t IS NULL OR b.f <= a.t)
UNION ALL
SELECT {LIGHT('lead_owner')}, user_role, course, 'reversed', effective_from, effective_to,
       CAST(NULL AS DATE), CAST(NULL AS DATE)
FROM owner_roster WHERE effective_to < effective_from
"""

AD_RENAME_LOG_SQL = f"""
WITH n AS (
  SELECT ad_id, ad_name, min(date) AS first_date, max(date) AS last_date
  FROM ad_daily WHERE ad_name IS NOT NULL GROUP BY ad_id, ad_name
)
SELECT ad_id, ad_name, first_date, last_date, {K('ad_name')} AS ad_key
FROM n WHERE ad_id IN (SELECT ad_id FROM n GROUP BY ad_id HAVING count(*) >= 2)
"""

AD_PAYLOAD_QUARANTINE_SQL = """
SELECT * FROM (
  SELECT ad_id, date, loaded_at, raw_payload,
         CASE WHEN raw_payload IS NULL THEN 'null'
              WHEN NOT json_valid(raw_payload) THEN 'invalid'
              WHEN json_type(raw_payload) <> 'OBJECT' THEN 'invalid'
              WHEN json_type(raw_payload, '$.campaign_id') IS DISTINCT FROM 'VARCHAR' THEN 'missing'
         END AS reason
  FROM ad_daily)
WHERE reason IS NOT NULL
"""

ALIAS_CONFLICTS_SQL = f"""
WITH k AS (
  SELECT variant, canonical, {K('variant')} AS variant_key, {K('canonical')} AS canonical_key
  FROM ad_aliases
)
SELECT variant, canonical, variant_key, canonical_key,
       EXISTS (SELECT 1 FROM k k2 WHERE k2.variant_key = k.variant_key
                                    AND k2.canonical_key <> k.canonical_key) AS conflict,
       EXISTS (SELECT 1 FROM ad_daily a WHERE {K('a.ad_name')} = k.canonical_key) AS known
FROM k
"""

AD_DAILY_RESTATEMENT_MERGE_SQL = """
SELECT * FROM ad_daily
QUALIFY row_number() OVER (PARTITION BY ad_id, date ORDER BY loaded_at DESC) = 1
"""

CRM_ACTIVITY_INCREMENTAL_MERGE_SQL = """
SELECT * FROM crm_activity QUALIFY row_number() OVER (PARTITION BY activity_id) = 1
"""

LEAD_TABLE_DEDUP_SQL = """
SELECT 'signup' AS channel, signup_id AS source_id, utm_medium, utm_source, email, phone,
       date_joined AS event_at
FROM signups QUALIFY row_number() OVER (PARTITION BY signup_id) = 1
UNION ALL
SELECT 'inbound', response_id, utm_medium, utm_source, email, phone, created_at
FROM inbound_forms QUALIFY row_number() OVER (PARTITION BY response_id) = 1
UNION ALL
SELECT 'application', application_id, utm_medium, utm_source, email, phone,
       coalesce(created_at, updated_at)
FROM applications QUALIFY row_number() OVER (PARTITION BY application_id) = 1
"""

_ALIASES = f"""
al AS (
  SELECT {K('variant')} AS variant_key, min({K('canonical')}) AS canonical_key
  FROM ad_aliases WHERE variant IS NOT NULL AND canonical IS NOT NULL GROUP BY 1
)"""

STREAMING_DAILY_LEADS_SQL = f"""
WITH {_ALIASES.strip()},
t AS (
  SELECT 'signup' AS channel, CAST(s.date_joined AS DATE) AS day,
         coalesce(a.canonical_key, {K('s.utm_medium')}) AS ad_key, {LIGHT('s.email')} AS email
  FROM signups s LEFT JOIN al a ON a.variant_key = {K('s.utm_medium')}
  WHERE lower(s.utm_source) IN ({quoted(_C.paid_sources)})
    AND s.course_slug = '{_C.signup_course_slug}' AND s.marketing_slug = '{_C.signup_marketing_slug}'
  UNION ALL
  SELECT 'inbound', {LOCAL_DAY('f.created_at')}, coalesce(a.canonical_key, {K('f.utm_medium')}),
         {LIGHT('f.email')}
  FROM inbound_forms f LEFT JOIN al a ON a.variant_key = {K('f.utm_medium')}
  WHERE lower(f.utm_source) IN ({quoted(_C.paid_sources)})
    AND f.from_source IN ({quoted(_C.inbound_placements)})
  UNION ALL
  SELECT 'application', {LOCAL_DAY('coalesce(p.created_at, p.updated_at)')},
         coalesce(a.canonical_key, {K('p.utm_medium')}), {LIGHT('p.email')}
  FROM applications p LEFT JOIN al a ON a.variant_key = {K('p.utm_medium')}
  WHERE lower(p.utm_source) IN ({quoted(_C.paid_sources)})
    AND p.course_slug IN ({quoted(_C.application_courses)})
    AND coalesce(p.created_at, p.updated_at) IS NOT NULL
)
SELECT channel, day, ad_key, CAST(count(DISTINCT email) AS BIGINT) AS leads
FROM t GROUP BY channel, day, ad_key
"""

STREAMING_AD_SPEND_SQL = f"""
WITH cur AS ({AD_DAILY_RESTATEMENT_MERGE_SQL})
SELECT ad_id, CAST(date_trunc('month', date) AS DATE) AS month,
       CAST(sum(cost) AS DECIMAL(18,2)) AS spend, CAST(sum(impressions) AS BIGINT) AS impressions,
       CAST(coalesce(sum(outbound_clicks), 0) AS BIGINT) AS link_clicks
FROM cur GROUP BY 1, 2
"""

_REACHED = "coalesce(event = '{e}' AND current_stage = '{s}', false)"

STREAMING_PROSPECT_FUNNEL_SQL = f"""
SELECT prospect_id,
       min(modified_on) FILTER (WHERE event IN ({quoted(_C.assignment_events)})
                                  AND prospect_stage = '{_C.lead_stage}') AS first_assigned_at,
       bool_or({_REACHED.format(e=_C.stage_event, s=_C.stages[0])}) AS reached_prospect,
       bool_or({_REACHED.format(e=_C.stage_event, s=_C.stages[1])}) AS reached_scheduled,
       bool_or({_REACHED.format(e=_C.stage_event, s=_C.stages[2])}) AS reached_done,
       max(modified_on) AS last_modified_on
FROM crm_activity WHERE prospect_id IS NOT NULL GROUP BY prospect_id
"""

ALIAS_SUGGESTIONS_SQL = f"""
WITH paid AS (
  {' UNION '.join(f"SELECT '{t}' AS t, {i} AS id, {K('utm_medium')} AS tag_key FROM {t} "
                  f"WHERE lower(utm_source) IN ({quoted(_C.paid_sources)})"
                  for t, i in (('signups', 'signup_id'), ('inbound_forms', 'response_id'), ('applications', 'application_id')))}
),
keys AS (SELECT DISTINCT {K('ad_name')} AS ad_key FROM ad_daily WHERE {K('ad_name')} <> ''),
tags AS (SELECT tag_key, count(*) AS leads FROM paid
         WHERE tag_key <> '' AND tag_key NOT IN (SELECT ad_key FROM keys) GROUP BY tag_key),
near AS (SELECT tag_key, leads, ad_key, levenshtein(tag_key, ad_key) AS edits,
                row_number() OVER (PARTITION BY tag_key ORDER BY levenshtein(tag_key, ad_key), ad_key) AS rn
         FROM tags, keys)
SELECT tag_key, ad_key, CAST(edits AS INTEGER) AS edits, leads,
       (SELECT min({K('canonical')}) FROM ad_aliases WHERE {K('variant')} = tag_key) AS listed_key
FROM near WHERE rn = 1 AND edits <= 3
"""

AD_FATIGUE_SQL = f"""
WITH latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY ad_id, date ORDER BY loaded_at DESC) AS rn FROM ad_daily)
  WHERE rn = 1 AND platform = '{_C.platform}' AND campaign_name IN ({quoted(_C.campaigns)})
),
weeks AS (
  SELECT a.ad_id, a.date, 100.0 * coalesce(sum(b.outbound_clicks), 0) / CAST(sum(b.impressions) AS DOUBLE) AS rate
  FROM latest a JOIN latest b ON a.ad_id = b.ad_id AND b.date BETWEEN a.date - 6 AND a.date
  WHERE a.date >= (SELECT min(f.date) FROM latest f WHERE f.ad_id = a.ad_id) + 6
  GROUP BY a.ad_id, a.date HAVING sum(b.impressions) > 0
)
SELECT ad_id, count(*) AS days, max(rate) AS peak_rate, max_by(rate, date) AS latest_rate,
       CASE WHEN max(rate) > 0 THEN 100 * (1 - max_by(rate, date) / max(rate)) END AS drop_pct
FROM weeks GROUP BY ad_id
"""

CUSTOMER_EXCLUSION_AUDIENCE_SQL = f"""
WITH customers AS (SELECT DISTINCT prospect_id FROM crm_activity WHERE enrolled_on IS NOT NULL
                   AND course_enrolled IN ({quoted(_C.track_courses)}) AND prospect_id IS NOT NULL),
rows AS (SELECT * FROM crm_activity WHERE prospect_id IN (SELECT prospect_id FROM customers))
SELECT 'email' AS kind, sha256(v) AS sha256
FROM (SELECT {STRICT('email')} AS v FROM rows UNION SELECT {STRICT('alt_email')} FROM rows)
WHERE length(v) - length(replace(v, '@', '')) = 1 AND v NOT LIKE '@%' AND v NOT LIKE '%@'
UNION
SELECT 'phone', sha256('91' || {DIGITS('phone')}) FROM rows WHERE length({DIGITS('phone')}) = 10
"""
