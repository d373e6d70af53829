"""Reference SQL of the report queries, written independently for DuckDB.

Each ``*_SQL`` constant states what one query returns, over the input
tables registered as views under their own names, for the window given as
``$W_START`` / ``$W_END`` (see :func:`render`). The tests run these
statements in DuckDB and compare the results with the Spark jobs. Rounding is
done in integers, ``(2n + d) // 2d``, so that no engine's decimal division
rules enter the expected values.
"""

from __future__ import annotations

from leadlens.config import DEFAULT_CONFIG, ReportWindow


def render(sql: str, w: ReportWindow) -> str:
    """Fill in the window of a reference statement (``$W_*``) and, for
    statements that compare periods, the same days of the month before
    (``$P_*``)."""
    prev = w.previous_month_same_days()
    return (sql.replace("$W_START", w.start.isoformat()).replace("$W_END", w.end.isoformat())
            .replace("$P_START", prev.start.isoformat()).replace("$P_END", prev.end.isoformat()))


def quoted(values) -> str:
    return ", ".join("'" + v.replace("'", "''") + "'" for v in values)


def K(x: str) -> str:
    """Ad key: runs of '-', '_' and ASCII white space to one space, lower, trim."""
    return f"trim(lower(regexp_replace({x}, '[-_ \\t\\n\\v\\f\\r]+', ' ', 'g')), ' ')"


def LIGHT(x: str) -> str:
    return f"lower(trim({x}, ' '))"


def PHONE(x: str) -> str:
    return f"right(trim({x}, ' '), 10)"


def STRICT(x: str) -> str:
    return f"lower(regexp_replace({x}, '[ \\t\\n\\v\\f\\r\\x{{200C}}\\x{{200D}}\\x{{FEFF}}]', '', 'g'))"


def DIGITS(x: str) -> str:
    return f"right(regexp_replace(coalesce({x}, ''), '[^0-9]', '', 'g'), 10)"


def LOCAL_DAY(x: str, tz: str = DEFAULT_CONFIG.local_tz) -> str:
    return f"CAST(timezone('{tz}', timezone('UTC', {x})) AS DATE)"


def CENTS(x: str) -> str:
    return f"CAST({x} * 100 AS HUGEINT)"


def ROUND_DIV(n: str, d: str) -> str:
    """n / d rounded half up for n >= 0 and d > 0, in integers."""
    return f"((2 * ({n}) + ({d})) // (2 * ({d})))"


def HUNDREDTHS_TEXT(q: str) -> str:
    return f"printf('%d.%02d', ({q}) // 100, ({q}) % 100)"


def COST_PER(spend: str, count: str) -> str:
    return (f"CASE WHEN {spend} IS NULL OR coalesce({count}, 0) = 0 THEN NULL ELSE "
            f"CAST({ROUND_DIV(CENTS(spend), f'100 * CAST({count} AS HUGEINT)')} AS DECIMAL(18,0)) END")


def CTR(clicks: str, impr: str) -> str:
    q = ROUND_DIV(f"10000 * CAST({clicks} AS HUGEINT)", f"CAST({impr} AS HUGEINT)")
    return (f"CASE WHEN coalesce({impr}, 0) = 0 OR {clicks} IS NULL THEN NULL "
            f"ELSE {HUNDREDTHS_TEXT(q)} || '%' END")


def CPM(spend: str, impr: str) -> str:
    q = ROUND_DIV(f"1000 * {CENTS(spend)}", f"CAST({impr} AS HUGEINT)")
    return (f"CASE WHEN coalesce({impr}, 0) = 0 OR {spend} IS NULL THEN NULL "
            f"ELSE CAST({HUNDREDTHS_TEXT(q)} AS DECIMAL(18,2)) END")


def CPC(spend: str, clicks: str) -> str:
    q = ROUND_DIV(CENTS(spend), f"CAST({clicks} AS HUGEINT)")
    return (f"CASE WHEN coalesce({clicks}, 0) = 0 OR {spend} IS NULL THEN NULL "
            f"ELSE CAST({HUNDREDTHS_TEXT(q)} AS DECIMAL(18,2)) END")


_C = DEFAULT_CONFIG
_TRACK_ENG, _TRACK_GEN = (course for _, course in _C.tracks)

# Every intermediate relation of the report, in dependency order. A query
# statement is these CTEs followed by its own SELECT; DuckDB drops the CTEs a
# statement does not reference.
_CTES = f"""
params AS (SELECT DATE '$W_START' AS w_start, DATE '$W_END' AS w_end),
alias_lookup AS (
  SELECT {K('variant')} AS variant_key, min({K('canonical')}) AS canonical_key
  FROM ad_aliases WHERE variant IS NOT NULL AND canonical IS NOT NULL GROUP BY 1
),
ads_in_scope AS (
  SELECT ad_id, ad_name, ad_group_id, ad_group_name,
         CASE WHEN json_valid(raw_payload) THEN json_extract_string(raw_payload, '$.campaign_id') END
           AS campaign_id,
         campaign_name, platform, date, cost, impressions, outbound_clicks
  FROM ad_daily, params
  WHERE platform = '{_C.platform}' AND campaign_name IN ({quoted(_C.campaigns)})
    AND date BETWEEN w_start AND w_end
),
ad_rollup AS (
  SELECT ad_id, min(ad_name) AS ad_name, min(ad_group_id) AS ad_group_id,
         min(ad_group_name) AS ad_group_name, min(campaign_id) AS campaign_id,
         min(campaign_name) AS campaign_name, min(platform) AS platform,
         CAST(sum(cost) AS DECIMAL(18,2)) AS spend, CAST(sum(impressions) AS BIGINT) AS impressions,
         CAST(coalesce(sum(outbound_clicks), 0) AS BIGINT) AS link_clicks,
         {K('min(ad_name)')} AS ad_key
  FROM ads_in_scope GROUP BY ad_id
),
signup_touches AS (
  SELECT s.signup_id AS source_id, coalesce(a.canonical_key, {K('s.utm_medium')}) AS ad_key,
         {LIGHT('s.email')} AS email, {PHONE('s.phone')} AS phone, 0 AS is_icp,
         s.date_joined AS event_at
  FROM signups s CROSS JOIN params LEFT JOIN alias_lookup a ON a.variant_key = {K('s.utm_medium')}
  WHERE CAST(s.date_joined AS DATE) BETWEEN w_start AND w_end
    AND lower(s.utm_source) IN ({quoted(_C.paid_sources)})
    AND s.course_slug = '{_C.signup_course_slug}' AND s.marketing_slug = '{_C.signup_marketing_slug}'
),
inbound_rows AS (
  SELECT f.*, coalesce(a.canonical_key, {K('f.utm_medium')}) AS ad_key
  FROM inbound_forms f CROSS JOIN params LEFT JOIN alias_lookup a ON a.variant_key = {K('f.utm_medium')}
  WHERE {LOCAL_DAY('f.created_at')} BETWEEN w_start AND w_end
    AND lower(f.utm_source) IN ({quoted(_C.paid_sources)})
),
inbound_scored AS (
  SELECT response_id AS source_id, ad_key, {LIGHT('email')} AS email, {PHONE('phone')} AS phone,
         CASE WHEN regexp_replace(expertise, '[^a-zA-Z0-9 /]', '', 'g') = '{_C.inbound_icp_expertise}'
                   AND experience IS NOT NULL
                   AND experience NOT IN ({quoted(_C.inbound_excluded_experience)})
              THEN 1 ELSE 0 END AS is_icp,
         created_at AS event_at, from_source
  FROM inbound_rows
),
inbound_touches AS (
  SELECT source_id, ad_key, email, phone, is_icp, event_at FROM inbound_scored
  WHERE from_source IN ({quoted(_C.inbound_placements)})
),
application_touches AS (
  SELECT p.application_id AS source_id, coalesce(a.canonical_key, {K('p.utm_medium')}) AS ad_key,
         {LIGHT('p.email')} AS email, {PHONE('p.phone')} AS phone,
         CASE WHEN p.expertise = '{_C.application_icp_expertise}' AND p.experience IS NOT NULL
                   AND p.experience NOT IN ({quoted(_C.application_excluded_experience)})
                   AND (p.role IS NULL OR p.role <> '{_C.application_excluded_role}')
              THEN 1 ELSE 0 END AS is_icp,
         coalesce(p.created_at, p.updated_at) AS event_at
  FROM applications p CROSS JOIN params LEFT JOIN alias_lookup a ON a.variant_key = {K('p.utm_medium')}
  WHERE {LOCAL_DAY('coalesce(p.created_at, p.updated_at)')} BETWEEN w_start AND w_end
    AND lower(p.utm_source) IN ({quoted(_C.paid_sources)})
    AND p.course_slug IN ({quoted(_C.application_courses)})
),
all_touches AS (
  SELECT 'signup' AS channel, * FROM signup_touches
  UNION ALL SELECT 'inbound' AS channel, * FROM inbound_touches
  UNION ALL SELECT 'application' AS channel, * FROM application_touches
),
channel_lead_counts AS (
  SELECT ad_key,
         count(DISTINCT email) FILTER (WHERE channel = 'signup') AS signups,
         count(DISTINCT email) FILTER (WHERE channel = 'inbound') AS inbounds,
         count(DISTINCT email) FILTER (WHERE channel = 'application') AS applications,
         count(*) FILTER (WHERE channel IN ('inbound', 'application')) AS gen_touches
  FROM all_touches GROUP BY ad_key
),
leads_captured AS (
  SELECT ad_key, count(DISTINCT email) AS leads_captured FROM all_touches GROUP BY ad_key
),
leads_generated AS (
  SELECT ad_key, inbounds + applications AS leads_generated
  FROM channel_lead_counts WHERE gen_touches > 0
),
icp_identities AS (
  SELECT ad_key, coalesce(email, phone) AS identity, max(is_icp) AS is_icp
  FROM all_touches WHERE coalesce(email, phone) IS NOT NULL GROUP BY 1, 2
),
icp_lead_counts AS (
  SELECT ad_key, sum(is_icp) AS icp_leads FROM icp_identities GROUP BY ad_key
),
enrollment_rows AS (
  SELECT {STRICT('email')} AS email, course_enrolled, enrolled_on, {STRICT('alt_email')} AS alt_email,
         {DIGITS('phone')} AS phone, lead_created_on, modified_on
  FROM crm_activity, params
  WHERE prospect_id IS NOT NULL AND enrolled_on IS NOT NULL
    AND year(enrolled_on) = year(w_start) AND month(enrolled_on) = month(w_start)
),
latest_enrollments AS (
  SELECT email, course_enrolled, CAST(enrolled_on AS DATE) AS sale_date, alt_email, phone,
         lead_created_on
  FROM (SELECT *, row_number() OVER (
          PARTITION BY email
          ORDER BY modified_on DESC NULLS FIRST, course_enrolled ASC NULLS LAST,
                   enrolled_on ASC NULLS LAST, alt_email ASC NULLS LAST, phone ASC NULLS LAST,
                   lead_created_on ASC NULLS LAST) AS rn
        FROM enrollment_rows) r, params
  WHERE rn = 1 AND course_enrolled IN ({quoted(_C.track_courses)})
    AND day(enrolled_on) BETWEEN day(w_start) AND day(w_end)
),
conversion_candidates AS (
  SELECT e.email, e.course_enrolled, e.sale_date, e.lead_created_on, t.ad_key, 1 AS match_rank,
         t.event_at
  FROM latest_enrollments e JOIN all_touches t ON t.email = e.email
  UNION ALL
  SELECT e.email, e.course_enrolled, e.sale_date, e.lead_created_on, t.ad_key, 2, t.event_at
  FROM latest_enrollments e JOIN all_touches t
    ON e.alt_email IS NOT NULL AND e.alt_email <> '' AND t.email = e.alt_email AND t.email <> e.email
  UNION ALL
  SELECT e.email, e.course_enrolled, e.sale_date, e.lead_created_on, t.ad_key, 3, t.event_at
  FROM latest_enrollments e JOIN all_touches t
    ON e.phone IS NOT NULL AND e.phone <> '' AND t.phone IS NOT NULL AND t.phone <> ''
   AND t.phone = e.phone
   AND t.email IS DISTINCT FROM e.email AND t.email IS DISTINCT FROM e.alt_email
),
conversion_winners AS (
  SELECT email, course_enrolled, sale_date, lead_created_on, ad_key, match_rank
  FROM (SELECT *, row_number() OVER (
          PARTITION BY email ORDER BY sale_date, match_rank, ad_key ASC NULLS LAST) AS rn
        FROM conversion_candidates)
  WHERE rn = 1
),
winner_lags AS (
  SELECT *, (year(sale_date) * 12 + month(sale_date))
            - (year(lead_created_on) * 12 + month(lead_created_on)) AS lag
  FROM conversion_winners
),
ad_cohort_conversions AS (
  SELECT ad_key,
         count(DISTINCT email) FILTER (WHERE course_enrolled = '{_TRACK_ENG}' AND lag = 0) AS m0_eng,
         count(DISTINCT email) FILTER (WHERE course_enrolled = '{_TRACK_ENG}' AND lag = 1) AS m1_eng,
         count(DISTINCT email) FILTER (WHERE course_enrolled = '{_TRACK_GEN}' AND lag = 0) AS m0_gen,
         count(DISTINCT email) FILTER (WHERE course_enrolled = '{_TRACK_GEN}' AND lag = 1) AS m1_gen
  FROM winner_lags GROUP BY ad_key
),
window_activity AS (
  SELECT c.* FROM crm_activity c, params
  WHERE c.prospect_id IS NOT NULL AND CAST(c.modified_on AS DATE) BETWEEN w_start AND w_end
),
first_assignments AS (
  SELECT prospect_id, {LIGHT('lead_owner')} AS lead_owner, min(modified_on) AS assigned_at
  FROM window_activity
  WHERE event IN ({quoted(_C.assignment_events)}) AND prospect_stage = '{_C.lead_stage}'
  GROUP BY 1, 2
),
roster_matched_assignments AS (
  SELECT prospect_id, lead_owner, assigned_at, effective_from, effective_to
  FROM (SELECT f.prospect_id, f.lead_owner, f.assigned_at, r.effective_from, r.effective_to,
               row_number() OVER (
                 PARTITION BY f.prospect_id
                 ORDER BY r.effective_from DESC, f.lead_owner ASC NULLS LAST, f.assigned_at ASC,
                          r.effective_to ASC NULLS LAST) AS rn
        FROM first_assignments f JOIN owner_roster r
          ON {LIGHT('r.lead_owner')} = f.lead_owner
         AND r.user_role = '{_C.roster_role}' AND r.course = '{_C.roster_course}'
         AND f.assigned_at >= CAST(r.effective_from AS TIMESTAMP)
         AND (r.effective_to IS NULL OR f.assigned_at <= CAST(r.effective_to AS TIMESTAMP)))
  WHERE rn = 1
),
valid_assigned_prospects AS (SELECT DISTINCT prospect_id FROM roster_matched_assignments),
prospect_first_contacts AS (
  SELECT prospect_id, email, alt_email, phone
  FROM (SELECT a.prospect_id, {LIGHT('a.email')} AS email, {LIGHT('a.alt_email')} AS alt_email,
               {PHONE("coalesce(a.phone, '')")} AS phone,
               row_number() OVER (
                 PARTITION BY a.prospect_id
                 ORDER BY a.modified_on, {LIGHT('a.email')} ASC NULLS LAST,
                          {LIGHT('a.alt_email')} ASC NULLS LAST,
                          {PHONE("coalesce(a.phone, '')")} ASC NULLS LAST) AS rn
        FROM window_activity a JOIN valid_assigned_prospects v ON v.prospect_id = a.prospect_id)
  WHERE rn = 1
),
touch_contact_keys AS (
  SELECT DISTINCT 'email' AS kind, ad_key, email AS value FROM all_touches WHERE email IS NOT NULL
  UNION
  SELECT DISTINCT 'phone' AS kind, ad_key, phone AS value FROM all_touches
  WHERE phone IS NOT NULL AND phone <> ''
),
prospect_ad_links AS (
  SELECT DISTINCT p.prospect_id, k.ad_key
  FROM prospect_first_contacts p JOIN touch_contact_keys k
    ON (k.kind = 'email' AND k.value = p.email)
    OR (k.kind = 'email' AND p.alt_email IS NOT NULL AND p.alt_email <> '' AND k.value = p.alt_email)
    OR (k.kind = 'phone' AND p.phone <> '' AND k.value = p.phone)
),
prospect_stage_flags AS (
  SELECT prospect_id,
         max(CASE WHEN current_stage = '{_C.stages[0]}' THEN 1 ELSE 0 END) AS is_prospect,
         max(CASE WHEN current_stage = '{_C.stages[1]}' THEN 1 ELSE 0 END) AS is_session_scheduled,
         max(CASE WHEN current_stage = '{_C.stages[2]}' THEN 1 ELSE 0 END) AS is_session_done
  FROM window_activity WHERE event = '{_C.stage_event}' GROUP BY prospect_id
),
assigned_leads_by_ad AS (
  SELECT ad_key, count(DISTINCT prospect_id) AS assigned_leads FROM prospect_ad_links GROUP BY ad_key
),
stage_counts_by_ad AS (
  SELECT l.ad_key,
         count(DISTINCT CASE WHEN f.is_prospect = 1 THEN l.prospect_id END) AS prospects,
         count(DISTINCT CASE WHEN f.is_session_scheduled = 1 THEN l.prospect_id END) AS sessions_scheduled,
         count(DISTINCT CASE WHEN f.is_session_done = 1 THEN l.prospect_id END) AS sessions_done
  FROM prospect_ad_links l LEFT JOIN prospect_stage_flags f ON f.prospect_id = l.prospect_id
  GROUP BY l.ad_key
),
report_base AS (
  SELECT r.ad_id, r.ad_name, r.ad_group_name, r.campaign_name, r.spend, r.impressions,
         r.link_clicks,
         coalesce(c.inbounds, 0) AS inbounds, coalesce(c.applications, 0) AS applications,
         coalesce(lc.leads_captured, 0) AS leads_captured,
         coalesce(lg.leads_generated, 0) AS leads_generated,
         coalesce(ic.icp_leads, 0) AS icp_leads,
         coalesce(al.assigned_leads, 0) AS assigned_leads,
         coalesce(sc.prospects, 0) AS prospects,
         coalesce(sc.sessions_scheduled, 0) AS sessions_scheduled,
         coalesce(sc.sessions_done, 0) AS sessions_done,
         coalesce(cc.m0_eng, 0) AS m0_eng, coalesce(cc.m1_eng, 0) AS m1_eng,
         coalesce(cc.m0_gen, 0) AS m0_gen, coalesce(cc.m1_gen, 0) AS m1_gen
  FROM ad_rollup r
  LEFT JOIN channel_lead_counts c ON c.ad_key = r.ad_key
  LEFT JOIN leads_captured lc ON lc.ad_key = r.ad_key
  LEFT JOIN leads_generated lg ON lg.ad_key = r.ad_key
  LEFT JOIN icp_lead_counts ic ON ic.ad_key = r.ad_key
  LEFT JOIN assigned_leads_by_ad al ON al.ad_key = r.ad_key
  LEFT JOIN stage_counts_by_ad sc ON sc.ad_key = r.ad_key
  LEFT JOIN ad_cohort_conversions cc ON cc.ad_key = r.ad_key
),
report_rows AS (
  SELECT *, m0_eng + m1_eng + m0_gen + m1_gen AS conversions,
         row_number() OVER (ORDER BY campaign_name ASC NULLS LAST, ad_name ASC NULLS LAST,
                                     ad_id ASC NULLS LAST) AS row_order
  FROM report_base
),
report_total AS (
  SELECT 'TOTAL' AS ad_id, 'TOTAL' AS ad_name, 'TOTAL' AS ad_group_name, 'TOTAL' AS campaign_name,
         CAST(sum(spend) AS DECIMAL(18,2)) AS spend, sum(impressions) AS impressions,
         sum(link_clicks) AS link_clicks, sum(inbounds) AS inbounds,
         sum(applications) AS applications, sum(leads_captured) AS leads_captured,
         sum(leads_generated) AS leads_generated, sum(icp_leads) AS icp_leads,
         sum(assigned_leads) AS assigned_leads, sum(prospects) AS prospects,
         sum(sessions_scheduled) AS sessions_scheduled, sum(sessions_done) AS sessions_done,
         sum(m0_eng) AS m0_eng, sum(m1_eng) AS m1_eng, sum(m0_gen) AS m0_gen,
         sum(m1_gen) AS m1_gen, sum(conversions) AS conversions,
         count(*) + 1 AS row_order
  FROM report_rows
),
report_all AS (
  SELECT * FROM report_rows UNION ALL BY NAME SELECT * FROM report_total
)
"""


def _q(select: str) -> str:
    return "WITH " + _CTES.strip() + "\n" + select.strip()


_REPORT_COLUMNS = f"""
SELECT CAST(ad_id AS VARCHAR) AS ad_id, CAST(ad_name AS VARCHAR) AS ad_name,
       CAST(ad_group_name AS VARCHAR) AS ad_group_name,
       CAST(campaign_name AS VARCHAR) AS campaign_name,
       CAST(spend AS DECIMAL(18,2)) AS spend, CAST(impressions AS BIGINT) AS impressions,
       CAST(link_clicks AS BIGINT) AS link_clicks,
       {CTR('link_clicks', 'impressions')} AS ctr_pct,
       {CPM('spend', 'impressions')} AS cpm,
       {CPC('spend', 'link_clicks')} AS cost_per_click,
       CAST(inbounds AS BIGINT) AS inbounds, CAST(applications AS BIGINT) AS applications,
       CAST(leads_captured AS BIGINT) AS leads_captured,
       {COST_PER('spend', 'leads_captured')} AS cost_per_captured,
       CAST(leads_generated AS BIGINT) AS leads_generated,
       {COST_PER('spend', 'leads_generated')} AS cost_per_generated,
       CAST(icp_leads AS BIGINT) AS icp_leads,
       {COST_PER('spend', 'icp_leads')} AS cost_per_icp,
       CAST(assigned_leads AS BIGINT) AS assigned_leads,
       {COST_PER('spend', 'assigned_leads')} AS cost_per_assigned,
       CAST(prospects AS BIGINT) AS prospects,
       CAST(sessions_scheduled AS BIGINT) AS sessions_scheduled,
       CAST(sessions_done AS BIGINT) AS sessions_done,
       CAST(m0_eng AS BIGINT) AS m0_eng, CAST(m1_eng AS BIGINT) AS m1_eng,
       CAST(m0_gen AS BIGINT) AS m0_gen, CAST(m1_gen AS BIGINT) AS m1_gen,
       CAST(conversions AS BIGINT) AS conversions,
       {COST_PER('spend', 'conversions')} AS cost_per_conversion"""

AD_FUNNEL_REPORT_SQL = _q(_REPORT_COLUMNS + ", CAST(row_order AS INTEGER) AS row_order\nFROM report_all")

REPORT_GRAND_TOTAL_SQL = _q(_REPORT_COLUMNS + "\nFROM report_total")

AD_DELIVERY_KPIS_SQL = _q(f"""
SELECT ad_id, {CTR('link_clicks', 'impressions')} AS ctr_pct, {CPM('spend', 'impressions')} AS cpm,
       {CPC('spend', 'link_clicks')} AS cost_per_click
FROM ad_rollup""")

ADS_IN_SCOPE_SQL = _q("SELECT * FROM ads_in_scope")

AD_ROLLUP_SQL = _q("SELECT * FROM ad_rollup")

ALIAS_LOOKUP_SQL = _q("SELECT variant_key, canonical_key FROM alias_lookup")

_TOUCH_SELECT = ("CAST(source_id AS BIGINT) AS source_id, ad_key, email, phone, "
                 "CAST(is_icp AS INTEGER) AS is_icp")
SIGNUP_TOUCHES_SQL = _q(f"SELECT {_TOUCH_SELECT} FROM signup_touches")
INBOUND_TOUCHES_SQL = _q(f"SELECT {_TOUCH_SELECT} FROM inbound_touches")
APPLICATION_TOUCHES_SQL = _q(f"SELECT {_TOUCH_SELECT} FROM application_touches")
ALL_TOUCHES_SQL = _q(f"SELECT channel, {_TOUCH_SELECT} FROM all_touches")

CHANNEL_LEAD_COUNTS_SQL = _q("""
SELECT ad_key, CAST(signups AS BIGINT) AS signups, CAST(inbounds AS BIGINT) AS inbounds,
       CAST(applications AS BIGINT) AS applications
FROM channel_lead_counts""")
LEADS_CAPTURED_SQL = _q("SELECT ad_key, CAST(leads_captured AS BIGINT) AS leads_captured FROM leads_captured")
LEADS_GENERATED_SQL = _q("SELECT ad_key, CAST(leads_generated AS BIGINT) AS leads_generated FROM leads_generated")
ICP_IDENTITIES_SQL = _q("SELECT ad_key, identity, CAST(is_icp AS INTEGER) AS is_icp FROM icp_identities")
ICP_LEAD_COUNTS_SQL = _q("SELECT ad_key, CAST(icp_leads AS BIGINT) AS icp_leads FROM icp_lead_counts")
AD_LEAD_COUNTS_SQL = _q("""
SELECT c.ad_key, CAST(c.signups AS BIGINT) AS signups, CAST(c.inbounds AS BIGINT) AS inbounds,
       CAST(c.applications AS BIGINT) AS applications,
       CAST(l.leads_captured AS BIGINT) AS leads_captured,
       CAST(coalesce(g.leads_generated, 0) AS BIGINT) AS leads_generated,
       CAST(coalesce(i.icp_leads, 0) AS BIGINT) AS icp_leads
FROM channel_lead_counts c
JOIN leads_captured l ON l.ad_key IS NOT DISTINCT FROM c.ad_key
LEFT JOIN leads_generated g ON g.ad_key IS NOT DISTINCT FROM c.ad_key
LEFT JOIN icp_lead_counts i ON i.ad_key IS NOT DISTINCT FROM c.ad_key""")

LATEST_ENROLLMENTS_SQL = _q("SELECT * FROM latest_enrollments")
CONVERSION_CANDIDATES_SQL = _q("""
SELECT email, course_enrolled, sale_date, lead_created_on, ad_key,
       CAST(match_rank AS INTEGER) AS match_rank
FROM conversion_candidates""")
CONVERSION_WINNERS_SQL = _q("""
SELECT email, course_enrolled, sale_date, lead_created_on, ad_key,
       CAST(match_rank AS INTEGER) AS match_rank
FROM conversion_winners""")
AD_COHORT_CONVERSIONS_SQL = _q("""
SELECT ad_key, CAST(m0_eng AS BIGINT) AS m0_eng, CAST(m1_eng AS BIGINT) AS m1_eng,
       CAST(m0_gen AS BIGINT) AS m0_gen, CAST(m1_gen AS BIGINT) AS m1_gen
FROM ad_cohort_conversions""")
UNATTRIBUTED_ENROLLMENTS_SQL = _q("""
SELECT * FROM latest_enrollments e
WHERE NOT EXISTS (SELECT 1 FROM conversion_candidates c WHERE c.email IS NOT DISTINCT FROM e.email)""")

FIRST_ASSIGNMENTS_SQL = _q("SELECT * FROM first_assignments")
ROSTER_MATCHED_ASSIGNMENTS_SQL = _q("SELECT * FROM roster_matched_assignments")
VALID_ASSIGNED_PROSPECTS_SQL = _q("SELECT * FROM valid_assigned_prospects")
PROSPECT_FIRST_CONTACTS_SQL = _q("SELECT * FROM prospect_first_contacts")
TOUCH_CONTACT_KEYS_SQL = _q("SELECT kind, ad_key, value FROM touch_contact_keys")
PROSPECT_AD_LINKS_SQL = _q("SELECT * FROM prospect_ad_links")
ASSIGNED_LEADS_BY_AD_SQL = _q(
    "SELECT ad_key, CAST(assigned_leads AS BIGINT) AS assigned_leads FROM assigned_leads_by_ad")
PROSPECT_STAGE_FLAGS_SQL = _q("""
SELECT prospect_id, CAST(is_prospect AS INTEGER) AS is_prospect,
       CAST(is_session_scheduled AS INTEGER) AS is_session_scheduled,
       CAST(is_session_done AS INTEGER) AS is_session_done
FROM prospect_stage_flags""")
STAGE_COUNTS_BY_AD_SQL = _q("""
SELECT ad_key, CAST(prospects AS BIGINT) AS prospects,
       CAST(sessions_scheduled AS BIGINT) AS sessions_scheduled,
       CAST(sessions_done AS BIGINT) AS sessions_done
FROM stage_counts_by_ad""")
AD_SALES_FUNNEL_SQL = _q("""
SELECT a.ad_key, CAST(a.assigned_leads AS BIGINT) AS assigned_leads,
       CAST(s.prospects AS BIGINT) AS prospects,
       CAST(s.sessions_scheduled AS BIGINT) AS sessions_scheduled,
       CAST(s.sessions_done AS BIGINT) AS sessions_done
FROM assigned_leads_by_ad a JOIN stage_counts_by_ad s ON s.ad_key IS NOT DISTINCT FROM a.ad_key""")
MULTI_AD_PROSPECTS_SQL = _q("""
SELECT prospect_id, CAST(count(*) AS BIGINT) AS ad_keys FROM prospect_ad_links
GROUP BY prospect_id HAVING count(*) >= 2""")

CROSS_CHANNEL_OVERLAP_SQL = _q("""
SELECT ad_key, CAST(channels AS INTEGER) AS channels, CAST(count(*) AS BIGINT) AS emails
FROM (SELECT ad_key, email, count(DISTINCT channel) AS channels FROM all_touches
      WHERE email IS NOT NULL GROUP BY ad_key, email)
GROUP BY ad_key, channels""")

UNMATCHED_TOUCH_TAGS_SQL = _q("""
SELECT channel, ad_key, CAST(count(*) AS BIGINT) AS touches,
       CAST(count(DISTINCT email) AS BIGINT) AS emails
FROM all_touches t
WHERE t.ad_key IS NULL OR NOT EXISTS (SELECT 1 FROM ad_rollup r WHERE r.ad_key = t.ad_key)
GROUP BY channel, ad_key""")

PLACEMENT_LEAD_COUNTS_SQL = _q(f"""
SELECT from_source, ad_key,
       coalesce(from_source IN ({quoted(_C.inbound_placements)}), false) AS allowed,
       CAST(count(DISTINCT email) AS BIGINT) AS leads,
       CAST(count(DISTINCT CASE WHEN is_icp = 1 THEN coalesce(email, phone) END) AS BIGINT)
         AS icp_leads
FROM inbound_scored GROUP BY from_source, ad_key""")

DAILY_AD_FUNNEL_SQL = _q("""
SELECT ad_key, day, CAST(sum(spend) AS DECIMAL(18,2)) AS spend,
       CAST(count(DISTINCT email) AS BIGINT) AS leads
FROM (
  SELECT r.ad_key, s.date AS day, s.cost AS spend, NULL AS email
  FROM ads_in_scope s JOIN ad_rollup r ON r.ad_id = s.ad_id
  UNION ALL
  SELECT t.ad_key,
         CASE WHEN t.channel = 'signup' THEN CAST(t.event_at AS DATE)
              ELSE CAST(timezone('Asia/Kolkata', timezone('UTC', t.event_at)) AS DATE) END,
         NULL, t.email
  FROM all_touches t WHERE t.ad_key IN (SELECT ad_key FROM ad_rollup WHERE ad_key IS NOT NULL)
)
GROUP BY ad_key, day""")

CAMPAIGN_FUNNEL_ROLLUP_SQL = _q(f"""
SELECT campaign_name, CAST(sum(spend) AS DECIMAL(18,2)) AS spend,
       CAST(sum(impressions) AS BIGINT) AS impressions, CAST(sum(link_clicks) AS BIGINT) AS link_clicks,
       CAST(sum(leads_captured) AS BIGINT) AS leads_captured, CAST(sum(icp_leads) AS BIGINT) AS icp_leads,
       CAST(sum(assigned_leads) AS BIGINT) AS assigned_leads,
       CAST(sum(conversions) AS BIGINT) AS conversions,
       {COST_PER('sum(spend)', 'sum(leads_captured)')} AS cost_per_captured,
       {COST_PER('sum(spend)', 'sum(conversions)')} AS cost_per_conversion
FROM report_rows GROUP BY campaign_name""")

TIME_TO_ENROLLMENT_SQL = _q("""
SELECT ad_key, CAST(count(*) AS BIGINT) AS conversions,
       CAST(min(d) AS INTEGER) AS min_days, CAST(max(d) AS INTEGER) AS max_days,
       CAST(avg(d) AS DOUBLE) AS avg_days
FROM (SELECT ad_key, date_diff('day', CAST(lead_created_on AS DATE), sale_date) AS d
      FROM conversion_winners WHERE email IS NOT NULL AND lead_created_on IS NOT NULL)
GROUP BY ad_key""")

LINEAR_ATTRIBUTION_SQL = _q(f"""
SELECT ad_key,
       CAST(sum(CASE WHEN course_enrolled = '{_TRACK_ENG}' THEN 1.0 / k ELSE 0 END) AS DOUBLE) AS eng_credit,
       CAST(sum(CASE WHEN course_enrolled = '{_TRACK_GEN}' THEN 1.0 / k ELSE 0 END) AS DOUBLE) AS gen_credit
FROM (SELECT DISTINCT email, course_enrolled, ad_key,
             count(DISTINCT coalesce(ad_key, chr(0))) OVER (PARTITION BY email) AS k
      FROM (SELECT DISTINCT email, course_enrolled, ad_key FROM conversion_candidates
            WHERE email IS NOT NULL))
GROUP BY ad_key""")

_TOUCH_PICK = """
SELECT ad_key, CAST(count(*) FILTER (WHERE course_enrolled = '{eng}') AS BIGINT) AS eng,
       CAST(count(*) FILTER (WHERE course_enrolled = '{gen}') AS BIGINT) AS gen,
       CAST(count(*) FILTER (WHERE course_enrolled IN ('{eng}', '{gen}')) AS BIGINT) AS total
FROM (SELECT *, row_number() OVER (
        PARTITION BY email ORDER BY event_at {dir} NULLS LAST, match_rank, ad_key ASC NULLS LAST) AS rn
      FROM conversion_candidates WHERE email IS NOT NULL {extra})
WHERE rn = 1 GROUP BY ad_key"""
FIRST_TOUCH_ATTRIBUTION_SQL = _q(_TOUCH_PICK.format(eng=_TRACK_ENG, gen=_TRACK_GEN, dir="ASC", extra=""))
LAST_TOUCH_ATTRIBUTION_SQL = _q(_TOUCH_PICK.format(
    eng=_TRACK_ENG, gen=_TRACK_GEN, dir="DESC", extra="AND CAST(event_at AS DATE) <= sale_date"))

OWNER_PERFORMANCE_SQL = _q(f"""
SELECT m.lead_owner, CAST(count(*) AS BIGINT) AS assigned,
       CAST(count(*) FILTER (WHERE f.is_prospect = 1) AS BIGINT) AS prospects,
       CAST(count(*) FILTER (WHERE f.is_session_scheduled = 1) AS BIGINT) AS sessions_scheduled,
       CAST(count(*) FILTER (WHERE f.is_session_done = 1) AS BIGINT) AS sessions_done,
       CAST(count(*) FILTER (WHERE EXISTS (
         SELECT 1 FROM crm_activity c, params
         WHERE c.prospect_id = m.prospect_id AND c.course_enrolled IN ({quoted(_C.track_courses)})
           AND CAST(c.enrolled_on AS DATE) BETWEEN w_start AND w_end)) AS BIGINT) AS enrolled
FROM roster_matched_assignments m LEFT JOIN prospect_stage_flags f ON f.prospect_id = m.prospect_id
GROUP BY m.lead_owner""")

LEAD_RESPONSE_TIME_SQL = _q("""
SELECT m.lead_owner, CAST(count(*) AS BIGINT) AS prospects,
       CAST(avg(epoch_us(m.assigned_at) - epoch_us(c.created)) / 3600000000.0 AS DOUBLE) AS avg_hours,
       CAST(max(epoch_us(m.assigned_at) - epoch_us(c.created)) / 3600000000.0 AS DOUBLE) AS max_hours
FROM roster_matched_assignments m
JOIN (SELECT prospect_id, min(lead_created_on) AS created FROM crm_activity
      WHERE prospect_id IS NOT NULL AND lead_created_on IS NOT NULL GROUP BY prospect_id) c
  ON c.prospect_id = m.prospect_id
GROUP BY m.lead_owner""")

_PERIOD_ROWS = "SELECT ad_id, spend, leads_captured, conversions FROM report_rows"

PERIOD_OVER_PERIOD_REPORT_SQL = f"""
SELECT coalesce(c.ad_id, p.ad_id) AS ad_id,
       CAST(c.spend AS DECIMAL(18,2)) AS spend_cur, CAST(p.spend AS DECIMAL(18,2)) AS spend_prev,
       CAST(c.leads_captured AS BIGINT) AS leads_cur, CAST(p.leads_captured AS BIGINT) AS leads_prev,
       CAST(c.conversions AS BIGINT) AS conversions_cur,
       CAST(p.conversions AS BIGINT) AS conversions_prev
FROM ({_q(_PERIOD_ROWS)}) c
FULL JOIN ({_q(_PERIOD_ROWS).replace("$W_START", "$P_START").replace("$W_END", "$P_END")}) p
  ON p.ad_id = c.ad_id
"""

AD_KEY_COLLISIONS_SQL = _q("""
SELECT r.ad_key, CAST(count(*) AS BIGINT) AS ads,
       list_sort(list(DISTINCT r.ad_id)) AS ad_ids,
       list_sort(list(DISTINCT r.ad_name) FILTER (WHERE r.ad_name IS NOT NULL)) AS ad_names,
       CAST(coalesce(any_value(l.leads_captured), 0) AS BIGINT) AS leads_captured,
       CAST((count(*) - 1) * coalesce(any_value(l.leads_captured), 0) AS BIGINT)
         AS extra_leads_in_total
FROM ad_rollup r LEFT JOIN leads_captured l ON l.ad_key = r.ad_key
WHERE r.ad_key IS NOT NULL
GROUP BY r.ad_key HAVING count(*) >= 2""")

CONTACT_MATCH_AUDIT_SQL = _q("""
SELECT ad_key, count(*) FILTER (WHERE c) AS by_contact, count(*) FILTER (WHERE r) AS by_record,
       count(*) FILTER (WHERE c AND r) AS in_both
FROM (
  SELECT prospect_id, ad_key, bool_or(kind = 'c') AS c, bool_or(kind = 'r') AS r
  FROM (
    SELECT 'c' AS kind, prospect_id, ad_key FROM prospect_ad_links
    UNION ALL
    SELECT 'r', l.prospect_id, t.ad_key
    FROM lead_links l JOIN all_touches t ON t.source_id = CASE t.channel
      WHEN 'signup' THEN l.signup_id WHEN 'inbound' THEN l.response_id ELSE l.application_id END
    WHERE l.prospect_id IN (SELECT prospect_id FROM valid_assigned_prospects)
  ) GROUP BY 1, 2
) GROUP BY ad_key""")

ENROLLMENT_FORECAST_SQL = f"""
WITH people AS (
  SELECT date_trunc('month', min(lead_created_on)) AS c,
         date_trunc('month', min(enrolled_on) FILTER (WHERE course_enrolled IN ({quoted(_C.track_courses)}))) AS e
  FROM crm_activity WHERE prospect_id IS NOT NULL GROUP BY prospect_id HAVING min(lead_created_on) IS NOT NULL
),
aged AS (SELECT c, date_diff('month', c, DATE '$W_START') AS n, 
               CASE WHEN e IS NOT NULL THEN greatest(date_diff('month', c, e), 0) END AS lag FROM people),
grid AS (
  SELECT a.c, a.n, k, count(*) AS leads, count(*) FILTER (WHERE a.lag <= k) AS enrolled
  FROM aged a, range(0, 240) r(k) WHERE k <= a.n GROUP BY a.c, a.n, k
),
growth AS (
  SELECT a.k, CASE WHEN sum(a.enrolled) = 0 THEN 1.0 ELSE sum(b.enrolled) / CAST(sum(a.enrolled) AS DOUBLE) END AS g
  FROM grid a JOIN grid b ON a.c = b.c AND b.k = a.k + 1 GROUP BY a.k
)
SELECT CAST(c AS DATE) AS cohort, leads, enrolled,
       CAST(enrolled * coalesce((SELECT product(g) FROM growth WHERE growth.k >= grid.n), 1.0) AS DOUBLE) AS expected
FROM grid WHERE k = n
"""
