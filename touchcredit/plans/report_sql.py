"""Reference SQL (DuckDB dialect) of the customer, path and return reports; see ``reference_sql`` for its conventions."""

from __future__ import annotations

from touchcredit.options import CORRECTED_OPTIONS, DEFAULT_OPTIONS
from touchcredit.plans.reference_sql import ALL_PLATFORMS, _quoted, chain_ctes

#: The touches inside deal windows, with the event's id and time.
_TIMED = f"""
, timed AS (
    SELECT d.deal_id, d.revenue_amount, d.deal_closed, e.event_id, e.event_timestamp, e.event_date,
           e.traffic_source_source, e.campaign_id, e.traffic_source_source || ' / ' || e.traffic_source_medium AS channel
    FROM windows d JOIN trackable c ON c.contact_id = d.contact_id JOIN classified e ON e.ga_client_id = c.ga_client_id
    WHERE e.session_id IS NOT NULL
      AND e.traffic_source_medium IN ({_quoted(ALL_PLATFORMS.paid_mediums)})
      AND e.traffic_source_source IN ({_quoted(ALL_PLATFORMS.paid_sources)})
      AND e.event_date BETWEEN d.window_floor AND d.deal_closed AND e.event_date > d.window_after
)"""

CONVERSION_PATHS_SQL = chain_ctes(ALL_PLATFORMS) + _TIMED + """
, steps AS (
    SELECT *, lag(channel) OVER (PARTITION BY deal_id ORDER BY event_timestamp, event_id, channel) AS before
    FROM (SELECT DISTINCT * FROM timed)
), per_deal AS (
    SELECT deal_id, string_agg(channel, ' > ' ORDER BY event_timestamp, event_id, channel)
                        FILTER (before IS DISTINCT FROM channel) AS path,
           max(revenue_amount) AS revenue, max(deal_closed) - min(event_date) AS days
    FROM steps GROUP BY deal_id
)
SELECT path, count(*) AS deals, sum(revenue) AS revenue, avg(days) AS average_days FROM per_deal GROUP BY path"""

ATTRIBUTION_MODEL_COMPARISON_SQL = chain_ctes(ALL_PLATFORMS) + _TIMED + """
, weighed AS (
    SELECT *, CAST(event_timestamp = min(event_timestamp) OVER deal AS INTEGER) AS f,
           CAST(event_timestamp = max(event_timestamp) OVER deal AS INTEGER) AS l, pow(0.5, (deal_closed - event_date) / 7.0) AS t
    FROM timed WINDOW deal AS (PARTITION BY deal_id)
), shares AS (
    SELECT *, f / sum(f) OVER deal AS fs, l / sum(l) OVER deal AS ls, 1.0 / count(*) OVER deal AS ns, t / sum(t) OVER deal AS ts
    FROM weighed WINDOW deal AS (PARTITION BY deal_id)
)
SELECT traffic_source_source, campaign_id, count(DISTINCT deal_id) AS deals, sum(CAST(revenue_amount AS DOUBLE) * fs) AS first_touch,
       sum(CAST(revenue_amount AS DOUBLE) * ls) AS last_touch, sum(CAST(revenue_amount AS DOUBLE) * ns) AS linear,
       sum(CAST(revenue_amount AS DOUBLE) * ts) AS time_decay
FROM shares GROUP BY traffic_source_source, campaign_id"""

WON_REVENUE_COVERAGE_SQL = chain_ctes(DEFAULT_OPTIONS) + """
, judged AS (
    SELECT DISTINCT ON (d.deal_id) d.deal_id, d.revenue_amount,
        CASE WHEN d.deal_id IN (SELECT deal_id FROM matched) THEN 'attributed'
             WHEN d.contact_id IS NULL THEN 'no_contact'
             WHEN d.contact_id NOT IN (SELECT contact_id FROM hubspot_contacts) THEN 'unknown_contact'
             WHEN c.ga_user_id IS NULL THEN 'no_client_id'
             WHEN c.ga_user_id NOT IN (SELECT user_id FROM ga4_events WHERE user_id IS NOT NULL) THEN 'no_events'
             WHEN d.contact_id NOT IN (SELECT contact_id FROM touchpoints) THEN 'no_paid_touch'
             WHEN d.deal_closed_timestamp IS NULL THEN 'no_close_date'
             ELSE 'outside_window' END AS reason
    FROM won d LEFT JOIN (SELECT DISTINCT contact_id, ga_user_id FROM hubspot_contacts) c ON c.contact_id = d.contact_id
)
SELECT reason, count(*) AS deals, sum(revenue_amount) AS revenue FROM judged GROUP BY reason"""

MONTHLY_CAMPAIGN_RETURNS_SQL = chain_ctes(CORRECTED_OPTIONS) + """
, closes AS (SELECT deal_id, max(CAST(deal_closed_timestamp AS DATE)) AS closed FROM won GROUP BY deal_id)
, rates AS (
    SELECT date, 'EUR' AS currency, usd_per_eur AS rate FROM currency_rates WHERE usd_per_eur IS NOT NULL
    UNION ALL SELECT date, 'GBP', usd_per_gbp FROM currency_rates WHERE usd_per_gbp IS NOT NULL
), usd AS (
    SELECT a.campaign_id, date_trunc('month', a.event_date) AS month, a.deal_id, a.revenue_attributed,
           CASE WHEN upper(a.currency) = 'USD' THEN 1.0
                ELSE (SELECT CAST(arg_max(r.rate, r.date) AS DOUBLE) FROM rates r
                      WHERE r.currency = upper(a.currency) AND r.date <= c.closed) END AS rate
    FROM attribution a LEFT JOIN closes c ON c.deal_id = a.deal_id WHERE a.ad_platform IS NOT NULL
), earned AS (
    SELECT campaign_id, month, coalesce(sum(revenue_attributed * rate), 0) AS revenue_usd, count(DISTINCT deal_id) AS deals,
           count(*) - count(rate) AS unconverted_rows
    FROM usd GROUP BY campaign_id, month
), spent AS (
    SELECT campaign_id, date_trunc('month', date) AS month, sum(cost) AS spend, sum(clicks) AS clicks
    FROM (SELECT DISTINCT campaign_id, date, cost, clicks FROM ad_spend_daily) GROUP BY campaign_id, date_trunc('month', date)
)
SELECT campaign_id, CAST(month AS DATE) AS month, coalesce(spend, 0) AS spend, CAST(coalesce(clicks, 0) AS BIGINT) AS clicks,
       coalesce(revenue_usd, 0) AS revenue_usd, coalesce(deals, 0) AS deals, coalesce(unconverted_rows, 0) AS unconverted_rows,
       coalesce(revenue_usd, 0) / nullif(CAST(coalesce(spend, 0) AS DOUBLE), 0) AS return_on_ad_spend
FROM spent FULL JOIN earned USING (campaign_id, month)"""

RESOLVE_IDENTITIES_SQL = """
WITH RECURSIVE held AS (
    SELECT DISTINCT contact_id, 'c' || ga_user_id AS value FROM hubspot_contacts WHERE trim(ga_user_id, ' ') <> ''
    UNION SELECT contact_id, 'e' || lower(trim(email, ' ')) FROM hubspot_contacts WHERE trim(email, ' ') <> ''
), links AS (
    SELECT DISTINCT a.contact_id AS a, b.contact_id AS b FROM held a JOIN held b ON a.value = b.value
), reach AS (
    SELECT DISTINCT contact_id AS a, contact_id AS b FROM hubspot_contacts
    UNION SELECT r.a, l.b FROM reach r JOIN links l ON l.a = r.b
)
SELECT a AS contact_id, min(b) AS person_id, count(DISTINCT b) AS contacts FROM reach GROUP BY a"""

CLEAN_EVENTS_SQL = """
WITH repaired AS (
    SELECT *, CASE WHEN event_timestamp BETWEEN 1000000000 AND 99999999999 THEN event_timestamp * 1000 ELSE event_timestamp END AS t
    FROM ga4_events
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY t DESC NULLS LAST, user_id DESC NULLS LAST, session_id DESC NULLS LAST,
        event_name DESC NULLS LAST, event_type DESC NULLS LAST, event_timestamp DESC NULLS LAST, page_location DESC NULLS LAST,
        traffic_source_source DESC NULLS LAST, traffic_source_medium DESC NULLS LAST, campaign_id DESC NULLS LAST,
        traffic_source_name DESC NULLS LAST) AS n
    FROM repaired
)
SELECT event_id, user_id, session_id, event_name, event_type, t AS event_timestamp, page_location,
       nullif(lower(trim(traffic_source_source, ' ')), '') AS traffic_source_source,
       nullif(lower(trim(traffic_source_medium, ' ')), '') AS traffic_source_medium, campaign_id, traffic_source_name
FROM ranked WHERE n = 1"""
