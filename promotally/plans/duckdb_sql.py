"""The products restated in plain DuckDB SQL, as an independent statement of their results.

Each constant is one SQL query over the raw tables registered as views under their own
names (usage_events, subscribers_a, subscribers_b, subscribers_c, city_lookup,
usage_event_types). They are written in the straightforward join-and-group form, so
comparing them with the Spark plans checks the fused aggregates, the pairing rules and the
cleaning. Tests run both on the same tables and compare the rows.
"""

from __future__ import annotations

# A whole-text time layout: the regular expression, and the groups holding year, month,
# day, hour and minute; a layout with seconds has a sixth group.
_LAYOUTS = [
    (r"(\d{1,2}) (\d{1,2}) (\d{4}) (\d{1,2}):(\d{2})", (3, 2, 1, 4, 5)),
    (r"(\d{4})/(\d{1,2})/(\d{1,2}) (\d{1,2}):(\d{2})", (1, 2, 3, 4, 5)),
    (r"(\d{4})(\d{2})(\d{2}) (\d{1,2}):(\d{2})", (1, 2, 3, 4, 5)),
    (r"(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{2})", (3, 2, 1, 4, 5)),
    (r"(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):(\d{2})", (1, 2, 3, 4, 5, 6)),
]


def _time_sql(col: str, regex: str, groups: tuple) -> str:
    parts = [f"CAST(regexp_extract({col}, '^{regex}$', {g}) AS INTEGER)" for g in groups]
    if len(parts) == 5:
        parts.append("0")
    y, m, d, h, mi, s = parts
    return (f"CASE WHEN regexp_full_match({col}, '{regex}') AND {h} < 24 AND {mi} < 60 AND {s} < 60 "
            f"THEN TRY_CAST(printf('%04d-%02d-%02d %02d:%02d:%02d', {y}, {m}, {d}, {h}, {mi}, {s}) "
            f"AS TIMESTAMP) END")


def _date_sql(col: str) -> str:
    regex = r"(\d{1,2}) (\d{1,2}) (\d{4})"
    y, m, d = [f"CAST(regexp_extract({col}, '^{regex}$', {g}) AS INTEGER)" for g in (3, 2, 1)]
    return (f"CASE WHEN regexp_full_match({col}, '{regex}') "
            f"THEN TRY_CAST(printf('%04d-%02d-%02d', {y}, {m}, {d}) AS DATE) END")


_T = [_time_sql("usage_event_date_time", r, g) for r, g in _LAYOUTS]

# Common table expressions: raw times per layout, the election, and the prepared table.
PREPARED_CTE = f"""
u_times AS (
  SELECT *, {_T[0]} AS t1, {_T[1]} AS t2, {_T[2]} AS t3, {_T[3]} AS t4, {_T[4]} AS t5
  FROM usage_events),
election AS (
  SELECT count(*) AS n, count(t1) AS c1, count(t2) AS c2, count(t3) AS c3, count(t4) AS c4,
         CASE WHEN count(t1) * 5 > count(*) * 4 THEN 1
              WHEN count(t2) * 5 > count(*) * 4 THEN 2
              WHEN count(t3) * 5 > count(*) * 4 THEN 3
              WHEN count(t4) * 5 > count(*) * 4 THEN 4 END AS e
  FROM u_times),
prepared AS (
  SELECT regexp_replace(msisdn, '[^0-9]', '', 'g') AS msisdn,
         CASE e WHEN 1 THEN t1 WHEN 2 THEN t2 WHEN 3 THEN t3 WHEN 4 THEN t4
                ELSE coalesce(t1, t2, t3, t4, t5) END AS usage_event_date_time,
         usage_event_city_id, usage_event_type_id, usage_event_tracking_quantity,
         usage_event_tracking_unit, usage_event_billing_quantity, usage_event_billing_unit,
         coalesce(TRY_CAST(replace(trim(usage_event_revenue), ',', '.') AS DECIMAL(18,4)), 0)
           AS usage_event_revenue,
         source_file, loaded_at
  FROM u_times, election),
timed AS (
  SELECT *, CAST(date_trunc('week', usage_event_date_time) AS DATE) AS week_start
  FROM prepared WHERE usage_event_date_time IS NOT NULL)"""


def _consolidated_cte(key: str) -> str:
    digits = "regexp_replace(phone, '[^0-9]', '', 'g')"
    if key == "canonical":
        digits = f"(CASE WHEN {digits} LIKE '0%' THEN '27' || substr({digits}, 2) ELSE {digits} END)"
    return f"""
feeds AS (
  SELECT 'source_a' AS source_system_name, 1 AS source_priority, line_no, location AS region,
         cell_number AS phone, sim_activation_date AS act, first_name, last_name,
         birthday AS date_of_birth FROM subscribers_a
  UNION ALL
  SELECT 'source_b', 2, line_no, city, cell, activate, name, surname, "date" FROM subscribers_b
  UNION ALL
  SELECT 'source_c', 3, line_no, area, cell_no, sim_date, first_name, last_name, NULL FROM subscribers_c),
consolidated AS (
  SELECT source_system_name, source_priority, line_no, region,
         TRY_CAST(NULLIF({digits}, '') AS BIGINT) AS cell_phone_number,
         {_date_sql('act')} AS sim_activation_date, first_name, last_name, date_of_birth, act
  FROM feeds),
flagged AS (
  SELECT *, row_number() OVER (PARTITION BY cell_phone_number
              ORDER BY source_priority, sim_activation_date DESC NULLS LAST, line_no) = 1 AS is_master_record
  FROM consolidated),
master AS (SELECT * FROM flagged WHERE is_master_record)"""


CONSOLIDATED_CTE = _consolidated_cte("numeric")
CANONICAL_CONSOLIDATED_CTE = _consolidated_cte("canonical")

_FLAG_COLUMNS = ("source_system_name, source_priority, line_no, region, cell_phone_number, "
                 "sim_activation_date, first_name, last_name, date_of_birth")

CONSOLIDATE_SUBSCRIBERS_SQL = f"WITH {CONSOLIDATED_CTE}\nSELECT {_FLAG_COLUMNS}, is_master_record FROM flagged"
CONSOLIDATE_SUBSCRIBERS_CANONICAL_SQL = (
    f"WITH {CANONICAL_CONSOLIDATED_CTE}\nSELECT {_FLAG_COLUMNS}, is_master_record FROM flagged")
MASTER_SUBSCRIBERS_SQL = f"WITH {CONSOLIDATED_CTE}\nSELECT {_FLAG_COLUMNS} FROM master"

CONSOLIDATION_SUMMARY_SQL = f"""WITH {CONSOLIDATED_CTE}
SELECT source_system_name, count(*) AS feed_rows, CAST(count(*) FILTER (WHERE is_master_record) AS BIGINT) AS master_rows,
       count(DISTINCT cell_phone_number) AS distinct_phone_keys
FROM flagged GROUP BY ROLLUP (source_system_name)"""

PREPARE_USAGE_SQL = f"WITH {PREPARED_CTE}\nSELECT * FROM prepared"

TIME_FORMAT_SUCCESS_SQL = f"""WITH {PREPARED_CTE}
SELECT position, pattern, success_share, coalesce(e = position, false) AS elected FROM (
  SELECT 1 AS position, 'd M yyyy H:mm' AS pattern, c1 / n AS success_share, e FROM election
  UNION ALL SELECT 2, 'yyyy/M/d H:mm', c2 / n, e FROM election
  UNION ALL SELECT 3, 'yyyyMMdd H:mm', c3 / n, e FROM election
  UNION ALL SELECT 4, 'd/M/yyyy H:mm', c4 / n, e FROM election)"""

USAGE_TIME_BOUNDS_SQL = f"""WITH {PREPARED_CTE}
SELECT min(usage_event_date_time) AS earliest, max(usage_event_date_time) AS latest,
       count(usage_event_date_time) AS timed_rows,
       CAST(count(*) FILTER (WHERE usage_event_date_time IS NULL) AS BIGINT) AS untimed_rows
FROM prepared"""

_WINDOW_CTE = """
hi AS (SELECT max(usage_event_date_time) AS hi FROM prepared),
win AS (
  SELECT p.* FROM prepared p, hi
  WHERE hi.hi IS NULL OR (p.usage_event_date_time >= hi.hi - INTERVAL 6 DAY
                          AND p.usage_event_date_time <= hi.hi))"""

TRAILING_WINDOW_USAGE_SQL = f"WITH {PREPARED_CTE},{_WINDOW_CTE}\nSELECT * FROM win"


def _report_sql(window_cte: str, group_key: str, match: str, consolidated: str, columns: str) -> str:
    return f"""WITH {PREPARED_CTE},{consolidated},{window_cte},
rev AS (
  SELECT {group_key} AS msisdn, sum(usage_event_revenue) AS total_weekly_revenue
  FROM win WHERE msisdn IS NOT NULL GROUP BY 1 HAVING sum(usage_event_revenue) >= 30),
sms AS (
  SELECT {group_key} AS msisdn, CAST(trunc(sum(usage_event_billing_quantity)) AS BIGINT) AS total_sms_count
  FROM win WHERE msisdn IS NOT NULL AND usage_event_type_id IN (6, 10) GROUP BY 1),
voice AS (
  SELECT {group_key} AS msisdn, count(*) AS total_voice_call_count
  FROM win WHERE msisdn IS NOT NULL AND usage_event_type_id IN (3, 4, 5, 8, 9) GROUP BY 1),
report AS (
  SELECT coalesce(m.first_name, 'Unknown') AS first_name, coalesce(m.last_name, 'Subscriber') AS last_name,
         r.msisdn, r.total_weekly_revenue, coalesce(s.total_sms_count, 0) AS total_sms_count,
         coalesce(v.total_voice_call_count, 0) AS total_voice_call_count,
         coalesce(m.region, 'Unknown') AS region, m.cell_phone_number IS NOT NULL AS matched
  FROM rev r LEFT JOIN sms s USING (msisdn) LEFT JOIN voice v USING (msisdn)
  LEFT JOIN master m ON {match})
SELECT {columns} FROM report"""


_REPORT_COLUMNS = ("first_name, last_name, msisdn, total_weekly_revenue, total_sms_count, "
                   "total_voice_call_count, region")
_TEXT_MATCH = "CAST(m.cell_phone_number AS VARCHAR) = r.msisdn"
_CALENDAR_WINDOW_CTE = """
hi AS (SELECT max(usage_event_date_time) AS hi FROM prepared),
win AS (
  SELECT p.* FROM prepared p, hi
  WHERE hi.hi IS NULL OR (p.usage_event_date_time >= date_trunc('week', hi.hi)
                          AND p.usage_event_date_time < date_trunc('week', hi.hi) + INTERVAL 7 DAY))"""
_CANONICAL_DIGITS = "CASE WHEN msisdn LIKE '0%' THEN '27' || substr(msisdn, 2) ELSE msisdn END"

WEEKLY_QUALIFICATION_REPORT_SQL = _report_sql(_WINDOW_CTE, "msisdn", _TEXT_MATCH, CONSOLIDATED_CTE,
                                              _REPORT_COLUMNS)
QUALIFICATION_REPORT_CALENDAR_WEEK_SQL = _report_sql(_CALENDAR_WINDOW_CTE, "msisdn", _TEXT_MATCH,
                                                     CONSOLIDATED_CTE, _REPORT_COLUMNS)
QUALIFICATION_REPORT_CANONICAL_SQL = _report_sql(
    _WINDOW_CTE, _CANONICAL_DIGITS, "m.cell_phone_number = TRY_CAST(NULLIF(r.msisdn, '') AS BIGINT)",
    CANONICAL_CONSOLIDATED_CTE, _REPORT_COLUMNS)
UNMATCHED_QUALIFIERS_SQL = _report_sql(_WINDOW_CTE, "msisdn", _TEXT_MATCH, CONSOLIDATED_CTE,
                                       "DISTINCT msisdn, total_weekly_revenue") + " WHERE NOT matched"

_NUMERIC_MATCH = "m.cell_phone_number = TRY_CAST(NULLIF({0}, '') AS BIGINT)"


def _details_sql(sms: str, voice: str) -> str:
    return f"""WITH {PREPARED_CTE},{CONSOLIDATED_CTE},
weeks AS (
  SELECT msisdn, week_start, sum(usage_event_revenue) AS weekly_revenue, count(*) AS total_events,
         CAST(count(*) FILTER (WHERE usage_event_type_id IN ({sms})) AS BIGINT) AS sms_events,
         CAST(count(*) FILTER (WHERE usage_event_type_id IN ({voice})) AS BIGINT) AS voice_events
  FROM timed GROUP BY msisdn, week_start)
SELECT w.msisdn, w.week_start, w.weekly_revenue, w.total_events, w.sms_events, w.voice_events,
       CASE WHEN w.weekly_revenue >= 30 THEN 1 ELSE 0 END AS is_qualifying,
       m.first_name, m.last_name, m.region, m.date_of_birth, m.sim_activation_date, m.source_system_name
FROM weeks w LEFT JOIN master m ON {_NUMERIC_MATCH.format('w.msisdn')}"""


SUBSCRIBER_DETAILS_SQL = _details_sql("6, 10", "3, 4, 5, 8, 9")
SUBSCRIBER_DETAILS_CORRECTED_TYPES_SQL = _details_sql("6, 9", "3, 4, 5, 7, 8")


def _rate(q: str, n: str) -> str:
    """q * 100 / n rounded half up to two places; 0 when n is 0."""
    return (f"CAST(CASE WHEN {n} > 0 THEN ((20000 * {q} + {n}) // (2 * {n})) / 100.0 ELSE 0 END "
            f"AS DECIMAL(10,2))")


_LOCATED_CTE = f"""
located AS (
  SELECT t.*, coalesce(m.region, c.city_name, 'Unknown') AS region_name, c.province_name,
         c.city_name, m.source_system_name
  FROM timed t
  LEFT JOIN master m ON {_NUMERIC_MATCH.format('t.msisdn')}
  LEFT JOIN city_lookup c ON c.city_id = t.usage_event_city_id)"""

LOCATED_USAGE_SQL = f"""WITH {PREPARED_CTE},{CONSOLIDATED_CTE},{_LOCATED_CTE}
SELECT msisdn, usage_event_date_time, usage_event_city_id, usage_event_revenue, week_start,
       region_name, province_name, city_name, source_system_name FROM located"""


_KNOWN = f"known AS (SELECT * FROM ({SUBSCRIBER_DETAILS_SQL}) WHERE msisdn IS NOT NULL)"

THRESHOLD_SWEEP_SQL = f"""WITH {_KNOWN},
th AS (SELECT unnest([10, 20, 30, 50, 75, 100]) AS threshold),
weeks AS (SELECT week_start, count(*) AS subscribers FROM known GROUP BY week_start)
SELECT w.week_start, CAST(th.threshold AS INTEGER) AS threshold, w.subscribers,
       CAST(count(k.msisdn) AS BIGINT) AS qualifiers,
       {_rate('count(k.msisdn)', 'w.subscribers')} AS qualification_rate,
       coalesce(sum(k.weekly_revenue), 0) AS qualified_revenue
FROM weeks w CROSS JOIN th
LEFT JOIN known k ON k.week_start = w.week_start AND k.weekly_revenue >= th.threshold
GROUP BY w.week_start, th.threshold, w.subscribers"""

USAGE_MIX_SQL = f"""WITH {_KNOWN}
SELECT week_start,
       CASE WHEN sms_events > voice_events THEN 'sms_led' WHEN voice_events > sms_events THEN 'voice_led'
            WHEN sms_events > 0 THEN 'equal' ELSE 'neither' END AS mix,
       count(*) AS subscribers, sum(weekly_revenue) AS revenue,
       CAST(count(*) FILTER (WHERE is_qualifying = 1) AS BIGINT) AS qualifiers
FROM known GROUP BY ALL"""

SUBSCRIBER_REGION_WEEKLY_SQL = f"""WITH {_KNOWN}
SELECT week_start, coalesce(region, 'Unknown') AS region, count(*) AS subscribers,
       sum(weekly_revenue) AS revenue, CAST(count(*) FILTER (WHERE is_qualifying = 1) AS BIGINT) AS qualifiers,
       {_rate('count(*) FILTER (WHERE is_qualifying = 1)', 'count(*)')} AS qualification_rate
FROM known GROUP BY ALL"""

SOURCE_SYSTEM_WEEKLY_SQL = f"""WITH {_KNOWN}
SELECT week_start, source_system_name, count(*) AS subscribers, sum(weekly_revenue) AS revenue,
       CAST(count(*) FILTER (WHERE is_qualifying = 1) AS BIGINT) AS qualifiers,
       CAST(sum(weekly_revenue) AS DOUBLE) / count(*) AS avg_revenue
FROM known GROUP BY ALL"""

TOP_SPENDERS_WEEKLY_SQL = f"""WITH {_KNOWN}
SELECT * FROM (
  SELECT week_start, CAST(row_number() OVER (PARTITION BY week_start ORDER BY weekly_revenue DESC, msisdn)
           AS INTEGER) AS spend_rank, msisdn, weekly_revenue, first_name, last_name FROM known)
WHERE spend_rank <= 10"""

TARGET_LIST_SQL = f"""WITH {_KNOWN},
c AS (SELECT *, coalesce(region, 'Unknown') AS reg, 30 - weekly_revenue AS shortfall
      FROM known WHERE weekly_revenue >= 21 AND weekly_revenue < 30)
SELECT * FROM (
  SELECT week_start, reg AS region,
         CAST(row_number() OVER (PARTITION BY week_start, reg ORDER BY shortfall, msisdn) AS INTEGER) AS target_rank,
         msisdn, weekly_revenue, CAST(shortfall AS DECIMAL(18,4)) AS shortfall, first_name, last_name FROM c)
WHERE target_rank <= 10"""

WEEKLY_EVENT_TYPE_MIX_SQL = f"""WITH {PREPARED_CTE}
SELECT t.week_start, t.usage_event_type_id, l.usage_event_type, count(*) AS events,
       sum(t.usage_event_revenue) AS revenue, sum(t.usage_event_billing_quantity) AS billing_quantity,
       count(DISTINCT t.msisdn) AS subscribers
FROM timed t LEFT JOIN usage_event_types l ON l.usage_event_type_id = t.usage_event_type_id
GROUP BY t.week_start, t.usage_event_type_id, l.usage_event_type"""

CITY_WEEKLY_USAGE_SQL = f"""WITH {PREPARED_CTE}
SELECT t.week_start, t.usage_event_city_id, c.city_name, c.province_name, count(*) AS events,
       sum(t.usage_event_revenue) AS revenue, count(DISTINCT t.msisdn) AS subscribers
FROM timed t LEFT JOIN city_lookup c ON c.city_id = t.usage_event_city_id
GROUP BY t.week_start, t.usage_event_city_id, c.city_name, c.province_name"""

PHONE_NUMBER_FORMS_SQL = """
SELECT msisdn AS msisdn_raw, regexp_replace(msisdn, '[^0-9]', '', 'g') AS digits,
       TRY_CAST(NULLIF(regexp_replace(msisdn, '[^0-9]', '', 'g'), '') AS BIGINT) AS numeric_key,
       CASE WHEN regexp_replace(msisdn, '[^0-9]', '', 'g') LIKE '0%'
            THEN '27' || substr(regexp_replace(msisdn, '[^0-9]', '', 'g'), 2)
            ELSE regexp_replace(msisdn, '[^0-9]', '', 'g') END AS canonical,
       count(*) AS usage_rows
FROM usage_events GROUP BY msisdn"""

DUPLICATE_USAGE_EVENTS_SQL = """
SELECT msisdn, usage_event_date_time, usage_event_city_id, usage_event_type_id,
       usage_event_tracking_quantity, usage_event_tracking_unit, usage_event_billing_quantity,
       usage_event_billing_unit, usage_event_revenue, count(*) AS copies,
       count(DISTINCT source_file) AS files, min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at
FROM usage_events GROUP BY ALL HAVING count(*) >= 2"""

LATE_ARRIVALS_SQL = f"""WITH {PREPARED_CTE}
SELECT source_file, count(*) AS rows, count(usage_event_date_time) AS timed_rows,
       CAST(count(*) FILTER (WHERE loaded_at - usage_event_date_time > INTERVAL 24 HOUR) AS BIGINT) AS late_rows,
       max(epoch_us(loaded_at) - epoch_us(usage_event_date_time)) / 3600e6 AS max_delay_hours
FROM prepared GROUP BY source_file"""

CITY_JOIN_COVERAGE_SQL = """
SELECT (SELECT count(*) FROM usage_events) AS usage_rows,
       (SELECT count(*) FROM usage_events WHERE usage_event_city_id IN (SELECT city_id FROM city_lookup)) AS matched_rows,
       (SELECT count(*) FROM usage_events WHERE usage_event_city_id IS NOT NULL
          AND usage_event_city_id NOT IN (SELECT city_id FROM city_lookup)) AS unmatched_rows,
       (SELECT count(*) FROM usage_events WHERE usage_event_city_id IS NULL) AS null_rows,
       (SELECT count(DISTINCT usage_event_city_id) FROM usage_events WHERE usage_event_city_id IS NOT NULL
          AND usage_event_city_id NOT IN (SELECT city_id FROM city_lookup)) AS unmatched_ids,
       (SELECT count(DISTINCT city_id) FROM city_lookup) AS lookup_ids,
       (SELECT count(*) FROM (SELECT city_id FROM city_lookup GROUP BY city_id HAVING count(*) > 1)) AS duplicate_lookup_ids,
       (SELECT count(DISTINCT city_id) FROM city_lookup WHERE city_id NOT IN
          (SELECT usage_event_city_id FROM usage_events WHERE usage_event_city_id IS NOT NULL)) AS unused_lookup_ids"""

UNKNOWN_NUMBER_USAGE_SQL = f"""WITH {PREPARED_CTE},{CONSOLIDATED_CTE},
flag AS (
  SELECT t.*, m.cell_phone_number IS NULL AS unknown FROM timed t
  LEFT JOIN master m ON {_NUMERIC_MATCH.format('t.msisdn')} AND m.cell_phone_number IS NOT NULL)
SELECT week_start, count(DISTINCT msisdn) FILTER (WHERE unknown) AS unknown_numbers,
       CAST(count(*) FILTER (WHERE unknown) AS BIGINT) AS unknown_events,
       coalesce(sum(usage_event_revenue) FILTER (WHERE unknown), 0) AS unknown_revenue,
       CASE WHEN sum(usage_event_revenue) <> 0 THEN CAST(coalesce(sum(usage_event_revenue) FILTER (WHERE unknown), 0)
            AS DOUBLE) / CAST(sum(usage_event_revenue) AS DOUBLE) END AS revenue_share
FROM flag GROUP BY week_start"""

DORMANT_SUBSCRIBERS_SQL = f"""WITH {PREPARED_CTE},{CONSOLIDATED_CTE},
latest AS (SELECT max(week_start) AS w FROM timed),
activity AS (
  SELECT TRY_CAST(NULLIF(msisdn, '') AS BIGINT) AS k, max(week_start) AS last_active_week
  FROM timed GROUP BY 1)
SELECT m.cell_phone_number, m.first_name, m.last_name, m.region, m.source_system_name, a.last_active_week
FROM master m LEFT JOIN activity a ON a.k = m.cell_phone_number, latest
WHERE m.cell_phone_number IS NOT NULL AND (a.last_active_week IS NULL OR a.last_active_week <> latest.w)"""

SUBSCRIBER_LIFETIME_VALUE_SQL = f"""WITH {_KNOWN}
SELECT msisdn, min(week_start) AS first_week, max(week_start) AS last_week, count(*) AS active_weeks,
       CAST(count(*) FILTER (WHERE is_qualifying = 1) AS BIGINT) AS qualifying_weeks,
       sum(weekly_revenue) AS total_revenue, CAST(sum(weekly_revenue) AS DOUBLE) / count(*) AS avg_weekly_revenue,
       CAST(sum(total_events) AS BIGINT) AS total_events,
       any_value(first_name) AS first_name, any_value(last_name) AS last_name, any_value(region) AS region
FROM known GROUP BY msisdn"""

CAMPAIGN_HEALTH_SQL = f"""WITH {_KNOWN},
q AS (SELECT DISTINCT msisdn, week_start FROM known WHERE is_qualifying = 1),
weeks AS (SELECT DISTINCT week_start FROM known)
SELECT w.week_start,
  (SELECT count(*) FROM q WHERE q.week_start = w.week_start) AS qualifiers,
  (SELECT count(*) FROM q WHERE q.week_start = w.week_start AND NOT EXISTS
     (SELECT 1 FROM q e WHERE e.msisdn = q.msisdn AND e.week_start < w.week_start)) AS new_qualifiers,
  (SELECT count(*) FROM q WHERE q.week_start = w.week_start AND EXISTS
     (SELECT 1 FROM q e WHERE e.msisdn = q.msisdn AND e.week_start = w.week_start - INTERVAL 7 DAY)) AS retained_qualifiers,
  (SELECT count(*) FROM q WHERE q.week_start = w.week_start
     AND EXISTS (SELECT 1 FROM q e WHERE e.msisdn = q.msisdn AND e.week_start < w.week_start)
     AND NOT EXISTS (SELECT 1 FROM q e WHERE e.msisdn = q.msisdn
                     AND e.week_start = w.week_start - INTERVAL 7 DAY)) AS returning_qualifiers,
  (SELECT count(*) FROM q WHERE q.week_start = w.week_start - INTERVAL 7 DAY AND NOT EXISTS
     (SELECT 1 FROM q e WHERE e.msisdn = q.msisdn AND e.week_start = w.week_start)) AS lapsed_qualifiers
FROM weeks w"""

AGE_PROFILE_SQL = f"""WITH {_KNOWN},
b AS (SELECT *, {_date_sql('date_of_birth')} AS born FROM known),
a AS (SELECT *, CASE WHEN born IS NULL OR born > DATE '2025-05-25' THEN 'unknown' ELSE
        CAST(10 * (date_sub('year', born, DATE '2025-05-25') // 10) AS VARCHAR) || '-' ||
        CAST(10 * (date_sub('year', born, DATE '2025-05-25') // 10) + 9 AS VARCHAR) END AS age_band FROM b)
SELECT age_band, count(DISTINCT msisdn) AS subscribers, count(*) AS subscriber_weeks, sum(weekly_revenue) AS revenue,
       {_rate('count(*) FILTER (WHERE is_qualifying = 1)', 'count(*)')} AS qualification_rate
FROM a GROUP BY age_band"""

TENURE_PROFILE_SQL = f"""WITH {_KNOWN},
a AS (SELECT *, CASE WHEN sim_activation_date IS NULL OR sim_activation_date > DATE '2025-05-25' THEN 'unknown'
        WHEN date_sub('month', sim_activation_date, DATE '2025-05-25') < 6 THEN '0-5'
        WHEN date_sub('month', sim_activation_date, DATE '2025-05-25') < 12 THEN '6-11'
        WHEN date_sub('month', sim_activation_date, DATE '2025-05-25') < 24 THEN '12-23' ELSE '24+' END AS tenure_band
      FROM known)
SELECT tenure_band, count(DISTINCT msisdn) AS subscribers, count(*) AS subscriber_weeks, sum(weekly_revenue) AS revenue,
       {_rate('count(*) FILTER (WHERE is_qualifying = 1)', 'count(*)')} AS qualification_rate
FROM a GROUP BY tenure_band"""

REVENUE_DISTRIBUTION_SQL = f"""WITH {_KNOWN},
b AS (SELECT CAST(10 * floor(weekly_revenue / 10) AS DECIMAL(18,4)) AS bucket_low, count(*) AS subscriber_weeks,
             sum(weekly_revenue) AS revenue FROM known GROUP BY 1)
SELECT bucket_low, subscriber_weeks, revenue,
       sum(subscriber_weeks) OVER (ORDER BY bucket_low) / sum(subscriber_weeks) OVER () AS cumulative_share,
       CASE WHEN sum(revenue) OVER () <> 0 THEN CAST(sum(revenue) OVER (ORDER BY bucket_low) AS DOUBLE)
            / CAST(sum(revenue) OVER () AS DOUBLE) END AS cumulative_revenue_share
FROM b"""

VALUE_SEGMENTS_SQL = f"""WITH {_KNOWN},
med AS (SELECT week_start, median(CAST(weekly_revenue AS DOUBLE)) AS median_revenue,
               median(CAST(total_events AS DOUBLE)) AS median_events FROM known GROUP BY week_start)
SELECT k.week_start,
       CASE WHEN k.weekly_revenue > m.median_revenue THEN 'high_revenue_' ELSE 'low_revenue_' END ||
       CASE WHEN k.total_events > m.median_events THEN 'high_activity' ELSE 'low_activity' END AS segment,
       count(*) AS subscribers, sum(k.weekly_revenue) AS revenue,
       CAST(count(*) FILTER (WHERE k.is_qualifying = 1) AS BIGINT) AS qualifiers,
       m.median_revenue, m.median_events
FROM known k JOIN med m USING (week_start) GROUP BY ALL"""

HIGH_VALUE_BY_REGION_SQL = f"""WITH {_KNOWN},
c AS (SELECT quantile_cont(CAST(weekly_revenue AS DOUBLE), 0.9) AS cutoff FROM known)
SELECT coalesce(region, 'Unknown') AS region, count(DISTINCT msisdn) AS subscribers,
       count(DISTINCT msisdn) FILTER (WHERE weekly_revenue >= c.cutoff) AS high_value_subscribers,
       count(DISTINCT msisdn) FILTER (WHERE weekly_revenue >= c.cutoff) / count(DISTINCT msisdn) AS high_value_share,
       c.cutoff
FROM known, c GROUP BY ALL"""

QUALIFICATION_JOURNEY_SQL = f"""WITH {PREPARED_CTE},
d AS (SELECT msisdn, week_start, CAST(usage_event_date_time AS DATE) AS day, sum(usage_event_revenue) AS daily_revenue
      FROM timed WHERE msisdn IS NOT NULL GROUP BY ALL),
r AS (SELECT *, sum(daily_revenue) OVER (PARTITION BY msisdn, week_start ORDER BY day) AS running_revenue FROM d)
SELECT msisdn, week_start, day, daily_revenue, running_revenue,
       min(CASE WHEN running_revenue >= 30 THEN day END) OVER (PARTITION BY msisdn, week_start) AS qualifying_day,
       CAST(date_diff('day', week_start, min(CASE WHEN running_revenue >= 30 THEN day END)
            OVER (PARTITION BY msisdn, week_start)) AS INTEGER) AS days_to_qualify
FROM r"""

QUALIFIER_COHORT_RETENTION_SQL = f"""WITH details AS ({SUBSCRIBER_DETAILS_SQL}),
last AS (SELECT max(week_start) AS w FROM details),
q AS (SELECT DISTINCT msisdn, week_start FROM details WHERE msisdn IS NOT NULL AND is_qualifying = 1),
cohort AS (SELECT msisdn, min(week_start) AS cohort_week FROM q GROUP BY msisdn),
sizes AS (SELECT cohort_week, count(*) AS cohort_size FROM cohort GROUP BY cohort_week),
grid AS (SELECT cohort_week, cohort_size, unnest(range(0, CAST(date_diff('day', cohort_week, last.w) / 7 AS BIGINT) + 1))
           AS weeks_since FROM sizes, last)
SELECT g.cohort_week, CAST(g.weeks_since AS INTEGER) AS weeks_since, g.cohort_size,
       CAST(count(q.msisdn) AS BIGINT) AS still_qualifying, count(q.msisdn) / g.cohort_size AS retention
FROM grid g LEFT JOIN cohort c ON c.cohort_week = g.cohort_week
LEFT JOIN q ON q.msisdn = c.msisdn AND q.week_start = g.cohort_week + INTERVAL (7 * g.weeks_since) DAY
GROUP BY g.cohort_week, g.weeks_since, g.cohort_size"""

REGIONAL_OPPORTUNITY_SQL = f"""WITH {_KNOWN},
r AS (SELECT coalesce(region, 'Unknown') AS region, count(*) AS subscriber_weeks, sum(weekly_revenue) AS revenue,
             CAST(count(*) FILTER (WHERE is_qualifying = 1) AS BIGINT) AS qualifying_weeks
      FROM known GROUP BY 1),
best AS (SELECT qualifying_weeks AS bq, subscriber_weeks AS bs, qualifying_weeks * 100.0 / subscriber_weeks AS best_rate
         FROM r ORDER BY qualifying_weeks * 100.0 / subscriber_weeks DESC LIMIT 1)
SELECT region, subscriber_weeks, revenue, CAST(revenue AS DOUBLE) / subscriber_weeks AS revenue_per_subscriber_week,
       qualifying_weeks, qualifying_weeks * 100.0 / subscriber_weeks AS qualification_rate, best_rate,
       best_rate - qualifying_weeks * 100.0 / subscriber_weeks AS rate_gap,
       CAST(greatest((bq * subscriber_weeks + bs - 1) // bs - qualifying_weeks, 0) AS BIGINT) AS extra_qualifiers
FROM r, best"""

QUALIFICATION_STREAKS_SQL = f"""WITH details AS ({SUBSCRIBER_DETAILS_SQL}),
latest AS (SELECT max(week_start) AS w FROM details),
q AS (SELECT DISTINCT msisdn, week_start FROM details WHERE msisdn IS NOT NULL AND is_qualifying = 1),
runs AS (SELECT msisdn, week_start,
                date_diff('day', DATE '1970-01-05', week_start) // 7
                  - row_number() OVER (PARTITION BY msisdn ORDER BY week_start) AS run FROM q),
streaks AS (SELECT msisdn, run, count(*) AS len, min(week_start) AS start, max(week_start) AS stop
            FROM runs GROUP BY msisdn, run)
SELECT msisdn, CAST(sum(len) AS BIGINT) AS qualifying_weeks, CAST(max(len) AS INTEGER) AS longest_streak,
       arg_min(start, -len * 100000 + date_diff('day', DATE '1970-01-01', start)) AS longest_streak_start,
       CAST(coalesce(max(len) FILTER (WHERE stop = (SELECT w FROM latest)), 0) AS INTEGER) AS current_streak
FROM streaks GROUP BY msisdn"""

_FOLD = "lower(trim({0}, ' \t\n\r'))"

SUBSCRIBER_FEED_QUALITY_SQL = f"""WITH {CONSOLIDATED_CTE},
names AS (SELECT {_FOLD.format('city_name')} AS k FROM city_lookup
          UNION SELECT {_FOLD.format('alternative_city_name')} FROM city_lookup WHERE alternative_city_name IS NOT NULL),
rep AS (SELECT source_system_name, cell_phone_number, count(*) AS n FROM consolidated
        WHERE cell_phone_number IS NOT NULL GROUP BY ALL)
SELECT c.source_system_name, count(*) AS rows,
       CAST(count(*) FILTER (WHERE c.cell_phone_number IS NULL) AS BIGINT) AS no_phone,
       CAST(coalesce((SELECT sum(n) FROM rep WHERE rep.source_system_name = c.source_system_name AND n > 1), 0)
            AS BIGINT) AS repeated_phone_rows,
       CAST(count(*) FILTER (WHERE c.act IS NULL OR c.act = '') AS BIGINT) AS missing_activation,
       CAST(count(*) FILTER (WHERE c.act <> '' AND c.sim_activation_date IS NULL) AS BIGINT) AS bad_activation,
       CAST(count(*) FILTER (WHERE c.date_of_birth IS NULL OR c.date_of_birth = '') AS BIGINT) AS missing_birth,
       CAST(count(*) FILTER (WHERE c.region IS NULL OR {_FOLD.format('c.region')} NOT IN (SELECT k FROM names))
            AS BIGINT) AS unknown_region
FROM consolidated c GROUP BY c.source_system_name"""

MASTER_ATTRIBUTE_CONFLICTS_SQL = f"""WITH {CANONICAL_CONSOLIDATED_CTE}
SELECT cell_phone_number, count(*) AS records, count(DISTINCT source_system_name) AS sources,
       count(DISTINCT {_FOLD.format('first_name')}) AS first_names, count(DISTINCT date_of_birth) AS birth_dates,
       count(DISTINCT {_FOLD.format('region')}) AS regions,
       count(DISTINCT {_FOLD.format('first_name')}) > 1 OR count(DISTINCT date_of_birth) > 1
         OR count(DISTINCT {_FOLD.format('region')}) > 1 AS conflict
FROM consolidated WHERE cell_phone_number IS NOT NULL GROUP BY cell_phone_number HAVING count(*) >= 2"""

REGION_ALIAS_RESOLUTION_SQL = f"""WITH {CONSOLIDATED_CTE},
regions AS (SELECT region, count(*) AS subscribers FROM master WHERE region IS NOT NULL GROUP BY region)
SELECT r.region, r.subscribers, c.city_id, c.city_name, c.province_name
FROM regions r LEFT JOIN city_lookup c
  ON {_FOLD.format('r.region')} = {_FOLD.format('c.city_name')}
  OR {_FOLD.format('r.region')} = {_FOLD.format('c.alternative_city_name')}"""

REJECTED_USAGE_ROWS_SQL = f"""WITH {PREPARED_CTE},
checked AS (
  SELECT u.*, CASE e WHEN 1 THEN t1 WHEN 2 THEN t2 WHEN 3 THEN t3 WHEN 4 THEN t4
                ELSE coalesce(t1, t2, t3, t4, t5) END AS parsed
  FROM u_times u, election),
flagged AS (
  SELECT msisdn, usage_event_date_time, usage_event_city_id, usage_event_type_id, usage_event_tracking_quantity,
         usage_event_tracking_unit, usage_event_billing_quantity, usage_event_billing_unit, usage_event_revenue,
         source_file, loaded_at,
         list_sort(list_filter([
           CASE WHEN msisdn IS NULL OR NOT regexp_matches(msisdn, '[0-9]') THEN 'bad_msisdn' END,
           CASE WHEN parsed IS NULL THEN 'bad_time' END,
           CASE WHEN TRY_CAST(replace(trim(usage_event_revenue), ',', '.') AS DECIMAL(18,4)) IS NULL
                THEN 'bad_revenue' END,
           CASE WHEN usage_event_city_id IS NULL OR usage_event_city_id NOT IN (SELECT city_id FROM city_lookup)
                THEN 'unknown_city' END,
           CASE WHEN usage_event_type_id IS NULL OR usage_event_type_id NOT IN
                (SELECT usage_event_type_id FROM usage_event_types) THEN 'unknown_type' END], lambda x: x IS NOT NULL))
           AS reasons
  FROM checked)
SELECT * FROM flagged WHERE len(reasons) > 0"""

QUALIFICATION_REPORT_SUMMARY_SQL = _report_sql(_WINDOW_CTE, "msisdn", _TEXT_MATCH, CONSOLIDATED_CTE, """
  strftime((SELECT max(loaded_at) FROM usage_events), '%Y%m%d') AS report_date,
  coalesce(strftime((SELECT hi FROM hi) - INTERVAL 6 DAY, '%Y%m%d'), 'Unknown') AS window_start,
  coalesce(strftime((SELECT hi FROM hi), '%Y%m%d'), 'Unknown') AS window_end,
  count(*) AS qualifiers, coalesce(sum(total_weekly_revenue), 0) AS qualified_revenue,
  CAST(count(*) FILTER (WHERE first_name <> 'Unknown') AS BIGINT) AS named_qualifiers,
  count(DISTINCT msisdn) FILTER (WHERE NOT matched) AS missing_from_master""")


def _column_profile_sql() -> str:
    from promotally.sources.tables import RAW_SCHEMAS
    parts = []
    for table, ddl in RAW_SCHEMAS.items():
        for field in ddl.split(","):
            column, kind = field.split()
            parts.append(f"SELECT '{table}' AS table_name, '{column}' AS column_name, '{kind}' AS data_type, "
                         f"count(*) AS row_count, count(*) - count({column}) AS null_count, "
                         f"count(DISTINCT {column}) AS distinct_count FROM {table}")
    return "\nUNION ALL\n".join(parts)


COLUMN_PROFILE_SQL = _column_profile_sql()

# Usage cleaned row by row (no election), as batch loads and streams clean it.
PER_ROW_CTE = PREPARED_CTE.replace(
    "CASE e WHEN 1 THEN t1 WHEN 2 THEN t2 WHEN 3 THEN t3 WHEN 4 THEN t4\n"
    "                ELSE coalesce(t1, t2, t3, t4, t5) END AS usage_event_date_time",
    "coalesce(t1, t2, t3, t4, t5) AS usage_event_date_time")

INCREMENTAL_USAGE_LOAD_SQL = f"WITH {PER_ROW_CTE}\nSELECT * FROM prepared"
STREAM_USAGE_INGEST_SQL = INCREMENTAL_USAGE_LOAD_SQL

CLUSTER_USAGE_TABLE_SQL = (f"WITH {PREPARED_CTE}\n"
                           "SELECT *, CAST(usage_event_date_time AS DATE) AS event_date FROM prepared")

STREAM_WEEKLY_TRENDS_SQL = f"""WITH {PER_ROW_CTE},
sw AS (SELECT week_start, msisdn, sum(usage_event_revenue) AS revenue, count(*) AS events
       FROM timed GROUP BY week_start, msisdn)
SELECT week_start, count(msisdn) AS total_subscribers, sum(revenue) AS total_revenue,
       CAST(sum(events) AS BIGINT) AS total_events,
       CAST(count(*) FILTER (WHERE msisdn IS NOT NULL AND revenue >= 30) AS BIGINT) AS qualifying_subscribers
FROM sw GROUP BY week_start"""

_LINE = ("msisdn, usage_event_date_time, usage_event_city_id, usage_event_type_id, usage_event_tracking_quantity, "
         "usage_event_tracking_unit, usage_event_billing_quantity, usage_event_billing_unit, usage_event_revenue")

STREAM_DEDUP_USAGE_SQL = f"""WITH arrivals AS (
  SELECT {_LINE}, loaded_at, min(source_file) AS source_file FROM usage_events GROUP BY ALL),
ordered AS (
  SELECT *, lag(loaded_at) OVER (PARTITION BY {_LINE} ORDER BY loaded_at) AS previous FROM arrivals)
SELECT {_LINE}, source_file, loaded_at FROM ordered
WHERE previous IS NULL OR previous < loaded_at - INTERVAL 14 DAY"""

STREAM_QUALIFICATION_ALERTS_SQL = f"""WITH {PER_ROW_CTE},
arrivals AS (SELECT msisdn, week_start, loaded_at, sum(usage_event_revenue) AS amount
             FROM timed WHERE msisdn IS NOT NULL GROUP BY ALL),
running AS (SELECT *, sum(amount) OVER (PARTITION BY msisdn, week_start ORDER BY loaded_at) AS total FROM arrivals)
SELECT msisdn, week_start, min(loaded_at) AS alert_loaded_at,
       arg_min(total, loaded_at) AS revenue_at_alert
FROM running WHERE total >= 30 GROUP BY msisdn, week_start"""

