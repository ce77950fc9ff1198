"""DuckDB reference queries for the jobs in `monitoring`."""

from tablekeep.jobs.ingestion_sql import JSON_OBJECTS
from tablekeep.jobs.service_sql import LANDING_DAYS, DISTINCT_RECORDS

_CALENDAR_FEED_JOIN = (
    f"({LANDING_DAYS}) LEFT JOIN response_feed ON landed_ts::DATE = day"
)


def _flag_anomalies_sql(series_sql: str, value: str, group: str) -> str:
    return f"""
        SELECT *,
               CASE WHEN count({value}) OVER before < 7 THEN NULL
                    WHEN stddev_samp({value}) OVER before = 0 THEN min({value}) OVER before
                    ELSE avg({value}) OVER before END AS baseline_mean,
               if(baseline_mean IS NULL, NULL, stddev_samp({value}) OVER before) AS baseline_stddev,
               coalesce(round(abs({value} - baseline_mean) - 3 * baseline_stddev, 10) > 0, false)
                   AS is_anomaly
        FROM ({series_sql})
        WINDOW before AS (
            PARTITION BY {group} ORDER BY day ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING)"""


DATE_SPINE = f"""
SELECT day, isodow(day)::INTEGER AS iso_weekday, week(day)::INTEGER AS iso_week,
       month(day)::INTEGER AS month, quarter(day)::INTEGER AS quarter, year(day)::INTEGER AS year,
       count(record_id) AS n_rows, n_rows = 0 AS is_missing
FROM {_CALENDAR_FEED_JOIN} GROUP BY day"""

_COLUMN_METRICS = {
    "null_rate": "(count(record_id) - count({})) / nullif(count(record_id), 0)",
    "distinct_count": "count(DISTINCT {})",
}
_NUMBER_METRICS = _COLUMN_METRICS | {
    "min": "min({})",
    "max": "max({})",
    "mean": "avg({})",
}
_METRICS = {
    "*": {
        "row_count": "count(record_id)",
        "freshness_seconds": """
            epoch((day + 1)::TIMESTAMP - max(max(landed_ts)) OVER (ORDER BY day))""",
    },
    "amount": _NUMBER_METRICS,
    "score": _NUMBER_METRICS,
    "status": _COLUMN_METRICS,
    "contact_id": _COLUMN_METRICS,
}
TABLE_METRICS = " UNION ALL ".join(
    f"""
    SELECT day, '{col}' AS column_name, '{metric}' AS metric,
           ({template.format(col)})::DOUBLE AS metric_value
    FROM {_CALENDAR_FEED_JOIN} GROUP BY day"""
    for col, templates in _METRICS.items()
    for metric, template in templates.items()
)

MONITOR_SOURCE = _flag_anomalies_sql(
    f"""
    SELECT day, column_name, metric,
           'monitor_' || 1 + (day >= '2024-02-01')::INT + (day >= '2024-02-08')::INT AS job_id,
           metric_value
    FROM ({TABLE_METRICS}) WHERE column_name IN ('*', 'amount', 'score')""",
    value="metric_value",
    group="column_name, metric",
)

METRICS_STORE_REFRESH = f"""
SELECT tenant, modified_ts::DATE AS day, count(*) AS n_records,
       count(DISTINCT response_id) AS n_responses, sum(amount) AS amount_sum,
       min(job) AS first_job, max(job) AS last_job
FROM (SELECT *, if(landed_ts < DATE '2024-02-01', 'refresh_1', 'refresh_2') AS job FROM {DISTINCT_RECORDS})
GROUP BY 1, 2"""

SOURCE_FRESHNESS = """
WITH landings AS (
    SELECT DISTINCT tenant, date_trunc('second', landed_ts) AS landed FROM response_feed
), gaps AS (
    SELECT *, epoch(lead(landed) OVER (PARTITION BY tenant ORDER BY landed) - landed)::BIGINT AS gap
    FROM landings
)
SELECT tenant, max(landed) AS last_landed,
       epoch(max(max(landed)) OVER () - last_landed)::BIGINT AS age_seconds,
       CASE WHEN age_seconds > 24 * 3600 THEN 'error' WHEN age_seconds > 12 * 3600 THEN 'warn'
            ELSE 'pass' END AS status,
       max(gap) AS longest_gap_seconds,
       first(landed ORDER BY gap DESC, landed) FILTER (gap IS NOT NULL) AS gap_start
FROM gaps GROUP BY tenant"""

_PROFILED_COLUMNS = (
    "tenant response_id survey_id contact_id status amount score note channel file_name"
)
COLUMN_PROFILE = " UNION ALL ".join(f"""
    SELECT '{col}' AS column_name, count(*) AS n_rows, count(*) - count(text) AS n_null,
           count(*) FILTER (text = '') AS n_empty, count(DISTINCT text) AS n_distinct,
           min(length(text))::INTEGER AS min_length, max(length(text))::INTEGER AS max_length,
           first(text ORDER BY n DESC, text) AS top_value, nullif(max(n), 0) AS top_count
    FROM (
        SELECT {col}::VARCHAR AS text, count({col}) OVER (PARTITION BY {col}) AS n
        FROM response_feed)""" for col in _PROFILED_COLUMNS.split())

DISTRIBUTION_DRIFT = """
WITH counts AS (
    SELECT week_start, column_name, text, count(*) AS n,
           n / sum(n) OVER (PARTITION BY week_start, column_name) AS share,
           dense_rank() OVER (ORDER BY week_start) AS week_no
    FROM (
        SELECT date_trunc('week', landed_ts)::DATE AS week_start,
               unnest(['status', 'channel', 'score']) AS column_name,
               unnest([status, channel, score::VARCHAR]) AS text
        FROM response_feed)
    GROUP BY 1, 2, 3
)
SELECT max(new.week_start) AS week_start, coalesce(new.column_name, old.column_name) AS column_name,
       sum(new.n)::BIGINT AS n_rows,
       sum(abs(coalesce(new.share, 0) - coalesce(old.share, 0))) / 2 AS distance,
       count(*) - count(old.n) AS n_new_values, count(*) - count(new.n) AS n_lost_values
FROM counts new
FULL JOIN counts old
  ON new.week_no = old.week_no + 1 AND new.column_name = old.column_name
 AND new.text IS NOT DISTINCT FROM old.text
GROUP BY coalesce(new.week_no, old.week_no + 1), 2
HAVING count(new.n) > 0 AND count(old.n) > 0"""

SCHEMA_DRIFT = f"""
WITH objects AS (
    SELECT landed_ts::DATE AS day, dense_rank() OVER (ORDER BY landed_ts::DATE) AS day_no, doc
    FROM ({JSON_OBJECTS}) WHERE doc IS NOT NULL
), fields AS (
    SELECT DISTINCT day_no, field_name,
           CASE WHEN kind = 'VARCHAR' THEN 'string'
                WHEN kind IN ('ARRAY', 'BOOLEAN', 'OBJECT') THEN lower(kind)
                ELSE 'number' END AS kind
    FROM (
        SELECT day_no, unnest(json_keys(doc)) AS field_name, unnest(json_type(doc, '$.*')) AS kind
        FROM objects)
    WHERE kind <> 'NULL'
), schemas AS (
    SELECT day_no, field_name, string_agg(kind, ',' ORDER BY kind) AS kinds
    FROM fields GROUP BY 1, 2
)
SELECT day, field_name,
       CASE WHEN old_types IS NULL THEN 'added' WHEN new_types IS NULL THEN 'removed'
            ELSE 'type_changed' END AS change,
       old_types, new_types
FROM (SELECT day_no, field_name, kinds AS new_types FROM schemas)
FULL JOIN (SELECT day_no + 1 AS day_no, field_name, kinds AS old_types FROM schemas)
USING (day_no, field_name)
JOIN (SELECT DISTINCT day, day_no FROM objects) USING (day_no)
WHERE day_no > 1 AND old_types IS DISTINCT FROM new_types"""

METRIC_ANOMALIES = _flag_anomalies_sql(
    f"""
    SELECT day, unnest(['row_count', 'score_null_rate', 'amount_mean']) AS metric,
           unnest([count(record_id), {_COLUMN_METRICS["null_rate"].format("score")}, avg(amount)])
               AS metric_value
    FROM {_CALENDAR_FEED_JOIN} GROUP BY day""",
    value="metric_value",
    group="metric",
)

TENANT_VOLUME_ANOMALIES = _flag_anomalies_sql(
    f"""
    SELECT t.tenant, day, count(record_id) AS n_rows
    FROM (SELECT tenant, min(landed_ts)::DATE AS since FROM response_feed GROUP BY 1) t
    JOIN ({LANDING_DAYS}) ON day >= since
    LEFT JOIN response_feed f ON f.tenant IS NOT DISTINCT FROM t.tenant AND landed_ts::DATE = day
    GROUP BY 1, 2""",
    value="n_rows",
    group="tenant, isodow(day) > 5",
)

# Exact results for validating the approximate jobs.
EXACT_DISTINCT_COUNTS = " UNION ALL ".join(f"""
    SELECT day, '{col}' AS column_name, count(*) FILTER (landed_ts::DATE = day) AS n_rows,
           count(DISTINCT {col}) FILTER (landed_ts::DATE = day) AS distinct_day,
           count(DISTINCT {col}) AS distinct_week
    FROM ({LANDING_DAYS}) LEFT JOIN response_feed ON landed_ts::DATE BETWEEN day - 6 AND day
    GROUP BY day""" for col in ("response_id", "contact_id", "note"))

SORTED_LAGS = """
SELECT tenant,
       list_sort(list((floor(epoch(landed_ts)) - floor(epoch(modified_ts)))::BIGINT)) AS lags
FROM response_feed WHERE modified_ts IS NOT NULL GROUP BY 1"""

EXACT_ID_COUNTS = """
SELECT name AS column_name, value AS id_value, count(*) AS n_with_value,
       (SELECT count(*) FROM response_feed) AS n_rows
FROM (UNPIVOT response_feed ON response_id, survey_id, contact_id) GROUP BY 1, 2"""

EXACT_WEEKLY_KEYS = """
SELECT date_trunc('week', landed_ts)::DATE AS week_start, count(*) AS n_rows,
       count(DISTINCT (f.tenant, f.response_id)) AS n_keys,
       count(DISTINCT (f.tenant, f.response_id)) FILTER (s.job_id IS NOT NULL) AS n_stored
FROM response_feed f
LEFT JOIN response_store s
  ON f.tenant IS NOT DISTINCT FROM s.tenant AND f.response_id IS NOT DISTINCT FROM s.response_id
GROUP BY 1"""
