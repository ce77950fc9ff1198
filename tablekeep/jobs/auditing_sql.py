"""DuckDB reference queries for the expected results of the `auditing` jobs."""

from tablekeep.jobs.service_sql import (
    DATED_RUNS,
    DISTINCT_RECORDS,
    STORE,
    VALUE_COLUMNS,
    newest,
    full_join_sql,
)


def _changed_columns_sql(left_template: str, right_template: str) -> str:
    comparisons = [
        f"if({left_template.format(col)} IS DISTINCT FROM {right_template.format(col)}, '{col}', NULL)"
        for col in VALUE_COLUMNS
    ]
    return f"nullif(concat_ws(',', {', '.join(comparisons)}), '')"


CHANGE_HISTORY = """
WITH versions AS (
    SELECT *, coalesce(modified_ts, created_ts) AS valid_from,
           to_json((status, amount, note, file_name)) AS payload
    FROM response_feed WHERE valid_from IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY tenant, response_id, valid_from ORDER BY record_id DESC) = 1
), changes AS (
    FROM versions
    QUALIFY payload IS DISTINCT FROM
            lag(payload) OVER (PARTITION BY tenant, response_id ORDER BY valid_from)
)
SELECT tenant, response_id, row_number() OVER in_order AS version_no, status, amount, note,
       file_name, valid_from, lead(valid_from) OVER in_order AS valid_to
FROM changes
WINDOW in_order AS (PARTITION BY tenant, response_id ORDER BY valid_from)"""

STATE_AS_OF = f"""
FROM ({CHANGE_HISTORY}) WHERE valid_from <= TIMESTAMP '2024-02-01'
QUALIFY version_no = max(version_no) OVER (PARTITION BY tenant, response_id)"""

CHANGED_COLUMNS_SUMMARY = f"""
WITH changes AS (
    SELECT tenant, response_id,
           coalesce({_changed_columns_sql("{}", "lag({}) OVER in_order")}, 'none') AS changed_columns
    FROM {DISTINCT_RECORDS}
    WINDOW in_order AS (
        PARTITION BY tenant, response_id ORDER BY modified_ts NULLS FIRST, record_id)
    QUALIFY row_number() OVER in_order > 1
)
SELECT tenant, changed_columns, count(*) AS n_versions, count(DISTINCT [response_id]) AS n_keys
FROM changes GROUP BY ALL"""

RECONCILE_SOURCE_TARGET = f"""
SELECT if(b.present, b.tenant, s.tenant) AS tenant,
       if(b.present, b.response_id, s.response_id) AS response_id,
       CASE WHEN s.present IS NULL THEN 'source_only' WHEN b.present IS NULL THEN 'target_only'
            ELSE 'differs' END AS finding,
       if(finding = 'differs', {_changed_columns_sql("b.{}", "s.{}")}, NULL) AS differing_columns
FROM {full_join_sql(STORE, newest())}
WHERE finding <> 'differs' OR differing_columns IS NOT NULL"""

AUDIT_TRAIL_SUMMARY = """
SELECT job_id, modified_by, count(*) AS n_rows,
       count(*) FILTER (NOT is_odd AND modified_ts = created_ts) AS n_inserted,
       count(*) FILTER (NOT is_odd AND modified_ts <> created_ts) AS n_updated,
       count(*) FILTER (is_odd) AS n_inconsistent,
       min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at
FROM (
    SELECT *, created_by IS NULL OR modified_ts < created_ts OR modified_ts <> loaded_at AS is_odd
    FROM response_store)
GROUP BY ALL"""

VANISHED_KEYS = """
WITH contacts AS (
    SELECT contact_id, min(export_date) AS first_seen, max(export_date) AS last_seen
    FROM contact_exports GROUP BY 1
), missed AS (
    SELECT c.*, e.export_date
    FROM contacts c
    JOIN (SELECT DISTINCT export_date FROM contact_exports) e ON e.export_date > c.first_seen
    ANTI JOIN contact_exports x ON x.contact_id = c.contact_id AND x.export_date = e.export_date
)
SELECT contact_id,
       if(last_seen = (SELECT max(last_seen) FROM contacts), 'returned', 'vanished') AS state,
       first_seen, last_seen, min(export_date) AS first_missed, count(*) AS n_missed
FROM missed GROUP BY contact_id, first_seen, last_seen"""

MISSED_ROWS = f"""
SELECT record_id, tenant, response_id, landed_ts,
       CASE WHEN modified_ts IS NULL AND created_ts IS NULL THEN 'no_timestamp'
            WHEN count(run_no) = 0 THEN 'not_covered' ELSE 'landed_late' END AS reason
FROM response_feed
LEFT JOIN ({DATED_RUNS})
  ON modified_ts::DATE BETWEEN first_day AND last_day
  OR created_ts::DATE BETWEEN first_day AND last_day
GROUP BY record_id, tenant, response_id, landed_ts, modified_ts, created_ts
HAVING count(*) FILTER (run_ts >= landed_ts) = 0"""

SCHEDULE_COVERAGE = f"""
WITH runs AS (
    FROM ({DATED_RUNS}) WHERE first_day <= last_day
), calendar AS (
    SELECT unnest(generate_series(min(first_day), max(last_day), INTERVAL 1 DAY))::DATE AS day
    FROM runs
), covered AS (
    SELECT day, count(run_no) AS n_runs,
           CASE n_runs WHEN 0 THEN 'gap' WHEN 1 THEN 'once' ELSE 'overlap' END AS coverage,
           max(run_ts) AS last_run_ts
    FROM calendar LEFT JOIN runs ON day BETWEEN first_day AND last_day
    GROUP BY day
)
SELECT covered.*, count(record_id) AS n_rows,
       count(record_id) FILTER (n_runs = 0 OR landed_ts > last_run_ts) AS n_pending
FROM covered LEFT JOIN response_feed ON modified_ts::DATE = day
GROUP BY ALL"""

FILE_LINEAGE = f"""
SELECT file_name, count(*) AS n_rows, count(DISTINCT record_id) AS n_records,
       count(DISTINCT (tenant, response_id)) AS n_keys,
       count(DISTINCT record_id) FILTER (record_id IN (SELECT record_id FROM ({newest()})))
           AS n_current,
       min(landed_ts) AS first_landed, max(landed_ts) AS last_landed
FROM response_feed GROUP BY 1"""

RESENT_FILES = """
WITH files AS (
    SELECT file_name, count(*) AS n_lines, list_sort(list(raw_line)) AS content,
           min(landed_ts) AS landed_ts
    FROM (SELECT DISTINCT * FROM csv_lines) GROUP BY 1
)
SELECT file_name, n_lines,
       first_value(file_name) OVER (PARTITION BY content ORDER BY landed_ts, file_name)
           AS original_file,
       original_file <> file_name AS is_resend
FROM files"""
