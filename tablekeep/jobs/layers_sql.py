"""DuckDB SQL for the expected output of the jobs in `layers`."""

from tablekeep.jobs.service_sql import (
    AFTER_FIRST_RUN,
    AFTER_WEEK_1,
    AFTER_WEEK_2,
    FIRST_RUN,
    MAIN_COLUMNS,
    STORE,
    incremental_load_sql,
    check_results_sql,
    in_interval_sql,
    upsert_sql,
    newest,
)

STAGING_VIEW = "SELECT * FROM response_feed"

_FIRST_RUN_ROWS = "FROM psa WHERE data_interval_start = '2024-01-01' AND data_interval_end = '2024-01-08'"
LAYERED_LOAD = f"""
WITH psa AS ({AFTER_FIRST_RUN}),
     dwh AS ({upsert_sql(STORE, _FIRST_RUN_ROWS, *FIRST_RUN, tracked=["status", "amount"])})
SELECT layer, tenant, response_id, status, amount, data_interval_start, data_interval_end, job_id,
       created_ts, modified_ts
FROM (SELECT 'psa' AS layer, * FROM psa UNION ALL SELECT 'dwh', * FROM dwh)"""

_WEEK_1_CHANGED_ROWS = (
    f"FROM ({AFTER_WEEK_1}) WHERE {in_interval_sql('2024-01-01', '2024-01-08')}"
)
_WEEK_2_CHANGED_ROWS = (
    f"FROM ({AFTER_WEEK_2}) WHERE {in_interval_sql('2024-01-08', '2024-01-15')}"
)
WAREHOUSE_LOAD_BY_LOAD_TIME = f"""
WITH dwh AS ({upsert_sql(STORE, _WEEK_1_CHANGED_ROWS, "week_1", "2024-01-08 01:00:00")})
SELECT {MAIN_COLUMNS}
FROM ({upsert_sql("FROM dwh", _WEEK_2_CHANGED_ROWS, "week_2", "2024-01-15 01:00:00")})"""

LOAD_TEST_PROMOTE = f"""
WITH after_b AS ({AFTER_FIRST_RUN}),
     after_c AS ({incremental_load_sql("FROM after_b", "run_c", "2024-01-25", "2024-01-28")}),
     written AS (
         FROM (FROM after_b UNION ALL FROM after_c) WHERE last_change IN ('insert', 'update')),
     tests AS (
         SELECT unnest(['run_b', 'run_c']) AS job_id, check_name
         FROM (SELECT unnest(['key_not_null', 'status_accepted', 'amount_range']) AS check_name)),
     results AS (
         SELECT job_id, check_name, count(fails) AS n_rows, count(*) FILTER (fails) AS n_failed,
                CASE WHEN n_failed * 100 > n_rows * 8 THEN 'error' WHEN n_failed > 0 THEN 'warn'
                     ELSE 'pass' END AS status
         FROM tests
         LEFT JOIN ({check_results_sql(["key_not_null", "status_accepted", "amount_range"], "written")})
         USING (job_id, check_name)
         GROUP BY 1, 2)
SELECT *, bool_and(status <> 'error') OVER (PARTITION BY job_id) AS promoted FROM results"""

_CONTACTS_PER_EXPORT = """
SELECT * FROM contact_exports
QUALIFY row_number() OVER (PARTITION BY contact_id, export_date ORDER BY export_row_id DESC) = 1"""

SOURCE_SYSTEM_LOAD = f"""
WITH contacts AS (
    SELECT contact_id, export_date, to_json((email, segment, opted_out, file_name)) AS payload
    FROM ({_CONTACTS_PER_EXPORT})
), changes AS (
    SELECT 'responses' AS table_name, last_change FROM ({AFTER_FIRST_RUN})
    UNION ALL
    SELECT 'contacts', CASE WHEN b.payload IS NULL THEN 'not_read'
                            WHEN s.payload IS NULL THEN 'insert'
                            WHEN b.payload <> s.payload THEN 'update' ELSE 'unchanged' END
    FROM (FROM contacts WHERE export_date = (SELECT max(export_date) FROM contacts)) b
    FULL JOIN (FROM contacts WHERE export_date = (SELECT min(export_date) FROM contacts)) s
    USING (contact_id)
    UNION ALL
    SELECT 'surveys', 'insert' FROM surveys
    UNION ALL
    SELECT unnest(['responses', 'contacts', 'surveys']), NULL
)
SELECT table_name, count(*) FILTER (last_change = 'insert') AS n_inserted,
       count(*) FILTER (last_change = 'update') AS n_updated,
       count(*) FILTER (last_change = 'unchanged') AS n_unchanged,
       count(last_change) AS n_rows_after
FROM changes GROUP BY 1"""

INCREMENTAL_LOAD_UNFILTERED = f"""
WITH changes AS (
    SELECT *, export_date + INTERVAL 1 HOUR AS run_ts,
           to_json((email, segment, opted_out, tags, address, file_name)) AS payload
    FROM ({_CONTACTS_PER_EXPORT})
    QUALIFY payload IS DISTINCT FROM
            lag(payload) OVER (PARTITION BY contact_id ORDER BY export_date)
)
SELECT contact_id, email, segment, opted_out, tags, address.city, address.postcode, address.country,
       file_name, min(run_ts) OVER (PARTITION BY contact_id) AS created_ts, run_ts AS modified_ts
FROM changes
QUALIFY run_ts = max(run_ts) OVER (PARTITION BY contact_id)"""

_MONTHLY_RESPONSES = f"""
SELECT TIMESTAMP '2024-02-01' AS run_ts, * FROM ({newest("landed_ts < DATE '2024-02-01'")})
UNION ALL
SELECT TIMESTAMP '2024-03-01', * FROM ({newest()})"""


def _monthly_loads_sql(source_sql: str, key: str, values: str) -> str:
    return f"""
        SELECT {key}, {values}, min(run_ts) OVER (PARTITION BY {key}) AS created_ts,
               min(run_ts) OVER (PARTITION BY {key}, {values}) AS modified_ts
        FROM ({source_sql})
        QUALIFY run_ts = max(run_ts) OVER (PARTITION BY {key})"""


WAREHOUSE_ENRICHED_LOAD = _monthly_loads_sql(
    f"""
    SELECT run_ts, r.tenant, response_id, status, score, category, segment
    FROM ({_MONTHLY_RESPONSES}) r
    LEFT JOIN surveys USING (survey_id)
    LEFT JOIN (
        FROM (SELECT TIMESTAMP '2024-02-01' AS run_ts, * FROM contact_exports
              WHERE export_date < DATE '2024-02-01'
              UNION ALL
              SELECT TIMESTAMP '2024-03-01', * FROM contact_exports)
        QUALIFY row_number() OVER (
            PARTITION BY run_ts, contact_id ORDER BY export_date DESC, export_row_id DESC) = 1
    ) USING (run_ts, contact_id)""",
    key="tenant, response_id",
    values="status, score, category, segment",
)

SUMMARY_TABLE_MERGE = _monthly_loads_sql(
    f"""
    SELECT run_ts, survey_id, created_ts::DATE AS created_date, count(*) AS n_responses,
           count(*) FILTER (status = 'closed') AS n_closed, sum(amount) AS amount_sum
    FROM ({_MONTHLY_RESPONSES}) GROUP BY ALL""",
    key="survey_id, created_date",
    values="n_responses, n_closed, amount_sum",
)

_LATEST_DELTAS = """
FROM psa QUALIFY row_number() OVER (PARTITION BY tenant, response_id ORDER BY job_id DESC) = 1"""
DELTA_HANDOFF_LOAD = f"""
WITH psa AS (
    FROM (({AFTER_WEEK_1}) UNION ALL ({AFTER_WEEK_2})) WHERE last_change IN ('insert', 'update')
), dwh AS (
    FROM ({upsert_sql(STORE, _LATEST_DELTAS, "handoff", "2024-01-15 02:00:00")})
    WHERE last_change IN ('insert', 'update'))
SELECT layer, job_id, tenant, response_id, last_change AS change_type, status, amount, note,
       file_name, created_ts, modified_ts
FROM (SELECT 'psa' AS layer, * FROM psa UNION ALL SELECT 'dwh', * FROM dwh)"""

SNAPSHOT_LOAD = """
WITH listed AS (
    SELECT *, to_json((email, segment, opted_out, tags, address)) AS payload FROM contact_exports
    QUALIFY row_number() OVER (PARTITION BY export_date, contact_id ORDER BY export_row_id DESC) = 1
), turns AS (
    SELECT * FROM (SELECT DISTINCT contact_id FROM listed)
    CROSS JOIN (SELECT DISTINCT export_date FROM listed)
    LEFT JOIN listed USING (contact_id, export_date)
    QUALIFY payload IS DISTINCT FROM
            lag(payload) OVER (PARTITION BY contact_id ORDER BY export_date)
)
SELECT contact_id, count(payload) OVER in_order AS version_no, email, segment, opted_out, tags,
       address.city, address.postcode, address.country, export_date AS valid_from,
       lead(export_date) OVER in_order AS valid_to,
       lead(if(payload IS NULL, 'vanished', 'changed')) OVER in_order AS end_reason
FROM turns WINDOW in_order AS (PARTITION BY contact_id ORDER BY export_date)
QUALIFY payload IS NOT NULL"""
