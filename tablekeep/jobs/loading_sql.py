"""DuckDB SQL for the expected output of the jobs in `loading`."""

from tablekeep.jobs.auditing_sql import MISSED_ROWS
from tablekeep.jobs.service_sql import (
    AFTER_FIRST_RUN,
    AFTER_WEEK_2,
    DATED_RUNS,
    FAILURE_CONDITIONS,
    FIRST_BATCH,
    FIRST_RUN,
    IN_FIRST_WEEK,
    MAIN_COLUMNS,
    STORE,
    TABLE_COLUMNS,
    VALUE_COLUMNS,
    incremental_load_sql,
    in_interval_sql,
    upsert_sql,
    newest,
    full_join_sql,
)


def _full_load_sql(job_id: str, actor: str, start: str, end: str) -> str:
    return f"""
        SELECT {TABLE_COLUMNS} FROM (
            SELECT * EXCLUDE (created_ts, modified_ts),
                   TIMESTAMP '2024-03-01 01:00:00' AS loaded_at, '{job_id}' AS job_id,
                   '{start}' AS data_interval_start, '{end}' AS data_interval_end,
                   loaded_at AS created_ts, '{actor}' AS created_by,
                   loaded_at AS modified_ts, '{actor}' AS modified_by
            FROM ({newest()}))"""


FULL_LOAD = _full_load_sql("manual_run", "loader_a", "", "")

FULL_REFRESH = _full_load_sql("refresh", "loader_c", "2024-02-29", "2024-03-01")

INCREMENTAL_LOAD = f"SELECT {TABLE_COLUMNS} FROM ({AFTER_FIRST_RUN})"

LOAD_SUMMARY = f"""
SELECT 'run_b' AS job_id,
       (SELECT count(*) FROM response_feed WHERE {IN_FIRST_WEEK}) AS n_source_rows,
       count(*) FILTER (last_change <> 'not_read') AS n_read,
       count(*) FILTER (last_change = 'insert') AS n_inserted,
       count(*) FILTER (last_change = 'update') AS n_updated,
       count(*) FILTER (last_change = 'unchanged') AS n_unchanged,
       count(*) FILTER (last_change = 'not_read') AS n_not_read,
       count(*) AS n_rows_after
FROM ({AFTER_FIRST_RUN})"""

_STORE_WITH_CHANNEL = "SELECT *, NULL::VARCHAR AS channel FROM response_store"
_VALUE_COLUMNS_WITH_CHANNEL = (*VALUE_COLUMNS, "channel")
INCREMENTAL_LOAD_NEW_COLUMN = f"""
SELECT {MAIN_COLUMNS}, channel
FROM ({upsert_sql(_STORE_WITH_CHANNEL, FIRST_BATCH, *FIRST_RUN, _VALUE_COLUMNS_WITH_CHANNEL, _VALUE_COLUMNS_WITH_CHANNEL)})"""

INCREMENTAL_LOAD_UNTRACKED_COLUMNS = f"""
SELECT {MAIN_COLUMNS}
FROM ({upsert_sql(STORE, FIRST_BATCH, *FIRST_RUN, tracked=["status", "amount"])})"""

INCREMENTAL_LOAD_PARTITIONED = f"""
SELECT created_ts::DATE AS created_date, count(*) AS n_rows, sum(amount) AS amount_sum,
       count(*) FILTER (last_change = 'insert') AS n_inserted,
       count(*) FILTER (last_change = 'update') AS n_updated,
       n_inserted + n_updated > 0 AS touched
FROM ({incremental_load_sql(STORE, "first_day", "2024-01-01", "2024-01-02")})
GROUP BY 1"""

REPROCESS_INTERVAL = f"""
SELECT {MAIN_COLUMNS}
FROM ({incremental_load_sql(AFTER_WEEK_2, "redo_1", "2024-01-01", "2024-01-08", "2024-01-16 01:00:00")})"""

_VALID_ROW_CONDITION = " AND ".join(
    f"({FAILURE_CONDITIONS[name]}) IS NOT TRUE"
    for name in ("key_not_null", "status_accepted", "amount_range", "survey_known")
)
QUARANTINE_LOAD = f"""
SELECT {MAIN_COLUMNS}
FROM ({upsert_sql(STORE, newest(IN_FIRST_WEEK + " AND " + _VALID_ROW_CONDITION), *FIRST_RUN)})"""

MERGE_UPSERT = f"""
SELECT unnest(if(
    b.present,
    struct_pack(
        b.tenant, b.response_id, b.status, b.amount, b.note, b.file_name,
        created_ts := if(s.present, s.created_ts, TIMESTAMP '2024-03-01 01:00:00'),
        created_by := if(s.present, s.created_by, 'loader_b'),
        modified_ts := TIMESTAMP '2024-03-01 01:00:00', modified_by := 'loader_b'),
    struct_pack(
        s.tenant, s.response_id, s.status, s.amount, s.note, s.file_name,
        s.created_ts, s.created_by, s.modified_ts, s.modified_by)))
FROM {full_join_sql(STORE, newest())}"""

BACKFILL = f"""
WITH daily AS (
    SELECT *, landed_ts::DATE AS day, to_json((status, amount, note, file_name)) AS payload
    FROM response_feed
    QUALIFY row_number() OVER (
        PARTITION BY tenant, response_id, day
        ORDER BY modified_ts DESC NULLS LAST, record_id DESC) = 1
), changes AS (
    SELECT * FROM daily
    QUALIFY payload IS DISTINCT FROM
            lag(payload) OVER (PARTITION BY tenant, response_id ORDER BY day)
), stamped AS (
    SELECT tenant, response_id, status, amount, note, file_name, (day + 1)::TIMESTAMP AS loaded_at,
           day::VARCHAR AS data_interval_start, (day + 1)::VARCHAR AS data_interval_end,
           'backfill' AS job_id, (min(day) OVER of_key + 1)::TIMESTAMP AS created_ts,
           'loader_a' AS created_by, loaded_at AS modified_ts, 'loader_a' AS modified_by
    FROM changes
    WINDOW of_key AS (PARTITION BY tenant, response_id)
    QUALIFY day = max(day) OVER of_key
)
SELECT {TABLE_COLUMNS} FROM stamped"""

SCHEDULED_RUNS_CATCH_UP = f"""
WITH taken AS (
    SELECT f.tenant, f.response_id, f.status, f.amount, f.note, f.file_name,
           r.data_interval_start, r.data_interval_end, coalesce(r.job_id, 'manual_run') AS job_id,
           r.run_ts AS created_ts, r.actor AS created_by,
           r.run_ts AS modified_ts, r.actor AS modified_by, r.step
    FROM response_feed f
    JOIN (SELECT *, row_number() OVER (ORDER BY run_ts, run_no) AS step FROM ({DATED_RUNS})) r
      ON f.landed_ts <= r.run_ts
     AND (f.modified_ts::DATE BETWEEN first_day AND last_day
          OR f.created_ts::DATE BETWEEN first_day AND last_day)
    QUALIFY row_number() OVER (
        PARTITION BY f.tenant, f.response_id, r.step
        ORDER BY f.modified_ts DESC NULLS LAST, f.record_id DESC) = 1
), states AS (
    SELECT *, to_json((status, amount, note, file_name)) AS payload
    FROM (FROM taken UNION ALL BY NAME SELECT *, 0 AS step FROM response_store)
), changes AS (
    SELECT * FROM states
    QUALIFY payload IS DISTINCT FROM
            lag(payload) OVER (PARTITION BY tenant, response_id ORDER BY step)
)
SELECT tenant, response_id, status, amount, note, file_name, data_interval_start, data_interval_end,
       job_id, first_value(created_ts) OVER in_order AS created_ts,
       first_value(created_by) OVER in_order AS created_by, modified_ts, modified_by
FROM changes
WINDOW in_order AS (PARTITION BY tenant, response_id ORDER BY step)
QUALIFY lead(step) OVER in_order IS NULL"""

_LATEST_FOR_MISSED_KEYS = f"""
SELECT n.* FROM ({newest()}) n
SEMI JOIN ({MISSED_ROWS}) m
  ON m.tenant IS NOT DISTINCT FROM n.tenant AND m.response_id IS NOT DISTINCT FROM n.response_id"""

REPAIR_LOAD = f"""
SELECT {MAIN_COLUMNS} FROM ({upsert_sql(STORE, _LATEST_FOR_MISSED_KEYS, "repair", "2024-03-02 01:00:00")})"""

_EMPTY_STORE = "FROM response_store WHERE false"


def _nightly_load_sql(
    target_sql: str, job_id: str, start: str, end: str, run_ts: str
) -> str:
    batch_sql = newest(
        f"{in_interval_sql(start, end)} AND landed_ts <= TIMESTAMP '{run_ts}'"
    )
    return upsert_sql(target_sql, batch_sql, job_id, run_ts)


_INITIAL_LOAD_BATCH = newest("landed_ts <= TIMESTAMP '2024-02-14 01:00:00'")
PARTITIONED_SOURCE_LOAD = f"""
WITH first_load AS ({upsert_sql(_EMPTY_STORE, _INITIAL_LOAD_BATCH, "first_load", "2024-02-14 01:00:00")}
), night_1 AS (
    {_nightly_load_sql("FROM first_load", "night_1", "2024-02-14", "2024-02-15", "2024-02-15 01:00:00")}
), night_2 AS (
    {_nightly_load_sql("FROM night_1", "night_2", "2024-02-15", "2024-02-16", "2024-03-01 01:00:00")})
SELECT {MAIN_COLUMNS} FROM night_2"""

_LATEST_EXCLUDING_WITHDRAWN = newest("landed_ts::DATE <> DATE '2024-02-13'")
WITHDRAW_DELIVERY = f"""
WITH first_load AS ({upsert_sql(_EMPTY_STORE, newest(), "first_load", "2024-03-01 01:00:00")})
SELECT {MAIN_COLUMNS}
FROM ({upsert_sql("FROM first_load", _LATEST_EXCLUDING_WITHDRAWN, "withdraw", "2024-03-02 01:00:00")})
WHERE last_change <> 'not_read'"""
