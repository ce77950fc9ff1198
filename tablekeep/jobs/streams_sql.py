"""DuckDB SQL for the expected results of the `streams` jobs after all input is processed."""

from tablekeep.jobs.ingestion_sql import INGEST_CSV_DELIVERIES
from tablekeep.jobs.service_sql import STORE, check_results_sql, newest, full_join_sql

STREAM_LOAD = f"""
SELECT unnest(if(
           b.present,
           struct_pack(b.tenant, b.response_id, b.status, b.amount, b.note, b.file_name),
           struct_pack(s.tenant, s.response_id, s.status, s.amount, s.note, s.file_name))),
       b.record_id, b.modified_ts AS source_modified_ts,
       if(s.present, s.created_by, 'stream_loader') AS created_by
FROM {full_join_sql(STORE, newest())}"""

STREAM_LAYERED_LOAD = f"""
SELECT survey_id, status, count(*) AS n_responses, sum(amount) AS amount_sum
FROM ({newest()}) GROUP BY 1, 2"""

STREAM_DEDUPLICATE = "SELECT DISTINCT * FROM response_feed"

STREAM_CHECKS = f"""
SELECT landed_ts::DATE AS day, check_name, count(*) AS n_rows, count(*) FILTER (fails) AS n_failed,
       if(n_failed = 0, 'pass', 'fail') AS status
FROM ({check_results_sql(["key_not_null", "survey_known", "status_accepted", "score_range", "amount_range"])})
GROUP BY 1, 2"""

STREAM_WINDOW_METRICS = """
SELECT tenant, date_trunc('hour', source_ts) AS window_start, count(*) AS n_rows,
       count(*) FILTER (landed_ts > source_ts + INTERVAL 24 HOUR) AS n_late,
       count(*) - count(score) AS n_null_scores, sum(amount) AS amount_sum
FROM (SELECT *, coalesce(modified_ts, created_ts) AS source_ts FROM response_feed)
WHERE source_ts IS NOT NULL GROUP BY 1, 2"""

STREAM_INGEST_CSV = f"""
SELECT file_name, count(*) FILTER (outcome = 'ok') AS n_accepted,
       count(*) FILTER (outcome <> 'ok') AS n_rejected, sum(amount) AS amount_sum
FROM ({INGEST_CSV_DELIVERIES}) GROUP BY 1"""
