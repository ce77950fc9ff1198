"""DuckDB reference queries for the jobs in `quality`."""

from tablekeep.jobs.service_sql import (
    FAILURE_CONDITIONS,
    DISTINCT_RECORDS,
    check_results_sql,
)

_VALUE_CHECKS = ["status_accepted", "score_range", "amount_range"]
_REPAIR_CHECKS = [
    "response_id_not_null",
    "status_accepted",
    "score_range",
    "tenant_pattern",
    "time_order",
    "record_id_unique",
    "survey_known",
]

RUN_CHECKS = f"""
SELECT 'test_run' AS job_id, check_name, count(*) AS n_rows, count(*) FILTER (fails) AS n_failed,
       if(n_failed = 0, 'pass', 'fail') AS status
FROM ({check_results_sql([name for name in FAILURE_CONDITIONS if name != "key_not_null"])})
GROUP BY check_name"""

FAILING_ROWS = f"""
SELECT check_name, record_id, tenant, response_id, file_name, count(*) AS n_copies
FROM ({check_results_sql(_REPAIR_CHECKS)}) WHERE fails GROUP BY ALL"""

FAILING_ROW_SAMPLES = f"""
SELECT check_name, tenant,
       row_number() OVER (PARTITION BY check_name, tenant ORDER BY record_id)::INTEGER AS sample_no,
       record_id,
       CASE check_name WHEN 'status_accepted' THEN status WHEN 'score_range' THEN score::VARCHAR
                       ELSE amount::VARCHAR END AS failing_value,
       count(*) OVER (PARTITION BY check_name, tenant) AS n_failed
FROM ({check_results_sql(_VALUE_CHECKS, DISTINCT_RECORDS)}) WHERE fails
QUALIFY sample_no <= 5"""

CHECK_INCIDENTS = f"""
WITH bad_days AS (
    SELECT check_name, tenant, landed_ts::DATE AS day, count(*) AS n_rows,
           count(*) FILTER (fails) AS n_failed
    FROM ({check_results_sql(_VALUE_CHECKS)}) GROUP BY ALL HAVING n_failed * 20 > n_rows
), starts AS (
    SELECT *, if(lag(day) OVER (PARTITION BY check_name, tenant ORDER BY day) = day - 1, NULL, day)
              AS starts_on
    FROM bad_days
), dated AS (
    SELECT *, max(starts_on) OVER (PARTITION BY check_name, tenant ORDER BY day) AS first_day
    FROM starts
)
SELECT check_name, tenant, first_day, max(day) AS last_day, sum(n_rows)::BIGINT AS n_rows,
       sum(n_failed)::BIGINT AS n_failed,
       max(day) = (SELECT max(landed_ts)::DATE FROM response_feed) AS is_open
FROM dated GROUP BY 1, 2, 3"""

CROSS_TABLE_CHECKS = """
WITH tested AS (
    SELECT 'order_key_unique' AS check_name, 'orders' AS table_name,
           o_orderkey IS NOT NULL AND count(*) OVER (PARTITION BY o_orderkey) > 1 AS fails
    FROM orders
    UNION ALL
    SELECT 'order_customer_known', 'orders', o_custkey NOT IN (SELECT c_custkey FROM customer)
    FROM orders
    UNION ALL
    SELECT 'order_has_lines', 'orders', o_orderkey NOT IN (SELECT l_orderkey FROM lineitem)
    FROM orders
    UNION ALL
    SELECT 'line_key_unique', 'lineitem',
           l_linenumber IS NOT NULL AND count(*) OVER (PARTITION BY l_orderkey, l_linenumber) > 1
    FROM lineitem
    UNION ALL
    SELECT 'line_order_known', 'lineitem', l_orderkey NOT IN (SELECT o_orderkey FROM orders)
    FROM lineitem
    UNION ALL
    SELECT 'line_after_order', 'lineitem', l_shipdate < o_orderdate
    FROM lineitem LEFT JOIN orders ON l_orderkey = o_orderkey
    UNION ALL
    SELECT 'balance_range', 'customer', c_acctbal < 0 FROM customer
)
SELECT check_name, table_name, count(*) AS n_rows, count(*) FILTER (fails) AS n_failed,
       if(n_failed = 0, 'pass', 'fail') AS status
FROM tested GROUP BY 1, 2"""

AGGREGATE_CHECKS = """
WITH measured AS (
    SELECT survey_id, unnest([
        {check_name: 'row_count', observed: count(*)::DOUBLE, low: 10, high: 'inf'::DOUBLE},
        {check_name: 'score_mean', observed: avg(score), low: 6, high: 9},
        {check_name: 'amount_median', observed: median(amount::DECIMAL(19, 3)), low: 5, high: 20},
        {check_name: 'amount_null_share', observed: avg((amount IS NULL)::INT), low: 0, high: 0.1},
        {check_name: 'status_distinct', observed: count(DISTINCT status), low: 2, high: 4}
    ], recursive := true)
    FROM response_feed GROUP BY survey_id
)
SELECT survey_id, check_name, observed,
       CASE WHEN observed IS NULL THEN 'no_data' WHEN observed BETWEEN low AND high THEN 'pass'
            ELSE 'fail' END AS status
FROM measured"""

DUPLICATE_KEYS = """
SELECT file_name, tenant, response_id, count(*) AS n_rows, count(DISTINCT record_id) AS n_records,
       count(DISTINCT (status, amount, note)) AS n_payloads,
       CASE WHEN n_payloads > 1 THEN 'conflict' WHEN n_records = 1 THEN 'copy'
            ELSE 'same_values' END AS kind
FROM response_feed GROUP BY 1, 2, 3 HAVING n_rows > 1"""

KEY_SPELLING_CHECK = """
SELECT translate(trim(tenant, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
           AS plain_tenant,
       response_id, count(DISTINCT tenant) AS n_spellings, count(loaded_at) AS n_stored,
       count(record_id) AS n_feed_rows
FROM (FROM response_feed UNION ALL BY NAME FROM response_store)
WHERE tenant IS NOT NULL AND response_id IS NOT NULL
GROUP BY 1, 2 HAVING n_spellings > 1"""

ORPHAN_REFERENCES = """
WITH findings AS (
    SELECT f.landed_ts, unnest([
        {finding: 'survey_unknown', parent_id: f.survey_id, applies: s.survey_id IS NULL},
        {finding: 'survey_other_tenant', parent_id: f.survey_id, applies: f.tenant <> s.tenant},
        {finding: 'survey_closed', parent_id: f.survey_id, applies: created_ts::DATE > closed_on},
        {finding: 'contact_unknown', parent_id: f.contact_id, applies: c.contact_id IS NULL},
        {finding: 'contact_exported_later', parent_id: f.contact_id,
         applies: since > landed_ts::DATE}
    ], recursive := true)
    FROM response_feed f
    LEFT JOIN surveys s ON s.survey_id = f.survey_id
    LEFT JOIN (SELECT contact_id, min(export_date) AS since FROM contact_exports GROUP BY 1) c
           ON c.contact_id = f.contact_id
)
SELECT finding, parent_id, count(*) AS n_rows, min(landed_ts) AS first_landed
FROM findings WHERE applies AND parent_id IS NOT NULL GROUP BY 1, 2"""

REFERENCE_CHAIN_CHECK = """
WITH RECURSIVE contacts AS (
    SELECT contact_id, merged_into FROM contact_exports
    QUALIFY row_number() OVER (
        PARTITION BY contact_id ORDER BY export_date DESC, export_row_id DESC) = 1
), ends AS (
    SELECT contact_id, 'ok' AS outcome FROM contacts WHERE merged_into IS NULL
    UNION
    SELECT merged_into, 'dangling' FROM contacts
    WHERE merged_into NOT IN (SELECT contact_id FROM contacts)
), reached AS (
    SELECT contact_id, outcome, contact_id AS final_id, 0::BIGINT AS n_hops FROM ends
    UNION ALL
    SELECT c.contact_id, r.outcome, r.final_id, r.n_hops + 1
    FROM reached r JOIN contacts c ON c.merged_into = r.contact_id
)
SELECT contact_id, coalesce(outcome, 'cycle') AS outcome, final_id, n_hops
FROM contacts LEFT JOIN reached USING (contact_id)"""

VERSION_ORDER_CHECK = f"""
WITH versions AS (
    SELECT *, max(modified_ts) OVER earlier AS newest,
           first_value(created_ts IGNORE NULLS) OVER earlier AS first_created
    FROM {DISTINCT_RECORDS}
    WINDOW earlier AS (
        PARTITION BY tenant, response_id ORDER BY landed_ts, record_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT record_id, 'stale_version' AS finding, tenant, response_id, modified_ts AS row_ts,
       newest AS expected_ts
FROM versions WHERE modified_ts < newest
UNION ALL
SELECT record_id, 'created_changed', tenant, response_id, created_ts, first_created
FROM versions WHERE created_ts <> first_created"""

LINE_SEQUENCE_GAPS = """
SELECT file_name,
       lag(line_no, 1, 0) OVER (PARTITION BY file_name ORDER BY line_no) + 1 AS gap_start,
       line_no - 1 AS gap_end, (gap_end - gap_start + 1)::BIGINT AS n_missing
FROM csv_lines WHERE line_no >= 1
QUALIFY n_missing > 0"""

OUTLIER_ROWS = f"""
SELECT record_id, survey_id, amount, avg(amount) OVER of_group AS group_mean,
       stddev_samp(amount) OVER of_group AS group_stddev
FROM {DISTINCT_RECORDS} WHERE amount IS NOT NULL
WINDOW of_group AS (PARTITION BY survey_id)
QUALIFY group_stddev > 0 AND round(abs(amount - group_mean) / group_stddev, 10) > 3"""
