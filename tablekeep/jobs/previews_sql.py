"""DuckDB reference queries for the jobs in `previews`."""

from tablekeep.jobs.service_sql import (
    FIRST_BATCH,
    DISTINCT_RECORDS,
    STORE,
    TABLE_COLUMNS,
    VALUE_COLUMNS,
    change_type,
    hash_columns_sql,
    full_join_sql,
)

SCAN_SOURCE = "SELECT * FROM response_feed"

SCAN_TARGET = f"SELECT {TABLE_COLUMNS}, {hash_columns_sql(VALUE_COLUMNS)} AS data_hash FROM response_store"

PROJECT_COLUMNS = (
    "SELECT tenant, response_id, status, amount, note, file_name FROM response_feed"
)

EXCLUDE_COLUMNS = "SELECT * EXCLUDE (note, contact_id) FROM response_feed"

APPEND_NEW_COLUMNS = (
    "FROM response_store UNION ALL BY NAME FROM response_feed WHERE false"
)

STAMP_LOAD_METADATA = f"""
SELECT *, TIMESTAMP '2024-01-08 01:00:00' AS loaded_at,
       '2024-01-01' AS data_interval_start, '2024-01-08' AS data_interval_end
FROM ({PROJECT_COLUMNS})"""

STAMP_AUDIT_COLUMNS = f"""
SELECT *, 'run_b' AS job_id,
       TIMESTAMP '2024-01-08 01:00:00' AS created_ts, 'loader_b' AS created_by,
       created_ts AS modified_ts, created_by AS modified_by
FROM ({PROJECT_COLUMNS})"""

ADD_HASHES = f"""
SELECT record_id, {hash_columns_sql(["tenant", "response_id"])} AS tech_key_hash,
       {hash_columns_sql(VALUE_COLUMNS)} AS data_hash
FROM {DISTINCT_RECORDS}"""


def _serialize_field_sql(expr: str) -> str:
    return f"coalesce(length({expr}) || ':' || {expr}, 'N')"


SURROGATE_KEY = f"""
WITH flattened AS (
    SELECT * REPLACE (
        if(tags = [], '', array_to_string([{_serialize_field_sql("tag")} FOR tag IN tags], '|')) AS tags,
        if(address IS NULL, NULL, concat_ws(
            '|', {_serialize_field_sql("address.city")}, {_serialize_field_sql("address.postcode")}, {_serialize_field_sql("address.country")}
        )) AS address)
    FROM contact_exports
)
SELECT export_row_id,
       {hash_columns_sql(["email", "segment", "opted_out", "tags", "address", "merged_into"])} AS value_hash,
       min(export_row_id) OVER alike AS first_row_id, count(*) OVER alike AS n_same
FROM flattened
WINDOW alike AS (PARTITION BY email, segment, opted_out, tags, address, merged_into)"""

INTERVAL_FILTER = """
SELECT record_id, tenant, response_id, status, amount, note, file_name, created_ts, modified_ts,
       CASE WHEN by_modified AND by_created THEN 'both' WHEN by_modified THEN 'modified'
            ELSE 'created' END AS matched_by
FROM (
    SELECT *, modified_ts::DATE BETWEEN '2024-01-08' AND '2024-01-14' AS by_modified,
              created_ts::DATE BETWEEN '2024-01-08' AND '2024-01-14' AS by_created
    FROM response_feed)
WHERE by_modified OR by_created"""

LATEST_PER_KEY = f"""
SELECT tenant, response_id, record_id, status, amount, note, file_name, modified_ts,
       count(*) OVER (PARTITION BY tenant, response_id) AS n_versions
FROM {DISTINCT_RECORDS}
QUALIFY row_number() OVER (
    PARTITION BY tenant, response_id ORDER BY modified_ts DESC NULLS LAST, record_id DESC) = 1"""

DETECT_CHANGES = f"""
SELECT b.tenant, b.response_id, {change_type()} AS change_type,
       b.status, b.amount, b.note, b.file_name, s.status AS old_status, s.amount AS old_amount,
       s.note AS old_note, s.file_name AS old_file_name
FROM {full_join_sql(STORE, FIRST_BATCH)}
WHERE change_type IN ('insert', 'update')"""

RESOLVE_MODIFIED = f"""
SELECT b.tenant, b.response_id, {change_type()} AS change_type,
       if(change_type = 'unchanged', s.modified_ts, TIMESTAMP '2024-01-08 01:00:00') AS modified_ts,
       if(change_type = 'unchanged', s.modified_by, 'loader_b') AS modified_by
FROM {full_join_sql(STORE, FIRST_BATCH)}
WHERE b.present"""
