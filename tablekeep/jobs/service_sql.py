"""Shared DuckDB SQL fragments for building the jobs' expected results.

Merges use full outer joins on the raw columns to stay independent of the jobs' hashing logic.
"""

from collections.abc import Sequence

VALUE_COLUMNS = ("status", "amount", "note", "file_name")
MAIN_COLUMNS = (
    f"tenant, response_id, {', '.join(VALUE_COLUMNS)}, job_id, created_ts, modified_ts"
)
STORE = "FROM response_store"
DISTINCT_RECORDS = "(SELECT DISTINCT * FROM response_feed)"

LANDING_DAYS = """
SELECT unnest(generate_series(min(landed_ts)::DATE, max(landed_ts)::DATE, INTERVAL 1 DAY))::DATE
       AS day
FROM response_feed"""

DATED_RUNS = """
SELECT *, try_strptime(left(data_interval_start, 10), '%Y-%m-%d')::DATE AS first_day,
          try_strptime(left(data_interval_end, 10), '%Y-%m-%d')::DATE - 1 AS last_day
FROM load_runs"""

# Maps each feed check to the predicate that matches failing rows.
FAILURE_CONDITIONS = {
    "tenant_not_null": "tenant IS NULL",
    "response_id_not_null": "response_id IS NULL",
    "file_name_not_null": "file_name IS NULL",
    "key_not_null": "tenant IS NULL OR response_id IS NULL",
    "status_accepted": "status NOT IN ('open', 'partial', 'closed', 'expired')",
    "score_range": "score NOT BETWEEN 0 AND 10",
    "amount_range": "amount < 0",
    "tenant_pattern": "NOT regexp_full_match(tenant, '[a-z]+')",
    "time_order": "modified_ts < created_ts",
    "record_id_unique": """
        record_id IN (SELECT record_id FROM response_feed GROUP BY 1 HAVING count(*) > 1)""",
    "survey_known": "survey_id IS NOT NULL AND survey_id NOT IN (SELECT survey_id FROM surveys)",
}


def check_results_sql(check_names: Sequence[str], table: str = "response_feed") -> str:
    """Build a query returning each row of `table` once per check, with `check_name` and `fails`."""
    return " UNION ALL ".join(
        f"SELECT '{name}' AS check_name, coalesce({FAILURE_CONDITIONS[name]}, false) AS fails, * FROM {table}"
        for name in check_names
    )


def hash_columns_sql(cols: Sequence[str]) -> str:
    """Build the documented MD5 hash expression for scalar columns."""
    fields = [f"coalesce(length({col}::VARCHAR) || ':' || {col}, 'N')" for col in cols]
    return f"md5(concat_ws('|', {', '.join(fields)}))"


def in_interval_sql(start: str, end: str) -> str:
    """Build a predicate matching rows modified or created in [start, end)."""
    ts_cols = ("modified_ts", "created_ts")
    predicates = [f"{ts} >= DATE '{start}' AND {ts} < DATE '{end}'" for ts in ts_cols]
    return f"({' OR '.join(predicates)})"


def newest(condition: str = "true") -> str:
    """Build a query for each response's latest version among feed rows matching `condition`."""
    return f"""
        SELECT * FROM response_feed WHERE {condition}
        QUALIFY row_number() OVER (
            PARTITION BY tenant, response_id
            ORDER BY modified_ts DESC NULLS LAST, record_id DESC) = 1"""


def full_join_sql(target_sql: str, batch_sql: str) -> str:
    """Build a null-safe full outer join of batch `b` and target `s`, each with a `present` flag."""
    return f"""
        (SELECT *, true AS present FROM ({batch_sql})) b
        FULL JOIN (SELECT *, true AS present FROM ({target_sql})) s
          ON b.tenant IS NOT DISTINCT FROM s.tenant
         AND b.response_id IS NOT DISTINCT FROM s.response_id"""


def change_type(tracked: Sequence[str] = VALUE_COLUMNS) -> str:
    """Build a CASE expression that classifies each row of `full_join_sql` by change type."""
    change_condition = " OR ".join(
        f"b.{col} IS DISTINCT FROM s.{col}" for col in tracked
    )
    return f"""
        CASE WHEN b.present IS NULL THEN 'not_read' WHEN s.present IS NULL THEN 'insert'
             WHEN {change_condition} THEN 'update' ELSE 'unchanged' END"""


def upsert_sql(
    target_sql: str,
    batch_sql: str,
    job_id: str,
    run_ts: str,
    data_interval: tuple[str, str] = ("", ""),
    tracked: Sequence[str] = VALUE_COLUMNS,
    value_cols: Sequence[str] = VALUE_COLUMNS,
) -> str:
    """Build a query for the target table after `loader_b` upserts a batch with one row per key."""
    assignments = {col: f"b.{col}" for col in value_cols} | {
        "loaded_at": f"TIMESTAMP '{run_ts}'",
        "data_interval_start": f"'{data_interval[0]}'",
        "data_interval_end": f"'{data_interval[1]}'",
        "job_id": f"'{job_id}'",
        "modified_ts": f"TIMESTAMP '{run_ts}'",
        "modified_by": "'loader_b'",
    }
    select_exprs = [
        f"if(done IN ('insert', 'update'), {expr}, s.{col}) AS {col}"
        for col, expr in assignments.items()
    ]
    return f"""
        SELECT * EXCLUDE (done), done AS last_change FROM (
            SELECT {change_type(tracked)} AS done,
                   if(b.present, b.tenant, s.tenant) AS tenant,
                   if(b.present, b.response_id, s.response_id) AS response_id,
                   {', '.join(select_exprs)},
                   if(done = 'insert', TIMESTAMP '{run_ts}', s.created_ts) AS created_ts,
                   if(done = 'insert', 'loader_b', s.created_by) AS created_by
            FROM {full_join_sql(target_sql, batch_sql)})"""


def incremental_load_sql(
    target_sql: str, job_id: str, start: str, end: str, run_ts: str | None = None
) -> str:
    """Build a query for the target table after an incremental load of the feed over [start, end).

    `run_ts` defaults to 01:00 on the end date.
    """
    batch_sql = newest(in_interval_sql(start, end))
    return upsert_sql(
        target_sql, batch_sql, job_id, run_ts or f"{end} 01:00:00", (start, end)
    )


TABLE_COLUMNS = f"""
    tenant, response_id, status, amount, note, file_name,
    {hash_columns_sql(["tenant", "response_id"])} AS tech_key_hash, loaded_at, data_interval_start,
    data_interval_end, job_id, created_ts, created_by, modified_ts, modified_by"""
IN_FIRST_WEEK = in_interval_sql("2024-01-01", "2024-01-08")
FIRST_BATCH = newest(IN_FIRST_WEEK)
FIRST_RUN = ("run_b", "2024-01-08 01:00:00", ("2024-01-01", "2024-01-08"))
AFTER_FIRST_RUN = upsert_sql(STORE, FIRST_BATCH, *FIRST_RUN)
AFTER_WEEK_1 = incremental_load_sql(STORE, "week_1", "2024-01-01", "2024-01-08")
AFTER_WEEK_2 = incremental_load_sql(AFTER_WEEK_1, "week_2", "2024-01-08", "2024-01-15")
