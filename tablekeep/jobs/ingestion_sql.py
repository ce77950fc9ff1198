"""DuckDB SQL for the expected output of the jobs in `ingestion`."""

from tablekeep.jobs.service_sql import MAIN_COLUMNS, STORE, upsert_sql

_CSV_LINE_PATTERN = ",".join(['("(?:[^"]|"")*"|[^",]*)'] * 7)


def _is_timestamp_sql(expr: str) -> str:
    return f"strftime(try_strptime({expr}, '%Y-%m-%d %H:%M:%S'), '%Y-%m-%d %H:%M:%S') = {expr}"


def _is_integer_sql(field: str) -> str:
    return f"""(json_type(doc, '{field}') IN ('BIGINT', 'UBIGINT')
                AND try_cast(doc->>'{field}' AS BIGINT) IS NOT NULL)"""


def _type(field: str, json_col: str = "doc") -> str:
    return f"coalesce(json_type({json_col}, '{field}'), 'NULL')"


def parse_uploads_sql(relation: str) -> str:
    """Build SQL that parses each distinct non-header line in `relation` into outcome and fields."""
    return rf"""
WITH split AS (
    SELECT DISTINCT file_name, line_no, regexp_full_match(raw_line, '{_CSV_LINE_PATTERN}') AS is_whole,
           [nullif(if(field LIKE '"%', replace(field[2:-2], '""', '"'), field), '')
            FOR field IN regexp_extract_all(raw_line || ',', '("(?:[^"]|"")*"|[^",]*),', 1)] AS f
    FROM {relation} WHERE line_no <> 1
), judged AS (
    SELECT file_name, line_no,
           CASE WHEN NOT is_whole THEN 'bad_shape'
                WHEN (f[2] IS NULL OR regexp_full_match(f[2], '[+-]?\d+')
                                      AND try_cast(f[2] AS BIGINT) IS NOT NULL)
                 AND (f[4] IS NULL OR regexp_full_match(f[4], '[+-]?\d*(\.\d?\d?0*)?')
                                      AND try_cast(f[4] AS DECIMAL(18, 2)) IS NOT NULL)
                 AND (f[6] IS NULL OR {_is_timestamp_sql("f[6]")})
                 AND (f[7] IS NULL OR {_is_timestamp_sql("f[7]")}) THEN 'ok'
                ELSE 'bad_value' END AS outcome,
           if(outcome = 'ok', f, NULL) AS good
    FROM split
)
SELECT file_name, line_no, outcome, good[1] AS tenant, good[2]::BIGINT AS response_id,
       good[3] AS status, good[4]::DECIMAL(18, 2) AS amount, good[5] AS note,
       good[6]::TIMESTAMP AS created_ts, good[7]::TIMESTAMP AS modified_ts
FROM judged"""


INGEST_CSV_DELIVERIES = parse_uploads_sql("csv_lines")

_LATEST_UPLOADED_ROWS = f"""
FROM ({INGEST_CSV_DELIVERIES}) WHERE outcome = 'ok' AND line_no > 1
QUALIFY row_number() OVER (
    PARTITION BY tenant, response_id
    ORDER BY modified_ts DESC NULLS LAST, file_name DESC, line_no DESC) = 1"""

CSV_TO_TABLE_LOAD = f"""
SELECT {MAIN_COLUMNS} FROM ({upsert_sql(STORE, _LATEST_UPLOADED_ROWS, "upload", "2024-03-01 01:00:00")})"""

JSON_OBJECTS = """
SELECT DISTINCT file_name, line_no, landed_ts,
       CASE WHEN json_type(try_cast(raw_line AS JSON)) = 'OBJECT' THEN raw_line END::JSON AS doc
FROM json_lines"""

INGEST_JSON_DELIVERIES = f"""
WITH judged AS (
    SELECT file_name, line_no,
           CASE WHEN doc IS NULL THEN 'bad_json'
                WHEN {_type("tenant")} IN ('NULL', 'VARCHAR')
                 AND {_type("finished")} IN ('NULL', 'BOOLEAN')
                 AND ({_type("response_id")} = 'NULL' OR {_is_integer_sql("response_id")})
                 AND ({_type("duration_s")} = 'NULL' OR {_is_integer_sql("duration_s")})
                 AND ({_type("modified_ts")} = 'NULL' OR {_is_timestamp_sql("(doc->>'modified_ts')")})
                 AND {_type("answers")} IN ('NULL', 'ARRAY')
                 AND list_has_all(['OBJECT'], json_type(doc, '$.answers[*]')) THEN 'ok'
                ELSE 'bad_value' END AS outcome,
           if(outcome = 'ok', doc, NULL) AS good
    FROM ({JSON_OBJECTS})
)
SELECT file_name, line_no, outcome, good->>'tenant' AS tenant,
       (good->>'response_id')::BIGINT AS response_id,
       (good->>'modified_ts')::TIMESTAMP AS modified_ts, (good->>'finished')::BOOLEAN AS finished,
       (good->>'duration_s')::BIGINT AS duration_s,
       if({_type("answers", "good")} = 'ARRAY', json_array_length(good, 'answers'), NULL)::INTEGER
           AS n_answers
FROM judged"""

JSON_ANSWERS_LOAD = f"""
WITH elements AS (
    SELECT file_name, line_no, landed_ts, doc->>'tenant' AS tenant,
           try_cast(doc->>'response_id' AS BIGINT) AS response_id,
           unnest(doc->'$.answers[*]') AS element,
           generate_subscripts(doc->'$.answers[*]', 1) AS element_no
    FROM ({JSON_OBJECTS})
    WHERE {_is_integer_sql("response_id")} AND {_type("tenant")} IN ('NULL', 'VARCHAR')
), usable AS (
    SELECT *, element->>'question' AS question, element->>'value' AS answer_value,
           if(landed_ts < DATE '2024-02-01', '2024-02-01 01:00', '2024-03-01 01:00')::TIMESTAMP
               AS run_ts
    FROM elements
    QUALIFY bool_and(
        json_type(element) = 'OBJECT'
        AND {_type("question", "element")} IN ('NULL', 'VARCHAR')
        AND {_type("value", "element")} IN ('NULL', 'VARCHAR')
    ) OVER (PARTITION BY file_name, line_no)
), taken AS (
    FROM usable WHERE question IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY tenant, response_id, question, run_ts
        ORDER BY landed_ts DESC, file_name DESC, line_no DESC, element_no DESC) = 1
)
SELECT tenant, response_id, question, answer_value, file_name,
       min(run_ts) OVER of_key AS created_ts,
       min(run_ts) OVER (PARTITION BY tenant, response_id, question, answer_value, file_name)
           AS modified_ts
FROM taken
WINDOW of_key AS (PARTITION BY tenant, response_id, question)
QUALIFY run_ts = max(run_ts) OVER of_key"""
