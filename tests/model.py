"""Dictionary-based reference implementation of the load, used to verify the Spark jobs."""

from tablekeep import LoadSpec, Run

SOURCE_SCHEMA = "id int, status string, note string, version int"
SPEC = LoadSpec(["id"], ["status"], carried_cols=["note"], order_by=["version"])
COLUMNS = ("id", "status", "note", "job_id", "modified_ts", "created_ts", "created_by")


def apply_run(table: dict, rows: list[tuple], run: Run) -> None:
    """Upsert rows that begin with (id, status, note, version) into a dict of `COLUMNS` tuples."""
    latest_by_id = {row[0]: row for row in sorted(rows, key=lambda row: row[3])}
    for id_, (_, status, note, *_) in latest_by_id.items():
        existing = table.get(id_)
        if existing is None or existing[1] != status:
            creation_audit = existing[5:] if existing else (run.run_ts, run.actor)
            table[id_] = (id_, status, note, run.job_id, run.run_ts, *creation_audit)
