from datetime import date, datetime, timedelta, timezone

import pytest

from tablekeep import LoadSpec, Run
from tablekeep.spec import parse_bound


@pytest.mark.parametrize(
    "bound",
    ["2024-01-08", "2024-01-08T23:30:00-05:00", "2024-01-08 06:00", date(2024, 1, 8)],
)
def test_parse_bound_truncates_to_date(bound):
    assert parse_bound(bound) == date(2024, 1, 8)


@pytest.mark.parametrize(
    "bound", ["", "yesterday", "20240108", "2024-02-30", "2024-01-08x", None]
)
def test_parse_bound_rejects_invalid_date(bound):
    with pytest.raises(ValueError, match="interval bound"):
        parse_bound(bound)


def test_run_normalizes_timestamp_to_utc():
    paris_ts = datetime(2024, 1, 1, 1, tzinfo=timezone(timedelta(hours=1)))
    assert Run(run_ts=paris_ts).run_ts == datetime(2024, 1, 1)
    assert Run().job_id == "manual_run"


@pytest.mark.parametrize(
    ("settings", "complaint"),
    [
        ({"key_cols": []}, "at least one key"),
        ({"key_cols": "id"}, "list of column names"),
        ({"tracked_cols": ["ID"]}, "either key, tracked or carried"),
        ({"tracked_cols": ["Modified_TS"]}, "rename them"),
        ({"insert_only": ["status"]}, "must be carried"),
        ({"newer_only": True, "order_by": ["version"]}, "all tracked"),
    ],
)
def test_load_spec_rejects_invalid_settings(settings, complaint):
    with pytest.raises((TypeError, ValueError), match=complaint):
        LoadSpec(**{"key_cols": ["id"], "tracked_cols": ["status"]} | settings)
