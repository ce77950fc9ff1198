"""Generate small tables dense with edge cases. All values, including malformed lines, are synthetic.

Only the guarantees of the real tables hold: ids and load timestamps are never null, rows with the
same id are exact duplicates, and the store has one row per key. The dates include a DST transition.
"""

import json
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path
from random import Random

import pyarrow.parquet as pq

from tablekeep.jobs.service import SCHEMAS
from tests.support import arrow_table

TENANTS = [
    None,
    "",
    "acme",
    "Acme",
    "acme ",
    " ACME",
    "äcme",
    "acme\n",
    "N",
    "zed",
    "🙂",
]
STATUSES = [None, "", "open", "open", "closed", "closed", "Closed", "partial", "N"]
AMOUNTS = [
    None,
    *map(Decimal, ["0", "0.5", "-12", "10.1", "10.1", "10.1", "20.2", "987654321.99"]),
]
NOTES = [
    None,
    "",
    "N",
    " a ",
    '"hi", ok',
    "a\nb",
    "a\r\nb",
    "c:\\",
    "1:a|b",
    "#x",
    "𝒳",
    "é" * 900,
]
NOTES += ["\r", "\0", "\ufeffx", '\\"', '""', "null", "\u2028"]
FILES = ["a.csv", "b.csv", "B.csv", "ü.csv"]
DAYS = [
    *[datetime(2024, 1, day) for day in (1, 2, 3, 5, 7, 8, 9, 14, 15, 25, 27, 31)],
    *[datetime(2024, 2, day) for day in (1, 2, 29)],
    datetime(2024, 3, 10),
]
TIMES_OF_DAY = [timedelta(), timedelta(hours=2.5), timedelta(days=1, microseconds=-1)]
HOT_KEY = ("acme", 1)

CSV_FIELDS = [
    ["acme", "acme", '"acme"', "", '""', " acme"],
    ["1", "2", "3", '"4"', "", "-5", " 1", "1.0", "9223372036854775808"],
    ["open", "closed", ""],
    [
        "1.50",
        "-2",
        "3.100",
        "",
        "7",
        "0.1",
        "1.005",
        "1e2",
        "n/a",
        "12345678901234567.00",
    ],
    [
        "",
        "x",
        '"a,b"',
        '"say ""hi"""',
        "back\\slash\\",
        " pad ",
        '""""',
        '"open',
        '"a"b',
    ],
    ["2024-01-01 00:00:00"] * 4 + ["", "2024-02-30 00:00:00", "2024-1-1 00:00:00"],
    [
        "2024-03-10 02:30:00",
        "2024-01-02 00:00:00",
        '"2024-01-03 23:59:59"',
        "",
        "2024-01-01",
    ],
]
ANSWER_LISTS = [
    [],
    [{"question": "q1", "value": "a"}, {"question": "q1", "value": "b"}],
    [
        {"question": "q1", "value": "b"},
        {"question": "q2", "value": None},
        {"value": "stray"},
    ],
    [{"question": "q2", "value": "é", "extra": [1]}, {"Question": "q3"}],
    [{"question": "q1", "value": 5}],
    [{"question": "q1"}, None],
    ["q1"],
    {"question": "q1"},
    None,
]
JSON_FIELDS = {
    "tenant": ["acme", "acme", "äcme", " ", None, 5],
    "response_id": [1, 1, 2, 2, 3, None, "1", 1.5, 2**63],
    "modified_ts": ["2024-03-10 02:30:00"] * 4
    + [None, "2024-02-30 00:00:00", 20240101],
    "finished": [True, False, False, None, "true"],
    "duration_s": [0, -3, 60, None, "60 s"],
    "answers": ANSWER_LISTS,
    "Tenant": [None, None, None, {"a": 1}],
}
INVALID_JSON_RECORDS = [
    "",
    " ",
    "timed out",
    "[1]",
    "null",
    "7",
    '{"a":',
    '{"a":1} x',
    '{"a":1},{"a":2}',
]

OTHER_SCHEMAS = {
    "response_store": """
        tenant string, response_id bigint, status string, amount decimal(18,2), note string,
        file_name string, loaded_at timestamp_ntz, data_interval_start string,
        data_interval_end string, job_id string, created_ts timestamp_ntz, created_by string,
        modified_ts timestamp_ntz, modified_by string""",
    "load_runs": """
        run_no bigint, job_id string, actor string, data_interval_start string,
        data_interval_end string, run_ts timestamp_ntz""",
    "orders": "o_orderkey bigint, o_custkey bigint, o_orderdate timestamp_ntz",
    "lineitem": "l_orderkey bigint, l_linenumber int, l_shipdate timestamp_ntz",
    "customer": "c_custkey bigint, c_acctbal double",
}


def write_edge_case_tables(folder: Path, seed: int = 7) -> None:
    dice = Random(seed)
    pick = dice.choice
    tables = {
        "response_feed": _with_duplicates(
            dice, [_random_version_row(dice, n) for n in range(3600)]
        ),
        "response_store": [
            _stored(dice, tenant, id_)
            for tenant in TENANTS[:8]
            for id_ in (None, 1, 2, 3, 4, 99)
        ],
        "contact_exports": [_random_contact_row(dice, n) for n in range(150)],
        "surveys": [
            (
                n,
                pick(TENANTS),
                "t",
                pick([None, "x", "y"]),
                pick([None, date(2024, 1, 7)]),
            )
            for n in range(1, 6)
        ],
        "load_runs": [_random_scheduled_run_row(dice, n) for n in range(40)],
        "csv_lines": _random_line_rows(dice, _random_csv_line),
        "json_lines": _random_line_rows(dice, _random_json_line),
        "orders": [
            (n, pick([None, 1, 2, 9]), _random_source_timestamp(dice))
            for n in range(20)
        ],
        "lineitem": [
            (pick(range(5, 25)), pick([None, 1, 2]), _random_source_timestamp(dice))
            for _ in range(50)
        ],
        "customer": [(1, -0.01), (2, None), (3, 0.0)],
    }
    for name, rows in tables.items():
        table = arrow_table((SCHEMAS | OTHER_SCHEMAS)[name], rows)
        pq.write_table(table, folder / f"{name}.parquet")


def _random_timestamp(dice: Random) -> datetime:
    return dice.choice(DAYS) + dice.choice(TIMES_OF_DAY)


def _random_source_timestamp(dice: Random) -> datetime | None:
    edge_cases = [
        None,
        None,
        datetime(1969, 12, 31, 23, 59, 59, 500_000),
        datetime(2099, 12, 31),
    ]
    return dice.choice(edge_cases) if dice.random() < 0.2 else _random_timestamp(dice)


def _values(dice: Random) -> tuple:
    """Return field values biased toward the defaults, so that unchanged versions are common."""
    defaults = ("open", Decimal("10.1"), None, "a.csv")
    choices = zip(defaults, (STATUSES, AMOUNTS, NOTES, FILES))
    return tuple(
        dice.choice(alternatives) if dice.random() < 0.2 else default
        for default, alternatives in choices
    )


def _with_duplicates(dice: Random, rows: list) -> list:
    rows = rows + dice.choices(rows, k=len(rows) // 10) + [rows[0]] * 30
    dice.shuffle(rows)
    return rows


def _random_version_row(dice: Random, record_id: int) -> tuple:
    pick = dice.choice
    key = (
        HOT_KEY if dice.random() < 0.6 else (pick(TENANTS), pick([None, *range(1, 25)]))
    )
    status, amount, note, file_name = _values(dice)
    foreign_keys = (pick([None, *range(1, 8)]), pick([None, *range(45)]))
    values = (
        status,
        amount,
        pick([None, -1, 0, 7, 7, 8, 10, 99]),
        note,
        pick([None, None, "web"]),
    )
    timestamps = (
        _random_source_timestamp(dice),
        _random_source_timestamp(dice),
        _random_timestamp(dice),
    )
    return (record_id, *key, *foreign_keys, *values, file_name, *timestamps)


def _stored(dice: Random, tenant: str | None, response_id: int | None) -> tuple:
    timestamps = [datetime(2023, 12, day, 1) for day in (1, 1, 2)] + [
        datetime(2024, 1, 2, 1)
    ]
    loaded_at, created_ts, modified_ts = dice.choices(timestamps, k=3)
    bounds = dice.choice([("", ""), ("2024-01-01", "2024-01-08")])
    audit_values = (created_ts, dice.choice([None, "earlier"]), modified_ts, "earlier")
    return (
        tenant,
        response_id,
        *_values(dice),
        loaded_at,
        *bounds,
        dice.choice("ab"),
        *audit_values,
    )


def _random_contact_row(dice: Random, export_row_id: int) -> tuple:
    def biased_choice(default, *alternatives):
        return dice.choice(alternatives) if dice.random() < 0.15 else default

    empty_address = dict.fromkeys(["city", "postcode", "country"])
    return (
        export_row_id,
        dice.choice(
            [date(2024, 1, 1), date(2024, 1, 31), date(2024, 2, 1), date(2024, 3, 10)]
        ),
        dice.randrange(40),
        biased_choice("a@example.org", None, "", "A@example.org"),
        biased_choice("consumer", None, "business"),
        biased_choice(False, True, None),
        biased_choice(["a", "b"], None, [], [None], [""], ["b", "a"], ["a|1:b"]),
        biased_choice(
            None,
            empty_address,
            empty_address | {"city": "x"},
            empty_address | {"postcode": "x"},
        ),
        dice.choice([None, *dice.sample(range(44), 5)]),
        biased_choice("c.parquet", "d.parquet"),
    )


def _random_scheduled_run_row(dice: Random, run_no: int) -> tuple:
    start = dice.choice(DAYS)
    end = start + timedelta(days=dice.choice([-1, 0, 1, 1, 3, 9]))
    bounds = [
        dice.choice(
            [f"{day:%Y-%m-%d}", f"{day:%Y-%m-%d}T18:00:00+00:00"] * 9
            + ["", "2024-13-01"]
        )
        for day in (start, end)
    ]
    job_id = dice.choice([None, "x", f"job_{run_no}"])
    return (run_no, job_id, dice.choice("pq"), *bounds, _random_timestamp(dice))


def _random_line_rows(dice: Random, make_line) -> list:
    rows = []
    for n, loaded_at in enumerate(dice.sample(DAYS, 12) + DAYS[-2:]):
        line_numbers = dice.sample(
            [*range(-1, 90), 8191, 8192, 2**31 - 1], dice.choice([1, 3, 70])
        )
        rows += [
            (f"file_{n}", line_no, make_line(dice), loaded_at)
            for line_no in line_numbers
        ]
    # Add files whose lines differ only in order or in duplicate counts.
    for name, texts in {"x": "aab", "y": "baa", "z": "abb"}.items():
        rows += [
            (name, line_no, text, DAYS[0])
            for line_no, text in enumerate(texts, start=1)
        ]
    return _with_duplicates(dice, rows)


def _random_csv_line(dice: Random) -> str:
    fields = [dice.choice(choices) for choices in CSV_FIELDS]
    return ",".join(dice.choice([fields] * 9 + [fields[:4], [*fields, ""], []]))


def _random_json_line(dice: Random) -> str:
    if dice.random() < 0.1:
        return dice.choice(INVALID_JSON_RECORDS)
    names = dice.sample(list(JSON_FIELDS), dice.choice([0, 5, 7, 7, 7]))
    return json.dumps({name: dice.choice(JSON_FIELDS[name]) for name in names})
