"""A small synthetic test dataset with deliberate data quality issues.

The data is skewed, with one user holding a third of the rows. It contains duplicate keys and tied
timestamps, and any cell may be null or malformed.
"""

import json
import random
from datetime import date, datetime, time, timedelta

from stakeline import vocabulary as words
from stakeline.sources.layouts import SOURCES
from tests.support import ago, write_tables

USERS = [str(7000001 + number) for number in range(40)]
USERS += ["07000001", "7000001 ", "+7000002", "x", "名", "9" * 20, "null"]
DAYS = [
    ago(days)
    for days in (-2, -1, 0, 0, 0, 1, 2, 4, 6, 7, 13, 14, 20, 21, 27, 28, 43, 56)
]
TIMES_OF_DAY = [
    "00:00:00",
    "02:30:00",
    "20:30:00",
    "20:59:59",
    "21:00:00",
    "21:00:01",
    "23:59:59",
]

CELL_VALUES = {
    "amount": [
        "100",
        "0",
        "-40.25",
        "0.1",
        "0.2",
        "-0.3",
        "'1,234.50",
        "1.2E+3",
        " 7 ",
        "9000",
        "1d",
        "--",
        "",
        "1e999",
    ],
    "level": ["0", "3", "3.0", "2.5", "-2.5", "VIP3", "1e10"],
    "quoted": ['"a ""b"", c\\"', "line\nbreak", '"""', ""],
    "text": ["default", "wheel", "转盘", "Wheel "],
    "phone": [
        "5550100",
        "'5550101 ",
        "555****0102",
        "-",
        "--",
        " ",
        *(f"55502{n:02}" for n in range(2)),
    ],
    "account_status_raw": [words.ACCOUNT_NORMAL] * 4
    + [words.ACCOUNT_FROZEN, words.ACCOUNT_DISABLED, "other"],
}
STATUSES = {
    "recharge": [words.RECHARGE_PAID] * 4
    + [words.RECHARGE_PENDING] * 2
    + [
        words.RECHARGE_FAILED,
        words.RECHARGE_PAID + " ",
    ],
    "withdraw": [words.WITHDRAW_PAID] * 3
    + [words.WITHDRAW_FAILED, words.WITHDRAW_REJECTED, "waiting"],
}


def _generate_ledger(rng):
    def get_task_variants(source):
        feeds = ["user_reg", "user_login"] if source.name == "user" else [source.name]
        variants = [
            f"{feed}_{suffix}"
            for feed in feeds
            for suffix in ("daily", "daily__partA", "realtime")
        ]
        return [*variants, None, "user_reg_backfill"]

    return [
        {
            "dt": day,
            "source_name": source.name,
            "task_variant": variant,
            "window_start": rng.choice([None, datetime.combine(day, time(index))]),
            "window_end": rng.choice([None, datetime.combine(day, time(10 + index))]),
            "filename": f"{source.name}{index}.csv",
            "file_hash": f"{source.name}{index}",
            "row_count": rng.choice([None, 0, 3]),
            "archived_path": "raw_files",
            "created_at": rng.choice([None, datetime.combine(day, time(23))]),
            "inserted_at": datetime.combine(day, time(2))
            + timedelta(hours=rng.choice([20, 23, 24, 25, 96, 960])),
        }
        for day in sorted(set(DAYS))
        for source in SOURCES
        for index, variant in enumerate(get_task_variants(source))
        if rng.random() < 0.6
    ]


def _generate_cell(rng, source, field):
    if rng.random() < 0.07:
        return None
    if field.name in ("user_id", "parent_user_id"):
        orphan_ids = (
            []
            if field.name == "user_id" and source.name == "user"
            else ["stranger", "7000003 "]
        )
        user_id = (
            USERS[0] if rng.random() < 0.33 else rng.choice([*USERS, "", *orphan_ids])
        )
        return rng.choice(["{}", "'{}", "''{}'"]).format(user_id)
    if field.kind in ("id", "order_id"):
        return rng.choice(["{}", "'{}", "'{}", '"\t{}"']).format(
            rng.choice(["", *["hot"] * 30, *range(150)])
        )
    if field.kind in ("time", "day"):
        day = rng.choice(DAYS)
        date_str = rng.choice(
            [str(day)] * 8
            + [f" {day.year}/{day.month}/{day.day}"] * 4
            + ["2026-02-30", "2026/03-04"]
        )
        return (
            date_str
            if field.kind == "day"
            else date_str
            + rng.choice([" "] * 8 + ["  ", "T"])
            + rng.choice(TIMES_OF_DAY)
        )
    if field.name == "bank_card":
        return str(rng.randrange(4000))
    if field.name == "status_raw":
        return rng.choice(STATUSES[source.name])
    return rng.choice(CELL_VALUES.get(field.name) or CELL_VALUES[field.kind])


def _generate_raw_rows(rng, source, ledger):
    files = [entry for entry in ledger if entry["source_name"] == source.name]
    rows = []
    for row_id in rng.sample(range(10_000), 160 if source.name == "user" else 400):
        file = rng.choice(files)
        cells = (
            rows[-1]
            if rows and rng.random() < 0.05
            else {f.name: _generate_cell(rng, source, f) for f in source.fields}
        )
        lineage = {
            "dt": file["dt"],
            "source_file": file["filename"],
            "file_hash": file["file_hash"] if rng.random() < 0.95 else "unrecorded",
            "ingested_at": file["inserted_at"]
            + timedelta(minutes=rng.choice([0, 0, 0, 10])),
        }
        rows.append({**cells, **lineage, "row_id": row_id})
    return rows


def _generate_run_events(rng):
    status = {
        "task_variant_success": [{}, 1],
        "task_variant_fail": [],
        "window_start": "2026-03-08 02:30:00",
        "window_end": "",
    }
    status_payloads = [
        None,
        json.dumps(status),
        json.dumps(status)[:-9],
        '{"task_variant_success": "[1]", "window_start": 5}',
        "[]",
    ]
    events = [
        {
            "event_id": event_id,
            "run_id": f"run{rng.randrange(40)}",
            "event_kind": rng.choice(["start", "start", "finish", "finish", "pause"]),
            "event_time": datetime(
                2026, 3, 8, rng.randrange(5), 30, 0, rng.choice([0, 600_000])
            ),
            "dt": rng.choice([None, date(2026, 3, 20), date(2026, 3, 26)]),
            "run_mode": rng.choice([None, "daily"]),
            "run_status": rng.choice([None, "SUCCESS", "FAILED"]),
            "failed_step": rng.choice([None, "load"]),
            "status_json": rng.choice(status_payloads),
        }
        for event_id in rng.sample(range(1000), 120)
    ]
    return events + events[:10]


def write_edge_case_tables(folder, seed=1):
    rng = random.Random(seed)
    ledger = _generate_ledger(rng)

    def generate_contact():
        phone = rng.choice(
            [*CELL_VALUES["phone"], None, '"5550199.0" ', "\u30005550198\xa0"]
        )
        return {
            "mobile_number": phone,
            "nick_name": rng.choice([None, "", " ", "Ace\u3000"]),
        }

    contacts = [
        {
            "user_id": user_id,
            "store_name": store,
            "first_seen_at": rng.choice([None, datetime(2026, 1, 1)]),
            **generate_contact(),
        }
        for user_id in [*USERS, "", " "]
        for store in ("secure", "legacy", "other")
        if rng.random() < 0.5
    ]
    directory_entries = [
        {
            "entry_id": entry_id,
            "user_id": rng.choice(["{}", "'{}", "{}.0", " {}"]).format(
                rng.choice(USERS)
            ),
            **generate_contact(),
        }
        for entry_id in range(120)
    ]
    threshold_overrides = {
        "bet_drop_long_days": 20.5,
        "p_short_days": 0,
        "wd_short_days": -2,
        "stable_b_gap_threshold": 2.5,
        "x": 1,
    }
    return write_tables(
        folder,
        **{
            source.raw_table: _generate_raw_rows(rng, source, ledger)
            for source in SOURCES
        },
        manifest_files=ledger,
        contacts=contacts,
        phone_directory=directory_entries + directory_entries[:5],
        run_events=_generate_run_events(rng),
        thresholds=[
            {"threshold_key": key, "threshold_value": value}
            for key, value in threshold_overrides.items()
        ],
    )
