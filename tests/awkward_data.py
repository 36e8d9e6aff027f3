"""Generators for a small dataset in which nearly every row is an edge case.

All data is synthetic, including the deliberately malformed JSON and CSV. Values are sampled
from short lists so that ties, duplicates and hot keys are common.
"""

import csv
import io
import json
from datetime import date, datetime, time, timedelta
from decimal import Decimal
from random import Random

from emberlake.schema import COLUMN_TYPES, COLUMNS, HEADER_COLUMNS, NUMBER, TEXT, TIME

TEXTS = [
    "plain",
    "",
    " padded ",
    "N/A",
    " N/A",
    "None",
    "0012",
    "a,b",
    'say "hi"',
    '"',
    '""',
    '",',
    "back\\slash",
    'ends in \\"',
    "ends in \\",
    "two\nlines",
    "two\r\nlines",
    "blank\n\nline",
    "return\r",
    "café 北門 🚒",
    "x=1|y=2",
    "#hash",
    "nul\0",
    '\0"',
    "﻿mark",
    "\t\x01\x85 ￿",
    "long " * 1000,
]
NUMBER_TEXTS = [
    "0",
    "7",
    " 7 ",
    "+7",
    "-2.5",
    ".5",
    "5.",
    "1e3",
    "1.5E-2",
    "0.0000000005",
    "1e-40",
]
BAD_NUMBERS = [
    "1,200",
    "1e",
    "1d",
    "--1",
    ".",
    "\t1",
    "1\n",
    "٣",
    "Infinity",
    "1e29",
    "9" * 30,
]
TIME_TEXTS = [
    "2024-03-10",
    " 2024-03-10t02:30:00 ",
    "2024-11-03 01:30:00.000001",
    "2024/03/10 02:30:00 AM",
    "2024/07/04 12:00:00 am",
    "07/04/2024 12:30:00 PM",
    "12/31/2027",
    "1999/12/25 11:59:59 PM",
]
BAD_TIMES = [
    "2023-02-29",
    "2024-1-5",
    "2024-01-05T10:00",
    "2024-01-05T24:00:00",
    "2024-01-05 10:00:00Z",
    "2024-01-05T10:00:00.1234567",
    "2024/01/05 13:00:00 PM",
    "2024/01/05 10:00:00",
    "13/01/2024",
    "20240105",
]
# Dates near DST transitions, holidays, the bounds of the calendar and quarter boundaries.
DAYS = [
    date(1970, 1, 1),
    date(1999, 12, 31),
    date(2021, 7, 3),
    date(2021, 12, 30),
    date(2023, 7, 3),
    date(2024, 3, 2),
    date(2024, 3, 9),
    date(2024, 6, 30),
    date(2024, 9, 30),
    date(2024, 11, 2),
    date(2025, 1, 1),
    date(2027, 12, 30),
]
TIMES_OF_DAY = [
    time(),
    time(0, 0, 0, 1),
    time(1, 30),
    time(2, 30),
    time(12),
    time(23, 59, 59, 999999),
]
DELAYS = [-1, -0.5, 0, 0.5, 1, 299.9, 300, 1800, 3600, 86400, 200000]
AMOUNTS = [
    "0",
    "1",
    "-3",
    "0.000000001",
    "12.345678901",
    "12345678901234567890.123456789",
]
BATCH_DAYS = [date(2025, 6, day) for day in (1, 2, 3, 8, 9, 13, 14)]
COLUMN_CHOICES = {
    "battalion": ["B01", "B01", "B01", "b01", "B10", ""],
    "neighborhood_district": [
        "North",
        "North ",
        "Ébène",
        "Zed",
        "east",
        "ｚ",
        "🚒",
        "A, B",
    ],
    "supervisor_district": ["2", "10", "2.0"],
    "address": ["1 Elm St"] * 6
    + [" 1  elm\tst\n", "1 Élm st", "1 élm st", " ", *TEXTS],
    "primary_situation": [
        "101 Blaze",
        "101 - Blaze",
        "  101x",
        "\t101",
        "0101",
        "7",
        "-",
        "٣",
    ],
    "point": [
        *(
            f"POINT ({x * 0.005:.3f} {y * 0.005:.3f})"
            for x in range(-3, 4)
            for y in range(-3, 4)
        ),
        *[
            '{"type":"Point","coordinates":[-0.0049,0.005]}',
            "POINT (-0.0050000001 0.01)",
        ]
        * 12,
        *[
            "POINT (180 -90)",
            "POINT (-180 -90)",
            "POINT (0.145 0.29)",
            "POINT (0 0.001)",
        ]
        * 8,
        *["POINT (0 0)", "POINT (-0.0 0.00)", "POINT (180.1 3)"] * 3,
        *["POINT (1e1 3)", "POINT (1,3)", "POINT (99999 3)"] * 3,
    ],
}
INVALID_PAYLOADS = [
    None,
    "",
    " ",
    "null",
    "7",
    '"text"',
    '[{"id":"007"}]',
    '{"id":"007"',
    "{'id':'007'}",
]
INVALID_PAYLOADS += [
    '{"id":"007"} x',
    '{"id":"007"},{"id":"008"}',
    '{"id":"007"},{"id":"008"}]',
]
INVALID_PAGES = [
    None,
    "",
    '{"error":true}',
    '[{"id":"007"}',
    '[{"id":"007"},null]',
    '[{"id":"007"},1]',
]
INVALID_PAGES += ['["{}"]', "[[]]", '[{"id":"007"}] x', "null"]


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    rng = Random(seed)
    return {
        "incidents": [_random_incident(rng, f"{number:03d}") for number in range(300)],
        "incident_export": [
            _random_export_row(rng, 3 * index) for index in rng.sample(range(250), 250)
        ],
        "export_files": [
            _random_export_file(rng, file_id) for file_id in range(-1, 40)
        ],
        "feed_records": _random_feed(rng),
        "backfill_pages": [_random_page(rng, page_id) for page_id in range(90)],
        "run_results": _random_run_results(rng),
        "model_edges": _random_model_edges(rng),
    }


def _random_id(rng: Random) -> str:
    """Return the hot key a third of the time, otherwise an existing, new or near-duplicate id."""
    other_ids = [f"{number:03d}" for number in range(280, 320)] + [
        "7",
        "007 ",
        "é",
        "É",
    ]
    return "007" if rng.random() < 1 / 3 else rng.choice(other_ids)


def _random_timestamp(rng: Random) -> datetime:
    return datetime.combine(
        rng.choice(DAYS) + timedelta(rng.randrange(3)), rng.choice(TIMES_OF_DAY)
    )


def _random_text(rng: Random, column: str) -> str:
    if column in ("incident_number", "call_number"):
        return rng.choice(["", "1", *map(str, rng.sample(range(300), 8))])
    return rng.choice(COLUMN_CHOICES.get(column, TEXTS))


def _random_incident(rng: Random, incident_id: str) -> dict:
    generators = {
        TEXT: lambda column: _random_text(rng, column),
        NUMBER: lambda _: Decimal(rng.choice(AMOUNTS)),
        TIME: lambda _: _random_timestamp(rng),
    }
    row = {
        column: generators[data_type](column)
        for column, data_type in COLUMN_TYPES.items()
    }
    if rng.random() < 0.8:
        row["incident_date"] = row["alarm_dttm"]
    row["arrival_dttm"] = row["alarm_dttm"] + timedelta(seconds=rng.choice(DELAYS))
    row["close_dttm"] = row["alarm_dttm"] + timedelta(seconds=rng.choice(DELAYS))
    row["data_as_of"] = rng.choice(
        [_random_timestamp(rng), _random_change_time(rng, rng.choice(BATCH_DAYS))]
    )
    row["data_loaded_at"] = row["data_as_of"] + timedelta(days=rng.randrange(-1, 9))
    return {
        **{column: value for column, value in row.items() if rng.random() < 0.9},
        "id": incident_id,
    }


def _random_cell(rng: Random, column: str, bad_share: float) -> str:
    data_type = COLUMN_TYPES[column]
    is_invalid = rng.random() < bad_share
    if data_type == NUMBER:
        return rng.choice(BAD_NUMBERS if is_invalid else NUMBER_TEXTS)
    if data_type == TIME:
        return rng.choice(BAD_TIMES if is_invalid else TIME_TEXTS)
    return _random_id(rng) if column == "id" else _random_text(rng, column)


def _random_export_row(rng: Random, row_id: int) -> dict:
    row = {column: _random_cell(rng, column, bad_share=0.015) for column in COLUMNS}
    for column in rng.sample(COLUMNS, 8):
        row[column] = rng.choice([None, "", "NULL", "nan", "#N/A N/A"])
    return {"row_id": row_id, **row}


def _random_export_file(rng: Random, file_id: int) -> dict:
    headers = rng.sample(list(HEADER_COLUMNS), rng.choice([1, 3, 20, 66]))
    headers += rng.sample(
        [headers[0], "id", "ID", " City", "Notes, more", ""], rng.randrange(4)
    )
    lines = [headers]
    for _ in range(rng.choice([0, 1, 8])):
        record = [
            _random_cell(rng, HEADER_COLUMNS.get(header, "city"), 0.1)
            for header in headers
        ]
        lines.append(
            rng.choice(
                [record] * 4 + [record[:1], record[:-1], record + [""], record * 2]
            )
        )
        lines += rng.choice([[], [], [[]], lines[-1:]])
    text = rng.choice(["", "", "\ufeff", "\n", "\ufeff\r\n\n"])
    for line in lines:
        buffer = io.StringIO()
        csv.writer(
            buffer, quoting=rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        ).writerow(line)
        line_ending = rng.choice(["\n", "\r\n"])
        text += buffer.getvalue().removesuffix("\r\n") + line_ending
    text = rng.choice(
        [text] * 8 + [text.removesuffix(line_ending)] * 4 + ["", "\ufeff", "\r\n\n"]
    )
    return {
        "file_id": file_id,
        "file_name": rng.choice(["a.csv", "../_b"]),
        "csv_text": text,
    }


def _random_change_time(rng: Random, batch_date: date) -> datetime:
    return datetime.combine(
        batch_date + timedelta(rng.choice([-3, -2, -1, 0, 5])), rng.choice(TIMES_OF_DAY)
    )


def _random_payload(
    rng: Random, change_date: date, columns: list[str], is_invalid: bool
) -> str:
    fields = [
        ("id", _random_id(rng)),
        ("data_as_of", _random_change_time(rng, change_date).isoformat()),
    ]
    for column in columns:
        amount = rng.choice([3, -2.5, 12345678.5])
        non_string_value = {NUMBER: amount, TIME: None, TEXT: 12}[COLUMN_TYPES[column]]
        if column == "point":
            non_string_value = {"type": "Point", "coordinates": [-1.25, 3]}
        if rng.random() < 0.8:
            fields.append(
                (
                    column,
                    rng.choice(
                        [_random_cell(rng, column, 0)] * 6 + [None, non_string_value]
                    ),
                )
            )
    if rng.random() < 0.2 and "battalion" in columns:
        fields += [("battalion", "first"), ("battalion", rng.choice([None, True]))]
    if is_invalid:
        invalid_fields = [
            ("id", None),
            ("ID", "1"),
            ("a.b", None),
            ("`", 1),
            ("", 1),
            ("logical_date", 1),
        ]
        fields.append(
            rng.choice([*invalid_fields, ("ems_units", ""), ("data_as_of", "soon")])
        )
    members = (f"{json.dumps(key)} : {json.dumps(value)}" for key, value in fields)
    return f" {{{', '.join(members)}}}\n"


def _random_feed(rng: Random) -> list[dict]:
    record_ids = iter(rng.sample(range(10**6), 1000))
    optional_columns = [
        column for column in COLUMNS if column not in ("id", "data_as_of")
    ]
    rows = []
    for index, batch_date in enumerate(BATCH_DAYS):
        columns, has_errors = rng.sample(optional_columns, 44), index in (1, 3, 5)
        change_date = (
            batch_date - timedelta(30) if batch_date == BATCH_DAYS[-1] else batch_date
        )
        payloads = [
            _random_payload(
                rng, change_date, columns, has_errors and rng.random() < 0.3
            )
            for _ in range(50)
        ]
        payloads += (
            [*INVALID_PAYLOADS, "{}"]
            if has_errors
            else ['{"id":"290"}', '{"id":"new"}']
        )
        for payload in payloads:
            page_metadata = {
                "logical_date": batch_date,
                "page_no": rng.choice([0, 2, 10]),
            }
            fetch_metadata = {
                "record_id": next(record_ids),
                "fetched_at": datetime.combine(batch_date, time()),
            }
            rows.append({**page_metadata, **fetch_metadata, "payload": payload})
    return rng.sample(rows, len(rows))


def _random_page(rng: Random, page_id: int) -> dict:
    columns = ["incident_date", "battalion", "point", "ems_units"]
    records = [
        rng.choice(
            ["{}"]
            + [_random_payload(rng, BATCH_DAYS[-1], columns, rng.random() < 0.2)] * 9
        )
        for _ in range(rng.choice([0, 2, 4] + [3] * 20))
    ]
    return {
        "page_id": page_id,
        "pull_id": rng.choice([1, 1, 1, 2, 3, 100 + page_id]),
        "page_offset": 3 * rng.randrange(16),
        "page_limit": 3,
        "fetched_at": datetime(2025, 6, 14),
        "response_text": rng.choice(
            [f" [{', '.join(records)}]\n"] * 30 + INVALID_PAGES
        ),
    }


def _random_run_results(rng: Random) -> list[dict]:
    statuses = {
        "model": ["success"] * 6 + ["error", "skipped"],
        "test": ["pass", "warn", "fail", "fail", "error", "skipped", "FAIL"],
    }
    durations = [1.0, 1.5, 2.0, 2.0, 4.0, 9.0] * 3 + [
        None,
        0.0,
        -1.0,
        float("nan"),
        float("inf"),
    ]
    rows = []
    for run in range(40):
        started_at = datetime(2024, 3, 9, 2, 30) + timedelta(
            hours=12 * rng.randrange(8)
        )
        for node in range(24):
            kind = "test" if node % 3 == 2 else "model"
            status = rng.choice(
                statuses[kind] + ["skipped"] * (60 if run % 8 == 0 else 0)
            )
            result = {"run_id": f"run{run}", "node_name": f"n{node}", "kind": kind}
            result.update(
                status="error" if node == run == 0 else status,
                run_started_at=started_at,
            )
            result.update(
                duration_seconds=rng.choice(durations),
                failures=rng.choice([None, 0, 5]),
            )
            rows += [result] * rng.choice([0] + [1] * 20 + [2] * 4)
    return rng.sample(rows, len(rows))


def _random_model_edges(rng: Random) -> list[dict]:
    """Return a chain of 40 edges, plus shortcuts, cycles, duplicate edges and a self-loop."""
    edges = [(node, node + 1) for node in range(40)] + [(5, 5), (1, 2)]
    edges += [(rng.randrange(24), rng.randrange(24)) for _ in range(6)]
    return [
        {
            "depends_on": f"n{source}",
            "node_name": f"n{target}",
            "captured_at": _random_timestamp(rng),
        }
        for source, target in edges
    ]
