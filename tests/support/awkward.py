"""Generate copies of the tables with edge-case values, duplicates and a hot key covering a third of the rows.

All values here, including the malformed strings and messages, are synthetic test data.
"""

import json
import math
import random
from datetime import date
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tallyhouse.sources.tables import SCHEMAS, table_path

FILES_PER_TABLE = 3

EDGE_CASE_STRINGS = [
    "",
    " ",
    " padded ",
    "a",
    "é\U0001d518",
    "null",
    "nan",
    "0012",
    "#1",
    "\ttab",
    "1" * 25,
    "\\",
    '"',
]
EDGE_CASE_STRINGS += [
    'say "hi", \\ bye',
    "line\nbreak",
    "dos\r\nbreak",
    "mac\rbreak",
    "～",
    "\U0001f600",
]
NUMERIC_STRINGS = [
    " 12 ",
    "+.5",
    "5.",
    "1e3",
    "-0",
    "0",
    "-3.5",
    "1.005",
    "999999.9",
    "1000000",
    "1e7",
    "1e19",
]
NUMERIC_STRINGS += [
    "",
    " ",
    "1E400",
    "nan",
    "Infinity",
    "1,5",
    "0x10",
    "1d",
    "1_0",
    "\t5",
    "5\n",
    "٣",
    ".",
    "1e",
]
DATE_STRINGS = [
    "2024-2-29",
    "2024-02-29",
    "1582-10-10",
    "0001-01-01",
    "9999-12-31",
    " 2024-01-05",
    "2024/1/5",
]
DATE_STRINGS += [
    "2024/01/05 10:00:00 ",
    "2024-01-05 24:00:00",
    "2024-01-05T10:00:00",
    "2024-01-05\n",
    "2024-1/5",
]
DATE_STRINGS += [
    "",
    "2023-02-29",
    "2024-13-01",
    "0000-01-01",
    "05-01-2024",
    "20240105",
    "2024-01",
]
TIMESTAMP_STRINGS = [
    "2026-03-08 02:30:00",
    "1969-12-31 23:59:59",
    "2026-02-30 10:00:00",
    "2026-02-18 24:00:00",
    "2026-02-18",
]
TIMESTAMP_STRINGS += [
    "",
    "2026-2-18 9:00:00",
    "2026-02-18 09:00:60",
    " 2026-02-18 09:00:00",
    "2026-02-18 09:00:00.5",
]

EDGE_CASES_BY_TYPE = {
    pa.string(): EDGE_CASE_STRINGS,
    pa.float64(): [
        math.nan,
        math.inf,
        -math.inf,
        0.0,
        -0.0,
        1.005,
        -2.675,
        1e5,
        1e6,
        1e6 + 0.01,
        -5e5,
        3e9,
        1e-9,
    ],
    pa.int32(): [0, -1, 650, 10_000, 2**31 - 1],
    pa.int64(): [0, -1, 1_000_000, 2**40],
    pa.date32(): [
        date(1900, 1, 1),
        date(2024, 1, 1),
        date(2026, 1, 21),
        date(2026, 1, 20),
        date(9999, 12, 31),
    ],
}

ORDER = {
    "order_id": "X1",
    "symbol": "A",
    "timestamp": "2026-02-18 09:00:59",
    "order_status": "PENDING",
    "volume": 7,
}
EDGE_CASE_FIELDS = [
    {"order_id": 5},
    {"symbol": ""},
    {"symbol": None},
    {"symbol": ["A"]},
    {"Quantity": 3},
]
EDGE_CASE_FIELDS += [
    {"order_id": value} for value in ("5", "true", True, "{}", {}, -1.5)
]
EDGE_CASE_FIELDS += [
    {"quantity": value} for value in ("12", 1.5, -1.5, 2**31, True, [1], {"a": 1})
]
EDGE_CASE_FIELDS += [{"order_price": value} for value in (10, "NaN", "1.5", -1e-3)]
EDGE_CASE_FIELDS += [{"quantity": 10, "executed_quantity": 3_000_000_000}]
EDGE_CASE_FIELDS += [
    {"volume": 2**63},
    {"side": " \U0001d518 "},
    {"timestamp": "2026-02-18 9:00:00"},
]
PAYLOADS = [json.dumps({**fields, **ORDER} | fields) for fields in EDGE_CASE_FIELDS]
PAYLOADS += [
    template % json.dumps(ORDER)
    for template in (" %s\n", "[%s]", "%s tail", "%s,{}", "%s]", "%s{}")
]
PAYLOADS += ["", "{}", "null", "7", json.dumps(ORDER)[:-1], str(ORDER)]


def _make_chart(timestamps: list | None, *quotes: dict | None) -> dict:
    return {
        "result": [{"timestamp": timestamps, "indicators": {"quote": list(quotes)}}]
    }


CHARTS = [
    {"result": None},
    {"result": []},
    {"result": [None]},
    _make_chart(None, {"close": [1.0]}),
    _make_chart([0]),
    _make_chart([0], None),
    _make_chart(
        [-1, None, 86_400, 86_401],
        {"close": [1.0, 2.0, None, math.nan], "volume": [5]},
        {"close": [9.0]},
    ),
    _make_chart(
        [1_700_000_000, 1_700_000_001], {"close": [1.0, 2.0, 3.0], "open": [math.inf]}
    ),
]

EDGE_CASES_BY_COLUMN = {
    ("market_bars", "trading_date"): DATE_STRINGS,
    **{
        ("market_bars", f"{name}_price"): NUMERIC_STRINGS
        for name in ("open", "high", "low", "close")
    },
    ("market_bars", "volume"): NUMERIC_STRINGS,
    **{
        ("trade_orders", name): TIMESTAMP_STRINGS
        for name in ("order_timestamp", "order_time", "execution_time")
    },
    ("trade_orders", "exchange_code"): [
        *EDGE_CASE_STRINGS,
        "a remark that is far too long for a code",
    ],
    ("order_messages", "payload"): PAYLOADS,
    ("chart_responses", "chart"): CHARTS,
}

# These columns, along with each table's first column, are never null.
NON_NULL_COLUMNS = {
    "received_at",
    "posted_timestamp",
    "fetched_at",
    "bar_interval",
    "company",
}
HOT_KEY_COLUMNS = {
    "trade_orders": "symbol",
    "market_bars": "symbol",
    "accounts": "customer_id",
    "ledger_entries": "account_id",
    "bank_transactions": "account_no",
    "reviewed_transactions": "account_no",
    "audit_findings": "location_id",
}
TABLES_WITH_DUPLICATES = ("order_messages", "ledger_entries", "loan_applications")


def _inject_edge_cases(
    table_name: str, table: pa.Table, rng: random.Random
) -> list[dict]:
    key_column = table.column_names[0]
    rows = list({row[key_column]: row for row in table.to_pylist()}.values())
    if hot_key_column := HOT_KEY_COLUMNS.get(table_name):
        hot_key = next(row[hot_key_column] for row in rows if row[hot_key_column])
        for row in rng.sample(rows, len(rows) // 3):
            row[hot_key_column] = hot_key
    for field in list(table.schema)[1:]:
        if field.name not in NON_NULL_COLUMNS:
            edge_cases = (
                EDGE_CASES_BY_COLUMN.get((table_name, field.name))
                or EDGE_CASES_BY_TYPE[field.type]
            )
            is_nullable = (table_name, field.name) != ("chart_responses", "symbol")
            for row, value in zip(
                rng.sample(rows, len(rows)), [None] * is_nullable + edge_cases
            ):
                row[field.name] = value
    duplicates = rng.choices(rows, k=len(rows) // 10)
    if key_column == "line_no":
        rows += [row | {key_column: -3 * i} for i, row in enumerate(duplicates)]
    elif table_name in TABLES_WITH_DUPLICATES:
        rows += duplicates
    return rng.sample(rows, len(rows))


def write_edge_case_tables(data_dir: str, target_dir: str) -> None:
    for table_name in SCHEMAS:
        table = pq.read_table(table_path(data_dir, table_name))
        rows = _inject_edge_cases(table_name, table, random.Random(table_name))
        table_dir = Path(table_path(target_dir, table_name))
        table_dir.mkdir(parents=True)
        for i in range(FILES_PER_TABLE):
            pq.write_table(
                pa.Table.from_pylist(rows[i::FILES_PER_TABLE], table.schema),
                table_dir / f"{i}.parquet",
            )


def write_empty_tables(data_dir: str, target_dir: str) -> None:
    for table_name in SCHEMAS:
        pq.write_table(
            pq.read_schema(table_path(data_dir, table_name)).empty_table(),
            table_path(target_dir, table_name),
        )
