"""Small raw extracts with edge-case values. All data is synthetic and deliberately corrupted for testing."""

import csv
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from ledgerloom.entities import ENTITIES, TRANSACTIONS
from ledgerloom.sources.extracts import (
    BATCH_SCHEMA,
    CONTROL_SCHEMA,
    LINE_SCHEMA,
    UPDATE_SCHEMA,
)
from tests.support import utc

SCHEMAS = {
    **{entity.extract: entity.raw_schema for entity in ENTITIES},
    "transaction_batches": BATCH_SCHEMA,
    "processed_batches": CONTROL_SCHEMA,
    "customer_updates": UPDATE_SCHEMA,
    "transaction_file_lines": LINE_SCHEMA,
}
HEADER = ",".join(TRANSACTIONS.columns)

TEXTS = [
    "Ash",
    " ash ",
    "ÉLM",
    "élm",
    "  ",
    "a|b",
    'say "hi", twice',
    "back\\slash",
    "two\nlines",
    "～",
    "😀",
]
RISK_RATINGS = [
    "LOW",
    "medium",
    " High ",
    "CRITICAL",
    "HIGH\N{NO-BREAK SPACE}",
    "unrated",
]
DATES = [
    "1980-02-29",
    " 1999-12-31 ",
    "2025-03-01",
    "2025-03-02",
    "1500-01-01",
    "2023-02-29",
    "1990-1-2",
    "soon",
]
PAYMENT_TIMES = [
    "2024-01-31 23:59:59",
    "2024/02/01 00:00:00",
    "2024-04-06 13:30:00",
    "2024-04-06 14:30:00",
    "2024-09-29 02:30:00",
    "2024/10/01 00:00:00",
    "2024-12-31 12:00:00",
    "1899-12-31 23:00:00",
    "2024-02-30 10:00:00",
    "2024-03/01 10:00:00",
    " 2024-03-01 10:00:00",
]
ALERT_TIMES = [
    "2024-02-01",
    "2024-02-07T23:59:59",
    " 2024-02-08 00:00:00 ",
    "2024-04-06 14:00:00",
    "2024-10-03 08:00:00",
    "2025-03-01 00:00:00",
    "2025-03-01 00:00:01",
    "2024-02-01 24:00:00",
    "2024-02-01 10:00",
]
AMOUNTS = [
    12.5,
    980.0,
    1.005,
    2.675,
    -0.005,
    0.004,
    -0.0,
    -40.25,
    7654.321,
    1e18,
    float("nan"),
    float("-inf"),
]
UPDATE_TIMES = [utc(2024, month, day) for month in (1, 2, 6, 10) for day in (1, 15)]


def _ids(prefix: str, count: int) -> list[str]:
    return [f"{prefix}{i}" for i in range(count)] + [
        f" {prefix}1",
        f"{prefix.lower()}2",
    ]


VALUES = {
    "customer_id": _ids("C", 40),
    "account_id": _ids("A", 60),
    "transaction_id": _ids("T", 250),
    "merchant_id": _ids("M", 15),
    "branch_id": _ids("B", 30),
    "alert_id": _ids("L", 120),
    "batch_id": ["BATCH_002", "BATCH_003", "batch_003", "BATCH_004", "BATCH/5 "],
    "gender": ["M", " male", "Female ", "OTHER", "x"],
    "risk_rating": RISK_RATINGS,
    "severity": RISK_RATINGS,
    "status": [
        "SUCCESS",
        " success",
        "Success ",
        "FAILED",
        "pending",
        "REVERSED",
        "SUCCESS\t",
        "active",
        "CLOSED",
    ],
    "date_of_birth": DATES,
    "opening_date": DATES,
    "transaction_timestamp": PAYMENT_TIMES,
    "alert_timestamp": ALERT_TIMES,
    "amount": AMOUNTS,
    "credit_limit": AMOUNTS,
    "update_timestamp": UPDATE_TIMES,
    "ingestion_timestamp": [utc(2025, 1, day) for day in (2, 3, 4)],
}


def _rows(
    table: str, count: int, rng: random.Random, non_null_columns=()
) -> list[dict]:
    """Generate random rows, about a third of which duplicate an earlier row with at most one value changed."""
    columns = SCHEMAS[table].names

    def sample_value(column):
        is_null = column not in non_null_columns and rng.random() < 0.08
        return None if is_null else rng.choice(VALUES.get(column, TEXTS))

    rows = []
    while len(rows) < count:
        if rows and rng.random() < 1 / 3:
            changed_column = rng.choice(columns[1:])
            rows.append(
                {**rng.choice(rows), changed_column: sample_value(changed_column)}
            )
        else:
            rows.append({column: sample_value(column) for column in columns})
    return rows


def generate_edge_case_lines(count: int, rng: random.Random) -> list[str]:
    """Generate CSV lines, about half of which are malformed."""
    fields = [
        "",
        '""',
        "T1",
        " padded ",
        '"a, b"',
        '"say ""hi"""',
        '""""',
        "back\\",
        "#",
        "é\t",
        "nul\0",
    ]
    amounts = [
        "",
        '""',
        "12",
        " -1.50 ",
        '"+.5e-3"',
        "7.",
        "1E3",
        " ",
        '"12,75"',
        "VLM 4",
        "NaN",
        "1e",
        "٣",
    ]
    corruptions = [
        lambda line: line + ",extra",
        lambda line: line[: len(line) // 2],
        lambda line: line + 'stray"quote',
        lambda line: '"unclosed,' + line,
        lambda line: '"closed"early,' + line.partition(",")[2],
        lambda line: rng.choice(["", "   ", HEADER, '"' + 'x""' * 5000]),
    ]
    lines = []
    for _ in range(count):
        line = ",".join(
            rng.choice(amounts if column == "amount" else fields)
            for column in TRANSACTIONS.columns
        )
        lines.append(rng.choice(corruptions)(line) if rng.random() < 0.25 else line)
    return lines + lines[:3]


def generate_edge_case_tables() -> dict[str, list[dict]]:
    """Generate deterministic rows for all ten extracts."""
    rng = random.Random(7)
    row_counts = {
        "customers": 70,
        "accounts": 100,
        "transactions": 500,
        "merchants": 25,
        "branches": 60,
        "aml_alerts": 250,
    }
    return {
        **{
            entity.extract: _rows(entity.extract, row_counts[entity.name], rng)
            for entity in ENTITIES
        },
        "transaction_batches": _rows(
            "transaction_batches", 300, rng, ("batch_id", "ingestion_timestamp")
        ),
        "customer_updates": _rows("customer_updates", 150, rng, ("customer_id",)),
        "processed_batches": [
            {"batch_id": batch_id, "processed_at": utc(2025, 1, day)}
            for batch_id, day in [
                ("BATCH_001", 1),
                ("BATCH_003", 4),
                ("BATCH_003", 4),
                ("BATCH_003", 5),
            ]
        ],
        "transaction_file_lines": [
            {"file_name": file_name, "line_number": line_number, "line_text": line}
            for file_name in ("cards.csv", "cash 100%+.csv", "wires.csv")
            for line_number, line in enumerate(
                [HEADER, *generate_edge_case_lines(80, rng)], start=1
            )
        ],
    }


def write_tables(output_dir: Path, **tables: list[dict]) -> str:
    """Write all ten extracts to ``output_dir`` as Parquet. Extracts missing from ``tables`` are written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            pa.Table.from_pylist(tables.get(name, []), to_arrow_schema(schema)),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)
