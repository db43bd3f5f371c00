"""Copy a dataset, injecting nulls, duplicates and edge-case values. All corruption here is synthetic test data."""

from __future__ import annotations

import csv
from datetime import datetime, timedelta
from decimal import Decimal
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

from mixlake.sources.dataset import TABLE_SCHEMAS, get_table_path
from mixlake.sources.feeds import LINEAGE_COLUMNS
from tests.rows import csv_line

SINGLE_LINE_STRINGS = [
    *("", " ", "  x ", "\tx", "#x", "0", "000", "null", "x" * 3000),
    *(
        "a,b",
        'say "hi"',
        '"',
        '""',
        '\\"',
        "back\\slash\\",
        "o'k",
        "%_*",
        "a/b=c",
        "${x}",
    ),
    *("\N{GRINNING FACE}z", "\N{HALFWIDTH WHITE CIRCLE}", "ñ", "n\N{COMBINING TILDE}"),
]
EDGE_CASE_STRINGS = [*SINGLE_LINE_STRINGS, "line\nbreak", "cr\rlf\r\n", "lone\rreturn"]

_CAST_EDGE_CASES = [
    "1e3",
    "+5",
    ".5",
    "-0",
    "1.005",
    "99999999.995",
    "2147483648",
    "NaN",
    "y",
    "2024-02-30 00:00:00",
]

# A nonexistent and an ambiguous local time from New York's DST transitions, and the last microsecond of a leap day.
_EDGE_CASE_TIMESTAMPS = [
    datetime(2024, 3, 10, 2, 30),
    datetime(2023, 11, 5, 1, 30),
    datetime(2024, 2, 29, 23, 59, 59, 999999),
]

_EDGE_CASES_BY_TYPE = {
    "string": EDGE_CASE_STRINGS,
    "int": [0, -1, 7, 10**6],
    "bigint": [0, -1, 7, 2**63 - 1, -(2**63)],
    "double": [0.0, -0.0, 0.01, 1.005, -3.5, 1e9],
    "boolean": [True, False],
    "decimal(12,8)": [
        Decimal(text)
        for text in "0 90 -11 -12 -12.05 -12.0000005 -76.8 -77.05 -78".split()
    ],
}
_EDGE_CASE_QUANTITIES = [
    Decimal(text) for text in "0 0.01 -0.01 -5 120.5 9999.99".split()
]


def write_edge_case_dataset(source_dir: str, target_dir: str) -> None:
    """Copy every table from ``source_dir`` to ``target_dir``, replacing a few percent of the values with edge cases."""
    rng = Random(7)
    for table_name, schema in TABLE_SCHEMAS.items():
        table = pq.read_table(get_table_path(source_dir, table_name))
        rows = table.to_pylist()
        if table_name == "landing_lines":
            for row in rng.sample(rows, len(rows) // 40):
                row["line_text"] = _corrupt_csv_line(rng, row["line_text"])
        elif table_name not in ("landing_files", "data_contracts", "gold_contracts"):
            for row in rows:
                for column, sql_type in schema.items():
                    if column not in LINEAGE_COLUMNS and rng.random() < 0.03:
                        row[column] = _pick_edge_case_value(rng, sql_type, row[column])
            rows += rng.choices(rows, k=len(rows) // 10)
        rng.shuffle(rows)
        pq.write_table(
            pa.Table.from_pylist(rows, table.schema),
            get_table_path(target_dir, table_name),
        )


def _pick_edge_case_value(rng: Random, sql_type: str, value: object) -> object:
    if rng.random() < 0.3:
        return None
    if sql_type != "timestamp_ntz":
        return rng.choice(_EDGE_CASES_BY_TYPE.get(sql_type, _EDGE_CASE_QUANTITIES))
    timestamp = value or _EDGE_CASE_TIMESTAMPS[0]
    offsets = (
        timedelta(microseconds=rng.randrange(10**6)),
        timedelta(days=rng.choice([-40, 1, 20])),
    )
    return rng.choice(
        [
            *_EDGE_CASE_TIMESTAMPS,
            timestamp.replace(hour=0, minute=0, second=0),
            *(timestamp + offset for offset in offsets),
        ]
    )


def _corrupt_csv_line(rng: Random, line: str) -> str:
    fields = next(csv.reader([line]))
    fields[rng.randrange(len(fields))] = rng.choice(
        SINGLE_LINE_STRINGS + _CAST_EDGE_CASES
    )
    return csv_line(rng.choice([fields, fields[:2], [*fields, "", 'x,"y', ""]]))
