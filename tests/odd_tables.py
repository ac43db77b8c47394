"""Sample tables extended with synthetic, deliberately corrupt edge-case rows."""

from __future__ import annotations

import random
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import DEFAULT_LINE
from tillbook.schema import TEXT_COLUMNS
from tillbook.sources.tables import TABLE_SCHEMAS

_MAX_DECIMAL = "99999999999999.9999"

EDGE_CASE_CELLS = {
    "date": [
        *("2024-03-10T02:30:00+05:30", "2024-03-10T06:59:59Z", "2024-03-10T07:00:00Z"),
        *("2024-11-03T05:30:00Z", "2024-11-03T06:10:00Z", "2024-02-29", "2024-02-30"),
        *("2024-05-05 00:29:59.9999999", "2024-05-05T00:30Z", "2024-05-05T01:00:00Z"),
        *(
            "2024-05-05T06:30:00Z",
            "2024-05-05T06:30:00.000001Z",
            "\t2024-12-31T18:30-00:00 ",
        ),
        *("1969-12-31T23:59:59.5Z", "2024-05-05T24:00:00Z", "2024-05-05Z", "2024-5-5"),
        *(
            "31/10/2024 20:53",
            " 01/02/2024 03:30",
            "31/04/2024 10:00",
            "\u00a02024-05-05",
        ),
        *("0001-01-02", "1582-10-10T10:00:00Z", "9999-12-31T10:00:00Z"),
    ],
    "billed_by": [
        *["till-1"] * 20,
        "till-9",
        "till-5",
        "till-17",
        "till-90",
        "till-91",
        "a/b=c",
    ],
    "number": ["Z1", "Z2", "Z3", "z1", " Z1", " ", "nan", "🧾"],
    "category": [
        *(
            "skin",
            "MAKEUP",
            "\n\u2003Skin\nbag",
            "x\rbag",
            "x\nbag",
            "menu live",
            "live\tmenu",
        ),
        *("100% cotton_bag", "a\\b", " ", "teddy ", "İSKIN"),
    ],
    "brand": [
        *["Zéphyr"] * 30,
        *["Zéphir"] * 4,
        *("Zéhir", " ZÉPHYR\u00a0", "Zéphyr🧸", " ", "None", "ｚ", "\U0001f9f8", "a,b"),
    ],
    "name": [
        "Odd",
        "odd",
        "Odd ",
        "nan",
        'say "hi"',
        "two\r\nlines",
        "back\\slash",
        "#1",
        "inf",
    ],
    "saleUnitPrice": [
        *(
            "0",
            "-0",
            "50",
            "49.99995",
            "100",
            "100.",
            "1e2",
            ".5",
            "-10",
            "900",
            "1800",
        ),
        *("1e9", "1e14", "1,200", "NaN", " 5\n", "٥", "-0.00004"),
        *(_MAX_DECIMAL, f"-{_MAX_DECIMAL}"),
    ],
    "quantity": ["1", "1", "2", "-1", "0", "0.125", "two", _MAX_DECIMAL],
    "totalAmount": ["100", "100", "-100", "0", "0.00005", "1E+3", "inf", _MAX_DECIMAL],
    "sku": [None],
    "code": ["0.0", "007", "7.0", "7.0.0", "\u00a08 ", "9", "X007", ".0"],
    "customerName": ["Unknown", "NaN", "9 É-va x", "Eva\u00a0Lu", "Dr. Tan", "李"],
    "customerMobile": [
        "555 0100-01",
        "(555)010001",
        "555010002",
        "55501",
        "None",
        "NA",
        " ",
    ],
}

_FIRST_ID = 10_000_000


def write_edge_case_tables(sample_dir: Path, output_dir: Path) -> None:
    rng = random.Random(7)
    extra_rows = {
        "pos_lines": _generate_lines(rng),
        "line_edits": _generate_edits(rng),
        "worksheet_rows": _generate_worksheets(rng),
        "cashiers": [
            {"billed_by": "till-90", "store": None, "time_zone": "asia/kolkata"},
            {"billed_by": "till-91", "store": "Odd", "time_zone": "+05:30"},
            {"billed_by": "a/b=c", "store": "Odd", "time_zone": "Australia/Lord_Howe"},
            {"billed_by": "", "store": "", "time_zone": "UTC"},
        ],
        "category_rules": _generate_draft_rules(),
    }
    for name in TABLE_SCHEMAS:
        original = pq.read_table(sample_dir / f"{name}.parquet")
        edge_cases = pa.Table.from_pylist(extra_rows.get(name, []), original.schema)
        pq.write_table(
            pa.concat_tables([original, edge_cases]), output_dir / f"{name}.parquet"
        )


def _random_cells(rng: random.Random) -> dict[str, str | None]:
    return {
        name: rng.choice([None, ""] if rng.random() < 0.04 else choices)
        for name, choices in EDGE_CASE_CELLS.items()
    }


def _random_timestamp(rng: random.Random) -> datetime:
    offset = timedelta(days=rng.randrange(3), microseconds=rng.choice([-1, 0, 1]))
    return datetime(2024, 5, 5, 0, 30, tzinfo=timezone.utc) + offset


def _generate_lines(rng: random.Random) -> list[dict]:
    records = [_random_cells(rng) for _ in range(1200)]
    records += rng.choices(records[:40], k=80)
    timestamped = [
        {**cells, "loaded_at": rng.choice([None, _random_timestamp(rng)])}
        for cells in records
    ]
    return [
        {"row_id": _FIRST_ID + n, **row}
        for n, row in enumerate(timestamped + _generate_stockout_lines())
    ]


def _generate_stockout_lines() -> list[dict]:
    """Generate near-daily sales of one product, with none in November or after early December."""
    days = [
        f"2024-{month:02d}-{day:02d}" for month in (9, 10, 12) for day in range(1, 29)
    ]
    return [{**DEFAULT_LINE, "date": day} for day in days[:-25]]


def _generate_edits(rng: random.Random) -> list[dict]:
    records = [
        {
            "edit_id": _FIRST_ID + n,
            "row_id": _FIRST_ID + rng.randrange(-20, 80),
            "edited_at": _random_timestamp(rng),
            "edit_kind": rng.choice(
                ["insert", "update", "update", "delete", "Delete", None]
            ),
            **_random_cells(rng),
        }
        for n in range(300)
    ]
    return records + records[:20]


def _generate_worksheets(rng: random.Random) -> list[dict]:
    records = []
    for sheet_id in range(_FIRST_ID, _FIRST_ID + 40):
        header = [name for name in TEXT_COLUMNS if rng.random() > 0.06] + [
            None,
            "",
            "brand",
        ]
        rng.shuffle(header)
        padded_header = [
            name and rng.choice([name, f"\u00a0{name}\t"]) for name in header
        ]
        records.append({"sheet_id": sheet_id, "row_no": 3, "cells": padded_header})
        for row_no in range(5, 5 + rng.randrange(12)):
            cells = {**_random_cells(rng), "sku": rng.choice([" ", "01.0", *[""] * 12])}
            row = [cells.get(name) for name in header] + ["surplus"]
            ragged_row = row[: rng.randint(12, 18)]
            records.append(
                {"sheet_id": sheet_id, "row_no": row_no, "cells": ragged_row}
            )
    return records


def _generate_draft_rules() -> list[dict]:
    rules = [
        ("odd", 1, "0% c|\\b", "Escapes", True),
        ("odd", 1, "s_in|%", "Wildcards", True),
        ("odd", 2, ".*ve.*.*nu", "Runs", True),
        ("odd", 3, "y ", "Padding", True),
        ("odd", 4, "up", "(dropped)", True),
        ("odd", None, "zzz|", "Anything", True),
        ("idle", 1, None, "Never", True),
    ]
    columns = ("rule_set", "priority", "pattern", "label", "allowed")
    return [
        {"rule_id": _FIRST_ID + n, **dict(zip(columns, rule))}
        for n, rule in enumerate(rules)
    ]
