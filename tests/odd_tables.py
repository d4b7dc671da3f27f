"""Small edge-case tables with nulls, duplicates and skewed keys. All values are synthetic."""

import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from patronscope.sources.schemas import FEED_SCHEMAS, TABLE_SCHEMAS

ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
    "binary": pa.binary(),
}

_IDS = [f"{letter}{n}" for n in range(60) for letter in "aA"]
_POSTAL_CODES = [
    "94110",
    " 94110-1234",
    "941101234",
    "02138",
    "2138",
    "94704.0",
    "K1A 0B1",
    "",
    "55555",
]
_WORDS = [
    "unknown",
    "Unknown",
    "0",
    "",
    " ",
    "San José",
    "NA",
    'say "hi", twice\nor\\not',
    "x ",
]
_NUMBERS = [" 3", "3 ", "\t1", *"4 2.5 -1 .5 +2 1e1 1e999 4F 2d NaN 1,5".split()]
_ANSWERS = ["yes", "YES", "yEs", " yes", "y", "no", ""]
_VALUES_BY_COLUMN = {
    "account_id": [*_IDS, "stranger", " a1", *["a0"] * 60],
    "season": [
        *(f"{year}-{year + 1}" for year in [2008, *range(2010, 2016), 2012, 2013]),
        *(
            "2013/14",
            " 2014-2015",
            "tbd",
            "",
            "-201x",
            "+13 ",
            "201\t",
            "20.3",
            "２０１３",
        ),
    ],
    "location": ["Hall", "Hall", "Hall", "hall", "Hall ", "unknown"],
    "set_no": [1, 1, 2, 0],
    "no_seats": [1.0, 2.0, 2.5, 0.0, -2.0, 89.0],
    "price_level": [*_NUMBERS, "Adult", ""],
    "subscription_tier": _NUMBERS,
    "multiple_subs": _ANSWERS,
    "multiple_tickets": _ANSWERS,
    "shipping_zip_code": _POSTAL_CODES,
    "billing_zip_code": _POSTAL_CODES,
    "zipcode": [*_POSTAL_CODES[:-1], "９４１１０"],
    "who": ["Ann", "Ann, Bo", " Bo ,,Ann,Ann", "Żofia, Cy, Di, Ed", "", " , ", "\tAnn"],
    "first_donated": [
        datetime(2005, 3, 1),
        datetime(2005, 3, 1),
        datetime(2011, 3, 13, 2, 30),
        datetime(2013, 12, 31, 23, 59, 59),
    ],
}
_VALUES_BY_TYPE = {
    "string": _WORDS,
    "int": [0, 0, 1],
    "bigint": [0, 1, 7],
    "double": [0.0, 0.0, 12.5, -40.25, 3e9],
    "boolean": [True, False],
}
_INVALID_VALUES = [
    " 2 ",
    *"two $1,200.00 50d 2009-02-30 1.5 N/A -nan TRUE 07/01/1998".split(),
]


def write_table(path: Path, table_name: str, rows: list[dict]) -> None:
    """Write rows to a Parquet file using the named table's schema."""
    schema = pa.schema(
        [
            (column, ARROW_TYPES[dtype])
            for column, dtype in TABLE_SCHEMAS[table_name].items()
        ]
    )
    pq.write_table(pa.Table.from_pylist(rows, schema), path)


def write_tables(output_dir: Path, **tables) -> str:
    """Write all eight tables from row tuples, leaving unspecified tables empty."""
    for table_name, columns in TABLE_SCHEMAS.items():
        rows = [dict(zip(columns, row)) for row in tables.get(table_name, ())]
        write_table(output_dir / f"{table_name}.parquet", table_name, rows)
    return str(output_dir)


def write_edge_case_tables(output_dir: Path) -> None:
    """Write all eight tables with deterministic edge-case data."""
    rng = random.Random(7)
    tables = {
        "train": [
            {"account_id": i, "label": rng.choice([0, 0, 1])}
            for i in [*_IDS[:70], "new"]
        ],
        "accounts": [_generate_row(rng, "accounts") | {"account_id": i} for i in _IDS],
        "subscriptions": _generate_rows(rng, "subscriptions", 300),
        "tickets": _generate_rows(rng, "tickets", 500),
        "concerts": _generate_rows(rng, "concerts", 120),
        "zipcodes": [
            _generate_row(rng, "zipcodes") | {"source_order": n}
            for n in rng.sample(range(30), 30)
        ],
        "export_files": _generate_files(
            rng, ["accounts", "subscriptions", "tickets", "train"]
        ),
        "lookup_files": _generate_files(rng, ["concerts", "zipcodes"]),
    }
    for table_name, rows in tables.items():
        write_table(output_dir / f"{table_name}.parquet", table_name, rows)


def _generate_row(rng: random.Random, table_name: str) -> dict:
    return {
        column: (
            None
            if rng.random() < 0.15
            else rng.choice(_VALUES_BY_COLUMN.get(column) or _VALUES_BY_TYPE[dtype])
        )
        for column, dtype in FEED_SCHEMAS[table_name].items()
    }


def _generate_rows(rng: random.Random, table_name: str, n_rows: int) -> list[dict]:
    rows = [_generate_row(rng, table_name) for _ in range(n_rows)]
    return [
        *rows,
        *rng.choices(rows, k=n_rows // 10),
        dict.fromkeys(FEED_SCHEMAS[table_name]),
    ]


def _generate_files(rng: random.Random, feeds: list[str]) -> list[dict]:
    """Generate a header-only file, three data files with export-time ties and a duplicate per feed."""
    files = []
    for feed in feeds:
        for n_records in (0, 20, 30, 25):
            exported_at = datetime(2014, 3, 8, 23, 30) + timedelta(
                hours=3 * rng.randrange(2)
            )
            body = _generate_file_body(rng, feed, n_records)
            files.append({"feed": feed, "exported_at": exported_at, "body": body})
        files.append(files[-1])
    rng.shuffle(files)
    return [file | {"file_id": 5_000_000_000 + n} for n, file in enumerate(files)]


def _generate_file_body(rng: random.Random, feed: str, n_records: int) -> bytes:
    def format_field(value, dtype: str) -> str:
        text = "" if value is None else str(value)
        if dtype != "string" and rng.random() < 0.15:
            text = rng.choice(_INVALID_VALUES)
        should_quote = any(char in text for char in ',"\n') or rng.random() < 0.1
        return '"' + text.replace('"', '""') + '"' if should_quote else text

    headers = (
        {"set_no": "set", "lon": "long"}.get(column, column)
        for column in FEED_SCHEMAS[feed]
    )
    lines = [
        rng.choice([str.lower, str.upper, str.title])(
            ",".join(headers).replace("_", ".")
        )
    ]
    for _ in range(n_records):
        fields = [
            format_field(value, FEED_SCHEMAS[feed][column])
            for column, value in _generate_row(rng, feed).items()
        ]
        malformed_records = [
            fields[:-1],
            fields[:1],
            [*fields, ""],
            [*fields, "surplus"],
            [],
        ]
        lines.append(
            ",".join(rng.choice(malformed_records) if rng.random() < 0.2 else fields)
        )
    line_ending = rng.choice(["\n", "\r\n"])
    text = line_ending.join(lines) + rng.choice([line_ending, ""])
    return text.encode("latin-1" if feed == "accounts" else "utf-8")
