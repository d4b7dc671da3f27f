"""Reference parser for delivered files, built on ``csv`` and used to verify the Spark expressions."""

import csv
import io
import math
import re
from dataclasses import dataclass
from datetime import datetime

import pyarrow.parquet as pq

from patronscope.functions.parsing import MISSING_TOKENS
from patronscope.sources.schemas import FEED_SCHEMAS


@dataclass
class DeliveredFile:
    file_id: int
    feed: str
    exported_at: datetime
    body: bytes

    @property
    def export(self) -> tuple:
        return self.feed, self.exported_at, self.body

    @property
    def records(self) -> list[list[str]]:
        text = self.body.decode("latin-1" if self.feed == "accounts" else "utf-8")
        return [
            fields for fields in csv.reader(io.StringIO(text, newline="")) if fields
        ][1:]

    @property
    def width(self) -> int:
        return len(FEED_SCHEMAS[self.feed])

    @property
    def texts(self) -> list[list[str | None]]:
        """Return accepted records padded to the schema width, with None for missing values."""
        padded = (
            r + [""] * (self.width - len(r))
            for r in self.records
            if len(r) <= self.width
        )
        return [
            [None if text in MISSING_TOKENS else text for text in r] for r in padded
        ]

    @property
    def rows(self) -> list[tuple]:
        return [
            tuple(map(parse, fields, FEED_SCHEMAS[self.feed].values()))
            for fields in self.texts
        ]


def read_files(
    data_dir: str, *tables: str, feed: str | None = None
) -> list[DeliveredFile]:
    """Return the delivered files in arrival order."""
    rows = (
        row
        for t in tables
        for row in pq.read_table(f"{data_dir}/{t}.parquet").to_pylist()
    )
    files = [DeliveredFile(**row) for row in rows if feed in (None, row["feed"])]
    return sorted(files, key=lambda file: file.file_id)


def parse(text: str | None, kind: str):
    """Parse ``text`` as the Spark type ``kind``, returning None if it is invalid or out of range."""
    if text is None or kind == "string":
        return text
    if kind == "boolean":
        return {"true": True, "false": False}.get(text.lower())
    if kind == "timestamp_ntz":
        formats = ("%Y-%m-%d", "%Y-%m-%d %H:%M:%S", "%m/%d/%Y")
        return next(
            filter(None, (_try_convert(datetime.strptime, text, f) for f in formats)),
            None,
        )
    if not re.fullmatch(r"[ 0-9eE.+-]+", text):
        return None
    number = _try_convert(float if kind == "double" else int, text)
    limit = {"double": math.inf, "bigint": 2**63, "int": 2**31}[kind]
    return number if number is not None and abs(number) < limit else None


def _try_convert(converter, *args):
    try:
        return converter(*args)
    except ValueError:
        return None


def get_latest_accounts(
    files: list[DeliveredFile],
) -> dict[str, tuple[tuple, DeliveredFile]]:
    """Return the latest record and its source file for each account ID."""
    sorted_files = sorted(files, key=lambda file: (file.exported_at, file.file_id))
    return {
        row[0]: (row, file)
        for file in sorted_files
        for row in file.rows
        if row[0] is not None
    }
