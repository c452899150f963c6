"""Pure-Python reference parser for product description CSV sheets."""

import itertools
from collections.abc import Sequence

HEADERS = [
    "T2TREF",
    "TITLE",
    "DESCRIPTION",
    *(f"Bullet {number}" for number in range(1, 8)),
]
COLUMNS = [name.lower().replace(" ", "_") for name in HEADERS]


def split_records(text: str) -> list[list[str]] | None:
    """Parse RFC 4180 records, skipping empty lines. Return None if the quoting is malformed."""
    records, cells, cell, state = [], [], "", "start"
    for position, character in enumerate(text + "\n"):
        if state == "quoted" and character == '"':
            state = "closed"
        elif state == "quoted":
            cell += character
        elif character == '"':
            if state == "bare":
                return None
            cell += '"' if state == "closed" else ""
            state = "quoted"
        elif character == "\r" and text[position + 1 : position + 2] == "\n":
            continue
        elif character in ",\n":
            if character == "," or cells or state != "start":
                cells.append(cell)
            if character == "\n" and cells:
                records.append(cells)
                cells = []
            state, cell = "start", ""
        elif state == "closed":
            return None
        else:
            state, cell = "bare", cell + character
    return None if state == "quoted" else records


def parse_sheet_rows(body: str | None) -> list[dict] | None:
    """Return each record's first ten cells keyed by column, or None if the sheet is invalid."""
    records = split_records((body or "").removeprefix("\ufeff"))
    if not records or sorted(records[0][:10]) != sorted(HEADERS):
        return None
    column_names = [COLUMNS[HEADERS.index(header)] for header in records[0][:10]]
    return [
        {
            name: cell or None
            for name, cell in itertools.zip_longest(column_names, cells[:10])
        }
        for cells in records[1:]
    ]


def scan(files: Sequence[dict]) -> list[dict]:
    return [
        {
            "file_id": file["file_id"],
            "saved_at": file["saved_at"],
            "record_no": record_no,
            **row,
        }
        for file in {file["file_id"]: file for file in files}.values()
        for record_no, row in enumerate(parse_sheet_rows(file["body"]) or [], 1)
    ]
