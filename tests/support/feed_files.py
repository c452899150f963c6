"""Build and read feed files for byte-level assertions."""

import csv
import io
from pathlib import Path

from stockfeed.functions.rendering import FEED_COLUMNS
from tests.support.golden import HEADER_LINE


def build_feed_bytes(lines: list[str]) -> bytes:
    """Encode the header and the given CSV lines as a feed file."""
    return "".join(f"{line}\r\n" for line in [HEADER_LINE, *lines]).encode()


def read_folder_contents(folder: Path | str) -> dict[str, bytes]:
    """Read all files under a folder, including hidden ones, keyed by relative path."""
    paths = (path for path in Path(folder).rglob("*") if path.is_file())
    return {str(path.relative_to(folder)): path.read_bytes() for path in paths}


def parse_feed(content: bytes) -> list[dict]:
    header, *records = csv.reader(
        io.StringIO(content.decode(), newline=""), strict=True
    )
    assert ",".join(header) == HEADER_LINE
    rows = [dict(zip(FEED_COLUMNS, record, strict=True)) for record in records]
    return [
        row | {"qty": int(row["qty"]), "is_in_stock": int(row["is_in_stock"])}
        for row in rows
    ]


def read_published_rows(output_dir: str) -> list[dict]:
    files = read_folder_contents(f"{output_dir}/feed").values()
    return [row for content in files for row in parse_feed(content)]
