"""dBASE III file builder and pure-Python reference parser."""

import re
import struct
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from datetime import date
from decimal import ROUND_HALF_EVEN, ROUND_HALF_UP, Context, Decimal

Descriptor = tuple[str, str, int, int]

_HIGH_PRECISION_CONTEXT = Context(prec=600)


def build_file(
    descriptors: Sequence[Descriptor],
    records: Sequence[tuple[str, Sequence[str]]],
    declared_count: int | None = None,
    header_padding: bytes = b"",
) -> bytes:
    """Build a file from (name, type, width, decimals) descriptors and (flag, cells) records."""
    descriptor_bytes = b"".join(
        struct.pack("<11sc4xBB14x", name.encode(), field_type.encode(), width, decimals)
        for name, field_type, width, decimals in descriptors
    )
    widths = [width for _, _, width, _ in descriptors]
    count = len(records) if declared_count is None else declared_count
    header = struct.pack(
        "<B3xIHH20x",
        3,
        count,
        33 + len(descriptor_bytes) + len(header_padding),
        1 + sum(widths),
    )
    body = "".join(
        flag
        + "".join(
            cell[:width].ljust(width) for cell, width in zip(cells, widths, strict=True)
        )
        for flag, cells in records
    )
    return header + descriptor_bytes + b"\r" + header_padding + body.encode("cp1252")


@dataclass
class ParsedFile:
    descriptors: list[Descriptor]
    declared: int
    capacity: int
    records: list[str]

    def live(self) -> Iterator[tuple[int, list[str]]]:
        for record_no, record in enumerate(self.records, 1):
            if record[0] != "*":
                cells, remaining = [], record[1:]
                for _, _, width, _ in self.descriptors:
                    cells.append(remaining[:width])
                    remaining = remaining[width:]
                yield record_no, cells


def parse_file(data: bytes | None) -> ParsedFile | None:
    if not data or len(data) < 32 or data[0] != 3:
        return None
    declared_count, header_length, record_length = struct.unpack_from("<IHH", data, 4)
    if len(data) < header_length:
        return None
    descriptors = []
    remaining = data[32:header_length]
    while not remaining.startswith(b"\r"):
        if len(remaining) <= 32:
            return None
        descriptors.append(
            (
                remaining[:11].split(b"\0")[0].decode(),
                chr(remaining[11]),
                remaining[16],
                remaining[17],
            )
        )
        remaining = remaining[32:]
    if record_length != 1 + sum(width for _, _, width, _ in descriptors):
        return None
    body = data[header_length:].decode("cp1252")
    capacity = len(body) // record_length
    offsets = range(0, min(capacity, declared_count) * record_length, record_length)
    records = [body[offset : offset + record_length] for offset in offsets]
    return ParsedFile(descriptors, declared_count, capacity, records)


def parse_number(cell: str) -> Decimal | None:
    text = cell.strip(" ")
    return (
        Decimal(text)
        if re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)", text)
        else None
    )


def parse_date(cell: str) -> date | None:
    text = cell.strip(" ")
    try:
        return date.fromisoformat(text) if re.fullmatch("[0-9]{8}", text) else None
    except ValueError:
        return None


def convert_cell(cell: str, data_type: str) -> object:
    if data_type == "string":
        return cell.rstrip(" ") or None
    if data_type == "date":
        return parse_date(cell)
    if (value := parse_number(cell)) is None:
        return None
    if data_type == "int":
        rounded = int(
            value.quantize(Decimal(1), ROUND_HALF_EVEN, _HIGH_PRECISION_CONTEXT)
        )
        return rounded if -(2**31) <= rounded < 2**31 else None
    price = value.quantize(Decimal("0.01"), ROUND_HALF_UP, _HIGH_PRECISION_CONTEXT)
    return price if abs(price) < 10**10 else None


def scan(files: Sequence[dict], table: str, schema: dict[str, str]) -> list[dict]:
    """Return the non-deleted records from a table's files, cast to the given schema."""
    rows = []
    for file in sorted(files, key=lambda file: file["file_id"]):
        if file["source_table"] != table or not (
            parsed := parse_file(file["file_bytes"])
        ):
            continue
        field_names = [name for name, *_ in parsed.descriptors]
        for record_no, cells in parsed.live():
            row = {"file_id": file["file_id"], "record_no": record_no}
            for column, data_type in schema.items():
                name = "REF" if column == "style_ref" else column.upper()
                row[column] = (
                    convert_cell(cells[field_names.index(name)], data_type)
                    if name in field_names
                    else None
                )
            rows.append(row)
    return rows
