"""Write test tables in the stock system's dBASE directory layout."""

from datetime import date
from pathlib import Path

from tests.support import dbase_files
from tests.support.feed_files import build_feed_bytes, parse_feed
from tests.support.golden import GOLDEN_RECORDS

GOLDEN_FEED = parse_feed(build_feed_bytes(GOLDEN_RECORDS))

QUANTITY_FIELDS = {
    f"{prefix}{n}": f"{prefix}{n}" for prefix in ("ly", "q") for n in range(11, 24)
}
# File name -> (table, field-to-column mapping). Case and field order are deliberately mixed.
FILES = {
    "t2_bra.DBF": (
        "branch_stock",
        {"BRANCH": "branch", **QUANTITY_FIELDS, "Ref": "style_ref", "COLOUR": "colour"},
    ),
    "T2_HEAD.dbf": (
        "styles",
        {"REF": "style_ref"}
        | {name: name for name in "lastdelv sell rem rem2 user1".split()},
    ),
    "T2_LOOK.dbf": (
        "lookups",
        {"KEY": "look_key", "F7": "f7", "F1": "f1", "SPARE": "absent"},
    ),
    "T2_EAN.dbf": ("barcodes", {"T2T_CODE": "t2t_code", "EAN_CODE": "ean_code"}),
    "REM.dbf": (
        "attribute_codes",
        {
            "REM": "attr_group",
            "Id": "attr_id",
            "Name": "attr_name",
            "Property": "attr_property",
        },
    ),
    "Desc.dbf": ("listed_styles", {"SKU": "sku"}),
}


def build_table_file(rows: list[dict], field_mapping: dict[str, str]) -> bytes:
    """Build a dBASE file with one deleted record followed by the rows as active records."""

    def format_cell(value: object) -> str:
        return (
            ""
            if value is None
            else f"{value:%Y%m%d}" if isinstance(value, date) else str(value)
        )

    records = [
        (" ", [format_cell(row.get(column)) for column in field_mapping.values()])
        for row in rows
    ]
    deleted_record = ("*", ["100005"] * len(field_mapping))
    return dbase_files.build_file(
        [(name, "C", 16, 0) for name in field_mapping], [deleted_record, *records]
    )


def write_directory(folder: Path, tables: dict[str, list[dict]]) -> Path:
    folder.mkdir(exist_ok=True)
    for file_name, (table, field_mapping) in FILES.items():
        (folder / file_name).write_bytes(build_table_file(tables[table], field_mapping))
    return folder
