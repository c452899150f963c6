"""Generate synthetic input tables with deliberately dirty and corrupt data.

Values are sampled from small pools, so duplicate, colliding and orphaned keys are common.
"""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal

from stockfeed.functions.sizes import GROSS_COLUMNS, HELD_COLUMNS
from tests.support import dbase_files, sheet_files

_PLAIN_REFS = [
    "100001",
    "100005",
    "0A0010",
    "123456",
    "999999",
    "200020",
    "300003",
    "É00000",
]
# The last two sort differently by code point than by UTF-16 code unit.
_REFS = [
    *_PLAIN_REFS * 2,
    "12345",
    "100001 ",
    "0a0010",
    "it's",
    "",
    None,
    "😀23456",
    "ｚ23456",
]
_COLOURS = [
    "001",
    "001",
    "002",
    "003",
    "004",
    "005",
    "006",
    "007",
    "008",
    "1",
    "01 ",
    "COL",
    None,
]
_BRANCHES = ["A", "A", "A", "G", "G", "B", "C", "D", "a", "A ", "", "É/x=%41", None]
_QUANTITIES = [0, 0, 1, 1, 2, 3, 7, -1] * 12 + [2**31 - 1, -(2**31)]
_IDS = ["1", "1", "2", "3", "01", "2 ", "77", "", None]
_SEASONS = [
    "S19",
    "s19",
    "S19 ",
    "W18",
    "w18",
    'W18,"B"',
    "été",
    'a"\r\n"b\r\n\r\nc\n',
    "",
    None,
]
_DATES = "2016-02-29 2019-03-17 2019-03-11 2019-02-18 2018-12-18 2019-08-31 0001-01-01".split()
_PRICES = ["0.00", "0.50", "35.50", "100.00", "49.99", "-5.10", "9999999999.99"]
_EANS = [
    *(
        "4006381333931",
        "4006381333932",
        "5012345678900",
        "0000000000000",
        "5012345678900 ",
    ),
    *(
        "50123\r\n45678900",
        "4006381333931\u2028",
        "\u2029",
        "123",
        "٥٠١٢٣٤٥٦٧٨٩٠٠",
        "",
        None,
    ),
]
_TEXTS = [
    "Suede",
    "a,b",
    'say "hi"',
    "two\r\nlines",
    "lf\n",
    "back\\",
    " ",
    "NULL",
    "é😀",
    "c\rr",
]

# These codes cause SKU collisions: 12345 + 6010 concatenates to the same value as 123456 + 010,
# and an empty code makes size SKUs collide with parent SKUs.
_LOOKUPS = [
    *[("COL001", "Black", "010")] * 2,
    ("COL002", "Navy", "020"),
    ("COL003", "Écru", "020"),
    ("COLX003", None, "030"),
    ("COL004", "Mixed", None),
    ("COL005", None, ""),
    ("COL006", "Red", "6010"),
    ("col007", "Gold", "07a "),
    ("COL008", "Tan", "001"),
    ("COL001 ", "Padded", "011"),
    ("COL", "Colours", None),
    ("SIZ001", "Small", "999"),
    (None, "Spare", "999"),
]

_DBASE_NUMBERS = [
    *(
        "1",
        "  2",
        "3",
        "0",
        "-1",
        "+4",
        "",
        "2.5",
        "3.5",
        "-0.5",
        ".5",
        "7.",
        "007",
        "12.345",
    ),
    *("-1.005", "****", "1e3", "1 2", "-", ".", "1.2.3", "\t1", "5€"),
    *("2147483647.5", "-2147483648", "9" * 45),
    *("0.5" + "0" * 40 + "1", "9999999999.995", "0" * 44 + "8"),
]
_DBASE_CELLS = {
    "REF": [*_PLAIN_REFS, " 12345", ""],
    "SKU": [*_PLAIN_REFS, ""],
    "COLOUR": ["001", "002", "004", ""],
    "BRANCH": ["A", "G", "B"],
    "LASTDELV": [
        *"20190115 20160229 20190229 00000101 00010101 2019011 2019-1-1".split(),
        "",
    ],
    "REM": ["1", "01", ""],
    "REM2": ["2", ""],
    "USER1": ["S19", "Œ€‘é", "a\r\n\x1a", ""],
    "T2T_CODE": [f"{ref}01000{slot}" for ref in _PLAIN_REFS[:4] for slot in (1, 2)],
    "EAN_CODE": ["4006381333931", "5012345678900\r\n", "1", ""],
    "BIN": ["x"],
}
_DBASE_FIELDS = {
    "branch_stock": ["REF", "COLOUR", "BRANCH", "Q11", "Q12", "Q23", "LY11", "LY23"],
    "styles": ["REF", "LASTDELV", "SELL", "REM", "REM2", "USER1"],
    "barcodes": ["T2T_CODE", "EAN_CODE"],
    "listed_styles": ["SKU"],
}


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    return {
        "branch_stock": _with_duplicates(
            rng, [_random_stock_record(rng) for _ in range(900)]
        ),
        "styles": _with_duplicates(rng, [_random_header(rng) for _ in range(40)]),
        "lookups": [
            dict(zip(("look_key", "f1", "f7"), row, strict=True)) for row in _LOOKUPS
        ],
        "attribute_codes": _assign_ids(
            rng, "rec_no", [_random_attribute(rng) for _ in range(25)]
        ),
        "barcodes": _assign_ids(
            rng, "rec_no", [_random_barcode(rng) for _ in range(900)]
        ),
        "listed_styles": [{"sku": rng.choice(_REFS[12:])} for _ in range(18)],
        "shop_exports": _with_duplicates(
            rng, [_random_export(rng, export_id) for export_id in range(30)]
        ),
        "stock_changes": _with_duplicates(
            rng,
            _assign_ids(rng, "change_id", [_random_change(rng) for _ in range(500)]),
        ),
        "product_copy": _assign_ids(
            rng, "row_no", [_random_product_copy(rng) for _ in range(40)]
        ),
        "copy_files": _with_duplicates(
            rng, [_random_sheet(rng, file_id) for file_id in range(60)]
        ),
        "dbase_files": [_random_dbase_file(rng, file_id) for file_id in range(90)],
    }


def _with_duplicates(rng: random.Random, rows: list[dict]) -> list[dict]:
    all_rows = rows + rng.choices(rows, k=len(rows) // 6)
    return rng.sample(all_rows, len(all_rows))


def _assign_ids(rng: random.Random, column: str, rows: list[dict]) -> list[dict]:
    ids = rng.sample(range(-5, 3 * len(rows)), len(rows))
    return [row | {column: row_id} for row, row_id in zip(rows, ids, strict=True)]


def _random_stock_record(rng: random.Random) -> dict:
    fill_rate = rng.choice([0, 0.15, 0.7])
    return {
        "style_ref": rng.choice([*_REFS, "NOHEAD"]),
        "colour": rng.choice(_COLOURS),
        "branch": rng.choice(_BRANCHES),
        **{
            name: rng.choice(_QUANTITIES)
            for name in GROSS_COLUMNS
            if rng.random() < fill_rate
        },
        **{
            name: rng.choice(_QUANTITIES)
            for name in HELD_COLUMNS
            if rng.random() < 0.25
        },
    }


def _random_header(rng: random.Random) -> dict:
    return {
        "style_ref": rng.choice(_REFS),
        "lastdelv": rng.choice([*map(date.fromisoformat, _DATES), None]),
        "sell": rng.choice([*map(Decimal, _PRICES), None]),
        "rem": rng.choice(_IDS),
        "rem2": rng.choice(_IDS),
        "user1": rng.choice(_SEASONS),
    }


def _random_attribute(rng: random.Random) -> dict:
    return {
        "attr_group": rng.choice(
            ["REM1", "REM1", "REM2", "REM2", "rem1", "REM1 ", None]
        ),
        "attr_id": rng.choice([attr_id for attr_id in _IDS if attr_id != "77"]),
        "attr_name": rng.choice([*_TEXTS, "", None]),
        "attr_property": rng.choice(["material", None]),
    }


def _random_barcode(rng: random.Random) -> dict:
    parent_sku = (rng.choice(_REFS) or "") + rng.choice(["010", "020", "", "07a"])
    sku = f"{parent_sku}{rng.choice([1, 1, 2, 3, 13, 14]):03d}"
    return {
        "t2t_code": rng.choice([*[sku] * 10, sku + " ", sku[-3:], parent_sku, None]),
        "ean_code": rng.choice([*_EANS, *[f"{rng.randrange(1500):013d}"] * 40]),
    }


def _random_export(rng: random.Random, export_id: int) -> dict:
    def random_line() -> str:
        ref = rng.choice([*filter(None, _REFS), f"ONLY{export_id:02d}"])
        sku = ref + rng.choice(["010", "020001", ""])
        return rng.choice(
            [*[f"1\tname\t{sku}"] * 4, f'2\ta\nb\t "{sku}" ', sku, "3\t\t", ""]
        )

    line_ending = rng.choice(["\n", "\r\n"])
    body = line_ending.join(
        random_line() for _ in range(rng.randrange(8))
    ) + rng.choice([line_ending, ""])
    return {
        "export_id": export_id,
        "fetched_at": datetime(2019, 3, rng.choice([4, 7, 10, 13, 17]), 2, 30, 0, 250),
        "body": rng.choice([*[body] * 8, "\ufeffproduct\n" + body, "", None]),
    }


def _random_change(rng: random.Random) -> dict:
    hot_key = (
        {"style_ref": "999999", "colour": "001", "branch": "A"}
        if rng.random() < 0.35
        else {}
    )
    offset = timedelta(days=rng.choice([0, 1, 1, 4]), minutes=30 * rng.randrange(8))
    return {
        **_random_stock_record(rng),
        **hot_key,
        "changed_at": datetime(2019, 3, 9) + offset,
        "is_deleted": rng.random() < 0.2,
    }


def _random_product_copy(rng: random.Random) -> dict:
    cells = {name: rng.choice([*_TEXTS * 5, "", None]) for name in sheet_files.COLUMNS}
    return cells | {"t2tref": rng.choice(_REFS)}


def _random_sheet(rng: random.Random, file_id: int) -> dict:
    def format_cell(text: str | None) -> str:
        text = text or ""
        is_quoted = rng.random() < 0.2 or any(char in text for char in '",\n')
        return '"' + text.replace('"', '""') + '"' if is_quoted else text

    column_order = rng.choice([range(10), range(10), rng.sample(range(10), 10)])
    records = [
        [sheet_files.HEADERS[index] for index in column_order]
        + rng.choice([[], ["Notes"]])
    ]
    for _ in range(rng.randrange(4)):
        values = list(
            (
                _random_product_copy(rng)
                | rng.choice([{}, {"t2tref": f"NEW{file_id % 5}"}])
            ).values()
        )
        records.append(
            [*(values[index] for index in column_order), "note"][
                : rng.choice([10, 11, 4, 1])
            ]
        )
    line_ending = rng.choice(["\n", "\r\n", "\r\n\n"])
    body = line_ending.join(
        ",".join(map(format_cell, record)) for record in records
    ) + rng.choice([line_ending, ""])
    malformed_bodies = [body + suffix for suffix in ('\n"open', '\na"b', '\n"a"b')]
    malformed_bodies += [body.replace("TITLE", "Title"), "", None]
    return {
        "file_id": file_id,
        "saved_at": datetime(2019, 3, rng.choice([4, 5])),
        "body": rng.choice(
            [*[body] * 8, "\ufeff" + body, "\r\n" + body, *malformed_bodies]
        ),
    }


def _random_dbase_file(rng: random.Random, file_id: int) -> dict:
    table = rng.choice(list(_DBASE_FIELDS))
    field_names = [name for name in _DBASE_FIELDS[table] if rng.random() < 0.93]
    field_names += rng.choice([[], ["BIN"], field_names[-1:]])
    rng.shuffle(field_names)
    descriptors = [
        (
            (name, "D", 8, 0)
            if name == "LASTDELV"
            else (
                (name, "C", rng.choice([15, 20]), 0)
                if name in _DBASE_CELLS
                else (name, "N", rng.choice([4, 13, 50]), rng.choice([0, 2]))
            )
        )
        for name in field_names
    ]
    value_pools = [_DBASE_CELLS.get(name, _DBASE_NUMBERS) for name in field_names]
    records = [
        (rng.choice("     *x"), [rng.choice(pool) for pool in value_pools])
        for _ in range(rng.choice([0, 3, 25]))
    ]
    declared_count = rng.choice([None, None, None, max(len(records) - 1, 0), 2**32 - 1])
    data = dbase_files.build_file(
        descriptors, records, declared_count, rng.choice([b"", b"\0"])
    )
    corrupt_files = [
        data[:20],
        data[:40],
        b"\x83" + data[1:],
        data.replace(b"\r", b"\n"),
        b"",
        None,
    ]
    corrupt_files.append(data[:10] + b"\0\0" + data[12:])
    return {
        "file_id": file_id,
        "source_table": table,
        "file_bytes": rng.choice(
            [*[data, data + b"\x1a", data[:-2]] * 8, *corrupt_files]
        ),
    }
