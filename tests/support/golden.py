"""Golden dataset: small synthetic input tables and their hand-computed expected feed."""

from datetime import date, datetime
from decimal import Decimal


def make_stock_record(style_ref, colour, branch, **quantities) -> dict:
    return {"style_ref": style_ref, "colour": colour, "branch": branch, **quantities}


def make_header(style_ref, lastdelv, sell, rem=None, rem2=None, user1=None) -> dict:
    return {
        "style_ref": style_ref,
        "lastdelv": lastdelv and date.fromisoformat(lastdelv),
        "sell": sell and Decimal(sell),
        "rem": rem,
        "rem2": rem2,
        "user1": user1,
    }


def make_change(change_id, changed_at, key, is_deleted=False, **quantities) -> dict:
    return {
        "change_id": change_id,
        "changed_at": datetime.fromisoformat(changed_at),
        "is_deleted": is_deleted,
        **make_stock_record(*key, **quantities),
    }


def make_export(export_id, fetched_at, body) -> dict:
    return {
        "export_id": export_id,
        "fetched_at": datetime.fromisoformat(fetched_at),
        "body": body,
    }


def _make_rows(columns: str, *rows: tuple) -> list[dict]:
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


GOLDEN_TABLES = {
    "branch_stock": [
        make_stock_record(
            "100001",
            "001",
            "A",
            q11=3,
            q12=2,
            q13=1,
            q14=0,
            q23=4,
            ly12=2,
            ly13=3,
            ly23=1,
        ),
        make_stock_record("100001", "001", "G", q11=2, q16=-2, ly11=0, ly14=5),
        make_stock_record("100001", "001", "B", q11=100),
        make_stock_record("100001", "999", "A", q11=7),
        make_stock_record("100002", "002", "A", q11=1, ly11=1),
        make_stock_record("100002", "003", "G", q11=1, ly11=1),
        make_stock_record("100003", "001", "G", q11=0),
        make_stock_record("100004", "001", "A"),
        make_stock_record("100005", "001", "A", q11=8),
        make_stock_record("100006", "004", "A", q12=6),
        make_stock_record("100007", "001", "A", q11=9),
    ],
    "styles": [
        make_header("100001", "2019-01-15", "49.99", "1", "2", "S19"),
        make_header("100002", "2016-02-29", "20.00", "9", None, "s19"),
        make_header("100003", "2018-09-01", "35.50", "2", "1", "W18"),
        make_header("100004", "2018-03-10", "10.00"),
        make_header("100005", "2018-05-05", "15.00", "1", "1", "W18"),
        make_header("100006", "2019-02-28", "60.00", "1", "3", "S19"),
    ],
    "lookups": _make_rows(
        "look_key f1 f7",
        ("COL001", "Black", "010"),
        ("COL002", "Navy", "020"),
        ("COL003", "Ink", "020"),
        ("COL004", "Mixed", None),
        ("SIZ001", "Small", "999"),
    ),
    "barcodes": _make_rows(
        "rec_no t2t_code ean_code",
        (1, "100001010001", None),
        (2, "100001010001", "5000000000011\r\n"),
        (3, "100001010001", "5000000000000"),
        (4, "100001010013", "5000000000134"),
        (5, "100001010", "5000000000999"),
    ),
    "attribute_codes": _make_rows(
        "rec_no attr_group attr_id attr_name",
        (1, "REM1", "1", "Leather"),
        (2, "REM1", "1", "Duplicate"),
        (3, "REM1", "2", "Suede"),
        (4, "REM2", "1", "Narrow"),
        (5, "REM2", "2", "Wide"),
        (6, "REM2", "3", "Extra"),
    ),
    "listed_styles": _make_rows("sku", ("100001",), ("100003",), ("100004",)),
    "shop_exports": [
        make_export(
            1,
            "2019-03-04 06:00",
            "id\tsku\n1\t100001010001\n2\t100001010002\n3\t100002020001\n4\t100005\n"
            "100005010001\n5\t100006010002\n6\t100007010001\n7\t100005010001",
        )
    ],
}

HEADER_LINE = "sku,qty,is_in_stock,sort_date,ean,price,REM,REM2,season"

# One list of records per product family, in key order.
GOLDEN_FAMILIES = [
    [
        '"100001010001","5","1","2020/01/15","5000000000011","49.99","Leather","Suede","S19"',
        '"100001010002","0","0","2020/01/15","","49.99","Leather","Suede","S19"',
        '"100001010003","-2","1","2020/01/15","","49.99","Leather","Suede","S19"',
        '"100001010004","0","0","2020/01/15","","49.99","Leather","Suede","S19"',
        '"100001010006","0","0","2020/01/15","","49.99","Leather","Suede","S19"',
        '"100001010013","3","1","2020/01/15","5000000000134","49.99","Leather","Suede","S19"',
        '"100001010","0","1","2020/01/15","","49.99","Leather","Suede","S19"',
    ],
    [
        '"100002020001","0","0","2017/02/28","","20","","","s19"',
        '"100002020","0","1","2017/02/28","","20","","","s19"',
    ],
    [
        '"100003010001","0","0","2018/09/01","","35.5","Suede","Leather","W18"',
        '"100003010","0","0","2018/09/01","","35.5","Suede","Leather","W18"',
    ],
    ['"","0","0","2018/03/10","","10","","",""'],
    ['"002","6","1","2020/02/28","","60","Leather","","S19"'],
]
GOLDEN_RECORDS = [line for family in GOLDEN_FAMILIES for line in family]
