"""Test reports on small synthetic tables against hand-calculated values, ties and boundaries."""

from collections import Counter
from datetime import date, datetime, timedelta

import pytest

from stockfeed.cli import main
from stockfeed.plans import (
    barcodes,
    catalogue,
    feed_audits,
    feeds,
    listing,
    stock_reports,
)
from tests.support.golden import (
    GOLDEN_TABLES,
    make_change,
    make_export,
    make_header,
    make_stock_record,
)
from tests.support.tables import read_parquet_rows, collect_tuple_counts, write_tables

KEY = ("1", "001", "A")


@pytest.fixture
def expect(spark, tmp_path):
    """Return a helper that runs a job on the given tables and checks its output schema and rows."""

    def assert_job_output(
        job, expected_schema: str, expected_rows: list[tuple], **tables: list[dict]
    ) -> None:
        result_df = job(spark, write_tables(tmp_path, **tables))
        assert (
            ", ".join(" ".join(column) for column in result_df.dtypes)
            == expected_schema
        )
        assert sorted(map(tuple, result_df.collect()), key=repr) == sorted(
            expected_rows, key=repr
        )

    return assert_job_output


def march_datetime(day: int, hour: int = 0) -> datetime:
    return datetime(2019, 3, day, hour)


def golden_tables_with(**extra_rows: list[dict]) -> dict[str, list[dict]]:
    return {
        name: rows + extra_rows.get(name, []) for name, rows in GOLDEN_TABLES.items()
    }


def make_barcodes(*sku_ean_pairs: tuple) -> list[dict]:
    numbered_pairs = enumerate(sku_ean_pairs, 1)
    return [
        {"rec_no": rec_no, "t2t_code": sku, "ean_code": ean}
        for rec_no, (sku, ean) in numbered_pairs
    ]


def test_exclusion_reasons(expect):
    expect(
        feed_audits.stock_exclusion_reasons,
        "reason string, records bigint, style_count bigint, units bigint",
        [
            ("other_branch", 2, 1, 101),
            ("no_header", 2, 1, 11),
            ("unknown_colour", 1, 1, 7),
            ("unlisted", 1, 1, 8),
            ("in_feed", 7, 5, 18),
        ],
        **golden_tables_with(
            branch_stock=[
                make_stock_record(None, "9", None, q11=1),
                make_stock_record(None, "9", "A", q11=2),
            ]
        ),
    )


def test_join_fanout(expect):
    expect(
        feed_audits.join_fanout_audit,
        "source_table string, join_key string, copies bigint, versions bigint, web_records bigint",
        [
            ("listed_styles", "100001", 2, 1, 3),
            ("styles", "7", 3, 2, 0),
            ("lookups", "002", 2, 2, 1),
        ],
        **golden_tables_with(
            listed_styles=[{"sku": "100001"}, {}, {}],
            styles=[
                make_header("7", None, None),
                make_header("7", None, None),
                make_header("7", None, "1.00"),
            ],
            lookups=[{"look_key": "COLX002"}, {"look_key": "SIZ002"}],
        ),
    )


def test_misleading_flags(expect):
    expect(
        feed_audits.misleading_stock_flags,
        "style_ref string, sku string, problem string, net_qty bigint",
        [
            ("100001", "100001010003", "negative_size", -2),
            ("100002", "100002020", "empty_parent", 0),
        ],
        **GOLDEN_TABLES,
    )


def test_sku_collisions(expect):
    expect(
        feed_audits.feed_sku_collisions,
        "sku string, feed_rows bigint, versions bigint, min_qty bigint, max_qty bigint, "
        "prices bigint",
        [("", 2, 1, 0, 0, 1), ("002", 2, 2, 1, 6, 2)],
        **golden_tables_with(
            branch_stock=[
                make_stock_record("100001", "004", "G", q12=1),
                make_stock_record("100004", "002", "A"),
            ]
        ),
    )


def test_completeness(expect):
    expect(
        feed_audits.feed_completeness,
        "season string, sizes bigint, units bigint, no_ean bigint, no_price bigint, "
        "no_date bigint, no_material bigint, ean_share double",
        [("S19", 4, 23, 2, 0, 1, 1, 0.5), ("", 1, 9, 1, 1, 0, 0, 0.0)],
        **golden_tables_with(
            styles=[
                make_header("100007", None, "0.00", user1="s19"),
                make_header("100007", "2019-01-01", None, rem="1"),
            ]
        ),
    )


def test_shop_reconciliation(expect):
    latest_export = make_export(
        2, "2019-03-05", '1\t "100001010001"\r\n2\t100002099\n3\t10000301\n200000010'
    )
    expect(
        feed_audits.shop_feed_reconciliation,
        "parent_sku string, side string, style_on_other_side boolean",
        [
            ("100002099", "shop_only", True),
            ("200000010", "shop_only", False),
            ("100002020", "feed_only", True),
            ("100003010", "feed_only", False),
            ("100004010", "feed_only", False),
        ],
        **golden_tables_with(shop_exports=[latest_export]),
    )


def test_feed_delta_aggregates_all_families_sharing_a_sku(expect):
    # 12345 + 6010 and 123456 + 010 concatenate to the same parent SKU. The SKU of their first
    # size also collides with the parent SKU 123456 + 010001.
    sku_segments = {"001": "6010", "002": "010", "003": "010001"}
    expect(
        feeds.feed_delta,
        "sku string, change_type string, old_qty bigint, new_qty bigint, old_in_stock int, "
        "new_in_stock int",
        [
            ("123456010001", "changed", 2, 0, 1, 1),
            ("123456010002", "changed", 5, 6, 1, 1),
            ("123456010003", "removed", 1, None, 1, None),
            ("123456010004", "added", None, 0, None, 0),
        ],
        lookups=[
            {"look_key": f"COL{code}", "f7": segment}
            for code, segment in sku_segments.items()
        ],
        styles=[make_header(ref, None, None) for ref in ("12345", "123456")],
        listed_styles=[{"sku": "12345"}, {"sku": "123456"}],
        branch_stock=[
            make_stock_record("12345", "001", "A", q11=2, q13=1),
            make_stock_record("123456", "002", "G", q12=5),
            make_stock_record("123456", "003", "G", q15=9),
        ],
        stock_changes=[
            make_change(1, "2019-03-04", ("12345", "001", "A"), q12=1, q14=0)
        ],
    )


def test_abc_classes_change_at_exactly_80_and_95_percent(spark, tmp_path):
    units_by_style = {
        "b": 40,
        "a": 40,
        "c": 14,
        "d": 1,
        "e": 1,
        "f": 4,
        "none": 0,
        "owed": -3,
    }
    data_dir = write_tables(
        tmp_path,
        branch_stock=[
            make_stock_record(ref, None, None, q11=units)
            for ref, units in units_by_style.items()
        ]
        + [
            make_stock_record("c", "001", "B", q23=1),
            make_stock_record("f", "001", "B", q23=-1),
        ],
        styles=[
            make_header(ref, None, price)
            for ref in units_by_style
            for price in ("1.00", "2.00")
        ],
    )
    result_df = stock_reports.abc_classes(spark, data_dir)

    assert dict(result_df.dtypes)["retail_value"] == "decimal(38,2)"
    assert sorted(collect_tuple_counts(result_df)) == [
        ("a", 80, 1, 0.4, "A"),
        ("b", 80, 2, 0.8, "A"),
        ("c", 30, 3, 0.95, "B"),
        ("d", 2, 5, 0.99, "C"),
        ("e", 2, 6, 1.0, "C"),
        ("f", 6, 4, 0.98, "C"),
    ]


def test_cube_distinguishes_missing_dimensions_from_totals(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        branch_stock=[
            make_stock_record(*KEY, q11=3, q12=-1),
            make_stock_record("2", "009", "A", q11=5),
        ],
        styles=[
            make_header("1", None, "1.50", user1="s19"),
            make_header("1", None, "1.00", user1="A19"),
        ],
        lookups=[{"look_key": "COL001", "f1": name} for name in ("Black", "Red")],
    )
    priced, unpriced = (1, 2, 3, 0), (1, 5, 0, 5)
    measures_by_group = {
        **dict.fromkeys([("S19", "Red"), ("S19", None), (None, "Red")], priced),
        **dict.fromkeys([("", ""), ("", None), (None, "")], unpriced),
        (None, None): (2, 7, 3, 5),
    }
    assert collect_tuple_counts(
        stock_reports.stock_valuation_cube(spark, data_dir)
    ) == Counter(
        (branch, *group, *measures)
        for branch in ("A", None)
        for group, measures in measures_by_group.items()
    )


def test_age_band_upper_bounds_are_inclusive(expect):
    units_by_age = {-1: 1, 0: 1, 90: 1, 91: 2, 180: 2, 181: 4, 365: 4, 366: 16}
    delivery_dates = {
        str(age): str(date(2019, 3, 18) - timedelta(age)) for age in units_by_age
    }
    expect(
        stock_reports.stock_ageing,
        "branch string, age_band string, style_count bigint, units bigint, share double",
        [
            ("A", "unknown", 0, 1, 1 / 32),
            ("A", "future", 1, 1, 1 / 32),
            ("A", "0-90", 2, 2, 1 / 16),
            ("A", "91-180", 2, 4, 1 / 8),
            ("A", "181-365", 2, 8, 1 / 4),
            ("A", "366+", 1, 16, 1 / 2),
        ],
        styles=[
            make_header(ref, day, None)
            for ref, day in [*delivery_dates.items(), ("0", "2001-01-01")]
        ],
        branch_stock=[
            make_stock_record(str(age), "001", "A", q11=units, q12=-9)
            for age, units in units_by_age.items()
        ]
        + [
            make_stock_record(None, None, "A", q11=1),
            make_stock_record("0", "001", None, q11=1),
        ],
    )


def test_season_rollover_assigns_equal_rank_to_ties(expect):
    expect(
        catalogue.season_rollover,
        "style_ref string, old_date date, new_date date, old_rank bigint, new_rank bigint",
        [
            ("leap", date(2016, 2, 29), date(2017, 2, 28), 4, 1),
            ("tied", date(2017, 2, 28), date(2017, 2, 28), 2, 1),
            ("winter", date(2017, 10, 1), date(2016, 11, 1), 1, 3),
            ("padded", date(2016, 6, 1), date(2016, 6, 1), 3, 4),
        ],
        styles=[
            make_header("leap", "2016-02-29", None, user1="s19"),
            make_header("tied", "2017-02-28", None),
            make_header("winter", "2016-10-01", None, user1="W18"),
            make_header("winter", "2016-11-01", None),
            make_header("padded", "2016-06-01", None, user1="S19 "),
            make_header("undated", None, None),
        ],
    )


def test_size_curves(expect):
    branch_curves = {("A", 1): (1, 0.25), ("A", 13): (3, 0.75), ("a", 1): (4, 1.0)}
    chain_shares = {1: 5 / 8, 13: 3 / 8}
    expect(
        stock_reports.size_curves,
        "branch string, slot int, units bigint, share double, chain_share double",
        [
            (
                branch,
                slot,
                *branch_curves.get((branch, slot), (0, 0.0)),
                chain_shares.get(slot, 0.0),
            )
            for branch in "Aa"
            for slot in range(1, 14)
        ],
        branch_stock=[
            make_stock_record(None, None, "A", q11=1, q12=-7, q23=3),
            make_stock_record("1", "001", "a", q11=4),
            make_stock_record("1", "001", "B", q11=0),
            make_stock_record("1", "001", None, q11=9),
        ],
    )


def test_broken_size_runs(expect):
    expect(
        stock_reports.broken_size_runs,
        "style_ref string, colour string, first_slot int, last_slot int, holes array<int>, "
        "sellable bigint",
        [("1", "001", 2, 6, [3, 4, 5], 3)],
        branch_stock=[
            make_stock_record("1", "001", "A", q11=0, ly11=-1, q12=3, q13=2, q15=0),
            make_stock_record("1", "001", "G", ly12=1, ly13=2, q16=1),
            make_stock_record("1", "001", "B", q14=9),
            make_stock_record("2", "001", "A", q11=1, q12=1, q13=0),
        ],
    )


def test_top_styles_breaks_ties_by_ref_and_limits_to_ten(expect):
    refs = "abcdefghijk"
    expect(
        stock_reports.top_styles_by_season,
        "season string, place int, style_ref string, sellable bigint",
        [
            ("S19", 1, "k", 2),
            *(("S19", rank, ref, 1) for rank, ref in enumerate(refs[:9], 2)),
        ],
        styles=[make_header(ref, None, None, user1="s19") for ref in refs]
        + [
            make_header("held", None, None, user1="W18"),
            make_header("z", None, None, user1=""),
        ],
        branch_stock=[
            make_stock_record(ref, "001", "A", q11=1) for ref in [*refs, "held", "z"]
        ]
        + [
            make_stock_record("k", "002", "G", q11=1, q12=1, ly12=5),
            make_stock_record("held", "001", "G", ly11=1),
        ],
    )


def test_transfer_plan_allocates_from_largest_surplus_first(expect):
    surplus_by_branch = {"D": (3, 1), "C": (3, None), "B": (1, 0), "E": (4, None)}
    expect(
        stock_reports.transfer_plan,
        "style_ref string, colour string, slot int, from_branch string, units bigint, "
        "shortfall bigint",
        [
            ("1", "001", 1, "E", 4, 6),
            ("1", "001", 1, "C", 2, 6),
            ("1", "001", 2, "D", 1, 9),
        ],
        branch_stock=[
            make_stock_record("1", "001", "A", ly11=7, ly12=9),
            make_stock_record("1", "001", "G", q11=1),
            *(
                make_stock_record("1", "001", branch, q11=q11, q12=q12)
                for branch, (q11, q12) in surplus_by_branch.items()
            ),
        ],
    )


CHANGE_LOG = [
    make_change(9, "2019-03-04 09:00", KEY, q11=5),
    make_change(1, "2019-03-04 10:00", KEY, q11=99),
    make_change(2, "2019-03-04 10:00", KEY, q11=4, q12=1),
    make_change(3, "2019-03-06 08:00", KEY, is_deleted=True, q11=50),
    *[make_change(4, "2019-03-07 08:00", KEY, q11=6, ly11=1)] * 2,
    make_change(5, "2019-03-05 08:00", ("1", None, "A"), q11=1),
]
STOCK = [
    make_stock_record(*KEY, q11=4),
    make_stock_record(*KEY, q11=4),
    make_stock_record("1", "001", "B", q11=2, q13=-1),
]


@pytest.mark.usefixtures("spark")
def test_snapshot_diff_compares_sums_and_distinguishes_null_from_zero(
    tmp_path, output_dir
):
    old_rows = [
        *STOCK,
        make_stock_record("2", "001", "A"),
        make_stock_record("3", "001", "A"),
        make_stock_record(None, "001", "A"),
    ]
    new_rows = [
        make_stock_record(*KEY, q11=8),
        make_stock_record("2", "001", "A", ly23=0),
        *[make_stock_record("3 ", "001", "A")] * 2,
    ]
    new_rows.append(make_stock_record("3", "001", "A"))
    old_dir = write_tables(tmp_path / "old", branch_stock=old_rows)
    new_dir = write_tables(tmp_path / "new", branch_stock=new_rows)
    main(
        [
            "capture",
            "--old-dir",
            old_dir,
            "--new-dir",
            new_dir,
            "--output-dir",
            output_dir,
        ]
    )

    rows = read_parquet_rows(f"{output_dir}/captured_changes")
    assert sorted(
        [value for value in row.values() if value is not None] for row in rows
    ) == [
        ["1", "001", "B", "deleted"],
        ["2", "001", "A", "updated", 0],
        ["3 ", "001", "A", "inserted"],
    ]


def test_listing_periods_end_on_empty_export(expect):
    two_styles_body = "1\t100001010\n2\t100002010\n"
    one_style_body = "1\t100001010\n"
    bodies_by_day = {4: two_styles_body, 5: one_style_body, 6: None, 10: one_style_body}
    expect(
        listing.listing_spells,
        "style_ref string, first_seen timestamp_ntz, last_seen timestamp_ntz, fetches bigint, "
        "gone_at timestamp_ntz",
        [
            ("100001", march_datetime(4), march_datetime(5), 2, march_datetime(6)),
            ("100001", march_datetime(10), march_datetime(10), 1, None),
            ("100002", march_datetime(4), march_datetime(4), 1, march_datetime(5)),
        ],
        shop_exports=[
            make_export(day, f"2019-03-{day:02}", body)
            for day, body in bodies_by_day.items()
        ]
        * 2,
    )


def test_listing_status(expect):
    expect(
        listing.listing_status,
        "style_ref string, is_listed boolean, in_shop boolean, web_units bigint, status string",
        [
            ("100001", True, True, 17, "live"),
            ("100002", False, True, 2, "live"),
            ("100003", True, False, 0, "stale"),
            ("100004", True, False, 0, "stale"),
            ("100005", False, False, 8, "not_offered"),
            ("100006", False, True, 6, "live"),
            ("100007", False, True, 9, "unknown"),
            ("100008", False, False, 0, "dormant"),
        ],
        **golden_tables_with(
            styles=[make_header("100008", None, None)],
            shop_exports=[make_export(0, "2019-03-01", "1\t100008010\n")],
        ),
    )


def test_export_lines(expect):
    first_export = make_export(
        1, "2019-03-04", "1234567\n\r\n1234567\n1\t123456\n1\t123456\r\n1\t1234567"
    )
    other_exports = [
        make_export(2, "2019-03-04", "123456\n\n"),
        make_export(3, "2019-03-05", ""),
    ]
    counts_by_outcome = {
        "read": (2, 1),
        "blank": (2, 2),
        "short": (2, 2),
        "no_tab": (1, 1),
    }
    expect(
        listing.export_line_audit,
        "fetched_at timestamp_ntz, outcome string, line_count bigint, files bigint",
        [
            (march_datetime(4), outcome, *counts)
            for outcome, counts in (
                counts_by_outcome | {"unterminated": (1, 1)}
            ).items()
        ],
        shop_exports=[first_export, first_export, *other_exports],
    )


def test_barcode_validation(expect):
    expect(
        barcodes.barcode_validation,
        "rec_no bigint, t2t_code string, ean string, problem string, is_chosen boolean",
        [
            (1, "a", None, "missing", False),
            (2, "a", "", "missing", True),
            (3, "a", "4006381333931 ", "malformed", False),
            (4, None, "0000000000000", "placeholder", False),
            (5, "b", "4006381333932", "bad_check_digit", True),
        ],
        barcodes=make_barcodes(
            ("a", None),
            ("a", "\u2028"),
            ("a", "4006381333931 "),
            (None, "0000000000000"),
            ("b", "4006381333932"),
            ("c", "400638\r\n1333931"),
        ),
    )


def test_barcode_conflicts(expect):
    expect(
        barcodes.barcode_conflicts,
        "ean string, skus bigint, style_count bigint, first_sku string, last_sku string",
        [("7", 3, 2, "100001001", "10000a")],
        barcodes=make_barcodes(
            *(("100001001", "7"), ("100001002", "7\n"), ("10000a", "7"), (None, "7")),
            *(("x", "8"), ("x", "7"), ("y", ""), ("z", "\r"), ("z", "8")),
        ),
    )
