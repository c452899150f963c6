"""Tests that each feed option has its intended effect and leaves other output unchanged."""

import pytest

from stockfeed import FeedConfig
from stockfeed.plans.feeds import feed_preview, stock_feed
from tests.support.feed_files import build_feed_bytes, parse_feed
from tests.support.golden import (
    GOLDEN_RECORDS,
    GOLDEN_TABLES,
    make_export,
    make_header,
    make_stock_record,
)
from tests.support.tables import (
    assert_same_rows,
    land_file,
    collect_rows,
    collect_tuple_counts,
    write_tables,
)

GOLDEN_FEED = parse_feed(build_feed_bytes(GOLDEN_RECORDS))


def golden_feed_with(changes: dict[str, dict | None]) -> list[dict]:
    """Return the golden feed with per-SKU overrides applied; None drops the SKU."""
    return [
        row | override
        for row in GOLDEN_FEED
        if (override := changes.get(row["sku"], {})) is not None
    ]


def overrides_for_style(prefix: str, **values) -> dict[str, dict]:
    return {row["sku"]: values for row in GOLDEN_FEED if row["sku"].startswith(prefix)}


@pytest.mark.parametrize(
    ("config", "changes"),
    [
        (
            FeedConfig(clamp_negative=True),
            {"100001010003": {"qty": 0, "is_in_stock": 0}},
        ),
        (FeedConfig(parent_flag_from_sizes=True), {"100002020": {"is_in_stock": 0}}),
        (FeedConfig(drop_malformed_skus=True), {"": None, "002": None}),
        (
            FeedConfig(rem2_group="REM2"),
            overrides_for_style("100001", rem2="Wide")
            | overrides_for_style("100003", rem2="Narrow")
            | overrides_for_style("002", rem2="Extra"),
        ),
        (
            FeedConfig(season="w18"),
            overrides_for_style("100001", sort_date="2019/01/15")
            | overrides_for_style("100002", sort_date="2016/02/29")
            | overrides_for_style("100003", sort_date="2019/09/01")
            | overrides_for_style("002", sort_date="2019/02/28"),
        ),
    ],
)
def test_each_option_in_isolation(spark, golden_dir, config, changes):
    assert_same_rows(feed_preview(spark, golden_dir, config), golden_feed_with(changes))


def test_source_branches_are_configurable(spark, golden_dir):
    feed_df = feed_preview(spark, golden_dir, FeedConfig(branches=("B",)))
    assert set(collect_tuple_counts(feed_df.select("sku", "qty"))) == {
        ("100001010001", 100),
        ("100001010", 0),
    }


def test_duplicate_listing_doubles_stock_unless_deduplicated(spark, tmp_path):
    data_dir = write_tables(tmp_path, **GOLDEN_TABLES)
    land_file(data_dir, "listed_styles", [{"sku": "100001"}])
    doubled_stock = {
        "100001010001": {"qty": 10},
        "100001010003": {"qty": -4},
        "100001010013": {"qty": 6},
    }

    assert_same_rows(feed_preview(spark, data_dir), golden_feed_with(doubled_stock))
    assert_same_rows(
        feed_preview(spark, data_dir, FeedConfig(dedupe_listed=True)), GOLDEN_FEED
    )


def test_loose_keys_deduplicate_refs_case_insensitively(spark, tmp_path, output_dir):
    data_dir = write_tables(
        tmp_path / "input",
        branch_stock=[make_stock_record("ab0001 ", "001 ", "a", q11=2)],
        styles=[make_header("Ab0001", "2019-01-01", "5.00")],
        lookups=[{"look_key": "col001 ", "f7": "01x"}],
        barcodes=[{"rec_no": 1, "t2t_code": "ab000101X001 ", "ean_code": "e "}],
        shop_exports=[make_export(1, "2019-03-04", "1\tab0001010\n2\tAB0001010\n")],
    )
    feed_df = stock_feed(spark, data_dir, output_dir, FeedConfig(loose_keys=True))

    assert collect_rows(feed_df.where("qty > 0").select("sku", "qty", "ean")) == [
        {"sku": "AB000101X001", "qty": 2, "ean": "e "}
    ]


@pytest.mark.parametrize("options", [{"branches": ()}, {"chunk_size": 0}])
def test_invalid_config_is_rejected(options):
    with pytest.raises(ValueError, match="branch|chunk_size"):
        FeedConfig(**options)
