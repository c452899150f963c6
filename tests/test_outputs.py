"""Test parameterized SQL queries and the CSV and JSON outputs."""

import csv
import json
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

from stockfeed.plans import catalogue, enquiries, feeds
from tests.support.tables import (
    assert_same_rows,
    to_multiset,
    collect_rows,
    read_table_rows,
)


@pytest.mark.parametrize("style_ref", ["it's", "x' OR '1' = '1", "?"])
def test_bound_parameters_prevent_sql_injection(spark, awkward_dir, style_ref):
    rows = collect_rows(enquiries.style_stock_lookup(spark, awkward_dir, style_ref))
    stock = read_table_rows(awkward_dir, "branch_stock")
    expected = sum(row["style_ref"] == style_ref for row in stock)
    assert sum(row["records"] for row in rows) == expected


@pytest.mark.parametrize(
    "statement", ["SELEC 1", "SELECT nothing FROM styles", "SELECT ?"]
)
def test_invalid_sql_raises_analysis_exception(spark, golden_dir, statement):
    with pytest.raises(AnalysisException):
        enquiries.bound_sql_query(spark, golden_dir, statement)


def test_query_preserves_braces_and_row_order_and_leaves_no_temp_views(
    spark, golden_dir
):
    statement = "SELECT style_ref FROM styles WHERE style_ref RLIKE '0{4}[1-3]' ORDER BY 1 DESC;"
    rows = collect_rows(enquiries.bound_sql_query(spark, golden_dir, statement))

    assert [row["style_ref"] for row in rows] == ["100003", "100002", "100001"]
    assert not spark.catalog.dropTempView("styles")


@pytest.mark.parametrize(
    "ending", ["", "; -- it's done", " /* a; */ ;\n/* b */;", " -- c;"]
)
def test_query_allows_trailing_semicolons_and_comments(spark, golden_dir, ending):
    result_df = enquiries.bound_sql_query(
        spark, golden_dir, f"SELECT '; -- kept' AS text{ending}"
    )
    assert collect_rows(result_df) == [{"text": "; -- kept"}]


@pytest.mark.parametrize("statement", ["DESCRIBE styles", "SELECT 1; SELECT 2"])
def test_non_query_or_multi_statement_sql_raises_clear_error(
    spark, golden_dir, statement
):
    with pytest.raises(AnalysisException) as exc_info:
        enquiries.bound_sql_query(spark, golden_dir, statement)
    assert "Only a single query" in exc_info.value.__notes__[0]


def test_feed_delta_csv_output_matches_dataframe(spark, awkward_dir, output_dir):
    delta_rows = collect_rows(feeds.feed_delta(spark, awkward_dir, output_dir))

    csv_rows = []
    for path in Path(output_dir, "feed_delta").glob("*.csv"):
        with path.open(encoding="utf-8", newline="") as file:
            csv_rows += csv.DictReader(file)
    expected_rows = [
        {name: "" if value is None else str(value) for name, value in row.items()}
        for row in delta_rows
    ]
    assert to_multiset(csv_rows) == to_multiset(expected_rows) != to_multiset([])


def test_product_documents_json_output_matches_dataframe(
    spark, awkward_dir, output_dir
):
    documents_df = catalogue.product_documents(spark, awkward_dir, output_dir)

    paths = Path(output_dir, "product_documents").glob("*.json")
    lines = [line for path in paths for line in path.read_bytes().splitlines()]
    assert_same_rows(documents_df, map(json.loads, lines))
