"""Tests that models beat their baselines on held-out styles and can be reloaded for scoring."""

import math
import statistics
from collections import defaultdict
from decimal import Decimal

import numpy as np
import pytest
from pyspark.ml import PipelineModel

from stockfeed import learning
from stockfeed.functions.sizes import GROSS_COLUMNS
from stockfeed.learning import materials, prices, sellouts
from stockfeed.learning.models import model_path
from stockfeed.plans.common_sql import HAS_KEY, POSITIVE_UNITS
from stockfeed.sources.tables import Tables
from tests.support.golden import make_change, make_header, make_stock_record
from tests.support.tables import (
    assert_matches_sql,
    collect_rows,
    read_parquet_rows,
    read_table_rows,
    collect_tuple_counts,
    write_tables,
)

TRAIN_TEST_SPLIT_SQL = (
    "CASE WHEN style_ref LIKE '%0' OR style_ref LIKE '%5' THEN 'test' ELSE 'train' END"
)

EXAMPLES = {
    learning.price_estimates: f"""
        SELECT style_ref, max(sell) AS sell,
               CASE WHEN max(sell) > 0 THEN {TRAIN_TEST_SPLIT_SQL} ELSE 'unpriced' END AS subset
        FROM styles WHERE style_ref IS NOT NULL GROUP BY style_ref
    """,
    learning.attribute_suggestions: f"""
        SELECT style_ref,
               max(rem) FILTER (
                   rem <> ''
                   AND rem IN (SELECT attr_id FROM attribute_codes WHERE attr_group = 'REM1')
               ) AS known_id,
               CASE WHEN known_id IS NULL THEN 'unlabelled' ELSE {TRAIN_TEST_SPLIT_SQL} END AS subset
        FROM styles WHERE style_ref IN (SELECT t2tref FROM product_copy) GROUP BY style_ref
    """,
    learning.sellout_risk: f"""
        SELECT *, {TRAIN_TEST_SPLIT_SQL} AS subset
        FROM (
            SELECT style_ref, colour, branch, sum({POSITIVE_UNITS})::BIGINT AS start_units
            FROM branch_stock GROUP BY ALL
        ) NATURAL JOIN (
            SELECT style_ref, colour, branch, min({POSITIVE_UNITS}) = 0 AS sold_out
            FROM stock_changes WHERE NOT is_deleted GROUP BY ALL
        )
        WHERE start_units > 0 AND {HAS_KEY}
    """,
}


@pytest.fixture(scope="module")
def single_style_dir(tmp_path_factory) -> str:
    key = ("100001", "001", "A")
    return write_tables(
        tmp_path_factory.mktemp("single"),
        styles=[make_header("100001", None, "1.00", rem="1")],
        attribute_codes=[{"rec_no": 1, "attr_group": "REM1", "attr_id": "1"}],
        product_copy=[{"row_no": 1, "t2tref": "100001"}],
        branch_stock=[make_stock_record(*key, q11=1)],
        stock_changes=[make_change(1, "2019-03-04", key, q11=1)],
    )


def split_train_test(rows: list[dict]) -> tuple[list[dict], list[dict]]:
    return tuple(
        [row for row in rows if row["subset"] == name] for name in ("train", "test")
    )


@pytest.mark.parametrize(
    "data_dir", ["awkward_dir", "single_style_dir", "empty_dir"], indirect=True
)
@pytest.mark.parametrize("job", EXAMPLES)
def test_every_example_is_scored_with_little_or_no_training_data(spark, data_dir, job):
    scored_df = job(spark, data_dir)
    prediction_col = scored_df.columns[-1]

    assert_matches_sql(scored_df.drop(prediction_col), data_dir, EXAMPLES[job])
    for (value,) in collect_tuple_counts(scored_df.select(prediction_col)):
        assert isinstance(value, str) or (math.isfinite(value) and value >= 0)


def test_price_model_beats_median_baseline(spark, medium_dir, golden_dir, output_dir):
    train, test = split_train_test(
        collect_rows(learning.price_estimates(spark, medium_dir, output_dir))
    )
    median = statistics.median(row["sell"] for row in train)
    total_abs_error = sum(abs(row["estimate"] - float(row["sell"])) for row in test)
    assert total_abs_error <= 0.7 * float(
        sum(abs(median - row["sell"]) for row in test)
    )

    model = PipelineModel.load(model_path(output_dir, prices.MODEL_NAME))
    scored_df = prices.estimate_prices(
        model, Tables(spark, golden_dir).styles.drop("sell")
    )
    assert all(row["estimate"] > 0 for row in collect_rows(scored_df))


def test_reused_model_scores_unseen_unpriced_styles(
    spark, single_style_dir, tmp_path, output_dir
):
    learning.price_estimates(spark, single_style_dir, output_dir)
    unpriced_dir = write_tables(
        tmp_path / "input", styles=[make_header("200002", None, None)]
    )

    (row,) = collect_rows(
        learning.price_estimates(spark, unpriced_dir, output_dir, reuse_model=True)
    )
    assert row["estimate"] == 1.0


def test_held_out_prices_do_not_leak_into_estimates(spark, sample_dir, tmp_path):
    altered_styles = [
        (
            row | {"sell": Decimal("999.00")}
            if (row["style_ref"] or "").endswith(("0", "5"))
            else row
        )
        for row in read_table_rows(sample_dir, "styles")
    ]
    before, after = (
        collect_tuple_counts(
            learning.price_estimates(spark, data_dir).select("style_ref", "estimate")
        )
        for data_dir in (sample_dir, write_tables(tmp_path, styles=altered_styles))
    )
    assert before == after


def test_material_model_beats_majority_class_baseline(spark, medium_dir, output_dir):
    train, test = split_train_test(
        collect_rows(learning.attribute_suggestions(spark, medium_dir, output_dir))
    )
    majority_class = statistics.mode(row["known_id"] for row in train)
    accuracy = statistics.mean(row["suggested_id"] == row["known_id"] for row in test)
    assert accuracy >= 0.2 + statistics.mean(
        row["known_id"] == majority_class for row in test
    )

    model = PipelineModel.load(model_path(output_dir, materials.MODEL_NAME))
    product_copy_df = spark.sql(
        "SELECT 'A boot with a leather upper. Full-grain upper' AS text"
    )
    assert (
        materials.suggest_materials(model, product_copy_df).first().suggested_id == "1"
    )


def test_sellout_model_meets_auc_threshold(spark, sample_root, golden_dir, output_dir):
    _, test = split_train_test(
        collect_rows(learning.sellout_risk(spark, f"{sample_root}/sf0.1", output_dir))
    )
    positive_scores = [row["risk"] for row in test if row["sold_out"]]
    negative_scores = [row["risk"] for row in test if not row["sold_out"]]
    assert (
        1 + np.sign(np.subtract.outer(positive_scores, negative_scores)).mean()
    ) / 2 >= 0.7

    model = PipelineModel.load(model_path(output_dir, sellouts.MODEL_NAME))
    tables = Tables(spark, golden_dir)
    features_df = sellouts.build_stock_features(tables.branch_stock, tables.styles)
    scored_df = sellouts.score_sellouts(model, features_df)
    assert all(0 <= row["risk"] <= 1 for row in collect_rows(scored_df))


@pytest.mark.parametrize(
    "data_dir",
    ["medium_dir", "awkward_dir", "single_style_dir", "empty_dir"],
    indirect=True,
)
def test_clusters_are_compact_and_centroid_distances_are_correct(
    spark, data_dir, output_dir
):
    units_by_style = defaultdict(lambda: np.zeros(len(GROSS_COLUMNS)))
    for row in read_table_rows(data_dir, "branch_stock"):
        units_by_style[row["style_ref"]] += [
            max(row[name] or 0, 0) for name in GROSS_COLUMNS
        ]
    profiles = {
        ref: units / units.sum()
        for ref, units in units_by_style.items()
        if ref is not None and units.any()
    }

    rows = collect_rows(learning.size_curve_clusters(spark, data_dir, output_dir))

    assert sorted(row["style_ref"] for row in rows) == sorted(profiles)
    for cluster in read_parquet_rows(f"{output_dir}/size_scales"):
        members = [row for row in rows if row["cluster_no"] == cluster["cluster_no"]]
        points = np.array([profiles[row["style_ref"]] for row in members])
        assert cluster["mean_profile"] == pytest.approx(points.mean(axis=0))
        distances = np.linalg.norm(points - points.mean(axis=0), axis=1)
        assert [row["distance"] for row in members] == pytest.approx(
            distances, abs=1e-6
        )
    if len(rows) >= 200:
        total_sum_of_squares = np.var(list(profiles.values()), axis=0).sum() * len(rows)
        assert sum(row["distance"] ** 2 for row in rows) <= 0.4 * total_sum_of_squares
