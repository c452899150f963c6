"""Test distributed operators against simple reference implementations."""

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import spark_partition_id

from stockfeed.functions.sizes import GROSS_COLUMNS, HELD_COLUMNS
from stockfeed.operators import coverage, ordering, skew
from stockfeed.operators.components import connected_components
from stockfeed.plans import barcodes, stock_reports
from stockfeed.sources.tables import STOCK_KEY, read_table
from tests.support.datasets import parametrize_datasets
from tests.support.golden import make_stock_record
from tests.support.plans import explain_plan
from tests.support.tables import read_table_rows, collect_tuple_counts, write_tables


def flood_fill(groups: list[set]) -> dict:
    """Map each node to the smallest node in its component, given sets of adjacent nodes."""
    neighbours = defaultdict(set)
    for group in groups:
        for node in group:
            neighbours[node] |= group - {node}
    component_ids = {}
    for start in sorted(node for node in neighbours if neighbours[node]):
        frontier = [start]
        while frontier:
            if (node := frontier.pop()) not in component_ids:
                component_ids[node] = start
                frontier += neighbours[node]
    return component_ids


@pytest.fixture(scope="module")
def lopsided(spark):
    """Return a skewed DataFrame where 50% of rows share one key and 10% have a null key."""
    return spark.range(60_000, numPartitions=8).selectExpr(
        "id", "CASE WHEN id % 2 = 0 THEN 7 WHEN id % 10 != 1 THEN id % 97 END AS key"
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_aware_join_matches_standard_join(spark, lopsided, how):
    lookup_df = spark.range(80).selectExpr("id % 50 AS key", "id AS value")
    expected_df = lopsided.join(lookup_df, "key", how)
    assert collect_tuple_counts(
        skew.skew_aware_join(lopsided, lookup_df, ["key"], how)
    ) == collect_tuple_counts(expected_df)


def test_skew_aware_join_spreads_identical_rows_across_partitions(
    spark, lopsided, settings
):
    settings("spark.sql.autoBroadcastJoinThreshold", -1)
    settings("spark.sql.shuffle.partitions", 32)
    joined_df = skew.skew_aware_join(
        lopsided.drop("id"), spark.range(97).toDF("key"), ["key"]
    )

    partition_sizes = collect_tuple_counts(joined_df.select(spark_partition_id()))
    assert max(partition_sizes.values()) < partition_sizes.total() / 4


def test_uniform_keys_are_not_salted(lopsided):
    assert skew.estimate_salt_buckets(lopsided, ["id"]) is None


def test_lookup_is_broadcast_only_within_size_limit(spark, golden_dir, settings):
    settings("spark.sql.autoBroadcastJoinThreshold", -1)
    stock_df, styles_df = (
        read_table(spark, golden_dir, name) for name in ("branch_stock", "styles")
    )

    assert "Broadcast" in explain_plan(
        stock_df.join(skew.broadcast_if_small(styles_df), "style_ref")
    )
    assert "Broadcast" not in explain_plan(
        stock_df.join(skew.broadcast_if_small(styles_df, 100), "style_ref")
    )


@pytest.mark.parametrize("limit", [10, 1000])
def test_summary_is_broadcast_only_within_row_limit(
    lopsided, settings, monkeypatch, limit
):
    settings("spark.sql.autoBroadcastJoinThreshold", -1)
    monkeypatch.setattr(skew, "BROADCAST_ROWS", limit)
    counts_df = lopsided.groupBy("key").count()
    joined_df = skew.join_summary(lopsided, counts_df, ["key"])

    assert ("Broadcast" in explain_plan(joined_df)) == (limit == 1000)
    assert collect_tuple_counts(joined_df) == collect_tuple_counts(
        lopsided.join(counts_df, "key")
    )


def test_range_partitioned_operators_match_window_functions(lopsided, settings):
    settings("spark.sql.shuffle.partitions", 9)
    df = lopsided.where("key IS NOT NULL AND id < 3000")
    partitioned_df = ordering.range_partition(df, "key", "id")
    assert (
        partitioned_df.where("key = 7")
        .select(ordering.RANGE_ID_COLUMN)
        .distinct()
        .count()
        > 3
    )

    numbered_df = ordering.with_row_number(partitioned_df, "number")
    expected_df = df.selectExpr("id", "row_number() OVER (ORDER BY key, id)")
    assert collect_tuple_counts(
        numbered_df.select("id", "number")
    ) == collect_tuple_counts(expected_df)

    # This filter empties entire range partitions in the middle of the hot key.
    gap_filter = "id NOT BETWEEN 500 AND 2500"
    actual_df = ordering.with_running_total(
        partitioned_df.where(gap_filter), "id", "total", by=["key"]
    )
    actual_df = ordering.with_previous(actual_df, "id", "before", by=["key"])
    actual_df = ordering.with_next(actual_df, "id", "after", by=["key"])
    window = "OVER (PARTITION BY key ORDER BY id)"
    window_exprs = [f"{function}(id) {window}" for function in ("sum", "lag", "lead")]
    expected_df = df.where(gap_filter).selectExpr("id", *window_exprs)
    assert collect_tuple_counts(
        actual_df.select("id", "total", "before", "after")
    ) == collect_tuple_counts(expected_df)


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(5)
    shuffled_nodes = rng.sample(range(1000, 1200), 200)
    edges = [
        *((node, node + 1) for node in range(200)),
        *zip(shuffled_nodes, shuffled_nodes[1:], strict=False),
        *((2500, leaf) for leaf in range(2000, 3000)),
        *((rng.randrange(4000, 4300), rng.randrange(4000, 4300)) for _ in range(200)),
    ]
    components_df = connected_components(spark.createDataFrame(edges, "a int, b int"))
    assert collect_tuple_counts(components_df) == Counter(
        flood_fill([set(edge) for edge in edges]).items()
    )


@parametrize_datasets
def test_skus_are_grouped_by_shared_barcodes(spark, data_dir):
    skus_by_ean = defaultdict(set)
    for row in read_table_rows(data_dir, "barcodes"):
        ean = (row["ean_code"] or "").translate(
            dict.fromkeys([0x0D, 0x0A, 0x2028, 0x2029])
        )
        if (
            row["t2t_code"]
            and len(ean) == 13
            and ean.isascii()
            and ean.isdigit()
            and int(ean)
        ):
            skus_by_ean[ean].add(row["t2t_code"])
    component_ids = flood_fill(list(skus_by_ean.values()))
    group_sizes = Counter(component_ids.values())

    expected = Counter(
        (sku, group, group_sizes[group]) for sku, group in component_ids.items()
    )
    assert (
        collect_tuple_counts(barcodes.barcode_sku_groups(spark, data_dir)) == expected
    )


def reference_greedy_cover(data_dir: str) -> Counter:
    gross, held = Counter(), Counter()
    for row in read_table_rows(data_dir, "branch_stock"):
        if None not in (key := tuple(row[name] for name in STOCK_KEY)):
            for gross_column, held_column in zip(
                GROSS_COLUMNS, HELD_COLUMNS, strict=True
            ):
                gross[*key, gross_column] += row[gross_column] or 0
                held[*key, gross_column] += row[held_column] or 0
    items_by_branch = defaultdict(set)
    for (style_ref, colour, branch, slot), units in gross.items():
        if units > max(held[style_ref, colour, branch, slot], 0):
            items_by_branch[branch].add((style_ref, colour, slot))
    covered, steps = items_by_branch["A"] | items_by_branch["G"], []
    while True:
        best_branch = min(
            items_by_branch,
            key=lambda branch: (-len(items_by_branch[branch] - covered), branch),
        )
        if not (newly_covered := items_by_branch[best_branch] - covered):
            return Counter(steps)
        covered |= newly_covered
        steps.append((len(steps) + 1, best_branch, len(newly_covered), len(covered)))


@parametrize_datasets
def test_branch_selection_matches_greedy_set_cover(spark, data_dir):
    assert collect_tuple_counts(
        stock_reports.web_branch_selection(spark, data_dir)
    ) == reference_greedy_cover(data_dir)


@pytest.mark.parametrize("guess_length", [1, 100])
def test_branch_selection_is_exact_with_overlapping_stock(
    spark, tmp_path, monkeypatch, guess_length
):
    monkeypatch.setattr(coverage, "_GUESS_LENGTH", guess_length)
    rng = random.Random(11)
    stock = [
        make_stock_record(
            str(rng.randrange(60)), "001", rng.choice("ABCDEFHIJKLMN"), q11=1
        )
        for _ in range(170)
    ]
    data_dir = write_tables(tmp_path, branch_stock=stock)

    assert collect_tuple_counts(
        stock_reports.web_branch_selection(spark, data_dir)
    ) == reference_greedy_cover(data_dir)
