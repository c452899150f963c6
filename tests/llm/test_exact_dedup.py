"""Test exact deduplication against Python and SQL reference implementations."""

import re
from collections import Counter, defaultdict
from hashlib import sha256

from pyspark.sql.functions import lower, spark_partition_id

from stockfeed.llm import queries, queries_sql
from stockfeed.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from stockfeed.llm.sorted_runs import mark_runs
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    Document,
    make_documents_df,
    id_sort_key,
    run_corpus_sql,
)
from tests.support.tables import assert_same_rows, collect_rows, collect_tuple_counts

# Skewed data: a third of the rows duplicate one text, and many others share a long prefix.
DUPLICATE_HEAVY_DOCUMENTS = [
    *EDGE_CASE_DOCUMENTS,
    *((100 + i, "copy" + " " * (i % 7)) for i in range(100)),
    *[(7, "the same row")] * 60,
    *((300 + i, "preamble " * 20 + str(i // 2)) for i in range(100)),
]


def reference_groups(rows: list[Document]) -> dict[str, list[Document]]:
    groups = defaultdict(list)
    for row in sorted(rows, key=lambda row: (-len(row[1] or ""), id_sort_key(row[0]))):
        groups[re.sub(r"[\x20\x09-\x0D]", "", row[1] or "")].append(row)
    return groups


def test_groups_duplicates_across_partitions_and_batches(spark, settings):
    settings("spark.sql.shuffle.partitions", 11)
    settings("spark.sql.execution.arrow.maxRecordsPerBatch", 4)

    assert collect_tuple_counts(
        find_exact_duplicates(make_documents_df(spark, DUPLICATE_HEAVY_DOCUMENTS))
    ) == Counter(
        (
            doc_id,
            group[0][0],
            len(group),
            rank == 0,
            sha256(content.encode()).hexdigest(),
        )
        for content, group in reference_groups(DUPLICATE_HEAVY_DOCUMENTS).items()
        for rank, (doc_id, _) in enumerate(group)
    )


def test_keeps_exactly_one_row_per_group(spark):
    expected = Counter(
        group[0] for group in reference_groups(DUPLICATE_HEAVY_DOCUMENTS).values()
    )
    assert (
        collect_tuple_counts(
            drop_exact_duplicates(make_documents_df(spark, DUPLICATE_HEAVY_DOCUMENTS))
        )
        == expected
    )


def test_supports_custom_text_normalization(spark):
    docs_df = make_documents_df(spark, [(3, "Ab"), (2, "aB"), (1, "a b"), (4, None)])
    result_df = find_exact_duplicates(docs_df, lower("text")).select(
        "doc_id", "keep_id"
    )
    assert sorted(collect_tuple_counts(result_df)) == [(1, 1), (2, 2), (3, 2), (4, 4)]


def test_exact_copies_query_matches_sql_reference(spark, medium_dir):
    expected = run_corpus_sql(medium_dir, queries_sql.EXACT_COPIES)
    assert_same_rows(queries.exact_copies(spark, medium_dir), expected)


def test_run_ids_increase_with_key_and_large_run_spans_partitions(spark):
    df = spark.range(600).selectExpr(
        "id", "if(id < 300, 400, id - int(id % 3 = 1)) AS key"
    )
    sorted_df = df.repartitionByRange(9, "key", "id").sortWithinPartitions("key", "id")
    key_partitions_df = sorted_df.select("key", spark_partition_id())
    assert sum(key == 400 for key, _ in collect_tuple_counts(key_partitions_df)) > 3

    rows = collect_rows(
        mark_runs(sorted_df, ["key"], ["id", "key"], discard_unique=True)
    )
    assert {(row["key"], row["head"], row["run_size"]) for row in rows} == {
        (400, 0, 300),
        *((key, key, 2) for key in range(300, 600, 3)),
    }
    assert all(row["is_head"] == (row["id"] == row["head"]) for row in rows)
    run_ids = [
        run_id for _, run_id in sorted({(row["key"], row["run"]) for row in rows})
    ]
    assert run_ids == sorted(set(run_ids))
    assert len(run_ids) == 101
