"""Reconcile this feed with the legacy job's output in a parallel run before cutover."""

import json
from dataclasses import dataclass

from pyspark.sql import DataFrame

from stockfeed.config import DEFAULT_CONFIG, FeedConfig
from stockfeed.operators import feed
from stockfeed.operators.feed_comparison import (
    find_mismatched_rows,
    count_row_occurrences,
    compute_sku_differences,
    find_mismatch_candidates,
)
from stockfeed.sinks.tables import publish_table, quarantine
from stockfeed.sources.feed_files import (
    read_legacy_lines,
    parse_legacy_rows,
    get_malformed_lines,
)
from stockfeed.sources.tables import Tables
from stockfeed.storage.files import FileSystem
from stockfeed.storage.publishing import staged_replace
from stockfeed.storage.workspace import materialize, resolve_output_folder


@dataclass(frozen=True)
class CutoverResult:
    """Per-SKU ``differences``, with counts of differing SKUs and malformed legacy lines."""

    differences: DataFrame
    differing_skus: int
    quarantined_lines: int

    @property
    def passed(self) -> bool:
        return not (self.differing_skus or self.quarantined_lines)


def check_cutover(
    tables: Tables,
    legacy_dir: str,
    output_dir: str | None = None,
    config: FeedConfig = DEFAULT_CONFIG,
) -> CutoverResult:
    """Compare the feed built from ``tables`` with the legacy job's files, regardless of chunking.

    Does not modify the published feed or the stored style list. Writes under ``output_dir``::

        reports/cutover/verdict.json   pass/fail status, differing SKU and quarantined line counts
        reports/cutover/skus/          SKUs with mismatched rows, and the columns that differ
        reports/cutover/rows/          rows whose occurrence counts differ between the two feeds
        quarantine/old_feed_lines/     malformed lines (neither header nor row), with source file
    """
    spark = tables.spark
    output_dir = resolve_output_folder(spark, output_dir)
    reports_dir = f"{output_dir}/reports/cutover"
    legacy_lines = read_legacy_lines(spark, legacy_dir)
    families = feed.build_feed_families(
        feed.preview_registration(tables, config), config
    )
    row_counts = count_row_occurrences(
        parse_legacy_rows(legacy_lines), feed.feed_rows(families, config)
    )
    mismatch_candidates = materialize(find_mismatch_candidates(row_counts))

    malformed = quarantine(
        get_malformed_lines(legacy_lines), output_dir, "old_feed_lines"
    )
    publish_table(find_mismatched_rows(mismatch_candidates), f"{reports_dir}/rows")
    differences = publish_table(
        compute_sku_differences(mismatch_candidates), f"{reports_dir}/skus"
    )
    metrics = {
        "differing_skus": differences.count(),
        "quarantined_lines": malformed.count(),
    }
    result = CutoverResult(differences, **metrics)
    with staged_replace(spark, f"{reports_dir}/verdict.json") as path:
        FileSystem(spark, path).write_text(
            path, json.dumps({"passed": result.passed} | metrics)
        )
    return result
