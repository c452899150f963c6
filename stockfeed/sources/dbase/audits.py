"""Data quality audits for dBASE files that report every problem instead of failing fast."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from stockfeed.functions import cells
from stockfeed.functions.cells import DEFAULT_ENCODING
from stockfeed.operators.evaluation import with_columns_evaluated_once
from stockfeed.sources.dbase.layout import DELETED_FLAG, live_records, with_records


def unreadable_files(slices: DataFrame) -> DataFrame:
    """Return the files that yield no records due to an invalid header, each with its ``problem``."""
    invalid_headers = slices.where("start = 0 AND problem IS NOT NULL")
    return invalid_headers.select("file_id", "source_table", "size", "problem")


def file_audit(slices: DataFrame) -> DataFrame:
    """Report whether each file is readable and matches its declared record count."""
    slice_counts = with_records(slices).selectExpr(
        "file_id",
        "source_table",
        """CASE
            WHEN problem IS NOT NULL THEN 'unreadable'
            WHEN capacity < declared THEN 'truncated'
            WHEN capacity > declared THEN 'surplus'
            ELSE 'ok'
        END AS status""",
        "if(problem IS NULL, declared, NULL) AS declared",
        f"array_size(filter(records, r -> NOT startswith(r, '{DELETED_FLAG}'))) AS live",
        f"array_size(filter(records, r -> startswith(r, '{DELETED_FLAG}'))) AS deleted",
    )
    return slice_counts.groupBy("file_id", "source_table", "status", "declared").agg(
        F.sum("live").alias("live"), F.sum("deleted").alias("deleted")
    )


def schema_drift(slices: DataFrame) -> DataFrame:
    """Return each table's field descriptors, with counts of readable files that have or lack them."""
    valid_headers = slices.where("start = 0 AND problem IS NULL")
    # Count each file once per distinct descriptor, once per distinct name, and once for the total.
    grouping_keys = valid_headers.selectExpr(
        "source_table",
        """inline(array_distinct(concat(
            transform(fields, f -> named_struct(
                'field_name', f.name, 'field_type', f.kind, 'width', f.width, 'decimals', f.decimals
            )),
            transform(fields, f -> named_struct(
                'field_name', f.name, 'field_type', NULL, 'width', NULL, 'decimals', NULL
            )),
            array(NULL)
        )))""",
    )
    file_counts = grouping_keys.groupBy(*grouping_keys.columns).agg(
        count("*").alias("files")
    )
    return file_counts.selectExpr(
        "*",
        "max(files) OVER (PARTITION BY source_table) AS table_files",
        "table_files - max(files) OVER (PARTITION BY source_table, field_name) AS files_lacking",
    ).where("field_type IS NOT NULL")


def bad_cells(slices: DataFrame, encoding: str = DEFAULT_ENCODING) -> DataFrame:
    """Return the non-blank numeric and date cells that fail to parse, ignoring deleted records."""
    layouts = with_columns_evaluated_once(
        slices, checked="filter(fields, f -> f.kind IN ('N', 'D'))"
    )
    is_invalid = f"if(kind = 'N', NOT {cells.is_number('cell')}, {cells.as_date('cell')} IS NULL)"
    return (
        live_records(layouts, "source_table", "checked")
        .selectExpr("*", "inline_outer(checked)")
        .withColumn("cell", expr("trim(substring(record, position, width))"))
        .where(f"cell != '' AND {is_invalid}")
        .selectExpr(
            "file_id",
            "source_table",
            "record_no",
            "field_no",
            "name AS field_name",
            f"{cells.decoded('cell', encoding)} AS raw_text",
        )
    )
