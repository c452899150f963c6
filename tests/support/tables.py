"""Write small input tables and compare results as multisets of rows."""

import os
import time
import uuid
from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from stockfeed.sources.tables import SCHEMAS

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "binary": pa.binary(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(12,2)": pa.decimal128(12, 2),
}
# Columns delivered by the stock system but not used by any job.
_UNDECLARED_COLUMNS = {"product_copy": {"notes": "string"}}


def write_tables(folder: Path, **tables: Sequence[Mapping]) -> str:
    """Write all input tables. Omitted tables are empty and missing fields are null."""
    for table_name in SCHEMAS:
        land_file(folder, table_name, tables.get(table_name, []))
    return str(folder)


def land_file(
    folder: Path | str, table_name: str, rows: Sequence[Mapping], days_old: int = 0
) -> None:
    """Add a Parquet file to a table, backdated by ``days_old`` to simulate a move or restore."""
    column_types = SCHEMAS[table_name] | _UNDECLARED_COLUMNS.get(table_name, {})
    schema = pa.schema(
        [
            (column, _ARROW_TYPES[data_type])
            for column, data_type in column_types.items()
        ]
    )
    table_dir = Path(folder, f"{table_name}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    temp_path = table_dir / f".{uuid.uuid4().hex}"
    pq.write_table(pa.Table.from_pylist(list(rows), schema), temp_path)
    backdate(temp_path, days_old)
    temp_path.rename(table_dir / f"{temp_path.name[1:]}.parquet")


def backdate(path: Path, days: int) -> None:
    timestamp = time.time() - days * 86_400
    os.utime(path, (timestamp, timestamp))


def read_table_rows(folder: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{folder}/{table_name}.parquet").to_pylist()


def read_parquet_rows(path: Path | str) -> list[dict]:
    return pq.read_table(path).to_pylist()


def run_sql(folder: str, statement: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table_name in SCHEMAS:
            connection.register(
                table_name, pq.read_table(f"{folder}/{table_name}.parquet")
            )
        return connection.sql(statement).to_arrow_table()


def collect_rows(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_tuple_counts(df: DataFrame) -> Counter:
    return Counter(tuple(row.values()) for row in collect_rows(df))


def to_multiset(rows: Iterable[Mapping]) -> Counter:
    return Counter(_to_hashable(row) for row in rows)


def assert_same_rows(df: DataFrame, expected_rows: Iterable[Mapping]) -> None:
    actual = to_multiset(collect_rows(df))
    expected = to_multiset(expected_rows)
    assert (list(actual - expected)[:3], list(expected - actual)[:3]) == ([], [])


def assert_matches_sql(df: DataFrame, folder: str, statement: str) -> None:
    expected = run_sql(folder, statement)
    expected_schema = from_arrow_schema(expected.schema, prefer_timestamp_ntz=True)
    assert sorted(df.dtypes) == sorted(
        (f.name, f.dataType.simpleString()) for f in expected_schema
    )
    assert_same_rows(df, expected.to_pylist())


def _to_hashable(value: object) -> object:
    if isinstance(value, Mapping):
        return tuple(sorted((key, _to_hashable(item)) for key, item in value.items()))
    if isinstance(value, list):
        return tuple(map(_to_hashable, value))
    return round(value, 10) if isinstance(value, float) else value
