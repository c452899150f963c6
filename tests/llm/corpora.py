"""Small test corpora and shared helpers. All text is synthetic."""

import random
from collections.abc import Iterable

import duckdb
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

Document = tuple[int | None, str | None]


def generate_text(seed: int, num_words: int) -> str:
    """Generate random pseudo-words, deterministic for a given seed."""
    rng = random.Random(seed)
    syllables = [
        "ka",
        "lo",
        "mi",
        "ne",
        "ru",
        "sta",
        "té",
        "ßo",
        "vi",
        "da",
        "pe",
        "gu",
    ]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


LONG_TEXT = generate_text(0, 30_000)
# Exceeds the slice size in both bytes and words.
HUGE_TEXT = " ".join([LONG_TEXT] * 18)

EDGE_CASE_DOCUMENTS: list[Document] = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\x0b\x0c"),
    (4, "One"),
    (5, "oNE"),
    (6, "O n e\n"),
    (7, "O\tn\te "),
    (8, "It's 12,345.6 o'clock!?  We'll\n\n\nsee \u00a0 \u3000\nÄÖü\x1c\x00 x\n!"),
    (9, "日本語のテキスト 🙂👩‍👩‍👧 e\u0301 \ufffd İ"),
    (10, "a <|endoftext|><|endoftext|>  b <|endoftext"),
    (11, "x" * 20_000),
    (12, "of " * 500),
    (13, LONG_TEXT),
    (14, f"{generate_text(1, 40)} {LONG_TEXT[1000:3000]} {generate_text(2, 40)}"),
    (15, LONG_TEXT.replace(" ", "  ", 3) + " end"),
    (-(2**63), generate_text(3, 60)),
    (2**63 - 1, generate_text(3, 60)),
    (20, generate_text(4, 60)),
    (20, generate_text(4, 60)),
    (20, generate_text(5, 60)),
    (21, generate_text(5, 60)),
    (None, generate_text(5, 60)),
    (None, generate_text(6, 60)),
    (None, None),
]

# The operators' output and intermediate column names, plus edge cases such as names needing quotes.
CLASHING_COLUMNS = (
    "a.b address alignment anchor bytes content copies copy count fingerprint groups host "
    "kept_bytes language length n_tokens place _place position rate row ROW_KEY score secrets "
    "signature size source_key spans start token_ids tokens toxic toxicity word _range _salt x`y"
).split()


def make_documents_df(
    spark: SparkSession, rows: Iterable[Document], partitions: int = 3
) -> DataFrame:
    schema = pa.schema({"doc_id": pa.int64(), "text": pa.string()})
    records = [{"doc_id": doc_id, "text": text} for doc_id, text in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, schema)).repartition(
        partitions
    )


def make_small_table(spark: SparkSession) -> DataFrame:
    """Build a full-schema documents table with nulls in every column and duplicate texts and rows."""
    rows = [
        (1, None),
        (2, ""),
        (3, generate_text(1, 30)),
        (4, generate_text(1, 30)),
        *[(5, "twice")] * 2,
    ]
    return make_documents_df(
        spark, [*rows, (None, "no id"), (None, None)], partitions=1
    ).selectExpr(
        "*",
        "CASE doc_id % 3 WHEN 0 THEN 'de' WHEN 2 THEN 'en' END AS lang",
        "if(doc_id > 2, 'web', NULL) AS source",
        "bigint(length(text)) AS n_chars",
    )


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add each column in ``CLASHING_COLUMNS``, using its name as its value."""
    return df.select("*", *(lit(name).alias(name) for name in CLASHING_COLUMNS))


def spark_hash(*values: bytes | str | int | None) -> int:
    """Compute Spark's ``xxhash64``, unsigned. Integers hash as BIGINT; pass an INT as four bytes."""
    hashed = 42
    for value in values:
        if isinstance(value, int):
            value = (value % 2**64).to_bytes(8, "little")
        elif isinstance(value, str):
            value = value.encode()
        hashed = hashed if value is None else xxhash.xxh64_intdigest(value, hashed)
    return hashed


def id_sort_key(doc_id: int | None) -> tuple[bool, int]:
    return doc_id is None, doc_id or 0


def run_corpus_sql(data_dir: str, query: str) -> list[dict]:
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/documents.parquet").create_view(
            "documents"
        )
        return connection.sql(query).to_arrow_table().to_pylist()
