"""Turn raw documents into shuffled, tokenized training data.

    spark-submit --conf spark.checkpoint.dir=<shared folder> corpus_pipeline.py <tables> <output>

The pipeline filters out toxic documents, removes exact and near duplicates, resamples to the target
source weights and tokenizes the result. Each stage's output is materialized before the next stage
reads it, so losing an executor recomputes at most part of one stage.

Every stage processes texts without truncation, passes extra columns through regardless of their
names, and returns an empty DataFrame for empty input.
"""

import argparse
import json
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import size

from stockfeed.llm import bpe
from stockfeed.llm.corpus import is_held_out, read_corpus
from stockfeed.llm.exact_dedup import drop_exact_duplicates
from stockfeed.llm.mixing import mix_sources, source_rates
from stockfeed.llm.queries import RANKS_FILE, SOURCE_WEIGHTS
from stockfeed.llm.simhash import drop_near_duplicates
from stockfeed.llm.toxicity import drop_toxic, learn_toxicity
from stockfeed.llm.vocabulary import Vocabulary, get_tokenizer_path
from stockfeed.session import build_session
from stockfeed.storage.files import FileSystem
from stockfeed.storage.workspace import materialize, get_shared_folder

Weights = Mapping[str | None, float]


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the documents and their labels, and drop those it flags.

    Null and empty texts are kept. Classification depends only on the full text, so duplicates get
    the same result.
    """
    model = learn_toxicity(
        docs.where(~is_held_out()), read_corpus(spark, sf_dir, "labels")
    )
    return drop_toxic(docs, model)


def remove_exact_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents that differ only in whitespace.

    Keeps the longest document, breaking ties by smallest id (nulls last). Identical rows collapse
    to one row, and all null, empty and blank texts count as duplicates of each other.
    """
    return drop_exact_duplicates(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per connected component of SimHash near duplicates.

    Keeps the document with the smallest id (nulls last). Identical rows collapse to one row, and
    all texts with no words count as duplicates of each other.
    """
    return drop_near_duplicates(docs)


def mix(
    spark: SparkSession, docs: DataFrame, sf_dir: str, weights: Weights = SOURCE_WEIGHTS
) -> DataFrame:
    """Resample sources to their target weights and shuffle. Unlisted sources have weight 1.

    Null is treated as its own source. Rows with null ids or texts are sampled like any other, and
    duplicate rows are sampled individually.
    """
    return mix_sources(docs, source_rates(docs, weights, others=1), places=False)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``token_ids`` and the token count, ``n_tokens``.

    All rows are kept; null or empty texts yield no tokens. Existing columns with those names are
    overwritten.
    """
    vocabulary = Vocabulary.from_ranks(get_tokenizer_path(RANKS_FILE))
    encoded = bpe.encode(docs, vocabulary, offsets=False)
    return encoded.withColumn("n_tokens", size("token_ids").cast("long")).drop("text")


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_duplicates),
    ("simhash_near_dedup", remove_near_duplicates),
    ("source_mixing", mix),
    ("bpe_encoding", tokenize),
]


def run(
    spark: SparkSession, sf_dir: str, weights: Weights = SOURCE_WEIGHTS
) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, which also contains ``labels``."""
    docs = read_corpus(spark, sf_dir)
    shared_dir = get_shared_folder(spark)
    *filter_stages, mix_stage, tokenize_stage = (stage for _, stage in STAGES)
    with FileSystem(spark, shared_dir).scratch(shared_dir) as scratch_dir:
        for stage in filter_stages:
            docs = materialize(stage(spark, docs, sf_dir), scratch_dir)
        mixed = materialize(mix_stage(spark, docs, sf_dir, weights))
    return tokenize_stage(spark, mixed, sf_dir)


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data_dir", help="the folder of the documents and their labels")
    parser.add_argument("output", help="a new folder for the encoded documents")
    parser.add_argument(
        "--weights", type=json.loads, default=SOURCE_WEIGHTS, help='{"web": 2.5}'
    )
    options = parser.parse_args()
    run(build_session(), options.data_dir, options.weights).write.parquet(
        options.output
    )


if __name__ == "__main__":
    main()
