"""Queries that run each operator on a corpus directory and return per-document results."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    length,
    sha2,
    size,
    transform,
)

from stockfeed.llm import bpe
from stockfeed.llm.alignment import PieceVocabulary, TokenizerPair, align_tokens
from stockfeed.llm.corpus import is_held_out, read_corpus, raw_text_bytes
from stockfeed.llm.exact_dedup import find_exact_duplicates
from stockfeed.llm.language_id import identify_languages, fit_language_model
from stockfeed.llm.mixing import mix_sources, source_rates
from stockfeed.llm.secret_scan import SIGNATURES, find_secrets
from stockfeed.llm.simhash import find_near_duplicates
from stockfeed.llm.suffix_dedup import remove_repeats
from stockfeed.llm.token_counts import count_tokens
from stockfeed.llm.toxicity import learn_toxicity, score_toxicity
from stockfeed.llm.url_filter import Rule, classify_urls, create_rules_df
from stockfeed.llm.vocabulary import Vocabulary, get_tokenizer_path

RANKS_FILE = "byte_bpe_50k.tiktoken"
TOKENIZER_FILE = "byte_bpe_50k.json"
PIECES_FILE = "piece_bpe_32k.model"
TOKEN_LIMIT = 512

# Relative target weight of each source in the mix. Unlisted sources default to 1.
SOURCE_WEIGHTS = {"src0": 4.0, "src1": 3.0, "src2": 2.0, "src3": 0.5}

URL_RULES = (
    Rule("allow", "org", "/"),
    Rule("block", "example.org", "/es/"),
    Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"),
    Rule("block", "com", "/de/"),
)


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each text, returning hashes of its token ids, bytes and offsets."""
    vocabulary = Vocabulary.from_ranks(get_tokenizer_path(RANKS_FILE, tokenizer_dir))
    encoded = bpe.encode(read_corpus(spark, data_dir), vocabulary).selectExpr(
        "doc_id", "token_ids", "xxhash64(token_starts, token_ends) AS offsets"
    )
    return bpe.decode(encoded, vocabulary).selectExpr(
        "doc_id",
        "bigint(size(token_ids)) AS n_tokens",
        "sha2(concat_ws(' ', CAST(token_ids AS array<string>)), 256) AS ids_sha256",
        "sha2(decoded_bytes, 256) AS decoded_sha256",
        "lower(lpad(hex(offsets), 16, '0')) AS offsets_xxh64",
    )


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count the bytes and tokens in each text, and flag texts over ``TOKEN_LIMIT`` tokens."""
    vocabulary = Vocabulary.from_json(get_tokenizer_path(TOKENIZER_FILE, tokenizer_dir))
    return count_tokens(read_corpus(spark, data_dir), vocabulary).select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (col("n_tokens") > TOKEN_LIMIT).alias("over_limit"),
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest id in its near-duplicate cluster."""
    return find_near_duplicates(read_corpus(spark, data_dir)).selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )


def source_mix(
    spark: SparkSession,
    data_dir: str,
    weights: Mapping[str | None, float] = SOURCE_WEIGHTS,
) -> DataFrame:
    """Resample the corpus into a shuffled mix of the same size, weighted by source."""
    docs = read_corpus(spark, data_dir)
    return mix_sources(docs, source_rates(docs, weights, others=1))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages found in earlier documents, and summarize the removed and remaining bytes."""
    n_bytes = length(raw_text_bytes()).cast("long")
    return remove_repeats(read_corpus(spark, data_dir)).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - length("kept_bytes")).alias("n_removed"),
        size("removed_spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page based on ``URL_RULES``, its redirects and its canonical links."""
    return classify_urls(
        read_corpus(spark, data_dir, "pages"), create_rules_df(spark, URL_RULES)
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents that are identical apart from whitespace, and pick one per group to keep."""
    return find_exact_duplicates(read_corpus(spark, data_dir))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a toxicity model on the training split and score every document."""
    docs = read_corpus(spark, data_dir)
    model = learn_toxicity(
        docs.where(~is_held_out()), read_corpus(spark, data_dir, "labels")
    )
    return score_toxicity(docs, model).select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a language classifier on the training split and predict every document's language."""
    docs = read_corpus(spark, data_dir)
    model = fit_language_model(docs.where(~is_held_out()))
    return identify_languages(docs, model, keep=["doc_id"]).select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score"
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the secret spans in each text, with counts and a hash of the signature matches."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    def format_spans(secrets: Column) -> Column:
        spans = transform(
            secrets, lambda x: concat_ws(":", x["kind"], x["start"], x["end"])
        )
        return array_join(spans, ",")

    signature_kinds = [signature.kind for signature in SIGNATURES]
    return find_secrets(read_corpus(spark, data_dir)).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in signature_kinds
        ),
        sha2(format_spans(filter_by_kind(*signature_kinds)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def tokenizer_alignment(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Align each text's byte-level and SentencePiece tokens, and score the alignment."""
    tokenizers = TokenizerPair(
        Vocabulary.from_json(get_tokenizer_path(TOKENIZER_FILE, tokenizer_dir)),
        PieceVocabulary.from_file(get_tokenizer_path(PIECES_FILE, tokenizer_dir)),
    )
    aligned = align_tokens(
        read_corpus(spark, data_dir).select("doc_id", "text"), tokenizers
    )
    digest_expr = "if(groups = '', '', sha2(groups, 256)) AS groups_sha256"
    return aligned.selectExpr("* EXCEPT (text, groups)", digest_expr)
