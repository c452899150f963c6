import pytest
from pyspark.sql import DataFrame, SparkSession

from stockfeed.llm.alignment import PieceVocabulary, TokenizerPair
from stockfeed.llm.queries import PIECES_FILE, RANKS_FILE, TOKENIZER_FILE
from stockfeed.llm.vocabulary import Vocabulary, get_tokenizer_path
from tests.llm.corpora import EDGE_CASE_DOCUMENTS, make_documents_df


@pytest.fixture(scope="session")
def odd_docs(spark: SparkSession) -> DataFrame:
    return make_documents_df(spark, EDGE_CASE_DOCUMENTS)


@pytest.fixture(scope="session")
def ranked_vocabulary() -> Vocabulary:
    return Vocabulary.from_ranks(get_tokenizer_path(RANKS_FILE))


@pytest.fixture(scope="session")
def saved_vocabulary() -> Vocabulary:
    return Vocabulary.from_json(get_tokenizer_path(TOKENIZER_FILE))


@pytest.fixture(scope="session")
def tokenizer_pair(saved_vocabulary: Vocabulary) -> TokenizerPair:
    return TokenizerPair(
        saved_vocabulary, PieceVocabulary.from_file(get_tokenizer_path(PIECES_FILE))
    )
