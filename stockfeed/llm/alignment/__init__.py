"""Align the tokens produced by two tokenizers, A and B, for the same texts.

Both token sequences are split into *groups* at the byte offsets where they share a token boundary.
A group's *link* is its last A token paired with its last B token, which end at the same offset.
Link counts over a corpus identify the best-matching A token for each B token, as needed for
cross-tokenizer distillation or embedding transfer.

``pieces`` wraps the SentencePiece tokenizer, ``groups`` aligns batches of text, and ``links``
contains the Spark jobs.
"""

from stockfeed.llm.alignment.groups import TokenizerPair
from stockfeed.llm.alignment.links import align_tokens, count_links, groups_as_lists
from stockfeed.llm.alignment.pieces import PieceVocabulary

__all__ = [
    "PieceVocabulary",
    "TokenizerPair",
    "align_tokens",
    "count_links",
    "groups_as_lists",
]
