"""Split the tokens of text batches into alignment groups.

Texts are first pretokenized at boundaries that both tokenizers are guaranteed to share. The pieces
are roughly word-sized and their groups do not depend on context, so a worker aligns each only once.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from stockfeed.llm.alignment.pieces import PieceVocabulary
from stockfeed.llm.batches import (
    list_array,
    sizes_to_offsets,
    lookup_distinct_indices,
    lookup_indices,
)
from stockfeed.llm.pretokens import pretokenize
from stockfeed.llm.vocabulary import Vocabulary

CACHE_BYTES = 48 << 20


class AlignedTexts(NamedTuple):
    """A batch of aligned texts, dictionary-encoded by piece.

    ``occurrences`` indexes the distinct ``pieces``, and ``offsets`` marks where each text starts in
    ``occurrences``. Each piece has token counts ``n_a`` and ``n_b``, its serialized ``groups``, and
    the ``a_ids`` and ``b_ids`` of its links.
    """

    pieces: pa.RecordBatch
    occurrences: np.ndarray
    offsets: np.ndarray

    def links(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the flattened A ids and B ids of all links, and the link count per piece."""
        a_ids, b_ids = (
            self.pieces[name].flatten().to_numpy() for name in ("a_ids", "b_ids")
        )
        return a_ids, b_ids, self.pieces["a_ids"].value_lengths().to_numpy()

    def sums(self, piece_values: np.ndarray) -> np.ndarray:
        """Sum a per-piece metric over the pieces of each text."""
        return np.diff(sizes_to_offsets(piece_values[self.occurrences])[self.offsets])

    def groups(self) -> pa.Array:
        groups_per_text = list_array(
            self.pieces["groups"].take(self.occurrences), self.offsets
        )
        return pc.binary_join(groups_per_text, ";")


class TokenizerPair:
    """A byte-level tokenizer ``a`` and a SentencePiece tokenizer ``b``, with an alignment cache.

    ``identity`` maps each A id to the B id with the same bytes, or -1 if there is none. The cache
    affects only performance, never results.
    """

    def __init__(
        self, a: Vocabulary, b: PieceVocabulary, cache_bytes: int = CACHE_BYTES
    ) -> None:
        self.a, self.b = a, b
        # Prefer regular tokens: B uses byte fallback only when it has no regular token for a byte.
        lookup_order = np.argsort(b.is_fallback, kind="stable")
        indices = lookup_indices(a.token_bytes, b.token_bytes.take(lookup_order))
        self.identity = np.where(
            (indices >= 0) & (a.token_sizes > 0), lookup_order[indices], -1
        )
        self._cache_bytes = cache_bytes
        self._cache = self._align_pieces(pa.array([b" "]))

    def align(self, texts: pa.Array) -> AlignedTexts:
        """Align space-prefixed texts. A text that does not round-trip through B has no pieces."""
        pieces, offsets = pretokenize(texts, uncut=self.b.joins)
        aligned = AlignedTexts(
            self._cached(pieces.dictionary), pieces.indices.to_numpy(), offsets
        )
        is_lossy = aligned.pieces["n_a"].to_numpy() == 0
        if not is_lossy.any():
            return aligned
        is_lossless = aligned.sums(is_lossy) == 0
        sizes = np.diff(offsets)
        valid_occurrences = aligned.occurrences[np.repeat(is_lossless, sizes)]
        return AlignedTexts(
            aligned.pieces, valid_occurrences, sizes_to_offsets(sizes * is_lossless)
        )

    def _cached(self, pieces: pa.Array) -> pa.RecordBatch:
        indices = lookup_distinct_indices(pieces, self._cache["piece"])
        if (misses := np.flatnonzero(indices < 0)).size:
            indices[misses] = len(self._cache) + np.arange(len(misses))
            self._cache = pa.concat_batches(
                [self._cache, self._align_pieces(pieces.take(misses))]
            )
        alignments = self._cache.take(indices)
        if self._cache.nbytes > self._cache_bytes:
            # Evict the newer half, since frequent pieces tend to be cached first.
            self._cache = self._cache[: len(self._cache) // 2]
        return alignments

    def _align_pieces(self, pieces: pa.Array) -> pa.RecordBatch:
        """Align pieces, emitting no tokens for any that B encodes lossily. A is always lossless."""
        b_lists = self.b.encode_pieces(pieces)
        b_counts = b_lists.value_lengths().to_numpy()
        decoded = list_array(
            self.b.token_bytes.take(b_lists.flatten()), sizes_to_offsets(b_counts)
        )
        is_lossless = pc.equal(pc.binary_join(decoded, b""), pieces).to_numpy(
            zero_copy_only=False
        )
        b_ids = b_lists.flatten().to_numpy()[np.repeat(is_lossless, b_counts)]
        a_lists = self.a.encode_pieces(pc.if_else(is_lossless, pieces, b""))
        a_ids = a_lists.flatten().to_numpy()

        a_offsets = sizes_to_offsets(self.a.token_sizes[a_ids])
        b_offsets = sizes_to_offsets(self.b.token_sizes[b_ids])
        a_splits = np.flatnonzero(np.isin(a_offsets, b_offsets, kind="table"))
        b_splits = np.flatnonzero(np.isin(b_offsets, a_offsets, kind="table"))
        groups = pc.binary_join_element_wise(
            _format_id_groups(a_ids, a_splits), _format_id_groups(b_ids, b_splits), "|"
        )
        piece_offsets = np.searchsorted(a_splits, a_lists.offsets.to_numpy())
        return pa.record_batch(
            {
                "piece": pieces,
                "n_a": a_lists.value_lengths(),
                "n_b": b_counts * is_lossless,
                "groups": pc.binary_join(list_array(groups, piece_offsets), ";"),
                "a_ids": list_array(a_ids[a_splits[1:] - 1], piece_offsets),
                "b_ids": list_array(b_ids[b_splits[1:] - 1], piece_offsets),
            }
        )


def _format_id_groups(ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pc.binary_join(list_array(pa.array(ids).cast(pa.string()), offsets), ",")
