"""Tokenize a batch of texts and match their distinct words against terms.

A *term* is a lower-case word, such as ``idiot``, or a stem, such as ``idio*``.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from stockfeed.llm.batches import list_array, sizes_to_offsets, lookup_indices

STEM_LENGTHS = (4, 5, 6, 7)


class TokenizedTexts:
    """A tokenized batch. Words are deduplicated per text, so repetition adds no weight."""

    def __init__(self, texts: pa.Array) -> None:
        self.texts = texts
        words, text_indices = _tokenize(texts.cast(pa.string()))
        self._owners, self._words, _ = _count_distinct_pairs(
            text_indices, words.indices.to_numpy()
        )
        forms = [
            words.dictionary,
            *(_extract_stems(words.dictionary, length) for length in STEM_LENGTHS),
        ]
        terms = pa.concat_arrays(forms).dictionary_encode()
        self.terms = terms.dictionary
        self._terms_by_word = (
            terms.indices.fill_null(-1).to_numpy().reshape(len(forms), -1)
        )

    def counts(self) -> np.ndarray:
        """Count the distinct words in each text."""
        return np.bincount(self._owners, minlength=len(self.texts))

    def hits(self, lexicon: pa.Array) -> np.ndarray:
        """Count the distinct words in each text that match a term in ``lexicon``."""
        is_match = (self._places_in(lexicon) >= 0).any(axis=0)
        return np.bincount(
            self._owners[is_match[self._words]], minlength=len(self.texts)
        )

    def matching(self, lexicon: pa.Array) -> pa.Array:
        """Return each text's distinct words that match a term in ``lexicon``, joined by spaces."""
        is_match = (self._places_in(lexicon) >= 0).any(axis=0)[self._words]
        words = self.terms.take(self._terms_by_word[0, self._words[is_match]])
        counts = np.bincount(self._owners[is_match], minlength=len(self.texts))
        return pc.binary_join(list_array(words, sizes_to_offsets(counts)), " ")

    def occurrences(
        self, lexicon: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the text index, ``lexicon`` index and matching word count of each text-term match."""
        term_indices = self._places_in(lexicon)
        is_match = (term_indices >= 0).any(axis=0)[self._words]
        matched_terms = term_indices[:, self._words[is_match]]
        text_indices = np.broadcast_to(self._owners[is_match], matched_terms.shape)
        return _count_distinct_pairs(
            text_indices[matched_terms >= 0], matched_terms[matched_terms >= 0]
        )

    def _places_in(self, lexicon: pa.Array) -> np.ndarray:
        """Return a (form, word) matrix of indices into ``lexicon``, with -1 for no match."""
        return np.append(lookup_indices(self.terms, lexicon), -1)[self._terms_by_word]


def _tokenize(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Return all runs of letters, lower-cased, and the index of each one's source text."""
    # Split on whitespace first, which is fast, so the slow regex only runs on distinct tokens.
    token_lists = pc.ascii_split_whitespace(texts)
    tokens = token_lists.flatten().dictionary_encode()
    parts = pc.split_pattern_regex(pc.utf8_lower(tokens.dictionary), r"[^\pL\pM]+")
    words = pa.ListArray.from_arrays(parts.offsets, parts.values.dictionary_encode())
    ordered_words = words.take(tokens.indices)
    text_indices = token_lists.value_parent_indices().take(
        ordered_words.value_parent_indices()
    )
    return ordered_words.values, text_indices.to_numpy()


def _extract_stems(words: pa.Array, length: int) -> pa.Array:
    """Return each word's first ``length`` characters plus ``*``, or null if it is too short."""
    stems = pc.binary_join_element_wise(
        pc.utf8_slice_codeunits(words, 0, length), "*", ""
    )
    return pc.if_else(pc.less(pc.utf8_length(words), length), None, stems)


def _count_distinct_pairs(
    first: np.ndarray, second: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return both elements of each distinct pair and its count, as parallel arrays."""
    pairs, counts = np.unique(first.astype(np.int64) << 32 | second, return_counts=True)
    return pairs >> 32, pairs & 0xFFFFFFFF, counts
