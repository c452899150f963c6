r"""Split batches of text at boundaries where the byte-level pre-tokenizer regex always splits.

The pattern is ``'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+``.
Matching it is the slowest part of tokenization, but most of its boundaries can be detected from two
or three bytes. Each resulting piece is nearly always one pre-token, and otherwise a few complete
pre-tokens that the tokenizer splits further. Either way, a piece yields the same tokens in isolation
as in context, so each distinct piece only needs to be encoded once.
"""

import string

import numpy as np
import pyarrow as pa

from stockfeed.llm.batches import binary_array, flat_bytes

# Non-ASCII code points with the Unicode White_Space property.
_MULTIBYTE_SPACES = (
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
)
_MULTIBYTE_SPACE_SUFFIXES = [
    int.from_bytes(chr(code).encode()[-2:]) for code in _MULTIBYTE_SPACES
]

_SYMBOL, _ALPHANUMERIC, _SPACE, _WIDE = range(4)
_BYTE_CLASSES = np.full(256, _SYMBOL, np.uint8)
_BYTE_CLASSES[list((string.ascii_letters + string.digits).encode())] = _ALPHANUMERIC
_BYTE_CLASSES[list(string.whitespace.encode())] = _SPACE
_BYTE_CLASSES[0x80:] = _WIDE


def pretokenize(
    texts: pa.Array, uncut: np.ndarray | None = None
) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Return the dictionary-encoded pieces of all texts in order, and each text's offset into them.

    ``uncut`` is an optional boolean lookup table of adjacent byte pairs that must not be split.
    """
    data, text_offsets = flat_bytes(texts)
    byte_classes = _BYTE_CLASSES.take(data)
    is_space = byte_classes == _SPACE
    is_boundary = np.zeros(len(data) + 1, bool)

    # A match never continues from non-whitespace into whitespace.
    space_starts = np.flatnonzero(is_space[1:] & ~is_space[:-1]) + 1
    preceding_bytes = (
        data[space_starts - 2].astype(np.uint16) << 8 | data[space_starts - 1]
    )
    space_starts = space_starts[~np.isin(preceding_bytes, _MULTIBYTE_SPACE_SUFFIXES)]
    is_boundary[space_starts] = True

    # Unlike a single space, a single line feed does not attach to the next pre-token.
    line_starts = (
        space_starts[(data[space_starts] == ord("\n")) & (space_starts + 1 < len(data))]
        + 1
    )
    is_boundary[line_starts[byte_classes[line_starts] <= _ALPHANUMERIC]] = True

    # A match never continues from a letter or digit into a symbol.
    is_boundary[1:-1] |= (byte_classes[1:] == _SYMBOL) & (
        byte_classes[:-1] == _ALPHANUMERIC
    )

    if uncut is not None:
        boundaries = np.flatnonzero(is_boundary)
        is_boundary[boundaries] = ~uncut[data[boundaries - 1], data[boundaries]]
    is_boundary[text_offsets] = True
    piece_offsets = np.flatnonzero(is_boundary)
    pieces = binary_array(data, piece_offsets).dictionary_encode()
    return pieces, np.searchsorted(piece_offsets, text_offsets)
