"""A byte-level BPE vocabulary backed by the tokenizers library."""

import base64
import math
import os
from collections.abc import Mapping
from functools import cached_property
from itertools import chain, count, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer, models, pre_tokenizers

from stockfeed.llm.batches import flat_bytes, list_array, sizes_to_offsets

_PIECES_PER_CALL = 2000


def _build_byte_characters() -> str:
    """Map visible Latin-1 bytes to themselves and the rest to code points starting at U+0100."""
    fallback_code_points = count(0x100)
    visible_bytes = {
        byte for byte in range(256) if chr(byte).isprintable() and byte != ord(" ")
    }
    return "".join(
        chr(byte if byte in visible_bytes else next(fallback_code_points))
        for byte in range(256)
    )


# The library's models operate on characters, so each byte is mapped to one character.
BYTE_CHARACTERS = _build_byte_characters()
_CHARACTER_TO_BYTE = {character: byte for byte, character in enumerate(BYTE_CHARACTERS)}


def get_tokenizer_path(filename: str, directory: str | None = None) -> Path:
    """Return the path of ``filename`` in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return Path(directory or os.environ["TOKENIZER_DIR"], filename)


class Vocabulary:
    """A tokenizer loaded on the driver and broadcast, so executors need no access to its file."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        pre_tokenizer = tokenizer.pre_tokenizer
        added_tokens = tokenizer.get_added_tokens_decoder()
        if (
            not isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
            or not pre_tokenizer.use_regex
            or pre_tokenizer.add_prefix_space
            or tokenizer.normalizer is not None
            or None in map(tokenizer.token_to_id, BYTE_CHARACTERS)
            or any(
                token.lstrip or token.rstrip or token.single_word
                for token in added_tokens.values()
            )
        ):
            raise ValueError(
                "the tokenizer must be byte-level, and leave its input as it is"
            )
        tokenizer.no_padding()
        tokenizer.no_truncation()
        self.tokenizer = tokenizer
        self.special_strings = {
            token_id: token.content for token_id, token in added_tokens.items()
        }

    @classmethod
    def from_json(cls, path: str | Path) -> "Vocabulary":
        """Load a file saved by the tokenizers library."""
        return cls(Tokenizer.from_file(str(path)))

    @classmethod
    def from_ranks(cls, path: str | Path) -> "Vocabulary":
        """Load a tiktoken file, in which each line holds a Base64-encoded token and its rank."""
        lines = map(bytes.split, filter(None, Path(path).read_bytes().splitlines()))
        ranks = {
            _bytes_to_characters(base64.b64decode(token)): int(rank)
            for token, rank in lines
        }
        splits = (
            _find_last_merge(token, ranks) for token in sorted(ranks, key=ranks.get)
        )
        merges = [tuple(parts) for parts in splits if len(parts) == 2]
        tokenizer = Tokenizer(models.BPE(ranks, merges, ignore_merges=True))
        tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
        return cls(tokenizer)

    @cached_property
    def token_bytes(self) -> pa.Array:
        """The raw bytes of each token id, from the inverse byte mapping; null for unused ids."""
        bytes_by_id = {
            token_id: bytes(map(_CHARACTER_TO_BYTE.__getitem__, token))
            for token, token_id in self.tokenizer.get_vocab().items()
            if token_id not in self.special_strings
        }
        bytes_by_id |= {
            token_id: text.encode() for token_id, text in self.special_strings.items()
        }
        return pa.array(map(bytes_by_id.get, range(max(bytes_by_id) + 1)), pa.binary())

    @cached_property
    def token_sizes(self) -> np.ndarray:
        """The byte length of each token, indexed by id."""
        return np.diff(flat_bytes(self.token_bytes)[1])

    def encode_pieces(self, pieces: pa.Array) -> pa.ListArray:
        """Encode each piece independently to token ids, treating special tokens as plain text."""
        self.tokenizer.encode_special_tokens = True
        words = pieces.cast(pa.string()).to_numpy(zero_copy_only=False).tolist()
        batches = (
            words[i : i + _PIECES_PER_CALL]
            for i in range(0, len(words), _PIECES_PER_CALL)
        )
        encodings = (
            self.tokenizer.encode(batch, is_pretokenized=True, add_special_tokens=False)
            for batch in batches
        )
        ids = np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), np.int32
        )
        token_offsets = sizes_to_offsets(self.token_sizes[ids])
        return list_array(ids, np.searchsorted(token_offsets, flat_bytes(pieces)[1]))


def _bytes_to_characters(token: bytes) -> str:
    return "".join(map(BYTE_CHARACTERS.__getitem__, token))


def _find_last_merge(token: str, ranks: Mapping[str, int]) -> list[str]:
    """Merge a token's bytes by rank until two parts are left, or until no merge applies.

    A token's bytes merge in the same order wherever it is produced, so the final two parts are the
    only pair that can form it.
    """
    parts = list(token)
    while len(parts) > 2:
        pair_ranks = [
            ranks.get(left + right, math.inf) for left, right in pairwise(parts)
        ]
        if (min_rank := min(pair_ranks)) == math.inf:
            break
        index = pair_ranks.index(min_rank)
        parts[index : index + 2] = [parts[index] + parts[index + 1]]
    return parts
