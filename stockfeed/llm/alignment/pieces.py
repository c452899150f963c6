"""A SentencePiece vocabulary with byte fallback, backed by the sentencepiece library."""

from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from stockfeed.llm.batches import flat_bytes

_SPACE_MARK = "\N{LOWER ONE EIGHTH BLOCK}"
# The model prepends a space to every input. This sentinel never merges, so prefixing a piece with
# it keeps that space out of the piece's tokens.
_LEAD = "\x01"
# Fails to round-trip if the model normalizes text, strips whitespace or lacks byte fallback.
_PROBE = "  a  \N{FULLWIDTH LATIN CAPITAL LETTER A}\t\n\U0010fffd "


class PieceVocabulary:
    """A SentencePiece model, loaded on the driver and broadcast so executors don't need its file."""

    def __init__(self, processor: SentencePieceProcessor) -> None:
        self._processor = processor
        token_ids = range(processor.get_piece_size())
        self.is_fallback = np.array(
            [processor.is_byte(token_id) for token_id in token_ids]
        )
        self.token_bytes = pa.array(map(self._bytes_of, token_ids), pa.binary())
        self.token_sizes = np.diff(flat_bytes(self.token_bytes)[1])
        decoded = b"".join(
            self._bytes_of(token_id) or b"" for token_id in processor.encode(_PROBE)
        )
        if decoded != f" {_PROBE}".encode() or self.joins[ord(_LEAD)].any():
            raise ValueError(
                "the model must add a space, and otherwise keep every byte of a text"
            )

    @classmethod
    def from_file(cls, path: str | Path) -> "PieceVocabulary":
        return cls(SentencePieceProcessor(model_file=str(path)))

    @cached_property
    def joins(self) -> np.ndarray:
        """Boolean matrix of the byte pairs adjacent in any token. Other pairs are never merged."""
        data, offsets = flat_bytes(self.token_bytes)
        inner_positions = np.setdiff1d(np.arange(len(data)), offsets)
        can_merge = np.zeros((256, 256), bool)
        can_merge[data[inner_positions - 1], data[inner_positions]] = True
        return can_merge

    def encode_pieces(self, pieces: pa.Array) -> pa.ListArray:
        """Encode each piece of text to token ids independently, without adding a leading space."""
        prefixed = [
            _LEAD + piece
            for piece in pieces.cast(pa.string()).to_numpy(zero_copy_only=False)
        ]
        ids = pa.array(
            self._processor.encode(prefixed, num_threads=1), pa.list_(pa.int32())
        )
        return pc.list_slice(ids, len(self._processor.encode(_LEAD)))

    def _bytes_of(self, token_id: int) -> bytes | None:
        """Return a token's bytes, or None for control and unknown tokens."""
        piece = self._processor.id_to_piece(token_id)
        if self._processor.is_control(token_id) or self._processor.is_unknown(token_id):
            return None
        if self._processor.is_byte(token_id):
            return bytes.fromhex(piece.removeprefix("<0x").removesuffix(">"))
        return piece.replace(_SPACE_MARK, " ").encode()
