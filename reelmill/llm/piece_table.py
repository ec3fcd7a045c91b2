"""SentencePiece vocabulary table and vocabulary-based pre-tokenization."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece

from reelmill.llm.batches import binary_array, bytes_of, take_rows
from reelmill.llm.pretokens import PreTokens

SPACE_MARK = "▁"

_COST_PER_NAT = 2**20
# Log-probability penalty for an out-of-vocabulary character, relative to the rarest piece.
_UNKNOWN_NATS = 10


@dataclass(frozen=True)
class PieceTable:
    """Vocabulary of a byte-fallback model whose only normalisation is adding a leading space.

    Attributes:
        pieces: The id and score of each regular piece, with space markers replaced by spaces.
        first_byte_id: The id of byte 0. The other 255 byte ids follow consecutively.
        merges: True if scores are BPE merge priorities, False for unigram log probabilities.
    """

    pieces: dict[str, tuple[int, float]]
    first_byte_id: int
    merges: bool

    @classmethod
    def from_model(cls, path: str) -> PieceTable:
        """Load the vocabulary from a ``.model`` file."""
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        probe = " Å  ﬁ\t２ "
        unchanged = model.normalize(probe) == f" {probe}".replace(" ", SPACE_MARK)
        if not (unchanged and model.is_byte(model.piece_to_id("<0x00>"))):
            raise ValueError(
                "Only models with byte fallback and no normalisation are supported"
            )
        special_checks = (
            model.is_byte,
            model.is_control,
            model.is_unknown,
            model.is_unused,
        )
        pieces = {
            model.id_to_piece(i).replace(SPACE_MARK, " "): (i, model.get_score(i))
            for i in range(len(model))
            if not any(check(i) for check in special_checks)
        }
        is_bpe = all(score.is_integer() for _, score in pieces.values())
        return cls(pieces, model.piece_to_id("<0x00>"), merges=is_bpe)

    @cached_property
    def longest(self) -> int:
        """The number of characters in the longest piece."""
        return max(map(len, self.pieces))

    @cached_property
    def costs(self) -> dict[str, int]:
        """The integer cost of each piece: its BPE merge rank or scaled negative log probability."""
        scores = np.array([score for _, score in self.pieces.values()])
        if self.merges:
            is_merged = [len(piece) > 1 for piece in self.pieces]
            costs = (np.unique(-scores, return_inverse=True)[1] + 1) * is_merged
        else:
            costs = np.rint(-scores * _COST_PER_NAT).astype(np.int64).clip(0)
        return dict(zip(self.pieces, costs.tolist()))

    @cached_property
    def unknown_cost(self) -> int:
        """The cost of an out-of-vocabulary character."""
        return (
            0
            if self.merges
            else max(self.costs.values()) + _UNKNOWN_NATS * _COST_PER_NAT
        )

    def split(self, texts: pa.Array) -> PreTokens:
        """Pre-tokenize texts by splitting between bytes that are never adjacent in any piece."""
        data, bounds = bytes_of(pc.replace_substring(texts, SPACE_MARK, " "))
        non_empty = np.diff(bounds) > 0
        data = np.insert(data, bounds[:-1][non_empty], ord(" "))
        bounds = bounds + np.append(0, np.cumsum(non_empty))
        byte_pairs = np.ndarray(max(len(data) - 1, 0), "<u2", data, strides=(1,))
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = self._separable.take(byte_pairs)
        return PreTokens.cut(data, bounds, is_boundary)

    def spell(self, ids: np.ndarray, bounds: np.ndarray) -> pa.Array:
        """Decode lists of ids to bytes, skipping ids that are neither a piece nor a byte."""
        piece_bytes, piece_bounds = self._spellings
        data, ends = take_rows(
            piece_bytes, piece_bounds, ids.clip(-1, len(piece_bounds) - 3) + 1
        )
        return pc.replace_substring_regex(binary_array(data, ends[bounds]), "^ ", "")

    @cached_property
    def _separable(self) -> np.ndarray:
        """Whether a word may start at a byte, indexed by ``256 * byte + prev_byte``."""
        separable = np.ones((256, 256), bool)
        separable[0x80:0xC0] = False
        for piece in map(str.encode, self.pieces):
            for prev_byte, byte in zip(piece, piece[1:]):
                separable[byte, prev_byte] = False
        return separable.ravel()

    @cached_property
    def _spellings(self) -> tuple[np.ndarray, np.ndarray]:
        """The decoding table, holding the bytes of each id from -1 to the maximum id plus one."""
        id_to_bytes = {
            piece_id: piece.encode() for piece, (piece_id, _) in self.pieces.items()
        }
        id_to_bytes |= {self.first_byte_id + byte: bytes([byte]) for byte in range(256)}
        return bytes_of(
            pa.array([id_to_bytes.get(i, b"") for i in range(-1, max(id_to_bytes) + 2)])
        )
