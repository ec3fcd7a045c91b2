"""Lattice tokenization for words too long to encode in SQL, such as blobs of encoded data.

``aggregate`` copies its state at every edge, so its cost is quadratic in the word length.
No edge spans more than the longest piece, so a sliding window of that many prefixes gives
the same path in linear time, with one byte of state per character.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterable, Iterator

from reelmill.llm.piece_table import PieceTable

# The (span, cost) of each piece ending at a given position, shortest first.
Edges = list[tuple[int, int]]


def encode_long_word(word: str, table: PieceTable) -> list[int]:
    """Encode a word of any length to the token ids :mod:`~reelmill.llm.piece_lattice` defines."""
    compute_spans = _bpe_spans if table.merges else _viterbi_spans
    last_spans = bytes(compute_spans(_iter_edges(word, table), table.longest))
    ids, end = [], len(word)
    while end:
        piece = word[end - last_spans[end - 1] : end]
        if piece in table.pieces:
            ids.append(table.pieces[piece][0])
        else:
            ids.extend(table.first_byte_id + byte for byte in reversed(piece.encode()))
        end -= len(piece)
    return ids[::-1]


def _iter_edges(word: str, table: PieceTable) -> Iterator[Edges]:
    costs = table.costs
    longest = table.longest
    unknown_cost = table.unknown_cost
    for end, character in enumerate(word, 1):
        suffixes = (word[end - span : end] for span in range(2, min(end, longest) + 1))
        vocab_edges = [
            (len(piece), costs[piece]) for piece in suffixes if piece in costs
        ]
        yield [(1, costs.get(character, unknown_cost)), *vocab_edges]


def _bpe_spans(lattice: Iterable[Edges], longest: int) -> Iterator[int]:
    """Yield the span of each prefix's last piece under BPE merges."""
    history: deque[Edges] = deque(maxlen=longest)
    for edges in lattice:
        last_pieces = edges[:1]
        for span, cost in edges[1:]:
            right_span = last_pieces[-1][0]
            left_span = next(
                size for size, rank in reversed(history[right_span - 1]) if rank <= cost
            )
            if left_span + right_span == span:
                last_pieces.append((span, cost))
        history.appendleft(last_pieces)
        yield last_pieces[-1][0]


def _viterbi_spans(lattice: Iterable[Edges], longest: int) -> Iterator[int]:
    """Yield the last piece's span on each prefix's minimum-cost path. Ties go to the longest."""
    path_costs = deque([0], maxlen=longest)
    for edges in lattice:
        span, cost = min(
            reversed(edges), key=lambda edge: path_costs[edge[0] - 1] + edge[1]
        )
        path_costs.appendleft(path_costs[span - 1] + cost)
        yield span
