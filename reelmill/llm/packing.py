"""Pack tokenized documents into training sequences using Karmarkar-Karp multiway differencing.

Documents are hash-partitioned into blocks of a few megabytes, which mixes the sources and makes
the result independent of the input partitioning. This is the only shuffle, and it moves text,
which is smaller than its token ids. Each block is then tokenized and packed independently.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from reelmill.executors import Batches, map_batches
from reelmill.llm.batches import binary_array, bounds_of, sorted_groups, text_slices
from reelmill.llm.corpus import select_texts
from reelmill.llm.pretokens import CachedTokenizer, broadcast_tokenizer, tokenizer_for

BLOCK_BYTES = 4 * 2**20
SEQUENCES_PER_BLOCK = 2**32

_PIECE_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, doc_tokens bigint, sequence_id bigint, "
    "offset bigint, ids binary"
)


class Piece(NamedTuple):
    """A span of ``length`` tokens from ``start`` in the document at index ``doc`` of a block."""

    length: int
    doc: int
    start: int


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    eos_id: int,
    capacity: int = 4096,
    max_padding: float = 0.01,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Pack each document's token ids, plus ``eos_id``, into sequences of up to ``capacity`` tokens.

    Returns one row per piece: ``doc_id``, its ``start`` and ``length`` within the document's
    ``doc_tokens``, its ``sequence_id``, its ``offset`` in that sequence, and its ``ids`` as
    little-endian uint32 values. Pieces are contiguous within a sequence, and each token belongs
    to exactly one piece. Sequence ids are not consecutive. Documents that fit in a sequence are
    only split if keeping them whole would exceed ``max_padding``.

    A null or empty text produces only ``eos_id``. Every row is packed, even if its id is null or
    duplicated. Ties are broken by id and text, so the output is deterministic.
    Long texts are not truncated, other columns are ignored, and empty input returns no rows.
    """
    if capacity < 1 or max_padding < 0:
        raise ValueError("capacity must be positive, and max_padding not negative")
    tokenizer_bc = broadcast_tokenizer(docs.sparkSession, tokenizer_path)
    texts = select_texts(docs)
    total_bytes = texts.selectExpr("coalesce(sum(octet_length(text) + 16), 1)").first()[
        0
    ]
    block_expr = expr(
        f"pmod(xxhash64(doc_id, text), {math.ceil(total_bytes / block_bytes)})"
    )
    blocks = texts.withColumn("block", block_expr).repartition("block")

    def pack(batches: Batches) -> Batches:
        tokenizer = tokenizer_for(tokenizer_bc.value)
        for block_id, block in sorted_groups(batches, "block"):
            next_sequence_id = block_id * SEQUENCES_PER_BLOCK
            for doc_ids, ids, lengths in _tokenize_block(
                block, tokenizer, eos_id, 2 * block_bytes
            ):
                windows = plan_windows(lengths.tolist(), capacity, max_padding)
                yield _build_piece_batch(
                    windows, doc_ids, ids, lengths, next_sequence_id
                )
                next_sequence_id += len(windows)

    return map_batches(
        blocks.sortWithinPartitions("block", "doc_id", "text"), pack, _PIECE_SCHEMA
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with ``doc_ids``, ``lengths`` and unpadded ``ids``."""
    ordered = expr(
        "sort_array(collect_list(struct(offset, doc_id, length, ids))) AS pieces"
    )
    return (
        pieces.groupBy("sequence_id")
        .agg(ordered)
        .selectExpr(
            "sequence_id",
            "pieces.doc_id AS doc_ids",
            "pieces.length AS lengths",
            "aggregate(pieces.ids, X'', (before, ids) -> concat(before, ids)) AS ids",
        )
    )


def plan_windows(
    lengths: Sequence[int], capacity: int, max_padding: float
) -> list[list[Piece]]:
    """Bin-pack documents of the given lengths and return the pieces in each context window.

    Long documents fill whole windows first. The remaining pieces are balanced across the minimum
    number of windows, adding one whenever the fullest exceeds the capacity. If another window
    would exceed ``max_padding``, the overflow is split off to fill the free space instead.
    """
    pieces = [
        Piece(min(capacity, length - start), doc_idx, start)
        for doc_idx, length in enumerate(lengths)
        for start in range(0, length, capacity)
    ]
    full_windows = [[piece] for piece in pieces if piece.length == capacity]
    remaining = [piece for piece in pieces if piece.length < capacity]
    if not remaining:
        return full_windows
    min_windows = math.ceil(_total_tokens(remaining) / capacity)
    max_windows = int(sum(lengths) * (1 + max_padding) / capacity) - len(full_windows)
    for num_windows in range(min_windows, max(min_windows, max_windows) + 1):
        windows = balance_windows(remaining, num_windows)
        if max(map(_total_tokens, windows)) <= capacity:
            return full_windows + windows
    return full_windows + _redistribute_overflow(windows, capacity)


def balance_windows(pieces: Sequence[Piece], num_windows: int) -> list[list[Piece]]:
    """Balance pieces across ``num_windows`` windows using the largest differencing method.

    Each piece starts as a partial partition. The two most imbalanced partitions are merged,
    pairing the fullest window of one with the emptiest of the other, until one remains. A
    partition is a heap of its non-empty windows, so the cost of a merge scales with the smaller.
    """
    queue = [(-p.length, i, p.length, [(p.length, [p])]) for i, p in enumerate(pieces)]
    heapq.heapify(queue)
    while len(queue) > 1:
        _, tiebreaker, max_load, larger = heapq.heappop(queue)
        _, _, other_max_load, smaller = heapq.heappop(queue)
        if len(larger) < len(smaller):
            larger, smaller = smaller, larger
        smaller.sort(reverse=True)
        for i in range(num_windows - len(larger), len(smaller)):
            (load, items), (other_load, other_items) = heapq.heappop(larger), smaller[i]
            items.extend(other_items)
            smaller[i] = (load + other_load, items)
        for window in smaller:
            heapq.heappush(larger, window)
        max_load = max(max_load, other_max_load, max(smaller)[0])
        min_load = larger[0][0] if len(larger) == num_windows else 0
        heapq.heappush(queue, (min_load - max_load, tiebreaker, max_load, larger))
    return [items for _, items in sorted(queue[0][-1])]


def _redistribute_overflow(
    windows: list[list[Piece]], capacity: int
) -> list[list[Piece]]:
    """Move excess tokens from overfull windows to the others, which must have room for them."""
    overflow: list[Piece] = []
    for window in windows:
        window.sort()
        _move_tokens(window, overflow, _total_tokens(window) - capacity)
    for window in windows:
        _move_tokens(overflow, window, capacity - _total_tokens(window))
    return windows


def _move_tokens(source: list[Piece], target: list[Piece], num_tokens: int) -> None:
    while num_tokens > 0 and source:
        piece = source.pop()
        if piece.length > num_tokens:
            source.append(piece._replace(length=piece.length - num_tokens))
            piece = Piece(
                num_tokens, piece.doc, piece.start + piece.length - num_tokens
            )
        target.append(piece)
        num_tokens -= piece.length


def _total_tokens(pieces: Sequence[Piece]) -> int:
    return sum(piece.length for piece in pieces)


def _tokenize_block(
    batches: Batches, tokenizer: CachedTokenizer, eos_id: int, max_bytes: int
) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """Yield a block's doc ids, token ids and lengths, in chunks if duplicates make it too large."""

    def concat_buffer() -> tuple[pa.Array, np.ndarray, np.ndarray]:
        doc_ids, ids, lengths = zip(*buffer)
        return pa.concat_arrays(doc_ids), np.concatenate(ids), np.concatenate(lengths)

    buffer, buffered_bytes = [], 0
    for batch in text_slices(batches):
        ids, bounds = tokenizer.encode(batch["text"])
        buffer.append(
            (batch["doc_id"], np.insert(ids, bounds[1:], eos_id), np.diff(bounds) + 1)
        )
        buffered_bytes += batch.nbytes
        if buffered_bytes > max_bytes:
            yield concat_buffer()
            buffer, buffered_bytes = [], 0
    if buffer:
        yield concat_buffer()


def _build_piece_batch(
    windows: list[list[Piece]],
    doc_ids: pa.Array,
    ids: np.ndarray,
    lengths: np.ndarray,
    base_id: int,
) -> pa.RecordBatch:
    length, doc_idx, start = np.array(
        [piece for window in windows for piece in window]
    ).T.copy()
    piece_counts = np.array([len(window) for window in windows])
    bounds = bounds_of(length)
    spans = zip((bounds_of(lengths)[doc_idx] + start).tolist(), length.tolist())
    packed_ids = np.concatenate(
        [ids[pos : pos + count] for pos, count in spans], dtype="<u4"
    )
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_idx),
            "start": start,
            "length": length,
            "doc_tokens": lengths[doc_idx],
            "sequence_id": base_id + np.repeat(np.arange(len(windows)), piece_counts),
            "offset": bounds[:-1]
            - np.repeat(bounds[bounds_of(piece_counts)[:-1]], piece_counts),
            "ids": binary_array(packed_ids, bounds),
        }
    )
