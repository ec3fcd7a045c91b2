"""Word shingles as 64-bit hashes."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from reelmill.llm.batches import bytes_of, distinct_per_row, ranges
from reelmill.llm.hashing import GOLDEN_RATIO_64, mix, span_hashes, word_spans


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct hashes of ``width``-word shingles, and the row offsets.

    Words are split on ASCII whitespace, and ASCII letters are lowercased. A text with fewer than
    ``width`` words yields one shingle of all its words, and a text without words yields none.
    """
    data, bounds = bytes_of(texts)
    in_word = (data != 0x20) & (data - np.uint8(0x09) > 4)
    is_upper = data - np.uint8(ord("A")) < 26
    starts, lengths, word_bounds = word_spans(in_word, bounds)
    word_hashes = span_hashes(
        data | is_upper.view(np.uint8) * np.uint8(0x20), starts, lengths
    )

    # Zero-pad each text so shingles never span two texts and a short text still fills one shingle.
    padded = np.insert(word_hashes, np.repeat(word_bounds[1:], width), 0)
    rolling_hashes = np.zeros(max(len(padded) - width + 1, 0), np.uint64)
    for offset in range(width):
        rolling_hashes *= GOLDEN_RATIO_64
        rolling_hashes += padded[offset : offset + len(rolling_hashes)]
    counts = np.diff(word_bounds)
    counts = np.maximum(counts - width + 1, counts > 0)
    indices, bounds = ranges(word_bounds[:-1] + width * np.arange(len(counts)), counts)
    return distinct_per_row(mix(rolling_hashes.take(indices)), bounds)
