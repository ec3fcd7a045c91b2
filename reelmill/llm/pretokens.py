"""Pre-tokenization with a per-worker cache to avoid re-encoding repeated pre-tokens.

A BPE tokenizer never merges across matches of its split pattern, so a text's token IDs are the
concatenated IDs of its parts. Texts are split only where the bytes alone guarantee a match
boundary. A part may therefore contain several matches, which the tokenizer then splits itself.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from reelmill.llm.batches import binary_array, bounds_of, bytes_of, take_rows

CACHE_ENTRIES = 2**19
MAX_CACHED_BYTES = 48

# Normalizer and split pattern for lowercase vocabularies with end-of-word markers.
_WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
# Lowercase Latin, Greek and Cyrillic words, which the normalizer and pattern above leave intact.
_PLAIN_WORD = re.compile(r"[ \n]?([a-zß-öø-ÿα-ωа-я]+)")
# Byte-level vocabularies map unprintable bytes to code points starting at U+0100.
_UNPRINTABLE = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_BYTE_TO_CODE_POINT = {byte: 0x100 + i for i, byte in enumerate(_UNPRINTABLE)}


class PreTokens(NamedTuple):
    """Dictionary-encoded parts: ``occurrences`` indexes ``distinct``; ``bounds`` delimits texts."""

    distinct: pa.Array
    occurrences: np.ndarray
    bounds: np.ndarray

    @classmethod
    def cut(
        cls, data: np.ndarray, bounds: np.ndarray, split_mask: np.ndarray
    ) -> PreTokens:
        """Split texts before each byte flagged in ``split_mask`` (length ``len(data) + 1``)."""
        split_mask[bounds] = True
        offsets = np.flatnonzero(split_mask)
        parts = binary_array(data, offsets).dictionary_encode()
        return cls(
            parts.dictionary, parts.indices.to_numpy(), np.searchsorted(offsets, bounds)
        )

    def counts(self) -> pa.Table:
        """Return a table of each distinct ``part`` and its ``count``."""
        counts = np.bincount(self.occurrences, minlength=len(self.distinct))
        return pa.table({"part": self.distinct, "count": counts})

    def expand(
        self, ids: np.ndarray, id_bounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Expand the distinct parts' token IDs and offsets into per-text IDs and offsets."""
        all_ids, part_bounds = take_rows(ids, id_bounds, self.occurrences)
        return all_ids, part_bounds[self.bounds]


def merge_counts(tables: list[pa.Table]) -> pa.Table:
    """Merge count tables, summing ``count`` by ``part``."""
    combined = pa.concat_tables(tables)
    parts = combined["part"].combine_chunks().dictionary_encode()
    sums = np.bincount(
        parts.indices.to_numpy(), combined["count"].to_numpy(), len(parts.dictionary)
    )
    return pa.table({"part": parts.dictionary, "count": sums.astype(np.int64)})


def merge_count_stream(tables: Iterable[pa.Table], max_rows: int) -> Iterator[pa.Table]:
    """Aggregate a stream of count tables in batches of about ``max_rows`` input rows."""
    buffer: list[pa.Table] = []
    for table in tables:
        buffer.append(table)
        if sum(map(len, buffer)) >= max_rows:
            yield merge_counts(buffer)
            buffer = []
    if buffer:
        yield merge_counts(buffer)


class CachedTokenizer:
    """A faster, caching equivalent of ``tokenizers`` encoding with ``add_special_tokens=False``.

    Supports byte-level BPE with the standard split pattern and lowercase BPE with end-of-word
    markers. Special tokens within a text map to their own IDs, matching the library's default.
    """

    def __init__(self, definition: str):
        config = json.loads(definition)
        self._lower_case = _is_word_level(config)
        if not (self._lower_case or _is_byte_level(config)):
            raise ValueError(
                "Only byte-level BPE and lower-case BPE with word ends are supported"
            )
        added_tokens = config["added_tokens"]
        if any(
            token[flag]
            for token in added_tokens
            for flag in ("lstrip", "rstrip", "single_word")
        ):
            raise ValueError(
                "Added tokens that depend on their surroundings aren't supported"
            )
        self._specials = [token["content"].encode() for token in added_tokens]
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._model = self._tokenizer.model
        self._recent: dict[bytes, bytes] = {}
        self._older: dict[bytes, bytes] = {}

    def split(self, texts: pa.Array) -> PreTokens:
        """Split at ASCII letter-to-non-letter transitions and before the last space of a run."""
        data, bounds = bytes_of(texts)
        is_letter = (data | 0x20) - np.uint8(ord("a")) < 26
        is_space = (data == 0x20) | (data - np.uint8(0x09) < 5)
        # Non-ASCII whitespace has a UTF-8 lead byte of 0xC2 or 0xE1 to 0xE3.
        is_visible = (data > 0x20) & (data != 0xC2) & (data - np.uint8(0xE1) > 2)
        split_mask = np.zeros(len(data) + 1, bool)
        split_mask[1:-1] = is_letter[:-1] & ~is_letter[1:] & (data[1:] < 0x80)
        split_mask[:-2] |= is_space[:-1] & is_visible[1:]
        split_mask[bounds[1:] - 1] = False

        normalized = data.copy()
        if self._lower_case:
            # Combining marks start at lead byte 0xCC and may compose with only one letter case.
            is_letter[:-1] &= data[1:] < 0xCC
            normalized |= is_letter.view(np.uint8) * np.uint8(0x20)
        lowercased = data.tobytes().lower()
        for special_token in self._specials:
            for match in re.finditer(re.escape(special_token.lower()), lowercased):
                start, end = match.span()
                normalized[start:end] = data[start:end]
                split_mask[max(start - 1, 0) : end] = False
        return PreTokens.cut(normalized, bounds, split_mask)

    def encode_parts(self, parts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened uint32 token IDs and per-part offsets."""
        if len(self._recent) > CACHE_ENTRIES // 2:
            self._older, self._recent = self._recent, {}
        keys = parts.to_numpy(zero_copy_only=False).tolist()
        encoded = [
            self._miss(key) if cached is None else cached
            for key, cached in zip(keys, map(self._recent.get, keys))
        ]
        sizes = np.fromiter(map(len, encoded), np.int64, len(encoded))
        return np.frombuffer(b"".join(encoded), np.uint32), bounds_of(sizes // 4)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token IDs and per-text offsets."""
        parts = self.split(texts)
        return parts.expand(*self.encode_parts(parts.distinct))

    def _miss(self, part: bytes) -> bytes:
        encoded = self._older.get(part)
        if encoded is None:
            encoded = array("I", self._ids(part.decode(errors="replace"))).tobytes()
        if len(part) <= MAX_CACHED_BYTES:
            self._recent[part] = encoded
        return encoded

    def _ids(self, part: str) -> list[int]:
        if self._lower_case and (match := _PLAIN_WORD.fullmatch(part)):
            word = match[1]
            if not word.isascii():
                word = word.encode().decode("latin-1").translate(_BYTE_TO_CODE_POINT)
            return [token.id for token in self._model.tokenize(word)]
        return self._tokenizer.encode(part, add_special_tokens=False).ids


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """Return the path to a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def broadcast_tokenizer(spark: SparkSession, path: str) -> Broadcast[str]:
    """Validate and broadcast a tokenizer JSON file, whose size is independent of the corpus."""
    definition = Path(path).read_text(encoding="utf-8")
    tokenizer_for(definition)
    return spark.sparkContext.broadcast(definition)


@lru_cache(maxsize=2)
def tokenizer_for(definition: str) -> CachedTokenizer:
    """Return the process-local tokenizer, whose cache is reused across tasks."""
    return CachedTokenizer(definition)


def _is_byte_level(config: dict) -> bool:
    pre_tokenizer = config["pre_tokenizer"] or {}
    is_standard = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
        "use_regex", True
    )
    return (
        is_standard
        and not pre_tokenizer["add_prefix_space"]
        and not config["normalizer"]
    )


def _is_word_level(config: dict) -> bool:
    steps = (config["pre_tokenizer"] or {}).get("pretokenizers", [])
    return (
        (config["normalizer"] or {}).get("normalizers") == _WORD_NORMALIZERS
        and [step["type"] for step in steps] == ["Split", "ByteLevel"]
        and steps[0]["pattern"] == {"Regex": _WORD_PATTERN}
        and not (steps[1]["add_prefix_space"] or steps[1]["use_regex"])
    )
