"""Candidate segment generation and span-level feature extraction for PII detection.

An entity spans at most :data:`MAX_TOKENS` tokens on one line and contains an anchor: a digit, an
@ sign, a long uppercase run, or a name after a title or greeting. Text far from any anchor cannot
be part of an entity, so only the windows around anchors need to be scanned.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from functools import lru_cache
from typing import NamedTuple

import numpy as np
from xxhash import xxh3_64_intdigest

from reelmill.llm.batches import bounds_of, row_numbers
from reelmill.llm.hashing import GOLDEN_RATIO_64, mix
from reelmill.llm.pii_patterns import extract_digits, is_ip, luhn_sum
from reelmill.llm.semi_crf import Segments

MAX_TOKENS = 8
MAX_CHARS = 100
CONTEXT_CHARS = MAX_CHARS + 20
# Anchor-dense text is decoded in overlapping chunks of this size.
CHUNK_CHARS = 4000

# Titles and greetings that precede a person's name.
NAME_CUES = (
    "Mr.",
    "Mrs.",
    "Ms.",
    "Dr.",
    "Prof.",
    "Herr",
    "Frau",
    "Mme",
    "Sr.",
    "Sra.",
    "Dear",
    "name is",
    "Name:",
    "Regards,",
    "Sincerely,",
)
# This pattern is compatible with both the Python and Arrow regex engines.
ANCHOR = (
    r"[0-9@]|[\[({<]at[\])}>]|AKIA[A-Z]{16}"
    rf"|\b(?:{'|'.join(cue.replace('.', '[.]') for cue in NAME_CUES)}) [A-Z]"
)
_ANCHOR = re.compile(ANCHOR)
_TOKEN = re.compile(r"[\[({<](?:at|dot)[\])}>]|\+?\w+(?:[@.%+/'-]{1,2}\w+)*|[^ \t]")
_REPEATED_CHARS = re.compile(r"(.)\1+")

_TOKEN_FEATURE_DTYPE = np.dtype(
    [(name, "u8") for name in ("word", "prefix", "shape", "outline")]
    + [(name, "i8") for name in ("digits", "luhn_even", "luhn_odd", "switches")]
    + [(name, "?") for name in ("is_word", "opens", "closes", "breaks")]
)


class Window(NamedTuple):
    """The context from ``start`` to ``end``, used to predict entities that begin within ``own``."""

    start: int
    end: int
    own: range


class Candidates(NamedTuple):
    """Candidate segments with their passage indices and character offsets within the passage."""

    segments: Segments
    passages: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def find_anchor_windows(text: str) -> Iterator[Window]:
    """Yield windows covering every anchor in ``text`` and its context."""
    intervals: list[list[int]] = []
    for anchor in _ANCHOR.finditer(text):
        start = max(anchor.start() - CONTEXT_CHARS, 0)
        end = anchor.end() + CONTEXT_CHARS
        if intervals and start <= intervals[-1][1]:
            intervals[-1][1] = end
        else:
            intervals.append([start, end])
    for start, end in intervals:
        for offset in range(start, end, CHUNK_CHARS):
            chunk = range(offset, offset + CHUNK_CHARS)
            yield Window(
                max(start, offset - CONTEXT_CHARS),
                min(end, chunk.stop + CONTEXT_CHARS),
                chunk,
            )


def extract_candidates(passages: Sequence[str]) -> Candidates:
    """Return every segment in the passages that could be an entity."""
    # Pad each passage with newlines so every segment has a context token on both sides.
    tokenized = [list(_TOKEN.finditer(f"\n{passage}\n")) for passage in passages]
    bounds = bounds_of(np.array([len(tokens) for tokens in tokenized]))
    token_features = np.frombuffer(
        b"".join(_token_features(t[0]) for tokens in tokenized for t in tokens),
        _TOKEN_FEATURE_DTYPE,
    )
    starts, ends = (
        np.array([token.span() for tokens in tokenized for token in tokens]) - 1
    ).T
    is_anchor = np.zeros(len(token_features), bool)
    for passage, first, stop in zip(passages, bounds, bounds[1:]):
        anchor_ends = [anchor.end() for anchor in _ANCHOR.finditer(passage)]
        is_anchor[first + np.searchsorted(ends[first:stop], anchor_ends)] = True

    last = np.flatnonzero(token_features["closes"]).repeat(MAX_TOKENS)
    first = (last - np.arange(len(last)) % MAX_TOKENS).clip(0)
    is_valid = (
        token_features["opens"][first]
        & (ends[last] - starts[first] <= MAX_CHARS)
        & (_range_sum(is_anchor, first, last) > 0)
        & (_range_sum(token_features["breaks"], first, last) == 0)
    )
    first, last = first[is_valid], last[is_valid]
    features = _segment_features(token_features, starts, ends, first, last)
    segments = Segments(bounds, last, last - first + 1, features, MAX_TOKENS)
    return Candidates(segments, row_numbers(bounds)[last], starts[first], ends[last])


def _segment_features(
    token_features: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    first: np.ndarray,
    last: np.ndarray,
) -> np.ndarray:
    """Build a row of hashed features for each segment from token ``first`` through ``last``."""
    word = token_features["word"]
    shape = token_features["shape"]
    outline = token_features["outline"]
    segment_shape, segment_outline = np.zeros((2, len(last)), np.uint64)
    n_digits, luhn = np.zeros((2, len(last)), np.int64)
    for offset in range(MAX_TOKENS):
        active = np.flatnonzero(last - offset >= first)
        token = token_features[last[active] - offset]
        segment_shape[active] = mix(segment_shape[active] + token["shape"])
        segment_outline[active] = mix(segment_outline[active] + token["outline"])
        luhn[active] += np.where(
            n_digits[active] % 2, token["luhn_odd"], token["luhn_even"]
        )
        n_digits[active] += token["digits"]

    length_bucket = (ends[last] - starts[first]) // 4
    is_card = (n_digits >= 13) & (n_digits <= 19) & (luhn % 10 == 0)
    last_word_idx = np.maximum.accumulate(
        np.where(
            token_features["is_word"] | token_features["breaks"],
            np.arange(len(token_features)),
            0,
        )
    )
    cue_idx = last_word_idx[first - 1]
    cue = word[cue_idx]
    before_cue = word[last_word_idx[cue_idx - token_features["is_word"][cue_idx]]]
    feature_templates = [
        [last - first],
        [segment_shape],
        [segment_outline],
        [segment_outline, n_digits],
        [segment_shape, is_card],
        [is_card, _range_sum(token_features["is_word"], first, last)],
        [
            last - first,
            length_bucket,
            (_range_sum(token_features["switches"], first, last) // 3).clip(max=3),
        ],
        [last - first, length_bucket, token_features["prefix"][first]],
        [word[first]],
        [word[last]],
        [shape[first]],
        [shape[last]],
        [cue],
        [cue, last - first],
        [before_cue, cue],
        [outline[first - 1], starts[first] == ends[first - 1], outline[first]],
        [outline[last + 1], starts[last + 1] == ends[last], outline[last]],
    ]
    features = np.zeros((len(feature_templates), len(last)), np.uint64)
    for i, components in enumerate(feature_templates):
        for component in (np.full(len(last), i), *components):
            features[i] = mix(
                features[i] + GOLDEN_RATIO_64 + component.astype(np.uint64)
            )
    return features.T


def _range_sum(values: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    prefix_sums = bounds_of(values)
    return prefix_sums[last + 1] - prefix_sums[first]


def _token_features(token: str) -> bytes:
    # Tokens longer than MAX_CHARS can't be part of an entity and are interchangeable as context.
    return _short_token_features(token if len(token) <= MAX_CHARS else "_")


@lru_cache(maxsize=2**16)
def _short_token_features(token: str) -> bytes:
    if token[0] in "[({<" and len(token) > 1:
        token = "@" if "at" in token else "(.)"
    char_classes = "".join(
        "9" if c.isdigit() else "A" if c.isupper() else "a" if c.isalpha() else c
        for c in token
    )
    collapsed = _REPEATED_CHARS.sub(r"\1", char_classes)
    transitions = collapsed.count("9a") + collapsed.count("9A") + collapsed.count("aA")
    if is_ip(token):
        shape = outline = "ip"
    elif "@" in token[1:] or transitions > 1:
        _, at_sign, domain = token.partition("@")
        shape = outline = "mixed" + (
            at_sign + "." * ("." in domain) or "-" * token.count("-")
        )
    else:
        shape, outline = re.sub(r"([Aa])\1+", r"\1", char_classes), collapsed
    word = re.sub("[0-9]", "9", token.lower())
    digits = extract_digits(token)
    hashes = (
        xxh3_64_intdigest(text.encode()) for text in (word, word[:4], shape, outline)
    )
    can_end_entity = token[-1].isalnum()
    counts = len(digits), luhn_sum(digits), luhn_sum(digits + "0"), transitions
    flags = (
        token.isalpha(),
        can_end_entity or token == "(",
        can_end_entity,
        token in "\r\n",
    )
    return np.array((*hashes, *counts, *flags), _TOKEN_FEATURE_DTYPE).tobytes()
