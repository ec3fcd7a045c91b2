"""Exact deduplication using Patricia tries to pick a canonical document per distinct text.

Each task first pre-aggregates its rows in a trie, so it emits a heavily duplicated text only once.
The partial results are partitioned by length and content hash, then merged in a second trie that
compares full byte strings. A trie that exceeds its memory budget spills subtrees to shared
storage, and another pass repartitions them across more tasks.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterable, Iterator
from functools import partial, reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, isnull, length, lit, to_json, xxhash64

from reelmill.executors import Batches, map_batches
from reelmill.llm.batches import SLICE_BYTES, text_slices
from reelmill.llm.corpus import original_columns, select_texts, select_texts_with_row
from reelmill.llm.radix_trie import NODE_BYTES, RadixTrie, Terminal
from reelmill.llm.runtime import store
from reelmill.operators.joins import salted_join
from reelmill.session import get_task_count

TRIE_BYTES = 64 * 2**20

# Tries keep the smallest ID. Bitwise NOT reverses the sort order and is its own inverse.
_PRECEDENCE = {"smallest": "{}", "largest": "~{}"}
# In fully aggregated (``settled``) entries, ``text`` holds the SHA-256 digest instead of the text.
_ENTRY_SCHEMA = "text binary, precedence bigint, copies bigint, settled boolean"
_ENTRY_ARROW_SCHEMA = pa.schema(
    {
        "text": pa.binary(),
        "precedence": pa.int64(),
        "copies": pa.int64(),
        "settled": pa.bool_(),
    }
)


def find_canonical_docs(
    docs: DataFrame, keep: str = "smallest", trie_bytes: int = TRIE_BYTES
) -> DataFrame:
    """Return the SHA-256 ``digest``, ``keep_id`` and ``group_size`` of each distinct text.

    Texts are compared byte for byte, with null treated as empty. ``keep`` selects the ``smallest``
    or ``largest`` ID as canonical. Every row counts toward ``group_size``, and ``keep_id`` is null
    only if all IDs in the group are null.
    """
    if keep not in _PRECEDENCE:
        raise ValueError(f"keep must be one of {list(_PRECEDENCE)}, not {keep!r}")
    format_precedence = _PRECEDENCE[keep].format
    entries = select_texts(docs).selectExpr(
        "binary(text) AS text",
        f"{format_precedence('doc_id')} AS precedence",
        "1L AS copies",
    )
    pending = map_batches(
        entries, partial(_partial_aggregate, trie_bytes=trie_bytes), _ENTRY_SCHEMA
    )
    pass_results: list[DataFrame] = []
    pending_bytes = _trie_weight(entries)
    while pending_bytes or not pass_results:
        # Target half the trie memory budget per task, and less for entries that already spilled.
        required_partitions = math.ceil(2 * pending_bytes / trie_bytes) << len(
            pass_results
        )
        num_partitions = max(required_partitions, get_task_count(docs.sparkSession))
        partitioned = pending.repartition(
            num_partitions, length("text"), xxhash64("text", lit(len(pass_results)))
        )
        pass_results.append(
            store(
                map_batches(
                    partitioned,
                    partial(_final_aggregate, trie_bytes=trie_bytes),
                    _ENTRY_SCHEMA,
                )
            )
        )
        pending = pass_results[-1].filter("NOT settled")
        pending_bytes = _trie_weight(pending)
    aggregated = reduce(DataFrame.union, pass_results).filter("settled")
    return aggregated.selectExpr(
        "text AS digest",
        f"{format_precedence('precedence')} AS keep_id",
        "copies AS group_size",
    )


def mark_exact_duplicates(
    docs: DataFrame, keep: str = "smallest", trie_bytes: int = TRIE_BYTES
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, a ``kept`` flag and ``digest`` for each row.

    See :func:`find_canonical_docs`. All rows with the canonical ID and text are marked as kept.
    Text is never truncated, extra columns are ignored, and empty input produces no rows.
    """
    digests = select_texts(docs).selectExpr(
        "doc_id", "unhex(sha2(text, 256)) AS digest"
    )
    canonical_docs = find_canonical_docs(docs, keep, trie_bytes)
    return salted_join(
        digests, canonical_docs, ["digest"], "group_size", ["doc_id"], "left"
    ).selectExpr(
        "doc_id", "keep_id", "group_size", "doc_id <=> keep_id AS kept", "digest"
    )


def drop_exact_duplicates(docs: DataFrame, keep: str = "smallest") -> DataFrame:
    """Return exactly one unmodified row per distinct text, with all columns of ``docs``.

    See :func:`find_canonical_docs`. Ties on ID and text are broken by the remaining columns.
    Text is never truncated, extra columns may have any name, and empty input produces no rows.
    """
    keyed_docs = select_texts_with_row(docs).selectExpr(
        "struct(doc_id, unhex(sha2(text, 256)) AS digest) AS owner", "row"
    )
    canonical_keys = find_canonical_docs(docs, keep).selectExpr(
        "struct(keep_id AS doc_id, digest) AS owner"
    )
    keyed_docs, canonical_keys = (
        df.withColumn("hash", xxhash64("owner")) for df in (keyed_docs, canonical_keys)
    )
    tiebreaker = to_json(col("row").withField("text", isnull("row.text")))
    canonical_docs = keyed_docs.join(
        canonical_keys, ["hash", "owner"], "left_semi"
    ).withColumn("others", tiebreaker)
    row_number = expr("row_number() OVER (PARTITION BY hash, owner ORDER BY others)")
    return (
        canonical_docs.withColumn("place", row_number)
        .filter("place = 1")
        .selectExpr(*original_columns(docs))
    )


def _trie_weight(entries: DataFrame) -> int:
    return entries.selectExpr(f"coalesce(sum(length(text) + {NODE_BYTES}), 0)").first()[
        0
    ]


def _partial_aggregate(batches: Batches, trie_bytes: int) -> Batches:
    trie = RadixTrie()
    for entry in _iter_entries(batches):
        trie.insert(*entry)
        if trie.weight > trie_bytes:
            yield from _to_batches(trie, settled=False)
            trie = RadixTrie()
    yield from _to_batches(trie, settled=False)


def _final_aggregate(batches: Batches, trie_bytes: int) -> Batches:
    trie = RadixTrie()

    def insert_and_spill() -> Iterator[Terminal]:
        for entry in _iter_entries(batches):
            if not trie.insert(*entry):
                yield entry
            elif trie.weight > trie_bytes:
                yield from trie.spill()

    yield from _to_batches(insert_and_spill(), settled=False)
    digests = (
        (hashlib.sha256(text).digest(), *aggregates) for text, *aggregates in trie
    )
    yield from _to_batches(digests, settled=True)


def _iter_entries(batches: Batches) -> Iterator[Terminal]:
    for batch in text_slices(batches):
        yield from zip(
            *(batch[name].to_pylist() for name in ("text", "precedence", "copies"))
        )


def _to_batches(entries: Iterable[Terminal], settled: bool) -> Batches:
    def build_batch() -> pa.RecordBatch:
        return pa.record_batch(
            [*zip(*buffer), [settled] * len(buffer)], schema=_ENTRY_ARROW_SCHEMA
        )

    buffer, buffer_bytes = [], 0
    for entry in entries:
        buffer.append(entry)
        buffer_bytes += len(entry[0]) + 1
        if buffer_bytes > SLICE_BYTES:
            yield build_batch()
            buffer, buffer_bytes = [], 0
    if buffer:
        yield build_batch()
