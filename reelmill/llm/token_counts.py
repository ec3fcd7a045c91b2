"""Count tokens per document with a two-tier, map-side lookup.

The first tier is a broadcast hash table with the token lengths of the corpus's frequent
pre-tokens. Misses are encoded through each worker's cache. Neither texts nor their pre-tokens
are shuffled: each task emits only a fixed-size summary, which is used to build the table.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from reelmill.executors import Batches, map_batches
from reelmill.llm.batches import bounds_of, list_array, text_slices
from reelmill.llm.corpus import select_texts
from reelmill.llm.hashing import StringIndex
from reelmill.llm.pretokens import (
    MAX_CACHED_BYTES,
    merge_counts,
    merge_count_stream,
    broadcast_tokenizer,
    tokenizer_for,
)
from reelmill.session import get_task_count

TABLE_ENTRIES = 2**17
SUMMARIES_PER_MERGE = 16

_SUMMARY_SCHEMA = "parts array<binary>, counts array<bigint>"


class LengthTable:
    """A bounded lookup table from pre-token to token count."""

    def __init__(self, pretokens: pa.Array, lengths: np.ndarray):
        self._index = StringIndex(pretokens)
        self._lengths = np.append(lengths, -1).astype(np.int16)

    def __len__(self) -> int:
        return len(self._lengths) - 1

    def lengths(self, pretokens: pa.Array) -> np.ndarray:
        """Return the token count of each pre-token, or -1 if it is not in the table."""
        return self._lengths[self._index.find(pretokens)].astype(np.int64)


def count_tokens(
    docs: DataFrame, tokenizer_path: str, table: LengthTable | None = None
) -> DataFrame:
    """Return each row's ``doc_id``, UTF-8 size ``n_bytes`` and token count ``n_tokens``.

    No special tokens are added, and nothing is truncated or padded. Reusing a ``table`` from an
    earlier run with the same tokenizer saves a pass; it only affects performance.
    A null or empty text has zero bytes and tokens. Null and duplicate ids are passed through.
    Long texts are read in full, other columns are ignored, and empty input returns no rows.
    """
    if table is None:
        table = build_length_table(docs, tokenizer_path)
    tokenizer_bc = broadcast_tokenizer(docs.sparkSession, tokenizer_path)
    table_bc = docs.sparkSession.sparkContext.broadcast(table)

    def count_batch_tokens(batches: Batches) -> Batches:
        tokenizer = tokenizer_for(tokenizer_bc.value)
        for batch in text_slices(batches):
            pretokens = tokenizer.split(batch["text"])
            lengths = table_bc.value.lengths(pretokens.distinct)
            misses = np.flatnonzero(lengths < 0)
            lengths[misses] = np.diff(
                tokenizer.encode_parts(pretokens.distinct.take(misses))[1]
            )
            n_tokens = np.diff(
                bounds_of(lengths.take(pretokens.occurrences))[pretokens.bounds]
            )
            n_bytes = pc.binary_length(batch["text"]).cast(pa.int64())
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "n_bytes": n_bytes, "n_tokens": n_tokens}
            )

    return map_batches(
        select_texts(docs),
        count_batch_tokens,
        "doc_id bigint, n_bytes bigint, n_tokens bigint",
    )


def build_length_table(
    docs: DataFrame, tokenizer_path: str, entries: int = TABLE_ENTRIES
) -> LengthTable:
    """Build a table of at most ``entries`` short pre-tokens that are frequent across the corpus."""
    tokenizer_bc = broadcast_tokenizer(docs.sparkSession, tokenizer_path)

    def summarize(batches: Batches) -> Batches:
        split = tokenizer_for(tokenizer_bc.value).split
        yield _misra_gries_summary(
            (split(batch["text"]).counts() for batch in text_slices(batches)), entries
        )

    def merge_summaries(batches: Batches) -> Batches:
        yield _misra_gries_summary(map(_flatten_summaries, batches), entries)

    summaries = map_batches(
        select_texts(docs).select("text"), summarize, _SUMMARY_SCHEMA
    )
    num_tasks = max(2, get_task_count(docs.sparkSession))
    while num_tasks > 1:
        num_tasks = -(-num_tasks // SUMMARIES_PER_MERGE)
        summaries = map_batches(
            summaries.repartition(num_tasks), merge_summaries, _SUMMARY_SCHEMA
        )
    pretokens = (
        summaries.toArrow()["parts"].combine_chunks().flatten().cast(pa.binary())
    )
    return LengthTable(
        pretokens, np.diff(tokenizer_for(tokenizer_bc.value).encode_parts(pretokens)[1])
    )


def _misra_gries_summary(
    count_tables: Iterable[pa.Table], entries: int
) -> pa.RecordBatch:
    """Build a single-row Misra-Gries summary. Merging such summaries summarizes all their input."""
    counters = pa.schema({"part": pa.binary(), "count": pa.int64()}).empty_table()
    for chunk in merge_count_stream(count_tables, 4 * entries):
        cacheable = chunk.filter(
            pc.less_equal(pc.binary_length(chunk["part"]), MAX_CACHED_BYTES)
        )
        counters = merge_counts([counters, cacheable])
        if len(counters) > entries:
            counts = counters["count"].to_numpy()
            excess = counts - np.partition(counts, -entries - 1)[-entries - 1]
            counters = pa.table({"part": counters["part"], "count": excess}).filter(
                excess > 0
            )
    bounds = np.array([0, len(counters)])
    columns = [
        list_array(column.combine_chunks(), bounds) for column in counters.columns
    ]
    return pa.record_batch(columns, ["parts", "counts"])


def _flatten_summaries(summaries: pa.RecordBatch) -> pa.Table:
    pretokens = summaries["parts"].flatten().cast(pa.binary())
    return pa.table({"part": pretokens, "count": summaries["counts"].flatten()})
