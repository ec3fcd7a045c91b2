"""Segment words into SentencePiece ids using a relational lattice in Spark SQL.

Each word's substrings, up to the maximum piece length, are exploded and joined to the vocabulary.
The matches form the edges of its lattice. They are grouped by word, and a higher-order
``aggregate`` runs the Viterbi recurrence to find the last edge of the best path for each prefix.

For a unigram model, the best path has the highest total score. A BPE model's scores are merge
priorities, so summing them would not reproduce its ids. Instead, a longer edge replaces a prefix's
last piece if the rest of the edge was the last piece of the shorter prefix at the point when this
merge applies. This reproduces the merges in a single left-to-right pass.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr, length

from reelmill.executors import Batches, map_batches
from reelmill.llm.batches import SLICE_BYTES, bytes_of, portions
from reelmill.llm.long_words import encode_long_word
from reelmill.llm.piece_table import PieceTable

# Edges are bit-packed into integers so they sort by stop and span. Values are (bit offset, width).
_EDGE_BIT_FIELDS = {"stop": (52, 11), "span": (46, 6), "cost": (19, 27), "id": (0, 19)}
_COST_MASK = 2**46 - 2**19
_UNKNOWN_ID = 2**19 - 1

# Longer words fall back to a linear-time encoder that produces the same ids.
MAX_LATTICE_CHARS = 2000


def segment_words(
    words: DataFrame, vocab: PieceTable, num_partitions: int
) -> DataFrame:
    """Add ``ids`` for each distinct, non-empty ``word`` of any length, preserving other columns.

    The words are repartitioned first, so that the far more numerous edges are never shuffled.
    """
    fits = length("word") <= MAX_LATTICE_CHARS
    segmented = _segment_with_lattice(words.filter(fits), vocab, num_partitions)
    long_words = words.filter(~fits)
    return (
        segmented
        if long_words.isEmpty()
        else segmented.union(_segment_in_python(long_words, vocab, num_partitions))
    )


def _segment_in_python(
    words: DataFrame, vocab: PieceTable, num_partitions: int
) -> DataFrame:
    vocab_bc = words.sparkSession.sparkContext.broadcast(vocab)

    def segment(batches: Batches) -> Batches:
        for batch in batches:
            for row_slice in portions(bytes_of(batch["word"])[1], SLICE_BYTES):
                chunk = batch[row_slice]
                ids = [
                    encode_long_word(word, vocab_bc.value)
                    for word in chunk["word"].to_pylist()
                ]
                yield chunk.append_column("ids", pa.array(ids, pa.list_(pa.int32())))

    schema = f"{words.schema.toDDL()}, ids array<int>"
    return map_batches(words.repartition(num_partitions, "word"), segment, schema)


def _segment_with_lattice(
    words: DataFrame, vocab: PieceTable, num_partitions: int
) -> DataFrame:
    ids = np.array([piece_id for piece_id, _ in vocab.pieces.values()])
    max_values = {
        "span": vocab.longest,
        "cost": vocab.unknown_cost,
        "id": int(ids.max()) + 1,
    }
    if any(value >> _EDGE_BIT_FIELDS[name][1] for name, value in max_values.items()):
        raise ValueError("The model's pieces are too long, too rare or too many")
    costs = np.array(list(vocab.costs.values()))
    payloads = pa.table({"piece": list(vocab.pieces), "payload": costs << 19 | ids})

    substrings = (
        words.repartition(num_partitions, "word")
        .withColumn("stop", expr("explode(sequence(1, length(word)))"))
        .withColumn("span", expr(f"explode(sequence(1, least(stop, {vocab.longest})))"))
        .withColumn("piece", expr("substring(word, stop - span + 1, span)"))
    )
    pieces = broadcast(words.sparkSession.createDataFrame(payloads))
    matched = substrings.join(pieces, "piece", "left")
    edge = (
        "shiftleft(bigint(stop), 52) | shiftleft(bigint(span), 46)"
        f" | coalesce(payload, {vocab.unknown_cost << 19 | _UNKNOWN_ID}L)"
    )
    lattices = (
        matched.filter("payload IS NOT NULL OR span = 1")
        .groupBy(*words.columns)
        .agg(expr(f"sort_array(collect_list({edge})) AS edges"))
    )
    step = _bpe_step_sql() if vocab.merges else _unigram_step_sql()
    best = f"aggregate(edges, CAST(array() AS array<array<bigint>>), (best, edge) -> {step})"
    return lattices.selectExpr(
        *words.columns, f"{_backtrack_sql(best, vocab.first_byte_id)} AS ids"
    )


def _edge_field_sql(name: str, edge: str) -> str:
    offset, width = _EDGE_BIT_FIELDS[name]
    return f"(shiftright({edge}, {offset}) & {2**width - 1}L)"


def _replace_first_sql(entry: str) -> str:
    return f"array_prepend(slice(best, 2, size(best)), {entry})"


def _bpe_step_sql() -> str:
    """Build the SQL for one BPE merge step.

    ``best`` holds each prefix's history of last pieces: longest prefix first, latest piece first.
    """
    last_span = _edge_field_sql("span", "best[0][0]")
    already_merged = f"({{}} & {_COST_MASK}) <= (edge & {_COST_MASK})".format
    latest = f"best[{last_span}][0]"
    earlier = f"filter(best[{last_span}], piece -> {already_merged('piece')})[0]"
    left_piece = f"if({already_merged(latest)}, {latest}, {earlier})"
    return (
        f"CASE WHEN {_edge_field_sql('span', 'edge')} = 1 THEN array_prepend(best, array(edge))"
        f" WHEN {_edge_field_sql('span', left_piece)} + {last_span} = {_edge_field_sql('span', 'edge')}"
        f" THEN {_replace_first_sql('array_prepend(best[0], edge)')} ELSE best END"
    )


def _unigram_step_sql() -> str:
    """Build the SQL for one unigram Viterbi step.

    ``best`` holds the last edge and path cost of each prefix, longest prefix first.
    """

    def path_cost_sql(prefix: str) -> str:
        return (
            f"coalesce(get(best, {prefix})[1], 0) + {_edge_field_sql('cost', 'edge')}"
        )

    span = _edge_field_sql("span", "edge")
    return (
        f"CASE WHEN {span} = 1 THEN array_prepend(best, array(edge, {path_cost_sql('0')}))"
        f" WHEN {path_cost_sql(span)} <= best[0][1]"
        f" THEN {_replace_first_sql(f'array(edge, {path_cost_sql(span)})')} ELSE best END"
    )


def _backtrack_sql(best: str, first_byte_id: int) -> str:
    """Build SQL that backtracks from the end of the word, skipping prefixes inside chosen edges."""
    char_hex = f"hex(substring(word, int{_edge_field_sql('stop', 'edge')}, 1))"
    byte_fallback = (
        f"transform(sequence(1, length({char_hex}), 2),"
        f" at -> {first_byte_id} + int(conv(substring({char_hex}, at, 2), 16, 10)))"
    )
    piece_id = f"int{_edge_field_sql('id', 'edge')}"
    ids = f"if({piece_id} = {_UNKNOWN_ID}, {byte_fallback}, array({piece_id}))"
    start = f"{_edge_field_sql('stop', 'get(path, 0)')} - {_edge_field_sql('span', 'get(path, 0)')}"
    step = f"if({_edge_field_sql('stop', 'prefix[0]')} > {start}, path, array_prepend(path, prefix[0]))"
    path = (
        f"aggregate({best}, CAST(array() AS array<bigint>), (path, prefix) -> {step})"
    )
    return f"flatten(transform({path}, edge -> {ids}))"
