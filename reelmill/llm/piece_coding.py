"""Encode a corpus to SentencePiece ids and decode them back to text.

Each distinct word in the corpus is segmented once, in :mod:`~reelmill.llm.piece_lattice`.
A bounded number of frequent words is then broadcast. The ids of the remaining words are joined to
the documents that contain them, so individual word occurrences are never shuffled. Texts are
compressed for that join.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, expr, struct, xxhash64

from reelmill.executors import Batches, map_batches
from reelmill.llm.batches import (
    SLICE_BYTES,
    bounds_of,
    distinct_per_row,
    list_array,
    portions,
    row_numbers,
    take_rows,
    text_slices,
    values_of,
)
from reelmill.llm.corpus import select_texts
from reelmill.llm.hashing import StringIndex
from reelmill.llm.piece_lattice import segment_words
from reelmill.llm.piece_table import PieceTable
from reelmill.llm.pretokens import merge_count_stream
from reelmill.llm.runtime import store
from reelmill.operators.joins import salted_join
from reelmill.session import release_materialized, get_task_count

# These two limits keep the broadcast under 100 MB; it is about a quarter of that for prose.
FREQUENT_WORDS = 2**19
MAX_FREQUENT_BYTES = 32
LATTICE_BYTES_PER_TASK = 2**19

# Lattice size per task is bounded, so Spark can hash-aggregate instead of sorting all edges.
_HASH_AGGREGATE_CONF = {
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": 2**17
}


def encode_pieces(
    docs: DataFrame, vocab: PieceTable, max_frequent_words: int = FREQUENT_WORDS
) -> DataFrame:
    """Encode each text, returning ``doc_id``, ``ids`` and ``round_trip``.

    ``round_trip`` is true if the ids decode back to the original text. The ids match those of
    the ``sentencepiece`` library, without BOS and EOS tokens, for texts and words of any length.
    As in the library, "▁" is treated as a space.
    A null or empty text produces no ids. Null and duplicate document ids are passed through.
    Long texts are not truncated, other columns are ignored, and empty input returns no rows.
    """
    spark = docs.sparkSession
    texts = select_texts(docs).withColumn("text_hash", xxhash64("text"))
    vocab_bc = spark.sparkContext.broadcast(vocab)
    word_counts = store(_count_words(texts, vocab_bc))
    total_bytes = word_counts.selectExpr(
        "coalesce(sum(octet_length(word)), 0)"
    ).first()[0]
    num_partitions = max(
        get_task_count(spark), math.ceil(total_bytes / LATTICE_BYTES_PER_TASK)
    )
    dictionary = store(
        segment_words(word_counts, vocab, num_partitions), _HASH_AGGREGATE_CONF
    )
    release_materialized(word_counts)

    frequent_words = _collect_frequent_words(dictionary, max_frequent_words)
    frequent_index_bc = spark.sparkContext.broadcast(
        StringIndex(frequent_words["word"].combine_chunks().cast("binary"))
    )
    frequent_ids_bc = spark.sparkContext.broadcast(values_of(frequent_words["ids"]))
    rare_df = store(_lookup_rare_words(texts, dictionary, vocab_bc, frequent_index_bc))
    release_materialized(dictionary)

    def encode(batches: Batches) -> Batches:
        names = ["doc_id", "ids", "round_trip"]
        for batch in _decompress_texts(batches):
            words = vocab_bc.value.split(batch["text"])
            word_idx = frequent_index_bc.value.find(words.distinct)
            hits = np.flatnonzero(word_idx >= 0)
            misses = np.flatnonzero(word_idx < 0)
            ids, bounds = take_rows(*frequent_ids_bc.value, word_idx[hits])
            rare_words = batch["rare"].flatten()
            rare_ids, rare_bounds = values_of(rare_words.field("ids"))
            rare_idx = pc.index_in(
                words.distinct.take(misses), rare_words.field("word").cast("binary")
            )
            word_idx[hits], word_idx[misses] = (
                np.arange(len(hits)),
                len(hits) + rare_idx.to_numpy(),
            )
            combined = np.append(ids, rare_ids), np.append(
                bounds, bounds[-1] + rare_bounds[1:]
            )
            encoded = words.expand(*take_rows(*combined, word_idx))
            round_trip = pc.equal(vocab_bc.value.spell(*encoded), batch["text"])
            yield pa.record_batch(
                [batch["doc_id"], list_array(*encoded), round_trip], names
            )

    compressed = map_batches(
        texts,
        _compress_texts,
        "doc_id bigint, text_hash bigint, size int, frame binary",
    )
    joined = compressed.join(
        rare_df, expr("doc_id <=> user_id AND text_hash = user_hash"), "left"
    )
    encoder_input = joined.select(*compressed.columns, "rare")
    return map_batches(
        encoder_input, encode, "doc_id bigint, ids array<int>, round_trip boolean"
    )


def decode_pieces(df: DataFrame, vocab: PieceTable) -> DataFrame:
    """Decode ``ids`` into a ``text`` column, replacing any existing one.

    Null and empty lists decode to an empty string. Null, control and unknown ids are skipped, and
    invalid UTF-8 is replaced with U+FFFD. Does not shuffle.
    """
    vocab_bc = df.sparkSession.sparkContext.broadcast(vocab)
    df = df.drop("text")

    def decode(batches: Batches) -> Batches:
        for batch in batches:
            for row_slice in portions(
                batch["ids"].offsets.to_numpy(), SLICE_BYTES // 4
            ):
                chunk = batch[row_slice]
                text_bytes = vocab_bc.value.spell(*values_of(chunk["ids"], null=-1))
                texts = [
                    text.decode(errors="replace") for text in text_bytes.to_pylist()
                ]
                yield chunk.append_column("text", pa.array(texts, pa.string()))

    return map_batches(df, decode, f"{df.schema.toDDL()}, text string")


def _compress_texts(batches: Batches) -> Batches:
    """Compress each text to a Zstandard ``frame``, a third smaller than with Spark's LZ4."""
    compress = zstandard.ZstdCompressor(level=1).compress
    for batch in text_slices(batches):
        texts = batch["text"].cast("binary")
        with_size = batch.drop_columns("text").append_column(
            "size", pc.binary_length(texts)
        )
        yield with_size.append_column(
            "frame", pa.array(map(compress, texts.to_pylist()), pa.binary())
        )


def _decompress_texts(batches: Batches) -> Batches:
    """Decompress each frame into a ``text`` column, one slice of rows at a time."""
    decompress = zstandard.ZstdDecompressor().decompress
    for batch in batches:
        for row_slice in portions(bounds_of(batch["size"].to_numpy()), SLICE_BYTES):
            texts = pa.array(
                map(decompress, batch["frame"][row_slice].to_pylist()), pa.binary()
            )
            yield batch[row_slice].append_column("text", texts)


def _count_words(texts: DataFrame, vocab_bc: Broadcast[PieceTable]) -> DataFrame:
    def count(batches: Batches) -> Batches:
        counts = (
            vocab_bc.value.split(batch["text"]).counts()
            for batch in text_slices(batches)
        )
        for combined in merge_count_stream(counts, max_rows=2**20):
            yield from combined.to_batches(2**16)

    counts = map_batches(texts.select("text"), count, "part binary, count bigint")
    return counts.groupBy(expr("string(part) AS word")).agg(
        F.sum("count").alias("uses")
    )


def _collect_frequent_words(dictionary: DataFrame, budget: int) -> pa.Table:
    """Collect up to ``budget`` short words, taking whole frequency buckets in descending order."""
    short_words = dictionary.filter(f"octet_length(word) <= {MAX_FREQUENT_BYTES}")
    bucketed = short_words.withColumn("class", expr("floor(4 * log2(uses))"))
    cutoff = -1
    for bucket, count in sorted(
        bucketed.groupBy("class").count().collect(), reverse=True
    ):
        budget -= count
        if budget < 0:
            cutoff = bucket
            break
    return bucketed.filter(f"class > {cutoff}").select("word", "ids").toArrow()


def _lookup_rare_words(
    texts: DataFrame,
    dictionary: DataFrame,
    vocab_bc: Broadcast[PieceTable],
    frequent_index_bc: Broadcast[StringIndex],
) -> DataFrame:
    """Return the non-broadcast words and their ids for each text that contains any."""

    def find_rare(batches: Batches) -> Batches:
        for batch in text_slices(batches):
            words = vocab_bc.value.split(batch["text"])
            positions = np.flatnonzero(
                (frequent_index_bc.value.find(words.distinct) < 0).take(
                    words.occurrences
                )
            )
            word_idx, bounds = distinct_per_row(
                words.occurrences[positions], np.searchsorted(positions, words.bounds)
            )
            doc_keys = batch.select(["doc_id", "text_hash"]).take(row_numbers(bounds))
            yield doc_keys.append_column("word", words.distinct.take(word_idx))

    doc_words = map_batches(
        texts, find_rare, "doc_id bigint, text_hash bigint, word binary"
    ).selectExpr("doc_id AS user_id", "text_hash AS user_hash", "string(word) AS word")
    with_ids = salted_join(doc_words, dictionary, ["word"], "uses", ["user_id"])
    rare_words = collect_set(struct("word", "ids")).alias("rare")
    return with_ids.groupBy("user_id", "user_hash").agg(rare_words)
