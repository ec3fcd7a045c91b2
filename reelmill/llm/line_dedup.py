"""Corpus-wide exact and near-duplicate line removal, implemented entirely in Spark SQL.

Each line is normalised to its lowercase words, without numbers. Two lines match if their
word-level edit similarity, as in Lee et al. ("Deduplicating training data makes language models
better", 2022), reaches a threshold. Two pigeonhole blocking schemes generate the candidate pairs:

1. A line's 128-bit SimHash is split into blocks. Fingerprints whose Hamming distance is less than
   the number of blocks share a whole block, so lines are bucketed by block and length. This can
   miss matches, because a few edits can flip any number of bits.
2. The words are therefore split into blocks too. If a line allows k edits, at least one of any
   k + 1 blocks appears unchanged in every similar line that isn't longer (Li et al., "Pass-Join",
   2011). A line with spare blocks skips its most frequent ones, which would pair unrelated lines.
   Lines that still form hot buckets through a shared passage are rebucketed by their rarest words
   outside that passage.

Most lines share too few q-grams with the corpus to match any line. A count filter prunes them
first (Ukkonen, "Approximate string-matching with q-grams and maximal matches", 1992).

The clusters therefore equal those of an all-pairs comparison, up to hash collisions.
Two lines that both have too few words to allow an edit are blocked and compared by character.
Lines without letters are deduplicated by exact match only.
"""

from __future__ import annotations

import math
from functools import reduce
from itertools import zip_longest

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    broadcast,
    collect_list,
    count,
    explode,
    expr,
    lit,
    pmod,
    struct,
    xxhash64,
)

from reelmill.llm.corpus import deduplicate_by_id
from reelmill.llm.linking import (
    MAX_BROADCAST_BUCKETS,
    ends_of,
    linked_groups,
    join_endpoint_values,
)
from reelmill.llm.runtime import store
from reelmill.operators.joins import lookup_join, salted_join
from reelmill.session import (
    release_materialized,
    session_options,
    repartition_for_fanout,
    get_task_count,
)

# Unrelated lines differ in about 64 bits, and lines that share 90% of their words in about 18.
# Above this Hamming distance, lines are compared only if they share a word block.
MAX_DIFFERING_BITS = 28
# Broadcast the positions of up to this many lines (32 MB). Above that, the texts are shuffled.
MAX_BROADCAST_LINES = 1_000_000
# Word blocks are joined in batches to limit peak disk usage. The batch count reaches this value
# when all windows are shared.
WAVES = 8
# Windows are prefiltered as marks (packed 64-bit values). Target counts per list and per task.
MARKS_PER_LIST = 2**18
MARKS_PER_TASK = 2**21
# Target number of blocks per task on the in-memory build side of the hash join.
BLOCKS_PER_TASK = 500_000
# Approximate size at which a bucket is hot: its lines are compared with a pivot, not pairwise.
CROWD = 32
# Buckets of about this multiple of CROWD would bloat their mark list, so they are assumed shared.
HUGE_CROWDS = 256

_WORDS = r"regexp_extract_all(lower(line), r'[\p{L}\p{M}]+', 0)"
# Map each word hash to one of 2**20 supplementary code points, so levenshtein counts word edits.
_CODE = "65536 + (word & 1048575)"
_HEX_CODES = f"transform(words, word -> lpad(hex({_CODE}), 8, '0'))"
_SYMBOLS = f"decode(unhex(array_join({_HEX_CODES}, '')), 'UTF-32')"
_LETTERS = f"array_join({_WORDS}, ' ')"
_CHARACTERS = "transform(regexp_extract_all(letters, '.', 0), letter -> hash(letter))"
_SIMHASH_COLUMNS = ("high", "low")
# Lines in hot buckets are prefiltered by a 512-bit sketch, in which each unit flips one bit.
_SKETCH_COLUMNS = tuple(f"bits{n}" for n in range(8))
# Sketches barely distinguish lines that allow more edits than this.
_MAX_SKETCHED_EDITS = 96
# Comparing this many sketches costs about as much as shuffling one more bucket member.
_SKETCHES_PER_MEMBER = 32
# Every line has a word sequence. Short lines also have a character sequence (spelled = true).
_SEQUENCE_KEY = ["node", "length", "spelled"]
_LINE_KEY = ["hash", "second_hash", "length"]
_POSITION_COLUMNS = ["doc_id", "line_no"]
# One addition counts SimHash votes for many bits (SWAR): first for seven words in 4-bit lanes,
# then for the whole line in 16-bit lanes, which hold up to _MAX_VOTES each.
_WORDS_PER_ROW = 7
_NARROW_LANES = 0x1111_1111_1111_1111
_LANES = 0x0001_0001_0001_0001
_MAX_VOTES = 2**14 - 1
# Wider blocks would barely reduce false positives.
_MAX_BLOCK_WIDTH = 8
_EDIT_CHUNK_LENGTH = 16
_MILLION = 1_000_000
# Sample one member in this many to estimate bucket sizes. This affects only candidate generation.
_COUNT_EVERY = 8
# Mark lists can't spill, so the words are written and read in partitions of this size.
_PARTITION_BYTES = 8 * 2**20
# Intermediate data is mostly hashes, which gain nothing from dictionary encoding or statistics.
_INTERMEDIATE_PARQUET_OPTIONS = {
    "parquet.block.size": _PARTITION_BYTES,
    "parquet.enable.dictionary": "false",
    "parquet.column.statistics.enabled": "false",
    "parquet.size.statistics.enabled": "false",
}
_LIST_STAGE_CONF = {
    "spark.sql.files.maxPartitionBytes": _PARTITION_BYTES,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": _PARTITION_BYTES,
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": 2**31 - 1,
    # Whole-stage codegen is required to scan a list without copying it for each mark.
    "spark.sql.codegen.wholeStage": "true",
}


def dedupe_lines(
    docs: DataFrame, min_similarity: float = 0.8, blocks: int = 6
) -> DataFrame:
    """Return each ``doc_id`` with deduplicated ``text``, original ``n_lines`` and ``n_removed``.

    Keeps the first occurrence in each cluster of lines, ordered by id and line number.
    Lines are split on line feeds. Blank lines are always kept, as are the line
    feeds between retained lines. See :func:`find_duplicate_lines` for the parameters.

    Null text is treated as one empty line. Rows with the same id are merged into one document,
    using the maximum text value. Rows with a null id pass through without deduplication.
    Long texts and lines aren't truncated, other columns are ignored, and empty input gives an
    empty result.
    """
    texts = deduplicate_by_id(docs)
    duplicates = _find_duplicates(texts, min_similarity, blocks)
    removed = duplicates.groupBy("doc_id").agg(collect_list("line_no").alias("removed"))
    removed = _broadcast_if_small(removed, duplicates, MAX_BROADCAST_LINES)
    split_docs = texts.join(removed, "doc_id", "left").selectExpr(
        "doc_id", r"split(text, '\n') AS lines", "coalesce(removed, array()) AS removed"
    )
    retained_sql = (
        "transform(array_except(sequence(0, size(lines) - 1), removed), n -> lines[n])"
    )
    return split_docs.selectExpr(
        "doc_id",
        rf"array_join({retained_sql}, '\n') AS text",
        "bigint(size(lines)) AS n_lines",
        "bigint(size(removed)) AS n_removed",
    )


def find_duplicate_lines(
    docs: DataFrame, min_similarity: float = 0.8, blocks: int = 6
) -> DataFrame:
    """Return each duplicate's ``doc_id``, zero-based ``line_no`` and the ``kept`` line's position.

    Args:
        min_similarity: Threshold for one minus the word-level edit distance divided by the longer
            line's word count. Where that allows no edits (up to four words by default), the
            normalised lines are compared by character instead.
        blocks: Number of SimHash blocks, an even number from 2 to 32. It doesn't affect the result.
            More blocks produce more false-positive candidates. Use 4 above a billion lines.
    """
    return _find_duplicates(deduplicate_by_id(docs), min_similarity, blocks)


def fingerprint_lines(texts: DataFrame) -> DataFrame:
    """Return the position, hash, length and both SimHash halves of each non-blank line.

    A line without letters counts as one word.
    """
    return _simhashes(_tokenize_lines(texts), *_POSITION_COLUMNS, "hash", "length")


def _tokenize_lines(texts: DataFrame) -> DataFrame:
    """Return each non-blank ``line`` with its position, hashed ``words`` and deduplication key."""
    lines = _explode_lines(texts).filter(r"line RLIKE r'(?U)\S'")
    tokenized = lines.selectExpr(
        "*", f"transform({_WORDS}, word -> xxhash64(word)) AS found"
    )
    words_sql = "if(size(found) = 0, array(xxhash64(line)), found) AS words"
    return tokenized.selectExpr(*lines.columns, words_sql).selectExpr(
        "*",
        "xxhash64(words) AS hash",
        "hash(words) AS second_hash",
        "size(words) AS length",
    )


def _simhashes(tokenized: DataFrame, *key_cols: str) -> DataFrame:
    """Compute the SimHash of each row's ``words``. ``key_cols`` must uniquely identify a row."""
    # Use feature hashing to cap the feature count of lines that could overflow a lane.
    capped_sql = f"transform(words, word -> pmod(word, {_MAX_VOTES}))"
    features = tokenized.selectExpr(
        *key_cols,
        f"array_distinct(if(length > {_MAX_VOTES}, {capped_sql}, words)) AS features",
    )
    offsets_sql = f"sequence(0, size(features) - 1, {_WORDS_PER_ROW})"
    chunks = features.selectExpr(
        *key_cols, "features", "size(features) voters", f"explode({offsets_sql}) at"
    )
    vote_exprs = [
        f"if(at + {n} < voters, xxhash64(features[at + {n}], {seed}), 0L) AS {half}_vote{n}"
        for seed, half in enumerate(_SIMHASH_COLUMNS)
        for n in range(_WORDS_PER_ROW)
    ]
    count_exprs = [
        " + ".join(
            f"({half}_vote{n} >> {shift} & {_NARROW_LANES})"
            for n in range(_WORDS_PER_ROW)
        )
        + f" AS {half}_count{shift}"
        for half in _SIMHASH_COLUMNS
        for shift in range(4)
    ]
    partial_counts = chunks.selectExpr(*key_cols, "voters", *vote_exprs).selectExpr(
        *key_cols, "voters", *count_exprs
    )
    sum_exprs = [
        expr(
            f"sum({half}_count{shift % 4} >> {shift - shift % 4} & {7 * _LANES}) {half}{shift}"
        )
        for half in _SIMHASH_COLUMNS
        for shift in range(16)
    ]
    # Adding this bias sets a lane's bit 14 exactly when over half of the features set the bit.
    carry = expr(f"({_MAX_VOTES} - max(voters) div 2) * {_LANES} AS carry")
    vote_totals = partial_counts.groupBy(*key_cols).agg(carry, *sum_exprs)
    majority_exprs = [
        " | ".join(
            f"shiftleft(shiftright({half}{shift} + carry, 14) & {_LANES}, {shift})"
            for shift in range(16)
        )
        + f" AS {half}"
        for half in _SIMHASH_COLUMNS
    ]
    return vote_totals.selectExpr(*key_cols, *majority_exprs)


def _find_duplicates(texts: DataFrame, min_similarity: float, blocks: int) -> DataFrame:
    if not 0 < min_similarity <= 1 or blocks not in range(2, 33, 2):
        raise ValueError(
            "min_similarity must lie in (0, 1], and blocks be even, from 2 to 32"
        )
    letters_sql = f"if({_scale_by_ppm_sql('length', _edit_rate(min_similarity))} = 0, {_LETTERS}, NULL) AS letters"
    content_cols = ["words", "letters"]
    # Only the line key needs the full 64-bit word hashes.
    truncated_hashes = expr(f"transform(words, word -> int(word & {2**31 - 1}))")
    # A single scan produces one row per occurrence and one row per distinct line.
    with session_options(texts.sparkSession, _INTERMEDIATE_PARQUET_OPTIONS):
        grouped = store(
            _tokenize_lines(texts)
            .selectExpr("*", letters_sql)
            .withColumn("words", truncated_hashes)
            .groupingSets(
                [_LINE_KEY + _POSITION_COLUMNS, _LINE_KEY + content_cols],
                *_LINE_KEY,
                *_POSITION_COLUMNS,
                *content_cols,
            )
            .agg(count("*").alias("copies"))
            .selectExpr(
                "*",
                f"{_CHARACTERS} AS characters",
                "monotonically_increasing_id() node",
            )
        )
        lines = grouped.filter("doc_id IS NULL")
        components = _cluster_similar_lines(
            lines.filter("letters IS DISTINCT FROM ''"), min_similarity, blocks
        )
    occurrences = grouped.filter("doc_id IS NOT NULL").select(
        *_LINE_KEY, *_POSITION_COLUMNS
    )
    duplicate_keys = store(
        lines.join(components, "node", "left")
        .filter("copies > 1 OR component IS NOT NULL")
        .selectExpr(*_LINE_KEY, "copies", "coalesce(component, node) AS component")
    )
    members = store(
        salted_join(
            occurrences, duplicate_keys, _LINE_KEY, "copies", _POSITION_COLUMNS
        ).select("component", *_POSITION_COLUMNS)
    )
    release_materialized(grouped, components, duplicate_keys)
    first_position = F.min(struct(*_POSITION_COLUMNS)).alias("kept")
    first_occurrences = store(
        members.groupBy("component").agg(count("*").alias("members"), first_position)
    )
    duplicates = store(
        salted_join(
            members, first_occurrences, ["component"], "members", _POSITION_COLUMNS
        )
        .filter("struct(doc_id, line_no) <> kept")
        .select(*_POSITION_COLUMNS, "kept")
    )
    release_materialized(members, first_occurrences)
    return duplicates


def _cluster_similar_lines(
    all_lines: DataFrame, min_similarity: float, blocks: int
) -> DataFrame:
    def verify_pairs(pairs: DataFrame) -> DataFrame:
        endpoints = store(ends_of(pairs))
        endpoint_lines = lines.join(
            _broadcast_if_small(endpoints, endpoints, MAX_BROADCAST_LINES), "node"
        )
        forms_sql = f"struct({_SYMBOLS} AS symbols, letters) AS forms"
        materialized.append(store(endpoint_lines.selectExpr("node", "tile", forms_sql)))
        release_materialized(endpoints)
        joined = join_endpoint_values(pairs, materialized[-1], "forms")
        is_similar = " OR ".join(
            _within_edit_distance_sql(field, edit_rate)
            for field in ("symbols", "letters")
        )
        return joined.filter(is_similar).select("a", "b")

    edit_rate = _edit_rate(min_similarity)
    # If even its longest possible match allows no edits, a line can have only exact duplicates.
    allows_edits = (
        f"{_scale_by_ppm_sql(f'ceil(length / {min_similarity}D)', edit_rate)} > 0"
    )
    _, total_units = _count_lines_and_units(all_lines)
    nodes = _filter_by_window_overlap(
        _build_sequences(all_lines).filter(allows_edits), edit_rate, total_units
    )
    content = all_lines.select(
        "node", "length", "copies", "words", "letters", "characters"
    )
    lines = store(
        content.join(
            _broadcast_if_small(nodes, nodes, MAX_BROADCAST_LINES), "node", "semi"
        )
    )
    release_materialized(nodes)
    n_lines, n_units = _count_lines_and_units(lines)
    fingerprints = store(
        _simhashes(lines.filter(allows_edits), "node", "length", "copies")
    )
    sequences = _build_sequences(lines).filter(allows_edits)
    pair_dfs, hot_member_dfs = zip(
        _find_simhash_candidates(fingerprints, blocks, n_lines * blocks),
        _find_block_candidates(sequences, edit_rate, n_units, total_units),
    )

    # The edit budget must cover a block's shift plus the remaining length difference.
    max_edits = _scale_by_ppm_sql("greatest(one.length, other.length)", edit_rate)
    length_diff = "abs(one.length - other.length)"
    prefilter = (
        f"{_hamming_distance_sql(_SKETCH_COLUMNS)} + {length_diff} <= greatest(one.leeway, other.leeway)"
        f" AND greatest({length_diff},"
        f" 2 * (one.first_at - other.last_at) + other.length - one.length,"
        f" 2 * (other.first_at - one.last_at) + one.length - other.length) <= {max_edits}"
    )
    materialized: list[DataFrame] = []
    members, candidates = (
        reduce(DataFrame.union, dfs) for dfs in (hot_member_dfs, pair_dfs)
    )
    components = linked_groups(
        members, prefilter, verify_pairs, few=8, pairs=candidates
    )
    release_materialized(lines, fingerprints, *pair_dfs, *hot_member_dfs, *materialized)
    return components


def _build_sequences(lines: DataFrame) -> DataFrame:
    word_sequences = lines.selectExpr(
        "node", "words AS units", "length", "false AS spelled"
    )
    short_lines = lines.filter("letters IS NOT NULL")
    return word_sequences.union(
        short_lines.selectExpr("node", "characters", "size(characters)", "true")
    )


def _count_lines_and_units(lines: DataFrame) -> tuple[int, int]:
    """Count the lines and their units (words, plus characters for short lines)."""
    unit_count_sql = "coalesce(sum(length + coalesce(length(letters), 0)), 0)"
    return lines.selectExpr("count(*)", unit_count_sql).first()


def _filter_by_window_overlap(
    sequences: DataFrame, edit_rate: int, n_units: int
) -> DataFrame:
    """Return each ``node`` with enough shared windows to have a match (q-gram count filter).

    An edit changes only the windows that cover it, so two similar lines share all the others.
    Windows are shuffled as lists of marks, each packing half of the bucket hash (the key) with the
    line's ``tag``. Key or tag collisions can only add false positives.
    """
    spark = sequences.sparkSession
    n_tasks, n_shards, n_lists = _plan_mark_partitions(spark, n_units)
    tagged = sequences.withColumn("tag", F.hash("node", "spelled"))
    windows = _hash_windows(tagged, edit_rate)
    very_hot_buckets = _find_very_hot_buckets(sequences, edit_rate)
    hot_lookup = _broadcast_if_small(
        very_hot_buckets, very_hot_buckets, MAX_BROADCAST_BUCKETS
    )
    shared_counts = (
        _build_mark_lists(
            windows.join(hot_lookup, "bucket", "anti"), n_lists, f"tag & {2**32 - 1}"
        )
        .selectExpr("marks", "posexplode(marks) AS (n, head)")
        .filter(f"{_same_key_sql(1)} OR {_same_key_sql(-1)}")
        .selectExpr("int(head << 32 >> 32) AS tag")
        .groupBy(expr(f"pmod(tag, {n_shards}) AS home"))
        .agg(collect_list("tag").alias("tags"))
        .selectExpr("home", "explode(tags) AS tag")
        .groupBy("home", "tag")
        .count()
    )
    hot_counts = windows.join(hot_lookup, "bucket", "semi").groupBy("tag").count()
    total_counts = (
        shared_counts.drop("home")
        .union(hot_counts)
        .groupBy("tag")
        .agg(F.sum("count").alias("shared"))
    )
    # The bound is non-decreasing in length, so it also holds for the shorter of two similar lines.
    width = _block_width(edit_rate)
    min_overlap = (
        f"length - {width // 2} - {_scale_by_ppm_sql('length', width * edit_rate)}"
    )
    candidates = tagged.join(total_counts.hint("shuffle_hash"), "tag").filter(
        f"shared >= {min_overlap}"
    )
    with session_options(
        spark, {**_LIST_STAGE_CONF, "spark.sql.shuffle.partitions": n_tasks}
    ):
        nodes = store(candidates.select("node"))
    release_materialized(very_hot_buckets)
    return nodes


def _within_edit_distance_sql(field: str, edit_rate: int) -> str:
    """Build a predicate that ``field`` of ``one`` and ``other`` is within the edit threshold.

    The chunk-wise distance is a much cheaper upper bound that confirms most near-duplicates.
    """
    left, right = f"one.{field}", f"other.{field}"
    max_length = f"greatest(length({left}), length({right}))"
    max_edits = _scale_by_ppm_sql(max_length, edit_rate)
    left_chunk, right_chunk = (
        f"substr({side}, at, {_EDIT_CHUNK_LENGTH})" for side in (left, right)
    )
    merge_sql = f"(edits, at) -> edits + if({left_chunk} = {right_chunk}, 0, levenshtein({left_chunk}, {right_chunk}))"
    upper_bound = (
        f"aggregate(sequence(1, {max_length}, {_EDIT_CHUNK_LENGTH}), 0, {merge_sql})"
    )
    within_threshold = f"{upper_bound} <= {max_edits} OR levenshtein({left}, {right}, {max_edits}) >= 0"
    return f"if({left} <> '', {within_threshold}, false)"


def _edit_rate(min_similarity: float) -> int:
    return round((1 - min_similarity) * _MILLION)


def _scale_by_ppm_sql(length: str, ppm: int) -> str:
    return f"int({length} * {ppm}L div {_MILLION})"


def _hamming_distance_sql(columns: tuple[str, ...]) -> str:
    return " + ".join(f"bit_count(one.{name} ^ other.{name})" for name in columns)


def _find_simhash_candidates(
    lines: DataFrame, blocks: int, total_blocks: int
) -> tuple[DataFrame, DataFrame]:
    """Return close fingerprint pairs that share a SimHash block, and the hot bucket members."""
    bits = 128 // blocks
    keys_sql = ", ".join(
        f"xxhash64('{half}{n}', length, shiftleft(shiftright({half}, {n * bits}), {64 - bits}))"
        for half in _SIMHASH_COLUMNS
        for n in range(blocks // 2)
    )
    bucketed = lines.selectExpr("*", f"explode(array({keys_sql})) AS bucket")
    hot_buckets = _find_hot_buckets(bucketed)
    hot_lookup = _broadcast_if_small(hot_buckets, hot_buckets, MAX_BROADCAST_BUCKETS)
    cold_members = bucketed.join(hot_lookup, "bucket", "anti").select(
        "bucket", "node", *_SIMHASH_COLUMNS
    )
    is_close = f"one.node < other.node AND {_hamming_distance_sql(_SIMHASH_COLUMNS)} <= {MAX_DIFFERING_BITS}"
    pairs = _pairs(cold_members, cold_members, is_close, total_blocks)
    sketch_sql = ", ".join(
        f"{half or '0L'} AS {name}"
        for half, name in zip_longest(_SIMHASH_COLUMNS, _SKETCH_COLUMNS)
    )
    max_distance_sql = f"{MAX_DIFFERING_BITS} AS leeway"
    item_sql = f"struct(copies typical, node, length, {sketch_sql}, {max_distance_sql}, 0 first_at, 0 last_at)"
    hot_members = store(
        bucketed.join(hot_lookup, "bucket", "semi").selectExpr(
            "bucket", f"{item_sql} AS item"
        )
    )
    release_materialized(hot_buckets)
    return pairs, hot_members


def _find_block_candidates(
    sequences: DataFrame, edit_rate: int, n_units: int, total_units: int
) -> tuple[DataFrame, DataFrame]:
    """Return the pairs that share enough blocks of ``units``, and the hot bucket members.

    ``n_units`` counts the units in ``sequences``, and ``total_units`` those in the whole corpus.
    """
    windows = _shared_windows(sequences, edit_rate, n_units)
    hot_buckets = _find_hot_buckets(windows, "at")
    hot_lookup = _broadcast_if_small(hot_buckets, hot_buckets, MAX_BROADCAST_BUCKETS)
    n_windows, batches = windows.count(), []
    n_batches = 1 + WAVES * n_windows // (total_units + 1)
    for batch_id in range(n_batches):
        probe_side = windows.filter(f"pmod(bucket, {n_batches}) = {batch_id}").join(
            hot_lookup, "bucket", "anti"
        )
        build_side = probe_side.filter(_is_block_start_sql(edit_rate))
        batches.append(
            _pairs(
                build_side,
                probe_side,
                _position_filter_sql(edit_rate),
                n_windows // n_batches,
                "one.length",
            )
        )
    hot_windows = windows.join(hot_lookup, "bucket")
    pairs = _filter_by_shared_blocks(
        reduce(DataFrame.union, batches), hot_windows, edit_rate
    )
    spans = _find_hot_bucket_members(hot_windows, edit_rate)
    release_materialized(windows, hot_buckets, *batches)
    sketches = _build_sketches(spans, sequences)
    rebucketed = _rebucket_spans(spans, sketches, sequences, edit_rate)
    # A substitution flips at most two sketch bits, and an insertion or deletion flips one.
    max_distance_sql = f"2 * {_scale_by_ppm_sql('length', edit_rate)} AS leeway"
    item_sql = f"struct(typical, node, length, {', '.join(_SKETCH_COLUMNS)}, {max_distance_sql}, first_at, last_at)"
    hot_members = store(
        rebucketed.join(sketches, _SEQUENCE_KEY).selectExpr(
            "bucket", f"{item_sql} AS item"
        )
    )
    release_materialized(spans, sketches, rebucketed)
    return pairs, hot_members


def _shared_windows(sequences: DataFrame, edit_rate: int, n_units: int) -> DataFrame:
    """Return all windows in buckets with a block and another window, plus a few false positives.

    Most windows have no match, and shuffling each as a row would dominate the cost. They are first
    shuffled as lists of 64-bit marks, each packing half of the bucket hash (``key``), a flag bit
    that is 0 for blocks, and the line's shard (``home``). Shared keys are then routed back to their
    shards.
    """
    spark = sequences.sparkSession
    n_tasks, n_shards, n_lists = _plan_mark_partitions(spark, n_units)
    sharded = sequences.withColumn("home", expr(f"pmod(hash(node), {n_shards})"))
    very_hot_buckets = _find_very_hot_buckets(sequences, edit_rate)
    hot_lookup = _broadcast_if_small(
        very_hot_buckets, very_hot_buckets, MAX_BROADCAST_BUCKETS
    )
    windows = _hash_windows(sharded, edit_rate).join(hot_lookup, "bucket", "anti")
    mark_lists = _build_mark_lists(
        windows, n_lists, f"if({_is_block_start_sql(edit_rate)}, 0L, {2**31}) | home"
    )
    distinct_keys = array_distinct(collect_list("key")).alias("keys")
    with session_options(
        spark, {**_LIST_STAGE_CONF, "spark.sql.shuffle.partitions": n_tasks}
    ):
        keys_by_shard = store(
            _find_shared_keys(mark_lists).groupBy("home").agg(distinct_keys)
        )

    lines, partitioned_keys = (
        df.repartition(n_tasks, "home") for df in (sharded, keys_by_shard)
    )
    keys = partitioned_keys.selectExpr(
        "home", "explode(keys) AS key", "true AS sent"
    ).hint("shuffle_hash")
    # Both sides are co-partitioned by shard, so avoid reshuffling the windows on the full join key.
    with session_options(
        spark, {"spark.sql.requireAllClusterKeysForCoPartition": "false"}
    ):
        shared = store(
            _hash_windows(lines, edit_rate)
            .selectExpr("*", "int(shiftright(bucket, 32)) AS key")
            .join(keys, ["home", "key"], "left")
            .join(hot_lookup, "bucket", "left")
            .filter("sent OR count IS NOT NULL")
            .select("bucket", *_SEQUENCE_KEY, "at")
        )
    release_materialized(very_hot_buckets, keys_by_shard)
    return shared


def _plan_mark_partitions(spark: SparkSession, n_units: int) -> tuple[int, int, int]:
    """Return the task, shard and list counts for the marks of ``n_units`` units."""
    n_tasks = max(get_task_count(spark), math.ceil(n_units / MARKS_PER_TASK))
    return n_tasks, 16 * n_tasks, max(4 * n_tasks, math.ceil(n_units / MARKS_PER_LIST))


def _build_mark_lists(windows: DataFrame, n_lists: int, low_bits_sql: str) -> DataFrame:
    """Pack windows into sorted lists of ``marks``, keyed by the upper 32 bits of the bucket."""
    mark_sql = f"bucket & {-(2**32)} | ({low_bits_sql}) AS mark"
    packed = windows.selectExpr(f"pmod(bucket, {n_lists}) AS list", mark_sql)
    return packed.groupBy("list").agg(expr("sort_array(collect_list(mark)) AS marks"))


def _same_key_sql(offset: int) -> str:
    return f"((get(marks, n + {offset}) >> 32) <=> (head >> 32))"


def _find_shared_keys(mark_lists: DataFrame) -> DataFrame:
    """Return ``home`` and ``key`` of sorted ``marks`` whose key has a block and another mark."""
    exploded = mark_lists.selectExpr("marks", "posexplode(marks) AS (n, head)")
    run_starts = exploded.filter(
        f"(head & {2**31}) = 0 AND {_same_key_sql(1)} AND NOT {_same_key_sql(-1)}"
    )
    length_cases = " ".join(
        f"WHEN NOT {_same_key_sql(2 * 4**n)} THEN {2 * 4**n}" for n in range(6)
    )
    run_sql = f"slice(marks, n + 1, CASE {length_cases} ELSE size(marks) END)"
    runs = run_starts.selectExpr(
        "int(head >> 32) AS key", f"explode({run_sql}) AS mark"
    )
    return runs.filter("(mark >> 32) = key").selectExpr(
        f"int(mark & {2**31 - 1}) AS home", "key"
    )


def _filter_by_shared_blocks(
    matches: DataFrame, hot_windows: DataFrame, edit_rate: int
) -> DataFrame:
    """Keep pairs where the number of unmatched blocks of ``a`` is within its edit budget.

    ``matches`` has a row per block of ``a`` found in ``b``. Hot blocks are assumed to match.
    """
    match_counts = matches.groupBy("a", "b", "length").count()
    hot_blocks = hot_windows.filter(_is_block_start_sql(edit_rate)).selectExpr(
        "node AS a", "length"
    )
    hot_counts = hot_blocks.groupBy("a", "length").agg(count("*").alias("unsought"))
    return store(
        match_counts.join(hot_counts, ["a", "length"], "left")
        .filter(f"count + coalesce(unsought, 0) > {_spare_blocks_sql(edit_rate)}")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
    )


def _find_hot_bucket_members(windows: DataFrame, edit_rate: int) -> DataFrame:
    """Bucket lines that can't skip a hot block with lines of similar length that contain it."""
    max_edits = _scale_by_ppm_sql("length", edit_rate)
    frequency_rank = (
        "row_number() OVER (PARTITION BY node, length ORDER BY count DESC, at) AS place"
    )
    min_band, length_band = (
        f"int(4 * log1p({length}))" for length in (f"length - {max_edits}", "length")
    )
    line_cols = (*_SEQUENCE_KEY, "count")
    required_blocks = store(
        windows.filter(_is_block_start_sql(edit_rate))
        .selectExpr("*", frequency_rank)
        .filter(f"place > {_spare_blocks_sql(edit_rate)}")
        .selectExpr(
            "bucket",
            f"explode(sequence({min_band}, {length_band})) AS band",
            "at",
            *line_cols,
        )
    )
    required_keys = store(required_blocks.select("bucket", "band").distinct())
    matching_windows = windows.selectExpr(
        "bucket", f"{length_band} AS band", "at", *line_cols
    ).join(
        _broadcast_if_small(required_keys, required_keys, MAX_BROADCAST_BUCKETS),
        ["bucket", "band"],
        "semi",
    )
    hot_members = store(
        required_blocks.unionByName(matching_windows)
        .groupBy(xxhash64("bucket", "band", "spelled").alias("bucket"), *line_cols)
        .agg(F.min("at").alias("first_at"), F.max("at").alias("last_at"))
    )
    release_materialized(required_blocks, required_keys)
    return hot_members


def _build_sketches(spans: DataFrame, sequences: DataFrame) -> DataFrame:
    """Compute each hot line's sketch, distinct unit count (``different``) and ``typical`` score.

    A high-scoring line consists mostly of frequent blocks, so it resembles most of its bucket.
    """
    lines = store(
        spans.groupBy(*_SEQUENCE_KEY).agg(expr("sum(count) div length AS typical"))
    )
    sketch_exprs = [
        expr(
            f"bit_xor(if((bit >> 6 & 7) = {n}, shiftleft(1L, bit & 63), 0L)) AS {name}"
        )
        for n, name in enumerate(_SKETCH_COLUMNS)
    ]
    hot_sequences = sequences.join(
        _broadcast_if_small(lines, lines, MAX_BROADCAST_LINES), _SEQUENCE_KEY
    )
    sketches = store(
        _explode_unit_occurrences(hot_sequences)
        .withColumn("bit", F.hash("unit", "nth"))
        .groupBy(*lines.columns)
        .agg(expr("count_if(nth = 1) AS different"), *sketch_exprs)
    )
    release_materialized(lines)
    return sketches


def _explode_unit_occurrences(sequences: DataFrame) -> DataFrame:
    """Explode ``units`` into rows of ``unit`` and its occurrence number in the line, ``nth``."""
    line_cols = sequences.drop("units").columns
    units = repartition_for_fanout(sequences, "node").select(
        *line_cols, explode("units").alias("unit")
    )
    unit_counts = units.groupBy(*line_cols, "unit").count()
    return unit_counts.selectExpr(
        *line_cols, "unit", "explode(sequence(1, count)) AS nth"
    )


def _rebucket_spans(
    spans: DataFrame, sketches: DataFrame, sequences: DataFrame, edit_rate: int
) -> DataFrame:
    """Rebucket ``spans`` where that lowers the cost, without losing any matching pairs.

    The buckets of a shared passage hold mostly the same lines, and so have the same ``leader``
    (the line with the highest ``typical`` score). Each leader's buckets are merged, then split
    by the words that the leader doesn't contain.
    """
    line_stats = sketches.select(*_SEQUENCE_KEY, "typical", "different")
    members = store(spans.drop("count").join(line_stats, _SEQUENCE_KEY))
    leaders = store(
        members.groupBy("bucket")
        .agg(
            expr("count(*) - 1 AS others"),
            expr("max(struct(typical, node)).node AS leader"),
        )
        .filter("others > 0")
    )
    with_leader = store(salted_join(members, leaders, ["bucket"], "others", ["node"]))
    release_materialized(members, leaders)

    max_edits = _scale_by_ppm_sql("length", edit_rate)
    pair_cost = f"if({max_edits} > {_MAX_SKETCHED_EDITS}, {max_edits}, 1 / {_SKETCHES_PER_MEMBER})"
    saving_sql = f"sum(1 + others * {pair_cost}) - max(least({max_edits}, different) + 1) AS saving"
    node_savings = store(
        with_leader.filter("NOT spelled")
        .groupBy("leader", "node")
        .agg(expr(saving_sql))
    )
    selected_leaders = store(
        node_savings.groupBy("leader")
        .agg(count("*").alias("followers"), F.sum("saving").alias("total"))
        .filter("total > 0")
    )
    leader_lookup = _broadcast_if_small(
        selected_leaders, selected_leaders, MAX_BROADCAST_BUCKETS
    )
    to_rebucket = store(lookup_join(node_savings, leader_lookup, ["leader"], "semi"))
    sorted_tokens = _sort_tokens_by_frequency(
        sequences.filter("NOT spelled"), to_rebucket
    )
    # Prefix filter: under any common ordering, similar lines share one of their first max_edits + 1
    # words. The leader's words sort last, and all lines whose prefix reaches them share one bucket.
    prefix_sql = (
        f"slice(array_append(array_except(tokens, shared), 0L), 1, {max_edits} + 1)"
    )
    words_sql = f"explode(array_distinct(transform({prefix_sql}, token -> token >> 32))) AS word"
    leader_tokens = selected_leaders.join(
        sorted_tokens.selectExpr("node AS leader", "tokens AS shared"), "leader"
    )
    reassigned = (
        salted_join(
            to_rebucket.join(sorted_tokens, "node"),
            leader_tokens,
            ["leader"],
            "followers",
            ["node"],
        )
        .selectExpr("leader", *_SEQUENCE_KEY, words_sql)
        .selectExpr(
            "xxhash64(leader, word) bucket",
            *_SEQUENCE_KEY,
            "0 first_at",
            "length last_at",
        )
    )
    unchanged = lookup_join(
        with_leader.filter("NOT spelled"), leader_lookup, ["leader"], "anti"
    )
    rebucketed = store(
        reassigned.union(
            unchanged.union(with_leader.filter("spelled")).select(*reassigned.columns)
        )
    )
    release_materialized(
        with_leader, node_savings, selected_leaders, to_rebucket, sorted_tokens
    )
    return rebucketed


def _sort_tokens_by_frequency(
    sequences: DataFrame, selected_nodes: DataFrame
) -> DataFrame:
    """Return each selected node's words as unique ``tokens``, sorted by ascending frequency.

    A token's upper 32 bits identify the word, and its lower 32 bits hold the occurrence number.
    """
    nodes = _broadcast_if_small(
        selected_nodes.select("node"), selected_nodes, MAX_BROADCAST_LINES
    )
    codes = expr(f"transform(units, word -> int({_CODE}))")
    lines = store(sequences.join(nodes, "node", "semi").withColumn("units", codes))
    postings = lines.selectExpr("node", "explode(array_distinct(units)) AS bucket")
    frequent_words = _find_hot_buckets(postings, "bucket")
    counts = _broadcast_if_small(
        frequent_words.toDF("unit", "count"), frequent_words, MAX_BROADCAST_BUCKETS
    )
    sort_key = "shiftleft(bigint(4 * log1p(coalesce(count, 0))), 21) + unit"
    sorted_tokens = store(
        lookup_join(_explode_unit_occurrences(lines), counts, ["unit"])
        .groupBy(*_SEQUENCE_KEY)
        .agg(
            expr(f"sort_array(collect_list(shiftleft({sort_key}, 32) + nth)) AS tokens")
        )
    )
    release_materialized(lines, frequent_words)
    return sorted_tokens


def _block_width(edit_rate: int) -> int:
    return max(1, min((_MILLION - 1) // max(edit_rate, 1), _MAX_BLOCK_WIDTH))


def _last_position_sql(length: str, edit_rate: int) -> str:
    width = _block_width(edit_rate)
    return f"greatest({_scale_by_ppm_sql(length, width * edit_rate)}, {length} - {width // 2 + 1})"


def _is_block_start_sql(edit_rate: int) -> str:
    return f"at % {_block_width(edit_rate)} = 0"


def _spare_blocks_sql(edit_rate: int) -> str:
    last_block_index = (
        f"{_last_position_sql('length', edit_rate)} div {_block_width(edit_rate)}"
    )
    return f"{last_block_index} - {_scale_by_ppm_sql('length', edit_rate)}"


def _hash_windows(sequences: DataFrame, edit_rate: int, stride: int = 1) -> DataFrame:
    """Hash a block-width sliding window of ``units`` to a ``bucket`` every ``stride`` positions.

    A line's blocks are contiguous, begin before its first unit and may extend past its last.
    """
    width = _block_width(edit_rate)
    line_cols = sequences.drop("units").columns
    units_sql = ", ".join(
        f"get(units, at + {n - (width - 1) // 2})" for n in range(width)
    )
    first = f"pmod(hash(node), {stride})"
    last = _last_position_sql("length", edit_rate)
    positions_sql = (
        f"if({first} <= {last}, sequence({first}, {last}, {stride}), array())"
    )
    exploded = sequences.selectExpr("*", f"explode({positions_sql}) AS at")
    return exploded.selectExpr(f"xxhash64({units_sql}) AS bucket", *line_cols, "at")


def _position_filter_sql(edit_rate: int) -> str:
    """Build a predicate that a block of the longer line, ``one``, can align with ``other``.

    At least one unchanged block has no more edits than blocks on either side. Edits before it
    account for its shift, and edits after it for the remaining length difference.
    """
    width = _block_width(edit_rate)
    length_diff = "one.length - other.length"
    shift = "other.at - one.at"
    block_index = f"one.at div {width}"
    last_block_index = f"{_last_position_sql('one.length', edit_rate)} div {width}"
    return (
        f"({length_diff} > 0 OR {length_diff} = 0 AND one.node > other.node)"
        f" AND {length_diff} <= {_scale_by_ppm_sql('one.length', edit_rate)}"
        f" AND abs({shift}) <= {block_index} AND abs({length_diff} + {shift}) <= {last_block_index} - {block_index}"
    )


def _find_very_hot_buckets(sequences: DataFrame, edit_rate: int) -> DataFrame:
    return _filter_frequent_buckets(
        _hash_windows(sequences, edit_rate, _COUNT_EVERY * HUGE_CROWDS)
    )


def _find_hot_buckets(members: DataFrame, *sampling_cols: str) -> DataFrame:
    return _filter_frequent_buckets(
        members.filter(pmod(F.hash("node", *sampling_cols), lit(_COUNT_EVERY)) == 0)
    )


def _filter_frequent_buckets(sample: DataFrame) -> DataFrame:
    return store(
        sample.groupBy("bucket").count().filter(f"count * {_COUNT_EVERY} >= {CROWD}")
    )


def _pairs(
    held: DataFrame, sought: DataFrame, condition: str, n_held: int, *also: str
) -> DataFrame:
    """Hash join ``held`` (build) and ``sought`` (probe) on bucket, giving nodes ``a`` and ``b``."""
    n_tasks = max(
        get_task_count(held.sparkSession), math.ceil(n_held / BLOCKS_PER_TASK)
    )
    build_side, probe_side = (
        df.repartition(n_tasks, "bucket") for df in (held, sought)
    )
    joined = probe_side.alias("other").join(
        build_side.alias("one").hint("shuffle_hash"), "bucket"
    )
    return store(
        joined.filter(condition).selectExpr("one.node AS a", "other.node AS b", *also)
    )


def _broadcast_if_small(df: DataFrame, size_df: DataFrame, max_rows: int) -> DataFrame:
    return broadcast(df) if size_df.count() <= max_rows else df


def _explode_lines(texts: DataFrame) -> DataFrame:
    texts_with_id = texts.filter("doc_id IS NOT NULL")
    return texts_with_id.selectExpr(
        "doc_id", r"posexplode(split(text, '\n')) AS (line_no, line)"
    )
