"""Exact matching of strings within a small edit distance, without comparing all pairs.

Candidates are generated by joining on hashed signatures that any two matching strings must share.
They are then verified on the strings themselves, so hash collisions only affect performance.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    length,
    levenshtein,
    lit,
    sequence,
    when,
    xxhash64,
)

from reelmill.session import materialize, repartition_for_fanout


def edit_distance_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    text_col: str,
    max_edits: int,
    match_col: str,
) -> DataFrame:
    """Return (``text_col``, ``match_col``) pairs with equal ``keys`` and at most ``max_edits`` edits.

    Each right string is split into ``max_edits + 1`` segments, at least one of which must appear
    unchanged near its original position (Li et al., "Pass-Join", 2011). Strings sharing a segment
    form a block. A common phrase produces a skewed block, whose strings are instead joined on their
    variants with up to ``max_edits`` deletions. Each block uses the cheaper strategy, so the work
    per string is bounded by its length, regardless of the number of strings.
    """
    sides = [
        materialize(side.select(*keys, col(text_col).alias("text")).dropna().distinct())
        for side in (left, right)
    ]
    probes = _explode_segments(sides[0], keys, max_edits, _probe_placements(max_edits))
    entries = _explode_segments(
        sides[1], keys, max_edits, [(0, segment, 0) for segment in range(max_edits + 1)]
    )
    skewed_blocks = materialize(_find_skewed_blocks(probes, entries, max_edits))
    probes, entries = (
        _build_signatures(side, skewed_blocks, keys, max_edits)
        for side in (probes, entries)
    )
    distance = levenshtein(text_col, match_col, max_edits).alias("distance")
    return (
        probes.withColumnRenamed("text", text_col)
        .join(entries.withColumnRenamed("text", match_col), ["signature", *keys])
        .select(*keys, text_col, match_col, distance)
        .filter("distance >= 0")
        .distinct()
    )


def find_single_edit_links(
    df: DataFrame, node_col: str, keys: Sequence[str], text_col: str
) -> DataFrame:
    """Return edges between node ids with the same connectivity as all pairs one edit apart.

    Strings that differ only at one position are all linked to one representative, so there is at
    most one edge per character. These groups are bounded by the alphabet size, so none is a hot key.
    ``df`` is read twice, and the ids in ``node_col`` must be stable.
    """
    position = explode(sequence(lit(0), length(text_col))).alias("gap")
    variant = _delete_char_at(text_col, "gap")
    signature = xxhash64(*keys, variant).alias("hash")
    hashed = (
        repartition_for_fanout(df)
        .select("*", position)
        .select(node_col, "gap", signature)
    )
    hash_window = Window.partitionBy("hash")
    flagged = hashed.withColumn(
        "shared", F.min(node_col).over(hash_window) < F.max(node_col).over(hash_window)
    )
    candidates = flagged.filter("shared").join(df, node_col).withColumn("rest", variant)
    deletion_match = F.min(when(col("gap") == 0, col(node_col))).over(
        Window.partitionBy(*keys, "rest")
    )
    substitution_match = F.min(node_col).over(Window.partitionBy(*keys, "rest", "gap"))
    return candidates.select(
        node_col, coalesce(deletion_match, substitution_match).alias("linked")
    )


def _probe_placements(max_edits: int) -> list[tuple[int, int, int]]:
    """Return the (length difference, segment index, shift) combinations to probe.

    At least one unchanged segment has at most one edit per preceding segment and at most one per
    following segment, which bounds its shift from both ends.
    """
    return [
        (length_diff, segment, shift)
        for length_diff in range(-max_edits, max_edits + 1)
        for segment in range(max_edits + 1)
        for shift in range(-segment, segment + 1)
        if abs(shift + length_diff) <= max_edits - segment
    ]


def _explode_segments(
    df: DataFrame,
    keys: Sequence[str],
    max_edits: int,
    placements: list[tuple[int, int, int]],
) -> DataFrame:
    """Emit a row per string and placement, with its ``block`` and non-segment text (``rest``)."""
    placement_structs = ", ".join(f"struct{placement}" for placement in placements)
    match_length = "length(text) + longer"
    segments = (
        repartition_for_fanout(df)
        .selectExpr(
            "*", f"inline(array({placement_structs})) AS (longer, segment, shift)"
        )
        .selectExpr(
            "*",
            f"{match_length} AS size",
            f"int(({match_length}) * segment div {max_edits + 1}) + shift AS start",
            f"int(({match_length}) * (segment + 1) div {max_edits + 1}) + shift AS stop",
        )
        .filter("size >= 0 AND start >= 0 AND stop <= length(text)")
    )
    segment_text = expr("substr(text, start + 1, stop - start)")
    return segments.select(
        *keys,
        "text",
        xxhash64(*keys, "size", "segment", segment_text).alias("block"),
        expr("left(text, start) || substr(text, stop + 1) AS rest"),
    )


def _find_skewed_blocks(
    probes: DataFrame, entries: DataFrame, max_edits: int
) -> DataFrame:
    """Return the blocks with more candidate pairs than estimated deletion variants."""
    members = probes.selectExpr("*", "true AS probe").union(
        entries.selectExpr("*", "false")
    )
    variant_count = (
        f"sum(power(length(rest) + 1, {max_edits}) / factorial({max_edits}))"
    )
    return (
        members.groupBy("block")
        .agg(
            expr(
                f"double(count_if(probe)) * count_if(NOT probe) > {variant_count} AS crowded"
            )
        )
        .filter("crowded")
    )


def _build_signatures(
    df: DataFrame, skewed_blocks: DataFrame, keys: Sequence[str], max_edits: int
) -> DataFrame:
    """Hash each string's block and, if skewed, each variant with up to ``max_edits`` deletions."""
    df = df.join(skewed_blocks, "block", "left").selectExpr(
        *keys, "text", "block", "if(crowded, rest, '') AS rest"
    )
    # To avoid duplicate variants, delete from right to left and only at the end of a run of equal
    # characters. Position 0 deletes nothing.
    df = df.withColumn("gap", length("rest") + 1)
    for _ in range(max_edits):
        df = df.withColumn("gap", explode(expr("sequence(0, greatest(gap - 1, 0))")))
        df = df.filter("gap = 0 OR substr(rest, gap, 1) <> substr(rest, gap + 1, 1)")
        df = df.withColumn("rest", _delete_char_at("rest", "gap"))
    return df.select(*keys, "text", xxhash64("block", "rest").alias("signature"))


def _delete_char_at(text_col: str, position_col: str) -> Column:
    """Delete the character at a 1-based position; position 0 leaves the string unchanged."""
    return expr(
        f"left({text_col}, {position_col} - 1) || substr({text_col}, {position_col} + 1)"
    )
