"""Exact Jaccard similarity self-join on word shingles, using vertical partitioning.

Shingles are range-partitioned into fragments by their 64-bit hashes, and each document is split
into one segment per fragment (Rong et al., "Fast and scalable distributed set similarity joins
for big data analytics", 2017). Fragments are processed independently:

1. Each fragment computes document frequencies and drops shingles that occur in only one document.
   These cannot contribute to an overlap, and dropping them prunes most documents. Frequent
   shingles are salted across fragments.
2. Prefix filtering generates candidate pairs: similar documents share one of their rarest shingles.
3. Each fragment computes a pair's partial overlap, and the sum is checked against the threshold.

Identical sets are deduplicated first, and pairs that are already connected are not compared.
"""

from __future__ import annotations

import math
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr

from reelmill.executors import Batches, map_batches
from reelmill.llm.batches import (
    bounds_of,
    list_array,
    ranges,
    row_numbers,
    run_bounds,
    text_slices,
    values_of,
)
from reelmill.llm.corpus import (
    deduplicate_by_id,
    original_columns,
    select_texts_with_row,
)
from reelmill.llm.hashing import HashIndex, mix
from reelmill.llm.linking import ends_of, linked_groups, join_endpoint_values
from reelmill.llm.runtime import store
from reelmill.llm.shingles import shingle_sets
from reelmill.operators.joins import salted_join
from reelmill.session import release_materialized, get_task_count

FRAGMENT_SHINGLES = 2**20
# Only a small fraction of shingles are shared, so overlap counting uses fewer, wider fragments.
OVERLAP_FRAGMENTS = 8
# Cap the number of frequent shingles to limit the broadcast size.
MAX_FREQUENT_SHINGLES = 2**17
# Minimum document frequency within a single slice for a shingle to qualify as frequent.
MIN_SLICE_DOCUMENTS = 6

_MAX_FREQUENCY = 2**30
_PROFILE_SCHEMA = (
    "doc_id bigint, hash bigint, check bigint, count bigint, is_document boolean"
)
_POSTINGS_SCHEMA = "target bigint, docs array<bigint>, shingles array<bigint>"
_SETS_SCHEMA = (
    "node long, size long, shared long, prefix array<long>, segments array<array<long>>"
)


class _PartitionPlan(NamedTuple):
    """Partitioning settings. ``ubiquitous`` indexes the frequent shingles by ascending frequency."""

    width: int
    waves: int
    fragments: int
    ubiquitous: Broadcast[HashIndex]


def find_near_duplicate_groups(
    docs: DataFrame,
    width: int = 5,
    min_percent: int = 75,
    num_waves: int = 2,
    fragment_shingles: int = FRAGMENT_SHINGLES,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id`` (its group's minimum ID) per document.

    Two documents match if the Jaccard similarity of their ``width``-word shingles is at least
    ``min_percent``; see :func:`~reelmill.llm.shingles.shingle_sets`. Groups are the connected
    components of these matches. Each task holds roughly ``fragment_shingles`` shingles at a time.
    Fragments are shuffled in ``num_waves`` passes; each rereads the texts but needs disk space
    only for its own fragments.

    Null texts and texts without words have no shingles and no matches. Rows with the same ID are
    merged into one document using ``max(text)``. Rows with a null ID have no matches or component.
    Text is never truncated, extra columns are ignored, and empty input produces no rows.
    """
    if width < 1 or num_waves < 1 or not 0 < min_percent <= 100:
        raise ValueError(
            "width and waves must be positive, and min_percent lie from 1 to 100"
        )
    texts = deduplicate_by_id(docs)
    profile = store(
        map_batches(texts, partial(_profile_shingles, width=width), _PROFILE_SCHEMA)
    )
    fingerprints = profile.filter("is_document").selectExpr(
        "doc_id", "hash", "check", "count AS size"
    )
    distinct_sets = store(
        fingerprints.filter("size > 0 AND doc_id IS NOT NULL")
        .groupBy("hash", "check", "size")
        .agg(F.min("doc_id").alias("node"), F.count("*").alias("copies"))
    )
    layout = _plan_partitions(profile, width, num_waves, fragment_shingles)
    candidate_sets = _build_shared_shingle_sets(
        texts.filter("doc_id IS NOT NULL"), distinct_sets, layout, min_percent
    )
    components = _cluster_similar_sets(candidate_sets, min_percent)
    component_stats = components.groupBy("component").agg(
        expr("min(node) least"), expr("count(*) n")
    )
    labelled_nodes = salted_join(
        components, component_stats, ["component"], "n", ["node"]
    )
    component_lookup = store(
        distinct_sets.join(labelled_nodes, "node", "left").filter(
            "copies > 1 OR least IS NOT NULL"
        )
    )
    release_materialized(distinct_sets, candidate_sets, components)
    labelled_docs = salted_join(
        fingerprints,
        component_lookup,
        ["hash", "check", "size"],
        "copies",
        ["doc_id"],
        "left",
    )
    return labelled_docs.selectExpr(
        "doc_id",
        "size AS n_shingles",
        "if(doc_id IS NULL, NULL, coalesce(least, node, doc_id)) AS component_id",
    )


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, min_percent: int = 75
) -> DataFrame:
    """Return the unmodified rows with the smallest ID in each near-duplicate group.

    See :func:`find_near_duplicate_groups`. Rows with a null ID or no words are kept, and rows
    with the same ID are kept or dropped together.
    Text is never truncated, extra columns may have any name, and empty input produces no rows.
    """
    duplicates = find_near_duplicate_groups(docs, width, min_percent).filter(
        "doc_id <> component_id"
    )
    deduplicated = select_texts_with_row(docs).join(
        store(duplicates.select("doc_id")), "doc_id", "anti"
    )
    return deduplicated.selectExpr(*original_columns(docs))


def _profile_shingles(batches: Batches, width: int) -> Batches:
    """Yield each document's shingle count and two set checksums, plus frequent shingles per slice."""
    for batch in text_slices(batches):
        shingles, bounds = shingle_sets(batch["text"], width)
        checksums = [
            np.diff(bounds_of(hashes.view(np.int64))[bounds])
            for hashes in (shingles, mix(shingles.copy()))
        ]
        column_names = ["doc_id", "hash", "check", "count", "is_document"]
        is_document = np.ones(len(batch), bool)
        yield pa.record_batch(
            [batch["doc_id"], *checksums, np.diff(bounds), is_document], column_names
        )

        shingles.sort()
        runs = run_bounds(shingles)
        frequent_runs = np.flatnonzero(np.diff(runs) >= MIN_SLICE_DOCUMENTS)
        hashes, counts = (
            shingles[runs[frequent_runs]].view(np.int64),
            runs[frequent_runs + 1] - runs[frequent_runs],
        )
        nulls = pa.nulls(len(frequent_runs), pa.int64())
        yield pa.record_batch(
            [nulls, hashes, nulls, counts, np.zeros(len(frequent_runs), bool)],
            column_names,
        )


def _plan_partitions(
    profile: DataFrame, width: int, num_waves: int, fragment_shingles: int
) -> _PartitionPlan:
    spark = profile.sparkSession
    total_shingles = (
        profile.filter("is_document").selectExpr("coalesce(sum(count), 0)").first()[0]
    )
    fragments_per_wave = max(
        get_task_count(spark), math.ceil(total_shingles / fragment_shingles / num_waves)
    )
    counts = (
        profile.filter("NOT is_document")
        .groupBy("hash")
        .agg(F.sum("count").alias("count"))
    )
    frequent_shingles = (
        counts.orderBy(desc("count"), "hash").limit(MAX_FREQUENT_SHINGLES).toArrow()
    )
    index = HashIndex(frequent_shingles["hash"].to_numpy()[::-1].astype(np.uint64))
    return _PartitionPlan(
        width,
        num_waves,
        fragments_per_wave * num_waves,
        spark.sparkContext.broadcast(index),
    )


def _build_shared_shingle_sets(
    texts: DataFrame, distinct_sets: DataFrame, layout: _PartitionPlan, min_percent: int
) -> DataFrame:
    """Return the shared shingles of each distinct set that has enough to reach the threshold."""
    wave_postings = [
        store(
            map_batches(
                texts,
                partial(_partition_shingles, layout=layout, wave=wave),
                _POSTINGS_SCHEMA,
            )
            .groupBy("target")
            .applyInArrow(
                lambda segments: _build_shared_postings(segments, layout),
                f"{_POSTINGS_SCHEMA}, frequencies array<int>",
            )
        )
        for wave in range(layout.waves)
    ]

    def add_target_partition(batches: Batches) -> Batches:
        for batch in batches:
            targets = _hash_range_index(
                _hash_ids(batch["node"].to_numpy()), layout.fragments
            )
            yield batch.append_column("target", pa.array(targets, pa.int64()))

    canonical_docs = map_batches(
        distinct_sets.select("node", "size"),
        add_target_partition,
        "node bigint, size bigint, target bigint",
    )
    cogrouped = (
        reduce(DataFrame.union, wave_postings)
        .groupBy("target")
        .cogroup(canonical_docs.groupBy("target"))
    )
    candidate_sets = store(
        cogrouped.applyInArrow(
            lambda postings, nodes: _build_candidate_sets(postings, nodes, min_percent),
            _SETS_SCHEMA,
        )
    )
    release_materialized(*wave_postings)
    return candidate_sets


def _partition_shingles(batches: Batches, layout: _PartitionPlan, wave: int) -> Batches:
    """Yield one row of document-shingle postings per slice and fragment in this wave."""
    fragments_per_wave = layout.fragments // layout.waves
    for batch in text_slices(batches):
        shingles, bounds = shingle_sets(batch["text"], layout.width)
        fragment_ids = _hash_range_index(shingles, layout.fragments)
        wave_indices = np.flatnonzero(
            (fragment_ids >= wave * fragments_per_wave)
            & (fragment_ids < (wave + 1) * fragments_per_wave)
        )
        doc_ids = (
            batch["doc_id"]
            .to_numpy()
            .repeat(np.diff(np.searchsorted(wave_indices, bounds)))
        )
        shingles = shingles[wave_indices]
        fragment_ids = fragment_ids[wave_indices]
        frequent_indices = np.flatnonzero(layout.ubiquitous.value.find(shingles) >= 0)
        salts = mix(
            shingles[frequent_indices] + doc_ids[frequent_indices].view(np.uint64)
        )
        fragment_ids[frequent_indices] = wave * fragments_per_wave + _hash_range_index(
            salts, fragments_per_wave
        )
        yield from _group_by_target(
            fragment_ids, docs=doc_ids, shingles=shingles.view(np.int64)
        ).to_batches()


def _build_shared_postings(segments: pa.Table, layout: _PartitionPlan) -> pa.Table:
    """Return a fragment's shared shingles and their frequencies, partitioned by document ID."""
    doc_ids = values_of(segments["docs"])[0]
    shingles = values_of(segments["shingles"])[0]
    sorted_shingles = np.sort(shingles)
    runs = run_bounds(sorted_shingles)
    shared_runs = np.flatnonzero(np.diff(runs) > 1)
    counts = np.append(runs[shared_runs + 1] - runs[shared_runs], 1).clip(
        max=_MAX_FREQUENCY
    )
    hashes = shingles.view(np.uint64)
    frequencies = counts[
        HashIndex(sorted_shingles[runs[shared_runs]].view(np.uint64)).find(hashes)
    ]
    # Local counts of salted shingles are incomplete, so all fragments sort them last by global rank.
    ranks = layout.ubiquitous.value.find(hashes)
    frequencies = np.where(ranks < 0, frequencies, _MAX_FREQUENCY + 1 + ranks).astype(
        np.int32
    )
    shared_indices = np.flatnonzero(frequencies > 1)
    return _group_by_target(
        _hash_range_index(_hash_ids(doc_ids[shared_indices]), layout.fragments),
        docs=doc_ids[shared_indices],
        shingles=shingles[shared_indices],
        frequencies=frequencies[shared_indices],
    )


def _build_candidate_sets(
    postings: pa.Table, canonical_docs: pa.Table, min_percent: int
) -> pa.Table:
    """Build the rarest-first prefix and segments of each canonical document that can still match."""
    doc_ids, shingles, frequencies = (
        values_of(postings[name])[0] for name in ("docs", "shingles", "frequencies")
    )
    nodes = canonical_docs["node"].to_numpy()
    sizes = canonical_docs["size"].to_numpy()
    node_indices = HashIndex(_hash_ids(nodes)).find(_hash_ids(doc_ids))
    shared_counts = np.bincount(node_indices + 1, minlength=len(nodes) + 1)[1:]
    overlap_slack = shared_counts - -(-sizes * min_percent // 100)
    is_candidate = overlap_slack >= 0
    posting_mask = np.append(is_candidate, False)[node_indices]
    shingles = shingles[posting_mask]
    frequencies = frequencies[posting_mask]
    node_indices = (np.cumsum(is_candidate) - 1)[node_indices[posting_mask]]

    hash_order = np.argsort(shingles)
    frequency_order = hash_order[
        np.argsort((node_indices << 32 | frequencies)[hash_order], kind="stable")
    ]
    shingles = shingles[frequency_order]
    bounds = bounds_of(shared_counts[is_candidate])
    prefix_indices, prefix_bounds = ranges(bounds[:-1], overlap_slack[is_candidate] + 1)

    num_candidates = len(bounds) - 1
    segment_ids = row_numbers(bounds) * np.int64(OVERLAP_FRAGMENTS)
    segment_ids += _hash_range_index(shingles.view(np.uint64), OVERLAP_FRAGMENTS)
    segment_bounds = bounds_of(
        np.bincount(segment_ids, minlength=num_candidates * OVERLAP_FRAGMENTS)
    )
    segment_lists = list_array(shingles[np.argsort(segment_ids)], segment_bounds)
    return pa.table(
        {
            "node": nodes[is_candidate],
            "size": sizes[is_candidate],
            "shared": shared_counts[is_candidate],
            "prefix": list_array(shingles[prefix_indices], prefix_bounds),
            "segments": list_array(
                segment_lists, np.arange(num_candidates + 1) * OVERLAP_FRAGMENTS
            ),
        }
    )


def _cluster_similar_sets(candidate_sets: DataFrame, min_percent: int) -> DataFrame:
    def build_threshold_predicate(overlap_expr: str, size_sum_expr: str) -> str:
        return (
            f"{100 + min_percent} * {overlap_expr} >= {min_percent} * ({size_sum_expr})"
        )

    def verify_pairs(pairs: DataFrame) -> DataFrame:
        endpoints = ends_of(pairs).join(candidate_sets, "node")
        segments = endpoints.selectExpr(
            "node", "tile", "size", "posexplode(segments) (fragment, own)"
        )
        segment_pairs = join_endpoint_values(
            pairs, segments, "struct(size, own)", ["fragment"]
        )
        partial_overlaps = segment_pairs.selectExpr(
            "a",
            "b",
            "one.size + other.size AS sizes",
            "size(array_intersect(one.own, other.own)) AS overlap",
        )
        total_overlaps = partial_overlaps.groupBy("a", "b", "sizes").agg(
            F.sum("overlap").alias("overlap")
        )
        return total_overlaps.filter(
            build_threshold_predicate("overlap", "sizes")
        ).select("a", "b")

    # Positional filter: overlap is bounded by each set's suffix length from the first common shingle.
    prefix_entries = candidate_sets.selectExpr(
        "node", "size", "shared", "posexplode(prefix) AS (place, bucket)"
    ).selectExpr("bucket", "node", "size", "shared - place AS reach")
    bucket_stats = store(
        prefix_entries.groupBy("bucket")
        .agg(F.count("*").alias("entries"), F.min("size").alias("least_size"))
        .filter("entries > 1")
    )
    bucket_members = store(
        salted_join(prefix_entries, bucket_stats, ["bucket"], "entries", ["node"])
        .filter(build_threshold_predicate("reach", "size + least_size"))
        .selectExpr(
            "bucket", "struct(reach / size AS centrality, node, size, reach) AS item"
        )
    )
    positional_filter = build_threshold_predicate(
        "least(one.reach, other.reach)", "one.size + other.size"
    )
    components = linked_groups(bucket_members, positional_filter, verify_pairs, few=3)
    release_materialized(bucket_stats, bucket_members)
    return components


def _hash_range_index(hashes: np.ndarray, count: int) -> np.ndarray:
    """Assign each hash to one of ``count`` equal-width ranges of the hash space."""
    return ((hashes >> np.uint64(32)) * np.uint64(count) >> np.uint64(32)).view(
        np.int64
    )


def _hash_ids(ids: np.ndarray) -> np.ndarray:
    return mix(ids.astype(np.uint64))


def _group_by_target(targets: np.ndarray, **columns: np.ndarray) -> pa.Table:
    """Return one row per target partition, collecting each column's values into a list."""
    order = np.argsort(
        targets.astype(np.min_scalar_type(targets.max(initial=0))), kind="stable"
    )
    bounds = run_bounds(targets[order])
    list_columns = {
        name: list_array(values[order], bounds) for name, values in columns.items()
    }
    return pa.table({"target": targets[order[bounds[:-1]]], **list_columns})
