"""Approximate nearest neighbour search by cosine similarity, using shifted Hilbert curves.

Spark range-partitions the vectors along each curve. A query is compared with the rows in a window
around its key on every curve. The top candidates from all windows are then merged and ranked by
exact cosine similarity.

The required window size depends on the data: small for clustered embeddings, and a large part of
the table for uniformly distributed ones. It is therefore calibrated by answering a bounded sample
of queries by brute force and choosing the smallest window that meets the target recall. If the
windows are so large that scoring costs more than indexing, the number of curves is doubled until
it doesn't, since many small windows contain fewer rows in total than a few large ones.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    count_if,
    expr,
    spark_partition_id,
    xxhash64,
)

from reelmill.executors import Batches, map_batches
from reelmill.llm.batches import run_bounds, values_of
from reelmill.llm.hilbert import ShiftedCurves
from reelmill.llm.runtime import store
from reelmill.session import release_materialized

CELL_ROWS = 2048
QUERIES_PER_TASK = 4096
QUERIES_PER_PRODUCT = 256
KEYS_PER_BATCH = 2**17
# Doubling the curves saves about 30% of the comparisons but doubles the vector shuffle. This is
# assumed to pay off once the average row falls in more than this many windows per curve.
WINDOWS_PER_ROW = 1000

_MATCH_SCHEMA = "query_id bigint, vec_id bigint, score double"
_VALID_VECTOR_FILTER = (
    "vec_id IS NOT NULL AND exists(embedding, x -> x <> 0)"
    " AND forall(embedding, x -> x IS NOT NULL AND abs(x) < double('inf'))"
)


class SearchResult(NamedTuple):
    """The neighbours found, with the curve count, window radius in rows and sample recall."""

    neighbours: DataFrame
    curves: int
    reach: int
    recall: float


class _CurveIndex(NamedTuple):
    """The ``position`` (number of preceding rows) of every row and query on each ``curve``."""

    rows: DataFrame
    queries: DataFrame
    total: int
    stored: DataFrame


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 5,
    num_curves: int = 8,
    target_recall: float = 0.96,
    sample_rows: int = 512,
    cell_rows: int = CELL_ROWS,
    max_curves: int = 128,
) -> SearchResult:
    """Find the approximate ``k`` nearest neighbours of each query.

    Both inputs need ``vec_id`` and ``embedding`` columns. The neighbours are returned as
    ``query_id``, a 1-based ``rank``, ``vec_id`` and ``score``. A query never matches its own id,
    and ties go to the smaller id.

    Every vector is indexed. Up to ``sample_rows`` vectors are used to fit the curves, and up to
    as many queries to tune the window radius and the number of curves, from ``num_curves`` to
    ``max_curves``. The radius is calibrated to ``target_recall`` for any number of curves.

    Rows are dropped if the id or vector is null, or if the vector is zero, contains a null or
    non-finite value, or doesn't have the most common dimension. Ids are deduplicated by keeping
    the greatest vector. Other columns are ignored. If either input is empty, so is the result.
    """
    if k < 1 or num_curves < 1 or not 0 < target_recall <= 1:
        raise ValueError(
            "k and curves must be positive, and target_recall lie in (0, 1]"
        )
    vectors, queries = (store(df) for df in _filter_valid_vectors(vectors, queries))
    vector_sample, query_sample = (
        _sample(df, sample_rows) for df in (vectors, queries)
    )
    if not len(query_sample):
        return SearchResult(
            _rank_matches(vectors.sparkSession.createDataFrame([], _MATCH_SCHEMA), k),
            0,
            0,
            1.0,
        )
    ground_truth = store(exact_neighbours(vectors, query_sample, k))
    num_queries = queries.count()
    while True:
        index = _index(
            vectors,
            queries,
            ShiftedCurves.fit(_to_unit_vectors(vector_sample), num_curves),
        )
        min_radii = _required_window_radius(ground_truth, index)
        # Ensure a window has k rows besides the query itself, even at the end of a curve.
        radius = max(int(np.quantile(min_radii, target_recall, method="higher")), k + 1)
        if (
            2 * num_curves > max_curves
            or 2 * radius * num_queries <= WINDOWS_PER_ROW * index.total
        ):
            break
        release_materialized(index.stored)
        num_curves *= 2
    release_materialized(ground_truth)
    matches = _window_matches(vectors, queries, index, k, radius, cell_rows)
    return SearchResult(
        _rank_matches(matches.distinct(), k),
        num_curves,
        radius,
        float(np.mean(min_radii <= radius)),
    )


def exact_neighbours(vectors: DataFrame, queries: pa.Table, k: int) -> DataFrame:
    """Find the exact ``k`` nearest neighbours of each query by brute force.

    The vectors must already be validated, and the queries must be small enough to broadcast.
    """
    queries_bc = vectors.sparkSession.sparkContext.broadcast(queries)

    def search(batches: Batches) -> Batches:
        for batch in batches:
            yield from _top_k_matches(queries_bc.value, pa.table(batch), k).to_batches()

    return _rank_matches(map_batches(vectors, search, _MATCH_SCHEMA), k)


def _window_matches(
    vectors: DataFrame,
    queries: DataFrame,
    index: _CurveIndex,
    k: int,
    radius: int,
    cell_rows: int,
) -> DataFrame:
    """Return each query's top matches in every cell of ``cell_rows`` rows its windows overlap."""
    last = f"least(position + {radius}, {index.total}) - 1"
    cells = f"sequence(greatest(position - {radius}, 0) div {cell_rows}, ({last}) div {cell_rows})"
    probes = index.queries.withColumn("cell", expr(f"explode({cells})"))
    rows = index.rows.selectExpr("*", f"position div {cell_rows} AS cell")

    # Salt hot cells to avoid skew: replicate their rows and split their queries across tasks.
    num_salts = expr(f"ceil(count(*) / {QUERIES_PER_TASK}) AS ways")
    salt_counts = probes.groupBy("curve", "cell").agg(num_salts)

    def group_by_salted_cell(
        positions: DataFrame, salt: str, embeddings: DataFrame
    ) -> GroupedData:
        salted = positions.join(salt_counts, ["curve", "cell"]).withColumn(
            "share", expr(salt)
        )
        cols = ["curve", "cell", "share", "vec_id", "position", "embedding"]
        return (
            salted.join(embeddings, "vec_id")
            .select(*cols)
            .toDF(*cols)
            .groupBy(*cols[:3])
        )

    cogrouped = group_by_salted_cell(
        probes, "pmod(xxhash64(vec_id), ways)", queries
    ).cogroup(group_by_salted_cell(rows, "explode(sequence(0, ways - 1))", vectors))
    return cogrouped.applyInArrow(
        lambda left, right: _top_k_matches(left, right, k, radius), _MATCH_SCHEMA
    )


def _filter_valid_vectors(vectors: DataFrame, queries: DataFrame) -> list[DataFrame]:
    valid_dfs = [
        df.selectExpr("bigint(vec_id) AS vec_id", "embedding").filter(
            _VALID_VECTOR_FILTER
        )
        for df in (vectors, queries)
    ]
    dim = valid_dfs[0].selectExpr("mode(size(embedding), true)").first()[0] or 0
    max_vec = F.max("embedding").alias("embedding")
    return [
        df.filter(f"size(embedding) = {dim}").groupBy("vec_id").agg(max_vec)
        for df in valid_dfs
    ]


def _sample(df: DataFrame, count: int) -> pa.Table:
    return df.orderBy(xxhash64("vec_id")).limit(count).toArrow()


def _index(
    vectors: DataFrame, queries: DataFrame, curves: ShiftedCurves
) -> _CurveIndex:
    """Range-partition vectors and queries by Hilbert key and assign their curve positions."""

    def compute_keys(batches: Batches) -> Batches:
        batch_size = max(1, KEYS_PER_BATCH // len(curves.axes))
        for batch in (
            chunk for b in batches for chunk in pa.table(b).to_batches(batch_size)
        ):
            for curve, keys in enumerate(
                curves.keys(_to_unit_vectors(pa.table(batch)))
            ):
                columns = [
                    np.full(len(batch), curve),
                    keys,
                    batch["is_row"],
                    batch["vec_id"],
                ]
                yield pa.record_batch(columns, sort_cols)

    def number_rows(batches: Batches) -> Batches:
        offset = 0
        for batch in batches:
            is_row = batch["is_row"].to_numpy(zero_copy_only=False)
            yield batch.append_column(
                "within", pa.array(offset + np.cumsum(is_row) - is_row)
            )
            offset += int(is_row.sum())

    # A query sorts before rows with the same key, next to the smallest ids, which win ties.
    sort_cols = ["curve", "key", "is_row", "vec_id"]
    schema = "curve bigint, key bigint, is_row boolean, vec_id bigint"
    combined = vectors.selectExpr("*", "true AS is_row").union(
        queries.selectExpr("*", "false")
    )
    partitioned = map_batches(combined, compute_keys, schema).repartitionByRange(
        *sort_cols
    )
    ordered = partitioned.sortWithinPartitions(*sort_cols).withColumn(
        "part", spark_partition_id()
    )
    numbered = store(
        map_batches(ordered, number_rows, f"{schema}, part int, within bigint").drop(
            "key"
        )
    )

    partition_counts = numbered.groupBy("part").agg(count_if("is_row").alias("rows"))
    sizes = partition_counts.toArrow().sort_by("part")
    counts = sizes["rows"].to_numpy()
    num_vectors = int(counts.sum()) // len(curves.axes)
    offsets = pa.table({"part": sizes["part"], "before": counts.cumsum() - counts})
    with_offsets = numbered.join(
        broadcast(vectors.sparkSession.createDataFrame(offsets)), "part"
    )
    position_sql = f"before + within - curve * {num_vectors} AS position"
    positions = with_offsets.selectExpr("is_row", "vec_id", "curve", position_sql)
    return _CurveIndex(
        positions.filter("is_row"),
        positions.filter("NOT is_row"),
        num_vectors,
        numbered,
    )


def _required_window_radius(ground_truth: DataFrame, index: _CurveIndex) -> np.ndarray:
    """Return the smallest window radius that covers each true neighbour on at least one curve."""
    query_positions = index.queries.selectExpr(
        "vec_id AS query_id", "curve", "position AS origin"
    )
    min_distance = expr(
        "min(greatest(position - origin + 1, origin - position)) AS reach"
    )
    joined = ground_truth.join(query_positions, "query_id").join(
        index.rows, ["vec_id", "curve"]
    )
    min_radii = joined.groupBy("query_id", "vec_id").agg(min_distance).collect()
    return np.array([row.reach for row in min_radii] or [1])


def _top_k_matches(
    queries: pa.Table, rows: pa.Table, k: int, radius: int | None = None
) -> pa.Table:
    """Return each query's top ``k`` rows, optionally only within ``radius`` of its position."""
    matches = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
    if len(rows):
        ids = rows["vec_id"].to_numpy()
        matrix = _to_scaled_matrix(rows)
        for start in range(0, len(queries), QUERIES_PER_PRODUCT):
            chunk = queries.slice(start, QUERIES_PER_PRODUCT)
            query_ids = chunk["vec_id"].to_numpy()
            mask = query_ids[:, None] != ids
            if radius is not None:
                deltas = (
                    rows["position"].to_numpy() - chunk["position"].to_numpy()[:, None]
                )
                mask &= (deltas >= -radius) & (deltas < radius)
            query_idx, row_idx, scores = _score_top_candidates(
                _to_scaled_matrix(chunk), matrix, mask, k
            )
            order = np.lexsort((ids[row_idx], -scores, query_idx))
            bounds = run_bounds(query_idx[order])
            top_k = order[
                np.arange(len(order)) - bounds[:-1].repeat(np.diff(bounds)) < k
            ]
            matches.append(
                (query_ids[query_idx[top_k]], ids[row_idx[top_k]], scores[top_k])
            )
    return pa.table(
        [*map(np.concatenate, zip(*matches))], ["query_id", "vec_id", "score"]
    )


def _score_top_candidates(
    queries: np.ndarray, rows: np.ndarray, mask: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the pairs allowed by ``mask`` that may be in a query's top ``k``, with cosine scores.

    Rounding in a matrix product varies by position, so it is only used to select candidates.
    Each pair is then rescored individually so that it gets the same score in every window.
    """
    query_norms, row_norms = (np.sqrt((x * x).sum(axis=1)) for x in (queries, rows))
    approx_scores = (queries / query_norms[:, None]) @ (rows / row_norms[:, None]).T
    approx_scores[~mask] = -np.inf
    kth = max(len(rows) - k, 0)
    threshold = np.partition(approx_scores, kth, axis=1)[:, kth, None]
    query_idx, row_idx = np.nonzero(mask & (approx_scores >= threshold - 1e-12))
    chunks = np.array_split(
        np.arange(len(query_idx)), 1 + len(query_idx) * rows.shape[1] // 2**20
    )
    products = np.concatenate(
        [(queries[query_idx[c]] * rows[row_idx[c]]).sum(axis=1) for c in chunks]
    )
    return query_idx, row_idx, products / (query_norms[query_idx] * row_norms[row_idx])


def _to_scaled_matrix(table: pa.Table) -> np.ndarray:
    """Return the vectors as float64, scaled by powers of two so that squaring can't overflow."""
    matrix = values_of(table["embedding"])[0].astype(np.float64).reshape(len(table), -1)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _to_unit_vectors(table: pa.Table) -> np.ndarray:
    matrix = _to_scaled_matrix(table)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _rank_matches(matches: DataFrame, k: int) -> DataFrame:
    rank = (
        "row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS rank"
    )
    return matches.selectExpr("query_id", rank, "vec_id", "score").filter(
        f"rank <= {k}"
    )
