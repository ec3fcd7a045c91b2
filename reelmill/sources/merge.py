"""Merging arrivals into stored tables. What is written follows the arrivals, not the table."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, lit, monotonically_increasing_id

from reelmill.operators.columns import ensure_columns, has_column
from reelmill.operators.dedupe import deduplicate_by_key
from reelmill.operators.joins import bloom_prefilter
from reelmill.session import is_materialized, materialize, release_materialized
from reelmill.sources.keyed_tables import KeyedTable
from reelmill.sources.tables import Table

# From this size on, narrowing the stored identities first is worth two more jobs.
NARROW_FROM_BYTES = 512 * 2**20
# Up to this many words, which mark 128 million rows in 32 MB, are broadcast.
MAX_BROADCAST_MARKS = 2_000_000


def merge(
    table: KeyedTable,
    incoming: DataFrame,
    resolve: Callable[[DataFrame], DataFrame],
    *,
    keys: DataFrame | None = None,
    merge_schema: bool = True,
) -> None:
    """Store ``resolve`` of the incoming rows and the stored rows of their keys.

    ``resolve`` reduces rows to one per key. It can tell the two kinds apart by the boolean column
    ``_stored``, and if it keeps that column, stored rows that win aren't written again.
    Columns that either side lacks are null there.

    Given ``keys``, which hold each incoming key once, ``incoming`` is read only once. The stored
    rows of any further keys there are resolved too.
    """
    rows = incoming.withColumn("_stored", lit(False))
    if table.restore():
        if keys is None:
            stored = table.rows_with_keys(incoming)
        else:
            stored = table.rows_with_keys(keys, repeats=False)
        rows = stored.withColumn("_stored", lit(True)).unionByName(
            rows, allowMissingColumns=True
        )
    resolved = resolve(rows)
    if has_column(resolved, "_stored"):
        resolved = resolved.filter("NOT _stored").drop("_stored")
    table.change(resolved, merge_schema=merge_schema)


def upsert(table: KeyedTable, incoming: DataFrame, prefer: Sequence[str] = ()) -> None:
    """Insert unknown keys and replace whole rows of known ones; null keys equal each other.

    A stored row survives only if ``prefer`` puts it before the incoming ones. Incoming rows of
    one key must be copies unless ``prefer`` orders them.
    """
    merge(
        table,
        incoming,
        lambda rows: deduplicate_by_key(
            rows, table.keys, prefer, tie_break=["_stored"]
        ),
    )


def with_arrival_number(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` with a number each in ``_arrival``, unless that is done already.

    :func:`append_unseen` works from this copy, so a job that makes it first can share it.
    """
    if is_materialized(rows) and has_column(rows, "_arrival"):
        return rows
    return materialize(rows.withColumn("_arrival", monotonically_increasing_id()))


def append_unseen(
    table: Table,
    rows: DataFrame,
    identity: Sequence[str],
    partition_by: str,
    *,
    clustered: bool = False,
    merge_schema: bool = True,
) -> None:
    """Append the rows whose ``identity`` the table doesn't hold yet; of copies, only one.

    Only identities are compared, so no row is shuffled whole unless it is appended. Of a large
    table, hardly any but those that arrived again go on to the comparison, and the scan for them
    skips files outside the arrivals' range.

    ``clustered`` says that ``rows`` are partitioned by ``identity``. If they start the table, their
    copies are then dropped where they lie, without a shuffle. The result doesn't depend on it.
    """
    if clustered and not table.restore():
        # Going through storage sizes the writing tasks by bytes, and leaves each task one sort.
        first = materialize(
            deduplicate_by_key(rows, identity, [], tie_break=[partition_by])
        )
        table.replace(first.hint("rebalance", partition_by), partition_by)
        release_materialized(first)
        return
    types = dict(rows.select(*identity).dtypes)
    numbered = with_arrival_number(rows)
    claims = numbered.select(*dict.fromkeys([*identity, partition_by]), "_arrival")
    if is_stored := table.restore():
        seen = ensure_columns(table.read(), types).select(*identity)
        if table.size_in_bytes() > NARROW_FROM_BYTES:
            leading = col(identity[0])
            in_range = leading.between(
                *claims.agg(F.min(leading), F.max(leading)).first()
            )
            seen = bloom_prefilter(
                seen.filter(in_range | leading.isNull()), claims, identity
            )
        claims = claims.unionByName(seen, allowMissingColumns=True)
    stored_first = ["isnotnull(_arrival)"]
    first = deduplicate_by_key(
        claims, identity, stored_first, tie_break=[partition_by, "_arrival"]
    )
    # One bit for each arrival says whether it is appended.
    marks = materialize(
        first.filter("_arrival IS NOT NULL")
        .groupBy(expr("_arrival >> 6 AS _word"))
        .agg(expr("bit_or(shiftleft(1L, int(_arrival & 63))) AS _bits"))
    )
    sent = broadcast(marks) if marks.count() <= MAX_BROADCAST_MARKS else marks
    marked = expr("_arrival >> 6 = _word AND getbit(_bits, int(_arrival & 63)) = 1")
    unseen = numbered.join(sent, marked, "left_semi").drop("_arrival")
    unseen = unseen.hint("rebalance", partition_by)
    if is_stored:
        table.append(unseen, merge_schema=merge_schema)
    else:
        table.replace(unseen, partition_by)
    release_materialized(marks)
    if numbered is not rows:
        release_materialized(numbered)
