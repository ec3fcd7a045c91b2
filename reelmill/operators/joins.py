"""Enrichment and lookup joins. Spark chooses the join strategy from runtime size statistics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, desc, expr

from reelmill.functions.names import name_list, quoted

PACKED_KEY = ["_keyHash", "_key"]
HOT_KEYS = 10_000
ROWS_PER_SALT = 1_000
MAX_SALTS = 10_000
# Maximum Bloom filter size in 64-bit words, regardless of the number of keys.
FILTER_WORDS = 2**20


def left_enrich(
    base: DataFrame, other: DataFrame, keys: Sequence[str], prefix: str
) -> DataFrame:
    """Left-join ``other`` to ``base``, prepending ``prefix`` to the added column names.

    Null keys never match. Inputs that were just grouped by ``keys`` aren't shuffled again.
    Mismatched key types raise ``TypeError``, since Spark's implicit cast could fail late in a job.
    """
    base_types, other_types = (
        [dtype for _, dtype in side.select(*keys).dtypes] for side in (base, other)
    )
    if base_types != other_types:
        raise TypeError(
            f"Join keys {list(keys)} differ in type: {base_types} and {other_types}"
        )
    join_keys = {key.lower() for key in keys}
    names = [
        name if name.lower() in join_keys else prefix + name for name in other.columns
    ]
    return base.join(other.toDF(*names), list(keys), "left")


def with_packed_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add the :data:`PACKED_KEY` columns so that a join and a window can share one shuffle.

    The struct makes a plain equi-join null-safe; the leading hash makes sorting cheap.
    """
    key_list = name_list(keys)
    return df.selectExpr(
        "*", f"xxhash64({key_list}) AS _keyHash", f"struct({key_list}) AS _key"
    )


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a possibly skewed ``df`` to a lookup table with one row per key, matching null keys.

    Null-safe equality also forces a separate shuffle of ``lookup_df``, even if it was just grouped
    by ``keys``. Adaptive query execution needs this to split a skewed partition of ``df``.
    """
    lookup_keys = {key: f"_lookup_{key}" for key in keys}
    condition = expr(
        " AND ".join(f"{quoted(key)} <=> {quoted(lookup_keys[key])}" for key in keys)
    )
    return df.join(lookup_df.withColumnsRenamed(lookup_keys), condition, how).drop(
        *lookup_keys.values()
    )


def bloom_prefilter(
    df: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Filter ``df`` to the keys in ``keys_df`` without shuffling it, allowing false positives.

    Only a Bloom filter of the keys is broadcast. Its false positive rate climbs beyond roughly ten
    million keys. If the key types differ, ``df`` is returned unfiltered. Matching is null-safe.
    """
    df_types, filter_types = (
        [dtype for _, dtype in side.select(*keys).dtypes] for side in (df, keys_df)
    )
    if df_types != filter_types:
        return df
    key_hash = f"xxhash64({name_list(keys)})"
    word_index = f"pmod({key_hash} >> 18, {FILTER_WORDS})"
    bitmask = " | ".join(
        f"shiftleft(1L, int({key_hash} >> {shift} & 63))" for shift in (0, 6, 12)
    )
    bloom_filter = keys_df.groupBy(expr(f"{word_index} AS _word")).agg(
        expr(f"bit_or({bitmask}) AS _bits")
    )
    might_contain = expr(f"{word_index} = _word AND (({bitmask}) & ~_bits) = 0")
    return df.join(broadcast(bloom_filter), might_contain, "left_semi")


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    count_col: str,
    salt_cols: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join ``df`` to a lookup table with one row per key, salting hot keys to reduce skew.

    ``count_col`` in ``lookup_df`` holds each key's row count. The :data:`HOT_KEYS` most frequent
    keys are salted by a hash of ``salt_cols``, and only that key list is broadcast. Any key below
    that cutoff holds less than ``1 / HOT_KEYS`` of the rows. ``lookup_df`` is read twice.
    """
    num_salts = f"int(least(ceil({quoted(count_col)} / {ROWS_PER_SALT}), {MAX_SALTS}))"
    hot_keys = (
        lookup_df.filter(f"{num_salts} > 1")
        .orderBy(desc(count_col), *keys)
        .limit(HOT_KEYS)
    )
    salt_counts = broadcast(hot_keys.select(*keys, expr(num_salts).alias("_ways")))
    salt = expr(f"pmod(hash({name_list(salt_cols)}), coalesce(_ways, 1))")
    salted_df = df.join(salt_counts, list(keys), "left").withColumn("_salt", salt)
    replicated_df = lookup_df.withColumn(
        "_salt", expr(f"explode(sequence(0, greatest({num_salts}, 1) - 1))")
    )
    return salted_df.join(replicated_df, [*keys, "_salt"], how).drop("_salt", "_ways")
