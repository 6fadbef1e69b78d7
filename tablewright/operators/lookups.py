"""Skew-aware joins to lookup tables.

"Small" means that Spark estimates a side to be within ``spark.sql.autoBroadcastJoinThreshold``.

- A small lookup table is joined directly, and Spark broadcasts it.
- For a small input, such as a streaming micro-batch, the lookup table is first filtered to the
  input's keys. It is then scanned but not shuffled.
- Otherwise both sides are shuffled, which would send all rows of a hot key to one task. Hot keys
  are therefore detected by sampling and salted: their rows are spread over a number of partitions
  based on their frequency, and only their lookup rows are replicated to each. Sampling never
  affects the result.
"""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from functools import reduce
from itertools import pairwise
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.functions.conditions import all_not_null
from tablewright.functions.text import quoted
from tablewright.sources.scratch import materialize

# A key is hot once it reaches this fraction of the rows, or 1 / shuffle partitions if lower.
HOT_KEY_FRACTION = 0.01

# Sampling rate for hot key detection, and the minimum sampled rows for a key to count as hot.
SAMPLE_FRACTION = 0.01
_MIN_SAMPLED_ROWS = 10

# Maximum number of batch keys to broadcast (at most 16 MB of integers).
MAX_BROADCAST_KEYS = 2_000_000

# Batch keys are summarized in buckets of width 2^16 and pushed down as a few range predicates.
_KEY_BUCKET_BITS = 16
_MAX_KEY_BUCKETS = 10_000
_MAX_RANGES = 32

# Size of the broadcast Bloom filter in 64-bit words: at most 16 MB for any number of keys.
_FILTER_WORDS = 1 << 20


class Lookup(NamedTuple):
    """A join to ``table`` on columns with the same names. ``how`` is left, inner, semi or anti."""

    table: DataFrame
    on: Sequence[str]
    how: str = "left"
    match_nulls: bool = False


def first_match_lookup(members_df: DataFrame, on: Sequence[str], key: str) -> Lookup:
    """Build a lookup of the lowest ``key`` among matching members, so the join never fans out."""
    return Lookup(members_df.groupBy(*on).agg(F.min(key).alias(key)), on)


def semi_join_lookup(lookup_df: DataFrame, *on: str) -> Lookup:
    """Build a lookup that keeps only the rows whose join keys exist in ``lookup_df``."""
    return Lookup(lookup_df.select(*on), on, "semi")


def apply_lookups(
    df: DataFrame, *lookups: Lookup, like: DataFrame | None = None
) -> DataFrame:
    """Apply the lookups in order. ``df`` must contain all join keys, so they can share one sample.

    If ``df`` is expensive to compute, pass a cheaper DataFrame with a similar key distribution as
    ``like`` to sample instead.
    """
    large_lookups = {
        i: lookup.on
        for i, lookup in enumerate(lookups)
        if not is_broadcastable(lookup.table)
    }
    is_small_input = bool(large_lookups) and is_broadcastable(df)
    hot_keys = (
        _find_hot_keys(df if like is None else like, large_lookups)
        if large_lookups and not is_small_input
        else {}
    )
    # Salt by input partition ID: it can separate duplicate rows and is stable across task retries.
    joined_df = df.withColumn("_origin", F.spark_partition_id()) if hot_keys else df
    for i, (lookup_df, on, how, match_nulls) in enumerate(lookups):
        if i not in large_lookups and not match_nulls:
            joined_df = joined_df.join(lookup_df, list(on), how)
            continue
        if not match_nulls:
            lookup_df = lookup_df.filter(all_not_null(*on))
        if i in large_lookups and is_small_input:
            lookup_df = join_null_safe(lookup_df, df.select(*on), on, "semi")
        if i in hot_keys:
            joined_df = _join_salted(joined_df, lookup_df, on, how, hot_keys[i])
        else:
            joined_df = join_null_safe(joined_df, lookup_df, on, how)
    added_cols = [
        name for name in joined_df.columns if name not in (*df.columns, "_origin")
    ]
    return joined_df.selectExpr(*map(quoted, df.columns + added_cols))


def split_by_lookup_keys(
    df: DataFrame, *lookups: Lookup
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows that may match a lookup and rows that definitely match none.

    ``df`` is not shuffled: each lookup table's keys are broadcast as a Bloom filter. Key types must
    match on both sides. Rows with equal keys stay together. The false positive rate grows with the
    number of keys.
    """
    flagged_df = df.withColumn("_may_match", F.lit(False))
    for lookup in lookups:
        hash_sql = f"xxhash64({', '.join(map(quoted, lookup.on))})"
        word_index = F.expr(f"{hash_sql} & {_FILTER_WORDS - 1}")
        mask = F.expr(
            " | ".join(
                f"(1L << int({hash_sql} >> {shift} & 63))" for shift in (32, 40, 48)
            )
        )
        bloom_df = lookup.table.groupBy(word_index.alias("_word")).agg(
            F.bit_or(mask).alias("_bits")
        )
        joined_df = flagged_df.join(
            F.broadcast(materialize(bloom_df)), word_index == F.col("_word"), "left"
        )
        may_match = F.col("_may_match") | F.col("_bits").bitwiseAND(mask).eqNullSafe(
            mask
        )
        flagged_df = joined_df.withColumn("_may_match", may_match).drop(
            "_word", "_bits"
        )
    candidates_df = flagged_df.filter("_may_match")
    unmatched_df = flagged_df.filter("NOT _may_match")
    return candidates_df.drop("_may_match"), unmatched_df.drop("_may_match")


def _join_salted(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str,
    hot_keys: Mapping[int, list[int]],
) -> DataFrame:
    hash_sql = f"xxhash64({', '.join(map(quoted, on))})"
    cases = (
        f"WHEN {hash_sql} IN ({', '.join(map(str, hot_keys[count]))}) THEN {count}"
        for count in hot_keys
    )
    num_salts = F.expr(f"CASE {' '.join(cases)} ELSE 1 END")
    # Align the key types, because equal numbers of different types hash differently.
    lookup_df = lookup_df.withColumns(
        {name: F.col(name).cast(df.schema[name].dataType) for name in on}
    )
    salted_df = df.withColumn("_salt", F.col("_origin") % num_salts)
    replicated_df = lookup_df.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return join_null_safe(salted_df, replicated_df, [*on, "_salt"], how).drop("_salt")


def join_null_safe(
    left_df: DataFrame, right_df: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    """Join on columns with the same names using null-safe equality.

    Adaptive query execution (AQE) can always split this join's skewed partitions, which handles
    frequent keys below the hot key threshold. It cannot do so for a plain join to a table that was
    just grouped by the join keys, as it needs both sides to be shuffled for the join itself.
    """
    aliases = {name: f"_their_{name}" for name in on}
    condition = F.expr(
        " AND ".join(f"`{name}` <=> `{alias}`" for name, alias in aliases.items())
    )
    return left_df.join(right_df.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether Spark's size estimate for ``df`` is within the broadcast threshold."""
    threshold = df.sparkSession._jconf.autoBroadcastJoinThreshold()
    return (
        int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
        <= threshold
    )


def coalesce_if_small(df: DataFrame) -> DataFrame:
    """Coalesce ``df`` to one partition if it is small enough to broadcast, to avoid shuffles."""
    return df.coalesce(1) if is_broadcastable(df) else df


def materialize_for_size_stats(df: DataFrame) -> DataFrame:
    """Materialize ``df`` to correct a possible size overestimate, unless already broadcastable."""
    return df if is_broadcastable(df) else materialize(df)


def broadcast_if_few_keys(keys: DataFrame) -> DataFrame:
    """Add a broadcast hint if ``keys`` has at most ``MAX_BROADCAST_KEYS`` rows.

    ``keys`` should be narrow and cheap to count.
    """
    return F.broadcast(keys) if keys.count() <= MAX_BROADCAST_KEYS else keys


def filter_by_batch_keys(
    table_df: DataFrame, batch_df: DataFrame, key: str
) -> DataFrame:
    """Filter a large stored table to the rows whose integer ``key`` exists in a batch.

    The batch's key ranges are pushed down to the scan, so a table sorted by the key skips most
    other data. The keys of a small batch are broadcast, so the table is not shuffled.
    """
    keys_df = batch_df.select(key).filter(all_not_null(key))
    by_bucket = keys_df.groupBy(F.shiftright(key, _KEY_BUCKET_BITS).alias("stretch"))
    bucket_stats_df = by_bucket.agg(F.min(key), F.max(key), F.count("*")).orderBy(
        "stretch"
    )
    buckets = bucket_stats_df.take(_MAX_KEY_BUCKETS + 1)
    if len(buckets) > _MAX_KEY_BUCKETS:
        return apply_lookups(table_df, semi_join_lookup(keys_df.distinct(), key))
    pruned_df = table_df.filter(
        _build_range_filter(key, [bucket[1:3] for bucket in buckets])
    )
    if sum(bucket[3] for bucket in buckets) > MAX_BROADCAST_KEYS:
        return apply_lookups(pruned_df, semi_join_lookup(keys_df.distinct(), key))
    return pruned_df.join(F.broadcast(keys_df), key, "semi").select(table_df.columns)


def _build_range_filter(key: str, ranges: list[tuple[int, int]]) -> Column:
    """Build a compact predicate that covers the ascending ranges and excludes the widest gaps."""
    if not ranges:
        return F.lit(False)
    indices_by_gap = sorted(
        range(1, len(ranges)), key=lambda i: ranges[i - 1][1] - ranges[i][0]
    )
    split_points = [0, *sorted(indices_by_gap[: _MAX_RANGES - 1]), len(ranges)]
    merged_ranges = [
        (ranges[start][0], ranges[end - 1][1]) for start, end in pairwise(split_points)
    ]
    return reduce(or_, (F.col(key).between(*bounds) for bounds in merged_ranges))


def _find_hot_keys(
    df: DataFrame, keys: Mapping[int, Sequence[str]]
) -> dict[int, dict[int, list[int]]]:
    """Return hot key hashes grouped by salt count, for each skewed join key in ``keys``."""
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    threshold = min(HOT_KEY_FRACTION, 1 / num_partitions)
    hashes = F.array(F.lit(0), *[F.xxhash64(*columns) for columns in keys.values()])
    sample_df = df.sample(SAMPLE_FRACTION, seed=0).select(
        F.posexplode(hashes).alias("key", "hash")
    )
    counts_df = (
        sample_df.groupBy("key", "hash")
        .count()
        .filter(F.col("count") >= _MIN_SAMPLED_ROWS)
    )
    # The leading constant is in every row, so the first count is the sample size.
    top_counts = counts_df.orderBy(F.desc("count"), "key").take(
        1 + round(len(keys) / threshold)
    )
    hot_keys = defaultdict(lambda: defaultdict(list))
    for key_index, key_hash, count in top_counts[1:]:
        if (fraction := count / top_counts[0]["count"]) >= threshold:
            num_salts = min(2 << int(fraction / threshold).bit_length(), num_partitions)
            hot_keys[list(keys)[key_index - 1]][num_salts].append(key_hash)
    return hot_keys
