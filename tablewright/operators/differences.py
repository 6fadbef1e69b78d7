"""Diff two large, mostly identical tables.

Both tables are summarized as a hash tree over ranges of an integer key. Each node stores the row
count and the sum of row hashes for its range. Sums are order-independent and aggregate map-side, so
each level shuffles only a few numbers per range. The search descends only into nodes that differ,
and only the rows in differing leaves are shuffled and compared.

Non-integer keys are first hashed into about one bucket per row. This loses key locality and makes
map-side aggregation less effective, but full rows are still shuffled only for differing leaves.

There are no false positives. A real difference is missed with probability about 2^-63 per level.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from tablewright.functions.text import quoted
from tablewright.operators.lookups import Lookup, apply_lookups
from tablewright.sources.scratch import materialize

# Log2 of the number of keys per node at each tree level, from the top down.
LEVEL_BITS = (16, 6)

# Hashes are summed in chunks of this many bits, which avoids overflow for up to 2^42 rows per node.
_PART_BITS = 21


def diff_row_counts(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return distinct rows whose counts differ, with ``surplus`` as left minus right."""
    grouped = _union_with_sign(left, right).groupBy(*map(quoted, left.columns))
    return grouped.agg(F.sum("_sign").alias("surplus")).filter(F.col("surplus") != 0)


def find_differing_nodes(left: DataFrame, right: DataFrame, node: Column) -> DataFrame:
    """Return each ``_node`` whose row count or checksum differs between the tables."""
    columns = [F.col(quoted(name)) for name in left.columns]
    # xxhash64 skips nulls, so also hash a null flag for each column.
    digest = F.xxhash64(*columns, *(column.isNull() for column in columns))
    shifts = range(0, 63, _PART_BITS)
    parts = [
        F.shiftright("_digest", shift).bitwiseAND((1 << _PART_BITS) - 1)
        for shift in shifts
    ]
    deltas = F.array(*(F.sum(F.col("_sign") * part) for part in [F.lit(1), *parts]))
    return (
        _union_with_sign(left, right)
        .select(node.alias("_node"), "_sign", digest.alias("_digest"))
        .groupBy("_node")
        .agg(deltas.alias("balances"))
        .filter(F.exists("balances", lambda delta: delta != 0))
        .select("_node")
    )


def filter_to_differing_leaves(
    left: DataFrame, right: DataFrame, key: str, level_bits: Sequence[int] = LEVEL_BITS
) -> tuple[DataFrame, DataFrame]:
    """Filter both tables to the rows in differing leaves. Each level rescans the inputs."""
    filtered_dfs = (left, right)
    bucket = _key_hash_bucket(left, key)
    for bits in level_bits:
        node = F.shiftright(bucket, bits)
        differing_nodes = materialize(find_differing_nodes(*filtered_dfs, node))
        if differing_nodes.isEmpty():
            return left.limit(0), right.limit(0)
        semi_join = Lookup(differing_nodes, ["_node"], "semi", match_nulls=True)
        dfs_with_node = (df.withColumn("_node", node) for df in (left, right))
        filtered_dfs = tuple(
            apply_lookups(df, semi_join).drop("_node") for df in dfs_with_node
        )
    return filtered_dfs


def diff_by_key(
    left: DataFrame,
    right: DataFrame,
    key: str,
    amount_cols: Sequence[str] = (),
    level_bits: Sequence[int] = LEVEL_BITS,
) -> DataFrame:
    """Return one row per ``key`` whose rows differ between two tables with the same schema.

    The result has the row counts ``our_rows`` (left) and ``their_rows`` (right), plus the right sum
    minus the left sum for each of ``amount_cols``. For keys on both sides, ``changed_columns``
    lists the columns that vary across the key's rows, using null-safe comparison. It is empty if
    only the row counts differ.
    """
    value_cols = [name for name in left.columns if name != key]
    candidates = _union_with_sign(
        *filter_to_differing_leaves(left, right, key, level_bits)
    )
    row_counts = candidates.groupBy(*map(quoted, left.columns)).agg(
        F.count_if(F.col("_sign") > 0).alias("_ours"),
        F.count_if(F.col("_sign") < 0).alias("_theirs"),
    )

    def get_name_if_changed(name: str) -> Column:
        value = F.struct(quoted(name))
        return F.when(F.min(value) != F.max(value), name)

    count_delta = F.col("_theirs") - F.col("_ours")
    changed_cols = F.array_compact(F.array(*map(get_name_if_changed, value_cols)))
    on_both_sides = (F.sum("_ours") > 0) & (F.sum("_theirs") > 0)
    key_diffs = row_counts.groupBy(key).agg(
        F.sum("_ours").alias("our_rows"),
        F.sum("_theirs").alias("their_rows"),
        F.when(on_both_sides, changed_cols).alias("changed_columns"),
        *(
            F.sum(count_delta * F.zeroifnull(quoted(name))).alias(name)
            for name in amount_cols
        ),
        F.bool_or(count_delta != 0).alias("_differs"),
    )
    return key_diffs.filter("_differs").drop("_differs")


def build_change_feed(
    old_df: DataFrame,
    new_df: DataFrame,
    key: str,
    level_bits: Sequence[int] = LEVEL_BITS,
) -> DataFrame:
    """Build the change feed from ``old_df`` to ``new_df``, which must have the same schema.

    Each changed key has an ``op`` (insert, update or delete) and its non-key columns in the structs
    ``old_row`` and ``new_row``. Exact duplicates count once. Conflicting rows for a key within one
    table make the change ambiguous, so they fail the job if the key falls in a differing leaf.
    """
    row = F.struct(*(quoted(name) for name in old_df.columns if name != key))
    message = F.format_string(
        "Rows that differ share the key %s.", F.col(key).cast("string")
    )

    def get_row(sign: int) -> Column:
        image = F.when(F.col("_sign") == sign, row)
        return F.when(F.min(image) != F.max(image), F.raise_error(message)).otherwise(
            F.min(image)
        )

    candidates = _union_with_sign(
        *filter_to_differing_leaves(old_df, new_df, key, level_bits)
    )
    images = candidates.groupBy(key).agg(
        get_row(1).alias("old_row"), get_row(-1).alias("new_row")
    )
    before, after = F.col("old_row"), F.col("new_row")
    op = (
        F.when(before.isNull(), "insert")
        .when(after.isNull(), "delete")
        .otherwise("update")
    )
    return images.filter(~before.eqNullSafe(after)).select(
        op.alias("op"), key, before, after
    )


def _union_with_sign(left: DataFrame, right: DataFrame) -> DataFrame:
    return left.withColumn("_sign", F.lit(1)).unionByName(
        right.withColumn("_sign", F.lit(-1))
    )


def _key_hash_bucket(df: DataFrame, key: str) -> Column:
    if isinstance(df.select(key).schema[0].dataType, IntegralType):
        return F.col(key).cast("bigint")
    return F.pmod(F.xxhash64(key), F.lit(df.count() + 1))
