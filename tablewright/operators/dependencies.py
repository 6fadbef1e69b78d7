"""Discover and validate functional dependencies between columns."""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tablewright.functions.conditions import all_not_null
from tablewright.functions.text import quoted
from tablewright.operators.reshape import union_by_name
from tablewright.sources.scratch import materialize

# A value is considered frequent if its count in a sample of this size reaches the threshold.
_SAMPLE_SIZE = 40_000
_SAMPLE_FREQUENCY_THRESHOLD = 5


def find_dependency_violations(
    df: DataFrame, determinant: str, dependents: Sequence[str]
) -> DataFrame:
    """Return non-null ``determinant`` values that map to multiple tuples of ``dependents``."""
    variants = (
        df.filter(all_not_null(determinant)).groupBy(determinant, *dependents).count()
    )
    counts = variants.groupBy(F.col(determinant).alias("determinant_value")).agg(
        F.count("*").alias("variants"), F.sum("count").alias("row_count")
    )
    return counts.filter(F.col("variants") > 1).select(
        F.lit(determinant).alias("determinant"), "*"
    )


def discover_dependencies(
    df: DataFrame, columns: Sequence[str], fingerprints: bool = True
) -> DataFrame:
    """Test every ordered pair of string columns for a dependency in one scan and one large shuffle.

    Empty strings are treated as null. Null determinants are ignored; a null dependent counts as a
    distinct value. A determinant value violates a dependency exactly when the dependent's minimum
    and maximum differ within its group, so the aggregation state does not grow with group size.

    Dependents are compared by 64-bit ``fingerprints``, which lets Spark use hash aggregation. There
    are no false violations, and a real one is missed with probability 2^-64. Without fingerprints,
    the strings are compared directly, which sorts every row once per column.
    """
    positions = range(len(columns))
    string_exprs = [f"coalesce({quoted(name)}, '')" for name in columns]
    compare_exprs = [
        f"xxhash64({expr})" if fingerprints else expr for expr in string_exprs
    ]
    exploded_df = df.selectExpr(
        f"posexplode(array({', '.join(map(quoted, columns))})) AS (position, value)",
        *[f"{compare_exprs[i]} AS c{i}" for i in positions],
    ).filter(F.col("value") != "")
    value_stats = exploded_df.groupBy("position", "value").agg(
        *[F.expr(f"min(c{i}) <> max(c{i}) AS varies{i}") for i in positions]
    )
    # Add a placeholder row per column so that entirely blank columns still appear in the result.
    placeholders = df.sparkSession.range(len(columns), numPartitions=1).toDF("position")
    column_stats = (
        value_stats.unionByName(placeholders, allowMissingColumns=True)
        .groupBy("position")
        .agg(
            F.count("value").alias("determinant_values"),
            F.array(*[F.count_if(f"varies{i}") for i in positions]).alias("violating"),
        )
    )
    pairs = column_stats.select(
        "*", F.posexplode("violating").alias("other", "violating_values")
    )
    column_names = F.lit(list(columns))
    return pairs.filter(F.col("position") != F.col("other")).select(
        F.get(column_names, F.col("position").cast("int")).alias("determinant"),
        F.get(column_names, F.col("other")).alias("dependent"),
        "determinant_values",
        "violating_values",
        (F.col("violating_values") == 0).alias("holds"),
    )


def discover_approximate_dependencies(
    df: DataFrame, columns: Sequence[str], max_error: Fraction = Fraction(1, 10)
) -> DataFrame:
    """Return the column pairs whose functional dependency holds within ``max_error``.

    One bad row breaks an exact dependency, so dirty data can hide rules needed for schema design.
    ``stray_rows`` is the minimum number of rows to remove for the dependency to hold: for each
    determinant value, all rows without its most frequent dependent. Only rows that repeat a
    determinant value (``repeats``) can be violations, so a pair is returned if
    ``stray_rows <= max_error * repeats``. This stops nearly unique columns from qualifying
    trivially. Values are compared exactly, as strings; nulls are handled as in
    ``discover_dependencies``.

    The first scan splits each value's rows in two on a bit of the dependent's hash. The size of the
    smaller group is a lower bound on the violations, which prunes most pairs but never a qualifying
    one. The second scan computes exact counts for the remaining candidates. Both scans aggregate
    frequent values map-side to avoid hot keys. ``df`` is also counted and sampled, so it should be
    cheap to read.
    """
    string_cols = [
        F.coalesce(F.col(quoted(name)).cast("string"), F.lit("")) for name in columns
    ]
    strings_df = df.select(*(col.alias(f"c{y}") for y, col in enumerate(string_cols)))
    candidates = [
        (x, y, repeats)
        for x, repeats, lower_bounds in _compute_violation_lower_bounds(strings_df)
        for y, lower_bound in enumerate(lower_bounds)
        if x != y and repeats and lower_bound <= max_error * repeats
    ]
    determinant_to_group = _group_dependent_columns([(x, y) for x, y, _ in candidates])
    groups = sorted(set(determinant_to_group.values()))
    candidate_rows = [
        (
            groups.index(group),
            group.index(x),
            group.index(y),
            columns[x],
            columns[y],
            repeats,
        )
        for x, y, repeats in candidates
        for group in [determinant_to_group[x]]
    ]
    schema = (
        "family int, x int, y int, determinant string, dependent string, repeats bigint"
    )
    # Small enough to broadcast: at most one row per column pair.
    candidates_df = F.broadcast(df.sparkSession.createDataFrame(candidate_rows, schema))
    pair_key = ["family", "x", "y"]
    tuples = F.array(*(F.array(*(f"c{y}" for y in group)) for group in groups))
    violation_counts = (
        strings_df.select(
            F.posexplode(tuples.cast("array<array<string>>")).alias("family", "cells")
        )
        .groupBy("family", "cells")
        .count()
        .join(candidates_df, "family")
        .withColumn("value", F.get("cells", F.col("x")))
        .filter(F.col("value") != "")
        .groupBy(*pair_key, "value", F.get("cells", F.col("y")))
        .agg(F.sum("count").alias("count"))
        .groupBy(*pair_key, "value")
        .agg((F.sum("count") - F.max("count")).alias("stray"))
        .groupBy(*pair_key)
        .agg(
            F.sum("stray").alias("stray_rows"),
            F.count_if(F.col("stray") > 0).alias("violating_values"),
        )
    )
    in_tolerance = (
        F.col("stray_rows") * max_error.denominator
        <= F.col("repeats") * max_error.numerator
    )
    result = violation_counts.join(candidates_df, pair_key).filter(in_tolerance)
    return result.select(
        "determinant", "dependent", "repeats", "stray_rows", "violating_values"
    )


def _compute_violation_lower_bounds(df: DataFrame) -> list[Row]:
    """Return each column's index, repeat count and lower bound on violating rows per dependent.

    Map-side aggregation barely reduces rare values and would shuffle two counters per dependent.
    Those rows are instead repartitioned before aggregation, with only two bits per dependent.
    """
    positions = range(len(df.columns))
    hashes = [F.xxhash64(f"c{y}").alias(f"hash{y}") for y in positions]

    def explode_values(input_df: DataFrame) -> DataFrame:
        values = F.posexplode(F.array(*df.columns)).alias("x", "value")
        exploded_df = (
            input_df.select("*", *hashes)
            .select("*", values)
            .filter(F.col("value") != "")
        )
        return exploded_df.withColumn("hash", F.xxhash64("x", "value"))

    def pack_hash_bits(start: int) -> str:
        bits = (
            f"((hash{y} >> bit & 3) << {y % 32 * 2})"
            for y in positions[start : start + 32]
        )
        return f"{' | '.join(bits)} AS word{start // 32}"

    def filter_and_pack(join_type: str) -> DataFrame:
        filtered_df = explode_values(df).join(
            F.broadcast(frequent_hashes), "hash", join_type
        )
        with_bit = filtered_df.withColumn("bit", F.pmod(F.hash("value"), F.lit(63)))
        return with_bit.selectExpr("x", "value", *map(pack_hash_bits, positions[::32]))

    def build_lower_bound(y: int) -> Column:
        bit_counts = (
            F.expr(f"sum(word{y // 32} >> {y % 32 * 2 + bit} & 1)") for bit in (0, 1)
        )
        return F.greatest(*(F.least(n, F.count("*") - n) for n in bit_counts)).alias(
            f"stray{y}"
        )

    sample_df = explode_values(
        df.sample(_SAMPLE_SIZE / max(df.count(), _SAMPLE_SIZE), seed=0)
    )
    frequent_df = (
        sample_df.groupBy("hash")
        .count()
        .filter(F.col("count") >= _SAMPLE_FREQUENCY_THRESHOLD)
    )
    frequent_hashes = materialize(frequent_df.select("hash"))
    agg_exprs = [
        (F.count("*") - 1).alias("repeats"),
        *map(build_lower_bound, positions),
    ]
    subsets = filter_and_pack("semi"), filter_and_pack("anti").repartition("x", "value")
    value_stats = union_by_name(
        subset.groupBy("x", "value").agg(*agg_exprs) for subset in subsets
    )
    lower_bounds = F.array(*(F.sum(f"stray{y}") for y in positions))
    return value_stats.groupBy("x").agg(F.sum("repeats"), lower_bounds).collect()


def _group_dependent_columns(
    pairs: Sequence[tuple[int, int]],
) -> dict[int, tuple[int, ...]]:
    """Map each determinant to a column group containing it and its dependents.

    Groups are shared where possible. Columns that nearly determine each other have few distinct
    tuples, so counting those first shuffles a row once per group instead of once per pair.
    """
    groups = {}
    for x, y in pairs:
        groups.setdefault(x, {x}).add(y)
    return {
        x: tuple(
            sorted(max((other for other in groups.values() if group <= other), key=len))
        )
        for x, group in groups.items()
    }
