"""Third normal form (3NF) from functional dependencies: synthesis, violation checks and rejoining.

Null is treated as an ordinary value throughout, including in determinants.
"""

from collections.abc import Iterable, Mapping, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.functions.text import quoted
from tablewright.operators.lookups import (
    Lookup,
    is_broadcastable,
    apply_lookups,
    split_by_lookup_keys,
)
from tablewright.operators.reshape import union_by_name
from tablewright.session import run_concurrently
from tablewright.sources.scratch import materialize


class Dependency(NamedTuple):
    """A functional dependency ``determinant -> dependents``, or a table keyed by ``determinant``."""

    determinant: tuple[str, ...]
    dependents: tuple[str, ...]

    @classmethod
    def parse(cls, text: str) -> "Dependency":
        """Parse a dependency of the form ``a, b -> c, d``."""
        return cls(
            *(tuple(map(str.strip, side.split(","))) for side in text.split("->"))
        )

    @property
    def name(self) -> str:
        """The name of the corresponding table."""
        return "_".join(self.determinant)

    @property
    def columns(self) -> tuple[str, ...]:
        """The columns of the corresponding table."""
        return self.determinant + self.dependents


def compute_attribute_closure(
    columns: Iterable[str], dependencies: Sequence[Dependency]
) -> set[str]:
    """Return ``columns`` and all columns that they functionally determine."""
    closure, previous_size = set(columns), None
    while previous_size != len(closure):
        previous_size = len(closure)
        closure.update(
            *(fd.dependents for fd in dependencies if closure >= set(fd.determinant))
        )
    return closure


def compute_minimal_cover(dependencies: Sequence[Dependency]) -> list[Dependency]:
    """Return equivalent dependencies, one per determinant, with no extraneous columns."""
    cover = [
        Dependency(
            _minimize_determinant(sorted(set(determinant)), {dependent}, dependencies),
            (dependent,),
        )
        for determinant, dependents in dependencies
        for dependent in dependents
    ]
    for fd in list(cover):
        cover.remove(fd)
        if not compute_attribute_closure(fd.determinant, cover) >= set(fd.dependents):
            cover.append(fd)
    merged = {}
    for determinant, dependents in cover:
        merged[determinant] = merged.get(determinant, ()) + dependents
    return [Dependency(*fd) for fd in merged.items()]


def synthesize_3nf(
    columns: Sequence[str], dependencies: Sequence[Dependency]
) -> list[Dependency]:
    """Return a lossless, dependency-preserving decomposition into third normal form.

    Uses Bernstein's synthesis: one table per determinant of a minimal cover, excluding tables
    contained in another. The first table contains a candidate key of the whole relation, and is
    added if no table has one.
    """
    if unknown_cols := {name for fd in dependencies for name in fd.columns} - set(
        columns
    ):
        raise ValueError(
            f"The dependencies name unknown columns: {sorted(unknown_cols)}"
        )
    tables = []
    for fd in sorted(
        compute_minimal_cover(dependencies), key=lambda fd: -len(fd.columns)
    ):
        if not any(set(fd.columns) <= set(table.columns) for table in tables):
            tables.append(fd)
    key_tables = [
        table
        for table in tables
        if compute_attribute_closure(table.columns, dependencies) == set(columns)
    ]
    root = (
        key_tables[0]
        if key_tables
        else Dependency(_minimize_determinant(columns, set(columns), dependencies), ())
    )
    return [root, *(table for table in tables if table != root)]


def with_dependency_violations(
    df: DataFrame, dependencies: Sequence[Dependency], order: str, output_col: str
) -> DataFrame:
    """Add ``output_col`` with an array of the dependencies each row violates, usually empty.

    For each determinant value, the first row by ``order`` is the reference, and a row violates the
    dependency if its dependents differ from that row's. Only determinant values with conflicts are
    joined back, and only the rows that may match them are shuffled for the join.
    """

    def build_conflict_lookup(fd: Dependency) -> Lookup:
        actual = F.struct(*map(quoted, fd.dependents))
        expected = F.min(F.struct(quoted(order), actual.alias("stated")))["stated"]
        key_cols = list(map(quoted, fd.determinant))
        # Check uniqueness first to avoid shuffling the dependents of a unique determinant.
        is_unique = (
            df.groupBy(key_cols)
            .agg(F.count("*").alias("_rows"))
            .filter("_rows > 1")
            .isEmpty()
        )
        source_df = df.limit(0) if is_unique else df
        summary_df = source_df.groupBy(key_cols).agg(
            expected.alias(f"_{fd.name}"),
            (F.min(actual) != F.max(actual)).alias("_disputed"),
        )
        expected_df = materialize(summary_df.filter("_disputed").drop("_disputed"))
        return Lookup(expected_df, fd.determinant, match_nulls=True)

    def flag_violation(fd: Dependency) -> Column:
        actual = F.struct(*map(quoted, fd.dependents))
        return F.when(actual != F.col(quoted(f"_{fd.name}")), fd.name)

    lookups = run_concurrently(
        df.sparkSession, *(partial(build_conflict_lookup, fd) for fd in dependencies)
    )
    violations = F.array_compact(F.array(*map(flag_violation, dependencies))).cast(
        "array<string>"
    )
    small_lookups = []
    large_lookups = []
    joined_df = df
    for lookup in lookups:
        (small_lookups if is_broadcastable(lookup.table) else large_lookups).append(
            lookup
        )
    if large_lookups:
        candidates_df, unmatched_df = split_by_lookup_keys(df, *large_lookups)
        joined_df = union_by_name(
            [apply_lookups(candidates_df, *large_lookups), unmatched_df]
        )
    return apply_lookups(joined_df, *small_lookups).select(
        *map(quoted, df.columns), violations.alias(output_col)
    )


def rejoin_tables(
    decomposition: Sequence[Dependency], tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Return the natural join of the decomposed tables, preferring a full key at each step."""
    joined_df = tables[decomposition[0].name]
    remaining = list(decomposition[1:])
    while remaining:
        joined_cols = set(joined_df.columns)
        joinable = [table for table in remaining if joined_cols & set(table.columns)]
        table = max(joinable, key=lambda table: joined_cols >= set(table.determinant))
        join_keys = [name for name in table.columns if name in joined_cols]
        joined_df = apply_lookups(
            joined_df, Lookup(tables[table.name], join_keys, "inner", match_nulls=True)
        )
        remaining.remove(table)
    return joined_df


def _minimize_determinant(
    columns: Sequence[str], target_cols: set[str], dependencies: Sequence[Dependency]
) -> tuple[str, ...]:
    """Return a minimal subset of ``columns`` that still determines ``target_cols``."""
    determinant = list(columns)
    for name in reversed(columns):
        if (
            compute_attribute_closure(set(determinant) - {name}, dependencies)
            >= target_cols
        ):
            determinant.remove(name)
    return tuple(determinant)
