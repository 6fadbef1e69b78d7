"""Decompose a flat table into third normal form (3NF) based on its functional dependencies."""

from collections import Counter
from collections.abc import Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType

from tablewright.functions.text import quoted
from tablewright.operators.constraints import ConstraintError
from tablewright.operators.copies import distinct_rows
from tablewright.operators.differences import diff_row_counts
from tablewright.operators.normal_forms import (
    Dependency,
    compute_minimal_cover,
    rejoin_tables,
    synthesize_3nf,
    with_dependency_violations,
)
from tablewright.session import run_concurrently
from tablewright.sources.scratch import materialize, scratch_scope
from tablewright.sources.table_set import TableSet
from tablewright.sources.table_spec import TableSpec

QUARANTINE = "quarantine"
VIOLATIONS_COLUMN = "broken_dependencies"
DESIGN = TableSpec(
    "design", "table_name string, key_columns string, other_columns string"
)


def decompose(
    df: DataFrame, dependencies: Sequence[Dependency], order: str, target_path: str
) -> TableSet:
    """Overwrite the tables at ``target_path`` with the 3NF decomposition of ``df``.

    Each table is named after its key and listed in ``design``. Input rows are deduplicated. A row
    that conflicts with an earlier one by ``order`` is written in full to ``quarantine``, along with
    the dependencies it violates. Nothing is published unless every table's key is unique and the
    rejoined tables plus the quarantined rows equal the deduplicated input.
    """
    design = synthesize_3nf(df.columns, dependencies)
    tables = TableSet(df.sparkSession, target_path)
    table_names = [table.name for table in design] + [QUARANTINE, DESIGN.name]
    if len(set(table_names)) < len(table_names):
        raise ValueError(
            f"Rename a column, as two of these tables share a name: {table_names}"
        )
    tables.clear()
    with scratch_scope(tables.spark):
        distinct_df = distinct_rows(df)
        flagged_df = with_dependency_violations(
            distinct_df, compute_minimal_cover(dependencies), order, VIOLATIONS_COLUMN
        )
        flagged_df = materialize(flagged_df)
        valid_df = flagged_df.filter(F.size(VIOLATIONS_COLUMN) == 0)
        invalid_df = flagged_df.filter(F.size(VIOLATIONS_COLUMN) > 0)
        design_df = DESIGN.literal_rows(tables.spark, *map(_to_design_row, design))
        run_concurrently(
            tables.spark,
            *(partial(_write, tables, table, design, valid_df) for table in design),
            partial(tables.replace, TableSpec.like(QUARANTINE, invalid_df), invalid_df),
            partial(tables.replace, DESIGN, design_df),
        )
        if not _is_lossless_join(distinct_df, design, tables):
            raise ConstraintError(
                "The written tables do not rejoin to the rows they came from."
            )
    tables.publish()
    return tables


def _is_lossless_join(
    source_df: DataFrame, design: Sequence[Dependency], tables: TableSet
) -> bool:
    """Check whether the rejoined tables plus the quarantined rows equal ``source_df``.

    Atomic non-key columns that belong to only one table are never join keys, so they are shuffled
    as one 64-bit hash per table. Keys and row counts are compared exactly. A reported difference is
    always real, and a changed value goes undetected with probability about 2^-64.
    """
    column_counts = Counter(name for table in design for name in table.columns)
    atomic_cols = {
        field.name
        for field in source_df.schema
        if isinstance(field.dataType, AtomicType)
    }
    hashed_cols = {
        name
        for table in design
        for name in table.dependents
        if column_counts[name] == 1
    } & atomic_cols

    def hash_dependents(df: DataFrame, *table_defs: Dependency) -> DataFrame:
        for table in table_defs:
            if cols_to_hash := [
                name for name in table.dependents if name in hashed_cols
            ]:
                values = [F.col(quoted(name)) for name in cols_to_hash]
                # xxhash64 skips nulls, so hash each column's null flag as well.
                digest = F.xxhash64(*values, *(value.isNull() for value in values))
                df = df.withColumn(f"_{table.name}_digest", digest).drop(*cols_to_hash)
        return df

    hashed_tables = {
        table.name: hash_dependents(tables[table.name], table) for table in design
    }
    quarantined_df = hash_dependents(
        tables[QUARANTINE].drop(VIOLATIONS_COLUMN), *design
    )
    reconstructed_df = rejoin_tables(design, hashed_tables).unionByName(quarantined_df)
    return diff_row_counts(
        hash_dependents(source_df, *design), reconstructed_df
    ).isEmpty()


def _to_design_row(table: Dependency) -> dict[str, str]:
    return dict(
        zip(DESIGN.schema.names, (table.name, *map(",".join, table)), strict=True)
    )


def _write(
    tables: TableSet, table: Dependency, design: Sequence[Dependency], sound: DataFrame
) -> None:
    df = sound.select(*map(quoted, table.columns))
    # The first table contains a candidate key of the deduplicated input, so it is already distinct.
    df = df if table == design[0] else df.distinct()
    parents = [
        candidate
        for candidate in design
        if set(candidate.determinant) <= set(table.columns)
    ]
    foreign_keys = [
        (parent.determinant, parent.name) for parent in parents if parent != table
    ]
    spec = replace(
        TableSpec.like(table.name, df), key=table.determinant, foreign_keys=foreign_keys
    )
    by_key = tables.replace(spec, df).groupBy(*map(quoted, spec.key))
    if not by_key.agg(F.count("*").alias("_rows")).filter("_rows > 1").isEmpty():
        raise ConstraintError(f"The key of {table.name} is repeated.")
