"""Inclusion dependency discovery for finding candidate foreign keys.

Columns are never joined pairwise. An inverted index maps each value to the columns containing it,
so one pre-aggregated shuffle covers all pairs, and a value's cost is independent of its frequency.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping
from fractions import Fraction
from itertools import combinations, product
from math import prod

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from tablewright.functions.conditions import all_not_null
from tablewright.functions.text import quoted
from tablewright.operators.reshape import union_by_name
from tablewright.sources.scratch import materialize

KEY_TYPES = ("bigint", "string")

# Composite key discovery raises an error if it would index more column tuples than this.
MAX_TUPLES = 2_000

_COLUMN_KEY = ["table", "column"]
_CELLS_TYPE = "array<struct<column: string, kind: string, value: string>>"

_ColumnNames = tuple[str, ...]
_ColumnStats = Mapping[tuple[str, str], Row]


def unpivot_to_cells(df: DataFrame, table_col: str) -> DataFrame:
    """Unpivot ``KEY_TYPES`` columns to one row per cell. ``table_col`` holds the table name."""
    cells = [
        F.struct(F.lit(name), F.lit(dtype), F.col(quoted(name)).cast("string"))
        for name, dtype in df.dtypes
        if dtype in KEY_TYPES and name != table_col
    ]
    cell_array = F.array(*cells).cast(_CELLS_TYPE)
    return df.select(F.col(quoted(table_col)).alias("table"), F.inline(cell_array))


def discover_inclusion_dependencies(
    cells_df: DataFrame, orphan_share: Fraction = Fraction(0)
) -> DataFrame:
    """Return one row per child/parent column pair with the same type and overlapping values.

    A parent is a unique, non-null column, and a child is any other column. Values are compared
    exactly. Counts exclude the child's nulls; orphans are child values missing from the parent.
    ``is_candidate`` is true if at most ``orphan_share`` of the child's rows are orphans.
    """
    index_df, stats_df = _build_value_index(cells_df)
    orphan_rows = F.col("orphan_rows")
    child_rows = F.col("child_rows")
    within_limit = (
        orphan_rows * orphan_share.denominator <= child_rows * orphan_share.numerator
    )
    return _compute_overlaps(index_df, stats_df, stats_df.filter("is_key")).withColumn(
        "is_candidate", within_limit
    )


def discover_composite_foreign_keys(
    tables: Mapping[str, DataFrame],
    width: int = 2,
    orphan_share: Fraction = Fraction(0),
) -> DataFrame:
    """Return the ``discover_inclusion_dependencies`` candidates among tuples of ``width`` columns.

    A parent is a unique, non-null tuple in which no column is unique on its own. A child is any
    other tuple from a single table, in any order; its rows with a null are excluded. Both are
    identified by comma-separated column names. String columns and all integer types are considered.

    Single columns are indexed first. An orphan in one column is also an orphan in its tuple, unless
    another column is null in that row. This prunes nearly all tuples without losing a candidate.
    The rest are indexed in a second pass. Only per-column and per-pair statistics are collected.
    """
    cast_tables = {name: _cast_integers_to_bigint(df) for name, df in tables.items()}
    tagged_dfs = (
        df.withColumn("_table", F.lit(name)) for name, df in cast_tables.items()
    )
    cells_df = union_by_name(unpivot_to_cells(df, "_table") for df in tagged_dfs)
    index_df, stats_df = _build_value_index(cells_df)
    key_parts_df = stats_df.filter((F.col("rows") == F.col("total")) & ~F.col("is_key"))
    stats = {(row.table, row.column): row for row in stats_df.collect()}
    orphan_counts = {
        row[:4]: row.orphan_rows
        for row in _compute_overlaps(index_df, stats_df, key_parts_df).collect()
    }
    tuples_by_table = defaultdict(set)
    for parent, key in _find_candidate_keys(cast_tables, stats, width):
        for child in cast_tables:
            for foreign_key in _find_candidate_foreign_keys(
                child, parent, key, stats, orphan_counts, orphan_share
            ):
                tuples_by_table[child].add(foreign_key)
                tuples_by_table[parent].add(key)
                if sum(map(len, tuples_by_table.values())) > MAX_TUPLES:
                    raise ValueError(
                        f"More than {MAX_TUPLES} tuples of columns may be keys."
                    )
    tuple_dfs = [
        _unpivot_tuples(name, cast_tables[name], sorted(tuples))
        for name, tuples in tuples_by_table.items()
    ]
    dependencies_df = discover_inclusion_dependencies(
        union_by_name([cells_df.limit(0), *tuple_dfs]), orphan_share
    )
    parent_keys = [
        ",".join([parent, *key])
        for parent, key in _find_candidate_keys(cast_tables, stats, width)
    ]
    is_parent_key = F.concat_ws(",", "parent_table", "parent_column").isin(parent_keys)
    return dependencies_df.filter(F.col("is_candidate") & is_parent_key).drop(
        "is_candidate"
    )


def _cast_integers_to_bigint(df: DataFrame) -> DataFrame:
    integer_cols = [
        field.name for field in df.schema if isinstance(field.dataType, IntegralType)
    ]
    return df.withColumns(
        {name: F.col(quoted(name)).cast("bigint") for name in integer_cols}
    )


def _find_candidate_keys(
    tables: Mapping[str, DataFrame], stats: _ColumnStats, width: int
) -> Iterator[tuple[str, _ColumnNames]]:
    """Yield tuples of non-null, non-unique columns with enough cardinality to key their table."""
    for table, df in tables.items():
        table_stats = [
            stats[table, name] for name in df.columns if (table, name) in stats
        ]
        for key in combinations(
            [c for c in table_stats if c.rows == c.total and not c.is_key], width
        ):
            if prod(column.values for column in key) >= key[0].total:
                yield table, tuple(column.column for column in key)


def _find_candidate_foreign_keys(
    child: str,
    parent: str,
    key: _ColumnNames,
    stats: _ColumnStats,
    orphan_counts: Mapping[_ColumnNames, int],
    orphan_share: Fraction,
) -> Iterator[_ColumnNames]:
    """Yield the child table's column tuples that per-column orphan counts do not rule out."""
    child_stats = [column for (table, _), column in stats.items() if table == child]
    matches = [
        [
            (c, orphan_counts.get((child, c.column, parent, key_col)))
            for c in child_stats
        ]
        for key_col in key
    ]
    for candidate in product(
        *([m for m in col_matches if m[1] is not None] for col_matches in matches)
    ):
        names = tuple(column.column for column, _ in candidate)
        null_count = sum(column.total - column.rows for column, _ in candidate)
        within_limit = all(
            count - null_count <= orphan_share * column.rows
            for column, count in candidate
        )
        if (
            within_limit
            and len(set(names)) == len(key)
            and (child, names) != (parent, key)
        ):
            yield names


def _unpivot_tuples(
    table_name: str, df: DataFrame, tuples: Iterable[_ColumnNames]
) -> DataFrame:
    def build_cell(names: _ColumnNames) -> Column:
        dtypes = ",".join(df.schema[name].dataType.simpleString() for name in names)
        value = F.to_json(
            F.array(*(F.col(quoted(name)).cast("string") for name in names))
        )
        return F.struct(
            F.lit(",".join(names)), F.lit(dtypes), F.when(all_not_null(*names), value)
        )

    cell_array = F.array(*map(build_cell, tuples)).cast(_CELLS_TYPE)
    return df.select(F.lit(table_name).alias("table"), F.inline(cell_array))


def _build_value_index(cells_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return row counts per column and non-null value, along with per-column statistics."""
    index_df = materialize(
        cells_df.groupBy(*_COLUMN_KEY, "kind", "value").agg(F.count("*").alias("rows"))
    )
    stats_df = index_df.groupBy(*_COLUMN_KEY).agg(
        F.sum("rows").alias("total"),
        F.sum(F.when(all_not_null("value"), F.col("rows"))).alias("rows"),
        F.count("value").alias("values"),
        (F.sum("rows") == F.count("value")).alias("is_key"),
    )
    return index_df.filter(all_not_null("value")), materialize(stats_df)


def _compute_overlaps(
    index_df: DataFrame, columns: DataFrame, parents_df: DataFrame
) -> DataFrame:
    def prefix_columns(df: DataFrame, role: str, *stat_cols: str) -> DataFrame:
        join_keys = [name for name in ("kind", "value") if name in df.columns]
        return df.select(
            *join_keys,
            *(F.col(n).alias(f"{role}_{n}") for n in (*_COLUMN_KEY, *stat_cols)),
        )

    child_cols, parent_cols = (
        [f"{role}_{name}" for name in _COLUMN_KEY] for role in ("child", "parent")
    )
    # The index has one row per value and column, so the column count bounds this join's fan-out.
    matched_df = (
        prefix_columns(index_df, "child", "rows")
        .join(
            prefix_columns(index_df.join(parents_df, _COLUMN_KEY, "semi"), "parent"),
            ["kind", "value"],
        )
        .filter(F.array(*child_cols) != F.array(*parent_cols))
        .groupBy(*child_cols, *parent_cols)
        .agg(
            F.sum("child_rows").alias("found_rows"), F.count("*").alias("found_values")
        )
    )
    return (
        matched_df.join(prefix_columns(columns, "child", "rows", "values"), child_cols)
        .join(prefix_columns(parents_df, "parent", "values"), parent_cols)
        .select(
            *child_cols,
            *parent_cols,
            "child_rows",
            "child_values",
            (F.col("child_rows") - F.col("found_rows")).alias("orphan_rows"),
            (F.col("child_values") - F.col("found_values")).alias("orphan_values"),
            "parent_values",
        )
    )
