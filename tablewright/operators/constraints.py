"""Queries that validate relational constraints, which Parquet does not enforce."""

from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from tablewright.functions.conditions import all_not_null
from tablewright.functions.text import quoted
from tablewright.operators.lookups import Lookup, apply_lookups
from tablewright.operators.reshape import union_by_name, summarize
from tablewright.sources.table_spec import TableSpec


class ConstraintError(Exception):
    """Raised when written tables violate their key constraints and must not be published."""


class Rule(NamedTuple):
    """A row-level constraint. As with a SQL CHECK, a row passes when ``broken`` is null."""

    name: str
    column: str
    broken: Column


def required(column: str) -> Rule:
    """Build a rule that rejects null values."""
    return Rule("required", column, F.col(column).isNull())


def not_negative(column: str) -> Rule:
    """Build a rule that rejects negative values."""
    return Rule("not_negative", column, F.col(column) < 0)


def max_length(column: str, limit: int) -> Rule:
    """Build a rule that rejects strings longer than ``limit`` code points."""
    return Rule("max_length", column, F.length(column) > limit)


def count_rule_violations(df: DataFrame, rules: Iterable[Rule]) -> DataFrame:
    """Count the rows that violate each rule in a single pass."""
    rule_metrics = {
        str(position): {
            "rule_name": F.lit(rule.name),
            "column_name": F.lit(rule.column),
            "violations": F.count_if(rule.broken),
        }
        for position, rule in enumerate(rules)
    }
    return summarize(df, "_position", rule_metrics).drop("_position")


def find_duplicate_keys(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return duplicate key values with their ``occurrences``, ignoring keys that contain nulls."""
    key_counts = (
        df.filter(all_not_null(*key))
        .groupBy(*key)
        .agg(F.count("*").alias("occurrences"))
    )
    return key_counts.filter(F.col("occurrences") > 1)


def find_orphans(
    child_df: DataFrame,
    columns: Sequence[str],
    parent_df: DataFrame,
    parent_key: Sequence[str],
) -> DataFrame:
    """Return child rows with no matching parent, ignoring rows with any null in ``columns``."""
    anti_join = Lookup(parent_df.select(*parent_key).toDF(*columns), columns, "anti")
    return apply_lookups(child_df.filter(all_not_null(*columns)), anti_join)


def find_key_violations(
    tables: Mapping[str, DataFrame], specs: Sequence[TableSpec]
) -> DataFrame:
    """Return primary key values that are duplicated, or referenced by a foreign key but missing.

    ``specs`` must include every parent table. Primary keys and the foreign keys that reference them
    are counted together, so all keys of one type need a single pre-aggregated shuffle and no join.
    """
    scans = defaultdict(list)
    for spec in specs:
        for key_types, key_exprs in _build_key_expressions(spec).items():
            inline_expr = f"inline(array({', '.join(key_exprs)}))"
            scans[key_types].append(tables[spec.name].selectExpr(inline_expr))
    return union_by_name(
        _find_missing_or_duplicate_keys(union_by_name(dfs)) for dfs in scans.values()
    )


def _build_key_expressions(spec: TableSpec) -> dict[tuple[DataType, ...], list[str]]:
    """Build SQL expressions for a table's primary and foreign keys, grouped by data types."""
    primary_keys = [(spec.key, spec.name, True)] if spec.key else []
    foreign_keys = [(columns, parent, False) for columns, parent in spec.foreign_keys]
    key_exprs = defaultdict(list)
    for columns, table, is_primary in primary_keys + foreign_keys:
        fields = ", ".join(
            f"{quoted(name)} AS part{i}" for i, name in enumerate(columns)
        )
        types = tuple(spec.schema[name].dataType for name in columns)
        key_exprs[types].append(
            f"struct({is_primary} AS holds, '{table}' AS table_name, {fields})"
        )
    return key_exprs


def _find_missing_or_duplicate_keys(keys_df: DataFrame) -> DataFrame:
    _, table_name, *key_cols = keys_df.columns
    counts = (
        keys_df.dropna()
        .groupBy(table_name, *key_cols)
        .agg(F.count_if("holds").alias("held"))
    )
    return counts.filter(F.col("held") != 1).select(
        table_name,
        F.concat_ws(", ", *key_cols).alias("key_value"),
        F.when(F.col("held") == 0, "missing").otherwise("repeated").alias("problem"),
    )


def require_keys(tables: Mapping[str, DataFrame], specs: Sequence[TableSpec]) -> None:
    """Raise ``ConstraintError`` with a few examples if ``find_key_violations`` returns any rows."""
    if not any(spec.key for spec in specs):
        return
    violations = find_key_violations(tables, specs).take(5)
    if violations:
        raise ConstraintError(
            "; ".join(
                f"{table} key ({value}) is {problem}"
                for table, value, problem in violations
            )
        )
