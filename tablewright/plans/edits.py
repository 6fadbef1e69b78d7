"""UPDATE and DELETE on a stored table. Each operation publishes a new table version.

An edit rewrites only the partitions that contain matching rows. An unpartitioned table is fully
rewritten, and is range-partitioned if it has a single integer key so that later edits are cheap.
As in a database, an edit is rejected if it would violate a declared key constraint, and only the
affected key values are validated.

Dependent data is updated in the same version: order lines update the employee totals, facts update
the star schema's aggregates, and a changed dimension row is timestamped and its previous version
archived to the history table. Derived tables cannot be edited directly.
"""

from collections.abc import Mapping
from dataclasses import replace
from datetime import datetime
from functools import partial, reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from tablewright.functions.dates import to_date_key
from tablewright.functions.text import quoted
from tablewright.operators.constraints import require_keys
from tablewright.operators.lookups import broadcast_if_few_keys
from tablewright.operators.mutations import delete_where, update_where
from tablewright.plans.mart import derived
from tablewright.plans.mart.dimensions import CONFORMED_DIMENSIONS
from tablewright.plans.mart.load import utc_now
from tablewright.plans.mart.model import DIM_TIME, SALES_FACTS
from tablewright.plans.mart.refresh import archive_superseded_rows
from tablewright.plans.mart.wide import WIDE_SALES
from tablewright.plans.totals.lines import PARENT_FIELDS, LINES, live_lines
from tablewright.plans.totals.maintenance import (
    EMPLOYEE_TOTAL,
    delete_lines,
    update_lines,
)
from tablewright.sources.scratch import materialize, scratch_scope
from tablewright.sources.table_set import TableSet, Transform

_TIMESTAMPED_TABLES = {dimension.table.name for dimension in CONFORMED_DIMENSIONS}

# Identity and derived fact columns. Use a sales correction to change a fact's location or identity.
_IMMUTABLE_FACT_COLUMNS = {
    *("sales_fact_id", "source_system", "source_transaction_id"),
    *("time_key", "sale_year", "location_key", "country"),
}


def update_rows(
    tables: TableSet,
    table_name: str,
    condition: Column,
    assignments: Mapping[str, Column],
    at: datetime | None = None,
) -> DataFrame:
    """Update the rows matching ``condition`` and return the published table.

    Changed dimension rows are timestamped with ``at``, which defaults to the current UTC time.
    """
    schema = tables[table_name].schema
    at = at or utc_now()
    if unknown_columns := set(assignments) - set(schema.names):
        raise ValueError(f"{table_name} has no columns {sorted(unknown_columns)}")
    if table_name == LINES.name:
        update_lines(tables, condition, assignments)
        return _read_published_table(tables, table_name)
    updates = {
        column: value.cast(schema[column].dataType)
        for column, value in assignments.items()
    }
    diff_conditions = (
        ~F.col(quoted(column)).eqNullSafe(value) for column, value in updates.items()
    )
    needs_update, updates = condition & reduce(
        or_, diff_conditions
    ), updates | _get_implied_assignments(table_name, updates, at)
    transform = partial(update_where, condition=needs_update, assignments=updates)
    _apply_edit(tables, table_name, needs_update, transform, set(updates), at)
    return _read_published_table(tables, table_name)


def delete_rows(
    tables: TableSet, table_name: str, condition: Column, at: datetime | None = None
) -> DataFrame:
    """Delete the rows matching ``condition`` and return the published table."""
    if table_name == LINES.name:
        delete_lines(tables, condition)
    else:
        transform = partial(delete_where, condition=condition)
        _apply_edit(
            tables,
            table_name,
            condition,
            transform,
            set(tables[table_name].columns),
            at or utc_now(),
        )
    return _read_published_table(tables, table_name)


def _get_implied_assignments(
    table_name: str, assignments: Mapping[str, Column], at: datetime
) -> dict[str, Column]:
    """Return the timestamp or derived-column assignments that an update also requires."""
    if table_name in _TIMESTAMPED_TABLES:
        return {"last_update": F.lit(at.isoformat())}
    if table_name != SALES_FACTS.name:
        return {}
    if immutable_columns := _IMMUTABLE_FACT_COLUMNS & set(assignments):
        raise ValueError(
            f"These columns of a fact cannot be assigned: {sorted(immutable_columns)}"
        )
    new_date = assignments.get("transaction_date")
    return (
        {}
        if new_date is None
        else {"time_key": to_date_key(new_date), "sale_year": F.year(new_date)}
    )


def _read_published_table(tables: TableSet, table_name: str) -> DataFrame:
    tables.publish()
    return live_lines(tables) if table_name == LINES.name else tables[table_name]


def _apply_edit(
    tables: TableSet,
    table_name: str,
    condition: Column,
    transform: Transform,
    columns: set,
    at: datetime,
) -> None:
    for maintained_spec in (EMPLOYEE_TOTAL, *(parent.spec for parent in PARENT_FIELDS)):
        if table_name == maintained_spec.name and columns & set(
            maintained_spec.schema.names
        ):
            raise ValueError(
                f"This edit of {table_name} would leave the totals apart from the lines."
            )
    if table_name in derived.DERIVED_TABLE_NAMES and SALES_FACTS.name in tables:
        raise ValueError(
            f"An edit of {table_name} would leave it apart from the facts."
        )
    spec = tables.specs[table_name]
    matched_rows = tables[table_name].filter(condition)
    if matched_rows.isEmpty():
        return
    affected_rows = matched_rows.unionByName(transform(matched_rows))
    edited_tables = {**tables, table_name: transform(tables[table_name])}
    for key, parent in [(spec.key, table_name), *spec.foreign_keys]:
        if columns & set(key):
            with scratch_scope(tables.spark):
                key_values = materialize(affected_rows.select(*key).distinct())
                _validate_key_constraints(tables, edited_tables, parent, key_values)
    if table_name in _TIMESTAMPED_TABLES:
        archive_superseded_rows(tables, table_name, matched_rows, at)
    has_integer_key = len(spec.key) == 1 and isinstance(
        spec.schema[spec.key[0]].dataType, IntegralType
    )
    if has_integer_key and not spec.layout:
        tables.replace(replace(spec, range_by=spec.key[0]), edited_tables[table_name])
    else:
        tables.rewrite(table_name, matched_rows, transform)
    if table_name == SALES_FACTS.name:
        derived.recompute_aggregates(tables, affected_rows)
    elif table_name == DIM_TIME.name:
        tables.drop(WIDE_SALES)


def _validate_key_constraints(
    tables: TableSet,
    edited_tables: Mapping[str, DataFrame],
    parent: str,
    key_values: DataFrame,
) -> None:
    """Validate uniqueness and referential integrity for the given key values of ``parent``."""
    specs = [replace(tables.specs[parent], foreign_keys=())]
    table_keys = [(parent, specs[0].key)]
    for child in tables.specs.values():
        for columns, referenced_table in child.foreign_keys:
            if referenced_table == parent:
                label = f"{child.name}({', '.join(columns)})"
                specs.append(
                    replace(child, name=label, key=(), foreign_keys=[(columns, parent)])
                )
                table_keys.append((child.name, columns))
    lookup_keys = broadcast_if_few_keys(key_values)
    filtered_tables = {
        spec.name: edited_tables[table].join(
            lookup_keys.toDF(*columns), list(columns), "semi"
        )
        for spec, (table, columns) in zip(specs, table_keys, strict=True)
    }
    require_keys(filtered_tables, specs)
