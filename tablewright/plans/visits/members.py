"""Build the visit database's dimension tables and look up their keys for source rows."""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.functions.conditions import all_not_null
from tablewright.operators.lookups import Lookup, first_match_lookup, apply_lookups
from tablewright.operators.members import build_distinct_members
from tablewright.operators.ordered import NumberedRows
from tablewright.plans.visits.model import (
    CUSTOMER,
    MEAL_TYPE,
    RESTAURANT,
    SERVER,
    UNKNOWN,
    UNKNOWN_KEY,
    Dimension,
)
from tablewright.session import run_concurrently


def member_table(cleaned: DataFrame, member: Dimension) -> NumberedRows:
    """Build a dimension table of distinct attribute tuples, keyed in order of first occurrence.

    The unknown member, if any, comes first. Source rows that the load rejects are also included.
    A name whose attributes change over time produces multiple members.
    """
    occurrences = cleaned.filter(all_not_null(member.identifier))
    if member.placeholder is None:
        return build_distinct_members(
            occurrences, member.attributes, "visit_id", member.key
        )
    known = build_distinct_members(
        occurrences, member.attributes, "visit_id", member.key, UNKNOWN_KEY
    )
    unknown_member = member.table.literal_rows(
        cleaned.sparkSession, {member.key: UNKNOWN_KEY, **member.placeholder}
    )
    return NumberedRows(unknown_member.unionByName(known.rows), known.last)


def build_dimension_tables(
    cleaned: DataFrame, dimensions: Sequence[Dimension]
) -> dict[str, DataFrame]:
    """Build dimension tables concurrently, keyed by name. Each job scans only its own columns."""
    jobs = [partial(member_table, cleaned, dim) for dim in dimensions]
    results = run_concurrently(cleaned.sparkSession, *jobs)
    return {
        dim.table.name: table.rows
        for dim, table in zip(dimensions, results, strict=True)
    }


def with_dimension_keys(
    cleaned: DataFrame, tables: Mapping[str, DataFrame], dimensions: Sequence[Dimension]
) -> DataFrame:
    """Look up each dimension's surrogate key by name, taking the lowest if several match.

    Unmatched rows get the unknown member's key if the dimension has one.
    """
    lookups = [
        first_match_lookup(tables[dim.table.name], [dim.name], dim.key)
        for dim in dimensions
    ]
    keys_with_default = [dim.key for dim in dimensions if dim.placeholder]
    return apply_lookups(cleaned, *lookups).fillna(UNKNOWN_KEY, keys_with_default)


def find_all_matches(cleaned: DataFrame, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return every matching combination of dimension keys per visit, to expose ambiguous lookups.

    Customers are joined by name and servers by employee id. Unknown members are excluded.
    """
    dimensions = (CUSTOMER, SERVER, RESTAURANT, MEAL_TYPE)
    candidates = {
        **tables,
        "customer": tables["customer"].filter(F.col(CUSTOMER.name) != UNKNOWN),
        "server": tables["server"].filter(F.col(SERVER.key) != UNKNOWN_KEY),
    }
    visits = cleaned.select(
        "visit_id", *[dim.identifier for dim in dimensions]
    ).distinct()

    def build_lookup(dim: Dimension) -> Lookup:
        keys = candidates[dim.table.name].select(dim.identifier, dim.key)
        return Lookup(keys, [dim.identifier])

    # Apply the lookups that can fan out last.
    matched = apply_lookups(visits, *map(build_lookup, reversed(dimensions)))
    return matched.select("visit_id", *[dim.key for dim in dimensions])
