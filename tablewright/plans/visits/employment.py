"""Normalize the flat file's servers into two tables: personal details and employment terms.

In a full load, the ``server`` table has one row per combination of the two. Here a pay rise or a
new contract adds an employment row without duplicating the person.
"""

from functools import partial

from pyspark.sql import DataFrame

from tablewright.functions.conditions import all_not_null
from tablewright.operators.members import build_distinct_members
from tablewright.plans.visits.cleaning import clean
from tablewright.session import run_concurrently
from tablewright.sources.scratch import scratch_scope
from tablewright.sources.table_set import TableSet
from tablewright.sources.table_spec import TableSpec

PERSON = TableSpec(
    "server",
    """row_key bigint NOT NULL, server_emp_id string NOT NULL, server_name string,
    server_birth_date date, server_tin string""",
    key=["row_key"],
)

EMPLOYMENT = TableSpec(
    "server_employment",
    """row_key bigint NOT NULL, server_emp_id string NOT NULL, start_date_hired date,
    end_date_hired date, hourly_rate decimal(19,4)""",
    key=["row_key"],
)


def split_servers(raw_df: DataFrame, target_path: str) -> TableSet:
    """Overwrite both tables at ``target_path``, assigning surrogate keys in first-seen order."""
    tables = TableSet(raw_df.sparkSession, target_path)
    if PERSON.name in tables and EMPLOYMENT.name not in tables:
        raise ValueError(
            f"{target_path} has a server table of another kind, which visits point at."
        )
    visits_with_server = clean(raw_df).filter(all_not_null("server_emp_id"))

    def write_table(spec: TableSpec) -> None:
        key, *attributes = spec.schema.names
        tables.replace(
            spec,
            build_distinct_members(
                visits_with_server, attributes, "visit_id", key
            ).rows,
        )

    with scratch_scope(tables.spark):
        run_concurrently(
            tables.spark, partial(write_table, PERSON), partial(write_table, EMPLOYMENT)
        )
    tables.publish()
    return tables
