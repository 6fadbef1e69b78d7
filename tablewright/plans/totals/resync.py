"""Resynchronize a table from a full extract after its change feed has dropped changes.

A new backfill would rewrite every table. Instead, a hash tree finds the few rows that differ
between the extract and the stored table, and these are merged as a regular change feed batch.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.functions.conditions import all_not_null
from tablewright.operators.differences import build_change_feed
from tablewright.plans.totals.lines import PARENT_FIELDS, LINE_FIELDS, LINES
from tablewright.plans.totals.maintenance import FEEDS, apply_feeds
from tablewright.sources.scratch import materialize
from tablewright.sources.table_set import TableSet


def resync(
    tables: TableSet, feed_name: str, extract: DataFrame, through: int
) -> DataFrame:
    """Sync the table of one of the ``FEEDS`` with a full extract and update the totals.

    ``extract`` is a snapshot of the source table taken just after change ID ``through``. It must
    contain the feed's key and fields, except those a line inherits from a stored parent table.
    Rows with a null key are ignored. Rows modified at or after ``through`` are left unchanged, and
    late-arriving changes that predate the extract are skipped from now on.

    Returns the corrections in ``build_change_feed`` format. The caller must publish the tables.
    """
    table = FEEDS[feed_name]
    if through < tables.counters.get(table.extract_counter, through):
        raise ValueError(
            f"{table.name} has already been brought in line with a later extract."
        )
    fields = (
        _get_comparison_fields(tables, extract)
        if table is LINES
        else [PARENT_FIELDS[table]]
    )
    stored_df = tables[table.name]
    target_df = stored_df.filter("live").select(table.key, *fields)
    source_df = extract.select(
        *(F.col(field.name).cast(field.dataType) for field in target_df.schema)
    )
    changes = build_change_feed(
        target_df, source_df.filter(all_not_null(table.key)), table.key
    )
    up_to_date_df = stored_df.filter(F.col("last_change_id") >= through)
    corrections = materialize(changes.join(up_to_date_df, table.key, "anti"))
    change_id = F.lit(through).cast("bigint").alias("change_id")
    apply_feeds(tables, {feed_name: corrections.select("*", "new_row.*", change_id)})
    tables.counters[table.extract_counter] = through
    return corrections


def _get_comparison_fields(tables: TableSet, extract: DataFrame) -> list[str]:
    """Return the line fields present in the extract.

    A corrected line loses any omitted field, so a parent table must supply all of its values.
    """
    parents_by_field = {
        name: tables[parent.name]
        for parent, name in PARENT_FIELDS.items()
        if parent.name in tables
    }
    for name in sorted(set(LINE_FIELDS) - set(extract.columns)):
        if (
            name not in parents_by_field
            or not parents_by_field[name].filter("NOT stated").isEmpty()
        ):
            raise ValueError(f"The extract of the lines needs a column {name}.")
    return [name for name in LINE_FIELDS if name in extract.columns]
