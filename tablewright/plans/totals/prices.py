"""Product price history and point-in-time valuation of order-line changes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.operators.temporal import as_of_join, build_validity_periods
from tablewright.sources.scratch import scratch_scope
from tablewright.sources.table_set import TableSet
from tablewright.sources.table_spec import TableSpec

PRICE_PERIOD = TableSpec(
    "price_period",
    """product_id bigint NOT NULL, price decimal(10,2), valid_from timestamp_ntz NOT NULL,
    valid_to timestamp_ntz""",
    key=["product_id", "valid_from"],
)


def replace_price_periods(tables: TableSet, price_changes: DataFrame) -> DataFrame:
    """Rebuild and publish price validity periods from the full product feed, and return the stored table."""
    exists = F.col("op") != "delete"
    with scratch_scope(tables.spark):
        price_periods = build_validity_periods(
            price_changes, "product_id", "changed_at", "change_id", ["price"], exists
        )
        written_df = tables.replace(PRICE_PERIOD, price_periods)
    tables.publish()
    return written_df


def with_line_values(line_changes: DataFrame, price_periods: DataFrame) -> DataFrame:
    """Return deduplicated changes that result in a live line, with the as-of price and ``line_value``."""
    live_changes = line_changes.filter(
        (F.col("op") != "delete") & F.col("new_row").isNotNull()
    )
    columns = (
        "change_id",
        "line_id",
        "changed_at",
        "new_row.product_id",
        "new_row.quantity",
    )
    priced_df = as_of_join(
        live_changes.select(*columns).distinct(),
        price_periods,
        "product_id",
        "changed_at",
    )
    return priced_df.withColumn(
        "line_value", F.expr("CAST(quantity * price AS decimal(38,2))")
    )
