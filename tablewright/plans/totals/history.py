"""Audit trail of how each change affected each employee's sales total."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.functions.conditions import all_not_null
from tablewright.operators.ordered import with_lag, with_running_total
from tablewright.plans.totals.lines import is_snapshot, line_amount, state_after_change


def build_total_history(changes: DataFrame) -> DataFrame:
    """Return the ``delta`` and resulting ``total_sold`` for each change and affected employee.

    Reassigning a line produces a row for both employees. Snapshot rows count toward the totals but
    are not returned. Duplicate changes are adjacent in a line's sorted history and are skipped.
    """
    states = changes.select(
        *state_after_change(), is_snapshot().alias("snapshot")
    ).select(
        "line_id",
        F.col("last_change_id").alias("change_id"),
        "snapshot",
        F.struct("last_change_id", "employee_id", line_amount().alias("worth")).alias(
            "after"
        ),
    )
    before, after = F.col("before"), F.col("after")
    is_duplicate = before["last_change_id"].eqNullSafe(after["last_change_id"])
    transitions = with_lag(states, "line_id", "change_id", "after", "before").filter(
        ~is_duplicate
    )
    is_same_employee = before["employee_id"].eqNullSafe(after["employee_id"])
    new_employee_delta = F.struct(
        after["employee_id"].alias("employee_id"),
        (after["worth"] - F.when(is_same_employee, before["worth"]).otherwise(0)).alias(
            "delta"
        ),
    )
    old_employee_delta = F.struct(
        F.when(~is_same_employee, before["employee_id"]).alias("employee_id"),
        (-before["worth"]).alias("delta"),
    )
    deltas = transitions.select(
        "change_id",
        "snapshot",
        F.inline(F.array(new_employee_delta, old_employee_delta)),
    )
    totals = with_running_total(
        deltas.filter(all_not_null("employee_id")),
        "employee_id",
        "change_id",
        "delta",
        "total_sold",
    )
    return totals.filter(~F.col("snapshot")).select(
        "change_id",
        "employee_id",
        F.col("delta").cast("decimal(38,2)"),
        F.col("total_sold").cast("decimal(38,2)"),
    )
