"""Apply correction batches that update, delete or insert sales in a loaded star schema."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.operators.differences import diff_row_counts
from tablewright.operators.lookups import filter_by_batch_keys
from tablewright.operators.mutations import get_latest_per_key
from tablewright.plans.mart import derived
from tablewright.plans.mart.facts import (
    conform_delivered_sales,
    with_dimension_keys,
    with_sale_ids,
)
from tablewright.plans.mart.load import allocate_run_number, delete_by_keys
from tablewright.plans.mart.model import DROPPED_SALES, SALES_FACTS, WITHDRAWN
from tablewright.session import run_concurrently
from tablewright.sources.scratch import materialize, scratch_scope
from tablewright.sources.table_set import TableSet

_SALE_KEY = list(SALES_FACTS.key)


def correct_sales(
    payments: DataFrame, invoice_lines: DataFrame, target_path: str
) -> TableSet:
    """Merge sales corrections into the star schema at ``target_path`` as a single version.

    The result matches a full load of the corrected sales. Inputs are complete source rows with two
    extra columns: only the highest ``entry_no`` per sale is applied, and a true ``withdrawn``
    deletes the sale. A fact can therefore be updated, moved, deleted or inserted. Sales excluded
    from the fact table are recorded once in ``dropped_sales`` with the reason. Unchanged facts are
    left as is, so replaying a batch is idempotent.
    """
    star = TableSet(payments.sparkSession, target_path)
    latest_sales = conform_delivered_sales(
        get_latest_per_key(payments, "payment_id", "entry_no"),
        get_latest_per_key(invoice_lines, "invoice_line_id", "entry_no"),
        WITHDRAWN,
    )
    drop_reason = F.when(F.col(WITHDRAWN), WITHDRAWN).otherwise(F.col("missing_keys"))
    with scratch_scope(star.spark):
        keyed_sales = with_sale_ids(
            with_dimension_keys(materialize(latest_sales), star)
        )
        classified = materialize(keyed_sales.withColumn("missing_keys", drop_reason))
        jobs = (_replace_facts, _replace_dropped_sales)
        run_concurrently(star.spark, *(partial(job, star, classified) for job in jobs))
    star.publish()
    return star


def _replace_facts(star: TableSet, judged: DataFrame) -> None:
    candidate_facts = filter_by_batch_keys(
        star[SALES_FACTS.name].drop("run_no"), judged, "sales_fact_id"
    )
    existing_facts = candidate_facts.join(judged.select(_SALE_KEY), _SALE_KEY, "semi")
    corrected_facts = judged.filter(F.col("missing_keys").isNull()).select(
        existing_facts.columns
    )
    changes = materialize(diff_row_counts(corrected_facts, existing_facts))
    if changes.isEmpty():
        return
    deletes = changes.filter("surplus < 0")
    inserts = changes.filter("surplus > 0")
    star.rewrite(
        SALES_FACTS.name, deletes, lambda facts: facts.join(deletes, _SALE_KEY, "anti")
    )
    new_facts = star.append(
        SALES_FACTS, inserts.withColumn("run_no", F.lit(allocate_run_number(star)))
    )
    if deletes.isEmpty():
        derived.update_incrementally(star, new_facts)
    else:
        derived.recompute_aggregates(star, changes)


def _replace_dropped_sales(star: TableSet, judged: DataFrame) -> None:
    delete_by_keys(star, DROPPED_SALES.name, judged.select(_SALE_KEY))
    star.append(DROPPED_SALES, judged.filter(F.col("missing_keys").isNotNull()))
