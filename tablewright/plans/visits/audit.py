"""Data quality checks on the flat file and reconciliation of the database against its inputs."""

from collections.abc import Mapping
from decimal import Decimal
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.functions.numbers import parse_integer
from tablewright.operators.constraints import (
    max_length,
    not_negative,
    required,
    count_rule_violations,
)
from tablewright.operators.dependencies import find_dependency_violations
from tablewright.operators.differences import diff_by_key
from tablewright.operators.reshape import union_by_name, summarize
from tablewright.plans.visits.cleaning import (
    REQUIRED_COLUMNS,
    clean,
    with_defaults,
    nullify_blanks,
)
from tablewright.plans.visits.model import (
    BILLING,
    CUSTOMER,
    RESTAURANT,
    SERVER,
    UNKNOWN,
)
from tablewright.plans.visits.requests import (
    BY_NAME,
    deduplicate_requests,
    get_requested_visits,
)
from tablewright.plans.visits.views import LoadedVisits
from tablewright.session import run_concurrently
from tablewright.sources.scratch import materialize

# Text column length limits for a relational copy of the database. Parquet does not truncate
# longer values, so the limits are reported on but not enforced.
MAX_LENGTHS = {
    "restaurant": 255,
    "customer_name": 255,
    "customer_email": 255,
    "server_name": 255,
    "server_emp_id": 255,
    "genders": 99,
    "meal_type": 50,
    "payment_method": 50,
    "customer_phone": 20,
    "server_tin": 20,
}

_AMOUNT_GAP_COLUMNS = {
    "food_bill": "food_gap",
    "alcohol_bill": "alcohol_gap",
    "tip_amount": "tip_gap",
}
_NAME_COLUMNS = (
    "restaurant",
    "customer_name",
    "customer_email",
    "server_name",
    "server_emp_id",
)

_SHARED_FIELDS = (
    "visit_date",
    "meal_type_key",
    "payment_method_key",
    "party_size",
    "wait_time",
    "food_bill",
    "alcohol_bill",
    "tip_amount",
    "discount_applied",
    "ordered_alcohol",
)
_KEY_FIELDS = ("restaurant_key", "customer_key", "server_key")
_NAME_FIELDS = (
    "restaurant_name",
    "customer_name",
    "customer_phone",
    "customer_email",
    "loyalty_member",
    "server_name",
    "server_emp_id",
)


def broken_rules(raw_df: DataFrame) -> DataFrame:
    """Count the raw rows that violate each not-null, check and length constraint."""
    cleaned_df = clean(raw_df.withColumn("_wait", parse_integer(F.col("wait_time"))))
    rules = [
        *[required(name) for name in REQUIRED_COLUMNS],
        not_negative("wait_time"),
        *[max_length(name, limit) for name, limit in MAX_LENGTHS.items()],
    ]
    return count_rule_violations(
        cleaned_df.withColumn("wait_time", F.col("_wait")), rules
    )


def broken_dependencies(raw_df: DataFrame) -> DataFrame:
    """Return the employee IDs and customer names that violate their functional dependencies."""
    text_df = nullify_blanks(raw_df)
    return union_by_name(
        find_dependency_violations(
            text_df, dimension.identifier, dimension.dependency.dependents
        )
        for dimension in (SERVER, CUSTOMER)
    )


def reconcile(
    raw_df: DataFrame, tables: Mapping[str, DataFrame], tolerance: Decimal = Decimal(0)
) -> DataFrame:
    """Compare four counts and three sums between the flat file and the loaded tables.

    Mismatches are reported rather than raised, since rejected rows and changed customer details
    both cause them. Placeholders are excluded on both sides.
    """

    def nullify_unknown(column: str) -> Column:
        return F.nullif(column, F.lit(UNKNOWN))

    def compute_metrics(
        value_column: str, df: DataFrame, **aggregates: Column
    ) -> DataFrame:
        metrics = {
            name: {value_column: expr.cast("decimal(38,4)")}
            for name, expr in aggregates.items()
        }
        return summarize(df, "metric", metrics)

    def sum_or_zero(column: str) -> Column:
        return F.zeroifnull(F.sum(column))

    cleaned_df = clean(raw_df)
    restaurant_count = F.count_distinct("restaurant")
    visit_count = F.count("*")
    server_count = F.count_distinct(nullify_unknown("server_name"))
    billing_totals = {
        "food_bill": sum_or_zero("food_bill"),
        "tip_amount": sum_or_zero("tip_amount"),
    }
    alcohol_total = sum_or_zero("alcohol_bill")
    metric_dfs = [
        compute_metrics("file_value", cleaned_df, restaurants=restaurant_count),
        compute_metrics(
            "file_value",
            cleaned_df,
            customers=F.count_distinct(nullify_unknown("customer_name")),
        ),
        compute_metrics("file_value", cleaned_df, servers=server_count),
        compute_metrics(
            "file_value",
            cleaned_df,
            visits=visit_count,
            alcohol_bill=alcohol_total,
            **billing_totals,
        ),
        compute_metrics(
            "table_value", tables["restaurant"], restaurants=restaurant_count
        ),
        compute_metrics(
            "table_value",
            tables["customer"],
            customers=F.count(nullify_unknown("customer_name")),
        ),
        compute_metrics("table_value", tables["server"], servers=server_count),
        compute_metrics("table_value", tables["visit"], visits=visit_count),
        compute_metrics("table_value", tables["billing"], **billing_totals),
        compute_metrics(
            "table_value", tables["alcohol_billing"], alcohol_bill=alcohol_total
        ),
    ]
    comparison_df = (
        union_by_name(metric_dfs)
        .groupBy("metric")
        .agg(
            F.max("file_value").alias("file_value"),
            F.max("table_value").alias("table_value"),
        )
    )
    difference = F.abs(F.col("file_value") - F.col("table_value"))
    return comparison_df.withColumn("matches", difference <= tolerance)


def row_differences(raw_df: DataFrame, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the visits that differ between the flat file and the tables, with their amount deltas.

    A visit_id is "lost" if it exists only in the file, and "changed" if its names, amounts or row
    count differ. A stored visit missing from the file is "added" and identified by its visit_key.
    Each gap column is the table sum minus the file sum. Load defaults are applied to the file first.
    """
    columns = ["visit_id", *_NAME_COLUMNS, *_AMOUNT_GAP_COLUMNS]
    source_df = with_defaults(clean(raw_df)).fillna(
        {CUSTOMER.name: UNKNOWN, **SERVER.placeholder}
    )
    joined_df = LoadedVisits.of(tables).details(
        RESTAURANT, CUSTOMER, SERVER, unbilled=True
    )
    source_df, target_df = run_concurrently(
        raw_df.sparkSession,
        partial(materialize, source_df.select(columns)),
        partial(
            materialize,
            joined_df.fillna(0, list(_AMOUNT_GAP_COLUMNS)).select(
                "visit_key", *columns
            ),
        ),
    )
    target_with_id_df = target_df.filter(F.col("visit_id").isNotNull()).select(columns)
    diff_df = materialize(
        diff_by_key(source_df, target_with_id_df, "visit_id", list(_AMOUNT_GAP_COLUMNS))
    )
    target_only_df = target_df.join(diff_df.filter("our_rows = 0"), "visit_id", "semi")
    added_df = union_by_name(
        [target_df.filter(F.col("visit_id").isNull()), target_only_df]
    )
    gap_exprs = [
        f"CAST({name} AS decimal(38,4)) AS {alias}"
        for name, alias in _AMOUNT_GAP_COLUMNS.items()
    ]
    lost_or_changed_df = diff_df.filter("our_rows > 0").selectExpr(
        "if(their_rows = 0, 'lost', 'changed') AS difference",
        "visit_id AS row_id",
        "our_rows AS file_rows",
        "their_rows AS table_rows",
        "array_join(changed_columns, ',') AS changed_columns",
        *gap_exprs,
    )
    return lost_or_changed_df.union(
        added_df.selectExpr("'added'", "visit_key", "0", "1", "NULL", *gap_exprs)
    )


def compare_with_requests(
    tables: Mapping[str, DataFrame], requests: DataFrame, call_kind: str
) -> DataFrame:
    """Count the mismatches per field between requests and the visits stored for them.

    Only requests in the log of stored requests are compared. A missing visit or billing row counts
    as a mismatch in each of its fields.
    """
    by_name = call_kind == BY_NAME
    fields = [*(_NAME_FIELDS if by_name else _KEY_FIELDS), *_SHARED_FIELDS]
    dimensions = (RESTAURANT, CUSTOMER, SERVER) if by_name else ()
    stored_df = LoadedVisits(tables, get_requested_visits(tables)).details(
        *dimensions, unbilled=True
    )

    def pack_fields(df: DataFrame, alias: str) -> DataFrame:
        df = df.withColumn("alcohol_bill", F.zeroifnull("alcohol_bill"))
        return df.select("request_id", F.struct(*fields).alias(alias))

    def is_mismatch(name: str) -> Column:
        is_billing_field = name in (*BILLING.schema.names, "alcohol_bill")
        is_missing = F.col(
            "written.food_bill" if is_billing_field else "written.visit_date"
        ).isNull()
        return is_missing | ~F.col(f"asked.{name}").eqNullSafe(F.col(f"written.{name}"))

    joined_df = pack_fields(deduplicate_requests(requests, call_kind), "asked").join(
        pack_fields(
            stored_df.withColumnRenamed("restaurant", "restaurant_name"), "written"
        ),
        "request_id",
    )
    metrics = {
        name: {"compared": F.count("*"), "mismatches": F.count_if(is_mismatch(name))}
        for name in fields
    }
    return summarize(joined_df, "field_name", metrics)
