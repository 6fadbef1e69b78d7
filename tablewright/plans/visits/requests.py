"""Incremental load: append visits to a loaded database from batches of requests.

A request references its restaurant, customer and server either by key or by name. Within each
kind, the result is the same as processing requests sequentially in request_id order. Each request
is logged in ``stored_request`` or ``rejected_request``. Requests already in either log are
skipped, so retrying a batch is idempotent.
"""

from collections.abc import Mapping
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.functions.conditions import first_matching_label, all_not_null
from tablewright.functions.text import blank_to_null
from tablewright.operators.lookups import Lookup, apply_lookups, filter_by_batch_keys
from tablewright.operators.members import find_or_create_members, get_first_occurrences
from tablewright.operators.ordered import number_rows
from tablewright.operators.reshape import union_by_name
from tablewright.plans.visits.model import (
    ALCOHOL_BILLING,
    BILLING,
    CUSTOMER,
    MEAL_TYPE,
    DIMENSIONS,
    PAYMENT_METHOD,
    REJECTED_REQUEST,
    RESTAURANT,
    SERVER,
    STORED_REQUEST,
    VISIT,
    Dimension,
)
from tablewright.session import run_concurrently
from tablewright.sources.scratch import materialize, scratch_scope
from tablewright.sources.table_set import TableSet

BY_KEY = "by_key"
BY_NAME = "by_name"

_ALWAYS_REQUIRED = (
    "visit_date",
    "party_size",
    "wait_time",
    "food_bill",
    "tip_amount",
    "discount_applied",
    "ordered_alcohol",
)

_TEXT_ARGUMENTS = (
    "restaurant_name",
    "customer_name",
    "customer_phone",
    "customer_email",
    "server_name",
    "server_emp_id",
)


class _DimensionMatcher(NamedTuple):
    """A dimension's join keys and the extra request columns used when inserting a new member."""

    member: Dimension
    match_on: list[str]
    details: list[str]


_DIMENSION_MATCHERS = (
    _DimensionMatcher(RESTAURANT, ["restaurant"], []),
    _DimensionMatcher(
        CUSTOMER,
        ["customer_name", "customer_phone", "customer_email"],
        ["loyalty_member"],
    ),
    _DimensionMatcher(SERVER, ["server_name"], ["server_emp_id"]),
)


def deduplicate_requests(requests: DataFrame, call_kind: str) -> DataFrame:
    """Filter to ``call_kind``, deduplicate on request_id and convert blank strings to null."""
    deduped = requests.filter(F.col("call_kind") == call_kind).dropDuplicates(
        ["request_id"]
    )
    return deduped.withColumns(
        {name: blank_to_null(F.col(name)) for name in _TEXT_ARGUMENTS}
    )


def store_requests(requests: DataFrame, target: str) -> TableSet:
    """Store a batch of requests of any kind, and publish it as one version."""
    database = TableSet(requests.sparkSession, target)
    add_visits(database, requests)
    database.publish()
    return database


def add_visits(database: TableSet, requests: DataFrame) -> None:
    """Append by-key requests, then by-name requests, and reject other kinds. Does not publish."""
    kind = F.when(F.col("call_kind").isin(BY_KEY, BY_NAME), F.col("call_kind"))
    kinds = {row[0] for row in requests.select(kind).distinct().collect()}
    if BY_KEY in kinds:
        add_visits_by_key(database, requests)
    add_visits_by_name(database, requests)
    if None in kinds:
        unsupported = requests.filter(kind.isNull()).dropDuplicates(["request_id"])
        unprocessed = apply_lookups(
            unsupported, _new_request_filter(database, requests)
        )
        database.append(
            REJECTED_REQUEST, unprocessed.withColumn("status", F.lit("unknown_kind"))
        )


def add_visits_by_key(database: TableSet, requests: DataFrame) -> None:
    """Append by-key requests whose five dimension keys all exist. Does not publish."""
    with scratch_scope(database.spark):
        accepted, rejected = _validate(database, requests, BY_KEY, DIMENSIONS)
        _append_batch(database, _assign_visit_keys(database, accepted), rejected)


def add_visits_by_name(database: TableSet, requests: DataFrame) -> None:
    """Append by-name requests, inserting any missing dimension members. Does not publish.

    Dimensions are insert-only: a request with different attributes does not update its match.
    """
    with scratch_scope(database.spark):
        accepted, rejected = _validate(
            database,
            requests,
            BY_NAME,
            keyed=(MEAL_TYPE, PAYMENT_METHOD),
            also_required=("restaurant_name", "server_emp_id"),
        )
        accepted = accepted.withColumnRenamed("restaurant_name", RESTAURANT.name).drop(
            *[matcher.member.key for matcher in _DIMENSION_MATCHERS]
        )
        visits, *lookups = run_concurrently(
            database.spark,
            partial(_assign_visit_keys, database, accepted),
            *[
                partial(_insert_missing_members, database, accepted, matcher)
                for matcher in _DIMENSION_MATCHERS
            ],
        )
        created_flags = {
            f"new_{name}": F.col(f"{name}_creator").eqNullSafe(F.col("request_id"))
            for name in (matcher.member.table.name for matcher in _DIMENSION_MATCHERS)
        }
        _append_batch(
            database,
            materialize(apply_lookups(visits, *lookups).withColumns(created_flags)),
            rejected,
        )


def _new_request_filter(database: TableSet, requests: DataFrame) -> Lookup:
    """Build an anti-join that drops logged requests. Reads only logged ids near the batch's ids."""
    logs = (STORED_REQUEST, REJECTED_REQUEST)
    processed_ids = union_by_name(
        database.read_or_empty(log).select("request_id") for log in logs
    )
    if any(log.name in database for log in logs):
        processed_ids = filter_by_batch_keys(processed_ids, requests, "request_id")
    return Lookup(processed_ids, ["request_id"], "anti")


def _validate(
    database: TableSet,
    requests: DataFrame,
    call_kind: str,
    keyed: tuple[Dimension, ...],
    also_required: tuple[str, ...] = (),
) -> tuple[DataFrame, DataFrame]:
    """Validate unprocessed requests and split them into accepted and rejected DataFrames."""
    keys = [dim.key for dim in keyed]
    match_flags = [f"_{key}" for key in keys]
    key_lookups = [
        Lookup(database[dim.table.name].selectExpr(key, f"true AS _{key}"), [key])
        for dim, key in zip(keyed, keys, strict=True)
    ]
    status = first_matching_label(
        {
            "missing_value": ~all_not_null(*keys, *_ALWAYS_REQUIRED, *also_required),
            "negative_wait": F.col("wait_time") < 0,
            "unknown_key": ~all_not_null(*match_flags),
        }
    )
    unprocessed = apply_lookups(
        deduplicate_requests(requests, call_kind),
        _new_request_filter(database, requests),
        *key_lookups,
    )
    validated = materialize(unprocessed.withColumn("status", status).drop(*match_flags))
    return validated.filter(F.col("status").isNull()), validated.filter(
        F.col("status").isNotNull()
    )


def _insert_missing_members(
    database: TableSet, accepted: DataFrame, naming: _DimensionMatcher
) -> Lookup:
    """Insert missing dimension members and return a lookup of all members the batch references."""
    dim, join_keys = naming.member, naming.match_on
    resolved = find_or_create_members(
        get_first_occurrences(accepted, join_keys, naming.details, "request_id"),
        database[dim.table.name],
        join_keys,
        order="request_id",
        key=dim.key,
        after=database.counters[dim.key],
    )
    if resolved.last > database.counters[dim.key]:
        database.append(dim.table, resolved.rows.filter("created"))
        database.counters[dim.key] = resolved.last
    created_by = F.when(F.col("created"), F.col("request_id")).alias(
        f"{dim.table.name}_creator"
    )
    return Lookup(
        resolved.rows.select(*join_keys, dim.key, created_by),
        join_keys,
        match_nulls=True,
    )


def _assign_visit_keys(database: TableSet, accepted: DataFrame) -> DataFrame:
    numbered = number_rows(
        accepted, ["request_id"], "visit_key", database.counters["visit_key"]
    )
    database.counters["visit_key"] = numbered.last
    return numbered.rows.withColumn("billing_key", F.col("visit_key"))


def _append_batch(database: TableSet, visits: DataFrame, rejected: DataFrame) -> None:
    run_concurrently(
        database.spark,
        partial(database.append, VISIT, visits),
        partial(database.append, BILLING, visits),
        partial(
            database.append, ALCOHOL_BILLING, visits.filter(F.col("alcohol_bill") > 0)
        ),
        partial(database.append, STORED_REQUEST, visits),
        partial(database.append, REJECTED_REQUEST, rejected),
    )


def get_requested_visits(database: Mapping[str, DataFrame]) -> DataFrame:
    """Left-join stored requests to their visits. Visit columns are null if the visit is missing."""
    return database[STORED_REQUEST.name].join(database[VISIT.name], "visit_key", "left")
