import pytest
from pyspark.sql import functions as F

from tablewright.operators.lookups import (
    Lookup,
    semi_join_lookup,
    first_match_lookup,
    apply_lookups,
)
from tablewright.operators.members import (
    build_distinct_members,
    find_or_create_members,
    get_first_occurrences,
)
from tests.support import make_df, get_physical_plan, tuples


@pytest.fixture
def sales(spark):
    """Return skewed sales: a third of the rows have customer 7 and a third have a null customer."""
    customer_expr = "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN NULL ELSE id % 1000 END"
    return spark.range(12_000, numPartitions=16).selectExpr(
        "id", f"{customer_expr} AS customer"
    )


@pytest.fixture
def customers(spark):
    rows = [(key, f"c{key}") for key in range(500)] + [
        (7, "namesake"),
        (None, "nobody"),
    ]
    return make_df(spark, "customer bigint, name string", rows)


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("match_nulls", [False, True])
@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
def test_salted_lookup_matches_unsalted_join(sales, customers, how, match_nulls):
    left = sales["customer"]
    right = customers["customer"]
    unsalted = sales.join(
        customers, left.eqNullSafe(right) if match_nulls else left == right, how
    )
    salted = apply_lookups(sales, Lookup(customers, ["customer"], how, match_nulls))
    assert "_salt" in get_physical_plan(salted)
    assert tuples(salted) == tuples(unsalted.drop(right))


@pytest.mark.usefixtures("as_if_large")
def test_skewed_keys_are_spread_across_partitions_in_every_lookup(
    sales, customers, configure
):
    configure({"spark.sql.shuffle.partitions": "32"})
    payer_lookup = semi_join_lookup(
        customers.withColumnRenamed("customer", "payer"), "payer"
    )._replace(how="anti")
    joined = apply_lookups(
        sales.withColumn("payer", -F.col("customer")),
        first_match_lookup(customers, ["customer"], "name"),
        payer_lookup,
    )
    counts = (
        joined.groupBy(F.spark_partition_id(), "name")
        .count()
        .toDF("task", "name", "rows")
    )
    max_partition_rows = (
        counts.groupBy("task").sum("rows").agg(F.max("sum(rows)")).first()[0]
    )
    assert max_partition_rows < 12_000 / 6


def test_small_table_is_broadcast_without_salting(sales, customers):
    plan = get_physical_plan(apply_lookups(sales, Lookup(customers, ["customer"])))
    assert "BroadcastHashJoin" in plan and "_salt" not in plan


def test_small_batch_prefilters_large_lookup_table_before_shuffle(spark):
    table = spark.range(2_000_000).selectExpr("id AS customer", "-id AS balance")
    batch = make_df(spark, "customer bigint", [(7,), (7,), (-1,), (None,)])
    joined = apply_lookups(batch, Lookup(table, ["customer"]))
    assert "BroadcastHashJoin LeftSemi" in get_physical_plan(joined)
    assert tuples(joined) == [(None, None), (-1, None), (7, -7), (7, -7)]


@pytest.mark.usefixtures("as_if_large")
def test_salted_keys_match_across_integer_types(sales, customers):
    int_keyed = customers.withColumn("customer", F.col("customer").cast("int"))
    assert (
        apply_lookups(sales, semi_join_lookup(int_keyed, "customer"))
        .filter("customer = 7")
        .count()
        >= 4_000
    )


def test_first_match_lookup_does_not_fan_out_rows(spark):
    members = make_df(spark, "name string, key bigint", [("a", 5), ("a", 2), (None, 1)])
    df = make_df(spark, "name string", [("a",), ("a",), ("b",), (None,)])
    matched = apply_lookups(df, first_match_lookup(members, ["name"], "key"))
    assert tuples(matched) == [(None, None), ("a", 2), ("a", 2), ("b", None)]


def test_surrogate_keys_are_assigned_in_first_occurrence_order(spark):
    df = make_df(
        spark,
        "id int, name string",
        [(9, "a"), (5, None), (2, "z"), (7, "z"), (6, None)],
    )
    members = build_distinct_members(df, ["name"], "id", "key", after=1)
    assert tuples(members.rows) == [(2, "z"), (3, None), (4, "a")]


def test_missing_member_is_created_from_first_occurrence(spark):
    members = make_df(
        spark, "key bigint, name string", [(1, "old"), (2, None), (3, "old")]
    )
    rows = [(4, "new", "second"), (3, "new", "first"), (2, "old", ""), (1, "zed", "")]
    requests = make_df(
        spark, "id int, name string, note string", [*rows, (5, None, "")]
    )
    first_occurrences = get_first_occurrences(requests, ["name"], ["note"], "id")
    keyed = find_or_create_members(
        first_occurrences, members, ["name"], "id", "key", after=3
    )
    assert tuples(keyed.rows, "key", "name", "note", "created") == [
        (1, "old", "", False),
        (2, None, "", False),
        (4, "zed", "", True),
        (5, "new", "first", True),
    ]
    assert keyed.last == 5
