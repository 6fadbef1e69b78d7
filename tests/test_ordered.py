import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tablewright.operators.ordered import number_rows, with_lag, with_running_total
from tests.support import make_df, tuples, work_done

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.fixture
def entries(spark):
    """Build a skewed DataFrame whose hot key holds half the rows and spans several partitions."""
    rng = random.Random(0)
    groups = ["hot"] * 5 + ["a", "b", "y", "z", None]
    rows = [
        (rng.choice(groups), position, rng.randint(-9, 9)) for position in range(600)
    ]
    return make_df(spark, "team string, position int, value int", rows)


@pytest.mark.parametrize("partitions", [1, 3, 11])
def test_row_numbers_are_consecutive_for_any_partitioning(spark, partitions):
    ids = [-(2**63), 2**63 - 1, *random.Random(0).sample(range(10**6), 500)]
    df = make_df(spark, "id bigint", [(value,) for value in ids]).repartition(
        partitions
    )
    numbered = number_rows(df, ["id"], "key", after=40)
    assert tuples(numbered.rows, "key", "id") == list(enumerate(sorted(ids), start=41))
    assert numbered.last == 40 + len(ids)


def test_numbering_empty_input_leaves_counter_unchanged(spark):
    numbered = number_rows(spark.range(0), ["id"], "key", after=7)
    assert (numbered.rows.count(), numbered.last) == (0, 7)


def test_duplicate_rows_are_distributed_across_tasks(spark):
    df = spark.range(16_000, numPartitions=16).selectExpr("if(id % 2 = 0, 0, id) AS id")
    numbered_df = number_rows(df, ["id"], "key").rows
    assert tuples(numbered_df.where("id = 0"), "key") == [
        (key,) for key in range(1, 8_001)
    ]
    max_rows_per_file = (
        numbered_df.groupBy(F.input_file_name()).count().agg(F.max("count")).first()[0]
    )
    assert max_rows_per_file < 4_000


def test_running_total_matches_native_window(entries):
    window_sum = F.sum("value").over(Window.partitionBy("team").orderBy("position"))
    totals_df = with_running_total(entries, "team", "position", "value", "total")
    assert tuples(totals_df) == tuples(entries.withColumn("total", window_sum))


def test_lag_matches_native_window_with_nulls(entries):
    entries = entries.withColumn("value", F.when(F.col("value") > 0, F.col("value")))
    window_lag = F.lag("value").over(Window.partitionBy("team").orderBy("position"))
    lagged_df = with_lag(entries, "team", "position", "value", "previous")
    assert tuples(lagged_df) == tuples(entries.withColumn("previous", window_lag))


@pytest.mark.parametrize("position", ["id", "0"], ids=["ordered", "tied"])
def test_hot_key_is_split_across_tasks_and_shuffled_once(spark, position):
    df = spark.range(80_000, numPartitions=16).selectExpr(
        "if(id % 4 = 0, id, -1) AS team", f"{position} AS position", "1 AS value"
    )
    with work_done(spark) as metrics:
        totals_df = with_running_total(df, "team", "position", "value", "total")
        totals_pdf = (
            totals_df.withColumn("task", F.spark_partition_id()).toArrow().to_pandas()
        )
    hot_key_pdf = totals_pdf[totals_pdf["team"] == -1]
    assert sorted(hot_key_pdf["total"]) == list(range(1, 60_001))
    assert hot_key_pdf["task"].nunique() > 2
    assert metrics["rows shuffled"] < 1.05 * len(totals_pdf)


def test_running_total_handles_high_shuffle_partition_count(entries, configure):
    window_sum = F.sum("value").over(Window.partitionBy("team").orderBy("position"))
    expected = tuples(entries.withColumn("total", window_sum))
    configure(
        {
            "spark.sql.shuffle.partitions": "20000",
            "spark.sql.adaptive.coalescePartitions.enabled": "true",
        }
    )
    assert (
        tuples(with_running_total(entries, "team", "position", "value", "total"))
        == expected
    )
