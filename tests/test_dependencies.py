from fractions import Fraction
from itertools import permutations

from tablewright.operators.dependencies import discover_approximate_dependencies
from tests.support import make_df, tuples, work_done


def test_violations_are_counted_among_duplicate_determinants_and_threshold_is_exact(
    spark,
):
    pairs = (
        [("a", 1)] * 5 + [("a", None)] + [("b", 2)] * 6 + [(None, 1), ("", 2), ("c", 1)]
    )
    df = make_df(
        spark, "id int, `a.b` string, n int", [(n, *p) for n, p in enumerate(pairs)]
    )
    assert tuples(discover_approximate_dependencies(df, df.columns)) == [
        ("a.b", "n", 10, 1, 1)
    ]
    assert discover_approximate_dependencies(df, df.columns, Fraction(1, 11)).isEmpty()
    assert discover_approximate_dependencies(df.limit(0), df.columns).isEmpty()


def test_mutually_dependent_columns_are_not_shuffled_per_row_and_pair(spark):
    # Each value occurs once per partition, so map-side aggregation cannot reduce the row count.
    columns = [f"detail{n}" for n in range(8)]
    column_exprs = (f"hash(id % 2000, {n}) AS {name}" for n, name in enumerate(columns))
    df = spark.range(32_000, numPartitions=16).selectExpr(*column_exprs)
    with work_done(spark) as metrics:
        dependencies = tuples(discover_approximate_dependencies(df, columns))
    assert dependencies == [(*pair, 30_000, 0, 0) for pair in permutations(columns, 2)]
    assert metrics["rows shuffled"] < 32_000 * len(dependencies) / 2
