from decimal import Decimal

from tablewright.operators.adhoc import run_sql
from tablewright.operators.dependencies import discover_dependencies
from tablewright.operators.profiling import (
    profile_columns,
    estimate_quantiles,
    profile_measure,
    build_scatter_grid,
)
from tests.support import make_df, tuples


def test_dependencies_are_the_same_with_and_without_fingerprints(spark):
    rows = [("1", "x", "p", None), ("1", "x", None, ""), ("2", "x", "q", None)]
    rows.append(("", "y", "q", None))
    df = make_df(spark, "id string, name string, `pay.rate` string, blank string", rows)
    dependencies = tuples(discover_dependencies(df, df.columns))
    assert dependencies == tuples(
        discover_dependencies(df, df.columns, fingerprints=False)
    )
    assert len(dependencies) == 12
    assert ("id", "name", 2, 0, True) in dependencies
    assert ("id", "pay.rate", 2, 1, False) in dependencies
    assert ("blank", "id", 0, 0, True) in dependencies


def test_approx_distinct_count_is_within_tolerance_at_high_cardinality(spark):
    df = spark.range(200_000).selectExpr("CAST(id AS string) AS id", "'' AS blank")
    blank_profile, id_profile = tuples(profile_columns(df, df.columns))
    assert blank_profile == ("blank", 200_000, 0, 0)
    assert id_profile[:3] == ("id", 0, 6) and abs(id_profile[3] - 200_000) < 6_000


def test_quantiles_preserve_decimal_precision(spark):
    precise_amount = Decimal("123456789012345.6789")
    amounts = [
        ("a", precise_amount),
        ("a", -precise_amount),
        ("a", Decimal("0.1")),
        (None, precise_amount),
    ]
    df = make_df(spark, "shop string, amount decimal(20,4)", amounts)
    quantiles_df = estimate_quantiles(
        df, "shop", "amount", {"low": 0.1, "mid": 0.5, "high": 0.9}
    )
    assert tuples(quantiles_df) == [
        (None, 1, precise_amount, precise_amount, precise_amount),
        ("a", 3, -precise_amount, Decimal("0.1"), precise_amount),
    ]


def test_constant_measure_has_null_correlation(spark):
    df = make_df(spark, "x int, y double", [(1, 0.1), (2, 0.1), (9, 0.1)])
    assert tuples(build_scatter_grid(df, "x", 5, "y", 2)) == [
        (0, 0, 2, None),
        (5, 0, 1, None),
    ]


def test_empty_input_profile_has_null_share_and_maximum(spark):
    profile_df = profile_measure(
        make_df(spark, "`residual.sugar` double", []), "residual.sugar", 1
    )
    assert tuples(profile_df) == [(0, 0, None, None)]


def test_parameter_binding_prevents_sql_injection(spark):
    tables = {"people": make_df(spark, "name string", [("a",), ("' OR '' = '",)])}
    query = "SELECT * FROM people WHERE name = :name"
    assert tuples(run_sql(spark, query, tables, {"name": "' OR '' = '"})) == [
        ("' OR '' = '",)
    ]
