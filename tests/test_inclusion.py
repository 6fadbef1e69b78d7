from fractions import Fraction

from tablewright.operators.inclusion import (
    unpivot_to_cells,
    discover_composite_foreign_keys,
    discover_inclusion_dependencies,
)
from tests.support import make_df, tuples


def test_inclusion_requires_unique_non_null_parent_and_applies_exact_threshold(spark):
    rows = [
        ("parent", 1, "1"),
        ("parent", 2, ""),
        ("holed", 1, None),
        ("holed", None, ""),
    ]
    rows += [("child", 1, None)] * 19 + [("child", 404, None), ("child", None, None)]
    rows += [("worse", 2, None)] * 18 + [("worse", 404, None)]
    cells = unpivot_to_cells(
        make_df(spark, "name string, id long, `a.code` string", rows), "name"
    )
    assert tuples(discover_inclusion_dependencies(cells, Fraction(5, 100))) == [
        ("child", "id", "parent", "id", 20, 2, 1, 1, 2, True),
        ("holed", "a.code", "parent", "a.code", 1, 1, 0, 0, 2, True),
        ("holed", "id", "parent", "id", 1, 1, 0, 0, 2, True),
        ("worse", "id", "parent", "id", 19, 2, 1, 1, 2, False),
    ]


def test_composite_key_matches_full_tuple_in_any_column_order_and_ignores_nulls(spark):
    pairs = [("a", 1), ("a", 2), ("b", 1)]
    tables = {
        "parent": make_df(spark, "code string, n int", pairs),
        "swapped": make_df(
            spark, "m long, `a.b` string", [pair[::-1] for pair in pairs * 2]
        ),
        "mixed": make_df(spark, "code string, n int", [("b", 2), ("b", 2), ("a", 1)]),
        "holed": make_df(
            spark, "code string, n int", [("a", 2), *[("unknown", None)] * 9]
        ),
        "empty": make_df(spark, "code string, n int", []),
    }
    assert tuples(discover_composite_foreign_keys(tables)) == [
        ("holed", "code,n", "parent", "code,n", 1, 1, 0, 0, 3),
        ("swapped", "a.b,m", "parent", "code,n", 6, 3, 0, 0, 3),
    ]


def test_three_column_key_is_discovered_only_at_matching_width(spark):
    cube = spark.range(8).selectExpr(
        "id % 2 AS x", "10 + id div 2 % 2 AS y", "20 + id div 4 AS z"
    )
    tables = {"cube": cube, "uses": cube.union(cube).select("z", "x", "y")}
    assert discover_composite_foreign_keys(tables, width=2).isEmpty()
    foreign_keys = tuples(discover_composite_foreign_keys(tables, width=3))
    assert foreign_keys == [("uses", "x,y,z", "cube", "x,y,z", 16, 8, 0, 0, 8)]
