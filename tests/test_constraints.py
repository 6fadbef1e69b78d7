import pytest

from tablewright.operators import constraints
from tablewright.sources.table_spec import TableSpec
from tests.support import make_df, tuples

PARENT = TableSpec("parent", "code string, number int", key=["code", "number"])
CHILD = TableSpec(
    "child",
    "id bigint, code string, number int",
    key=["id"],
    foreign_keys=[(["code", "number"], "parent")],
)


def tables(spark, parent_rows, child_rows):
    return {
        "parent": make_df(spark, PARENT.columns, parent_rows),
        "child": make_df(spark, CHILD.columns, child_rows),
    }


def test_reports_every_rule_and_treats_null_result_as_passing(spark):
    df = make_df(
        spark,
        "name string, wait int",
        [(None, None), ("abc", -1), ("\U0001f600" * 2, 0)],
    )
    rules = [
        constraints.required("name"),
        constraints.not_negative("wait"),
        constraints.max_length("name", 2),
        constraints.max_length("name", 3),
    ]
    counts = constraints.count_rule_violations(df, rules).collect()
    assert [row.violations for row in counts] == [1, 1, 1, 0]


def test_detects_duplicate_and_missing_keys(spark):
    invalid_tables = tables(
        spark, [("a", 1), ("a", 1), ("b", 2)], [(1, "a", 2), (1, "b", 2), (2, "a", 2)]
    )
    assert tuples(constraints.find_key_violations(invalid_tables, [PARENT, CHILD])) == [
        ("child", "1", "repeated"),
        ("parent", "a, 1", "repeated"),
        ("parent", "a, 2", "missing"),
    ]
    with pytest.raises(constraints.ConstraintError, match="parent key"):
        constraints.require_keys(invalid_tables, [PARENT, CHILD])


def test_partially_null_foreign_key_is_valid(spark):
    valid_tables = tables(
        spark, [("a", 1)], [(1, "a", 1), (2, "z", None), (3, None, None)]
    )
    constraints.require_keys(valid_tables, [PARENT, CHILD])
    assert constraints.find_orphans(
        valid_tables["child"], PARENT.key, valid_tables["parent"], PARENT.key
    ).isEmpty()
