from itertools import combinations, permutations
from unittest.mock import patch

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tablewright.operators.constraints import ConstraintError, require_keys
from tablewright.operators.normal_forms import (
    Dependency,
    compute_attribute_closure,
    compute_minimal_cover,
    synthesize_3nf,
)
from tablewright.plans.decomposition import decompose
from tablewright.sources.table_set import TableSet
from tests.support import collect_tables, make_df, work_done

COLUMNS = "abcdef"
SUBSETS = [
    set(subset) for size in range(1, 7) for subset in combinations(COLUMNS, size)
]

columns_strategy = st.lists(st.sampled_from(COLUMNS), min_size=1, max_size=3).map(tuple)
dependencies_strategy = st.lists(
    st.builds(Dependency, columns_strategy, columns_strategy), max_size=6
)


def is_lossless_join(design, dependencies):
    """Run the chase on a tableau with one row per table; lossless if any row is fully resolved."""
    tableau = [
        {c: "" if c in table.columns else table.name for c in COLUMNS}
        for table in design
    ]
    for determinant, dependents in dependencies * len(COLUMNS) * len(tableau):
        for left, right in permutations(tableau, 2):
            if all(left[name] == right[name] for name in determinant):
                left.update({name: min(left[name], right[name]) for name in dependents})
    return any(not any(row.values()) for row in tableau)


@settings(deadline=None, max_examples=300, database=None)
@given(dependencies_strategy)
def test_synthesis_yields_lossless_dependency_preserving_3nf(dependencies):
    cover = compute_minimal_cover(dependencies)
    design = synthesize_3nf(COLUMNS, dependencies)
    assert all(
        compute_attribute_closure(subset, cover)
        == compute_attribute_closure(subset, dependencies)
        for subset in SUBSETS
    )
    assert all(
        any(set(dependency.columns) <= set(table.columns) for table in design)
        for dependency in cover
    )
    assert is_lossless_join(design, dependencies)
    for columns in (set(table.columns) for table in design):
        table_subsets = [subset for subset in SUBSETS if subset <= columns]
        superkeys = [
            subset
            for subset in table_subsets
            if compute_attribute_closure(subset, cover) >= columns
        ]
        prime_attributes = set().union(
            *(key for key in superkeys if not any(subset < key for subset in superkeys))
        )
        for subset in table_subsets:
            assert (
                subset in superkeys
                or compute_attribute_closure(subset, cover) & columns
                <= subset | prime_attributes
            )


LINE_SCHEMA = (
    "invoice int, line int, item string, city string, region string, note string"
)
DEPENDENCIES = [
    "invoice, line, city -> item, region",
    "invoice -> city, region",
    "city -> region",
]
ROWS = [
    (1, 1, "tea", "Osk", "north", "a"),
    (1, 1, "tea", "Osk", "north", "a"),
    (1, 1, "tea", "Osk", "north", None),
    (1, 2, "jam", "Osk", "north", "a"),
    (2, 1, "tea", None, None, "a"),
    (3, 1, "tea", None, "south", "a"),
    (4, 1, None, "Osk", None, "a"),
]


def split(spark, output_path):
    dependencies = list(map(Dependency.parse, DEPENDENCIES))
    return decompose(
        make_df(spark, LINE_SCHEMA, ROWS), dependencies, "invoice", str(output_path)
    )


@pytest.mark.usefixtures("as_if_large")
def test_decomposes_composite_and_transitive_dependencies(spark, tmp_path):
    tables = split(spark, tmp_path)
    assert collect_tables(tables) == {
        "design": [
            ("city", "city", "region"),
            ("invoice", "invoice", "city"),
            ("invoice_line", "invoice,line", "item"),
            ("invoice_line_note", "invoice,line,note", ""),
        ],
        "city": [(None, None), ("Osk", "north")],
        "invoice": [(1, "Osk"), (2, None)],
        "invoice_line": [(1, 1, "tea"), (1, 2, "jam"), (2, 1, "tea")],
        "invoice_line_note": [(1, 1, None), (1, 1, "a"), (1, 2, "a"), (2, 1, "a")],
        "quarantine": [(*row, ["city"]) for row in ROWS[-2:]],
    }
    require_keys(tables, list(tables.specs.values()))


@pytest.mark.parametrize("damage", [lambda df: df.limit(1), lambda df: df.union(df)])
def test_tables_with_missing_or_duplicate_rows_are_not_published(
    spark, tmp_path, damage
):
    def corrupting_replace(tables, spec, df):
        return original_replace(tables, spec, damage(df) if spec.name == "city" else df)

    original_replace = TableSet.replace
    with patch.object(TableSet, "replace", corrupting_replace), pytest.raises(
        ConstraintError
    ):
        split(spark, tmp_path)
    assert list(TableSet(spark, str(tmp_path))) == []


@pytest.mark.parametrize("value", ["east", None])
def test_tables_with_a_changed_value_are_not_published(spark, tmp_path, value):
    def corrupting_replace(tables, spec, df):
        return original_replace(
            tables, spec, df.replace("north", value) if spec.name == "city" else df
        )

    original_replace = TableSet.replace
    with patch.object(TableSet, "replace", corrupting_replace), pytest.raises(
        ConstraintError
    ):
        split(spark, tmp_path)
    assert list(TableSet(spark, str(tmp_path))) == []


@pytest.mark.usefixtures("as_if_large")
def test_wide_rows_are_decomposed_and_validated_without_full_row_shuffle(
    spark, tmp_path
):
    note_expr = "array_join(transform(sequence(1, 16), n -> sha2(concat(id, '/', n), 256)), '') AS note"
    columns = [
        "id",
        "id % 100 AS city",
        "if(id = 4321, -1, id % 10) AS region",
        note_expr,
    ]
    df = spark.range(5000, numPartitions=2).selectExpr(*columns)
    dependencies = list(map(Dependency.parse, ["id -> city, note", "city -> region"]))
    with work_done(spark) as metrics:
        tables = decompose(df, dependencies, "id", str(tmp_path))
    assert [tables[name].count() for name in ("id", "city", "quarantine")] == [
        4999,
        100,
        1,
    ]
    assert metrics["bytes shuffled"] < 5000 * 1024 / 2
