from tablewright.operators.spelling import (
    apply_spelling_corrections,
    find_spelling_corrections,
)
from tests.support import make_df, tuples


def test_corrects_rare_typos_but_not_similar_valid_names_or_transitive_matches(spark):
    counts = {
        "Iran": 20,
        " IRAN": 15,
        "Iraq": 3,
        "Irn": 2,
        "Ir": 1,
        "Peru": 1,
        None: 1,
        "": 1,
    }
    rows = [("country", name) for name, count in counts.items() for _ in range(count)]
    corrections_df = find_spelling_corrections(
        make_df(spark, "scope string, spelling string", rows)
    )
    assert tuples(corrections_df, "spelling", "main_spelling") == [
        (" IRAN", "Iran"),
        ("Irn", "Iran"),
    ]


def test_applying_corrections_does_not_drop_or_duplicate_rows(spark):
    df = make_df(
        spark, "id int, land string", [(1, "Irn"), (1, "Irn"), (2, None), (3, "Peru")]
    )
    correction_rows = [("Irn", "Iraq"), ("Irn", "Iran"), (None, "Chad"), ("Peru", None)]
    corrections_df = make_df(
        spark, "spelling string, main_spelling string", correction_rows
    )
    corrected_df = apply_spelling_corrections(df, "land", corrections_df)
    assert tuples(corrected_df) == [(1, "Iran"), (1, "Iran"), (2, None), (3, "Peru")]
