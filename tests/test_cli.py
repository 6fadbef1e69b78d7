import json
from decimal import Decimal
from uuid import uuid4

import pytest

from tablewright.cli import main
from tablewright.plans.mart import duckdb_sql as mart_sql
from tablewright.plans.totals import duckdb_sql as totals_sql
from tablewright.sources.csv_files import write_csv
from tablewright.sources.inputs import VISIT_TEXT_COLUMNS, read_input
from tablewright.sources.table_set import TableSet
from tests.support import assert_matches_sql, data_folder, make_df, tuples

# Two sample visits. The people, phone number and tax ID are fictitious.
VISIT_CSV_LINES = [
    '1,Elm & Oak,7,"Lee, Kim",1/2/20,,15.5,3/4/65,000-00-0000,5/6/21,7:05,Lunch,2,mf,-3,'
    "Max Poe,555-0100,max@example.com,TRUE,20.5,0.1,0,Cash,yes,4.25",
    "2,Elm & Oak,,N/A,0000-00-00,9999-99-99,0,,,2022-05-06,19:00,Dinner,99,u,0,"
    ",,,FALSE,10,0,0,Card,no,0",
]


@pytest.fixture
def run(spark, tmp_path):
    """Run a CLI command and return its full result as a DataFrame, or None if it writes no output."""

    def run_command(*args):
        output_path = tmp_path / f"output-{uuid4().hex}"
        main([*map(str, args), "--output", str(output_path)])
        return spark.read.parquet(str(output_path)) if output_path.exists() else None

    return run_command


def test_load_query_edit_and_drop_visits(spark, run, tmp_path, capsys):
    source = tmp_path / "visits.csv"
    database = tmp_path / "database"
    headers = [
        name.title().replace("_", "") for name in ("visit_id", *VISIT_TEXT_COLUMNS)
    ]
    source.write_text("\n".join([",".join(headers), *VISIT_CSV_LINES]))
    assert set(tuples(run("load-visits", source, database), "matches")) == {(True,)}
    report_df = run("visit-report", "restaurants", database)
    assert tuples(report_df) == [("Elm & Oak", 1, 1, 1, Decimal("24.75"))]
    run("update", database, "billing", "visit_key = 2", "food_bill", "food_bill * 2")
    run("delete", database, "alcohol_billing", "alcohol_bill = 0")
    latest_df = run("visit-report", "latest", database)
    assert tuples(latest_df, "server_name", "food_bill", "alcohol_bill") == [
        ("Unknown", 20, None)
    ]
    diff_df = run("compare-visits", source, database)
    assert tuples(diff_df) == [("changed", 2, 1, 1, "food_bill", 10, 0, 0)]
    assert ("visit", 2) in tuples(run("publish", database, "dining"))
    run("drop-published", "dining")
    assert run("list-published", "dining") is None
    birth_year_sql = (
        "SELECT year(server_birth_date) AS born FROM server WHERE server_emp_id = :id"
    )
    assert tuples(
        run("sql", database, birth_year_sql, "--parameters", '{"id": "7"}')
    ) == [(1965,)]
    main(["list-tables", str(database), "--check-keys"])
    assert "alcohol_billing" in capsys.readouterr().out
    run("drop-tables", database)
    assert list(TableSet(spark, str(database))) == []


def test_load_report_roll_up_and_flatten_mart(run, awkward, tmp_path):
    mart_dir = tmp_path / "star"
    assert_matches_sql(
        run("load-mart", awkward, mart_dir), mart_sql.LOAD_COUNTS, awkward
    )
    assert_matches_sql(
        run("mart-report", "headline", mart_dir), mart_sql.HEADLINE, awkward
    )
    assert_matches_sql(run("roll-up-mart", mart_dir), mart_sql.TIME_ROLLUP, awkward)
    wide_row_count = run("flatten-mart", mart_dir).count()
    run("add-to-mart", awkward, mart_dir)
    run("add-to-mart", awkward, mart_dir, "--sales-only")
    counts = dict(tuples(run("refresh-mart", awkward, mart_dir)))
    assert wide_row_count == counts["sales_facts"] == counts["wide_sales"]
    assert run("mart-history", "sales", mart_dir).count() == wide_row_count
    assert run("mart-history", "changes", mart_dir).isEmpty()
    assert (
        run("mart-members", "product", mart_dir, "2999-01-01").count()
        == counts["dim_product"]
    )
    totals = run("mart-span", mart_dir, "2000-01-01", "2025-12-31").first()
    retention_df = run("mart-retention", "year", mart_dir, "--by", "source_system")
    assert totals.transaction_count == wide_row_count
    assert totals.customer_count == sum(
        row.new_customers for row in retention_df.collect()
    )
    candidates_df = run("find-foreign-keys", mart_dir).filter(
        "is_candidate AND child_table = 'sales_facts'"
    )
    assert ("product_key", "dim_product") in tuples(
        candidates_df, "child_column", "parent_table"
    )


def test_ingest_leaves_source_folder_unchanged_and_export_writes_plain_files(
    run, tmp_path
):
    folder = tmp_path / "intake"
    folder.mkdir()
    files = {
        "_Acme.030624.090624.xml": b"",
        "Birch.010100.020100.csv": b"\xff",
        "notes.txt": b"x",
    }
    for name, content in files.items():
        (folder / name).write_bytes(content)
    report_df = run("intake", folder, tmp_path / "store")
    assert tuples(report_df) == [(1, "invalid", 1, 1), (1, "stored", 2, 1)]
    run("stream", "folder", folder, tmp_path / "streamed", tmp_path / "checkpoint")
    assert tuples(run("sql", tmp_path / "streamed", "FROM run_report")) == tuples(
        report_df
    )
    assert {file.name: file.read_bytes() for file in folder.iterdir()} == files
    run("export-documents", tmp_path / "store", tmp_path / "export")
    assert (tmp_path / "export/030624/xml/_Acme").read_bytes() == b""
    assert (tmp_path / "export/010100/csv/Birch").read_bytes() == b"\xff"


def test_changes_are_applied_exactly_once_across_stream_and_batch(
    run, awkward, tmp_path
):
    run("stream", "totals", awkward, tmp_path / "totals", tmp_path / "checkpoint")
    run("compact", tmp_path / "totals", "order_line_state")
    totals_df = run("apply-changes", awkward, tmp_path / "totals")
    assert_matches_sql(totals_df, totals_sql.CURRENT_TOTALS, awkward)


def test_runs_predefined_query_by_name(run, awkward):
    result_df = run("query", "mart", "orphan_sales_references", awkward)
    assert_matches_sql(result_df, mart_sql.ORPHAN_IDS, awkward)


def test_profiles_csv_column(run, tmp_path):
    (tmp_path / "a.csv").write_text("name,residual.sugar\na,11\nb,12.5\nc,NA\n")
    profile_df = run("profile", tmp_path / "a.csv", "residual.sugar", 11)
    assert tuples(profile_df) == [(3, 1, Decimal("33.3"), 12.5)]


def test_patient_headers_match_regardless_of_naming_style(run, tmp_path):
    lines = [
        "Age,Sex,BMI,PhysActivity,HighChol,HighBP,Diabetes",
        "40.0,1.0,30,0.0,0,1,0",
    ]
    (tmp_path / "a.csv").write_text("\n".join(lines))
    metrics = dict(
        tuples(run("patient-report", "cohorts", tmp_path / "a.csv"), "metric", "female")
    )
    assert (
        metrics["average_age"],
        metrics["high_blood_pressure"],
        metrics["diabetes"],
    ) == (40, 100, 0)


def test_missing_and_fractional_values_do_not_affect_rest_of_column(run, tmp_path):
    lines = ["Age,Smoker,Sex,BMI,Fruits,Veggies,PhysActivity"]
    lines += [f"{values},0,25,0,0,0" for values in ("40.0,1.0", "NA,1.9", "50.0,1.0")]
    (tmp_path / "a.csv").write_text("\n".join(lines))
    summary_df = run("patient-report", "population", tmp_path / "a.csv")
    assert tuples(summary_df, "mean_age", "pct_smokers") == [(45, Decimal("66.7"))]


def test_extracts_and_loads_normalized_source_systems(spark, run, tmp_path):
    source_paths = [
        f"{data_folder('sf0.001')}/{name}db_rows.parquet" for name in ("film", "music")
    ]
    run(
        "extract-sources",
        *source_paths,
        tmp_path / "inputs",
        "--star",
        tmp_path / "star",
    )
    facts_df = TableSet(spark, str(tmp_path / "star"))["sales_facts"]
    assert set(tuples(facts_df, "source_system")) == {("FILM",), ("MUSIC",)}


def test_saved_risk_model_reproduces_scores(spark, run, awkward, tmp_path):
    write_csv(read_input(spark, awkward, "patients"), str(tmp_path / "csv"))
    scored_df = run("score-risk", tmp_path / "csv", tmp_path / "model", "--fit")
    rescored_df = run("score-risk", tmp_path / "csv", tmp_path / "model")
    assert tuples(rescored_df, "record_id", "risk") == tuples(
        scored_df, "record_id", "risk"
    )


def test_profile_decompose_and_z_order_arbitrary_table(spark, run, tmp_path):
    table_dir = tmp_path / "table"
    columns = ["id", "element_at(array('Osk', 'osk ', 'Vel'), int(id % 3 + 1)) AS city"]
    spark.range(9).selectExpr(*columns, "id % 3 = 2 AS north").write.parquet(
        str(table_dir)
    )
    dependencies = tuples(
        run("find-dependencies", table_dir), "determinant", "dependent"
    )
    assert dependencies == [("city", "north"), ("id", "city"), ("id", "north")]
    decomposition_df = run(
        "decompose",
        table_dir,
        ";".join(map("->".join, dependencies)),
        "id",
        tmp_path / "split",
    )
    assert tuples(decomposition_df) == [("city", "city", "north"), ("id", "id", "city")]
    assert tuples(run("find-spellings", table_dir, "city"), "spelling") == [
        ("Osk",),
        ("osk ",),
    ]
    run("z-order", table_dir, "city,id", tmp_path / "copy")
    assert tuples(spark.read.parquet(f"{tmp_path}/copy")) == tuples(
        spark.read.parquet(str(table_dir))
    )
    spark.read.parquet(str(table_dir)).filter("id <> 4").write.parquet(
        str(tmp_path / "fewer")
    )
    assert tuples(run("compare-tables", table_dir, tmp_path / "fewer", "id")) == [
        (4, 1, 0, None)
    ]


def test_only_files_with_stored_content_are_removable(run, tmp_path):
    folder = tmp_path / "incoming"
    store = tmp_path / "store"
    folder.mkdir()
    for name in ("A.030624.090624.xml", "B.030624.090624.xml"):
        (folder / name).write_bytes(b"one")
    run("intake", folder, store)
    incoming_files = {
        "A.030624.090624.xml": (b"one", "stored", True),
        "A.030624.100624.xml": (b"one", "duplicate", True),
        "A.030624.110624.xml": (b"", "collision", False),
        "B.030624.090624.xml": (b"two", "changed", False),
        "C.030624.090624.xml": (b"one", "waiting", False),
        "_notes": (b"one", "invalid", False),
    }
    for name, (content, *_) in incoming_files.items():
        (folder / name).write_bytes(content)
    actual = tuples(
        run("check-intake", folder, store), "file_name", "status", "removable"
    )
    assert actual == [
        (name, *expected) for name, (_, *expected) in incoming_files.items()
    ]
    assert sorted(file.name for file in folder.iterdir()) == list(incoming_files)


def test_reviewed_country_corrections_apply_to_all_matching_rows(spark, run, tmp_path):
    input_dir = data_folder("sf0.001")
    corrections_path = str(tmp_path / "listed")
    expected_counts = dict(
        tuples(
            read_input(spark, input_dir, "film_customers").groupBy("country").count()
        )
    )
    country = max(filter(None, expected_counts))
    make_df(
        spark, "spelling string, main_spelling string", [(country, "Nod")]
    ).write.parquet(corrections_path)
    run(
        "correct-countries",
        input_dir,
        tmp_path / "corrected",
        "--corrections",
        corrections_path,
    )
    counts_sql = "SELECT country, count(*) AS n FROM film_customers GROUP BY 1"
    expected_counts["Nod"] = expected_counts.pop(country)
    assert (
        dict(tuples(run("sql", tmp_path / "corrected", counts_sql))) == expected_counts
    )
