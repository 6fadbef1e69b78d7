import random
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from tablewright.plans.intake import duckdb_sql, queries
from tablewright.plans.intake.names import parse_file_names
from tablewright.plans.intake.store import (
    DOCUMENT,
    VerificationError,
    export_documents,
    run_intake,
)
from tablewright.sources.table_set import TableSet
from tablewright.streaming.feeds import read_input_stream
from tablewright.streaming.jobs import ingest_document_stream
from tablewright.streaming.sink import drain
from tests.support import (
    assert_matches_sql,
    append_input_file,
    make_df,
    name_of,
    tuples,
    work_done,
)

EXPECTED_SQL = {
    queries.document_intake: duckdb_sql.FILE_OUTCOMES,
    queries.verify_stored_documents: duckdb_sql.VERIFIED_FILES,
    queries.intake_second_run_report: duckdb_sql.TWO_RUN_REPORT,
    queries.intake_clearance: duckdb_sql.REMOVABLE_FILES,
    queries.export_stored_documents: duckdb_sql.EXPORTED_FILES,
}

EARLIER = "Acme.030624.090624.xml"
LATER = "Acme.030624.100624.xml"


@pytest.mark.parametrize("query", EXPECTED_SQL, ids=name_of)
def test_query_matches_sql(spark, folder, query):
    assert_matches_sql(query(spark, folder), EXPECTED_SQL[query], folder)


def files(spark, *rows):
    return make_df(spark, "file_name string, content binary", rows)


def test_parse_file_names_reports_first_validation_error(spark):
    expected = {
        "Acme.200724.200724.csv": None,
        "Acme.311299.010100.json": None,
        "Acme.Ltd.030624.090624.xml": "wrong_pieces",
        "Acme.030624.090624.xml.": "wrong_pieces",
        "Acme_030624_090624.csv": "wrong_pieces",
        "Acme.000000.090624.XML": "bad_extension",
        "Acme.0306.090624.json": "bad_date",
        "Acme.090624.030624.csv": "days_reversed",
    }
    names = make_df(
        spark, "file_name string", [(name,) for name in [*expected, ".hidden"]]
    )
    assert dict(tuples(parse_file_names(names), "file_name", "problem")) == expected


def test_stored_document_is_not_overwritten_unless_store_is_reset(spark, tmp_path):
    run_intake(files(spark, (LATER, b"first")), str(tmp_path))
    assert list(tmp_path.glob("document/*/first_day=030624/extension=xml/*.parquet"))
    colliding_files = files(
        spark, (EARLIER, b"smaller name"), (LATER, b"same name, other bytes")
    )
    store = run_intake(colliding_files, str(tmp_path))
    assert tuples(store["document"], "file_name", "content") == [(LATER, b"first")]
    assert tuples(store["rejected_file"], "run_no", "reason") == [(2, "collision")] * 2
    store = run_intake(colliding_files, str(tmp_path), reset=True)
    assert tuples(store["document"], "file_name") == [(EARLIER,)]


def test_document_corrupted_on_write_aborts_run(spark, tmp_path):
    original_append = TableSet.append

    def append_corrupted(store, spec, df):
        corrupted = df.withColumn("content", F.lit(b"abd")) if spec is DOCUMENT else df
        return original_append(store, spec, corrupted)

    with patch.object(TableSet, "append", append_corrupted), pytest.raises(
        VerificationError, match="Acme"
    ):
        run_intake(files(spark, (LATER, b"abc")), str(tmp_path))
    assert list(TableSet(spark, str(tmp_path))) == []


@pytest.mark.usefixtures("as_if_large")
def test_contents_are_shuffled_once_in_batch_and_streaming(spark, tmp_path):
    rng, size = random.Random(0), 50_000
    names = [f"c{i}.0{i % 3 + 1}0624.090624.xml" for i in range(40)]
    append_input_file(
        tmp_path,
        "intake_files",
        [(name, None, size, rng.randbytes(size)) for name in names],
    )
    with work_done(spark) as batch_metrics:
        run_intake(
            spark.read.parquet(f"{tmp_path}/intake_files.parquet"),
            str(tmp_path / "batch"),
        )
    with work_done(spark) as stream_metrics:
        stream_df = read_input_stream(spark, str(tmp_path), "intake_files", 1)
        drain(
            ingest_document_stream(
                stream_df, str(tmp_path / "stream"), str(tmp_path / "checkpoint")
            )
        )
    for metrics in (batch_metrics, stream_metrics):
        assert 1 < metrics["bytes shuffled"] / (len(names) * size) < 1.1


def test_export_reports_skipped_documents_and_resumes_partial_export(spark, tmp_path):
    customers = ["Acme", "Birch", "a:b", "é" * 101]
    input_df = files(
        spark, *((f"{customer}.030624.090624.xml", b"new") for customer in customers)
    )
    folder = tmp_path / "export/030624/xml"
    folder.mkdir(parents=True)
    (folder / "Acme").write_bytes(b"exported before")
    documents = run_intake(input_df, str(tmp_path / "store"))["document"]
    skipped = export_documents(documents, str(tmp_path / "export"))
    assert tuples(skipped, "reason") == [("forbidden_character",), ("name_too_long",)]
    exported = {file.name: file.read_bytes() for file in folder.iterdir()}
    assert exported == {"Acme": b"exported before", "Birch": b"new"}
