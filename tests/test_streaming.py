from collections import defaultdict
from contextlib import contextmanager
from datetime import datetime, timedelta
from hashlib import sha256
from unittest.mock import patch
from uuid import uuid4

import pytest
from pyspark.errors import StreamingQueryException

from tablewright.operators.constraints import require_keys
from tablewright.plans.intake import duckdb_sql as intake_sql
from tablewright.plans.mart import duckdb_sql as mart_sql
from tablewright.plans.mart.load import load_star
from tablewright.plans.mart.model import Sources
from tablewright.plans.totals import duckdb_sql as totals_sql
from tablewright.plans.totals.maintenance import FEEDS
from tablewright.plans.visits import duckdb_sql as visits_sql
from tablewright.plans.visits.load import load_visits
from tablewright.sources.inputs import read_input
from tablewright.sources.table_set import TableSet
from tablewright.sources.table_spec import TableSpec
from tablewright.streaming import jobs, queries
from tablewright.streaming.feeds import run_replays, replay, read_input_stream
from tablewright.streaming.sink import drain, build_table_writer
from tests.awkward_tables import generate_edge_case_tables
from tests.support import (
    assert_matches_sql,
    append_input_file,
    make_input_df,
    name_of,
    sql_result,
    sql_rows,
    tuples,
)

EXPECTED_SQL = {
    queries.stream_employee_totals: totals_sql.CURRENT_TOTALS,
    queries.stream_totals_three_feeds: totals_sql.TOTALS_AFTER_THREE_FEEDS,
    queries.stream_monthly_revenue: mart_sql.MONTHLY_REVENUE,
}


@pytest.mark.parametrize("query", EXPECTED_SQL, ids=name_of)
def test_stream_result_matches_full_recomputation(spark, folder, query):
    assert_matches_sql(query(spark, folder), EXPECTED_SQL[query], folder)


def test_document_intake_stores_one_candidate_file_per_target(spark, folder):
    valid_files_sql = f"""SELECT target, file_name, content FROM ({intake_sql.FILE_OUTCOMES})
        JOIN intake_files USING (file_name) WHERE target IS NOT NULL"""
    candidates = defaultdict(dict)
    for target, name, content in sql_rows(valid_files_sql, folder):
        candidates[target][name] = sha256(content).hexdigest()
    stored = tuples(queries.stream_document_intake(spark, folder))
    assert [row[0] for row in stored] == sorted(candidates)
    for target, candidate_count, name, digest in stored:
        assert (candidate_count, digest) == (
            len(candidates[target]),
            candidates[target][name],
        )


def test_streamed_requests_match_batch_except_for_new_surrogate_keys(spark, folder):
    columns, rows = sql_result(
        f"FROM ({visits_sql.STORED_BY_NAME}) WHERE stored", folder
    )
    batch = [dict(zip(columns, row, strict=True)) for row in sorted(rows)]
    streamed = sorted(queries.stream_new_visits(spark, folder).collect())
    assert [row.request_id for row in streamed] == [row["request_id"] for row in batch]
    assert sorted(row.visit_key for row in streamed) == [
        row["visit_key"] for row in batch
    ]
    for entity in ("restaurant", "customer", "server"):
        key = f"{entity}_key"
        pairs = {
            (actual[key], expected[key])
            for actual, expected in zip(streamed, batch, strict=True)
        }
        new_keys = {row[key] for row in batch if row[f"new_{entity}"]}
        assert len(pairs) == len(dict(pairs)) == len(set(dict(pairs).values()))
        assert all(
            actual == expected or {actual, expected} <= new_keys
            for actual, expected in pairs
        )
    request_rows = read_input(spark, folder, "visit_requests").collect()
    requests_by_id = {row.request_id: row for row in request_rows}
    for row in streamed:
        request = requests_by_id[row.request_id]
        for name in ("restaurant_name", "customer_name", "server_name", "visit_date"):
            assert row[name] == (request[name] or None)
        assert row.revenue == request.food_bill + max(request.alcohol_bill or 0, 0)


def test_replay_batch_boundaries_are_independent_of_file_layout_and_skew(
    spark, tmp_path
):
    def collect_batches(num_files, **options):
        folder, batches = tmp_path / uuid4().hex, []
        for file_index in range(num_files):
            append_input_file(folder, "intake_files", rows[file_index::num_files])
        feed = replay(spark, str(folder), "intake_files", "arrived_at", **options)
        writer = feed.stream.writeStream.option(
            "checkpointLocation", str(folder / "checkpoint")
        )
        run_replays(
            writer.foreachBatch(lambda batch_df, _: batches.append(batch_df.collect())),
            feed,
        )
        return [sorted(row.size_bytes for row in batch) for batch in batches]

    start = datetime(2024, 1, 1)
    rows = [("", start + timedelta(days=offset), offset, b"") for offset in range(91)]
    months = [list(range(*day_range)) for day_range in [(0, 31), (31, 60), (60, 91)]]
    assert collect_batches(num_files=1) == collect_batches(num_files=12) == months
    rows += [rows[-1]] * 1000
    assert collect_batches(num_files=2, months=2) == [
        months[0] + months[1],
        months[2] + [90] * 1000,
    ]


def test_document_intake_is_independent_of_file_layout(spark, awkward, tmp_path):
    rows = generate_edge_case_tables(seed=1)["intake_files"]
    for file_index in range(12):
        append_input_file(tmp_path, "intake_files", rows[file_index::12])
    multi_file_df = queries.stream_document_intake(spark, str(tmp_path))
    assert tuples(multi_file_df) == tuples(
        queries.stream_document_intake(spark, awkward)
    )


@contextmanager
def stopping(moment):
    """Inject a stream failure just "before" or just "after" the next micro-batch is published."""
    original_publish = TableSet.publish

    def failing_publish(tables):
        if moment == "after":
            original_publish(tables)
        raise OSError("stopped on purpose")

    with patch.object(TableSet, "publish", failing_publish):
        with pytest.raises(StreamingQueryException, match="stopped on purpose"):
            yield


def test_preloaded_mart_counts_sales_exactly_once_across_restarts(
    spark, awkward, tmp_path
):
    rows = generate_edge_case_tables(seed=1)
    sources = Sources.read(spark, awkward)
    sales_tables = ("film_payments", "music_invoice_lines")
    target = str(tmp_path / "star")
    checkpoint = str(tmp_path / "checkpoint")
    initial_sales = {
        name: make_input_df(spark, name, rows[name][:100]) for name in sales_tables
    }
    load_star(sources._replace(**initial_sales), target, aggregates=True)
    for name in sales_tables:
        append_input_file(tmp_path, name, rows[name][100:200])
        append_input_file(tmp_path, name, rows[name][200:])
    incremental_streams = [
        read_input_stream(spark, str(tmp_path), name, 1) for name in sales_tables
    ]
    for moment in ("after", "before"):
        with stopping(moment):
            drain(jobs.stream_sales_to_mart(*incremental_streams, target, checkpoint))
    drain(jobs.stream_sales_to_mart(*incremental_streams, target, checkpoint))
    star = TableSet(spark, target)
    assert star.version == 3
    assert_matches_sql(star["monthly_revenue"], mart_sql.MONTHLY_REVENUE, awkward)
    assert_matches_sql(star["time_agg_facts"], mart_sql.TIME_ROLLUP, awkward)
    assert_matches_sql(star["dropped_sales"], mart_sql.DROPPED_SALES, awkward)
    require_keys(star, list(star.specs.values()))

    full_streams = [read_input_stream(spark, awkward, name, 1) for name in sales_tables]
    drain(
        jobs.stream_sales_to_mart(
            *full_streams, target, str(tmp_path / "new checkpoint")
        )
    )
    for name in ("sales_facts", "dropped_sales", "monthly_revenue"):
        assert tuples(TableSet(spark, target)[name]) == tuples(star[name])


def run_with_restarts(spark, folder, table_name, job):
    """Stream a table in two batches, restarting after the first publish and before the second."""
    rows = generate_edge_case_tables(seed=1)[table_name]
    for batch_rows in (rows[0::2], rows[1::2]):
        append_input_file(folder, table_name, batch_rows)
    stream = read_input_stream(spark, str(folder), table_name, 1)
    writer = job(stream, str(folder / "target"), str(folder / "checkpoint"))
    for moment in ("after", "before"):
        with stopping(moment):
            drain(writer)
    drain(writer)
    return TableSet(spark, str(folder / "target"))


def test_totals_stream_recovers_after_failures(spark, awkward, tmp_path):
    tables = run_with_restarts(
        spark, tmp_path, "order_line_changes", jobs.maintain_totals
    )
    assert tables.version == 2
    assert_matches_sql(tables["employee_total"], totals_sql.CURRENT_TOTALS, awkward)


def test_three_unaligned_feeds_recover_after_failures(spark, awkward, tmp_path):
    rows = generate_edge_case_tables(seed=1)
    target = str(tmp_path / "target")
    for num_files, name in enumerate(FEEDS, start=1):
        for file_index in range(num_files):
            append_input_file(tmp_path, name, rows[name][file_index::num_files])
    feeds = {name: read_input_stream(spark, str(tmp_path), name, 1) for name in FEEDS}
    writer = jobs.maintain_totals_from_feeds(
        feeds, target, str(tmp_path / "checkpoint")
    )
    for moment in ("after", "before"):
        with stopping(moment):
            drain(writer)
    drain(writer)
    tables = TableSet(spark, target)
    assert tables.version == 3
    assert_matches_sql(
        tables["employee_total"], totals_sql.TOTALS_AFTER_THREE_FEEDS, awkward
    )


def test_requests_of_all_kinds_are_logged_exactly_once_across_restarts(
    spark, awkward, tmp_path
):
    load_visits(read_input(spark, awkward, "visit_rows"), str(tmp_path / "target"))
    tables = run_with_restarts(spark, tmp_path, "visit_requests", jobs.store_visits)
    requests_df = (
        read_input(spark, awkward, "visit_requests")
        .select("request_id", "call_kind")
        .distinct()
    )
    stored_df, rejected_df = (
        tables[name] for name in ("stored_request", "rejected_request")
    )
    logged_ids = tuples(stored_df, "request_id") + tuples(rejected_df, "request_id")
    assert sorted(logged_ids) == tuples(requests_df, "request_id")
    assert set(tuples(requests_df.join(stored_df, "request_id"), "call_kind")) == {
        ("by_key",),
        ("by_name",),
    }
    require_keys(tables, list(tables.specs.values()))


def test_micro_batches_only_append_and_compaction_leaves_one_folder(spark, tmp_path):
    spec = TableSpec("event", "event_id bigint")
    target = str(tmp_path / "target")
    tables = TableSet(spark, target)
    initial_files = set(
        tables.append(spec, spark.range(50, 90_000).toDF("event_id")).inputFiles()
    )
    tables.publish()
    for event_id in range(50):
        append_input_file(tmp_path, "events", [(event_id, 0.0)])
    stream = read_input_stream(spark, str(tmp_path), "events", 1)
    checkpoint = str(tmp_path / "checkpoint")
    drain(
        build_table_writer(
            stream,
            target,
            checkpoint,
            lambda tables, batch_df: tables.append(spec, batch_df),
        )
    )
    tables = TableSet(spark, target, version=51)
    assert initial_files <= set(tables["event"].inputFiles())
    tables.compact("event")
    events_df = tables["event"]
    assert len({file.rpartition("/")[0] for file in events_df.inputFiles()}) == 1
    assert events_df.count() == events_df.distinct().count() == 90_000


def test_document_intake_is_idempotent_across_restarts_and_redeliveries(
    spark, tmp_path
):
    def stage_files_and_build_writer(*file_names):
        append_input_file(
            tmp_path,
            "intake_files",
            [{"file_name": name, "content": b"x"} for name in file_names],
        )
        stream = read_input_stream(spark, str(tmp_path), "intake_files", 1)
        return jobs.ingest_document_stream(
            stream, str(tmp_path / "store"), str(tmp_path / "checkpoint")
        )

    first_file = "Acme.030624.100624.xml"
    colliding_file = "Acme.030624.090624.xml"
    with stopping("after"):
        drain(
            stage_files_and_build_writer(
                first_file, first_file, "notes.txt", "notes.txt"
            )
        )
    drain(stage_files_and_build_writer(first_file, "notes.txt", colliding_file))
    store = TableSet(spark, str(tmp_path / "store"))
    assert tuples(store["document"], "file_name") == [(first_file,)]
    rejected = tuples(store["rejected_file"], "file_name", "reason")
    assert rejected == [(colliding_file, "collision"), ("notes.txt", "wrong_pieces")]
