import gzip
import random
from datetime import date
from pathlib import Path
from unittest.mock import patch
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from tablewright.session import run_concurrently
from tablewright.sources import csv_ranges
from tablewright.sources.clustered import write_clustered, write_z_ordered
from tablewright.sources.csv_files import read_csv, read_csv_lines, write_csv
from tablewright.sources.filesystem import arrow_uri
from tablewright.sources.folders import read_folder, write_folder
from tablewright.sources.scratch import (
    IterationCheckpointer,
    scratch_path,
    scratch_scope,
)
from tests.support import make_df, get_physical_plan, tuples, work_done


def test_scratch_uses_checkpoint_dir_and_scope_deletes_only_its_own_paths(spark):
    def write_scratch_data():
        path = scratch_path(spark, "test")
        spark.range(1).write.parquet(path)
        return Path(path)

    unscoped_path = write_scratch_data()
    with scratch_scope(spark):
        scoped_paths = [
            write_scratch_data(),
            *run_concurrently(spark, write_scratch_data, write_scratch_data),
        ]
        assert all(path.exists() for path in scoped_paths)
    assert unscoped_path.exists() and not any(path.exists() for path in scoped_paths)
    assert unscoped_path.is_relative_to(spark.conf.get("spark.checkpoint.dir"))


def test_checkpointer_keeps_only_latest_checkpoint(spark):
    checkpointer = IterationCheckpointer()
    first_df = checkpointer.advance(spark.range(3))
    second_df = checkpointer.advance(first_df.selectExpr("id + 1 AS id"))
    assert tuples(second_df) == [(1,), (2,), (3,)]
    assert not any(Path(urlparse(file).path).exists() for file in first_df.inputFiles())


def test_all_sessions_of_an_application_share_one_scratch_folder(spark):
    paths = [scratch_path(session, "test") for session in (spark, spark.newSession())]
    assert Path(paths[0]).parent == Path(paths[1]).parent


def test_scratch_path_requires_checkpoint_dir_on_cluster(spark):
    session = spark.newSession()
    context = spark.sparkContext
    with (
        patch.object(type(session.conf), "get", return_value=None),
        patch.object(context, "getCheckpointDir", return_value=None),
        patch.object(context, "master", "yarn"),
        pytest.raises(RuntimeError, match="spark.checkpoint.dir"),
    ):
        scratch_path(session, "test")


@pytest.mark.parametrize("in_ranges", [False, True])
def test_csv_round_trip_preserves_special_characters(spark, tmp_path, in_ranges):
    # Generate random strings from characters that need special handling in CSV.
    rng = random.Random(0)
    tokens = [
        '"',
        ",",
        "\\",
        "\n",
        "\r",
        " ",
        "\t",
        "\0",
        "#",
        "'",
        "NA",
        "é",
        "\U0001f600",
    ]
    texts = ["".join(rng.choices(tokens, k=rng.randrange(5))) for _ in range(3_000)]
    rows = [
        (text, position, texts[position - 1]) for position, text in enumerate(texts)
    ]
    schema = "first string, position int, last string"
    write_csv(make_df(spark, schema, rows), str(tmp_path / "csv"))
    result_df = read_csv(spark, str(tmp_path / "csv"), schema, in_ranges=in_ranges)
    actual_rows = result_df.orderBy("position").collect()
    assert [tuple(row) for row in actual_rows] == [
        (a or None, n, b or None) for a, n, b in rows
    ]


def test_reads_crlf_csv_with_inferred_or_explicit_schema(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes(b'name,size\r\n"Lee, Kim",1.5\r\nMax,2\r\n')
    inferred_df = read_csv_lines(spark, str(tmp_path / "a.csv"), infer_types=True)
    explicit_df = read_csv(spark, str(tmp_path / "a.csv"), "name string, size double")
    assert (
        tuples(inferred_df) == tuples(explicit_df) == [("Lee, Kim", 1.5), ("Max", 2.0)]
    )


@pytest.mark.parametrize("multiline", [True, False])
def test_csv_resolves_columns_by_header_and_rejects_missing_columns(
    spark, tmp_path, multiline
):
    (tmp_path / "a b.csv.gz").write_bytes(
        gzip.compress(b"TipAmount,other,FoodBill\n1,x,37\n")
    )
    bills_df = read_csv(
        spark, str(tmp_path), "food_bill int, tip_amount int", multiline
    )
    assert tuples(bills_df) == [(37, 1)]
    with pytest.raises(Exception, match="one heading for 'alcohol_bill'"):
        read_csv(spark, str(tmp_path), "alcohol_bill int", multiline).collect()


def test_large_multiline_csv_is_split_across_tasks(spark, tmp_path):
    lengths = [*range(0, 700), 700_000, 3]
    rows = [
        (row_id, '7,"x\n' * length or None) for row_id, length in enumerate(lengths)
    ]
    write_csv(
        make_df(spark, "id int, note string", rows).coalesce(1), str(tmp_path / "csv")
    )
    result_df = read_csv(
        spark, str(tmp_path / "csv"), "id int, note string", in_ranges=True
    )
    assert result_df.select(F.spark_partition_id()).distinct().count() > 1
    assert tuples(result_df) == rows


@pytest.mark.parametrize("in_ranges", [False, True])
@pytest.mark.parametrize("records", [3, 200_000])
def test_unescaped_quote_parses_consistently_at_any_file_size(
    spark, tmp_path, configure, records, in_ranges
):
    rows = [(n, '12" pizza' if n == 1 else "plain") for n in range(records)]
    (tmp_path / "a.csv").write_text(
        "".join(f"{n},{dish}\n" for n, dish in [("id", "dish"), *rows])
    )
    configure({"spark.sql.files.maxPartitionBytes": "1m"})
    result_df = read_csv(
        spark, str(tmp_path), "id int, dish string", in_ranges=in_ranges
    )
    assert tuples(result_df) == rows
    assert (result_df.select(F.spark_partition_id()).distinct().count() > 1) == (
        records > 3
    )


@pytest.mark.parametrize("range_bytes", [37, 101])
def test_byte_ranges_can_start_inside_quoted_fields(
    spark, tmp_path, monkeypatch, range_bytes
):
    # Map synthetic raw CSV fields to their parsed values.
    fields = {
        '1" x': '1" x',
        '"a\n""b"",\n"': 'a\n"b",\n',
        '"\n"': "\n",
        'x""': 'x""',
        "y": "y",
    }
    fields['"' + "z," * 40 + "\n" * 80 + '"'] = "z," * 40 + "\n" * 80
    sampled_fields = list(
        enumerate(random.Random(1).choices(list(fields), [9, 9, 9, 9, 9, 1], k=90))
    )
    (tmp_path / "a.csv").write_text(
        "\n".join(f"{text},{n}" for n, text in [("id", "a"), *sampled_fields])
    )
    monkeypatch.setattr(csv_ranges, "MAX_RANGE_BYTES", range_bytes)
    for in_ranges in (False, True):
        result_df = read_csv(
            spark, str(tmp_path), "id int, a string", in_ranges=in_ranges
        )
        assert tuples(result_df) == [(n, fields[text]) for n, text in sampled_fields]


def test_csv_and_folder_io_resolve_mount_table_paths(spark, mounted):
    files_df = make_df(
        spark, "path string, content binary", [("a.csv", b'id,a\n1,"x\ny"\n')]
    )
    write_folder(files_df, f"{mounted}/new")
    assert tuples(
        read_folder(spark, f"{mounted}/new"), "file_name", "content"
    ) == tuples(files_df)
    for in_ranges in (False, True):
        result_df = read_csv(
            spark, f"{mounted}/new", "id int, a string", in_ranges=in_ranges
        )
        assert tuples(result_df) == [(1, "x\ny")]


def test_path_inaccessible_to_tasks_fails_fast(spark, tmp_path):
    with (
        patch("tablewright.sources.filesystem.FileSystem") as mock_filesystem,
        pytest.raises(ValueError, match="Tasks cannot open"),
    ):
        mock_filesystem.from_uri.side_effect = OSError("no credentials")
        arrow_uri(spark, str(tmp_path))


def test_a_malformed_csv_record_fails_the_read(spark, tmp_path):
    (tmp_path / "a.csv").write_text("id,name\n1,a\nx,b\n")
    with pytest.raises(Exception, match="MALFORMED|FAILED_READ_FILE"):
        read_csv(spark, str(tmp_path / "a.csv"), "id int, name string").collect()


@pytest.mark.usefixtures("as_if_large")
def test_clustered_files_have_disjoint_ranges_and_support_predicate_pushdown(
    spark, tmp_path
):
    df = spark.range(4_000).select(
        "id", F.md5(F.col("id").cast("string")).alias("title")
    )
    clustered_df = write_clustered(df, str(tmp_path / "copy"), ["title", "id"])
    titles_by_file = [
        pq.read_table(file)["title"].to_pylist()
        for file in tmp_path.glob("copy/*.parquet")
    ]
    titles_in_file_order = [
        title for file_titles in sorted(titles_by_file) for title in file_titles
    ]
    assert len(titles_by_file) > 1 and titles_in_file_order == sorted(
        row.title for row in df.collect()
    )
    assert "EqualTo(title,x)" in get_physical_plan(clustered_df.filter("title = 'x'"))


def test_z_ordering_enables_data_skipping_on_either_column(spark, tmp_path):
    def count_scanned_rows(stored_df, predicate):
        with work_done(spark) as metrics:
            actual_rows = tuples(stored_df.filter(predicate))
        assert actual_rows == tuples(df.filter(predicate))
        return metrics["rows read"]

    df = spark.range(128_000).selectExpr(
        "id * id AS id", "md5(string(nullif(id, 5))) AS title"
    )
    clustered_df = write_clustered(df, str(tmp_path / "sorted"), ["title", "id"])
    z_ordered_df = write_z_ordered(
        df, str(tmp_path / "z"), ["title", "id"], rows_per_group=1_000
    )
    assert z_ordered_df.exceptAll(df).isEmpty() and z_ordered_df.count() == 128_000
    assert count_scanned_rows(clustered_df, "id = 60000L * 60000") == 128_000
    for point_predicate in (
        "id = 60000L * 60000",
        "title = md5('777')",
        "id = 60000L * 60000 + 1",
    ):
        assert count_scanned_rows(z_ordered_df, point_predicate) <= 3_000
    for range_predicate in (
        "id BETWEEN 1000000 AND 2000000",
        "title BETWEEN 'a0' AND 'a08'",
    ):
        assert count_scanned_rows(z_ordered_df, range_predicate) < 32_000


def test_read_folder_skips_only_hidden_files_and_subfolders(spark, tmp_path):
    visible_files = {
        "_under": b"1",
        "empty": b"",
        "a b%20+é": b"\xff\x00",
        "plain.gz": b"not gzip",
    }
    files = [*visible_files.items(), (".hidden", b"x"), ("sub/inner", b"y")]
    folder = tmp_path / "in take%"
    write_folder(make_df(spark, "path string, content binary", files), str(folder))
    assert (folder / "plain.gz").read_bytes() == b"not gzip"
    expected = sorted(
        (name, len(content), content) for name, content in visible_files.items()
    )
    assert tuples(read_folder(spark, str(folder))) == expected


def test_write_folder_rejects_existing_folder_and_path_traversal(spark, tmp_path):
    files_df = make_df(spark, "path string, content binary", [("../outside", b"")])
    with pytest.raises(FileExistsError):
        write_folder(files_df, str(tmp_path))
    with pytest.raises(Exception, match="Not a plain relative path"):
        write_folder(files_df, str(tmp_path / "new"))
    assert not (tmp_path / "outside").exists()
