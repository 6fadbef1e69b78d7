import os
import time

import pytest

from tablewright.plans.intake.store import get_file_outcomes, take_in_listed
from tablewright.sources.folder_stream import FolderStreamReader
from tablewright.sources.folders import LISTING_SCHEMA, with_contents
from tablewright.sources.table_set import TableSet
from tablewright.streaming.jobs import ingest_watched_folder
from tablewright.streaming.sink import catch_up
from tests.support import make_df, tuples
from tests.test_streaming import stopping


def land(folder, name, content=b"", modified=None):
    (folder / name).write_bytes(content)
    if modified is not None:
        os.utime(folder / name, (modified, modified))


def batches(reader):
    """Yield the sorted file names in each micro-batch, or None if the offset has not advanced."""
    start = reader.initialOffset()
    while True:
        end = reader.latestOffset()
        chunks = [
            chunk
            for part in reader.partitions(start, end)
            for chunk in reader.read(part)
        ]
        names = sorted(
            name for chunk in chunks for name in chunk["file_name"].to_pylist()
        )
        yield names if end != start else None
        start = end


def test_batch_lists_only_newer_files_unless_older_file_arrives_late(tmp_path):
    batch_iter = batches(FolderStreamReader(tmp_path.as_uri(), quiet_seconds=0))
    land(tmp_path, "_first", modified=1000)
    land(tmp_path, ".hidden")
    (tmp_path / "subfolder").mkdir()
    assert (next(batch_iter), next(batch_iter)) == (["_first"], None)
    land(tmp_path, "second", modified=2000)
    assert next(batch_iter) == ["second"]
    for name, modified in {"same time": 2000, "older": 0}.items():
        land(tmp_path, name, modified=modified)
        assert name in next(batch_iter)


def test_file_is_listed_only_after_quiet_period(tmp_path):
    batch_iter = batches(FolderStreamReader(tmp_path.as_uri(), quiet_seconds=60))
    land(tmp_path, "growing", b"ha")
    assert next(batch_iter) is None
    land(tmp_path, "growing", b"half", modified=time.time() - 61)
    assert next(batch_iter) == ["growing"]


def test_defers_file_that_grew_after_listing(spark, tmp_path):
    store = TableSet(spark, str(tmp_path / "store"))
    name = "Acme.030624.090624.xml"
    land(tmp_path, name, b"whole")
    for size, expected in [(2, []), (5, [(b"whole",)])]:
        take_in_listed(
            store, make_df(spark, LISTING_SCHEMA, [(name, size)]), str(tmp_path)
        )
        assert tuples(store["document"], "content") == expected


def test_processes_files_exactly_once_across_restarts_and_checkpoint_loss(
    spark, tmp_path, mounted
):
    def run_stream(checkpoint="checkpoint"):
        catch_up(
            ingest_watched_folder(
                spark, f"{mounted}/in", target, str(tmp_path / checkpoint)
            )
        )

    folder = tmp_path / "in"
    target = str(tmp_path / "store")
    folder.mkdir()
    first = {"_é %41+.030624.100624.xml": b"", "notes.txt": b"x"}
    second = {
        "_é %41+.030624.090624.xml": b"smaller name",
        "Birch.010100.020100.csv": b"\xff",
    }
    for batch, failure_point in ((first, "after"), (second, "before")):
        for name, content in batch.items():
            land(folder, name, content, modified=None if batch is first else 1000)
        with stopping(failure_point):
            run_stream()
    for checkpoint in ("checkpoint", "new checkpoint"):
        run_stream(checkpoint)
        outcomes = get_file_outcomes(TableSet(spark, target))
        assert tuples(outcomes, "run_no", "file_name", "status", "stored_bytes") == [
            (1, "_é %41+.030624.100624.xml", "stored", 0),
            (1, "notes.txt", "wrong_pieces", None),
            (2, "Birch.010100.020100.csv", "stored", 1),
            (2, "_é %41+.030624.090624.xml", "collision", None),
        ]
    assert {file.name: file.read_bytes() for file in folder.iterdir()} == first | second


def test_file_deleted_after_listing_does_not_fail_ingestion(spark, tmp_path):
    store = TableSet(spark, str(tmp_path / "store"))
    present = "Acme.030624.090624.xml"
    missing = "Birch.030624.090624.xml"
    listing = make_df(spark, LISTING_SCHEMA, [(present, 0), (missing, 0)])
    land(tmp_path, present)
    take_in_listed(store, listing, str(tmp_path))
    assert tuples(get_file_outcomes(store), "file_name", "status") == [
        (present, "stored")
    ]
    land(tmp_path, missing)
    take_in_listed(store, listing, str(tmp_path))
    assert tuples(store["document"], "file_name", "run_no") == [
        (present, 1),
        (missing, 2),
    ]


def test_raises_when_folder_is_missing_on_executors(spark, tmp_path):
    folder = tmp_path / "in"
    folder.mkdir()
    files = with_contents(make_df(spark, LISTING_SCHEMA, [("a", 0)]), str(folder))
    folder.rmdir()
    with pytest.raises(Exception, match="FileNotFoundError"):
        files.collect()
