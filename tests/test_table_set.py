from dataclasses import replace
from operator import methodcaller
from urllib.parse import unquote

import pytest
from pyspark.sql import functions as F

from tablewright.sources.table_set import TableSet
from tablewright.sources.table_spec import TableSpec
from tests.support import make_df, get_physical_plan, tuples

ITEM = TableSpec(
    "item",
    "id bigint NOT NULL, active boolean, note string",
    key=["id"],
    defaults={"active": True, "note": None},
)
BY_DAY = TableSpec("by_day", "id bigint, day string", partition_by=["day"])


@pytest.fixture
def tables(spark, tmp_path):
    """Return a TableSet whose first published version contains items 0 and 1."""
    table_set = TableSet(spark, str(tmp_path / "a set"))
    table_set.replace(ITEM, spark.range(2))
    table_set.counters["id"] = 1
    table_set.publish()
    return table_set


def reopen_tables(tables, version=None):
    return TableSet(tables.spark, tables.root, version)


def test_omitted_columns_use_defaults_and_explicit_nulls_are_preserved(spark, tables):
    tables.append(
        ITEM, make_df(spark, "ACTIVE boolean, extra int, id int", [(None, 0, 2)])
    )
    assert tuples(tables["item"]) == [(0, True, None), (1, True, None), (2, None, None)]


def test_missing_column_without_default_raises(spark, tables):
    with pytest.raises(ValueError, match="lack day"):
        tables.append(BY_DAY, make_df(spark, "id bigint, dya string", [(1, "011224")]))


@pytest.mark.usefixtures("narrow_ranges")
def test_rewrite_replaces_only_affected_key_ranges(spark, tables):
    range_spec = replace(ITEM, range_by="id")
    initial_files = set(
        tables.replace(range_spec, spark.range(-2048, 2048)).inputFiles()
    )
    for deleted_id in (-2048, 2047, 2046, 9999):
        predicate = F.col("id") == deleted_id
        tables.rewrite(
            "item", tables["item"].filter(predicate), methodcaller("where", ~predicate)
        )
        tables.publish()
    items_df = reopen_tables(tables)["item"]
    unchanged_df = spark.read.parquet(
        *map(unquote, initial_files & set(items_df.inputFiles()))
    )
    assert tuples(unchanged_df, "id") == [(n,) for n in range(-1536, 1536)]
    assert (items_df.columns, items_df.count()) == (ITEM.schema.names, 4093)
    assert sum("key_range=" in folder for folder in tables.unused_folders()) == 2


def test_compaction_resizes_range_partitions_for_sparse_keys(spark, tables):
    def count_folders():
        return len({file.rpartition("/")[0] for file in tables["item"].inputFiles()})

    tables.replace(replace(ITEM, range_by="id"), spark.range(1))
    tables.append(ITEM, spark.range(20).select(F.xxhash64("id").alias("id")))
    assert count_folders() > 10
    tables.compact("item")
    assert (count_folders(), tables["item"].count()) == (2, 21)


def test_rewrite_handles_null_and_special_character_partition_values(spark, tables):
    rows = list(enumerate([None, "a=b/c:%41", "plain"]))
    tables.replace(BY_DAY, make_df(spark, BY_DAY.columns, rows))
    tables.rewrite(
        "by_day", tables["by_day"].filter("id < 2"), methodcaller("limit", 0)
    )
    assert tuples(tables["by_day"]) == rows[2:]


def test_null_in_required_column_fails_write(spark, tables):
    with pytest.raises(Exception, match="item.id is required"):
        tables.append(ITEM, make_df(spark, "id bigint", [(5,), (None,)]))
    assert tables["item"].count() == 2


def test_changes_are_invisible_until_published(spark, tables):
    tables.replace(ITEM, spark.range(7, 8))
    tables.counters["id"] = 7
    assert (reopen_tables(tables)["item"].count(), reopen_tables(tables).counters) == (
        2,
        {"id": 1},
    )
    tables.publish()
    assert (reopen_tables(tables)["item"].count(), reopen_tables(tables).counters) == (
        1,
        {"id": 7},
    )


def test_earlier_versions_stay_readable_after_all_tables_are_dropped(tables):
    tables.clear()
    tables.publish()
    assert list(reopen_tables(tables)) == []
    assert (
        reopen_tables(tables).read_or_empty(ITEM).dtypes
        == reopen_tables(tables, 1)["item"].dtypes
    )
    assert reopen_tables(tables, version=1)["item"].count() == 2


def test_unused_folders_lists_only_replaced_and_orphaned_folders(spark, tables):
    tables.append(ITEM, spark.range(2, 3))
    assert tables.unused_folders() == []
    (orphaned_folder,) = reopen_tables(tables).unused_folders()
    assert tuples(spark.read.parquet(orphaned_folder), "id") == [(2,)]
    tables.replace(ITEM, tables["item"])
    assert len(tables.unused_folders()) == 2


def test_second_concurrent_writer_fails_to_publish(tables):
    stale_writer = reopen_tables(tables)
    tables.publish()
    with pytest.raises(FileExistsError):
        stale_writer.publish()


def test_partition_values_keep_leading_zeros_and_support_pruning(spark, tables):
    for rows in [[(1, "011224")], [], [(2, "011224"), (3, "021224")]]:
        tables.append(BY_DAY, make_df(spark, BY_DAY.columns, rows))
    tables.publish()
    single_day_df = reopen_tables(tables)["by_day"].filter("day = '011224'")
    assert tuples(single_day_df) == [(1, "011224"), (2, "011224")]
    assert "PartitionFilters: [isnotnull(day" in get_physical_plan(single_day_df)
