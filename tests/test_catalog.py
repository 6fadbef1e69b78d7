from pathlib import Path
from urllib.parse import urlparse
from uuid import uuid4

import pytest
from pyspark.sql import functions as F

from tablewright.plans.edits import update_rows
from tablewright.plans.publishing import publish_load
from tablewright.plans.visits.load import load_visits
from tablewright.sources.catalog import TableContent, Database
from tablewright.sources.inputs import read_input
from tablewright.sources.table_set import TableSet
from tablewright.sources.table_spec import TableSpec
from tests.support import collect_tables, make_df, get_physical_plan, tuples, work_done


@pytest.fixture
def name():
    return f"db{uuid4().hex}"


def test_sql_join_of_republished_visits_returns_current_rows_without_shuffle(
    spark, awkward, tmp_path, name, configure
):
    tables = load_visits(read_input(spark, awkward, "visit_rows"), str(tmp_path))
    publish_load(tables, name)
    update_rows(tables, "billing", F.lit(True), {"food_bill": F.lit(7)})
    assert set(publish_load(tables, name).tables()) == set(tables)
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    joined_df = spark.sql(
        f"""SELECT visit_key, food_bill, alcohol_bill FROM {name}.visit
        JOIN {name}.billing USING (visit_key) LEFT JOIN {name}.alcohol_billing USING (visit_key)"""
    )
    with work_done(spark) as metrics:
        rows = tuples(joined_df)
    assert (
        "Exchange" not in get_physical_plan(joined_df) and metrics["rows shuffled"] == 0
    )
    assert rows == [
        (key, 7, amount) for key, amount in tuples(tables["alcohol_billing"])
    ]


def test_partitions_are_pruned_and_drop_preserves_data_files(spark, tmp_path, name):
    tables = TableSet(spark, str(tmp_path))
    sales_df = spark.range(6).selectExpr("id", "2020 + id % 3 AS year")
    tables.replace(
        TableSpec("sale", "id long, year int", partition_by=["year"]), sales_df
    )
    tables.replace(TableSpec("old", "id long"), sales_df)
    publish_load(tables, name)
    tables.drop("old")
    database = publish_load(tables, name)
    assert [
        table.name for table in spark.catalog.listTables(name) if table.namespace
    ] == ["sale"]
    with work_done(spark) as metrics:
        assert tuples(spark.table(f"{name}.sale").filter("year = 2021")) == [
            (1, 2021),
            (4, 2021),
        ]
    files = database.tables()["sale"].inputFiles()
    database.drop()
    assert metrics["rows read"] == 2 and database.tables() == {}
    assert files and all(Path(urlparse(file).path).exists() for file in files)


def test_failed_write_or_unowned_table_conflict_leaves_catalog_unchanged(
    spark, tmp_path, name
):
    database = Database(spark, name)
    location = tmp_path.as_uri()
    database.publish({"item": TableContent(spark.range(2))}, location)
    spark.range(3).write.saveAsTable(f"{name}.theirs")
    with pytest.raises(ValueError, match="theirs"):
        database.publish({"theirs": TableContent(spark.range(1))}, location)
    failing_df = spark.range(1).selectExpr(
        "int(raise_error('stopped on purpose')) AS id"
    )
    with pytest.raises(Exception, match="stopped on purpose"):
        database.publish(
            {"item": TableContent(spark.range(9)), "other": TableContent(failing_df)},
            location,
        )
    assert {table: df.count() for table, df in database.tables().items()} == {"item": 2}
    database.drop()
    assert spark.table(f"{name}.theirs").count() == 3


def test_incremental_publish_copies_only_modified_partitions(spark, tmp_path, name):
    def publish_and_count_rows_written():
        with work_done(spark) as metrics:
            database = publish_load(tables, name, only_changed=True)
        assert collect_tables(database.tables()) == collect_tables(tables)
        return metrics["rows written"]

    tables = TableSet(spark, str(tmp_path / "o'clock token 100%"))
    sale_spec = TableSpec("sale", "id long, year int", partition_by=["year"])
    tables.replace(
        sale_spec,
        spark.range(40).selectExpr("id", "nullif(2020 + id % 4, 2023) AS year"),
    )
    tables.replace(TableSpec("member", "id long"), spark.range(100))
    assert (publish_and_count_rows_written(), publish_and_count_rows_written()) == (
        140,
        0,
    )
    tables.append(
        sale_spec, make_df(spark, "id long, year int", [(40, 2022), (41, 2030)])
    )
    null_year_count = 10
    assert publish_and_count_rows_written() == 11 + 1 + null_year_count
    assert spark.table(f"{name}.sale").filter("year = 2020").count() == 10
    tables.rewrite("sale", tables["sale"].filter("year = 2021"), lambda df: df.limit(0))
    tables.append(tables.specs["member"], spark.range(100, 101))
    assert publish_and_count_rows_written() == 101 + null_year_count


def test_attached_tables_are_always_republished(spark, tmp_path, name):
    tables = TableSet(spark, str(tmp_path / "set"))
    path = str(tmp_path / "theirs")
    tables.attach(TableSpec("item", "id long"), path)
    for expected_count in (2, 4):
        spark.range(2).write.parquet(path, mode="append")
        assert (
            publish_load(tables, name, only_changed=True).tables()["item"].count()
            == expected_count
        )
