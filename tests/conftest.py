from uuid import uuid4

import pytest
from pyspark.sql import SparkSession

from tablewright.session import build_session
from tablewright.sources import table_spec
from tests.awkward_tables import generate_edge_case_tables
from tests.support import data_folder, append_input_file

PLAN_EVENTS = [
    f"org.apache.spark.sql.execution.ui.SparkListenerSQL{name}"
    for name in ("ExecutionStart", "AdaptiveExecutionUpdate")
]


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Share one SparkSession across the test run. Rebuilding it would change its directories."""
    if active_session := SparkSession.getActiveSession():
        return active_session
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.eventLog.enabled": "true",
        "spark.eventLog.dir": str(tmp_path_factory.mktemp("events")),
        "spark.eventLog.compress": "false",
        "spark.eventLog.rolling.enabled": "false",
        "spark.eventLog.excludedPatterns": ",".join(PLAN_EVENTS),
        "spark.sql.ui.explainMode": "simple",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def awkward(spark, tmp_path_factory):
    """Create a folder of small input tables filled with edge-case values."""
    path = tmp_path_factory.mktemp("awkward")
    for name, rows in generate_edge_case_tables(seed=1).items():
        append_input_file(path, name, rows)
    return str(path)


@pytest.fixture(params=["typical", "awkward"])
def folder(request):
    """Parametrize a test over the typical and edge-case input folders."""
    if request.param == "typical":
        return data_folder("sf0.001")
    return request.getfixturevalue("awkward")


@pytest.fixture
def configure(spark):
    """Override Spark SQL settings for one test and restore them afterwards."""
    original_settings = {}

    def override_settings(settings):
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield override_settings
    for name, value in original_settings.items():
        spark.conf.set(name, value)


@pytest.fixture
def as_if_large(configure):
    """Disable auto-broadcast and partition coalescing so small inputs are planned like large ones."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )


@pytest.fixture
def narrow_ranges(monkeypatch):
    """Make small tables span many key ranges."""
    monkeypatch.setattr(table_spec, "ROWS_PER_RANGE", 512)


@pytest.fixture
def mounted(spark, tmp_path):
    """Mount ``tmp_path`` at a viewfs URI, which only Hadoop can resolve."""
    mount_table = f"m{uuid4().hex}"
    spark._jsc.hadoopConfiguration().set(
        f"fs.viewfs.mounttable.{mount_table}.link./a", tmp_path.as_uri()
    )
    return f"viewfs://{mount_table}/a"
