import os
import time
import uuid
from pathlib import Path

import pytest
from hypothesis import HealthCheck, Phase, settings

from starwright.session import get_session
from starwright.sources.warehouse import Warehouse
from tests import catalogs

# Every example runs Spark jobs, so use a few large examples and disable shrinking.
settings.register_profile(
    "spark",
    max_examples=4,
    phases=[Phase.explicit, Phase.generate],
    deadline=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    # collect() returns timestamps in Python's local time zone, so pin it to UTC.
    os.environ["TZ"] = "UTC"
    time.tzset()
    session = get_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("spark-warehouse")),
            # Use a large UTC offset to expose any dependence on the session time zone.
            "spark.sql.session.timeZone": "Pacific/Auckland",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
            "spark.buffer.pageSize": "1m",
            "spark.sql.codegen.cache.maxEntries": "5000",
            "spark.sql.ui.explainMode": "simple",
            "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def configure(spark):
    """Override Spark session settings for one test and restore them afterward."""
    original_conf = {}

    def apply_overrides(overrides):
        for name, value in overrides.items():
            original_conf.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield apply_overrides
    for name, value in original_conf.items():
        spark.conf.unset(name)
        if value is not None:
            spark.conf.set(name, value)


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, f"test_{uuid.uuid4().hex}", str(tmp_path / "warehouse"))


@pytest.fixture
def stop_once(monkeypatch):
    """Simulate a job crash by making a method raise on the first call whose arguments satisfy `when`."""

    def inject_failure(owner, method, when=lambda *args: True, after=False):
        original, failed = getattr(owner, method), []

        def fail_once(*args):
            if failed or not when(*args):
                return original(*args)
            failed.append(True)
            if after:
                original(*args)
            raise InterruptedError("stopped on purpose")

        monkeypatch.setattr(owner, method, fail_once)

    return inject_failure


@pytest.fixture(scope="session")
def sample_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def larger_sample_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return catalogs.write_exports(
        tmp_path_factory.mktemp("awkward"), **catalogs.make_edge_case_rows(seed=7)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return catalogs.write_exports(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def tiny_csv_dir(tmp_path_factory):
    return catalogs.write_files(
        tmp_path_factory.mktemp("tiny"), catalogs.TINY_CSV_EXPORTS
    )


@pytest.fixture
def widest_stage(spark):
    """Provide a function that runs a job and returns the maximum task count across its stages."""

    def get_max_stage_tasks(job):
        sc = spark.sparkContext
        group_id = uuid.uuid4().hex
        sc.setLocalProperty("spark.jobGroup.id", group_id)
        try:
            job()
        finally:
            sc.setLocalProperty("spark.jobGroup.id", None)
        tracker = sc.statusTracker()
        stage_ids = {
            stage_id
            for job_id in tracker.getJobIdsForGroup(group_id)
            for stage_id in tracker.getJobInfo(job_id).stageIds
        }
        return max(
            stage.numTasks for stage in map(tracker.getStageInfo, stage_ids) if stage
        )

    return get_max_stage_tasks
