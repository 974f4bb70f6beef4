import os
from contextlib import contextmanager

import pytest

from matchup_analytics.operators.hot_keys import HOT_ROWS_SETTING
from matchup_analytics.session import build_session
from matchup_analytics.store.table import BUCKETS_SETTING
from tests.awkward import generate_edge_case_tables
from tests.builders import write_input_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    config = {
        "spark.driver.memory": "4g",
        # The tests compile thousands of tiny, short-lived stages in one JVM.
        "spark.driver.extraJavaOptions": "-XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC -XX:TieredStopAtLevel=1",
        "spark.sql.shuffle.partitions": "8",
        BUCKETS_SETTING: "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Use a time zone with DST to expose incorrect handling of timezone-naive timestamps.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("local[*]", config)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def configured(spark):
    """Return a context manager that temporarily overrides Spark session settings."""

    @contextmanager
    def override_conf(settings):
        original_conf = spark.conf.getAll
        for name, value in settings.items():
            spark.conf.set(name, value)
        try:
            yield
        finally:
            for name in settings:
                spark.conf.unset(name)
                if name in original_conf:
                    spark.conf.set(name, original_conf[name])

    return override_conf


@pytest.fixture
def hot_keys(configured):
    """Temporarily lower the hot-key threshold and disable coalescing so that hot keys span multiple partitions."""

    def with_threshold(row_threshold):
        return configured(
            {
                HOT_ROWS_SETTING: row_threshold,
                "spark.sql.adaptive.coalescePartitions.enabled": False,
            }
        )

    return with_threshold


@pytest.fixture
def plans_run(spark, monkeypatch, capsys):
    """Call a function and return the physical plan of every DataFrame it counts, collects, checkpoints or writes."""
    dataframe_cls = type(spark.range(0))

    def with_explain(method):
        def wrapper(df, *args, **kwargs):
            df.explain()
            return method(df, *args, **kwargs)

        return wrapper

    def capture_plans(action):
        with monkeypatch.context() as patch:
            for name in ("count", "collect", "checkpoint"):
                patch.setattr(
                    dataframe_cls, name, with_explain(getattr(dataframe_cls, name))
                )
            patch.setattr(
                dataframe_cls, "write", property(with_explain(dataframe_cls.write.fget))
            )
            action()
        return capsys.readouterr().out.split("== Physical Plan ==")[1:]

    return capture_plans


@pytest.fixture(scope="session")
def sample_dir():
    """Return the path to a generated dataset of a few thousand games with typical data quality issues."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the generated data set sf0.01.",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_input_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_input_tables(tmp_path_factory.mktemp("empty"))
