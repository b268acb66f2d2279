import os
from contextlib import contextmanager

import pytest

from tests.odd_tables import write_edge_case_tables
from topicloom.runtime.limits import BROADCAST_BYTES
from topicloom.runtime.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "topicloom-tests",
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.default.parallelism": "3",
            "spark.driver.memory": "3g",
            # On small test data, the JVM's optimising JIT compiler costs more time than it saves.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
            "spark.ui.showConsoleProgress": "false",
            # Use a large UTC offset to expose any dependence on the session time zone.
            "spark.sql.session.timeZone": "Pacific/Auckland",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    """Directory of small edge-case tables with nulls, duplicates, ties and unusual text."""
    folder = tmp_path_factory.mktemp("odd")
    write_edge_case_tables(folder)
    return str(folder)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    """Directory with the same word lists and models as ``odd_dir``, but no documents."""
    folder = tmp_path_factory.mktemp("empty")
    write_edge_case_tables(folder, with_documents=False)
    return str(folder)


@pytest.fixture(scope="session")
def sample_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def corpus_dir():
    """Directory with a corpus large enough to evaluate topic quality."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(params=["odd_dir", "sample_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def configured(spark):
    """Return a context manager that sets Spark session configs and unsets them on exit."""

    @contextmanager
    def override_conf(settings):
        for key, value in settings.items():
            spark.conf.set(key, value)
        try:
            yield
        finally:
            for key in settings:
                spark.conf.unset(key)

    return override_conf


@pytest.fixture
def tiny_broadcasts(configured):
    """Lower the broadcast limit to force joins on word lists, vocabularies and most of a matrix."""
    with configured(
        {BROADCAST_BYTES: "160", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    ):
        yield
