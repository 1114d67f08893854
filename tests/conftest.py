import pytest

from cohortlab.session import build_session
from tests import made_up
from tests.support import Dataset, get_test_data_path


def pytest_addoption(parser):
    parser.addoption(
        "--datasets",
        default="messy",
        help=f"tables to run the queries on: any of {', '.join(made_up.STUDY_FACTORIES)}, or folders of TEST_DATA_DIR",
    )


def pytest_generate_tests(metafunc):
    if "dataset" in metafunc.fixturenames:
        names = metafunc.config.getoption("--datasets").split(",")
        metafunc.parametrize("dataset", names, indirect=True, scope="session")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.master": "local[*]",
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        # The suite runs thousands of tiny jobs, which do not benefit from large memory pages or the C2 JIT compiler.
        "spark.buffer.pageSize": "1m",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.ui.showConsoleProgress": "false",
        # Use a time zone with daylight saving time to verify that results do not depend on it.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("cohortlab-tests", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def configure(spark):
    """Override Spark SQL configs for one test. Teardown unsets them, so only use it for configs at their defaults."""
    overridden_keys = []

    def set_sql_conf(settings: dict) -> None:
        for name, value in settings.items():
            overridden_keys.append(f"spark.sql.{name}")
            spark.conf.set(overridden_keys[-1], value)

    yield set_sql_conf
    for name in overridden_keys:
        spark.conf.unset(name)


@pytest.fixture(scope="session")
def open_dataset(spark, tmp_path_factory):
    cache = {}

    def get_dataset(name: str) -> Dataset:
        if name not in cache:
            if name in made_up.STUDY_FACTORIES:
                data_dir = made_up.write_tables(
                    made_up.STUDY_FACTORIES[name](), tmp_path_factory.mktemp(name)
                )
            else:
                data_dir = get_test_data_path(name)
            cache[name] = Dataset(spark, data_dir)
        return cache[name]

    return get_dataset


@pytest.fixture(scope="session")
def dataset(request, open_dataset) -> Dataset:
    return open_dataset(request.param)


@pytest.fixture(scope="session")
def messy(open_dataset) -> Dataset:
    return open_dataset("messy")
