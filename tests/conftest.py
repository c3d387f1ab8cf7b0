import inspect
import os
from functools import wraps
from pathlib import Path

import pytest
import yaml

from gridbook.cli import get_plans
from gridbook.database import Database
from gridbook.session import build_session
from tests.support import awkward
from tests.support.model import Registry

DATASET_WRITERS = {"awkward": awkward.write_tables, "empty": awkward.write_empty_tables}


def pytest_addoption(parser):
    parser.addoption(
        "--data",
        default="sf0.01,awkward",
        help="data sets to run the plans on: folders in TEST_DATA_DIR, 'awkward' or 'empty'",
    )
    parser.addoption("--seed", type=int, default=1, help="seed of the awkward data set")


def pytest_generate_tests(metafunc):
    if "registry" in metafunc.fixturenames:
        metafunc.parametrize(
            "registry",
            metafunc.config.getoption("data").split(","),
            indirect=True,
            scope="session",
        )


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> Path:
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample tables in sf0.01",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"]) / "sf0.01"


@pytest.fixture(scope="session", autouse=True)
def plans_keep_their_columns():
    """Whenever a test runs a plan, the names and types of its columns are checked too."""
    promised = yaml.safe_load(
        (Path(__file__).parent / "support" / "plan_columns.yaml").read_text()
    )

    def checked(plan):
        @wraps(plan)
        def run(*arguments, **settings):
            result = plan(*arguments, **settings)
            assert ", ".join(map(" ".join, result.dtypes)) == promised[plan.__name__]
            return result

        return run

    plans = get_plans()
    with pytest.MonkeyPatch.context() as patch:
        for name in promised:
            patch.setattr(inspect.getmodule(plans[name]), name, checked(plans[name]))
        yield


@pytest.fixture(scope="session")
def registry(request, sample_dir, tmp_path_factory) -> Registry:
    """A folder of registry tables, with the model of what should be found in it."""
    if request.param not in DATASET_WRITERS:
        return Registry(sample_dir.parent / request.param)
    folder = tmp_path_factory.mktemp(request.param)
    DATASET_WRITERS[request.param](folder, sample_dir, request.config.getoption("seed"))
    return Registry(folder)


@pytest.fixture
def database(spark, tmp_path) -> Database:
    return Database(spark, tmp_path / "a database")


@pytest.fixture
def reopened(spark, monkeypatch):
    """A function that opens the database that a plan made last, from its folder alone."""
    made, fresh = [], Database.fresh

    def recorded(session):
        made.append(fresh(session))
        return made[-1]

    monkeypatch.setattr(Database, "fresh", recorded)
    return lambda: Database(spark, made[-1].location)
