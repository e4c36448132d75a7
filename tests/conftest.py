import os

import pytest

from pixelweir.session import session_builder
from tests import odd_tables
from tests.tables import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        session_builder("pixelweir-tests")
        # Retry failed tasks once to mimic cluster behavior.
        .master("local[*, 2]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "6g")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    return session


def _get_test_data_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds the test tables sf0.001 and sf0.01",
            returncode=4,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def small_dir():
    return _get_test_data_dir("sf0.001")


@pytest.fixture(scope="session")
def data_dir():
    return _get_test_data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("odd"), **odd_tables.build_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def image_folder(tmp_path_factory):
    """Write the edge-case image files and class folders to a temporary directory and return its path."""
    root = tmp_path_factory.mktemp("images")
    for split, class_name in odd_tables.class_folders():
        (root / split / class_name).mkdir(parents=True)
    for file_path, content in odd_tables.image_files().items():
        (root / file_path).parent.mkdir(exist_ok=True)
        (root / file_path).write_bytes(content or b"")
    return str(root)
