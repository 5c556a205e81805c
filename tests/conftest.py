import os

import pytest

from paysift.session import build_session


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    work = tmp_path_factory.mktemp("spark-work")
    session = build_session(
        "paysift-tests",
        master="local[4]",
        conf={
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(work / "checkpoints"),
            "spark.sql.warehouse.dir": str(work / "warehouse"),
            "spark.driver.memory": "4g",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture()
def workdir(tmp_path):
    return str(tmp_path)


def write_lines_table(spark, path: str, files: dict[str, list[str]]) -> str:
    """Write a tx_lines-shaped Parquet table from {source_file: [line, ...]}."""
    rows = [(name, i + 1, line) for name, lines in files.items() for i, line in enumerate(lines)]
    spark.createDataFrame(rows, "source_file string, line_no bigint, value string").write.parquet(path)
    return path
