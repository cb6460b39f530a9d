"""Shared fixtures for the local Spark session and sample dataset directories."""

from __future__ import annotations

import os

import pytest

from orderhouse import build_session
from tests.hostile_data import write_empty_dataset, write_corrupted_dataset


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.driver.memory": "8g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def _get_sample_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1", 4
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def tiny_dir() -> str:
    return _get_sample_dir("sf0.001")


@pytest.fixture(scope="session")
def small_dir() -> str:
    return _get_sample_dir("sf0.01")


@pytest.fixture(scope="session")
def hostile_dir(tiny_dir, tmp_path_factory) -> str:
    return write_corrupted_dataset(tiny_dir, tmp_path_factory.mktemp("hostile"))


@pytest.fixture(scope="session")
def empty_dir(tiny_dir, tmp_path_factory) -> str:
    return write_empty_dataset(tiny_dir, tmp_path_factory.mktemp("empty"))
