"""Shared fixtures: one local Spark session and the test-table folders."""

from __future__ import annotations

import os
import tempfile

import pytest

from callsift.session import build_session


def data_dir(sf: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


@pytest.fixture(scope="session")
def spark():
    from pyspark import SparkConf
    extra = {}
    if not SparkConf().contains("spark.checkpoint.dir"):
        extra["spark.checkpoint.dir"] = tempfile.mkdtemp(prefix="callsift-tests-")
    session = build_session("local[8]", shuffle_partitions=8, extra=extra)
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def sf001():
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def sf0001():
    return data_dir("sf0.001")
