"""Test session: one local Spark session with a scratch checkpoint folder."""

from __future__ import annotations

import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(__file__))


@pytest.fixture(scope="session")
def spark():
    from vectorwatch.session import build_session

    session = build_session("local[*]", 8, "vectorwatch-tests",
                            extra={"spark.driver.memory": "6g"})
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001():
    from helpers import data_dir
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd():
    from helpers import data_dir
    return data_dir("odd")
