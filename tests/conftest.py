from __future__ import annotations

import os
import sys
import tempfile
import uuid

import pytest

REPO = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
if REPO not in sys.path:
    sys.path.insert(0, REPO)
# Python workers start from the environment, so they find the package this way too.
os.environ["PYTHONPATH"] = os.pathsep.join(p for p in (REPO, os.environ.get("PYTHONPATH", "")) if p)


@pytest.fixture(scope="session")
def spark():
    from pyspark.sql import SparkSession

    session = (
        SparkSession.builder.master("local[4]")
        .appName("rivulet-tests")
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not (session.conf.get("spark.checkpoint.dir", None) or session.sparkContext.getCheckpointDir()):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield session
    session.stop()


@pytest.fixture
def folder():
    """A fresh scratch folder for one test."""
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


@pytest.fixture(scope="session")
def data_dir():
    """The folder holding the scale folders, from TEST_DATA_DIR."""
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


class Landing:
    """A landing folder that receives files with strictly increasing modification times."""

    def __init__(self, root: str, start: float = 1_700_000_000.0):
        self.root = root
        self.clock = start
        os.makedirs(root, exist_ok=True)

    def land(self, lines: list[str], name: str | None = None, *, at: float | None = None) -> str:
        name = name or f"part-{uuid.uuid4().hex}.txt"
        path = os.path.join(self.root, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8", newline="\n") as handle:
            handle.write("".join(line + "\n" for line in lines))
        self.clock = at if at is not None else self.clock + 1.0
        os.utime(path, (self.clock, self.clock))
        return name


@pytest.fixture
def landing(folder):
    def make(name: str = "landing", start: float = 1_700_000_000.0) -> Landing:
        return Landing(os.path.join(folder, name), start)

    return make
