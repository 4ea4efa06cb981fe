import os
import sys
import tempfile
import uuid
from pathlib import Path

import pytest

sys.path.insert(0, str(Path(__file__).resolve().parents[1]))


def data_root() -> Path:
    """The folder holding sf0.001, sf0.01, sf0.1 and odd, from TEST_DATA_DIR."""
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.exit("set TEST_DATA_DIR to the folder holding the test tables", returncode=2)
    return Path(root)


@pytest.fixture(scope="session")
def spark():
    from pyspark.sql import SparkSession
    s = (SparkSession.builder.master("local[4]")
         .appName("sweepkit-tests")
         .config("spark.sql.shuffle.partitions", "8")
         .config("spark.sql.session.timeZone", "UTC")
         .config("spark.ui.enabled", "false")
         .config("spark.ui.showConsoleProgress", "false")
         .getOrCreate())
    s.sparkContext.setLogLevel("ERROR")
    if not s.conf.get("spark.checkpoint.dir", None):
        s.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="sweepkit-tests-"))
    # A fresh run tag: jobs of this session never resume runs of an earlier one.
    s.conf.set("spark.sweepkit.run.tag", uuid.uuid4().hex)
    yield s


@pytest.fixture(scope="session")
def sf_dirs():
    root = data_root()
    return {name: str(root / name) for name in ("sf0.001", "sf0.01", "sf0.1", "odd")}


@pytest.fixture
def site_dir(spark, tmp_path):
    """Build a small site folder from hand-written rows; tables not given are empty."""
    from sweepkit.sources.schemas import REQUIRED_TABLES, struct_type

    def build(tables: dict[str, list[tuple]], optional: tuple[str, ...] = ("scheduler_actions", "scheduler_logs", "cleanup_log")) -> str:
        d = tmp_path / f"site-{uuid.uuid4().hex[:8]}"
        for name in tuple(REQUIRED_TABLES) + tuple(optional):
            rows = tables.get(name, [])
            spark.createDataFrame(rows, struct_type(name)).coalesce(1) \
                .write.parquet(str(d / f"{name}.parquet"))
        return str(d)
    return build
