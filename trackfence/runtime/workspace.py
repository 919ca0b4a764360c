"""Checkpoints and scratch paths on shared storage, so that intermediate results survive executor loss."""

from __future__ import annotations

import atexit
import shutil
import tempfile
import threading
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"

_shared_dir_lock = threading.Lock()


def get_shared_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may do without one."""
    sc = spark.sparkContext
    with _shared_dir_lock:
        shared_dir = spark.conf.get(CHECKPOINT_DIR_CONF, None) or sc.getCheckpointDir()
        if not shared_dir:
            if sc.master != "local" and not sc.master.startswith("local["):
                raise RuntimeError(
                    f"set {CHECKPOINT_DIR_CONF} to a folder that all executors share"
                )
            shared_dir = _create_process_temp_dir()
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as a reliable checkpoint, which also truncates the lineage."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize_counting(
    rows: DataFrame, **conditions: str
) -> tuple[DataFrame, dict[str, int]]:
    """Materialize ``rows`` and, in the same pass, count the rows that match each SQL condition.

    The total row count is returned under the key ``rows``.
    """
    observation = Observation()
    metrics = [
        F.expr(f"count_if({predicate}) AS {name}")
        for name, predicate in {"rows": "true", **conditions}.items()
    ]
    return materialize(rows.observe(observation, *metrics)), observation.get


def _create_process_temp_dir() -> str:
    """Create a local temp directory that is removed when the process exits."""
    temp_dir = tempfile.mkdtemp(prefix="trackfence-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir
