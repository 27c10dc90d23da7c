"""Materialize intermediate results in the cluster's shared checkpoint directory so that they survive executor loss."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar
from pathlib import Path
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from tremorlake.sources.files import FileSystemClient

# Fallback for local sessions with no checkpoint directory. Created on the first write.
_PROCESS_TEMP_DIR = Path(tempfile.gettempdir(), f"tremorlake-{uuid.uuid4().hex}")
atexit.register(shutil.rmtree, _PROCESS_TEMP_DIR, ignore_errors=True)

_job_scratch_dir: ContextVar[str | None] = ContextVar("job_folder", default=None)


def get_scratch_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Without it, a local session gets one until Python exits."""
    spark_context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or spark_context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not spark_context.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return f"file:{_PROCESS_TEMP_DIR}"


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared scratch directory."""
    return f"{_job_scratch_dir.get() or get_scratch_root(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(
    rows: DataFrame, reader: SparkSession | None = None, rows_per_file: int = 0
) -> DataFrame:
    """Write ``rows`` to Parquet and read them back, which avoids recomputation and gives the planner accurate sizes."""
    path = new_scratch_path(rows.sparkSession, "rows")
    rows.write.option("maxRecordsPerFile", rows_per_file).parquet(path)
    return (reader or rows.sparkSession).read.schema(rows.schema).parquet(path)


def materialize_with_metrics(
    rows: DataFrame,
    metrics: Mapping[str, Column],
    reader: SparkSession | None = None,
    rows_per_file: int = 0,
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``rows`` and observe bounded-size aggregate ``metrics`` during the write, avoiding an extra job."""
    observation = Observation()
    if metrics:
        rows = rows.observe(
            observation, *[metric.alias(name) for name, metric in metrics.items()]
        )
    return materialize(rows, reader, rows_per_file), observation.get if metrics else {}


@contextmanager
def temporary_results(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the intermediate results written inside the block."""
    job_dir = new_scratch_path(spark, "job")
    token = _job_scratch_dir.set(job_dir)
    try:
        yield
    finally:
        _job_scratch_dir.reset(token)
        FileSystemClient(spark, job_dir).remove(job_dir)
