"""Intermediate tables in the cluster's shared checkpoint directory.

Materializing a table truncates lineage, survives executor loss, allows column pruning, and gives
Spark accurate size statistics, so the table is only broadcast in a join when it is actually small.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from tickloom.sources.files import TemporaryFolder, parquet_writer

_scratch_scope: ContextVar[TemporaryFolder | None] = ContextVar(
    "scratch_scope", default=None
)
_application_temp_dirs: dict[str, TemporaryFolder] = {}


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may go without one."""
    sc = spark.sparkContext
    configured_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tickloom-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path that is cleaned up with the current scope, or else on application exit."""
    temp_dir = _scratch_scope.get()
    if temp_dir is None:
        checkpoint_dir = get_checkpoint_dir(spark)
        if checkpoint_dir not in _application_temp_dirs:
            _application_temp_dirs[checkpoint_dir] = TemporaryFolder(
                spark, checkpoint_dir
            )
        temp_dir = _application_temp_dirs[checkpoint_dir]
    return f"{temp_dir.path}/{uuid.uuid4().hex}"


def materialize(df: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Eagerly write ``df`` to a scratch table and read it back, by default in the same session."""
    spark = spark or df.sparkSession
    path = new_scratch_path(spark)
    parquet_writer(df).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete scratch tables created inside the block when it exits, e.g. after a micro-batch."""
    temp_dir = TemporaryFolder(spark, get_checkpoint_dir(spark))
    token = _scratch_scope.set(temp_dir)
    try:
        yield
    finally:
        _scratch_scope.reset(token)
        temp_dir.remove()
