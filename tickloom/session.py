"""SparkSession setup and recommended configuration for the jobs."""

import threading
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# These settings do not affect results; the library also works with an externally built session.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
_listing_lock = threading.Lock()


def build_session(
    master: str | None = None, extra_conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. ``master`` defaults to the value set by spark-submit."""
    builder = SparkSession.builder.appName("tickloom")
    if master:
        builder = builder.master(master)
    return builder.config(map={**RECOMMENDED_CONF, **(extra_conf or {})}).getOrCreate()


def get_shuffle_parallelism(spark: SparkSession) -> int:
    """Return the target number of shuffle partitions for this session."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        int(
            spark.conf.get(
                "spark.sql.adaptive.coalescePartitions.initialPartitionNum", "1"
            )
        ),
        spark.sparkContext.defaultParallelism,
    )


@contextmanager
def few_listing_tasks(spark: SparkSession) -> Iterator[None]:
    """Limit partition discovery to one task per core, unless its parallelism is already set.

    By default Spark launches one task per directory, which costs far more than the listing itself.
    """
    with _listing_lock:
        if spark.conf.get(_LISTING_PARALLELISM_KEY, None) is not None:
            yield
            return
        spark.conf.set(_LISTING_PARALLELISM_KEY, spark.sparkContext.defaultParallelism)
        try:
            yield
        finally:
            spark.conf.unset(_LISTING_PARALLELISM_KEY)
