"""SparkSession creation, configuration and execution helpers."""

import sys
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import Any

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import SparkSession

_HUGE_METHOD_LIMIT_KEY = "spark.sql.codegen.hugeMethodLimit"
_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
# Spark settings tuned for these jobs. None of them affects results.
SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Unlike the default INT96, this type has min/max statistics that enable data skipping.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The JVM does not JIT-compile larger methods, so Spark should not generate them.
    _HUGE_METHOD_LIMIT_KEY: "8000",
    # Each Arrow batch sent to Python has several copies in memory, all of them off-heap.
    _ARROW_BATCH_BYTES_KEY: "2m",
    # A job has more distinct codegen stages than the default 100, and streams rerun them often.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Keep streaming state on disk instead of on the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(app_name: str = "wardlens") -> SparkSession:
    """Get or create a session. The deployment sets master, resources and ``spark.checkpoint.dir``."""
    return SparkSession.builder.appName(app_name).config(map=SETTINGS).getOrCreate()


def limit_codegen_method_size(spark: SparkSession) -> None:
    """Set the codegen method size limit on an externally created session, unless already set."""
    _set_if_unset(spark, _HUGE_METHOD_LIMIT_KEY)


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Set the Arrow batch size limit on an externally created session, unless already set."""
    _set_if_unset(spark, _ARROW_BATCH_BYTES_KEY)


def _set_if_unset(spark: SparkSession, key: str) -> None:
    if spark.conf.get(key, None) is None:
        spark.conf.set(key, SETTINGS[key])


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the larger of the configured shuffle partition count and the default parallelism."""
    configured = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(configured, spark.sparkContext.defaultParallelism)


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps in parallel threads, so that their Spark jobs share the executors."""
    # Each thread inherits its own copy of the job group and the other local properties.
    targets = [inheritable_thread_target(spark)(step) for step in steps]
    with ThreadPoolExecutor(max(len(steps), 1)) as pool:
        futures = [pool.submit(copy_context().run, target) for target in targets]
        return [future.result() for future in futures]


def runs_in_task(function: Callable) -> Callable:
    """Register a function's module for pickling by value, so executors need not install wardlens."""
    cloudpickle.register_pickle_by_value(sys.modules[function.__module__])
    return function
