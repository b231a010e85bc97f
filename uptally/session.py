"""Spark session setup and concurrency helpers. The library also works with any other session."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

SESSION_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Rows are narrow and pass through several windows, so even a small partition is worth a task.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # The plans share most of their stages, so cache the generated code to compile it only once.
    "spark.sql.codegen.cache.maxEntries": "4000",
    "spark.sql.codegen.useIdInClassName": "false",
    # Recording a Python call site for every column expression slows down building a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

# Maximum compressed bytes that a task reads from files or a shuffle under `use_small_tasks`.
SMALL_TASK_CONF = {
    "spark.sql.files.maxPartitionBytes": 16 << 20,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": 8 << 20,
}


def build_session(
    master: str | None = None, extra_conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. Under spark-submit, omit `master` so the launcher sets it."""
    builder = SparkSession.builder.appName("uptally").config(
        map={**SESSION_CONF, **(extra_conf or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def run_concurrently[T](spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent Spark actions concurrently, so small jobs do not leave executors idle."""
    with_session = inheritable_thread_target(spark)
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [pool.submit(with_session(action)) for action in actions]
    return [future.result() for future in futures]


@contextmanager
def meanwhile(spark: SparkSession, action: Callable[[], object]) -> Iterator[None]:
    """Run a Spark action in a background thread. On exit, wait for it and propagate any error."""
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(inheritable_thread_target(spark)(action))
        yield
    future.result()


def use_small_tasks(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily cap the session's partition sizes at the limits in `SMALL_TASK_CONF`.

    Spark sizes tasks by compressed bytes, but rows of IDs and timestamps take dozens of times more
    memory in sorts and hash tables.
    """
    return sizes_within(spark, SMALL_TASK_CONF)


@contextmanager
def sizes_within(spark: SparkSession, limits: Mapping[str, int]) -> Iterator[None]:
    """Temporarily cap byte-size settings at `limits`, leaving smaller values unchanged."""
    parse_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    current_conf = {key: spark.conf.get(key) for key in limits}
    over_limit = {
        key: value
        for key, value in current_conf.items()
        if parse_bytes(value) > limits[key]
    }
    for key in over_limit:
        spark.conf.set(key, limits[key])
    try:
        yield
    finally:
        for key, value in over_limit.items():
            spark.conf.set(key, value)
