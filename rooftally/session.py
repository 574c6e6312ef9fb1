"""Helpers for configuring a Spark session and running independent jobs concurrently."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

# Full-width scans of the listings take about twice as long without these settings, so they apply in every session.
WIDE_TABLE_SETTINGS = {
    # The JVM won't JIT-compile methods over 8000 bytes, a limit that whole-stage codegen exceeds with 43 columns.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Tables are partitioned by an outcome with two or three values. One open writer per value avoids a sort.
    "spark.sql.maxConcurrentOutputFileWriters": "4",
}
# Joins on a hot key rely on adaptive query execution to split the skewed partition, even if that adds a shuffle.
_SKEW_JOIN_SETTINGS = {"spark.sql.adaptive.forceOptimizeSkewedJoin": "true"}
_SQL_SETTINGS = {
    **WIDE_TABLE_SETTINGS,
    **_SKEW_JOIN_SETTINGS,
    "spark.sql.session.timeZone": "UTC",
}
_STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # Capturing call sites costs about a dozen JVM calls per column expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def apply_default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> list[str]:
    """Apply the settings that aren't already set on the session, and return their keys."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    return unset_keys


def start_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the project defaults. Leave ``master`` unset under ``spark-submit``."""
    builder = SparkSession.builder.appName("rooftally").config(
        map={**_STARTUP_SETTINGS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    apply_default_settings(spark, _SQL_SETTINGS)
    return spark


def enable_skew_join(spark: SparkSession) -> None:
    """Force skew join optimization for the session, unless it is already explicitly configured.

    The setting stays in effect after the job returns, because the caller evaluates the returned DataFrame later.
    """
    apply_default_settings(spark, _SKEW_JOIN_SETTINGS)


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply the settings that aren't already set on the session, and unset them on exit."""
    applied_keys = apply_default_settings(spark, settings)
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_parallelism(spark: SparkSession) -> int:
    """Return the task count that saturates the session. With dynamic allocation, some cores may not be up yet."""
    cores = spark.sparkContext.defaultParallelism
    return (
        cores
        if is_local(spark)
        else max(cores, int(spark.conf.get("spark.sql.shuffle.partitions")))
    )


def run_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run ``job`` on a small number of items in a thread pool, so that their Spark stages overlap."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
        return [future.result() for future in futures]
