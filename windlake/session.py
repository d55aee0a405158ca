"""Create and configure Spark sessions, and run independent Spark jobs concurrently."""

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# The settings below are for performance tuning only and do not affect results.
_STARTUP_SETTINGS = {
    # A build runs dozens of stages, so cache generated code and reuse it across them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Capturing the Python call site of every column expression slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
# Favor throughput over short GC pauses for batch jobs. Cluster JVM options are left to the admin.
_LOCAL_SETTINGS = {
    "spark.driver.extraJavaOptions": (
        "-XX:+UseParallelGC -XX:InitialRAMPercentage=12 -XX:MetaspaceSize=256m "
        "-XX:+IgnoreUnrecognizedVMOptions -XX:+UseTransparentHugePages"
    ),
}
_RUNTIME_DEFAULTS = {
    # Let identical stages reuse one compiled class regardless of their codegen stage ID.
    "spark.sql.codegen.useIdInClassName": "false",
    # Optimize skewed joins even if that introduces an extra shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Prefer shuffled hash join over sort-merge join when all partitions on one side are small.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Feed grouping keys are nearly unique, so a small first-level map just hashes each row twice.
    "spark.sql.codegen.aggregate.map.twolevel.enabled": "false",
    # Write several partitions concurrently instead of sorting by partition columns first.
    "spark.sql.maxConcurrentOutputFileWriters": "8",
    # One megabyte of these tables is about 100,000 rows, enough to justify a separate task.
    "spark.sql.files.openCostInBytes": "1m",
    # At that density, Spark's default partition sizes give a task more rows than fit in memory.
    "spark.sql.files.maxPartitionBytes": "16m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32m",
    # Snappy barely compresses measure columns, which make up most of each table.
    "spark.sql.parquet.compression.codec": "zstd",
    # Let AQE coalesce the partitions of a small cached batch, as with any other shuffle.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
}

_MAX_CONCURRENT_JOBS = 8


def get_session(
    app_name: str = "windlake", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a Spark session tuned for windlake jobs; `settings` override the defaults."""
    options = {**_STARTUP_SETTINGS, **(settings or {})}
    if options.get("spark.master", "").startswith("local"):
        options = _LOCAL_SETTINGS | options
    return apply_runtime_defaults(
        SparkSession.builder.appName(app_name).config(map=options).getOrCreate()
    )


def apply_runtime_defaults(spark: SparkSession) -> SparkSession:
    """Apply the default runtime settings to a session without overriding values already set."""
    # By default, Spark launches one file listing task per partition directory.
    listing_parallelism = str(spark.sparkContext.defaultParallelism)
    listing_settings = {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": listing_parallelism
    }
    for key, value in (_RUNTIME_DEFAULTS | listing_settings).items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def run_in_parallel(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent actions concurrently and return their results in input order.

    This lets one job use the cores left idle while another finishes its last tasks. The threads
    inherit the caller's job group, so cancelling the group cancels all their jobs.
    """
    with ThreadPoolExecutor(max_workers=_MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
