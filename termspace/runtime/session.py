"""Spark session setup and concurrent job submission."""

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Clean up unreferenced checkpoints so that iterative jobs do not accumulate them across passes.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Jobs run many short queries. These settings reduce per-query planning and compilation overhead.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
}


def start_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. If ``master`` is omitted, the one set by ``spark-submit`` is used."""
    builder = SparkSession.builder.appName("termspace").config(
        map={**DEFAULT_SPARK_CONF, **(conf or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def run_concurrently[Result](
    spark: SparkSession, *steps: Callable[[], Result]
) -> list[Result]:
    """Run independent steps concurrently so that one step's straggler tasks do not leave cores idle."""
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]
