"""Checkpoints and scratch paths on shared storage, so that intermediate results survive executor loss."""

import tempfile
import uuid
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, monotonically_increasing_id, spark_partition_id

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
ROW_KEY = "_row_key"

_MAX_PARTITIONS_PER_TASK = 64


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may do without the setting."""
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
            )
        folder = tempfile.mkdtemp(prefix="termspace-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path in the shared folder."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(frame: DataFrame) -> DataFrame:
    """Checkpoint ``frame`` to the shared folder, truncating its lineage."""
    get_shared_folder(frame.sparkSession)
    return frame.checkpoint()


def materialize_and_measure(
    frame: DataFrame, **metric_exprs: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``frame`` and, in the same pass, compute ``n_rows`` and the given aggregates."""
    observation = Observation()
    aggregates = [
        expr.alias(name)
        for name, expr in {"n_rows": count("*"), **metric_exprs}.items()
    ]
    return materialize(frame.observe(observation, *aggregates)), observation.get


def materialize_for_aggregation(
    frame: DataFrame, is_materialized: bool = False, **metric_exprs: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Like ``materialize_and_measure``, for passes where each task emits a large, fixed-size partial aggregate.

    The shuffle size of such a pass grows with ``n_tasks``, so partitions are coalesced when they far outnumber the
    cores. If ``is_materialized`` is set, the metrics are computed without checkpointing again.
    """
    if is_materialized:
        all_exprs = {
            "n_rows": count("*"),
            "n_tasks": F.max("_task") + 1,
            **metric_exprs,
        }
        aggregates = (expr.alias(name) for name, expr in all_exprs.items())
        materialized = frame
        metrics = (
            frame.withColumn("_task", spark_partition_id())
            .agg(*aggregates)
            .first()
            .asDict()
        )
    else:
        materialized, metrics = materialize_and_measure(
            frame, n_tasks=F.max(spark_partition_id() + 1), **metric_exprs
        )
    n_partitions = metrics["n_tasks"] or 1
    n_cores = frame.sparkSession.sparkContext.defaultParallelism
    n_tasks = min(
        n_partitions, max(2 * n_cores, n_partitions // _MAX_PARTITIONS_PER_TASK)
    )
    return (
        materialized.coalesce(n_tasks) if n_tasks < n_partitions else materialized
    ), metrics | {"n_tasks": n_tasks}


def with_row_key(frame: DataFrame) -> DataFrame:
    """Add a surrogate ``ROW_KEY`` for rows with non-unique ids, checkpointing it so that retries cannot change it."""
    return materialize(frame.withColumn(ROW_KEY, monotonically_increasing_id()))
