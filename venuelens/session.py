"""SparkSession setup, the shared checkpoint directory, and helpers for running Spark actions."""

import sys
import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor, as_completed
from contextlib import contextmanager
from urllib.parse import urlparse

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

# Config for sessions created by build_session.
STARTUP_CONFIG = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Let Spark delete checkpoints that are no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Speed up planning and codegen: skip call site capture, and reuse generated code across micro-batches and trials.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
}

# Defaults that the jobs rely on. Each is applied only if the session has not already set it.
SQL_DEFAULTS = {
    # Split skewed join partitions even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Skew is measured in compressed bytes, and rows with the same key compress well, so lower Spark's thresholds.
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
    # Keep the last value of a duplicate JSON key instead of treating the line as malformed.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # An Arrow batch of 10,000 long strings would use hundreds of megabytes of off-heap executor memory.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
    # Skip the sort by partition columns when a task writes to only a few table partitions.
    "spark.sql.maxConcurrentOutputFileWriters": "8",
}

_PARTITIONS_PER_CORE = 4

# Minimum input size that justifies a separate parsing task, and Spark's maximum input size per scan task.
_PARSING_TASK_BYTES = 128 << 10
_SCAN_TASK_BYTES = 128 << 20


def build_session(
    app_name: str = "venuelens", master: str | None = None, settings: dict | None = None
) -> SparkSession:
    """Get or create a SparkSession configured for these jobs. Leave ``master`` unset under spark-submit."""
    builder = SparkSession.builder.appName(app_name).config(
        map=STARTUP_CONFIG | (settings or {})
    )
    return configure((builder.master(master) if master else builder).getOrCreate())


def configure(spark: SparkSession) -> SparkSession:
    """Apply any unset ``SQL_DEFAULTS``, and raise the default of 200 shuffle partitions on large clusters."""
    defaults = dict(SQL_DEFAULTS)
    n_partitions = _PARTITIONS_PER_CORE * spark.sparkContext.defaultParallelism
    if n_partitions > 200:
        defaults["spark.sql.shuffle.partitions"] = str(n_partitions)
    for key, value in defaults.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def get_shared_folder(spark: SparkSession) -> str:
    """Set up and return the checkpoint directory shared by all executors. Only local mode falls back to a temp one."""
    sc = spark.sparkContext
    current_dir = sc.getCheckpointDir()
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or current_dir
    if shared_dir is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="venuelens-")
    if current_dir is None or urlparse(shared_dir).path.rstrip("/") not in current_dir:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_temp_path(spark: SparkSession) -> str:
    return f"{get_shared_folder(spark)}/venuelens-{uuid.uuid4().hex}"


def checkpointed(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory, so the result survives executor loss."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def settled(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` and clean up the upstream shuffle files.

    Otherwise those files stay on executor disks until the driver JVM runs garbage collection. The small shuffle files
    upstream of a broadcast are not cleaned up here and still wait for it.
    """
    checkpointed_df = checkpointed(rows)
    rdd = rows.rdd
    # Force dependency resolution, because the cleanup traverses only dependencies that are already resolved.
    rdd.getNumPartitions()
    rdd.cleanShuffleDependencies(blocking=True)
    return checkpointed_df


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of a ``with`` block. Lost partitions are recomputed from their lineage."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def get_task_count(spark: SparkSession) -> int:
    """Return the task count for compute-heavy stages, whose cost adaptive execution cannot infer from input size."""
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions", "1")),
    )


def repartition_if_small(rows: DataFrame, unique_column: str) -> DataFrame:
    """Repartition rows that are expensive to parse if the source is too small for its scan to use every core.

    A large source, or one with a file per core, is already read in parallel and is not shuffled.
    """
    n_cores = rows.sparkSession.sparkContext.defaultParallelism
    size_bytes = int(
        str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    )
    n_tasks = min(n_cores, size_bytes // _PARSING_TASK_BYTES)
    needs_repartition = (
        n_tasks > 1
        and size_bytes < n_cores * _SCAN_TASK_BYTES
        and len(rows._jdf.inputFiles()) < n_tasks
    )
    return rows.repartition(n_tasks, unique_column) if needs_repartition else rows


def run_concurrently(spark: SparkSession, *actions: Callable, threads: int = 8) -> list:
    """Run independent Spark actions concurrently and return results in order. A failure cancels pending actions."""
    pool = ThreadPoolExecutor(threads)
    try:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        for future in as_completed(futures):
            future.result()
        return [future.result() for future in futures]
    finally:
        pool.shutdown(cancel_futures=True)


def register_module_by_value(module_name: str) -> None:
    """Register a module to be pickled by value, so executors do not need this package installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
