"""Spark runtime utilities: shared storage, reliable checkpoints and concurrent actions."""

from __future__ import annotations

import atexit
import math
import shutil
import sys
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import partial
from typing import Any, TypeVar

import pyarrow as pa
from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from matchup_analytics.store.files import HadoopDirectory

SHARED_DIR_SETTING = "spark.checkpoint.dir"

# Maximum number of narrow rows (keys and numbers) to broadcast instead of shuffling.
BROADCAST_ROWS_SETTING = "spark.matchup.broadcastRows"
DEFAULT_BROADCAST_ROWS = 1_000_000

# Approximate maximum number of narrow rows for one task to sort or aggregate.
TASK_ROWS_SETTING = "spark.matchup.taskRows"
DEFAULT_TASK_ROWS = 400_000

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

Item = TypeVar("Item")
Result = TypeVar("Result")
Snapshot = Callable[[DataFrame], DataFrame]

_shared_dir_lock = threading.Lock()


def get_shared_dir(spark: SparkSession) -> str:
    """Return the shared directory accessible to all executors.

    It must be configured on a cluster. Only local mode falls back to a temporary directory, which is
    deleted when the process exits.
    """
    sc = spark.sparkContext
    with _shared_dir_lock:
        checkpoint_dir = sc.getCheckpointDir()
        folder = (
            spark.conf.get(SHARED_DIR_SETTING, None)
            or checkpoint_dir
            or _create_temp_dir(sc.master)
        )
        if checkpoint_dir is None:
            sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def _create_temp_dir(master: str) -> str:
    if master != "local" and not master.startswith("local["):
        raise RuntimeError(
            f"Set {SHARED_DIR_SETTING} to a folder that all executors can reach."
        )
    folder = tempfile.mkdtemp(prefix="matchup-")
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    return folder


def resolve_output_dir(spark: SparkSession, output_dir: str | None = None) -> str:
    """Return ``output_dir`` if given, otherwise a unique path under the shared directory."""
    return (
        output_dir.rstrip("/")
        if output_dir
        else f"{get_shared_dir(spark)}/output-{uuid.uuid4().hex}"
    )


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory so the data survives executor loss."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def snapshot(
    rows: DataFrame, folder: str | None = None, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write ``rows`` to Parquet and read them back. Use instead of ``checkpoint`` for state in iterative jobs.

    A checkpoint retains the planner's size estimate. Every join multiplies it, so its number of digits doubles
    with each iteration until planning stalls. Reading from Parquet resets the estimate to the actual size and
    enables partition pruning on the ``partition_by`` columns.
    """
    spark = rows.sparkSession
    path = f"{folder or get_shared_dir(spark)}/snapshot-{uuid.uuid4().hex}"
    rows.write.parquet(path, partitionBy=list(partition_by) or None)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def temporary_snapshots(spark: SparkSession) -> Iterator[Snapshot]:
    """Yield a ``snapshot`` function whose files are deleted on exit. Results used afterwards must not read them."""
    with HadoopDirectory(spark, get_shared_dir(spark)).scratch() as folder:
        yield partial(snapshot, folder=folder)


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle file cleanup at the end of each query, rather than at the next garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, True)
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)


def get_broadcast_limit(spark: SparkSession) -> int:
    """Return the maximum number of narrow rows to broadcast."""
    return int(spark.conf.get(BROADCAST_ROWS_SETTING, str(DEFAULT_BROADCAST_ROWS)))


def broadcast_if_small(rows: DataFrame, row_count: int) -> DataFrame:
    """Add a broadcast hint to narrow rows if ``row_count`` is within the limit, else leave them to a shuffle join."""
    return (
        broadcast(rows) if row_count <= get_broadcast_limit(rows.sparkSession) else rows
    )


def collect_aggregates(rows: DataFrame, **aggregates: Column) -> dict[str, Any]:
    """Compute global aggregates and return their values by name."""
    return dict(zip(aggregates, rows.agg(*aggregates.values()).first(), strict=True))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions, before AQE coalescing."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_partition_count(spark: SparkSession, row_count: int) -> int:
    """Estimate the number of partitions needed for ``row_count`` rows."""
    return math.ceil(
        row_count / int(spark.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS)))
    )


def spread(rows: DataFrame, key_cols: Sequence[str], row_count: int) -> DataFrame:
    """Repartition by ``key_cols``, scaling the partition count with the workload's ``row_count`` to limit task size.

    Spark never exceeds the configured shuffle partition count, and coalesces partitions by compressed size, a poor
    proxy for sort and hash table memory. Windows, aggregations and joins on the same key reuse this shuffle.
    """
    spark = rows.sparkSession
    num_partitions = estimate_partition_count(spark, row_count)
    if num_partitions <= 1:
        return rows.repartition(*key_cols)
    return rows.repartition(
        max(num_partitions, spark.sparkContext.defaultParallelism), *key_cols
    )


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame, such as a report, as a local relation that can be read without a Python worker."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Sequence[Item]
) -> list[Result]:
    """Run a few independent Spark actions concurrently so straggler tasks do not leave the cluster idle."""
    with ThreadPoolExecutor(max(1, len(items))) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]


def register_module_by_value(module_name: str) -> None:
    """Register a module to be pickled by value so it does not need to be installed on executors."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
