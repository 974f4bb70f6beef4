"""Read input tables from a data directory using their declared schemas.

A data directory contains ``<name>.parquet`` for each input, as a single file or a directory. A store written
by this library is also a valid data directory, so every job can run on the output of a load.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from matchup_analytics.operators.repeats import with_row_origin
from matchup_analytics.runtime import resolve_output_dir
from matchup_analytics.schemas import INPUT_COLUMNS, STORED_TABLES
from matchup_analytics.store.database import Store
from matchup_analytics.store.files import HadoopDirectory
from matchup_analytics.store.spec import to_ddl
from matchup_analytics.store.table import Table

# Streams process a backlog in micro-batches of this size, checkpointing after each.
BYTES_PER_BATCH = 256 * 1024**3


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with an explicit schema, which avoids a schema inference job.

    Raw response tables also get row origin metadata, so they can be deduplicated without shuffling the bodies.
    """
    if name in STORED_TABLES and Table.exists(spark, data_dir, name):
        return Table.load(spark, data_dir, name)
    df = spark.read.schema(to_ddl(INPUT_COLUMNS[name])).parquet(
        f"{data_dir}/{name}.parquet"
    )
    return with_row_origin(df) if "body" in INPUT_COLUMNS[name] else df


def read_inputs(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read the named input tables and return them in the given order."""
    return [read_input(spark, data_dir, name) for name in names]


def read_stored_inputs(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Read the stored tables that exist in the data directory, keyed by name."""
    return {
        name: read_input(spark, data_dir, name)
        for name in STORED_TABLES
        if has_input(spark, data_dir, name)
    }


def stream_input(
    spark: SparkSession,
    data_dir: str,
    name: str,
    bytes_per_batch: int = BYTES_PER_BATCH,
) -> DataFrame:
    """Read an input table as a streaming file source."""
    reader = spark.readStream.schema(to_ddl(INPUT_COLUMNS[name])).option(
        "maxBytesPerTrigger", bytes_per_batch
    )
    # A literal streaming path must be a directory, but a glob pattern can also match a single file.
    return reader.parquet(f"{data_dir}/{{{name}}}.parquet")


def open_working_store(
    spark: SparkSession, data_dir: str, output_dir: str | None, *names: str
) -> Store:
    """Open a job's output store, seeding any named table that does not exist yet from its input, if available."""
    store = Store(spark, resolve_output_dir(spark, output_dir))
    return store.seed(
        {
            name: read_input(spark, data_dir, name)
            for name in names
            if has_input(spark, data_dir, name)
        }
    )


def has_input(spark: SparkSession, data_dir: str, name: str) -> bool:
    """Return whether the table exists in the data directory."""
    return HadoopDirectory(spark, data_dir).contains(f"{name}.parquet") or Table.exists(
        spark, data_dir, name
    )


def read_column_types(spark: SparkSession, data_dir: str, name: str) -> dict[str, str]:
    """Return a table's actual column names and types, or an empty dict if it does not exist."""
    if Table.exists(spark, data_dir, name):
        return dict(Table.load(spark, data_dir, name).dtypes)
    if has_input(spark, data_dir, name):
        return dict(spark.read.parquet(f"{data_dir}/{name}.parquet").dtypes)
    return {}
