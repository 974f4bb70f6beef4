"""Read corpus tables from a data directory and tune the Arrow batch size for their large rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

_ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_ARROW_BATCH_BYTES = 7 << 20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table without enforcing a schema, since stages pass unknown columns through.

    Also lowers the Arrow batch size unless the session already sets it. Long texts fill Spark's default 64 MB
    batches, and each task holds several copies of a batch off-heap.
    """
    if spark.conf.get(_ARROW_BATCH_SETTING, None) is None:
        spark.conf.set(_ARROW_BATCH_SETTING, _ARROW_BATCH_BYTES)
    return spark.read.parquet(f"{data_dir}/{name}.parquet")
