"""Inserts that apply column defaults and enforce key and not-null constraints per row."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when

from matchup_analytics.runtime import checkpoint
from matchup_analytics.store.table import Table


def insert(
    table: Table, batch_df: DataFrame, order_cols: Sequence[str] = ()
) -> DataFrame:
    """Insert a batch with row-by-row semantics, ordered by ``order_cols`` and then the remaining columns.

    Returns each distinct row with its ``outcome``: ``missing_required``, ``duplicate_key`` if the key already
    exists or was inserted by an earlier row, or ``inserted``. A rejected row does not reserve its key.
    """
    spec, key_cols = table.spec, list(table.spec.key)
    spec.require(dict(batch_df.dtypes))
    input_df = spec.with_defaults(
        batch_df.select(*dict.fromkeys([*order_cols, *spec.columns]))
    ).distinct()
    sort_key = struct(*input_df.columns)
    new_keys_df = (
        input_df.where(~spec.lacks_required())
        .groupBy(*key_cols)
        .agg(F.min(sort_key).alias("first_claim"))
        .join(table.read_near(batch_df.select(*key_cols)), key_cols, "left_anti")
    )
    outcome = (
        when(spec.lacks_required(), "missing_required")
        .when(sort_key == col("first_claim"), "inserted")
        .otherwise("duplicate_key")
    )
    outcomes_df = checkpoint(
        input_df.join(new_keys_df, key_cols, "left").select(
            *input_df.columns, outcome.alias("outcome")
        )
    )
    table.append(outcomes_df.where("outcome = 'inserted'"))
    return outcomes_df
