"""A store of the four persisted tables, with SQL query support."""

from __future__ import annotations

import threading
from collections.abc import Mapping
from functools import reduce
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, inline, lit

from matchup_analytics.runtime import checkpoint, run_concurrently
from matchup_analytics.schemas import STORED_TABLES
from matchup_analytics.store.table import Table

_view_lock = threading.Lock()


class Store:
    """The games, team statistics, odds and market odds tables under ``root``.

    Opening a store creates any missing tables and leaves existing ones unchanged.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.tables = {
            name: Table(spark, root, spec) for name, spec in STORED_TABLES.items()
        }

    def __getitem__(self, name: str) -> Table:
        return self.tables[name]

    def seed(self, seed_data: Mapping[str, DataFrame]) -> Store:
        """Load initial data into each named table, skipping tables that have already been written to."""
        unseeded_names = [name for name in seed_data if self[name].version == 0]
        run_concurrently(
            self.spark, lambda name: self[name].append(seed_data[name]), unseeded_names
        )
        return self

    def sql(
        self, statement: str, parameters: Mapping[str, Any] | None = None
    ) -> DataFrame:
        """Run a SQL statement against the current version of each table."""
        views = {name: table.read() for name, table in self.tables.items()}
        return run_sql(self.spark, views, statement, parameters)

    def delete_games(self, requests_df: DataFrame) -> DataFrame:
        """Delete every ``game_id`` in ``requests_df`` from all tables and return per-table deletion counts.

        Each table commits independently. If interrupted, rerun the same call to complete the deletion.
        """
        game_ids_df = checkpoint(requests_df.select("game_id").dropna().distinct())

        def delete_from(table: Table) -> DataFrame:
            before_df = table.read().select("game_id", lit(False).alias("after"))
            table.delete(game_ids_df)
            after_df = table.read().select("game_id", lit(True).alias("after"))
            return (
                before_df.union(after_df)
                .groupBy("game_id")
                .agg(
                    expr("count_if(NOT after) AS old_rows"),
                    expr("count_if(after) AS new_rows"),
                )
                .selectExpr(
                    f"'{table.spec.name}' AS table_name",
                    "coalesce(sum(old_rows), 0) AS rows_before",
                    "coalesce(sum(old_rows - new_rows), 0) AS rows_deleted",
                    "coalesce(sum(new_rows), 0) AS rows_after",
                    "count_if(new_rows = 0) AS ids_deleted",
                    "count_if(new_rows > 0) AS ids_after",
                )
            )

        return reduce(
            DataFrame.union,
            run_concurrently(self.spark, delete_from, list(self.tables.values())),
        )

    def describe(self) -> DataFrame:
        """Return one row per column of each stored table, with its definition, row count and null count."""
        return reduce(DataFrame.union, map(_describe_columns, self.tables.values()))


def run_sql(
    spark: SparkSession,
    views: Mapping[str, DataFrame],
    statement: str,
    parameters: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Run SQL against named DataFrames. ``:name`` markers are bound as parameters, never interpolated.

    The views exist only while the statement is analysed. Any temporary views they shadow are then restored.
    """
    with _view_lock:
        temp_view_names = {
            row.viewName for row in spark.sql("SHOW VIEWS").collect() if row.isTemporary
        }
        shadowed_views = {
            name: spark.table(name) for name in views if name in temp_view_names
        }
        try:
            for name, df in views.items():
                df.createOrReplaceTempView(name)
            return spark.sql(statement, args=dict(parameters or {}))
        finally:
            for name in views:
                spark.catalog.dropTempView(name)
            for name, df in shadowed_views.items():
                df.createOrReplaceTempView(name)


def _describe_columns(table: Table) -> DataFrame:
    df, definition = table.read(), table.definition
    column_exprs = [
        f"""struct('{table.spec.name}' AS table_name, '{name}' AS column_name, {ordinal} AS ordinal,
            '{dtype}' AS data_type, {name in definition["key"]} AS is_key,
            {name in definition["required"]} AS is_required,
            count(*) AS row_count, count(*) - count({name}) AS null_count)"""
        for ordinal, (name, dtype) in enumerate(df.dtypes, start=1)
    ]
    return df.selectExpr(f"array({', '.join(column_exprs)}) AS columns").select(
        inline("columns")
    )
