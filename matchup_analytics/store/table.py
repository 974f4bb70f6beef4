"""A keyed, copy-on-write table backed by plain Parquet.

Spark cannot update Parquet in place, and overwriting partitions is not atomic. Each commit therefore writes
the affected partitions to a new directory and then publishes a small version file, the manifest, listing the
active directories. A failed write publishes nothing, and a DataFrame keeps reading the snapshot it was created
from. Files are never deleted. Only one process may write to a table at a time.

Write cost scales with the affected data: key lookups scan only the matching hash buckets, and only the
(period, bucket) partitions that lose or gain a row are rewritten.
"""

from __future__ import annotations

import json
import uuid
from collections import Counter
from collections.abc import Callable, Collection, Mapping, Sequence
from functools import partial, reduce
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    bool_or,
    col,
    collect_set,
    expr,
    isnotnull,
    lit,
    pmod,
    raise_error,
    struct,
    to_json,
    when,
    xxhash64,
)

from matchup_analytics.operators.sequences import get_latest_per_key
from matchup_analytics.runtime import (
    checkpoint,
    run_concurrently,
    get_shuffle_partitions,
    create_local_dataframe,
)
from matchup_analytics.store.files import HadoopDirectory
from matchup_analytics.store.spec import (
    OTHER_PERIOD,
    ByPeriod,
    BySeason,
    TableSpec,
    to_ddl,
)

# Number of hash buckets for a new table. Defaults to one per cluster core, with a minimum of eight.
BUCKETS_SETTING = "spark.matchup.buckets"
_MIN_BUCKETS = 8

_VERSIONS_DIR = "_versions"
# The three directory levels under a table's data path, which Spark reads as partition columns.
_WRITE = "write"
_PERIOD = "part"
_BUCKET = "bucket"

# When a partition is rewritten, the highest layer takes precedence for each key: stored row < tombstone < new row.
_LAYER, _TASK = "_layer", "_task"
_STORED, _STRUCK, _NEW = range(3)


class _PartitionSelector(NamedTuple):
    """Selects partitions by period and bucket. ``None`` acts as a wildcard."""

    period: str | None
    bucket: int | None


_ALL_PARTITIONS = frozenset({_PartitionSelector(None, None)})


class ConstraintError(ValueError):
    """Raised when a batch has a duplicate key or a null in a required column."""


class Table:
    """The table ``spec.name`` under ``root``. Opening it creates an empty table if none exists."""

    def __init__(self, spark: SparkSession, root: str, spec: TableSpec):
        self.spark = spark
        self.spec = spec
        self._folder = HadoopDirectory(spark, f"{root}/{spec.name}")
        if version_files := [
            name
            for name in self._folder.names_in(_VERSIONS_DIR)
            if name.endswith(".json")
        ]:
            self._known = json.loads(
                self._folder.read(f"{_VERSIONS_DIR}/{version_files[-1]}")
            )
            spec.require(self._known["definition"]["columns"])
        else:
            default_buckets = max(_MIN_BUCKETS, spark.sparkContext.defaultParallelism)
            buckets = int(spark.conf.get(BUCKETS_SETTING, str(default_buckets)))
            empty_manifest = {"number": 0, "folders": [], "progress": None}
            self._publish(
                {
                    **empty_manifest,
                    "definition": _serialize_spec(spec),
                    "buckets": buckets,
                }
            )

    @classmethod
    def for_rows(
        cls,
        rows: DataFrame,
        root: str,
        name: str,
        key: tuple[str, ...],
        layout: BySeason | ByPeriod | None = None,
        spread_by: str | None = None,
    ) -> Table:
        """Open a table using the schema of ``rows``, so derived tables need no explicit spec."""
        return cls(
            rows.sparkSession,
            root,
            TableSpec(name, dict(rows.dtypes), key, layout=layout, spread_by=spread_by),
        )

    @staticmethod
    def exists(spark: SparkSession, root: str, name: str) -> bool:
        """Return whether the named table exists under ``root``."""
        return HadoopDirectory(spark, root).contains(f"{name}/{_version_file(0)}")

    @classmethod
    def load(cls, spark: SparkSession, root: str, name: str) -> DataFrame:
        """Read an existing table using its saved definition."""
        if not cls.exists(spark, root, name):
            raise FileNotFoundError(f"There is no table {name} in {root}")
        definition = json.loads(
            HadoopDirectory(spark, root).read(f"{name}/{_version_file(0)}")
        )["definition"]
        layout = BySeason() if definition["by_season"] else None
        return cls(
            spark,
            root,
            TableSpec(
                name, definition["columns"], tuple(definition["key"]), layout=layout
            ),
        ).read()

    @property
    def path(self) -> str:
        return self._folder.path

    @property
    def definition(self) -> dict[str, Any]:
        """The columns, key, required columns and defaults that the table was created with."""
        return self._current()["definition"]

    @property
    def version(self) -> int:
        """The number of commits since the table was created."""
        return self._current()["number"]

    @property
    def progress(self) -> Any:
        """The latest progress metadata that a writer committed with its data, if any."""
        return self._current()["progress"]

    def is_empty(self) -> bool:
        """Return whether the table is empty, without scanning any data."""
        return not self._current()["folders"]

    def periods(self) -> list[str]:
        """Return the sorted labels of all non-empty periods."""
        return sorted({period for period, *_ in self._current()["folders"]})

    def read(self, periods: Collection[str] | None = None) -> DataFrame:
        """Read the current snapshot, optionally restricted to the given period labels."""
        return self._read(
            self._current(),
            (
                _ALL_PARTITIONS
                if periods is None
                else {_PartitionSelector(p, None) for p in periods}
            ),
        )

    def read_near(self, rows: DataFrame) -> DataFrame:
        """Read the partitions that may contain matches for ``rows``, pruning on whichever columns it provides."""
        manifest = self._current()
        return self._read(
            manifest, self._places(manifest, rows) if manifest["folders"] else ()
        )

    def append(self, rows: DataFrame) -> None:
        """Append rows whose keys are known to be new. Use ``store.inserts.insert`` to check for duplicates."""
        self._commit(self._current(), self._fit(rows), retired=())

    def overwrite(self, rows: DataFrame) -> None:
        """Replace all rows in the table."""
        self._commit(self._current(), self._fit(rows), retired=_ALL_PARTITIONS)

    def upsert(
        self,
        rows: DataFrame,
        progress: Any = None,
        unless: Column | None = None,
        order: Sequence[str] = (),
    ) -> DataFrame:
        """Insert or update rows by key, saving ``progress`` in the same commit.

        A row is skipped if it equals the existing row or satisfies ``unless``, which can reference the existing row
        as the struct ``stored``. Returns each changed key with its ``action``: ``inserted`` or ``updated``.

        With ``order`` columns, duplicate keys are allowed and the latest row per key is used. The input is then
        read twice but shuffled only once, so it should be backed by files or a checkpoint.
        """
        manifest = self._current()
        key_cols = list(self.spec.key)
        batch_df = self._fit(
            get_latest_per_key(rows, key_cols, order) if order else rows
        )
        if order and manifest["folders"]:
            # The batch is already deduplicated and partitioned by key. A checkpoint would lose that partitioning info.
            changes_df = self._changes(
                batch_df, self.read_near(rows.select(*key_cols)), unless
            )
            self._checked_buckets(
                manifest, changes_df.where(self.spec.lacks_required())
            )
        else:
            batch_df = checkpoint(batch_df)
            buckets = self._checked_buckets(manifest, batch_df)
            if not manifest["folders"] and buckets:
                self._commit(manifest, batch_df, retired=(), progress=progress)
                return batch_df.select(*key_cols, lit("inserted").alias("action"))
            changes_df = self._changes(batch_df, self._read(manifest, buckets), unless)

        partitions = self._places(
            manifest,
            changes_df,
            changes_df.where("stored IS NOT NULL").select("stored.*"),
        )
        self._rewrite(
            manifest,
            partitions,
            partial(self._overlay, manifest, partitions, changes_df),
            progress,
        )
        return changes_df.selectExpr(
            *key_cols, "if(stored IS NULL, 'inserted', 'updated') AS action"
        )

    def delete(self, matches: DataFrame) -> None:
        """Delete the rows that match a row of ``matches`` on all of its columns."""
        manifest = self._current()
        self._rewrite(
            manifest,
            self._places(manifest, self._leaving(matches)),
            partial(_replace_matching_rows, matches, self._read(manifest, ())),
        )

    def replace(self, matches: DataFrame, rows: DataFrame) -> None:
        """Delete by ``matches`` and insert ``rows`` in one commit. The caller must ensure keys remain unique."""
        if self.is_empty():
            self.append(rows)
            return
        manifest, (matches, rows) = self._current(), run_concurrently(
            self.spark, checkpoint, [matches, self._fit(rows)]
        )
        self._rewrite(
            manifest,
            self._places(manifest, self._leaving(matches), rows),
            partial(_replace_matching_rows, matches, rows),
        )

    def compact(self, buckets: int | None = None) -> None:
        """Compact partitions fragmented by appends, or rebucket the whole table if ``buckets`` is given."""
        manifest = self._current()
        folder_counts = Counter(
            _PartitionSelector(period, bucket)
            for period, bucket, _ in manifest["folders"]
        )
        if partitions := (
            _ALL_PARTITIONS
            if buckets
            else {partition for partition, count in folder_counts.items() if count > 1}
        ):
            self._commit(
                {**manifest, "buckets": buckets or manifest["buckets"]},
                self._read(manifest, partitions),
                partitions,
            )

    def unused_folders(self) -> list[str]:
        """List data directories unreferenced by the current version, for a retention job to expire between writes."""
        active_paths = {self._path_of(*folder) for folder in self._current()["folders"]}
        return sorted(
            {self._path_of(*folder) for folder in self._written("*")} - active_paths
        )

    def _changes(
        self, batch_df: DataFrame, stored: DataFrame, unless: Column | None
    ) -> DataFrame:
        """Return the rows to upsert, each with the ``stored`` row it replaces (null for inserts)."""
        join_conditions = [
            col(f"new.{name}") == col(f"old.{name}") for name in self.spec.key
        ]
        # Build the struct after the join, because flat columns produce less shuffle data.
        stored_struct = when(isnotnull(f"old.{self.spec.key[0]}"), struct("old.*"))
        changes_df = (
            batch_df.alias("new")
            .join(stored.alias("old"), join_conditions, "left")
            .select("new.*", stored_struct.alias("stored"))
            .where(~struct(*self.spec.columns).eqNullSafe(col("stored")))
        )
        return checkpoint(
            changes_df if unless is None else changes_df.where(~unless.eqNullSafe(True))
        )

    def _checked_buckets(
        self, manifest: Mapping[str, Any], batch_df: DataFrame
    ) -> set[_PartitionSelector]:
        """Validate constraints and, in the same pass, find the partitions that may contain the batch's keys."""
        key_stats_df = batch_df.groupBy(*self.spec.key).agg(
            F.count("*").alias("copies"),
            bool_or(self.spec.lacks_required()).alias("incomplete"),
        )
        violation_expr = when(expr("copies > 1 OR incomplete"), to_json(struct("*")))
        violation, partitions = key_stats_df.agg(
            F.min(violation_expr),
            collect_set(struct(*self._place_of(manifest, key_stats_df))),
        ).first()
        if violation:
            raise ConstraintError(
                f"Batch for table {self.spec.name} refused: {violation}"
            )
        return {_PartitionSelector(*partition) for partition in partitions}

    def _place_of(
        self, manifest: Mapping[str, Any], rows: DataFrame
    ) -> tuple[Column, Column]:
        """Return the period and bucket expressions. Each is null if ``rows`` lacks its source column."""
        layout = self.spec.layout
        spread_by = self.spec.spread_by
        period = (
            self.spec.period()
            if not layout or layout.column in rows.columns
            else lit(None)
        )
        bucket = lit(None if spread_by else 0)
        if spread_by in rows.columns:
            bucket = pmod(xxhash64(spread_by), lit(manifest["buckets"]))
        return period.cast("string").alias(_PERIOD), bucket.cast("int").alias(_BUCKET)

    def _places(
        self, manifest: Mapping[str, Any], *dfs: DataFrame
    ) -> set[_PartitionSelector]:
        """Collect the partitions these rows map to. The result size is bounded by the period and bucket counts."""
        partitions_df = reduce(
            DataFrame.union, (df.select(*self._place_of(manifest, df)) for df in dfs)
        )
        return {
            _PartitionSelector(*partition)
            for partition in partitions_df.distinct().collect()
        }

    def _leaving(self, matches: DataFrame) -> DataFrame:
        """Return rows identifying the partitions to delete from, looking up partitioning columns ``matches`` lacks."""
        partition_cols = {
            self.spec.layout and self.spec.layout.column,
            self.spec.spread_by,
        } - {None}
        if partition_cols <= set(matches.columns):
            return matches
        return self.read_near(matches).join(matches, matches.columns, "left_semi")

    def _overlay(
        self,
        manifest: Mapping[str, Any],
        partitions: set[_PartitionSelector],
        changes_df: DataFrame,
        stored: DataFrame,
    ) -> DataFrame:
        """Merge changes into the stored rows of the affected partitions, reusing the shuffle the write requires."""
        key_cols = self.spec.key
        period = self.spec.period()
        if not self.spec.spread_by:
            return _replace_matching_rows(
                changes_df.select(*key_cols), self._fit(changes_df), stored
            )
        # A row that moves to another period needs a tombstone in its old one.
        replaced_df = changes_df.where("stored IS NOT NULL").select(
            "stored.*", period.alias("new_period")
        )
        layers = {
            _STORED: stored,
            _STRUCK: replaced_df.where(period != col("new_period")),
            _NEW: changes_df,
        }
        combined_df = reduce(
            DataFrame.union,
            (self._fit(df).withColumn(_LAYER, lit(n)) for n, df in layers.items()),
        )
        layer = col(_LAYER)
        key_window = Window.partitionBy(_PERIOD, _BUCKET, _TASK, *key_cols)
        return (
            self._dealt(
                manifest,
                partitions,
                combined_df,
                pieces=max(1, stored.rdd.getNumPartitions() // len(partitions)),
            )
            .withColumn(
                "_shows", (layer == F.max(layer).over(key_window)) & (layer != _STRUCK)
            )
            .where("_shows")
            .select(*self.spec.columns, _PERIOD, _BUCKET)
        )

    def _dealt(
        self,
        manifest: Mapping[str, Any],
        partitions: set[_PartitionSelector],
        rows: DataFrame,
        pieces: int,
    ) -> DataFrame:
        """Split each partition by key across ``pieces`` dedicated tasks, avoiding hash partitioning collisions."""
        periods, buckets = (sorted(set(values)) for values in zip(*partitions))
        period_idx = array_position(lit(periods), col(_PERIOD)) - 1
        bucket_idx = array_position(lit(buckets), col(_BUCKET)) - 1
        task_id = (period_idx * len(buckets) + bucket_idx) * pieces + pmod(
            F.hash(*self.spec.key), lit(pieces)
        )
        # The period is never null, but unless Spark knows it is non-nullable, the writer adds a redundant sort.
        partitioned_df = rows.select("*", *self._place_of(manifest, rows)).fillna(
            {_PERIOD: OTHER_PERIOD}
        )
        return partitioned_df.withColumn(_TASK, task_id.cast("int")).repartitionById(
            len(periods) * len(buckets) * pieces, _TASK
        )

    def _placed(self, manifest: Mapping[str, Any], rows: DataFrame) -> DataFrame:
        """Prepare rows for writing: add partition columns, enforce required columns and repartition if needed."""
        period, bucket = self._place_of(manifest, rows)
        null_error = raise_error(
            lit(f"Table {self.spec.name} requires {', '.join(self.spec.required)}")
        )
        partitioned_df = rows.select(
            "*",
            when(self.spec.lacks_required(), null_error)
            .otherwise(period)
            .alias(_PERIOD),
            bucket,
        )
        # Without a shuffle, every task would write a small file to every partition. Rebalancing splits large periods.
        if self.spec.spread_by:
            partitioned_df = partitioned_df.repartition(
                get_shuffle_partitions(self.spark), _PERIOD, _BUCKET
            )
        elif self.spec.layout and self.spec.layout.is_fine:
            partitioned_df = partitioned_df.hint("rebalance", _PERIOD)
        return partitioned_df

    def _rewrite(
        self,
        manifest: Mapping[str, Any],
        partitions: set[_PartitionSelector],
        transform: Callable[[DataFrame], DataFrame],
        progress: Any = None,
    ) -> None:
        if partitions:
            self._commit(
                manifest,
                transform(self._read(manifest, partitions)),
                retired=partitions,
                progress=progress,
            )
        elif progress not in (None, manifest["progress"]):
            self._publish(
                {**manifest, "number": manifest["number"] + 1, "progress": progress}
            )

    def _commit(
        self,
        manifest: Mapping[str, Any],
        rows: DataFrame,
        retired: Collection[_PartitionSelector],
        progress: Any = None,
    ) -> None:
        """Write ``rows`` and publish a new version in which they replace the ``retired`` partitions of ``manifest``.

        Input that already has the period and bucket columns is assumed to be partitioned by them.
        """
        write_id = uuid.uuid4().hex
        partitioned_df = (
            rows if _PERIOD in rows.columns else self._placed(manifest, rows)
        )
        partitioned_df.write.partitionBy(_PERIOD, _BUCKET).parquet(
            f"{self.path}/data/{_WRITE}={write_id}"
        )

        folders = [
            folder
            for folder in manifest["folders"]
            if not _matches_partitions(folder, retired)
        ] + self._written(write_id)
        latest_progress = manifest["progress"] if progress is None else progress
        self._publish(
            {
                **manifest,
                "number": manifest["number"] + 1,
                "folders": folders,
                "progress": latest_progress,
            }
        )

    def _fit(self, rows: DataFrame) -> DataFrame:
        self.spec.require(dict(rows.dtypes))
        return rows.select(*self.spec.columns)

    def _read(
        self, manifest: Mapping[str, Any], partitions: Collection[_PartitionSelector]
    ) -> DataFrame:
        folders = [
            folder
            for folder in manifest["folders"]
            if _matches_partitions(folder, partitions)
        ]
        if not isinstance(self.spec.layout, BySeason):
            return self._scan(folders).select(*self.spec.columns)
        # Derive the season from the partition column so that season filters trigger partition pruning.
        df = self._scan([f for f in folders if f[0] != OTHER_PERIOD]).withColumn(
            BySeason.column, col(_PERIOD)
        )
        if other_folders := [folder for folder in folders if folder[0] == OTHER_PERIOD]:
            df = df.unionByName(self._scan(other_folders))
        return df.select(*self.spec.columns)

    def _scan(self, folders: list[list]) -> DataFrame:
        schema = to_ddl(
            {**self.spec.columns, _WRITE: "string", _PERIOD: "string", _BUCKET: "int"}
        )
        if not folders:
            return create_local_dataframe(self.spark, [], schema)
        reader = self.spark.read.schema(schema).option("basePath", f"{self.path}/data")
        return reader.parquet(*(self._path_of(*folder) for folder in folders))

    def _path_of(self, period: str, bucket: int, write_id: str) -> str:
        return f"{self.path}/data/{_WRITE}={write_id}/{_PERIOD}={period}/{_BUCKET}={bucket}"

    def _written(self, write_id: str) -> list[list]:
        """List the period, bucket and write ID of each directory a write created. ``*`` matches all writes."""
        paths = self._folder.matching(
            f"data/{_WRITE}={write_id}/{_PERIOD}=*/{_BUCKET}=*"
        )
        partition_values = (
            [segment.partition("=")[2] for segment in path.split("/")[-3:]]
            for path in paths
        )
        return [
            [period, int(bucket), folder_write_id]
            for folder_write_id, period, bucket in partition_values
        ]

    def _current(self) -> dict[str, Any]:
        """Return the latest manifest, which another ``Table`` instance may have published."""
        while self._folder.contains(
            next_version_file := _version_file(self._known["number"] + 1)
        ):
            self._known = json.loads(self._folder.read(next_version_file))
        return self._known

    def _publish(self, manifest: dict[str, Any]) -> None:
        self._folder.write_new(
            _version_file(manifest["number"]), json.dumps(manifest).encode()
        )
        self._known = manifest


def save_table(
    rows: DataFrame,
    root: str,
    name: str,
    key: tuple[str, ...],
    layout: BySeason | ByPeriod | None = None,
) -> DataFrame:
    """Create or overwrite a table with ``rows`` and return a DataFrame that reads it back."""
    table = Table.for_rows(rows, root, name, key, layout)
    table.overwrite(rows)
    return table.read()


def _replace_matching_rows(
    matches: DataFrame, rows: DataFrame, stored: DataFrame
) -> DataFrame:
    return rows.unionByName(stored.join(matches, matches.columns, "left_anti"))


def _matches_partitions(
    folder: list, partitions: Collection[_PartitionSelector]
) -> bool:
    period, bucket, _ = folder
    return any((p, b) in partitions for p in (period, None) for b in (bucket, None))


def _version_file(version: int) -> str:
    return f"{_VERSIONS_DIR}/{version:010d}.json"


def _serialize_spec(spec: TableSpec) -> dict[str, Any]:
    return {
        "columns": dict(spec.columns),
        "key": list(spec.key),
        "required": list(spec.required),
        "defaults": dict(spec.defaults),
        "by_season": isinstance(spec.layout, BySeason),
    }
