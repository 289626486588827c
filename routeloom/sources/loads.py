"""Parquet tables with exactly-once writes.

A *load* is one unit of writing, such as a micro-batch or an import. Its ID sorts after those of
earlier loads. Each load is written to a staging directory and then renamed to ``load=<load_id>``,
which makes the write atomic and idempotent. Files are never overwritten or deleted. Like a
streaming checkpoint, this requires a single writer and atomic directory renames.
"""

import json
import uuid
from bisect import bisect_left, bisect_right, insort
from collections.abc import Callable, Sequence
from functools import partial, reduce
from itertools import chain
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from routeloom.operators.latest import latest_per_key
from routeloom.runtime import estimate_size_bytes, run_concurrently
from routeloom.schemas import TEXT, build_schema
from routeloom.sources.buckets import read_bucketed, require_catalog, write_bucketed
from routeloom.sources.folders import Folder
from routeloom.sources.tables import empty_table

_LOAD_PREFIX = "load="
_BASE_FILE = "_base.json"
# Merged updates have IDs of the form ``<last load>~<first load>``.
_SOURCE_SEPARATOR = "~"


class Sink(Protocol):
    """A destination for loads. The same load may be redelivered after a failure."""

    def write(self, load_id: str, df: DataFrame) -> None:
        """Store or publish ``df``."""


class LoadTable:
    """An append-only table. Other tools can read it as Parquet partitioned by ``load``."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType) -> None:
        self.spark = spark
        self.path = path
        self.schema = schema
        self._folder = Folder(spark, path)
        self._known: list[str] | None = None

    def loads(self) -> list[str]:
        """List the IDs of the committed loads, oldest first."""
        self.forget_loads()
        return list(self.known_loads())

    def known_loads(self) -> Sequence[str]:
        """Return the cached load IDs, which only stay current for the table's single writer."""
        if self._known is None:
            names = self._folder.names()
            self._known = [
                name.removeprefix(_LOAD_PREFIX)
                for name in names
                if name.startswith(_LOAD_PREFIX)
            ]
        return self._known

    def forget_loads(self) -> None:
        """Invalidate the cached load IDs, since another writer may have added loads."""
        self._known = None

    def has(self, load_id: str) -> bool:
        """Return whether ``load_id`` is committed."""
        return self._folder.holds(_LOAD_PREFIX + load_id)

    def stage(self, load_id: str, df: DataFrame) -> Callable[[], None]:
        """Write a load to a staging directory and return a callback that commits it."""
        if self.has(load_id):
            return lambda: None
        staging_name = f"_staging-{uuid.uuid4().hex}"
        self._save(df.select(*self.schema.names), f"{self.path}/{staging_name}")
        return partial(self._reveal, staging_name, load_id)

    def link(self, load_id: str, location: str) -> None:
        """Register the Parquet table at ``location`` as the first load, without copying it.

        The linked table is never written to and must not change. Missing columns are read as null.
        """
        if not self.has(load_id):
            if not self._folder.holds(_BASE_FILE):
                base_paths = {load_id: Folder(self.spark, location).uri()}
                self._folder.write_text(_BASE_FILE, json.dumps(base_paths))
            staging_name = f"_staging-{uuid.uuid4().hex}"
            self._folder.mark(f"{staging_name}/_linked")
            self._reveal(staging_name, load_id)

    def write(self, load_id: str, df: DataFrame) -> None:
        """Append ``df``, unless ``load_id`` is already committed."""
        self.stage(load_id, df)()

    def read(self, load_ids: Sequence[str] | None = None) -> DataFrame:
        """Read the given loads, or all loads by default."""
        return self.read_labelled(self.loads() if load_ids is None else load_ids).drop(
            "load"
        )

    def read_labelled(self, load_ids: Sequence[str]) -> DataFrame:
        """Read the given loads, with each row's load ID in the ``load`` column."""
        schema = build_schema(self.schema, load=TEXT)
        base_paths = self._base()
        reader = self.spark.read.schema(self.schema)
        linked_ids = base_paths.keys() & load_ids
        dfs = [
            reader.parquet(base_paths[load_id]).withColumn("load", F.lit(load_id))
            for load_id in linked_ids
        ]
        if paths := [
            f"{self.path}/{_LOAD_PREFIX}{load_id}"
            for load_id in load_ids
            if load_id not in base_paths
        ]:
            dfs.append(
                reader.schema(schema).option("basePath", self.path).parquet(*paths)
            )
        return reduce(DataFrame.union, dfs) if dfs else empty_table(self.spark, schema)

    def _base(self) -> dict[str, str]:
        """Return ``{load_id: location}`` for the linked load, or an empty dict if there is none."""
        return json.loads(self._folder.read_text(_BASE_FILE) or "{}")

    def _reveal(self, staging_name: str, load_id: str) -> None:
        self._folder.rename(staging_name, _LOAD_PREFIX + load_id)
        if self._known is not None and load_id not in self._known[-1:]:
            insort(self._known, load_id)

    def _save(self, df: DataFrame, path: str) -> None:
        df.write.parquet(path)


class SnapshotTable(LoadTable):
    """A table in which each load is a full snapshot. Large snapshots are bucketed by key."""

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType, keys: Sequence[str]
    ) -> None:
        super().__init__(spark, path, schema)
        self.keys = keys

    def open(self, load_id: str) -> DataFrame:
        """Read one snapshot, preserving its bucketing for joins."""
        location = self._base().get(load_id, f"{self.path}/{_LOAD_PREFIX}{load_id}")
        return read_bucketed(self.spark, location, self.schema, self.keys)

    def _save(self, df: DataFrame, path: str) -> None:
        write_bucketed(df, path, self.keys)


class KeyedTable:
    """A merge-on-read table with one row per non-null key, stored as a snapshot plus updates.

    A load writes only the changed rows and looks up its keys with a bucketed join, so a batch
    neither rewrites nor shuffles a large table. Compaction cost scales with the volume of changes:
    updates are merged once ``max_updates`` loads have accumulated, and the snapshot is rewritten
    only when the combined updates reach ``rewrite_share`` of its size.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        keys: Sequence[str],
        max_updates: int = 32,
        rewrite_share: float = 0.25,
    ) -> None:
        self.snapshots = SnapshotTable(spark, f"{path}/snapshots", schema, keys)
        self.merged = LoadTable(spark, f"{path}/merged", schema)
        self.updates = LoadTable(spark, f"{path}/updates", schema)
        self.keys = list(keys)
        self.max_updates = max_updates
        self.rewrite_share = rewrite_share

    def begin_writing(self) -> None:
        """Check catalog support for bucketing and clear caches to see a previous writer's loads."""
        require_catalog(self.snapshots.spark, f"{self.snapshots.path}/_probe")
        self._forget_loads()

    def has(self, load_id: str) -> bool:
        """Return whether ``load_id`` is committed."""
        return self.updates.has(load_id) or self.snapshots.has(load_id)

    def write(self, load_id: str, df: DataFrame) -> None:
        """Upsert ``df``, which must have unique keys, unless ``load_id`` is already committed."""
        self.updates.write(load_id, df)
        self.compact_if_due()

    def compact_if_due(self) -> None:
        """Compact updates into a merged run or a new snapshot once ``max_updates`` is reached."""
        snapshot_id, run_ids, update_ids = self._parts(before=None)
        if len(update_ids) < self.max_updates:
            return
        run_sizes = [
            estimate_size_bytes(self.merged.read([run_id])) for run_id in run_ids
        ]
        merge_size = estimate_size_bytes(self.updates.read(update_ids))
        if sum(run_sizes) + merge_size >= self.rewrite_share * estimate_size_bytes(
            self._open(snapshot_id)
        ):
            self.snapshots.write(update_ids[-1], self._read(before=None))
            return
        # Size-tiered compaction: merging only similar-sized runs rewrites a row ~log(loads) times.
        while run_sizes and run_sizes[-1] <= 2 * merge_size:
            merge_size += run_sizes.pop()
        runs_to_merge = run_ids[len(run_sizes) :]
        first_id = (
            runs_to_merge[0].partition(_SOURCE_SEPARATOR)[2]
            if runs_to_merge
            else update_ids[0]
        )
        merged_df = latest_per_key(
            self._newer(runs_to_merge, update_ids), self.keys, "load"
        )
        self.merged.write(f"{update_ids[-1]}{_SOURCE_SEPARATOR}{first_id}", merged_df)

    def superseded_folders(self) -> list[str]:
        """Return the paths of snapshots and merged updates that the table no longer needs.

        A retention job may delete them once all readers and mirrors have reached the last load.
        """
        self._forget_loads()
        last_id = max(
            chain(self.updates.known_loads(), self.snapshots.known_loads()), default=""
        )
        # Retain the previous table state too, since a retry of the last load reads it.
        states = self._parts(before=last_id), self._parts(before=None)
        retained_ids = {
            load_id
            for snapshot_id, run_ids, _ in states
            for load_id in (snapshot_id, *run_ids)
        }
        return [
            f"{table.path}/{_LOAD_PREFIX}{load_id}"
            for table in (self.snapshots, self.merged)
            for load_id in table.known_loads()
            if load_id not in retained_ids
        ]

    def read(self, before: str | None = None) -> DataFrame:
        """Read the current table, or its state just ``before`` the given load."""
        self._forget_loads()
        return self._read(before)

    def written_by(self, load_id: str) -> DataFrame:
        """Return the updates written by ``load_id``, or its snapshot if it rewrote the table."""
        return (self.updates if self.updates.has(load_id) else self.snapshots).read(
            [load_id]
        )

    def lookup(self, lookup_df: DataFrame, before: str) -> DataFrame:
        """Return the rows for the keys in ``lookup_df`` as of just ``before`` the given load.

        Uses cached load IDs, so it is intended only for the table's writer.
        """
        snapshot_id, run_ids, update_ids = self._parts(before)
        keys_df = lookup_df.select(*self.keys).distinct()
        matched_df = self._open(snapshot_id).join(keys_df, self.keys, "left_semi")
        if not run_ids and not update_ids:
            return matched_df
        updates_df = self._newer(run_ids, update_ids).join(
            keys_df, self.keys, "left_semi"
        )
        return self.overlay(
            matched_df, latest_per_key(updates_df, self.keys, "load").drop("load")
        )

    def overlay(self, base_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        """Return the result of upserting ``updates_df`` into ``base_df`` by key."""
        unchanged_df = base_df.join(updates_df, self.keys, "left_anti")
        return unchanged_df.unionByName(updates_df).select(*self.updates.schema.names)

    def _read(self, before: str | None) -> DataFrame:
        snapshot_id, run_ids, update_ids = self._parts(before)
        if not run_ids and not update_ids:
            return self._open(snapshot_id)
        updates_df = self._newer(run_ids, update_ids)
        if len(run_ids) + len(update_ids) > 1:
            updates_df = latest_per_key(updates_df, self.keys, "load")
        return self.overlay(self._open(snapshot_id), updates_df.drop("load"))

    def _open(self, snapshot_id: str | None) -> DataFrame:
        if snapshot_id is not None and self.snapshots.has(snapshot_id):
            return self.snapshots.open(snapshot_id)
        return self.updates.read([] if snapshot_id is None else [snapshot_id])

    def _newer(self, run_ids: Sequence[str], update_ids: Sequence[str]) -> DataFrame:
        unmerged_df = self.updates.read_labelled(update_ids)
        return (
            self.merged.read_labelled(run_ids).union(unmerged_df)
            if run_ids
            else unmerged_df
        )

    def _parts(self, before: str | None) -> tuple[str | None, list[str], Sequence[str]]:
        """Return the IDs of the latest snapshot and the merged runs and unmerged updates after it.

        If no snapshot exists yet, the first update serves as the snapshot.
        """

        def count_before(table: LoadTable, upper_bound: str | None) -> int:
            load_ids = table.known_loads()
            return (
                len(load_ids)
                if upper_bound is None
                else bisect_left(load_ids, upper_bound)
            )

        update_ids = self.updates.known_loads()
        num_updates = count_before(self.updates, before)
        if num_snapshots := count_before(self.snapshots, before):
            snapshot_id = self.snapshots.known_loads()[num_snapshots - 1]
        elif num_updates:
            snapshot_id = update_ids[0]
        else:
            return None, [], []
        run_ids, upper_bound, last_compacted_id = [], before, snapshot_id
        while num_runs := count_before(self.merged, upper_bound):
            run_id = self.merged.known_loads()[num_runs - 1]
            last_id, _, upper_bound = run_id.partition(_SOURCE_SEPARATOR)
            if last_id <= snapshot_id:
                break
            run_ids = [run_id, *run_ids]
            last_compacted_id = max(last_compacted_id, last_id)
        return (
            snapshot_id,
            run_ids,
            update_ids[bisect_right(update_ids, last_compacted_id) : num_updates],
        )

    def _forget_loads(self) -> None:
        for table in (self.snapshots, self.merged, self.updates):
            table.forget_loads()


def compute_load_name(prefix: str, df: DataFrame) -> str:
    """Derive a load name from a content hash of ``df``, to distinguish retries from new input.

    Rows are hashed as JSON to capture which columns are null. The hashes are summed so that
    duplicate rows affect the result.
    """
    row_hash = F.xxhash64(F.to_json(F.struct("*")), "*").cast("decimal(38,0)")
    row_count, digest = df.agg(F.count("*"), F.sum(row_hash)).first()
    return f"{prefix}-{row_count}-{int(digest or 0) % 2**64:x}"


def write_in_order(load_id: str, *outputs: tuple[LoadTable, DataFrame]) -> None:
    """Stage one load in several tables concurrently, then commit them in the given order."""
    spark = outputs[0][0].spark
    staging_tasks = (partial(table.stage, load_id, df) for table, df in outputs)
    for commit in run_concurrently(spark, *staging_tasks):
        commit()
