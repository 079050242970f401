"""Transactional Parquet tables that incremental and streaming jobs update one load at a time.

A load writes only new folders and then publishes one small commit file, which lists each table's
current folders and the loads applied so far. This makes commits atomic across tables and loads
idempotent: an interrupted load can be retried, and an already committed load is detected. Assumes
a single writer at a time.
"""

import copy
import json
from collections import deque
from collections.abc import Callable, Iterable, Sequence
from functools import partial
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from fairtouch.runtime import create_local_df, materialize, run_concurrently
from fairtouch.settings import KEY_BUCKETS, SMALL_FILE_BYTES
from fairtouch.sources.files import Folder

_COMMITS = "_commits"
_PART, _NULL_PART = "part", "None"
# Superseded files are retained for this many further loads, for readers of older snapshots.
_RETAINED_COMMITS = 10
# Compaction intervals, in loads. Small files appended during an interval are compacted at its end.
_MERGED_LOADS = (4096, 256, 16)

Aggregate = Callable[[str], Column]


def get_partition_values(df: DataFrame, part: Column) -> list:
    """Collect the distinct values of a low-cardinality partition column, such as day or bucket."""
    return [row[0] for row in df.select(part).distinct().collect()]


class Ledger:
    """A set of tables that share a root folder and commit log."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.folder = Folder(spark, root)
        self._superseded: deque[set[str]] = deque()

    def state(self) -> dict[str, Any]:
        """Return the state recorded in the latest commit file."""
        commits = self.folder.names(_COMMITS)
        if not commits:
            return {"loads": [], "tables": {}, "notes": {}}
        return json.loads(self.folder.read_text(f"{_COMMITS}/{commits[-1]}"))

    def read(self, table: str) -> DataFrame:
        """Read the committed rows of a table."""
        entry = self.state()["tables"].get(table)
        if entry is None:
            raise LookupError(f"no load has written {table} in {self.folder.uri}")
        return self.scan(entry["parts"], StructType.fromJson(entry["schema"]))

    def scan(self, folders: Iterable[str], schema: StructType) -> DataFrame:
        """Read the given Parquet folders, relative to the store's root."""
        paths = [self.folder.child(folder) for folder in folders]
        if not paths:
            return create_local_df(self.spark, [], schema)
        return self.spark.read.schema(schema).parquet(*paths)

    def unused_folders(self) -> list[str]:
        """List folders that no recent commit references. They can be deleted while no load runs.

        A job deletes only its own output, so folders from earlier runs need separate cleanup.
        """
        commits = self.folder.names(_COMMITS)[-_RETAINED_COMMITS - 1 :]
        states = [
            json.loads(self.folder.read_text(f"{_COMMITS}/{name}")) for name in commits
        ]
        tables = self.state()["tables"]
        existing = {
            f"{table}/{name}" for table in tables for name in self.folder.names(table)
        }
        return sorted(
            map(
                self.folder.child,
                existing.difference(*map(_referenced_folders, states)),
            )
        )

    def begin(self, load_id: str) -> "Load | None":
        """Start a load, or return None if ``load_id`` was already committed."""
        state = self.state()
        return None if load_id in state["loads"] else Load(self, load_id, state)

    def publish(self, previous_state: dict[str, Any], state: dict[str, Any]) -> None:
        """Commit ``state`` and delete this instance's superseded files that are past retention."""
        self.folder.publish_text(_commit_name(state), json.dumps(state))
        superseded_folders = _referenced_folders(previous_state) - _referenced_folders(
            state
        )
        self._superseded.append({_commit_name(previous_state), *superseded_folders})
        if len(self._superseded) > _RETAINED_COMMITS:
            for name in self._superseded.popleft():
                self.folder.discard(name)


class Load:
    """The staged changes of one load. Nothing is written before :meth:`commit`."""

    def __init__(self, store: Ledger, load_id: str, previous_state: dict[str, Any]):
        self._ledger = store
        self._previous = previous_state
        self._state = copy.deepcopy(previous_state)
        self._state["loads"].append(load_id)
        self._writes: list[Callable[[], None]] = []
        self.number: int = len(self._state["loads"])
        # Small JSON metadata committed with the tables, such as a watermark.
        self.notes: dict[str, Any] = self._state["notes"]

    def has(self, table: str) -> bool:
        """Return whether an earlier load wrote the table."""
        return bool(self._parts(table))

    def labels(self, table: str) -> set[str]:
        """Return a partitioned table's non-null partition values before this load, as strings."""
        return {folder.rpartition(f"/{_PART}=")[2] for folder in self._parts(table)} - {
            _NULL_PART
        }

    def bucket(self, *keys: str) -> Column:
        """Return a hash partition column for key lookups. The first load fixes the bucket count."""
        num_buckets = self.notes.setdefault(
            "buckets", KEY_BUCKETS.get(self._ledger.spark)
        )
        return pmod(xxhash64(*keys), num_buckets)

    def stored(
        self, table: str, like: DataFrame, parts: Iterable | None = None
    ) -> DataFrame:
        """Read the table's previous snapshot, optionally only ``parts``, with ``like``'s schema."""
        return self._ledger.scan(self._parts(table, parts), like.schema)

    def append(self, table: str, df: DataFrame, part: Column | None = None) -> None:
        """Stage an append, optionally partitioned by ``part`` so later loads can prune partitions.

        Loads periodically compact the small files of recent loads, which keeps the file count low
        for a stream of micro-batches. Compaction rewrites each row at most three times.
        """
        self._writes.append(partial(self._append, table, df, part))

    def replace(self, table: str, df: DataFrame) -> None:
        """Stage a full overwrite of a table."""
        self._writes.append(partial(self._write, table, df, []))

    def add(
        self,
        table: str,
        df: DataFrame,
        keys: Sequence[str],
        part: Column,
        **aggregates: Aggregate,
    ) -> None:
        """Stage an upsert of ``df`` on ``keys``, summing the values of matching rows.

        ``aggregates`` overrides the sum per column. ``part`` is a coarse partition column derived
        from the keys, such as a month. Only partitions present in ``df`` are read and rewritten.
        """
        self._writes.append(partial(self._add, table, df, keys, part, aggregates))

    def commit(self) -> None:
        """Run all staged writes concurrently, then publish them atomically."""
        run_concurrently(self._ledger.spark, self._writes)
        self._ledger.publish(self._previous, self._state)

    def _parts(self, table: str, partition_values: Iterable | None = None) -> list[str]:
        folders = self._previous["tables"].get(table, {}).get("parts", [])
        if partition_values is None:
            return folders
        partition_names = {f"{_PART}={value}" for value in partition_values}
        return [
            folder for folder in folders if folder.rpartition("/")[2] in partition_names
        ]

    def _write(
        self, table: str, df: DataFrame, retained: list[str], part: Column | None = None
    ) -> None:
        root = self._ledger.folder
        folder = root.new_child(f"{table}/{self.number:06d}")
        if part is None:
            df.write.parquet(root.child(folder))
            written = [folder]
        else:
            output_df = df.withColumn(
                _PART, coalesce(part.cast("string"), lit(_NULL_PART))
            )
            output_df.hint("rebalance", _PART).write.parquet(
                root.child(folder), partitionBy=_PART
            )
            written = [
                f"{folder}/{name}"
                for name in root.names(folder)
                if name.startswith(_PART)
            ]
        self._state["tables"][table] = {
            "schema": df.schema.jsonValue(),
            "parts": retained + written,
        }

    def _append(self, table: str, df: DataFrame, part: Column | None) -> None:
        compaction_interval = next(
            (n for n in _MERGED_LOADS if self.number % n == 0), 1
        )
        size_threshold = SMALL_FILE_BYTES.get(self._ledger.spark)
        parts = self._parts(table)
        to_compact = {
            folder
            for folder in set(map(_parse_load_folder, parts))
            if _parse_load_number(folder) > self.number - compaction_interval
            and self._ledger.folder.mean_file_bytes(folder) < size_threshold
        }
        if to_compact:
            source_folders = [
                name for name in parts if _parse_load_folder(name) in to_compact
            ]
            df = df.union(self._ledger.scan(source_folders, df.schema))
            df = df.hint("rebalance") if part is None else df
        self._write(
            table,
            df,
            [name for name in parts if _parse_load_folder(name) not in to_compact],
            part,
        )

    def _add(
        self,
        table: str,
        df: DataFrame,
        keys: Sequence[str],
        part: Column,
        aggregates: dict[str, Aggregate],
    ) -> None:
        affected_partitions = []
        if self.has(table):
            df = materialize(df)
            affected_partitions = self._parts(
                table, get_partition_values(df, part.cast("string"))
            )
        existing_df = self._ledger.scan(affected_partitions, df.schema)
        value_columns = [name for name in df.columns if name not in keys]
        merged_df = (
            existing_df.unionByName(df)
            .groupBy(*keys)
            .agg(
                *(
                    aggregates.get(name, F.sum)(name).alias(name)
                    for name in value_columns
                )
            )
        )
        self._write(
            table,
            merged_df,
            sorted({*self._parts(table)} - {*affected_partitions}),
            part,
        )


def _commit_name(state: dict[str, Any]) -> str:
    return f"{_COMMITS}/{len(state['loads']):010d}.json"


def _referenced_folders(state: dict[str, Any]) -> set[str]:
    return {
        _parse_load_folder(part)
        for entry in state["tables"].values()
        for part in entry["parts"]
    }


def _parse_load_folder(part: str) -> str:
    return part.partition(f"/{_PART}=")[0]


def _parse_load_number(folder: str) -> int:
    return int(folder.rpartition("/")[2].partition("-")[0])
