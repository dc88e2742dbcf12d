"""Parquet sinks: write-once tables, append-only tables and tables merged by key.

A mutable table is a list of part folders, and each batch writes a new one. Each table supports one
writer at a time. Updates are atomic, so concurrent readers never see a partial update.
"""

from collections.abc import Callable, Iterable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from epochlab import storage
from epochlab.concurrency import run_together
from epochlab.operators.groups import skew_safe_join

# Minimum number of recent parts to compact. They are compacted once the newer ones together are
# at least as large as the oldest.
_PARTS_PER_COMPACTION = 8


def write_table(rows: DataFrame, path: str) -> DataFrame:
    """Write a table that must not exist yet, and return a DataFrame that reads it."""
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def write_table_with_count(
    rows: DataFrame, path: str, weight: Column | int = 1
) -> DataFrame:
    """Run ``write_table`` and store the ``weight``-weighted row count for ``read_stored_count``."""
    observation = Observation()
    table = write_table(
        rows.observe(observation, F.sum(F.lit(weight)).alias("rows")), path
    )
    storage.Journal(rows.sparkSession, path).put(
        "_count", {"rows": observation.get["rows"] or 0}
    )
    return table


def read_stored_count(spark: SparkSession, path: str) -> int:
    """Return the count stored by ``write_table_with_count`` without scanning the table."""
    return storage.Journal(spark, path).get("_count")["rows"]


def write_tables(folder: str, **tables: DataFrame) -> list[DataFrame]:
    """Run ``write_table`` concurrently for each table, using its keyword as the subfolder name."""
    spark = next(iter(tables.values())).sparkSession
    writes = (
        partial(write_table, df, f"{folder}/{name}") for name, df in tables.items()
    )
    return run_together(spark, *writes)


def _format_record_name(version: int) -> str:
    return f"{version:010d}"


def _to_struct_type(schema: StructType | str) -> StructType:
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def _find_compaction_start(sizes: Sequence[int]) -> int:
    """Return the index of the first part to compact, or ``len(sizes)`` if there is none.

    To limit write amplification, compaction starts only at a part that can double in size.
    """
    candidates = range(len(sizes) - _PARTS_PER_COMPACTION + 1)
    return next((i for i in candidates if sizes[i] <= sum(sizes[i + 1 :])), len(sizes))


class _JournaledTable:
    """A table that writes parts to new folders and commits with a journal record of live parts."""

    def __init__(self, spark: SparkSession, folder: str, schema: StructType | str):
        self._spark = spark
        self._folder = folder
        self._schema = _to_struct_type(schema)
        self._journal = storage.Journal(spark, f"{folder}/_versions")
        self._written: set[str] = set()
        versions = self._journal.names()
        initial_state = {"version": 0, "batch_id": -1, "parts": []}
        self._known = self._journal.get(versions[-1]) if versions else initial_state

    def exists(self) -> bool:
        return self._state()["version"] > 0

    def superseded_folders(self) -> list[str]:
        """List unreferenced data folders. They can be deleted while no job is using the table."""
        live_parts = {part["name"] for part in self._state()["parts"]}
        names = storage.list_names(self._spark, self._folder)
        return [
            f"{self._folder}/{n}"
            for n in names
            if n.startswith("data") and n not in live_parts
        ]

    def clear_superseded(self) -> None:
        """Delete superseded folders written by this instance. DataFrames using them then fail."""
        live_parts = {part["name"] for part in self._state()["parts"]}
        for name in self._written - live_parts:
            storage.remove_run_folder(self._spark, f"{self._folder}/{name}")
        self._written &= live_parts

    def _fold(self, rows: DataFrame) -> DataFrame:
        """Merge rows from multiple parts. The default returns them unchanged."""
        return rows

    def _state(self) -> dict:
        """Return the latest commit without listing the journal, which grows with every batch."""
        while next_state := self._journal.get(
            _format_record_name(self._known["version"] + 1)
        ):
            self._known = next_state
        return self._known

    def _scan(self, parts: Iterable[dict] | None = None) -> DataFrame:
        parts = self._state()["parts"] if parts is None else parts
        if paths := [f"{self._folder}/{part['name']}" for part in parts]:
            return self._spark.read.schema(self._schema).parquet(*paths)
        null_cols = [
            F.lit(None).cast(field.dataType).alias(field.name) for field in self._schema
        ]
        return self._spark.range(1).select(null_cols).limit(0)

    def _write(self, rows: DataFrame) -> dict:
        name = storage.unique_name("data")
        self._written.add(name)
        rows.select(*self._schema.names).write.parquet(f"{self._folder}/{name}")
        return {
            "name": name,
            "bytes": storage.size_in_bytes(self._spark, f"{self._folder}/{name}"),
        }

    def _commit(self, state: dict, parts: list[dict]) -> None:
        version = state["version"] + 1
        self._journal.put(
            _format_record_name(version), {**state, "version": version, "parts": parts}
        )

    def _add(self, rows: DataFrame, batch_id: int | None = None) -> None:
        state = self._state()
        if batch_id is not None:
            if batch_id <= state["batch_id"]:
                return
            state = {**state, "batch_id": batch_id}
        parts = [*state["parts"], self._write(rows)]
        start = _find_compaction_start([part["bytes"] for part in parts])
        if parts[start:]:
            parts[start:] = [self._write(self._fold(self._scan(parts[start:])))]
        self._commit(state, parts)


class AppendOnlyTable(_JournaledTable):
    """An append-only table. With increasing batch IDs, replayed batches are skipped."""

    def append(self, rows: DataFrame, batch_id: int | None = None) -> None:
        self._add(rows, batch_id)

    def append_unless_empty(self, rows: DataFrame) -> None:
        """Append ``rows`` as the next batch, or leave the table unchanged if there are none."""
        rows = storage.materialize(rows)
        if not rows.isEmpty():
            self.append(rows)

    def read(self) -> DataFrame:
        return self._scan()


class KeyedTable(_JournaledTable):
    """A merge-on-read table with one row per key, stored as per-batch changes.

    ``combine`` reduces each key's rows to one, and must be associative and commutative.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType | str,
        combine: Callable[[DataFrame], DataFrame],
    ):
        super().__init__(spark, folder, schema)
        self._fold = combine

    def read(self, keys: DataFrame | None = None) -> DataFrame:
        """Read the table, optionally filtering to ``keys`` first to avoid merging other rows."""
        parts = self._state()["parts"]
        rows = self._scan(parts)
        if keys is not None:
            rows = skew_safe_join(rows, keys.distinct(), keys.columns, "left_semi")
        return self._fold(rows).select(*self._schema.names) if parts[1:] else rows

    def merge(self, changes: DataFrame, batch_id: int | None = None) -> None:
        """Upsert ``changes`` into the table.

        With an increasing ``batch_id``, replays are skipped, so ``combine`` may be additive.
        """
        self._add(self._fold(changes), batch_id)

    def merge_after(
        self, pre_commit: Callable[[DataFrame], None], changes: DataFrame, batch_id: int
    ) -> None:
        """Upsert ``changes``, which must have one row per key, after running ``pre_commit``.

        The changes are computed once: ``pre_commit`` receives a scan of the uncommitted part while
        the table is still at its previous version. The part is committed only if the callback
        succeeds. A replayed batch skips both the callback and the merge.
        """
        state = self._state()
        if batch_id <= state["batch_id"]:
            return
        parts = [*state["parts"], self._write(changes)]
        pre_commit(self._scan(parts[-1:]))
        start = _find_compaction_start([part["bytes"] for part in parts])
        if parts[start:]:
            parts[start:] = [self._write(self._fold(self._scan(parts[start:])))]
        self._commit({**state, "batch_id": batch_id}, parts)

    def replace_all(self, rows: DataFrame) -> None:
        self._commit(self._state(), [self._write(rows)])


class GroupedTable(_JournaledTable):
    """A table with multiple rows per key, which are replaced as a group.

    Rows are tagged with the table version at write time. A replacement also writes a tombstone
    marker per key, and reads keep only rows at least as new as their key's latest marker.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType | str,
        keys: Sequence[str],
    ):
        metadata_fields = StructType.fromDDL("_version int, _marker boolean")
        super().__init__(
            spark, folder, StructType([*_to_struct_type(schema), *metadata_fields])
        )
        self._keys = list(keys)

    def read(self) -> DataFrame:
        return (
            self._fold(self._scan()).filter("NOT _marker").drop("_version", "_marker")
        )

    def group_sizes(self, count_col: str) -> DataFrame:
        """Count current rows per key, pre-aggregating by version to avoid shuffling the rows."""
        by_version = self._scan().groupBy(*self._keys, "_version", "_marker")
        counts = self._fold(by_version.agg(F.count("*").alias("_rows"))).filter(
            "NOT _marker"
        )
        return counts.groupBy(self._keys).agg(F.sum("_rows").alias(count_col))

    def replaced_keys(self) -> DataFrame:
        return self._scan().filter("_marker").select(self._keys).distinct()

    def replace(self, keys: DataFrame, rows: DataFrame) -> None:
        """Replace all stored rows matching ``keys`` with ``rows``."""
        markers = keys.select(self._keys).distinct().withColumn("_marker", F.lit(True))
        changes = rows.withColumn("_marker", F.lit(False)).unionByName(markers, True)
        self._add(changes.withColumn("_version", F.lit(self._state()["version"])))

    def _fold(self, rows: DataFrame) -> DataFrame:
        """Drop superseded rows. The hash join holds one marker per key and avoids a sort."""
        latest = (
            rows.filter("_marker")
            .groupBy(self._keys)
            .agg(F.max("_version").alias("_latest"))
        )
        joined = skew_safe_join(rows, latest.hint("shuffle_hash"), self._keys, "inner")
        return joined.filter("_version >= _latest").drop("_latest")
