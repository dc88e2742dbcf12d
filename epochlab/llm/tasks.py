"""Executor-side Python helpers for size-limited batches, sorted groups and file access."""

from collections.abc import Callable, Iterable, Iterator
from itertools import groupby
from operator import itemgetter
from typing import Any, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from epochlab.operators.groups import repartition_for_parallelism
from epochlab.task_files import Folder

T = TypeVar("T")
Rows = TypeVar("Rows", pa.Array, pa.RecordBatch)

_SLICE_BYTES = 1 << 20
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def _split_recursively(batch: Rows, max_bytes: int) -> Iterator[Rows]:
    if len(batch) > 1 and batch.nbytes > max_bytes:
        yield from _split_recursively(batch[: len(batch) // 2], max_bytes)
        yield from _split_recursively(batch[len(batch) // 2 :], max_bytes)
    elif len(batch):
        yield batch


def slice_batch(batch: Rows, max_bytes: int = _SLICE_BYTES) -> Iterator[Rows]:
    """Split a batch into slices of at most ``max_bytes``; an oversized row gets its own slice.

    Worker processes are reused across tasks, so unused memory is released after every batch.
    """
    yield from _split_recursively(batch, max_bytes)
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def broadcast_cached(
    spark: SparkSession, build: Callable[[Any], T], data: Any
) -> Callable[[], T]:
    """Broadcast ``data`` and return a getter for ``build(data)``, cached per worker process."""
    broadcast = spark.sparkContext.broadcast({"data": data})

    def get_or_build() -> T:
        if "built" not in broadcast.value:
            broadcast.value["built"] = build(broadcast.value["data"])
        return broadcast.value["built"]

    return get_or_build


def _limit_arrow_batch_size() -> None:
    """Cap the batch size if unset; default batches of documents use hundreds of MB off-heap."""
    conf = SparkSession.active().conf
    if conf.get(_BATCH_SETTING, None) is None:
        conf.set(_BATCH_SETTING, "4m")


def map_column(
    column: Column,
    func_factory: Callable[[], Callable[[pa.Array], pa.Array]],
    result_type: str,
) -> Column:
    """Map small slices of a column with a function created once per task by ``func_factory``.

    Sets a low Arrow batch byte limit on the session if none is configured.
    """
    _limit_arrow_batch_size()

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        func = None
        for batch in batches:
            func = func or func_factory()
            yield from map(func, slice_batch(batch))

    # Mark the UDF nondeterministic so the optimizer doesn't rerun it for each filter on its result.
    return F.arrow_udf(apply, result_type).asNondeterministic()(column)


def _iter_key_runs(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[tuple[tuple, pa.RecordBatch]]:
    for batch in batches:
        fields = np.column_stack([field.to_numpy() for field in batch[key].flatten()])
        starts = [0, *np.flatnonzero((fields[1:] != fields[:-1]).any(axis=1)) + 1]
        for start, end in zip(starts, [*starts[1:], len(batch)]):
            yield tuple(fields[start]), batch.slice(start, end - start)


def map_groups(
    df: DataFrame,
    key: str,
    func: Callable[[pa.RecordBatch], Iterable[tuple]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each group and return its rows. ``key`` must name a struct of integers.

    Groups must be bounded in size. Many share one Arrow batch, so small ones add little overhead.
    """
    result_type = pa.struct(to_arrow_schema(StructType.fromDDL(schema)))

    def apply(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        output_rows = []
        for _, chunks in groupby(_iter_key_runs(batches, key), key=itemgetter(0)):
            output_rows.extend(func(pa.concat_batches([chunk for _, chunk in chunks])))
            if len(output_rows) >= 4096:
                yield pa.RecordBatch.from_struct_array(
                    pa.array(output_rows, result_type)
                )
                output_rows = []
        yield pa.RecordBatch.from_struct_array(pa.array(output_rows, result_type))

    return (
        repartition_for_parallelism(df, key)
        .sortWithinPartitions(key)
        .mapInArrow(apply, schema)
    )


def lengths_to_offsets(lengths: Iterable[int] | np.ndarray) -> np.ndarray:
    """Convert lengths to cumulative start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def flatten_binary(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and value offsets of a binary array that has no nulls."""
    list_array = pa.LargeListArray.from_arrays([0, len(values)], values)
    buffer = pc.binary_join(list_array, pa.scalar(b"", values.type))[0].as_buffer()
    return np.frombuffer(buffer, np.uint8), lengths_to_offsets(
        pc.binary_length(values).to_numpy()
    )


def open_folder(uri: str) -> fs.SubTreeFileSystem:
    """Return a filesystem rooted at a fully qualified URI."""
    folder = Folder(uri)
    return fs.SubTreeFileSystem(folder.root, folder.files)
