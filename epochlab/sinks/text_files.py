"""Write text files with exact names, which Spark's built-in writers do not support.

Output goes to a hidden staging file that is renamed only once complete, so tasks and jobs are safe
to retry. A failed task may leave an orphaned staging file.
"""

import sys
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epochlab import storage
from epochlab.operators.groups import repartition_for_parallelism
from epochlab.task_files import Folder, escape_name

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_COPY_BUFFER_BYTES = 8 << 20


def _iter_file_chunks(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[str, pa.Buffer]]:
    """Yield the name and concatenated text of each run of consecutive rows with the same name."""
    for batch in batches:
        runs = pc.run_end_encode(batch["name"])
        lines_by_run = pa.ListArray.from_arrays(
            [0, *runs.run_ends.to_pylist()], batch["text"]
        )
        texts = pc.binary_join(lines_by_run, pa.scalar("", batch["text"].type))
        for name, text in zip(runs.values.to_pylist(), texts):
            yield name, text.as_buffer()


def _should_write(folder: Folder, name: str, replace: bool) -> bool:
    return replace or not folder.size(f"/{escape_name(name)}")


def _write_sorted_partition(
    uri: str, header: bytes, replace: bool, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Publish this partition's files, except the first and last, which may span partitions.

    Those are yielded as staged parts to be merged later.
    """
    folder, parts = Folder(uri), []
    for name, chunks in groupby(_iter_file_chunks(batches), key=itemgetter(0)):
        if len(parts) == 2:
            complete_file = parts.pop()
            folder.publish(complete_file["draft"], [complete_file["name"]])
        if _should_write(folder, name, replace):
            staging_file = folder.write_draft(
                chain([header], map(itemgetter(1), chunks))
            )
            parts.append(
                {
                    "name": name,
                    "task": TaskContext.get().partitionId(),
                    "draft": staging_file,
                }
            )
    if parts:
        yield pa.RecordBatch.from_pylist(parts)


def _iter_staged_file_bodies(
    folder: Folder, staging_files: list[str], header: bytes
) -> Iterator[bytes]:
    for staging_file in staging_files:
        with folder.open(staging_file) as stream:
            stream.seek(len(header))
            yield from iter(partial(stream.read, _COPY_BUFFER_BYTES), b"")


def _merge_staged_parts(
    uri: str, header: bytes, replace: bool, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Concatenate each file's staged parts and publish the result.

    Parts are deleted only after publishing, so a missing part means the file is already published.
    """
    folder = Folder(uri)
    for name, staging_files in (
        row.values() for batch in batches for row in batch.to_pylist()
    ):
        if _should_write(folder, name, replace) and None not in map(
            folder.size, staging_files
        ):
            chunks = chain(
                [header], _iter_staged_file_bodies(folder, staging_files, header)
            )
            folder.publish(
                folder.write_draft(chunks) if staging_files[1:] else staging_files[0],
                [name],
            )
        for staging_file in staging_files:
            folder.discard(staging_file)
    return iter(())


def _force_execution(df: DataFrame) -> None:
    df.write.format("noop").mode("append").save()


def _prepare_output_uri(df: DataFrame, root: str) -> str:
    storage.make_folder(df.sparkSession, root)
    return storage.qualified_uri(df.sparkSession, root)


def write_sorted_lines(
    lines: DataFrame, root: str, header: str = "", replace: bool = False
) -> None:
    """Write each row's ``text`` to the file ``name`` in ``root``, after the header.

    A file's rows must be contiguous, but may cross partition boundaries. A large file can therefore
    be written in parts by many tasks, with only the final byte concatenation done by a single task.
    Existing non-empty files are skipped unless ``replace`` is set.
    """
    uri = _prepare_output_uri(lines, root)
    write_partition = partial(_write_sorted_partition, uri, header.encode(), replace)
    parts = lines.select("name", "text").mapInArrow(
        write_partition, "name string, task long, draft string"
    )
    staging_files = F.sort_array(F.collect_list(F.struct("task", "draft")))["draft"]
    files = (
        repartition_for_parallelism(parts, "name")
        .groupBy("name")
        .agg(staging_files.alias("drafts"))
    )
    _force_execution(
        files.mapInArrow(
            partial(_merge_staged_parts, uri, header.encode(), replace), "name string"
        )
    )


def _write_whole_files(
    uri: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    folder = Folder(uri)
    for file in (file for batch in batches for file in batch.to_pylist()):
        segments = file["path"].removeprefix("/").split("/")
        folder.publish(
            folder.write_draft([file["text"].encode()]), segments, file["modified_us"]
        )
    return iter(())


def write_file_tree(files: DataFrame, root: str) -> None:
    """Write each row's ``text`` to its ``path`` under ``root``, with mtime ``modified_at``."""
    rows = files.selectExpr(
        "path", "coalesce(text, '') AS text", "unix_micros(modified_at) AS modified_us"
    )
    _force_execution(
        rows.mapInArrow(
            partial(_write_whole_files, _prepare_output_uri(files, root)), "name string"
        )
    )
