"""Write frame-level Parquet tables directly from spans.

Spark's writer is row-based, so it copies, hashes and compares a span's strings once per frame.
Arrow's writer is columnar, so with dictionary encoding each frame only references those strings.
"""

import sys
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from epochlab import storage
from epochlab.operators.spans import (
    split_spans_by_cell,
    span_row_count,
    explode_to_frames,
)
from epochlab.task_files import Folder

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Number of spans a task expands at a time. Each span covers at most one 64-frame cell.
_SPANS_PER_ROW_GROUP = 2000


def _expand_span_batch(spans: pa.RecordBatch, texts: list[str]) -> pa.RecordBatch:
    lengths = spans["_length"].to_numpy()
    span_idx = np.repeat(np.arange(len(spans)), lengths)
    offsets = np.arange(len(span_idx)) - (lengths.cumsum() - lengths)[span_idx]
    columns = {name: spans[name].dictionary_encode().take(span_idx) for name in texts}
    return pa.record_batch(
        {**columns, "frame": pc.add(spans["first_frame"].take(span_idx), offsets)}
    )


def _write_staging_file(
    uri: str, texts: list[str], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    row_groups = (
        _expand_span_batch(batch.slice(start, _SPANS_PER_ROW_GROUP), texts)
        for batch in batches
        for start in range(0, len(batch), _SPANS_PER_ROW_GROUP)
    )
    if (first_group := next(row_groups, None)) is None:
        return
    folder = Folder(uri)
    staging_file = folder.write_draft([])
    with pq.ParquetWriter(
        folder.root + staging_file,
        first_group.schema,
        filesystem=folder.files,
        use_dictionary=texts,
        column_encoding={"frame": "DELTA_BINARY_PACKED"},
        store_schema=False,
    ) as writer:
        for row_group in chain([first_group], row_groups):
            writer.write_batch(row_group)
    yield pa.record_batch({"draft": [staging_file]})


def write_frame_table(spans: DataFrame, path: str) -> None:
    """Write the equivalent of ``explode_to_frames(spans)`` to a table that must not exist yet.

    All non-span columns must be strings. Each task writes a hidden staging file. These are
    committed as part files only after all tasks succeed, so task retries do not duplicate rows.
    """
    spark = spans.sparkSession
    frames = explode_to_frames(spans)
    if storage.exists(spark, path):
        raise FileExistsError(path)
    storage.make_folder(spark, path)
    uri = storage.qualified_uri(spark, path)
    string_cols = frames.drop("frame").columns
    cell_spans = split_spans_by_cell(spans).select(
        *string_cols, "first_frame", span_row_count().alias("_length")
    )
    staging_files = cell_spans.mapInArrow(
        partial(_write_staging_file, uri, string_cols), "draft string"
    ).collect()
    folder = Folder(uri)
    for part_number, (staging_file,) in enumerate(staging_files):
        folder.publish(staging_file, [f"part-{part_number:05d}.parquet"])
    # An empty append marks the table as complete and gives it a schema even if it has no rows.
    frames.limit(0).write.mode("append").parquet(path)
