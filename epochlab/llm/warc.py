"""Write pages as WARC transactions and group WARC records into captures.

The request, response and metadata records of a capture may appear in any order and in different
files. They are linked only by their ``WARC-Concurrent-To`` identifiers.
"""

import io
import uuid
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone
from functools import partial
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from epochlab import storage
from epochlab.llm import warc_records
from epochlab.llm.components import find_roots
from epochlab.llm.corpus import text_bytes
from epochlab.llm.exact_dedup import mark_duplicates
from epochlab.llm.tasks import open_folder, slice_batch
from epochlab.llm.warc_records import RECORD_ARROW_TYPE, base32, gzip_record
from epochlab.operators.groups import (
    first_per_group,
    skew_safe_join,
    repartition_for_parallelism,
    with_group_aggregates,
)
from epochlab.sinks.tables import write_table

ARCHIVE_BYTES = 1 << 28
RECORDS_PER_ROW = 1000

_BATCH_BYTES = 4 << 20
_NO_URL = "about:blank"
_URL_SAFE_CHARS = "!#$%&'()*+,/:;=?@[]"
# Standard WARC profile for a revisit record whose payload is already archived.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _record_id(digest: bytes | None = None) -> str:
    """Generate a record ID. Response IDs use the payload digest, so revisits need no lookup."""
    return (
        f"<{(uuid.UUID(bytes=digest[:16], version=5) if digest else uuid.uuid4()).urn}>"
    )


def _target_uri(url: str | None) -> str:
    return quote(url, _URL_SAFE_CHARS) if url else _NO_URL


def _serialize_capture(page: dict, date: str) -> bytes:
    uri = _target_uri(page["url"])
    response_id = _record_id(page["sha256"] if page["kept"] else None)

    def build_record(
        record_type: str, content_type: str, fields: dict[str, str], block: bytes
    ) -> bytes:
        common_fields = {
            "WARC-Type": record_type,
            "WARC-Date": date,
            "WARC-Target-URI": uri,
        }
        return gzip_record(
            {**common_fields, **fields, "Content-Type": f"application/{content_type}"},
            block,
        )

    def build_concurrent_record(
        record_type: str, content_type: str, text: str
    ) -> bytes:
        fields = {"WARC-Record-ID": _record_id(), "WARC-Concurrent-To": response_id}
        return build_record(record_type, content_type, fields, text.encode())

    fields = {
        "WARC-Record-ID": response_id,
        "WARC-Payload-Digest": f"sha1:{base32(page['sha1'])}",
    }
    response_headers = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
    response_headers += b"Content-Length: %d\r\n\r\n" % page["payload_bytes"]
    if page["kept"]:
        response = build_record(
            "response",
            "http;msgtype=response",
            fields,
            response_headers + page["payload"],
        )
    else:
        fields["WARC-Profile"] = _REVISIT_PROFILE
        fields["WARC-Refers-To"] = _record_id(page["sha256"])
        fields["WARC-Refers-To-Target-URI"] = _target_uri(page["original_url"])
        fields["WARC-Refers-To-Date"] = date
        response = build_record(
            "revisit", "http;msgtype=response", fields, response_headers
        )
    host, _, path = uri.partition("#")[0].partition("://")[2].partition("/")
    request_text = f"GET /{path} HTTP/1.1\r\nHost: {host}\r\n\r\n"
    metadata_text = "" if page["page_id"] is None else f"page-id: {page['page_id']}\r\n"
    request = build_concurrent_record("request", "http;msgtype=request", request_text)
    return (
        request
        + response
        + build_concurrent_record("metadata", "warc-fields", metadata_text)
    )


def _write_archives(
    uri: str, date: str, archive_bytes: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    pages = (
        page
        for batch in batches
        for rows in slice_batch(batch)
        for page in rows.to_pylist()
    )
    for first_page in pages:
        file_name = f"pages-{uuid.uuid4().hex}.warc.gz"
        num_captures = 0
        warcinfo = {
            "WARC-Type": "warcinfo",
            "WARC-Date": date,
            "WARC-Record-ID": _record_id(),
        }
        warcinfo |= {
            "WARC-Filename": file_name,
            "Content-Type": "application/warc-fields",
        }
        with open_folder(uri).open_output_stream(
            file_name, None, buffer_size=1 << 20
        ) as sink:
            size = sink.write(gzip_record(warcinfo, b"software: epochlab\r\n"))
            for page in chain([first_page], pages):
                size, num_captures = (
                    size + sink.write(_serialize_capture(page, date)),
                    num_captures + 1,
                )
                if size >= archive_bytes:
                    break
        yield pa.record_batch(
            {"file": [file_name], "n_captures": [num_captures], "size_bytes": [size]}
        )


def write_archives(
    pages: DataFrame,
    output_dir: str,
    captured_at: datetime | None = None,
    archive_bytes: int = ARCHIVE_BYTES,
) -> DataFrame:
    """Write rows of ``page_id``, ``url`` and ``html`` to WARC files and return the manifest.

    Each page produces a request, a response and a metadata record. Payloads are deduplicated: the
    page with the largest ID stores the payload, and the others, including duplicate rows, get
    revisit records. Null HTML is treated as empty, a null ID sorts lowest and a missing URL
    defaults to ``about:blank``. Payloads are never truncated, other columns are ignored, and empty
    input produces no archives.

    The manifest is saved as ``manifest`` in ``output_dir``. Only the archives it lists are valid;
    any others are orphan files from failed tasks.
    """
    spark = pages.sparkSession
    payload = F.col("row.payload")
    pages = pages.select("page_id", "url", text_bytes("html").alias("payload"))
    marked_pages = mark_duplicates(
        pages, F.col("payload"), F.struct("page_id", "url")
    ).select(
        *("row.page_id", "row.url", "kept"),
        F.col("keeper.url").alias("original_url"),
        F.when(F.col("kept"), payload).alias("payload"),
        F.length(payload).alias("payload_bytes"),
        F.unhex(F.sha1(payload)).alias("sha1"),
        F.unhex(F.sha2(payload, 256)).alias("sha256"),
    )
    storage.make_folder(spark, output_dir)
    date = (
        (captured_at or datetime.now())
        .astimezone(timezone.utc)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    write_partition = partial(
        _write_archives, storage.qualified_uri(spark, output_dir), date, archive_bytes
    )
    manifest = marked_pages.mapInArrow(
        write_partition, "file string, n_captures bigint, size_bytes bigint"
    )
    return write_table(manifest, f"{output_dir}/manifest")


def _read_archives(
    uri: str, payloads: bool, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    records, buffered_bytes = [], 0
    for file_name in (name for batch in batches for name in batch["file"].to_pylist()):
        with io.BufferedReader(
            open_folder(uri).open_input_stream(file_name), 1 << 20
        ) as stream:
            for record in warc_records.read_records(stream, payloads):
                records.append(record)
                buffered_bytes += 1024 + len(record[-1] or b"")
                if buffered_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_struct_array(
                        pa.array(records, RECORD_ARROW_TYPE)
                    )
                    records, buffered_bytes = [], 0
    yield pa.RecordBatch.from_struct_array(pa.array(records, RECORD_ARROW_TYPE))


def read_archives(
    manifest: DataFrame, input_dir: str, payloads: bool = True
) -> DataFrame:
    """Read the plain or gzipped archives listed in the ``file`` column, one row per record.

    If ``payloads`` is false, payloads are omitted but their sizes and digests are still computed.
    """
    read_partition = partial(
        _read_archives,
        storage.qualified_uri(manifest.sparkSession, input_dir),
        payloads,
    )
    return repartition_for_parallelism(manifest.select("file")).mapInArrow(
        read_partition, from_arrow_type(RECORD_ARROW_TYPE)
    )


def assemble_captures(records: DataFrame) -> DataFrame:
    """Group records into captures: ``(capture_id, part, requests, responses, metadata)``.

    A capture is a connected component of the undirected graph of concurrent-to links. Missing
    record types yield empty arrays. Revisits and resources are treated as responses, and all other
    types except ``warcinfo`` as metadata. Records are deduplicated by ID. A capture with more than
    ``RECORDS_PER_ROW`` records is split across multiple rows, numbered by ``part``.
    """
    record_type = F.col("record_type")
    records = storage.materialize(records.where(~record_type.eqNullSafe("warcinfo")))
    edges = records.select(
        F.col("record_id").alias("node"), F.explode("concurrent_to").alias("root")
    )
    assignments = with_group_aggregates(
        find_roots(edges), ["root"], size=F.count("*")
    ).select(
        F.col("node").alias("record_id"),
        "root",
        F.pmod(F.xxhash64("node"), F.ceil(F.col("size") / RECORDS_PER_ROW)).alias(
            "part"
        ),
    )
    category = (
        F.when(record_type == "request", "requests")
        .when(record_type.isin("response", "revisit", "resource"), "responses")
        .otherwise("metadata")
    )
    record_arrays = (
        F.sort_array(
            F.collect_list(F.when(category == name, F.struct(*RECORD_ARROW_TYPE.names)))
        ).alias(name)
        for name in ("requests", "responses", "metadata")
    )
    return (
        first_per_group(records, ["record_id"], ["date", "payload_digest"])
        .join(assignments, "record_id", "left")
        .groupBy(
            F.coalesce("root", "record_id").alias("capture_id"),
            F.coalesce("part", F.lit(0)).alias("part"),
        )
        .agg(*record_arrays)
    )


def _extract_page_id(metadata: Column) -> Column:
    """Parse a metadata record's page ID, if present, into a struct that sorts by record ID."""
    digits = F.regexp_extract(metadata["headers"], r"(?m)^page-id: (-?\d+)", 1)
    parsed = F.struct(
        metadata["record_id"].alias("by"), digits.try_cast("long").alias("page_id")
    )
    return F.when(digits != "", parsed)


def extract_pages(captures: DataFrame) -> DataFrame:
    """Return one row per response, with the first ``page_id`` across all its capture's metadata.

    A revisit takes its payload and length from the referenced response, and ``refers_to`` is
    replaced with that page's ID. All three are null if the response is not in ``captures``.
    """
    part_page_id = F.array_min(F.transform("metadata", _extract_page_id)).alias(
        "in_part"
    )
    parts = storage.materialize(
        captures.select("capture_id", part_page_id, "responses")
    )
    # Single-row captures need no lookup. Excluding them keeps it small and avoids shuffling payloads.
    multipart_captures = storage.materialize(
        parts.groupBy("capture_id")
        .agg(F.min("in_part").alias("in_capture"), F.count("*").alias("parts"))
        .where(F.col("parts") > 1)
    )
    page_id = F.coalesce("in_capture", "in_part")["page_id"].alias("page_id")
    responses = skew_safe_join(parts, multipart_captures, ["capture_id"], "left")
    responses = responses.select(page_id, F.inline("responses")).drop("concurrent_to")
    is_revisit = F.col("record_type") == "revisit"
    full_responses = responses.where(~is_revisit)
    originals = full_responses.select(
        F.col("record_id").alias("refers_to"),
        F.col("page_id").alias("original"),
        *("payload_bytes", "payload"),
    )
    revisits = responses.where(is_revisit).drop("payload_bytes", "payload")
    resolved_revisits = skew_safe_join(revisits, originals, ["refers_to"], "left")
    pages = full_responses.unionByName(resolved_revisits, allowMissingColumns=True)
    return pages.drop("refers_to").withColumnRenamed("original", "refers_to")
