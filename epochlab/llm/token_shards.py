"""Write, read and search a tokenized corpus stored as a folder of wavelet matrix shards.

Each task attempt writes uniquely named shards, and only those in the ``manifest`` table are read.
A lost executor may therefore leave orphaned files, but never causes missing or duplicate data.
"""

import json
import os
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from epochlab import storage
from epochlab.llm.corpus import text_bytes
from epochlab.llm.tasks import (
    lengths_to_offsets,
    broadcast_cached,
    open_folder,
    slice_batch,
)
from epochlab.llm.vocabulary import (
    ID_TYPE,
    EncodedWords,
    WordCache,
    split_ids,
    read_vocabulary,
    mark_word_starts,
)
from epochlab.llm.wavelet import WaveletMatrix, write_wavelet_matrix
from epochlab.operators.groups import with_running_sum, repartition_for_parallelism
from epochlab.sinks.tables import write_table

TOKENIZER_FILE = "byte_bpe_50k.json"
SHARD_TOKENS = 1 << 23

_MANIFEST_SCHEMA = (
    "task int, number int, file string, n_documents bigint, n_tokens bigint"
)
_WORDS_PER_CALL = 2048
_WORDS_PER_RUN = 64

# Tokenizing an uncached word is expensive, which justifies a large cache and large lookup batches.
_CACHE_BYTES = 64 << 20
_SLICE_BYTES = 4 << 20


def _validate_tokenizer(tokenizer_json: str) -> None:
    config = json.loads(tokenizer_json)
    pre_tokenizer = config["pre_tokenizer"] or {}
    is_plain = pre_tokenizer.get("use_regex", True) and not pre_tokenizer.get(
        "add_prefix_space"
    )
    alters_text = config["normalizer"] or not all(
        t["special"] for t in config["added_tokens"]
    )
    if pre_tokenizer.get("type") != "ByteLevel" or not is_plain or alters_text:
        raise ValueError(
            "The tokenizer must be a plain byte-level one, which leaves text as it is"
        )


class _Encoder:
    """Tokenizes concatenated runs of independent words, then splits the ids back out by word."""

    def __init__(self, tokenizer_json: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        vocabulary = self._tokenizer.get_vocab()
        self._lengths = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._lengths[list(vocabulary.values())] = list(map(len, vocabulary))
        self._words = WordCache(_CACHE_BYTES)

    def encode(self, texts: pa.Array) -> EncodedWords:
        return self._words.encode(texts, self._encode_words)

    def _encode_words(self, words: list[bytes]) -> Iterator[bytes]:
        for batch_start in range(0, len(words), _WORDS_PER_CALL):
            batch = words[batch_start : batch_start + _WORDS_PER_CALL]
            data, offsets = b"".join(batch), lengths_to_offsets(list(map(len, batch)))
            joinable = np.append(
                mark_word_starts(np.frombuffer(data, np.uint8)), False
            )[offsets]
            joinable[::_WORDS_PER_RUN] = False
            runs = [
                data[start:end].decode() for start, end in pairwise(offsets[~joinable])
            ]
            encodings = self._tokenizer.encode_batch_fast(
                runs, add_special_tokens=False
            )
            ids = np.fromiter(
                chain.from_iterable(encoding.ids for encoding in encodings), ID_TYPE
            )
            yield from split_ids(
                ids, np.searchsorted(lengths_to_offsets(self._lengths[ids]), offsets)
            )


def _encode_shards(
    encoder: Callable, end_id: int, shard_tokens: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[list[tuple]]:
    """Yield each shard as a list of (document ids, token counts, token ids) chunks."""
    chunks, n_tokens = [], 0
    for docs in (
        docs for batch in batches for docs in slice_batch(batch, _SLICE_BYTES)
    ):
        encoded = encoder().encode(docs["text"])
        offsets = encoded.text_offsets()
        ids = np.insert(encoded.ids, offsets[1:], end_id)
        chunks.append((pa.concat_arrays([docs["doc_id"]]), np.diff(offsets) + 1, ids))
        n_tokens += len(ids)
        if n_tokens >= shard_tokens:
            yield chunks
            chunks, n_tokens = [], 0
    if chunks:
        yield chunks


def _write_shards(
    uri: str, contents: Callable, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    folder = open_folder(uri)
    partition_id = TaskContext.get().partitionId()
    for shard_index, chunks in enumerate(contents(batches)):
        doc_ids = pa.concat_arrays([chunk[0] for chunk in chunks])
        lengths, ids = (np.concatenate([chunk[i] for chunk in chunks]) for i in (1, 2))
        chunks.clear()
        name = f"shard-{partition_id:06d}-{shard_index:04d}-{uuid.uuid4().hex[:12]}.wavelet"
        with folder.open_output_stream(name, buffer_size=1 << 20) as sink:
            write_wavelet_matrix(
                sink,
                ids,
                doc_ids=doc_ids.fill_null(0).to_numpy(),
                without_id=doc_ids.is_null().to_numpy(zero_copy_only=False),
                doc_offsets=lengths_to_offsets(lengths),
            )
        entry = {
            "task": np.int32([partition_id]),
            "number": np.int32([shard_index]),
            "file": [name],
        }
        yield pa.record_batch(
            {**entry, "n_documents": [len(lengths)], "n_tokens": [len(ids)]}
        )


def _doc_ids(shard: WaveletMatrix) -> pa.Array:
    return pa.array(shard.directory["doc_ids"], mask=shard.directory["without_id"])


def _read_documents(packed: bool, shard: WaveletMatrix, start: int) -> dict:
    ids = shard.read_all()
    offsets = shard.directory["doc_offsets"]
    if packed:
        buffers = [
            None,
            pa.py_buffer(np.int32(offsets * ID_TYPE.itemsize)),
            pa.py_buffer(ids),
        ]
        ids_per_doc = pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)
    else:
        ids_per_doc = pa.ListArray.from_arrays(offsets, ids)
    spans = {"start": start + offsets[:-1], "n_tokens": np.diff(offsets)}
    return {"doc_id": _doc_ids(shard), **spans, "ids": ids_per_doc}


def _count_token_ids(
    token_ids: Sequence[int], shard: WaveletMatrix, _start: int
) -> dict:
    return {
        "token_id": np.int32(token_ids),
        "count": np.int64(list(map(shard.count, token_ids))),
    }


def _find_occurrences(token_id: int, shard: WaveletMatrix, start: int) -> dict:
    positions = shard.occurrences(token_id)
    offsets = shard.directory["doc_offsets"]
    doc_indices = np.searchsorted(offsets, positions, side="right") - 1
    locations = {
        "offset": positions - offsets[doc_indices],
        "position": start + positions,
    }
    return {"doc_id": _doc_ids(shard).take(doc_indices), **locations}


def _read_token_range(first: int, end: int, shard: WaveletMatrix, start: int) -> dict:
    positions = np.arange(max(first - start, 0), min(end - start, shard.length))
    return {"position": start + positions, "token_id": shard.access(positions)}


def _query_shards(
    uri: str,
    ask: Callable[[WaveletMatrix, int], dict],
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for shard in (shard for batch in batches for shard in batch.to_pylist()):
        with open_folder(uri).open_input_file(shard["file"]) as source:
            yield from slice_batch(
                pa.record_batch(ask(WaveletMatrix(source), shard["start"]))
            )


class TokenShards:
    """Reader for the output of ``write_token_shards``. Positions are corpus-wide token offsets."""

    def __init__(self, spark: SparkSession, folder: str):
        self._uri = storage.qualified_uri(spark, f"{folder}/shards")
        self.manifest = spark.read.schema(f"{_MANIFEST_SCHEMA}, start bigint").parquet(
            f"{folder}/manifest"
        )

    def documents(self, packed: bool = False) -> DataFrame:
        """Read ``doc_id``, ``start``, ``n_tokens``, ``ids`` (little-endian bytes if ``packed``)."""
        ids_type = "binary" if packed else "array<int>"
        schema = f"doc_id bigint, start bigint, n_tokens bigint, ids {ids_type}"
        return self._ask(self.manifest, partial(_read_documents, packed), schema)

    def count(self, token_ids: Sequence[int]) -> DataFrame:
        """Count the occurrences of each token id without decoding any shard."""
        query_fn = partial(_count_token_ids, sorted(set(token_ids)))
        counts_df = self._ask(self.manifest, query_fn, "token_id int, count bigint")
        return counts_df.groupBy("token_id").agg(F.sum("count").alias("count"))

    def occurrences(self, token_id: int) -> DataFrame:
        """Return ``doc_id``, in-document ``offset`` and ``position`` of each match of a token."""
        schema = "doc_id bigint, offset bigint, position bigint"
        return self._ask(self.manifest, partial(_find_occurrences, token_id), schema)

    def tokens_between(self, first: int, end: int) -> DataFrame:
        """Read ``position`` and ``token_id`` in ``[first, end)``, pruning out-of-range shards."""
        start = F.col("start")
        shards_df = self.manifest.filter(
            (start < end) & (start + F.col("n_tokens") > first)
        )
        query_fn = partial(_read_token_range, first, end)
        return self._ask(shards_df, query_fn, "position bigint, token_id int")

    def _ask(self, shards_df: DataFrame, ask: Callable, schema: str) -> DataFrame:
        shards_df = repartition_for_parallelism(shards_df.select("file", "start"))
        return shards_df.mapInArrow(partial(_query_shards, self._uri, ask), schema)


def write_token_shards(
    docs: DataFrame,
    folder: str,
    end_id: int,
    tokenizer_file: str = TOKENIZER_FILE,
    shard_tokens: int = SHARD_TOKENS,
) -> TokenShards:
    """Tokenize each text in full, append ``end_id``, and write the token ids sorted by ``doc_id``.

    A shard is closed once it reaches ``shard_tokens``, always at a document boundary. Null and
    empty texts produce only the end id, and special token strings are encoded as ordinary text.
    Null ids sort first, ties on id are broken by a hash of the text, and duplicate rows are
    preserved. Other columns are ignored, and empty input produces no shards.
    """
    spark = docs.sparkSession
    tokenizer_json = read_vocabulary(tokenizer_file)
    _validate_tokenizer(tokenizer_json)
    if storage.exists(spark, f"{folder}/manifest"):
        raise FileExistsError(f"{folder} already holds token shards")
    storage.make_folder(spark, f"{folder}/shards")
    get_encoder = broadcast_cached(spark, _Encoder, tokenizer_json)
    encode_fn = partial(_encode_shards, get_encoder, end_id, shard_tokens)
    write_fn = partial(
        _write_shards, storage.qualified_uri(spark, f"{folder}/shards"), encode_fn
    )
    shards_df = storage.materialize(
        docs.select(F.col("doc_id").cast("long"), text_bytes().alias("text"))
        .withColumn("tie", F.xxhash64("text"))
        .repartitionByRange("doc_id", "tie")
        .sortWithinPartitions("doc_id", "tie")
        .mapInArrow(write_fn, _MANIFEST_SCHEMA)
    )
    manifest_df = with_running_sum(
        shards_df, "start", F.col("n_tokens"), [], "task", "number"
    )
    write_table(
        manifest_df.withColumn("start", F.col("start") - F.col("n_tokens")),
        f"{folder}/manifest",
    )
    return TokenShards(spark, folder)
