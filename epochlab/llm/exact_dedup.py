"""Exact deduplication using two-pass Bloom filtering.

The first pass builds a counting Bloom filter, and the second probes it for candidate duplicates.
Only candidates are shuffled and compared by full SHA-256 digest. All other rows skip the shuffle.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epochlab.llm.bloom import BloomFilter
from epochlab.llm.corpus import pack_row, unpack_row, text_or_empty
from epochlab.operators.groups import first_per_group, with_group_aggregates
from epochlab.storage import materialize


def _sha256(content: Column) -> Column:
    return F.unhex(F.sha2(content, 256))


def mark_duplicates(df: DataFrame, content: Column, rank: Column) -> DataFrame:
    """Flag the row with the highest ``rank`` in each group of rows with equal ``content``.

    Returns every input row as a ``row`` struct, with ``keeper`` (the retained row's rank),
    ``group_size`` and ``kept``. Exactly one row per group is kept, even when ranks tie.
    """
    candidates, unique_df = BloomFilter.of_repeats(df, content).split(df, content)
    priority = F.struct(
        rank.alias("rank"), F.monotonically_increasing_id().alias("serial")
    )
    candidates = materialize(
        pack_row(candidates, digest=_sha256(content), claim=priority)
    )
    stats_df = with_group_aggregates(
        candidates, ["digest"], best=F.max("claim"), group_size=F.count("*")
    )
    return stats_df.select(
        "row",
        F.col("best.rank").alias("keeper"),
        "group_size",
        (F.col("claim.serial") == F.col("best.serial")).alias("kept"),
    ).unionByName(
        pack_row(unique_df, keeper=rank, group_size=F.lit(1), kept=F.lit(True))
    )


def find_exact_duplicates(docs: DataFrame, content: Column | None = None) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` per document.

    The largest id in each duplicate group is kept. ``content`` is the expression to deduplicate on
    and defaults to the raw text. Null text is treated as empty, and null ids rank lowest. Fully
    identical rows count as duplicates, so only one is kept. Other columns are ignored, texts are
    hashed in full regardless of length, and empty input produces empty output.
    """
    content = text_or_empty() if content is None else content
    digests = materialize(docs.select("doc_id", _sha256(content).alias("digest")))
    return mark_duplicates(digests, F.col("digest"), F.col("doc_id")).select(
        "row.doc_id",
        F.col("keeper").alias("keep_id"),
        "group_size",
        "kept",
        F.lower(F.hex("row.digest")).alias("text_sha256"),
    )


def drop_exact_duplicates(docs: DataFrame, content: Column | None = None) -> DataFrame:
    """Return the rows that ``find_exact_duplicates`` keeps, with all their columns.

    Groups are reduced map-side to their top row, so a skewed group shuffles only one row per task.
    """
    content = text_or_empty() if content is None else content
    candidates, unique_df = BloomFilter.of_repeats(docs, content).split(docs, content)
    order_by = [F.desc_nulls_last("row.doc_id"), F.xxhash64(F.to_json("row"))]
    deduped_df = first_per_group(
        pack_row(candidates, digest=_sha256(content)), ["digest"], order_by
    )
    return unpack_row(deduped_df).union(unique_df)
