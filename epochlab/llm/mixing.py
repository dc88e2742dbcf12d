"""Mix sources to target weights using systematic sampling.

A document's expected copy count is its source's target divided by its source's size. These counts
are accumulated per source and shifted by one random offset, and a document is emitted once for
each integer it takes the running sum across. Documents are ordered by size, which stratifies the
sample: each source's sampled size differs from its target by less than its largest document.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epochlab.llm.corpus import WORD, count_matches, pack_row, unpack_row, text_or_empty
from epochlab.operators.groups import (
    get_block_index,
    replicate_rows,
    first_per_group,
    skew_safe_join,
    with_running_sum,
)
from epochlab.storage import materialize

# Decimal sums are exact, so the sample does not depend on partitioning.
# At a higher precision, Spark would round when adding up the partial sums.
_DECIMAL_TYPE = "decimal(15, 12)"


@dataclass(frozen=True)
class MixConfig:
    """Configuration for source mixing.

    ``weights`` maps sources to weights; unlisted sources get zero. A sequence of weights is
    assigned round-robin to the sources in code point order, nulls last. The targets sum to
    ``share`` of the total word count. Each target is capped at ``max_epochs`` times its source's
    size, and the excess is redistributed to the other sources by weight.
    """

    weights: Mapping[str | None, float] | Sequence[float] = (1, 2, 3)
    share: float = 1.0
    max_epochs: int = 3
    seed: int = 0


def _prefix_sum(
    df: DataFrame, output_col: str, value: Column, group_key: Column, order: Column
) -> DataFrame:
    """Add a running sum per group, using range partitioning to split large groups evenly."""
    blocks = materialize(
        df.withColumns({"group": F.struct(group_key), "order": order})
        .repartitionByRange("group", "order")
        .sortWithinPartitions("group", "order")
        .withColumn("order", F.monotonically_increasing_id())
        .withColumn("block", get_block_index("order"))
    )
    return with_running_sum(
        blocks, output_col, value, ["group"], "block", "order"
    ).select(*df.columns, output_col)


def _assign_weights(sources: DataFrame, weights: Mapping | Sequence) -> DataFrame:
    source = F.col("source")
    if isinstance(weights, Mapping):
        cases = (
            F.when(source.eqNullSafe(name), float(value))
            for name, value in weights.items()
        )
        return sources.withColumn("weight", F.coalesce(*cases, F.lit(0.0)))
    ranked = _prefix_sum(
        sources, "turn", F.lit(1), F.lit(0), F.struct(source.isNull(), source)
    )
    weight_index = ((F.col("turn") - 1) % len(weights)).cast("int")
    return ranked.withColumn(
        "weight", F.lit(list(map(float, weights)))[weight_index]
    ).drop("turn")


def compute_source_targets(
    sizes: DataFrame, config: MixConfig = MixConfig()
) -> DataFrame:
    """Return ``source``, ``source_size``, ``weight`` and ``target`` from (source, size) rows.

    Uses water-filling: words per unit of weight increase until uncapped sources absorb the rest.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = materialize(_assign_weights(sources, config.weights))
    weight = F.col("weight")
    cap = F.col("source_size").cast("double") * config.max_epochs
    words_per_weight = 0.0
    while True:
        is_capped = cap <= words_per_weight * weight
        remaining = config.share * F.sum("source_size") - F.sum(
            F.when(is_capped, cap).otherwise(0)
        )
        next_estimate = sources.agg(
            F.try_divide(remaining, F.sum(F.when(~is_capped, weight)))
        ).first()[0]
        if next_estimate is None or next_estimate <= words_per_weight:
            return sources.withColumn("target", F.least(cap, words_per_weight * weight))
        words_per_weight = next_estimate


def _document_key() -> Column:
    return F.struct("doc_id", "source", F.xxhash64("text").alias("text_hash"))


def _sample_documents(docs: DataFrame, config: MixConfig) -> DataFrame:
    size = count_matches(text_or_empty(), WORD)
    sizes = materialize(
        docs.select(_document_key().alias("identity"), "source", size.alias("size"))
    )
    rate = F.when(F.col("size") > 0, F.col("target") / F.col("source_size")).otherwise(
        0
    )
    doc_rates = skew_safe_join(
        sizes, compute_source_targets(sizes, config), ["source"], "left"
    )
    doc_rates = doc_rates.withColumn("expected", rate.cast(_DECIMAL_TYPE))
    order = F.struct("size", F.xxhash64(F.lit(config.seed), "identity"))
    running_sums = _prefix_sum(
        doc_rates, "reached", F.col("expected"), F.col("source"), order
    )
    offset = F.pmod(F.xxhash64(F.lit(config.seed), "source"), 1 << 40) / (1 << 40)
    shifted_sum = F.col("reached") + offset.cast(_DECIMAL_TYPE)
    n_copies = F.floor(shifted_sum) - F.floor(shifted_sum - F.col("expected"))
    return running_sums.withColumn("copies", n_copies.cast("long"))


def plan_mix(docs: DataFrame, config: MixConfig = MixConfig()) -> DataFrame:
    """Compute how many times each row of ``docs`` is sampled.

    Returns ``doc_id``, ``size`` (words), ``source_size``, ``target``, ``taken`` (words across all
    copies), ``source`` and ``copies``. Null sources and ids are treated as ordinary values. Texts
    that are null or have no words are never sampled, and no text is truncated. Size ties are broken
    by a seeded hash, so results are deterministic, and duplicate rows are sampled separately.
    Other columns are ignored, and empty input produces empty output.
    """
    sampled_words = (F.col("copies") * F.col("size")).alias("taken")
    return _sample_documents(docs, config).select(
        "identity.doc_id",
        "size",
        "source_size",
        "target",
        sampled_words,
        "source",
        "copies",
    )


def mix_sources(docs: DataFrame, config: MixConfig = MixConfig()) -> DataFrame:
    """Replicate each row of ``docs`` by its ``plan_mix`` copy count, preserving all columns.

    Texts are shuffled only before replication. Rows with the same id, source and text are
    deduplicated to a single row, which receives their combined copy count.
    """
    sampled = _sample_documents(docs, config).filter(F.col("copies") > 0)
    copy_counts = sampled.groupBy("identity").agg(F.sum("copies").alias("copies"))
    tiebreaker = F.to_json(F.col("row").dropFields("text"))
    deduplicated = first_per_group(
        pack_row(docs, identity=_document_key()), ["identity"], [tiebreaker]
    )
    return unpack_row(
        replicate_rows(deduplicated.join(materialize(copy_counts), "identity"))
    )
