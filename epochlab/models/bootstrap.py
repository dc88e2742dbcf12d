"""Bootstrap confidence interval for agreement, resampling whole epochs rather than frames.

Epochs with equal counts are interchangeable, so a resample is a multinomial draw over the distinct
count pairs. Sampling is exact and has two stages: first draw the number of epochs from each shard
of those pairs, then sample within each shard in a single task.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epochlab import storage, study
from epochlab.operators.groups import repartition_for_parallelism

# 600-frame epochs have about 180,000 possible count pairs, regardless of the number of epochs.
_SHARDS = 32
_RESAMPLE_BATCH_SIZE = 500


def bootstrap_agreement_interval(
    epochs: DataFrame,
    confidence_level: float = 0.95,
    num_resamples: int = 10_000,
    seed: int = study.DEFAULT_SEED,
) -> DataFrame:
    """Return one row with the pooled agreement and its percentile interval.

    ``epochs`` has one row per epoch, with total (``frames``) and ``agreeing`` frame counts. Empty
    input produces no rows.
    """
    histogram = storage.materialize(
        epochs.groupBy("frames", "agreeing")
        .agg(F.count("*").alias("epochs"))
        .withColumn("shard", F.pmod(F.xxhash64("frames", "agreeing"), _SHARDS))
    )
    shard_totals = sorted(
        histogram.groupBy("shard")
        .agg(
            F.sum("epochs").alias("epochs"),
            *(
                F.sum(F.col(name) * F.col("epochs")).alias(name)
                for name in ("frames", "agreeing")
            ),
        )
        .collect()
    )
    shard_to_index = {row.shard: index for index, row in enumerate(shard_totals)}
    shard_sizes = np.array([row.epochs for row in shard_totals], dtype=np.int64)
    n_files = int(shard_sizes.sum())

    def resample_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by([("frames", "ascending"), ("agreeing", "ascending")])
        shard_index = shard_to_index[shard["shard"][0].as_py()]
        # Every task repeats the first stage with the same seed, so all get the same result.
        draws_per_shard = np.random.default_rng(seed).multinomial(
            n_files, shard_sizes / n_files, num_resamples
        )
        rng = np.random.default_rng([seed, shard_index + 1])
        probabilities = shard["epochs"].to_numpy() / shard_sizes[shard_index]
        counts = np.column_stack([shard["frames"], shard["agreeing"]])
        batches = np.array_split(
            draws_per_shard[:, shard_index],
            max(1, num_resamples // _RESAMPLE_BATCH_SIZE),
        )
        totals = np.concatenate(
            [rng.multinomial(batch, probabilities) @ counts for batch in batches]
        )
        return pa.table(
            [np.arange(num_resamples), *totals.T], ["resample", "frames", "agreeing"]
        )

    agreements = (
        repartition_for_parallelism(histogram, "shard")
        .groupBy("shard")
        .applyInArrow(resample_shard, "resample bigint, frames bigint, agreeing bigint")
        .groupBy("resample")
        .agg((F.sum("agreeing") / F.sum("frames")).alias("agreement"))
    )
    tail_probability = (1 - confidence_level) / 2
    total_frames = F.lit(sum(row.frames for row in shard_totals)).cast("bigint")
    return agreements.select(
        F.lit(n_files).cast("bigint").alias("n_files"),
        total_frames.alias("frames"),
        F.try_divide(
            F.lit(sum(row.agreeing for row in shard_totals)), total_frames
        ).alias("agreement"),
        F.percentile("agreement", tail_probability).alias("ci_low"),
        F.percentile("agreement", 1 - tail_probability).alias("ci_high"),
    ).filter(F.col("n_files") > 0)
