"""Corpus pipeline that turns raw documents into a tokenized training mix.

Each stage reads the full output of the previous stage and writes Parquet, so losing an executor
recomputes at most part of one stage. See the operator docstrings for edge case handling.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epochlab import storage
from epochlab.llm import bpe, exact_dedup, mixing, near_dedup, toxicity
from epochlab.llm.corpus import read_corpus, text_bytes
from epochlab.llm.queries import train_toxicity_model
from epochlab.sinks.tables import write_table


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by a model trained on ``sf_dir`` labels. Keep null and empty texts."""
    return toxicity.drop_toxic(docs, train_toxicity_model(spark, docs, sf_dir))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping the row with the largest id. Null text is treated as empty."""
    return exact_dedup.drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cluster documents at 80% five-word shingle similarity and keep the smallest id per cluster.

    Rows with no words or a null id are not clustered and are always kept.
    """
    return near_dedup.drop_near_duplicates(
        docs, near_dedup.SimilarityConfig(shingle_words=5, percent=80)
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources with weights cycling through 1, 2 and 3. Drop documents with no words."""
    return mixing.mix_sources(
        docs, mixing.MixConfig(weights=(1, 2, 3), share=1.0, max_epochs=3)
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``ids``, ``n_tokens`` and ``lossless`` (whether decoding reproduces the text).

    Existing columns with these names are overwritten, and any ``decoded`` column is dropped.
    """
    metrics = {
        "n_tokens": F.size("ids").cast("long"),
        "lossless": F.col("decoded") == text_bytes(),
    }
    return bpe.encode_and_decode(docs).withColumns(metrics).drop("decoded")


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("mix_sources", mix_sources),
    ("bpe_encode", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, writing each to ``<out_dir>/<stage name>``."""
    output_dir = storage.resolve_output_folder(spark, out_dir, "corpus")
    docs = read_corpus(spark, sf_dir)
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, sf_dir), f"{output_dir}/{name}")
    return docs
