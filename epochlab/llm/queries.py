"""Jobs that apply one operator to a folder of corpus tables and return per-row results."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from epochlab.llm import (
    bpe,
    exact_dedup,
    mixing,
    near_dedup,
    quality,
    secret_scan,
    token_shards,
    toxicity,
    warc,
)
from epochlab.llm.corpus import read_corpus
from epochlab.storage import resolve_output_folder


def stored_tokens(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write all documents to token shards and read back each one's offset, length and checksum."""
    folder = resolve_output_folder(spark, out_dir, "token_shards")
    shards = token_shards.write_token_shards(
        read_corpus(spark, data_dir), folder, end_id=2
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return shards.documents(packed=True).select("doc_id", "start", "n_tokens", checksum)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents at 80% word-bigram Jaccard similarity and flag one to keep per cluster."""
    similarity = near_dedup.SimilarityConfig(shingle_words=2, percent=80)
    return near_dedup.find_near_duplicates(read_corpus(spark, data_dir), similarity)


def _format_findings(findings: Column) -> Column:
    spans = F.transform(
        findings, lambda hit: F.concat_ws(":", hit.kind, hit.start, hit.end)
    )
    return F.array_join(spans, ",")


def _filter_findings_by_kind(*kinds: str) -> Column:
    return F.filter("findings", lambda hit: hit.kind.isin(*kinds))


def secret_findings(
    spark: SparkSession, data_dir: str, ledger_dir: str | None = None
) -> DataFrame:
    """Scan every document for secrets, reusing any results in a previous run's ledger."""
    file_versions = read_corpus(spark, data_dir).select("doc_id", "text")
    scanned = secret_scan.scan_for_secrets(
        file_versions, resolve_output_folder(spark, ledger_dir, "ledger")
    )
    kinds = [rule.kind for rule in secret_scan.BASE_RULES]
    return scanned.select(
        "doc_id",
        *(
            F.size(_filter_findings_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in kinds
        ),
        F.sha2(_format_findings(_filter_findings_by_kind(*kinds)), 256).alias(
            "base_sha256"
        ),
        _format_findings(F.col("findings")).alias("spans"),
    )


def archived_pages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC files, read the captures back and report how each was stored."""
    folder = resolve_output_folder(spark, out_dir, "archives")
    archives = warc.write_archives(read_corpus(spark, data_dir, "pages"), folder)
    captures = warc.assemble_captures(
        warc.read_archives(archives, folder, payloads=False)
    )
    return warc.extract_pages(captures).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def is_held_out() -> Column:
    """Flag the 25% of ids that are excluded from training and reserved for evaluation."""
    return (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)


def train_toxicity_model(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> toxicity.ToxicityModel:
    """Fit a toxicity model on the ``docs`` labeled in ``data_dir``, excluding the holdout set."""
    return toxicity.fit_toxicity(
        docs, read_corpus(spark, data_dir, "labels").filter(~is_held_out())
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity and flag those held out of training."""
    docs = read_corpus(spark, data_dir)
    scored = toxicity.score_toxicity(docs, train_toxicity_model(spark, docs, data_dir))
    predicted = (F.col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted")
    return scored.select("doc_id", is_held_out().alias("held_out"), "score", predicted)


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every text, returning digests to verify both steps."""
    return bpe.encode_and_decode(read_corpus(spark, data_dir)).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with the quality rules and flag those to keep."""
    metric_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    scored = quality.score_quality(read_corpus(spark, data_dir))
    return scored.select("doc_id", *metric_cols, "base_failed", "kept", "quality")


def source_mix(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Report the words sampled per document, using round-robin source weights of 1, 2 and 3."""
    return mixing.plan_mix(read_corpus(spark, data_dir), mixing.MixConfig(seed=seed))


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents with identical text and flag one to keep per group."""
    return exact_dedup.find_exact_duplicates(read_corpus(spark, data_dir))
