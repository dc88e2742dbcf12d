"""Incremental secret scanning, using a ledger so that no rule scans the same content twice.

Each file version maps to a content-addressed blob, keyed by the SHA-256 of its text. For each blob,
the ledger records which rule versions have scanned it and where they matched, but never the
secrets themselves. A run scans only the (blob, rule version) pairs missing from the ledger, then
joins all findings back to every path that references the blob.
"""

import hashlib
import json
import re
from collections.abc import Iterator, Sequence
from dataclasses import astuple, dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from epochlab import storage
from epochlab.llm.bloom import BloomFilter
from epochlab.llm.corpus import text_or_empty
from epochlab.llm.tasks import map_column
from epochlab.operators.groups import first_per_group, skew_safe_join


@dataclass(frozen=True)
class SecretRule:
    """A regex rule that reports capture group ``group`` of each leftmost, non-overlapping match.

    Matches are skipped if ``measured_group`` (default: ``group``) is shorter than ``min_length``.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1
    measured_group: int | None = None

    @property
    def version(self) -> str:
        """A hash of the rule's settings. Any change makes the rule rescan all blobs."""
        settings = [value for value in astuple(self) if value is not None]
        return hashlib.sha256(json.dumps(settings).encode()).hexdigest()[:16]

    def spans(self, text: str) -> Iterator[tuple[int, int]]:
        measured_group = (
            self.group if self.measured_group is None else self.measured_group
        )
        for match in re.finditer(self.pattern, text, re.ASCII):
            if (
                match.end(measured_group) - match.start(measured_group)
                >= self.min_length
            ):
                yield match.span(self.group)


BASE_RULES = (
    SecretRule(
        "assign",
        r"(?i)(password|passwd|secret|token|api_?key)"
        r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        min_length=6,
        measured_group=2,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)

# Additional rules for publicly documented credential formats.
RULES = (
    *BASE_RULES,
    SecretRule(
        "private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\s]*"
    ),
    SecretRule("github", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    SecretRule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("jwt", r"eyJ(?<![\w-]eyJ)[\w-]{10,}\.[\w-]{10,}\.[\w-]{10,}"),
    SecretRule("url_password", r"://[^\s:/@]+:([^\s/@]+)@", group=1),
)

_FINDINGS_TYPE = "array<struct<rule: string, start: bigint, end: bigint>>"
_FINDINGS_ARROW_TYPE = pa.list_(
    pa.struct([("rule", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
)


def _scan(rules: dict[str, SecretRule], blobs: pa.StructArray) -> pa.Array:
    texts, pending_versions = (column.to_pylist() for column in blobs.flatten())
    findings = [
        [
            (version, *span)
            for version in rule_versions
            for span in rules[version].spans(text)
        ]
        for text, rule_versions in zip(texts, pending_versions)
    ]
    return pa.array(findings, _FINDINGS_ARROW_TYPE)


def _blob_hash() -> Column:
    return F.unhex(F.sha2(text_or_empty(), 256)).alias("blob")


def read_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Read the ledger, one row per blob scan: ``blob``, ``rules`` (versions) and ``findings``."""
    storage.make_folder(spark, folder)
    schema = f"blob binary, rules array<string>, findings {_FINDINGS_TYPE}"
    return spark.read.schema(schema).parquet(folder)


def _collect_per_blob(ledger: DataFrame, col_name: str) -> DataFrame:
    """Merge an array column per blob. Lists stay small, as a blob has one row per rule change."""
    return ledger.groupBy("blob").agg(
        F.array_distinct(F.flatten(F.collect_list(col_name))).alias(col_name)
    )


def _find_pending_blobs(
    file_versions: DataFrame, blob_refs: DataFrame, ledger: DataFrame, rules: list[str]
) -> DataFrame:
    """Return one row per blob that still needs scanning, with its text and pending ``rules``.

    New blobs with a single path are scanned, and fully scanned blobs are dropped, without a
    shuffle. Only the texts of the remaining duplicate or partially scanned blobs are shuffled.
    """
    pending_rules = F.array_except(F.lit(rules), F.coalesce("rules", F.array()))
    blobs = storage.materialize(
        blob_refs.groupBy("blob")
        .count()
        .join(_collect_per_blob(ledger, "rules"), "blob", "left")
        .withColumn("rules", pending_rules)
    )
    pending = blobs.filter(F.size("rules") > 0).drop("count")
    duplicate_or_scanned = blobs.filter(
        (F.col("count") > 1) | (F.size("rules") < len(rules))
    )
    texts = file_versions.select(_blob_hash(), text_or_empty().alias("text"))
    candidates, new_unique = BloomFilter.of(duplicate_or_scanned, "blob").split(
        texts, "blob"
    )
    candidates = first_per_group(
        BloomFilter.of(pending, "blob").keep(candidates, "blob"), ["blob"], [F.lit(0)]
    )
    return candidates.join(pending, "blob").unionByName(
        new_unique.withColumn("rules", F.lit(rules))
    )


def scan_for_secrets(
    file_versions: DataFrame, ledger_folder: str, rules: Sequence[SecretRule] = RULES
) -> DataFrame:
    """Update the ledger and add ``findings`` to every row of ``file_versions``.

    All columns except ``text`` identify a file version and pass through, including nulls and
    duplicate rows; an existing ``findings`` column is replaced. Each finding has a ``kind`` and
    ``start`` and exclusive ``end`` offsets in code points. Findings are sorted by start, then by
    rule order. Texts are never truncated, null and empty texts have no findings, and empty input
    produces empty output.

    The ledger does not support concurrent writers. Each row is self-contained, so after an
    interrupted run the next one scans only what is still missing.
    """
    spark = file_versions.sparkSession
    rules_by_version = {rule.version: rule for rule in rules}
    metadata = F.struct("*").withField("findings", F.lit(0)).dropFields("text")
    blob_refs = storage.materialize(
        file_versions.select(metadata.alias("path"), _blob_hash())
    )
    pending = _find_pending_blobs(
        file_versions,
        blob_refs,
        read_ledger(spark, ledger_folder),
        list(rules_by_version),
    )
    new_findings = map_column(
        F.struct("text", "rules"),
        lambda: partial(_scan, rules_by_version),
        _FINDINGS_TYPE,
    )
    pending.select("blob", "rules", new_findings.alias("findings")).write.parquet(
        ledger_folder, mode="append"
    )

    kinds = F.lit([rule.kind for rule in rules_by_version.values()])
    rule_position = partial(F.array_position, F.lit(list(rules_by_version)))
    ranked = F.transform(
        F.coalesce("findings", F.array()),
        lambda hit: F.struct(
            hit.start, rule_position(hit.rule).cast("int").alias("place"), hit.end
        ),
    )
    findings = F.transform(
        F.sort_array(F.filter(ranked, lambda hit: hit.place > 0)),
        lambda hit: F.struct(kinds[hit.place - 1].alias("kind"), hit.start, hit.end),
    )
    blob_findings = _collect_per_blob(
        read_ledger(spark, ledger_folder).filter(F.size("findings") > 0), "findings"
    )
    joined = skew_safe_join(blob_refs, blob_findings, ["blob"], "left")
    output_row = F.col("path").withField("findings", findings)
    return joined.select(output_row.alias("path")).select("path.*")
