"""Toxicity scoring with two class-conditional Kneser-Ney language models.

One bigram model is trained on toxic texts and one on non-toxic texts. Each backs off to its own
class's continuation counts and then to the pooled counts, so a toxic word is still recognized in
unseen contexts. A text's evidence is its mean log-likelihood ratio per word, which logistic
calibration converts to a probability.

The vocabulary consists of learned cues: words and stems that are significantly more common in toxic
texts. All other words share one out-of-vocabulary (OOV) symbol. With one symbol per word, sampling
noise would dominate the few informative words, and inflected forms would not share counts. Distinct
bigrams are counted on the original words, because symbols hide the diversity of a word's contexts.
"""

import math
import re
import warnings
import zlib
from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from epochlab.llm.corpus import pack_row, unpack_row, text_or_empty
from epochlab.llm.tasks import map_column
from epochlab.operators.groups import (
    first_per_group,
    skew_safe_join,
    repartition_for_parallelism,
    union_tables,
)
from epochlab.storage import materialize

THRESHOLD = 0.3
EXAMPLES_PER_CLASS = 10_000

_CLASSES = (0, 1)
_DISCOUNT = 0.75
_NEWTON_STEPS = 2000
_WORDS = re.compile(r"\w+")
_BIGRAMS_ARROW_TYPE = pa.list_(
    pa.struct({"words": pa.string(), "cell": pa.int64(), "uses": pa.int32()})
)

# A stem is a proper prefix of a word, marked with a trailing hyphen, which no word contains.
_STEM_LENGTHS = range(3, 11)
_MIN_LIFT = 16


def _words(text: str) -> list[str]:
    return _WORDS.findall(text.lower())


def _stems(word: str) -> list[str]:
    return [f"{word[:length]}-" for length in _STEM_LENGTHS if length < len(word)]


class _CueEncoder:
    """Maps each word to a symbol: the index of its strongest cue, or ``len(cues)`` if it is OOV."""

    def __init__(self, cues: Sequence[str]):
        self._numbers = {cue: index for index, cue in enumerate(cues)}
        self._openings = {cue[: _STEM_LENGTHS[0]] for cue in cues}
        self._symbol = lru_cache(1 << 15)(self._find_symbol)

    def _find_symbol(self, word: str) -> int:
        oov_symbol = len(self._numbers)
        if word[: _STEM_LENGTHS[0]] not in self._openings:
            return oov_symbol
        return min(self._numbers.get(cue, oov_symbol) for cue in (word, *_stems(word)))

    def bigrams(self, words: Sequence[str]) -> np.ndarray:
        """Return each word's cell (flat bigram table index). The first word's history is OOV."""
        oov_symbol = len(self._numbers)
        symbols = np.array([oov_symbol, *map(self._symbol, words)])
        return symbols[:-1] * (oov_symbol + 1) + symbols[1:]


def _columns_per_class(prefix: str, column_fn: Callable[[int], Column]) -> list[Column]:
    return [column_fn(label).alias(f"{prefix}_{label}") for label in _CLASSES]


def kneser_ney(counts_df: DataFrame, vocab_size: int) -> tuple[DataFrame, DataFrame]:
    """Return interpolated Kneser-Ney probability tables for observed bigrams and for all symbols.

    For each observed ``history`` and ``symbol``, ``counts_df`` has the number of distinct word
    ``pairs`` and the per-class counts ``pairs_0``, ``pairs_1``, ``uses_0`` and ``uses_1``. The
    discount applies to each distinct word pair. Observed bigrams have probabilities ``p_0`` and
    ``p_1``. An unseen bigram's probability is its history's backoff weight (``freed``) times its
    symbol's ``backoff`` probability.
    """
    pair_sums = _columns_per_class("pairs", lambda c: F.sum(f"pairs_{c}"))
    vocabulary_df = counts_df.sparkSession.range(vocab_size).toDF("symbol")
    continuations_df = counts_df.groupBy("symbol").agg(
        F.sum("pairs").alias("pairs"), *pair_sums
    )
    symbol_counts = _columns_per_class(
        "kinds", lambda c: F.count_if(F.col(f"pairs_{c}") > 0)
    )
    totals = continuations_df.agg(
        F.sum("pairs").alias("pairs"), *pair_sums, *symbol_counts
    ).first()
    histories_df = counts_df.groupBy(F.col("history").alias("symbol")).agg(
        *_columns_per_class("total", lambda c: F.sum(f"uses_{c}")),
        *_columns_per_class("followers", lambda c: F.sum(f"pairs_{c}")),
    )

    def backoff_prob(c: int) -> Column:
        pooled_prob = (F.col("pairs") + 1 / vocab_size) / (totals["pairs"] + 1)
        discounted = F.greatest(F.col(f"pairs_{c}") - _DISCOUNT, F.lit(0))
        return (discounted + _DISCOUNT * totals[f"kinds_{c}"] * pooled_prob) / totals[
            f"pairs_{c}"
        ]

    def backoff_weight(c: int) -> Column:
        return F.coalesce(
            _DISCOUNT * F.try_divide(f"followers_{c}", f"total_{c}"), F.lit(1)
        )

    def bigram_prob(c: int) -> Column:
        discounted = F.col(f"uses_{c}") - _DISCOUNT * F.col(f"pairs_{c}")
        backoff_term = F.col(f"freed_{c}") * F.col(f"backoff_{c}")
        return discounted / F.greatest(f"total_{c}", F.lit(1)) + backoff_term

    unigrams_df = materialize(
        vocabulary_df.join(continuations_df, "symbol", "left")
        .join(histories_df, "symbol", "left")
        .fillna(0)
        .select(
            "*",
            *_columns_per_class("freed", backoff_weight),
            *_columns_per_class("backoff", backoff_prob),
        )
    )
    weights_df = unigrams_df.selectExpr(
        "symbol AS history", "total_0", "total_1", "freed_0", "freed_1"
    )
    backoff_df = unigrams_df.select("symbol", "backoff_0", "backoff_1")
    bigrams_df = skew_safe_join(counts_df, weights_df, ["history"], "inner")
    bigrams_df = skew_safe_join(bigrams_df, backoff_df, ["symbol"], "inner")
    return (
        bigrams_df.select("history", "symbol", *_columns_per_class("p", bigram_prob)),
        unigrams_df,
    )


@dataclass(frozen=True)
class _SparseLogRatios:
    """Log ratios for the sorted ``cells``. Unseen cells sum a history term and a symbol term."""

    cells: np.ndarray
    of_cell: np.ndarray
    of_history: np.ndarray
    of_symbol: np.ndarray

    def __getitem__(self, cells: np.ndarray) -> np.ndarray:
        indices = np.minimum(self.cells.searchsorted(cells), len(self.cells) - 1)
        history, symbol = np.divmod(cells, len(self.of_symbol))
        backoff_ratios = self.of_history[history] + self.of_symbol[symbol]
        return np.where(
            self.cells[indices] == cells, self.of_cell[indices], backoff_ratios
        )


@dataclass(frozen=True)
class ToxicityModel:
    """Toxicity classifier. ``log_ratios`` is log(P(toxic model) / P(non-toxic model)) by bigram."""

    cues: Sequence[str]
    log_ratios: _SparseLogRatios
    unit: float = 1.0
    slope: float = 0.0
    intercept: float = -math.inf

    def evidence(self, text: Column) -> Column:
        """Return the mean log-likelihood ratio per word, or null if the text has no words."""
        return map_column(
            text, partial(_make_scorer, self.cues, self.log_ratios), "double"
        )

    def score(self, text: Column) -> Column:
        log_odds = (
            self.slope * F.asinh(self.evidence(text) / self.unit) + self.intercept
        )
        return F.coalesce(1 / (1 + F.exp(-log_odds)), F.lit(0.0))


def _make_scorer(cues: Sequence[str], log_ratios: _SparseLogRatios) -> Callable:
    encoder = _CueEncoder(cues)

    def score_batch(texts: pa.Array) -> pa.Array:
        encoded = map(encoder.bigrams, map(_words, texts.to_pylist()))
        return pa.array(
            [log_ratios[cells].mean() if len(cells) else None for cells in encoded],
            "f8",
        )

    return score_batch


def _make_bigram_counter(cues: Sequence[str]) -> Callable:
    encoder = _CueEncoder(cues)

    def count_pairs(words: list[str]) -> list[tuple[str, int, int]]:
        bigrams = zip(
            map(" ".join, zip(["", *words], words)), encoder.bigrams(words).tolist()
        )
        return [(*bigram, count) for bigram, count in Counter(bigrams).items()]

    def count_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [count_pairs(_words(text)) for text in texts.to_pylist()],
            _BIGRAMS_ARROW_TYPE,
        )

    return count_batch


def _extract_word_contexts(texts: pa.Array) -> pa.Array:
    """For each text, map each distinct word to a checksum of its last occurrence's neighbours."""

    def hash_contexts(words: list[str]) -> dict[str, int]:
        contexts = dict(zip(words, zip(["", *words], [*words[1:], ""])))
        return {
            word: zlib.crc32(" ".join(context).encode())
            for word, context in contexts.items()
        }

    context_hashes = [hash_contexts(_words(text)) for text in texts.to_pylist()]
    return pa.array(context_hashes, pa.map_(pa.string(), pa.int64()))


def _learn_cues(examples_df: DataFrame) -> list[str]:
    """Select the words and stems associated with toxic texts by a G-test, strongest first.

    A word counts once per distinct context, so near-duplicate texts do not inflate its count.
    A candidate is pruned only if it starts with a stronger stem, since no word would map to it.
    """
    word = F.col("word")
    toxic = F.col("toxic")
    total = F.col("total")
    sums = F.sum("toxic").alias("toxic"), F.sum("total").alias("total")
    contexts = map_column(
        F.col("text"), lambda: _extract_word_contexts, "map<string, bigint>"
    )
    word_counts_df = materialize(
        examples_df.withColumn("contexts", contexts)
        .select(
            "toxic",
            F.lit(1).alias("total"),
            F.explode("contexts").alias("word", "context"),
        )
        .distinct()
        .groupBy("word")
        .agg(*sums)
    )
    toxic_count, total_count = word_counts_df.agg(*sums).first()
    if not toxic_count or toxic_count == total_count:
        return []
    base_rate = toxic_count / total_count
    non_toxic = total - toxic
    stems = (
        F.when(F.length(word) > n, F.concat(word[1:n], F.lit("-")))
        for n in _STEM_LENGTHS
    )
    g_statistic = 2 * toxic * F.ln(toxic / (total * base_rate))
    g_statistic += F.coalesce(
        2 * non_toxic * F.ln(non_toxic / (total * (1 - base_rate))), F.lit(0)
    )
    candidates_df = (
        word_counts_df.withColumn(
            "cue", F.explode(F.array_compact(F.array(word, *stems)))
        )
        .groupBy("cue")
        .agg(*sums)
        .where(toxic / base_rate >= _MIN_LIFT * non_toxic / (1 - base_rate))
        .where(g_statistic >= 1.5 * math.log(total_count))
        .orderBy(g_statistic.desc(), F.length("cue").desc(), "cue")
        .select("cue")
    )
    cues = {}
    for (cue,) in candidates_df.collect():
        if not any(stem in cues for stem in _stems(cue)):
            cues[cue] = True
    return list(cues)


def _count_bigrams(examples_df: DataFrame, cues: Sequence[str]) -> DataFrame:
    """Aggregate the bigram counts required by ``kneser_ney``."""
    vocab_size = len(cues) + 1
    pairs = map_column(
        F.col("text"),
        partial(_make_bigram_counter, cues),
        from_arrow_type(_BIGRAMS_ARROW_TYPE).simpleString(),
    )
    return (
        examples_df.withColumn("pairs", pairs)
        .select("toxic", F.inline("pairs"))
        .groupBy("cell", "words")
        .agg(
            *_columns_per_class(
                "uses", lambda c: F.sum(F.expr(f"if(toxic = {c}, uses, 0)"))
            )
        )
        .groupBy("cell")
        .agg(
            F.count("*").alias("pairs"),
            *_columns_per_class("pairs", lambda c: F.count_if(F.col(f"uses_{c}") > 0)),
            *_columns_per_class("uses", lambda c: F.sum(f"uses_{c}")),
        )
        .selectExpr(
            f"cell div {vocab_size} AS history", f"cell % {vocab_size} AS symbol", "*"
        )
        .drop("cell")
    )


def _fit_language_models(examples_df: DataFrame, cues: Sequence[str]) -> ToxicityModel:
    def collect_log_ratios(df: DataFrame, key: Column, *names: str) -> list[np.ndarray]:
        ratio_cols = (
            F.ln(F.col(f"{name}_1") / F.col(f"{name}_0")).alias(name) for name in names
        )
        table = df.select(key.alias("key"), *ratio_cols).toArrow().sort_by("key")
        return [column.to_numpy() for column in table.columns]

    vocab_size = len(cues) + 1
    bigrams_df, unigrams_df = kneser_ney(
        materialize(_count_bigrams(examples_df, cues)), vocab_size
    )
    cells, cell_ratios = collect_log_ratios(
        bigrams_df, F.col("history") * vocab_size + F.col("symbol"), "p"
    )
    _, history_ratios, symbol_ratios = collect_log_ratios(
        unigrams_df, F.col("symbol"), "freed", "backoff"
    )
    return ToxicityModel(
        cues, _SparseLogRatios(cells, cell_ratios, history_ratios, symbol_ratios)
    )


def _fit_logistic_regression(
    values: np.ndarray, labels: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Fit a logistic regression's slope and intercept. A small ridge penalty keeps them finite."""
    design = np.column_stack([values, np.ones(len(values))])
    ridge = 0.01
    coefficients = np.zeros(2)
    for _ in range(_NEWTON_STEPS):
        probs = (1 + np.tanh(design @ coefficients / 2)) / 2
        gradient = design.T @ (weights * (labels - probs)) - ridge * coefficients
        hessian = design.T * (weights * probs * (1 - probs)) @ design + ridge * np.eye(
            2
        )
        step = np.linalg.solve(hessian, gradient)
        coefficients += step / max(1.0, np.abs(step).max())
        if np.abs(step).max() < 1e-9:
            return coefficients
    warnings.warn(
        "The calibration of the toxicity scores has not converged", stacklevel=2
    )
    return coefficients


def _calibrate_model(
    model: ToxicityModel, examples_df: DataFrame, class_counts: dict
) -> ToxicityModel:
    """Fit the logistic calibration, reweighting examples to match the labelled class counts."""
    evidence_df = examples_df.select(
        model.evidence(F.col("text")).alias("evidence"), "toxic"
    ).dropna()
    evidence, labels = np.array(sorted(evidence_df.collect())).T
    scale = float(np.median(np.abs(evidence))) or 1.0
    weights = np.where(
        labels, class_counts[1] / labels.sum(), class_counts[0] / (1 - labels).sum()
    )
    slope, intercept = _fit_logistic_regression(
        np.arcsinh(evidence / scale), labels, weights / weights.mean()
    )
    return replace(model, unit=scale, slope=float(slope), intercept=float(intercept))


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, examples_per_class: int = EXAMPLES_PER_CLASS
) -> ToxicityModel:
    """Train on the full text of the documents that ``labels`` marks as ``toxic`` 1 or 0.

    At most ``examples_per_class`` labelled ids per class are sampled by hash, which bounds the data
    that is broadcast and collected. Null ids and labels are ignored, an id with both labels is
    treated as toxic, and texts are deduplicated within each class. If no cues are found, as with
    empty input or a single class, the model scores every text as 0.
    """
    labels_df = labels.where(F.col("toxic").isin(0, 1)).dropna(subset="doc_id")
    labels_df = materialize(
        labels_df.groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    )
    sort_keys = [F.xxhash64("doc_id"), F.col("doc_id")]
    sample_df = union_tables(
        labels_df.where(F.col("toxic") == label)
        .orderBy(sort_keys)
        .limit(examples_per_class)
        for label in _CLASSES
    )
    examples_df = docs.select("doc_id", text_or_empty().alias("text")).join(
        F.broadcast(sample_df), "doc_id"
    )
    examples_df = first_per_group(examples_df, ["doc_id"], [F.xxhash64("text")])
    examples_df = materialize(
        repartition_for_parallelism(examples_df.select("toxic", "text").distinct())
    )
    cues = _learn_cues(examples_df)
    if not cues:
        return ToxicityModel([], _SparseLogRatios(*np.zeros((4, 1))))
    class_counts = dict(labels_df.groupBy("toxic").count().collect())
    return _calibrate_model(
        _fit_language_models(examples_df, cues), examples_df, class_counts
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add or overwrite ``score``, the probability that the full text is toxic.

    Only the text is used, and a text that is null or has no words scores 0. Rows are scored
    independently without a shuffle, so duplicates are preserved, other columns pass through
    unchanged (including nulls), and empty input produces empty output.
    """
    return docs.withColumn("score", model.score(text_or_empty()))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score below ``threshold``, preserving all columns."""
    return unpack_row(
        pack_row(docs, score=model.score(text_or_empty())).where(
            F.col("score") < threshold
        )
    )
