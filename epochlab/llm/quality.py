"""Quality filtering using weak supervision.

Each rule votes for a document, votes against it or abstains. No labels are needed: expectation-
maximisation uses the agreement between rules to estimate each rule's accuracy on good and bad
documents, and the votes are then combined into the probability that a document is good. A document
can therefore fail a low-accuracy rule and still be kept.

All per-document work uses built-in Spark expressions. Fitting needs only the document count per
vote pattern, and there are at most ``3 ** n_rules`` patterns.
"""

import math
import warnings
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epochlab.llm.corpus import WORD, count_matches, text_or_empty, split_words
from epochlab.storage import materialize

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
MAX_RULES = 12


@dataclass(frozen=True)
class LabelingRule:
    """A labeling function defined by a SQL expression over ``compute_text_metrics`` columns.

    A value at or beyond ``good`` is a vote for the document, and one at or beyond ``bad`` is a vote
    against it. The rule abstains if the value is null or between the two thresholds.
    """

    name: str
    measure: str
    good: float
    bad: float

    def vote(self) -> Column:
        normalized = (F.expr(self.measure) - self.bad) / (self.good - self.bad)
        return F.when(normalized >= 1, 1).when(normalized <= 0, -1).otherwise(0)


RULES = (
    LabelingRule("symbols", "try_divide(n_symbols, n_words)", good=0.02, bad=0.1),
    LabelingRule(
        "word_length", "abs(try_divide(word_chars, n_words) - 7)", good=3, bad=4.5
    ),
    LabelingRule(
        "repeated_lines", "try_divide(n_dup_lines, n_lines)", good=0.1, bad=0.4
    ),
    LabelingRule(
        "repeated_phrases", "try_divide(n_repeat_words, n_words)", good=0.2, bad=0.5
    ),
    LabelingRule(
        "vocabulary", "try_divide(ln(n_distinct_words), ln(n_words))", good=0.8, bad=0.7
    ),
    LabelingRule("capitals", "try_divide(n_capitals, word_chars)", good=0.15, bad=0.4),
    LabelingRule(
        "non_letters", "try_divide(n_non_letters, word_chars)", good=0.1, bad=0.15
    ),
    LabelingRule(
        "letterless_words",
        "try_divide(n_letterless_words, n_words)",
        good=0.05,
        bad=0.2,
    ),
    LabelingRule(
        "function_words", "try_divide(n_short_words, n_words)", good=0.15, bad=0.05
    ),
)

# Short alphabetic words approximate function words, avoiding per-language stop word lists.
_SHORT_WORD = r"\s\p{L}{1,4}+[.,;:]?(?!\S)"
_LETTERLESS_WORD = r"\s[^\s\p{L}]++(?!\S)"

_POSITION_BITS = 31


def _trigram_at(words: Column, pos: Column) -> list[Column]:
    return [F.get(words, pos), F.get(words, pos + 1), F.get(words, pos + 2)]


def _filter_repeated(sorted_items: Column, key: Callable[[Column], Column]) -> Column:
    """Return the elements of a sorted array that share a key with an adjacent element."""

    def is_duplicate(item: Column, index: Column) -> Column:
        prev_key, next_key = (
            key(F.get(sorted_items, index + offset)) for offset in (-1, 1)
        )
        return (key(item) == prev_key) | (key(item) == next_key)

    return F.filter(sorted_items, is_duplicate)


def _hash_trigrams(words: Column) -> Column:
    """Return word trigrams as sorted integers: hash in the high bits, position in the low bits."""

    def encode_trigram(_word: Column, pos: Column) -> Column:
        return F.shiftleft(
            F.xxhash64(*_trigram_at(words, pos)), _POSITION_BITS
        ).bitwiseOR(pos)

    start_words = F.slice(words, 1, F.greatest(F.size(words) - 2, F.lit(0)))
    return F.sort_array(F.transform(start_words, encode_trigram))


def _resolve_repeated_trigrams(words: Column, trigram_hashes: Column) -> Column:
    """Resolve the few trigrams with repeated hashes to sorted phrases, to rule out collisions."""

    def decode_trigram(encoded: Column) -> Column:
        pos = encoded.bitwiseAND((1 << _POSITION_BITS) - 1).cast("int")
        return F.struct(
            F.concat_ws(" ", *_trigram_at(words, pos)).alias("phrase"), pos.alias("at")
        )

    candidates = _filter_repeated(
        trigram_hashes, lambda encoded: F.shiftright(encoded, _POSITION_BITS)
    )
    return F.sort_array(F.transform(candidates, decode_trigram))


def _count_repeated_words(trigrams: Column) -> Column:
    starts = _filter_repeated(trigrams, lambda trigram: trigram.phrase).at
    word_positions = F.transform(starts, lambda pos: F.array(pos, pos + 1, pos + 2))
    return F.size(F.array_distinct(F.flatten(word_positions)))


def compute_text_metrics(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and the metrics used by labeling rules, computed over each full text."""
    words = F.col("words")
    lines = F.col("lines")
    padded_text = F.concat(F.lit(" "), "text")
    metrics = {
        "n_words": F.size(words),
        "word_chars": F.length(F.concat_ws("", words)),
        "n_symbols": count_matches("text", r"[#*$%&|<>]"),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": _count_repeated_words(F.col("windows")),
        "n_lines": F.size(lines),
        "n_distinct_words": F.size(F.array_distinct(words)),
        "n_capitals": count_matches("text", r"\p{Lu}"),
        "n_non_letters": count_matches("text", r"[^\p{L}\s\p{M}]"),
        "n_letterless_words": count_matches(padded_text, _LETTERLESS_WORD),
        "n_short_words": count_matches(padded_text, _SHORT_WORD),
    }
    return (
        docs.select("doc_id", text_or_empty().alias("text"))
        .withColumn("words", split_words(F.col("text")))
        .withColumn(
            "lines", F.filter(F.split("text", "\n"), lambda line: line.rlike(WORD))
        )
        .withColumn("hashed", _hash_trigrams(words))
        .withColumn("windows", _resolve_repeated_trigrams(words, F.col("hashed")))
        .select(
            "doc_id",
            *(value.cast("long").alias(name) for name, value in metrics.items()),
        )
    )


@dataclass(frozen=True)
class LabelModel:
    """The prior probability of a good document, and each rule's accuracy on good and bad ones."""

    good_share: float
    accuracies: Sequence[tuple[float, float]]

    def prior_log_odds(self) -> float:
        return math.log(self.good_share / (1 - self.good_share))

    def vote_weights(self) -> list[tuple[float, float, float]]:
        """Return each rule's log-odds weights for a negative vote, abstention and positive vote.

        Rules that are no better than chance get zero weight, so a vote is never inverted.
        """
        return [
            (
                min(math.log((1 - good_acc) / bad_acc), 0.0),
                0.0,
                max(math.log(good_acc / (1 - bad_acc)), 0.0),
            )
            for good_acc, bad_acc in self.accuracies
        ]

    def probability(self, votes: Column) -> Column:
        weights = enumerate(self.vote_weights())
        evidence = sum(
            F.lit(list(weight))[votes[rule_index] + 1] for rule_index, weight in weights
        )
        return 1 / (1 + F.exp(-(evidence + self.prior_log_odds())))


# Prior on rule accuracy, and its strength as a pseudo-count of votes. This smoothing keeps the
# fit stable on a small corpus, or on one without any bad documents.
_PRIOR_ACCURACY = 0.8
_PRIOR_VOTES = 5

_TOLERANCE = 1e-7
_EM_STEPS = 5000


def _m_step(
    pattern_counts: Mapping[tuple, int],
    good_counts: Mapping[tuple, float],
    n_rules: int,
) -> LabelModel:
    """Estimate model parameters from the expected number of good documents per vote pattern."""
    bad_counts = {
        votes: count - good_counts[votes] for votes, count in pattern_counts.items()
    }

    def estimate_accuracy(
        counts: Mapping[tuple, float], rule_index: int, correct_vote: int
    ) -> float:
        n_correct = sum(
            count
            for votes, count in counts.items()
            if votes[rule_index] == correct_vote
        )
        n_votes = sum(count for votes, count in counts.items() if votes[rule_index])
        return (n_correct + _PRIOR_ACCURACY * _PRIOR_VOTES) / (n_votes + _PRIOR_VOTES)

    return LabelModel(
        (sum(good_counts.values()) + 1) / (sum(pattern_counts.values()) + 2),
        [
            (estimate_accuracy(good_counts, i, 1), estimate_accuracy(bad_counts, i, -1))
            for i in range(n_rules)
        ],
    )


def fit_label_model(pattern_counts: Mapping[tuple, int], n_rules: int) -> LabelModel:
    """Fit the label model by expectation-maximisation on document counts per vote pattern."""
    good_counts = {
        votes: count / 2 ** votes.count(-1) for votes, count in pattern_counts.items()
    }
    for _ in range(_EM_STEPS):
        model = _m_step(pattern_counts, good_counts, n_rules)
        weights, prev_counts = model.vote_weights(), dict(good_counts)
        for votes, count in pattern_counts.items():
            evidence = sum(weight[vote + 1] for weight, vote in zip(weights, votes))
            good_counts[votes] = count / (
                1 + math.exp(-evidence - model.prior_log_odds())
            )
        delta = sum(
            abs(good_counts[votes] - prev_counts[votes]) for votes in pattern_counts
        )
        if delta <= _TOLERANCE * sum(pattern_counts.values()):
            return model
    warnings.warn(
        "The accuracies of the quality rules have not converged", stacklevel=2
    )
    return model


def score_quality(
    docs: DataFrame, rules: Sequence[LabelingRule] = RULES, min_probability: float = 0.5
) -> DataFrame:
    """Return each document's metrics, ``votes``, ``quality``, ``base_failed`` and ``kept``.

    ``quality`` is the posterior probability of being good, from a model fitted on all of ``docs``.
    A document is kept if it reaches ``min_probability`` and passes the base check: at least fifty
    words, with at most half in repeated phrases. Null and empty texts have no words, so they fail.
    Null ids and duplicate rows are scored normally, texts are never truncated, other columns are
    ignored, and empty input produces empty output.
    """
    if not 0 < len(rules) <= MAX_RULES:
        raise ValueError(
            f"Give 1 to {MAX_RULES} rules, so that the patterns of votes stay few"
        )
    votes = F.array(*(rule.vote() for rule in rules))
    doc_votes = materialize(compute_text_metrics(docs)).withColumn("votes", votes)
    pattern_counts = sorted(doc_votes.groupBy("votes").count().collect())
    model = fit_label_model(
        {tuple(pattern): count for pattern, count in pattern_counts}, len(rules)
    )
    n_words = F.col("n_words")
    is_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * n_words
    return (
        doc_votes.withColumn("quality", model.probability(F.col("votes")))
        .withColumn("base_failed", (n_words < MIN_WORDS) | is_repetitive)
        .withColumn(
            "kept", ~F.col("base_failed") & (F.col("quality") >= min_probability)
        )
    )
