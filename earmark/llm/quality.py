"""Text quality rules, with the results stored as a failure bitmask per document.

Scanning the texts is the only expensive step, so it happens once: ``evaluate_rules`` computes the metrics
of every text and sets one bit per failed rule. A policy is then a mask over these bits, and each rule's
impact is computed from a histogram of the bitmasks. Neither needs to rescan the texts.
"""

from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from earmark.llm.workers import annotate
from earmark.sources.tables import StoredTable

METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
    "n_upper_words",
    "n_digits",
    "n_cut_off_lines",
)

# The failure condition of each rule. A rule's position determines its bit, so append new rules at the end.
RULES = {
    "too_short": "n_words < 50",
    "repetitive": "100 * n_repeat_words > 50 * n_words",
    "symbols": "100 * n_symbols > 10 * n_words",
    "duplicate_lines": "100 * n_dup_lines > 30 * n_lines AND 100 * n_repeat_words > 30 * n_words",
    "shouting": "100 * n_upper_words > 50 * n_words",
    "odd_word_length": "word_chars < 3 * n_words OR word_chars > 12 * n_words",
    "mostly_digits": "100 * n_digits > 40 * word_chars",
    "cut_off_lines": "n_cut_off_lines > 1 AND 100 * n_cut_off_lines > 30 * n_lines",
}

_SYMBOLS = b"#*$%&|<>"
_DIGITS = b"0123456789"
_ELLIPSES = (b"...", "…".encode())
# Whitespace and UTF-8 continuation bytes.
_NON_WORD_BYTES = b" \t\n\v\f\r" + bytes(range(0x80, 0xC0))


@dataclass(frozen=True)
class QualityPolicy:
    """A versioned set of rules. Use a new version when changing the rules, so that old results stay traceable."""

    version: str
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        return sum(map(rule_bit, set(self.rules)))

    def failures(self) -> Column:
        """Return ``failure_bits`` masked to the rules that this policy enforces."""
        return F.col("failure_bits").bitwiseAND(self.mask)


MINIMAL_POLICY = QualityPolicy("minimal-1", ("too_short", "repetitive"))
STANDARD_POLICY = QualityPolicy(
    "standard-1",
    (
        *MINIMAL_POLICY.rules,
        "symbols",
        "duplicate_lines",
        "shouting",
        "odd_word_length",
        "mostly_digits",
        "cut_off_lines",
    ),
)


def rule_bit(rule: str) -> int:
    return 1 << list(RULES).index(rule)


def evaluate_rules(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, the ``METRIC_COLUMNS`` and ``failure_bits`` for each document, without a shuffle.

    A null or empty text gets 0 for every metric and fails only ``too_short``. Duplicate rows and rows
    with null ids are evaluated like any other. All other input columns are dropped.
    """
    schema = ", ".join(f"{name} long" for name in METRIC_COLUMNS)
    metrics = annotate(
        docs.select("doc_id", "text"),
        lambda texts: map(_compute_metrics, texts),
        schema,
    )
    bits = (
        F.when(F.expr(condition), rule_bit(rule)).otherwise(0).cast("long")
        for rule, condition in RULES.items()
    )
    return metrics.select(
        "doc_id",
        *METRIC_COLUMNS,
        reduce(lambda a, b: a.bitwiseOR(b), bits).alias("failure_bits"),
    )


def write_rule_results(docs: DataFrame, path: str) -> DataFrame:
    """Write the rule results as a new version of the table at ``path`` and read them back."""
    table = StoredTable(docs.sparkSession, path)
    table.replace(evaluate_rules(docs))
    return table.read()


def apply_policy(
    rule_results: DataFrame, policy: QualityPolicy = STANDARD_POLICY
) -> DataFrame:
    """Add ``policy`` (its version), ``kept`` and ``failed_rules`` (the enforced rules that the document fails)."""
    failed_rules = [
        F.when(policy.failures().bitwiseAND(rule_bit(rule)) != 0, rule)
        for rule in RULES
    ]
    return rule_results.withColumns(
        {
            "policy": F.lit(policy.version),
            "kept": policy.failures() == 0,
            "failed_rules": F.array_compact(F.array(*failed_rules)),
        }
    )


def compute_ablations(
    rule_results: DataFrame,
    policies: Sequence[QualityPolicy] = (MINIMAL_POLICY, STANDARD_POLICY),
) -> DataFrame:
    """For each policy and rule, compute the effect of toggling only that rule.

    ``failed_docs`` counts the documents that fail the rule. ``decided_docs`` counts those among them that fail
    no other rule of the policy, and ``decided_words`` is their word count. Disabling an ``enforced`` rule
    would keep these documents, and enabling any other rule would filter them out.
    """
    histogram = rule_results.groupBy("failure_bits").agg(
        F.count("*").alias("docs"), F.sum("n_words").alias("words")
    )
    ablations = [
        F.struct(
            *map(
                F.lit,
                (
                    policy.version,
                    rule,
                    rule in policy.rules,
                    rule_bit(rule),
                    policy.mask,
                ),
            )
        )
        for policy in policies
        for rule in RULES
    ]
    exploded = histogram.select(
        "*",
        F.inline(F.array(*ablations)).alias(
            "policy", "rule", "enforced", "bit", "mask"
        ),
    )
    return exploded.groupBy("policy", "rule", "enforced").agg(
        F.expr("sum(if(failure_bits & mask = 0, docs, 0)) AS kept_docs"),
        F.expr("sum(if(failure_bits & bit = bit, docs, 0)) AS failed_docs"),
        F.expr("sum(if(failure_bits & (mask | bit) = bit, docs, 0)) AS decided_docs"),
        F.expr("sum(if(failure_bits & (mask | bit) = bit, words, 0)) AS decided_words"),
    )


def _compute_metrics(text: bytes) -> tuple[int, ...]:
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    return (
        len(words),
        len(text.translate(None, _NON_WORD_BYTES)),
        len(text) - len(text.translate(None, _SYMBOLS)),
        len(lines),
        len(lines) - len(set(lines)),
        _count_repeated_trigram_words(words),
        sum(map(bytes.isupper, words)),
        len(text) - len(text.translate(None, _DIGITS)),
        sum(line.rstrip().endswith(_ELLIPSES) for line in lines),
    )


def _count_repeated_trigram_words(words: list[bytes]) -> int:
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    if len(counts) == len(trigrams):
        return 0
    starts = [
        start for start, count in enumerate(map(counts.get, trigrams)) if count > 1
    ]
    return len({start + offset for start in starts for offset in range(3)})
