"""Detect credentials by pattern or by randomness. No Python runs on the executors.

Matches of known patterns are always reported. Any other long token that mixes cases, or letters and digits, goes
through a set of randomness tests. The thresholds are calibrated with decoys (Elias and Gygi, 2007): concatenated
words from the corpus itself, which are known not to be secrets. A token's p-value is the fraction of same-length
decoys that look at least as random, and the Benjamini-Hochberg procedure turns the p-values into one threshold
per length. Short tokens, which are harder to distinguish from ordinary words, therefore get stricter thresholds.
"""

from collections import Counter, defaultdict
from collections.abc import Mapping, Sequence
from itertools import count
from string import ascii_letters, ascii_uppercase, digits

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from earmark.llm.columns import (
    bind_once,
    make_struct,
    text_or_empty,
    with_struct_fields,
)
from earmark.llm.letter_runs import compute_run_counts
from earmark.llm.randomness import (
    randomness_statistics,
    min_uppercase_count,
    letter_randomness_statistics,
)
from earmark.llm.spans import find_matches, redact, drop_covered_spans

_ASSIGNMENT_PATTERN = r"""(?i)(?:password|passwd|secret|token|api_?key)["']? *+[:=] *+["']?([A-Za-z0-9+/_.=-]+)"""
MIN_ASSIGNED_CHARS = 6
# Maps each known kind of secret to its pattern.
SECRET_PATTERNS = {
    "assign": _ASSIGNMENT_PATTERN,
    "access": "AKIA[A-Z0-9]{16,}",
    "hex": "[0-9a-f]{24,}",
}
KINDS = (*SECRET_PATTERNS, "random")

MIN_TOKEN_CHARS = 16
# One random string in a thousand exceeds this deviation. Tokens above it never count as random, regardless
# of the decoy scores. The same bound applies separately to the character-class chi-squared.
MAX_DEVIATION = 20
# From this length on, the lack of digits alone puts every possible decoy above that bound, so the p-value is 0.
DECOY_LENGTH_LIMIT = next(
    length
    for length in count(MIN_TOKEN_CHARS)
    if min_uppercase_count(length, MAX_DEVIATION) is None
)

# The JVM matches explicitly listed characters faster than ranges.
_TOKEN_CHAR_PATTERN = f"[{ascii_letters}{digits}+/_-]"
_TOKEN_PATTERN = f"{_TOKEN_CHAR_PATTERN}{{{MIN_TOKEN_CHARS},}}+"
_PLAIN_WORD_PATTERN = (
    f"(?<!{_TOKEN_CHAR_PATTERN})[{ascii_uppercase}]?[a-z]++(?!{_TOKEN_CHAR_PATTERN})"
)
# Scores are quantised to tenths, which keeps their histogram small and exact.
_SCORE_SCALE = 10
_NON_RANDOM_SCORE = 2 * MAX_DEVIATION * _SCORE_SCALE + 1


def find_secrets(docs: DataFrame, false_discovery_rate: float = 0.01) -> DataFrame:
    """Add ``spans``, as ``(kind, start, end)`` sorted by start and then in ``KINDS`` order, and ``redacted_text``.

    The span of an assignment runs from its keyword to the end of its value. A token of kind ``random``
    is dropped if it lies within a match of a known pattern. A null or empty text has no spans and is copied
    to ``redacted_text`` unchanged. The corpus is scanned three times, and only distinct tokens and counts are shuffled.
    """
    return mark_secrets(docs, fit_randomness_thresholds(docs, false_discovery_rate))


def fit_randomness_thresholds(
    docs: DataFrame, false_discovery_rate: float = 0.01
) -> dict[int, int]:
    """Return, for each token length, the highest deviation score at which a token is classified as random.

    Tokens are deduplicated, while decoys are counted per occurrence. A length gets no threshold if it has no
    tokens, or if its decoys are too few, or look too random, to allow any discovery at the given rate.
    The threshold at ``DECOY_LENGTH_LIMIT`` also applies to all longer tokens.
    """
    value = F.col("value")
    candidates = F.filter(
        F.regexp_extract_all(text_or_empty(), F.lit(_TOKEN_PATTERN), 0),
        _is_candidate_key,
    )
    token_histograms = _collect_score_histograms(
        docs.select(F.explode(candidates).alias("value"))
        .distinct()
        .select(_capped_length(value), _score_token(value))
    )
    lengths = sorted(
        n
        for n, histogram in token_histograms.items()
        if n < DECOY_LENGTH_LIMIT and min(histogram) < _NON_RANDOM_SCORE
    )
    decoy_histograms = (
        _collect_score_histograms(_score_decoys(docs, lengths)) if lengths else {}
    )
    thresholds = {
        length: _select_fdr_threshold(
            token_histograms[length], histogram, false_discovery_rate
        )
        for length, histogram in decoy_histograms.items()
    }
    if DECOY_LENGTH_LIMIT in token_histograms:
        thresholds[DECOY_LENGTH_LIMIT] = _NON_RANDOM_SCORE - 1
    return {
        length: threshold
        for length, threshold in thresholds.items()
        if threshold is not None
    }


def mark_secrets(docs: DataFrame, thresholds: Mapping[int, int]) -> DataFrame:
    """Add the columns of ``find_secrets`` using previously fitted thresholds, in one pass without a shuffle."""
    text = text_or_empty()
    threshold_by_length = F.lit(
        [thresholds.get(length, -1) for length in range(DECOY_LENGTH_LIMIT + 1)]
    )
    validators = {
        "assign": lambda value: F.length(
            F.regexp_extract(value, _ASSIGNMENT_PATTERN, 1)
        )
        >= MIN_ASSIGNED_CHARS,
        "random": lambda value: _is_candidate_key(value)
        & (_score_token(value) <= threshold_by_length[_capped_length(value)]),
    }

    def find_spans(kind: str, pattern: str) -> Column:
        matches = find_matches(text, pattern)
        if kind in validators:
            matches = F.filter(matches, lambda match: validators[kind](match["value"]))
        rank = F.lit(KINDS.index(kind))
        return F.transform(
            matches,
            lambda match: make_struct(
                start=match["start"], rank=rank, end=match["end"]
            ),
        )

    def filter_and_label(spans: Column) -> Column:
        kinds = F.lit(list(KINDS))
        filtered_spans = drop_covered_spans(
            spans, always=lambda span: span["rank"] < len(SECRET_PATTERNS)
        )
        return F.transform(
            filtered_spans,
            lambda span: make_struct(
                kind=kinds[span["rank"]], start=span["start"], end=span["end"]
            ),
        )

    all_spans = F.concat(
        *(
            find_spans(*entry)
            for entry in {**SECRET_PATTERNS, "random": _TOKEN_PATTERN}.items()
        )
    )
    annotated = with_struct_fields(
        docs, make_struct(spans=bind_once(F.sort_array(all_spans), filter_and_label))
    )
    return annotated.withColumn("redacted_text", redact(F.col("text"), F.col("spans")))


def _is_candidate_key(value: Column) -> Column:
    """Return whether a token should be tested. Numbers and lowercase, uppercase or capitalised words are skipped."""
    return ~value.rlike("^(?:[0-9+/_-]++|[A-Z]?[a-z+/_-]++|[A-Z+/_-]++)$")


def _score_decoys(docs: DataFrame, lengths: Sequence[int]) -> DataFrame:
    """Return the length and score of every decoy.

    Every word of every text starts one decoy of each length that the remaining text can fill: the words
    from that point on are capitalised, concatenated and truncated to that length. Decoys with too few words
    skip the randomness tests, since they would always get ``_NON_RANDOM_SCORE``.
    """
    words = F.regexp_extract_all(text_or_empty(), F.lit(_PLAIN_WORD_PATTERN), 0)
    concatenated = F.array_join(F.transform(words, _capitalise_ascii), "")
    counts = compute_run_counts(
        docs,
        concatenated,
        {length: min_uppercase_count(length, MAX_DEVIATION) for length in lengths},
    )
    statistics = counts.withColumns(
        letter_randomness_statistics(**{name: F.col(name) for name in counts.columns})
    )
    return statistics.select(
        "length", _quantise_score(F.col("deviation"), F.col("classes")).alias("grade")
    )


def _capitalise_ascii(word: Column) -> Column:
    """Capitalise the first letter of an ASCII word, avoiding the expensive Unicode handling in ``upper``."""
    return F.overlay(
        word, F.char(F.ascii(word).bitwiseAND(~(ord("a") - ord("A")))), 1, 1
    )


def _collect_score_histograms(scores: DataFrame) -> dict[int, Counter]:
    """Collect a score histogram for each length. Counts are partially aggregated before the shuffle."""
    histograms = defaultdict(Counter)
    for length, score, frequency in (
        scores.toDF("length", "grade").groupBy("length", "grade").count().collect()
    ):
        histograms[length][score] = frequency
    return histograms


def _select_fdr_threshold(
    token_histogram: Counter, decoy_histogram: Counter, false_discovery_rate: float
) -> int | None:
    """Return the highest score whose p-value is at most the rate times the fraction of tokens it flags, or None."""
    threshold, n_tokens, n_decoys = None, 0, 0
    for score in sorted({*token_histogram, *decoy_histogram} - {_NON_RANDOM_SCORE}):
        n_tokens = n_tokens + token_histogram[score]
        n_decoys = n_decoys + decoy_histogram[score]
        if (n_decoys + 1) / (
            decoy_histogram.total() + 1
        ) <= false_discovery_rate * n_tokens / token_histogram.total():
            threshold = score
    return threshold


def _capped_length(value: Column) -> Column:
    return F.least(F.length(value), F.lit(DECOY_LENGTH_LIMIT))


def _score_token(value: Column) -> Column:
    return bind_once(
        randomness_statistics(value),
        lambda stats: _quantise_score(stats["deviation"], stats["classes"]),
    )


def _quantise_score(deviation: Column, classes: Column) -> Column:
    """Return ``deviation + classes`` in tenths, or ``_NON_RANDOM_SCORE`` if either exceeds ``MAX_DEVIATION``."""
    score = F.ceil((deviation + classes) * _SCORE_SCALE)
    return F.when(
        (classes <= MAX_DEVIATION) & (deviation <= MAX_DEVIATION), score
    ).otherwise(_NON_RANDOM_SCORE)
