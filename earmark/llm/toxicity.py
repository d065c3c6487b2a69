"""Score documents for toxicity based on lexicon hits and their surrounding words.

A hit's evidence is the reliability of its term at that edit distance multiplied by a context score,
which is high for an insult aimed at the reader and low for one that is quoted, reported or negated.
The document score increases with the total evidence and its density.
"""

import math
import re
from bisect import bisect
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from functools import lru_cache
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earmark.llm.lexicon import LexiconAutomaton, Match
from earmark.llm.logistic import sigmoid
from earmark.llm.workers import annotate

THRESHOLD = 0.3
CONTEXT_WORDS = 6

# Common English insults, used as the default lexicon before training.
INSULTS = (
    "asshole",
    "bastard",
    "bitch",
    "clown",
    "cretin",
    "disgusting",
    "dumbass",
    "idiot",
    "imbecile",
    "loser",
    "moron",
    "pathetic",
    "scum",
    "scumbag",
    "stupid",
    "trash",
    "worthless",
)
# Cue words indicating that a term is reported, negated, or aimed at the reader.
REPORTING_WORDS = frozenset(
    "called calling insult quoted said says slur term word wrote dijo disait nannte sagte".split()
)
NEGATION_WORDS = frozenset("aren isn never not wasn kein nicht nunca pas".split())
SECOND_PERSON_WORDS = frozenset(
    "you your yourself dich eres toi tu tú usted vous".split()
)
QUOTATION_MARKS = '"“”„«»'

# Matches an alphanumeric word, including inner symbols substituted for letters, or a single quotation mark.
_TOKEN_PATTERN = re.compile(rf"[^\W_]+(?:[*@$!]+[^\W_]+)*|[{QUOTATION_MARKS}]")
_QUOTES = frozenset(QUOTATION_MARKS)


class Context(NamedTuple):
    quoted: bool
    reported: bool
    negated: bool
    addressed: bool


class Hit(NamedTuple):
    word: str
    term: str
    edits: int
    context: Context


@dataclass(frozen=True)
class ToxicityModel:
    """Lexicon and weights for toxicity scoring. The defaults work untrained and serve as training priors."""

    terms: tuple[str, ...] = INSULTS
    # Values from 0 to 1, keyed by (term, edit distance). Missing keys fall back to ``prior_reliability``.
    reliability: Mapping[Match, float] = field(default_factory=dict)
    # The intercept, which gives a hit with no context cues nearly full weight, then one weight per ``Context`` field.
    context_weights: tuple[float, ...] = (2.5, -4.5, -3.5, -4.5, 1.5)
    # One weight per feature returned by ``document_features``.
    document_weights: tuple[float, ...] = (-5.0, 2.5, 2.0)

    def evidence(self, term: str, edits: int, context: Context) -> float:
        intercept, *weights = self.context_weights
        context_score = sigmoid(intercept + math.sumprod(weights, context))
        return float(
            self.reliability.get((term, edits), prior_reliability(edits))
            * context_score
        )

    def score(self, evidence: float, n_tokens: int) -> float:
        return float(
            sigmoid(
                math.sumprod(
                    self.document_weights, document_features(evidence, n_tokens)
                )
            )
        )


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel = ToxicityModel(),
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Add ``score`` (0 to 1), ``toxic`` (``score >= threshold``) and ``hits`` (the contributing lexicon matches).

    Scoring depends only on the text and needs no shuffle. A null or empty text gets the same score
    as any text with no hits.
    """

    def score_texts(texts: list[bytes]) -> Iterator[tuple]:
        for text in texts:
            words = tokens(text)
            hits = [
                (*hit[:3], model.evidence(*hit[1:]))
                for hit in find_hits(words, model.terms)
            ]
            yield model.score(sum(hit[-1] for hit in hits), len(words)), hits

    schema = "score double, hits array<struct<word: string, term: string, edits: int, evidence: double>>"
    return annotate(docs, score_texts, schema).withColumn(
        "toxic", F.col("score") >= threshold
    )


def prior_reliability(edits: int) -> float:
    return 0.8**edits


def document_features(evidence: float, n_tokens: int) -> tuple[float, float, float]:
    """Return the intercept term, log-scaled total evidence, and log-scaled evidence per 100 tokens."""
    return 1.0, math.log1p(evidence), math.log1p(100 * evidence / max(n_tokens, 10))


def tokens(text: bytes) -> list[str]:
    return _TOKEN_PATTERN.findall(text.decode(errors="replace").lower())


def find_hits(words: list[str], terms: tuple[str, ...]) -> list[Hit]:
    match_word = _get_automaton(terms).match
    matches = {word: match for word in set(words) if (match := match_word(word))}
    if not matches:
        return []
    quote_positions = [
        position for position, word in enumerate(words) if word in _QUOTES
    ]
    matched_words = (
        (position, word) for position, word in enumerate(words) if word in matches
    )
    return [
        Hit(word, *matches[word], _extract_context(words, position, quote_positions))
        for position, word in matched_words
    ]


def _extract_context(
    words: list[str], position: int, quote_positions: list[int]
) -> Context:
    before = words[max(position - CONTEXT_WORDS, 0) : position]
    after = words[position + 1 : position + 1 + CONTEXT_WORDS]
    n_quotes_before = bisect(quote_positions, position)
    return Context(
        quoted=n_quotes_before % 2 == 1 and n_quotes_before < len(quote_positions),
        reported=not REPORTING_WORDS.isdisjoint(before + after[:3]),
        negated=not NEGATION_WORDS.isdisjoint(before[-3:]),
        addressed=not SECOND_PERSON_WORDS.isdisjoint(before + after),
    )


@lru_cache(maxsize=1)
def _get_automaton(terms: tuple[str, ...]) -> LexiconAutomaton:
    """Return the automaton, cached per worker so that the states it has built are reused across tasks."""
    return LexiconAutomaton(terms)
