"""Train a toxicity lexicon and its weights from labelled documents.

Spark reads and aggregates the examples. Only their hits on a bounded term list are collected to the driver for fitting.
"""

from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import replace

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from earmark.llm.columns import text_or_empty
from earmark.llm.lexicon import STEM_WILDCARD
from earmark.llm.logistic import fit_logistic
from earmark.llm.toxicity import (
    Context,
    ToxicityModel,
    document_features,
    find_hits,
    prior_reliability,
    tokens,
)
from earmark.llm.workers import annotate
from earmark.sources.scratch import materialize

STEM_LENGTHS = range(4, 10)
MAX_CANDIDATES = 20_000
# Minimum ratio of a candidate term's frequency in toxic examples to its frequency in clean examples.
MIN_LIFT = 8
# A toxic example is fully covered once its hits reach both this count and this fraction of its tokens.
COVERAGE_HITS = 3
COVERAGE_FRACTION = 0.01
# Minimum coverage gain, measured in examples, for a term to be selected.
MIN_GAIN = 0.75
# Weight of the prior reliability, as a pseudo-count of hits.
PRIOR_HITS = 2


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    prior: ToxicityModel = ToxicityModel(),
    max_examples: int = 20_000,
    max_terms: int = 500,
) -> ToxicityModel:
    """Extend the prior's lexicon by up to ``max_terms`` words and stems, and fit all weights.

    ``labels`` has columns ``doc_id`` and ``toxic`` (0 or 1). At most ``max_examples`` labelled documents are
    sampled by id hash. Null labels and ids are ignored. Identical texts are deduplicated into one
    example, which is toxic if any of its labels is. Returns the prior unchanged unless both classes
    are present.
    """
    valid_labels_df = (
        labels.select("doc_id", F.col("toxic").cast("boolean")).dropna().distinct()
    )
    sampled_labels_df = valid_labels_df.orderBy(F.xxhash64("doc_id"), "toxic").limit(
        max_examples
    )
    joined_df = docs.select("doc_id", text_or_empty().alias("text")).join(
        F.broadcast(sampled_labels_df), "doc_id"
    )
    examples_df = materialize(
        joined_df.groupBy("text").agg(F.max("toxic").alias("toxic")), "examples"
    )
    if examples_df.agg(F.min("toxic") < F.max("toxic")).first()[0] is not True:
        return prior
    candidates = list(
        dict.fromkeys([*prior.terms, *_find_candidate_terms(examples_df)])
    )
    terms = _select_covering_terms(examples_df, candidates, len(prior.terms), max_terms)
    return _fit_weights(examples_df, replace(prior, terms=terms))


def _find_candidate_terms(examples_df: DataFrame) -> list[str]:
    """Return the words and stems with high lift in toxic examples, most frequent first."""
    words_df = annotate(
        examples_df,
        lambda texts: ((list(set(tokens(text))),) for text in texts),
        "words array<string>",
    )
    count_exprs = F.count_if("toxic").alias("in_toxic"), F.count_if(
        ~F.col("toxic")
    ).alias("in_clean")
    vocab_df = (
        words_df.select("toxic", F.explode("words").alias("word"))
        .groupBy("word")
        .agg(*count_exprs)
    )
    vocab_df = materialize(
        vocab_df.filter(F.length("word") > 2).filter(
            ~F.col("word").contains(STEM_WILDCARD)
        ),
        "vocabulary",
    )
    sum_exprs = F.sum("in_toxic").alias("in_toxic"), F.sum("in_clean").alias("in_clean")
    toxic_total, clean_total = (
        total or 1 for total in vocab_df.agg(*sum_exprs).first()
    )

    stems = [
        F.when(
            F.length("word") >= n,
            F.concat(F.substring("word", 1, n), F.lit(STEM_WILDCARD)),
        )
        for n in STEM_LENGTHS
    ]
    forms = F.array_compact(F.array("word", *stems))
    terms_df = (
        vocab_df.withColumn("term", F.explode(forms)).groupBy("term").agg(*sum_exprs)
    )
    lift = (F.col("in_toxic") / toxic_total) / ((F.col("in_clean") + 0.5) / clean_total)
    candidates_df = terms_df.filter((F.col("in_toxic") > 1) & (lift >= MIN_LIFT))
    ranked_df = candidates_df.orderBy(
        F.desc("in_toxic"), "in_clean", F.desc(F.length("term")), "term"
    )
    return [row.term for row in ranked_df.limit(MAX_CANDIDATES).collect()]


def _select_covering_terms(
    examples_df: DataFrame, candidates: list[str], n_prior_terms: int, max_terms: int
) -> tuple[str, ...]:
    """Keep the prior terms, then greedily add those that cover the most toxic and the fewest clean examples.

    An incidental word in a heavily duplicated toxic text has no gain once that text's toxic terms are selected.
    """
    term_to_id = {term: term_id for term_id, term in enumerate(candidates)}

    def count_terms(texts: list[bytes]) -> Iterator[tuple]:
        for words in map(tokens, texts):
            word_counts = enumerate(Counter(words).items())
            forms = (
                (slot, form, count)
                for slot, (word, count) in word_counts
                for form in _word_and_stems(word)
            )
            yield len(words), [
                (slot, term_to_id[form], count)
                for slot, form, count in forms
                if form in term_to_id
            ]

    term_counts_df = annotate(
        examples_df,
        count_terms,
        "n_tokens int, uses array<struct<slot: int, term: int, count: int>>",
    )
    table = term_counts_df.select(
        F.xxhash64("text").alias("example"), "toxic", "n_tokens", F.inline("uses")
    ).toArrow()
    table = table.sort_by([(name, "ascending") for name in ("example", "slot", "term")])
    example_ids, is_toxic, n_tokens, slots, term_ids, counts = (
        column.to_numpy() for column in table.columns
    )
    _, example_ids = np.unique(example_ids, return_inverse=True)
    word_keys = example_ids << 32 | slots
    coverage = counts / np.maximum(COVERAGE_HITS, COVERAGE_FRACTION * n_tokens)
    uncovered = np.ones(len(example_ids))

    selected_ids: list[int] = []
    while len(selected_ids) < min(n_prior_terms + max_terms, len(candidates)):
        best_id = len(selected_ids)
        if best_id >= n_prior_terms:
            gains = _coverage_gains(
                example_ids,
                term_ids,
                np.where(is_toxic, coverage, -coverage),
                uncovered,
                len(candidates),
            )
            best_id = int(gains.round(9).argmax())
            if gains[best_id] < MIN_GAIN:
                break
        selected_ids.append(best_id)
        np.subtract.at(
            uncovered, example_ids[term_ids == best_id], coverage[term_ids == best_id]
        )
        is_active = ~np.isin(word_keys, word_keys[term_ids == best_id]) & ~(
            is_toxic & (uncovered[example_ids] <= 0)
        )
        example_ids, is_toxic, term_ids, word_keys, coverage = (
            values[is_active]
            for values in (example_ids, is_toxic, term_ids, word_keys, coverage)
        )
    return tuple(candidates[term_id] for term_id in selected_ids)


def _coverage_gains(
    example_ids: np.ndarray,
    term_ids: np.ndarray,
    coverage: np.ndarray,
    uncovered: np.ndarray,
    n_terms: int,
) -> np.ndarray:
    """Return each term's coverage gain, halving its largest contribution so that no single text can qualify it."""
    pair_keys, pair_ids = np.unique(example_ids << 32 | term_ids, return_inverse=True)
    pair_gains = np.clip(
        np.bincount(pair_ids, coverage), -1, uncovered[pair_keys >> 32].clip(0)
    )
    pair_term_ids = pair_keys & 0xFFFFFFFF
    max_gains = np.zeros(n_terms)
    np.maximum.at(max_gains, pair_term_ids, pair_gains)
    return np.bincount(pair_term_ids, pair_gains, n_terms) - max_gains / 2


def _word_and_stems(word: str) -> Sequence[str]:
    return word, *(word[:n] + STEM_WILDCARD for n in STEM_LENGTHS if n <= len(word))


def _fit_weights(examples_df: DataFrame, prior: ToxicityModel) -> ToxicityModel:
    def count_hits(texts: list[bytes]) -> Iterator[tuple]:
        for words in map(tokens, texts):
            counts = Counter(hit[1:] for hit in find_hits(words, prior.terms))
            yield len(words), [
                (term, edits, list(context), n)
                for (term, edits, context), n in sorted(counts.items())
            ]

    schema = "n_tokens int, hits array<struct<term: string, edits: int, context: array<boolean>, n: int>>"
    rows = sorted(
        annotate(examples_df, count_hits, schema)
        .select("toxic", "n_tokens", "hits")
        .collect()
    )
    hits = [(row.toxic, hit) for row in rows for hit in row.hits]

    # Toxic texts also contain benign uses of a term, assumed to occur at the same per-token rate as in clean texts.
    n_tokens, hit_counts = Counter(), Counter()
    for row in rows:
        n_tokens[row.toxic] += row.n_tokens + 1
    for is_toxic, hit in hits:
        hit_counts[hit.term, hit.edits, is_toxic] += hit.n
    reliability = dict(prior.reliability)
    for match in {key[:2] for key in hit_counts}:
        toxic_hits = hit_counts[*match, True]
        clean_hits = hit_counts[*match, False]
        excess_hits = max(toxic_hits - clean_hits * n_tokens[True] / n_tokens[False], 0)
        pseudo_count = PRIOR_HITS * reliability.get(match, prior_reliability(match[1]))
        reliability[match] = (excess_hits + pseudo_count) / (
            toxic_hits + clean_hits + PRIOR_HITS
        )

    context_weights = fit_logistic(
        np.array([(1, *hit.context) for _, hit in hits], float),
        np.array([is_toxic for is_toxic, _ in hits], float),
        prior.context_weights,
        pull=20 + len(hits) / 2,
        counts=np.array([reliability[hit.term, hit.edits] for _, hit in hits]),
    )
    model = replace(
        prior, reliability=reliability, context_weights=tuple(context_weights.tolist())
    )

    def compute_evidence(hit: Row) -> float:
        return hit.n * model.evidence(hit.term, hit.edits, Context(*hit.context))

    evidence_totals = (sum(map(compute_evidence, row.hits)) for row in rows)
    features = np.array(
        [
            document_features(total, row.n_tokens)
            for total, row in zip(evidence_totals, rows)
        ]
    )
    weights = fit_logistic(
        features,
        np.array([row.toxic for row in rows], float),
        prior.document_weights,
        pull=1,
    )
    return replace(model, document_weights=tuple(weights.tolist()))
