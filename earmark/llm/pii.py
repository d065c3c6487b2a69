"""Detect and redact personal data (PII). No Python runs on the executors, and nothing is shuffled.

High-recall patterns generate overlapping candidate spans, boosted trees score each by format and context,
and a calibrated threshold per kind filters them. Valid matches of the strict formats are always included.
"""

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from earmark.llm.boosting import BoostedTrees
from earmark.llm.columns import (
    bind_once,
    make_struct,
    text_or_empty,
    with_struct_fields,
)
from earmark.llm.logistic import fit_logistic, sigmoid
from earmark.llm.pii_candidates import KINDS, find_candidate_spans, find_strict_spans
from earmark.llm.spans import redact, drop_covered_spans


@dataclass(frozen=True)
class SpanModel:
    """Boosted trees, a linear calibration from margin to log odds, and a probability threshold per PII kind."""

    trees: BoostedTrees
    intercept: float
    slope: float
    thresholds: Mapping[str, float]

    def probability(self, features: Column) -> Column:
        return 1 / (
            1 + F.exp(-self.intercept - self.slope * self.trees.margin(features))
        )

    def threshold(self, kind: Column) -> Column:
        return F.create_map(
            *(F.lit(part) for entry in self.thresholds.items() for part in entry)
        )[kind]


def train_span_model(
    annotated: DataFrame, min_precision: float = 0.95, max_candidates: int = 50_000
) -> SpanModel:
    """Fit a model to documents with ``text`` and ``spans``, an array of ``(kind, start, end)``.

    A candidate is labelled positive if it exactly matches an annotated span; null ``spans`` are treated as
    empty. At most ``max_candidates`` are sampled by hash. Candidates from a third of the texts are held out
    from tree training. They are used to calibrate the probabilities (Platt, 1999) and to select, for each
    kind, the lowest threshold of at least 0.5 that achieves ``min_precision``.
    """

    def matches_candidate(span: Column) -> Column:
        return (
            (span["kind"] == F.col("kind"))
            & (span["start"] == F.col("start"))
            & (span["end"] == F.col("end"))
        )

    is_positive = F.coalesce(F.exists("spans", matches_candidate), F.lit(False))
    candidates = annotated.select(
        "text", "spans", F.inline(find_candidate_spans(text_or_empty()))
    ).select(
        F.xxhash64("text", "kind", "start", "end").alias("lot"),
        "kind",
        "features",
        is_positive.alias("is_right"),
        (F.pmod(F.xxhash64("text"), F.lit(3)) == 0).alias("is_held_out"),
    )
    rows = candidates.orderBy(*candidates.columns).limit(max_candidates).collect()
    if len({row.is_right for row in rows if not row.is_held_out}) < 2:
        raise ValueError("training needs both right and wrong candidates")
    _, kinds, features, labels, held_out = map(np.array, zip(*rows))

    trees = BoostedTrees.fit(features[~held_out], labels[~held_out])
    kinds, labels, margins = (
        kinds[held_out],
        labels[held_out],
        trees.margins(features[held_out]),
    )
    intercept, slope = fit_logistic(
        np.column_stack([np.ones_like(margins), margins]), labels, (0, 1), pull=1
    ).tolist()
    probs = sigmoid(intercept + slope * margins)
    thresholds = {
        kind: _select_threshold(
            probs[kinds == kind], labels[kinds == kind], min_precision
        )
        for kind in KINDS
    }
    return SpanModel(trees, intercept, slope, thresholds)


def find_personal_data(docs: DataFrame, model: SpanModel) -> DataFrame:
    """Add ``spans``, sorted by start offset, and ``redacted_text``, with each span replaced by its kind.

    A span is ``(kind, start, end, probability, is_strict)``. Strict spans have probability 1. A selected
    candidate is dropped if another span contains it. A null or empty text has no spans and is
    copied unchanged to ``redacted_text``.
    """

    def with_sort_key(span: Column, probability: Column, is_strict: bool) -> Column:
        """Attach a key that sorts by start, then longest first, strict first and highest probability first."""
        fields = {name: span[name] for name in ("kind", "start", "end")}
        sort_key = make_struct(
            start=span["start"],
            shortness=-span["end"],
            is_loose=F.lit(not is_strict),
            doubt=1 - probability,
        )
        return make_struct(
            rank=sort_key,
            span=make_struct(
                **fields, probability=probability, is_strict=F.lit(is_strict)
            ),
        )

    def drop_covered_candidates(spans: Column) -> Column:
        return drop_covered_spans(spans, always=lambda span: span["is_strict"])

    text = text_or_empty()
    strict = F.transform(
        find_strict_spans(text), lambda span: with_sort_key(span, F.lit(1.0), True)
    )
    scored = F.transform(
        find_candidate_spans(text),
        lambda span: bind_once(
            model.probability(span["features"]),
            lambda prob: with_sort_key(span, prob, False),
        ),
    )
    selected = F.filter(
        scored,
        lambda entry: entry["span"]["probability"]
        >= model.threshold(entry["span"]["kind"]),
    )
    with_spans = with_struct_fields(
        docs,
        make_struct(
            spans=bind_once(
                F.sort_array(F.concat(strict, selected))["span"],
                drop_covered_candidates,
            )
        ),
    )
    return with_spans.withColumn("redacted_text", redact(F.col("text"), F.col("spans")))


def _select_threshold(
    probs: np.ndarray, labels: np.ndarray, min_precision: float
) -> float:
    for threshold in np.linspace(0.5, 0.99, 50).tolist():
        selected = labels[probs >= threshold]
        if selected.sum() >= min_precision * len(selected):
            return threshold
    return 1.0
