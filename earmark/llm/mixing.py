"""Mix sources to target weights by entropy balancing (Hainmueller, 2012). No Python runs on the executors.

The mix uses the maximum-entropy sampling rates that give every source its target word count.
The rates also preserve the corpus's mean log length, so upweighting a source of short texts does not skew
the mix toward short documents. With at most ``max_copies`` per document, the solution is an exponential tilt::

    rate / (max_copies - rate) = exp(tilt of the source + slope * standardised log length)

The tilts and the slope minimise the convex dual and are found by Newton's method. The Hessian is diagonal
except for the slope's row and column, so each step needs one aggregation by source and one sum over sources.
The tilts stay in a DataFrame, so there is no limit on the number of sources.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from earmark.llm.columns import row_key, word_count
from earmark.operators.joins import lookup_join, unique_column_name
from earmark.operators.running import running_totals
from earmark.sources.scratch import materialize

MAX_ITERATIONS = 50
TOLERANCE = 1e-6
# L2 penalty on the slope. Keeps the dual bounded when the targets make the mean length constraint infeasible.
SLOPE_PENALTY = 0.05
# Beyond this tilt, the rate is effectively 0 or ``max_copies``.
_MAX_TILT = 30.0


def compute_document_sizes(docs: DataFrame) -> DataFrame:
    """Materialize each document's ``row`` key, ``source`` and ``size`` in words, so later steps avoid reading text."""
    sizes = docs.select(
        row_key().alias("row"),
        F.col("source").cast("string"),
        word_count().alias("size"),
    )
    return materialize(sizes, "sizes")


def assign_cyclic_weights(sizes: DataFrame, pattern: Sequence[float]) -> DataFrame:
    """Return ``(source, weight)``, cycling through ``pattern`` over the sources in code point order, nulls last."""
    sources = materialize(sizes.select("source").distinct(), "sources")
    ranked = running_totals(sources, [], [F.asc_nulls_last("source")], rank=F.lit(1))
    weights = F.lit([float(weight) for weight in pattern])
    return ranked.select(
        "source",
        weights[((F.col("rank") - 1) % len(pattern)).cast("int")].alias("weight"),
    )


def compute_source_targets(
    sizes: DataFrame, weights: DataFrame, budget: float = 1.0, max_copies: int = 2
) -> DataFrame:
    """Return ``(source, source_size, target)``, allocating ``budget`` times the total word count by weight.

    Each target is capped at ``max_copies`` times the source size. The excess is redistributed by weight to the
    other sources, up to their own caps. ``weights`` holds ``(source, weight)`` rows. A source without a
    positive weight gets 0, and multiple weights for the same source are summed.
    """
    source_sizes = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    positive_weights = (
        weights.filter("weight > 0")
        .groupBy("source")
        .agg(F.sum("weight").cast("double").alias("weight"))
    )
    sources = materialize(
        lookup_join(source_sizes, positive_weights, "source", nulls_match=True),
        "sources",
    )
    total_words, total_weight = (
        total or 0
        for total in sources.agg(F.sum("source_size"), F.sum("weight")).first()
    )

    # Sources reach their caps in this order. Assuming too few or too many are capped underestimates words per weight.
    cap = max_copies * F.col("source_size")
    weight = F.col("weight")
    weighted_sources = sources.filter(weight.isNotNull())
    cumulative = running_totals(
        weighted_sources, [], [cap / weight, "source"], full=cap, spent=weight
    )
    remaining_words = budget * total_words - (F.col("full") - cap)
    remaining_weight = F.greatest(total_weight - F.col("spent"), F.lit(0)) + weight
    words_per_weight = (
        cumulative.agg(F.max(remaining_words / remaining_weight)).first()[0] or 0.0
    )
    target = F.least(cap, F.coalesce(weight, F.lit(0)) * words_per_weight)
    return sources.select("source", "source_size", target.alias("target"))


def plan_mix(
    sizes: DataFrame, targets: DataFrame, max_copies: int = 2, seed: int = 0
) -> DataFrame:
    """Add ``source_size``, ``target``, ``rate`` and integer ``copies`` to the output of ``compute_document_sizes``.

    ``copies`` is the rate rounded down or up, so that a source misses a feasible target by at most half a
    document. The plan is deterministic for a given input and seed, regardless of partitioning. Null is
    treated as a separate source, texts without words get no copies, and duplicate rows get the same count.
    """
    words_by_size = (
        sizes.filter("size > 0")
        .groupBy("source", "size")
        .agg(F.sum("size").alias("words"))
    )
    histogram = materialize(words_by_size, "cells")
    length = _standardised_length(histogram)
    tilts, slope = _solve_dual(
        histogram.withColumn("length", length), targets, max_copies
    )

    unique_rows = sizes.groupBy("row", "source", "size").agg(
        F.count("*").alias("n_rows"), F.sum("size").alias("words")
    )
    rate = F.when(
        F.col("size") > 0, _sampling_rate(slope * length, max_copies)
    ).otherwise(0.0)
    rates = lookup_join(unique_rows, tilts, "source", nulls_match=True).withColumn(
        "rate", F.round(rate, 9)
    )
    rounded = _round_to_copies(materialize(rates, "rates"), seed)
    exploded = rounded.withColumn("n_rows", F.explode(F.sequence(F.lit(1), "n_rows")))
    return exploded.select(*sizes.columns, "source_size", "target", "rate", "copies")


def apply_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Return the planned number of copies of each document, preserving all columns."""
    key_col = unique_column_name(docs, "_document")
    copies_col = unique_column_name(docs, "_copies")
    copy_counts = (
        plan.filter("copies > 0")
        .select(F.struct("row", "source"), "copies")
        .toDF(key_col, copies_col)
        .distinct()
    )
    keyed = docs.withColumn(
        key_col,
        F.struct(
            row_key().alias("row"), F.col("source").cast("string").alias("source")
        ),
    )
    replicated = lookup_join(keyed, copy_counts, key_col, "inner").withColumn(
        copies_col, F.explode(F.sequence(F.lit(1), copies_col))
    )
    return replicated.drop(key_col, copies_col)


def _standardised_length(histogram: DataFrame) -> Column:
    log_size, words = F.log("size"), F.col("words")
    moments = histogram.agg(
        *(F.sum(words * log_size**power) / F.sum(words) for power in (1, 2))
    ).first()
    mean, mean_square = (moment or 0.0 for moment in moments)
    return (log_size - mean) / math.sqrt(max(mean_square - mean**2, 0.01))


def _sampling_rate(offset: Column, max_copies: int) -> Column:
    odds = F.exp(_clamp(F.col("tilt") + offset, _MAX_TILT))
    return max_copies * odds / (1 + odds)


def _solve_dual(
    histogram: DataFrame, targets: DataFrame, max_copies: int
) -> tuple[DataFrame, float]:
    """Solve the dual by Newton's method. Return the targets with each source's ``tilt``, and the slope."""
    # Initialise with the exact tilts for a zero slope. Empty or capped sources keep their initial tilt.
    target_ratio = F.try_divide("target", max_copies * F.col("source_size"))
    is_free = F.coalesce((target_ratio > 0) & (target_ratio < 1), F.lit(False))
    initial_tilt = (
        F.when(is_free, F.log(target_ratio / (1 - target_ratio)))
        .when(target_ratio >= 1, math.inf)
        .otherwise(-math.inf)
    )
    tilts = targets.select(
        "source", "source_size", "target", initial_tilt.alias("tilt")
    )
    slope = 0.0

    words = F.col("words")
    length = F.col("length")
    curvature = F.col("curvature")
    residual = F.when(is_free, F.col("taken") - F.col("target")).otherwise(0.0)
    for _ in range(MAX_ITERATIONS):
        rate = _sampling_rate(slope * length, max_copies)
        derivative = words * rate * (1 - rate / max_copies)
        source_sums = (
            lookup_join(tilts, histogram, "source", nulls_match=True)
            .groupBy(*tilts.columns)
            .agg(
                F.sum(words * rate).alias("taken"),
                F.sum(words * rate * length).alias("imbalance"),
                F.sum(derivative).alias("curvature"),
                F.sum(derivative * length).alias("coupling"),
                F.sum(derivative * length * length).alias("slope_curvature"),
            )
        )
        source_sums = materialize(source_sums, "dual")
        # Eliminate the tilts with the Schur complement to get the slope's gradient and curvature.
        totals = source_sums.agg(
            F.sum("target"),
            F.max(F.try_divide(F.abs(residual), "target")),
            F.sum(F.col("imbalance") - F.col("coupling") * residual / curvature),
            F.sum(F.col("slope_curvature") - F.col("coupling") ** 2 / curvature),
        ).first()
        total_words, max_relative_error, gradient, hessian = (
            total or 0.0 for total in totals
        )
        penalty = SLOPE_PENALTY * max(total_words, 1.0)
        max_step = max(1.0, abs(slope) / 2)
        step = max(
            -max_step, min(max_step, (gradient + penalty * slope) / (hessian + penalty))
        )
        if max(max_relative_error, abs(step)) < TOLERANCE:
            # Floating-point sums depend on summation order, so round to keep the plan deterministic.
            return source_sums.select(*tilts.columns).withColumn(
                "tilt", F.round("tilt", 7)
            ), round(slope, 7)
        # Damp only the tilt's own correction. The term that compensates for the slope step must be applied in full.
        tilt_step = F.coalesce(
            _clamp(residual / curvature, 2.0) - step * F.col("coupling") / curvature,
            F.lit(0.0),
        )
        tilts = source_sums.withColumn("tilt", F.col("tilt") - tilt_step).select(
            *tilts.columns
        )
        slope = slope - step
    raise ArithmeticError(f"the mix did not converge in {MAX_ITERATIONS} steps")


def _round_to_copies(rates: DataFrame, seed: int) -> DataFrame:
    """Round every rate down, then round up in weighted random order until each source reaches its target.

    The sort key is the odds of a uniform draw divided by the odds of the rate's fractional part (Pareto
    sampling: Rosén, 1997), so a document is rounded up with probability close to that fraction. The first
    pass never exceeds the target. The second fills the gap using documents small enough to reduce it.
    """
    words = F.col("words")
    fraction = F.col("rate") - F.floor("rate")
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), "row"), 12) + 0.5) / 2.0**52
    rounded = rates.withColumns(
        {
            "copies": F.floor("rate"),
            "ticket": F.try_divide(uniform * (1 - fraction), (1 - uniform) * fraction),
        }
    )
    for overshoot in (0.0, 0.5):
        gaps = rounded.groupBy("source").agg(
            (F.max("target") - F.sum(words * F.col("copies"))).alias("gap")
        )
        with_gaps = lookup_join(
            rounded, materialize(gaps, "gaps"), "source", nulls_match=True
        )
        can_round_up = (F.col("copies") < F.col("rate")) & (
            (1 - overshoot) * words <= F.col("gap")
        )
        candidates = running_totals(
            with_gaps.filter(can_round_up), ["source"], ["ticket", "row"], reached=words
        )
        increment = (F.col("reached") - overshoot * words <= F.col("gap")).cast("long")
        updated = candidates.withColumn("copies", F.col("copies") + increment).drop(
            "reached"
        )
        rounded = materialize(
            updated.unionByName(with_gaps.filter(~can_round_up)).drop("gap"), "copies"
        )
    return rounded


def _clamp(value: Column, limit: float) -> Column:
    return F.greatest(F.least(value, F.lit(limit)), F.lit(-limit))
