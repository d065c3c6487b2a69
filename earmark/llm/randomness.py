"""Column expressions that test whether a string was drawn uniformly from the alphabet of its encoding."""

import math
from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column
from pyspark.sql import functions as F

from earmark.llm.columns import bind_once, make_struct

BASE62 = digits + ascii_uppercase + ascii_lowercase
_CHARACTER_CLASSES = (digits, ascii_uppercase, ascii_lowercase, "+/_-")
_ROUNDING_TOLERANCE = 1e-9

# Maps each encoding to (pattern, alphabet), narrowest first. A single-case string without digits is treated
# as a word rather than base 32 or 36, so it is tested against base 62, which it fails.
ENCODINGS = {
    "hex": ("[0-9a-f]+", digits + "abcdef"),
    "upper_hex": ("[0-9A-F]+", digits + "ABCDEF"),
    "base32": ("(?=.*[2-7])[2-7A-Z]+", "234567" + ascii_uppercase),
    "base36": ("(?=.*[0-9])[0-9a-z]+", digits + ascii_lowercase),
    "upper_base36": ("(?=.*[0-9])[0-9A-Z]+", digits + ascii_uppercase),
    "base62": ("[0-9A-Za-z]+", BASE62),
    "base64": (".+", "+/" + BASE62),
}


def randomness_statistics(value: Column) -> Column:
    """Detect the ``encoding`` of a string of two or more characters and run three randomness tests against it.

    Each test score has mean 0 and variance 1 for a random string of any length:

    - ``uniformity``: Pearson's chi-squared of the character counts;
    - ``runs``: how often the string crosses between the lower and the upper half of the alphabet;
    - ``serial``: the correlation between the values of adjacent characters.

    ``deviation`` is the sum of their squares. Short strings repeat too few characters for the tests to have
    much power, so ``classes`` adds a coarser uniformity test: the unstandardised chi-squared of the counts of
    digits, uppercase letters, lowercase letters and symbols.
    """
    encoding_name = F.coalesce(
        *(
            F.when(value.rlike(f"^{pattern}$"), name)
            for name, (pattern, _) in ENCODINGS.items()
        )
    )
    alphabets = F.create_map(
        *(
            F.lit(part)
            for name, (_, alphabet) in ENCODINGS.items()
            for part in (name, alphabet)
        )
    )

    def run_tests(encoding: Column) -> Column:
        # The URL-safe variant of base 64 differs only in these two characters.
        characters = F.split(F.translate(value, "-_", "+/"), "")

        def compute_scores(alphabet: Column) -> Column:
            values = F.transform(
                characters, lambda character: F.instr(alphabet, character) - 1
            )
            return bind_once(
                values, lambda bound: _compute_test_scores(bound, F.length(alphabet))
            )

        def build_summary(scores: Column) -> Column:
            fields = {test: scores[test] for test in ("uniformity", "runs", "serial")}
            return make_struct(
                encoding=encoding,
                **fields,
                deviation=_sum_squared_scores(fields),
                classes=_class_chi_squared(value, encoding),
            )

        return bind_once(bind_once(alphabets[encoding], compute_scores), build_summary)

    return bind_once(encoding_name, run_tests)


def min_uppercase_count(length: int, max_chi_squared: float) -> int | None:
    """Return the minimum uppercase count at which ``length`` letters have ``classes <= max_chi_squared``, or None."""
    expected = length * len(ascii_uppercase) / len(BASE62)
    scores = (
        (n_upper**2 + (length - n_upper) ** 2) / expected - length
        for n_upper in range(length + 1)
    )
    return next(
        (
            n_upper
            for n_upper, score in enumerate(scores)
            if score <= max_chi_squared + _ROUNDING_TOLERANCE
        ),
        None,
    )


def letter_randomness_statistics(
    length: Column,
    capitals: Column,
    pairs: Column,
    crossings: Column,
    covariance: Column,
) -> dict[str, Column]:
    """Compute ``deviation`` and ``classes`` from the counts of a base 62 string without digits.

    The results match those of ``randomness_statistics``.
    """
    scores = _standardise_scores(
        length.cast("double"), F.lit(float(len(BASE62))), pairs, crossings, covariance
    )
    n_lower = length - capitals
    probability = len(ascii_uppercase) / len(BASE62)
    classes = (
        capitals * capitals / probability + n_lower * n_lower / probability
    ) / length - length
    return {"deviation": _sum_squared_scores(scores), "classes": classes}


def _class_chi_squared(value: Column, encoding: Column) -> Column:
    def compute_term(class_chars: str) -> Column:
        probabilities = {
            name: len({*class_chars} & {*alphabet}) / len(alphabet)
            for name, (_, alphabet) in ENCODINGS.items()
        }
        probability = F.create_map(
            *(F.lit(part) for entry in probabilities.items() for part in entry)
        )[encoding]
        return F.coalesce(
            F.try_divide(
                F.pow(F.regexp_count(value, F.lit(f"[{class_chars}]")), 2), probability
            ),
            F.lit(0.0),
        )

    return sum(map(compute_term, _CHARACTER_CLASSES)) / F.length(value) - F.length(
        value
    )


def _compute_test_scores(values: Column, alphabet_size: Column) -> Column:
    def compute_scores(k: Column) -> Column:
        n = F.size(values).cast("double")
        midpoint = (k - 1) / 2
        pairs = bind_once(F.sort_array(values), _count_equal_pairs)
        crossings = _sum_adjacent_pairs(
            values, lambda a, b: ((a < midpoint) != (b < midpoint)).cast("int")
        )
        covariance = _sum_adjacent_pairs(
            values, lambda a, b: (a - midpoint) * (b - midpoint)
        )
        return make_struct(**_standardise_scores(n, k, pairs, crossings, covariance))

    return bind_once(alphabet_size.cast("double"), compute_scores)


def _standardise_scores(
    n: Column, k: Column, pairs: Column, crossings: Column, covariance: Column
) -> dict[str, Column]:
    """Return the z-scores of the three tests for ``n`` characters from an alphabet of size ``k``."""
    chi_squared = k / n * (n + 2 * pairs) - n
    return {
        "uniformity": (chi_squared - (k - 1)) / F.sqrt(2 * (k - 1) * (n - 1) / n),
        "runs": (2 * crossings - (n - 1)) / F.sqrt(n - 1),
        "serial": covariance / ((k * k - 1) / 12) / F.sqrt(n - 1),
    }


def _sum_squared_scores(scores: dict[str, Column]) -> Column:
    return sum(score * score for score in scores.values())


def _count_equal_pairs(ordered: Column) -> Column:
    """Count the pairs of equal elements in a sorted array."""
    positions = F.sequence(F.lit(0), F.size(ordered))
    run_boundaries = F.filter(
        positions, lambda i: ~F.get(ordered, i).eqNullSafe(F.get(ordered, i - 1))
    )
    return bind_once(
        run_boundaries,
        lambda bound: _sum_adjacent_pairs(
            bound, lambda a, b: (b - a) / 2 * (b - a - 1)
        ),
    )


def _sum_adjacent_pairs(
    values: Column, term: Callable[[Column, Column], Column]
) -> Column:
    positions = F.sequence(F.lit(1), F.size(values) - 1)
    return F.aggregate(
        positions, F.lit(0.0), lambda total, i: total + term(values[i - 1], values[i])
    )
