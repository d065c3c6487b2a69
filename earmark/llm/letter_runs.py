"""Compute randomness test statistics for all letter runs in a text, in constant time per run.

Text is encoded as bit planes, with one long per block of letters for each bit of the letter values. Runs are
extracted with shifts and masks, and every statistic is derived from popcounts.
"""

from collections.abc import Iterable, Mapping
from itertools import product
from math import ceil
from string import ascii_letters

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from earmark.llm.columns import bind_once, make_struct
from earmark.llm.randomness import BASE62

_BLOCK_SIZE = 63
# A letter's value is its 1-based index in the base62 alphabet, so the top bit identifies which half it is in.
_BIT_POSITIONS = range(6)
# Maps each bit plane to its binary digit for every ASCII letter.
_BIT_PLANES = {
    **{
        f"bit{bit}": "".join(
            str((BASE62.index(c) + 1) >> bit & 1) for c in ascii_letters
        )
        for bit in _BIT_POSITIONS
    },
    "capital": "".join(str(int(c.isupper())) for c in ascii_letters),
}


def compute_run_counts(
    docs: DataFrame, letters: Column, min_uppercase_by_length: Mapping[int, int]
) -> DataFrame:
    """Return one row per run that starts at an uppercase letter and has a ``length`` in ``min_uppercase_by_length``.

    ``letters`` must contain only ASCII letters. Each row has ``capitals`` (uppercase count), ``pairs`` (pairs of equal
    letters), ``crossings`` (transitions between the halves of the base62 alphabet) and ``covariance`` (of adjacent
    letters). The last three are null if the run has fewer uppercase letters than the minimum for its length.
    """
    limbs = range(ceil(max(min_uppercase_by_length) / _BLOCK_SIZE))
    runs = _build_run_masks(
        _extract_runs(
            _build_bit_plane_blocks(docs, letters, len(limbs) + 1),
            min_uppercase_by_length,
            limbs,
        ),
        limbs,
    )

    def popcount_expr(mask: str) -> str:
        return _balanced_sum_expr(f"bit_count({mask.format(limb)})" for limb in limbs)

    def mismatch_count_expr(current_bit: int, next_bit: int) -> str:
        return popcount_expr(f"own{current_bit}_{{0}} ^ next{next_bit}_{{0}}")

    values = (BASE62.index(letter) + 1 for letter in ascii_letters)
    letter_counts = (
        popcount_expr(f"low{value % 8}_{{0}} & high{value // 8}_{{0}}")
        for value in values
    )
    sum_of_squares = _balanced_sum_expr(f"{count} * {count}" for count in letter_counts)
    # Each bit offsets a value from the midpoint by +/- half its weight, so a product expands to a sum over bit pairs.
    weighted_mismatches = _balanced_sum_expr(
        f"shiftleft({mismatch_count_expr(a, b)}, {a + b})"
        for a, b in product(_BIT_POSITIONS, _BIT_POSITIONS)
    )
    stat_exprs = {
        "pairs": f"({sum_of_squares} - length) / 2",
        "crossings": mismatch_count_expr(_BIT_POSITIONS[-1], _BIT_POSITIONS[-1]),
        "covariance": f"({(2 ** len(_BIT_POSITIONS) - 1) ** 2} * (length - 1) - 2 * {weighted_mismatches}) / 4",
    }
    return runs.select(
        # The lambda stops whole-stage codegen from fusing this step with adjacent ones into a method too large to compile.
        bind_once(F.col("length"), lambda length: length).alias("length"),
        "capitals",
        *(
            F.expr(f"if(capitals >= fewest, {expr}, NULL) AS {name}")
            for name, expr in stat_exprs.items()
        ),
    )


def _build_bit_plane_blocks(
    docs: DataFrame, letters: Column, blocks_per_row: int
) -> DataFrame:
    """Return a row per block with the planes of ``blocks_per_row`` blocks and the letters left (``room``) from its start."""

    def encode_planes(reversed_block: Column) -> Column:
        bit_strings = (
            F.translate(reversed_block, ascii_letters, digits)
            for digits in _BIT_PLANES.values()
        )
        return F.array(*(F.conv(digits, 2, 10).cast("long") for digits in bit_strings))

    def add_lookahead(blocks: Column, text_length: Column) -> Column:
        def build_row(_: Column, i: Column) -> Column:
            return make_struct(
                room=text_length - i * _BLOCK_SIZE,
                **{f"block{k}": F.get(blocks, i + k) for k in range(blocks_per_row)},
            )

        return F.transform(blocks, build_row)

    def split_into_blocks(text: Column) -> Column:
        chunks = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{_BLOCK_SIZE}}}"), 0)
        blocks = F.transform(
            chunks, lambda chunk: bind_once(F.reverse(chunk), encode_planes)
        )
        return bind_once(
            F.octet_length(text),
            lambda text_length: bind_once(
                blocks, lambda x: add_lookahead(x, text_length)
            ),
        )

    plane_exprs = (
        f"coalesce(get(block{k}, {i}), 0L) AS {name}_{k}"
        for k in range(blocks_per_row)
        for i, name in enumerate(_BIT_PLANES)
    )
    return docs.select(F.inline(bind_once(letters, split_into_blocks))).selectExpr(
        "room", *plane_exprs
    )


def _extract_runs(
    blocks: DataFrame, min_uppercase_by_length: Mapping[int, int], limbs: range
) -> DataFrame:
    """Return a row per run with the bit planes aligned to its first letter. Consecutive longs overlap by one bit."""
    shifted_planes = (
        f"shiftright({name}_{k}, start) | shiftleft({name}_{k + 1}, {_BLOCK_SIZE} - start) AS {name}_{k}"
        for name, k in product(_BIT_PLANES, limbs)
    )
    run_specs = (
        make_struct(length=F.lit(length), fewest=F.lit(min_uppercase))
        for length, min_uppercase in min_uppercase_by_length.items()
    )
    return (
        blocks.selectExpr("*", f"explode(sequence(0, {_BLOCK_SIZE - 1})) AS start")
        .filter("bit_get(capital_0, start) = 1")
        .selectExpr("room - start AS room", *shifted_planes)
        .select("*", F.inline(F.array(*run_specs)))
        .filter("length <= room")
    )


def _build_run_masks(runs: DataFrame, limbs: range) -> DataFrame:
    """Build each run's bitmasks for every ``low`` and ``high`` octal digit, plus the bit planes of adjacent letters."""

    def prefix_mask_expr(length_expr: str, k: int) -> str:
        return f"~shiftleft(-1L, least(greatest({length_expr} - {k * _BLOCK_SIZE}, 0), {_BLOCK_SIZE}))"

    def digit_mask_expr(digit: int, bits: range, k: int) -> str:
        return " & ".join(
            f"{'' if digit >> position & 1 else '~'}bit{bit}_{k}"
            for position, bit in enumerate(bits)
        )

    return runs.selectExpr(
        "*",
        *(f"{prefix_mask_expr('length', k)} AS inside_{k}" for k in limbs),
        *(f"{prefix_mask_expr('length - 1', k)} AS followed_{k}" for k in limbs),
    ).selectExpr(
        "length",
        "fewest",
        f"{_balanced_sum_expr(f'bit_count(capital_{k} & inside_{k})' for k in limbs)} AS capitals",
        *(
            f"{digit_mask_expr(digit, _BIT_POSITIONS[:3], k)} AS low{digit}_{k}"
            for digit, k in product(range(8), limbs)
        ),
        *(
            f"{digit_mask_expr(digit, _BIT_POSITIONS[3:], k)} & inside_{k} AS high{digit}_{k}"
            for digit, k in product(range(8), limbs)
        ),
        *(
            f"bit{bit}_{k} & followed_{k} AS own{bit}_{k}"
            for bit, k in product(_BIT_POSITIONS, limbs)
        ),
        *(
            f"shiftright(bit{bit}_{k}, 1) & followed_{k} AS next{bit}_{k}"
            for bit, k in product(_BIT_POSITIONS, limbs)
        ),
    )


def _balanced_sum_expr(terms: Iterable[str]) -> str:
    """Build a SQL sum of the terms as a balanced tree to limit expression depth."""
    terms = list(terms)
    mid = len(terms) // 2
    return (
        f"({_balanced_sum_expr(terms[:mid])} + {_balanced_sum_expr(terms[mid:])})"
        if mid
        else terms[0]
    )
