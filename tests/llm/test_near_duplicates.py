import numpy as np

from earmark.llm.minhash import MinHash
from earmark.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from earmark.llm.queries import near_duplicate_report
from tests.llm import brute_force
from tests.llm.samples import (
    to_multiset,
    documents,
    replace_words,
    generate_text,
    with_conflicting_columns,
)


def test_report_matches_brute_force(spark, sample_corpus, sample_rows):
    assert to_multiset(near_duplicate_report(spark, sample_corpus)) == to_multiset(
        brute_force.near_duplicates(sample_rows)
    )


def test_pruning_keeps_pairs_at_threshold_and_drops_dissimilar_pairs():
    minhash = MinHash()

    def count_retained_pairs(n_shared_shingles: int) -> int:
        texts = [generate_text(seed, 104).split() for seed in range(300)]
        texts += [words[: n_shared_shingles + 4] for words in texts]
        signatures = minhash.unpack(
            [minhash.sketch(" ".join(words).encode())[2] for words in texts]
        )
        return len(minhash.survivors(signatures, np.arange(300), np.arange(300, 600)))

    assert (count_retained_pairs(75), count_retained_pairs(30)) == (300, 0)
    assert minhash.band_miss_probability < 1e-6


def test_pruning_bounds_match_posterior():
    minhash = MinHash(miss_probability=0.05)
    similarity = np.linspace(0, 1, 100_001)

    def posterior_tail_probability(n_matches: int, n_hashes: int) -> float:
        density = similarity**n_matches * (1 - similarity) ** (n_hashes - n_matches)
        return density[similarity >= 0.75].sum() / density.sum()

    for n_hashes, min_matches in minhash.least_matches.items():
        assert (
            posterior_tail_probability(min_matches - 1, n_hashes)
            < 0.05 / len(minhash.least_matches)
            <= posterior_tail_probability(min_matches, n_hashes)
        )


def test_grouping_handles_threshold_pairs_chains_and_skewed_buckets_with_small_tiles(
    cluster_like,
):
    words = generate_text(1, 400).split()
    chain = [" ".join(words[start : start + 100]) for start in range(0, 300, 12)]
    boundary_cases = [
        generate_text(2, 104),
        generate_text(2, 79),
        generate_text(3, 104),
        generate_text(3, 78),
    ]
    skewed_group = [
        replace_words(generate_text(4, 120), n % 120, mark=f"m{n}") for n in range(150)
    ]
    near_misses = [
        replace_words(generate_text(4, 120), n, n + 30, n + 60, n + 90)
        for n in range(5, 25)
    ]
    boilerplate = [
        f"{generate_text(5, 60)} {generate_text(100 + n, 5 + n % 60)}"
        for n in range(200)
    ]
    short_texts = ["A b", "a  B", "a b c", "É", "é"]
    rows = list(
        enumerate(
            reversed(
                chain
                + boundary_cases
                + skewed_group
                + near_misses
                + boilerplate
                + short_texts
            )
        )
    )
    groups = near_duplicate_groups(documents(cluster_like, rows), tile_nodes=8)
    assert to_multiset(groups) == to_multiset(brute_force.near_duplicates(rows))


def test_keeps_one_row_per_group_with_duplicate_rows_and_null_ids(spark):
    text = generate_text(1, 100)
    rows = [
        (5, text),
        (5, text),
        (5, replace_words(text, 3)),
        (None, text),
        (5, "other"),
        (None, "alone"),
        (8, None),
        (9, ""),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert to_multiset(deduplicated.select("doc_id")) == {
        (5,): 2,
        (None,): 1,
        (8,): 1,
        (9,): 1,
    }
    null_id_rows = near_duplicate_groups(docs).filter("doc_id IS NULL")
    assert to_multiset(null_id_rows) == to_multiset(
        [(None, 96, 5, False), (None, 1, None, True)]
    )
