"""All passwords and keys in this module are synthetic test data."""

import random
import re
from string import ascii_lowercase

import numpy as np
import pytest
from pyspark.sql import functions as F

from earmark.llm.queries import secrets_report
from earmark.llm.randomness import ENCODINGS, randomness_statistics
from earmark.llm.secret_scan import (
    _score_decoys,
    _score_token,
    find_secrets,
    fit_randomness_thresholds,
)
from tests.llm import brute_force
from tests.llm.samples import (
    to_multiset,
    documents,
    generate_text,
    with_conflicting_columns,
    write_corpus,
)

FRAGMENTS = [
    *"Token API_key ſecret passwd =".split(),
    ": ",
    *"\"' ",
    "abc",
    "AKIA",
    "Z9" * 4,
    "0123456789ab",
    "😀",
]


def generate_ascii_words(seed: int, count: int) -> list[str]:
    return [word for word in generate_text(seed, count).split() if word.isascii()]


def generate_keys_and_identifiers(
    seed: int, words: list[str], length: int, n_keys: int, n_names: int
) -> tuple[set[str], set[str]]:
    """Generate synthetic base62 keys and identifiers of the same length."""
    rng = random.Random(seed)
    keys = {
        "".join(rng.choices(ENCODINGS["base62"][1], k=length)) for _ in range(n_keys)
    }
    return keys, {
        "".join(map(str.capitalize, rng.choices(words, k=length)))[:length]
        for _ in range(n_names)
    }


def get_redacted_tokens(spark, texts: list[str], tokens: set[str]) -> set[str]:
    scanned_df = find_secrets(documents(spark, enumerate([*texts, *sorted(tokens)])))
    return {
        row.text for row in scanned_df.filter("redacted_text = '[RANDOM]'").collect()
    }


def test_known_secret_formats_match_reference_patterns(spark, sample_rows, tmp_path):
    rng = random.Random(1)
    rows = sample_rows + [
        (n, "".join(rng.choices(FRAGMENTS, k=rng.randint(1, 25))))
        for n in range(5000, 6500)
    ]
    report = secrets_report(spark, write_corpus(tmp_path, rows)).collect()
    assert to_multiset(row[:5] for row in report) == to_multiset(
        brute_force.secrets(rows)
    )
    assert not any(
        row.spans for row in report if row.doc_id < 5000 and not any(row[1:4])
    )


def test_randomness_statistics_are_standardized_for_every_encoding(spark):
    rng = random.Random(2)
    rows = [
        (name, "".join(rng.choices(ENCODINGS[name][1], k=300)))
        for name in ENCODINGS
        for _ in range(300)
    ]
    stats_rows = (
        spark.createDataFrame(rows, "name string, value string")
        .select("name", randomness_statistics(F.col("value")))
        .collect()
    )
    for name in ENCODINGS:
        z_scores = np.array(
            [
                stats[1:4]
                for source_encoding, stats in stats_rows
                if source_encoding == name == stats.encoding
            ]
        )
        assert len(z_scores) == 300
        assert z_scores.mean(axis=0) == pytest.approx(0, abs=0.2) and z_scores.std(
            axis=0
        ) == pytest.approx(1, abs=0.2)


def test_detects_bare_keys_and_ignores_identifiers(spark, sample_rows):
    rng = random.Random(3)
    words = [
        word
        for _, text in sample_rows[:200]
        for word in text.split()
        if word.isascii() and word.isalpha()
    ]
    keys = [
        "".join(rng.choices(ENCODINGS[name][1], k=40))
        for name in ("base62", "base64", "base32") * 40
    ]
    identifiers = [
        "".join(map(str.capitalize, rng.choices(words, k=rng.randint(4, 10))))
        for _ in range(300)
    ]
    injected_rows = [
        (5000 + n, f"we use {token} here") for n, token in enumerate(keys + identifiers)
    ]
    docs = documents(spark, sample_rows + injected_rows)
    flagged = {
        row.doc_id - 5000
        for row in find_secrets(docs)
        .filter("doc_id >= 5000 AND size(spans) > 0")
        .collect()
    }
    true_positives = {n for n in flagged if n < len(keys)}
    assert len(true_positives) >= 0.9 * len(keys) and len(
        flagged - true_positives
    ) <= 0.03 * len(flagged)
    assert fit_randomness_thresholds(documents(spark, injected_rows[:5])) == {}


def test_key_detection_is_independent_of_document_length(spark):
    words = generate_ascii_words(4, 12_000)
    keys, identifiers = generate_keys_and_identifiers(
        4, words, 40, n_keys=20, n_names=600
    )
    for size in (len(words) // 2, 30):
        texts = [
            " ".join(words[start : start + size])
            for start in range(0, len(words), size)
        ]
        assert get_redacted_tokens(spark, texts, keys | identifiers) == keys


def test_decoy_scores_match_token_scores_for_every_word_sequence(spark, sample_rows):
    words = [
        word
        for _, text in sample_rows[:20]
        for word in text.split()
        if re.fullmatch("[A-Z]?[a-z]+", word)
    ]
    texts = [words[:900], words[900:940], words[900:940], words[:2], []]
    lengths = [16, 28, 40]
    sequences = [
        "".join(map(str.capitalize, text[start : start + 40]))
        for text in texts
        for start in range(len(text))
    ]
    decoys = [
        (length, sequence[:length])
        for sequence in sequences
        for length in lengths
        if len(sequence) >= length
    ]
    expected = to_multiset(
        documents(spark, decoys).select("doc_id", _score_token(F.col("text")))
    )
    assert (
        to_multiset(
            _score_decoys(documents(spark, enumerate(map(" ".join, texts))), lengths)
        )
        == expected
    )


def test_decoy_scores_are_exact_across_blocks_without_materializing_strings(spark):
    rng = random.Random(5)
    # Use synthetic words of one to three letters so the concatenated decoys look random at any length.
    words = [
        "".join(rng.choices(ascii_lowercase, k=rng.randint(1, 3))) for _ in range(250)
    ]
    lengths = [16, 62, 63, 64, 65, 104]
    sequences = [
        "".join(map(str.capitalize, words[start:])) for start in range(len(words))
    ]
    decoys = [
        (length, sequence[:length])
        for sequence in sequences
        for length in lengths
        if len(sequence) >= length
    ]
    expected = (
        documents(spark, decoys).select("doc_id", _score_token(F.col("text"))).collect()
    )
    assert {length for length, score in expected if score <= 400} == set(lengths)
    actual_df = _score_decoys(documents(spark, [(1, " ".join(words))]), lengths)
    assert to_multiset(actual_df) == to_multiset(expected)
    assert (
        "sort_array" not in actual_df._jdf.queryExecution().optimizedPlan().toString()
    )


def test_detects_short_keys_using_decoys_of_the_same_length(spark, sample_rows):
    texts = [text for _, text in sample_rows[:60]]
    words = [
        word for text in texts for word in text.split() if re.fullmatch("[a-z]+", word)
    ]
    min_recall = {16: 0.5, 20: 0.75, 24: 0.9, 27: 0.9, 32: 0.95, 104: 0.98, 300: 0.98}
    tokens_by_length = {
        length: generate_keys_and_identifiers(
            length, words, length, n_keys=200, n_names=200
        )
        for length in min_recall
    }
    redacted = get_redacted_tokens(
        spark,
        texts,
        {
            token
            for keys, identifiers in tokens_by_length.values()
            for token in keys | identifiers
        },
    )
    for length, (keys, identifiers) in tokens_by_length.items():
        assert len(redacted & keys) >= min_recall[length] * len(keys), length
        assert len(redacted & identifiers) <= 0.03 * len(redacted & keys), length


def test_character_class_statistic_uses_detected_encoding(spark):
    expected = {
        "00000aaa": 0,
        "00000000": 4.8,
        "Ab" * 13: 5,
        "-_" + "0" * 10 + "Ab" * 26: 0,
        "+/": 62,
    }
    stats_df = documents(spark, enumerate(expected)).select(
        "text", randomness_statistics(F.col("text"))["classes"]
    )
    assert dict(stats_df.collect()) == pytest.approx(expected, abs=1e-9)


def test_redaction_handles_edge_case_rows(spark):
    cases = {
        'é token = "' + "0f" * 16 + '" end': 'é [ASSIGN]" end',
        "password: short": "password: short",
        "f" * 200_000 + " aB3" * 9: "[HEX]" + " aB3" * 9,
        "aB3" * 50_000: "aB3" * 50_000,
        "": "",
        None: None,
    }
    docs = with_conflicting_columns(
        documents(spark, [(None, text) for text in cases] * 2)
    )
    assert to_multiset(
        find_secrets(docs).select("text", "redacted_text")
    ) == to_multiset(list(cases.items()) * 2)
