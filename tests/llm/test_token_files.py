import os
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from earmark.llm.queries import token_report
from earmark.llm.token_files import TokenShard, read_token_files, write_token_files
from earmark.llm.tokenizing import Encoder
from tests.llm import brute_force
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    to_multiset,
    documents,
    generate_text,
    with_conflicting_columns,
)

EDGE_CASE_STRATEGY = st.sampled_from(
    [
        " ",
        "\n",
        "\x1c",
        "\xa0",
        "\u0301",
        "e",
        "'",
        "s",
        "Σ",
        "İ",
        "7",
        "~",
        "<|endoftext|>",
    ]
)


def vocabulary(name: str = "word_bpe_49k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def encoders():
    return [Encoder(vocabulary(), 1, by_word) for by_word in (True, False)]


def read_token_checksums(spark, token_dir: Path):
    return to_multiset(
        read_token_files(spark, str(token_dir)).withColumn("ids", F.crc32("ids"))
    )


@given(st.lists(EDGE_CASE_STRATEGY | st.characters(codec="utf-8")).map("".join))
def test_per_word_encoding_matches_full_text_encoding(encoders, text):
    word_encoder, full_text_encoder = encoders
    assert word_encoder.encode([text.encode()]) == full_text_encoder.encode(
        [text.encode()]
    )


def test_word_cache_eviction_does_not_change_encoding(encoders, monkeypatch):
    monkeypatch.setattr("earmark.llm.tokenizing._MAX_CACHE_BYTES", 2000)
    word_encoder, full_text_encoder = encoders
    for seed in range(12):
        texts = [
            generate_text(seed, 100).encode(),
            b"",
            generate_text(seed // 2, 100).encode(),
        ]
        assert word_encoder.encode(texts) == full_text_encoder.encode(texts)


def test_per_word_encoding_rejects_whitespace_preserving_tokenizer():
    with pytest.raises(ValueError, match="word by word"):
        Encoder(vocabulary("byte_bpe_50k.json"), 1, by_word=True)


def test_report_matches_reference_tokenizer(spark, sample_corpus, sample_rows):
    assert to_multiset(token_report(spark, sample_corpus)) == to_multiset(
        brute_force.tokens(sample_rows, vocabulary())
    )


@pytest.mark.parametrize(("end_id", "dtype"), [(1, "<u2"), (70_000, "<u4")])
def test_shards_form_a_contiguous_token_stream(cluster_like, tmp_path, end_id, dtype):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        *((n % 40, generate_text(n, 30)) for n in range(60)),
        (None, "b"),
        (None, "a"),
        (3, "one"),
    ]
    docs = with_conflicting_columns(documents(cluster_like, rows))
    vocabulary_path = vocabulary("byte_bpe_50k.json")
    manifest = sorted(
        write_token_files(
            docs, str(tmp_path), Encoder(vocabulary_path, end_id), shard_tokens=300
        ).collect()
    )
    assert read_token_checksums(cluster_like, tmp_path) == to_multiset(
        brute_force.tokens(rows, vocabulary_path, end_id)
    )
    assert len(manifest) > 10 and manifest[-1].doc_base + manifest[-1].n_docs == len(
        rows
    )
    for entry in manifest:
        shard = TokenShard(str(tmp_path), entry.shard, entry.dtype)
        assert np.array_equal(
            shard.tokens, np.memmap(tmp_path / f"{entry.shard}.tokens", dtype, mode="r")
        )
        assert shard[len(shard) - 1][-1] == end_id


def test_reader_uses_latest_manifest_and_detects_corruption(spark, encoders, tmp_path):
    write_token_files(documents(spark, [(1, "old")]), str(tmp_path), encoders[0])
    entry = write_token_files(
        documents(spark, [(2, "new text")]), str(tmp_path), encoders[0]
    ).first()
    assert read_token_checksums(spark, tmp_path) == to_multiset(
        brute_force.tokens([(2, "new text")], vocabulary())
    )
    (tmp_path / f"{entry.shard}.tokens").write_bytes(b"\x01\x00")
    with pytest.raises(PythonException, match="do not match the manifest"):
        read_token_checksums(spark, tmp_path)
