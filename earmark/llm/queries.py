"""One report per operator, with results for each document of a corpus folder and digests in place of texts."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from earmark.llm.columns import WHITESPACE_PATTERN, make_struct
from earmark.llm.corpus import Corpus, export_tokens, is_held_out, build_weighted_plan
from earmark.llm.decontamination import decontaminate
from earmark.llm.near_duplicates import near_duplicate_groups
from earmark.llm.pii import find_personal_data, train_span_model
from earmark.llm.pii_candidates import KINDS, STRICT_FORMATS
from earmark.llm.pii_examples import generate_example_documents
from earmark.llm.quality import (
    MINIMAL_POLICY,
    STANDARD_POLICY,
    apply_policy,
    write_rule_results,
)
from earmark.llm.secret_scan import SECRET_PATTERNS, find_secrets
from earmark.llm.substring_dedup import remove_repeated_words
from earmark.llm.suffix_dedup import remove_repeated_bytes
from earmark.llm.toxicity import score_toxicity
from earmark.sources.scratch import create_scratch_folder


def quality_report(spark: SparkSession, source: str) -> DataFrame:
    """Report each document's quality metrics and whether it passes the minimal and standard policies."""
    rule_results = write_rule_results(
        Corpus(spark, source).documents(), create_scratch_folder(spark, "ledger")
    )
    return apply_policy(rule_results, STANDARD_POLICY).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        (MINIMAL_POLICY.failures() != 0).alias("base_failed"),
        "kept",
        "failure_bits",
        "policy",
    )


def mix_report(spark: SparkSession, source: str) -> DataFrame:
    """Report how many words the weighted mix samples from each document, along with the target for its source."""
    return build_weighted_plan(Corpus(spark, source).documents()).selectExpr(
        "row.doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "copies",
        "rate",
    )


def contamination_report(spark: SparkSession, source: str) -> DataFrame:
    """Report how many words of each document overlap with benchmark items, and which items they match."""
    corpus = Corpus(spark, source)
    return decontaminate(corpus.documents(), corpus.table("benchmark")).select(
        "doc_id",
        "n_words",
        "n_hit",
        _array_size(F.col("item_ids")).alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def toxicity_report(spark: SparkSession, source: str) -> DataFrame:
    """Report each document's toxicity score, using a model trained without the held-out labels."""
    corpus = Corpus(spark, source)
    return score_toxicity(corpus.documents(), corpus.toxicity_model()).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        F.col("toxic").cast("int").alias("predicted"),
    )


def token_report(spark: SparkSession, source: str) -> DataFrame:
    """Report each document's location, length and checksum in the token files of the corpus."""
    return export_tokens(Corpus(spark, source).documents())


def near_duplicate_report(spark: SparkSession, source: str) -> DataFrame:
    """Report each document's near-duplicate group and whether it is kept as the group's representative."""
    return near_duplicate_groups(Corpus(spark, source).documents())


def personal_data_report(spark: SparkSession, source: str) -> DataFrame:
    """Report the PII in each document: counts and a digest of strict-format matches, and all spans sorted by kind."""

    def sort_by_kind(spans: Column) -> Column:
        kinds = F.lit(list(KINDS))
        ranked = F.transform(
            spans,
            lambda span: make_struct(
                rank=F.array_position(kinds, span["kind"]), span=span
            ),
        )
        return F.sort_array(ranked)["span"]

    annotated = find_personal_data(
        Corpus(spark, source).documents(),
        train_span_model(generate_example_documents(spark)),
    )
    strict_spans = F.filter("spans", lambda span: span["is_strict"])
    return annotated.select(
        "doc_id",
        *_span_columns(
            list(STRICT_FORMATS),
            sort_by_kind(strict_spans),
            sort_by_kind(F.col("spans")),
        ),
    )


def repeated_bytes_report(spark: SparkSession, source: str) -> DataFrame:
    """Report the per-document result of removing 50-byte substrings that occur in an earlier document."""
    return remove_repeated_bytes(Corpus(spark, source).documents()).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        _array_size(F.col("removed_spans")).alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def repeated_words_report(spark: SparkSession, source: str) -> DataFrame:
    """Report the per-document result of removing 20-word sequences that occur earlier in the corpus."""
    kept_words = F.trim(
        F.regexp_replace(F.coalesce("kept_text", F.lit("")), WHITESPACE_PATTERN, " ")
    )
    return remove_repeated_words(Corpus(spark, source).documents()).select(
        "doc_id", "n_words", "n_removed", F.sha2(kept_words, 256).alias("kept_sha256")
    )


def secrets_report(spark: SparkSession, source: str) -> DataFrame:
    """Report each document's secrets: counts and a digest of known-pattern matches, and all spans sorted by start."""
    pattern_spans = F.filter("spans", lambda span: span["kind"].isin(*SECRET_PATTERNS))
    annotated = find_secrets(Corpus(spark, source).documents())
    return annotated.select(
        "doc_id", *_span_columns(list(SECRET_PATTERNS), pattern_spans, F.col("spans"))
    )


def _span_columns(
    kinds: Sequence[str], base_spans: Column, spans: Column
) -> list[Column]:
    def count_spans(kind: str) -> Column:
        return _array_size(
            F.filter(base_spans, lambda span: span["kind"] == kind)
        ).alias(f"n_{kind}")

    def format_spans(span_array: Column) -> Column:
        return F.array_join(
            F.transform(
                span_array,
                lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
            ),
            ",",
        )

    return [
        *map(count_spans, kinds),
        F.sha2(format_spans(base_spans), 256).alias("base_sha256"),
        format_spans(spans).alias("spans"),
    ]


def _array_size(array: Column) -> Column:
    return F.size(array).cast("long")
