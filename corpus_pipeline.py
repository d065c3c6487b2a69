"""Prepare a raw corpus for training: filter toxicity, deduplicate, decontaminate, mix sources and tokenize.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the corpus folder containing the labels and
the benchmark. Every stage except the last preserves its input columns, regardless of their names. See each
stage's operator for how it handles nulls, empty texts, duplicate rows and empty tables.
"""

import argparse
from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from earmark.llm.corpus import Corpus, export_tokens, build_weighted_plan
from earmark.llm.decontamination import decontaminate
from earmark.llm.mixing import apply_mix
from earmark.llm.near_duplicates import drop_near_duplicates
from earmark.llm.toxicity import score_toxicity
from earmark.session import build_session
from earmark.sources.scratch import materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the corpus labels."""
    return _filter_by_operator(
        docs,
        partial(score_toxicity, model=Corpus(spark, sf_dir).toxicity_model()),
        ~F.col("toxic"),
    )


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest id in each group of near duplicates."""
    return drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop every document containing a benchmark passage, since the surrounding text often leaks the answer."""
    benchmark = Corpus(spark, sf_dir).table("benchmark")
    return _filter_by_operator(
        docs,
        partial(decontaminate, benchmark=benchmark, max_hit_share=0.0),
        F.col("kept"),
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target share of words. Copies keep the original id."""
    return apply_mix(docs, build_weighted_plan(docs))


def write_tokens(
    spark: SparkSession, docs: DataFrame, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Write the token files and return the offset, length and checksum of each document copy."""
    return export_tokens(docs, output)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", keep_one_per_group),
    ("decontamination", drop_contaminated),
    ("mixing", mix_sources),
    ("token_files", write_tokens),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, writing token files to ``output`` (default: scratch space)."""
    docs = Corpus(spark, sf_dir).documents()
    *transform_stages, (_, write_stage) = STAGES
    for name, stage in transform_stages:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return write_stage(spark, docs, sf_dir, output)


def _filter_by_operator(
    docs: DataFrame, operator: Callable[[DataFrame], DataFrame], condition: Column
) -> DataFrame:
    """Filter on an operator's output. Each input row is wrapped in a struct to avoid column name collisions."""
    return (
        operator(docs.select("text", F.struct("*").alias("document")))
        .filter(condition)
        .select("document.*")
    )


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "source",
        help="folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output", help="folder for the token files")
    arguments = parser.parse_args()
    written = run(build_session("corpus pipeline"), arguments.source, arguments.output)
    written.agg(
        F.count("*").alias("documents"), F.sum("n_tokens").alias("tokens")
    ).show()
