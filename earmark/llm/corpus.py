"""Reader and preprocessing settings for a corpus folder with ``documents``, ``labels`` and ``benchmark`` tables."""

import os
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from earmark.llm.mixing import (
    assign_cyclic_weights,
    compute_document_sizes,
    plan_mix,
    compute_source_targets,
)
from earmark.llm.token_files import read_token_files, write_token_files
from earmark.llm.tokenizing import Encoder
from earmark.llm.toxicity import ToxicityModel
from earmark.llm.toxicity_training import train_toxicity
from earmark.sources.scratch import create_scratch_folder

SOURCE_WEIGHTS = (5, 2, 1)
WORD_BUDGET = 1.5
MAX_COPIES = 2
TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT = 1


@dataclass(frozen=True)
class Corpus:
    """Reads ``<table>.parquet`` from a folder."""

    spark: SparkSession
    folder: str

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/{name}.parquet")

    def documents(self) -> DataFrame:
        return self.table("documents")

    def toxicity_model(self) -> ToxicityModel:
        """Train a toxicity model on the labelled documents, excluding the holdout set."""
        return train_toxicity(
            self.documents(), self.table("labels").filter(~is_held_out())
        )


def is_held_out() -> Column:
    """Return whether a document is in the deterministic 25% holdout set, which is never used for training."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def build_weighted_plan(docs: DataFrame) -> DataFrame:
    """Plan a mix of ``WORD_BUDGET`` times the total word count, cycling ``SOURCE_WEIGHTS`` over the sources in order."""
    sizes = compute_document_sizes(docs)
    targets = compute_source_targets(
        sizes, assign_cyclic_weights(sizes, SOURCE_WEIGHTS), WORD_BUDGET, MAX_COPIES
    )
    return plan_mix(sizes, targets, MAX_COPIES)


def export_tokens(
    docs: DataFrame, output: str | None = None, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write the token files, read them back, and return each document's offset, length and checksum.

    ``output`` defaults to a scratch folder and ``tokenizer_dir`` defaults to ``$TOKENIZER_DIR``.
    """
    spark = docs.sparkSession
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    output_dir = output or create_scratch_folder(spark, "tokens")
    write_token_files(
        docs, output_dir, Encoder(tokenizer_file, END_OF_DOCUMENT, by_word=True)
    )
    return read_token_files(spark, output_dir).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )
