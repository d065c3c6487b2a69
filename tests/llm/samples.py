"""Helpers for building small synthetic test corpora."""

import random
from collections import Counter
from collections.abc import Iterable

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SYLLABLES = "ba be ko ku la li mo mu na ne pi po ra ri so su ta te vé zü".split()
# Column names that collide with the operators' output or intermediate columns, or that need quoting.
CONFLICTING_COLUMNS = [
    *"n_words SCORE kept spans row size copies document _fields _key_hash _row".split(),
    "a.b c",
]
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r",
    "one",
    "ÉÉ ǅ İ straße ΟΔΟΣ",
    "a\xa0b\u2003c\x1cd\x85e\x00f",
    "😀 " * 70,
    "x" * 300,
]
DOCUMENT_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}
)


def generate_text(seed: int, n_words: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def replace_words(text: str, *positions: int, mark: str = "edit") -> str:
    words = text.split()
    for position in positions:
        words[position] = f"{mark}{position}"
    return " ".join(words)


def generate_overlapping_texts(
    seed: int,
    n_texts: int,
    vocabulary: Iterable[str],
    separator: str,
    max_span_length: int,
) -> list[str]:
    """Generate texts that mix random spans with spans copied from the text generated so far."""
    rng = random.Random(seed)
    vocabulary = list(vocabulary)
    texts: list[list[str]] = []
    for _ in range(n_texts):
        texts.append(text := [])
        for _ in range(rng.randint(0, 5)):
            source_text = rng.choice(texts)
            start = rng.randint(0, len(source_text))
            text += source_text[
                start : start + rng.randint(1, max_span_length)
            ] + rng.choices(vocabulary, k=rng.randint(0, max_span_length))
    rng.shuffle(texts)
    return [separator.join(text) for text in texts]


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from ``(doc_id, text)`` or ``(doc_id, text, source)`` tuples."""
    return spark.createDataFrame(_table(rows)).repartition(3)


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    return docs.withColumns({name: F.lit("extra") for name in CONFLICTING_COLUMNS})


def write_corpus(
    corpus_dir,
    docs: Iterable[tuple],
    labels: Iterable[tuple] = (),
    benchmark: Iterable[tuple] = (),
) -> str:
    pq.write_table(_table(docs), corpus_dir / "documents.parquet")
    pq.write_table(
        _table(labels, pa.schema({"doc_id": pa.int64(), "toxic": pa.int32()})),
        corpus_dir / "labels.parquet",
    )
    benchmark_table = _table(
        benchmark, pa.schema({"item_id": pa.int64(), "text": pa.string()})
    )
    pq.write_table(benchmark_table, corpus_dir / "benchmark.parquet")
    return str(corpus_dir)


def read_rows(corpus_dir: str, table: str, *columns: str) -> list[tuple]:
    rows = pq.read_table(
        f"{corpus_dir}/{table}.parquet", columns=list(columns)
    ).to_pylist()
    return [tuple(row.values()) for row in rows]


def to_multiset(rows: DataFrame | Iterable[tuple]) -> Counter:
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))


def _table(rows: Iterable[tuple], schema: pa.Schema = DOCUMENT_SCHEMA) -> pa.Table:
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
