"""Column expressions shared by the operators. They all run in the JVM."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from earmark.operators.joins import unique_column_name

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
WHITESPACE_PATTERN = r"[\x20\x09-\x0D]+"


def text_or_empty() -> Column:
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def word_count() -> Column:
    return F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN)).cast("long")


def row_key() -> Column:
    """Build a composite key that distinguishes documents with null or duplicate ids. It sorts by id, nulls last."""
    doc_id = F.col("doc_id").cast("long")
    return make_struct(
        unnamed=doc_id.isNull(), doc_id=doc_id, text_hash=F.xxhash64(text_or_empty())
    )


def make_struct(**fields: Column) -> Column:
    return F.struct(*(value.alias(name) for name, value in fields.items()))


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value``, evaluating ``value`` only once regardless of how often it is referenced."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of a struct as columns, replacing existing columns of the same name.

    The struct passes through ``explode``, which prevents the optimiser from inlining an expensive
    expression into every filter and projection that references one of its fields.
    """
    temp_col = unique_column_name(df, "_fields")
    exploded_df = df.select("*", F.explode(F.array(struct)).alias(temp_col))
    return exploded_df.withColumns(
        {
            field: F.col(temp_col)[field]
            for field in exploded_df.schema[temp_col].dataType.names
        }
    ).drop(temp_col)
