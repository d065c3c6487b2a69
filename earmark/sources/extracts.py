"""Lossless CSV extracts: UTF-8 with a header and RFC 4180 quoting.

An empty field is null, and ``""`` is the empty string.
"""

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    # The default is the NUL character, which would then be dropped from quoted fields.
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    # Auto-detection could mistake a carriage return inside a note field for the line separator.
    "lineSep": "\n",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}

# Multiline CSV files are not splittable, so the file size determines the size of a read task.
ROWS_PER_FILE = 1_000_000


def write_extract(
    df: DataFrame, folder: str, rows_per_file: int = ROWS_PER_FILE
) -> None:
    """Write the DataFrame as a CSV extract. The folder must not already exist."""
    df.write.options(**_CSV_OPTIONS, maxRecordsPerFile=rows_per_file).csv(folder)


def read_extract(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Read a CSV extract. The job fails if any header or field does not match the schema."""
    # Spark also reads quoted empty strings as null unless nullValue is a sentinel that never occurs in the data.
    strict_options = {
        "multiLine": "true",
        "enforceSchema": "false",
        "mode": "FAILFAST",
        "nullValue": uuid4().hex,
    }
    return (
        spark.read.schema(schema).options(**_CSV_OPTIONS, **strict_options).csv(folder)
    )
