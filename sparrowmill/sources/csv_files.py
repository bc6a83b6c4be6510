"""Read and write CSV files with a header row."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, least, lit, regexp_count
from pyspark.sql.types import StructField, StructType

# Quotes inside quoted fields are escaped by doubling, and leading and trailing whitespace is preserved.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
CORRUPT_RECORD_COLUMN = "unreadable_record"
QUOTED_CONTENT_PATTERN = '(?:[^"]++|"")*+'
FIELD_PATTERN = f'(?:"{QUOTED_CONTENT_PATTERN}"|[^",]*+)'
# Match the first and last lines of a multiline record.
MULTILINE_START_PATTERN = rf'^(?:{FIELD_PATTERN},)*+"{QUOTED_CONTENT_PATTERN}\z'
MULTILINE_END_PATTERN = rf'^{QUOTED_CONTENT_PATTERN}"(?:,{FIELD_PATTERN})*+\z'


def read_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read CSV files with one record per line, failing fast on malformed records."""
    return spark.read.csv(path, schema=schema, mode="FAILFAST", **CSV_OPTIONS)


def read_records(
    spark: SparkSession,
    path: str,
    schema: str,
    multi_line: bool = False,
    header: Sequence[str] | None = None,
) -> DataFrame:
    """Read CSV columns by position, keeping the raw text of malformed records in ``CORRUPT_RECORD_COLUMN``.

    By default each line is one record, so files are splittable and an unmatched quote corrupts only its own line.
    With ``multi_line``, quoted values may contain line breaks; each file is then read by a single task, and an
    unclosed quote is an error. Every file's header must match ``header`` (default: the schema's names), ignoring case.
    Spark validates only the columns left after column pruning, so materialize the result before using it.
    """
    if multi_line:
        _validate_balanced_quotes(spark, path)
    struct = StructType.fromDDL(schema)
    header_fields = [
        StructField(name, field.dataType)
        for name, field in zip(header or struct.names, struct, strict=True)
    ]
    options = {
        "multiLine": multi_line,
        "columnNameOfCorruptRecord": CORRUPT_RECORD_COLUMN,
        "enforceSchema": False,
        **CSV_OPTIONS,
    }
    records = spark.read.csv(
        path, StructType(header_fields).add(CORRUPT_RECORD_COLUMN, "string"), **options
    )
    return records.toDF(*struct.names, CORRUPT_RECORD_COLUMN)


def read_header(spark: SparkSession, path: str) -> list[str]:
    """Return the first file's column names, with an empty string for each unnamed column."""
    return [
        "" if name == f"_c{index}" else name
        for index, name in enumerate(spark.read.csv(path, **CSV_OPTIONS).columns)
    ]


def write_csv(df: DataFrame, path: str) -> None:
    df.write.csv(path, **CSV_OPTIONS)


def _validate_balanced_quotes(spark: SparkSession, path: str) -> None:
    """Check that half of each file's lines with an odd quote count open a multiline value and half close one.

    A total quote count is not enough: two unmatched quotes give an even count but merge the records between them.
    """
    line = col("value")
    odd_quote_lines = spark.read.text(path).where(
        line.contains('"') & (regexp_count(line, lit('"')) % 2 == 1)
    )
    pair_count = least(
        count_if(line.rlike(MULTILINE_START_PATTERN)),
        count_if(line.rlike(MULTILINE_END_PATTERN)),
    )
    file_stats = odd_quote_lines.groupBy("_metadata.file_path").agg(
        count("*").alias("lines"), pair_count.alias("pairs")
    )
    if invalid_file := file_stats.where("lines % 2 = 1 OR lines > 2 * pairs").first():
        raise ValueError(f"{invalid_file.file_path} has a quote that is never closed")
