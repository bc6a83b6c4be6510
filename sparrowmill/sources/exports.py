"""Load CSV exports of the input tables, quarantining corrupt records."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count, isnull
from pyspark.sql.types import StringType, StructType

from sparrowmill.sources.csv_files import (
    CORRUPT_RECORD_COLUMN,
    read_header,
    read_records,
    write_csv,
)
from sparrowmill.sources.outputs import OutputFolder
from sparrowmill.sources.schemas import SCHEMAS
from sparrowmill.sources.scratch import checkpoint, create_scratch_dir
from sparrowmill.sources.tables import read_table

log = logging.getLogger(__name__)

# Accepted header names for the index column, lowercased and with separators removed.
INDEX_COLUMN_NAMES = ("", "c0", "unnamed0")
# Unparseable values in these columns become null instead of marking the record as corrupt.
LENIENT_COLUMNS = ("order_date",)


def load_export(
    outputs: OutputFolder, path: str, table: str, multi_line: bool = False
) -> DataFrame:
    """Parse a CSV export once, checkpoint it and return the valid records.

    Corrupt records are written verbatim to the output ``unreadable_<table>``. The header must list the declared
    columns in order, ignoring case and separators, and must match across files; otherwise an error is raised.
    See ``read_records`` for ``multi_line``, which only applies to tables with string columns.
    """
    spark = outputs.spark
    schema = StructType.fromDDL(SCHEMAS[table])
    observation = Observation()
    types = {field.name: field.dataType.simpleString() for field in schema}
    read_schema = ", ".join(
        f"{name} {'string' if name in LENIENT_COLUMNS else types[name]}"
        for name in types
    )
    has_strings = any(isinstance(field.dataType, StringType) for field in schema)
    cast_columns = [col(name).try_cast(types[name]).alias(name) for name in types]
    header = _read_validated_header(spark, path, schema.names)
    records = checkpoint(
        read_records(
            spark, path, read_schema, multi_line and has_strings, header
        ).select(*cast_columns, CORRUPT_RECORD_COLUMN)
    )
    outputs.write(
        f"unreadable_{table}",
        records.select(CORRUPT_RECORD_COLUMN)
        .dropna()
        .observe(observation, count("*").alias("n")),
    )
    if observation.get["n"]:
        log.warning(
            "%d records of %s can't be read and are set aside",
            observation.get["n"],
            path,
        )
    return records.where(isnull(CORRUPT_RECORD_COLUMN)).drop(CORRUPT_RECORD_COLUMN)


def export_table(spark: SparkSession, data_dir: str, table: str) -> str:
    """Export a stored table unchanged for jobs that take CSV input, and return the export path.

    String values may contain line breaks, so read the export with ``multi_line``.
    """
    path = f"{create_scratch_dir(spark, 'export')}/{table}"
    write_csv(
        read_table(spark, data_dir, table).withColumnRenamed("row_index", ""), path
    )
    return path


def _read_validated_header(
    spark: SparkSession, path: str, columns: list[str]
) -> list[str]:
    def normalize_name(name: str) -> str:
        name = "".join(filter(str.isalnum, name.lower()))
        return "rowindex" if name in INDEX_COLUMN_NAMES else name

    header = read_header(spark, path)
    if list(map(normalize_name, header)) != list(map(normalize_name, columns)):
        raise ValueError(
            f"{path} has the header {header}, which adds, lacks or misplaces a column of {columns}"
        )
    return header
