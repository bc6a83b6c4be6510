"""Create DataFrames from Parquet files, JDBC tables and small lists of literal rows."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sparrowmill.sources.locations import Location
from sparrowmill.sources.schemas import SCHEMAS

ROW_GROUP_BYTES = 128 << 20


def read_parquet(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read a Parquet file or directory with the declared schema of ``table``."""
    return spark.read.schema(SCHEMAS[table]).parquet(path)


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read ``<data_dir>/<table>.parquet``."""
    return read_parquet(spark, f"{data_dir}/{table}.parquet", table)


def read_for_parsing(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table whose rows are expensive to parse.

    A table estimated to have fewer row groups than the cluster has cores is repartitioned across all cores.
    Larger tables keep their input partitioning to avoid a shuffle.
    """
    df = read_table(spark, data_dir, table)
    num_cores = spark.sparkContext.defaultParallelism
    is_small = (
        Location(spark, f"{data_dir}/{table}.parquet").size()
        < num_cores * ROW_GROUP_BYTES
    )
    return df.repartition(num_cores) if is_small else df


def read_database_table(
    spark: SparkSession,
    url: str,
    table: str,
    partition_column: str,
    bounds: tuple[object, object],
    num_partitions: int = 16,
    properties: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read a JDBC table in parallel, range-partitioned on a numeric or date column.

    ``bounds`` only determine the partition boundaries: rows outside them are still read. Downstream
    filters and projections are pushed down to the database.
    """
    return spark.read.load(
        format="jdbc",
        url=url,
        dbtable=table,
        partitionColumn=partition_column,
        lowerBound=str(bounds[0]),
        upperBound=str(bounds[1]),
        numPartitions=num_partitions,
        **{"fetchsize": "10000", **(properties or {})},
    )


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from literal rows, with size statistics available to the optimizer."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
