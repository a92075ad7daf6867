"""Read and write individual tables."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from salesift.sources.csv import csv_writer, read_csv

_BLOOM_FILTER_SIZING = {
    "parquet.bloom.filter.adaptive.enabled": True,
    "parquet.bloom.filter.max.bytes": 2**23,
}


def read_table(
    spark: SparkSession, path: str, schema: StructType, file_format: str = "parquet"
) -> DataFrame:
    """Read a file or directory with an explicit schema."""
    if file_format == "csv":
        return read_csv(spark, path, schema)
    return spark.read.schema(schema).format(file_format).load(path)


def write_table(
    rows: DataFrame,
    path: str,
    file_format: str = "parquet",
    partition_by: Sequence[str] = (),
    searched_by: Sequence[str] = (),
    options: Mapping[str, str | int] | None = None,
) -> None:
    """Write a table to a new directory, failing if it exists. Use a store to replace tables.

    Parquet Bloom filters are enabled for the ``searched_by`` columns.
    """
    writer = (
        csv_writer(rows) if file_format == "csv" else rows.write.format(file_format)
    )
    for column in searched_by:
        writer.options(
            **_BLOOM_FILTER_SIZING, **{f"parquet.bloom.filter.enabled#{column}": True}
        )
    writer.save(path, partitionBy=list(partition_by) or None, **(options or {}))
