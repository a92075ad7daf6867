"""Parse the lines of input CSV files into an export with row numbers.

Each line is classified as ``empty``, ``header``, ``record`` (twelve fields) or ``malformed``.
Records are numbered by file name and then by byte offset, so numbering is stable across reruns.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesift.functions.csv import (
    strip_bom_and_cr,
    is_valid_record,
    split_record,
    unquote,
)
from salesift.functions.records import alias_columns
from salesift.operators.numbering import number_in_blocks, number_rows, running_total
from salesift.operators.reshape import with_expensive_columns
from salesift.schemas import FILE_LINES, TEXT_COLUMNS

HEADER = ",".join(TEXT_COLUMNS)
_LINEAGE_COLUMNS = ("file_name", "byte_offset")
# Rows are numbered in 1 MiB blocks, so a large file is spread across many tasks.
_BLOCK_BITS = 20


def _classify_lines(file_lines: DataFrame) -> DataFrame:
    line = F.col("line")
    kind = (
        F.when(line == "", "empty")
        .when(line == HEADER, "header")
        .when(is_valid_record(line, len(TEXT_COLUMNS)), "record")
        .otherwise("malformed")
    )
    stripped = with_expensive_columns(
        file_lines, line=strip_bom_and_cr(F.col("line_text"))
    )
    return stripped.withColumn("kind", kind)


def parse_export_records(file_lines: DataFrame) -> DataFrame:
    """Parse each CSV record into an export row with its source file name and byte offset."""
    records = (
        _classify_lines(file_lines)
        .filter(F.col("kind") == "record")
        .select(*_LINEAGE_COLUMNS, "line")
    )
    block = F.struct("file_name", F.shiftright("byte_offset", _BLOCK_BITS))
    numbered = number_in_blocks(records, block, ["byte_offset"], "src_row")
    export_columns = [
        unquote(F.col("fields")[index]).alias(name)
        for index, name in enumerate(TEXT_COLUMNS)
    ]
    with_fields = numbered.withColumn("fields", split_record(F.col("line")))
    return with_fields.select("src_row", *_LINEAGE_COLUMNS, *export_columns)


def get_malformed_lines(file_lines: DataFrame) -> DataFrame:
    """Return the lines that can't be parsed, with their original text."""
    return (
        _classify_lines(file_lines)
        .filter(F.col("kind") == "malformed")
        .select(*FILE_LINES.names)
    )


def summarize_files(file_lines: DataFrame) -> DataFrame:
    """Return each file's line counts by kind, ``src_row`` range and first malformed offset."""
    kind = F.col("kind")
    records = F.col("records")
    last_src_row = F.col("records_so_far")
    counts = {
        "line_count": F.count("*"),
        "empty_lines": F.count_if(kind == "empty"),
        "header_lines": F.count_if(kind == "header"),
        "records": F.count_if(kind == "record"),
        "malformed_lines": F.count_if(kind == "malformed"),
    }
    first_malformed = F.min(F.when(kind == "malformed", F.col("byte_offset")))
    file_stats = (
        _classify_lines(file_lines)
        .groupBy("file_name")
        .agg(*alias_columns(**counts, first_malformed_offset=first_malformed))
    )
    return running_total(file_stats, ["file_name"], "records", "records_so_far").select(
        "file_name",
        *counts,
        F.when(records > 0, last_src_row - records + 1).alias("first_src_row"),
        F.when(records > 0, last_src_row).alias("last_src_row"),
        "first_malformed_offset",
    )


def split_into_file_batches(file_lines: DataFrame, num_batches: int) -> list[DataFrame]:
    """Group whole files by name into ``num_batches`` batches with roughly equal file counts."""
    files = number_rows(
        file_lines.select("file_name").distinct(), ["file_name"], "number"
    )
    num_files = files.count()
    batch_starts = [
        num_files * step // num_batches + 1 for step in range(1, num_batches)
    ]
    bounds = [
        row.file_name
        for row in files.filter(F.col("number").isin(batch_starts)).collect()
    ]
    batch_index = sum(
        ((F.col("file_name") >= bound).cast("int") for bound in bounds), F.lit(0)
    )
    return [file_lines.filter(batch_index == index) for index in range(num_batches)]
