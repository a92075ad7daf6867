"""CSV I/O: a lossless format for our own exports, plus readers for standard CSV and raw lines."""

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from salesift.sources.files import make_unique_name

# Characters that are percent-encoded in our own files. Encoding line breaks keeps large files
# splittable across tasks. The percent sign must be encoded first and decoded last.
_ESCAPES = {"%": "%25", "\n": "%0A", "\r": "%0D", "\0": "%00"}
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Spark reads "" as null unless nullValue is another string. Encoding never produces this one.
_NULL_SENTINEL = "%null"
_BYTE_ORDER_MARK_SIZE = 3


def csv_writer(df: DataFrame) -> DataFrameWriter:
    """Return a CSV writer that writes null as an empty field and an empty string as ``""``."""
    encoded = df.withColumns(
        {name: _encode(F.col(name)) for name in _string_columns(df.schema)}
    )
    return encoded.write.format("csv").options(
        **_CSV_OPTIONS, nullValue="", emptyValue='""'
    )


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read :func:`csv_writer` output, failing on a header mismatch or malformed record."""
    df = (
        spark.read.schema(schema)
        .options(
            **_CSV_OPTIONS,
            nullValue=_NULL_SENTINEL,
            mode="FAILFAST",
            enforceSchema=False,
        )
        .csv(path)
    )
    return df.withColumns(
        {name: _decode(F.col(name)) for name in _string_columns(schema)}
    )


def read_ordinary_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read external CSV files without percent-decoding. Only an empty, unquoted field is null.

    A quoted value may span lines, so each file is read by a single task.
    """
    options = {
        "nullValue": make_unique_name("null"),
        "mode": "FAILFAST",
        "enforceSchema": False,
    }
    return (
        spark.read.schema(schema)
        .options(**_CSV_OPTIONS, **options, multiLine=True)
        .csv(path)
    )


def read_file_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read every line of the text files at ``path`` as (file_name, byte_offset, line_text).

    ``file_name`` is the full path. Offsets are cumulative sums within each input split and then
    across a file's splits, so no single task has to process all of a large file.
    """
    split_keys = ["file_name", "split"]
    lines = spark.read.text(path, lineSep="\n").select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("split"),
        F.col("_metadata.file_size").alias("file_size"),
        F.monotonically_increasing_id().alias("serial"),
        F.col("value").alias("line_text"),
        (F.octet_length("value") + 1).alias("size"),
    )
    file_window = Window.partitionBy("file_name")
    split_offsets = (
        lines.groupBy(*split_keys, "file_size")
        .agg(F.sum("size").alias("size"))
        .select(
            *split_keys,
            (F.sum("size").over(file_window.orderBy("split")) - F.col("size")).alias(
                "split_offset"
            ),
            # The text reader strips a leading BOM, so infer it from the byte count difference.
            (F.col("file_size") - F.sum("size").over(file_window))
            .isin(2, 3)
            .alias("has_mark"),
        )
    )
    offset_in_split = F.sum("size").over(
        Window.partitionBy(*split_keys).orderBy("serial")
    ) - F.col("size")
    offset = F.col("split_offset") + offset_in_split
    bom_size = F.when(
        F.col("has_mark") & (offset > 0), _BYTE_ORDER_MARK_SIZE
    ).otherwise(0)
    return lines.join(split_offsets, split_keys).select(
        "file_name", (offset + bom_size).alias("byte_offset"), "line_text"
    )


def _string_columns(schema: StructType) -> list[str]:
    return [field.name for field in schema if isinstance(field.dataType, StringType)]


def _encode(text: Column) -> Column:
    for character, escape in _ESCAPES.items():
        text = F.replace(text, F.lit(character), F.lit(escape))
    return text


def _decode(text: Column) -> Column:
    decoded = text
    for character, escape in reversed(_ESCAPES.items()):
        decoded = F.replace(decoded, F.lit(escape), F.lit(character))
    return F.when(text.contains("%"), decoded).otherwise(text)
