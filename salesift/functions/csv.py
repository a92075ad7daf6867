"""Strict parsing of single-line CSV records.

Spark's CSV parser tolerates stray quotes and pads short lines. Input lines must instead be either
parsed exactly or quarantined, so the grammar is defined as a regular expression.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A field is either fully quoted with inner quotes doubled, or contains no quotes or commas.
# Possessive quantifiers keep matching linear and prevent stack overflows on long fields.
_FIELD = r'"[^"]*+(?:""[^"]*+)*+"|[^,"]*+'
_BYTE_ORDER_MARK = "\ufeff"


def strip_bom_and_cr(line: Column) -> Column:
    """Strip one leading byte-order mark and one trailing carriage return, if present."""
    has_bom = line.startswith(_BYTE_ORDER_MARK)
    has_cr = line.endswith("\r")
    bom_length = has_bom.cast("int")
    stripped = line.substr(
        bom_length + 1, F.length(line) - bom_length - has_cr.cast("int")
    )
    return F.when(has_bom | has_cr, stripped).otherwise(line)


def is_valid_record(line: Column, field_count: int) -> Column:
    """Return true if the line has exactly ``field_count`` fields and valid quoting."""
    matches_grammar = line.rlike(
        rf"\A(?:{_FIELD})(?:,(?:{_FIELD})){{{field_count - 1}}}\z"
    )
    comma_count = F.octet_length(line) - F.octet_length(F.replace(line, F.lit(",")))
    return F.when(line.contains('"'), matches_grammar).otherwise(
        comma_count == field_count - 1
    )


def split_record(line: Column) -> Column:
    """Split a line that passed :func:`is_valid_record` into fields, preserving quotes."""
    regex_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"({_FIELD}),"), 1
    )
    return F.when(line.contains('"'), regex_fields).otherwise(F.split(line, ","))


def unquote(field: Column) -> Column:
    """Unquote and unescape a field. An empty field is null if unquoted, else an empty string."""
    inner = field.substr(F.lit(2), F.length(field) - 2)
    unescaped = F.replace(inner, F.lit('""'), F.lit('"'))
    return F.when(field.startswith('"'), unescaped).when(field != "", field)
