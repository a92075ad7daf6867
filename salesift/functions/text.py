"""Text normalization and validation. Trimming removes spaces, not tabs or non-breaking spaces."""

import string
from collections.abc import Collection, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from salesift.vocabulary import COUNTRY_CODES, STATUS_ALIASES


def is_blank(text: Column) -> Column:
    """Return true if the text is null, empty or only spaces."""
    return text.isNull() | (F.trim(text) == "")


def is_not_in(text: Column, allowed: Collection[str]) -> Column:
    """Return true if the text is null or has no exact match in ``allowed``."""
    return text.isNull() | ~text.isin(*allowed)


def blank_to_null(text: Column) -> Column:
    """Trim the text, returning null if the result is empty."""
    return F.nullif(F.trim(text), F.lit(""))


def map_value(text: Column, mapping: Mapping[str, str]) -> Column:
    """Look up the text in a static mapping, returning null if the key is missing."""
    entries = [F.lit(item) for pair in mapping.items() for item in pair]
    return F.try_element_at(F.create_map(*entries), text)


def normalize_email(text: Column) -> Column:
    """Trim and lowercase an email address, returning null if blank. Syntax is not validated."""
    return F.lower(blank_to_null(text))


def is_unnormalized_email(text: Column) -> Column:
    """Return true if trimming or lowercasing would change the text."""
    return text != F.lower(F.trim(text))


def normalize_status(
    text: Column, aliases: Mapping[str, str] = STATUS_ALIASES
) -> Column:
    """Trim and lowercase a status, then resolve aliases. Unknown statuses pass through."""
    normalized = F.lower(F.trim(text))
    return F.coalesce(map_value(normalized, aliases), normalized)


def standardize_country(
    text: Column, codes: Mapping[str, str] = COUNTRY_CODES
) -> Column:
    """Map a country name or code (case-insensitive) to its canonical name, or null if unknown."""
    country_lookup = {
        key.upper(): name for name, code in codes.items() for key in (name, code)
    }
    return map_value(F.upper(F.trim(text)), country_lookup)


def mask_characters(text: Column) -> Column:
    """Mask ASCII digits as ``9``, uppercase letters as ``A`` and lowercase letters as ``a``."""
    alphabet = string.digits + string.ascii_uppercase + string.ascii_lowercase
    return F.translate(text, alphabet, "9" * 10 + "A" * 26 + "a" * 26)
