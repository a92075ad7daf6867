"""Entity resolution across variants of a customer's name, email and city.

Variants are never compared pairwise. Each gets blocking keys, variants that share a key are
linked, and each connected component is one customer. Two things are inferred from the export:
mailbox ownership, so that a shared store or marketplace relay address doesn't merge unrelated
customers, and the frequency of names, cities and mailbox naming patterns, so that a fuzzy match
counts only when another customer with the same name is unlikely to match too.
"""

import unicodedata

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesift.functions.records import alias_columns
from salesift.operators.components import find_connected_components
from salesift.operators.joins import lookup_join
from salesift.operators.skew import find_hot_keys, with_group_aggregates
from salesift.sources.scratch import materialize, materialize_result

IDENTITY_COLUMNS = ("customer_name", "customer_email", "city")
_PROFILE_COLUMNS = ("name", "initials", "mailbox", "place")
_NAME_TYPOS, _LETTERS_PER_TYPO = 2, 4
# A household can share a mailbox that still has one owner. Above this limit it is considered public.
_MAX_NON_OWNERS = 5

# Maps Latin letters with an accent or a stroke to their ASCII equivalents.
_ASCII_FOLDING_MAP = {"ł": "l", "ø": "o", "đ": "d"} | {
    letter: plain
    for letter in map(chr, range(0xE0, 0x250))
    if (plain := unicodedata.normalize("NFD", letter)[0]).isascii() and letter.islower()
}


def link_similar_customers(
    export_df: DataFrame, max_namesakes: float = 0.05
) -> DataFrame:
    """Return one row per distinct raw name, email and city, with its resolved customer.

    ``customer_no`` is the customer's lowest ``src_row``, ``spellings`` is their number of variants,
    and ``main_name`` and ``main_email`` come from their most frequent variant with a non-blank value.
    Variants with the same name and a similar city or mailbox are linked if fewer than
    ``max_namesakes`` other customers are expected to share that combination.
    """
    return materialize_result(
        export_df.sparkSession,
        lambda: _resolve_entities(export_df, max_namesakes),
        "linked",
    )


def _resolve_entities(export_df: DataFrame, max_namesakes: float) -> DataFrame:
    variants_df = _get_identity_variants(export_df)
    profiles_df = variants_df.groupBy("profile", *_PROFILE_COLUMNS).agg(
        F.sum("row_count").alias("rows")
    )
    profiles_df = materialize(profiles_df, "profiles")
    owners_df = materialize(_find_mailbox_owners(profiles_df), "owners")
    blocking_keys_df = (
        owners_df.select("profile", _blocking_key("mailbox", F.col("mailbox")))
        .unionByName(_similar_mailbox_keys(owners_df, max_namesakes))
        .unionByName(_similar_place_keys(profiles_df, max_namesakes))
    )
    components_df = find_connected_components(
        blocking_keys_df, "profile", "key"
    ).select("profile", "root")
    linked_df = lookup_join(
        variants_df, components_df, "profile", spread_by="first"
    ).select(
        *IDENTITY_COLUMNS,
        "row_count",
        "first",
        F.coalesce("root", "profile").alias("customer_no"),
    )

    def get_most_frequent(column: str) -> Column:
        sort_key = F.struct("row_count", -F.col("first"))
        return F.max_by(column, F.when(F.trim(column) != "", sort_key))

    return with_group_aggregates(
        materialize(linked_df, "linked"),
        ["customer_no"],
        spellings=F.count("*"),
        main_name=get_most_frequent("customer_name"),
        main_email=get_most_frequent("customer_email"),
    ).drop("first")


def _get_identity_variants(export_df: DataFrame) -> DataFrame:
    """Return the distinct identity variants. Those equal after normalization share a ``profile`` ID."""
    agg_exprs = alias_columns(row_count=F.count("*"), first=F.min("src_row"))
    variants_df = (
        export_df.groupBy(*IDENTITY_COLUMNS)
        .agg(*agg_exprs)
        .withColumns(_profile_columns())
    )
    variants_df = materialize(variants_df, "spellings")
    return materialize(
        with_group_aggregates(variants_df, _PROFILE_COLUMNS, profile=F.min("first")),
        "spellings",
    )


def _profile_columns() -> dict[str, Column]:
    """Build the normalized name, initials, mailbox and place columns, using "" for missing values."""
    # Strip quoted nicknames, "c/o" lines, notes after "//" and literal "null" strings.
    annotation_pattern = r'(?s)"[^"]*"|\bc/o\b.*|//.*|\A\s*null\s*\z'

    def normalize(column: str, noise_pattern: str) -> Column:
        lowercased = F.lower(F.coalesce(column, F.lit("")))
        folded = F.translate(
            lowercased,
            "".join(_ASCII_FOLDING_MAP),
            "".join(_ASCII_FOLDING_MAP.values()),
        )
        return F.regexp_replace(folded, rf"{noise_pattern}|\p{{M}}", "")

    def tokenize(column: str) -> Column:
        return F.regexp_extract_all(
            normalize(column, annotation_pattern), F.lit(r"[\p{L}\p{N}]+"), 0
        )

    def is_initial(token: Column) -> Column:
        """Match a single lowercase letter. In caseless scripts, one character can be a whole name."""
        return token.rlike(r"\A\p{Ll}\z")

    name_tokens = F.sort_array(tokenize("customer_name"))
    return {
        "name": F.array_join(
            F.filter(name_tokens, lambda token: ~is_initial(token)), " "
        ),
        "initials": F.array_join(F.filter(name_tokens, is_initial), " "),
        "mailbox": F.regexp_extract(
            normalize("customer_email", r"[\s\h]|\+[^@]*"), r"\A.+@.+\z", 0
        ),
        "place": F.array_join(tokenize("city"), " "),
    }


def _has_full_name() -> Column:
    return F.col("name").contains(" ")


def _find_mailbox_owners(profiles_df: DataFrame) -> DataFrame:
    """Return the profiles that use a personal mailbox and match its owner's name.

    The owner is the mailbox's most frequent full name. A mailbox is personal if the owner accounts
    for at least half of its full-name rows and few other names occur. An abbreviated name must be
    consistent with the owner's, including any initials.
    """
    weighted_df = profiles_df.filter(F.col("mailbox") != "").withColumn(
        "weight", F.when(_has_full_name(), F.col("rows")).otherwise(0)
    )
    weighted_df = with_group_aggregates(
        weighted_df,
        ["mailbox", "name"],
        name_weight=F.sum("weight"),
        first=F.min("profile"),
    )
    hot_keys = find_hot_keys(profiles_df, ["mailbox"])
    with_owner_df = with_group_aggregates(
        weighted_df, ["mailbox"], hot_keys, owner=F.max(F.struct("name_weight", "name"))
    )
    name = F.col("name")
    owner_name = F.col("owner.name")
    edit_distance = F.levenshtein(name, owner_name, _NAME_TYPOS)
    is_fuzzy_match = edit_distance.between(0, F.length(owner_name) / _LETTERS_PER_TYPO)
    is_distinct_non_owner = (
        _has_full_name() & ~is_fuzzy_match & (F.col("profile") == F.col("first"))
    )
    with_owner_df = with_group_aggregates(
        with_owner_df,
        ["mailbox"],
        hot_keys,
        guests=F.count_if(is_distinct_non_owner),
        mailbox_weight=F.sum("weight"),
    )
    is_personal = 2 * F.col("owner.name_weight") >= F.col("mailbox_weight")
    is_personal &= F.col("guests") <= _MAX_NON_OWNERS

    owner_tokens = F.split(owner_name, " ")
    initials_match = F.forall(
        F.split("initials", " "),
        lambda initial: F.exists(owner_tokens, lambda token: token.startswith(initial)),
    )
    is_abbreviated = (
        (name == "") | F.array_contains(owner_tokens, name)
    ) & initials_match
    return with_owner_df.filter(is_personal & (is_fuzzy_match | is_abbreviated)).select(
        *profiles_df.columns
    )


def _similar_mailbox_keys(owners_df: DataFrame, max_namesakes: float) -> DataFrame:
    """Build blocking keys for personal mailboxes with the same full name and similar local parts.

    Local parts may differ by one letter, and the domain is ignored. Digits must match exactly, since
    people with the same name use numbers to distinguish their addresses. They also spell the name
    the same way, so rarity is measured on the local part with the name tokens removed.
    """
    local_part = F.substring_index("mailbox", "@", 1)
    letters, digits = (
        F.regexp_replace(local_part, pattern, "") for pattern in (r"\P{L}", r"\D")
    )
    name_tokens = F.split("name", " ")
    non_name_letters = F.aggregate(
        name_tokens, letters, lambda acc, token: F.replace(acc, token)
    )
    mailboxes_df = owners_df.withColumns(
        {
            "letters": letters,
            "digits": digits,
            "detail": F.concat(non_name_letters, digits),
        }
    )
    return _deletion_keys(
        _filter_rare_profiles(mailboxes_df, "mailbox", max_namesakes),
        "letters",
        "digits",
    )


def _similar_place_keys(profiles_df: DataFrame, max_namesakes: float) -> DataFrame:
    """Build blocking keys for profiles with the same full name and places within one edit."""
    with_place_df = profiles_df.filter(F.col("place") != "").withColumn(
        "detail", F.col("place")
    )
    return _deletion_keys(
        _filter_rare_profiles(with_place_df, "place", max_namesakes), "place"
    )


def _filter_rare_profiles(
    profiles_df: DataFrame, discriminator_column: str, max_namesakes: float
) -> DataFrame:
    """Keep the profiles whose combination of full name and ``detail`` is rare.

    The expected number of namesakes is the population size times the relative frequencies of
    each name token and of the detail, as in Fellegi-Sunter frequency weighting.
    """
    combination_key = F.concat_ws("|", "name", "detail")
    profiles_df = profiles_df.filter(_has_full_name()).withColumn(
        "kind", combination_key
    )
    people_df = profiles_df.select(
        "kind", "name", "detail", discriminator_column
    ).distinct()
    counts_df = materialize(
        people_df.groupBy("kind", "name", "detail").count(), "people"
    )
    population_size = counts_df.agg(F.sum("count")).first()[0] or 1
    features = F.array_append(F.split("name", " "), F.concat(F.lit("with "), "detail"))
    features_df = counts_df.withColumn("trait", F.explode(F.array_distinct(features)))
    frequencies_df = with_group_aggregates(
        features_df, ["trait"], holders=F.sum("count")
    )
    expected_namesakes = population_size * F.exp(
        F.sum(F.log(F.col("holders") / population_size))
    )
    rare_df = (
        frequencies_df.groupBy("kind")
        .agg((expected_namesakes < max_namesakes).alias("is_rare"))
        .filter("is_rare")
    )
    return lookup_join(
        profiles_df,
        rare_df.select("kind"),
        "kind",
        spread_by="profile",
        how="left_semi",
    )


def _deletion_keys(
    profiles_df: DataFrame, fuzzy_column: str, *exact_columns: str
) -> DataFrame:
    """Build keys for a value and its single-character deletions, so values one edit apart share a key."""
    positions = F.explode(F.sequence(F.lit(1), F.length(fuzzy_column) + 1))
    variant = F.overlay(fuzzy_column, F.lit(""), "position", 1)
    key = _blocking_key(
        fuzzy_column, F.col("name"), *map(F.col, exact_columns), variant
    )
    return profiles_df.withColumn("position", positions).select("profile", key)


def _blocking_key(key_type: str, *parts: Column) -> Column:
    """Hash the key type and parts so that key size is fixed regardless of input length."""
    return F.unhex(F.md5(F.concat_ws("|", F.lit(key_type), *parts))).alias("key")
