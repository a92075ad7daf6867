"""Many-to-one joins that broadcast only after a size check and otherwise salt hot keys."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesift.operators.skew import find_hot_keys, is_one_of
from salesift.sizing import can_broadcast, get_shuffle_partitions

_STREAM_SALTS = 16
_MAX_PUSHDOWN_KEYS = 1000
# Maximum size of the semi_join Bloom filter in 64-bit words, regardless of the number of keys.
# With 20 million keys, the false positive rate is about 1 in 15.
_BLOOM_FILTER_WORDS = 2**21


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, key: str, *, spread_by: str, how: str = "left"
) -> DataFrame:
    """Join ``df`` to ``lookup_df``, which must have at most one row per join key.

    A small lookup table is broadcast. Otherwise each hot key is salted across all tasks using
    ``spread_by``, a high-cardinality column, and its lookup row is replicated for every salt.
    A stream can't be sampled, so all of its keys are salted, with fewer salts each.
    """
    if can_broadcast(lookup_df):
        return df.join(F.broadcast(lookup_df), key, how)
    if df.isStreaming:
        num_salts = F.lit(_STREAM_SALTS)
    elif hot_keys := find_hot_keys(df, [key]):
        num_salts = F.when(
            hot_keys.has_row, 4 * get_shuffle_partitions(df.sparkSession)
        ).otherwise(1)
    else:
        return df.join(lookup_df, key, how)

    salted_df = df.withColumn("_salt", F.pmod(F.hash(spread_by), num_salts))
    # Equal join keys must hash identically on both sides, which requires matching types.
    cast_lookup = lookup_df.withColumn(
        key, F.col(key).try_cast(df.schema[key].dataType)
    )
    salted_lookup = cast_lookup.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted_df.join(salted_lookup, [key, "_salt"], how).drop("_salt")


def semi_join(df: DataFrame, keys_df: DataFrame, *, spread_by: str) -> DataFrame:
    """Return the rows whose key is in the single-column ``keys_df``. Meant for selective joins.

    If there are too many keys to broadcast, :func:`filter_bloom_matches` runs before the exact
    join, so most non-matching rows are never shuffled.
    """
    (key,) = keys_df.columns
    df = df if can_broadcast(keys_df) else filter_bloom_matches(df, keys_df)
    return lookup_join(
        df, keys_df.distinct(), key, spread_by=spread_by, how="left_semi"
    )


def scan_with_key_pushdown(source_df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return a superset of the stored rows that match ``keys_df``, including null keys.

    A small key set is pushed down to the file scan, so Parquet skips non-matching row groups. A
    large one would match most row groups anyway.
    """
    (key,) = keys_df.columns
    values = {value for (value,) in keys_df.distinct().take(_MAX_PUSHDOWN_KEYS + 1)}
    return (
        source_df
        if len(values) > _MAX_PUSHDOWN_KEYS
        else source_df.filter(is_one_of(key, values))
    )


def filter_bloom_matches(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows that pass a fixed-size Bloom filter of the keys, false positives included."""
    return df.join(*_build_bloom_filter(keys_df), "left_semi")


def filter_bloom_misses(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the exact complement of :func:`filter_bloom_matches`, also without shuffling ``df``."""
    return df.join(*_build_bloom_filter(keys_df), "left_anti")


def _build_bloom_filter(keys_df: DataFrame) -> tuple[DataFrame, Column]:
    """Return the Bloom filter's words and the join condition that tests for membership."""
    (key,) = keys_df.columns
    word_index, bitmask = _bloom_filter_position(key)
    words = keys_df.groupBy(word_index.alias("_word")).agg(
        F.bit_or(bitmask).alias("_bits")
    )
    may_match = (word_index == F.col("_word")) & (
        F.col("_bits").bitwiseAND(bitmask) == bitmask
    )
    return F.broadcast(words), may_match


def _bloom_filter_position(key: str) -> tuple[Column, Column]:
    """Return the key's word index in the Bloom filter and a mask of the three bits it sets."""
    key_hash = F.xxhash64(key)
    first, second, third = (
        F.call_function(
            "shiftleft", F.lit(1).cast("long"), F.pmod(F.hash(key_hash, F.lit(n)), 64)
        )
        for n in range(3)
    )
    return F.pmod(key_hash, _BLOOM_FILTER_WORDS), first.bitwiseOR(second).bitwiseOR(
        third
    )
