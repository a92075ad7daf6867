"""Hot key detection and skew-resistant group aggregation.

Hot keys are detected from a sample. This only affects the execution strategy, never the result:
false negatives and false positives still produce the exact answer.
"""

from collections.abc import Sequence, Set
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from salesift.functions.records import alias_columns, make_struct
from salesift.sizing import fits_single_partition, get_shuffle_partitions

_SAMPLE_FRACTION = 0.01
_SAMPLE_SEED = 1
# A key with fewer sampled rows has at most about 1,000 rows in total, which fits in any task.
_MIN_SAMPLED_ROWS = 10


@dataclass(frozen=True)
class HotKeys:
    """The values of ``columns`` that would each fill more than half of an average partition.

    There are fewer than twice as many as shuffle partitions, so a table with one row per hot key
    can be broadcast regardless of data size. If the first column is a string, ``leading_values``
    holds its values.
    """

    columns: tuple[str, ...]
    hashes: tuple[int, ...] = ()
    leading_values: frozenset[str | None] = frozenset()

    def __bool__(self) -> bool:
        return bool(self.hashes)

    @cached_property
    def has_row(self) -> Column:
        """True for rows with a hot key, false for all others."""
        return F.xxhash64(*self.columns).isin(*self.hashes) if self else F.lit(False)

    def pick(self, df: DataFrame) -> DataFrame:
        """Return the hot-key rows. Also filters by value, as hash filters can't be pushed down."""
        if self.leading_values:
            df = df.filter(is_one_of(self.columns[0], self.leading_values))
        return df.filter(self.has_row)


def is_one_of(column: str, values: Set) -> Column:
    """Build an IN predicate that can be pushed down to a file scan. ``values`` may include null."""
    in_values = F.col(column).isin(sorted(values - {None}))
    return in_values | F.col(column).isNull() if None in values else in_values


def find_hot_keys(df: DataFrame, columns: Sequence[str]) -> HotKeys:
    """Detect hot values of ``columns``. This triggers a job, so ``df`` should be cheap to scan."""
    return find_hot_key_sets(df, columns)[0]


def find_hot_key_sets(df: DataFrame, *column_sets: Sequence[str]) -> list[HotKeys]:
    """Detect hot keys like :func:`find_hot_keys`, for several column sets in one scan."""
    if fits_single_partition(df):
        return [HotKeys(tuple(columns)) for columns in column_sets]
    max_hot_keys = 2 * get_shuffle_partitions(df.sparkSession)
    string_cols = {
        field.name for field in df.schema if isinstance(field.dataType, StringType)
    }
    null_value = F.lit(None).cast("string")
    keys = [
        make_struct(
            hash=F.xxhash64(first, *rest),
            value=F.col(first) if first in string_cols else null_value,
        )
        for first, *rest in column_sets
    ]
    grand_total_key = make_struct(hash=0, value=null_value)
    top_keys = (
        df.sample(_SAMPLE_FRACTION, _SAMPLE_SEED)
        .select(F.posexplode(F.array(*keys, grand_total_key)).alias("key_set", "key"))
        .groupBy("key_set", "key.hash", "key.value")
        .agg(F.count("*").alias("rows"))
        .filter(F.col("rows") >= _MIN_SAMPLED_ROWS)
        .orderBy(F.desc("rows"))
        .take(max_hot_keys * len(column_sets) + 1)
    )
    sample_size = top_keys[0].rows if top_keys else 0
    hot_key_sets = []
    for index, columns in enumerate(column_sets):
        hot_keys = [
            k
            for k in top_keys
            if k.key_set == index and k.rows * max_hot_keys > sample_size
        ]
        values = frozenset(key.value for key in hot_keys if columns[0] in string_cols)
        hot_key_sets.append(
            HotKeys(tuple(columns), tuple(key.hash for key in hot_keys), values)
        )
    return hot_key_sets


def with_group_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    hot_keys: HotKeys | None = None,
    **aggregates: Column
) -> DataFrame:
    """Add group-level aggregates to each row. Null keys form a group.

    Non-skewed groups use a window. Hot groups are aggregated map-side and the small result is
    broadcast back, so their rows are never shuffled.
    """
    hot_keys = find_hot_keys(df, keys) if hot_keys is None else hot_keys
    window = Window.partitionBy(*keys)
    non_hot_df = df.filter(~hot_keys.has_row).withColumns(
        {name: aggregate.over(window) for name, aggregate in aggregates.items()}
    )
    if not hot_keys:
        return non_hot_df
    hot_df = hot_keys.pick(df).withColumn("_group", F.struct(*keys))
    hot_aggregates = hot_df.groupBy("_group").agg(*alias_columns(**aggregates))
    return non_hot_df.unionByName(
        hot_df.join(F.broadcast(hot_aggregates), "_group").drop("_group")
    )
