"""Compare the generic operators with brute force on skewed data where one key has half the rows."""

import random
import statistics
from collections import Counter, defaultdict
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from salesift.operators.components import find_connected_components
from salesift.operators.cubes import cube_distinct_count
from salesift.operators.duplicates import number_duplicates, deduplicate_by_key
from salesift.operators.edit_distance import find_candidate_pairs, edit_distance_join
from salesift.operators.joins import lookup_join, semi_join
from salesift.operators.medians import lower_medians
from salesift.operators.numbering import number_in_blocks, number_rows, running_total
from salesift.operators.skew import find_hot_keys, with_group_aggregates
from tests.support import bag, largest_partition_share

HOT_KEY = "hot"


@pytest.fixture(scope="module")
def records():
    """Return (id, key, amount) rows with unevenly spaced ids, one hot key and some null keys."""
    rng = random.Random(1)
    keys = [*[HOT_KEY] * 300, None, *map(str, range(299))]
    rows = [
        ((n - 2000) ** 5, rng.choice(keys), rng.randrange(1000)) for n in range(8000)
    ]
    rng.shuffle(rows)
    return rows


@pytest.fixture(scope="module")
def groups(records):
    rows_by_key = defaultdict(list)
    for row in sorted(records):
        rows_by_key[row[1]].append(row)
    return rows_by_key


@pytest.fixture(scope="module")
def table(cluster_like, records):
    return cluster_like.createDataFrame(
        records, "id long, key string, amount int"
    ).cache()


def test_find_hot_keys_detects_only_dominant_key(table):
    hot_df = table.filter(find_hot_keys(table, ["key"]).has_row)
    assert hot_df.select("key").distinct().collect() == [(HOT_KEY,)]


def test_number_duplicates_is_exact_and_spreads_hot_key_across_partitions(
    table, groups
):
    numbered_df = number_duplicates(table, ["key"], "id")
    assert bag(numbered_df.select("id", "copy_no", "first_copy", "copies")) == Counter(
        (row[0], row_number, rows[0][0], len(rows))
        for rows in groups.values()
        for row_number, row in enumerate(rows, start=1)
    )
    assert largest_partition_share(numbered_df) < 0.45


def test_group_aggregates_are_added_for_hot_and_non_hot_keys(table, groups):
    totals = {key: sum(row[2] for row in rows) for key, rows in groups.items()}
    expected = Counter(
        (*row, totals[key]) for key, rows in groups.items() for row in rows
    )
    assert bag(with_group_aggregates(table, ["key"], total=F.sum("amount"))) == expected


def test_group_aggregates_handle_null_hot_key(table, groups):
    null_skewed_df = table.select(F.nullif("key", F.lit(HOT_KEY)).alias("key"))
    sizes_df = with_group_aggregates(null_skewed_df, ["key"], size=F.count("*")).filter(
        "key IS NULL"
    )
    expected_size = len(groups[HOT_KEY]) + len(groups[None])
    assert bag(sizes_df) == {(None, expected_size): expected_size}


@pytest.mark.parametrize("last", [False, True])
def test_deduplicate_keeps_one_row_per_key(table, groups, last):
    expected = Counter(rows[-1 if last else 0] for rows in groups.values())
    assert bag(deduplicate_by_key(table, ["key"], ["id"], last=last)) == expected


@pytest.mark.parametrize("how", ["left", "inner", "left_semi"])
def test_salted_lookup_matches_plain_join_with_balanced_partitions(
    cluster_like, table, how
):
    lookup_rows = [
        (key, key.upper()) for key in [HOT_KEY, "absent", *map(str, range(250))]
    ]
    lookup_df = cluster_like.createDataFrame(lookup_rows, "key string, label string")
    joined_df = lookup_join(table, lookup_df, "key", spread_by="id", how=how)
    assert bag(joined_df) == bag(table.join(lookup_df, "key", how))
    assert largest_partition_share(joined_df) < 0.45


def test_semi_join_keeps_all_matching_rows(cluster_like, table, records):
    expected_rows = records[::7]
    keys_df = cluster_like.createDataFrame(
        [row[:1] for row in expected_rows * 2] + [(None,)], "id long"
    )
    assert bag(semi_join(table, keys_df, spread_by="amount")) == Counter(expected_rows)


def test_rows_are_numbered_without_gaps(table, records):
    expected = Counter(
        (row_number, *row) for row_number, row in enumerate(sorted(records), start=1)
    )
    assert bag(number_rows(table, ["id"], "number")) == expected
    assert (
        bag(number_in_blocks(table, F.shiftright("id", 52), ["id"], "number"))
        == expected
    )


def test_running_total_accumulates_across_range_partitions(table, records):
    sorted_rows = sorted(records)
    totals = accumulate(row[2] for row in sorted_rows)
    expected = Counter(
        (*row, total) for row, total in zip(sorted_rows, totals, strict=True)
    )
    assert bag(running_total(table, ["id"], "amount", "total")) == expected


def test_medians_are_exact(table, groups):
    medians_df = lower_medians(table, "key", "amount", band_width=64)
    assert dict(medians_df.collect()) == {
        key: statistics.median_low(row[2] for row in rows)
        for key, rows in groups.items()
        if key is not None
    }


def test_cube_distinct_count_matches_builtin_cube(table):
    input_df = table.dropna().select(
        "key", *[(F.col("amount") % n).alias(f"d{n}") for n in (7, 11)]
    )
    expected_df = input_df.cube("d7", "d11").agg(F.count_distinct("key"))
    assert bag(cube_distinct_count(input_df, ["d7", "d11"], "key", "keys")) == bag(
        expected_df
    )


def test_connected_components_handle_long_chains_and_large_hubs(cluster_like):
    rng = random.Random(2)
    nodes = rng.sample(range(10**6), 4000)
    chain_nodes = nodes[:100]
    hub_nodes = nodes[100:3600]
    sparse_nodes = nodes[3600:]
    links = [
        *zip(chain_nodes, chain_nodes[1:]),
        hub_nodes,
        *(rng.sample(sparse_nodes, 2) for _ in range(200)),
    ]
    component_by_node = {node: {node} for node in nodes}
    for members in links:
        merged = set().union(*(component_by_node[node] for node in members))
        component_by_node.update(dict.fromkeys(merged, merged))

    rows = [(node, link) for link, members in enumerate(links) for node in members]
    rows += [(node, None) for node in nodes]
    memberships_df = cluster_like.createDataFrame(rows, "node long, link long")
    expected = Counter(
        (node, min(component), len(component))
        for node, component in component_by_node.items()
    )
    assert bag(find_connected_components(memberships_df, "node", "link")) == expected


def test_edit_distance_join_matches_brute_force(spark):
    rng = random.Random(3)

    def apply_random_edits(text):
        for _ in range(rng.randrange(4)):
            pos = rng.randrange(len(text) + 1)
            text = (
                text[:pos]
                + rng.choice(["", "a", "🌻"])
                + text[pos + rng.randrange(2) :]
            )
        return text

    lengths = [0, 1, 2, 3, 9, 22, 23, 24, 25, 26, 27, 300] * 3
    targets = {"".join(rng.choices("abé🌻", k=length)) for length in lengths}
    probes = {apply_random_edits(text) for text in sorted(targets) for _ in range(15)}
    left_df = spark.createDataFrame(
        [(text, text) for text in probes], "p string, text string"
    )
    right_df = spark.createDataFrame(
        [(text, text) for text in targets], "t string, text string"
    )
    all_pairs_df = left_df.crossJoin(right_df).select(
        "p", "t", F.levenshtein("p", "t").alias("distance")
    )
    assert bag(edit_distance_join(left_df, right_df, 2)) == bag(
        all_pairs_df.filter("distance <= 2")
    )


@pytest.mark.parametrize(
    "prefix", ["WAREHOUSE-NORTH-SHELF-", "CATALOGUE/HOME/KITCHEN/SMALL-WARE/"]
)
def test_candidate_pairs_stay_bounded_with_common_prefix(spark, prefix):
    rng = random.Random(4)
    targets = [prefix + "".join(rng.choices("ABCDEFGH0123", k=8)) for _ in range(400)]
    probes = set()
    for text in targets:
        for pos in rng.sample(range(len(text)), rng.randrange(4)):
            text = text[:pos] + rng.choice(["", "x"]) + text[pos + rng.randrange(2) :]
        probes.add(text)
    left_df = spark.createDataFrame(
        [(text, text) for text in probes], "p string, text string"
    )
    right_df = spark.createDataFrame(
        [(text, text) for text in targets], "t string, text string"
    )
    all_pairs_df = left_df.crossJoin(right_df).select(
        "p", "t", F.levenshtein("p", "t").alias("distance")
    )
    assert bag(edit_distance_join(left_df, right_df, 2)) == bag(
        all_pairs_df.filter("distance <= 2")
    )
    assert find_candidate_pairs(left_df, right_df, 2).distinct().count() < 2 * len(
        targets
    )
