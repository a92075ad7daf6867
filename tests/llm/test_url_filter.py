import random
import re
from collections import Counter
from itertools import combinations

import pytest

from salesift.llm import queries
from salesift.llm.queries import LISTED_URL_RULES
from salesift.llm.url_filter import ListedRule, RuleMiner, classify_urls
from tests.llm import corpora
from tests.llm.corpora import make_documents_df, collect_records

WORDS = ["free", "bets", "news", "cheap", "pills", "garden", "casino", "shop"]


def make_pages_df(spark, urls):
    return make_documents_df(spark, list(enumerate(urls)), ("page_id", "url"))


def make_labelled_df(spark, rows):
    return spark.createDataFrame(rows, "url string, blocked boolean")


def make_synthetic_urls(seed, count):
    """Yield labelled URLs, blocking casino hosts and "free" hosts with "bets" in the path."""
    rng = random.Random(seed)
    for index in range(count):
        first, second, path = (rng.choice(WORDS) for _ in range(3))
        blocked = "casino" in (first, second) or (
            "free" in (first, second) and path == "bets"
        )
        yield f"http://{first}-{second}.example/{path}/{seed}{index}", blocked


def brute_force_rules(rows, min_count, min_confidence):
    url_counts, blocked_counts = Counter(), Counter()
    for url, blocked in rows:
        host, path = url.split("/")[2:4]
        tokens = sorted(
            {f"host:{word}" for word in re.split("[-.]", host)} | {f"path:{path}"}
        )
        itemsets = [
            frozenset(items) for n in range(1, 5) for items in combinations(tokens, n)
        ]
        url_counts.update(itemsets)
        blocked_counts.update(itemsets if blocked else [])
    strong_rules = {
        items
        for items in blocked_counts
        if blocked_counts[items] >= max(min_count, min_confidence * url_counts[items])
    }
    minimal_rules = (
        items
        for items in strong_rules
        if not any(other < items for other in strong_rules)
    )
    return {
        items: (
            blocked_counts[items] / len(rows),
            blocked_counts[items] / url_counts[items],
        )
        for items in minimal_rules
    }


@pytest.fixture(scope="module")
def no_rules(spark):
    return RuleMiner().mine(
        make_labelled_df(spark, [(None, True), ("http://a.example/", None)])
    )


def test_mined_rules_match_brute_force_and_classify_unseen_urls(cluster_like):
    rows = [
        (url, blocked != (n % 50 == 0))
        for n, (url, blocked) in enumerate(make_synthetic_urls(1, 2000))
    ]
    rules_df = RuleMiner(min_support=0.01).mine(
        make_labelled_df(cluster_like, rows + rows[:300])
    )
    actual = {
        frozenset(r["tokens"]): (r["support"], r["confidence"])
        for r in collect_records(rules_df)
    }
    assert actual == brute_force_rules(rows, 20, 0.9)
    assert actual.keys() == {
        frozenset({"host:casino"}),
        frozenset({"host:free", "path:bets"}),
    }

    holdout = dict(make_synthetic_urls(2, 500)) | {
        "http://casino.trusted.example/": False
    }
    allowlist = [ListedRule("allow", "trusted.example", "/")]
    classified = collect_records(
        classify_urls(make_pages_df(cluster_like, holdout), allowlist, rules_df)
    )
    assert {row["url"]: row["verdict"] == "block" for row in classified} == holdout


def test_urls_with_many_tokens_are_mined_in_bounded_time(spark):
    path = "/".join(a + b for a in "abcdefghijklmnop" for b in "abcdefghijklmnop")
    rows = [(f"http://x.example/{path}/{n}", True) for n in range(20)]
    rows += [(f"http://x.example/{n}", False) for n in range(20)]
    rules_df = RuleMiner().mine(make_labelled_df(spark, rows))
    classified = collect_records(
        classify_urls(make_pages_df(spark, dict(rows)), [], rules_df)
    )
    assert {row["url"]: row["verdict"] == "block" for row in classified} == dict(rows)


def test_finds_rule_among_decoy_tokens_with_higher_individual_confidence(spark):
    decoys = "-".join(f"decoy{letter}" for letter in "abcdefghijkl")
    url_specs = [
        (f"{decoys}-free", "bets", 30),
        (f"{decoys}-free", "news", 10),
        (decoys, "bets", 10),
    ]
    url_specs += [("free", "news", 200), ("shop", "bets", 200)]
    rows = [
        (f"http://{host}/{path}/{index}", "free" in host and path == "bets")
        for host, path, count in url_specs
        for index in range(count)
    ]
    (rule,) = collect_records(RuleMiner().mine(make_labelled_df(spark, rows)))
    assert (sorted(rule["tokens"]), rule["confidence"]) == (
        ["host:free", "path:bets"],
        1,
    )


def test_rules_mined_from_long_urls_match_brute_force(spark):
    rng, rows = random.Random(3), []
    for index in range(400):
        letters = rng.sample("abcdefghijklmnopqr", rng.randint(1, 16))
        blocked = {"a", "j", "r"} <= {*letters} or {"e", "f"} <= {*letters}
        rows.append((f"http://{'-'.join(letters)}/page/{index}", blocked))
    rules = collect_records(
        RuleMiner(min_urls=60, max_rule_tokens=4).mine(make_labelled_df(spark, rows))
    )
    actual = {
        frozenset(rule["tokens"]): (rule["support"], rule["confidence"])
        for rule in rules
    }
    assert frozenset({"host:a", "host:j", "host:r"}) in actual
    assert actual == brute_force_rules(rows, 60, 0.9)


def test_listed_rules_handle_edge_case_urls(spark, no_rules):
    expected = {
        None: ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        "example.org/es/1": ("", "", None, "allow"),
        "http://example.org": ("example.org", "", None, "allow"),
        "http://example.org?x=/es/": ("example.org", "", None, "allow"),
        "://Www.Example.ORG/es/#a": (
            "www.example.org",
            "/es/",
            "example.org/es/",
            "block",
        ),
        "http://example.org/ES/": ("example.org", "/ES/", "org/", "allow"),
        "http://myexample.org/es/": ("myexample.org", "/es/", "org/", "allow"),
        "http://example.org/en/19?u=x://y": (
            "example.org",
            "/en/19",
            "example.org/en/1",
            "block",
        ),
        "http://É.com/de/a\nb": ("É.com", "/de/a\nb", "com/de/", "block"),
        "http://com/fr/": ("com", "/fr/", "com/fr/", "allow"),
        "http://a.com:80/de/": ("a.com:80", "/de/", None, "allow"),
    }
    pages_df = corpora.with_colliding_columns(
        make_pages_df(spark, [*expected, *expected]), "verdict", "best"
    )
    actual = collect_records(classify_urls(pages_df, LISTED_URL_RULES, no_rules))
    corpora.assert_colliding_columns_preserved(actual, but=["host"])
    assert len(actual) == 2 * len(expected)
    for row in actual:
        assert (row["host"], row["path"], row["rule"], row["verdict"]) == expected[
            row["url"]
        ]


def test_empty_tables(spark, no_rules):
    assert (
        collect_records(no_rules)
        == collect_records(RuleMiner().mine(make_labelled_df(spark, [])))
        == []
    )
    assert (
        collect_records(
            classify_urls(make_pages_df(spark, []), LISTED_URL_RULES, no_rules)
        )
        == []
    )


def test_query_classifies_every_page_and_mines_rules_from_labels(spark, data_root):
    urls = dict(
        corpora.read_sample_table(data_root, "pages", "page_id", "url", scale="sf0.1")
    )
    actual = collect_records(queries.url_verdicts(spark, str(data_root / "sf0.1")))
    assert sorted(row["page_id"] for row in actual) == sorted(urls)
    german_pages = [row for row in actual if ".com/de/" in urls[row["page_id"]].lower()]
    assert {(row["rule"], row["verdict"]) for row in german_pages} == {
        ("com/de/", "block")
    }
    assert all("path:de" in row["mined_rule"] for row in german_pages)
