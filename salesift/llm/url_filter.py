"""URL filtering by allowlist and blocklist, falling back to association rules mined from labels.

FP-growth finds frequent token itemsets among blocked URLs. Itemsets with enough support and
confidence become rules, unless a proper subset is already a rule. An inverted index keys each rule
by its rarest token, so a URL is only compared with rules it could match. Only built-in expressions
and Spark ML are used; there are no Python UDFs.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from math import ceil
from string import ascii_lowercase, ascii_uppercase
from typing import Literal, NamedTuple

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesift.functions.records import alias_columns, make_struct
from salesift.llm.frames import unnest_rows, nest_rows
from salesift.operators.joins import lookup_join
from salesift.sizing import get_shuffle_partitions
from salesift.sources.scratch import materialize, materialize_result

_TOKENS_PER_CHUNK = 3


class ListedRule(NamedTuple):
    """Allow or block rule for URLs on ``host`` or a subdomain whose path starts with ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str


def url_host(url: Column) -> Column:
    """Extract the host, from the first ``://`` up to ``/``, ``?`` or ``#``, lowercasing ASCII."""
    return F.translate(_extract_url_part(url, 1), ascii_uppercase, ascii_lowercase)


def url_path(url: Column) -> Column:
    """Extract the path, up to ``?`` or ``#``. Host and path are empty if there is no ``://``."""
    return _extract_url_part(url, 2)


def url_tokens(url: Column) -> Column:
    """Return the distinct alphabetic tokens in the host, path and query, e.g. ``host:casino``."""

    def tokenize(component: str, group: int) -> Column:
        tokens = F.regexp_extract_all(
            F.lower(_extract_url_part(url, group)), F.lit(r"\p{L}+"), 0
        )
        return F.transform(
            tokens, lambda token: F.concat(F.lit(f"{component}:"), token)
        )

    return F.array_distinct(
        F.concat(tokenize("host", 1), tokenize("path", 2), tokenize("query", 3))
    )


def match_listed_rule(
    host: Column, path: Column, rules: Sequence[ListedRule]
) -> Column:
    """Return the ``rule`` and ``verdict`` of the longest match, or null. Block rules win ties."""
    cases = [F.lit(None).cast("struct<rule: string, verdict: string>")]
    for rule in sorted(
        rules, key=lambda r: (-len(r.host + r.path), r.verdict != "block", r)
    ):
        host_matches = (host == rule.host) | host.endswith(f".{rule.host}")
        result = make_struct(rule=rule.host + rule.path, verdict=rule.verdict)
        cases.append(F.when(host_matches & path.startswith(rule.path), result))
    return F.coalesce(*cases)


@dataclass(frozen=True)
class RuleMiner:
    """Association rule miner for token itemsets that predict blocked URLs.

    The blocked URLs that a rule matches must number at least ``min_urls`` and make up at least
    ``min_support`` of all labelled URLs. At least ``min_confidence`` of its matches must be blocked.

    Every such rule of up to ``max_rule_tokens`` tokens is found, regardless of URL length. The cost
    per URL grows with the number of such combinations among its frequent tokens.
    """

    min_support: float = 0.002
    min_urls: int = 10
    min_confidence: float = 0.9
    max_rule_tokens: int = 3

    def mine(self, labelled_df: DataFrame) -> DataFrame:
        """Return rules with their ``tokens`` (rarest first), ``support`` and ``confidence``.

        ``labelled_df`` must have ``url`` and ``blocked``; rows where either is null are ignored.
        URLs are deduplicated and count as blocked if any of their rows is. Input without labels
        produces no rules.
        """
        return materialize_result(
            labelled_df.sparkSession, lambda: self._mine(labelled_df), "rules"
        )

    def _mine(self, labelled_df: DataFrame) -> DataFrame:
        urls = labelled_df.select("url", "blocked").dropna().groupBy("url")
        urls = urls.agg(F.bool_or("blocked").alias("blocked"))
        urls = materialize(urls.withColumn("own", url_tokens(F.col("url"))), "labelled")
        n_urls = max(urls.count(), 1)
        min_count = max(self.min_urls, self.min_support * n_urls)

        occurrences = urls.select("url", "blocked", F.explode("own").alias("token"))
        token_counts = occurrences.groupBy("token").agg(
            *alias_columns(urls=F.count("*"), hits=F.count_if("blocked"))
        )
        token_counts = materialize(
            token_counts.filter(F.col("hits") >= min_count), "tokens", sparse=True
        )
        candidates = self._frequent_combinations(
            occurrences.filter("blocked"), token_counts, min_count
        )

        token_sets = urls.groupBy("own").agg(
            *alias_columns(urls=F.count("*"), hits=F.count_if("blocked"))
        )
        rule_stats = _join_matching_rules(token_sets, candidates).groupBy("tokens")
        rule_stats = rule_stats.agg(
            *alias_columns(hits=F.sum("hits"), confidence=F.sum("hits") / F.sum("urls"))
        )
        frequent_rules = rule_stats.filter(F.col("hits") >= min_count)
        strong_rules = frequent_rules.filter(F.col("confidence") >= self.min_confidence)
        strong_rules = materialize(strong_rules, "strong", sparse=True)
        redundant_rules = _join_matching_rules(
            strong_rules.select(F.col("tokens").alias("own")), strong_rules
        )
        redundant_rules = redundant_rules.filter("size(tokens) < size(own)").select(
            F.col("own").alias("tokens")
        )
        rules = strong_rules.join(redundant_rules, "tokens", "left_anti").hint(
            "rebalance"
        )
        return rules.select(
            "tokens", (F.col("hits") / n_urls).alias("support"), "confidence"
        )

    def _frequent_combinations(
        self, blocked_occurrences: DataFrame, token_counts: DataFrame, min_count: float
    ) -> DataFrame:
        """Return candidate rules: a superset of the short itemsets frequent among blocked URLs."""
        occurrences = lookup_join(
            blocked_occurrences, token_counts, "token", spread_by="url", how="inner"
        )
        # A single-token rule makes its supersets redundant, so isolate the token in its own basket.
        singleton_key = F.when(
            F.col("hits") / F.col("urls") >= self.min_confidence, F.col("token")
        )
        full_baskets = occurrences.groupBy("url", singleton_key).agg(
            F.sort_array(F.collect_list("token")).alias("items")
        )
        baskets = materialize(
            _split_baskets(full_baskets, self.max_rule_tokens), "baskets"
        )
        if (n_baskets := baskets.count()) == 0:
            return baskets.select(F.col("items").alias("tokens"))
        # Subtract 0.5 so that floating-point rounding can't raise the minimum support count.
        fp_growth = FPGrowth(
            minSupport=(ceil(min_count) - 0.5) / n_baskets,
            numPartitions=get_shuffle_partitions(baskets.sparkSession),
        )
        itemsets = fp_growth.fit(baskets).freqItemsets.filter(
            F.size("items") <= self.max_rule_tokens
        )
        itemset_tokens = itemsets.withColumn("token", F.explode("items"))
        rarest_first = F.sort_array(F.collect_list(F.struct("urls", "token")))["token"]
        candidates = lookup_join(
            materialize(itemset_tokens, "members"),
            token_counts,
            "token",
            spread_by="items",
        )
        candidates = candidates.groupBy("items").agg(rarest_first.alias("tokens"))
        return materialize(candidates.select("tokens"), "combinations", sparse=True)


def classify_urls(
    pages: DataFrame, listed_rules: Sequence[ListedRule], mined_rules: DataFrame
) -> DataFrame:
    """Add the ``host``, ``path``, ``verdict`` and matching rules for each ``url``.

    ``rule`` is the listed rule that determines the verdict, or null. ``mined_rule`` and
    ``confidence`` describe the highest-confidence matching mined rule, with ties broken by token
    sort order. It blocks the URL unless a listed rule matches. All other URLs are allowed,
    including nulls and those without ``://``, whose host and path are empty. Long URLs are not
    truncated, duplicate rows get the same verdict, and empty input returns an empty result.
    """
    url = F.coalesce("url", F.lit(""))
    matches = _join_matching_rules(
        pages.select(*alias_columns(url=url, own=url_tokens(url))), mined_rules
    )
    best_rule = F.min(
        make_struct(doubt=-F.col("confidence"), tokens=F.sort_array("tokens"))
    )
    best_matches = materialize(
        matches.groupBy("url").agg(best_rule.alias("best")), "suspects", sparse=True
    )

    df = nest_rows(pages, url=url, spread=F.hash(F.struct("*").cast("string")))
    df = lookup_join(df, best_matches, "url", spread_by="spread")
    df = df.withColumns(
        {"host": url_host(F.col("url")), "path": url_path(F.col("url"))}
    )
    df = df.withColumn(
        "listed", match_listed_rule(F.col("host"), F.col("path"), listed_rules)
    )
    mined_verdict = F.when(F.col("best").isNotNull(), "block").otherwise("allow")
    return unnest_rows(
        df,
        "host",
        "path",
        rule=F.col("listed.rule"),
        verdict=F.coalesce("listed.verdict", mined_verdict),
        mined_rule=F.array_join("best.tokens", " "),
        confidence=-F.col("best.doubt"),
    )


def _split_baskets(baskets: DataFrame, n_chunks: int) -> DataFrame:
    """Split each basket's ``items`` into chunks and return all combinations of ``n_chunks`` chunks.

    FP-growth enumerates every subset of a frequent itemset, which is exponential in basket length.
    Any ``n_chunks`` items still co-occur in some combination, so their support may be overcounted
    but never undercounted. Baskets with at most ``n_chunks`` chunks are unchanged.
    """
    combinations = baskets.select(
        *alias_columns(items=F.array().cast("array<string>"), rest=F.col("items"))
    )
    for remaining_chunks in reversed(range(n_chunks)):
        last_start = F.greatest(
            F.size("rest") - remaining_chunks * _TOKENS_PER_CHUNK, F.lit(1)
        )
        start = F.explode(F.sequence(F.lit(1), last_start, F.lit(_TOKENS_PER_CHUNK)))
        items = F.concat("items", F.slice("rest", F.col("start"), _TOKENS_PER_CHUNK))
        rest = F.slice("rest", F.col("start") + _TOKENS_PER_CHUNK, F.size("rest"))
        combinations = combinations.withColumn("start", start).select(
            *alias_columns(items=items, rest=rest)
        )
    return combinations.select("items")


def _join_matching_rules(df: DataFrame, rules: DataFrame) -> DataFrame:
    """Join each row to the rules whose ``tokens`` are a subset of its ``own`` column."""
    inverted_index = rules.withColumn("token", F.col("tokens")[0])
    probe_df = df.withColumn("token", F.explode("own")).withColumn(
        "spread", F.hash(*df.columns)
    )
    candidates = lookup_join(
        probe_df, inverted_index, "token", spread_by="spread", how="inner"
    )
    return candidates.filter(
        F.forall("tokens", lambda token: F.array_contains("own", token))
    )


def _extract_url_part(url: Column, group: int) -> Column:
    return F.coalesce(
        F.regexp_extract(url, r"://([^/?#]*)([^?#]*)([^#]*)", group), F.lit("")
    )
