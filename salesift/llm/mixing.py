"""Mix sources to target weights using hash-threshold sampling, which avoids a sort.

Each source's target is split into a number of full passes plus a remainder. The remainder is filled
with the documents whose hash is below a threshold. To find the threshold, sizes are aggregated by
source and hash bucket, and the bucket containing the target is subdivided until it holds a single
document. All budgets use the same hash, so a smaller mix is a subset of every larger one.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesift.functions.records import alias_columns
from salesift.llm.frames import unnest_rows, nest_rows, null_safe_key
from salesift.llm.words import WORD_PATTERN
from salesift.operators.joins import lookup_join
from salesift.operators.numbering import number_rows
from salesift.operators.reshape import union_by_name
from salesift.sources.scratch import iterate, materialize, materialize_result

_HASH_BITS = 60
_BUCKET_BITS = 12


def word_count(text: str | Column = "text") -> Column:
    """Count the words in ``text``, returning 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def assign_round_robin_weights(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign weights round-robin to the sources, sorted by code point with nulls last."""
    sources = docs.select("source").distinct()
    numbered = number_rows(sources, [F.asc_nulls_last("source")], "number")
    weight_index = ((F.col("number") - 1) % len(weights)).cast("int")
    return numbered.select(
        "source", F.lit(list(map(float, weights)))[weight_index].alias("weight")
    )


class SourceMix:
    """Plan how many copies of each document give every source its weighted share of a budget.

    ``weights`` has one row per ``source`` with its ``weight``; unlisted sources are excluded.
    ``budgets`` are multiples of the corpus's total ``size``, which defaults to the word count.
    Each source is capped at ``max_repeats`` passes, and any shortfall is redistributed by weight.
    Each source's sampled size is within half a document of its target.

    A null size counts as 0, and a null source forms its own group. Within a source, rows with an
    equal or null ``doc_id`` are sampled together as one document. Sampling is deterministic given
    the ids, sizes and ``seed``. Empty input produces empty output.
    """

    def __init__(
        self,
        docs: DataFrame,
        weights: DataFrame,
        budgets: Sequence[float] = (1.0,),
        max_repeats: int = 3,
        size: Column | None = None,
        seed: int = 0,
    ) -> None:
        if not budgets or min(budgets) < 0 or max_repeats < 1:
            raise ValueError(
                "budgets must be given and not negative, and max_repeats positive"
            )
        self._budgets = list(dict.fromkeys(map(float, budgets)))
        self._keys = {
            "source": null_safe_key("source"),
            "hash": F.shiftrightunsigned(
                F.xxhash64(F.lit(seed), "doc_id"), 64 - _HASH_BITS
            ),
            "size": F.coalesce(
                (word_count() if size is None else size).cast("long"), F.lit(0)
            ),
        }
        self._plan = materialize_result(
            docs.sparkSession,
            lambda: self._make_plan(docs, weights, max_repeats),
            "mix",
        )

    def annotate(self, docs: DataFrame, budget: float | None = None) -> DataFrame:
        """Add per-row ``size`` and ``copies``, and per-source ``source_size`` and ``target``."""
        return unnest_rows(
            self._with_copies(docs, budget), "size", "source_size", "target", "copies"
        )

    def take(self, docs: DataFrame, budget: float | None = None) -> DataFrame:
        """Return the mix for a budget (default: the first), repeating each row ``copies`` times."""
        copies = F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int")))
        return unnest_rows(self._with_copies(docs, budget).select("row", copies))

    def _with_copies(self, docs: DataFrame, budget: float | None) -> DataFrame:
        budget = self._budgets[0] if budget is None else budget
        if budget not in self._budgets:
            raise ValueError(f"the mix was planned for the budgets {self._budgets}")
        plan = self._plan.filter(F.col("budget") == budget)
        rows = lookup_join(
            nest_rows(docs, **self._keys), plan, "source", spread_by="hash"
        )
        copies = F.col("passes") + (F.col("hash") < F.col("threshold")).cast("long")
        return rows.withColumn("copies", F.coalesce(copies, F.lit(0)))

    def _make_plan(
        self, docs: DataFrame, weights: DataFrame, max_repeats: int
    ) -> DataFrame:
        doc_sizes = materialize(docs.select(*alias_columns(**self._keys)), "sizes")
        weights = weights.groupBy(null_safe_key("source").alias("source")).agg(
            F.sum("weight").cast("double").alias("weight")
        )
        sources = doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
        sources = materialize(
            sources.join(weights, "source", "left"), "sources", sparse=True
        )
        sources = sources.withColumn("weight", F.greatest("weight", F.lit(0.0)))

        targets = union_by_name(
            _allocate_budget(sources, budget, max_repeats) for budget in self._budgets
        )
        target_size = F.round("target").cast("long")
        pass_size = F.greatest("source_size", F.lit(1))
        targets = targets.withColumns(
            {
                "passes": F.call_function("div", target_size, pass_size),
                "rest": target_size % pass_size,
            }
        )
        plan = targets.join(
            _compute_hash_thresholds(doc_sizes, targets), ["source", "budget"], "left"
        )
        return plan.fillna({"threshold": 0}).drop("rest").hint("rebalance")


def _allocate_budget(sources: DataFrame, budget: float, max_repeats: int) -> DataFrame:
    """Allocate by water-filling: raise the size per weight until uncapped sources fill the budget."""
    weight = F.col("weight")
    capacity = F.col("source_size") * max_repeats
    level = 0.0
    while True:
        is_capped = capacity <= weight * level
        total_size, capped_size, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(F.when(is_capped, capacity).otherwise(0)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        if (
            not uncapped_weight
            or (next_level := (budget * total_size - capped_size) / uncapped_weight)
            <= level
        ):
            break
        level = next_level
    target = F.least(capacity.cast("double"), weight * level)
    return sources.select(
        "source", "source_size", *alias_columns(budget=F.lit(budget), target=target)
    )


def _compute_hash_thresholds(doc_sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """Find the hash threshold per source and budget whose cumulative size is closest to ``rest``."""

    def refine_boundaries(boundaries: DataFrame) -> DataFrame:
        buckets = boundaries.select("source", "budget", "rest", "shift", "bucket")
        candidates = lookup_join(
            doc_sizes, buckets, "source", spread_by="hash", how="inner"
        )
        candidates = candidates.filter("shiftright(hash, shift) = bucket")
        subdivided = candidates.withColumn("shift", F.col("shift") - _BUCKET_BITS)
        histogram = subdivided.groupBy(
            "source",
            "budget",
            "rest",
            "shift",
            F.expr("shiftright(hash, shift)").alias("bucket"),
        ).agg(
            *alias_columns(
                size=F.sum("size"), lowest=F.min("hash"), highest=F.max("hash")
            )
        )
        running_total = F.sum("size").over(
            Window.partitionBy("source", "budget").orderBy("bucket")
        )
        remainders = histogram.withColumn(
            "rest", F.col("rest") - (running_total - F.col("size"))
        )
        return remainders.filter("rest >= 0 and rest < size").hint("rebalance")

    root_bucket = {"shift": F.lit(_HASH_BITS), "bucket": F.lit(0)}
    boundaries = iterate(
        refine_boundaries(targets.filter("rest > 0").withColumns(root_bucket)),
        refine_boundaries,
        lambda df: df.filter("lowest != highest").isEmpty(),
        "boundaries",
    )
    include_boundary = (2 * F.col("rest") >= F.col("size")).cast("long")
    threshold = (F.col("lowest") + include_boundary).alias("threshold")
    return boundaries.select("source", "budget", threshold)
