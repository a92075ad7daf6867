"""Finding and removing benchmark passages in training texts, with a suffix automaton.

The normalised test items form one generalised suffix automaton, which is broadcast. Each text's
words stream through it once, so the corpus is never shuffled. A benchmark beyond a size limit is
cut into parts. The corpus is then read once for each, and only their hits are kept in between.
"""

import re
from collections import defaultdict
from collections.abc import Iterable
from typing import NamedTuple

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesift.functions.records import alias_columns, make_struct
from salesift.llm.frames import unnest_rows, nest_rows
from salesift.llm.spans import total_span_length
from salesift.llm.suffix_automaton import SuffixAutomaton
from salesift.operators.joins import lookup_join
from salesift.operators.numbering import running_total
from salesift.operators.reshape import union_by_name
from salesift.sources.scratch import materialize, materialize_result

# A word is a run of digits, ASCII letters and anything beyond ASCII; A to Z count as a to z.
_WORD = re.compile(rb"[0-9A-Za-z\x80-\xff]+")
_NORMALIZATION_TABLE = bytes(
    n if _WORD.match(bytes([n])) else ord(" ") for n in range(256)
).lower()
_FINDINGS_SCHEMA = (
    "struct<n_words: long, hit_spans: array<struct<start: int, end: int>>, "
    "item_ids: array<string>, cut_text: string>"
)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    max_coverage: float = 0.05,
    max_automaton_bytes: int = 2**20,
) -> DataFrame:
    """Marks the words of each ``text`` that repeat ``window`` consecutive words of a test item.

    ``benchmark`` has ``item_id`` and ``text``; an item with fewer words counts where it occurs
    whole. Adds ``n_words``, ``hit_spans`` (maximal runs, as half-open word positions), ``item_ids``
    (sorted, as strings), ``n_hit``, ``clean_text`` (the text without those spans) and
    ``contaminated``: whether the hits cover ``max_coverage`` of the words or more. One automaton
    holds items of ``max_automaton_bytes`` and one more; that doesn't change the result.

    A null or blank text has no words and stays as it is, and such an item matches nothing. Long
    texts are read whole. Each row is judged by its text alone, so ids may be null or repeated. An
    item without an id hits words but isn't listed; a repeated id is listed once. An empty benchmark
    hits nothing, and an empty corpus stays empty.
    """
    found = _match_benchmark(docs, benchmark, window, max_automaton_bytes)
    return unnest_rows(
        found,
        "n_words",
        "hit_spans",
        "item_ids",
        "n_hit",
        clean_text=F.coalesce("cut_text", "row.text"),
        contaminated=_is_contaminated(max_coverage),
    )


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    max_coverage: float = 0.05,
    max_automaton_bytes: int = 2**20,
) -> DataFrame:
    """Acts on :func:`find_contamination`: drops contaminated rows, cuts the hits out of others."""
    found = _match_benchmark(docs, benchmark, window, max_automaton_bytes)
    clean = F.col("row").withField("text", F.coalesce("cut_text", "row.text"))
    return unnest_rows(
        found.filter(~_is_contaminated(max_coverage)).withColumn("row", clean)
    )


def _is_contaminated(max_coverage: float) -> Column:
    coverage = F.try_divide("n_hit", "n_words")
    return (F.col("n_hit") > 0) & (coverage >= max_coverage)


def _match_benchmark(
    docs: DataFrame, benchmark: DataFrame, window: int, max_bytes: int
) -> DataFrame:
    if window < 1:
        raise ValueError("window must be positive")
    *earlier_parts, last_part = _parts(benchmark, max_bytes)
    if earlier_parts:
        hits = materialize_result(
            docs.sparkSession,
            lambda: _find_hits_by_digest(docs, earlier_parts, window),
            "hits",
        )
        rows = nest_rows(
            docs, digest=_text_digest(), spread=F.hash(F.struct("*").cast("string"))
        )
        rows = lookup_join(rows, hits, "digest", spread_by="spread")
    else:
        rows = nest_rows(docs, earlier=F.lit(None).cast(_FINDINGS_SCHEMA))
    found = _accumulate_findings(
        _broadcast_matcher(last_part, window), F.col("row.text"), F.col("earlier")
    )
    rows = rows.withColumn("found", found).select("row", "found.*")
    return rows.withColumn("n_hit", total_span_length(F.col("hit_spans")))


def _find_hits_by_digest(
    docs: DataFrame, parts: list[DataFrame], window: int
) -> DataFrame:
    """What these parts hit, as ``earlier`` findings by the text's ``digest``. No text is stored."""
    by_part = []
    for items in parts:
        shared = _broadcast_matcher(items, window)
        found = _accumulate_findings(
            shared, F.col("text"), F.lit(None).cast(_FINDINGS_SCHEMA)
        )
        hits = docs.select(*alias_columns(digest=_text_digest(), found=found)).filter(
            "size(found.hit_spans) > 0"
        )
        hits = hits.select("digest", "found.hit_spans", "found.item_ids").distinct()
        by_part.append(materialize(hits, "part-hits"))
        shared.destroy()
    earlier = make_struct(
        n_words=F.lit(None),
        hit_spans=F.flatten(F.collect_list("hit_spans")),
        item_ids=F.flatten(F.collect_list("item_ids")),
        cut_text=F.lit(None),
    )
    return (
        union_by_name(by_part)
        .groupBy("digest")
        .agg(earlier.cast(_FINDINGS_SCHEMA).alias("earlier"))
    )


def _text_digest() -> Column:
    return F.sha2(F.coalesce("text", F.lit("")), 256)


def _broadcast_matcher(items: DataFrame, window: int) -> Broadcast:
    return items.sparkSession.sparkContext.broadcast(
        tuple(_Matcher.of(items.collect(), window))
    )


def _parts(benchmark: DataFrame, max_bytes: int) -> list[DataFrame]:
    """The items' ids and bytes, in tables that are each small enough to collect."""
    items = benchmark.filter(F.col("text") != "").select(
        F.col("item_id").cast("string"),
        *alias_columns(text=F.col("text").cast("binary"), size=F.octet_length("text")),
    )
    if (items.agg(F.sum("size")).first()[0] or 0) <= max_bytes:
        return [items.drop("size")]
    ends = running_total(items.distinct(), ["item_id", "text"], "size", "end")
    parted = ends.withColumn(
        "part", F.floor((F.col("end") - F.col("size")) / max_bytes)
    )
    numbers = [row.part for row in parted.select("part").distinct().collect()]
    return [
        parted.filter(F.col("part") == part).select("item_id", "text")
        for part in numbers
    ]


def _accumulate_findings(
    shared: Broadcast, text: Column, earlier_findings: Column
) -> Column:
    """What this part of the benchmark hits in the text, together with what earlier parts did."""

    @F.arrow_udf(_FINDINGS_SCHEMA)
    def search(texts: pa.Array, earlier: pa.Array) -> pa.Array:
        matcher = _Matcher(*shared.value)
        rows = zip(texts.cast(pa.large_binary()), earlier.to_pylist())
        findings = [matcher.search(text.as_py() or b"", found) for text, found in rows]
        return pa.array(findings, earlier.type)

    # A deterministic function would be evaluated again for a filter on its result.
    return search.asNondeterministic()(text, earlier_findings)


class _Matcher(NamedTuple):
    """An automaton of items. A window is named by its state and its length."""

    automaton: tuple
    windows_ending: list[tuple[tuple[int, int], ...]]
    items_with: dict[tuple[int, int], set[str]]
    shortest: int

    @classmethod
    def of(cls, items: Iterable[tuple[str | None, bytes]], window: int) -> "_Matcher":
        worded = [(item_id, _tokenize(text)) for item_id, text in items]
        automaton = SuffixAutomaton.of(words for _, words in worded)
        items_with = defaultdict(set)
        for item_id, words in worded:
            length, state = min(window, len(words)), 0
            for end, word in enumerate(words, 1):
                state = automaton.moves[state][word]
                if end >= length:
                    state = automaton.suffix_state(state, length)
                    items_with[state, length] |= {item_id} - {None}

        # A string also ends with the windows of its suffixes, to which the links lead.
        ending = [()] * len(automaton.moves)
        for name in items_with:
            ending[name[0]] += (name,)
        for state in sorted(range(1, len(ending)), key=automaton.longest.__getitem__):
            ending[state] += ending[automaton.link[state]]
        shortest = min((length for _, length in items_with), default=window)
        return cls(tuple(automaton), ending, dict(items_with), shortest)

    def search(self, text: bytes, earlier: dict | None) -> dict:
        words = _tokenize(text)
        hits, windows = [], set()
        for end, state, matched in SuffixAutomaton(*self.automaton).matches(
            words, self.shortest
        ):
            for name in self.windows_ending[state]:
                if name[1] <= matched:
                    hits.append((end - name[1], end))
                    windows.add(name)
        item_ids = set().union(*(self.items_with[name] for name in windows))
        if earlier:
            hits += [(span["start"], span["end"]) for span in earlier["hit_spans"]]
            item_ids.update(earlier["item_ids"])
        spans = _merge_spans(hits)
        return {
            "n_words": len(words),
            "hit_spans": spans,
            "item_ids": sorted(item_ids),
            "cut_text": _remove_spans(text, spans) if spans else None,
        }


def _tokenize(text: bytes) -> list[bytes]:
    return bytes(text).translate(_NORMALIZATION_TABLE).split()


def _merge_spans(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    runs: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if runs and start <= runs[-1][1]:
            runs[-1] = (runs[-1][0], max(runs[-1][1], end))
        else:
            runs.append((start, end))
    return runs


def _remove_spans(text: bytes, spans: list[tuple[int, int]]) -> str:
    """Cuts each span out, from its first word to its last. What stood around it stays."""
    words = [word.span() for word in _WORD.finditer(text)]
    resumes = [0, *(words[end - 1][1] for _, end in spans)]
    stops = [*(words[start][0] for start, _ in spans), len(text)]
    kept = b"".join(text[start:stop] for start, stop in zip(resumes, stops))
    return kept.decode(errors="replace")
