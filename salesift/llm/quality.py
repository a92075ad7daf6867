"""Quality rules for documents, and verdicts on the hosts that they come from.

A host whose documents mostly break the rules is dropped whole, since the rest of it is rarely much
better. Small hosts have little evidence, so each host's failure rate is shrunk towards that of all
hosts, by a beta prior that is estimated from how much hosts really differ.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesift.functions.records import alias_columns, conditional_array
from salesift.llm.arrays import is_in
from salesift.llm.frames import unnest_rows, nest_rows, null_safe_key
from salesift.llm.words import Words, iter_text_slices
from salesift.operators.joins import lookup_join
from salesift.sources.scratch import materialize

SIGNALS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
)
_VERDICT_COLUMNS = (
    "failed_rules",
    "base_failed",
    "host_failure_rate",
    "host_blocked",
    "kept",
)
_SYMBOLS = b"#*$%&|<>"
_REPEAT_WINDOW = 5
# The prior counts as at least this many documents, and at most as many as the second figure.
_PRIOR_STRENGTH_BOUNDS = (2.0, 1000.0)


@dataclass(frozen=True)
class QualityRules:
    """The limits of the rules; shares are in percent.

    ``too_short`` and ``repetitive`` reject a document outright. These two, ``symbols`` and
    ``duplicate_lines`` all count against its host, which is blocked if its shrunken failure rate is
    above ``max_host_failure_rate``.

    A null or blank text has no words and is too short; long texts are read whole. Rows with a null
    host form one host. Repeated rows count as often as they occur, and ids play no part. An empty
    table gives empty results.
    """

    min_words: int = 10
    max_repeat_word_share: int = 20
    max_symbols_per_100_words: int = 10
    max_dup_line_share: int = 30
    max_host_failure_rate: float = 0.5

    def judge(self, docs: DataFrame, host: str | Column = "source") -> DataFrame:
        """Adds the signals of :func:`measure` and the verdicts of :meth:`judge_measured`.

        The texts are measured twice, which spares storing or shuffling them.
        """
        return unnest_rows(
            self._judged(docs, _build_signals_column(), host),
            *SIGNALS,
            *_VERDICT_COLUMNS,
        )

    def judge_measured(
        self, measured: DataFrame, host: str | Column = "source"
    ) -> DataFrame:
        """Adds the ``failed_rules``, whether they reject outright, the host's verdict, ``kept``."""
        return unnest_rows(
            self._judged(measured, F.struct(*SIGNALS), host), *_VERDICT_COLUMNS
        )

    def keep(self, docs: DataFrame, host: str | Column = "source") -> DataFrame:
        """The rows that :meth:`judge` keeps."""
        return unnest_rows(
            self._judged(docs, _build_signals_column(), host).filter("kept")
        )

    def _judged(
        self, docs: DataFrame, signals: Column, host: str | Column
    ) -> DataFrame:
        rows = nest_rows(docs, host=null_safe_key(host), signals=signals)
        rows = rows.select("row", "host", "signals", "signals.*")
        words = F.col("n_words")
        outright = {
            "too_short": words < self.min_words,
            "repetitive": 100 * F.col("n_repeat_words")
            > self.max_repeat_word_share * words,
        }
        rules = outright | {
            "symbols": 100 * F.col("n_symbols")
            > self.max_symbols_per_100_words * words,
            "duplicate_lines": (
                100 * F.col("n_dup_lines") > self.max_dup_line_share * F.col("n_lines")
            ),
        }
        failed = conditional_array(
            (fails, F.lit(name)) for name, fails in rules.items()
        )
        rows = rows.withColumns(
            {
                "failed_rules": failed,
                "base_failed": outright["too_short"] | outright["repetitive"],
            }
        )
        judged = lookup_join(
            rows, self._host_verdicts(rows), "host", spread_by="signals"
        )
        return judged.withColumn("kept", ~F.col("base_failed") & ~F.col("host_blocked"))

    def _host_verdicts(self, rows: DataFrame) -> DataFrame:
        counts = alias_columns(
            docs=F.count("*"), failures=F.count_if(F.size("failed_rules") > 0)
        )
        hosts = materialize(rows.groupBy("host").agg(*counts), "hosts", sparse=True)
        alpha, beta = fit_beta_prior(hosts)
        rate = (F.col("failures") + alpha) / (F.col("docs") + alpha + beta)
        return hosts.select(
            "host",
            *alias_columns(
                host_failure_rate=rate, host_blocked=rate > self.max_host_failure_rate
            ),
        )


def add_quality_signals(docs: DataFrame) -> DataFrame:
    """Adds the ``SIGNALS`` of each ``text``; all are 0 for a null or blank one.

    ``word_chars`` counts the code points in words, and ``n_symbols`` those among ``#*$%&|<>``.
    ``n_lines`` counts the lines with a word, and ``n_dup_lines`` those equal to an earlier one.
    ``n_repeat_words`` counts the words in runs of five that the text has more than once.
    """
    return unnest_rows(
        nest_rows(docs, signals=_build_signals_column()).select("row", "signals.*"),
        *SIGNALS,
    )


def fit_beta_prior(hosts: DataFrame) -> tuple[float, float]:
    """Alpha and beta for hosts with ``failures`` among ``docs``, by the method of moments.

    Every host counts once, so that a huge one doesn't become the prior of all others. The variance
    of the rates is what true differences cause plus what sampling does; only the first counts.
    """
    rate = F.col("failures") / F.col("docs")
    moments = hosts.agg(F.avg(rate), F.var_pop(rate), F.avg(1 / F.col("docs")))
    mean, variance, noise = moments.first()
    weakest, strongest = _PRIOR_STRENGTH_BOUNDS
    if not variance or noise == 1:
        return (mean or 0) * strongest, (1 - (mean or 0)) * strongest
    correlation = (variance / (mean * (1 - mean)) - noise) / (1 - noise)
    strength = max(weakest, 1 / max(correlation, 1 / (strongest + 1)) - 1)
    return mean * strength, (1 - mean) * strength


def _build_signals_column() -> Column:
    @F.arrow_udf(", ".join(f"{name} long" for name in SIGNALS))
    def signals(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [_count_signals(texts[rows]) for rows in iter_text_slices(texts)]
        )

    # A deterministic function would be evaluated again for a filter on its result.
    return signals.asNondeterministic()("text")


def _count_signals(texts: pa.Array) -> pa.StructArray:
    words = Words(texts)
    bytes_per_text = partial(_count_between, words.offsets)
    is_symbol = np.isin(np.arange(256), list(_SYMBOLS))[words.data]
    continues_character = words.data >> 6 == 0b10
    word_bytes = np.diff(
        np.append(0, np.cumsum(words.ends - words.starts))[words.bounds]
    )
    lines = [
        [line for line in (text or b"").split(b"\n") if line.strip()]
        for text in texts.cast(pa.large_binary()).to_pylist()
    ]
    signals = (
        words.counts,
        word_bytes - bytes_per_text(continues_character),
        bytes_per_text(is_symbol),
        np.array([len(own) for own in lines]),
        np.array([len(own) - len(set(own)) for own in lines]),
        _count_between(words.bounds, _in_repeated_window(words)),
    )
    return pa.StructArray.from_arrays(signals, SIGNALS)


def _in_repeated_window(words: Words) -> np.ndarray:
    starts = np.flatnonzero(words.remaining >= _REPEAT_WINDOW)
    windows = (words.window_hashes(_REPEAT_WINDOW) + words.row.view(np.uint64))[starts]
    ordered = np.sort(windows)
    repeated = starts[is_in(windows, ordered[1:][ordered[1:] == ordered[:-1]])]
    is_covered = np.zeros(len(words), bool)
    is_covered[repeated[:, None] + np.arange(_REPEAT_WINDOW)] = True
    return is_covered


def _count_between(bounds: np.ndarray, flags: np.ndarray) -> np.ndarray:
    return np.diff(np.searchsorted(np.flatnonzero(flags), bounds))
