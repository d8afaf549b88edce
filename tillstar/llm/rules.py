"""Host-level quality filtering: drop all pages from a host when most of them fail the rules.

Failure rates are noisy for hosts with few pages, so each rate is shrunk towards the mean across
hosts using a beta prior estimated from the data (empirical Bayes).
"""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.llm.texts import (
    WHITESPACE,
    ColumnBatch,
    flatten_bytes,
    map_text_batches,
    split_words,
)
from tillstar.operators.joins import join_unique
from tillstar.sources.scratch import stage

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 3

# Rules are SQL predicates on the text metrics that are true for failing documents. All failures
# count towards the host's failure rate; failing a base rule also drops the document itself.
BASE_RULES = {
    "too_short": "n_words < 50",
    "repetitive": "100 * n_repeat_words > 50 * n_words",
}
HOST_RULES = {
    "many_symbols": "10 * n_symbols > n_words",
    "duplicate_lines": "10 * n_dup_lines > 3 * n_lines",
    "odd_word_length": "word_chars NOT BETWEEN 3 * n_words AND 10 * n_words",
}

# Lower and upper bounds on the prior's effective sample size, in documents.
WEAKEST_PRIOR, STRONGEST_PRIOR = 2, 1000


class BetaPrior(NamedTuple):
    """Beta prior with a ``mean`` host failure rate and an effective sample size of ``strength``."""

    mean: float
    strength: float


def apply_rules_by_host(
    documents: DataFrame,
    host: str = "source",
    rules: Mapping[str, str] = HOST_RULES,
    max_failure_rate: float = 0.5,
) -> DataFrame:
    """Return each document's text metrics, ``failed_rules`` and ``kept`` flag.

    A document is kept unless ``base_failed`` is true or the smoothed ``host_failure_rate`` exceeds
    ``max_failure_rate``. Null or empty text has no words and fails. Null hosts are grouped under
    ``''``. Duplicate rows are counted and returned separately, and extra columns are ignored.
    Empty input returns no rows.
    """
    failures = (
        F.when(F.expr(rule), name) for name, rule in {**BASE_RULES, **rules}.items()
    )
    metrics = stage(
        compute_text_metrics(documents, host).withColumns(
            {
                "base_failed": F.expr(" OR ".join(BASE_RULES.values())),
                "failed_rules": F.array_compact(F.array(*failures)),
            }
        )
    )
    host_rates = estimate_host_failure_rates(metrics).select(
        "host", "host_failure_rate"
    )
    should_keep = ~F.col("base_failed") & (
        F.col("host_failure_rate") <= max_failure_rate
    )
    return join_unique(metrics, host_rates, ["host"]).withColumn("kept", should_keep)


def compute_text_metrics(documents: DataFrame, host: str = "source") -> DataFrame:
    """Compute the metrics used by the rules, along with each document's ``doc_id`` and ``host``.

    ``word_chars`` counts code points in words. ``n_lines`` counts non-blank lines, and
    ``n_dup_lines`` counts those that duplicate an earlier line. ``n_repeat_words`` counts words
    covered by a trigram that occurs more than once in the document.
    """
    return map_text_batches(
        documents.select("doc_id", F.coalesce(host, F.lit("")).alias("host"), "text"),
        _compute_batch_metrics,
        "doc_id long, host string, n_words long, word_chars long, n_symbols long, n_lines long,"
        " n_dup_lines long, n_repeat_words long",
    )


def estimate_host_failure_rates(metrics: DataFrame) -> DataFrame:
    """Return ``documents`` and ``failures`` counts and the posterior mean failure rate per ``host``."""
    failures = F.count_if(F.size("failed_rules") > 0).alias("failures")
    host_counts = stage(
        metrics.groupBy("host").agg(F.count("*").alias("documents"), failures)
    )
    mean, strength = fit_beta_prior(host_counts)
    posterior_mean = (F.col("failures") + mean * strength) / (
        F.col("documents") + strength
    )
    return host_counts.withColumn("host_failure_rate", posterior_mean)


def fit_beta_prior(host_counts: DataFrame) -> BetaPrior:
    """Fit a beta-binomial model by the method of moments, weighting hosts equally so none dominates."""
    rate = F.col("failures") / F.col("documents")
    moments = host_counts.agg(
        F.avg(rate), F.var_pop(rate), F.avg(1 / F.col("documents"))
    )
    mean, variance, sampling_noise = moments.first()
    if mean in (None, 0, 1) or sampling_noise == 1:
        return BetaPrior(mean or 0.0, WEAKEST_PRIOR)
    # Variation between hosts beyond what sampling noise would explain.
    overdispersion = (variance / (mean * (1 - mean)) - sampling_noise) / (
        1 - sampling_noise
    )
    strength = 1 / max(overdispersion, 1 / (STRONGEST_PRIOR + 1)) - 1
    return BetaPrior(mean, max(strength, WEAKEST_PRIOR))


def _compute_batch_metrics(rows: pa.RecordBatch) -> ColumnBatch:
    words = split_words(rows["text"])
    lines = split_words(rows["text"], b"\n")
    data, offsets = flatten_bytes(rows["text"])
    symbol_positions = np.flatnonzero(
        np.logical_or.reduce([data == symbol for symbol in SYMBOLS])
    )
    word_lengths = pc.utf8_length(words.vocabulary).to_numpy()[words.ids]
    trimmed_lengths = pc.binary_length(
        pc.ascii_ltrim(lines.vocabulary, WHITESPACE.decode())
    ).to_numpy()
    has_word = trimmed_lengths[lines.ids] > 0
    is_duplicate = pd.Index(
        lines.owners * len(lines.vocabulary) + lines.ids
    ).duplicated()
    return {
        "n_words": words.counts,
        "word_chars": words.total(word_lengths).astype(np.int64),
        "n_symbols": np.diff(np.searchsorted(symbol_positions, offsets)),
        "n_lines": lines.count(has_word),
        "n_dup_lines": lines.count(has_word & is_duplicate),
        "n_repeat_words": words.count(words.in_repeated_window(REPEAT_WINDOW)),
    }
