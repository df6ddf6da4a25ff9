"""Heuristic quality rules, run as a cascade that short-circuits on a document's first failure.

A sample is profiled to estimate the cost of each metric and which documents each rule rejects. The
rules are then ordered by rejections per second, given the preceding rules. The order affects the
total cost and which rule a rejection is attributed to, but never which documents are kept.
"""

import time
from collections.abc import Callable, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hitmill.llm.batches import add_columns, flat_map_batches
from hitmill.llm.text_measures import (
    n_capitals,
    n_dup_lines,
    n_letters,
    n_lines,
    n_repeat_words,
    n_symbols,
    n_words,
    word_chars,
)
from hitmill.llm.words import encode_utf8

SAMPLE_SIZE = 2000

TextMetric = Callable[[list[bytes]], np.ndarray]


class Rule(NamedTuple):
    """A named rule. ``fails`` takes one array per metric in ``measures`` and returns a reject mask."""

    name: str
    measures: tuple[TextMetric, ...]
    fails: Callable[..., np.ndarray]


class Profile(NamedTuple):
    """Profiling results for a sample: CPU ``seconds`` per metric and a ``failed`` mask per rule."""

    seconds: dict[TextMetric, float]
    failed: dict[Rule, np.ndarray]


# Based on Rae et al. (2021), excluding the English-specific rules.
RULES = (
    Rule("too_short", (n_words,), lambda words: words < 10),
    Rule(
        "repeated_phrases",
        (n_repeat_words, n_words),
        lambda n, words: 100 * n > 20 * words,
    ),
    Rule(
        "repeated_lines", (n_dup_lines, n_lines), lambda n, lines: 100 * n > 30 * lines
    ),
    Rule("symbols", (n_symbols, n_words), lambda n, words: 100 * n > 10 * words),
    Rule("few_letters", (n_letters, word_chars), lambda n, chars: 100 * n < 50 * chars),
    Rule(
        "shouting", (n_capitals, n_letters), lambda n, letters: 100 * n > 60 * letters
    ),
    Rule(
        "word_length",
        (word_chars, n_words),
        lambda n, words: (n < 2 * words) | (n > 20 * words),
    ),
)


def apply_quality_rules(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    report: Sequence[TextMetric] = (),
    sample_size: int = SAMPLE_SIZE,
) -> DataFrame:
    """Add ``kept`` (true if the text passes all ``rules``) and ``rejected_by`` (the failed rule).

    Metrics in ``report`` are computed for every text and added as columns named after their
    functions. Other metrics are computed lazily, only for texts that reach a rule that needs them.
    The rules are ordered by profiling at most ``sample_size`` documents. Because the order depends
    on timing, ``rejected_by`` may vary between runs for a text that fails several rules.

    Null text is treated as empty, so all its metrics are 0. Long texts are not truncated. Every
    row is evaluated independently, including duplicates, and only ``text`` is read.
    """
    ordered_rules = order_rules(profile_rules(docs, rules, sample_size), paid=report)
    return apply_cascade(docs, ordered_rules, report)


def profile_rules(
    docs: DataFrame, rules: Sequence[Rule] = RULES, sample_size: int = SAMPLE_SIZE
) -> Profile:
    """Profile every rule on a random sample of at most ``sample_size`` documents."""
    metrics = list(dict.fromkeys(metric for rule in rules for metric in rule.measures))
    sample_fraction = min(sample_size / max(docs.count(), 1), 1.0)
    profile_rows = flat_map_batches(
        docs.select("text").sample(fraction=sample_fraction, seed=0).limit(sample_size),
        partial(_trial, rules=rules, measures=metrics),
        "seconds ARRAY<DOUBLE>, failed ARRAY<BOOLEAN>",
    ).collect()
    return Profile(
        {
            metric: sum(row.seconds[i] for row in profile_rows)
            for i, metric in enumerate(metrics)
        },
        {
            rule: np.array([row.failed[i] for row in profile_rows], bool)
            for i, rule in enumerate(rules)
        },
    )


def order_rules(profile: Profile, paid: Sequence[TextMetric] = ()) -> list[Rule]:
    """Order rules greedily by the number of remaining documents rejected per unit of marginal cost.

    Metrics that are computed regardless (``paid``) or by an earlier rule have no marginal cost.
    """
    ordered_rules, paid, remaining = [], set(paid), dict(profile.failed)

    def rejections_per_second(rule: Rule) -> float:
        cost = sum(profile.seconds[metric] for metric in set(rule.measures) - paid)
        # Smooth by 0.5 so that rules with no rejections in the sample are still ordered by cost.
        return (remaining[rule].sum() + 0.5) / max(cost, 1e-9)

    while remaining:
        best_rule = max(remaining, key=rejections_per_second)
        passed = ~remaining.pop(best_rule)
        remaining = {rule: failed[passed] for rule, failed in remaining.items()}
        paid.update(best_rule.measures)
        ordered_rules.append(best_rule)
    return ordered_rules


def apply_cascade(
    docs: DataFrame, rules: Sequence[Rule], report: Sequence[TextMetric] = ()
) -> DataFrame:
    """Like ``apply_quality_rules``, but apply the rules in the given order."""
    metric_columns = [f"{metric.__name__} LONG" for metric in report]
    schema = ", ".join([*metric_columns, "kept BOOLEAN", "rejected_by STRING"])
    cascade_fn = partial(_cascade, rules=rules, report=report)
    return add_columns(docs, {"text": F.col("text")}, cascade_fn, schema)


def _trial(
    piece: pa.RecordBatch, rules: Sequence[Rule], measures: Sequence[TextMetric]
) -> list:
    texts = encode_utf8(piece["text"])
    metric_values, seconds = {}, []
    for metric in measures:
        start_time = time.thread_time()
        metric_values[metric] = metric(texts)
        seconds.append((time.thread_time() - start_time) / len(texts))
    failed = [rule.fails(*map(metric_values.get, rule.measures)) for rule in rules]
    return [
        [seconds] * len(texts),
        np.reshape(failed, (len(rules), len(texts))).T.tolist(),
    ]


def _cascade(
    piece: pa.RecordBatch, rules: Sequence[Rule], report: Sequence[TextMetric]
) -> list:
    texts = encode_utf8(piece["text"])
    reported_values = [metric(texts) for metric in report]
    rejected_by = np.full(len(texts), None, object)
    remaining_rows, metric_values = np.arange(len(texts)), dict(
        zip(report, reported_values)
    )
    for rule in rules:
        if not len(remaining_rows):
            break
        for metric in rule.measures:
            if metric not in metric_values:
                metric_values[metric] = metric([texts[row] for row in remaining_rows])
        failed = rule.fails(*map(metric_values.get, rule.measures))
        rejected_by[remaining_rows[failed]] = rule.name
        remaining_rows = remaining_rows[~failed]
        metric_values = {
            metric: values[~failed] for metric, values in metric_values.items()
        }
    return [
        *reported_values,
        [rule_name is None for rule_name in rejected_by],
        rejected_by,
    ]
