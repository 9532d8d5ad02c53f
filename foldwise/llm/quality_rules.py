"""Heuristic quality rules, evaluated as a short-circuit cascade in Spark SQL.

A document is kept if no rule rejects it, so rule order affects only the cost, not the result.
``plan_cascade`` profiles each rule on a sample and orders the rules by rejection rate per unit of
cost. No Python runs on the executors and no documents are shuffled.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldwise.llm.words import WHITESPACE_CHARS, WORD_PATTERN, let, split_words

SYMBOLS = "#*$%&|<>"
# The sample is grouped by combination of rule outcomes, which gives up to 2 ** rules groups.
MAX_RULES = 16


@dataclass(frozen=True)
class QualityRule:
    """A named predicate that rejects a row when true. A null result does not reject the row."""

    name: str
    rejects: Column


@dataclass(frozen=True)
class CascadeStep:
    """A rule with its measured time per row and its rejection rate among the rows that reach it."""

    rule: QualityRule
    nanoseconds: float
    rejected_share: float


def _text_or_empty() -> Column:
    return F.coalesce("text", F.lit(""))


def _count_characters(char_class: str) -> Column:
    return F.length(F.regexp_replace(_text_or_empty(), f"[^{char_class}]+", "")).cast(
        "bigint"
    )


def _non_blank_lines() -> Column:
    return F.filter(
        F.split(_text_or_empty(), "\n"), lambda line: line.rlike(WORD_PATTERN)
    )


def _matching_line_fraction(pattern: str) -> Column:
    def compute_fraction(lines: Column) -> Column:
        matching = F.filter(lines, lambda line: line.rlike(pattern))
        return F.try_divide(F.size(matching), F.size(lines))

    return let(_non_blank_lines(), compute_fraction)


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by a repeated trigram. Duplicate trigrams are found by sorting."""

    def trigram_at(start: Column) -> Column:
        content = F.concat_ws(" ", words[start], words[start + 1], words[start + 2])
        return F.struct(content.alias("content"), start.alias("start"))

    def count_covered_words(trigrams: Column) -> Column:
        indices = F.sequence(F.lit(1), F.size(trigrams) - 1)
        duplicates = F.filter(
            indices, lambda i: trigrams[i].content == trigrams[i - 1].content
        )
        spans = F.transform(
            duplicates,
            lambda i: F.array(
                *(trigrams[j].start + k for j in (i - 1, i) for k in range(3))
            ),
        )
        return F.size(F.array_distinct(F.flatten(spans)))

    trigrams = F.sort_array(
        F.transform(F.sequence(F.lit(0), F.size(words) - 3), trigram_at)
    )
    return (
        F.when(F.size(words) > 3, let(trigrams, count_covered_words))
        .otherwise(0)
        .cast("bigint")
    )


def text_metrics(words: Column | None = None) -> dict[str, Column]:
    """Return count metrics over the full ``text``. All are 0 for a null or empty text.

    ``word_chars`` counts the code points in words, ``n_symbols`` the characters in ``SYMBOLS``,
    ``n_dup_lines`` the non-blank lines that duplicate an earlier line, and ``n_repeat_words`` the
    words in trigrams that occur more than once. Pass ``words`` to reuse an already tokenized
    column.
    """
    words = split_words(_text_or_empty()) if words is None else words
    n_dup_lines = let(
        _non_blank_lines(),
        lambda lines: F.size(lines) - F.size(F.array_distinct(lines)),
    )
    return {
        "n_words": F.size(words).cast("bigint"),
        "word_chars": F.length(F.concat_ws("", words)).cast("bigint"),
        "n_symbols": _count_characters(SYMBOLS),
        "n_dup_lines": n_dup_lines.cast("bigint"),
        "n_repeat_words": let(words, _count_repeated_words),
    }


def base_rules(metrics: Mapping[str, Column] | None = None) -> list[QualityRule]:
    """Return rules that reject texts with fewer than 50 words or with over half their words repeated.

    Pass ``metrics`` to reuse precomputed ``text_metrics`` columns.
    """
    metrics = metrics or text_metrics()
    return [
        QualityRule("too_short", metrics["n_words"] < 50),
        QualityRule(
            "repeated_words", 2 * metrics["n_repeat_words"] > metrics["n_words"]
        ),
    ]


def style_rules(metrics: Mapping[str, Column] | None = None) -> list[QualityRule]:
    """Return rules that reject non-prose text, largely based on Rae et al. (2021)."""
    metrics = metrics or text_metrics()

    def per_word(count: Column) -> Column:
        return F.try_divide(count, metrics["n_words"])

    n_non_alpha_words = F.regexp_count(
        F.concat(F.lit(" "), _text_or_empty()),
        F.lit(rf"[{WHITESPACE_CHARS}][^\p{{L}}{WHITESPACE_CHARS}]++(?!\p{{L}})"),
    )
    # Allow a single duplicate line, such as a header repeated as the footer.
    n_dup_lines = metrics["n_dup_lines"]
    return [
        QualityRule("word_length", ~per_word(metrics["word_chars"]).between(3, 12)),
        QualityRule("symbols", per_word(metrics["n_symbols"]) > 0.1),
        QualityRule("letterless_words", per_word(n_non_alpha_words) > 0.2),
        QualityRule(
            "capitals", 2 * _count_characters(r"\p{Lu}") > metrics["word_chars"]
        ),
        QualityRule(
            "repeated_lines",
            (n_dup_lines > 1)
            & (F.try_divide(n_dup_lines, F.size(_non_blank_lines())) > 0.3),
        ),
        QualityRule("bullet_lines", _matching_line_fraction(r"^\s*[-*•]\s") > 0.9),
        QualityRule("cut_off_lines", _matching_line_fraction(r"(\.\.\.|…)\s*$") > 0.3),
    ]


def _is_rejected(rule: QualityRule) -> Column:
    return F.coalesce(rule.rejects, F.lit(False))


def order_rules(
    rules: Sequence[QualityRule],
    costs: Sequence[float],
    outcome_counts: Mapping[tuple[bool, ...], int],
) -> list[CascadeStep]:
    """Order rules greedily by their rejection rate on the remaining rows per unit of cost.

    ``outcome_counts`` holds the row count for each combination of rule outcomes, so a rule gets no
    credit for rows that an earlier rule rejects. Ties go to the cheaper rule, then the earlier one.
    """
    steps, pending = [], list(range(len(rules)))
    while pending:
        n_remaining = max(sum(outcome_counts.values()), 1)
        rates = {
            i: sum(n for outcome, n in outcome_counts.items() if outcome[i])
            / n_remaining
            for i in pending
        }
        best = min(pending, key=lambda i: (-rates[i] / max(costs[i], 1), costs[i]))
        steps.append(CascadeStep(rules[best], costs[best], rates[best]))
        pending.remove(best)
        outcome_counts = {
            outcome: n for outcome, n in outcome_counts.items() if not outcome[best]
        }
    return steps


def sample_for_planning(docs: DataFrame, n_rows: int = 2000) -> DataFrame:
    """Return a uniform random sample of approximately ``n_rows`` rows from ``docs``."""
    return docs.sample(min(1.0, n_rows / max(docs.count(), 1)), seed=0)


def plan_cascade(sample: DataFrame, rules: Sequence[QualityRule]) -> list[CascadeStep]:
    """Order ``rules`` by their evaluation time and rejection rate on ``sample``.

    Each rule is timed on the executors, so scheduling and I/O are excluded.
    An empty sample leaves the rules in their original order.
    """
    if not 0 < len(rules) <= MAX_RULES:
        raise ValueError(f"a cascade takes 1 to {MAX_RULES} rules")
    nano_time = F.java_method(F.lit("java.lang.System"), F.lit("nanoTime")).cast(
        "bigint"
    )
    timed_rules = [
        F.array(nano_time, _is_rejected(rule).cast("bigint"), nano_time)
        for rule in rules
    ]
    # Inside a lambda, Spark evaluates expressions in order and skips subexpression elimination.
    trials = sample.select(
        F.explode(F.transform(F.array(F.lit(0)), lambda _: F.array(*timed_rules)))
    )
    outcomes = F.transform("col", lambda trial: trial[1] == 1)
    durations = [
        F.sum(F.col("col")[i][2] - F.col("col")[i][0]) for i in range(len(rules))
    ]
    groups = trials.groupBy(outcomes).agg(F.count("*"), F.array(*durations)).collect()
    n_rows = max(sum(count for _, count, _ in groups), 1)
    costs = [
        sum(elapsed[i] for *_, elapsed in groups) / n_rows for i in range(len(rules))
    ]
    return order_rules(
        rules, costs, {tuple(outcome): count for outcome, count, _ in groups}
    )


def first_rejection(steps: Sequence[CascadeStep]) -> Column:
    """Return the name of the first rule that rejects the row, or null. Later rules are skipped."""
    return F.coalesce(*(F.when(step.rule.rejects, step.rule.name) for step in steps))


def apply_rules(
    docs: DataFrame, rules: Sequence[QualityRule] | None = None
) -> DataFrame:
    """Add ``rejected_by`` and ``kept`` columns using ``rules`` (default: the base and style rules).

    Each row is evaluated independently on its full text, including duplicates. Existing columns
    with those two names are overwritten; others are preserved. Null and empty texts are too short.
    If several rules reject a row, ``rejected_by`` names the first, which may vary between runs;
    ``kept`` is deterministic.
    """
    steps = plan_cascade(
        sample_for_planning(docs), rules or [*base_rules(), *style_rules()]
    )
    evaluated = docs.withColumn("rejected_by", first_rejection(steps))
    return evaluated.withColumn("kept", F.col("rejected_by").isNull())
