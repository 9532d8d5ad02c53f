import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from foldwise.llm import queries, queries_sql
from foldwise.llm.quality_rules import (
    QualityRule,
    CascadeStep,
    apply_rules,
    first_rejection,
    order_rules,
    plan_cascade,
    style_rules,
    text_metrics,
)
from tests.compare import assert_same_rows, physical_plan
from tests.llm import made_up


def plain_measures(text):
    words = made_up.split(text)
    lines = [line for line in (text or "").split("\n") if made_up.split(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + k
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for k in range(3)
    }
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_text_metrics_match_python_reference(spark):
    rng = random.Random(0)
    chars = ["a", "b", "#", "😀", " ", " ", " ", " ", " ", "\n", "\n", "\r", "\x0b"]
    texts = ["".join(rng.choices(chars, k=rng.randrange(120))) for _ in range(400)]
    texts += ["a a a", "a a a a", "a b c x a b c", "x\nx\n \n \nx\r"]
    texts += [row[1] for row in made_up.edge_case_rows()]
    actual = (
        made_up.documents(spark, enumerate(texts))
        .select(*text_metrics().values())
        .collect()
    )
    assert list(map(tuple, actual)) == list(map(plain_measures, texts))
    assert [row[4] for row in actual[400:403]] == [0, 4, 6] and actual[403][3] == 1


def test_each_style_rule_rejects_only_its_own_violation(spark):
    words = made_up.words(60, 0)
    lines = made_up.lines(10, 0)
    # Synthetic texts keyed by the rule they violate; the None entry passes every rule.
    texts_by_rule = {
        "word_length": " ".join(word * 3 for word in words),
        "symbols": "# ".join(words),
        "letterless_words": " 42 ".join(words),
        "capitals": " ".join(words).upper(),
        "repeated_lines": "\n".join(lines * 2),
        "bullet_lines": "\n".join(f"- {line}" for line in lines),
        "cut_off_lines": "...\n".join(lines),
        None: "\n".join([lines[0], " ".join(words), lines[0]]),
    }
    rules = style_rules()
    rejections_df = made_up.documents(spark, enumerate(texts_by_rule.values())).select(
        [r.rejects for r in rules]
    )
    for name, row in zip(texts_by_rule, rejections_df.collect()):
        assert list(row) == [rule.name == name for rule in rules]


def test_rules_are_ordered_by_marginal_rejections_per_cost():
    rules = [
        QualityRule(name, None) for name in ("costly", "cheap", "shadowed", "idle")
    ]
    outcome_counts = {
        (True, False, False, False): 50,
        (False, True, True, False): 20,
        (False,) * 4: 30,
    }
    steps = order_rules(rules, [1000, 10, 20, 5], outcome_counts)
    assert [step.rule.name for step in steps] == ["cheap", "costly", "idle", "shadowed"]
    assert [step.rejected_share for step in steps] == [0.2, 0.625, 0, 0]


def test_costs_and_rejection_rates_are_measured_on_sample(spark):
    docs = made_up.documents(
        spark, [(i, made_up.make_text(3000, i)) for i in range(200)]
    )
    is_odd = F.col("doc_id") % 2 == 1
    slow_rule = QualityRule("slow", (text_metrics()["n_repeat_words"] >= 0) & is_odd)
    first, second = plan_cascade(docs, [slow_rule, QualityRule("fast", ~is_odd)])
    assert (first.rule.name, first.rejected_share, second.rejected_share) == (
        "fast",
        0.5,
        1,
    )
    assert second.nanoseconds > 2 * first.nanoseconds


def test_cascade_short_circuits_after_first_rejection(spark):
    rules = QualityRule("zero", F.col("id") == 0), QualityRule(
        "divides", 6 % F.col("id") == 0
    )
    actual = (
        spark.range(5)
        .select(first_rejection([CascadeStep(rule, 0, 0) for rule in rules]))
        .collect()
    )
    assert [name for (name,) in actual] == [
        "zero",
        "divides",
        "divides",
        "divides",
        None,
    ]


def test_rules_handle_edge_case_rows_without_python_udfs_or_shuffle(odd_docs, no_docs):
    result_df = apply_rules(odd_docs)
    assert (
        result_df.drop("rejected_by", "kept").collect()
        == odd_docs.drop("kept").collect()
    )
    expected = [len(made_up.split(row[1])) >= 50 for row in made_up.edge_case_rows()]
    assert [kept for (kept,) in result_df.select("kept").collect()] == expected
    assert not re.search("Python|Arrow|Exchange", physical_plan(result_df))
    assert apply_rules(no_docs).collect() == []


def test_report_matches_sql_and_agrees_with_labels(spark, medium_dir):
    actual = queries.quality_rule_report(spark, medium_dir).collect()
    assert_same_rows(
        actual, made_up.fetch_rows(medium_dir, queries_sql.QUALITY_RULE_REPORT)
    )
    assert not any(row["kept"] and row["base_failed"] for row in actual)
    quality_labels = {
        row["doc_id"]: row["quality"] for row in made_up.read_rows(medium_dir, "labels")
    }
    labelled_rows = [
        row
        for row in actual
        if row["doc_id"] in quality_labels and not row["base_failed"]
    ]
    n_correct = sum(
        row["kept"] == quality_labels[row["doc_id"]] for row in labelled_rows
    )
    assert n_correct == pytest.approx(len(labelled_rows), rel=0.01)
