import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from foldwise.llm import queries
from foldwise.llm.alignment import align, align_pairs
from foldwise.llm.decontamination import ContaminationSearch, drop_leaking, find_leaks
from foldwise.llm.documents import SCHEMAS
from foldwise.session import create_local_df
from tests.llm import made_up

BENCHMARK_ITEM = made_up.words(40, "item")


def reference_alignment_score(a, b):
    scores = np.zeros((len(a) + 1, len(b) + 1), int)
    for i, j in np.ndindex(len(a), len(b)):
        diagonal = scores[i, j] + (2 if a[i] == b[j] else -1)
        scores[i + 1, j + 1] = max(
            0, diagonal, scores[i, j + 1] - 1, scores[i + 1, j] - 1
        )
    return scores.max()


def items(spark, rows):
    return create_local_df(spark, rows, SCHEMAS["benchmark"])


def embed_passage(passage, seed, before=240):
    return " ".join([*made_up.words(before, seed), *passage, *made_up.words(50, -seed)])


@given(*[st.lists(st.integers(0, 3), max_size=25)] * 2)
def test_alignment_matches_smith_waterman_reference(item, passage):
    score, start, end = align(np.array(item), np.array(passage))
    assert score == reference_alignment_score(item, passage)
    assert score == reference_alignment_score(item, passage[start:end])


def test_detects_and_scores_exact_and_edited_copies(spark, no_broadcast):
    passages = {
        1: BENCHMARK_ITEM,
        2: [f"«{word.upper()}»,\n" for word in BENCHMARK_ITEM],
        3: ["other" if i % 4 == 3 else word for i, word in enumerate(BENCHMARK_ITEM)],
        4: [word for i, word in enumerate(BENCHMARK_ITEM) if i % 6],
        5: [*BENCHMARK_ITEM[:15], *made_up.words(9, "aside"), *BENCHMARK_ITEM[15:]],
        6: BENCHMARK_ITEM[20:] + BENCHMARK_ITEM[:20],
        7: BENCHMARK_ITEM[10:16],
        8: sorted(BENCHMARK_ITEM),
        9: [],
    }
    passages |= dict.fromkeys(range(10, 110), BENCHMARK_ITEM)
    docs = made_up.documents(
        spark, [(i, embed_passage(passage, i)) for i, passage in passages.items()]
    )
    benchmark = items(
        spark, [(1, " ".join(BENCHMARK_ITEM)), (2, made_up.make_text(30, "unused"))]
    )
    leaks = {row["doc_id"]: row[2:] for row in find_leaks(docs, benchmark).collect()}
    assert set(passages) - set(leaks) == {7, 8, 9}
    assert leaks[1] == leaks[2] == leaks[109] == (1, 80, 1.0, 240, 40)
    for i in (3, 4, 5, 6):
        assert leaks[i][1] == reference_alignment_score(
            BENCHMARK_ITEM, embed_passage(passages[i], i).split()
        )


def test_detects_long_template_and_common_word_items(spark):
    template = made_up.words(15, "template")
    common_words = "to be or not to be or to be not".split()
    item_rows = [
        (i, " ".join(template + made_up.words(20, f"question {i}"))) for i in range(20)
    ]
    doc_rows = [
        (1, embed_passage(template, 1)),
        (2, embed_passage(item_rows[3][1].split(), 2)),
        (3, embed_passage(common_words, 3)),
    ]
    doc_rows += [
        (4, " ".join(sorted(common_words * 300))),
        (5, " ".join(made_up.VOCABULARIES["ka"])),
    ]
    item_rows.append((99, " ".join(common_words)))
    leaks_df = find_leaks(made_up.documents(spark, doc_rows), items(spark, item_rows))
    expected = [(doc_id, item_id) for doc_id in (1, 2) for item_id in range(20)] + [
        (3, 99)
    ]
    assert sorted(leaks_df.select("doc_id", "item_id").collect()) == expected
    exact_matches_df = leaks_df.where("similarity = 1")
    assert sorted(exact_matches_df.select("doc_id", "item_id").collect()) == [
        (2, 3),
        (3, 99),
    ]


def test_shared_passage_matches_every_item_containing_it(spark, no_broadcast):
    passages = {n: made_up.words(100, f"passage {n}") for n in (8, 9, 60)}
    pairs = [(n, 100 * n + i) for n in passages for i in range(n)]
    item_rows = [
        (i, " ".join(passages[n] + made_up.words(10, f"question {i}")))
        for n, i in pairs
    ]
    doc_rows = [(n, embed_passage(passage, n)) for n, passage in passages.items()]
    doc_rows += [
        (1, embed_passage(passages[60][:12], 1)),
        (2, " ".join(made_up.VOCABULARIES["ka"])),
    ]
    leaks_df = find_leaks(made_up.documents(spark, doc_rows), items(spark, item_rows))
    leaks_df = leaks_df.select("doc_id", "item_id", "score", "first_word", "n_words")
    assert sorted(leaks_df.collect()) == [(*pair, 200, 240, 100) for pair in pairs]


def test_detects_common_word_question_without_its_rare_template(spark):
    template = made_up.words(6, "template")
    common_words = "to be or not to be or to be not".split()
    doc_rows = [
        (1, embed_passage(template, 1)),
        (2, embed_passage(common_words, 2)),
        (3, " ".join(sorted(common_words * 300))),
    ]
    benchmark = items(spark, [(1, " ".join(template + common_words))])
    leaks_df = find_leaks(made_up.documents(spark, doc_rows), benchmark)
    assert leaks_df.select("doc_id", "n_words").collect() == [(2, 10)]


def test_handles_edge_case_documents_and_benchmark_items(spark, odd_docs):
    long_text_words = made_up.split(made_up.LONG_TEXT)
    long_item = [
        *made_up.words(30_000, "long item"),
        *made_up.words(80, "unnamed")[:30],
    ]
    item_rows = [
        (1, " ".join(long_text_words[-25:])),
        (None, made_up.make_text(80, "twice")),
        (2, None),
        (3, ""),
    ]
    item_rows += [(4, made_up.make_text(80, "reused", "ру"))] * 2
    item_rows += [(5, "123 456"), (6, " ".join(long_item))]
    benchmark = made_up.with_conflicting_columns(
        items(spark, [*item_rows, (7, item_rows[0][1])])
    )
    leaks_df = find_leaks(odd_docs, benchmark).select(
        "doc_id", "item_id", "first_word", "n_words"
    )
    suffix_leaks = [(5, item_id, len(long_text_words) - 25, 25) for item_id in (1, 7)]
    expected = [
        (4, 5, 0, 2),
        *suffix_leaks,
        (6, None, 0, 80),
        (7, 4, 0, 80),
        (None, 6, 0, 30),
    ]
    assert sorted(map(tuple, leaks_df.collect()), key=str) == expected

    input_rows = odd_docs.collect()
    clean_rows = sorted(drop_leaking(odd_docs, benchmark).collect(), key=str)
    assert clean_rows == sorted((input_rows[i] for i in (0, 1, 2, 6, 10)), key=str)


def test_aligns_very_long_leaked_item_in_segments(spark):
    item = made_up.words(20_000, "book")
    edited = ["other" if i % 10 == 5 else word for i, word in enumerate(item[:3000])]
    passages = [item, item[-20:], item[700:1900], edited]
    docs = made_up.documents(
        spark, [(i, embed_passage(passage, i)) for i, passage in enumerate(passages, 1)]
    )
    leaks_df = find_leaks(docs, items(spark, [(1, " ".join(item))]))
    assert sorted(
        leaks_df.select("doc_id", "similarity", "first_word", "n_words").collect()
    ) == [
        (1, 1.0, 240, 20_000),
        (2, 20 / 20_000, 240, 20),
        (3, 1200 / 20_000, 240, 1200),
        (4, pytest.approx((2 * 2700 - 300) / 40_000, rel=0.01), 240, 3000),
    ]


def test_empty_inputs_produce_no_leaks(spark, no_docs):
    assert (
        find_leaks(no_docs, items(spark, [(1, " ".join(BENCHMARK_ITEM))])).collect()
        == []
    )
    docs = made_up.documents(spark, [(1, " ".join(BENCHMARK_ITEM))])
    assert drop_leaking(docs, items(spark, [])).collect() == docs.collect()


def test_report_flags_documents_containing_a_benchmark_item(spark, medium_dir):
    rows_by_id = {
        row["doc_id"]: row
        for row in queries.benchmark_leaks(spark, medium_dir).collect()
    }
    sql = "SELECT doc_id, item_id FROM documents d, benchmark b WHERE contains(d.text, b.text)"
    exact_matches = dict(made_up.fetch_rows(medium_dir, sql))
    assert len(rows_by_id) == len(made_up.read_rows(medium_dir, "documents"))
    for doc_id, item_id in exact_matches.items():
        assert (rows_by_id[doc_id]["item_id"], rows_by_id[doc_id]["similarity"]) == (
            item_id,
            1,
        )
    n_contaminated = sum(row["contaminated"] for row in rows_by_id.values())
    assert (
        n_contaminated == pytest.approx(len(exact_matches), rel=0.2)
        and n_contaminated > 10
    )


def test_batch_alignment_of_variable_length_pairs_matches_individual_alignment():
    rng = np.random.default_rng(0)
    sequences = [
        [rng.integers(2, 6, rng.integers(1, 60)) for _ in range(300)] for _ in range(2)
    ]
    batched = align_pairs(*map(pa.array, sequences)).to_pylist()
    for actual, expected in zip(batched, map(align, *sequences)):
        assert actual["score"] == expected[0] and (
            not expected[0] or tuple(actual.values()) == expected
        )


def test_detects_short_and_unspaced_items_but_ignores_common_words(spark):
    # Synthetic text of random CJK characters.
    unspaced = "".join(
        random.Random(0).choices([chr(0x4E00 + i) for i in range(500)], k=300)
    )
    item_rows = [
        (1, unspaced[100:130]),
        (2, "Zyx Wvu"),
        (3, "to be"),
        (4, "Qwerty"),
        (5, "to"),
    ]
    doc_rows = [
        (1, unspaced),
        (2, embed_passage(["zyx", "wvu"], 2)),
        (3, "To be!"),
        (4, "to be " * 500),
    ]
    doc_rows += [
        (5, embed_passage(["qwerty", "to", "be", "wvu"], 5)),
        (6, unspaced[:110] + unspaced[112:]),
    ]
    leaks_df = find_leaks(made_up.documents(spark, doc_rows), items(spark, item_rows))
    leaks_df = leaks_df.select("doc_id", "item_id", "n_words")
    assert sorted(leaks_df.collect()) == [
        (1, 1, 30),
        (2, 2, 2),
        (3, 3, 2),
        (5, 4, 1),
        (6, 1, 28),
    ]


def test_seeded_search_has_high_recall_against_all_pairs_alignment(spark):
    edits = {
        "replace every third": lambda i, word, rng: ["other" if i % 3 == 2 else word],
        "replace every second": lambda i, word, rng: ["other" if i % 2 else word],
        "delete every third": lambda i, word, rng: [word][: i % 3],
        "insert after each": lambda i, word, rng: [word, "other"],
        "replace at random": lambda i, word, rng: [
            "other" if rng.random() < 0.45 else word
        ],
    }
    questions = np.array([made_up.words(60, f"item {i}") for i in range(20)])
    rng = random.Random(0)
    copies = [
        (
            name,
            [
                new_word
                for i, word in enumerate(question)
                for new_word in edit(i, word, rng)
            ],
        )
        for name, edit in edits.items()
        for question in questions
    ]
    doc_rows = [
        (i, embed_passage(copy, i, before=3 * i)) for i, (_, copy) in enumerate(copies)
    ]
    expected = {
        (doc_id, item_id, score)
        for doc_id, text in doc_rows
        for item_id, score in enumerate(
            align(questions, np.tile(text.split(), (20, 1)))[0]
        )
        if score >= 26
    }
    benchmark = items(spark, enumerate(map(" ".join, questions)))
    actual = find_leaks(made_up.documents(spark, doc_rows), benchmark)
    actual = set(actual.select("doc_id", "item_id", "score").collect())
    actual_counts, expected_counts = (
        Counter(copies[row[0]][0] for row in rows) for rows in (actual, expected)
    )
    assert actual <= expected and all(
        actual_counts[name] >= 0.9 * expected_counts[name] > 0 for name in edits
    )


def test_shared_prompt_is_aligned_once_and_summary_counts_its_items(spark):
    prompts = [made_up.words(15, "prompt"), made_up.words(10, "short prompt")]
    item_words = [prompts[0] + made_up.words(5 + i % 30, i) for i in range(200)]
    item_words += [
        prompts[1] + made_up.words(i % 30, -i) + prompts[0] * (i % 2)
        for i in range(1, 61)
    ]
    passages = [prompts[0]] * 50 + [
        prompts[1],
        prompts[1] + item_words[7],
        item_words[3],
        item_words[211],
        [],
    ]
    doc_rows = [
        (i, embed_passage(passage, 1000 + i)) for i, passage in enumerate(passages)
    ]
    benchmark = items(spark, enumerate(map(" ".join, item_words)))
    search = ContaminationSearch.of(made_up.documents(spark, doc_rows), benchmark)
    assert search.alignments.count() <= 2 * len(doc_rows)

    leaks = search.leaks().collect()
    summaries = {
        row["doc_id"]: (n_items, best_match)
        for row, n_items, best_match in search.summary().collect()
    }
    assert [summaries[i][0] for i in (0, 50, 52)] == [
        230,
        16,
        230,
    ] and 54 not in summaries
    for doc_id, summary in summaries.items():
        doc_leaks = [
            (row[4], row[3], row[2], *row[5:])
            for row in leaks
            if row["doc_id"] == doc_id
        ]
        assert summary == (len(doc_leaks), max(doc_leaks))
