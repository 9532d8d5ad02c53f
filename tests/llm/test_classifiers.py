"""Language, toxicity and quality classifiers: held-out accuracy, reference checks and edge cases."""

import math
import random
import re
import string
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from foldwise.llm import queries
from foldwise.llm.documents import sample_labelled_documents
from foldwise.llm.language import LanguageProfiles, compute_profiles
from foldwise.llm.quality_votes import KnnQualityModel, compute_term_weights, knn_vote
from foldwise.llm.toxicity import ToxicityModel, TextWindows
from foldwise.operators.batches import splitmix64
from foldwise.session import create_local_df
from tests.llm import made_up

LABELS_SCHEMA = "doc_id bigint, label int"
EDGE_CASE_LABELS = [
    (1, 1),
    (2, 0),
    (5, 0),
    (6, 1),
    (6, 1),
    (7, 0),
    (7, 1),
    (None, 1),
    (4, None),
    (3, 9),
]
# Harmless synthetic placeholders for insults.
INSULTS = ["grumblefritz", "snorkelwump", "blatherpox"]


def make_toxic_text(n, seed):
    words = made_up.words(n, seed)
    words[5::40] = [INSULTS[(seed + i) % 3] for i in range(len(words[5::40]))]
    return " ".join(words)


def assert_preserves_input_rows(scored_df, input_df, *added_cols):
    assert set(scored_df.columns) == {*input_df.columns, *added_cols}
    assert Counter(scored_df.drop(*added_cols).collect()) == Counter(
        input_df.drop(*added_cols).collect()
    )
    rows = scored_df.select("doc_id", "text", *added_cols).collect()
    assert all(0 <= row["score"] <= 1 for row in rows)
    assert len({row for row in rows if row["doc_id"] == 6}) == 1
    return {row["doc_id"]: row for row in rows}


def test_labelled_sample_is_bounded_weighted_and_deterministic(spark):
    docs = spark.range(5000).select(
        F.col("id").alias("doc_id"), F.hex("id").alias("text")
    )
    labels = docs.select("doc_id", (F.col("doc_id") < 7).cast("int").alias("label"))
    sample = sample_labelled_documents(docs.union(docs), labels, 100).collect()
    assert Counter(row[1:] for row in sample) == {(0, 49.93): 100, (1, 1.0): 7}
    assert sorted(
        sample_labelled_documents(docs.repartition(5), labels, 100).collect()
    ) == sorted(sample)


def test_unmatched_labels_do_not_count_toward_sample_limit(spark):
    docs = spark.range(200).selectExpr("id AS doc_id", "hex(id) AS text")
    labels = spark.range(200_000).selectExpr("id AS doc_id", "1 AS label")
    assert (
        sample_labelled_documents(docs, labels, 5000).drop("text").collect()
        == [(1, 1.0)] * 200
    )


def test_profiles_match_per_trigram_reference():
    texts = ["Ab, ba!  ABAB ab ab", "", "1 2 3", "日本語 été", "x"]

    def encode_char(char, position):
        hashes = splitmix64(ord(char) * 4 + np.arange(4))
        return np.roll(
            1 - 2 * np.unpackbits(hashes.view(np.uint8)).astype(int), 64 * position
        )

    for text, actual in zip(texts, compute_profiles(pa.array(texts), 256)):
        normalized = (
            "".join(f" {word}" for word in re.findall(r"[^\W\d]+", text.lower())) + " "
        )
        profile = np.zeros(256)
        for trigram, count in Counter(
            zip(normalized, normalized[1:], normalized[2:])
        ).items():
            profile += round(count**0.5) * math.prod(
                encode_char(char, i) for i, char in enumerate(trigram)
            )
        assert actual == pytest.approx(profile / (np.linalg.norm(profile) or 1))


def test_language_identification_handles_edge_case_rows(odd_docs):
    model = LanguageProfiles.fit(odd_docs)
    rows = assert_preserves_input_rows(
        model.identify(odd_docs), odd_docs, "lang_pred", "score"
    )
    assert all(rows[doc_id][2:] == ("und", 0) for doc_id in (1, 2, 3, 4))
    assert rows[5]["lang_pred"] == rows[6]["lang_pred"] == "ka"
    identified_df = model.keep_identified(odd_docs)
    assert identified_df.columns == odd_docs.columns
    expected = [(5, "ka"), (None, "ka"), (6, "ka"), (6, "ka"), (7, "ру"), (7, "ka")]
    assert Counter(identified_df.select("doc_id", "lang").collect()) == Counter(
        expected
    )


def test_rejects_unknown_script_and_breaks_ties_alphabetically(spark):
    text = made_up.make_text(200, 0)
    docs = made_up.documents(
        spark, [(1, text, "zz"), (2, text, "aa"), (3, "αβγδ εζηθ ικλμ", None)]
    )
    model = LanguageProfiles.fit(docs)
    assert {row["lang_pred"] for row in model.identify(docs).collect()} == {"aa"}
    assert sorted(row["doc_id"] for row in model.keep_identified(docs).collect()) == [
        1,
        2,
    ]


def test_drops_long_gibberish_in_known_script_and_keeps_short_texts(spark, tmp_path):
    train_df = made_up.documents(
        spark, [(i, made_up.make_text(5 + i, i)) for i in range(60)]
    )
    LanguageProfiles.fit(train_df).save(tmp_path / "model")
    model = LanguageProfiles.load(spark, tmp_path / "model")
    rng = random.Random(0)
    clean = [made_up.make_text(n, f"clean {n}") for n in (1, 2, 5, 50, 5000)] + [
        "O.",
        "Kamo " * 900,
    ]
    # Synthetic words of random letters.
    gibberish = [
        "".join(rng.choices(string.ascii_lowercase, k=5)) for _ in range(20_000)
    ]
    gibberish = [" ".join(gibberish[:n]) for n in (200, 1000, 5000, 20_000)] + ["αβ"]
    docs = made_up.documents(spark, enumerate(clean + gibberish))
    assert [
        row["text"] for row in sorted(model.keep_identified(docs).collect())
    ] == clean
    assert model.keep_identified(docs, min_score=0).count() == len(clean + gibberish)


def test_language_identification_does_not_truncate_long_texts(spark):
    train_rows = [
        (i, made_up.make_text(5000, i, lang), lang)
        for i, lang in enumerate(["ka", "ру"])
    ]
    mixed_df = made_up.documents(
        spark, [(3, f"{train_rows[0][1]} {made_up.make_text(50_000, 3, 'ру')}")]
    )
    model = LanguageProfiles.fit(made_up.documents(spark, train_rows))
    assert model.identify(mixed_df).first()["lang_pred"] == "ру"


def test_knn_vote_matches_brute_force_and_includes_ties():
    rng = np.random.default_rng(0)
    points = rng.normal(size=(260, 6))
    points[100:160] = points[0]
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    query_vectors = points[:60]
    train_vectors = points[60:]
    is_good = rng.random(200) < 0.6
    weights = np.where(is_good, 3.0, 1.0)
    scores = knn_vote(
        query_vectors,
        train_vectors,
        np.column_stack([~is_good * weights, is_good * weights]),
        7,
    )
    for query_vector, score in zip(query_vectors, scores):
        cosines = np.array(
            [round(query_vector @ train_vector, 12) for train_vector in train_vectors]
        )
        votes = np.where(cosines >= max(sorted(cosines)[-7], 0), cosines * weights, 0)
        assert score == pytest.approx(votes[is_good].sum() / votes.sum())


def test_latent_space_approximates_truncated_svd(spark):
    texts = [
        made_up.make_text(60, i).replace(" ", " |#$%"[i % 5] + " ") for i in range(200)
    ]
    labels = create_local_df(
        spark, [(i, int(i % 5 == 0)) for i in range(200)], LABELS_SCHEMA
    )
    model = KnnQualityModel.fit(
        made_up.documents(spark, enumerate(texts)), labels, dimensions=8
    )
    matrix = compute_term_weights(pa.array(texts), 2048) * model.space.rarity
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    optimal_energy = np.square(np.linalg.svd(matrix, compute_uv=False)[:8]).sum()
    assert np.square(matrix @ model.space.basis).sum() == pytest.approx(
        optimal_energy, rel=0.02
    )


def test_windows_with_insults_compress_better_with_toxic_dictionary(spark):
    rows = [
        (i, made_up.make_text(120, i) if i % 4 else make_toxic_text(120, i))
        for i in range(400)
    ]
    labels = create_local_df(
        spark, [(i, int(i % 4 == 0)) for i in range(400)], LABELS_SCHEMA
    )
    model = ToxicityModel.fit(made_up.documents(spark, rows), labels)
    text = f"{made_up.make_text(48, 'calm')} {INSULTS[0].upper()}!! {made_up.make_text(23, 'end')}"
    savings = model.dictionaries.savings(TextWindows.cut(pa.array([text]), 24))
    assert (savings >= model.threshold).tolist() == [False, False, True]

    toxic_at_end = f"{made_up.make_text(5000, 'start')} {make_toxic_text(2000, 1)}"
    test_df = made_up.documents(
        spark,
        enumerate([make_toxic_text(90, 999), toxic_at_end, made_up.make_text(90, 999)]),
    )
    assert [row["score"] > 0.5 for row in model.score(test_df).collect()] == [
        True,
        True,
        False,
    ]


@pytest.mark.parametrize("kind", [ToxicityModel, KnnQualityModel])
def test_scoring_handles_edge_case_rows_and_labels(spark, odd_docs, kind):
    model = kind.fit(odd_docs, create_local_df(spark, EDGE_CASE_LABELS, LABELS_SCHEMA))
    rows = assert_preserves_input_rows(model.score(odd_docs), odd_docs, "score")
    assert rows[1]["score"] == rows[2]["score"] == rows[3]["score"] == 0


@pytest.mark.parametrize("kind", [ToxicityModel, KnnQualityModel])
@pytest.mark.parametrize("labels", [[], [(6, 0)]], ids=["no_labels", "one_class"])
def test_predicts_no_positives_without_positive_labels(
    spark, odd_docs, no_docs, kind, labels
):
    model = kind.fit(odd_docs, create_local_df(spark, labels, LABELS_SCHEMA))
    assert model.score(odd_docs).agg(F.max("score")).first()[0] < 0.5
    assert model.score(no_docs).collect() == []


def test_empty_language_model_only_drops_texts_without_letters(odd_docs, no_docs):
    model = LanguageProfiles.fit(no_docs)
    assert model.identify(no_docs).collect() == []
    assert set(model.identify(odd_docs).select("lang_pred", "score").collect()) == {
        ("und", 0)
    }
    assert model.keep_identified(odd_docs).count() == 6


@pytest.mark.parametrize("kind", [LanguageProfiles, ToxicityModel, KnnQualityModel])
@pytest.mark.parametrize("n_known", [0, 90])
def test_save_load_round_trip_preserves_scores(spark, tmp_path, kind, n_known):
    rows = [(i, make_toxic_text(90, i), "ka") for i in range(0, 120, 2)]
    rows += [(i, made_up.make_text(90, i, "ру"), "ру") for i in range(1, 120, 2)]
    docs = made_up.documents(spark, rows)
    train_df = docs.where(F.col("doc_id") < n_known)
    if kind is LanguageProfiles:
        model, predict = kind.fit(train_df), kind.identify
    else:
        labels = train_df.selectExpr("doc_id", "int(lang = 'ka') AS label")
        model = kind.fit(train_df, labels)
        predict = kind.score
    model.save(tmp_path / "model")
    actual = predict(kind.load(spark, tmp_path / "model"), docs).collect()
    assert actual == predict(model, docs).collect()
    assert any(row["score"] for row in actual) == bool(n_known)


REPORTS = {
    "toxic": (queries.toxicity_scores, "labels", "predicted", (5, 0), 0.95),
    "quality": (queries.quality_scores, "labels", "predicted", (4, 2), 0.95),
    "lang": (queries.language_predictions, "documents", "lang_pred", (5, 0), 0.99),
}


@pytest.mark.parametrize("label", REPORTS)
def test_predicts_held_out_labels_without_leakage(spark, medium_dir, tmp_path, label):
    report, table, prediction_col, (n_folds, held_out_fold), min_accuracy = REPORTS[
        label
    ]
    rows_by_id = {row["doc_id"]: row for row in report(spark, medium_dir).collect()}
    tables = {
        name: made_up.read_rows(medium_dir, name) for name in ("documents", "labels")
    }
    assert len(rows_by_id) == len(tables["documents"])
    assert all(
        r["held_out"] == (zlib.crc32(b"%d" % i) % n_folds == held_out_fold)
        for i, r in rows_by_id.items()
    )
    held_out = [row for row in tables[table] if rows_by_id[row["doc_id"]]["held_out"]]
    is_correct = [
        rows_by_id[row["doc_id"]][prediction_col] == row[label] for row in held_out
    ]
    assert np.mean(is_correct) >= min_accuracy

    for row in held_out:
        row[label] = "xx" if label == "lang" else 1 - row[label]
    for name, rows in tables.items():
        schema = pq.read_schema(f"{medium_dir}/{name}.parquet")
        pq.write_table(
            pa.Table.from_pylist(rows[::-1], schema), tmp_path / f"{name}.parquet"
        )
    for row in report(spark, str(tmp_path)).collect():
        assert tuple(row) == pytest.approx(tuple(rows_by_id[row["doc_id"]]), abs=1e-6)
