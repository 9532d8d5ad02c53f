"""Compare each report's scores with a per-document reference implementation using the same model."""

import math
from collections import Counter
from functools import cache

import numpy as np
import pytest
import regex
import xxhash
import zstandard

from foldwise.llm import queries
from foldwise.llm.language import LanguageProfiles
from foldwise.llm.quality_votes import KnnQualityModel
from foldwise.llm.toxicity import ToxicityModel
from foldwise.operators.batches import splitmix64
from tests.llm import made_up
from tests.llm.test_quality_rules import plain_measures


def hash_word(word):
    return xxhash.xxh3_64_intdigest(word.encode())


@pytest.fixture
def report_and_model(spark, small_dir, monkeypatch):
    """Provide a function that runs a report and returns its fitted model and ``(row, text)`` pairs."""

    def run_report(report, model_cls):
        models, original_fit = [], model_cls.fit
        monkeypatch.setattr(
            model_cls,
            "fit",
            lambda *args: models.append(original_fit(*args)) or models[0],
        )
        rows_by_id = {row["doc_id"]: row for row in report(spark, small_dir).collect()}
        documents = made_up.read_rows(small_dir, "documents")
        return models[0], [
            (rows_by_id[row["doc_id"]], row["text"]) for row in documents
        ]

    return run_report


def test_toxicity_scores_match_per_window_compression(report_and_model):
    model, rows = report_and_model(queries.toxicity_scores, ToxicityModel)
    params = {
        "window_log": 22,
        "hash_log": 16,
        "chain_log": 16,
        "search_log": 3,
        "min_match": 6,
    }
    params = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_GREEDY, **params
    )
    non_toxic_compressor, toxic_compressor = (
        zstandard.ZstdCompressor(
            dict_data=zstandard.ZstdCompressionDict(
                content, zstandard.DICT_TYPE_RAWCONTENT
            ),
            compression_params=params,
        )
        for content in (model.dictionaries.ordinary, model.dictionaries.toxic)
    )
    for row, text in rows:
        words = (
            regex.sub(r"[^\pL\pM\pN]", "", word.lower()) for word in made_up.split(text)
        )
        hashes = np.array(
            [(hash_word(w[:5]), hash_word(w)) for w in words if w], np.uint64
        ).reshape(-1, 2)
        hashes[:, 0], total_bytes_saved = splitmix64(hashes[:, 0]), 0
        for start in range(0, len(hashes), 24):
            window = hashes[start : start + 24].tobytes()
            bytes_saved = len(non_toxic_compressor.compress(window)) - len(
                toxic_compressor.compress(window)
            )
            total_bytes_saved += bytes_saved * (bytes_saved >= model.threshold)
        logit = model.coefficients @ [
            1,
            math.log1p(total_bytes_saved / 8),
            math.log1p(len(hashes)),
        ]
        assert row["score"] == pytest.approx(
            bool(len(hashes)) / (1 + math.exp(-logit)), abs=1e-8
        )


def test_quality_scores_match_brute_force_knn(report_and_model):
    model, rows = report_and_model(queries.quality_scores, KnnQualityModel)

    def get_word_shape(word):
        letter_shape = regex.sub(
            r"\p{Lu}+", "A", regex.sub(r"[\p{Ll}\p{Lo}\pM]+", "a", word)
        )
        return regex.sub(r"\pN+", "0", letter_shape)

    for row, text in rows:
        words = made_up.split(text)
        counts = np.zeros(2048)
        for prev_word, word in zip([None, *words], words):
            counts[hash_word(get_word_shape(word)) % 256 * (word != prev_word)] += 1
            counts[256 + hash_word(word.lower()) % 1792] += 1
        vector = (np.sqrt(counts) * model.space.rarity) @ model.space.basis
        cosines = model.vectors @ vector / np.linalg.norm(vector)
        poor_votes, good_votes = (
            cosines * (cosines >= max(sorted(cosines)[-15] - 1e-9, 0))
        ) @ model.ballots
        assert row["score"] == pytest.approx(
            good_votes / (poor_votes + good_votes), abs=1e-6
        )


def test_language_predictions_match_per_trigram_reference(report_and_model):
    model, rows = report_and_model(queries.language_predictions, LanguageProfiles)

    @cache
    def encode_char(char, position):
        hashes = splitmix64(ord(char) * 32 + np.arange(32))
        return np.roll(
            1 - 2 * np.unpackbits(hashes.view(np.uint8)).astype(np.int16), 64 * position
        )

    for row, text in rows:
        normalized = (
            "".join(f" {word}" for word in regex.findall(r"[\pL\pM]+", text.lower()))
            + " "
        )
        profile = np.zeros(2048)
        for trigram, count in Counter(
            zip(normalized, normalized[1:], normalized[2:])
        ).items():
            profile += round(count**0.5) * math.prod(
                map(encode_char, trigram, range(3))
            )
        cosines = model.prototypes @ profile / np.linalg.norm(profile)
        assert row["lang_pred"] == model.languages[cosines.argmax()]
        assert row["score"] == pytest.approx(max(cosines.max(), 0), abs=1e-8)


def test_quality_rule_report_matches_python_reference(spark, medium_dir):
    def passes_all_rules(text):
        n_words, n_chars, n_symbols, n_repeated_lines, n_repeated_words = (
            plain_measures(text)
        )
        lines = [line for line in text.split("\n") if made_up.split(line)]

        def match_rate(pattern, parts):
            return np.mean([bool(regex.search(pattern, part)) for part in parts])

        return n_words >= max(50, 2 * n_repeated_words) and all(
            [
                3 <= n_chars / n_words <= 12,
                n_symbols / n_words <= 0.1,
                match_rate(r"^\PL*$", made_up.split(text)) <= 0.2,
                2 * len(regex.findall(r"\p{Lu}", text)) <= n_chars,
                n_repeated_lines <= 1 or n_repeated_lines / len(lines) <= 0.3,
                match_rate(r"^\s*[-*•]\s", lines) <= 0.9,
                match_rate(r"(\.\.\.|…)\s*$", lines) <= 0.3,
            ]
        )

    actual = dict(
        queries.quality_rule_report(spark, medium_dir)
        .select("doc_id", "kept")
        .collect()
    )
    documents = made_up.read_rows(medium_dir, "documents")
    assert actual == {row["doc_id"]: passes_all_rules(row["text"]) for row in documents}
