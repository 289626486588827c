"""Tests for language identification with hyperdimensional profiles."""

from collections import Counter
from random import Random

import numpy as np
import pytest

from routeloom.llm import language_id
from routeloom.llm.jobs import document_languages
from routeloom.llm.language_id import (
    identify_languages,
    filter_by_language,
    train_language_profiles,
)
from tests.llm.corpora import documents, random_text, with_edge_case_rows
from tests.support import to_multiset

# The last two languages use the same letters, so only letter order distinguishes them.
SYLLABLES = {
    "el": "κα το μη πο",
    "zh": "中文 字 语言",
    "ab": "abc def",
    "ba": "cba fed",
}


@pytest.fixture(scope="module")
def profiles(spark):
    rng = Random(0)
    rows = [
        (0, random_text(rng, 50, syllables), lang)
        for lang, syllables in [*SYLLABLES.items()] * 5
    ]
    return train_language_profiles(
        documents(spark, [*rows, (1, "xyz", None), (2, "123", "none")])
    )


def test_prototype_is_weighted_sum_of_trigram_vectors(spark):
    def encode_letter(letter, shift):
        return np.roll(
            1 - 2 * language_id._letter_vector(ord(letter), 100).astype(int), shift
        )

    normalized = " añañaña b "
    trigrams = Counter(zip(normalized, normalized[1:], normalized[2:]))
    expected = sum(
        round(count**0.5)
        * encode_letter(a, 2)
        * encode_letter(b, 1)
        * encode_letter(c, 0)
        for (a, b, c), count in trigrams.items()
    )
    trained = train_language_profiles(
        documents(spark, [(1, "AÑañaña, 12 b!", "es")] * 2), dimensions=100
    )
    assert trained.prototypes.tolist() == [(2 * expected).tolist()]


def test_identifies_languages_across_scripts_using_full_text(spark, profiles):
    rng = Random(1)
    texts = [random_text(rng, 8, syllables) for syllables in SYLLABLES.values()]
    texts.append(
        random_text(rng, 3000, SYLLABLES["ab"])
        + random_text(rng, 200_000, SYLLABLES["el"])
    )
    predictions = sorted(
        identify_languages(documents(spark, enumerate(texts)), profiles).collect()
    )
    assert [row.lang_pred for row in predictions] == [*SYLLABLES, "el"]
    assert all(0.3 < row.score <= 1 for row in predictions)


def test_only_texts_without_letters_are_undetermined(spark, profiles):
    rows = with_edge_case_rows(["abc"])
    predictions = identify_languages(documents(spark, rows), profiles)
    expected = [
        (doc_id, 0) for doc_id, text in rows if not any(map(str.isalpha, text or ""))
    ]
    assert (
        sorted(predictions.where("lang_pred = 'und'").drop("lang_pred").collect())
        == expected
    )
    assert predictions.count() == len(rows)


def test_filter_rejects_unknown_scripts_and_unselected_languages(spark, profiles):
    accepted = [(1, "abc def"), (1, "abc def"), (None, "κατο μηπο")]
    rejected = [(2, "cba fed"), (3, "שלום עולם"), (4, None), (5, "42"), (6, "κ " * 400)]
    docs = documents(spark, accepted + rejected)
    assert to_multiset(filter_by_language(docs, profiles, ["ab", "el"])) == to_multiset(
        documents(spark, accepted)
    )
    assert filter_by_language(docs, profiles).count() == 4


def test_empty_profiles_predict_undetermined(spark):
    empty_profiles = train_language_profiles(documents(spark, []))
    assert identify_languages(
        documents(spark, [(1, "abc")]), empty_profiles
    ).collect() == [(1, "und", 0)]


def test_held_out_accuracy_exceeds_threshold(spark, sample_dir):
    docs = spark.read.parquet(f"{sample_dir}/documents.parquet")
    held_out = (
        document_languages(spark, sample_dir).where("held_out").join(docs, "doc_id")
    )
    assert held_out.selectExpr("avg(int(lang = lang_pred))").first()[0] > 0.98
