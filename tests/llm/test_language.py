"""Tests for language identification on synthetic languages."""

import random

import numpy as np
import pytest

from cupel.errors import LimitExceededError
from cupel.frames import create_local_df
from cupel.llm import language
from tests.llm.corpus import (
    collect_sorted_by_id,
    make_documents,
    preserves_conflicting_columns,
    with_conflicting_columns,
)

SYLLABLES = {
    "soft": "la le li lo ma me mi mo na ne".split(),
    "hard": "kra tsch pf zw sk rt gr ck ug ax".split(),
    "hard in another script": "кра чш пф цв ск рт гр жк уг ах".split(),
    "unknown": "αβ γδ εζ ηθ ικ λμ".split(),
}


def generate_text(name, seed, n_words=60):
    rng = random.Random(f"{name}{seed}")
    return " ".join(
        "".join(rng.choices(SYLLABLES[name], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )


def make_labelled_df(spark, pairs):
    rows = [{"lang": label, "text": text} for label, text in pairs]
    return create_local_df(spark, rows, "lang string, text string")


@pytest.fixture(scope="module")
def corpus(spark):
    names = [name for name in SYLLABLES if name != "unknown"]
    pairs = [
        (name.split()[0], generate_text(name, n, 2 + 3 * n))
        for name in names
        for n in range(40)
    ]
    pairs += [
        (None, generate_text("unknown", 0)),
        ("silent", None),
        ("silent", "123"),
        *pairs[:1] * 60,
    ]
    return with_conflicting_columns(make_labelled_df(spark, pairs))


@pytest.fixture(scope="module")
def model(corpus):
    return language.fit(corpus, language.TrainingConfig(sample_per_language=30))


def test_classifies_held_out_texts_across_lengths_and_scripts(spark, model):
    cases = [
        (name, n_words)
        for name in list(SYLLABLES)[:3]
        for n_words in (2, 10, 100, 40_000)
    ]
    texts = [
        generate_text(name, "held out", n_words).upper() for name, n_words in cases
    ]
    rows = collect_sorted_by_id(
        language.identify_language(make_documents(spark, texts), model)
    )
    assert [row.lang_pred for row in rows] == [name.split()[0] for name, _ in cases]
    assert all(0 < row.score <= 1 and not row.rejected for row in rows)


def test_fits_separate_centroids_per_script(model):
    assert set(model.labels) == {"hard", "soft"} and model.labels.count("hard") > 1
    assert (
        min(
            model.judge(generate_text(name, "new", 200))[1]
            for name in list(SYLLABLES)[1:3]
        )
        > 0.85
    )


def test_rejects_unknown_languages_and_texts_without_letters(spark, model):
    texts = [generate_text("unknown", 1), None, "", "42 + 7 … ́"]
    rows = collect_sorted_by_id(
        language.identify_language(
            with_conflicting_columns(make_documents(spark, texts)), model
        )
    )
    assert all(row.rejected for row in rows) and preserves_conflicting_columns(rows)
    assert rows[0].lang_pred in model.labels
    assert [(row.lang_pred, row.score) for row in rows[1:]] == [("und", 0.0)] * 3


def test_model_is_independent_of_partitioning(corpus, model):
    refitted_model = language.fit(
        corpus.repartition(3), language.TrainingConfig(sample_per_language=30)
    )
    assert refitted_model.labels == model.labels and np.allclose(
        refitted_model.centroids, model.centroids
    )


def test_breaks_ties_by_label_sort_order(spark):
    model = language.fit(
        make_labelled_df(spark, [("b", "same words"), ("a", "same words")])
    )
    assert model.judge("same words")[0] == "a"


def test_exceeding_max_languages_raises(corpus):
    with pytest.raises(LimitExceededError, match="max_languages"):
        language.fit(corpus, language.TrainingConfig(max_languages=1))


def test_empty_table(spark):
    model = language.fit(make_labelled_df(spark, []))
    assert language.identify_language(make_documents(spark, []), model).collect() == []
    assert model.judge("some words")[:3] == ("und", 0.0, False)
