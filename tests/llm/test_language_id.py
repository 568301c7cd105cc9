"""Language identification tests, using synthetic languages built from a few syllables each."""

from random import Random

import numpy as np
import pytest

from skytally.llm.language_id import (
    drop_unidentified,
    fit_language_classifier,
    identify_languages,
)
from tests.llm.support import documents, with_clashing_columns
from tests.support import make_df, values

LABELLED_SCHEMA = "text string, lang string"
# Language `two` is written in two scripts, so a single centroid cannot represent it.
SYLLABLES = [
    ("one", "ka ki ku ta ti tu na ni"),
    ("two", "sch ber ung ver ein lich"),
    ("two", "про ств ени ост ова ный"),
]


def prose(rng: Random, syllables: str, num_words: int) -> str:
    return " ".join(
        "".join(rng.choices(syllables.split(), k=3)) for _ in range(num_words)
    )


@pytest.fixture(scope="module")
def training(spark):
    rng = Random(0)
    rows = [
        (prose(rng, syllables, rng.randint(2, 60)), lang)
        for lang, syllables in SYLLABLES * 40
    ]
    rows += [(None, "one"), ("123", "digits"), ("xyxy wowo", None), *[rows[0]] * 50]
    return with_clashing_columns(make_df(spark, LABELLED_SCHEMA, rows).coalesce(2))


@pytest.fixture(scope="module")
def classifier(training):
    return fit_language_classifier(training, sample_per_language=60)


def test_classifies_unseen_texts_of_any_length(spark, classifier):
    rng = Random(1)
    cases = [
        (lang, prose(rng, syllables, n))
        for lang, syllables in SYLLABLES
        for n in (1, 20, 20_000)
    ]
    docs = documents(spark, ((n, text.upper()) for n, (_, text) in enumerate(cases)))
    predictions = values(
        identify_languages(docs, classifier), "doc_id", "lang_pred", "rejected", "score"
    )
    assert [row[1:3] for row in predictions] == [(lang, False) for lang, _ in cases]
    assert all(0.85 < row[3] <= 1 for row in predictions[2::3])


def test_rejects_unknown_languages_and_texts_without_letters(spark, classifier):
    known = prose(Random(2), SYLLABLES[0][1], 9)
    unknown = "My word, how jolly good of you to do so"
    rows = [
        (None, known),
        (1, known),
        (1, known),
        (1, unknown),
        (2, None),
        (3, ""),
        (4, "1 + 😀"),
    ]
    docs = documents(spark, rows)
    predictions = identify_languages(docs, classifier)
    rejected = values(predictions.where("rejected"), "doc_id", "lang_pred", "score")
    assert rejected[0][1] != "und" and rejected[1:] == [
        (n, "und", 0) for n in (2, 3, 4)
    ]
    identified = drop_unidentified(docs, classifier)
    assert (
        identified.columns == docs.columns
        and values(identified, "doc_id", "text") == rows[:3]
    )
    assert identify_languages(documents(spark, []), classifier).isEmpty()


def test_classifier_is_independent_of_partitioning(training, classifier):
    retrained = fit_language_classifier(training.repartition(5), sample_per_language=60)
    assert set(retrained.languages) == {"one", "two"}
    assert np.array_equal(retrained.weights, classifier.weights)


def test_empty_training_set_predicts_undetermined_without_rejecting(spark):
    classifier = fit_language_classifier(make_df(spark, LABELLED_SCHEMA, []))
    assert classifier.classify("some text")[:3] == ("und", 0, False)
